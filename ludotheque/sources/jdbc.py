"""Import the six shop tables from the shop's relational database.

Each table is read over JDBC in parallel: the primary key's range is split
into ``num_partitions`` strides, one query per stride, and the columns are
renamed and cast to the shop schema.  Only the key bounds are fetched on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.schema import SCHEMAS
from ludotheque.sources.tables import Shop

# Source table, its key column, and source column -> shop column, as the
# shop's database names them.
SOURCE_TABLES = {
    "users": ("Utilisateurs", "id_user", {
        "id_user": "user_id", "Nom": "last_name", "Prenom": "first_name", "Email": "email",
        "Date_de_naissance": "birth_date", "Mot_de_passe": "password_hash", "Statut": "is_active"}),
    "games": ("Jeux", "id_jeu", {
        "id_jeu": "game_id", "Nom": "name", "Categorie": "category", "Prix": "daily_price",
        "Quantite": "stock"}),
    "rentals": ("Locations", "id_location", {"id_location": "rental_id", "id_user": "user_id"}),
    "rental_lines": ("Location_jeux", "id_location", {
        "id_location": "rental_id", "id_jeu": "game_id", "Quantite": "quantity",
        "Duree": "duration_days", "Prix": "line_price", "Date_debut": "start_date",
        "Date_retour_prevu": "due_date", "Date_retournee": "returned_date"}),
    "invoices": ("Factures", "id_facture", {
        "id_facture": "invoice_id", "id_location": "rental_id", "Date_facture": "invoice_date",
        "montant_total": "amount"}),
    "payments": ("Paiments", "id_paiment", {
        "id_paiment": "payment_id", "id_facture": "invoice_id", "id_user": "user_id",
        "No_carte": "card_number", "Banque": "bank", "Date_paiment": "payment_date"}),
}


def _bounds(spark: SparkSession, url: str, table: str, key: str, props: dict) -> tuple[int, int]:
    row = (spark.read.format("jdbc").options(url=url, **props)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .load().first())
    lo, hi = row[0], row[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def _typed(df: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
    renamed = df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    cols = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name)
        if field.name == "is_active":
            c = (c.cast("int") == 1)
        cols.append(c.cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def jdbc_table(spark: SparkSession, url: str, name: str, num_partitions: int = 16,
               properties: dict | None = None) -> DataFrame:
    """One shop table read in parallel strides of its key, in the shop schema."""
    props = dict(properties or {})
    table, key, columns = SOURCE_TABLES[name]
    lo, hi = _bounds(spark, url, table, key, props)
    df = (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
          .option("partitionColumn", key).option("lowerBound", lo).option("upperBound", hi + 1)
          .option("numPartitions", max(1, num_partitions)).load())
    return _typed(df, name, columns)


def database_import(spark: SparkSession, url: str, num_partitions: int = 16,
                    properties: dict | None = None) -> Shop:
    """The six shop tables from the database at ``url``."""
    return Shop(**{name: jdbc_table(spark, url, name, num_partitions, properties)
                   for name in SOURCE_TABLES})
