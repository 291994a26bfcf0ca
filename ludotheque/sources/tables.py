"""Read the shop tables and request logs from a folder of Parquet files.

Every table is read with its declared schema, so a file written with wider or
narrower types is cast on read and column pruning and filter push-down reach
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from ludotheque.schema import SCHEMAS, SHOP_TABLES
from ludotheque.session import scratch_path


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of ``base_dir``, in the order named."""
    return [read_table(spark, base_dir, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str, files_at_once: int | None = None) -> DataFrame:
    """Read the entries of ``folder`` that match ``file_glob`` as a stream with the declared schema
    of a table.  An entry is one Parquet file or, as Spark writes tables, a folder of them."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    # In braces any name is a pattern; Spark takes a path without one for a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def write_table(rows: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write ``rows`` as ``<target>/<name>.parquet`` and read them back.  ``target`` is a new
    folder, by default one under the checkpoint folder."""
    spark = rows.sparkSession
    path = table_path(target or scratch_path(spark, name), name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_run(run, target: str | None = None) -> DataFrame:
    """Write every table of a run (a dataclass of DataFrames) as ``<target>/<field>.parquet`` and
    return its outcomes as written.

    Each run has a new folder of its own, by default one under the checkpoint folder, so a
    rerun leaves equal tables and adds nothing to those of an earlier run."""
    target = target or scratch_path(run.outcomes.sparkSession, "run")
    tables = {f.name: getattr(run, f.name) for f in fields(run) if isinstance(getattr(run, f.name), DataFrame)}
    return {name: write_table(rows, name, target) for name, rows in tables.items()}["outcomes"]


@dataclass(frozen=True)
class Shop:
    """The six shop tables as DataFrames."""

    users: DataFrame
    games: DataFrame
    rentals: DataFrame
    rental_lines: DataFrame
    invoices: DataFrame
    payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Shop":
        values = {name: self.table(name) for name in SHOP_TABLES}
        values.update(tables)
        return Shop(**values)


def read_shop(spark: SparkSession, base_dir: str) -> Shop:
    """Read the six shop tables from ``base_dir``."""
    return Shop(**{name: read_table(spark, base_dir, name) for name in SHOP_TABLES})


#: Tables that are joined on rental_id.
BY_RENTAL = ("rentals", "rental_lines", "invoices")


def store_by_rental(shop: Shop, database: str, buckets: int, target: str | None = None) -> Shop:
    """Save a shop in ``database`` with the tables that name a rental cut into ``buckets`` by
    rental_id, one file each.  History, returns and billing then join them without a shuffle.

    ``buckets`` should leave some hundred megabytes of rental lines in each.  The files go to a
    new folder ``target``, by default one under the checkpoint folder.  Saving over tables that
    exist already is an error.  Returns the shop as read from the saved tables."""
    spark = shop.users.sparkSession
    target = target or scratch_path(spark, database)
    for name in SHOP_TABLES:
        rows = shop.table(name)
        if name in BY_RENTAL:
            # Rows without a rental match nothing; any bucket may hold them.
            writer = rows.repartition(buckets, "rental_id").write.bucketBy(buckets, "rental_id").sortBy("rental_id")
        else:
            writer = rows.write
        writer.format("parquet").option("path", table_path(target, name)).saveAsTable(f"`{database}`.`{name}`")
    return saved_shop(spark, database)


def saved_shop(spark: SparkSession, database: str) -> Shop:
    """A shop saved by ``store_by_rental``."""
    return Shop(**{name: spark.table(f"`{database}`.`{name}`") for name in SHOP_TABLES})
