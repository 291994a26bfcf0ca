"""Ready-to-run jobs over a folder of corpus tables: each takes (spark, base_dir) and returns
one row per document or vector of ``<base_dir>/documents.parquet`` or ``embeddings.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.llm import (byte_pairs, cover_tree, decontamination, exact_dedup, language, licenses, line_dedup, mixing,
                            ngram_join, token_counts, token_files)
from ludotheque.session import scratch_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document has, how many it loses to documents that share them, and
    a digest of the text that stays."""
    return line_dedup.drop_repeated_lines(documents(spark, base_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and license texts found in each document."""
    return licenses.find_licenses(documents(spark, base_dir))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, which no training may see."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = documents(spark, base_dir)
    net = language.train_on(docs.where(~held_out(F.col("doc_id"))))
    return language.predict(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.token_counts(documents(spark, base_dir))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-pair token ids of each document and the bytes they decode to, as digests."""
    return byte_pairs.encode_documents(documents(spark, base_dir)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def identical_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical documents.  The older half by id is the stored snapshot, the newer
    half the batch that comes in."""
    docs = documents(spark, base_dir)
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_new = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(True))
    old = docs.where(~is_new)
    found = exact_dedup.exact_duplicates(docs.where(is_new), old, exact_dedup.build_snapshot(old))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix(documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids and describe each one as read back from the files."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(documents(spark, base_dir), path)
    return token_files.checksums(token_files.read_token_files(spark, path))


def near_copy_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of near copies among all embeddings of one label."""
    return cover_tree.near_copies(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), 0.93)


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word sequences."""
    return ngram_join.similar_documents(documents(spark, base_dir), width=4, percent=85)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in passages of ten benchmark words or more, and
    from which items of ``<base_dir>/benchmark.parquet`` these are."""
    items = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_passages(documents(spark, base_dir).select("doc_id", "text"), items)
    return found.select("doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
                        (F.col("passages.n_hit") > 0).alias("contaminated"))
