"""Turn raw documents into token ids for training.

``run`` takes ``documents`` through all stages in order.  Stages that use Python set the
session to smaller batches for it.  Each stage reads what its
predecessor kept, and its result is stored as Parquet, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.llm import byte_pairs, language, line_dedup, mixing, ngram_join
from ludotheque.llm.batches import set_aside, small_batches
from ludotheque.llm.bloom import may_match
from ludotheque.llm.queries import documents
from ludotheque.session import materialize


def least_told(languages: int) -> float:
    """What the highest probability of a text's windows must reach on average for the text to
    count as told: a fifth more than an even guess among all languages, and at most 0.4."""
    return min(0.4, 1.2 / languages)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents whose language can be told, also those in several languages; the
    others have no letter or read like none of the languages that labelled documents are in.
    Without any labelled text, all documents that have a letter are kept."""
    small_batches(spark)
    net = language.train_on(docs)
    if not net.languages:
        return docs.where(language.has_letter(F.col("text")))
    return set_aside(docs, {"text"}, lambda texts: language.predict(texts, net, least_told(len(net.languages)))
                     .where(F.col("lang_pred") != language.UNKNOWN))


def own_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    small_batches(spark)
    kept = set_aside(docs, {"doc_id", "text"}, line_dedup.drop_repeated_lines)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept


def one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near copies."""
    small_batches(spark)
    copies = materialize(ngram_join.similar_documents(docs, width=5, percent=80)
                         .where("doc_id <> component_id").select("doc_id"), "copies")
    may_go = may_match(copies, docs["doc_id"])
    return docs.where(may_go).join(copies, "doc_id", "left_anti").select(*docs.columns).unionAll(docs.where(~may_go))


def weighted_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for, in shuffled shards."""
    return mixing.mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode what is left, with a digest of the decoded bytes to check the ids by."""
    small_batches(spark)
    return byte_pairs.encode_documents(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("shared lines", own_lines),
    ("near copies", one_of_similar),
    ("mix", weighted_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``.  Returns doc_id, n_tokens, ids
    (little-endian unsigned 32-bit integers) and decoded_sha256."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
