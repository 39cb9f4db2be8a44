"""Corpus preparation: from raw documents to token ids.

``STAGES`` run in order; each reads the Parquet output of the one before, so a run can start again at any
stage. Low-quality documents go first, then lines that many documents share, then near-duplicates; the
rest is mixed to target weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import bpe, line_dedup, mixing, ngram_join, quality
from smogcast.llm.common import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs.select(*COLUMNS), model).where("score >= 0.5").select(*COLUMNS)


def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each line that ten or more of them share left only where it occurs first.

    So one of many copies stays whole. Those left without text go.
    """
    cut = line_dedup.drop_common_lines(docs.select(*COLUMNS), keep_first=True)
    return cut.where("n_dropped = 0 or trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, then the smallest text hash.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")
    groups = ngram_join.join_similar(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row")
    first = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "row_hash", "copies").distinct()
    rows = docs.select(*COLUMNS).withColumn("row_hash", mixing.row_hash())
    same = rows["doc_id"].eqNullSafe(taken["doc_id"]) & (rows["row_hash"] == taken["row_hash"])
    times = F.explode(F.array_repeat(F.lit(0), taken["copies"].cast("int")))
    return rows.join(taken, same).select(*(rows[c] for c in COLUMNS), times.alias("copy")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good),
    ("common lines", cut_common_lines),
    ("near-duplicates", keep_one_of_each),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
