"""Ranked lexical search of a whole corpus for a set of items.

A document's score for an item depends only on how often it holds the item's terms and on its length.
So documents are cut down to the terms that any item has, and those that are then alike form one class:
copies, reordered texts, and texts that differ only in other words. Each class is scored once, and only
its first documents by id are kept, as no others can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.llm.common import read_table, stored

# Items are searched for in blocks of about so many bytes of text, so what each task holds is bounded.
BLOCK_BYTES = 4 << 20
CELLS = 2 << 20
NO_ID = (1 << 63) - 1
# Bytes of a term: digits, letters (A-Z lower-cased) and all of other scripts; the rest become spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _bags(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    number = vocabulary.value
    for batch in batches:
        sizes, terms, counts = [], [], []
        for text in batch.column("text"):
            words = terms_of(text.as_py())
            held = sorted((number[w], n) for w, n in Counter(words).items() if w in number)
            sizes.append(len(words))
            terms.append([t for t, _ in held])
            counts.append([n for _, n in held])
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "tf"])


def _score(batches: Iterator[pa.RecordBatch], shared, best: int) -> Iterator[pa.RecordBatch]:
    """The ``best`` classes of each item in every slice of a batch; equal scores by first document."""
    weights, first, postings, items = shared.value
    for batch in batches:
        batch = batch.take(np.argsort(np.array([ids[0].as_py() for ids in batch.column("ids")], np.int64), kind="stable"))
        step = max(best, CELLS // items)
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            scores = np.zeros((part.num_rows, items))
            for row, m, terms, tf in zip(scores, part.column("m").to_pylist(), part.column("terms"), part.column("tf")):
                t, n = terms.values.to_numpy(), tf.values.to_numpy()
                worth = weights[t] * (1_000_000_000 * n // (1000 * n + 8 * m))
                # Sums of whole numbers below 2**53 are exact in doubles.
                at = np.concatenate([postings[first[i] : first[i + 1]] for i in t])
                row += np.bincount(at, np.repeat(worth, first[t + 1] - first[t]), items)
            order = np.argsort(-scores, axis=0, kind="stable")[:best]
            top = np.take_along_axis(scores, order, 0).astype(np.int64)
            rank, item = np.nonzero(top > 0)
            columns = [pa.array(item, pa.int32()), pa.array(top[rank, item]), part.column("ids").take(pa.array(order[rank, item]))]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "score", "ids"])


def _rank_block(docs: DataFrame, items: list, best: int) -> DataFrame:
    spark = docs.sparkSession
    wanted = [sorted(set(terms_of(i["text"]))) for i in items]
    number = {t: i for i, t in enumerate(sorted({t for terms in wanted for t in terms}))}
    vocabulary = spark.sparkContext.broadcast(number)
    bags = stored(docs.mapInArrow(lambda batches: _bags(batches, vocabulary), "doc_id long, n long, terms array<int>, tf array<long>"), "term-bags")

    total, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(number), np.int64)
    for term, count in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    holders = [[] for _ in number]
    for item, terms in enumerate(wanted):
        for t in terms:
            holders[number[t]].append(item)
    first = np.cumsum([0, *map(len, holders)])
    postings = np.fromiter((i for held in holders for i in held), np.int64, first[-1])
    shared = spark.sparkContext.broadcast((weights, first, postings, len(items)))

    # The hash only makes sorting quick; classes are equal in all their counts.
    alike = ["hash", "m", "terms", "tf"]
    m = F.expr(f"10 + (90 * n * {total}L) div {length or 1}L")
    members = bags.where("size(terms) > 0").withColumn("m", m).withColumn("hash", F.xxhash64("m", "terms", "tf"))
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
    classes = members.withColumn("place", place).where(F.col("place") <= best).groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    scored = classes.select("m", "terms", "tf", "ids").mapInArrow(lambda batches: _score(batches, shared, best), "item int, score long, ids array<long>")

    in_item = Window.partitionBy("item")
    place = F.row_number().over(in_item.orderBy(F.desc("score"), F.col("ids")[0]))
    leading = scored.withColumn("place", place).where(F.col("place") <= best)
    rows = leading.select("item", "score", F.explode("ids").alias("doc_id"))
    ranked = rows.withColumn("rank", F.row_number().over(in_item.orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= best)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of ``docs`` for each row of ``items``.

    Both tables need an id (``doc_id``, ``item_id``) and ``text``; other columns are ignored. Texts that
    are null or hold no term match nothing. Equal scores rank by id, a missing id last; repeated rows
    rank each on their own. Items are the query set: they pass through the driver, block by block.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if any(terms_of(row["text"]) for row in part):
            ranked = ranked.unionByName(_rank_block(docs, part, best))
    return ranked


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
