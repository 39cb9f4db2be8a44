"""Mixing document sources to target weights.

Each source gets a share of the corpus by weight, so its documents are needed a certain number of
times: some whole copies each, and one more copy with a fractional chance. Those fractions are rounded
by pairwise (pivotal) steps: one document takes words from the other or gives them, at random, until one
of the two is fully in or fully out. Every step keeps the pair's sum, so a source misses its target by
less than one document, and keeps each document's expectation, so long and short ones are taken alike.

Documents of like size are paired in small blocks; the one open document of each block goes on to the
next level, a tree whose depth is the logarithm of the largest source. A few documents of every size wait
for the end. There the open document of a source meets ever shorter ones, so the one that is left open,
whose size bounds the source's error, is short wherever the source has short documents.

The random draws are hashes of the document and a seed, so reruns agree. A null text has size 0 and is
never taken; a null source is a source of its own, last in order. Repeated rows are separate documents.
Other columns take no part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Documents rounded together by one task step; bounds what a group holds.
BLOCK = 128
#: Documents of each source and size class, on average, that wait for the last step.
RESERVE = 64
_ROUNDING = 1e-6


def row_hash() -> Column:
    """Tells documents apart, also those of equal or no id."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``, one per source.

    Sources in code point order take ``weights`` in turn and share the total size by them. A target
    stops at ``most_copies`` times its source's size; what is left over is shared again by weight. That
    ends with one common rate per unit of weight for all sources below their limit. Sources sorted by
    limit per weight fill up in that order, so running sums give the rate without repeating the sharing.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limited = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))
    limited = limited.withColumn("limit", F.col("source_size") * most_copies)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = limited.withColumn("rate", (F.sum("source_size").over(everything) - full) / open_weight)
    below = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))
    common = F.first(below, ignorenulls=True).over(everything)
    return rated.select("source", "source_size", F.least(F.col("limit").cast("double"), common * F.col("weight")).alias("target"))


def _draw(seed: int, salt: str) -> Column:
    """A number in [0, 1) that depends on the document, the seed and the salt."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed} {salt}"), "row_hash"), 11) / F.lit(float(1 << 53))


def _settled(d: Column) -> Column:
    return (d["part"] == 0) | (d["part"] == d["size"])


def _moved(d: Column, words: Column) -> Column:
    """``d`` with ``words`` more to take, exactly none or all of it when rounding errors remain."""
    part = d["part"] + words
    part = F.when(part < _ROUNDING, 0.0).when(part > d["size"] - _ROUNDING, d["size"].cast("double")).otherwise(part)
    return d.withField("part", part)


def _exchange(state: Column, new: Column) -> Column:
    """Fold step: the open document of the block meets the next one."""
    opened = state["open"]
    into = F.least(opened["size"] - opened["part"], new["part"])
    out = F.least(opened["part"], new["size"] - new["part"])
    # Gaining with this chance leaves the expected words of both documents as they were.
    up = new["draw"] * (into + out) < out
    words = F.when(_settled(opened), 0.0).when(up, into).otherwise(-out)

    def placed(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        done = F.when(_settled(a), a).otherwise(b)
        left = F.when(_settled(a), b).otherwise(a)
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), left.alias("open"))

    # A one-element array binds the exchanged amount, then the pair, so that each is computed once.
    pair = F.transform(F.array(words), lambda w: F.struct(_moved(opened, w).alias("a"), _moved(new, -w).alias("b")))
    return F.transform(pair, placed)[0]


def _round_groups(rows: DataFrame, step: str, seed: int) -> DataFrame:
    """``rows`` after pairwise rounding within each ``source, lot``, which leaves at most one open.

    Long documents meet first, so the one left open, whose fraction is the error, tends to be short.
    """
    fields = ["smaller", "at", "draw", "doc_id", "row_hash", "size", "source_size", "target", "whole", "part"]
    dealt = (
        rows.withColumn("smaller", -F.col("size"))
        .withColumn("at", F.xxhash64(F.lit(f"{seed} order {step}"), "row_hash"))
        .withColumn("draw", _draw(seed, f"draw {step}"))
    )
    kinds = dict(dealt.dtypes)
    nobody = F.struct(*(F.lit({"size": 0, "part": 0.0}.get(f)).cast(kinds[f]).alias(f) for f in fields))
    start = F.struct(F.array().cast("array<struct<" + ",".join(f"{f}:{kinds[f]}" for f in fields) + ">>").alias("done"), nobody.alias("open"))
    members = F.sort_array(F.collect_list(F.struct(*fields)))
    folded = dealt.groupBy("source", "lot").agg(members.alias("members")).select(
        "source", F.explode(F.aggregate("members", start, _exchange, lambda s: F.concat(s["done"], F.array(s["open"])))).alias("d")
    )
    return folded.where("d.at is not null").select("source", *(f"d.{f}" for f in fields if f not in ("smaller", "at", "draw")))


def _with_class_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``size_class``, the power of two below the size, and ``class_rows``, its rows in the source."""
    classed = rows.withColumn("size_class", F.floor(F.log2("size")))
    counts = classed.groupBy(F.col("source").alias("of_source"), F.col("size_class").alias("of_class")).agg(F.count("*").alias("class_rows"))
    same = classed["source"].eqNullSafe(counts["of_source"]) & (classed["size_class"] == counts["of_class"])
    return classed.join(counts, same).drop("of_source", "of_class")


def mix_sources(docs: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, row_hash, taken`` for every document.

    ``size`` counts words; ``taken`` is ``copies`` times that.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                    row_hash().alias("row_hash")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = stored(source_targets(sources, weights, most_copies), "mix-targets").withColumnRenamed("source", "of_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(times + 1e-12)
    part = F.greatest(times - whole, F.lit(0.0)) * F.col("size")
    part = F.when(part < _ROUNDING, 0.0).otherwise(part)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["of_source"])).drop("of_source")
    rows = stored(rows.withColumn("whole", whole).withColumn("part", part), "mix-parts")
    open_ = (F.col("part") > 0) & (F.col("part") < F.col("size"))
    classed = stored(_with_class_rows(rows.where(open_)), "mix-classes")
    waits = _draw(seed, "reserve") * F.col("class_rows") < RESERVE
    done, going, reserve = [rows.where(~open_)], classed.where(~waits), classed.where(waits)
    most, level = going.agg(F.max("class_rows")).first()[0] or 0, 0
    while most > 1:
        block = F.pmod(F.xxhash64(F.lit(f"{seed} block {level}"), "row_hash"), F.ceil(F.col("class_rows") / F.lit(BLOCK)))
        rounded = stored(_round_groups(going.withColumn("lot", F.struct("size_class", block)), str(level), seed), "mix-level")
        done.append(rounded.where(~open_))
        going, level, most = _with_class_rows(rounded.where(open_)), level + 1, math.ceil(most / BLOCK)
    waiting = going.unionByName(reserve).withColumn("lot", F.lit(0))
    rounded = stored(_round_groups(waiting, "last", seed), "mix-level")
    done.append(rounded.where(~open_))
    # One open document per source is left; its fraction is its chance.
    chosen = F.when(_draw(seed, "end") * F.col("size") < F.col("part"), F.col("size").cast("double")).otherwise(0.0)
    mixed = rounded.where(open_).withColumn("part", chosen)
    for part_rows in done:
        mixed = mixed.unionByName(part_rows.select(mixed.columns))
    copies = (F.col("whole") + (F.col("part") > 0).cast("long")).alias("copies")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies, "row_hash").withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
