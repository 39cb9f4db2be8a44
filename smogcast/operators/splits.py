"""Exact-size splits and samples without a global single-task window.

Rows are ordered by a composite key (a timestamp and row key, or a seeded hash and row key). To
find the row at a given rank inside each group, rows are counted per coarse *bucket* of the key
(hours, or the top 16 bits of the hash), the few bucket counts are prefix-summed, and only the
boundary bucket is numbered row by row. Each row is then labelled by comparing its key with the
cut keys, a projection. Work per group is bounded by the bucket size, so a stratum holding a large
share of the rows does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def seeded_hash(key_cols: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of the seed and the row key: a reproducible random order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def hash_bucket(h: Column) -> Column:
    """Top bits of the hash as a non-negative bucket number, monotone in the hash's signed order."""
    return (F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS).cast("long")
            .bitwiseXOR(F.lit(1 << (HASH_BUCKET_BITS - 1))))


def cut_keys(df: DataFrame, group_col: str, order_cols: Sequence[str], bucket: Column,
             cuts: DataFrame) -> dict:
    """Key (``order_cols`` values) of the row at each requested 1-based rank of each group.

    ``cuts`` holds ``(group_col, cut, rank)``; the result maps ``(group, cut)`` to the key tuple.
    ``bucket`` must be monotone in ``order_cols``.
    """
    order_cols = list(order_cols)
    rows = df.select(F.col(group_col).alias("_g"), *order_cols, bucket.alias("_b"))
    counts = rows.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    wanted = cuts.select(F.col(group_col).alias("_g"), "cut", "rank")
    hit = (cum.join(F.broadcast(wanted), "_g")
              .filter((F.col("_before") < F.col("rank")) & (F.col("rank") <= F.col("_before") + F.col("_c")))
              .select("_g", "_b", "cut", (F.col("rank") - F.col("_before")).alias("_offset")))
    # Number rows only inside the boundary buckets.
    inside = rows.join(F.broadcast(hit.select("_g", "_b").distinct()), ["_g", "_b"], "left_semi")
    wb = Window.partitionBy("_g", "_b").orderBy(*order_cols)
    numbered = inside.withColumn("_offset", F.row_number().over(wb))
    keys = numbered.join(F.broadcast(hit), ["_g", "_b", "_offset"]).select("_g", "cut", *order_cols).collect()
    return {(r["_g"], r["cut"]): tuple(r[c] for c in order_cols) for r in keys}


def largest_remainder(total: int, sizes: dict) -> dict:
    """Integer quotas summing to ``total``, proportional to ``sizes`` (largest remainders first)."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: total * v / n for k, v in sizes.items()}
    quota = {k: int(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - quota[k]), str(k)))
    for k in order[:left]:
        quota[k] += 1
    return quota


def shared_out(sizes: dict, totals: Sequence[int]) -> dict:
    """Split every group over parts of the given ``totals``: ``{group: [rows in each part]}``.

    Each count is its proportional share rounded down or up, and all sums are exact. A line of the table
    never has just one share that is not whole, so such shares lie on cycles; moving rows along a cycle, up
    and down in turn, makes one of them whole and keeps every sum.
    """
    n = sum(sizes.values())
    cells = {(k, j): size * total for k, size in sorted(sizes.items()) for j, total in enumerate(totals)}  # in n-ths
    while uneven := [c for c, v in cells.items() if v % n]:
        line, cell, seen, path = (0, uneven[0][0]), None, {}, []
        while line not in seen:
            seen[line] = len(path)
            axis, at = line
            cell = next(c for c in uneven if c != cell and c[axis] == at)
            path.append(cell)
            line = (1 - axis, cell[1 - axis])
        cycle = path[seen[line]:]
        moved = min(*(n - cells[c] % n for c in cycle[::2]), *(cells[c] % n for c in cycle[1::2]))
        for i, c in enumerate(cycle):
            cells[c] += -moved if i % 2 else moved
    return {k: [cells[k, j] // n for j in range(len(totals))] for k in sizes}


def label_by_cuts(df: DataFrame, group_col: str, order_cols: Sequence[str], bounds: dict,
                  labels: Sequence[str]) -> Column:
    """Label = first of ``labels`` whose cut key the row's key does not exceed; else the last.

    ``bounds[group]`` lists one upper cut key (or None for an empty part) per label but the last.
    """
    key = F.struct(*[F.col(c) for c in order_cols])
    expr = None
    for g, cut_list in bounds.items():
        in_group = F.col(group_col).isNull() if g is None else (F.col(group_col) == F.lit(g))
        inner = None
        for label, cut in zip(labels, cut_list):
            if cut is None:
                continue
            lit = F.struct(*[F.lit(v).cast(df.schema[c].dataType) for c, v in zip(order_cols, cut)])
            cond = key <= lit
            inner = F.when(cond, F.lit(label)) if inner is None else inner.when(cond, F.lit(label))
        inner = F.lit(labels[-1]) if inner is None else inner.otherwise(F.lit(labels[-1]))
        expr = F.when(in_group, inner) if expr is None else expr.when(in_group, inner)
    return expr if expr is not None else F.lit(labels[-1])
