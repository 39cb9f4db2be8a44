"""Exact order statistics without sorting a whole column on one task.

A naive exact quantile sorts every value of a group in one place (``percentile`` or an
unpartitioned window). Here each requested rank is found by repeated histogram refinement:

1. one aggregate gives every group's count, minimum, maximum and a coarse quantile sketch, which
   suggests a narrow band for every rank;
2. each pass splits the band of every target into ``buckets`` equal-width buckets and counts the values
   in each, below the band and above it (a map-side-combined aggregate whose output is at most
   ``targets * (buckets + 2)`` rows), and keeps the bucket holding the target rank, narrowing the range
   to that bucket's observed minimum and maximum;
3. a target is resolved once its range holds a single distinct value.

Bucket numbers are a monotone function of the value, so every value between a bucket's minimum
and maximum lies in that bucket and the rank bookkeeping is exact, however good the sketch was. Real
measurements mostly resolve in one pass after the first. Only the per-target state (one row per target)
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RankFn = Callable[[Column], Column]
#: Steps between the sketched quantiles, and the sketch's accuracy. They affect cost, not results.
SKETCH_STEPS = 256
SKETCH_ACCURACY = 2000


def order_statistics(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     ranks: dict[str, RankFn], weight_col: str | None = None,
                     buckets: int = 4096, max_passes: int = 64, counts: bool = False) -> DataFrame:
    """Value at 1-based rank ``ranks[name](n)`` of each group's non-null values.

    ``n`` is the group's count of non-null values, or their total integer weight when
    ``weight_col`` is given (a value of weight ``w`` occupies ``w`` consecutive ranks). Returns
    one row per group with ``n`` and one column per rank name; a rank outside ``1..n`` gives null.
    With ``counts``, ``<name>_below`` and ``<name>_above`` tell how many values are smaller and greater.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v"), w.alias("_w")) \
             .filter(F.col("_v").isNotNull() & ~F.isnan("_v") & (F.col("_w") > 0))
    # Every pass rescans the values, so keep them materialised (memory, spilling to disk).
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)

    names = list(ranks)
    steps = F.array(*[F.lit(i / SKETCH_STEPS) for i in range(SKETCH_STEPS + 1)])
    base = vals.groupBy(*group_cols).agg(
        F.sum("_w").alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        F.percentile_approx("_v", steps, SKETCH_ACCURACY).alias("_sketch"))

    def target(name: str) -> Column:
        rank = ranks[name](F.col("n")).cast("long")
        share = rank * F.lit(float(SKETCH_STEPS)) / F.col("n")
        at = lambda i: F.get("_sketch", F.greatest(F.lit(0), F.least(i, F.lit(SKETCH_STEPS))).cast("int"))
        return F.struct(rank.alias("rank"), at(F.floor(share) - 1).alias("start"), at(F.ceil(share) + 1).alias("end")).alias(name)

    groups = base.select(*group_cols, "n", "_lo", "_hi", F.struct(*map(target, names)).alias("_targets"))
    found_groups = groups.collect()
    state = []
    for g in found_groups:
        for name in names:
            rank, start, end = g["_targets"][name]
            r = {"_id": len(state), "_group": tuple(g[c] for c in group_cols), "_rank": rank, "_first_rank": rank, "_equal": g["n"],
                 "_lo": g["_lo"], "_hi": g["_hi"], "_from": start, "_to": end}
            if rank is None or rank < 1 or rank > g["n"]:
                r["_lo"] = r["_hi"] = None
            r["_done"] = r["_lo"] == r["_hi"]
            state.append(r)

    for _ in range(max_passes):
        open_rows = [r for r in state if not r["_done"]]
        if not open_rows:
            break
        bounds = ["_lo", "_hi", "_from", "_to"]
        schema = T.StructType([T.StructField(f"_of_{c}", groups.schema[c].dataType) for c in group_cols]
                              + [T.StructField("_id", T.IntegerType()), T.StructField("_rank", T.LongType())]
                              + [T.StructField(c, T.DoubleType()) for c in bounds])
        targets = F.broadcast(spark.createDataFrame([(*r["_group"], r["_id"], r["_rank"], *(r[c] for c in bounds)) for r in open_rows], schema))
        width = (F.col("_to") - F.col("_from")) / F.lit(float(buckets))
        inside = F.coalesce(F.least(F.floor(F.try_divide(F.col("_v") - F.col("_from"), width)), F.lit(buckets - 1)), F.lit(0))
        bucket = F.when(F.col("_v") < F.col("_from"), -1).when(F.col("_v") > F.col("_to"), buckets).otherwise(inside).cast("int")
        # The target list is bounded by groups x ranks, so broadcasting it is safe. Null groups match too.
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols], F.lit(True))
        hist = (vals.join(targets, same)
                    .filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
                    .groupBy("_id", bucket.alias("_b"))
                    .agg(F.sum("_w").alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"), F.first("_rank").alias("_rank")))
        order = Window.partitionBy("_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        chosen = (hist.withColumn("_before", F.coalesce(F.sum("_c").over(order), F.lit(0)))
                      .filter((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_c")))
                      .select("_id", "_before", "_c", "_bmin", "_bmax")
                      .collect())
        for hit in chosen:
            r = state[hit["_id"]]
            r["_rank"] -= hit["_before"]
            r["_equal"] = hit["_c"]
            r["_lo"], r["_hi"] = r["_from"], r["_to"] = hit["_bmin"], hit["_bmax"]
            r["_done"] = r["_lo"] == r["_hi"]
    else:
        if any(not r["_done"] for r in state):
            raise RuntimeError("order statistics did not converge")

    vals.unpersist()
    fields = [groups.schema[c] for c in group_cols] + [T.StructField("n", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in names]
    if counts:
        fields += [T.StructField(f"{c}_{side}", T.LongType()) for c in names for side in ("below", "above")]
    rows = []
    for i, g in enumerate(found_groups):
        targets = state[i * len(names) : (i + 1) * len(names)]
        row = [g[c] for c in group_cols] + [g["n"]] + [r["_lo"] for r in targets]
        for r in targets if counts else []:
            below = None if r["_lo"] is None else r["_first_rank"] - r["_rank"]
            row += [below, None if below is None else g["n"] - below - r["_equal"]]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, T.StructType(fields))


def interpolated_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                           levels: dict[str, float], weight_col: str | None = None) -> DataFrame:
    """Linear-interpolated quantiles at position ``(n - 1) q`` between order statistics.

    Built on :func:`order_statistics` with the two neighbouring ranks of each level.
    """
    ranks: dict[str, RankFn] = {}
    for name, q in levels.items():
        ranks[f"{name}__lo"] = lambda n, q=q: F.floor((n - 1) * F.lit(q)) + 1
        ranks[f"{name}__hi"] = lambda n, q=q: F.ceil((n - 1) * F.lit(q)) + 1
    stats = order_statistics(df, group_cols, value_col, ranks, weight_col=weight_col)
    cols = []
    for name, q in levels.items():
        pos = (F.col("n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return stats.select(*group_cols, "n", *cols)
