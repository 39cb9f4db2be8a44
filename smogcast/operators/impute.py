"""Exact k-nearest-neighbour imputation without comparing every pair of rows.

Distance between rows r and s is ``sqrt(p/m * sum of squared differences)`` over the m of the p
columns present in both (donors sharing no column are ignored). A missing cell (r, c) takes the
inverse-distance-weighted mean of column c over its k nearest donors having c (the plain mean of
those at distance 0 if any; the column mean when there is no donor).

Candidate pairs come from a *band join*: for a pivot column j present in both rows,
``d(r, s) >= |x_rj - x_sj|``. Rows are bucketed by ``floor(x_j / radius)`` and each recipient is
joined to its own and the two neighbouring buckets, which finds every donor within ``radius`` on
that column. Pairs are split into classes by the first pivot (in order of spread) present in both
rows, so each pair is examined under one pivot and the bound always applies. Which donors belong to
a recipient's class at pivot t follows from the two rows' null patterns: the donor must lack every
earlier pivot the recipient has. The few distinct patterns are matched on the driver, and the join
is an equi-join on (donor pattern, bucket), so rows without gaps only meet the rare donors whose
gaps cover the earlier pivots. A cell is final once its k-th distance is at most the radius;
unfinished recipients are retried with a 4x larger radius, and a radius covering the whole value
range examines every pair of a class, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.session import cut_lineage

IMPUTE_COLUMNS = P.WEATHER_DOUBLES + ["is_day"] + P.POLLUTANTS


def _vector(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def _distance(xr: Column, xs: Column, p: int) -> tuple[Column, Column]:
    sq = F.zip_with(xr, xs, lambda a, b: (a - b) * (a - b))
    m = F.size(F.filter(sq, lambda v: v.isNotNull()))
    ss = F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    return F.when(m > 0, F.sqrt(F.lit(float(p)) / m * ss)), m


def knn_cells(df: DataFrame, key: Sequence[str], columns: Sequence[str] = IMPUTE_COLUMNS, k: int = 5,
              grow: float = 4.0, max_rounds: int = 16) -> DataFrame:
    """``(key..., col, value)`` for every missing cell of ``columns``: its imputed value."""
    spark = df.sparkSession
    key = list(key)
    columns = list(columns)
    p = len(columns)
    stats = df.agg(*[F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(columns)],
                   *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(columns)],
                   *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(columns)],
                   *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)]).first()
    present = [i for i in range(p) if stats[f"lo_{i}"] is not None]
    pivots = sorted(present, key=lambda i: -(stats[f"sd_{i}"] or 0.0))
    spread = max([stats[f"hi_{i}"] - stats[f"lo_{i}"] for i in present] or [0.0])

    # Null pattern over the pivots: bit t set when pivot t is missing.
    gap = sum((F.when(F.get(F.col("x"), j).isNull(), F.lit(1 << t)).otherwise(F.lit(0))
               for t, j in enumerate(pivots)), F.lit(0)).cast("long")
    rows = cut_lineage(df.select(*key, _vector(columns).alias("x"))
                         .withColumn("_id", F.monotonically_increasing_id()).withColumn("gm", gap))
    missing = F.filter(F.sequence(F.lit(0), F.lit(p - 1)), lambda i: F.get(F.col("x"), i).isNull())
    recipients = cut_lineage(rows.withColumn("_miss", missing).filter(F.size("_miss") > 0))
    # Distinct null patterns are few (bounded by 2^pivots, in practice by the data's gap shapes).
    row_masks = [r.gm for r in rows.select("gm").distinct().collect()]
    rec_masks = [r.gm for r in recipients.select("gm").distinct().collect()]

    levels = []
    for t, j in enumerate(pivots):
        earlier = (1 << t) - 1
        bit = 1 << t
        reqs = {earlier & ~g for g in rec_masks if not g & bit}
        sms = {g & earlier for g in row_masks if not g & bit}
        compat = [(rq, sm) for rq in reqs for sm in sms if sm & rq == rq]
        if compat:
            levels.append((t, j, earlier, compat))

    radius = max((stats[f"sd_{pivots[0]}"] or 1.0) / 16.0, 1e-9) if pivots else 1.0
    done_parts = []
    pending = recipients
    for _ in range(max_rounds):
        final_round = radius > spread
        pairs = None
        for t, j, earlier, compat in levels:
            bit = 1 << t
            comp = spark.createDataFrame(compat, "_req long, _sm long")
            # A recipient pairs only with donors whose gaps cover the earlier pivots it has, so
            # this pivot is the first one the pair shares and the band bound holds.
            rb = (pending.filter((F.col("gm").bitwiseAND(F.lit(bit))) == 0)
                  .withColumn("_req", F.lit(earlier).bitwiseAND(F.bitwise_not(F.col("gm"))))
                  .join(F.broadcast(comp), "_req")
                  .select(F.col("_id").alias("rid"), F.col("x").alias("xr"), "_miss", "_sm",
                          F.explode(F.sequence(F.floor(F.get("x", j) / radius) - 1,
                                               F.floor(F.get("x", j) / radius) + 1)).alias("_b")))
            sb = (rows.filter((F.col("gm").bitwiseAND(F.lit(bit))) == 0)
                  .select(F.col("_id").alias("sid"), *[F.col(c).alias(f"s_{c}") for c in key],
                          F.col("x").alias("xs"), F.col("gm").bitwiseAND(F.lit(earlier)).alias("_sm"),
                          F.floor(F.get("x", j) / radius).alias("_b")))
            cand = rb.join(sb, ["_sm", "_b"]).drop("_sm", "_b")
            pairs = cand if pairs is None else pairs.unionByName(cand)
        if pairs is None:
            break
        pairs = pairs.filter(F.col("rid") != F.col("sid"))
        d, _ = _distance(F.col("xr"), F.col("xs"), p)
        scored = pairs.withColumn("d", d).filter(F.col("d").isNotNull())
        cells = scored.select("rid", *[f"s_{c}" for c in key], "d", "xs", F.explode("_miss").alias("ci"))
        cells = cells.withColumn("v", F.get(F.col("xs"), F.col("ci"))).filter(F.col("v").isNotNull())
        w = Window.partitionBy("rid", "ci").orderBy("d", *[f"s_{c}" for c in key])
        top = cells.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
        agg = top.groupBy("rid", "ci").agg(
            F.count(F.lit(1)).alias("n"), F.max("d").alias("dk"),
            F.count_if(F.col("d") == 0).alias("zeros"),
            F.avg(F.when(F.col("d") == 0, F.col("v"))).alias("zero_mean"),
            F.try_divide(F.sum(F.try_divide(F.col("v"), F.col("d"))),
                         F.sum(F.try_divide(F.lit(1.0), F.col("d")))).alias("weighted"))
        agg = agg.withColumn("value", F.when(F.col("zeros") > 0, F.col("zero_mean")).otherwise(F.col("weighted")))
        cells_all = pending.select(F.col("_id").alias("rid"), F.explode("_miss").alias("ci"))
        # Checkpoints between rounds keep each round's plan short (and survive executor loss).
        status = cut_lineage(cells_all.join(agg, ["rid", "ci"], "left"))
        ok = (F.col("n") == k) & (F.col("dk") <= F.lit(radius))
        if final_round:
            done_parts.append(status.select("rid", "ci", "value"))
            pending = None
            break
        done_parts.append(status.filter(ok).select("rid", "ci", "value"))
        open_cells = (status.filter(~F.coalesce(ok, F.lit(False)))
                            .groupBy("rid").agg(F.collect_list("ci").alias("_miss")))
        pending = cut_lineage(recipients.drop("_miss").join(open_cells.withColumnRenamed("rid", "_id"), "_id"))
        if pending.count() == 0:
            pending = None
            break
        radius *= grow
    if pending is not None:
        raise RuntimeError("nearest-neighbour search did not finish within the round limit")

    means = spark.createDataFrame([(i, stats[f"mean_{i}"]) for i in range(p)], "ci int, col_mean double")
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "ci int, col string")
    ids = rows.select(F.col("_id").alias("rid"), *key)
    if not done_parts:
        return ids.select(*key).withColumn("col", F.lit(None).cast("string")).withColumn(
            "value", F.lit(None).cast("double")).limit(0)
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return cut_lineage(result.join(F.broadcast(means), "ci").join(F.broadcast(names), "ci").join(ids, "rid")
                             .select(*key, "col", F.coalesce("value", "col_mean").alias("value")))


def apply_cells(df: DataFrame, cells: DataFrame, key: Sequence[str], columns: Sequence[str] = IMPUTE_COLUMNS) -> DataFrame:
    """Replace each imputed cell in the panel (one pivot of the cell table per row)."""
    wide = cells.groupBy(*key).pivot("col", list(columns)).agg(F.first("value"))
    wide = wide.select(*key, *[F.col(c).alias(f"_imp_{c}") for c in columns])
    joined = df.join(wide, list(key), "left")
    # Means of a 0/1 column are rounded to it.
    whole = {c: F.round(f"_imp_{c}") if dict(df.dtypes)[c] in ("int", "bigint") else F.col(f"_imp_{c}") for c in columns}
    fills = {c: F.coalesce(F.col(c), whole[c].cast(df.schema[c].dataType)) for c in columns}
    return joined.withColumns(fills).drop(*[f"_imp_{c}" for c in columns])


def knn_impute_panel(df: DataFrame, key: Sequence[str] = ("station_id", "ts"),
                     columns: Sequence[str] = IMPUTE_COLUMNS, k: int = 5) -> DataFrame:
    cells = knn_cells(df, key, columns, k)
    return apply_cells(df, cells, key, columns)


@dataclass
class _Donors:
    """Rows to take values from, with the parts of the distance estimate that are the same for every row with gaps."""

    x: np.ndarray
    present: np.ndarray
    ids: np.ndarray
    rows: np.ndarray

    def __post_init__(self):
        have = self.present[self.rows]
        self.middle = self.x[self.rows].sum(0) / np.maximum(have.sum(0), 1)
        theirs = np.where(have, self.x[self.rows] - self.middle, 0.0)
        self.longest = (theirs**2).sum(1).max()
        self.have, self.sides = have.T.astype(float), np.hstack([have, theirs**2, theirs]).T
        self.by_id = np.argsort(self.ids[self.rows])

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``ids`` are donors themselves, and at which place."""
        at = self.by_id[np.minimum(np.searchsorted(self.ids[self.rows], ids, sorter=self.by_id), len(self.rows) - 1)]
        own = np.flatnonzero(self.ids[self.rows[at]] == ids)
        return own, at[own]

    def nearest(self, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each of ``rows`` about ``size`` of its nearest donors in order, their distances, and up to which distance none is left out.

        One matrix product estimates all distances; those of the donors picked by it are then worked out exactly. A donor
        that is the row itself or shares no column with it has the number -1.
        """
        x, present, ids, donors, width = self.x, self.present, self.ids, self.rows, self.x.shape[1]
        picked, limit = np.broadcast_to(np.arange(len(donors)), (len(rows), len(donors))), np.full(len(rows), np.inf)
        ours = np.where(present[rows], x[rows] - self.middle, 0.0)
        longest = max((ours**2).sum(1).max(), self.longest)
        if size < len(donors) and np.isfinite(longest):
            has = present[rows].astype(float)
            shared = has @ self.have
            rough = np.hstack([ours**2, has, -2 * ours]) @ self.sides
            apart = shared == 0
            np.maximum(shared, 1, out=shared)
            rough *= np.divide(width, shared, out=shared)
            rough[apart] = np.inf
            rough[self.places(ids[rows])] = np.inf
            picked = np.argpartition(rough, size, axis=1)[:, : size + 1]
            # What the estimate may be off by, and the rounding of distances.
            limit = np.sqrt(np.maximum(np.take_along_axis(rough, picked[:, size:], 1)[:, 0] - 1e-13 * width * longest, 0)) - 2e-6
            picked = np.sort(picked[:, :size], axis=1)
        near = donors[picked]
        both = present[near] & present[rows][:, None]
        shared = both.sum(2)
        apart = np.sqrt(width / np.maximum(shared, 1) * np.where(both, (x[near] - x[rows][:, None]) ** 2, 0.0).sum(2))
        near = np.where((shared > 0) & (ids[near] != ids[rows][:, None]), near, -1)
        order = np.argsort(np.round(apart, 6), axis=1, kind="stable")
        return np.take_along_axis(near, order, 1), np.take_along_axis(apart, order, 1), limit


def _near_cells(table: pa.Table, key: Sequence[str], k: int, shortlist: int = 24, pairs: int = 1 << 20) -> pa.Table:
    """For every gap of the rows marked ``has_gap``, its ``k`` nearest rows among the others of the table.

    A gap that the row's ``shortlist`` can't settle is tried again among the donors that have its column, with a longer one.
    """
    table = table.sort_by([(c, "ascending") for c in key])
    raw = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    ids, has_gap = table.column("_row").to_numpy(), table.column("has_gap").to_numpy()
    present, x = ~np.isnan(raw), np.nan_to_num(raw, posinf=np.inf, neginf=-np.inf)
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    work = [(np.flatnonzero(has_gap), np.flatnonzero(~has_gap), range(raw.shape[1]), shortlist)]
    while work:
        rows, donors, columns, size = work.pop()
        if not len(rows) or not len(donors):
            continue
        search = _Donors(x, present, ids, donors)
        step = max(1, pairs // max(len(donors), min(size, len(donors)) * raw.shape[1]))
        unsettled: dict[int, list[np.ndarray]] = {c: [] for c in columns}
        for part in (rows[i : i + step] for i in range(0, len(rows), step)):
            near, apart, limit = search.nearest(part, size)
            for c in columns:
                mine = np.flatnonzero(~present[part, c])
                usable = (near[mine] >= 0) & present[near[mine], c]
                taken = usable & (usable.cumsum(1) <= k)
                settled = np.isinf(limit[mine]) | ((taken.sum(1) == k) & (np.where(taken, apart[mine], 0).max(1, initial=0) <= limit[mine]))
                unsettled[c].append(part[mine[~settled]])
                row, place = np.nonzero(taken & settled[:, None])
                found.append((part[mine[row]], np.full(len(row), c), near[mine[row], place], apart[mine[row], place]))
        work += [(np.concatenate(left), donors[present[donors, c]], [c], size * 4) for c, left in unsettled.items()]
    of, c, donor, apart = (np.concatenate(a) for a in zip(*found))
    # One row for each gap, with its neighbours as a list.
    order = np.lexsort((c, of))
    of, c, donor, apart = of[order], c[order], donor[order], apart[order]
    first = np.flatnonzero(np.diff(of, prepend=-1) | np.diff(c, prepend=-1))
    near = {f"d_{n}": table.column(n).take(pa.array(donor)).combine_chunks() for n in key} | {"apart": pa.array(apart), "v": pa.array(x[donor, c])}
    lists = pa.ListArray.from_arrays(pa.array([*first, len(of)], pa.int32()), pa.StructArray.from_arrays(list(near.values()), list(near)))
    return pa.table({"_row": pa.array(ids[of[first]], pa.int64()), "ci": pa.array(c[first], pa.int32()), "near": lists})


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _mean(values: Column) -> Column:
    return _total(values) / F.size(values)


def knn_cells_in_blocks(df: DataFrame, key: Sequence[str], block: Sequence[str], columns: Sequence[str] = IMPUTE_COLUMNS,
                        k: int = 5, tile: int = 4096) -> DataFrame:
    """``(key..., col, value)`` for every missing cell, from the nearest rows with the same values in ``block``.

    Distances count to six decimals, and equal ones go by key. A cell that no row of the block can serve takes
    the column's mean in the block, or in the table; a column without any value is left out. Rows of a large
    block are dealt to tiles, each task compares two tiles, and the nearest of all tiles are merged.
    """
    key, columns = list(key), list(columns)
    spark = df.sparkSession
    name = F.concat_ws("\x1f", *(F.coalesce(F.col(b).cast("string"), F.lit("\x00")) for b in block))
    rows = cut_lineage(df.select(*key, name.alias("_block"), _vector(columns).alias("x"), F.monotonically_increasing_id().alias("_row")))
    sums = [F.avg(F.get("x", F.lit(i))).alias(f"m{i}") for i in range(len(columns))]
    blocks = cut_lineage(rows.groupBy("_block").agg(F.ceil(F.count("*") / tile).alias("tiles"), F.array(*sums).alias("means")))
    whole = rows.agg(*sums).first()

    sized = rows.join(blocks.select("_block", "tiles"), "_block").withColumn("own", F.pmod(F.xxhash64("_row"), "tiles"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    picked = ["_block", "_row", *key, "x"]
    gaps = F.filter(F.sequence(F.lit(0), F.lit(len(columns) - 1)), lambda i: F.get("x", i).isNull())
    with_gaps = sized.where(F.size(gaps) > 0).select(*picked, F.col("own").alias("row_tile"), every.alias("donor_tile"), F.lit(True).alias("has_gap"))
    donors = sized.select(*picked, every.alias("row_tile"), F.col("own").alias("donor_tile"), F.lit(False).alias("has_gap"))
    types = dict(df.dtypes)
    neighbour = ", ".join([*(f"`d_{c}`: {types[c]}" for c in key), "apart: double, v: double"])
    schema = f"_row long, ci int, near array<struct<{neighbour}>>"
    pairs = with_gaps.unionByName(donors).groupBy("_block", "row_tile", "donor_tile").applyInArrow(lambda t: _near_cells(t, key, k), schema)

    ranked = F.transform(F.flatten(F.collect_list("near")), lambda n: F.struct(F.round(n["apart"], 6).alias("r"), *(n[f"d_{c}"] for c in key), n["apart"], n["v"]))
    near = F.slice(F.array_sort(ranked), 1, k)
    cells = pairs.groupBy("_row", "ci").agg(near.alias("near"))
    same = F.filter("near", lambda n: n["apart"] == 0)
    weighted = _total(F.transform("near", lambda n: n["v"] / n["apart"])) / _total(F.transform("near", lambda n: 1 / n["apart"]))
    cells = cells.select("_row", "ci", F.when(F.size(same) > 0, _mean(same["v"])).otherwise(weighted).alias("value"))

    names = spark.createDataFrame([(i, c, whole[f"m{i}"]) for i, c in enumerate(columns)], "ci int, col string, mean double")
    wanted = rows.select("_row", "_block", *key, F.explode(gaps).alias("ci")).join(F.broadcast(names), "ci").join(blocks.select("_block", "means"), "_block")
    filled = wanted.join(cells, ["_row", "ci"], "left")
    return filled.select(*key, "col", F.coalesce("value", F.get("means", "ci"), "mean").alias("value")).where("value is not null")
