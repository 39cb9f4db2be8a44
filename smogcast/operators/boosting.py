"""Gradient-boosted regression trees for training tables of any size.

Boosting adds hundreds of trees one after another, and a pass over a distributed table for every level of
every tree would spend most of its time waiting. So the rows are dealt at random to shards of bounded size,
each shard boosts its own ensemble in one task, and a prediction is the mean over the shards. A fitted model
is a table with one row per tree node: gains by feature are plain aggregates over it, and running sums over
the rounds give the error after each round in one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.session import state_dir

# Rows that one task learns from, and the most shards; beyond both, a seeded sample of the rows is learned from.
SHARD_ROWS = 25_000
MAX_SHARDS = 12
NODES_AT_ONCE = 16
NODES = ("shard int, round int, node int, feature int, threshold double, below int, value double, gain double, rows long")


@dataclass(frozen=True)
class Settings:
    """``min_leaf`` and ``min_gain``: rows in a leaf and squared error a split must save; ``bins``: cut points per feature, plus one."""

    rounds: int = 500
    depth: int = 8
    rate: float = 0.05
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    min_leaf: float = 20
    min_gain: float = 0.0
    bins: int = 64
    seed: int = 42


def feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """The features by name, in single precision; missing and non-finite values count as 0."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    values = [F.col(f"`{f}`").cast("float") for f in features]
    return F.array(*(F.when(F.abs(v) < float("inf"), v).otherwise(F.lit(0.0).cast("float")) for v in values))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    arrays = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([a.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for a in arrays] or [np.zeros((0, width), np.float32)])


def _sums(binned: np.ndarray, node: np.ndarray, residual: np.ndarray, nodes: int, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the residual by node, column and bin; ``binned`` has one line per column.

    One column at a time, so that the sums being added to stay in the processor's cache.
    """
    n, g = np.empty((nodes, len(binned), bins), np.int64), np.empty((nodes, len(binned), bins))
    first = node * bins
    for i, column in enumerate(binned):
        cell = first + column
        n[:, i] = np.bincount(cell, minlength=nodes * bins).reshape(nodes, bins)
        g[:, i] = np.bincount(cell, residual, nodes * bins).reshape(nodes, bins)
    return n, g


def _best_splits(n: np.ndarray, g: np.ndarray, s: Settings) -> tuple[np.ndarray, ...]:
    """Each node's best cut as column and bin in one number, the squared error it saves, and the sum and count of the rows below it."""
    nodes, width, _ = n.shape
    n, g = n.cumsum(2), g.cumsum(2)
    n_all, g_all = n[:, 0, -1], g[:, 0, -1]
    least = max(s.min_leaf, 1)
    allowed = np.flatnonzero((n >= least) & (n <= (n_all - least)[:, None, None]))
    of = allowed // (width * s.bins)
    n, g = n.ravel(), g.ravel()
    n_low, g_low = n[allowed], g[allowed]
    saved = np.full((nodes, width * s.bins), -np.inf)
    saved.ravel()[allowed] = g_low * g_low / n_low + (g_all[of] - g_low) ** 2 / (n_all[of] - n_low) - (g_all**2 / n_all)[of]
    best = saved.argmax(1)
    at = np.arange(nodes) * (width * s.bins) + best
    return best, saved.ravel()[at], g[at], n[at]


def grow_tree(binned: np.ndarray, residual: np.ndarray, rows: np.ndarray, columns: np.ndarray, s: Settings) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """One tree fitted to ``residual`` on some rows and columns, and the leaf of every row.

    All nodes of a level are split together. ``below`` is the first child of a node; the second one follows it.
    """
    total, count = [residual[rows].sum()], [len(rows)]
    feature, cut, below, gain = [-1], [0], [0], [0.0]
    leaf, open_nodes = np.zeros(len(binned), np.int64), np.array([0])
    picked, values = np.ascontiguousarray(binned[rows].T[columns]), residual[rows]
    for _ in range(s.depth):
        number = np.full(len(total), -1)
        number[open_nodes] = np.arange(len(open_nodes))
        of = number[leaf[rows]]
        inside = of >= 0
        if not inside.any():
            break
        if not inside.all():
            # Rows in finished leaves are of no more use.
            rows, picked, values, of = rows[inside], picked[:, inside], values[inside], of[inside]
        n, g = _sums(picked, of, values, len(open_nodes), s.bins)
        # A few nodes at a time, for the cache as well.
        found = [_best_splits(n[i : i + NODES_AT_ONCE], g[i : i + NODES_AT_ONCE], s) for i in range(0, len(open_nodes), NODES_AT_ONCE)]
        best, most, g_below, n_below = (np.concatenate(part) for part in zip(*found))
        split = np.flatnonzero(most > max(s.min_gain, 1e-9))
        children = []
        for i in split:
            node, (c, b) = open_nodes[i], divmod(int(best[i]), s.bins)
            feature[node], cut[node], below[node], gain[node] = int(columns[c]), b, len(total), float(most[i])
            children += [len(total), len(total) + 1]
            total += [g_below[i], total[node] - g_below[i]]
            count += [int(n_below[i]), count[node] - int(n_below[i])]
            feature += [-1, -1]
            cut += [0, 0]
            below += [0, 0]
            gain += [0.0, 0.0]
        if not children:
            break
        # Only nodes split just now have children that no row is in yet.
        parted = np.zeros(len(total), bool)
        parted[open_nodes[split]] = True
        at = np.flatnonzero(parted[leaf])
        mine = leaf[at]
        leaf[at] = np.array(below)[mine] + (binned[at, np.array(feature)[mine]] > np.array(cut)[mine])
        open_nodes = np.array([c for c in children if count[c] >= 2 * s.min_leaf], int)
    value = s.rate * np.array(total) / np.maximum(count, 1)
    tree = {"feature": np.array(feature), "cut": np.array(cut), "below": np.array(below), "value": value, "gain": np.array(gain), "rows": np.array(count)}
    return tree, leaf


def _boost(shard: int, x: np.ndarray, y: np.ndarray, cuts: list[np.ndarray], s: Settings, done: "Ensemble | None") -> pa.Table:
    """Trees of one shard's next rounds; those of earlier rounds only give the residuals to go on from."""
    binned = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], 1).astype(np.uint8)
    first = 0 if done is None else done.rounds
    parts = []
    if done is None:
        # The mean counts as round 0.
        residual = y - y.mean()
        parts.append({"round": [0], "node": [0], "feature": [-1], "threshold": [0.0], "below": [0], "value": [y.mean()], "gain": [0.0], "rows": [len(y)]})
    else:
        residual = y - done.only(shard).predict(x)
    n_rows, n_columns = (max(1, round(part * whole)) for part, whole in ((s.row_fraction, len(y)), (s.column_fraction, len(cuts))))
    for r in range(first + 1, first + s.rounds + 1):
        draw = np.random.default_rng((s.seed, shard, r))
        rows = np.sort(draw.permutation(len(y))[:n_rows])
        tree, leaf = grow_tree(binned, residual, rows, np.sort(draw.permutation(len(cuts))[:n_columns]), s)
        residual = residual - tree["value"][leaf]
        threshold = [cuts[f][b] if f >= 0 else 0.0 for f, b in zip(tree["feature"], tree.pop("cut"))]
        parts.append(tree | {"threshold": threshold, "round": np.full(len(leaf := tree["feature"]), r), "node": np.arange(len(leaf))})
    names = [field.split()[0] for field in NODES.split(", ")][1:]
    columns = {k: np.concatenate([p[k] for p in parts]) for k in names}
    types = {"threshold": pa.float64(), "value": pa.float64(), "gain": pa.float64(), "rows": pa.int64()}
    return pa.table({"shard": pa.array(np.full(len(columns["round"]), shard), pa.int32())}
                    | {k: pa.array(v, types.get(k, pa.int32())) for k, v in columns.items()})


class Ensemble:
    """The trees as arrays, for scoring.

    All trees share few cuts, so each row is compared once with every cut, and the answers are kept as one bit per row.
    Which rows reach a node then follows from the bits of its parent and its parent's cut, for 64 rows at a time. The
    turns that a row takes, one bit per level, are the number of its leaf.
    """

    def __init__(self, nodes: dict[str, np.ndarray]):
        order = np.lexsort((nodes["node"], nodes["shard"], nodes["round"]))
        nodes = {k: v[order] for k, v in nodes.items()}
        root = np.flatnonzero(nodes["node"] == 0)
        self.tree_round, self.tree_shard = nodes["round"][root], nodes["shard"][root]
        self.rounds, self.shards = int(self.tree_round.max(initial=0)), len(np.unique(self.tree_shard))
        self.trees = np.arange(len(root))

        is_split = nodes["feature"] >= 0
        feature, threshold = nodes["feature"][is_split].astype(np.int64), nodes["threshold"][is_split].astype(np.float32)
        _, first, number = np.unique(feature << 32 | threshold.view(np.uint32), return_index=True, return_inverse=True)
        self.cuts = list(zip(feature[first].tolist(), threshold[first]))
        cut = np.zeros(len(order), np.int32)
        cut[is_split] = number

        tree = np.repeat(self.trees, np.diff([*root, len(order)]))
        turns = np.zeros(len(order), np.int32)
        # For each level: where each tree's splits start, and of every split its place among the children above it, and its cut.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = root[is_split[root]]
        place = np.zeros(len(at), np.int32)
        while len(at):
            count = np.bincount(tree[at], minlength=len(root))
            start = np.concatenate([[0], count.cumsum()])
            self.levels.append((start, place, cut[at]))
            left, rank = root[tree[at]] + nodes["below"][at], np.arange(len(at)) - start[tree[at]]
            turns[left], turns[left + 1] = turns[at], turns[at] | 1 << len(self.levels) - 1
            children, place = np.concatenate([left, left + 1]), np.concatenate([rank, rank + count[tree[at]]]).astype(np.int32)
            order_below = np.argsort(children)
            order_below = order_below[is_split[children[order_below]]]
            at, place = children[order_below], place[order_below]
        leaves = np.flatnonzero(~is_split)
        self.first_leaf = np.searchsorted(leaves, [*root, len(order)])
        self.turns, self.value = turns[leaves], nodes["value"][leaves]

    def only(self, shard: int) -> "Ensemble":
        part = copy(self)
        part.trees, part.shards = np.flatnonzero(self.tree_shard == shard), 1
        return part

    def steps(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each tree's round with what it adds for every row of ``x``."""
        words = -(-len(x) // 64)
        above, columns = np.zeros((len(self.cuts), words * 8), np.uint8), np.ascontiguousarray(x.T)
        for bits, (feature, threshold) in zip(above, self.cuts):
            bits[: -(-len(x) // 8)] = np.packbits(columns[feature] > threshold, bitorder="little")
        above = above.view(np.uint64)
        most = max((int(np.diff(start).max()) for start, _, _ in self.levels), default=0)
        # Children of two levels in turn, left ones first, and the rows that reach the splits of a level.
        space, reach = np.empty((2, 2 * most, words), np.uint64), np.empty((most, words), np.uint64)
        turned = np.empty((len(self.levels), words), np.uint64)
        for t in self.trees:
            children, depth = np.full((1, words), ~np.uint64(0)), 0
            for start, place, cut in self.levels:
                mine = slice(start[t], start[t + 1])
                n = mine.stop - mine.start
                if not n:
                    break
                # All numbers are in range; "clip" only spares the check.
                here = children.take(place[mine], 0, reach[:n], mode="clip")
                children = space[depth % 2]
                right = above.take(cut[mine], 0, children[n : 2 * n], mode="clip")
                right &= here
                np.bitwise_xor(here, right, out=children[:n])
                np.bitwise_or.reduce(right, 0, out=turned[depth])
                depth += 1
            leaf = np.zeros(words * 64, np.min_scalar_type((1 << depth) - 1))
            for bits in np.unpackbits(turned[:depth].view(np.uint8), axis=1, bitorder="little")[::-1]:
                leaf += leaf
                leaf |= bits
            value, own = np.empty(1 << depth), slice(self.first_leaf[t], self.first_leaf[t + 1])
            value[self.turns[own]] = self.value[own]
            yield int(self.tree_round[t]), value.take(leaf[: len(x)], mode="clip") / self.shards

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        # So many rows at a time mostly stay in the processor's cache, and are enough to outweigh the cost of each call.
        for i in range(0, len(x), 16384):
            for _, added in self.steps(x[i : i + 16384]):
                total[i : i + 16384] += added
        return total

    def squared_errors(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Summed squared error after every round, the mean alone being round 0."""
        error, total, last = np.zeros(self.rounds + 1), np.zeros(len(x)), 0
        for r, added in self.steps(x):
            if r != last:
                error[last], last = ((y - total) ** 2).sum(), r
            total += added
        error[last] = ((y - total) ** 2).sum()
        return error


@dataclass
class BoostedTrees:
    """A fitted model: its table of tree nodes, with features numbered in the order they were given."""

    trees: DataFrame

    @cached_property
    def ensemble(self) -> Ensemble:
        """The node table on the driver; its size is bounded by shards, rounds and depth, not by the rows learned from."""
        table = self.trees.toArrow()
        return Ensemble({c: table.column(c).to_numpy() for c in table.column_names})

    def first_rounds(self, rounds: int) -> "BoostedTrees":
        return BoostedTrees(self.trees.where(F.col("round") <= rounds))

    def predict(self, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
        """``df`` with the prediction in column ``out``."""
        model = df.sparkSession.sparkContext.broadcast(self.ensemble)
        width = len(features)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = pa.array(model.value.predict(_matrix(batch.column("_x"), width)))
                kept = {n: batch.column(n) for n in batch.schema.names if n not in ("_x", out)}
                yield pa.RecordBatch.from_arrays([*kept.values(), values], names=[*kept, out])

        fields = ", ".join(f"`{n}` {t}" for n, t in df.dtypes if n != out)
        return df.withColumn("_x", feature_array(df, features)).mapInArrow(scored, f"{fields}, `{out}` double")

    def errors_by_round(self, df: DataFrame, features: Sequence[str], target: str, group: str) -> DataFrame:
        """``group, round, rmse`` of the model cut off after each round, in one pass over the rows that have a target."""
        model = df.sparkSession.sparkContext.broadcast(self.ensemble)
        width = len(features)
        rows = df.where(F.col(target).isNotNull()).select(F.col(group).alias("part"), F.col(target).cast("double").alias("y"), feature_array(df, features).alias("x"))

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict = {}
            for batch in batches:
                part, x, y = np.array(batch.column("part").to_pylist(), object), _matrix(batch.column("x"), width), batch.column("y").to_numpy()
                for p in set(part):
                    mine = part == p
                    error, n = sums.get(p, (0.0, 0))
                    sums[p] = (error + model.value.squared_errors(x[mine], y[mine]), n + int(mine.sum()))
            for p, (error, n) in sums.items():
                size = len(error)
                yield pa.RecordBatch.from_pydict({"part": pa.array([p] * size, pa.string()), "round": pa.array(range(size), pa.int32()), "sse": error, "n": [n] * size})

        sums = rows.mapInArrow(summed, "part string, round int, sse double, n long").groupBy("part", "round")
        return sums.agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse")).withColumnRenamed("part", group)

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(spark.read.schema(NODES).parquet(path))


@dataclass
class TrainingSet:
    """Rows dealt to shards and the features' cut points, to fit any number of models on."""

    rows: DataFrame
    cuts: list[np.ndarray]
    shards: int

    def fit(self, s: Settings, after: BoostedTrees | None = None) -> BoostedTrees:
        """A model of ``s.rounds`` rounds, or with ``after`` that model with so many rounds added."""
        cuts = [_thinned(c, s.bins) for c in self.cuts]
        done = self.rows.sparkSession.sparkContext.broadcast(after and after.ensemble)

        def boost(table: pa.Table) -> pa.Table:
            # Rows arrive in any order; sorting makes equal data give equal trees.
            table = table.sort_by([("id", "ascending"), ("y", "ascending")])
            x = _matrix(table.column("x"), len(cuts))
            return _boost(table.column("shard")[0].as_py(), x, table.column("y").to_numpy(), cuts, s, done.value)

        folder = state_dir(self.rows.sparkSession, "boosted-trees")
        # A partition for each shard: by hash some tasks would get several shards, and others none.
        alone = self.rows.repartitionById(self.shards, F.col("shard"))
        alone.groupBy("shard").applyInArrow(boost, NODES).write.parquet(f"{folder}/added")
        added = self.rows.sparkSession.read.schema(NODES).parquet(f"{folder}/added")
        return BoostedTrees(added if after is None else after.trees.unionByName(added))


def _thinned(cuts: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` of the cut points, evenly chosen."""
    return cuts if len(cuts) < bins else cuts[np.linspace(0, len(cuts) - 1, bins - 1).round().astype(int)]


def training_set(df: DataFrame, features: Sequence[str], target: str, key: Sequence[str], seed: int = 42, max_bins: int = 128,
                 shard_rows: int = SHARD_ROWS, max_shards: int = MAX_SHARDS) -> TrainingSet:
    """The rows of ``df`` with a target, ready for boosting.

    ``key`` identifies a row; with ``seed`` it decides the shard. A table above ``shard_rows * max_shards``
    rows is sampled down to about that size.
    """
    spark = df.sparkSession
    rows = df.where(F.col(target).isNotNull()).select(
        F.xxhash64(F.lit(seed), *key).alias("id"), F.col(target).cast("double").alias("y"), feature_array(df, features).alias("x"))
    path = state_dir(spark, "training-set")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    n = rows.count()
    if not n:
        raise ValueError("no rows to learn from")
    shards = min(-(-n // shard_rows), max_shards)
    # Sharding takes other bits of the hash than sampling does.
    if n > shard_rows * max_shards:
        rows = rows.where(F.pmod(F.shiftright("id", 32), F.lit(1 << 20)) < int((1 << 20) * shard_rows * max_shards / n))
    dealt = rows.withColumn("shard", F.pmod("id", F.lit(shards)).cast("int"))
    wide = dealt.select(*(F.get("x", F.lit(i)).alias(f"f{i}") for i in range(len(features))))
    points = wide.approxQuantile(wide.columns, [i / max_bins for i in range(1, max_bins)], 1 / (4 * max_bins))
    return TrainingSet(dealt, [np.unique(np.array(p, np.float32)).astype(np.float64) for p in points], shards)


def fit_with_patience(data: TrainingSet, watched: DataFrame, features: Sequence[str], target: str, s: Settings,
                      patience: int = 50, stage: int = 100) -> tuple[BoostedTrees, int]:
    """Boost until ``patience`` rounds in a row bring no lower error on ``watched``; the model ends at the best round.

    Rounds are added in stages, each going on from the trees of the one before, up to ``s.rounds``.
    """
    model, errors = None, [np.inf]
    watched = watched.withColumn("_part", F.lit("watched"))
    for first in range(0, s.rounds, stage):
        model = data.fit(replace(s, rounds=min(stage, s.rounds - first)), after=model)
        curve = {r["round"]: r["rmse"] for r in model.errors_by_round(watched, features, target, "_part").collect()}
        errors = [np.inf, *(curve[r] for r in range(1, first + min(stage, s.rounds - first) + 1))]
        best = stop = 1
        for r in range(1, len(errors)):
            if errors[r] < errors[best]:
                best = r
            if r - best >= patience:
                stop = r
                break
        else:
            continue
        break
    return model.first_rounds(best), best


def split_gains(model: BoostedTrees, features: Sequence[str]) -> DataFrame:
    """``feature, total_gain, mean_gain``: squared error that a feature's splits save, in sum and per split; 0 if unused."""
    spark = model.trees.sparkSession
    used = model.trees.where("feature >= 0").groupBy("feature").agg(F.sum("gain").alias("total_gain"), F.avg("gain").alias("mean_gain"))
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "feature int, name string")
    return names.join(used, "feature", "left").select(
        F.col("name").alias("feature"), F.coalesce("total_gain", F.lit(0.0)).alias("total_gain"), F.coalesce("mean_gain", F.lit(0.0)).alias("mean_gain"))

