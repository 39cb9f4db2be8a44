"""Near-duplicate vectors by search on a pruned neighbour graph.

1. Vectors are dealt to clusters, each also to its second nearest, and clusters to shards of bounded size.
2. Each shard builds a graph by robust pruning: of a vector's near neighbours one stays unless a kept one is
   clearly nearer to it, so few edges lead everywhere. The lists a vector got in its shards are united.
3. Every vector is searched for in the shards of its nearest clusters: greedily from their medoids, then over
   all graph neighbours as long as they are in range. Only exact cosines in double precision count as links.
4. A sample of vectors is compared with all others; while too small a share of a vector's links was found on
   average, more clusters are searched, from more starts. Large groups are averaged apart, so they do not hide what others miss.

The search returns numbers of links and enough links to hold components together, never all pairs of a group.

Vectors that are null, zero, of another length than most, or hold null or non-finite components link with
nothing; neither do those without an id. Rows of equal id are one vector and get the same result. Other
columns take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import read_table, stored
from smogcast.llm.components import connected_components

THRESHOLD = 0.9
SHARD = 1500
#: Vectors that the cluster centres are fitted on, and the most centres.
FIT_VECTORS = 10_000
CENTRES = 1000
#: Vectors of each kind compared with all others to measure recall, and the recall to reach.
AUDITED = 400
RECALL = 0.98
EDGES = 24
#: Nearest clusters in which a vector is searched for at first.
REACH = 5
#: Rows of a shard that a search can start from at first.
STARTS = 16
NEAR = 64


def _units(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, unit``: the usable vectors, scaled to length one, as packed doubles."""
    ok = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(ok).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("v"))
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
                v = v / np.maximum(np.abs(v).max(1, keepdims=True), 1e-300)  # so that squares neither overflow nor vanish
                norm = np.sqrt((v * v).sum(1))
                keep = norm > 0
                units = [x.tobytes() for x in v[keep] / norm[keep, None]]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(keep)), pa.array(units, pa.binary())], names=["vec_id", "unit"])

    return usable.where(F.size("v") == (length["n"] if length and length["n"] else -1)).mapInArrow(scale, "vec_id long, unit binary")


def _centres(units: DataFrame, n: int) -> np.ndarray:
    """Cluster centres by k-means on a bounded sample, drawn by a hash of the id."""
    sample = _units(units.orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).toArrow().column("unit").combine_chunks())
    k = min(CENTRES, len(sample), max(1, -(-n // SHARD)))
    centres = sample[:k].copy()
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centres)
    return centres


def _nearest_clusters(units: DataFrame, centres: np.ndarray, n: int) -> DataFrame:
    """Each vector with its ``n`` nearest clusters by ``place``, nearest first."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_units(batch.column("unit")) @ centres.T), axis=1)[:, :n].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order.tolist(), pa.list_(pa.int32()))], names=["vec_id", "unit", "near"])

    placed = units.mapInArrow(near, "vec_id long, unit binary, near array<int>")
    return placed.select("vec_id", "unit", F.posexplode("near").alias("place", "cluster"))


def prune_neighbours(x: np.ndarray, slack: float = 1.2, seed: int = 3) -> np.ndarray:
    """Positions of up to ``EDGES`` graph neighbours of every row of ``x``; -1 fills up.

    Candidates are the nearest rows and some far ones by chance, which become the long edges.
    """
    n = len(x)
    apart = np.maximum(1 - x @ x.T, 0).astype(np.float32)
    np.fill_diagonal(apart, np.inf)
    k = min(NEAR, n - 1)
    far = np.random.default_rng(seed).integers(0, n, (n, min(16, n - 1)))
    candidates = np.concatenate([np.argpartition(apart, k - 1, axis=1)[:, :k], far], axis=1) if k > 0 else np.zeros((n, 0), int)
    rows = np.arange(n)
    distance = apart[rows[:, None], candidates]
    edges = np.full((n, EDGES), -1)
    for i in range(EDGES if candidates.shape[1] else 0):
        best = distance.argmin(1)
        picked, d = candidates[rows, best], distance[rows, best]
        edges[:, i] = np.where(np.isfinite(d), picked, -1)
        distance[(slack * apart[picked[:, None], candidates] <= distance) | (candidates == picked[:, None])] = np.inf
    return edges


def _build(shard: pa.Table) -> pa.Table:
    ids = shard.column("vec_id").to_numpy()
    edges = prune_neighbours(_units(shard.column("unit").combine_chunks()))
    a, i = np.nonzero(edges >= 0)
    b = edges[a, i]
    return pa.table({"vec_id": np.r_[ids[a], ids[b]], "neighbour": np.r_[ids[b], ids[a]]})


def range_search(queries: np.ndarray, x: np.ndarray, edges: np.ndarray, threshold: float, n_starts: int | None = STARTS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of ``x``) in range: greedy from the medoids, then on through neighbours in range.

    Without ``n_starts`` every row is a start.
    """
    starts = np.unique([(x @ m).argmax() for m in (x.mean(0), *x[:: max(1, len(x) // n_starts)])]) if n_starts else np.arange(len(x))
    at = starts[(queries @ x[starts].T).argmax(1)]
    best = np.einsum("ij,ij->i", queries, x[at])
    going = np.arange(len(queries))
    seen = np.zeros((len(queries), len(x)), bool)
    seen[going, at] = True
    found = [(going, at)]
    while len(going):
        around = edges[at[going]]
        closeness = np.einsum("ij,ikj->ik", queries[going], x[around])
        pick = closeness.argmax(1)
        top = closeness[np.arange(len(going)), pick]
        better = top > best[going] + 1e-12
        at[going[better]], best[going[better]] = around[better, pick[better]], top[better]
        q, k = np.nonzero(closeness >= threshold)
        fresh = ~seen[going[q], around[q, k]]
        found.append((going[q][fresh], around[q, k][fresh]))
        seen[going[q], around[q, k]] = True
        going = going[better]
    a, b = (np.concatenate(c) for c in zip(*found))
    inside = np.einsum("ij,ij->i", queries[a], x[b]) >= threshold
    a, b = np.divmod(np.unique(a[inside] * len(x) + b[inside]), len(x))
    links = [(a, b)]
    while len(a):
        new = []
        for i in range(0, len(a), 50_000):
            q, v = np.repeat(a[i : i + 50_000], edges.shape[1]), edges[b[i : i + 50_000]].ravel()
            fresh = ~seen[q, v]
            q, v = np.divmod(np.unique(q[fresh] * len(x) + v[fresh]), len(x))
            seen[q, v] = True
            inside = np.einsum("ij,ij->i", queries[q], x[v]) >= threshold
            new.append((q[inside], v[inside]))
        a, b = (np.concatenate(c) for c in zip(*new))
        links.append((a, b))
    return tuple(np.concatenate(c) for c in zip(*links))


def _search(threshold: float, n_starts: int | None):
    def search(group: pa.Table) -> pa.Table:
        """Numbers of links by query (``b`` null), and a star of links for each component found here."""
        role = group.column("edges").is_valid().to_numpy()
        ids, units = group.column("vec_id").to_numpy(), _units(group.column("unit").combine_chunks())
        home = group.column("home").to_numpy()[role]
        there, x, asked, queries = ids[role], units[role], ids[~role], units[~role]
        if not len(there) or not len(asked):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        order = np.argsort(there)
        lists = [np.array(e, np.int64) for e in group.column("edges").filter(pa.array(role)).to_pylist()]
        edges = np.repeat(np.arange(len(there))[:, None], max(1, *(len(e) for e in lists)), axis=1)
        for i, e in enumerate(lists):
            at = order[np.minimum(np.searchsorted(there, e, sorter=order), len(there) - 1)]
            at = at[there[at] == e]
            edges[i, : len(at)] = at
        q, v = range_search(queries, x, edges, threshold, n_starts)
        # Only a vector's home shard counts it, so none counts twice.
        keep = home[v] & (asked[q] != there[v])
        q, v = q[keep], v[keep]
        n = np.bincount(q, minlength=len(asked))
        label_q, label_v = asked.copy(), there.copy()
        while len(q):
            before = label_q.sum(dtype=object), label_v.sum(dtype=object)
            np.minimum.at(label_q, q, label_v[v])
            np.minimum.at(label_v, v, label_q[q])
            if before == (label_q.sum(dtype=object), label_v.sum(dtype=object)):
                break
        a, b = np.r_[asked, there], np.r_[label_q, label_v]
        tied = a != b
        none = pa.nulls(int((n > 0).sum()), pa.int64())
        return pa.table({
            "a": np.r_[asked[n > 0], a[tied]], "b": pa.chunked_array([none, pa.array(b[tied], pa.int64())]), "n": np.r_[n[n > 0], np.zeros(tied.sum(), np.int64)],
        })

    return search


def _recall(units: DataFrame, counts: DataFrame, component: DataFrame, total: int, threshold: float) -> float:
    """Mean share of its links that was found for a vector that has any: in large groups or in the rest, whichever is lower.

    ``AUDITED`` vectors each are drawn from the large groups, from the others with links and from those without.
    """
    sizes = component.groupBy("component").count().where(F.col("count") > max(AUDITED, total // 100))
    large = [row["component"] for row in sizes.collect()]  # at most a hundred
    kind = F.when(F.col("component").isin(large), 0).when(F.col("n_links") > 0, 1).otherwise(2)
    kinds = units.select("vec_id").join(counts, "vec_id", "left").join(component, "vec_id", "left")
    kinds = stored(kinds.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("found"), kind.alias("kind")), "audit")
    there = dict(kinds.groupBy("kind").count().collect())
    drawn = [kinds.where(F.col("kind") == k).orderBy(F.xxhash64("vec_id")).limit(AUDITED) for k in there]
    sample = units.join(F.broadcast(reduce(DataFrame.unionByName, drawn)), "vec_id").select("unit", "found", "kind").toArrow()
    x = _units(sample.column("unit").combine_chunks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(x), np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                n += (_units(batch.column("unit").slice(i, 1000)) @ x.T >= threshold).sum(0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(x)), "n": n})

    links = np.zeros(len(x), np.int64)
    for i, n in units.select("unit").mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n")).collect():
        links[i] = n - 1  # without the vector itself
    found, kind = sample.column("found").to_numpy(), sample.column("kind").to_numpy()
    weight = np.array([there[k] for k in kind]) / np.bincount(kind)[kind]
    shares = np.minimum(found / np.maximum(links, 1), 1)
    parts = [(links > 0) & (kind == 0), (links > 0) & (kind > 0)]
    return min((float(np.average(shares[p], weights=weight[p])) for p in parts if p.any()), default=1.0)


def _parts(placed: DataFrame, centres: np.ndarray, most: int) -> Column:
    """Into how many parts of about ``most`` rows at most the rows of a ``cluster`` go."""
    sizes = dict(placed.groupBy("cluster").count().collect())
    return F.create_map(*(F.lit(x) for c in range(len(centres)) for x in (c, -(-sizes.get(c, 1) // most))))[F.col("cluster")].cast("int")


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``."""
    units = stored(unit_vectors(vectors), "unit-vectors")
    total = units.count()
    results = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    if total < 2:
        return results.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = _centres(units, total)
    placed = stored(_nearest_clusters(units, centres, 2), "placed-vectors")
    parts = _parts(placed, centres, 2 * SHARD)
    shard = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    shard = stored(shard.withColumn("home", F.col("place") == 0).drop("place"), "shards")
    edges = shard.groupBy("cluster", "part").applyInArrow(_build, "vec_id long, neighbour long")
    graph = stored(edges.groupBy("vec_id").agg(F.collect_set("neighbour").alias("edges")), "graph")
    nodes = shard.join(graph, "vec_id", "left").withColumn("edges", F.coalesce("edges", F.array().cast("array<long>")))
    reach, n_starts = REACH, STARTS
    while True:
        if reach >= len(centres):
            n_starts = None
        asked = _nearest_clusters(units, centres, reach)
        # The queries of a large cluster are dealt into groups, each with its own copy of the shard.
        groups = _parts(asked, centres, SHARD)
        nodes_ = nodes.withColumn("group", F.explode(F.sequence(F.lit(0), groups - 1)))
        asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), groups).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        asked = asked.select("vec_id", "unit", "cluster", "part", F.lit(False).alias("home"), "group", F.lit(None).cast("array<long>").alias("edges"))
        found = stored(nodes_.select(*asked.columns).unionByName(asked).groupBy("cluster", "part", "group").applyInArrow(_search(threshold, n_starts), "a long, b long, n long"), "vector-links")
        counts = found.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
        component = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "vec_id")
        if reach >= len(centres) or _recall(units, counts, component, total, threshold) >= RECALL:
            break
        reach, n_starts = min(2 * reach, len(centres)), 4 * n_starts
    placed = results.join(counts, "vec_id", "left").join(component, "vec_id", "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among the embeddings: direct links, group, and whether the vector stays."""
    return link_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
