"""Similarity join of documents by the Jaccard likeness of their word shingles.

Documents with equal shingle sets are one *node*. Two nodes link if they share three quarters of their
shingles together. To find such pairs without comparing all:

1. **Blocks.** Each node signs with its first shingles in a common order (hashes; shingles that many
   documents sign with come last). Nodes that link have most of their first shingles in common, so they
   meet under at least one; how many are signed keeps the chance of missing a pair below ``MISS``. Short
   documents sign with as many as make a miss impossible.
2. **Count vectors.** Shingles are hashed into ``GROUPS`` groups; a node's group counts are a point. The sum
   of the smaller coordinates of two points bounds the shingles they share, which drops most pairs that
   only have a passage in common before any set is moved.
3. **Verification** of the rest on the full sets.

In a block every node is first compared with one leader, then, if still apart, with a member of the block's
largest component, so thousands of copies cost about as many comparisons as there are nodes. For what that leaves apart, the block's points are packed into the leaves of an R-tree:
points of like total, at most ``LEAF`` or so together, with the largest coordinates as their box. Leaves
whose boxes allow no link are passed over, and so are points of the same component.

A null text is an empty one; documents without words link with nothing. Exactly repeated rows are equal
documents. A null ``doc_id`` never names a component, unless no member has an id. Other columns take no part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.arrays import mix, spans, texts, word_hashes
from smogcast.llm.common import batches_of, read_table, stored
from smogcast.llm.components import connected_components

WORDS = 5
GROUPS = 256
LEAF = 256
MISS = 1e-10
#: Documents that sign with a shingle before it counts as common. Affects cost, not results.
COMMON = 8
#: Size of the tables that mark common shingles and wanted nodes; a full table costs time, not results.
SLOTS = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = texts(column)
    for a, b in spans(offsets):
        words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        with np.errstate(over="ignore"):
            rolled = words.copy()
            for j in range(1, WORDS):
                rolled = rolled[:-1] * _STEP + words[j:] if len(rolled) > 1 else rolled[:0]
            rolled = mix(rolled)
            for i, j in zip(first.tolist(), first[1:].tolist()):
                if j - i >= WORDS:
                    found = np.sort(rolled[i : j - WORDS + 1])
                    yield found[np.concatenate(([True], found[1:] != found[:-1]))]
                elif j > i:
                    whole = np.full(1, j - i, np.uint64)
                    for word in words[i:j]:
                        whole = whole * _STEP + word
                    yield mix(whole)
                else:
                    yield words[:0]


def _node(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def _signed(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles that a node signs with.

    Of two linked sets, at least ``0.75 - 0.25 r`` of the union's rare part is shared, where ``r`` is the
    ratio of common to rare shingles, so each of the first shingles misses with chance ``0.25 (1 + r)``.
    A quarter of the set and one more can never all be missed.
    """
    n = len(found)
    late = common[found & np.uint64(SLOTS - 1)]
    u = int(np.count_nonzero(late))
    enough = n - -(-3 * n // 4) + 1
    missed = 0.25 * (1 + (u + n / 3) / (n - u)) if u < n else 1
    if missed < 0.99:
        enough = min(enough, math.ceil(math.log(MISS) / math.log(missed)))
    return np.concatenate([found[~late], found[late]])[:enough] if u else found[:enough]


def _each_set(docs: DataFrame, make: Callable, names: list[str], types: list[pa.DataType], schema: str) -> DataFrame:
    """Rows that ``make`` yields for each document's id and shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, memory = [], 0, {}
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))):
                for row, size in make(doc_id, found, memory):
                    rows.append(row)
                    held += size
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.mapInArrow(run, schema)


def _signatures(docs: DataFrame, common: np.ndarray) -> DataFrame:
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(common))

    def sign(doc_id, found, memory):
        if len(found):
            if "common" not in memory:
                memory["common"] = np.unpackbits(table.value).astype(bool)
            yield (_node(found), _signed(found, memory["common"]).view(np.int64)), 400

    return _each_set(docs, sign, ["node", "signed"], [pa.binary(), pa.list_(pa.int64())], "node binary, signed array<long>")


def _slots(rows: DataFrame, slot) -> np.ndarray:
    """Table of ``SLOTS`` flags with the slots that occur in ``rows``."""
    flags = np.zeros(SLOTS, bool)
    flags[rows.select(slot.cast("int").alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    return flags


def _points(counts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(counts), np.uint8).reshape(-1, GROUPS)


def _may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the smaller coordinates leave room for enough common shingles; a count of 255 is 255 or more."""
    least = np.minimum(a, b)
    return (7 * least.sum(-1, dtype=np.int64) >= 3 * (size_a + size_b)) | (least.max(-1) == 255)


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose count vectors allow a link."""
    for batch in batches:
        if batch.num_rows:
            a, b = (_points(batch.column(c).to_pylist()) for c in ("counts_a", "counts_b"))
            passed = _may_link(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(passed))


def _search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of points from two leaves of a block that may link and are in different components.

    Two nodes whose signatures before this one are equal have met in that one's block.
    """
    for batch in batches:
        found_a, found_b = [], []
        for row in range(batch.num_rows):
            one, other = (batch.column(c)[row].values for c in ("one", "other"))
            points, sizes = zip(*((_points(x.field("counts").to_pylist()), x.field("n").to_numpy()) for x in (one, other)))
            if not _may_link(points[0].max(0), points[1].max(0), sizes[0].min(), sizes[1].min()):
                continue
            part, before = ([np.array(x.field(f).to_pylist(), object) for x in (one, other)] for f in ("component", "before"))
            new = part[0][:, None] != part[1]
            new &= (before[0][:, None] != before[1]) | np.equal(before[1], None)
            names = [x.field("node").to_pylist() for x in (one, other)]
            for i in np.flatnonzero(new.any(1)).tolist():
                js = np.flatnonzero(new[i])
                for j in js[_may_link(points[0][i], points[1][js], sizes[0][i], sizes[1][js])].tolist():
                    found_a.append(min(names[0][i], names[1][j]))
                    found_b.append(max(names[0][i], names[1][j]))
        yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.binary()), pa.array(found_b, pa.binary())], names=["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that share three quarters of their shingles. Sets come as five bytes a shingle."""

    def unpacked(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // 5, 8), np.uint8)
        wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
        return wide.view(">u8")[:, 0].astype(np.uint64)

    for batch in batches:
        passed = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = unpacked(a.as_py()), unpacked(b.as_py())
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            passed.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))


def _verified(pairs: DataFrame, docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Those of the node pairs ``a, b`` that link."""
    spark = docs.sparkSession
    of = lambda name: counts.select(F.col("node").alias(name), F.col("counts").alias(f"counts_{name}"), F.col("n").alias(f"n_{name}"))
    possible = stored(pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_possible, "a binary, b binary"), "possible-pairs")
    nodes = possible.select(F.col("a").alias("node")).unionByName(possible.select(F.col("b").alias("node")))
    wanted = _slots(nodes, F.conv(F.hex(F.substring("node", 1, 3)), 16, 10).cast("int") % SLOTS)
    if not wanted.any():
        return possible
    table = spark.sparkContext.broadcast(np.packbits(wanted))

    def pick(doc_id, found, memory):
        node = _node(found)
        if "wanted" not in memory:
            memory |= {"wanted": np.unpackbits(table.value).astype(bool), "seen": set()}
        if node and memory["wanted"][int.from_bytes(node[:3]) % SLOTS] and node not in memory["seen"]:
            memory["seen"].add(node)
            packed = found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
            yield (node, packed), len(packed)

    sets = _each_set(docs, pick, ["node", "packed"], [pa.binary(), pa.binary()], "node binary, packed binary").dropDuplicates(["node"])
    set_of = lambda name: sets.select(F.col("node").alias(name), F.col("packed").alias(f"set_{name}"))
    return stored(possible.join(set_of("a"), "a").join(set_of("b"), "b").mapInArrow(_linked, "a binary, b binary"), "linked-pairs")


def _second_leaders(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Node pairs that tie what a leader left apart: with a member, by chance, of the block's largest component."""
    members = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = members.groupBy("h", "component").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", "h")).alias("b"))
    main = sizes.groupBy("h").agg(F.max_by(F.struct("component", "b"), F.struct("n", "component")).alias("main"), F.max("n").alias("n")).where("n > 1")
    apart = members.where("node <> leader").join(main, "h").where("component <> main.component")
    return apart.select(F.least("node", "main.b").alias("a"), F.greatest("node", "main.b").alias("b")).distinct()


def _between_components(members: DataFrame, parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Node pairs of a block that may link although the leaders did not bring them together.

    Leaders have met everyone. Of leaves that lie wholly in one component, no two are compared.
    """
    members = members.where("node <> leader").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("h").agg(F.min("component").alias("c"), F.max("component").alias("d"), F.count("*").alias("of")).where("c <> d")
    points = members.join(mixed.select("h", "of"), "h").join(counts, "node")
    # Like totals together, and large blocks dealt into leaves of bounded size.
    leaf = F.when(F.col("of") <= LEAF, F.lit(0)).otherwise(F.floor(F.log("n") * 4) * 1_000_000 + F.pmod(F.xxhash64("node"), F.ceil(F.col("of") / LEAF)))
    leaves = points.groupBy("h", leaf.alias("leaf")).agg(
        F.collect_list(F.struct("node", "component", "before", "n", "counts")).alias("points"), F.min("component").alias("c"), F.max("component").alias("d")
    )
    leaves = stored(leaves, "leaves")
    one, other = (leaves.select("h", F.col("leaf").alias(f"leaf_{i}"), F.col("points").alias(i), F.col("c").alias(f"c_{i}"), F.col("d").alias(f"d_{i}")) for i in ("one", "other"))
    met = one.join(other, "h").where("leaf_one <= leaf_other and not (c_one = d_one and c_other = d_other and c_one = c_other)")
    with batches_of(members.sparkSession, 32):
        return stored(met.select("one", "other").mapInArrow(_search_leaves, "a binary, b binary").distinct(), "near-points")


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document."""
    with batches_of(docs.sparkSession, 1000):
        return _join_similar(docs)


def _join_similar(docs: DataFrame) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    nothing = np.zeros(SLOTS, bool)

    def describe(doc_id, found, memory):
        counts = np.minimum(np.bincount(found >> np.uint64(56), minlength=GROUPS), 255).astype(np.uint8).tobytes()
        yield (doc_id, len(found), _node(found), counts, _signed(found, nothing).view(np.int64) if len(found) else []), 600

    names = ["doc_id", "n_shingles", "node", "counts", "signed"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    described = stored(_each_set(docs, describe, names, types, "doc_id long, n_shingles long, node binary, counts binary, signed array<long>"), "shingled")
    counts = described.where("node is not null").dropDuplicates(["node"]).select("node", "counts", F.col("n_shingles").alias("n"))

    often = described.select(F.explode("signed").alias("h")).groupBy("h").count().where(F.col("count") > COMMON)
    common = _slots(often, F.col("h").bitwiseAND(SLOTS - 1))
    signed = stored(_signatures(docs, common), "signed") if common.any() else described.select("node", "signed")
    signature = F.transform("signed", lambda h, i: F.struct(h.alias("h"), F.when(i > 0, F.col("signed")[i - 1]).alias("before")))
    signatures = signed.select("node", F.explode(signature).alias("s")).select("node", "s.*")
    blocks = signatures.groupBy("h").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader <> last").drop("last")
    members = stored(signatures.join(blocks, "h").distinct(), "block-members")
    led = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = _verified(led, docs, counts)

    second = _second_leaders(members, connected_components(links))
    links = stored(links.unionByName(_verified(second, docs, counts)), "links")
    rest = _between_components(members, connected_components(links), counts)
    parts = connected_components(links.unionByName(_verified(rest, docs, counts)))

    placed = described.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed.select("doc_id", "n_shingles", "component"), "placed")
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return join_similar(read_table(spark, data_dir, "documents"))
