"""Document fingerprints: a Merkle tree over sections and paragraphs.

A paragraph is a line. A section ends at an empty line, or after a paragraph whose own digest says so
(one in eight), so an edit moves no section border but its own. A digest covers the digests below it;
the root covers the text, so equal roots mean equal texts. Below each paragraph lie short hashes of its
pieces of some 32 bytes, cut where the text itself says so. Two fingerprints are compared from the top:
equal roots settle it, and otherwise the share of common pieces tells how alike the texts are and the
differing branches where they differ.

A fingerprint is a string: ``root/section:paragraph.pieces,paragraph.pieces/section:...`` in hex.
A null text is an empty one. Documents of equal id are in order of their text; a null id is the lowest.
Other columns take no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.arrays import piece_hashes
from smogcast.llm.common import read_table

_PIECE = 32
_HEX = 6


def _digest(data: bytes, size: int = 8) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()


def _pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and short hashes of the pieces: a cut depends on the four bytes before it alone."""
    wide = data.astype(np.uint32)
    with np.errstate(over="ignore"):
        seen = wide * np.uint32(2654435761)
        for back, factor in ((1, 2246822519), (2, 3266489917), (3, 668265263)):
            seen[back:] += wide[:-back] * np.uint32(factor)
    cut = np.zeros(len(data), bool)
    cut[1:] = (seen[:-1] >> np.uint32(16)) % _PIECE == 0
    cut |= data == 10
    cut[0] = True
    starts = np.flatnonzero(cut)
    return starts, piece_hashes(data, starts) >> np.uint64(40)


def fingerprint(text: str) -> str:
    raw = text.encode()
    if not raw:
        return _digest(b"", 32).hex()
    starts, hashes = _pieces(np.frombuffer(raw, np.uint8))
    packed = hashes.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()
    sections, paragraphs, digests, at = [], [], [], 0

    def close() -> None:
        if paragraphs:
            sections.append((_digest(b"".join(digests)), ",".join(paragraphs)))
            paragraphs.clear()
            digests.clear()

    ends = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10).tolist()
    borders = np.searchsorted(starts, [*ends, len(raw)]).tolist()
    first = 0
    for end, border in zip([*ends, len(raw)], borders):
        paragraph = _digest(raw[at:end])
        digests.append(paragraph)
        paragraphs.append(f"{paragraph.hex()}.{packed[first * _HEX : border * _HEX]}")
        if at == end or paragraph[0] % 8 == 0:
            close()
        at, first = end + 1, border
    close()
    root = _digest(b"".join(d for d, _ in sections), 32).hex()
    return "/".join([root, *(f"{d.hex()}:{p}" for d, p in sections)])


def _paragraphs(fingerprint_: str) -> list[tuple[str, str]]:
    sections = fingerprint_.split("/")[1:]
    return [tuple(p.split(".")) for s in sections for p in s.partition(":")[2].split(",")]


def likeness(a: str, b: str) -> float:
    """Share of common pieces, from 0 to 1; 1 only for equal texts or, rarely, reordered ones."""
    if a == b:
        return 1.0
    found = []
    for one in (a, b):
        raw = bytes.fromhex("".join(p for _, p in _paragraphs(one)))
        wide = np.zeros((len(raw) // 3, 4), np.uint8)
        wide[:, 1:] = np.frombuffer(raw, np.uint8).reshape(-1, 3)
        found.append(np.unique(wide.view(">u4")[:, 0]))
    total = len(found[0]) + len(found[1])
    both = np.sort(np.concatenate(found))
    return float(2 * np.count_nonzero(both[1:] == both[:-1]) / total) if total else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Positions of the paragraphs of ``a`` that ``b`` lacks; sections that agree are passed over."""
    there = set(b.split("/")[1:])
    theirs = {d for d, _ in _paragraphs(b)}
    changed, at = [], 0
    for section in a.split("/")[1:]:
        paragraphs = section.partition(":")[2].split(",")
        if section not in there:
            changed += [at + i for i, p in enumerate(paragraphs) if p.partition(".")[0] not in theirs]
        at += len(paragraphs)
    return changed


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` in descending id order in each partition, every range followed by what comes next.

    Ids are cut into ranges of like size; the highest document of a range also goes, marked ``borrowed``,
    to the range above it, and that of the last range to the first. So every document finds the one after
    it in its own task. What the driver holds is one id per range.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("at", F.coalesce("doc_id", F.lit(-(1 << 63))))
    cuts = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    cuts = F.array(*(F.lit(c) for c in sorted(set(cuts)))).cast("array<long>")
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("at"))))
    tops = sorted((r["range"], r["top"]) for r in rows.groupBy("range").agg(F.max("at").alias("top")).collect())
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    borrowed = spark.createDataFrame(above, "at long, to int")
    borrowed = rows.join(F.broadcast(borrowed), "at").select("doc_id", "text", "at", F.col("to").alias("range"), F.lit(True).alias("borrowed"))
    dealt = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed).repartitionByRange(ranges, "range")
    return dealt.sortWithinPartitions("range", "borrowed", F.desc("at"), "text")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last, out, held = None, [], 0

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    for batch in batches:
        for doc_id, text, range_, borrowed in zip(*(batch.column(c) for c in ("doc_id", "text", "range", "borrowed"))):
            doc_id, text, range_ = doc_id.as_py(), text.as_py(), range_.as_py()
            mark = fingerprint(text)
            if last is not None and last[2] == range_:
                before, own, _, its = last
                n = len(own)
                edited = own[: n - n // 3] + text[: n // 3]
                after = fingerprint(edited)
                out.append((before, n, edited, its, after, likeness(its, after), likeness(its, mark)))
                held += 2 * n
            # Only the first borrowed document counts; it has no successor of its own here.
            last = None if borrowed.as_py() else (doc_id, text, range_, mark)
            if held > 8 << 20:
                yield table()
                out, held = [], 0
    if out:
        yield table()


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Every document beside an edited form of it, whose last third comes from the next document."""
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(docs).mapInArrow(_compare_neighbours, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms, and how alike they are."""
    compared = compare_with_next(read_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
