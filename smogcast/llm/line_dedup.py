"""Removal of lines that many documents share.

Each line becomes a 16-byte hash of its key (outer white space stripped, A-Z lower-cased). The
hashes are range-partitioned and sorted by hash, document and position, so a task reads the
occurrences of a line one after another and holds only a counter and the first occurrence. A very
common line spans several ranges; their counts are added up. No range ends within a document's occurrences
of a line, so none counts twice. The result is one compressed keep
bitmap per document, not text.

Documents are told apart by ``doc_id`` and text together: exactly repeated rows count as one
document and get the same bitmap; a null ``doc_id`` is an id like any other. A null text is an empty
one, which has one empty line. Lines with an empty key are never dropped. Other columns pass through.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import read_table, same_row, stored

MIN_DOCS = 10
_DOC = ["doc_id", "text_hash"]


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, rows, positions = [], [], []
        for row, text in enumerate(batch.column("text").cast(pa.binary())):
            for pos, line in enumerate((text.as_py() or b"").split(b"\n")):
                if key := line.strip().lower():
                    keys.append(hashlib.blake2b(key, digest_size=16).digest())
                    rows.append(row)
                    positions.append(pos)
        take = pa.array(rows, pa.int32())
        columns = [pa.array(keys, pa.binary()), *(batch.column(c).take(take) for c in _DOC), pa.array(positions, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["key", *_DOC, "pos"])


def _count_runs(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """One row per key of the sorted range: its documents here and its first occurrence.

    Keys below ``min_docs`` are left out unless they touch an end of the range, where they may go on
    in the neighbouring one.
    """
    names = ["key", "docs", *_DOC, "pos"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
    key = doc = first = None
    docs, at_edge, out = 0, True, []

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", *_DOC, "pos"))):
            if row[0] != key:
                if key is not None:
                    if at_edge or docs >= min_docs:
                        out.append((key, docs, *first))
                    at_edge = False
                key, docs, doc, first = row[0], 0, None, row[1:]
            if row[1:3] != doc:
                doc, docs = row[1:3], docs + 1
        if len(out) > 10_000:
            yield table(out)
            out = []
    if key is not None:
        out.append((key, docs, *first))
    if out:
        yield table(out)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for n, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped")):
            keep = np.ones(-(-n // 8) * 8, bool)
            keep[dropped.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _DOC), pa.array(maps, pa.binary())], names=[*_DOC, "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """Compressed keep bitmaps of the documents that lose a line: ``doc_id, text_hash, keep``.

    A line goes if its key occurs in at least ``min_docs`` documents; with ``keep_first`` its first
    occurrence by document and position stays.
    """
    docs = _identified(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    lines = stored(docs.mapInArrow(_line_keys, "key binary, doc_id long, text_hash long, pos int"), "line-keys")
    order = ["key", *_DOC, "pos"]
    runs = (
        lines.repartitionByRange("key", *_DOC).sortWithinPartitions(*order)
        .mapInArrow(partial(_count_runs, min_docs=min_docs), "key binary, docs long, doc_id long, text_hash long, pos int")
        .groupBy("key").agg(F.sum("docs").alias("docs"), F.min(F.struct(*_DOC, "pos")).alias("first"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = lines.join(runs.select("key", "first"), "key")
    if keep_first:
        dropped = dropped.where(~F.struct(*_DOC, "pos").eqNullSafe(F.col("first")))
    # Repeated rows deliver each position several times; the set is at most the document's lines.
    positions = dropped.groupBy(*_DOC).agg(F.collect_set("pos").alias("dropped"), F.max("pos").alias("last"))
    return positions.withColumn("n_lines", F.col("last") + 1).mapInArrow(_pack, "doc_id long, text_hash long, keep binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
            lines = (text or "").split("\n")
            n_lines.append(len(lines))
            if keep is not None:
                # Lines past the end of a bitmap were not dropped.
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
                text = "\n".join([line for i, line in enumerate(lines) if i >= len(bits) or bits[i]])
                n_dropped.append(bits.count(0))
            else:
                n_dropped.append(0)
            texts.append(text)
        columns = {c: batch.column(c) for c in batch.schema.names if c not in ("text_hash", "keep")}
        columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``docs`` with the shared lines cut from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Columns of those two names in ``docs`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "keep", "text_hash").withColumn("doc_id", F.col("doc_id").cast("long"))
    left, maps = _identified(docs), keep_bitmaps(docs, min_docs, keep_first)
    joined = left.join(maps, same_row(left, maps, _DOC), "left").select(*(left[c] for c in left.columns), maps["keep"])
    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return joined.mapInArrow(_cut, f"{fields}, n_lines long, n_dropped long")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a hash of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
