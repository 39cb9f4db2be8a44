"""Secrets in texts: passwords, access keys and random strings.

Three patterns find what has the form of a secret. Keys of no known form are told by how badly they
compress: a vocabulary of subwords spends one token on several characters of ordinary words, names and
numbers, but nearly one per character on random strings. Digests and identifiers look random as well, so
they are left out before the tokens are counted.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# An assigned value counts from LEAST_VALUE characters on; shorter ones still use up their text.
FORMS = {
    "assign": re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
LEAST_VALUE = 8
KINDS = [*FORMS, "random"]
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Plain numbers, words and numbers joined by signs (dates, paths, names with a version), and UUIDs.
_PART = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
IDENTIFIER = re.compile(rf"[+/_=-]*(?:[0-9]+|{_PART}(?:[+/_=-]+{_PART})+)[+/_=-]*|[+/_=-]+|[0-9A-Fa-f]{{8}}(?:-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}")
# What stands before a published checksum, a commit or embedded data.
DIGEST = re.compile(r"(?:md5|sha-?\d+|checksum|digest|integrity|commit|etag|base64)\W{0,4}$", re.I)
CHARS_PER_TOKEN = 2.0
PIECE = 4096
SPANS = "array<struct<kind: string, start: int, end: int>>"


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def chars_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    """How many characters a token holds on average; long texts are encoded in pieces, so the time stays linear."""
    return len(text) / sum(len(encoding.encode_ordinary(text[i : i + PIECE])) for i in range(0, len(text), PIECE))


def is_random(text: str, before: str, encoding: tiktoken.Encoding) -> bool:
    """Whether ``text``, which follows ``before``, is a random string and neither a digest nor an identifier."""
    if IDENTIFIER.fullmatch(text) or DIGEST.search(before) or text[:3].lower() == "sha" and DIGEST.match(text.partition("-")[0]):
        return False
    return chars_per_token(text, encoding) < CHARS_PER_TOKEN


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets by start; random strings count where no pattern covers them."""
    found = []
    for kind, form in FORMS.items():
        found += [(kind, *m.span()) for m in form.finditer(text) if kind != "assign" or len(m[2]) >= LEAST_VALUE]
    known = sorted(span[1:] for span in found)
    at = 0
    for m in RUN.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        covered = at < len(known) and known[at][0] < m.end()
        if not covered and is_random(m[0], text[max(0, m.start() - 16) : m.start()], encoding):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks.value)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.as_py() or "", encoding)] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) of every document.

    A null or empty text has no spans; repeated rows are scanned each on their own, and other columns
    are ignored. ``vocabulary`` is the path of a rank file on the machine that starts the job, by
    default ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``; its content, of fixed
    size, is broadcast.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _scan(batches, ranks), f"doc_id long, spans {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each form, and where all of them are."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of_form = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(_listed(of_form), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
