"""Byte-pair encoding and decoding with constant memory.

The encoder is a transducer with bounded lookahead. A merge can only be upset from the right by
merges of lower rank that compete for its right part, so the merge list itself gives a number of
symbols after which a token can no longer change (``sufficient_lookahead``). A stretch of text without
a cut is tokenized window by window: tokens that end that far before the window's end are emitted, the
rest is carried over. The decoder turns ids back into text piece by piece; bytes of an unfinished
character wait for the next id.

Tokenizers are given as ``tokenizers`` JSON files of byte-level BPE models. The results equal those of
that library with ``add_special_tokens=False``, truncation and padding off. A null text is an empty one
and has no tokens. Repeated rows each get a result; other columns take no part.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
#: Symbols tokenized at a time; texts without a cut this long are carried from window to window.
WINDOW = 4096
#: White space as the vocabularies' split patterns see it; str.split() also cuts at SEPARATORS.
SPACE = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
NEVER = 1 << 30
#: Words remembered by each Python process; the memory is emptied when full.
REMEMBERED = 250_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols to the right of a token that can still change it.

    Whether the merge (a, b) happens depends on whether b, or the last part of b while b is being
    built, is taken earlier by a merge (b, c); that in turn depends on what may take the end of c.
    Ranks fall along such a chain, so it ends. The result is the length of the longest chain.
    """
    ends: dict[str, tuple[str, int]] = {}  # token -> its right part and the rank that made it
    taken: dict[str, tuple[list[int], list[int]]] = {}  # left part -> ranks, longest reach up to each

    def reach(token: str, rank: int) -> int:
        longest = 0
        while True:
            ranks, lengths = taken.get(token, ((), ()))
            if i := bisect_left(ranks, rank):
                longest = max(longest, lengths[i - 1])
            if token not in ends:
                return longest
            token, made = ends[token]
            rank = min(rank, made)

    most = 0
    for rank, (left, right) in enumerate(merges):
        length = len(right.removesuffix("</w>")) + reach(right, rank)
        ranks, lengths = taken.setdefault(left, ([], []))
        ranks.append(rank)
        lengths.append(max(length, lengths[-1] if lengths else 0))
        ends.setdefault(left + right, (right, rank))
        most = max(most, length)
    return most


class Tokenizer:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            raise ValueError("this vocabulary's normalization or split is not supported")
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {m: i for i, m in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.end = model["end_of_word_suffix"] or ""
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.symbols = _byte_symbols()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {k: np.uint32(v).tobytes() for k, v in added.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.tokens = {i: t for t, i in (self.ids | added).items()}
        self.remembered: dict[str, bytes] = {}
        self.remembered_words: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, from left to right within a rank."""
        ranks, n = self.ranks, len(symbols)
        if n < 48:
            while len(symbols) > 1:
                found = [ranks.get(pair, NEVER) for pair in zip(symbols, symbols[1:])]
                if (rank := min(found)) == NEVER:
                    break
                i = found.index(rank)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            return symbols
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != pair[0] or j < 0 or symbols[j] != pair[1]:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], ""
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (p := (symbols[left], symbols[right])) in ranks:
                    heapq.heappush(heap, (ranks[p], left, p))
        return [s for s in symbols if s]

    def stream(self, symbols: list[str]) -> Iterator[str]:
        """Tokens of one word, each emitted once the lookahead has settled it."""
        symbols[-1] += self.end
        size, start = max(WINDOW, 4 * self.lookahead), 0
        while len(symbols) - start > size:
            settled = 0
            for token in self.merge(symbols[start : start + size]):
                if settled + len(token) > size - self.lookahead:
                    break
                settled += len(token)
                yield token
            start += settled
        yield from self.merge(symbols[start:])

    def _word(self, word: str) -> bytes:
        known = self.remembered_words
        ids = known.get(word)
        if ids is None:
            tokens = self.stream([self.symbols[b] for b in word.encode()])
            ids = array("I", [self.ids[t] for t in tokens]).tobytes()
            if len(word) < 64:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[word] = ids
        return ids

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of a text without special tokens."""
        if not text.isascii():
            # Per character, so a final sigma is lower-cased like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known = self.remembered
        text = text.lower()
        for start in text.split() if not SEPARATORS.search(text) else SPACE.split(text):
            ids = known.get(start)
            if ids is None:
                ids = b"".join(map(self._word, self.words.findall(start)))
                if len(start) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[start] = ids
            yield ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.special is None or "<|" not in text:
            return b"".join(self._plain(text))
        parts = self.special.split(text)
        return b"".join(self.added[p] if i % 2 else b"".join(self._plain(p)) for i, p in enumerate(parts))

    def decode(self, ids: bytes, size: int = 65_536) -> Iterator[str]:
        """The vocabulary's own rendering: its tokens, one space apart, in pieces of ``size`` ids."""
        tokens = self.tokens
        for at in range(0, len(ids), 4 * size):
            piece = np.frombuffer(ids, "<u4", min(size, (len(ids) - at) // 4), at).tolist()
            yield (" " if at else "") + " ".join([tokens[i] for i in piece])

    def read(self, ids: bytes, size: int = 65_536) -> Iterator[str]:
        """Readable text: bytes put together to characters, word ends to spaces."""
        as_byte = {s: b for b, s in enumerate(self.symbols)}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * size):
            for i in np.frombuffer(ids, "<u4", min(size, (len(ids) - at) // 4), at).tolist():
                token = self.tokens[i]
                word_end = bool(self.end) and token.endswith(self.end)
                body = token.removesuffix(self.end) if word_end else token
                yield state.decode(bytes(as_byte[c] for c in body)) + " " * word_end
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(json.loads(spec))


def _encode(batches: Iterator[pa.RecordBatch], spec, rows_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(spec.value)
    for batch in batches:
        start, ids, decoded, held = 0, [], [], 0
        for row, text in enumerate(batch.column("text")):
            ids.append(tokenizer.encode(text.as_py() or ""))
            decoded.append("".join(tokenizer.decode(ids[-1])))
            held += len(ids[-1]) + len(decoded[-1])
            if held > rows_bytes or row == batch.num_rows - 1:
                columns = [batch.column("doc_id").slice(start, len(ids)), pa.array([len(i) // 4 for i in ids], pa.int64())]
                columns += [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded"])
                start, ids, decoded, held = row + 1, [], [], 0


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``.

    ``vocabulary`` is the path of a vocabulary file on the machine that starts the job, by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. The file's content, of fixed size,
    is broadcast.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _encode(batches, spec), "doc_id long, n_tokens long, ids binary, decoded string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
