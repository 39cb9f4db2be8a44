"""Document quality by attention over passages.

Labels are for whole documents, but what makes a document bad may be a part of it. So every passage (a
line) is encoded, a gated attention network weighs the passages, and the weighted mean is scored. The
attention is learned from the document labels alone.

A passage is encoded by what its characters are (shares of letter cases, digits, white space, single
punctuation marks), its length, and how often words repeat, so the encoding holds for any language. The
network is fitted on at most ``fit_documents`` labelled documents, drawn by a hash of their id; every
document is scored whole.

A null or empty text is one empty passage and gets a score too. Labels that are null are left out, and a
document labelled several times takes the majority. Without labels every score is 0.5. Only the text is
ever an input of a score; other columns take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.arrays import spans, texts, word_hashes
from smogcast.llm.common import read_table

FIT_DOCUMENTS = 6000
#: Character classes: letters and white space together, every other printable ASCII character alone.
_ALONE = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
_CLASS = np.zeros(256, np.int64)
_CLASS[128:] = 1
_CLASS[97:123] = 2
_CLASS[65:91] = 3
_CLASS[48:58] = 4
_CLASS[[9, 11, 12, 13, 32]] = 5
_CLASS[_ALONE] = np.arange(6, 6 + len(_ALONE))
_KINDS = 6 + len(_ALONE)
FEATURES = _KINDS + 3
HIDDEN = 16


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and for each text the index of its first passage.

    ``data`` starts with the first text. Empty lines are no passages, except in a text without others.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets[:-1]] = True
    begins[1:][data == 10] = True
    starts = np.flatnonzero(begins[:-1])
    lengths = np.diff(np.r_[starts, len(data)])
    passage = np.repeat(np.arange(len(starts)), lengths)
    counts = np.bincount(passage * _KINDS + _CLASS[data], minlength=len(starts) * _KINDS).reshape(-1, _KINDS)
    words, _ = word_hashes(data, offsets)
    at = passage[np.flatnonzero(_word_starts(data, offsets))]
    n_words = np.bincount(at, minlength=len(starts))
    repeats = np.bincount(at[1:][(words[1:] == words[:-1]) & (at[1:] == at[:-1])], minlength=len(starts))
    length = np.maximum(lengths, 1)[:, None]
    features = np.sqrt(np.c_[counts / length, repeats / np.maximum(n_words, 1), n_words / length[:, 0], np.log1p(lengths) ** 2 / 150])
    full = lengths > 1
    owner = np.searchsorted(offsets[1:], starts, "right")
    has_full = np.bincount(owner[full], minlength=len(offsets) - 1) > 0
    full |= ~has_full[owner]
    missing = np.setdiff1d(np.arange(len(offsets) - 1), owner[full])
    owner = np.r_[owner[full], missing]
    order = np.argsort(owner, kind="stable")
    features = np.r_[features[full], np.zeros((len(missing), FEATURES))][order].astype(np.float32)
    return features, np.searchsorted(owner[order], np.arange(len(offsets)))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    inside = (_CLASS[data] != 5) & (data != 10)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    return begins


class AttentionModel:
    """Gated attention: passage h has the weight softmax(w . (tanh(V h) * sigmoid(U h))) in its document."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "V": draw.normal(0, 0.3, (FEATURES, HIDDEN)), "U": draw.normal(0, 0.3, (FEATURES, HIDDEN)), "w": draw.normal(0, 0.3, HIDDEN),
            "E": draw.normal(0, 0.3, (FEATURES, HIDDEN)), "e": np.zeros(HIDDEN), "out": np.zeros(HIDDEN), "bias": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.weights, np.diff(first)
        tanh, gate = np.tanh(x @ p["V"]), 1 / (1 + np.exp(-(x @ p["U"])))
        energy = (tanh * gate) @ p["w"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first[:-1]), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, first[:-1]), sizes)
        hidden = np.tanh(x @ p["E"] + p["e"])
        pooled = np.add.reduceat(hidden * attention[:, None], first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ p["out"] + p["bias"][0], -30, 30)))
        return {"tanh": tanh, "gate": gate, "attention": attention, "hidden": hidden, "pooled": pooled, "score": score}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """``first``: index of each document's first passage, then the number of passages."""
        return self._forward(x, first)["score"]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.03) -> None:
        """Adam on the log loss, with both labels of equal weight."""
        share = np.bincount(labels, minlength=2) / len(labels)
        importance = 0.5 / share[labels] / len(labels)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        sizes = np.diff(first)
        for step in range(1, steps + 1):
            p, f = self.weights, self._forward(x, first)
            error = (f["score"] - labels) * importance
            d_pooled = np.repeat(error[:, None] * p["out"], sizes, axis=0)
            d_hidden = d_pooled * f["attention"][:, None] * (1 - f["hidden"] ** 2)
            gain = np.einsum("ij,ij->i", d_pooled, f["hidden"])
            d_energy = f["attention"] * (gain - np.repeat(np.add.reduceat(gain * f["attention"], first[:-1]), sizes))
            through = d_energy[:, None] * p["w"]
            slopes = {
                "V": x.T @ (through * f["gate"] * (1 - f["tanh"] ** 2)), "U": x.T @ (through * f["tanh"] * f["gate"] * (1 - f["gate"])),
                "w": (f["tanh"] * f["gate"]).T @ d_energy, "E": x.T @ d_hidden, "e": d_hidden.sum(0), "out": f["pooled"].T @ error, "bias": error.sum(keepdims=True),
            }
            for k, slope in slopes.items():
                slope = slope + 1e-5 * p[k]
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p[k] = p[k] - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def held_out(doc_id: Column) -> Column:
    """Every third document by a checksum of its id; its label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = texts(batch.column("text"))
        for a, b in spans(offsets):
            x, first = encode_passages(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            packed = [x[i:j].tobytes() for i, j in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("quality").slice(a, b - a)], names=["passages", "quality"])


def train_quality(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> AttentionModel:
    """Fit on up to ``fit_documents`` labelled documents outside the held-out third."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    found = rows.mapInArrow(_passages, "passages binary, quality int").orderBy(F.xxhash64("passages")).collect()
    model = AttentionModel()
    if found:
        parts = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in found]
        model.fit(np.concatenate(parts).astype(np.float64), np.cumsum([0, *map(len, parts)]), np.array([r["quality"] for r in found]))
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score``, from 0 (bad) to 1, in place of a column of that name."""
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            scores = [model.score(*encode_passages(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])) for a, b in spans(offsets)]
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(scored, ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
