"""Lexical search against a plain scoring of every pair of made-up texts."""

import math
import random
import re
from collections import Counter

from smogcast.llm import lexical_search
from smogcast.llm.lexical_search import rank_documents, terms_of

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, best=10):
    bags = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    total, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    ranked = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in terms}
        scores = []
        for doc, bag in bags:
            m = 10 + (90 * bag.total() * total) // max(length, 1)
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms & bag.keys())
            scores += [(-score, math.inf if doc is None else doc)] if score > 0 else []
        ranked += [(item, n, None if doc == math.inf else doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(ranked, key=str)


def made_up():
    draw = random.Random(5)
    words = ["the", "Of", "ÉTÉ", "été", "größe", "x1", "42", *("w%d" % i for i in range(60))]
    texts = [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 40))) for _ in range(120)]
    # Copies, the same words in another order, and one word repeated very often.
    docs = list(enumerate([*texts, *texts[:3] * 8, " ".join(reversed(texts[0].split())), "rare", "the " * 100_000, None, "", "?!"]))
    docs += [(None, "rare rare"), (7, texts[7])]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)] + [(50, "the"), (51, "rare"), (52, None), (53, "..."), (54, "absent"), (51, "rare")]
    return docs, items


def test_equals_plain_scoring(spark, monkeypatch):
    docs, items = made_up()
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(5)
    i = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    expected = plain(docs, items)
    assert sorted((tuple(r) for r in rank_documents(d, i).collect()), key=str) == expected
    # The same in several blocks of items and slices of documents.
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    assert sorted((tuple(r) for r in rank_documents(d, i).collect()), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_terms_join_letters_of_other_scripts():
    assert terms_of("Éa-B_c d’s 漢字1") == ["Éa".encode(), b"b", "c d’s".encode(), "漢字1".encode()]
