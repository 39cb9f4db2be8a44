"""Corpus jobs against brute force, exact round trips and odd rows. All texts here are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from smogcast.llm import bpe, fingerprints, html_text, licenses, line_dedup, mixing, ngram_join, quality, vector_links, warc
from smogcast.llm.common import as_uri

DOCS = "doc_id long, text string, source string, score double, component string"


def _words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, repeated rows, ties, a long text, and columns named like results."""
    base = _words(1, 80)
    texts = [None, "", "one", base, base, base + " more", base.upper(), _words(2, 30_000), "a\nb\n\n", "  shared line \nown é"]
    texts += [f"Shared LINE\n{_words(i, 40)}" for i in range(20, 31)]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], DOCS).cache()


def test_similar_documents_equal_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [r for r in docs.select("doc_id", "text").distinct().collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.join_similar(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_common_lines_go_from_every_document(docs):
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    assert got[9].text == "own é" and got[9].n_dropped == 1 and got[9].score == 1.0
    assert got[8].text == "a\nb\n\n" and got[8].n_lines == 4
    assert got[0].text is None and got[0].n_lines == 1
    first = {r.doc_id: r.n_dropped for r in line_dedup.drop_common_lines(docs, keep_first=True).collect()}
    assert first[9] == 0 and first[20 - 10] == 1


def test_a_repeated_line_counts_once_per_document(spark):
    rows = [(1, "again\n" * 5000 + "end"), (2, "again\nother")]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would join the small ranges
    try:
        got = line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=3).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert {r.doc_id: (r.text, r.n_dropped) for r in got} == {i: (text, 0) for i, text in rows}


def test_one_of_many_copies_stays(spark):
    copied = "\n".join(_words(i, 12) for i in range(5))
    rows = [(i, copied if i < 12 else f"{_words(i + 50, 30)}\n{_words(1, 12)}", "en", "web", 1) for i in range(15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_common_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: copied} | {i: _words(i + 50, 30) for i in range(12, 15)}


def test_one_row_of_each_group_stays(spark):
    a, b, c = (_words(i, 60) for i in (1, 2, 3))
    rows = [(5, a), (5, a), (5, a + " more"), (None, a), (None, b), (None, b), (7, c), (6, c), (8, ""), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert len(got) == 5 and {(None, b), (6, c), (8, ""), (9, None)} < set(got) and [i for i, _ in got].count(5) == 1


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, _words(i, 5 + i % 50), "abcde"[min(i % 11, 4)]) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).toPandas()
    assert len(got) == 2000 and (got.taken <= 3 * got["size"]).all()
    sums = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert abs(sums.target.sum() - got["size"].sum()) < 1e-3 and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert (abs(sums.taken - sums.target) <= 60).all()
    again = mixing.mix_sources(df.repartition(5)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_and_short_documents_are_taken_alike(spark):
    long, short = "word " * 1000, "word " * 10
    rows = [(s * 100 + i, short if i else long, f"{s:03}") for s in range(400) for i in range(21)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    got["rate"] = (got.target / got.source_size).round(6)
    for (rate, size), group in got.groupby(["rate", "size"]):
        sources = group.shape[0] // (1 if size == 1000 else 20)
        assert abs(group.copies.mean() - rate) < 4 * 0.5 / sources**0.5 / (1 if size == 1000 else 2), (rate, size, group.copies.mean())


def test_the_open_document_of_a_source_is_short(spark):
    rows = [(i, "word " * (5000 if i % 100 == 0 else 5 + i % 300), "a" if i % 3 else "b") for i in range(6000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    sums = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums.taken - sums.target) <= 300).all()


def test_tokens_equal_the_library(docs):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for r in bpe.encode_documents(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == reference.decode(ids, skip_special_tokens=False)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), encoding="utf-8") as f:
        own = bpe.load_tokenizer(f.read())
    for text in ("<|endoftext|>Σίσυφος\x1cİ", "ahtin" * 5000, "é" * 9000, "it's 12½ 漢字 😀"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
    assert "".join(own.read(own.encode("Élan vital"))) == "élan vital "


def test_archives_come_back(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x y", page), (2, None, page), (3, "u", page), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (None, "u", page)]
    folder = as_uri(str(tmp_path / "warc"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert len(got) == 7 and got[3].record_type == "response" and bytes(got[3].payload).decode() == page
    assert all(got[i].record_type == "revisit" and got[i].refers_to == 3 for i in (1, 2, None))
    assert got[1].payload_bytes == len(page.encode()) and got[1].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    assert got[4].record_type == got[5].record_type == "response" and got[6].payload_bytes == 0


def test_fingerprints_locate_edits(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    for i, text in texts.items():
        k = len(text) // 3
        if i != 3 and i - 1 in texts:  # document 3 is there twice
            assert got[i].edited == text[: len(text) - k] + texts[i - 1][:k]
    assert got[3].fingerprint == got[4].fingerprint != got[5].fingerprint and got[7].near_edited > 0.6 > 0.1 > got[7].near_next
    a = "\n".join(_words(i, 12) for i in range(40))
    lines = a.split("\n")
    lines[17] = "changed"
    assert fingerprints.changed_paragraphs(fingerprints.fingerprint(a), fingerprints.fingerprint("\n".join(lines))) == [17]


def test_main_text_of_pages():
    body = "<p>One &amp; two<br>three</p><p>Four <b>five</b>.</p>"
    page = f"<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Top</h1>{body}<script>x='</p>'</script></article><footer>f</footer>"
    assert html_text.extract_text(page) == "Top One & two three Four five."
    long = "".join(f"<p>{_words(i, 60)}</p>" for i in range(5))
    plain = f"<body><div><a>x</a><a>y</a></div><div>{long}</div><div class='comments'><p>{_words(9, 50)}</p></div><div><a>z</a></div></body>"
    assert html_text.extract_text(plain) == " ".join(_words(i, 60) for i in range(5))
    text = " ".join(_words(i, 60) for i in range(5))
    menu = "<div class='nav-menu'><a>x</a><a>y</a></div>"
    for wrapped in (
        f"<html><head><title>T</title><meta charset='utf-8'><body>{menu}{long}</body></html>",
        f"<head><title>T</title>{menu}<div>{long}</div>",
        f"<body><form action='/'><input name='state'>{menu}<div>{long}</div></form></body>",
        f"<body><div class='page has-sidebar'>{menu}<div>{long}</div><div class='sidebar'><p>{_words(9, 20)}</p></div></div></body>",
        f"<body><div class='banner'>{menu}<main>{long}</main></div><p>{_words(8, 200)}</p></body>",
        f"<body><form>{menu}<article>{long}</article></form><form><p>{_words(9, 50)}</p></form></body>",
        f"<body><article>{long}</article><div class='comments'><article>{_words(7, 2000)}</article></div></body>",
    ):
        assert html_text.extract_text(wrapped) == text
    assert html_text.extract_text("") == "" and html_text.extract_text("<p> </p><!-- x -->") == ""


def test_whole_articles_stay():
    long = "".join(f"<p>{_words(i, 60)}</p>" for i in range(5))
    text = " ".join(_words(i, 60) for i in range(5))
    article = f"<article><h1>Title</h1><p>Short lead.</p><div>{long}</div><p class='search'>Closing line.</p></article>"
    menu = "<nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>"
    assert html_text.extract_text(f"<body>{menu}{article}<footer>f</footer></body>") == f"Title Short lead. {text} Closing line."
    assert html_text.extract_text(f"<body>{menu}<main><h1>Top</h1>{article}</main></body>") == f"Top Title Short lead. {text} Closing line."
    sections = f"<article><section><p>Brief.</p></section><section>{long}</section></article>"
    assert html_text.extract_text(f"<body>{menu}{sections}</body>") == f"Brief. {text}"


def test_shards_and_queries_stay_bounded(spark, monkeypatch):
    # A third of the vectors lie close to one point.
    draw = np.random.default_rng(2)
    near = draw.normal(size=16) + 0.02 * draw.normal(size=(1000, 16))
    rows = [(i, x.tolist()) for i, x in enumerate([*near, *draw.normal(size=(2000, 16))])]
    most = spark.sparkContext.broadcast(200)
    monkeypatch.setattr(vector_links, "SHARD", most.value)
    build, search = vector_links._build, vector_links._search

    def small_build(shard):
        assert shard.num_rows <= 3 * most.value, shard.num_rows
        return build(shard)

    def small_search(*args):
        run = search(*args)

        def checked(group):
            assert group.num_rows <= 4 * most.value, group.num_rows
            return run(group)

        return checked

    monkeypatch.setattr(vector_links, "_build", small_build)
    monkeypatch.setattr(vector_links, "_search", small_search)
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {got[i].component_id for i in range(1000)} == {0} and got[5].n_links >= 0.98 * 999



def test_licenses_whatever_their_spelling(spark):
    mit = licenses.KNOWN_LICENSES[1][1]
    rows = [(1, "Copyright (c) 2020 Some One\n" + mit.upper().replace(",", " ")), (2, "text\nlicensed under the APACHE Licence, version 2.0\nmore"), (3, None), (4, "no licence here")]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["Apache-2.0"]) and got[3] == got[4] == (None, [])


def test_full_licenses_and_standard_notices(spark):
    texts = dict(reversed([x for x in licenses.KNOWN_LICENSES if len(x[1]) > 600]))
    wanted = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "BSL-1.0", "Zlib", "CC0-1.0"]
    named = lambda text: text.replace("the copyright holder nor", "Some One nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME ONE").replace("[yyyy] [name of copyright owner]", "2020 Some One")
    rows = [(i, "Copyright (c) 2020 Some One\n\n" + named(texts[name])) for i, name in enumerate(wanted)]
    notice = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    rows += [(100, f"# A tool.\n#\n{notice}\n#\nimport os"), (101, "x\nThis project is licensed under the BSD 3-Clause License.")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].license for i in range(len(wanted))] == wanted
    assert got[100].notices == ["AGPL-3.0-or-later"] and got[101].notices == ["BSD-3-Clause"]


def test_quality_of_held_out_documents(spark, sf01, docs):
    table = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet")
    model = quality.train_quality(table("documents"), table("labels"))
    scored = quality.score_quality(table("documents"), model).join(table("labels"), "doc_id").where(quality.held_out(F.col("doc_id")))
    right = scored.selectExpr("avg(cast((score >= 0.5) = (quality = 1) as double))").first()[0]
    assert right > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    blank = quality.train_quality(docs, table("labels").limit(0))
    assert {r.score for r in quality.score_quality(docs, blank).collect()} == {0.5}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 16))
    x[200:] = x[0] + draw.normal(size=(100, 16)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (None, x[0].tolist()), rows[5]]
    got = vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 306
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    n = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in got}
    assert sum(found[i].n_links for i in range(300)) >= 0.9 * n.sum() and all(found[i].n_links <= n[i] for i in range(300))
    assert all(found[i].component_id == 0 and not found[i].kept for i in range(200, 300))
    assert all(found[i].n_links == 0 and found[i].kept for i in (1000, 1001, 1002, 1003, None))


def test_copies_do_not_hide_missed_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SHARD", 300)
    monkeypatch.setattr(vector_links, "REACH", 1)
    draw = np.random.default_rng(6)
    one = draw.normal(size=(400, 32))
    other = one + 0.4 * draw.normal(size=one.shape)
    x = np.concatenate([one, other, np.repeat(draw.normal(size=(1, 32)), 700, axis=0)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    n = (unit @ unit.T >= 0.9).sum(1)[:800] - 1
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = {r.vec_id: r.n_links for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert n.sum() > 400 and np.mean([found[i] / n[i] for i in range(800) if n[i]]) >= 0.97
