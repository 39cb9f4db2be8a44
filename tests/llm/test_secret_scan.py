"""Secret scan on made-up texts; all keys and passwords here are invented for the test."""

import hashlib
import os

import pytest

from smogcast.llm import secret_scan
from smogcast.llm.secret_scan import find_secrets, load_encoding, secret_spans

RANDOM = "Ab3dE9xQ2LmZ7pR4tV8wKq"


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY), "rb") as f:
        return load_encoding(f.read())


def found(text, encoding):
    return [(kind, text[a:b]) for kind, a, b in secret_spans(text, encoding)]


def test_forms(encoding):
    assert found('é PassWord = "hunter2hunter2"', encoding) == [("assign", 'PassWord = "hunter2hunter2')]
    # A short value is no secret, and its text can't begin another one.
    assert found("token=secret: abcdefghij", encoding) == []
    assert found("AKIA" + "Q" * 12 + " AKIA" + "Q" * 11, encoding) == [("access", "AKIA" + "Q" * 12)]
    assert found("x" + "0a" * 16 + " " + "0a" * 9, encoding) == [("hex", "0a" * 16)]
    assert found("api_key:" + "0a" * 16, encoding) == [("assign", "api_key:" + "0a" * 16), ("hex", "0a" * 16)]
    # The long s is no letter of "password".
    assert found("paſsword=abcdefghij", encoding) == []


def test_random_strings_but_no_digests_or_identifiers(encoding):
    assert found(f"use {RANDOM} here", encoding) == [("random", RANDOM)]
    assert found(f"token={RANDOM}", encoding) == [("assign", f"token={RANDOM}")]
    for text in [
        f"sha256-{RANDOM}", f"integrity: {RANDOM}", "550e8400-e29b-41d4-a716-446655440000", "4247042900896785424704290",
        "release_2024_01_15_build_7", "usr/local/lib/python3/site-packages", "Donaudampfschifffahrtsgesellschaft", "-" * 5000, "=" * 30,
    ]:
        assert found(text, encoding) == [], text


def test_long_texts_and_odd_rows(spark):
    long = "word " * 200_000 + RANDOM * 1000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (4, "no secret", None), (4, "no secret", None), (None, f"key {RANDOM}", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect())
    assert got == [(0, [("random", 4, 26)]), (1, []), (2, []), (3, [("random", 1_000_000, 1_022_000)]), (4, []), (4, [])]
    assert find_secrets(docs.limit(0)).count() == 0


def test_report_of_documents(spark, tmp_path):
    text = f"AKIA{'Q' * 12} token: abcdefgh {RANDOM}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    full, empty = sorted(secret_scan.document_secrets(spark, str(tmp_path)).collect())
    forms = "access:0:16,assign:17:32"
    assert tuple(full) == (1, 1, 1, 0, hashlib.sha256(forms.encode()).hexdigest(), f"{forms},random:33:55")
    assert tuple(empty) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
