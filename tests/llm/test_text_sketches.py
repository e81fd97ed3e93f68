"""Fingerprints of texts, against the shares of text they estimate."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkcast.llm import text_sketches
from forkcast.llm.text_sketches import compare_with_edits, document_fingerprints, fingerprint, likeness, merged
from tests.llm.helpers import corpus, made_up_texts


def edited(text, following):
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


@pytest.mark.parametrize("partitions", [1, 7])
def test_documents_are_compared_with_the_next_one(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        texts = made_up_texts()
        docs = corpus(spark, texts)
        docs = docs.unionByName(docs.where("doc_id = 12").withColumn("doc_id", F.lit(None).cast("long"))).repartition(5)
        rows = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(rows) == len(texts) + 1 and rows[3]["row"] == "x"
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        found = rows[i]["compared"]
        assert found["edited"] == edited(text, whole[i - 1])
        assert found["next_fingerprint"] == rows[(i - 1) % len(whole)]["compared"]["fingerprint"]
    alone = rows[None]["compared"]
    assert alone["fingerprint"] == rows[12]["compared"]["fingerprint"] and alone["edited"] is None


def test_single_and_missing_documents(spark):
    only = compare_with_edits(corpus(spark, ["abcdef"])).first()["compared"]
    assert only["edited"] == "abcdab"
    assert compare_with_edits(corpus(spark, [])).count() == 0


def test_likeness_estimates_how_much_of_the_shorter_text_is_shared(spark):
    pick = random.Random(5)
    letters = lambda n: "".join(pick.choice("abcdefghij é日") for _ in range(n))
    book, other = letters(200_000), letters(50_000)
    pairs = [
        (book, book, 1.0), (book, other, 0.0), (book, book[50_000:60_000], 1.0), (book, other[:5000] + book[:5000], 0.5),
        (book, book[:20_000] + other, 2 / 7), ("", None, 1.0), ("", "a", 0.0), ("short", "short", 1.0), ("short", "other", 0.0),
    ]
    rows = spark.createDataFrame(pairs, "a string, b string, want double")
    rows = rows.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"), "want").select(likeness(F.col("a"), F.col("b")), "want")
    for got, want in rows.collect():
        assert got == pytest.approx(want, abs=0.0 if want in (0.0, 1.0) else 0.06)


def test_fingerprints_are_split_once_for_all_their_likenesses(spark, capsys):
    rows = spark.createDataFrame([("-aaaaa-bbbbb", "-aaaaa", None), ("", "", "-aaaaa")], "a string, b string, c string")
    both = rows.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c")))
    assert sorted(map(tuple, both.collect()), key=repr) == [(1.0, 0.0), (1.0, None)]
    both.explain("codegen")
    code = capsys.readouterr().out
    assert code.count(".checkGroupIndex(") == 3, code


def test_fingerprints_of_parts_add_up(spark):
    pick = random.Random(6)
    text = "".join(pick.choice("abcdefghijkl") for _ in range(3000))
    # Parts that overlap by less than a shingle hold all shingles of the text.
    parts = [(text[:1015], text[1000:], text), ("tiny", "", "tiny"), (text, "tiny", text)]
    rows = spark.createDataFrame(parts, "a string, b string, whole string")
    rows = rows.select(merged(fingerprint("a"), fingerprint("b")).alias("got"), fingerprint("whole").alias("want"))
    for got, want in rows.collect():
        assert got == want


def test_fingerprints_do_not_depend_on_the_texts_hashed_with_them(monkeypatch):
    pick = random.Random(8)
    sizes = [0, 1, 5, 15, 16, 17, 40, 100, 3000]
    texts = ["".join(pick.choice("abcdefgh é日😀") for _ in range(pick.choice(sizes))) for _ in range(500)] + [None, "", "a" * 16, None]
    texts += texts[:5]
    alone = [text_sketches._sketch(pa.array([t], pa.string()))[0].as_py() for t in texts]
    assert all(bool(f) == bool(t) for f, t in zip(alone, texts, strict=True))  # also texts with no shingle below the limit
    for most in (1, 1000, 1 << 30):
        monkeypatch.setattr(text_sketches, "BYTES_AT_ONCE", most)
        assert text_sketches._fingerprints(pa.array(texts, pa.string())).to_pylist() == alone


def test_edited_documents_are_found_again(spark, sf001):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    order = sorted(docs, reverse=True)
    rows = {r["doc_id"]: r for r in document_fingerprints(spark, sf001).collect()}
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        text = edited(docs[doc_id], docs[following])
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert rows[doc_id]["n_chars"] == len(docs[doc_id])
    assert sum(r["near_edited"] > r["near_next"] for r in rows.values()) > 0.98 * len(rows)
