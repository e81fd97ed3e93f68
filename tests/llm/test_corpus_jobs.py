"""Jobs over the whole corpus, against plain Python."""

from __future__ import annotations

import hashlib

from forkcast.llm.repeated_passages import unique_passages
from forkcast.llm.source_mixing import in_mixed_order
from forkcast.llm.token_files import tokenize_as_stored
from forkcast.sources.workspace import run_dir
from tests.llm.helpers import white_words


def documents(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_repeated_passages_of_the_corpus(spark, sf001):
    words = {i: white_words(t) for i, t in sorted(documents(spark, sf001).items())}
    first: dict = {}
    for i, w in words.items():
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    found = {r["doc_id"]: r for r in unique_passages(spark, sf001).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < i for k in range(j, j + 50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert tuple(found[i])[:3] == (i, len(w), len(gone)) and found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_token_files_keep_the_mixed_order(spark):
    rows = [(i, f"made up text {i}", "large" if i % 5 else "small") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert in_mixed_order(docs).columns == docs.columns and in_mixed_order(docs.limit(0)).count() == 0
    path = run_dir(spark, "mixed")
    in_mixed_order(docs).write.parquet(path)
    stored = spark.read.parquet(path)
    tokens = sorted(tokenize_as_stored(stored).collect(), key=lambda r: r["start"])
    small = [r["doc_id"] % 5 == 0 for r in tokens]
    share = sum(small) / len(small)
    assert len(small) == stored.count() > 6000 and set(range(6000)) == {r["doc_id"] for r in tokens}
    for first in range(0, len(small) - 1000, 500):
        assert abs(sum(small[first : first + 1000]) / 1000 - share) < 0.12
    # Both copies of a document are never read one after the other.
    assert all(a["doc_id"] != b["doc_id"] for a, b in zip(tokens, tokens[1:], strict=False))
    assert [r["doc_id"] for r in sorted(tokenize_as_stored(docs).collect(), key=lambda r: r["start"])] == list(range(6000))
