"""Operators that compare documents with each other or write them out, against plain Python."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from forkcast.llm.components import connected
from forkcast.llm.near_duplicates import drop_near_duplicates, near_duplicates
from forkcast.llm.repeated_passages import remove_repeated_passages
from forkcast.llm.token_files import pack, read_tokens, unpack, write_tokens
from forkcast.sources.workspace import run_dir
from tests.llm.helpers import corpus, lower_ascii, made_up_texts, white_words


def near_copies(seed, n):
    """Made-up copies of one text with up to five words changed."""
    pick = random.Random(seed)
    base = [str(pick.randint(0, 9999)) for _ in range(80)]
    for _ in range(n):
        words = list(base)
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(80)] = str(pick.randint(0, 9999))
        yield " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = [*near_copies(3, 120), *made_up_texts(), "A b", "a B", "a b c d e f", "b c d e f g"]
    sets = []
    for text in texts:
        w = white_words(lower_ascii(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = corpus(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs.union(docs.limit(3))).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert drop_near_duplicates(docs).count() == len(set(group))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_dropping_near_duplicates_keeps_unnamed_rows_and_one_of_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "other"), (None, "unnamed"), (None, "also unnamed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([rows[0], *rows[3:]], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages_go_from_all_but_the_first_document(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choice("abc") for _ in range(pick.randint(0, 60))) for _ in range(150)] + [None, " \n"]
    words = [white_words(t) for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 11):
            first.setdefault(tuple(w[k : k + 12]), i)
    docs = corpus(spark, texts).repartition(5)
    for r in remove_repeated_passages(docs, passage=12).collect():
        w = words[r["doc_id"]]
        gone = {k + j for k in range(len(w) - 11) if first[tuple(w[k : k + 12])] < r["doc_id"] for j in range(12)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r["passages"]["n_words"], r["passages"]["n_removed"], r["passages"]["kept_text"]) == (len(w), len(gone), kept)


@pytest.mark.parametrize("count", [0, 1, 5, 999])
def test_packed_numbers_come_back(count):
    pick = np.random.default_rng(count)
    numbers = (pick.integers(0, 2**32, count, dtype=np.uint64) >> pick.integers(0, 32, count, dtype=np.uint64)).astype(np.uint32)
    assert (unpack(*pack(numbers), count) == numbers).all()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(1)
    spaced = ["".join(pick.choice("ab' \n\t 　é1!.日") for _ in range(30)) for _ in range(200)]
    texts = [*made_up_texts(), *spaced, "a  b", " lead", "tail ", "<|endoftext|> x"]
    path = run_dir(spark, "token-test")
    write_tokens(corpus(spark, texts).repartition(4), path, definition)
    tokenizer, start = Tokenizer.from_file(definition), 0
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row["ids"] == ids and (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
