"""Plain-Python versions of what the corpus operators compute, and small corpora made up for tests."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, source string, row string, words string, quality string"


def white_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def made_up_texts(seed=1, n=60):
    """Odd texts: null, empty, white space only, accents, a very long one, copies and ties."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeéß日") for _ in range(pick.randint(1, 3)))
    texts = [None, "", " \n\t", "One.", "two words", "é" * 500, " ".join(word() for _ in range(20_000))]
    texts += [" ".join(word() for _ in range(pick.randint(1, 120))) + "." for _ in range(n)]
    return texts + texts[-5:]


def corpus(spark, texts):
    """The texts as documents with extra columns whose names operators might use themselves."""
    rows = [(i, t, "s" if i % 3 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
