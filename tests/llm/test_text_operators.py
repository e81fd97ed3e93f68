"""Operators that judge or rewrite single documents, against plain Python."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forkcast.llm.decontamination import drop_contaminated, find_passages
from forkcast.llm.html_text import extract_text, main_text
from forkcast.llm.license_scan import NOTICES, PHRASES, scan_licenses
from forkcast.llm.line_cleaning import judge_lines, keep_clean_documents
from forkcast.llm.preference_format import format_preferences
from forkcast.llm.source_mixing import mix_sources
from forkcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.helpers import corpus, made_up_texts, plain_words, white_words


def test_quality_counts_match_a_direct_count(spark):
    texts = made_up_texts() + ["a b c a b c a", "x y\nx y\n\nx y", "a & b < c"]
    got = {r["doc_id"]: r["quality"] for r in judge_lines(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = white_words(text)
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j + k for j in range(len(words) - 2) if grams[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if white_words(line)]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"))
        q = got[i]
        assert (q["n_words"], q["word_chars"], q["n_symbols"]) == want
        assert (q["n_dup_lines"], q["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert q["base_failed"] == (len(words) < 50 or len(covered) * 2 > len(words))


def test_failing_lines_go_and_clean_documents_stay_unchanged(spark):
    # Made-up prose and a made-up menu.
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | About | Contact"
    other = prose.replace("word", "term")
    docs = corpus(spark, [f"{prose}\n\n{other}", f"{menu}\n{prose}", "\n".join([menu] * 30 + [prose])])
    kept = {r["doc_id"]: r["text"] for r in keep_clean_documents(docs).collect()}
    assert kept == {0: f"{prose}\n\n{other}", 1: prose}
    assert keep_clean_documents(docs).columns == docs.columns
    assert keep_clean_documents(docs.limit(0)).count() == 0


def test_license_phrases_are_found_wherever_they_stand(spark):
    texts = made_up_texts() + ["MIT License mit-license", "GNU General Public License, general public", "Licensed under CC BY-NC 4.0."]
    got = {r["doc_id"]: r for r in scan_licenses(corpus(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = plain_words(text)
        places = [
            (j, label)
            for phrase, label in PHRASES.items()
            for j in range(len(words))
            if words[j : j + len(phrase.split())] == phrase.split()
        ]
        starts = [j for j, _ in places]
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)
        )
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert got[len(texts) - 1]["labels"] == "cc-by-nc"


@pytest.mark.parametrize("shard", [100_000, 2])
def test_benchmark_passages_match_a_direct_search(spark, monkeypatch, shard):
    monkeypatch.setattr("forkcast.llm.decontamination.AUTOMATON_ITEMS", shard)
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["a", "b", "É", "c,"]) for _ in range(pick.randint(0, 40))) for _ in range(80)] + [None]
    items = ["a b a", "É b c a b a b", "", None, "a b a", "C"]
    # Letters whose UTF-8 bytes would be white space as Latin-1 characters.
    foreign = ["il va à la mer à pied", "Россия и хорошо и плохо", "公园 里 全 是 中文 字", "à", "х"]
    texts += [f"b {item}, c" for item in foreign] + ["il va", "公 全"]
    items += foreign
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r["benchmark"] for r in find_passages(corpus(spark, texts), bench, window=5).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = plain_words(text), set(), set()
        for item, passage in enumerate(items):
            passage = plain_words(passage)
            size = min(5, len(passage))
            for k in range(len(passage) - size + 1 if passage else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == passage[k : k + size]:
                        hit.update(range(j, j + size))
                        ids.add(str(item))
        b = got[i]
        assert (b["n_words"], b["n_hit"], b["item_ids"]) == (len(words), len(hit), sorted(ids))
        raw = (text or "").encode()
        for span in b["spans"]:
            found = plain_words(raw[span["start"] : span["end"]].decode())
            assert found == words[span["first_word"] : span["last_word"] + 1]


def test_an_empty_benchmark_drops_nothing(spark):
    docs = corpus(spark, made_up_texts())
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, none).count() == docs.count()


def test_main_text_leaves_out_the_page_around_it(spark):
    # Made-up page with unclosed tags, a cut-off end and parts that are no article.
    page = (
        "<html><head><title>t</title><script>var a='<p>x, y</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'><p>We use cookies, many, many.</p></div><article><h1>A &amp; B</h1>"
        "<p>First,  long\nparagraph<br>goes on.<p>Second <b>one</b>, too.</article>"
        "<section id=comments><p>Great, really, great, very great.</p></section><footer>&copy; us</footer"
    )
    assert main_text(page) == "A & B\n\nFirst, long paragraph goes on.\n\nSecond one, too."
    pages = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", "u"), (4, "<nav>x</nav>", "u")], "id int, html string, text string")
    assert [r["text"] == "" for r in extract_text(pages).orderBy("id").collect()] == [False, True, True, True]


STORY = "<p>First, a long paragraph, with commas.</p><p>Second, also long, also with commas.</p>"
STORY_TEXT = "First, a long paragraph, with commas.\n\nSecond, also long, also with commas."
THREAD = "<p>Great, really, great, very great.</p>" * 30


# Made-up pages.
@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div class='content has-sidebar'><article>{STORY}</article><div class=sidebar><p>x, y</p></div></div>", STORY_TEXT),
        (f"<div class='fixed-header page'><div class=menu><a href=/>Home</a></div><div>{STORY}</div></div>", STORY_TEXT),
        (f"<article><h2 id='search-methods'>Search</h2>{STORY}</article>", f"Search\n\n{STORY_TEXT}"),
        (f"<article>{STORY}<section id='related-work'><p>Others, too.</p></section></article>", f"{STORY_TEXT}\n\nOthers, too."),
        (f"<article>{STORY}<section class=related><a href=/a>Another story</a></section></article>", STORY_TEXT),
        (f"<article>{STORY}<section id=comments>{THREAD}</section></article>", STORY_TEXT),
        (f"<div><div>{STORY}</div><div class=comments>{THREAD}</div></div>", STORY_TEXT),
        ("<div class=ad>Buy, now, or, never, ever, again.</div><article><p>Short.</p></article>", "Short."),
        (f"<article>{STORY}</article><div id=comments><article>{THREAD}</article></div>", STORY_TEXT),
    ],
)
def test_names_of_page_parts_do_not_cost_the_article(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text


def test_preference_pairs_share_their_common_start(spark):
    # Made-up conversations.
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello!"), (1, "chosen", 2, "user", "Bye"),
        (1, "rejected", 0, "user", "Hi"), (1, "rejected", 1, "assistant", "What?"),
        (2, "chosen", 0, None, None), (2, "rejected", 0, None, None),
        (3, "chosen", 0, "user", "Alone"),
    ]
    df = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    got = {r["pair_id"]: r for r in format_preferences(df).collect()}
    assert got[1]["prompt"] == "<|im_start|>user\nHi<|im_end|>\n"
    assert [(s["text"], s["trained"]) for s in got[1]["chosen"]] == [
        ("<|im_start|>assistant\nHello!<|im_end|>\n", True), ("<|im_start|>user\nBye<|im_end|>\n", False)
    ]
    assert [s["trained"] for s in got[1]["rejected"]] == [True]
    assert got[2]["n_prompt_turns"] == 1 and got[2]["chosen"] == got[2]["rejected"] == []
    assert got[3]["n_prompt_turns"] == 0 and len(got[3]["chosen"]) == 1 and got[3]["rejected"] == []


def test_mixing_lifts_small_sources_and_keeps_every_document(spark):
    rows = [(i, "a b c d", "big") for i in range(900)] + [(i, "a b c d", "small") for i in range(900, 1000)]
    rows += [(1000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs.where("doc_id < 1000"), max_repeats=2.5)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == 900 and abs(counts["small"] - 250) < 10
    assert mixed.select("doc_id").distinct().count() == 1000
    low, high = mixed.select(F.min("mix.position"), F.max("mix.position")).first()
    assert 0 <= low and high <= 1
    even = mix_sources(docs.where("doc_id < 1000"), target_entropy=0.9).select("source", "mix.weight").distinct().collect()
    assert abs(sum(r["weight"] for r in even) - 1) < 1e-9
    assert mix_sources(docs).where("source IS NULL").count() >= 1
    assert mix_sources(docs.limit(0)).count() == 0


def test_toxicity_is_learned_from_insults(spark):
    # Made-up insult in made-up text.
    pick = random.Random(5)
    rows = []
    for i in range(600):
        words = [f"w{pick.randint(0, 300)}" for _ in range(40)]
        toxic = i % 5 == 0
        rows.append((i, " ".join(words + ["Blockhead"] * toxic), int(toxic)))
    docs = spark.createDataFrame(rows + [(600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 400"))
    scored = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, model).collect()}
    assert all(scored[i]["predicted"] == toxic for i, _, toxic in rows[400:])
    assert scored[600] == scored[601] and 0 <= scored[600]["score"] <= 1
    unlabelled = fit_toxicity(docs.where("doc_id >= 600"))
    assert {r["toxicity"]["score"] for r in score_toxicity(docs, unlabelled).collect()} == {0.5}


LONG = "Long paragraphs, with commas, tell an article from the page around it, as a rule of thumb. " * 4


@pytest.mark.parametrize("page,want", [
    # Made-up pages: site software that wraps everything in one form.
    (f"<body><form action='/'><nav>Menu</nav><div><p>{LONG}</p><p>End.</p></div><input value='x'></form></body>", [LONG, "End."]),
    (f"<body><form><article><p>{LONG}</p></article></form><form class='login'>Name <input></form></body>", [LONG]),
    # Short parts after the container that holds the paragraphs.
    (
        f"<article><div><p>{LONG}</p><p>{LONG}</p></div><h4>Notes</h4><ul><li>one</li><li>two</li></ul><p>Bye.</p></article><p>Imprint</p>",
        [LONG, LONG, "Notes", "one", "two", "Bye."],
    ),
    (f"<div><div><p>{LONG}</p><p>{LONG}</p></div><h5>Notes</h5><ol><li>one</li></ol></div>", [LONG, LONG, "Notes", "one"]),
])
def test_no_part_of_an_article_is_lost(page, want):
    assert main_text(page) == "\n\n".join(x.strip() for x in want)


@pytest.mark.parametrize("broken", ["<b>word ", "</i>word ", "<b>word</i> ", "<div>word ", "<li>word ", "<p><b>word "])
def test_broken_pages_take_no_longer_than_others(broken):
    start = time.perf_counter()
    assert main_text("<body>" + broken * 20_000).split() == ["word"] * 20_000
    assert time.perf_counter() - start < 5


def test_notices_count_where_their_words_stand_in_order(spark):
    cases = {
        "under cc " * 5: "",
        "with the " * 60: "",
        "in compliance with the license except in compliance with the use this file " * 3: "",
        **NOTICES,
        "Some text. Redistribution and use in source and binary forms, with or without any modification, are permitted.": "bsd",
        "Redistribution and use in source, binary forms, with or without modification, are permitted. More text.": "bsd",
        "Subject to the terms of the new Mozilla Public License": "mpl",
        "Licensed under CC BY-ND 4.0": "",
    }
    found = {r["doc_id"]: r for r in scan_licenses(corpus(spark, list(cases))).collect()}
    for i, (text, labels) in enumerate(cases.items()):
        assert (found[i]["labels"], found[i]["score"] > 0) == (labels, bool(labels)), text


def test_toxicity_is_learned_from_pairs_of_harmless_words(spark):
    pick = random.Random(2)

    def labelled(n):
        rows = []
        for _ in range(n):
            first, second = pick.random() < 0.5, pick.random() < 0.5
            words = pick.sample([f"w{i}" for i in range(30)], 8) + [("alpha", "beta")[first], ("gamma", "delta")[second]]
            rows.append((" ".join(pick.sample(words, 10)), int(first == second)))
        return spark.createDataFrame(rows, "text string, toxic int")

    scored = score_toxicity(labelled(500), fit_toxicity(labelled(2000)), threshold=0.5)
    assert scored.where("toxic = toxicity.predicted").count() > 450
