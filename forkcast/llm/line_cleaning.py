"""Line-first document cleaning.

Every line of a document is judged on its own: does it end like a sentence, does it look like a
navigation bar, is it page boilerplate, is it mostly symbols or shouting. Failing lines are
removed, and a document that loses too much of its text this way is rejected. Two document rules
come first: too few words, or mostly repeated phrases.

Everything is a column expression, so a document never leaves its task and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.sources.tables import table_path

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Characters that may close a sentence, with closing quotes and brackets allowed after them.
SENTENCE_END = r"[.!?…:;。！？।؟][\"'”’»)\]]*\s*$"
END_CHARS = 6

# Page furniture in the languages a crawl holds most of.
BOILERPLATE = (
    r"(?i)\b(cookies? (policy|settings|preferences)|accept (all )?cookies|enable javascript|"
    r"terms (of use|of service|and conditions)|privacy policy|all rights reserved|"
    r"sign (in|up) (now|here|to)|subscribe (now|to our)|click here|share (this|on)|skip to (main )?content|"
    r"lorem ipsum|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)\b"
)


def _window_keys(words: Column) -> Column:
    """Sorted 64-bit keys of all three-word windows: the window's hash above, its position below."""
    bits = F.length(F.bin(F.size(words)))
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    return F.sort_array(
        F.transform(starts, lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long")))
    )


def _repeated_words(keys: Column, n_words: Column) -> Column:
    """Number of words inside a three-word window that occurs at least twice, from the sorted keys."""
    bits = F.length(F.bin(n_words))
    gram = lambda key: F.call_function("shiftright", key, bits)
    repeated = F.filter(
        keys, lambda key, j: (gram(key) == gram(F.get(keys, j - 1))) | (gram(key) == gram(F.get(keys, j + 1)))
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    starts = F.sort_array(F.transform(repeated, lambda key: key.bitwiseAND(mask)))
    # Windows overlap: each start adds the words since the last start, three at most.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(-3).cast("long").alias("last")),
        lambda acc, i: F.struct(
            (acc["total"] + F.least(F.lit(3).cast("long"), i - acc["last"])).alias("total"), i.alias("last")
        ),
        lambda acc: acc["total"],
    )


def _line_fails(line: Column) -> Column:
    """True for a line that is no sentence, or is navigation, markup noise, shouting or boilerplate."""
    navigation = line.contains(" | ") | line.contains(" » ") | line.contains(" › ") | line.contains(" • ")
    return (
        ~F.substring(line, -END_CHARS, END_CHARS).rlike(SENTENCE_END)
        | (navigation & (F.regexp_count(line, F.lit(r" [|»›•] ")) >= 3))
        | (F.regexp_count(line, F.lit(SYMBOLS)) * 10 > F.length(line))
        | ((F.length(line) >= 20) & (F.upper(line) == line) & (F.lower(line) != line))
        | line.rlike(BOILERPLATE)
    )


def judge_lines(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_removed: float = 0.5,
    into: str = "quality",
) -> DataFrame:
    """Judge every document by its lines and add the outcome as the struct column ``into``.

    ``docs`` needs a ``text`` column; every other column is passed through, and a column already
    named ``into`` is replaced. The struct holds the text without its failing lines
    (``clean_text``), the counts behind the verdict (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``removed_chars``), ``base_failed`` (too short or too
    repetitive) and ``kept``.

    Words are runs of anything but ASCII white space. A null or empty text has no words: all its
    counts are 0, ``clean_text`` is empty and it is not kept. Repeated rows get an outcome each.
    Lines without a word are neither judged nor counted. A text with no failing line comes back
    unchanged, blank lines included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into])
    read = docs.select(
        row.alias("row"),
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")).alias("lines"),
    )
    judged = read.select(
        "row",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_keys(F.col("words")).alias("window_keys"),
        F.length(F.array_join("lines", "")).cast("long").alias("line_chars"),
        F.filter("lines", lambda line: ~_line_fails(line)).alias("passed"),
    ).withColumns(
        {
            "removed_chars": F.col("line_chars") - F.length(F.array_join("passed", "")),
            "n_repeat_words": _repeated_words(F.col("window_keys"), F.col("n_words")),
        }
    )
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    few_removed = F.col("removed_chars") <= max_removed * F.col("line_chars")
    # Always true. Spark moves filters on computed columns below their computation and would split every
    # text once per word there; it leaves a filter in place if the column isn't deterministic.
    in_place = F.monotonically_increasing_id() >= 0
    outcome = F.struct(
        F.when(F.col("removed_chars") == 0, F.col("text")).otherwise(F.array_join("passed", "\n")).alias("clean_text"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "removed_chars",
        base_failed.alias("base_failed"),
        (~base_failed & few_removed & in_place).alias("kept"),
    )
    return judged.select("row.*", outcome.alias(into))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document of the corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return judge_lines(docs).select("doc_id", "quality.*").drop("clean_text")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines; columns as in ``docs``.

    Where the table carries the text length as ``n_chars``, it follows the cleaned text.
    """
    passed = judge_lines(docs, into="line_verdict").where("line_verdict.kept")
    changed = {"text": F.col("line_verdict.clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("line_verdict.clean_text").cast(docs.schema["n_chars"].dataType)
    return passed.withColumns(changed).select(*[F.col(f"`{c}`") for c in docs.columns])
