"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words. An insult aimed at somebody is more than the sum
of its words, so the model also learns a short vector per term, and the product of two terms' vectors
is the weight of meeting them in one text. All pairs are summed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.word_arrays import NOT_ALPHANUMERIC, small_batches, text_bytes, word_bounds, word_hashes
from forkcast.sources.tables import table_path

ship_with_tasks(__name__)

MAX_TRAINING_ROWS = 20_000
# Terms that are looked at in pairs, and texts at a time.
PAIRED_TERMS = 1_000
PAIRED_ROWS = 4_096
FACTORS = 4
STEPS = 3_000  # mini-batches, however few the rows are
BATCH = 64


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term hashes of each text, end to end, and the row each belongs to."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_bounds(data, offsets, NOT_ALPHANUMERIC)
    hashes = word_hashes(data, starts, ends, lower=True)
    terms = [np.unique(hashes[a:b]) for a, b in zip(before[:-1], before[1:], strict=True)]
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    return np.concatenate([np.zeros(0, np.uint64), *terms]), rows


class FactorizationMachine:
    """Second-order factorization machine on binary features, fitted by Adagrad on the logistic loss."""

    def __init__(self, terms: np.ndarray, factors: int, seed: int) -> None:
        self.terms = terms  # sorted hashes
        self.bias = 0.0
        self.weights = np.zeros(len(terms))
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (len(terms), factors))

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are terms of the model, and their places in it."""
        if not len(self.terms):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        return known, at[known]

    def margin(self, at: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sums of its terms' vectors."""
        vectors = self.vectors[at]
        sums = np.stack([np.bincount(rows, v, n_rows) for v in vectors.T], axis=1)
        squares = np.bincount(rows, (vectors**2).sum(axis=1), n_rows)
        linear = np.bincount(rows, self.weights[at], n_rows)
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums

    def fit(self, at: np.ndarray, rows: np.ndarray, labels: np.ndarray, epochs: int, rate: float, decay: float, seed: int) -> None:
        """Pass over the rows in mini-batches; both labels weigh the same in total."""
        share = min(max(labels.mean(), 1e-6), 1 - 1e-6)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        begins = np.searchsorted(rows, np.arange(len(labels) + 1))
        seen_w, seen_v, seen_b = np.full(len(self.terms), 1e-6), np.full(self.vectors.shape, 1e-6), 1e-6
        random = np.random.default_rng(seed)
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for first in range(0, len(order), BATCH):
                chosen = order[first : first + BATCH]
                sizes = begins[chosen + 1] - begins[chosen]
                terms = np.concatenate([at[begins[r] : begins[r + 1]] for r in chosen])
                local = np.repeat(np.arange(len(chosen)), sizes)
                margin, sums = self.margin(terms, local, len(chosen))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
                used, place = np.unique(terms, return_inverse=True)
                slope = np.bincount(place, error[local], len(used)) + decay * self.weights[used]
                pull = error[local][:, None] * (sums[local] - self.vectors[terms])
                turn = np.stack([np.bincount(place, p, len(used)) for p in pull.T], axis=1) + decay * self.vectors[used]
                seen_w[used] += slope**2
                seen_v[used] += turn**2
                seen_b += error.sum() ** 2
                self.weights[used] -= rate * slope / np.sqrt(seen_w[used])
                self.vectors[used] -= rate * 0.2 * turn / np.sqrt(seen_v[used])
                self.bias -= rate * error.sum() / np.sqrt(seen_b)


def fit_toxicity(
    labelled: DataFrame,
    *,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    min_texts: int = 5,
    min_deviation: float = 3.0,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on at most ``max_rows`` labelled texts, chosen by a hash of the text.

    Rows without a label are left out. Only terms that tell something about the label get weights: those
    in at least ``min_texts`` texts whose count in toxic texts lies ``min_deviation`` standard deviations
    or more from what chance would give, alone or together with another of the commonest terms. Without
    this choice, rare words of single texts are learned.
    The driver receives the chosen texts only, so its memory is bounded by ``max_rows``. Without
    labelled rows, or with one label only, the model gives every text the score 0.5.
    """
    sample = (
        labelled.where(F.col(label).isNotNull())
        .select(F.col("text").cast("string").alias("text"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label")
        .limit(max_rows)
        .mapInArrow(_term_rows, "label int, terms binary")
        .toPandas()
    )
    terms = [np.frombuffer(t, np.uint64) for t in sample["terms"]]
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms]).astype(np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *terms])
    labels = sample["label"].to_numpy(dtype=np.int64)
    distinct, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    share = labels.mean() if len(labels) else 0.0
    surplus = np.bincount(place, labels[rows], len(distinct)) - counts * share
    telling = np.abs(surplus) >= min_deviation * np.sqrt(counts * share * (1 - share))
    commonest = np.sort(np.argsort(-counts, kind="stable")[:PAIRED_TERMS])
    telling[commonest] |= _telling_in_pairs(commonest, place, rows, labels, min_texts, 2 * min_deviation)
    chosen = (counts >= min_texts) & telling
    model = FactorizationMachine(distinct[chosen], FACTORS, seed)
    if 0 < share < 1:
        known, at = model.locate(hashes)
        epochs = max(1, round(STEPS * BATCH / len(labels)))
        model.fit(at, rows[known], labels, epochs, 0.1, 1e-5, seed)
    return model


def _telling_in_pairs(terms: np.ndarray, place: np.ndarray, rows: np.ndarray, labels: np.ndarray, min_texts: int, min_deviation: float) -> np.ndarray:
    """Which of the ``terms`` say more about the label beside another one than both do on their own.

    ``place`` and ``rows`` are the term and the text of every occurrence.
    """
    together, toxic = np.zeros((2, len(terms), len(terms)), np.float32)
    begins = np.searchsorted(rows, np.arange(0, len(labels) + PAIRED_ROWS, PAIRED_ROWS))
    for number, (first, last) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
        at = np.minimum(np.searchsorted(terms, place[first:last]), len(terms) - 1)
        known = terms[at] == place[first:last]
        chosen = labels[number * PAIRED_ROWS : (number + 1) * PAIRED_ROWS]
        present = np.zeros((len(chosen), len(terms)), np.float32)
        present[rows[first:last][known] - number * PAIRED_ROWS, at[known]] = 1
        together += present.T @ present
        toxic += present[chosen == 1].T @ present[chosen == 1]
    if not len(labels) or not len(terms):
        return np.zeros(len(terms), bool)
    share = labels.mean()
    alone = np.diag(toxic) / np.diag(together) - share
    surplus = np.abs(toxic - together * (share + alone[:, None] + alone))
    np.fill_diagonal(surplus, 0)
    return ((together >= min_texts) & (surplus > min_deviation * np.sqrt(together * share * (1 - share)))).any(axis=1)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        terms, rows = _terms(batch["text"])
        parts = np.split(terms, np.searchsorted(rows, np.arange(1, len(batch)))) if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array([p.tobytes() for p in parts], pa.binary())], ["label", "terms"])


def score_toxicity(docs: DataFrame, model: FactorizationMachine, *, threshold: float = 0.7, into: str = "toxicity") -> DataFrame:
    """Add the struct column ``into`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is read. Null and empty texts get the score of a text without terms. The model holds
    the terms of its bounded training sample, so sending it to every task does not grow with the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for batch in batches:
            terms, rows = _terms(pa.Array.from_pandas(batch, type=pa.large_string()))
            known, at = fitted.locate(terms)
            margin, _ = fitted.margin(at, rows[known], len(batch))
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    scored = docs.select(F.struct(*kept).alias("row"), scores(F.col("text").cast("string")).alias("score"))
    return scored.select("row.*", F.struct("score", (F.col("score") >= threshold).cast("int").alias("predicted")).alias(into))


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on labelled documents that are not held out.

    At most MAX_TRAINING_ROWS labels are drawn, by a hash of their ``doc_id``, before the texts are looked
    up. So the join broadcasts a bounded table, and no other text leaves its task.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    learned = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = learned.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TRAINING_ROWS)
    model = fit_toxicity(docs.join(F.broadcast(drawn), "doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.*")
