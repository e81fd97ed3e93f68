"""Whitening of embeddings: centred, turned onto their main directions, and scaled to unit variance.

Three passes over the vectors, each of which leaves only sums per dimension or pair of dimensions: the
means, the covariance around them, and the covariance of the result as a check. Everything the driver
receives is bounded by the number of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.eigenpairs import leading_eigenpairs
from forkcast.sources.tables import table_path

ship_with_tasks(__name__)

COMPONENTS = 32
# Vectors are counted in steps of 1 / STEPS, from ORIGIN on, so that sums over them are exact.
STEPS = 64
ORIGIN = 1_000_000
LARGEST = float(1 << 45)  # entries from here on have no exact number of steps
_LONG_MAX = (1 << 63) - 1


@dataclass
class Whitening:
    """Means and main directions of a set of vectors, in steps."""

    n: int
    sums: np.ndarray  # exact, one Python integer per dimension
    directions: np.ndarray  # unit eigenvectors of the covariance, as columns
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def offsets(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far vectors lie from the mean: whole steps from its floor, and the rest of it times n."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n for s in self.sums], dtype=np.int64)
        return steps - whole, rest

    def centred(self, steps: np.ndarray) -> np.ndarray:
        near, rest = self.offsets(steps)
        return near - rest / self.n

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - S)^2, exact; null where it does not fit 64 bits."""
        near, rest = self.offsets(steps)
        if near.size and near.shape[1] * (float(self.n) * (np.abs(near).max() + 1.0)) ** 2 >= _LONG_MAX / 2:
            near = near.astype(object)
        sums = ((self.n * near - rest) ** 2).sum(axis=1).tolist()
        return [s if s <= _LONG_MAX else None for s in sums]


def _complete(vector: Column) -> Column:
    """True for vectors without a null, infinite or uncountably large entry (NaN counts as larger than all)."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def _steps(vectors: pa.Array, size: int) -> np.ndarray:
    """Number of steps of every entry, one row per vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, size) + ORIGIN


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and sums of their steps, for the most common length (the longer on a tie)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for size in np.unique(lengths):
                steps = _steps(batch["vector"].filter(pa.array(lengths == size)), size)
                known = totals.setdefault(int(size), [0, np.zeros(size, dtype=object)])
                known[0] += len(steps)
                known[1] += steps.sum(axis=0)
        for size, (n, sums) in totals.items():
            rows = {"length": [size] * size, "place": range(size), "n": [n] * size, "total": [str(s) for s in sums]}
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("length", "int32"), ("place", "int32"), ("n", "int64"), ("total", "string")]))

    added = vectors.mapInArrow(add, "length int, place int, n long, total string")
    added = added.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    most = added.agg(F.max(F.struct("n", "length"))).first()[0]
    if most is None:
        return 0, []
    rows = added.where(F.col("length") == most["length"]).orderBy("place").collect()
    return most["n"], [int(r["total"]) for r in rows]


def _covariance(vectors: DataFrame, model: Whitening, size: int, into: int, place) -> np.ndarray:
    """Mean product of every two of the ``into`` numbers that ``place`` gives each vector of length ``size``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((into, into))
        for batch in batches:
            placed = place(model, _steps(batch["vector"], size))
            total += placed.T @ placed
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(into), pa.int32()), "products": [r.tobytes() for r in total]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, products in zip(batch["i"].to_pylist(), batch["products"].to_pylist(), strict=True):
                totals[i] = totals.get(i, 0.0) + np.frombuffer(products)
        rows = {"i": pa.array(totals, pa.int32()), "products": pa.array([r.tobytes() for r in totals.values()], pa.binary())}
        yield pa.RecordBatch.from_pydict(rows)

    schema = "i int, products binary"
    rows = vectors.where(F.col("length") == size).mapInArrow(add, schema).repartition("i").mapInArrow(merge, schema).collect()
    return np.stack([np.frombuffer(r["products"]) for r in sorted(rows, key=lambda r: r["i"])]) / model.n


def fit_whitening(embeddings: DataFrame, *, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all complete vectors; None when there are none.

    Vectors that are null, empty, or hold a null, infinite or not-a-number entry are left out, and so are
    those of another length than most. Directions in which all vectors agree have no variance to scale, so
    fewer than ``components`` are kept where the vectors span fewer.
    """
    vectors = _vectors(embeddings, column).where("length > 0")
    n, sums = _sums(vectors)
    if not n:
        return None
    size = len(sums)
    none = np.zeros((size, 0))
    model = Whitening(n, np.array(sums, dtype=object), none, np.zeros(0), np.zeros(0))
    covariance = _covariance(vectors, model, size, size, Whitening.centred)
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    trace = float(np.trace(covariance))
    varied = int(np.count_nonzero(values > trace * size * np.finfo(float).eps))
    model = Whitening(n, model.sums, directions[:, :varied], values[:varied], values[:varied] / (trace or 1.0))
    if varied:
        result = _covariance(vectors, model, size, varied, Whitening.project)
        model.identity_error = float(np.abs(result - np.eye(varied)).max())
    return model


def _vectors(embeddings: DataFrame, column: str) -> DataFrame:
    vector = F.col(f"`{column}`")
    return embeddings.where(_complete(vector)).select(F.size(vector).alias("length"), vector.cast("array<double>").alias("vector"))


def whiten(embeddings: DataFrame, model: Whitening | None, *, column: str = "embedding", into: str = "whitened") -> DataFrame:
    """The complete vectors' rows, with the struct column ``into`` added; all other columns are kept.

    It holds ``values`` (the whitened vector, its entry of largest variance first) and ``deviation``, the
    exact square distance from the mean times n, in steps (null where that exceeds 64 bits). Rows that
    :func:`fit_whitening` leaves out are dropped; repeated rows stay. Without a model the result is empty.
    """
    kept = [F.col(f"`{c}`") for c in embeddings.columns if c != into]
    vector = F.col(f"`{column}`")
    rows = embeddings.where(_complete(vector) & (F.size(vector) == (len(model.sums) if model else -1)))
    rows = rows.select(F.struct(*kept).alias("row"), vector.cast("array<double>").alias("vector"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch["vector"], len(model.sums))
            values = model.project(steps)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            columns = [batch["row"], pa.ListArray.from_arrays(ends, values.ravel()), pa.array(model.deviations(steps), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "values", "deviation"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, values array<double>, deviation long"
    return rows.mapInArrow(project, schema).select("row.*", F.struct("values", "deviation").alias(into))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding on the main directions of all of them: one row per vector and component."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    model = fit_whitening(embeddings)
    known = model or Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    rows = whiten(embeddings, model).select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("place", "value"))
    shares = F.array(*[F.lit(float(x)) for x in known.explained]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(known.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(known.identity_error).cast("double").alias("identity_error"),
    )
