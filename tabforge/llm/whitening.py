"""Whitening of embeddings by their principal components, for any number of rows.

Vectors are put on an integer grid first, so that sums and distances are exact. The centred
rows are then made orthogonal by repeated Gram passes (shifted CholeskyQR): a pass sums up
the products of all pairs of dimensions, its Cholesky factor turns the rows by a triangular
solve, and the next pass works on the turned rows. The factors multiply to the R of a QR
decomposition, whose singular vectors are the components, without the loss of digits that
a single Gram matrix brings. The driver sees as many numbers as a Gram matrix has, however
many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.tables import stored
from tabforge.sources.tables import load

#: Steps of the grid for one unit, and its origin.
GRID, ORIGIN = 64, 1_000_000
PASSES = 3
#: A component needs this share of the largest one's variance; below it, only rounding is left.
LEAST_SHARE = 1e-13
#: Larger entries would leave the integers that doubles hold exactly.
LARGEST = float(1 << 46)
#: Rows that a task works on at once.
ROWS = 4096

WHITENED = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])


def _grids(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, grid points) of the usable vectors, by length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)
        usable = (np.abs(values) <= LARGEST).all(axis=1)  # not for NaN, which stands for null too
        yield rows[usable], np.floor(GRID * values[usable]).astype(np.int64) + ORIGIN


@dataclass
class Whitening:
    """Components fitted on ``n`` vectors; ``turn`` maps centred grid points to whitened values."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: list[float] = field(default_factory=list)
    identity_error: float = 0.0

    def centred(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row numbers, n times the distance from the mean, exact) of the vectors of this model's length."""
        for rows, grid in _grids(column):
            if grid.shape[1] == len(self.sums):
                return rows, grid * self.n - self.sums
        return np.zeros(0, np.int64), np.zeros((0, len(self.sums)), np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _gram(vectors: DataFrame, model: Whitening, turned: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of their dimensions, after ``turned``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in _batches(batches):
            x = turned(model.centred(batch.column(0))[1] / model.n)
            total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    parts = vectors.mapInArrow(add_up, "place long, part double").groupBy("place").agg(F.sum("part").alias("total")).toArrow().sort_by("place")
    total = parts.column("total").to_numpy()
    side = int(round(len(total) ** 0.5))
    return total.reshape(side, side)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of usable vectors of the commonest length (the longest of several), and their sums."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            for rows, grid in _grids(batch.column(0)):
                if len(rows):
                    size = grid.shape[1]
                    columns = [np.full(size, size), np.arange(size), np.full(size, len(rows)), grid.sum(axis=0)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "place", "n", "total"])

    parts = vectors.mapInArrow(add_up, "size long, place long, n long, total long")
    found = stored(parts.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "sums")
    usual = found.agg(F.max(F.struct("n", "size")).alias("m")).first()["m"]
    if usual is None:
        return 0, np.zeros(0, np.int64)
    rows = found.where(F.col("size") == usual["size"]).orderBy("place").toArrow()
    return usual["n"], rows.column("total").to_numpy()


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Lower Cholesky factor; dimensions that depend on others get the least shift that works."""
    least = np.trace(gram) * np.finfo(float).eps
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram)))
        except np.linalg.LinAlgError:
            shift = max(2 * shift, least)


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening:
    """Components of the vectors' covariance, by falling variance.

    Null vectors and those with a null, NaN, infinite or very large entry (2^46) don't count, nor
    do vectors of another length than most. Constant or dependent dimensions give fewer
    components; without any variance there are none.
    """
    vectors = df.select(F.col(vector).cast("array<double>").alias("v"))
    n, sums = _sums(vectors)
    model = Whitening(n, sums, np.zeros((len(sums), 0)))
    if not n:
        return model
    factors: list[np.ndarray] = []

    def turned(x: np.ndarray) -> np.ndarray:
        for lower in factors:
            x = np.linalg.solve(lower, x.T).T
        return x

    whole = np.eye(len(sums))
    for number in range(PASSES):
        gram = _gram(vectors, model, turned)
        if not np.trace(gram) > 0:
            return model
        size = len(sums)
        shift = 11 * size * (n + size + 1) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2) if number == 0 else 0.0
        factors = [*factors, _factor(gram, shift)]
        whole = factors[-1].T @ whole
    _, spread, turns = np.linalg.svd(whole)
    variance = spread**2 / n
    kept = int((variance[:components] > LEAST_SHARE * variance[0]).sum())
    model.turn = turns[:kept].T / np.sqrt(variance[:kept])
    model.explained = (variance[:kept] / variance.sum()).tolist()
    turn = model.turn
    model.identity_error = float(np.abs(_gram(vectors, model, lambda x: x @ turn) / n - np.eye(kept)).max())
    return model


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of the rows whose vector counts, with ``whitened``: their
    components at unit variance, and ``deviation``: the squared distance from the mean on the grid, times
    n squared (exact; null where it exceeds 64 bits). Columns named as a result give way to it.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in WHITENED.names]
    inner = [T.StructField(f"c{i}", df.schema[c].dataType) for i, c in enumerate(keep)]
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        for batch in _batches(batches):
            rows, far = fitted.centred(batch.column(0))
            values = (far / fitted.n if fitted.n else far) @ fitted.turn
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((far * far).sum(axis=1), mask=~fits)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * fitted.turn.shape[1]
            kept = [c.take(pa.array(rows)) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([*kept, deviation, pa.ListArray.from_arrays(offsets, values.ravel())], names=[f.name for f in [*inner, *WHITENED]])

    chosen = df.select(F.col(vector).cast("array<double>").alias("v"), *[F.col(c).alias(f.name) for c, f in zip(keep, inner)])
    return chosen.mapInArrow(run, T.StructType([*inner, *WHITENED])).toDF(*keep, *WHITENED.names)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each embedding and component, with the share of variance that the component explains."""
    embeddings = load(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings)
    shares = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    rows = whiten(embeddings, model, keep=["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
