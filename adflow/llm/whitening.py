"""Whiten embedding vectors: project them on their leading components, each with variance one.

The covariance is summed by Spark over the distinct vectors, so copies do not
count more than other texts.  Its leading eigenvalues are found by slicing the
spectrum: factorising the covariance less a shift as LDL^T shows, by the signs
of D, how many eigenvalues lie above the shift.  Halving an interval until one
eigenvalue is left in it isolates each, Rayleigh quotient iteration then
converges to it within a few steps, and counts just below and above the result
certify that it is the eigenvalue of that number.

Vectors are first turned into whole numbers, so their sums and deviations from
the mean are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table, saved
from adflow.llm.vectors import matrix, summed, units, usable

SCALE = 256
COMPONENTS = 4
# Eigenvalues closer than this share of the largest possible one count as equal or as zero.
RELATIVE_GAP = 1e-13


def count_above(symmetric: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above a shift: the positive signs of D in LDL^T.

    Each step removes the largest remaining entry, either one on the diagonal
    or a block of two, which has one eigenvalue of each sign.
    """
    rest = symmetric - shift * np.eye(len(symmetric))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        first = int(diagonal.argmax())
        row, column = divmod(int(np.abs(rest).argmax()), len(rest))
        largest = abs(rest[row, column])
        if largest == 0:
            break
        # This bound keeps the entries of the remaining matrix from growing.
        if diagonal[first] >= 0.64 * largest:
            pivot = [first]
            above += rest[first, first] > 0
        else:
            pivot = [row, column]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        link = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - link @ np.linalg.solve(rest[np.ix_(pivot, pivot)], link.T)
        rest = (rest + rest.T) / 2
    return above


def _solved(symmetric: np.ndarray, shift: float, vector: np.ndarray, step: float) -> np.ndarray:
    """One step of inverse iteration; a shift that is an eigenvalue is moved by ``step``."""
    identity = np.eye(len(symmetric))
    while True:
        try:
            result = np.linalg.solve(symmetric - shift * identity, vector)
            if np.isfinite(result).all():
                return result
        except np.linalg.LinAlgError:
            pass
        shift += step


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out.  Equal eigenvalues
    get perpendicular eigenvectors.
    """
    size = len(covariance)
    bound = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    gap = bound * RELATIVE_GAP
    values, vectors = [], np.zeros((0, size))

    def without_found(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - vectors.T @ (vectors @ vector)
        return vector / np.linalg.norm(vector)

    available = count_above(covariance, size * gap) if bound else 0
    for number in range(1, min(count, available) + 1):
        low, high = size * gap, bound + gap

        def halve() -> None:
            nonlocal low, high
            middle = (low + high) / 2
            if count_above(covariance, middle) >= number:
                low = middle
            else:
                high = middle

        while high - low > gap and count_above(covariance, low) - count_above(covariance, high) > 1:
            halve()
        vector = without_found(np.random.default_rng(number).standard_normal(size))
        while True:
            # The eigenvalue inside is the closest to the middle, so this turns towards its vector.
            for _ in range(2):
                vector = without_found(_solved(covariance, (low + high) / 2, vector, gap))
            for _ in range(8):
                value = float(vector @ covariance @ vector)
                if np.linalg.norm(covariance @ vector - value * vector) <= gap:
                    break
                vector = without_found(_solved(covariance, value, vector, gap))
            certified = count_above(covariance, value + 4 * gap) < number <= count_above(covariance, value - 4 * gap)
            if certified or high - low <= gap:
                break
            halve()
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


class Whitening(NamedTuple):
    """A fitted projection of integer vectors."""

    scale: int
    vectors: int  # distinct vectors it was fitted on
    sums: np.ndarray  # their sum in each dimension
    values: np.ndarray  # variance along each component
    components: np.ndarray  # unit vectors, one row each
    total: float  # variance over all dimensions

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Each vector less the mean, times the number of vectors: whole numbers."""
        return self.vectors * rows - self.sums

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (self.deviations(rows) / self.vectors) @ (self.components / np.sqrt(self.values)[:, None]).T


def fit(distinct: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> Whitening:
    """Fit on a table of distinct integer vectors in the column ``x``.

    Should lengths differ, the length that most of the vectors have is used,
    and the longest of these.
    """
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("vectors"))
    common = lengths.where("size > 0").orderBy(F.desc("vectors"), F.desc("size")).first()
    if common is None:
        return Whitening(scale, 0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    size, count = common["size"], common["vectors"]
    alike = distinct.where(F.size("x") == size)
    sums = summed(alike, lambda batch: matrix(batch.column("x"), size).sum(axis=0), (size,))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = (count * matrix(batch.column("x"), size) - sums) / count
        return centred.T @ centred

    covariance = summed(alike, products, (size, size), np.float64) / count
    values, vectors = leading_components(covariance, components)
    return Whitening(scale, count, sums, values, vectors, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the projected distinct vectors is from the identity matrix."""
    size, kept = len(model.sums), len(model.values)
    if not kept:
        return 0.0

    def products(batch: pa.RecordBatch) -> np.ndarray:
        projected = model.project(matrix(batch.column("x"), size))
        return projected.T @ projected

    covariance = summed(distinct.where(F.size("x") == size), products, (kept, kept), np.float64) / model.vectors
    return float(np.abs(covariance - np.eye(kept)).max())


def _squared_lengths(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares by row; None where one does not fit a 64-bit integer."""
    rough = (deviations.astype(np.float64) ** 2).sum(axis=1)
    exact = (deviations**2).sum(axis=1).tolist()
    for at in np.flatnonzero(rough > 2.0**62):
        value = sum(int(entry) ** 2 for entry in deviations[at])
        exact[at] = value if value < 1 << 63 else None
    return exact


def whiten(
    vectors: DataFrame,
    components: int = COMPONENTS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Project every vector on the leading components of the table.

    Returns one row per vector and component: ``vec_id``, ``component`` (from
    1), ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean in whole units, times ``n`` squared; null if beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (see the function of that name).

    Vectors that are null, hold null, infinite or NaN entries, have entries of
    2**31 / ``scale`` or more, or differ in length from most others give no
    rows.  Repeated rows all get theirs.  There are fewer components when the
    vectors vary in fewer directions, and none when all are equal.
    """
    vector = vectors[f"`{vector_col}`"]
    source = vectors.where(usable(vector, scale)).select(
        vectors[f"`{id_col}`"].alias("vec_id"), units(vector, scale).alias("x")
    )
    distinct = saved(source.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, scale, components)
    error = identity_error(distinct, model)
    size, kept = len(model.sums), len(model.values)
    id_type = source.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("x"), size)
            each = np.repeat(np.arange(len(rows)), kept)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(each)),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows)),
                    "deviation": pa.array(_squared_lengths(model.deviations(rows)), pa.int64()).take(pa.array(each)),
                    "whitened": model.project(rows).ravel(),
                    "explained": np.tile(model.values / model.total, len(rows)),
                }
            )

    projected = source.where((F.size("x") == size) & F.lit(kept > 0)).mapInArrow(
        run, f"vec_id {id_type}, component int, deviation bigint, whitened double, explained double"
    )
    return projected.select(
        "vec_id",
        "component",
        F.lit(model.vectors).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embedding table."""
    return whiten(read_table(spark, data_dir, "embeddings"))
