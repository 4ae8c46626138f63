"""Embedding whitening: project vectors on their leading principal components, scaled to unit variance.

The components are found by spectrum slicing.  The signs of the pivots of an LDL' factorisation of
``V - s I`` tell how many eigenvalues of the covariance ``V`` lie above ``s``; bisection with that count
isolates each leading eigenvalue, Rayleigh quotient iteration then converges on it cubically, and
two more counts certify that the eigenvalue found is the one with that number.

Vectors are first turned into whole numbers, which makes equal vectors equal for certain and their sums
exact.  The mean and covariance come from each distinct vector once, so copies carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import staged
from lodgekit.llm.vectors import column_totals, lists, matrix, usable_vectors
from lodgekit.sources.tables import read_table

COMPONENTS = 16
STEPS_PER_UNIT, OFFSET = 64, 1_000_000

# Eigenvalues under this share of the largest are rounding, not variance.
NEGLIGIBLE = 1e-13
EPS = np.finfo(float).eps


def eigenvalues_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of symmetric ``v`` exceed ``shift``: the positive pivots of LDL'.

    The largest remaining entry picks the pivot: a single one from the diagonal, or a 2 x 2
    block, which always has one eigenvalue of each sign.
    """
    a = v - shift * np.eye(len(v))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        p, q = divmod(int(np.abs(a).argmax()), len(a))
        if not a[p, q]:
            break
        if diagonal[i] >= 0.64 * abs(a[p, q]):
            above += a[i, i] > 0
            chosen, rest = [i], np.delete(np.arange(len(a)), i)
        else:
            above += 1
            chosen, rest = [p, q], np.delete(np.arange(len(a)), [p, q])
        side = a[np.ix_(rest, chosen)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(chosen, chosen)], side.T)
    return above


def _rayleigh(v: np.ndarray, shift: float, others: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, at right angles to ``others``."""
    size = np.abs(v).sum(axis=0).max()
    x = np.random.default_rng(seed).standard_normal(len(v))
    value, best = shift, np.inf
    for step in range(60):
        x -= others.T @ (others @ x)
        x /= np.linalg.norm(x)
        if step > 1:  # two steps of inverse iteration first, to turn towards the nearest eigenvector
            value = x @ v @ x
            error = np.linalg.norm(v @ x - value * x)
            if error <= 4 * EPS * size or (step > 8 and error >= best):
                break
            best = min(best, error)
        try:
            x = np.linalg.solve(v - value * np.eye(len(v)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(v - (value + 4 * EPS * size) * np.eye(len(v)), x)
    return float(x @ v @ x), x


def leading_eigenpairs(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Returns fewer than ``wanted`` if the rest is negligible.  Equal eigenvalues get vectors at
    right angles to each other.
    """
    size = np.abs(v).sum(axis=0).max() if len(v) else 0.0
    floor = NEGLIGIBLE * size
    if not size:
        return np.empty(0), np.empty((0, len(v)))
    counts = {size * (1 + 1e-9): 0, floor: eigenvalues_above(v, floor)}

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(v, shift)
        return counts[shift]

    values: list[float] = []
    vectors = np.empty((0, len(v)))
    tight = 64 * EPS * size
    for number in range(1, min(wanted, counts[floor]) + 1):
        # Everything counted so far narrows the interval that holds eigenvalue ``number``.
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        while True:
            alone = count(low) == number and count(high) == number - 1
            if alone or high - low <= tight:
                near = np.array(values) - low <= 1e-3 * size if values else np.zeros(0, bool)
                value, vector = _rayleigh(v, (low + high) / 2, vectors[near], number)
                margin = max(tight, 1e-12 * value)
                if low - margin <= value <= high + margin and (
                    count(value - margin) >= number > count(value + margin)
                ):
                    break
                if high - low <= tight:
                    raise ArithmeticError(f"Eigenvalue {number} cannot be separated.")
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors."""

    n: int
    sums: np.ndarray  # per dimension, whole numbers
    eigenvalues: np.ndarray
    components: np.ndarray  # one unit vector per row
    trace: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``; the whole part of the mean is taken off exactly."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - sums) ** 2`` per row; null where that is beyond a long."""
        apart = self.n * (x - self.sums // self.n) - self.sums % self.n
        beyond = (self.n * self.centred(x) ** 2 * self.n).sum(axis=1) >= 2.0**63
        return pa.array((apart * apart).sum(axis=1), mask=beyond)


def whole_numbers(vector: Column) -> Column:
    """Each entry as ``floor(64 * entry) + 1000000``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET)


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Learn from every distinct ``vector`` of whole numbers."""
    fit = staged(vectors.select("vector").distinct(), "distinct-vectors")

    def sums(parts: Iterator[np.ndarray]) -> np.ndarray | None:
        totals = [np.append(x.sum(axis=0), len(x)) for x in parts]
        return np.sum(totals, axis=0)[None] if totals else None

    *total, n = column_totals(fit, length, sums, 1, "long")[0].tolist()
    found = Whitening(n, np.array(total), np.empty(0), np.empty((0, length)), 0.0, 0.0)

    def products(of):
        def measure(parts: Iterator[np.ndarray]) -> np.ndarray | None:
            squares = [y.T @ y for y in map(of, parts)]
            return np.sum(squares, axis=0) if squares else None

        return measure

    covariance = column_totals(fit, length, products(found.centred), length) / n
    found.trace = float(np.trace(covariance))
    found.eigenvalues, found.components = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if len(found.eigenvalues):
        whitened = column_totals(fit, length, products(found.whiten), len(found.eigenvalues)) / n
        found.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return found


def whitened_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per usable vector and component, with the settings' figures repeated on each.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (n squared times the squared distance from the mean, exact; null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity).  Repeated rows stay repeated.  Components without
    variance are left out, so a table with fewer than two distinct vectors gives no rows.
    Unusable vectors: see ``usable_vectors``.
    """
    rows, length = usable_vectors(table, key, vector)
    rows = rows.select("key", whole_numbers(F.col("vector")).alias("vector"))
    key_type = rows.schema["key"].dataType.simpleString()
    empty = (
        f"`{key}` {key_type}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"
    )
    model = fit_whitening(rows, length, components) if length else None
    if model is None or not len(model.eigenvalues):
        return table.sparkSession.createDataFrame([], empty)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), length)
            columns = [batch.column(0), model.deviations(x), lists(model.whiten(x))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues])
    scored = rows.mapInArrow(project, f"key {key_type}, deviation long, whitened array<double>")
    return scored.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened form of every embedding."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))
