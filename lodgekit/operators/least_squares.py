"""Least squares from one pass: every linear model over the same rows is solved from their joint moments.

The number of rows, the means and the centred products of all features and the label say everything that
a least-squares fit needs.  Moments of parts of a table merge into those of the whole, so each task
reduces its rows to one small matrix and any number of feature subsets and penalties is then solved on the
driver without reading the rows again.  Memory grows with the square of the number of features, not with rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096
_PARTIAL = "part string, row int, n long, means array<double>, products array<double>"


@dataclass
class Moments:
    """Row count, means and centred products of the features, with the label last."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def solve(self, features: np.ndarray | None = None, reg_param: float = 0.0) -> LinearFit:
        """Least squares with intercept over some of the features (all by default).

        ``reg_param`` is a ridge penalty on standardised coefficients, scaled like that of MLlib's
        ``LinearRegression``.  Features that others determine share their effect.
        """
        x = np.arange(len(self.means) - 1) if features is None else np.asarray(features)
        spread = np.sqrt(np.diag(self.products))
        x = x[spread[x] > 1e-12 * np.sqrt(self.n) * np.maximum(1, np.abs(self.means[x]))]
        scale, label = spread[x], spread[-1]
        coefficients = np.zeros(len(self.means) - 1)
        if label and len(x):
            related = self.products[np.ix_(x, x)] / np.outer(scale, scale)
            if reg_param:
                related += np.eye(len(x)) * reg_param * np.sqrt(self.n) / label
            target = self.products[x, -1] / (scale * label)
            coefficients[x] = np.linalg.lstsq(related, target, rcond=1e-11)[0] * label / scale
        return LinearFit(float(self.means[-1] - coefficients @ self.means[:-1]), coefficients)


@dataclass
class LinearFit:
    intercept: float
    coefficients: np.ndarray

    def scores(self, rows: Moments) -> tuple[float | None, float | None]:
        """R-squared and RMSE over the rows that the moments describe; None where undefined."""
        if not rows.n:
            return None, None
        weights = np.append(-self.coefficients, 1.0)
        shift = rows.means @ weights - self.intercept
        squares = max(0.0, float(weights @ rows.products @ weights + rows.n * shift**2))
        total = float(rows.products[-1, -1])
        return (1 - squares / total if total else None), float(np.sqrt(squares / rows.n))


def _merged(n: np.ndarray, means: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Joint count and means of parts, and how far each part's means lie from them."""
    total = n.sum()
    joint = n @ means / total
    return int(total), joint, means - joint


def feature_moments(
    df: DataFrame,
    part: Column,
    numbers: Column,
    label: Column,
    values: Column | None = None,
    names: Iterable[str] = (),
) -> dict[str, Moments]:
    """The moments of each part of the rows, such as training and test rows, from one pass.

    ``numbers`` is an array of equally many numbers per row.  ``values`` may name further features that a
    row has (an array of strings): each of ``names`` becomes a 0/1 feature after the numbers, other values
    count for nothing.  Rows must have no gaps.
    """
    place = {name: i for i, name in enumerate(names)}

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        dense = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        flags = np.zeros((batch.num_rows, len(place)))
        lists = batch.column(3)
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        column = np.array([place.get(v, -1) for v in lists.flatten().to_pylist()], np.int64)
        flags[row[column >= 0], column[column >= 0]] = 1
        return np.column_stack([dense, flags, batch.column(2).to_numpy()])

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[int, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                parts, x = np.array(some.column(0).to_pylist()), matrix(some)
                for name in np.unique(parts):
                    rows = x[parts == name]
                    centred = rows - rows.mean(axis=0)
                    new = (len(rows), rows.mean(axis=0), centred.T @ centred)
                    held[name] = _add(held[name], new) if name in held else new
        for name, (n, means, products) in held.items():
            yield from _records(str(name), n, means, products)

    def add(group: pa.Table) -> pa.Table:
        """One row of the joint matrix; ``row`` picks the feature it belongs to."""
        row = group.column("row")[0].as_py()
        width = len(group.column("means")[0])
        means = np.array(group.column("means").combine_chunks().flatten()).reshape(-1, width)
        products = np.array(group.column("products").combine_chunks().flatten()).reshape(-1, width)
        counts = np.array(group.column("n"))
        n, joint, apart = _merged(counts, means)
        total = products.sum(axis=0) + (counts * apart[:, row]) @ apart
        first = group.slice(0, 1)
        return pa.table(
            [first.column("part"), first.column("row"), [n], [joint], [total]], schema=_arrow_schema()
        )

    none = F.array().cast("array<string>")
    columns = [part.cast("string"), numbers, label.cast("double"), none if values is None else values]
    rows = df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])
    summed = rows.mapInArrow(reduce, _PARTIAL).groupBy("part", "row").applyInArrow(add, _PARTIAL)
    found: dict[str, Moments] = {}
    for name, of_part in summed.toPandas().sort_values("row").groupby("part"):
        n, means = of_part["n"].iloc[0], np.array(of_part["means"].iloc[0])
        found[name] = Moments(int(n), means, np.stack(of_part["products"]))
    return found


def _add(a: tuple, b: tuple) -> tuple:
    n, joint, apart = _merged(np.array([a[0], b[0]]), np.array([a[1], b[1]]))
    return n, joint, a[2] + b[2] + (np.array([a[0], b[0]]) * apart.T) @ apart


def _arrow_schema() -> pa.Schema:
    doubles = pa.list_(pa.float64())
    fields = [("part", pa.string()), ("row", pa.int32()), ("n", pa.int64())]
    return pa.schema([*fields, ("means", doubles), ("products", doubles)])


def _records(part: str, n: int, means: np.ndarray, products: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row, line in enumerate(products):
        yield pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([row], pa.int32()), pa.array([n]), pa.array([means]), pa.array([line])],
            schema=_arrow_schema(),
        )
