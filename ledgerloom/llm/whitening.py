"""Whitening of integer embeddings, from exact covariances.

Doubles lose the small differences between large, nearly equal entries. So all
sums are integers: each task subtracts the least value of every dimension,
spreads the rest over bit planes (one bit of 64 rows in each word) and counts
the common bits of every two planes. These counts, weighted by the planes' bits,
are the exact cross-products of the dimensions. They are added up over all rows,
centred as integers and only then divided for the eigenvectors. What reaches the
driver depends on the number of dimensions, not of rows.

Odd input: rows whose vector is NULL or empty, or has NULL, infinite or NaN
entries or ones of 2^40 or more, are left out, and so are vectors of another
length than most (of equally frequent lengths, the longest counts). Repeated
rows count each time. Directions without any spread can't be scaled and give no
component. An empty table gives an empty result.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_ENTRY = 2**40
#: Eigenvalues below this part of the largest one are rounding errors.
LEAST_SPREAD = 1e-10
EXACT = pa.decimal128(38, 0)


def whole_numbers(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of each entry; NULL if the vector can't be used."""
    scaled = F.transform(vector, lambda v: v.cast("double") * scale)
    usable = (F.size(vector) > 0) & F.forall(scaled, lambda v: F.coalesce(F.abs(v) < MAX_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda v: F.floor(v) + shift))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The bits of non-negative ``values`` (rows, dimensions) as words of 64 rows: (dimensions * bits, words)."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = values
    planes = (padded.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    return np.ascontiguousarray(np.packbits(planes.astype(np.uint8), axis=2)).view(np.uint64).reshape(-1, len(padded) // 64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact ``[1, x]' [1, x]`` over the rows x of an integer matrix, as Python integers."""
    rows, size = values.shape
    least = values.min(axis=0)
    rest = (values - least).astype(np.uint64)
    bits = max(1, int(rest.max()).bit_length())
    planes = bit_planes(rest, bits)
    common = np.stack([np.bitwise_count(plane & planes).sum(axis=1, dtype=np.int64) for plane in planes])
    exact = np.int64 if 2 * bits + rows.bit_length() < 62 else object
    weights = np.array([1 << (a + b) for a in range(bits) for b in range(bits)], exact)
    common = common.reshape(size, bits, size, bits).transpose(0, 2, 1, 3).reshape(size, size, -1)
    product = (common.astype(exact) @ weights).astype(object)
    part, low = rest.sum(axis=0).astype(object), least.astype(object)
    out = np.empty((size + 1, size + 1), object)
    out[0, 0] = rows
    out[0, 1:] = out[1:, 0] = part + rows * low
    out[1:, 1:] = product + np.outer(low, part) + np.outer(part, low) + rows * np.outer(low, low)
    return out


def matrices(batch: pa.RecordBatch, column: str):
    """The lists of a column as one matrix for each length, with their row numbers."""
    lists = batch.column(column)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield int(size), rows, lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The cross-products of all vectors ``x``, by their length."""

    def count(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, values in matrices(batch, "x"):
                for start in range(0, len(values), 8192):
                    totals[size] = totals.get(size, 0) + cross_products(values[start : start + 8192])
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            exact = pa.array([Decimal(int(v)) for v in total[i, j]], EXACT)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), exact], ["size", "i", "j", "total"])

    parts = vectors.mapInArrow(count, "size int, i int, j int, total decimal(38,0)")
    table = parts.groupBy("size", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).toArrow()
    out: dict[int, np.ndarray] = {}
    for size, i, j, total in zip(*(table.column(c).to_pylist() for c in table.column_names)):
        matrix = out.setdefault(size, np.zeros((size + 1, size + 1), object))
        matrix[i, j] = matrix[j, i] = int(total)
    return out


class Whitening:
    """Mean, eigenvalues and scaled eigenvectors of one set of integer vectors."""

    def __init__(self, products: np.ndarray, components: int):
        self.rows, self.sums = int(products[0, 0]), products[0, 1:]
        centred = self.rows * products[1:, 1:] - np.outer(self.sums, self.sums)
        covariance = (centred / self.rows**2).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > max(0.0, values.max() * LEAST_SPREAD)]
        self.projection = vectors[:, order] / np.sqrt(values[order])
        self.explained = (values[order] / np.trace(covariance)).tolist() if len(order) else []
        left = self.projection.T @ covariance @ self.projection - np.eye(len(order))
        #: Largest entry of the whitened vectors' covariance minus the identity.
        self.identity_error = float(np.abs(left).max()) if len(order) else 0.0

    def apply(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The whitened ``values``, and exactly the sums of the squares of ``rows * value - sums``."""
        near = np.array([s // self.rows for s in self.sums], np.int64)
        rest = self.sums - near.astype(object) * self.rows
        away = values - near
        furthest = self.rows * (int(np.abs(away).max()) + 1)
        exact = np.int64 if furthest**2 * len(near) < 2**63 else object
        scaled = away.astype(exact) * self.rows - rest.astype(exact)
        return (scaled / self.rows).astype(float) @ self.projection, (scaled * scaled).sum(axis=1)


def whiten(table: DataFrame, keep: list[str], vector: str, scale: int, shift: int = 0, components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """The columns ``keep`` of all usable rows with ``whitened`` and ``deviation``; and the fit behind them.

    ``whitened`` lists the components by falling variance. ``deviation`` is the
    sum over dimensions of ``(n * x - S)^2``, with n rows and sums S. There is no
    fit without usable rows.
    """
    rows = table.select(F.struct(*keep).alias("kept"), whole_numbers(F.col(vector), scale, shift).alias("x")).where("x IS NOT NULL")
    products = summed(rows.select("x"))
    size = max(products, key=lambda s: (products[s][0, 0], s), default=0)
    fit = Whitening(products[size], components) if products else None

    def apply(batches):
        for batch in batches:
            for _, own, values in matrices(batch, "x"):
                whitened, deviation = fit.apply(values)
                offsets = np.arange(len(own) + 1, dtype=np.int32) * whitened.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))
                exact = pa.array([Decimal(int(v)) for v in deviation], EXACT)
                yield pa.RecordBatch.from_arrays([batch.column("kept").take(pa.array(own)), lists, exact], ["kept", "whitened", "deviation"])

    schema = StructType([rows.schema["kept"], *StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")])
    return rows.where(F.size("x") == size).mapInArrow(apply, schema).select("kept.*", "whitened", "deviation"), fit
