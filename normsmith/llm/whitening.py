"""Principal components of vectors too many for one machine, and vectors whitened by them.

The centred vectors are the rows of a matrix X. Golub-Kahan-Lanczos bidiagonalisation
needs only products Xv and X'u, which Spark sums over all rows. Every left vector u is a
combination Xp of the columns, so its p, as short as one row, stands for it; both
kinds of vectors are kept orthogonal to all earlier ones. The singular values of the small
bidiagonal matrix give the deviations, its singular vectors the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.session import new_checkpoint_location

ZERO = 1e-11  # a length below this share of the largest one is rounding error


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: ``n`` vectors with the sums ``sums`` of each
    dimension; unit ``directions``, one a row, and the variance along each; the total
    variance of all dimensions."""

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def is_finite(vector: str) -> Column:
    """Whether a vector is neither null nor empty and holds no null, NaN or infinity."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` makes of the vectors, some thousand rows at a time."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch["vector"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    # As many rows reach the driver as the measure has values, however many vectors there are.
    found = (vectors.select("vector").mapInArrow(add_up, "place long, value double")
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    return found.sort_values("place")["value"].to_numpy()


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its share of the unit vectors ``others``."""
    for _ in range(2 if others else 0):  # the second time removes rounding errors of the first
        vector = vector - np.array(others).T @ (np.array(others) @ vector)
    return vector


def _bidiagonal(product: Callable[[np.ndarray], np.ndarray], size: int,
                seed: int) -> tuple[np.ndarray, np.ndarray]:
    """An upper bidiagonal B and orthonormal rows V with XV' = UB for orthonormal U.
    ``product`` gives X'Xp and, as its last value, the squared length of Xp."""
    rng = np.random.default_rng(seed)
    right, left, images = [], [], []  # v; p of each u; X'u
    diagonal, beside = np.zeros(size), np.zeros(size)
    largest, step = 0.0, None
    for k in range(size):
        if step is None:  # at the start, and where the space reached so far is complete
            step = _orthogonal(rng.normal(size=size), right)
        right.append(step / np.linalg.norm(step))
        p = right[k] - (beside[k - 1] * left[k - 1] if k else 0.0)
        while True:
            *image, square = product(p)
            image, length = np.array(image), np.sqrt(square)
            if length <= ZERO * largest or not length:
                p, image, length = np.zeros(size), np.zeros(size), 0.0
                break
            shares = np.array([q @ image for q in left])  # u'Xp for all earlier u
            for q, w, share in zip(left, images, shares):
                p, image = p - share * q, image - share * w
            rest = square - shares @ shares
            if rest > square / 2:
                length = np.sqrt(rest)
                break  # else most of it was removed, so what is left needs a product of its own
        diagonal[k] = length
        left.append(p / (length or 1.0))
        images.append(image / (length or 1.0))
        step = _orthogonal(images[k] - length * right[k], right)
        beside[k] = np.linalg.norm(step)
        largest = max(largest, length, beside[k])
        if beside[k] <= ZERO * largest:
            beside[k], step = 0.0, None
    return np.diag(diagonal) + np.diag(beside[:-1], 1), np.array(right)


def fit_whitening(vectors: DataFrame, components: int = 8, seed: int = 0) -> Whitening:
    """The ``components`` directions along which the vectors vary most, by falling
    variance, each direction with either sign.

    ``vector`` is an array of numbers; sums of whole numbers are exact. Null and empty
    vectors and those with a null, a NaN or an infinity take no part, nor do vectors of another
    size than most (at a tie, than the longest). Repeated rows count each time. Directions
    without variance are left out, so equal vectors, or none, give no component. Takes
    one pass over the vectors for every dimension.
    """
    spark = vectors.sparkSession
    location = new_checkpoint_location(spark, "whitening")
    vectors.where(is_finite("vector")).select("vector").write.parquet(location)
    rows = spark.read.parquet(location)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size, n = usual
    rows = rows.where(F.size("vector") == size)
    sums = [r["total"] for r in rows.select(F.posexplode("vector")).groupBy("pos")
            .agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    mean = np.array([s / n for s in sums])

    def product(p: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ p
            return np.append(u @ x, u @ u)
        return _total(rows, measure)

    small, right = _bidiagonal(product, size, seed)
    _, deviations, turned = np.linalg.svd(small)
    used = [k for k in range(min(components, size)) if deviations[k] > ZERO * np.abs(mean).max(initial=1.0)
            and deviations[k] > ZERO * deviations[0]]
    return Whitening(n, sums, turned[used] @ right, deviations[used] ** 2 / n,
                     float((deviations ** 2).sum() / n))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: their distance from the mean along each direction,
    in standard deviations. Vectors that ``fit_whitening`` leaves out have null. Other
    columns stay."""
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T
    mean = model.mean if model.n else np.zeros(0)

    @F.pandas_udf("array<double>")
    def project(vector):
        fitting = [v for v in vector if v is not None]
        found = iter((np.stack(fitting).astype(np.float64) - mean) @ scaled if fitting else [])
        return pd.Series([None if v is None else next(found) for v in vector], dtype=object)

    usable = is_finite("vector") & (F.size("vector") == len(mean))
    return vectors.withColumn("whitened", project(F.when(usable, F.col("vector"))))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity: the largest
    absolute difference. Without rows it is 0."""
    rows = whitened.where(F.size("whitened") > 0).select(F.col("whitened").alias("vector"))
    sums = _total(rows, lambda y: np.concatenate([[len(y)], y.sum(axis=0), (y.T @ y).ravel()]))
    if not len(sums):
        return 0.0
    k = round((np.sqrt(4 * len(sums) - 3) - 1) / 2)
    n, mean, products = sums[0], sums[1:k + 1] / sums[0], sums[k + 1:].reshape(k, k)
    return float(np.abs(products / n - np.outer(mean, mean) - np.eye(k)).max())
