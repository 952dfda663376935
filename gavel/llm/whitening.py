"""Whitens embeddings with exact covariances, found from variances alone.

Entries become whole numbers on a fixed grid, so sums over any number of rows,
in any order, are exact. The covariance of two dimensions follows from
variances by polarisation: that of their sum is both variances plus twice the
covariance. So one pass adds up the squares of the centred dimensions and of
the sums of every two of them. The matrix put together from these, and its
eigenvectors, are then the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import staged
from gavel.sources.tables import read_table

# Grid steps per unit, and what is added to keep usual values positive.
STEPS, SHIFT = 1024, 100_000
# Entries of this size or more count as non-finite: their squares could not be added exactly.
LARGEST = 2.0**40
ROWS = 2048


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``x``, the vector in whole grid steps, of every usable row.

    Rows are dropped if the vector is null, empty or holds a null, a NaN or an
    entry of ``LARGEST`` or more in size, and if its length is not the
    commonest one (of two, the greater).
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda c: F.coalesce(F.abs(c) < F.lit(LARGEST), F.lit(False)))
    rows = embeddings.where(value.isNotNull() & (F.size(value) > 0) & finite)
    length = rows.groupBy(F.size(value).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(value, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return rows.where(F.size(value) == (length["length"] if length else 0)).select("vec_id", x.alias("x"))


def _whole(values: np.ndarray, largest: int) -> np.ndarray:
    """The values as machine numbers if none is larger than ``largest``, else as Python's unbounded ones."""
    return values if np.abs(values).max(initial=0) <= largest else values.astype(object)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield np.stack(batch["x"].iloc[at : at + ROWS].to_numpy())


def _totals(found: dict[tuple[int, int], int]) -> pd.DataFrame:
    return pd.DataFrame([(i, j, Decimal(total)) for (i, j), total in found.items()], columns=["i", "j", "total"])


def _sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per dimension i its sum, and for i = -1 the number of rows."""
    found: dict[tuple[int, int], int] = {}
    for x in _chunks(batches):
        sums = _whole(x, 1 << 51).sum(0)
        for i, total in enumerate([len(x), *sums]):
            found[i - 1, 0] = found.get((i - 1, 0), 0) + int(total)
    yield _totals(found)


@dataclass(frozen=True)
class Whitening:
    """Rows, sums per dimension, and the components: unit vectors (as columns), variances and shares of all variance."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _exact(rows: DataFrame, function) -> dict[tuple[int, int], int]:
    """Adds up what the function finds per task. The result has one entry per two dimensions at most."""
    parts = rows.select("x").mapInPandas(function, "i int, j int, total decimal(38,0)")
    return {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def covariances(n: int, remainders: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from sums over n rows: of each dimension, and of the squares of every sum of two.

    ``squares[i, i]`` is for dimension i alone. Everything is exact up to the last division.
    """
    spread = {
        (i, j): n * total - (remainders[i] if i == j else remainders[i] + remainders[j]) ** 2
        for (i, j), total in squares.items()
    }
    found = np.zeros((len(remainders), len(remainders)))
    for (i, j), total in spread.items():
        twice = 2 * total if i == j else total - spread[i, i] - spread[j, j]
        found[i, j] = found[j, i] = twice / (2 * n * n)
    return found


def fit(rows: DataFrame, max_components: int = 8) -> Whitening | None:
    """Fits the whitening to all rows of (vec_id, x); None if there are none.

    Directions without variance give no component. Each component's largest
    entry is positive, so that reruns agree.
    """
    sums = _exact(rows, _sum_batches)
    n = sums.pop((-1, 0), 0)
    if not n:
        return None
    totals = [sums[i, 0] for i in range(len(sums))]
    centre = [total // n for total in totals]
    shared = np.array(centre)

    def square_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = len(shared)
        found = {(i, j): 0 for i in range(sizes) for j in range(i, sizes)}
        for x in _chunks(batches):
            y = _whole(x - shared, 1 << 24)
            for i in range(sizes):
                both = y[:, i:] + y[:, i : i + 1]
                both[:, 0] = y[:, i]
                for j, total in enumerate((both * both).sum(0), i):
                    found[i, j] += int(total)
        yield _totals(found)

    # The centre is a whole number just below the mean; what is left of the sums corrects for that.
    remainders = [total - n * c for total, c in zip(totals, centre, strict=True)]
    variances, vectors = np.linalg.eigh(covariances(n, remainders, _exact(rows, square_batches)))
    trace = variances.sum()
    order = [i for i in np.argsort(-variances)[:max_components] if variances[i] > 1e-12 * trace]
    vectors = vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    return Whitening(n, totals, vectors, variances[order], variances[order] / trace)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, ``whitened`` (one value per component) and ``deviation`` of every row of (vec_id, x).

    Deviation is the squared distance from the mean in grid steps, times the
    square of the number of fitted rows: a whole number, null beyond a long.
    """
    sums, scaled = np.array(model.sums, object), model.vectors / np.sqrt(model.variances)

    def whiten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre = sums // model.n
        remainder = (sums - centre * model.n).astype(np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                y = np.stack(part["x"].to_numpy()) - centre.astype(np.int64)
                # The squares of all dimensions together must fit a machine number.
                fits = int((2.0**62 / y.shape[1]) ** 0.5 / model.n) - 1
                centred = _whole(y, fits) * model.n - remainder
                distances = (centred * centred).sum(1).tolist()
                yield pd.DataFrame(
                    {
                        "vec_id": part["vec_id"].array,
                        "deviation": pd.array([d if d < 1 << 63 else None for d in distances], "Int64"),
                        "whitened": list((centred / model.n).astype(float) @ scaled),
                    }
                )

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInPandas(
        whiten_batches, "vec_id long, deviation long, whitened array<double>"
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """By how much the covariances of the whitened values differ from those of independent values, at most."""
    w = F.col("whitened")
    pairs = [(i, j) for i in range(n_components) for j in range(i, n_components)]
    errors = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*errors)).alias("error")).first()["error"]


def whiten_embeddings(embeddings: DataFrame, max_components: int = 8) -> DataFrame:
    """One row per usable vector (see ``on_grid``) and component, numbered from 1 by falling variance.

    ``n`` is the number of fitted rows, ``explained`` the component's share of
    all variance and ``identity_error`` the greatest error over all components.
    Repeated rows count and are returned as often as they occur. Columns other
    than vec_id and embedding play no part. Vectors that are all alike have no
    components, so the result is empty, as it is for an empty table.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = staged(on_grid(embeddings), "whitening_grid")
    model = fit(rows, max_components)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    found = staged(whiten(rows, model), "whitening")
    error = identity_error(found, len(model.variances))
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of all embeddings."""
    return whiten_embeddings(read_table(spark, sf_dir, "embeddings"))
