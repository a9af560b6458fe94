"""Whitening of embeddings: their main directions, each scaled to unit variance.

Every task reduces its centred rows to a triangle, block by block with a QR decomposition; triangles are
merged in the same way. The last one has the directions and spreads of all rows, without squaring them as
a covariance matrix would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.singular import right_vectors
from headway.session import new_run_dir
from headway.sources.tables import read_table

#: Rows reduced at a time, and triangles merged in one task or on the driver.
ROWS, MERGED = 4096, 8


@dataclass
class Whitening:
    """What was fitted: ``n`` vectors with their ``sums``, and for each component a direction and a variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on each component in units of its deviation; NaN on components without variance."""
        with np.errstate(invalid="ignore", divide="ignore"):
            scaled = self.directions / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return _centred(vectors, self.n, self.sums) @ scaled


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Deviations from the mean; exact up to one rounding for whole numbers, however far from zero."""
    return (n * vectors - sums) / n


def _rows(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for at in range(0, len(column), ROWS):
        yield column.slice(at, ROWS).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors with the most frequent length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = batch.column(0).filter(pa.array(sizes == size)).flatten().to_numpy().astype(float).reshape(-1, size)
                columns = [np.full(size, size), np.arange(size), np.full(size, len(rows)), rows.sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "place", "n", "total"])

    sums = vectors.mapInArrow(add, "size long, place long, n long, total double").groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    lists = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
    most = lists.agg(F.max(F.struct("n", "size", "sums.total"))).first()[0]
    return (most[0], np.array(most[2])) if most else (0, np.zeros(0))


def _triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle of all centred rows; its product with itself is ``n`` times their covariance."""
    spark, size = vectors.sparkSession, len(sums)
    folder = new_run_dir(spark, "whitening")

    def packed(triangle: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(triangle.reshape(-1)), size * size).cast(pa.list_(pa.float64()))

    def merged(blocks: Iterator[np.ndarray]) -> np.ndarray:
        triangle = np.zeros((size, size))
        for block in blocks:
            triangle = np.linalg.qr(np.concatenate([triangle, block]), mode="r")
        return triangle

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = merged(_centred(rows, n, sums) for batch in batches for rows in _rows(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([packed(triangle)], names=["triangle"])

    def merge(group: pa.Table) -> pa.Table:
        triangles = group["triangle"].combine_chunks()
        return pa.table({"triangle": packed(merged(_rows(triangles, size)))})

    vectors.mapInArrow(reduce, "triangle array<double>").write.parquet(f"{folder}/0")
    level = 0
    while (left := spark.read.parquet(f"{folder}/{level}").count()) > MERGED:
        group = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(-(-left // MERGED)))
        spark.read.parquet(f"{folder}/{level}").groupBy(group.alias("group")).applyInArrow(merge, "triangle array<double>").write.parquet(f"{folder}/{level + 1}")
        level += 1
    return merged(np.array(r.triangle).reshape(size, size) for r in spark.read.parquet(f"{folder}/{level}").collect())


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Fit the main ``components`` to all usable vectors of the most frequent length.

    The driver gets sums and a few triangles of the vectors' length squared. Components go by falling
    variance; there are no more of them than a vector has entries, and none for an empty table.
    """
    column = vectors.where(usable(vector)).select(vector)
    n, sums = _totals(column)
    if not n:
        return Whitening(0, sums, *(np.zeros(s) for s in ((0, 0), 0, 0)))
    triangle = _triangle(column.where(F.size(vector) == len(sums)), n, sums)
    squares, directions = right_vectors(triangle, components)
    # Less than what rounding leaves behind is no variance.
    squares = np.where(squares > squares[:1] * (len(sums) * np.finfo(float).eps) ** 2, squares, 0.0)
    total = np.square(triangle).sum()
    return Whitening(n, sums, directions, squares / n, squares / total if total else squares)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows of the fitted length with the column ``whitened``, one number for each component.

    Rows with a null vector, null or non-finite entries or another length are left out. An entry is null where
    its component has no variance. An input column ``whitened`` is replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            model = shared.value
            out = np.concatenate([np.zeros((0, len(model.variances))), *(model.apply(rows) for rows in _rows(batch, len(model.sums)))])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.reshape(-1), from_pandas=True))

    fits = usable(vector) & (F.size(vector) == len(model.sums)) & F.lit(model.n > 0)
    return vectors.where(fits).withColumn("whitened", applied(F.col(vector)))


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, over components with variance."""
    size = len(model.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _rows(batch.column(0), size):
                sums = np.concatenate([(rows.T @ rows).reshape(-1), rows.sum(axis=0)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "total"])

    if not size:
        return 0.0
    sums = np.zeros(size * size + size)
    for place, total in whitened.select("whitened").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total / model.n
    mean = sums[size * size :]
    off = np.abs(sums[: size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size))
    return float(np.nanmax(off, initial=0.0))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on its first eight whitened components.

    Entries are first made whole numbers, 1024 times as large and moved up by 100,000, so ``deviation``, the
    squared distance from the mean times the square of ``n``, is exact; it is null where it exceeds a long.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = read_table(spark, folder, "embeddings").where(usable("embedding")).select("vec_id", whole.alias("x"))
    model = fit_whitening(vectors, "x")
    whitened = whiten(vectors, model, "x")
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: x * F.lit(model.n).cast("long") - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    rows = whitened.select("vec_id", F.lit(model.n).cast("long").alias("n"), deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(identity_error(whitened, model)).alias("identity_error"),
    )
