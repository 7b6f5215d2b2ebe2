"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are cut to whole multiples of 1/256, so many rows hold the same vector.
Equal vectors are one group: the covariance is summed up over the distinct
vectors, each weighted by one or by its number of rows, each is whitened once,
and the results are joined back to the rows. Tasks add up matrices as large as
the square of a vector's length; only their sum reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm.tables import shared

#: Vectors that each have more than this share of all rows are joined by broadcast; there are fewer than 1,000.
HOT_SHARE = 0.001


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, columns: list[str], part: Callable[..., np.ndarray], of: str) -> np.ndarray:
    """The sum of ``part(matrix, weights)`` over all batches of rows, flattened."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(columns[0])), batch.column(columns[1]).to_numpy())
        values = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values).cast("int64" if of == "long" else "float64")], ["i", "v"])

    sums = rows.select(*columns).mapInArrow(add_up, f"i long, v {of}").groupBy("i").agg(F.sum("v").alias("v")).collect()
    out = np.zeros(len(sums), np.int64 if of == "long" else float)
    for r in sums:
        out[r.i] = r.v
    return out


def covariance(rows: DataFrame, column: str, weight: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Covariance matrix, sums and total weight of the vectors in ``column``,
    all of one length, each counted ``weight`` times. Vectors are centred before
    they are multiplied. Whole numbers are summed exactly."""
    whole = dict(rows.dtypes)[column] == "array<bigint>"
    n = rows.agg(F.sum(weight)).first()[0] or 0
    sums = _total(rows, [column, weight], lambda x, w: w.astype(x.dtype) @ x, "long" if whole else "double")
    mean = sums / max(n, 1)

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred

    return _total(rows, [column, weight], products, "double").reshape(len(sums), len(sums)) / max(n, 1), sums, n


def _whiten(mean: np.ndarray, directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x")
            white = (_matrix(x) - mean) @ directions if len(x) else np.zeros((0, directions.shape[1]))
            yield pa.RecordBatch.from_arrays([x, batch.column("copies"), pa.array(list(white), pa.list_(pa.float64()))], ["x", "copies", "whitened"])

    return run


def whiten_embeddings(vectors: DataFrame, components: int | None = None, by_rows: bool = False, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten the vectors of a table.

    An entry c is read as x = floor(256 c). Returns for each row ``vec_id``,
    ``x``, ``whitened`` (its centred x on the components of the greatest variance,
    up to ``components`` of them, each divided by its deviation), and, the same on
    all rows, ``n`` (weight of the vectors that were fitted), ``sums`` (of their x),
    ``explained`` (each component's share of the variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity).

    Distinct x vectors count once, or with ``by_rows`` once for each of their rows.
    Vectors that are null, hold null or non-finite entries, are empty or are not
    as long as most others (of lengths that tie, the smaller) are left out.
    Directions without variance are no components, so equal vectors have none.
    Rows with equal ids are whitened each for itself. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("c"))
    rows = rows.where("size(c) > 0 AND forall(c, e -> coalesce(abs(e) < double('infinity'), false))").selectExpr("vec_id", "transform(c, e -> floor(256 * e)) AS x")
    distinct = shared(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("dims")).agg(F.count("*").alias("n"), F.sum("copies").alias("copies"))
    dims, _, total = lengths.orderBy(F.desc("n"), "dims").first() or (0, 0, 0)
    distinct = distinct.where(F.size("x") == dims)
    weight = F.col("copies") if by_rows else F.lit(1).cast("long")
    v, sums, n = covariance(distinct.withColumn("weight", weight), "x", "weight")
    values, directions = (part[..., ::-1][..., :components] for part in np.linalg.eigh(v))
    k = int((values > 1e-12 * np.trace(v)).sum())
    scaled = directions[:, :k] / np.sqrt(values[:k])
    whitened = shared(distinct.mapInArrow(_whiten(sums / max(n, 1), scaled), "x array<long>, copies long, whitened array<double>"), "whitened-vectors")
    error = 0.0
    if k:
        again, _, _ = covariance(whitened.withColumn("weight", weight), "whitened", "weight")
        error = float(np.abs(again - np.eye(k)).max())

    hot = whitened.where(F.col("copies") > HOT_SHARE * total).drop("copies")
    rest = whitened.where(F.col("copies") <= HOT_SHARE * total).drop("copies")
    joined = rows.join(F.broadcast(hot), "x").union(rows.join(F.broadcast(hot.select("x")), "x", "left_anti").join(rest, "x")).select("vec_id", "x", "whitened")
    explained = (values[:k] / np.trace(v) if k else values[:0]).tolist()
    return joined.select(
        "*", F.lit(int(n)).cast("long").alias("n"), F.lit(sums.tolist()).cast("array<long>").alias("sums"),
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
