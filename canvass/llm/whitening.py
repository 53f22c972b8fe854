"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors become a distributed block matrix. Its transpose times
itself is the scatter matrix, whose size depends on the vectors' length alone;
the driver finds its eigenvectors, and a second block multiplication projects
every row on them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.columns import schema_with
from canvass.llm.work_tables import WorkTables

ADDED = "whitened array<double>, explained array<double>"
BLOCK_ROWS = 1024
# An eigenvalue below this share of the largest one is rounding error, not variance.
LEAST_VARIANCE = 1e-12


def usable(column: str) -> F.Column:
    """Whether a vector is there, not empty, and holds finite numbers only."""
    numbers = F.col(column).cast("array<double>")
    return F.coalesce((F.size(numbers) > 0) & F.forall(
        numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))), F.lit(False))


def _numbered(vectors: DataFrame, tables: WorkTables) -> DataFrame:
    """Store the rows with ``_row``, a number from 0 without gaps."""
    stored = tables.write(vectors.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (stored.join(before, part == F.col("_part"))
            .withColumn("_row", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before"))
            .drop("_part", "_before"))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8) -> DataFrame:
    """Add each row's coordinates on the strongest principal components, scaled to unit variance.

    Rows whose vector is null, empty, or holds a null or a non-finite number are
    left out, and so are those of another length than most. ``whitened`` has one
    value per component, by falling variance, at most as many as the vectors
    have dimensions; where the rows do not vary at all it is null. ``explained``
    has each component's share of the total variance. All other columns stay,
    but for earlier ones of these two names; repeated rows each count. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop("whitened", "explained")
    schema = schema_with(vectors, ADDED)
    vectors = vectors.where(usable(column))
    lengths = vectors.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths["d"], lengths["count"]
    tables = WorkTables(spark)
    given = vectors.where(F.size(column) == size).select(
        F.struct("*").alias("given"), F.col(column).cast("array<double>").alias("numbers"))
    rows = tables.write(_numbered(given, tables))

    mean = rows.select(Summarizer.mean(array_to_vector("numbers")).alias("m")).first()["m"].toArray()
    centred = F.zip_with("numbers", F.array(*map(F.lit, mean.tolist())), lambda x, m: x - m)
    indexed = rows.select("_row", array_to_vector(centred).alias("v"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "v"), n, size)
    blocks = matrix.toBlockMatrix(BLOCK_ROWS, size).persist(StorageLevel.MEMORY_AND_DISK)
    stored_blocks = blocks._java_matrix_wrapper._java_model
    # The product is a single block: split the sum over the rows, or one task would read them all.
    splits = max(1, min(blocks.numRowBlocks, spark.sparkContext.defaultParallelism))
    product = stored_blocks.transpose().multiply(stored_blocks, splits)
    covariance = BlockMatrix(product, size, size).toLocalMatrix().toArray() / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > LEAST_VARIANCE * max(values[0], 0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    total = float(np.trace(covariance))

    weights = Matrices.dense(size, len(values), (axes * scale).ravel("F").tolist())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), size, len(values))
    projected = callMLlibFunc(
        "getIndexedRows", blocks.multiply(projection).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = projected.toDF("_row", "_point").select("_row", vector_to_array("_point").alias("_point"))
    whitened = F.array(*(F.col("_point")[i] if v else F.lit(None).cast("double") for i, v in enumerate(varied)))
    explained = F.array(*(F.lit(float(v) / total if total > 0 else 0.0) for v in values))
    result = tables.write(rows.join(projected, "_row").select(
        "given.*", whitened.alias("whitened"), explained.alias("explained")))
    stored_blocks.blocks().unpersist(False)
    tables.drop(rows)
    return result


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of ``whitened`` is from the identity: the largest difference of an entry.

    Components without variance do not count; without any, or without rows, it is null.
    """
    first = whitened.select("whitened").first()
    used = [i for i, v in enumerate(first["whitened"]) if v is not None] if first else []
    if not used:
        return None
    entries = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - F.lit(float(i == j))
               for i in used for j in used if j <= i]
    return max(abs(e) for e in whitened.select(*entries).first())
