"""Scoring of stored vectors with a stored neural network."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.session import run_folder, ship_package
from quarry.sources.tables import table_path

INPUTS, HIDDEN, CLASSES = 64, 16, 10


def save_network(spark: SparkSession, layers: list[tuple[np.ndarray, np.ndarray]], path: str) -> None:
    """Write each layer's weights (inputs x units) and biases as one row."""
    rows = [(i, weights.tolist(), bias.tolist()) for i, (weights, bias) in enumerate(layers)]
    spark.createDataFrame(rows, "layer int, weights array<array<double>>, bias array<double>").coalesce(1).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.array(r["weights"]), np.array(r["bias"])) for r in spark.read.parquet(path).orderBy("layer").collect()]


def class_probabilities(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Softmax over the last layer, with tanh after the others. Inputs are added up one by one, not as a matrix product,
    whose last digits depend on the other rows of the batch."""
    for i, (weights, bias) in enumerate(layers):
        x = np.tanh(x) if i else x
        total = np.tile(bias, (len(x), 1))
        for column, row in zip(x.T, weights):
            total += column[:, None] * row
        x = total
    x = np.exp(x - x.max(axis=1, keepdims=True))
    total = np.zeros(len(x))
    for column in x.T:
        total += column
    return x / total[:, None]


def network_scores(vectors: DataFrame, layers: list[tuple[np.ndarray, np.ndarray]], column: str) -> DataFrame:
    """``vectors`` with ``probabilities`` and ``prediction``, the first class with the highest one. Both are null where
    ``column`` is null, of another length than the network's inputs, or holds null or non-finite numbers.

    Each Python worker sets the network up once and scores batches of rows.
    """
    ship_package(vectors.sparkSession)
    inputs = len(layers[0][0])

    def load():
        return lambda x: class_probabilities(layers, x.astype(np.float64))

    def usable(v: Column) -> Column:
        return F.coalesce((F.size(v) == inputs) & F.forall(
            v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))

    score = predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=1000, input_tensor_shapes=[[inputs]])
    values = F.col(column).cast("array<double>")
    rows = vectors.withColumn("_usable", usable(values))
    rows = rows.withColumn("_scores", score(F.when(F.col("_usable"), values).otherwise(F.array_repeat(F.lit(0.0), inputs))))
    rows = rows.withColumn("probabilities", F.when(F.col("_usable"), F.col("_scores")))
    best = F.array_position("probabilities", F.array_max("probabilities")).cast("int") - 1
    return rows.withColumn("prediction", best).drop("_usable", "_scores")


def patterned_network() -> list[tuple[np.ndarray, np.ndarray]]:
    """A fixed network with small repeating weights, which needs no training data."""
    i, j, c = np.arange(INPUTS)[:, None], np.arange(HIDDEN), np.arange(CLASSES)
    hidden = ((7 * i + 11 * j + i * j) % 13 - 6) / 4, (j % 3 - 1) / 10
    j = j[:, None]
    return [hidden, (((5 * j + 3 * c + j * c) % 11 - 5) / 4, (c % 4) / 10)]


def vector_network_scores(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Class probabilities and predicted class of every stored vector, by a network saved to a file and loaded from it."""
    path = f"{folder or run_folder(spark, 'vector_network_scores')}/network"
    save_network(spark, patterned_network(), path)
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return network_scores(vectors, load_network(spark, path), "embedding").drop("embedding")
