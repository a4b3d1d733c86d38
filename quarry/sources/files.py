"""File sources and sinks: CSV and TSV with declared schemas, LIBSVM text, file trees, CSV
writers with a choice of quoting, and a save-and-reload check for fitted pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """CSV with a header row, typed by ``schema``; ``multiline`` only on request, since it stops
    Spark from splitting a file across tasks."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
            .schema(schema).csv(path))


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Tab-separated text with a header in which quote characters are ordinary data."""
    return spark.read.option("header", True).option("sep", "\t").option("quote", "").schema(schema).csv(path)


def read_libsvm(spark: SparkSession, path: str, n_features: int, zero_based: bool = False) -> DataFrame:
    """``label index:value ...`` lines as (label, features) rows. One-based files use Spark's
    LIBSVM source; zero-based ones are split into labels, indices and values, and a line with only
    a label gives an all-zero row."""
    if not zero_based:
        return spark.read.format("libsvm").option("numFeatures", n_features).load(path)
    from pyspark.ml.linalg import Vectors, VectorUDT

    parts = spark.read.text(path).where(F.trim("value") != "").select(F.split(F.trim("value"), r"\s+").alias("p"))
    pairs = F.transform(F.slice("p", F.lit(2), F.size("p")), lambda kv: F.split(kv, ":"))
    sparse = F.udf(lambda i, v: Vectors.sparse(n_features, sorted(zip(i, v))), VectorUDT())
    return parts.select(F.element_at("p", 1).cast("double").alias("label"), sparse(
        F.transform(pairs, lambda kv: kv[0].cast("int")), F.transform(pairs, lambda kv: kv[1].cast("double"))).alias("features"))


def scan_files(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Files under ``root`` (recursively) whose extension matches case-insensitively, with name,
    parent folder, path, size, modification time and bytes."""
    any_case = "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in extension)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{any_case}").load(root)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(
        name.alias("name"), F.element_at(F.split("path", "/"), -2).alias("folder"), "path",
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified"), "content")


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None, quoting: str = "minimal") -> None:
    """CSV with a header; ``quoting`` is ``minimal`` (only where needed), ``all`` or ``none``.
    Quotes inside values are doubled, as :func:`read_csv` expects."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode("overwrite").option("header", True).option("escape", '"')
    if quoting == "all":
        writer = writer.option("quoteAll", True)
    elif quoting == "none":
        writer = writer.option("quote", "")
    writer.csv(path)


def model_roundtrip(model, path: str, df: DataFrame, columns: Sequence[str] = ("probability", "prediction")) -> bool:
    """Save a fitted pipeline, load it back, and check the predictions on ``df`` are identical."""
    from pyspark.ml import PipelineModel

    model.write().overwrite().save(path)
    again = PipelineModel.load(path)

    def flat(m):
        out = m.transform(df)
        return out.select(*[F.col(c).cast("string").alias(c) for c in columns])

    left, right = flat(model), flat(again)
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
