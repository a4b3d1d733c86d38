"""Streaming sources: Parquet files of an input table read as a stream with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import SCHEMAS


def read_table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``folder``: by default ``<name>.parquet``, a file or a folder of part
    files; ``pattern`` selects other files of ``folder``. ``max_files`` bounds the files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # the bracket makes the path a pattern, which may stand for a file as well as for a folder
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
