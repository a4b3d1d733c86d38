"""Stored web page jobs. Input: ``pages`` (page id, address and raw HTML)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from quarry.sources.tables import read_table
