"""Extension points for caller code: per-group or per-batch pandas functions, column unions and
batch scoring with a caller's model, all Arrow-batched (never row at a time)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def apply_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                   keys: Sequence[str] | None = None) -> DataFrame:
    """Run a pandas function per group of ``keys`` (``applyInPandas``, for logic that needs a whole
    group; groups must be bounded) or per Arrow batch without keys (``mapInPandas``)."""
    ship_package(df.sparkSession)
    if keys:
        return df.groupBy(*keys).applyInPandas(fn, schema)

    def batches(it):
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema)


def feature_union(df: DataFrame, specs: Sequence[Callable[[DataFrame], list[Column]]]) -> DataFrame:
    """Columns from several feature builders added in one projection."""
    return df.select("*", *[c for spec in specs for c in spec(df)])


def batch_score(df: DataFrame, cols: Sequence[str], predict_fn: Callable, width: int, name: str = "scores",
                shape: Sequence[int] | None = None) -> DataFrame:
    """Scores from a caller's numpy model applied to Arrow batches of feature columns (or of one
    flat array column reshaped to ``shape``); ``predict_fn`` maps an (n, ...) array to (n, width)."""
    import numpy as np
    from pyspark.sql.functions import pandas_udf

    ship_package(df.sparkSession)

    @pandas_udf("array<double>")
    def score(*series: pd.Series) -> pd.Series:
        if shape is not None:
            x = np.stack([np.asarray(v, dtype=np.float32).reshape(shape) for v in series[0]])
        else:
            x = np.column_stack([s.to_numpy(dtype=np.float64) for s in series])
        out = np.asarray(predict_fn(x), dtype=np.float64).reshape(len(series[0]), width)
        return pd.Series(list(out))

    return df.withColumn(name, score(*[F.col(c) for c in cols]))
