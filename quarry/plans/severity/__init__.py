"""Fault-severity modelling: the wide incident feature table, and severity models fitted, scored,
cross-validated, blended and saved on top of it.

The feature table joins per-incident blocks that are each one aggregate keyed by ``id`` (log
statistics and volumes per frequent log feature, event and resource counts, time ranks, location
context, neighbour labels and differences). Pivots take their vocabularies as fitted lists, so
training and scoring see the same columns. Labels of neighbouring incidents are features, as in the
incident history they describe; an evaluation first hides the labels it holds out, so that none of
them reaches the features of any row (:func:`hide_labels`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import parse_code
from quarry.operators.neighbors import label_columns, label_stat_columns, with_neighbors
from quarry.plans import incidents as inc
from quarry.session import checkpoint_root, path_exists, run_folder
from quarry.sources.tables import growing, read_table

LABEL = "fault_severity"
N_CLASSES = 3
MIN_FREQ = 20
NEIGHBOURS = 10
PRIOR_WEIGHT = 0.03
KEY_COLUMNS = ["id", "location", LABEL]


def frequent_codes(df: DataFrame, item: str, prefix: str, min_freq: int = MIN_FREQ) -> list[int]:
    """Code numbers of items with more than ``min_freq`` rows (the fitted pivot vocabulary; its
    size is bounded by the code space, never by the row count)."""
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_freq)
    return sorted(r[0] for r in counts.select(parse_code(item, prefix)).collect() if r[0] is not None)


def item_values(df: DataFrame, item: str, prefix: str, codes: list[int], name: str, weight: str | None) -> DataFrame:
    """Summed ``weight`` (or row count) of each item in ``codes`` per incident, as one map by code named ``name``.

    A map is as long as the incident has items. Rows with a column for each code would be many times wider, so
    :func:`item_columns` makes the columns once all joins are done.
    """
    coded = df.select("id", parse_code(item, prefix).alias("_code"), *([weight] if weight else []))
    # both aggregates run where this puts the rows
    coded = coded.where(F.col("_code").isin(codes)).repartition("id")
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    values = coded.groupBy("id", "_code").agg(agg.cast("double").alias("_value"))
    return values.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("_code", "_value"))).alias(name))


def item_columns(codes: list[int], name: str) -> list[Column]:
    """One column per code from the map ``name``, NULL where the incident doesn't have the item."""
    return [F.try_element_at(name, F.lit(c)).alias(f"{name}_{c}") for c in codes]


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as read back from a new folder of this run, so that its many readers don't each work it out."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def neighbour_label_block(positioned: DataFrame) -> DataFrame:
    """Labels of the incidents before and after each one at its location, and statistics of the known ones."""
    def columns(nearby) -> list[Column]:
        labels = label_columns(nearby, LABEL, NEIGHBOURS)
        stats = label_stat_columns(nearby, LABEL, (3, 5, 10))
        return [*[value.alias(f"{'prev' if o < 0 else 'next'}_label_{abs(o)}") for o, value in labels.items()],
                *[stats[way, k][i].alias(f"{way}_{name}_{k}") for way in ("prev", "next") for name, i in (("mean", 2), ("known", 0))
                  for k in (3, 5, 10)]]

    return growing(with_neighbors(positioned.select("id", "location", "position", LABEL), "location", NEIGHBOURS, columns)
                   .drop("location", "position", LABEL))


def feature_table(spark: SparkSession, root: str, vocab: dict | None = None) -> tuple[DataFrame, dict]:
    """The wide feature table and the vocabularies it was built with."""
    logs = read_table(spark, root, "incident_logs")
    events = read_table(spark, root, "incident_events")
    if vocab is None:
        vocab = {"log": frequent_codes(logs, "log_feature", "feature"),
                 "event": frequent_codes(events, "event_type", "event_type")}
    base = read_table(spark, root, "incidents").select(*KEY_COLUMNS, parse_code("location", "location")
                                                       .alias("location_no"))
    severity = read_table(spark, root, "incident_severity").groupBy("id").agg(
        F.min_by(parse_code("severity_type", "severity_type"), F.col("line_no")).alias("severity_type_no"))
    log_stats = inc.incident_log_stats(spark, root).drop("volume_range")
    resources = inc.resource_type_counts(spark, root)
    categories = inc.item_code_categories(spark, root)
    event_counts = events.groupBy("id").agg(F.count(F.lit(1)).alias("n_events"),
                                            F.count_distinct("event_type").alias("n_event_types"))
    time = inc.incident_time_order(spark, root)
    # positions within a location feed ranks, neighbour labels, label statistics and differences;
    # they are computed once and written to the checkpoint folder
    checkpoint_root(spark)
    positioned = inc.located_positions(spark, root, inc.incident_log_totals(spark, root)).checkpoint(eager=True)
    rank = inc.location_rank_columns(positioned).drop("location", "rank_frac2")
    profile = inc.location_profile(spark, root).drop("location_id")
    diffs = inc.log_diff_columns(positioned).drop("n_logs", "vol")
    blocks = [severity, log_stats, resources, categories, event_counts, time, rank, profile,
              neighbour_label_block(positioned), diffs, item_values(events, "event_type", "event_type", vocab["event"], "event", None),
              item_values(logs, "log_feature", "feature", vocab["log"], "log", "volume")]
    table = base
    for block in blocks:
        table = table.join(growing(block), "id", "left")
    plain = [c for c in table.columns if c not in vocab]
    return table.select(*plain, *item_columns(vocab["event"], "event"), *item_columns(vocab["log"], "log")), vocab


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in KEY_COLUMNS]


def incident_feature_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One wide, model-ready row per incident: counts, pivots, time ranks, location context and
    neighbour labels, with missing values as NULL. The table is written as Parquet (to ``folder``,
    or a new folder of this run) and returned as read back from there."""
    path = folder or run_folder(spark, "incident_feature_table")
    write_feature_table(feature_table(spark, root)[0], path)
    return spark.read.parquet(path)


def write_feature_table(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------------------------
# Models


def class_prior(train: DataFrame) -> list[float]:
    counts = {r[0]: r[1] for r in train.groupBy(LABEL).count().collect()}
    total = sum(counts.values()) or 1
    return [counts.get(c, 0) / total for c in range(N_CLASSES)]


def with_split(data: DataFrame) -> DataFrame:
    """``data`` with ``split``: ``train``, ``valid``, or ``test`` for unlabelled rows."""
    split = inc.exact_holdout(data.where(F.col(LABEL).isNotNull()).select("id"), "id").select("id", "split")
    return data.join(growing(written(split, "incident_split")), "id", "left").withColumn("split", F.coalesce("split", F.lit("test")))


def with_folds(data: DataFrame, k: int = 5) -> DataFrame:
    """``data`` with the stratified ``fold`` of each labelled row, NULL for the others."""
    folds = inc.stratified_folds(data.where(F.col(LABEL).isNotNull()).select("id", LABEL), "id", LABEL, k)
    return data.join(growing(written(folds.select("id", "fold"), "incident_folds")), "id", "left")


# ---------------------------------------------------------------------------------------------
# Learning curve, importance, tuning and calibration

CURVE_SIZES = [0.1, 0.325, 0.55, 0.775, 1.0]


def uniform_draw(c: str, seed):
    """A repeatable uniform number in [0, 1) from a seeded hash of ``c``."""
    from quarry.functions.codes import seeded_hash

    return seeded_hash(c, seed).cast("double") / F.lit(float(16 ** 15))


def _mean_std(values: list[float]) -> tuple[float, float]:
    n = len(values)
    mean = sum(values) / n
    return mean, (sum((v - mean) ** 2 for v in values) / n) ** 0.5


def split_counts(tree_text: str, n_features: int) -> list[int]:
    """Number of splits on each feature index in a tree ensemble's debug description."""
    import re

    counts = [0] * n_features
    for m in re.finditer(r"If \(feature (\d+) ", tree_text):
        counts[int(m.group(1))] += 1
    return counts


TUNING_GRID = [{"trees": 60, "depth": 6}, {"trees": 60, "depth": 10}, {"trees": 120, "depth": 8},
               {"trees": 120, "depth": 12}]


# ---------------------------------------------------------------------------------------------
# Votes, margins and stacking

MEMBERS = ("logistic", "forest", "bayes")


# What the polynomial classifier combines: the incident's own severity type and the severities around it.
COMBINED = ["severity_type_no", "location_no", "vol_mean", "n_event_types", "prev_mean_3", "next_mean_3", "prev_mean_10", "next_mean_10"]


def fit_margin(train: DataFrame, cols: list[str], degree: int = 1):
    """One linear separator for each class against the rest, on features scaled to [0, 1] by their range in
    ``train``, or on their polynomial terms up to ``degree``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LinearSVC, OneVsRest
    from pyspark.ml.feature import MinMaxScaler, PolynomialExpansion, VectorAssembler

    stages = [VectorAssembler(inputCols=cols, outputCol="_raw"), MinMaxScaler(inputCol="_raw", outputCol="_scaled"),
              PolynomialExpansion(inputCol="_scaled", outputCol="features", degree=degree),
              OneVsRest(classifier=LinearSVC(regParam=0.001, maxIter=60), labelCol="_y", featuresCol="features")]
    return Pipeline(stages=stages).fit(train.withColumn("_y", F.col(LABEL).cast("double")))
