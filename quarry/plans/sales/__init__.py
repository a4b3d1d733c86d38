"""Store sales jobs.

Inputs: ``stores`` (one row per store) and ``store_days`` (one row per store and day, newest
first, with late and exactly repeated rows). Rows equal in (store, sale_date) are copies, so
repeats are removed on that key. Test days have ``sales`` NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import equal_width_histogram
from quarry.operators.metrics import rmspe
from quarry.sources.tables import read_table

DAY_KEY = ["store", "sale_date"]
STORE_TYPES = ["a", "b", "c", "d"]
ASSORTMENTS = ["a", "b", "c"]
STORE_FILLS = ["competition_distance", "competition_open_since_month", "competition_open_since_year", "promo2",
               "promo2_since_week", "promo2_since_year"]


def store_days(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Daily rows without exact repeats, reduced to ``cols`` plus the key."""
    df = read_table(spark, root, "store_days")
    if cols is not None:
        df = df.select(*DAY_KEY, *[c for c in cols if c not in DAY_KEY])
    return df.dropDuplicates(DAY_KEY)


def open_sales_days(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Deduplicated days with ``open = 1`` and sales set."""
    extra = list(cols or [])
    days = store_days(spark, root, ["open", "sales", *extra])
    return days.where((F.col("open") == 1) & F.col("sales").isNotNull())


def store_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store and weekday: open days, sales mean, sample deviation and median, promo share."""
    days = open_sales_days(spark, root, ["day_of_week", "promo"])
    s = F.col("sales")
    return days.groupBy("store", "day_of_week").agg(
        F.count(F.lit(1)).cast("long").alias("open_days"),
        F.avg(s).cast("double").alias("sales_mean"),
        F.stddev_samp(s).cast("double").alias("sales_std"),
        F.median(s).cast("double").alias("sales_median"),
        F.avg((F.col("promo") == 1).cast("double")).alias("promo_share"),
    )


def sales_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of daily sales on open days, empty bins included."""
    return equal_width_histogram(open_sales_days(spark, root), "sales", bins)


def store_sales_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of open-day sales per store.

    Spark's quantile sketch returns values of the data with rank error at most n / ``accuracy``,
    in a buffer whose size does not grow with the number of rows.
    """
    days = open_sales_days(spark, root)
    q = F.percentile_approx("sales", [0.1, 0.5, 0.9], accuracy)
    per = days.groupBy("store").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return per.select("store", "n", *[F.col("_q")[i].cast("long").alias(name)
                                      for i, name in enumerate(["p10", "p50", "p90"])])


def indicator_columns(c: str, values: list[str], prefix: str) -> list[Column]:
    return [(F.col(c) == F.lit(v)).cast("int").alias(f"{prefix}_{v}") for v in values]


def sales_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Open (or unknown) store days of known stores with store fields filled by 0, date parts and
    store type and assortment indicators."""
    days = store_days(spark, root).where(F.coalesce(F.col("open"), F.lit(1)) != 0)
    stores = read_table(spark, root, "stores")
    joined = days.join(stores, "store")
    fills = [F.coalesce(F.col(c), F.lit(0)).cast(stores.schema[c].dataType).alias(c) for c in STORE_FILLS]
    return joined.select(
        "store", "sale_date", "row_id", "sales",
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), F.dayofmonth("sale_date").alias("day"),
        "day_of_week", "promo", "school_holiday", *fills,
        *indicator_columns("store_type", STORE_TYPES, "store_type"),
        *indicator_columns("assortment", ASSORTMENTS, "assortment"),
    )


def sales_rmspe_baseline(spark: SparkSession, root: str, eval_days: int = 42) -> DataFrame:
    """RMSPE of the per-(store, weekday, promo) historical mean on the last ``eval_days`` training
    dates, history being all earlier open training days."""
    train = store_days(spark, root, ["day_of_week", "promo", "open", "sales"]).where(F.col("sales").isNotNull())
    dates = [r[0] for r in train.select("sale_date").distinct().orderBy(F.col("sale_date").desc()).limit(eval_days)
             .collect()]
    if not dates:
        return spark.createDataFrame([(0, None)], "n_rows bigint, rmspe double")
    cutoff = min(dates)
    keys = ["store", "day_of_week", "promo"]
    history = train.where((F.col("sale_date") < F.lit(cutoff)) & (F.col("open") == 1)).groupBy(*keys).agg(
        F.avg("sales").alias("prediction"))
    evaluation = train.where((F.col("sale_date") >= F.lit(cutoff)) & (F.col("open") == 1))
    scored = evaluation.join(history, keys)
    return rmspe(scored, "sales", "prediction").select(F.col("n_rows").cast("long"), F.col("rmspe").cast("double"))


def standard_and_minmax(df: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """z-score with the population deviation and min-max scaling of each column, fitted on all
    rows; a constant column gives 0. ``cols`` maps an input column to an output prefix."""
    stats = df.agg(*[e for c in cols for e in (
        F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
        F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))]).first()
    out = [F.col(key)]
    for c, prefix in cols.items():
        mean, std = stats[f"{c}__mean"], stats[f"{c}__std"]
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        x = F.col(c).cast("double")
        z = (x - F.lit(mean)) / F.lit(std) if std else F.lit(0.0)
        m = (x - F.lit(lo)) / F.lit(hi - lo) if hi is not None and hi != lo else F.lit(0.0)
        out += [z.cast("double").alias(f"{prefix}_z"), m.cast("double").alias(f"{prefix}_m")]
    return df.select(*out)


def store_feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Standard and min-max scaling of competition distance and promo2 start year over all stores."""
    stores = read_table(spark, root, "stores").select(
        "store", F.coalesce("competition_distance", F.lit(0.0)).alias("competition_distance"),
        F.coalesce("promo2_since_year", F.lit(0)).cast("double").alias("promo2_since_year"))
    return standard_and_minmax(stores, "store", {"competition_distance": "distance",
                                                 "promo2_since_year": "promo2_year"})


def store_sales_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the least-squares line of sales on customers and its squared correlation."""
    days = open_sales_days(spark, root, ["customers"]).where(F.col("customers").isNotNull())
    x, y = F.col("customers").cast("double"), F.col("sales").cast("double")
    per = days.groupBy("store").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    has_x = F.col("_vx") > 0
    slope = F.when(has_x, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(has_x & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return per.select("store", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      r2.alias("r2"))


# Starting centroids of the store profile clustering: (mean sales / 1000, mean customers / 100).
KMEANS_START = [(5.0, 0.5), (7.0, 0.7), (9.0, 0.9)]


def store_profiles(spark: SparkSession, root: str) -> DataFrame:
    days = open_sales_days(spark, root, ["customers"])
    return days.groupBy("store").agg((F.avg("sales") / 1000.0).alias("x"), (F.avg("customers") / 100.0).alias("y"))


def nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Id of the nearest centroid by Euclidean distance rounded to 3 decimals, lowest id on ties."""
    best = None
    for i, (cx, cy) in enumerate(centroids):
        d = F.round(F.sqrt(F.pow(F.col("x") - F.lit(cx), 2) + F.pow(F.col("y") - F.lit(cy), 2)), 3)
        cand = F.struct(d.alias("d"), F.lit(i).alias("id"))
        best = cand if best is None else F.least(best, cand)
    return best["id"]


def lloyd_steps(points: DataFrame, start: list[tuple[float, float]], steps: int) -> tuple[list, dict]:
    """Run ``steps`` Lloyd iterations; returns the final centroids and the last step's counts.

    Each step is one distributed aggregate over the points; only the k centroids travel through
    the driver.
    """
    centroids = list(start)
    counts: dict[int, int] = {}
    for _ in range(steps):
        assigned = points.select(nearest_centroid(centroids).alias("cid"), "x", "y")
        rows = assigned.groupBy("cid").agg(F.avg("x").alias("x"), F.avg("y").alias("y"),
                                           F.count(F.lit(1)).alias("n")).collect()
        moved = {r["cid"]: (r["x"], r["y"]) for r in rows}
        counts = {r["cid"]: r["n"] for r in rows}
        centroids = [moved.get(i, c) for i, c in enumerate(centroids)]
    return centroids, counts


def store_kmeans_steps(spark: SparkSession, root: str, steps: int = 10) -> DataFrame:
    """Ten Lloyd steps from fixed centroids over per-store (mean sales, mean customers) points."""
    points = store_profiles(spark, root).where(F.col("x").isNotNull() & F.col("y").isNotNull()).cache()
    centroids, counts = lloyd_steps(points, KMEANS_START, steps)
    points.unpersist()
    rows = [(i, float(x), float(y), int(counts.get(i, 0))) for i, (x, y) in enumerate(centroids)]
    return spark.createDataFrame(rows, "centroid_id int, x double, y double, n_points bigint")


# ---------------------------------------------------------------------------------------------
# Sales forecast

HOLIDAY_CODES = {"0": 0, "0.0": 0, "a": 1, "b": 2, "c": 3}
FORECAST_FEATURES = ["day_of_week", "promo", "school_holiday", "holiday", "year", "month", "day", "week",
                     "competition_distance", "competition_open_since_year", "promo2", "promo2_since_year",
                     "store_type_a", "store_type_b", "store_type_c", "store_type_d", "assortment_a", "assortment_b",
                     "assortment_c", "store_level", "store_dow_level", "store_promo_level", "store_dow_promo_level"]
# Forecasts of a log-scale model are scaled down slightly, since percentage errors punish
# over-forecasts of small days more than under-forecasts.
SCALE = 0.985
LEVEL_KEYS = {"store_level": ["store"], "store_dow_level": ["store", "day_of_week"],
              "store_promo_level": ["store", "promo"], "store_dow_promo_level": ["store", "day_of_week", "promo"]}


def forecast_rows(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """Deduplicated store days with calendar parts, holiday codes and store fields. Days of unknown stores
    are left out, or kept with NULL indicators by ``how="left"``."""
    days = store_days(spark, root)
    stores = read_table(spark, root, "stores")
    holiday = F.coalesce(F.element_at(F.create_map(*[x for k, v in HOLIDAY_CODES.items()
                                                      for x in (F.lit(k), F.lit(v))]), F.col("state_holiday")), F.lit(0))
    fills = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
             ("competition_distance", "competition_open_since_year", "promo2", "promo2_since_year")]
    return days.join(stores, "store", how).select(
        "store", "sale_date", "row_id", "sales", "open", "day_of_week", "promo", "school_holiday",
        holiday.alias("holiday"), F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"), F.weekofyear("sale_date").alias("week"), *fills,
        *indicator_columns("store_type", STORE_TYPES, "store_type"),
        *indicator_columns("assortment", ASSORTMENTS, "assortment"))


def level_tables(train: DataFrame) -> dict[str, DataFrame]:
    """Mean log sales of open training days per store, store and weekday, store and promo, and all
    three: one small aggregate each (rows per store, not per day)."""
    y = F.log1p(F.col("sales").cast("double"))
    return {name: train.groupBy(*keys).agg(F.avg(y).alias(name)) for name, keys in LEVEL_KEYS.items()}


def with_levels(df: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    out = df
    for name, table in levels.items():
        out = out.join(table, LEVEL_KEYS[name], "left")
    base = F.col("store_level")
    return out.select(*[c for c in out.columns if c not in LEVEL_KEYS],
                      *[F.coalesce(F.col(n), base, F.lit(0.0)).alias(n) for n in LEVEL_KEYS])


def fit_forecast(train: DataFrame, seed: int = 3):
    """The pipeline model and the level tables, both fitted on open days with positive sales."""
    rows = train.where((F.col("open") == 1) & (F.col("sales") > 0))
    levels = level_tables(rows)
    return fit_deviation(with_levels(rows, levels), seed), levels


def fit_deviation(data: DataFrame, seed: int, rounds: int = 40, depth: int = 5):
    """Boosted trees on the residual of log1p(sales) over its (store, weekday, promo) mean."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = data.withColumn("_y", F.log1p(F.col("sales").cast("double")) - F.col("store_dow_promo_level"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="_y", featuresCol="features", maxIter=rounds, maxDepth=depth, stepSize=0.1,
                     seed=seed, subsamplingRate=0.8, minInstancesPerNode=20)])
    return pipeline.fit(data)


def forecast_sales() -> Column:
    """Sales from the forecast deviation: 0 on closed days."""
    log_sales = F.col("store_dow_promo_level") + F.col("prediction")
    return F.when(F.col("open") == 0, F.lit(0.0)).otherwise(F.greatest(F.expm1(log_sales) * F.lit(SCALE), F.lit(0.0)))


def predict_sales(model, levels: dict[str, DataFrame], rows: DataFrame, keep: list[str]) -> DataFrame:
    """Forecast sales (0 on closed days), keeping ``keep`` columns."""
    return model.transform(with_levels(rows, levels)).select(*keep, forecast_sales().alias("prediction"))


def save_forecaster(model, levels: dict[str, DataFrame], path: str) -> None:
    model.write().overwrite().save(f"{path}/model")
    for name, table in levels.items():
        table.write.mode("overwrite").parquet(f"{path}/levels/{name}")


def load_forecaster(spark: SparkSession, path: str):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(f"{path}/model"), {n: spark.read.parquet(f"{path}/levels/{n}") for n in LEVEL_KEYS}


def sales_forecast(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily sales forecasts for every test row, from a model fitted on all training days, saved,
    reloaded and written as CSV with a header."""
    from quarry.session import run_folder

    rows = forecast_rows(spark, root).cache()
    model, levels = fit_forecast(rows.where(F.col("sales").isNotNull()))
    base = folder or run_folder(spark, "sales_forecast")
    save_forecaster(model, levels, base)
    model, levels = load_forecaster(spark, base)
    out = predict_sales(model, levels, rows.where(F.col("row_id").isNotNull() & F.col("sales").isNull()), ["row_id"])
    out = out.select("row_id", F.col("prediction").alias("sales"))
    out.write.mode("overwrite").option("header", True).csv(f"{base}/submission")
    return out


def forecast_backtest(spark: SparkSession, root: str, eval_days: int = 42) -> DataFrame:
    """RMSPE of the forecaster and of the weekday-and-promo mean on the last ``eval_days``
    training dates, both fitted on the earlier days only, over the same open days."""
    rows = forecast_rows(spark, root)
    train = rows.where(F.col("sales").isNotNull())
    dates = [r[0] for r in train.select("sale_date").distinct().orderBy(F.col("sale_date").desc())
             .limit(eval_days).collect()]
    cutoff = min(dates)
    past, recent = train.where(F.col("sale_date") < F.lit(cutoff)), train.where(F.col("sale_date") >= F.lit(cutoff))
    model, levels = fit_forecast(past)
    keys = ["store", "day_of_week", "promo"]
    mean = past.where(F.col("open") == 1).groupBy(*keys).agg(F.avg("sales").alias("baseline"))
    evaluation = recent.where(F.col("open") == 1).join(mean, keys)
    scored = predict_sales(model, levels, evaluation, ["sales", "baseline"])
    ours = rmspe(scored, "sales", "prediction").withColumnRenamed("rmspe", "model_rmspe")
    base = rmspe(scored, "sales", "baseline").select(F.col("rmspe").alias("baseline_rmspe"))
    return ours.select("n_rows", "model_rmspe", F.lit(base.first()["baseline_rmspe"]).alias("baseline_rmspe"))


SEEDS = (1, 2, 3, 4, 5)


def sales_seed_average(spark: SparkSession, root: str, eval_days: int = 42, folder: str | None = None) -> DataFrame:
    """Forecasts of one boosted model under several seeds, and their mean, for the open days among the last
    ``eval_days`` training dates and for all test days.

    The former come from fits on earlier dates only, the latter from fits on all. Writes to ``folder`` (or a
    new folder of this run) the error of each seed and of the mean as ``report``, and the test forecasts as CSV.
    """
    from quarry.session import run_folder

    base = folder or run_folder(spark, "sales_seed_average")
    forecast_rows(spark, root, "left").fillna(0, [c for c in FORECAST_FEATURES if "level" not in c]).write.mode("overwrite").parquet(f"{base}/days")
    days = spark.read.parquet(f"{base}/days")
    known = days.where("sales is not null")
    dates = known.select("sale_date").distinct().orderBy(F.desc("sale_date")).limit(eval_days)
    recent = F.col("sale_date") >= F.lit(dates.agg(F.min("sale_date")).first()[0])

    def forecasts(train: DataFrame, target: DataFrame, name: str) -> DataFrame:
        train = train.where("open = 1 and sales > 0")
        if train.isEmpty():
            return target.select("store", "sale_date", "row_id", "sales", F.array(*[F.lit(0.0) for _ in SEEDS]).alias("forecasts"))
        levels = level_tables(train)
        with_levels(train, levels).write.mode("overwrite").parquet(f"{base}/{name}")
        data, scored = spark.read.parquet(f"{base}/{name}"), with_levels(target, levels)
        for seed in SEEDS:
            scored = fit_deviation(data, seed, rounds=25).transform(scored).withColumn(f"_f{seed}", forecast_sales()).drop("features", "prediction")
        return scored.select("store", "sale_date", "row_id", "sales", F.array(*[f"_f{seed}" for seed in SEEDS]).alias("forecasts"))

    out = forecasts(known.where(~recent), known.where(recent & (F.col("open") == 1)), "earlier_days").unionByName(
        forecasts(known, days.where("sales is null and row_id is not null"), "known_days"))
    mean = F.aggregate("forecasts", F.lit(0.0), lambda a, b: a + b) / len(SEEDS)
    out.withColumn("forecast", mean).write.mode("overwrite").parquet(f"{base}/forecasts")
    out = spark.read.parquet(f"{base}/forecasts")
    each = [F.struct(F.lit(f"seed {seed}").alias("model"), F.get("forecasts", F.lit(i)).alias("p")) for i, seed in enumerate(SEEDS)]
    each = F.explode(F.array(*each, F.struct(F.lit("mean").alias("model"), F.col("forecast").alias("p"))))
    rmspe(out.where("sales is not null").select("sales", each.alias("m")).select("sales", "m.*"), "sales", "p", ["model"]).write.mode(
        "overwrite").option("header", True).csv(f"{base}/report")
    out.where("sales is null").select("row_id", "forecast").write.mode("overwrite").option("header", True).csv(f"{base}/submission")
    return out
