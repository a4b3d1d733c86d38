"""Monthly customer panel jobs.

Input: ``panel_months``, one row per customer and month with attributes and 24 product holding
flags. Exact repeated rows are removed on the (month, customer) key, which identifies a row up to
such copies. Months are numbered by rank among the panel's distinct months, so "the month before"
is the previous panel month, and period lags are equi-joins that never bridge a gap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.codes import bit_array, clip_scale, seeded_hash
from quarry.operators.metrics import average_precision_at_k
from quarry.operators.ordering import ordered_position, string_sort_key
from quarry.operators.periods import added_items, change_flags, cohort_counts, exact_lags, period_table
from quarry.sources.feature_store import read_periods, write_periods
from quarry.sources.tables import PRODUCT_FLAGS, growing, read_table
from quarry.session import path_exists, run_folder, ship_package

KEY = ["fecha_dato", "ncodpers"]
TOP_K = 7

# Scaling presets (low, high, fill for a missing value, rounding digits) for age, seniority in
# months and yearly income.
SCALE_PRESETS = {
    "age": (20, 90, 40, 4),
    "seniority": (0, 256, 0, 4),
    "income": (0, 1500000, 101850, 6),
}


def padded_int(c: str) -> Column:
    """Integer from right-aligned text: spaces trimmed; NA, empty text, -999999 or any non-integer
    give NULL."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(r"^-?[0-9]+$") & (t != "-999999"), t.try_cast("int"))


def numeric_code(c: str) -> Column:
    """Integer value of a code written as a number (``1`` and ``1.0`` both give 1), else NULL."""
    d = F.col(c).try_cast("double")
    return F.when(F.abs(d) < F.lit(2147483648.0), d.cast("int"))


def product_count(flags=PRODUCT_FLAGS) -> Column:
    """Number of held products, a NULL flag counting 0."""
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(F.col(f), F.lit(0))
    return total.cast("int")


def null_flag_count(flags=PRODUCT_FLAGS) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + F.col(f).isNull().cast("int")
    return total.cast("int")


def panel_rows(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Panel rows reduced to ``cols`` (plus the key), one row per (month, customer)."""
    wanted = KEY + [c for c in cols if c not in KEY]
    return read_table(spark, root, "panel_months").select(*wanted).dropDuplicates(KEY)


def indexed_rows(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Deduplicated rows with ``month_index``, the rank of their month among panel months."""
    rows = panel_rows(spark, root, cols)
    months = period_table(read_table(spark, root, "panel_months"), "fecha_dato", "month_index")
    return rows.join(F.broadcast(months), "fecha_dato")


def calendar_month(period: str = "fecha_dato") -> Column:
    """A number that grows by one a month, also over months without any row."""
    return F.year(period) * 12 + F.month(period)


def panel_clean_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Parsed attributes per (month, customer): integers from padded text with sentinels as NULL,
    the relation code as a number, income, and held and missing product counts."""
    rows = panel_rows(spark, root, ["age", "antiguedad", "indrel_1mes", "renta", "segmento", "canal_entrada",
                                    *PRODUCT_FLAGS])
    return rows.select(
        "fecha_dato", "ncodpers", padded_int("age").alias("age"), padded_int("antiguedad").alias("seniority"),
        numeric_code("indrel_1mes").alias("rel_1mes"), F.col("renta").alias("income"), "segmento", "canal_entrada",
        product_count().alias("n_products"), null_flag_count().alias("n_null_flags"),
    )


def added_products(spark: SparkSession, root: str) -> DataFrame:
    """Products each customer holds in a month and did not hold in the previous panel month."""
    rows = indexed_rows(spark, root, PRODUCT_FLAGS)
    return added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS)


def panel_period_lags(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's product count exactly one, two and three months earlier (0 if absent)."""
    rows = panel_rows(spark, root, PRODUCT_FLAGS).select("fecha_dato", "ncodpers", calendar_month().alias("month_index"),
                                                          product_count().alias("n_products"))
    out = exact_lags(rows, "ncodpers", "month_index", "n_products", [1, 2, 3], fill=0, prefix="prod_lag")
    return out.select("fecha_dato", "ncodpers", "n_products",
                      *[F.col(f"prod_lag{k}").cast("int") for k in (1, 2, 3)])


def panel_change_flags(spark: SparkSession, root: str, length: int = 3) -> DataFrame:
    """Whether activity, relation type or segment took different values within the last
    ``length`` panel months, for every customer seen in that window."""
    months = period_table(read_table(spark, root, "panel_months"), "fecha_dato", "month_index")
    rows = panel_rows(spark, root, ["ind_actividad_cliente", "tiprel_1mes", "segmento"]).join(
        F.broadcast(months), "fecha_dato")
    last = months.agg(F.max("month_index")).first()[0]
    flags = change_flags(rows, "ncodpers", "month_index", ["ind_actividad_cliente", "tiprel_1mes", "segmento"],
                         length, int(last), ["chg_activity", "chg_relation", "chg_segment"])
    return flags.join(F.broadcast(months), "month_index").select(
        "fecha_dato", "ncodpers", "chg_activity", "chg_relation", "chg_segment")


def panel_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers, retained, new and lost from each panel month to the next."""
    months = period_table(read_table(spark, root, "panel_months"), "fecha_dato", "month_index")
    presence = read_table(spark, root, "panel_months").select("ncodpers", "fecha_dato").distinct().join(
        F.broadcast(months), "fecha_dato").select("ncodpers", "month_index")
    counts = cohort_counts(presence, "ncodpers", "month_index")
    return counts.join(F.broadcast(months), "month_index").select(
        "fecha_dato", "customers", "retained", "new_customers", "lost")


def monthly_holding_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month and product: customers, holders, NULL flags and the holding share."""
    rows = panel_rows(spark, root, PRODUCT_FLAGS)
    aggs = [F.count(F.lit(1)).alias("customers")]
    for i, f in enumerate(PRODUCT_FLAGS):
        aggs.append(F.count(F.when(F.col(f) == 1, 1)).alias(f"h{i}"))
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"m{i}"))
    per = rows.groupBy("fecha_dato").agg(*aggs)
    entries = [F.struct(F.lit(f).alias("product"), F.col(f"h{i}").alias("holders"), F.col(f"m{i}").alias("missing"))
               for i, f in enumerate(PRODUCT_FLAGS)]
    long = per.select("fecha_dato", "customers", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        "fecha_dato", "e.product", F.col("customers").cast("long"), F.col("e.holders").cast("long").alias("holders"),
        F.col("e.missing").cast("long").alias("missing"),
        (F.col("e.holders") / F.col("customers")).cast("double").alias("share"),
    )


def last_month(spark: SparkSession, root: str):
    return read_table(spark, root, "panel_months").agg(F.max("fecha_dato")).first()[0]


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per segment in the last month: customers, median age and the most common entry channel."""
    t = last_month(spark, root)
    rows = read_table(spark, root, "panel_months").where(F.col("fecha_dato") == F.lit(t)).select(
        *KEY, "age", "segmento", "canal_entrada").dropDuplicates(KEY)
    return rows.groupBy("segmento").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.median(padded_int("age")).cast("double").alias("median_age"),
        F.mode("canal_entrada", True).alias("modal_channel"),
    )


def label_codes(values: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Code distinct non-NULL values 0, 1, 2... in binary text order; NULL gets the next code."""
    distinct = values.select(col).distinct()
    known = distinct.where(F.col(col).isNotNull())
    coded = ordered_position(known, [col], bucket_key=string_sort_key(F.col(col)), name=name)
    n_known = known.count()
    missing = distinct.where(F.col(col).isNull()).select(col, F.lit(n_known).cast("long").alias(name))
    return coded.unionByName(missing).select(col, F.col(name).cast("int"))


def channel_binary_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Label code of each entry channel and its binary digits padded to the largest code's width."""
    codes = label_codes(read_table(spark, root, "panel_months").select("canal_entrada"), "canal_entrada")
    top = codes.agg(F.max("code")).first()[0]
    width = int(top).bit_length() if top is not None else 0
    digits = F.bin(F.col("code"))
    return codes.select("canal_entrada", "code",
                        F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0").alias("bits"))


def latest_rows(rows: DataFrame, entity: str, period: str, cols: list[str]) -> DataFrame:
    """Each entity's values in its latest period."""
    latest = rows.groupBy(entity).agg(F.max_by(F.struct(*cols), F.col(period)).alias("_v"))
    return latest.select(entity, *[F.col(f"_v.{c}").alias(c) for c in cols])


def channel_frequency_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest entry channel and the number of customers sharing it."""
    rows = read_table(spark, root, "panel_months").select("ncodpers", "fecha_dato", "canal_entrada")
    latest = latest_rows(rows, "ncodpers", "fecha_dato", ["canal_entrada"])
    counts = latest.where(F.col("canal_entrada").isNotNull()).groupBy("canal_entrada").agg(
        F.count(F.lit(1)).alias("channel_customers"))
    out = latest.join(counts, "canal_entrada", "left")
    return out.select("ncodpers", "canal_entrada", F.col("channel_customers").cast("long"))


def panel_clip_scale(spark: SparkSession, root: str) -> DataFrame:
    """Age, seniority and income filled, clipped and scaled to [0, 1] with fixed presets."""
    rows = panel_rows(spark, root, ["age", "antiguedad", "renta"])
    values = {"age": padded_int("age"), "seniority": padded_int("antiguedad"), "income": F.col("renta")}
    cols = []
    for name, (lo, hi, fill, digits) in SCALE_PRESETS.items():
        cols.append(clip_scale(values[name], lo, hi, fill, digits).alias(f"{name}_scaled"))
    return rows.select("fecha_dato", "ncodpers", *cols)


def panel_feature_store(spark: SparkSession, root: str, start: str = "2015-05-28",
                        end: str = "2015-08-28", folder: str | None = None) -> DataFrame:
    """Write the cleaned panel partitioned by month, then read back the months in [start, end]."""
    path = folder or run_folder(spark, "panel_feature_store")
    write_periods(panel_clean_attributes(spark, root), path, "fecha_dato")
    return read_periods(spark, path, "fecha_dato", start, end).select(
        "fecha_dato", "ncodpers", "age", "seniority", "rel_1mes", "income", "segmento", "canal_entrada",
        "n_products", "n_null_flags")


# ---------------------------------------------------------------------------------------------
# Next-product work: training rows, encoders and the popularity recommender


def flag_array(flags=PRODUCT_FLAGS) -> Column:
    """The 24 flags as an int array in table order, NULL as 0."""
    return F.array(*[F.coalesce(F.col(f), F.lit(0)).cast("int") for f in flags])


def next_product_training_set(spark: SparkSession, root: str, first: str = "2015-06-28", lags: int = 5) -> DataFrame:
    """One row per addition from ``first`` on, with that month's parsed attributes and the
    customer's holdings exactly 1..``lags`` months earlier (zeros when absent)."""
    rows = indexed_rows(spark, root, ["age", "antiguedad", "renta", "segmento", *PRODUCT_FLAGS])
    adds = added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS).where(
        F.col("fecha_dato") >= F.lit(first).cast("date"))
    held = rows.select("ncodpers", "fecha_dato", calendar_month().alias("month_index"), padded_int("age").alias("age"),
                       padded_int("antiguedad").alias("seniority"), F.col("renta").alias("income"), "segmento",
                       flag_array().alias("_flags"))
    zeros = F.array(*[F.lit(0) for _ in PRODUCT_FLAGS])
    lagged = exact_lags(held, "ncodpers", "month_index", "_flags", list(range(1, lags + 1)), fill=zeros,
                        prefix="lag_")
    out = adds.join(growing(lagged.where(F.col("fecha_dato") >= F.lit(first).cast("date"))), ["ncodpers", "fecha_dato"])
    return out.select("ncodpers", "fecha_dato", "product_index", "age", "seniority", "income", "segmento",
                      *[F.col(f"lag_{k}") for k in range(1, lags + 1)])


def product_target_rate_oof(spark: SparkSession, root: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Out-of-fold mean of each of the 5 class bits of the added product, per entry channel.

    Rates come from per-(channel, fold) sums: the channel total minus the row's own fold, so no
    row's own label reaches its encoding and each fold costs nothing extra.
    """
    rows = indexed_rows(spark, root, ["canal_entrada", *PRODUCT_FLAGS])
    adds = added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS)
    channel = rows.select("ncodpers", "fecha_dato", F.col("canal_entrada").alias("category"))
    data = adds.join(channel, ["ncodpers", "fecha_dato"]).withColumn(
        "fold", (seeded_hash("ncodpers", seed) % folds).cast("int")).withColumn("_bits", bit_array("product_index", 5))
    sums = data.groupBy("category", "fold").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col("_bits")[b]).alias(f"_s{b}") for b in range(5)])
    w = Window.partitionBy("category")
    rates = sums.select(
        F.col("category").alias("_category"), F.col("fold").alias("_fold"),
        F.array(*[
            F.coalesce(F.try_divide(F.sum(f"_s{b}").over(w) - F.col(f"_s{b}"), F.sum("_n").over(w) - F.col("_n")),
                       F.lit(0.0)).cast("double")
            for b in range(5)
        ]).alias("rates"))
    out = data.join(rates, F.col("category").eqNullSafe(F.col("_category")) & (F.col("fold") == F.col("_fold")))
    return out.select("ncodpers", "fecha_dato", "product_index", "fold", "rates")


def popularity_setup(spark: SparkSession, root: str):
    """Shared inputs of the popularity recommender for the last month T: the additions, the
    product ranking by additions before T, and per customer present in T and T-1 its ranked
    top-7 products not held in T-1 and its actual additions in T."""
    rows = indexed_rows(spark, root, PRODUCT_FLAGS)
    adds = added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS)
    t_index = rows.agg(F.max("month_index")).first()[0]
    t_date = rows.where(F.col("month_index") == t_index).select("fecha_dato").first()[0]
    counts = {r["product_index"]: r["n"] for r in adds.where(F.col("fecha_dato") < F.lit(t_date)).groupBy(
        "product_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranking = sorted(range(len(PRODUCT_FLAGS)), key=lambda i: (-counts.get(i, 0), i))
    prev = rows.where(F.col("month_index") == t_index - 1).select("ncodpers", flag_array().alias("_held"))
    present = rows.where(F.col("month_index") == t_index).select("ncodpers")
    customers = present.join(prev, "ncodpers")
    ranked = F.array(*[F.lit(i) for i in ranking])
    recs = F.slice(F.filter(ranked, lambda p: F.element_at(F.col("_held"), p + 1) != 1), 1, TOP_K)
    actual = adds.where(F.col("fecha_dato") == F.lit(t_date)).groupBy("ncodpers").agg(
        F.array_sort(F.collect_list("product_index")).alias("actual"))
    scored = customers.select("ncodpers", recs.alias("recs")).join(actual, "ncodpers", "left")
    return adds, t_date, counts, scored


def popularity_map_at_7(spark: SparkSession, root: str) -> DataFrame:
    """Mean average precision at 7 of the popularity recommender on the last month."""
    _, _, _, scored = popularity_setup(spark, root)
    ap = average_precision_at_k(F.col("actual"), F.col("recs"), TOP_K)
    return scored.agg(F.count(F.lit(1)).cast("long").alias("n_customers"),
                      F.coalesce(F.avg(ap), F.lit(0.0)).cast("double").alias("map_at_7"))


def recommendation_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Per product: additions before T, customers recommended it, customers adding it in T, and
    those missed by the recommendation."""
    _, _, counts, scored = popularity_setup(spark, root)
    exploded = scored.select(
        "ncodpers", F.explode(F.array_distinct(F.concat(F.col("recs"), F.coalesce("actual", F.array().cast(
            "array<int>"))))).alias("product_index"), "recs", "actual")
    flags = exploded.select(
        "product_index",
        F.array_contains("recs", F.col("product_index")).cast("int").alias("p"),
        F.coalesce(F.array_contains("actual", F.col("product_index")), F.lit(False)).cast("int").alias("a"))
    per = flags.groupBy("product_index").agg(
        F.sum("p").alias("predicted"), F.sum("a").alias("actual"), F.sum(F.col("a") * (1 - F.col("p"))).alias("missed"))
    spark_ = scored.sparkSession
    catalog = spark_.createDataFrame([(f, i, int(counts.get(i, 0))) for i, f in enumerate(PRODUCT_FLAGS)],
                                     "product string, product_index int, train_adds bigint")
    out = catalog.join(per, "product_index", "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    missed = F.coalesce(F.col("missed"), F.lit(0)).cast("long")
    return out.select("product", "product_index", "train_adds",
                      F.coalesce(F.col("predicted"), F.lit(0)).cast("long").alias("predicted"),
                      actual.alias("actual"), missed.alias("missed"),
                      F.when(actual > 0, missed / actual).cast("double").alias("missed_share"))


# ---------------------------------------------------------------------------------------------
# Customer snapshot merged month by month

SNAPSHOT_SCHEMA = ("ncodpers bigint, first_month date, last_month date, months_present int, segmento string, "
                   "income double, n_products int")


def merge_month(snapshot: DataFrame, month_rows: DataFrame) -> DataFrame:
    """Upsert one month's rows (one per customer) into the snapshot by ``ncodpers``."""
    new = month_rows.select("ncodpers", F.col("fecha_dato").alias("_m"), F.col("segmento").alias("_seg"),
                            F.col("renta").alias("_inc"), product_count().alias("_np"))
    j = snapshot.join(new, "ncodpers", "full")
    seen = F.col("_m").isNotNull()
    return j.select(
        "ncodpers",
        F.coalesce("first_month", "_m").alias("first_month"),
        F.when(seen, F.col("_m")).otherwise(F.col("last_month")).alias("last_month"),
        (F.coalesce("months_present", F.lit(0)) + seen.cast("int")).cast("int").alias("months_present"),
        F.when(seen, F.col("_seg")).otherwise(F.col("segmento")).alias("segmento"),
        F.when(seen, F.col("_inc")).otherwise(F.col("income")).alias("income"),
        F.when(seen, F.col("_np")).otherwise(F.col("n_products")).cast("int").alias("n_products"))


def snapshot_upsert(spark: SparkSession, root: str, base: str, stop_after: int | None = None) -> DataFrame:
    """Apply the panel's months oldest first to the snapshot table under ``base``.

    Each merged month writes a new snapshot version ``base/snapshot/v=<n>`` and then records the
    month in ``base/progress/v=<n>``; a rerun resumes after the last recorded month, so no month is
    applied twice or skipped. ``stop_after`` ends the run after that many months (a planned stop).
    """
    rows = panel_rows(spark, root, ["segmento", "renta", *PRODUCT_FLAGS])
    months = [r[0] for r in rows.select("fecha_dato").distinct().orderBy("fecha_dato").collect()]
    progress = f"{base}/progress"
    done = spark.read.parquet(progress).orderBy(F.col("v").desc()).first() if path_exists(spark, progress) else None
    if done is not None:
        version, last = int(done["v"]), done["last_month"]
        snapshot = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{base}/snapshot/v={version}")
    else:
        version, last = -1, None
        snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    applied = 0
    for month in months:
        if last is not None and month <= last:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        version += 1
        merged = merge_month(snapshot, rows.where(F.col("fecha_dato") == F.lit(month)))
        merged.write.mode("overwrite").parquet(f"{base}/snapshot/v={version}")
        spark.createDataFrame([(month,)], "last_month date").write.mode("overwrite").parquet(f"{progress}/v={version}")
        snapshot = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{base}/snapshot/v={version}")
        applied += 1
    return snapshot


def panel_snapshot_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Customer snapshot after merging every panel month in order."""
    return snapshot_upsert(spark, root, folder or run_folder(spark, "panel_snapshot"))


# ---------------------------------------------------------------------------------------------
# Holding clusters and the next-product recommender


def holding_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's 24 flags in the last month (NULL as 0) as a vector."""
    from pyspark.ml.functions import array_to_vector

    t = last_month(spark, root)
    rows = read_table(spark, root, "panel_months").where(F.col("fecha_dato") == F.lit(t)).select(
        "ncodpers", *PRODUCT_FLAGS).dropDuplicates(["ncodpers"])
    return rows.select("ncodpers", array_to_vector(F.transform(flag_array(), lambda x: x.cast("double")))
                       .alias("features"))


def holding_clusters(spark: SparkSession, root: str, k: int = 15, seed: int = 11) -> DataFrame:
    """Cluster customers of the last month by their holdings with k-means (k-means|| start)."""
    from pyspark.ml.clustering import KMeans

    vectors = holding_vectors(spark, root).cache()
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="cluster").fit(vectors)
    out = model.transform(vectors).select("ncodpers", F.col("cluster").cast("int"))
    return out


# Months before the last one on which the recommender's candidates are compared.
CHECKED_MONTHS = 3


def addition_training(rows: DataFrame, adds: DataFrame, first: int, stop: int | None = None) -> DataFrame:
    """Customers present in a month from ``first`` up to ``stop`` (excluded; one month when
    ``stop`` is None) and in the month before, with their previous holdings, segment and the
    products they added. One join of each row with its previous-month row covers all months."""
    stop = first + 1 if stop is None else stop
    prev = rows.select("ncodpers", (F.col("month_index") + 1).alias("month_index"), "segmento", flag_array().alias("_held"))
    now = rows.where((F.col("month_index") >= first) & (F.col("month_index") < stop)).select(
        "ncodpers", "fecha_dato", "month_index")
    got = adds.groupBy("ncodpers", "fecha_dato").agg(F.collect_list("product_index").alias("actual"))
    return now.join(growing(prev), ["ncodpers", "month_index"]).join(growing(got), ["ncodpers", "fecha_dato"], "left")


def segment_rates(train_rows: DataFrame, adds: DataFrame, smoothing: float) -> DataFrame:
    """Per (segment, product): additions over customers not holding it the month before, shrunk
    towards the product's overall rate by ``smoothing`` pseudo-customers."""
    eligible = train_rows.select("segmento", F.posexplode("_held").alias("product_index", "h")).where(F.col("h") != 1)
    base = eligible.groupBy("segmento", "product_index").agg(F.count(F.lit(1)).alias("n"))
    added = train_rows.select("segmento", F.explode("actual").alias("product_index")).groupBy(
        "segmento", "product_index").agg(F.count(F.lit(1)).alias("a"))
    per = base.join(added, ["segmento", "product_index"], "left").fillna(0, ["a"])
    overall = per.groupBy("product_index").agg((F.sum("a") / F.sum("n")).alias("p0"))
    rates = per.join(F.broadcast(overall), "product_index").select(
        "segmento", "product_index",
        ((F.col("a") + F.lit(smoothing) * F.col("p0")) / (F.col("n") + F.lit(smoothing))).alias("rate"))
    return rates


def rank_by_rates(customers: DataFrame, rates: DataFrame, fallback: list[int]) -> DataFrame:
    """Top-7 products per customer by segment rate among those not held, ties and unseen
    segments ordered by the fallback ranking."""
    order = {p: i for i, p in enumerate(fallback)}
    order_col = F.element_at(F.array(*[F.lit(order[p]) for p in range(len(PRODUCT_FLAGS))]), F.col("product_index") + 1)
    cand = customers.select("ncodpers", "segmento", F.posexplode("_held").alias("product_index", "h")).where(
        F.col("h") != 1)
    r = rates.select(F.col("segmento").alias("_seg"), F.col("product_index").alias("_pi"), "rate")
    scored = cand.join(r, F.col("segmento").eqNullSafe(F.col("_seg")) & (F.col("product_index") == F.col("_pi")),
                       "left").select("ncodpers", "product_index", F.coalesce("rate", F.lit(-1.0)).alias("rate"),
                                      order_col.alias("_o"))
    ranked = scored.groupBy("ncodpers").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("rate")).alias("r"), F.col("_o"), F.col("product_index")))).alias("_c"))
    recs = ranked.select("ncodpers", F.slice(F.transform("_c", lambda e: e["product_index"]), 1, TOP_K).alias("recs"))
    # a customer who holds every product has none left to recommend
    return customers.select("ncodpers").join(growing(recs), "ncodpers", "left").select(
        "ncodpers", F.coalesce("recs", F.array().cast("array<int>")).alias("recs"))


def popularity_order(adds: DataFrame, before_index: int) -> list[int]:
    counts = {r[0]: r[1] for r in adds.where(F.col("month_index") < before_index).groupBy("product_index")
              .count().collect()}
    return sorted(range(len(PRODUCT_FLAGS)), key=lambda i: (-counts.get(i, 0), i))


def popularity_recs(customers: DataFrame, ranking: list[int]) -> DataFrame:
    ranked = F.array(*[F.lit(i) for i in ranking])
    recs = F.slice(F.filter(ranked, lambda p: F.element_at(F.col("_held"), p + 1) != 1), 1, TOP_K)
    return customers.select("ncodpers", recs.alias("recs"))


def map_at_k(recs: DataFrame, truth: DataFrame) -> float:
    scored = recs.join(growing(truth.select("ncodpers", "actual")), "ncodpers")
    return scored.agg(F.avg(average_precision_at_k(F.col("actual"), F.col("recs"), TOP_K))).first()[0] or 0.0


def next_product_recommender(spark: SparkSession, root: str, smoothing: float = 200.0,
                             folder: str | None = None) -> DataFrame:
    """Seven ranked product recommendations per customer of the last month T.

    Two candidate rankers are compared on each of the last months before T with models fitted on the
    months before it: overall addition popularity, and addition rates per segment among customers
    not yet holding a product (shrunk towards the overall rate). The rates are used only if they beat
    popularity in every one of these months. From T itself only the list of customers is taken;
    segments and holdings are those of T-1. Written as CSV with a header.
    """
    path = folder or run_folder(spark, "next_product_recommender")
    # every month checked reads the panel and its additions, so both are worked out once and written
    parts = run_folder(spark, "next_product_recommender_inputs")
    indexed_rows(spark, root, ["segmento", *PRODUCT_FLAGS]).write.parquet(f"{parts}/rows")
    rows = spark.read.parquet(f"{parts}/rows")
    added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS).join(
        growing(rows.select("ncodpers", "fecha_dato", "month_index")), ["ncodpers", "fecha_dato"]).write.parquet(f"{parts}/additions")
    adds = spark.read.parquet(f"{parts}/additions")
    t = rows.agg(F.max("month_index")).first()[0]

    def history(upto: int) -> DataFrame:
        return addition_training(rows, adds, 1, upto).withColumn(
            "actual", F.coalesce("actual", F.array().cast("array<int>")))

    def rates_win(month: int) -> bool:
        check = addition_training(rows, adds, month)
        truth = check.where(F.col("actual").isNotNull())
        ranking = popularity_order(adds, month)
        by_rates = rank_by_rates(check, segment_rates(history(month), adds, smoothing), ranking)
        return map_at_k(by_rates, truth) > map_at_k(popularity_recs(check, ranking), truth)

    tested = range(t - 1, max(1, t - 1 - CHECKED_MONTHS), -1)
    use_rates = len(tested) > 0 and all(rates_win(month) for month in tested)
    now = rows.where(F.col("month_index") == t).select("ncodpers")
    prev = rows.where(F.col("month_index") == t - 1).select("ncodpers", "segmento", flag_array().alias("_held"))
    customers = now.join(growing(prev), "ncodpers", "left").withColumn(
        "_held", F.coalesce("_held", F.array(*[F.lit(0) for _ in PRODUCT_FLAGS])))
    ranking = popularity_order(adds, t)
    if use_rates and t >= 2:
        recs = rank_by_rates(customers, segment_rates(history(t), adds, smoothing), ranking)
    else:
        recs = popularity_recs(customers, ranking)
    names = F.array(*[F.lit(f) for f in PRODUCT_FLAGS])
    out = recs.select("ncodpers", F.array_join(F.transform("recs", lambda p: F.element_at(names, p + 1)), " ")
                      .alias("added_products"))
    out.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema("ncodpers bigint, added_products string").option("header", True).csv(path)


# ---------------------------------------------------------------------------------------------
# Probabilities of the next product, and similarity to earlier additions


def fit_next_product(examples: DataFrame):
    """Which product is added, from the holdings, segment and age band of the month before. ``examples`` has
    ``held``, ``segmento``, ``age`` and ``product_index``. Returns the model and the products it knows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    learnt = sorted(r[0] for r in examples.select("product_index").distinct().collect())  # 24 at most
    if len(learnt) < 2:
        return None, learnt
    code = F.array_position(F.array(*[F.lit(p) for p in learnt]), F.col("product_index")) - 1
    data = holding_features(examples).withColumn("label", code.cast("double"))
    model = Pipeline(stages=[LogisticRegression(family="multinomial", regParam=0.01, maxIter=60)]).fit(data)
    return model, learnt


def holding_features(customers: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    segment, age = F.coalesce(F.substring("segmento", 1, 2), F.lit("")), F.coalesce("age", F.lit(40))
    values = F.concat(F.col("held").cast("array<double>"), F.array(
        *[(segment == s).cast("double") for s in ("01", "02", "03")],
        *[(age < a).cast("double") for a in (25, 35, 50, 65)]))
    return customers.withColumn("features", array_to_vector(values))


def next_product_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each of the 24 products being the next one that a customer of the last month T adds.

    Learnt from additions before T; of T only the list of customers is used. A product already held cannot
    be added, so its share goes to the others, unless the customer holds all that were ever added.
    Products never added before T have probability 0.
    """
    from pyspark.ml.functions import vector_to_array

    path = run_folder(spark, "next_product_probabilities")
    indexed_rows(spark, root, ["segmento", "age", *PRODUCT_FLAGS]).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    adds = added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS)
    last = rows.agg(F.max("month_index")).first()[0]
    nothing = F.array(*[F.lit(0) for _ in PRODUCT_FLAGS])
    before = rows.select("ncodpers", (F.col("month_index") + 1).alias("month_index"), "segmento", padded_int("age").alias("age"),
                         flag_array().alias("held"))
    known = rows.select("ncodpers", "fecha_dato", "month_index").join(growing(before), ["ncodpers", "month_index"], "left").withColumn(
        "held", F.coalesce("held", nothing))
    # the fit reads its examples more than once
    known.where(F.col("month_index") < last).join(growing(adds), ["ncodpers", "fecha_dato"]).write.parquet(f"{path}/examples")
    examples = spark.read.parquet(f"{path}/examples")
    model, learnt = fit_next_product(examples)
    customers = known.where(F.col("month_index") == last)
    if model is None:
        scored = customers.withColumn("p", F.array(*[F.lit(1.0) for _ in learnt]).cast("array<double>"))
    else:
        scored = model.transform(holding_features(customers)).withColumn("p", vector_to_array("probability"))
    every = F.array(*[F.get("p", F.lit(learnt.index(i))) if i in learnt else F.lit(0.0) for i in range(len(PRODUCT_FLAGS))])
    free = F.zip_with("every", "held", lambda p, h: F.when(h == 1, 0.0).otherwise(p))

    def total(values: str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, p: s + p)

    scored = scored.select("ncodpers", "held", every.alias("every")).select("ncodpers", "every", free.alias("free"))
    chosen = scored.select("ncodpers", F.when(total("free") > 0, F.col("free")).otherwise(F.col("every")).alias("p"))
    whole = F.when(total("p") > 0, total("p")).otherwise(1.0)
    return chosen.select("ncodpers", "p", whole.alias("whole")).select(
        "ncodpers", F.transform("p", lambda p: p / F.col("whole")).alias("probabilities"))


def least_cosines(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Smallest cosine of each asked set of holdings to the known sets of every product, leaving out those
    that only the asker's own fold has. Sets are numbers with a bit for each product held."""
    if not len(asked) or not len(known):
        return pd.DataFrame({"held": [], "fold": [], "compared_index": [], "least": []})
    known = known.sort_values(["product_index", "only_fold"])
    groups = known[["product_index", "only_fold"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)])
    sets, (product, only_fold) = known["held"].to_numpy(np.int64), groups[starts].T
    sizes, parts = np.bitwise_count(sets).astype(float), []
    for held, folds in asked.groupby("held")["fold"]:
        cosine = np.bitwise_count(sets & held) / np.sqrt(np.maximum(sizes * int(held).bit_count(), 1))
        least = np.minimum.reduceat(cosine, starts)
        for fold in folds:
            other = only_fold != fold
            parts.append(pd.DataFrame({"held": held, "fold": fold, "compared_index": product[other], "least": least[other]}))
    return pd.concat(parts).groupby(["held", "fold", "compared_index"], as_index=False).min()


def added_product_similarity(spark: SparkSession, root: str, folds: int = 10, block: int = 4096, tile: int = 65536) -> DataFrame:
    """Cosine similarity of each addition's holdings one month earlier to those of the additions of every
    product, made by customers of other folds: the mean and the smallest.

    The mean follows from one summed unit vector per product and fold. For the smallest, only different
    sets of holdings matter, however many customers have them; blocks of these meet in tasks of their own.
    """
    n_products = len(PRODUCT_FLAGS)
    additions = next_product_training_set(spark, root, lags=1)
    bits = F.lit(0)
    for i in range(n_products):
        bits = bits + F.when(F.get("lag_1", F.lit(i)) == 1, F.lit(1 << i)).otherwise(F.lit(0))
    path = run_folder(spark, "added_product_similarity")
    additions.select("ncodpers", "fecha_dato", "product_index", bits.alias("held"), F.pmod(
        seeded_hash("ncodpers", 42), F.lit(folds)).cast("int").alias("fold")).write.parquet(path)
    additions = spark.read.parquet(path)

    length = F.sqrt(F.greatest(F.bit_count("held"), F.lit(1)))
    has = [F.col("held").bitwiseAND(F.lit(1 << i)) != 0 for i in range(n_products)]
    sums = np.zeros((n_products, folds, n_products + 1))  # of unit vectors, and how many there are
    for r in additions.groupBy("product_index", "fold").agg(
            *[F.sum(F.when(h, 1 / length).otherwise(0.0)) for h in has], F.count(F.lit(1))).collect():
        sums[r[0], r[1]] = r[2:]
    others = sums.sum(axis=1, keepdims=True) - sums
    compared = spark.createDataFrame(
        [(fold, c, others[c, fold, :-1].tolist(), int(others[c, fold, -1])) for fold in range(folds) for c in range(n_products)],
        "fold int, compared_index int, total array<double>, n long")

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("held"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("block", "tile")

    sets = additions.groupBy("product_index", "held").agg(F.min("fold").alias("lo"), F.max("fold").alias("hi")).select(
        "held", "product_index", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(-1).alias("only_fold"))
    asked = additions.select("held", "fold").distinct()
    blocks, tiles = -(-asked.count() // block) or 1, -(-sets.count() // tile) or 1
    ship_package(spark)
    least = dealt(asked, "block", blocks, "tile", tiles).cogroup(dealt(sets, "tile", tiles, "block", blocks)).applyInPandas(
        least_cosines, "held int, fold int, compared_index int, least double")
    least = least.groupBy("held", "fold", "compared_index").agg(F.min("least").alias("least")).groupBy("held", "fold").agg(
        F.map_from_entries(F.collect_list(F.struct("compared_index", "least"))).alias("least"))

    dot = F.lit(0.0)
    for i, h in enumerate(has):
        dot = dot + F.when(h, F.get("total", F.lit(i))).otherwise(0.0)
    lines = additions.join(least, ["held", "fold"], "left").join(F.broadcast(compared), "fold")
    return lines.select("ncodpers", "fecha_dato", "product_index", "compared_index",
                        F.when(F.col("n") > 0, dot / length / F.col("n")).alias("mean_cos"),
                        F.try_element_at("least", F.col("compared_index")).alias("min_cos"))
