"""Fault-severity incident jobs.

Inputs: ``incidents`` (one row per incident, label ``fault_severity`` or NULL), ``incident_severity``
(severity type and file line, the line standing for time), and the child tables
``incident_events``, ``incident_resources`` and ``incident_logs``. The jobs build per-incident
aggregates, pivots, time positions, neighbour features within a location, vocabularies and
validation reports; :func:`incident_feature_table` assembles them into one model-ready row per
incident.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.codes import bucket_edges, bucket_floor, parse_code, round_half_even, seeded_hash
from quarry.operators.aggregates import capped_histogram, pivot_counts, share_within
from quarry.operators.metrics import auc_from_counts, class_log_loss, roc_auc, score_counts
from quarry.operators.neighbors import neighbor_diffs, neighbor_label_stats, neighbor_labels
from quarry.operators.ordering import first_appearance_codes, ordered_position, run_switches
from quarry.session import checkpoint_root, default_buckets, run_folder, ship_package
from quarry.sources.tables import growing, read_table

MIN_FREQ = 20
ROWS_PER_TASK = 1 << 20
MOVED_BLOCK = 4096  # incidents whose features one task holds as a dense table
LOG_BIN_EDGES = list(range(-10, 401, 10))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def feature_no(c="log_feature"):
    return parse_code(c, "feature")


def event_no(c="event_type"):
    return parse_code(c, "event_type")


def first_lines(severity: DataFrame) -> DataFrame:
    """Each incident's first line in the severity file (an id that repeats keeps its first line)."""
    return severity.groupBy("id").agg(F.min("line_no").alias("line_no"))


def timed_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents present in both ``incidents`` and ``incident_severity``, with their time line."""
    inc = _t(spark, root, "incidents").select("id", "location", "fault_severity")
    return inc.join(first_lines(_t(spark, root, "incident_severity")), "id")


def located_positions(spark: SparkSession, root: str, extra: DataFrame | None = None) -> DataFrame:
    """Timed incidents with their zero-based position and size within their location."""
    timed = timed_incidents(spark, root)
    if extra is not None:
        timed = timed.join(extra, "id", "left")
    return ordered_position(timed, ["line_no", "id"], by=["location"], bucket_key=F.col("line_no"),
                            size_name="loc_size")


# ---------------------------------------------------------------------------------------------
# Per-incident aggregates


def log_volume_stats(logs: DataFrame) -> DataFrame:
    """Row count, distinct features and volume statistics per incident id."""
    v = F.col("volume")
    # the few rows of an incident are smaller than half-made medians and sets of them, so the rows move
    return logs.select("id", "log_feature", "volume").repartition("id").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("log_feature")).cast("long").alias("n_features"),
        F.sum(v).cast("long").alias("volume_sum"),
        F.avg(v).alias("volume_mean"),
        F.min(v).alias("volume_min"),
        F.max(v).alias("volume_max"),
        (F.max(v) - F.min(v)).alias("volume_range"),
        F.stddev_samp(v).alias("volume_std"),
        F.median(v).cast("double").alias("volume_median"),
    )


def incident_log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-incident statistics of log volumes; incidents without logs get zero counts."""
    inc = _t(spark, root, "incidents").select("id")
    stats = log_volume_stats(_t(spark, root, "incident_logs"))
    out = inc.join(stats, "id", "left")
    return out.select(
        "id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
        "volume_sum", "volume_mean", "volume_min", "volume_max", "volume_range", "volume_std", "volume_median",
    )


def resource_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each incident's resource rows per resource type 1-10, plus any other value."""
    vocab = [f"resource_type {i}" for i in range(1, 11)]
    names = [f"r{i}" for i in range(1, 11)]
    counts = pivot_counts(_t(spark, root, "incident_resources"), "id", "resource_type", vocab, names, other="r_other")
    out = _t(spark, root, "incidents").select("id").join(counts, "id", "left")
    return out.select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names + ["r_other"]])


def item_code_categories(spark: SparkSession, root: str) -> DataFrame:
    """Coarse categories (floor of number / 5 for log features, / 3 for events) of each incident's
    smallest, median and largest code numbers."""
    logs = _t(spark, root, "incident_logs").select("id", feature_no().alias("f"))
    events = _t(spark, root, "incident_events").select("id", event_no().alias("e"))
    lstats = logs.groupBy("id").agg(F.min("f").alias("lmin"), F.median("f").alias("lmed"), F.max("f").alias("lmax"))
    estats = events.groupBy("id").agg(F.min("e").alias("emin"), F.max("e").alias("emax"))
    out = _t(spark, root, "incidents").select("id").join(lstats, "id", "left").join(estats, "id", "left")

    def cat(c, w):
        return F.floor(F.col(c) / F.lit(w)).cast("int")

    return out.select(
        "id", cat("lmin", 5).alias("min_log_cat"), cat("lmed", 5).alias("median_log_cat"),
        cat("lmax", 5).alias("max_log_cat"), cat("emin", 3).alias("min_event_cat"), cat("emax", 3).alias("max_event_cat"),
    )


def first_events_per_incident(spark: SparkSession, root: str) -> DataFrame:
    """Each incident's first five distinct event numbers in ascending order (-1 where fewer), and
    its number of event rows."""
    events = _t(spark, root, "incident_events").select("id", event_no().alias("e"))
    per = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_events"), F.array_sort(F.collect_set("e")).alias("nums")
    )
    out = _t(spark, root, "incidents").select("id").join(per, "id", "left")
    cols = [F.coalesce(F.try_element_at(F.coalesce("nums", F.array().cast("array<int>")), F.lit(i)), F.lit(-1)).cast("int").alias(f"e{i}")
            for i in range(1, 6)]
    return out.select("id", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"), *cols)


def volume_histogram(spark: SparkSession, root: str, cap: int = 50) -> DataFrame:
    """Per incident, the number of log rows with each volume, volumes above ``cap`` folded into it."""
    h = capped_histogram(_t(spark, root, "incident_logs"), "id", "volume", cap)
    return h.select("id", "bin", F.col("n_rows").cast("long"))


# ---------------------------------------------------------------------------------------------
# Time order and neighbours


def incident_time_order(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based position of each incident's first line among all incidents, and position / n."""
    firsts = first_lines(_t(spark, root, "incident_severity"))
    pos = ordered_position(firsts, ["line_no", "id"], size_name="_n")
    return pos.select("id", "position", (F.col("position") / F.col("_n")).alias("order_frac"))


def incident_location_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each incident in time within its location, ascending and descending, with the
    location's size and rank fractions."""
    return location_rank_columns(located_positions(spark, root))


def location_rank_columns(pos: DataFrame) -> DataFrame:
    """Rank columns from positioned incidents (``position`` and ``loc_size`` within location)."""
    rank = (F.col("position") + 1).cast("int")
    frac = rank / F.col("loc_size")
    return pos.select(
        "id", "location", rank.alias("rank_asc"), (F.col("loc_size") + 1 - rank).cast("int").alias("rank_desc"),
        F.col("loc_size").cast("int").alias("loc_size"), frac.alias("rank_frac"),
        round_half_even(frac, 2).alias("rank_frac2"),
    )


def incident_item_features(spark: SparkSession, root: str, min_freq: int = MIN_FREQ) -> DataFrame:
    """Feature values per incident in long form: frequent items, flags for rare ones, and number buckets.

    Items with more than ``min_freq`` rows in their table are frequent. Buckets hold neighbouring code
    numbers, so rare codes still count there; location buckets come a second time, shifted by half a width.
    """
    known = _t(spark, root, "incidents").select("id", "location")

    def dealt(rows: DataFrame) -> DataFrame:
        """All rows of an id in one task, with more tasks for more rows, so that a task's memory doesn't grow."""
        return rows.repartition(max(default_buckets(spark), -(-rows.count() // ROWS_PER_TASK)), "id")

    def flag(block, item):
        return F.struct(block.alias("block"), item.cast("string").alias("item"), F.lit(1).cast("long").alias("value"))

    def items(table: str, item: str, block: str, value) -> DataFrame:
        rows = _t(spark, root, table).where(F.col(item).isNotNull())
        frequent = rows.groupBy(item).agg((F.count(F.lit(1)) > min_freq).alias("frequent"))
        totals = dealt(rows).groupBy("id", item).agg(value.cast("long").alias("value"))
        return totals.join(growing(known.select("id")), "id", "left_semi").join(F.broadcast(frequent), item).select(
            "id", F.col(item).alias("item"), "frequent", "value", F.lit(block).alias("kind"))

    events = items("incident_events", "event_type", "event", F.max(F.lit(1)))
    logs = items("incident_logs", "log_feature", "log", F.sum(F.coalesce("volume", F.lit(0))))
    own = [F.when(F.col("frequent"), F.struct(F.col("kind").alias("block"), "item", "value")).otherwise(
        flag(F.concat(F.lit("rare_"), "kind"), F.lit("rare")))]
    log_bucket = F.struct(F.lit("log_bucket").alias("block"), bucket_floor(feature_no("item"), 5).cast("string").alias("item"), "value")
    place = parse_code("location", "location")
    places = [flag(F.lit("location_bucket"), bucket_floor(place, 4)), flag(F.lit("location_bucket_shifted"), bucket_floor(place, 4, 2))]
    # only log buckets add up; every other value is the same on all rows of its item
    value = F.when(F.col("block") == "log_bucket", F.sum("value")).otherwise(F.max("value"))
    # no block comes from two tables, so each table's values are put together where its rows are
    parts = [rows.select("id", F.explode(F.array(*made)).alias("e")).select("id", "e.*").where("item is not null").groupBy(
        "id", "block", "item").agg(value.alias("value")) for rows, made in ((events, own), (logs, [*own, log_bucket]), (dealt(known), places))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def neighbor_severity_labels(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Severity labels of the ``k`` previous and next incidents at the same location."""
    pos = located_positions(spark, root)
    return neighbor_labels(pos, "id", "location", "fault_severity", k)


def neighbor_severity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum and mean of known labels among the previous and next 3-10 incidents at the
    same location."""
    pos = located_positions(spark, root)
    return neighbor_label_stats(pos, "id", "location", "fault_severity")


def incident_log_totals(spark: SparkSession, root: str) -> DataFrame:
    logs = _t(spark, root, "incident_logs")
    return logs.groupBy("id").agg(F.count(F.lit(1)).alias("n_logs"), F.sum("volume").cast("long").alias("vol"))


def neighbor_log_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Log row count and volume of each incident minus those of its previous and next incident at
    the same location (-9999 without one)."""
    return log_diff_columns(located_positions(spark, root, incident_log_totals(spark, root)))


def log_diff_columns(positioned: DataFrame) -> DataFrame:
    """Neighbour differences from positioned incidents carrying ``n_logs`` and ``vol``."""
    pos = positioned.select(
        "id", "location", "position",
        F.coalesce("n_logs", F.lit(0)).cast("long").alias("n_logs"),
        F.coalesce("vol", F.lit(0)).cast("long").alias("vol"),
    )
    d = neighbor_diffs(pos, "id", "location", ["n_logs", "vol"])
    return d.select(
        "id", "n_logs", "vol",
        *[F.col(c).cast("long").alias(c) for c in
          ("diff_prev_n_logs", "diff_next_n_logs", "diff_prev_vol", "diff_next_vol")],
    )


def severity_run_switches(spark: SparkSession, root: str, initial: int = 8) -> DataFrame:
    """Over the whole severity file in order: whether the severity type repeats the previous row
    (the row before the first counting as ``initial``) and the running number of changes."""
    sev = _t(spark, root, "incident_severity").select(
        "id", "line_no", parse_code("severity_type", "severity_type").alias("type_no")
    )
    out = run_switches(sev, ["line_no", "id"], "type_no", initial, bucket_key=F.col("line_no"))
    return out.select("id", "line_no", "type_no", F.col("same_as_prev").cast("int"), F.col("switches").cast("long"))


def location_factorize(spark: SparkSession, root: str) -> DataFrame:
    """Code locations by first appearance in time, and again in reversed time."""
    timed = timed_incidents(spark, root)
    fwd = first_appearance_codes(timed, "location", ["line_no", "id"], "code")
    rev = first_appearance_codes(timed, "location", ["line_no", "id"], "code_rev", reverse=True)
    return fwd.join(rev, "location")


# ---------------------------------------------------------------------------------------------
# Location context


def location_profile(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each incident's location across all its incidents' logs, and the mean
    spread (distinct locations) of the incident's own log features."""
    inc = _t(spark, root, "incidents").select("id", parse_code("location", "location").alias("location_id"))
    logs = _t(spark, root, "incident_logs").join(inc, "id")
    loc_inc = inc.groupBy("location_id").agg(F.count(F.lit(1)).alias("loc_incidents"))
    loc_logs = logs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("loc_log_rows"), F.sum("volume").cast("long").alias("loc_volume_sum"),
        F.median("volume").cast("double").alias("loc_volume_median"),
        F.size(F.collect_set("log_feature")).alias("loc_features"),
    )
    spread = logs.groupBy("log_feature").agg(F.count_distinct("location_id").alias("feature_locations"))
    own = logs.select("id", "log_feature").distinct().join(spread, "log_feature")
    feat_mean = own.groupBy("id").agg(F.avg("feature_locations").alias("feat_loc_mean"))
    out = inc.join(loc_inc, "location_id", "left").join(loc_logs, "location_id", "left").join(feat_mean, "id", "left")
    return out.select(
        "id", "location_id", F.col("loc_incidents").cast("long"),
        F.coalesce("loc_log_rows", F.lit(0)).cast("long").alias("loc_log_rows"),
        "loc_volume_sum", "loc_volume_median",
        F.coalesce("loc_features", F.lit(0)).cast("long").alias("loc_features"), "feat_loc_mean",
    )


def location_feature_count_approx(spark: SparkSession, root: str, log_entries: int = 13) -> DataFrame:
    """Theta-sketch estimate of the distinct log features seen at each location: exact below
    ``2 ** log_entries`` features, and within about 1% above."""
    inc = _t(spark, root, "incidents").select("id", "location")
    logs = _t(spark, root, "incident_logs").join(inc, "id")
    return logs.groupBy("location").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("log_feature", log_entries)).cast("long").alias("approx_features"))


def top_features_per_location(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` log features with the largest total volume at each location."""
    inc = _t(spark, root, "incidents").select("id", "location")
    logs = _t(spark, root, "incident_logs").join(inc, "id")
    totals = logs.groupBy("location", "log_feature").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume")
    )
    w = Window.partitionBy("location").orderBy(F.col("volume").desc(), feature_no().asc(), F.col("log_feature"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("location", F.col("rank").cast("int"), "log_feature", "volume")


def location_event_presence(spark: SparkSession, root: str) -> DataFrame:
    """For each incident and each event type seen at its location: the location's row and
    incident counts for that type, and whether the incident itself has it."""
    inc = _t(spark, root, "incidents").select("id", "location")
    ev = _t(spark, root, "incident_events").join(inc, "id")
    per_loc = ev.groupBy("location", "event_type").agg(
        F.count(F.lit(1)).alias("loc_rows"), F.count_distinct("id").alias("loc_incidents")
    )
    own = ev.select("id", "event_type").distinct().withColumn("own", F.lit(1))
    out = inc.join(per_loc, "location").join(own, ["id", "event_type"], "left")
    return out.select("id", "event_type", F.col("loc_rows").cast("long"), F.col("loc_incidents").cast("long"),
                      F.coalesce("own", F.lit(0)).cast("int").alias("own"))


def event_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fault severity among labelled incidents having each event type."""
    inc = _t(spark, root, "incidents").where(F.col("fault_severity").isNotNull()).select("id", "fault_severity")
    pairs = _t(spark, root, "incident_events").select("id", "event_type").distinct().join(inc, "id")
    counts = pairs.groupBy("event_type", "fault_severity").agg(F.count(F.lit(1)).alias("n_incidents"))
    return share_within(counts, ["event_type"], "n_incidents").select(
        "event_type", "fault_severity", F.col("n_incidents").cast("long"), F.col("share").cast("double"))


def log_itemset_signature(spark: SparkSession, root: str) -> DataFrame:
    """Incidents with the same set of log features share a signature id, numbered by the set's
    (median, minimum, elements); with the spread of each signature over incidents and locations."""
    logs = _t(spark, root, "incident_logs").select("id", feature_no().alias("f"))
    sets = logs.groupBy("id").agg(F.array_sort(F.collect_set("f")).alias("items"))
    n = F.size("items")
    mid_lo = F.try_element_at("items", F.floor((n + 1) / 2).cast("int"))
    mid_hi = F.try_element_at("items", F.floor(n / 2).cast("int") + 1)
    sets = sets.withColumn("_median", F.when(n > 0, (mid_lo + mid_hi) / 2.0)).withColumn(
        "_min", F.when(n > 0, F.try_element_at("items", F.lit(1))))
    inc = _t(spark, root, "incidents").select("id", "location")
    spread = sets.join(inc, "id", "left").groupBy("items", "_median", "_min").agg(
        F.count(F.lit(1)).alias("sig_incidents"), F.count_distinct("location").alias("sig_locations")
    )
    numbered = ordered_position(spread, ["_median", "_min", "items"], bucket_key=F.coalesce("_median", F.lit(-1.0)),
                                name="sig_id")
    out = sets.select("id", "items").join(numbered.drop("_median", "_min"), "items")
    return out.select(
        "id", F.col("sig_id").cast("long"), F.col("sig_incidents").cast("long"),
        F.col("sig_locations").cast("long"),
        (F.col("sig_locations") / F.col("sig_incidents")).cast("double").alias("sig_ratio"),
    )


# ---------------------------------------------------------------------------------------------
# Log-feature vocabulary and selection


def log_feature_frequency(spark: SparkSession, root: str, min_freq: int = MIN_FREQ) -> DataFrame:
    """Row and incident counts per log feature; frequent when the row count exceeds ``min_freq``."""
    logs = _t(spark, root, "incident_logs")
    out = logs.groupBy("log_feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_incidents")
    )
    return out.select(
        "log_feature", feature_no().alias("feature_no"), F.col("n_rows").cast("long"),
        F.col("n_incidents").cast("long"), (F.col("n_rows") > min_freq).alias("frequent"),
    )


def log_feature_bins(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed bins of log feature numbers on edges -10, 0, ..., 400, and on edges shifted by 5."""
    counts = _t(spark, root, "incident_logs").groupBy("log_feature").agg(F.count(F.lit(1)).alias("n_rows"))
    no = feature_no()
    return counts.select(
        "log_feature", no.alias("feature_no"), bucket_edges(no, LOG_BIN_EDGES).alias("bin"),
        bucket_edges(no, [e + 5 for e in LOG_BIN_EDGES]).alias("bin_shift"), F.col("n_rows").cast("long"),
    )


def incident_feature_volumes(logs: DataFrame) -> DataFrame:
    """Long form of the incident x log-feature volume matrix: summed non-NULL volume, 0 if none."""
    return logs.groupBy("log_feature", "id").agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("s"))


def log_feature_pruning(spark: SparkSession, root: str, min_freq: int = MIN_FREQ) -> DataFrame:
    """Decide for each log-feature volume column whether it is sparse, constant, a duplicate of an
    earlier column, or kept.

    Columns are compared without building the wide table: each column's non-zero cells get an
    order-free fingerprint (XOR of two 64-bit hashes of (id, value)), columns with equal
    fingerprints are grouped, and each is confirmed cell by cell against its group's first column.
    """
    logs = _t(spark, root, "incident_logs")
    cells = incident_feature_volumes(logs)
    n_ids = logs.select("id").distinct().count()
    nz = F.col("s") != 0
    per = cells.groupBy("log_feature").agg(
        F.count(F.when(nz, 1)).alias("nonzero"),
        F.min(F.when(nz, F.col("s"))).alias("_lo"), F.max(F.when(nz, F.col("s"))).alias("_hi"),
        F.bit_xor(F.when(nz, F.xxhash64("id", "s"))).alias("_fp1"),
        F.bit_xor(F.when(nz, F.xxhash64(F.lit("salt"), "s", "id"))).alias("_fp2"),
    ).withColumn("feature_no", feature_no())
    sparse = F.col("nonzero") <= min_freq
    constant = (F.col("nonzero") == F.lit(n_ids)) & (F.col("_lo") == F.col("_hi"))
    per = per.withColumn("_base", F.when(sparse, "sparse").when(constant, "constant"))
    eligible = per.where(F.col("_base").isNull())
    w = Window.partitionBy("_fp1", "_fp2", "nonzero")
    grouped = eligible.withColumn(
        "_rep", F.min(F.struct("feature_no", "log_feature")).over(w)
    ).withColumn("_rep_feature", F.col("_rep.log_feature")).drop("_rep")
    candidates = grouped.where(F.col("_rep_feature") != F.col("log_feature")).select(
        "log_feature", "_rep_feature", "nonzero")
    cand_cells = cells.where(nz).join(candidates.select("log_feature", "_rep_feature"), "log_feature")
    rep_cells = cells.where(nz).select(F.col("log_feature").alias("_rep_feature"), "id", "s")
    matched = cand_cells.join(rep_cells, ["_rep_feature", "id", "s"]).groupBy("log_feature", "_rep_feature").agg(
        F.count(F.lit(1)).alias("_m"))
    confirmed = candidates.join(matched, ["log_feature", "_rep_feature"]).where(
        F.col("_m") == F.col("nonzero")).select("log_feature", F.col("_rep_feature").alias("duplicate_of"))
    out = per.join(confirmed, "log_feature", "left")
    decision = F.coalesce(F.col("_base"), F.when(F.col("duplicate_of").isNotNull(), F.lit("duplicate")), F.lit("keep"))
    return out.select("log_feature", F.col("nonzero").cast("long"), decision.alias("decision"), "duplicate_of")


def log_feature_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each log feature's summed volume as a score for severity > 0, over all
    labelled incidents (0 for those without the feature), ranked by max(auc, 1 - auc)."""
    lab = _t(spark, root, "incidents").where(F.col("fault_severity").isNotNull()).select(
        "id", (F.col("fault_severity") > 0).cast("int").alias("y"))
    totals = lab.agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).first()
    n_pos, n_neg = int(totals["p"] or 0), int(totals["n"]) - int(totals["p"] or 0)
    scores = incident_feature_volumes(_t(spark, root, "incident_logs")).join(lab, "id")
    present = scores.groupBy("log_feature", "s").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"), F.count(F.when(F.col("y") == 0, 1)).alias("neg"))
    seen = present.groupBy("log_feature").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    absent = seen.select("log_feature", F.lit(0).cast("long").alias("s"),
                         (F.lit(n_pos) - F.col("_p")).alias("pos"), (F.lit(n_neg) - F.col("_n")).alias("neg"))
    counts = present.unionByName(absent).groupBy("log_feature", "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # one row per (feature, distinct volume sum): written once, since the running sums and the
    # final ranking each read it several times
    checkpoint_root(spark)
    counts = counts.checkpoint(eager=True)
    auc = auc_from_counts(counts, "s", by=["log_feature"])
    seen_n = seen.select("log_feature", (F.col("_p") + F.col("_n")).alias("n_present"))
    out = auc.join(seen_n, "log_feature").withColumn("flipped_auc", F.greatest("auc", 1 - F.col("auc"))).withColumn(
        "feature_no", feature_no())
    ranked = ordered_position(out, [F.col("flipped_auc").desc_nulls_last(), F.col("feature_no"), F.col("log_feature")],
                              bucket_key=-F.coalesce(F.col("flipped_auc"), F.lit(-1.0)), name="_pos")
    return ranked.select("log_feature", F.col("n_present").cast("long"), F.col("auc").cast("double"),
                         F.col("flipped_auc").cast("double"), (F.col("_pos") + 1).cast("int").alias("rank"))


# ---------------------------------------------------------------------------------------------
# Splits, folds and the baseline


def labelled_incidents(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "incidents").where(F.col("fault_severity").isNotNull()).select("id", "fault_severity")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed=42) -> DataFrame:
    """Within each class, order rows by a seeded hash of the key (then the key) and deal folds
    0..k-1 in turn, so class folds differ in size by at most one."""
    h = df.withColumn("_h", seeded_hash(key, seed))
    pos = ordered_position(h, ["_h", key], by=[label], bucket_key=F.col("_h"), name="_r")
    return pos.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_h", "_r")


def exact_holdout(df: DataFrame, key: str, fraction: float = 0.2, seed=7) -> DataFrame:
    """Exact-size split: the round(fraction * n) rows first in (seeded hash, key) order are
    ``valid``, the rest ``train``."""
    h = df.withColumn("_h", seeded_hash(key, seed))
    pos = ordered_position(h, ["_h", key], bucket_key=F.col("_h"), name="_r", size_name="_n")
    n_valid = F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))
    return pos.withColumn("split", F.when(F.col("_r") < n_valid, "valid").otherwise("train")).drop("_h", "_r", "_n")


def incident_fold_assignment(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Stratified, repeatable fold ids for labelled incidents."""
    return stratified_folds(labelled_incidents(spark, root), "id", "fault_severity", k).select(
        "id", "fault_severity", "fold")


def incident_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact-size 80/20 train and validation split of labelled incidents."""
    return exact_holdout(labelled_incidents(spark, root), "id").select("id", "split")


def class_shares(train: DataFrame, label: str = "fault_severity") -> DataFrame:
    """Share of each class among training rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    return share_within(counts, [], "_c", "share").drop("_c")


def incident_prior_logloss(spark: SparkSession, root: str) -> DataFrame:
    """Log loss on validation incidents of forecasting every class by its training share."""
    split = exact_holdout(labelled_incidents(spark, root), "id")
    shares = class_shares(split.where(F.col("split") == "train"))
    valid = split.where(F.col("split") == "valid").join(shares, "fault_severity", "left")
    loss = class_log_loss(F.coalesce("share", F.lit(0.0)))
    return valid.select(loss.alias("_loss")).agg(
        F.count(F.lit(1)).alias("n_valid"), F.avg("_loss").alias("log_loss"),
        F.count(F.when(F.col("_loss") >= 2.5, 1)).alias("n_high_loss"),
    ).select(F.col("n_valid").cast("long"), "log_loss", F.col("n_high_loss").cast("long"))


# ---------------------------------------------------------------------------------------------
# Input validation

# Table name -> (coded text column, required prefix of its values).
CODED_COLUMNS = {
    "incidents": ("location", "location"),
    "incident_severity": ("severity_type", "severity_type"),
    "incident_events": ("event_type", "event_type"),
    "incident_resources": ("resource_type", "resource_type"),
    "incident_logs": ("log_feature", "feature"),
}


def bad_code(c: str, prefix: str):
    """True unless the value is exactly ``prefix``, one space and a positive integer."""
    digits = F.regexp_extract(F.col(c), rf"^{prefix} ([0-9]+)$", 1)
    good = (digits != "") & (digits.try_cast("decimal(38,0)") > 0)
    return ~F.coalesce(good, F.lit(False))


def validation_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Rule violations per input table: codes not of the form ``prefix N``, NULL volumes, rows of
    unknown incidents and exact repeated rows. Rows breaking the code or orphan rules are written
    to ``quarantine`` (one folder per table) when it is given."""
    known = _t(spark, root, "incidents").select("id").distinct()
    parts = []
    for table, (col, prefix) in CODED_COLUMNS.items():
        df = _t(spark, root, table)
        checks = df.withColumn("_bad_code", bad_code(col, prefix))
        if table != "incidents":
            flagged = checks.join(known.withColumn("_known", F.lit(True)), "id", "left").withColumn(
                "_orphan", F.col("_known").isNull()).drop("_known")
        else:
            flagged = checks.withColumn("_orphan", F.lit(False))
        aggs = [F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_bad_code"), 1)).alias("bad_code"),
                F.count(F.when(F.col("_orphan"), 1)).alias("orphan")]
        if table == "incident_logs":
            aggs.append(F.count(F.when(F.col("volume").isNull(), 1)).alias("null_value"))
        counts = flagged.agg(*aggs).first().asDict()
        counts["repeated_row"] = counts["rows"] - df.distinct().count()
        rules = ["bad_code", "repeated_row"] + (["orphan"] if table != "incidents" else []) + (
            ["null_value"] if table == "incident_logs" else [])
        parts += [(table, rule, int(counts["rows"]), int(counts[rule])) for rule in rules]
        if quarantine:
            bad = flagged.where(F.col("_bad_code") | F.col("_orphan")).drop("_bad_code", "_orphan")
            bad.write.mode("overwrite").parquet(f"{quarantine}/{table}")
    return spark.createDataFrame(parts, "table_name string, rule string, rows bigint, violations bigint")


def incident_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule; offending rows go to a quarantine folder of this run."""
    return validation_report(spark, root, quarantine=run_folder(spark, "incident_quarantine"))


# ---------------------------------------------------------------------------------------------
# Score stability and single-feature searches


def incident_extreme_features(spark: SparkSession, root: str) -> DataFrame:
    """Per incident, the volumes of its log features with the lowest and the highest number, and the numbers and volumes
    of its rarest and commonest ones by rows in the whole table (the lower number on ties).

    A feature in several rows of an incident has the smallest volume that is known.
    """
    logs = _t(spark, root, "incident_logs").select("id", feature_no().cast("int").alias("no"), "volume").where("no is not null")
    cells = logs.groupBy("id", "no").agg(F.min("volume").alias("v"), F.count(F.lit(1)).alias("n"))
    rows = cells.groupBy("no").agg(F.sum("n").alias("freq"))
    found = cells.join(rows, "no").groupBy("id").agg(
        F.min(F.struct("no", "v")).alias("low"), F.max(F.struct("no", "v")).alias("high"),
        F.min(F.struct("freq", "no", "v")).alias("rare"), F.min(F.struct(-F.col("freq"), "no", "v")).alias("common"))
    return _t(spark, root, "incidents").select("id").join(found, "id", "left").select(
        "id", F.col("low.v").alias("min_volume"), F.col("high.v").alias("max_volume"),
        F.col("rare.no").alias("rarest_feature"), F.col("rare.v").alias("rarest_volume"),
        F.col("common.no").alias("commonest_feature"), F.col("common.v").alias("commonest_volume"))


def row_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled incident, the log loss of forecasting every class by its overall share."""
    lab = labelled_incidents(spark, root)
    shares = class_shares(lab)
    return lab.join(F.broadcast(shares), "fault_severity").select(
        "id", class_log_loss(F.col("share")).alias("score"))


def bootstrap_draws(scores: DataFrame, key: str, score: str, draws: int = 200, share: float = 0.3, seed: int = 7) -> DataFrame:
    """``(draw, n_drawn, n_rest, drawn, rest)``: the mean score of ``share`` of the rows drawn with replacement, and that
    of the rows not drawn, for each of ``draws`` draws.

    How often a draw takes a row is a Poisson number read off a hash of seed, draw and key, so all draws come from one
    scan, without an order or a count of the rows, and are the same in every run.
    """
    below, probability, times = 0.0, math.exp(-share), F.lit(0)
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "draw", key), 11) / float(1 << 53)
    for k in range(1, 40):
        below += probability
        probability *= share / k
        times = times + (u >= F.lit(below)).cast("int")
    rows = scores.select(key, score, F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")).withColumn("times", times)
    rest = F.when(F.col("times") == 0, F.col(score))
    return rows.groupBy("draw").agg(
        F.sum("times").alias("n_drawn"), F.count(F.when(F.col("times") == 0, 1)).alias("n_rest"),
        F.try_divide(F.sum(F.col("times") * F.col(score)), F.sum("times")).alias("drawn"), F.avg(rest).alias("rest"))


def stability_report(drawn: DataFrame) -> DataFrame:
    """``(part, draws, mean, deviation, low, high)`` over the draws, for the ``drawn`` rows, the ``rest`` and the ``gap``
    between their scores; 90% of the draws lie between low and high."""
    parts = [F.struct(F.lit(name).alias("part"), value.alias("value")) for name, value in (
        ("drawn", F.col("drawn")), ("rest", F.col("rest")), ("gap", F.abs(F.col("drawn") - F.col("rest"))))]
    return drawn.select(F.inline(F.array(*parts))).groupBy("part").agg(
        F.count("value").alias("draws"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"),
        F.percentile("value", F.lit(0.05)).alias("low"), F.percentile("value", F.lit(0.95)).alias("high"))


def metric_stability(spark: SparkSession, root: str, draws: int = 200) -> DataFrame:
    """How far the class-share log loss of a drawn 30% of labelled incidents strays from that of the rest (the spread of
    a public against a private score), by bootstrap."""
    return stability_report(bootstrap_draws(row_scores(spark, root), "id", "score", draws))


def incident_code_cells(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Labelled incidents ``(id, y)`` with y = severe, and the cells ``(id, f, v)`` of all incidents: the
    summed volume of each log feature and the row count of each event type that the incident has."""
    lab = labelled_incidents(spark, root).select("id", (F.col("fault_severity") > 0).cast("int").alias("y"))
    logs = _t(spark, root, "incident_logs").select("id", F.concat(F.lit("log_"), feature_no()).alias("f"),
                                                  F.coalesce("volume", F.lit(0)).alias("v"))
    events = _t(spark, root, "incident_events").select("id", F.concat(F.lit("event_"), event_no()).alias("f"),
                                                      F.lit(1).alias("v"))
    return lab, logs.unionByName(events).where(F.col("f").isNotNull()).groupBy("id", "f").agg(F.sum("v").alias("v"))


def _label_counts() -> list[Column]:
    return [F.count(F.when(F.col("y") == 1, 1)).alias("pos"), F.count(F.when(F.col("y") == 0, 1)).alias("neg")]


def code_aucs(lab: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per feature and value ``(f, s, pos, neg)`` the labelled incidents that have it, and per feature
    the flipped AUC ``(f, a)`` of its value, 0 when absent."""
    present = cells.join(lab, "id").groupBy("f", F.col("v").alias("s")).agg(*_label_counts())
    seen = present.groupBy("f").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    absent = seen.crossJoin(F.broadcast(lab.agg(*_label_counts()))).select(
        "f", F.lit(0).cast("long").alias("s"), (F.col("pos") - F.col("_p")).alias("pos"), (F.col("neg") - F.col("_n")).alias("neg"))
    counts = present.unionByName(absent).groupBy("f", "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    auc = auc_from_counts(counts, "s", by=["f"]).where(F.col("auc").isNotNull())
    return present, auc.select("f", F.greatest("auc", 1 - F.col("auc")).alias("a"))


def incident_code_values(spark: SparkSession, root: str, top: int, ranked_on: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Labelled incidents with one column per feature among the ``top`` by single-feature AUC, 0 when
    absent, and y = severe. The AUC is taken over the ids of ``ranked_on`` if given."""
    lab, cells = incident_code_cells(spark, root)
    _, auc = code_aucs(lab if ranked_on is None else lab.join(ranked_on.select("id"), "id", "left_semi"), cells)
    best = [r["f"] for r in auc.orderBy(F.col("a").desc(), "f").limit(top).collect()]
    wide = cells.where(F.col("f").isin(best)).groupBy("id").pivot("f", best).agg(F.first("v"))
    table = lab.join(wide, "id", "left").fillna(0, best)
    return table, best


def difference_counts(lab: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every two features ``(a, b, auc_a, auc_b, both_pos, both_neg)``, a before b by name, with their single AUCs
    and the severe and other incidents that have both, and ``(a, b, s, pos, neg)``: how many severe and other incidents have the difference s = a - b.

    Only incidents with both features need a join. The others follow from the totals of each feature:
    an incident counts at its value of either feature, and one with both is moved from there to the difference.
    Both tables are written to the shared run folder, since several steps read them.
    """
    spark = lab.sparkSession
    path = run_folder(spark, "difference_counts")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    present, single = code_aucs(lab, cells)
    present, single = stored(present, "present"), stored(single, "single")
    a, b = (single.select(F.col("f").alias(f), F.col("a").alias(f"auc_{f}")) for f in "ab")
    both = cells.select("id", F.col("f").alias("a"), F.col("v").alias("va")).join(
        cells.select("id", F.col("f").alias("b"), F.col("v").alias("vb")), "id").where("a < b").join(lab, "id")
    both = stored(both.groupBy("a", "b", "va", "vb").agg(*_label_counts()), "both")
    met = both.groupBy("a", "b").agg(F.sum("pos").alias("both_pos"), F.sum("neg").alias("both_neg"))
    pairs = stored(a.crossJoin(b).where("a < b").join(met, ["a", "b"], "left").fillna(0, ["both_pos", "both_neg"]), "pairs")

    def change(s: str, sign: int) -> Column:
        return F.struct(F.expr(s).cast("long").alias("s"),
                        (F.col("pos") * sign).alias("pos"), (F.col("neg") * sign).alias("neg"))

    def changes(rows: DataFrame, *which: Column) -> DataFrame:
        return rows.select("a", "b", F.explode(F.array(*which)).alias("c")).select("a", "b", "c.*")

    counts = changes(pairs.select("a", "b").crossJoin(F.broadcast(lab.agg(*_label_counts()))), change("0", 1)).union(
        changes(pairs.join(present.withColumnRenamed("f", "a"), "a"), change("s", 1), change("0", -1))).union(
        changes(pairs.join(present.withColumnRenamed("f", "b"), "b"), change("-s", 1), change("0", -1))).union(
        changes(both, change("va - vb", 1), change("va", -1), change("-vb", -1), change("0", 1)))
    return pairs, stored(summed_changes(counts, "a", "b"), "counts")


def summed_changes(changes: DataFrame, *features: str) -> DataFrame:
    """Changes of the counts of each difference s added up, without those that cancel out."""
    return changes.groupBy(*features, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).where("pos != 0 or neg != 0")


def counted_auc(counts: DataFrame, *features: str) -> DataFrame:
    """``(*features, auc)`` from the counts of each difference s. There are many combinations with few
    values each, so a combination is ranked in one task."""
    before = Window.partitionBy(*features).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos") * (F.coalesce(F.sum("neg").over(before), F.lit(0)) + F.col("neg") * 0.5)
    return counts.withColumn("wins", wins).groupBy(*features).agg(F.try_divide(F.sum("wins"), F.sum("pos") * F.sum("neg")).alias("auc"))


def flipped(auc: Column) -> Column:
    return F.greatest(auc, 1 - auc)


def pair_difference_auc(lab: DataFrame, cells: DataFrame) -> DataFrame:
    """``(combination, size, auc, best_member_auc)`` of the difference of every two features."""
    pairs, counts = difference_counts(lab, cells)
    return pairs.join(counted_auc(counts, "a", "b"), ["a", "b"]).select(
        F.concat_ws(" - ", "a", "b").alias("combination"), F.lit(2).alias("size"),
        flipped(F.col("auc")).alias("auc"), F.greatest("auc_a", "auc_b").alias("best_member_auc"))


def pair_facts(lab: DataFrame, pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """``pairs`` with the AUC of a - b and, as shares of the severe (``p_``) and the other (``q_``) incidents,
    those with a difference of zero, below zero, and with both features."""
    total = {side: F.sum(side) for side in ("pos", "neg")}
    shares = [F.try_divide(F.sum(F.when(F.expr(test), F.col(side)).otherwise(0)), total[side]).alias(f"{sign}_{name}")
              for side, sign in (("pos", "p"), ("neg", "q")) for test, name in (("s = 0", "zero"), ("s < 0", "below"))]
    known = counted_auc(counts, "a", "b").join(counts.groupBy("a", "b").agg(*shares), ["a", "b"])
    all_rows = lab.agg(*[count.alias(name) for count, name in zip(_label_counts(), ("_pos", "_neg"))])
    return pairs.join(known, ["a", "b"]).crossJoin(F.broadcast(all_rows)).select(
        *pairs.drop("both_pos", "both_neg").columns, "auc", "p_zero", "p_below", "q_zero", "q_below",
        F.try_divide("both_pos", "_pos").alias("p_both"), F.try_divide("both_neg", "_neg").alias("q_both"))


def promising_triples(lab: DataFrame, cells: DataFrame, pairs: DataFrame, min_gain: float) -> DataFrame:
    """``(a, b, c, best)``: every triple whose difference a - b - c may gain more than ``min_gain`` over its
    best member, by bounds from ``pairs`` (see :func:`pair_facts`). Feature values must not be negative.

    Taking c off a difference moves down only the incidents that have c. Another incident without a stood at
    zero or below, so it gains at most the severe ones that did not stand above zero; one with a gains at most all.
    Severe incidents with c alone leave those at zero behind, which is certain to cost half a win each. The lower
    bound mirrors this. It holds for c taken off a - b and for b taken off a - c, and both must allow the gain.
    """
    own = cells.join(lab, "id").where("v > 0").groupBy("f").agg(*_label_counts()).crossJoin(F.broadcast(
        lab.agg(*[count.alias(name) for count, name in zip(_label_counts(), ("_pos", "_neg"))]))).select(
        F.col("f").alias("b"), (F.col("pos") + F.col("neg")).alias("n"),
        F.try_divide("pos", "_pos").alias("p_own"), F.try_divide("neg", "_neg").alias("q_own"))
    turned = pairs.selectExpr("b as a", "a as b", "auc_b as auc_a", "auc_a as auc_b", "1 - auc as auc", "p_zero", "1 - p_zero - p_below as p_below",
                              "q_zero", "1 - q_zero - q_below as q_below", "p_both", "q_both")
    # the tables are small and the work on them is not, so they are dealt to all tasks by hand
    tasks = default_buckets(lab.sparkSession)
    ways = pairs.unionByName(turned).join(F.broadcast(own), "b").repartition(tasks, "a", "b")
    second = ways.select("a", *[F.col(c).alias("c" if c == "b" else f"{c}_2") for c in ways.columns if c not in ("a", "auc_a")])
    across = ways.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("p_both").alias("p_across"), F.col("q_both").alias("q_across"))

    def reach(start: str, added: str, gains: str, loses: str) -> Column:
        """The most that one class can win when the feature ``added`` comes off the difference ``start``."""
        return F.expr(f"""least({gains}_own{added}, {gains}_both{added})
            + ({gains}_own{added} - least({gains}_own{added}, {gains}_both{added})) * ({loses}_below{start} + {loses}_zero{start} / 2)
            - greatest(0, {loses}_own{added} - {loses}_both{added} - {loses}_across) * greatest(0, {gains}_zero{start} - {gains}_own{added}) / 2""")

    highest = F.least(F.col("auc") + reach("", "_2", "q", "p"), F.col("auc_2") + reach("_2", "", "q", "p"))
    lowest = F.greatest(F.col("auc") - reach("", "_2", "p", "q"), F.col("auc_2") - reach("_2", "", "p", "q"))
    best = F.greatest("auc_a", "auc_b", "auc_b_2")
    # b and c can change places; the rarer one comes last, so that fewer incidents move
    return ways.join(second, "a").where(F.struct("n", "b") > F.struct("n_2", "c")).join(across, ["b", "c"]).where(
        F.greatest(highest, 1 - lowest) - best > min_gain - 1e-9).select("a", "b", "c", best.alias("best"))


def moved_counts(held: pd.DataFrame, triples: pd.DataFrame) -> pd.DataFrame:
    """``(a, b, c, s, pos, neg)``: what a block of incidents with feature c takes from the counts of each difference
    a - b, and adds at a - b - c."""
    if held.empty or triples.empty:
        return pd.DataFrame({name: [] for name in ("a", "b", "c", "s", "pos", "neg")})
    width = max(triples["a"].max(), triples["b"].max(), max(f.max() for f in held["features"])) + 1
    table = np.zeros((width, len(held)), dtype=np.int64)
    for row, (features, values) in enumerate(zip(held["features"], held["held"])):
        table[features, row] = values
    v, y = held["v"].to_numpy(), held["y"].to_numpy()
    sides = np.concatenate([-y, y]), np.concatenate([y - 1, 1 - y])
    out = []
    for a, b in zip(triples["a"].to_numpy(), triples["b"].to_numpy()):
        old = table[a] - table[b]
        s, place = np.unique(np.concatenate([old, old - v]), return_inverse=True)
        pos, neg = (np.bincount(place, side).astype(np.int64) for side in sides)
        out.append((np.full(len(s), a), np.full(len(s), b), s, pos, neg))
    a, b, s, pos, neg = (np.concatenate(column) for column in zip(*out))
    return pd.DataFrame({"a": a, "b": b, "c": held["c"].iloc[0], "s": s, "pos": pos, "neg": neg})


def moved_auc(moves: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """``(a, b, c, auc)`` of the differences a - b - c of one a. ``counts`` holds the incidents per difference
    a - b, and ``moves`` what c adds to or takes from each count; the wins of both parts and between them add up."""
    start = dict(list(counts.sort_values("s").groupby("b")))
    out = []
    for b, moved in moves.sort_values(["b", "c", "s"]).groupby("b"):
        s, pos, neg = (start[b][name].to_numpy() for name in ("s", "pos", "neg"))
        neg_sum, pos_sum = (np.concatenate([[0], np.cumsum(side)]) for side in (neg, pos))
        low, high = (np.searchsorted(s, moved["s"], side) for side in ("left", "right"))
        more_pos, more_neg = moved["pos"].to_numpy(), moved["neg"].to_numpy()
        c, first, place = np.unique(moved["c"], return_index=True, return_inverse=True)
        before = np.cumsum(more_neg) - more_neg
        own_below = before - before[first][place] + more_neg / 2
        wins = more_pos * ((neg_sum[low] + neg_sum[high]) / 2 + own_below) + more_neg * (pos_sum[-1] - (pos_sum[low] + pos_sum[high]) / 2)
        total = (pos * (neg_sum[:-1] + neg / 2)).sum() + np.bincount(place, wins)
        out.append(pd.DataFrame({"a": moved["a"].iloc[0], "b": b, "c": c, "auc": total / (pos_sum[-1] * neg_sum[-1])}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "c": [], "auc": []})


def triple_difference_auc(lab: DataFrame, cells: DataFrame, pairs: DataFrame, counts: DataFrame, min_gain: float) -> DataFrame:
    """``(a, b, c, auc, best)`` of every triple of features, given by number, whose difference a - b - c gains more than
    ``min_gain`` over its best member. The counts of a - b are known, so only incidents with c are read."""
    spark = lab.sparkSession
    ship_package(spark)
    path = f"{run_folder(spark, 'feature_triples')}/triples"
    promising_triples(lab, cells, pairs, min_gain).write.parquet(path)
    triples = spark.read.parquet(path)
    own = cells.join(lab, "id").where("v > 0")
    values = own.groupBy("id").agg(F.collect_list("f").alias("features"), F.collect_list("v").alias("held"))
    # incidents with a frequent feature are dealt to blocks, each of which meets all triples of the feature
    size = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("f")) / MOVED_BLOCK)
    own = own.withColumn("block", F.pmod(F.xxhash64("id"), size)).join(values, "id").withColumnRenamed("f", "c")
    moved = f"{run_folder(spark, 'feature_triples')}/moved"
    own.write.parquet(moved)
    blocks = spark.read.parquet(moved).select("c", "block").distinct()
    moves = spark.read.parquet(moved).groupBy("c", "block").cogroup(triples.join(blocks, "c").groupBy("c", "block")).applyInPandas(
        moved_counts, "a int, b int, c int, s long, pos long, neg long")
    moves = summed_changes(moves, "a", "b", "c")
    both_ways = counts.select("a", "b", "s", "pos", "neg").union(counts.select("b", "a", -F.col("s"), "pos", "neg"))
    auc = moves.groupBy("a").cogroup(both_ways.groupBy("a")).applyInPandas(moved_auc, "a int, b int, c int, auc double")
    return auc.join(triples, ["a", "b", "c"]).select("a", "b", "c", flipped(F.col("auc")).alias("auc"), "best").where(
        F.col("auc") - F.col("best") > min_gain)


def feature_interaction_gain(spark: SparkSession, root: str, top: int | None = None, min_triple_gain: float = 0.05) -> DataFrame:
    """Pairs and triples of all features (of the ``top`` single ones if given) whose difference separates severe
    from other incidents better (by flipped AUC) than each member alone; triples by more than ``min_triple_gain``."""
    lab, cells = incident_code_cells(spark, root)
    if top is not None:
        cells = cells.where(F.col("f").isin(incident_code_values(spark, root, top)[1]))
    path = run_folder(spark, "feature_interaction_gain")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    lab = stored(lab, "incidents")
    cells = stored(cells.join(lab.select("id").distinct(), "id", "left_semi"), "named_cells")
    # one row per feature code
    names = stored(cells.select("f").distinct().select(F.row_number().over(Window.orderBy("f")).alias("number"), F.col("f").alias("name")), "names")
    cells = stored(cells.join(F.broadcast(names), F.col("f") == F.col("name")).select("id", F.col("number").alias("f"), "v"), "cells")
    pairs, counts = difference_counts(lab, cells)
    pairs = stored(pair_facts(lab, pairs, counts), "pairs")
    found = pairs.select("a", "b", F.lit(None).cast("int").alias("c"), flipped(F.col("auc")).alias("auc"), F.greatest("auc_a", "auc_b").alias("best"))
    triples = stored(triple_difference_auc(lab, cells, pairs, counts, min_triple_gain), "triples")
    found = found.union(triples.select("a", F.least("b", "c"), F.greatest("b", "c"), "auc", "best")).where("auc > best")
    for member in "abc":
        found = found.join(F.broadcast(names.select(F.col("number").alias(member), F.col("name").alias(f"name_{member}"))), member, "left")
    return found.select(
        F.concat_ws(" - ", "name_a", "name_b", "name_c").alias("combination"), F.when(F.col("c").isNull(), 2).otherwise(3).alias("size"),
        "auc", F.col("best").alias("best_member_auc"), (F.col("auc") - F.col("best")).alias("gain")).orderBy(F.col("gain").desc(), "combination")


def value_weights(lab: DataFrame, cells: DataFrame) -> DataFrame:
    """``(f, bin, weight)``: how much a feature's value speaks for a severe incident, as the log ratio of the value's
    shares among severe and other incidents of ``lab``. Values are binned by powers of two; bin -1 means that an incident
    lacks the feature. One is added to every count."""
    seen = cells.join(lab, "id").groupBy("f", value_bin().alias("bin")).agg(*_label_counts())
    total = lab.agg(F.sum("y").alias("all_pos"), F.sum(1 - F.col("y")).alias("all_neg"))
    held = seen.groupBy("f").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.count(F.lit(1)).alias("_bins"))
    held = held.crossJoin(F.broadcast(total))
    absent = held.select("f", F.lit(-1).alias("bin"), (F.col("all_pos") - F.col("_p")).alias("pos"), (F.col("all_neg") - F.col("_n")).alias("neg"))
    bins = F.col("_bins") + 1
    return seen.unionByName(absent).join(held, "f").select("f", "bin", (
        F.log((F.col("pos") + 1) / (F.col("all_pos") + bins)) - F.log((F.col("neg") + 1) / (F.col("all_neg") + bins))).alias("weight"))


def value_bin() -> Column:
    return F.floor(F.log2(F.greatest("v", F.lit(0)) + 1)).cast("int")


def subset_scores(rows: DataFrame, cells: DataFrame, weights: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` with ``subset`` and ``score``, for the naive Bayes model of every subset.

    A feature's weight is the same in every subset, so no model is fitted twice: a row starts with the weights of all the
    subset's features as if absent, and each feature that it has replaces one of them. All subsets' scores are made
    where the row is, from a table of features by subsets that is the same for all rows.
    """
    ship_package(rows.sparkSession)
    absent = weights.where("bin = -1").select("f", F.col("weight").alias("without"))
    known = members.join(absent, "f").groupBy("f", "without").agg(F.collect_list("subset").alias("subsets")).orderBy("f").collect()
    names = [r["subset"] for r in members.select("subset").distinct().orderBy("subset").collect()]
    place = {name: i for i, name in enumerate(names)}
    member = np.zeros((len(known), len(names)))
    for i, r in enumerate(known):
        member[i, [place[subset] for subset in r["subsets"]]] = 1.0
    start = np.array([r["without"] for r in known]) @ member

    own = cells.join(rows.select("id"), "id", "left_semi").select("id", "f", value_bin().alias("bin"))
    numbers = rows.sparkSession.createDataFrame([(r["f"], i) for i, r in enumerate(known)], "f string, number int")
    # a value never seen in training says nothing
    own = own.join(F.broadcast(absent.join(numbers, "f")), "f").join(F.broadcast(weights), ["f", "bin"], "left").select(
        "id", F.struct("number", (F.coalesce("weight", F.lit(0.0)) - F.col("without")).alias("change")).alias("held"))
    held = own.groupBy("id").agg(F.collect_list("held").alias("held")).select("id", "held.number", "held.change")

    @F.pandas_udf("array<double>")
    def scores(number: pd.Series, change: pd.Series) -> pd.Series:
        changed = np.zeros((len(number), len(member)))
        for row, (features, by) in enumerate(zip(number, change)):
            if features is not None:
                changed[row, features] = by
        # equal rows get equal scores, whatever rows are multiplied with them
        return pd.Series(list(np.round(start + changed @ member, 9)))

    scored = rows.join(held, "id", "left").select(*rows.columns, F.posexplode(scores("number", "change")).alias("_at", "score"))
    return scored.select(*rows.columns, F.get(F.lit(names), F.col("_at")).alias("subset"), "score")


def feature_subset_search(spark: SparkSession, root: str, top: int = 300, subsets: int = 500, size: int = 250,
                          max_overlap: float = 0.7, seed: int = 5) -> DataFrame:
    """``(subset, features, auc, rank, kept)``: random subsets of the ``top`` single features, each a naive Bayes model for
    severe incidents, ranked by the AUC of its scores on the holdout.

    Features are ranked and models fitted on the holdout's train part alone. A subset is kept if it shares at most
    ``max_overlap`` (Jaccard) with every better kept one. With fewer than ``size`` features every subset holds them all.
    """
    lab, cells = incident_code_cells(spark, root)
    split = exact_holdout(lab.select("id"), "id")
    path = run_folder(spark, "feature_subset_search")
    for name, table in (("cells", cells), ("rows", lab.join(split, "id").select("id", "y", "split"))):
        table.write.parquet(f"{path}/{name}")
    cells, rows = spark.read.parquet(f"{path}/cells"), spark.read.parquet(f"{path}/rows")
    train, valid = (rows.where(F.col("split") == part).drop("split") for part in ("train", "valid"))
    best = code_aucs(train, cells)[1].orderBy(F.col("a").desc(), "f").limit(top).select("f")
    cells = cells.join(F.broadcast(best), "f", "left_semi")
    drawn = Window.partitionBy("subset").orderBy(F.xxhash64(F.lit(seed), "subset", "f"), "f")
    members = best.crossJoin(spark.range(subsets).select(F.col("id").cast("int").alias("subset"))).withColumn(
        "_n", F.row_number().over(drawn)).where(F.col("_n") <= size).select("subset", "f")
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    scored = subset_scores(valid, cells, value_weights(train, cells), members)
    # ranking reads the counts three times
    score_counts(scored, "y", "score", ["subset"]).write.parquet(f"{path}/scores")
    auc = auc_from_counts(spark.read.parquet(f"{path}/scores"), "score", by=["subset"])
    found = members.groupBy("subset").agg(F.sort_array(F.collect_list("f")).alias("features")).join(auc.select("subset", "auc"), "subset", "left")
    # one row per subset
    ranked = sorted(found.collect(), key=lambda r: (-(r["auc"] or 0.0), r["subset"]))
    kept, out = [], []
    for rank, row in enumerate(ranked, 1):
        own = set(row["features"])
        keep = all(len(own & k) <= max_overlap * len(own | k) for k in kept)
        kept += [own] if keep else []
        out.append((row["subset"], row["features"], row["auc"], rank, keep))
    return spark.createDataFrame(out, "subset int, features array<string>, auc double, rank int, kept boolean")
