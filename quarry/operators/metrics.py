"""Evaluation metrics as distributed aggregates; none collects predictions to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_sum_before

EPS = 1e-15


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Positive and negative counts per distinct score (the input of :func:`auc_from_counts`)."""
    return df.groupBy(*by, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )


def auc_from_counts(counts: DataFrame, score: str, by: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC from (by, score, pos, neg) rows: P(positive scores above negative), ties half.

    The running negative count is computed over range buckets of the score, so a single group with
    many distinct scores is still spread over many tasks.
    """
    ranked = running_sum_before(counts, [score], "neg", by=by, n_buckets=n_buckets, name="neg_below")
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)
    agg = ranked.groupBy(*by).agg(
        F.sum(wins).alias("_u"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.cast("double").alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve of ``score`` for a 0/1 ``label``, per ``by`` group."""
    return auc_from_counts(score_counts(df, label, score, by), score, by)


def class_log_loss(prob_of_label: Column, eps: float = EPS) -> Column:
    """Per-row log loss from the probability given to the true class, clipped below at ``eps``."""
    return -F.log(F.greatest(prob_of_label.cast("double"), F.lit(eps)))


def prob_of_label(probs: Column, label: Column) -> Column:
    """Entry ``label`` (zero-based) of a probability array."""
    return F.try_element_at(probs, label.cast("int") + 1)


def multiclass_log_loss(df: DataFrame, label: str, probs: str, by: Sequence[str] = (), eps: float = EPS,
                        high: float = 2.5) -> DataFrame:
    """Mean log loss per group, with the number of rows and of rows with loss at least ``high``."""
    loss = class_log_loss(prob_of_label(F.col(probs), F.col(label)), eps)
    return df.withColumn("_loss", loss).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_loss").alias("log_loss"),
        F.count(F.when(F.col("_loss") >= high, 1)).alias("n_high_loss"),
    )


def quadratic_kappa(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Quadratic weighted kappa of integer ratings in one aggregate:
    1 - sum((a-b)^2) / (sum(a^2) + sum(b^2) - 2 sum(a) sum(b) / n); NULL when the divisor is 0."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum((x - y) * (x - y)).alias("_d"),
        F.sum(x * x).alias("_aa"), F.sum(y * y).alias("_bb"), F.sum(x).alias("_a"), F.sum(y).alias("_b"),
    )
    div = F.col("_aa") + F.col("_bb") - F.lit(2.0) * F.col("_a") * F.col("_b") / F.col("n_rows")
    kappa = F.when(div != 0, F.lit(1.0) - F.col("_d") / div)
    return agg.select(*by, F.col("n_rows").cast("long"), kappa.alias("kappa"))


def confusion_matrix(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every (a, b) rating pair in the square grid from the smallest to the largest
    rating in either column, zeros included."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = pairs.groupBy(F.col(a).alias("actual"), F.col(b).alias("predicted")).agg(F.count(F.lit(1)).alias("count"))
    bounds = pairs.agg(F.least(F.min(a), F.min(b)).alias("lo"), F.greatest(F.max(a), F.max(b)).alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("actual"), "lo", "hi"
    ).select("actual", F.explode(F.sequence("lo", "hi")).alias("predicted"))
    out = grid.join(counts, ["actual", "predicted"], "left")
    return out.select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def rmspe(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared percentage error; a zero label adds no error but counts in n."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    term = F.when(y != 0, F.pow((y - p) / y, 2.0)).otherwise(F.lit(0.0))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(term)).alias("rmspe"))


def rmsle(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Root mean squared difference of log1p values."""
    d = F.log1p(F.col(prediction).cast("double")) - F.log1p(F.col(label).cast("double"))
    return df.agg(F.sqrt(F.avg(d * d)).alias("rmsle"))


def error_rate(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of wrong predictions and accuracy."""
    wrong = (F.col(label) != F.col(prediction)).cast("double")
    return df.agg(F.avg(wrong).alias("error_rate")).withColumn("accuracy", 1 - F.col("error_rate"))


def average_precision_at_k(actual: Column, ranked: Column, k: int) -> Column:
    """AP@k of one ranked list: precision at each first-time hit in the top ``k``, summed and
    divided by min(|actual|, k); 0 for a missing or empty actual list."""
    top = F.slice(F.coalesce(ranked, F.array()), 1, k)
    act = F.coalesce(actual, F.array())
    idx = F.sequence(F.lit(1), F.greatest(F.size(top), F.lit(1)))
    # a hit counts once: the item is in actual and does not occur earlier in the list
    def hit(i):
        return F.array_contains(act, F.try_element_at(top, i)) & (F.array_position(top, F.try_element_at(top, i)) == i)

    def hits_upto(i):
        return F.size(F.filter(F.sequence(F.lit(1), i), hit))

    score = F.aggregate(
        F.filter(idx, lambda i: (i <= F.size(top)) & hit(i)),
        F.lit(0.0), lambda acc, i: acc + hits_upto(i) / i,
    )
    denom = F.least(F.size(act), F.lit(k))
    return F.when(denom > 0, score / denom).otherwise(F.lit(0.0))
