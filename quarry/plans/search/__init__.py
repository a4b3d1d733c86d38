"""Search relevance jobs over ``search_pairs`` (query, product title and description, judged
relevance 1-4 for training rows): token overlap features, the overlap rating rule and its
agreement with judged relevance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import overlap_share, word_set
from quarry.operators.metrics import confusion_matrix, quadratic_kappa
from quarry.sources.tables import read_table

MAX_RATING = 4


def query_title_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of the title's and the description's distinct words that occur in the query."""
    pairs = read_table(spark, root, "search_pairs")
    q = word_set("query")
    return pairs.select("id", overlap_share(word_set("product_title"), q).alias("title_overlap"),
                        overlap_share(word_set("product_description"), q).alias("desc_overlap"))


def overlap_rating() -> Column:
    """Rule rating: 1 plus the number of distinct query words found in the title, at most 4."""
    hits = F.size(F.array_intersect(word_set("query"), word_set("product_title")))
    return F.least(F.lit(MAX_RATING), F.lit(1) + hits).cast("int")


def judged_with_rule(spark: SparkSession, root: str) -> DataFrame:
    pairs = read_table(spark, root, "search_pairs").where(F.col("median_relevance").isNotNull())
    return pairs.select("id", F.col("median_relevance").alias("actual"), overlap_rating().alias("predicted"))


def relevance_kappa_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic weighted kappa between judged relevance and the overlap rule."""
    return quadratic_kappa(judged_with_rule(spark, root), "actual", "predicted")


def relevance_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of judged against rule-rated relevance over the full square grid of ratings."""
    return confusion_matrix(judged_with_rule(spark, root), "actual", "predicted")


# ---------------------------------------------------------------------------------------------
# Relevance classifier

REG_GRID = [0.003, 0.03, 0.3]
CV_FOLDS = 3


def relevance_features(pairs: DataFrame) -> DataFrame:
    """Numeric overlap features of each pair plus a normalised query key."""
    q, t, d = word_set("query"), word_set("product_title"), word_set("product_description")
    n_q = F.size(q)
    hits_t = F.size(F.array_intersect(q, t))
    hits_d = F.size(F.array_intersect(q, d))

    def share(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    return pairs.select(
        "*", F.lower(F.trim("query")).alias("query_key"), n_q.cast("double").alias("n_query"),
        hits_t.cast("double").alias("title_hits"), hits_d.cast("double").alias("desc_hits"),
        share(hits_t, n_q).alias("title_cover"), share(hits_d, n_q).alias("desc_cover"),
        overlap_share(t, q).alias("title_overlap"), overlap_share(d, q).alias("desc_overlap"),
        F.size(t).cast("double").alias("title_words"), F.size(d).cast("double").alias("desc_words"),
        overlap_rating().cast("double").alias("rule_rating"))


NUMERIC = ["n_query", "title_hits", "desc_hits", "title_cover", "desc_cover", "title_overlap", "desc_overlap",
           "title_words", "desc_words", "rule_rating"]


def fit_relevance(train: DataFrame, reg: float):
    """Multinomial logistic regression on overlap features and a one-hot query, rows weighted by
    the agreement of their judges."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    stages = [
        StringIndexer(inputCol="query_key", outputCol="_q", handleInvalid="keep"),
        OneHotEncoder(inputCol="_q", outputCol="_q1", handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_nums", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_nums", "_q1"], outputCol="features"),
        LogisticRegression(labelCol="_label", featuresCol="features", weightCol="_w", regParam=reg,
                           family="multinomial", maxIter=200),
    ]
    data = train.withColumn("_label", (F.col("median_relevance") - 1).cast("double")).withColumn(
        "_w", F.lit(1.0) / (F.lit(1.0) + F.coalesce(F.col("relevance_variance"), F.lit(0.0))))
    return Pipeline(stages=stages).fit(data)


def predict_relevance(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select("id", (F.col("prediction") + 1).cast("int").alias("prediction"))


def choose_regularisation(judged: DataFrame, grid=REG_GRID, folds: int = CV_FOLDS) -> float:
    """The regularisation with the best mean quadratic kappa over hash folds of the judged rows."""
    from quarry.functions.codes import seeded_hash

    f = judged.withColumn("_fold", (seeded_hash("id", 17) % folds).cast("int"))
    best, best_score = grid[0], None
    for reg in grid:
        scores = []
        for k in range(folds):
            model = fit_relevance(f.where(F.col("_fold") != k), reg)
            pred = predict_relevance(model, f.where(F.col("_fold") == k)).join(
                f.select("id", "median_relevance"), "id")
            scores.append(quadratic_kappa(pred, "median_relevance", "prediction").first()["kappa"] or 0.0)
        score = sum(scores) / len(scores)
        if best_score is None or score > best_score:
            best, best_score = reg, score
    return best


def relevance_classifier(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Relevance 1-4 for every unjudged pair from a model chosen by cross-validated kappa and
    refitted on all judged pairs; written as CSV with a header."""
    from quarry.session import run_folder

    pairs = relevance_features(read_table(spark, root, "search_pairs")).cache()
    judged = pairs.where(F.col("median_relevance").isNotNull())
    model = fit_relevance(judged, choose_regularisation(judged))
    out = predict_relevance(model, pairs.where(F.col("median_relevance").isNull()))
    out.write.mode("overwrite").option("header", True).csv(folder or run_folder(spark, "relevance_classifier"))
    return out


# ---------------------------------------------------------------------------------------------
# Blend of two text classifiers

HASHED_TERMS = 1 << 17


def pair_terms() -> Column:
    """What a pair says, as strings: its words by field, the query's words that the title or the description
    holds, the query itself, and how much of it is found."""
    q, t, d = word_set("query"), word_set("product_title"), word_set(F.coalesce("product_description", F.lit("")))

    def marked(name: str, words: Column) -> Column:
        return F.transform(words, lambda w: F.concat(F.lit(f"{name}="), w))

    found = [(name, F.size(F.array_intersect(q, field))) for name, field in (("title", t), ("description", d))]
    counts = [F.concat(F.lit(f"{name} misses="), (F.size(q) - n).cast("string")) for name, n in found]
    counts += [F.concat(F.lit(f"{name} finds="), n.cast("string")) for name, n in found]
    return F.concat(marked("query", q), marked("title", t), marked("description", d), marked("shared", F.array_intersect(q, t)),
                    F.array(F.concat(F.lit("search="), F.lower(F.trim("query"))), *counts))


def fit_rating(judged: DataFrame, kind: str):
    """``logistic`` or ``bayes`` on the terms of judged pairs; None without any."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression, NaiveBayes
    from pyspark.ml.feature import HashingTF

    if judged.isEmpty():
        return None
    learner = NaiveBayes(modelType="multinomial") if kind == "bayes" else LogisticRegression(
        family="multinomial", regParam=0.003, standardization=False, maxIter=100)
    rows = judged.select("terms", (F.col("median_relevance") - 1).cast("double").alias("label"))
    return Pipeline(stages=[HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True), learner]).fit(rows)


def expected_rating(model, pairs: DataFrame, name: str) -> DataFrame:
    """``pairs`` with the mean of the ratings 1 to 4 under the model's probabilities."""
    from pyspark.ml.functions import vector_to_array

    if model is None:
        return pairs.withColumn(name, F.lit(1.0))
    mean = F.aggregate(F.transform(vector_to_array("probability"), lambda p, i: p * (i + 1)), F.lit(0.0), lambda a, b: a + b)
    return model.transform(pairs).select(*pairs.columns, F.least(F.greatest(mean, F.lit(1.0)), F.lit(float(MAX_RATING))).alias(name))


def rounded_rating(rating: Column) -> Column:
    return F.floor(rating + 0.5).cast("int")


def relevance_blend_kappa(spark: SparkSession, root: str, steps: int = 10, folder: str | None = None) -> DataFrame:
    """Ratings of held-out and unjudged pairs from two text classifiers and their weighted mean.

    A fifth of the judged pairs is held out. The weight is the one with the best kappa on a fifth of the
    others, scored by classifiers that do not know it. Writes to ``folder`` (or a new folder of this run) the
    held-out kappa of both classifiers and the blend as ``report``, and the unjudged pairs' ratings as CSV.
    """
    from quarry.functions.codes import seeded_hash
    from quarry.session import run_folder

    base = folder or run_folder(spark, "relevance_blend_kappa")
    pairs = read_table(spark, root, "search_pairs").select("id", "median_relevance", pair_terms().alias("terms"), seeded_hash("id", 42).alias("_h"))
    pairs.write.mode("overwrite").parquet(f"{base}/terms")
    pairs = spark.read.parquet(f"{base}/terms")
    train = pairs.where("median_relevance is not null and _h % 5 <> 0")

    def scored(judged: DataFrame, target: DataFrame) -> DataFrame:
        first = expected_rating(fit_rating(judged, "logistic"), target, "score_1")
        return expected_rating(fit_rating(judged, "bayes"), first, "score_2")

    def blended(weight: float) -> Column:
        return F.col("score_1") * weight + F.col("score_2") * (1 - weight)

    def kappas(rows: DataFrame, ratings: dict[str, Column]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(k).alias("rating"), rounded_rating(r).alias("value")) for k, r in ratings.items()]))
        return quadratic_kappa(rows.select("median_relevance", each.alias("r")).select("median_relevance", "r.*"), "median_relevance", "value", ["rating"])

    weights = {str(i): i / steps for i in range(steps + 1)}
    tried = kappas(scored(train.where("_h % 25 >= 5"), train.where("_h % 25 < 5")), {k: blended(w) for k, w in weights.items()}).collect()
    best = max(((r["kappa"], weights[r["rating"]]) for r in tried if r["kappa"] is not None), default=(None, 0.5))[1]

    out = scored(train, pairs.where("median_relevance is null or _h % 5 = 0")).withColumn("blend", blended(best))
    out.select("id", "median_relevance", "score_1", "score_2", "blend", rounded_rating(F.col("blend")).alias("prediction")).write.mode(
        "overwrite").parquet(f"{base}/scores")
    out = spark.read.parquet(f"{base}/scores")
    kappas(out.where("median_relevance is not null"), {c: F.col(c) for c in ("score_1", "score_2", "blend")}).write.mode(
        "overwrite").option("header", True).csv(f"{base}/report")
    out.where("median_relevance is null").select("id", "prediction").write.mode("overwrite").option("header", True).csv(f"{base}/ratings")
    return out
