"""Review text jobs over ``reviews`` (id, subset train/test/unlabeled, HTML-ish text, sentiment for
train): cleaning, n-gram statistics, bag of words, TF-IDF, chi-squared term ranking, integer
sequences, sentences and context windows, and similarity to the labelled classes.

Documents stay long as ``(id, term, value)`` rows. Every corpus statistic is a grouped aggregate,
and per-review work is bounded by the length of one review.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import centred_windows, letter_tokens, ngrams, review_tokens, strip_html
from quarry.operators.metrics import roc_auc
from quarry.operators.ordering import ordered_position
from quarry.session import checkpoint_root, run_folder
from quarry.sources.tables import growing, read_table, spread

MIN_DF = 3
VOCAB_SIZE = 200
CHI2_TOP = 1000
N_WORDS = 100000
MAX_LEN = 500
PAD, OOV, FIRST_ID = 0, 1, 2


def review_clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case letter tokens of each review without tags, entities or stop words."""
    reviews = spread(read_table(spark, root, "reviews"))
    return reviews.select("id", "subset", review_tokens("review").alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int"))


def term_counts(docs: DataFrame, terms: Callable[[Column], Column] = lambda tokens: tokens) -> DataFrame:
    """(id, term, tf) of the ``terms`` made of each document's tokens.

    Only tokens move between tasks, to bring rows of one id together. A document's terms are then sorted and
    counted where they are, since they are several times larger than its text.
    """
    texts = docs.groupBy("id").agg(F.collect_list("tokens").alias("texts"))
    ordered = texts.select("id", F.sort_array(F.flatten(F.transform("texts", terms))).alias("terms"))
    size = F.size("terms")
    pairs = F.arrays_zip(F.col("terms").alias("term"), F.concat(F.array(F.lit(None).cast("string")), F.slice("terms", F.lit(1), F.greatest(size - 1, F.lit(0)))).alias("before"))
    firsts = F.filter(F.transform(pairs, lambda e, i: F.struct(F.when(~e["term"].eqNullSafe(e["before"]), e["term"]).alias("term"), i.alias("at"))),
                      lambda e: e["term"].isNotNull())
    starts = ordered.where(size > 0).select("id", size.alias("size"), firsts.alias("firsts"))
    ends = F.concat(F.slice(F.col("firsts")["at"], F.lit(2), F.size("firsts")), F.array("size"))
    runs = F.arrays_zip(F.col("firsts").alias("first"), ends.alias("end"))
    return starts.select("id", F.explode(runs).alias("run")).select(
        "id", "run.first.term", (F.col("run.end") - F.col("run.first.at")).cast("int").alias("tf"))


def review_ngram_frequency(spark: SparkSession, root: str, max_n: int = 3, min_df: int = MIN_DF) -> DataFrame:
    """Document and collection frequency of word 1- to ``max_n``-grams with df >= ``min_df``."""
    counts = term_counts(review_clean_tokens(spark, root), lambda tokens: F.flatten(F.array(*[ngrams(tokens, n) for n in range(1, max_n + 1)])))
    per = counts.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("df"), F.sum("tf").cast("long").alias("cf"))
    return per.where(F.col("df") >= min_df).select(
        "term", (F.size(F.split("term", " "))).cast("int").alias("n"), "df", "cf")


def review_bag_of_words(spark: SparkSession, root: str, size: int = VOCAB_SIZE) -> DataFrame:
    """Counts of each review's tokens among the ``size`` most frequent corpus tokens."""
    counts = term_counts(review_clean_tokens(spark, root))
    totals = counts.groupBy("term").agg(F.sum("tf").alias("_total"))
    vocab = totals.orderBy(F.col("_total").desc(), F.col("term")).limit(size).select("term")
    return counts.join(F.broadcast(vocab), "term").select("id", "term", F.col("tf").cast("int").alias("count"))


def tfidf_weights(spark: SparkSession, root: str, min_df: int = MIN_DF) -> DataFrame:
    """L2-normalised sublinear TF-IDF weights of unigrams and bigrams, fitted on all reviews."""
    toks = review_clean_tokens(spark, root)
    n_docs = toks.count()
    counts = term_counts(toks, lambda tokens: F.concat(tokens, ngrams(tokens, 2)))
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    idf = F.lit(1.0) + F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df")))
    raw = counts.join(df, "term").select("id", "term", ((F.lit(1.0) + F.log("tf")) * idf).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("id")))
    return raw.select("id", "term", (F.col("raw") / norm).cast("double").alias("weight"))


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Sublinear TF-IDF weights of review unigrams and bigrams, one row per (review, term)."""
    return tfidf_weights(spark, root)


def review_chi2_terms(spark: SparkSession, root: str, top: int = CHI2_TOP) -> DataFrame:
    """The ``top`` tokens by chi-squared association with sentiment on labelled reviews."""
    toks = review_clean_tokens(spark, root).where(F.col("subset") == "train").join(
        read_table(spark, root, "reviews").select("id", "sentiment"), "id")
    shares = toks.groupBy().agg(F.count(F.lit(1)).alias("n"),
                                F.count(F.when(F.col("sentiment") == 1, 1)).alias("n1")).first()
    n, n1 = int(shares["n"]), int(shares["n1"] or 0)
    if n == 0:
        return spark.createDataFrame([], "term string, chi2 double, rank int")
    s1 = n1 / n
    s0 = 1.0 - s1
    per = toks.select("sentiment", F.explode("tokens").alias("term")).groupBy("term").agg(
        F.count(F.when(F.col("sentiment") == 0, 1)).cast("double").alias("o0"),
        F.count(F.when(F.col("sentiment") == 1, 1)).cast("double").alias("o1"))
    total = F.col("o0") + F.col("o1")
    e0, e1 = total * F.lit(s0), total * F.lit(s1)
    part0 = F.coalesce(F.try_divide((F.col("o0") - e0) * (F.col("o0") - e0), e0), F.lit(0.0))
    part1 = F.coalesce(F.try_divide((F.col("o1") - e1) * (F.col("o1") - e1), e1), F.lit(0.0))
    scored = per.select("term", (part0 + part1).alias("chi2"))
    best = scored.orderBy(F.col("chi2").desc(), F.col("term")).limit(top)
    return best.select("term", "chi2", F.row_number().over(Window.orderBy(F.col("chi2").desc(), "term"))
                       .cast("int").alias("rank"))


def review_length_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the cleaned token count as a score for positive sentiment."""
    toks = review_clean_tokens(spark, root).where(F.col("subset") == "train").join(
        read_table(spark, root, "reviews").select("id", "sentiment"), "id")
    auc = roc_auc(toks.where(F.col("sentiment").isin(0, 1)), "sentiment", "n_tokens")
    empty = spark.createDataFrame([(0, 0, None)], "n_pos bigint, n_neg bigint, auc double")
    return auc.unionByName(empty).agg(F.sum("n_pos").cast("long").alias("n_pos"),
                                      F.sum("n_neg").cast("long").alias("n_neg"), F.max("auc").alias("auc"))


def word_ids(counts: DataFrame) -> DataFrame:
    """Token ids by total count descending, ties by token: the first gets 2 (0 pads, 1 is unknown)."""
    checkpoint_root(counts.sparkSession)
    # written once to the shared checkpoint folder: numbering reads the totals three times
    # (range bounds, bucket numbering, bucket counts), which would otherwise recompute the corpus
    totals = counts.groupBy("term").agg(F.sum("tf").alias("_total")).checkpoint(eager=True)
    ranked = ordered_position(totals, [F.col("_total").desc(), F.col("term")], bucket_key=-F.col("_total"),
                              name="_pos")
    return ranked.select("term", (F.col("_pos") + F.lit(FIRST_ID)).cast("long").alias("word_id"))


def id_sequences(spark: SparkSession, root: str, n_words: int = N_WORDS, maxlen: int = MAX_LEN) -> DataFrame:
    """Unpadded word-id sequences of reviews with 1 to ``maxlen - 1`` tokens."""
    toks = review_clean_tokens(spark, root)
    # only the commonest words have ids of their own, so the table of ids is as small as n_words
    totals = toks.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    common = totals.orderBy(F.desc("n"), "term").limit(n_words - FIRST_ID)
    ranked = common.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "term"))).alias("_words"))
    ids = ranked.select(F.posexplode("_words").alias("_pos", "_w")).select("_w.term", (F.col("_pos") + FIRST_ID).alias("word_id"))
    kept = toks.where((F.col("n_tokens") > 0) & (F.col("n_tokens") < maxlen))
    pos = kept.select("id", F.posexplode("tokens").alias("p", "term"))
    coded = pos.join(F.broadcast(ids), "term", "left").select("id", "p", F.coalesce("word_id", F.lit(OOV)).cast("int").alias("w"))
    seqs = coded.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("p", "w"))).alias("_s"))
    return seqs.select("id", F.transform("_s", lambda e: e["w"]).alias("seq"))


def review_sequences(spark: SparkSession, root: str, n_words: int = N_WORDS, maxlen: int = MAX_LEN) -> DataFrame:
    """Word-id sequences right-padded with 0 to the longest kept review, with a 0/1 mask."""
    seqs = id_sequences(spark, root, n_words, maxlen)
    # every kept token gets an id, so the longest sequence is the longest kept token list; taking
    # it from the tokens avoids running the id join twice
    lengths = review_clean_tokens(spark, root).where((F.col("n_tokens") > 0) & (F.col("n_tokens") < maxlen))
    longest = lengths.agg(F.max("n_tokens")).first()[0] or 0
    pad = F.lit(longest) - F.size("seq")
    return seqs.select(
        "id", F.concat("seq", F.array_repeat(F.lit(PAD), pad)).alias("seq"),
        F.concat(F.array_repeat(F.lit(1), F.size("seq")), F.array_repeat(F.lit(0), pad)).alias("mask"))


def review_context_windows(spark: SparkSession, root: str, width: int = 7) -> DataFrame:
    """For every token position, the ids of the ``width`` positions centred on it (-1 outside)."""
    seqs = id_sequences(spark, root)
    return seqs.select("id", F.posexplode(centred_windows(F.col("seq"), width)).alias("position", "window")).select(
        "id", F.col("position").cast("int"), F.col("window").cast("array<int>"))


def review_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of lower-case letter tokens (stop words kept), split at runs of . ! or ?."""
    reviews = spread(read_table(spark, root, "reviews"))
    pieces = F.split(strip_html("review"), "[.!?]+")
    sentences = F.filter(F.transform(pieces, lambda s: letter_tokens(s)), lambda t: F.size(t) > 0)
    return reviews.select("id", F.posexplode(sentences).alias("sentence_no", "tokens")).select(
        "id", F.col("sentence_no").cast("int"), "tokens")


def review_class_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Mean cosine similarity of each review to the train reviews of each sentiment class.

    TF-IDF rows are unit length, so the mean cosine to a class is the dot product with the class's
    summed vector divided by the class size: one join on term instead of all review pairs.
    """
    folder = run_folder(spark, "review_class_cosine")
    tfidf_weights(spark, root).write.parquet(folder)
    weights = spark.read.parquet(folder)
    labels = read_table(spark, root, "reviews").where((F.col("subset") == "train") & F.col("sentiment").isin(0, 1)) \
        .select("id", "sentiment")
    sizes = labels.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_class"))
    sums = weights.join(growing(labels), "id").groupBy("term").agg(
        *[F.sum(F.when(F.col("sentiment") == c, F.col("weight")).otherwise(0.0)).alias(f"sum_{c}") for c in (0, 1)])
    dots = weights.join(sums, "term").groupBy("id").agg(
        *[F.sum(F.col("weight") * F.col(f"sum_{c}")).alias(f"dot_{c}") for c in (0, 1)])
    both = F.inline(F.array(*[F.struct(F.lit(c).alias("sentiment"), F.col(f"dot_{c}").alias("dot")) for c in (0, 1)]))
    grid = read_table(spark, root, "reviews").select("id").join(growing(dots), "id", "left").select("id", both)
    return grid.join(F.broadcast(sizes), "sentiment", "left").select(
        "id", F.col("sentiment").cast("int"), (F.coalesce(F.col("dot"), F.lit(0.0)) / F.col("n_class")).cast("double").alias("mean_cos"))


# ---------------------------------------------------------------------------------------------
# Models over review text

POSITIVE = 1
# Keeps every term that occurs in enough reviews; MLlib would otherwise drop all but the commonest.
ALL_TERMS = 2 ** 31 - 1


def text_features(min_df: int = MIN_DF):
    """MLlib stages turning ``tokens`` into L2-normalised TF-IDF vectors of unigrams and bigrams
    (vocabulary fitted on whatever the stages are fitted on)."""
    from pyspark.ml.feature import IDF, CountVectorizer, NGram, Normalizer, SQLTransformer

    bigrams = NGram(n=2, inputCol="tokens", outputCol="_bigrams")
    terms = SQLTransformer(statement="SELECT *, concat(tokens, _bigrams) AS _terms FROM __THIS__")
    counts = CountVectorizer(inputCol="_terms", outputCol="_tf", minDF=float(min_df), vocabSize=ALL_TERMS)
    idf = IDF(inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(inputCol="_tfidf", outputCol="features", p=2.0)
    return [bigrams, terms, counts, idf, norm]


def labelled_reviews(spark: SparkSession, root: str) -> DataFrame:
    toks = review_clean_tokens(spark, root)
    labels = read_table(spark, root, "reviews").select("id", "sentiment")
    return toks.join(labels, "id")


def count_features(min_df: int = MIN_DF):
    """MLlib stages turning ``tokens`` into raw unigram and bigram counts (for naive Bayes)."""
    from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer

    return [NGram(n=2, inputCol="tokens", outputCol="_bigrams"),
            SQLTransformer(statement="SELECT *, concat(tokens, _bigrams) AS _terms FROM __THIS__"),
            CountVectorizer(inputCol="_terms", outputCol="features", minDF=float(min_df),
                            vocabSize=ALL_TERMS)]


# Candidate sentiment models: (learner, setting) pairs compared by cross-validated AUC.
SENTIMENT_CANDIDATES = [("bayes", 1.0), ("bayes", 0.3), ("logistic", 0.01)]


def sentiment_features(all_reviews: DataFrame, kind: str):
    """The fitted stages that turn tokens into what a learner of ``kind`` reads."""
    from pyspark.ml import Pipeline

    return Pipeline(stages=count_features() if kind == "bayes" else text_features()).fit(all_reviews)


def sentiment_learner(kind: str, setting: float):
    from pyspark.ml.classification import LogisticRegression, NaiveBayes

    if kind == "bayes":
        return NaiveBayes(labelCol="label", featuresCol="features", smoothing=setting, modelType="multinomial")
    return LogisticRegression(labelCol="label", featuresCol="features", regParam=setting, maxIter=200)


def fit_sentiment(all_reviews: DataFrame, train: DataFrame, kind: str = "bayes", setting: float = 1.0):
    """Vocabulary (and IDF) fitted on all review text, the classifier on the labelled rows only;
    returned as one pipeline model. ``bayes`` is multinomial naive Bayes on counts with additive
    smoothing ``setting``; ``logistic`` is logistic regression on TF-IDF with L2 ``setting``."""
    from pyspark.ml import PipelineModel

    features = sentiment_features(all_reviews, kind)
    labelled = features.transform(train.withColumn("label", F.col("sentiment").cast("double")))
    return PipelineModel(stages=[*features.stages, sentiment_learner(kind, setting).fit(labelled)])


def choose_sentiment_model(all_reviews: DataFrame, train: DataFrame, folds: int = 3) -> tuple[str, float]:
    """The candidate with the best mean AUC over hash folds of the labelled reviews.

    Features don't depend on the labels, so those of each kind are fitted and written once for all its
    settings and folds."""
    from quarry.functions.codes import seeded_hash
    spark = train.sparkSession
    data = train.withColumn("_fold", (seeded_hash("id", 23) % folds).cast("int")).withColumn("label", F.col("sentiment").cast("double"))
    written = {}
    for kind in dict.fromkeys(kind for kind, _ in SENTIMENT_CANDIDATES):
        written[kind] = run_folder(spark, "review_sentiment_features")
        sentiment_features(all_reviews, kind).transform(data).select("id", "sentiment", "label", "_fold", "features") \
            .write.parquet(written[kind])
    best, best_auc = SENTIMENT_CANDIDATES[0], None
    for kind, setting in SENTIMENT_CANDIDATES:
        rows = spark.read.parquet(written[kind])
        aucs = []
        for f in range(folds):
            model = sentiment_learner(kind, setting).fit(rows.where(F.col("_fold") != f))
            scored = positive_probability(model, rows.where(F.col("_fold") == f), ["sentiment"])
            aucs.append(roc_auc(scored, "sentiment", "p_positive").first()["auc"] or 0.5)
        mean = sum(aucs) / len(aucs)
        if best_auc is None or mean > best_auc:
            best, best_auc = (kind, setting), mean
    return best


def positive_probability(model, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(df).select(*keep, F.element_at(vector_to_array("probability"), POSITIVE + 1)
                                      .alias("p_positive"))


def review_sentiment_classifier(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Positive-sentiment probability of every test review from the sentiment model chosen by
    cross-validated AUC and fitted on the train subset; the model is saved, and id with predicted
    sentiment written as CSV."""
    base = folder or run_folder(spark, "review_sentiment_classifier")
    labelled_reviews(spark, root).write.mode("overwrite").parquet(f"{base}/tokens")
    data = spark.read.parquet(f"{base}/tokens")
    train = data.where((F.col("subset") == "train") & F.col("sentiment").isin(0, 1))
    model = fit_sentiment(data, train, *choose_sentiment_model(data, train))
    model.write().overwrite().save(f"{base}/model")
    scored = positive_probability(model, data.where(F.col("subset") == "test"))
    scored.select("id", (F.col("p_positive") >= 0.5).cast("int").alias("sentiment")).write.mode("overwrite") \
        .option("header", True).option("quote", "").csv(f"{base}/submission")
    return scored


# ---------------------------------------------------------------------------------------------
# Blend of two sentiment models

BLEND_WEIGHTS = {"p_logistic": 0.9, "p_bayes": 0.1}


def fit_selected(known: DataFrame, train: DataFrame, learner, top: int, weigh_terms: bool):
    """``learner`` on the ``top`` terms of ``train`` that go most with its sentiment. ``known`` gives the
    vocabulary, and how rare its terms are if ``weigh_terms``."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, UnivariateFeatureSelector

    label = train.withColumn("label", F.col("sentiment").cast("double"))
    counts = Pipeline(stages=[CountVectorizer(inputCol="tokens", outputCol="_present", minDF=2.0, vocabSize=ALL_TERMS, binary=True)]).fit(known)
    select = UnivariateFeatureSelector(featuresCol="_present", labelCol="label", outputCol="_selected" if weigh_terms else "features")
    select = select.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(top).fit(counts.transform(label))
    stages = [*counts.stages, select]
    if weigh_terms:
        rarity = IDF(inputCol="_selected", outputCol="_weighted").fit(PipelineModel(stages=stages).transform(known))
        stages += [rarity, Normalizer(inputCol="_weighted", outputCol="features")]
    return PipelineModel(stages=[*stages, learner.fit(PipelineModel(stages=stages).transform(label))])
