"""Review sentiment: labels, text cleaning, vocabulary, TF-IDF and three
classifiers (naive Bayes, logistic regression, random forest).

The split, vocabulary and IDF use training reviews only. Term statistics are
computed as long-form (review, term, count) rows with partial aggregation,
so a frequent term never concentrates in one task; the capped vocabulary is
the only thing broadcast, and its size is bounded by ``max_features``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import (
    normalize_text, normalized_stop_words, portuguese_stop_words, remove_stop_words, stem_tokens, tokenize,
)
from mercato.operators.forests import Forest, entries, fit_trees
from mercato.operators.sampling import hash_split, sample_exact
from mercato.session import ship_package
from mercato.sources.tables import Marketplace
from mercato.sources.versions import Versions, content_key

CLASSES = ["negative", "neutral", "positive"]
RKEY = ["review_id", "order_id"]

#: Reviews in a tree's bag at most. The trees are deep, so they grow with their rows.
MAX_FOREST_ROWS = 60_000


def sentiment_of(score: Column) -> Column:
    """>= 4 positive, < 3 negative, otherwise (NULL included) neutral."""
    return F.when(score >= 4, "positive").when(score < 3, "negative").otherwise("neutral")


def review_sentiment_labels(m: Marketplace) -> DataFrame:
    """Every review with its score and score-based sentiment."""
    return m.reviews.select(*RKEY, "review_score", sentiment_of(F.col("review_score")).alias("sentiment"))


def clean_tokens(text: Column, stop_words: list[str] | None = None, stem: bool = True,
                 keep_accents: bool = False) -> Column:
    """Normalise, tokenise, drop stop words, then (optionally) stem.

    ``keep_accents`` keeps accented letters (and compares stop words as
    lower-cased words), and ``stem=False`` skips the English stemmer.
    """
    if stop_words is not None:
        words = stop_words
    elif keep_accents:
        words = sorted({w.lower() for w in portuguese_stop_words()})
    else:
        words = normalized_stop_words()
    tokens = remove_stop_words(tokenize(normalize_text(text, keep_accents)), words)
    return stem_tokens(tokens) if stem else tokens


def preprocess(df: DataFrame, text_col: str = "review_comment_message",
               stop_words: list[str] | None = None, stem: bool = True, keep_accents: bool = False) -> DataFrame:
    """``df`` plus ``tokens`` and ``clean_text`` ('' and [] for NULL text)."""
    ship_package(df.sparkSession)
    out = df.withColumn("tokens", clean_tokens(F.col(text_col), stop_words, stem, keep_accents))
    return out.withColumn("clean_text", F.array_join("tokens", " "))


def preprocess_review_text(m: Marketplace) -> DataFrame:
    """Cleaned tokens and text of every review message."""
    return preprocess(m.reviews.select(*RKEY, "review_comment_message")).select(*RKEY, "tokens", "clean_text")


def eligible_reviews(m: Marketplace, keep_empty: bool = False) -> DataFrame:
    """Reviews with a message whose cleaned text is not empty, with label.

    ``keep_empty`` keeps every review instead, a missing or empty message
    giving an empty token list.
    """
    reviews = m.reviews if keep_empty else m.reviews.where(F.col("review_comment_message").isNotNull())
    rows = preprocess(reviews.select(*RKEY, "review_score", "review_comment_message"))
    if not keep_empty:
        rows = rows.where(F.col("clean_text") != "")
    return rows.select(
        *RKEY, "tokens", sentiment_of(F.col("review_score")).alias("label")
    )


def with_split(eligible: DataFrame, test: float = 0.2, seed: str = "42") -> DataFrame:
    return eligible.join(hash_split(eligible, "order_id", test, seed), "order_id")


def review_train_test_split(m: Marketplace) -> DataFrame:
    """Eligible reviews split by order: a fifth of orders to test, by MD5 rank."""
    return with_split(eligible_reviews(m)).select(*RKEY, "split")


def vocabulary(train: DataFrame, max_features: int = 5000) -> DataFrame:
    """``term, term_count, doc_count, term_index`` of the capped training vocabulary."""
    terms = train.select(*RKEY, F.explode("tokens").alias("term")).where(F.length("term") >= 2)
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    docs = terms.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))
    kept = counts.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(max_features)
    # At most max_features rows: the index window is small.
    return kept.join(docs, "term").withColumn(
        "term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    )


@dataclass
class TextData:
    """Eligible reviews with split, the fitted vocabulary and training size."""

    rows: DataFrame        # RKEY, tokens, label, split
    vocab: DataFrame       # term, term_count, doc_count, term_index
    n_train: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def text_data(m: Marketplace, max_features: int = 5000) -> TextData:
    """Cleaned and split once per Marketplace, for all models that are fitted or tested on it."""
    return m.shared(f"text_data_{max_features}", lambda: _text_data(m, max_features))


def _text_data(m: Marketplace, max_features: int) -> TextData:
    # The cleaned reviews feed the split and the join back: clean them once.
    rows = with_split(eligible_reviews(m).persist()).cache()
    train = rows.where(F.col("split") == "train")
    vocab = vocabulary(train, max_features).cache()
    return TextData(rows, vocab, train.count())


def review_vocabulary(m: Marketplace, max_features: int = 5000) -> DataFrame:
    """The capped vocabulary of training reviews, indexed in term order."""
    return text_data(m, max_features).vocab


def term_counts(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``RKEY, term, c`` for vocabulary terms occurring in each row's tokens."""
    terms = rows.select(*RKEY, F.explode("tokens").alias("term"))
    return terms.join(F.broadcast(vocab.select("term")), "term").groupBy(*RKEY, "term").agg(
        F.count(F.lit(1)).alias("c")
    )


def idf_column(n_train: int) -> Column:
    return F.log((1 + F.lit(n_train)) / (1 + F.col("doc_count"))) + 1


def tfidf_long(rows: DataFrame, vocab: DataFrame, n_train: int) -> DataFrame:
    """Unit-length TF-IDF weights per (review, term), smoothed IDF."""
    weighted = term_counts(rows, vocab).join(F.broadcast(vocab.select("term", "doc_count")), "term").withColumn(
        "_raw", F.col("c") * idf_column(n_train)
    )
    norm = weighted.groupBy(*RKEY).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return weighted.join(norm, RKEY).select(*RKEY, "term", (F.col("_raw") / F.col("_norm")).alias("weight"))


def review_tfidf(m: Marketplace, max_features: int = 5000) -> DataFrame:
    """TF-IDF weights of vocabulary terms for every eligible review."""
    td = text_data(m, max_features)
    return tfidf_long(td.rows, td.vocab, td.n_train)


def top_term_matrix(m: Marketplace, k: int = 10, docs: int = 5) -> DataFrame:
    """Counts of the k most frequent vocabulary terms in the first training reviews."""
    td = text_data(m)
    top = td.vocab.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(k).collect()  # k rows
    terms = F.array(*[F.lit(r["term"]) for r in top]) if top else F.array().cast("array<string>")
    first = td.train.orderBy(*[F.col(c).asc() for c in RKEY]).limit(docs)
    grid = first.select(*RKEY, "tokens", F.explode(terms).alias("term"))
    counted = grid.select(
        *RKEY, "term",
        F.size(F.filter("tokens", lambda t: t == F.col("term"))).cast("bigint").alias("term_count"),
    )
    return counted


# ---------------------------------------------------------------- models


def naive_bayes_scores(td: TextData) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1, empirical priors) scored on test rows."""
    train_counts = term_counts(td.train, td.vocab).join(td.train.select(*RKEY, "label"), RKEY)
    v = td.vocab.count()
    class_rows = td.train.groupBy("label").agg(F.count(F.lit(1)).alias("_docs"))
    present = sorted(r["label"] for r in class_rows.collect())  # at most three classes
    nct = train_counts.groupBy("label", "term").agg(F.sum("c").alias("_nct"))
    nc = nct.groupBy("label").agg(F.sum("_nct").alias("_nc"))
    classes = F.array(*[F.lit(c) for c in present])
    grid = td.vocab.select("term", F.explode(classes).alias("label"))  # V x classes, bounded
    logp = (
        grid.join(nct, ["label", "term"], "left").join(nc, "label", "left")
        .select("label", "term",
                F.log((F.coalesce("_nct", F.lit(0)) + 1) / (F.coalesce("_nc", F.lit(0)) + F.lit(v))).alias("_lp"))
    )
    prior = class_rows.select("label", F.log(F.col("_docs") / F.lit(td.n_train)).alias("_prior"))
    test_counts = term_counts(td.test, td.vocab)
    sums = test_counts.join(F.broadcast(logp), "term").groupBy(*RKEY).pivot("label", present).agg(
        F.sum(F.col("c") * F.col("_lp"))
    )
    priors = {r["label"]: r["_prior"] for r in prior.collect()}
    scored = td.test.select(*RKEY, "label").join(sums, RKEY, "left")
    score = {c: F.lit(priors[c]) + F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in present}
    best = F.greatest(*score.values()) if len(score) > 1 else list(score.values())[0]
    exp = {c: F.exp(s - best) for c, s in score.items()}
    total = sum(exp.values(), F.lit(0.0))
    probs = {c: (exp[c] / total if c in exp else F.lit(0.0)) for c in CLASSES}
    # First class (alphabetical) reaching the best score wins ties.
    pred = None
    for c in reversed(present):
        pred = F.when(score[c] == best, F.lit(c)) if pred is None else F.when(score[c] == best, F.lit(c)).otherwise(pred)
    return scored.select(
        *RKEY, "label", pred.alias("prediction"),
        *[probs[c].alias(f"probability_{c}") for c in CLASSES],
    )


def naive_bayes_sentiment(m: Marketplace) -> DataFrame:
    """Naive Bayes sentiment predictions for the test reviews."""
    return naive_bayes_scores(text_data(m))


def feature_pipeline(td: TextData):
    """Fitted count -> IDF -> L2 stages over the training vocabulary."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    vocab = td.vocab.orderBy("term_index").select("term", "doc_count").collect()  # max_features rows
    terms = [r["term"] for r in vocab]
    idf = [math.log((1 + td.n_train) / (1 + r["doc_count"])) + 1 for r in vocab]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")
    return PipelineModel(stages=[cv, scale, norm]), terms


def _label_index(label: Column) -> Column:
    return F.when(label == "negative", 0.0).when(label == "neutral", 1.0).otherwise(2.0)


def fit_logistic(td: TextData, features_model, max_iter: int = 1000):
    """Multinomial logistic regression, L2 with C = 1 on the summed log-loss.

    Each partition sends on a gradient as long as all weights at every step, so
    there is one partition per core, however many reviews there are.
    """
    from pyspark.ml.classification import LogisticRegression

    train = features_model.transform(td.train).select("features", _label_index(F.col("label")).alias("_y")).coalesce(
        td.train.sparkSession.sparkContext.defaultParallelism)
    lr = LogisticRegression(
        featuresCol="features", labelCol="_y", family="multinomial", maxIter=max_iter,
        regParam=1.0 / max(td.n_train, 1), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, tol=1e-6,
    )
    return lr.fit(train)


def fit_forest(td: TextData, features_model, num_trees: int = 100, max_depth: int = 30, seed: int = 42,
               max_rows: int = MAX_FOREST_ROWS) -> Forest:
    """Random forest on TF-IDF: sqrt feature sampling, bootstrap, Gini impurity.

    Each tree has a bag of its own, drawn from all training reviews: as many as
    there are, or about ``max_rows`` where there are more.
    """
    rows = features_model.transform(td.train).select(
        *RKEY, *entries(F.col("features")), F.array(*[(F.col("label") == c).cast("double") for c in CLASSES]).alias("outputs"))
    return fit_trees(rows, RKEY, len(features_model.stages[0].vocabulary), num_trees, max_depth, seed, max_rows)


def forest_predictions(rows: DataFrame, features_model, forest: Forest) -> DataFrame:
    """Label, prediction and the trees' mean class shares; the first class wins ties."""
    shares = F.col("_shares")
    scored = features_model.transform(rows).select(*RKEY, "label", forest.predict(*entries(F.col("features"))).alias("_shares"))
    pred = F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.array_position(shares, F.array_max(shares)).cast("int"))
    return scored.select(*RKEY, "label", pred.alias("prediction"), *[shares[i].alias(f"probability_{c}") for i, c in enumerate(CLASSES)])


def model_predictions(scored: DataFrame, label: str | None = "label") -> DataFrame:
    """Label and probabilities from an MLlib classifier's output."""
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array("probability")
    # Probability vectors have one slot per class seen in training, up to three.
    probs = [F.coalesce(F.try_element_at(p, F.lit(i + 1)), F.lit(0.0)) for i in range(3)]
    pred = F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.col("prediction").cast("int") + 1)
    cols = [*RKEY] + ([label] if label else []) + [pred.alias("prediction")]
    return scored.select(*cols, *[pr.alias(f"probability_{c}") for pr, c in zip(probs, CLASSES)])


def held_out_reviews(m: Marketplace) -> DataFrame:
    """The cleaned test reviews with their labels."""
    return with_split(eligible_reviews(m).persist()).where(F.col("split") == "test")


def logistic_sentiment(m: Marketplace, models: str | None = None) -> DataFrame:
    """Logistic-regression sentiment predictions for the test reviews."""
    return model_predictions(logistic_pipeline(m, models).transform(held_out_reviews(m)))


def forest_sentiment(m: Marketplace, models: str | None = None) -> DataFrame:
    """Random-forest sentiment predictions for the test reviews."""
    return forest_predictions(held_out_reviews(m), *forest_model(m, models))


def report_of(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy, macro and weighted rows."""
    labels = pred.select(F.col("label").alias("c")).union(pred.select(F.col("prediction").alias("c"))).distinct()
    total = pred.agg(F.count(F.lit(1)))
    per = labels.join(
        pred.groupBy(F.col("label").alias("c")).agg(F.count(F.lit(1)).alias("support")), "c", "left"
    ).join(
        pred.groupBy(F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("_pred")), "c", "left"
    ).join(
        pred.where(F.col("label") == F.col("prediction")).groupBy(F.col("label").alias("c")).agg(
            F.count(F.lit(1)).alias("_tp")), "c", "left"
    )
    tp, sup, prd = (F.coalesce(F.col(x), F.lit(0)).cast("double") for x in ("_tp", "support", "_pred"))
    precision = F.when(prd > 0, tp / prd).otherwise(0.0)
    recall = F.when(sup > 0, tp / sup).otherwise(0.0)
    classes = per.select(
        F.col("c").alias("class_label"), precision.alias("precision"), recall.alias("recall"),
        F.coalesce(F.col("support"), F.lit(0)).alias("support"),
    ).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    )
    n = total.scalar()
    macro = classes.agg(
        F.lit("macro avg").alias("class_label"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.alias("support"),
    )
    weighted = classes.agg(
        F.lit("weighted avg").alias("class_label"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"), n.alias("support"),
    )
    acc = pred.agg(
        F.lit("accuracy").alias("class_label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("f1"),
        F.count(F.lit(1)).alias("support"),
    )
    cols = ["class_label", "precision", "recall", "f1", "support"]
    return classes.select(*cols).unionByName(macro.select(*cols)).unionByName(
        weighted.select(*cols)).unionByName(acc.select(*cols))


def classification_report(m: Marketplace) -> DataFrame:
    """Classification report of the naive Bayes test predictions."""
    return report_of(naive_bayes_sentiment(m).cache())


def confusion_of(pred: DataFrame) -> DataFrame:
    grid = pred.sparkSession.createDataFrame(
        [(a, b) for a in CLASSES for b in CLASSES], "label string, prediction string"
    )
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("row_count"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def confusion_matrix(m: Marketplace) -> DataFrame:
    """Naive Bayes test predictions counted by true and predicted class, all nine cells."""
    return confusion_of(naive_bayes_sentiment(m))


def term_weights(model, terms: list[str], spark: SparkSession) -> DataFrame:
    """Logistic weight of each term in each class; those of one term add up to 0.

    Adding a number to a term's weights in all classes changes no prediction,
    so they are given relative to their mean.
    """
    coef = model.coefficientMatrix.toArray()  # classes x vocabulary: bounded by max_features
    coef = coef - coef.mean(axis=0)
    rows = [(CLASSES[ci], t, float(w)) for ci in range(coef.shape[0]) for t, w in zip(terms, coef[ci])]
    return spark.createDataFrame(rows, "class_label string, term string, weight double")


def ranked_weights_of(model, terms: list[str], spark: SparkSession) -> DataFrame:
    """Per class all terms, those with the logistic weight furthest from zero first (ties by term)."""
    place = F.row_number().over(Window.partitionBy("class_label").orderBy(F.abs("weight").desc(), "term"))
    return term_weights(model, terms, spark).select("class_label", place.alias("rank"), "term", "weight")


def term_weight_ranking(m: Marketplace, models: str | None = None) -> DataFrame:
    """How much each vocabulary term weighs for or against each sentiment class."""
    return ranked_weights_of(*model_and_terms(logistic_pipeline(m, models)), m.spark)


def largest_coefficients_of(model, terms: list[str], spark: SparkSession, k: int = 10) -> DataFrame:
    """Per class the k logistic weights furthest from zero, of either sign (ties by term)."""
    return ranked_weights_of(model, terms, spark).where(F.col("rank") <= k)


def largest_coefficients(m: Marketplace, k: int = 10, models: str | None = None) -> DataFrame:
    """Terms that weigh most in each sentiment class, for or against it."""
    return largest_coefficients_of(*model_and_terms(logistic_pipeline(m, models)), m.spark, k)


def top_coefficients_of(model, terms: list[str], spark: SparkSession, k: int = 10) -> DataFrame:
    """Per class the k highest and k lowest logistic weights (ties by term)."""
    df = term_weights(model, terms, spark)
    hi = F.row_number().over(Window.partitionBy("class_label").orderBy(F.col("weight").desc(), "term"))
    lo = F.row_number().over(Window.partitionBy("class_label").orderBy(F.col("weight").asc(), "term"))
    ranked = df.select("*", hi.alias("_hi"), lo.alias("_lo"))
    top = ranked.where(F.col("_hi") <= k).select("class_label", F.lit("highest").alias("direction"),
                                                 F.col("_hi").cast("int").alias("rank"), "term", "weight")
    low = ranked.where(F.col("_lo") <= k).select("class_label", F.lit("lowest").alias("direction"),
                                                 F.col("_lo").cast("int").alias("rank"), "term", "weight")
    return top.unionByName(low)


def top_coefficients(m: Marketplace, k: int = 10, models: str | None = None) -> DataFrame:
    """Highest and lowest logistic-regression weights per class."""
    return top_coefficients_of(*model_and_terms(logistic_pipeline(m, models)), m.spark, k)


def forest_importances(m: Marketplace, k: int = 20, models: str | None = None) -> DataFrame:
    """Terms with the largest impurity importance in the sentiment forest."""
    features, forest = forest_model(m, models)
    imp = forest.importances()  # one number per vocabulary term
    df = m.spark.createDataFrame(list(zip(features.stages[0].vocabulary, imp)), "term string, importance double")
    r = F.row_number().over(Window.orderBy(F.col("importance").desc(), "term"))
    return df.select(r.cast("int").alias("rank"), "term", "importance").where(F.col("rank") <= k)


def _f1_summary(name: str, pred: DataFrame) -> DataFrame:
    rep = report_of(pred)
    f1 = {c: F.max(F.when(F.col("class_label") == c, F.col("f1"))) for c in CLASSES}
    return rep.agg(
        F.lit(name).alias("model"),
        F.max(F.when(F.col("class_label") == "accuracy", F.col("f1"))).alias("accuracy"),
        *[F.coalesce(f1[c], F.lit(0.0)).alias(f"f1_{c}") for c in CLASSES],
    )


def logistic_pipeline(m: Marketplace, models: str | None = None):
    """Counts, IDF, L2 and the logistic model as one PipelineModel.

    With ``models``, the folder that keeps fitted models, it comes from there
    if it was fitted on the present reviews, and is fitted and kept otherwise.
    """
    from pyspark.ml import PipelineModel

    def fitted():
        td = text_data(m)
        features, _ = feature_pipeline(td)
        return PipelineModel(stages=[*features.stages, fit_logistic(td, features)])

    return fitted() if models is None else PipelineModel.load(_kept(m, f"{models}/logistic", lambda path: fitted().save(path)))


def forest_model(m: Marketplace, models: str | None = None) -> tuple:
    """Counts, IDF and L2 as a PipelineModel, and the random forest; kept like :func:`logistic_pipeline`."""
    from pyspark.ml import PipelineModel

    def fitted():
        td = text_data(m)
        features, _ = feature_pipeline(td)
        return features, fit_forest(td, features)

    def save(path: str) -> None:
        features, forest = fitted()
        features.save(f"{path}/features")
        forest.save(f"{path}/trees")

    if models is None:
        return fitted()
    folder = _kept(m, f"{models}/trees", save)
    return PipelineModel.load(f"{folder}/features"), Forest.load(m.spark, f"{folder}/trees")


def _kept(m: Marketplace, root: str, save: Callable[[str], None]) -> str:
    """Folder under ``root`` of what was fitted on the present reviews; ``save`` fits and writes it if there is none."""
    versions = Versions(m.spark, root)
    key = content_key(m.reviews.select(*RKEY, "review_score", "review_comment_message"))
    return versions.current(key) or versions.add(save, key)


def model_and_terms(pipeline) -> tuple:
    """The classifier of a pipeline and the vocabulary it counts."""
    return pipeline.stages[-1], pipeline.stages[0].vocabulary


def all_predictions(m: Marketplace, models: str | None = None) -> dict[str, DataFrame]:
    td = text_data(m)
    return {
        "naive_bayes": naive_bayes_scores(td).cache(),
        "logistic": model_predictions(logistic_pipeline(m, models).transform(td.test)).cache(),
        "forest": forest_predictions(td.test, *forest_model(m, models)).cache(),
    }


def compare_classifiers(m: Marketplace, models: str | None = None) -> DataFrame:
    """Accuracy and per-class F1 of the three classifiers side by side."""
    out = None
    for name, pred in all_predictions(m, models).items():
        one = _f1_summary(name, pred)
        out = one if out is None else out.unionByName(one)
    return out


def train_review_sentiment(m: Marketplace, models: str | None = None) -> DataFrame:
    """Fit the three classifiers on training reviews and report hold-out quality.

    With ``models``, the logistic model and the forest are kept there for the
    other queries, and are only fitted again once the reviews have changed.
    """
    preds = all_predictions(m, models)
    out = None
    for name, pred in preds.items():
        rep = report_of(pred)
        one = rep.agg(
            F.lit(name).alias("model"),
            F.max(F.when(F.col("class_label") == "accuracy", F.col("support"))).alias("test_rows"),
            F.max(F.when(F.col("class_label") == "accuracy", F.col("f1"))).alias("accuracy"),
            F.max(F.when(F.col("class_label") == "macro avg", F.col("f1"))).alias("macro_f1"),
            F.max(F.when(F.col("class_label") == "weighted avg", F.col("f1"))).alias("weighted_f1"),
        )
        majority = pred.groupBy("label").count().agg(F.max("count").alias("_m"))
        one = one.withColumn("majority_share", majority.scalar() / F.col("test_rows"))
        out = one if out is None else out.unionByName(one)
    return out


def score_reviews(reviews: DataFrame, pipeline) -> DataFrame:
    """Score rows with ``review_comment_message`` using a saved logistic pipeline.

    Text is cleaned exactly as for training; a text without vocabulary terms
    is scored on an all-zero feature vector.
    """
    rows = preprocess(reviews.where(F.col("review_comment_message").isNotNull()).select(
        *RKEY, "review_comment_message"))
    pred = model_predictions(pipeline.transform(rows), label=None)
    probs = [F.col(f"probability_{c}") for c in CLASSES]
    return pred.select(
        *RKEY, F.col("prediction").alias("predicted_sentiment"), *probs,
        F.greatest(*probs).alias("confidence"),
    )


def load_pipeline(spark: SparkSession, models: str):
    """The logistic pipeline last kept in ``models``, whatever it was fitted on."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(Versions(spark, f"{models}/logistic").current())


def predict_sentiment(m: Marketplace, models: str | None = None) -> DataFrame:
    """Score every review with a message by the logistic model, see :func:`logistic_pipeline`."""
    return score_reviews(m.reviews, logistic_pipeline(m, models))


def negative_review_terms(m: Marketplace, k: int = 20) -> DataFrame:
    """The k most frequent words and adjacent word pairs of negative reviews."""
    neg = eligible_reviews(m).where(F.col("label") == "negative")
    pairs = F.transform(
        F.arrays_zip(F.col("tokens"), F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0)))),
        lambda z: F.concat_ws(" ", z["tokens"], z["1"]),
    )
    grams = neg.select(F.explode("tokens").alias("term"), F.lit(1).alias("ngram_size")).unionByName(
        neg.select(F.explode(F.slice(pairs, 1, F.greatest(F.size("tokens") - 1, F.lit(0)))).alias("term"),
                   F.lit(2).alias("ngram_size"))
    )
    counts = grams.groupBy("ngram_size", "term").agg(F.count(F.lit(1)).alias("term_count"))
    out = None
    for size in (1, 2):
        # A distributed top-k per size; the rank window then sees only k rows.
        top = counts.where(F.col("ngram_size") == size).orderBy(F.col("term_count").desc(), "term").limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("term_count").desc(), "term")))
        out = ranked if out is None else out.unionByName(ranked)
    return out.select(F.col("ngram_size").cast("int"), "term", "term_count", F.col("rank").cast("int"))


def review_sample(m: Marketplace, n: int = 1000, seed: str = "42") -> DataFrame:
    """Exactly ``n`` commented reviews (or all), chosen by seeded MD5 order."""
    rows = m.reviews.where(F.col("review_comment_message").isNotNull()).select(*RKEY, "review_comment_message")
    return sample_exact(rows, RKEY, n, seed)


def review_scores_by_delay(m: Marketplace) -> DataFrame:
    """Review scores and share of negative reviews by the days an order came late (negative: early).

    Reviews are summed per order first, so that a common delay costs little.
    """
    from mercato.plans.orders import order_delivery_metrics

    score = F.col("review_score")
    per_order = m.reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(score).alias("_scored"), F.sum(score).alias("_sum"),
        F.count_if(sentiment_of(score) == "negative").alias("_negative"))
    delivered = order_delivery_metrics(m).where(F.col("actual_delivery_time_days").isNotNull())
    return delivered.join(per_order, "order_id").groupBy(F.col("delivery_delay_days").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_scored").cast("double")).alias("avg_review_score"),
        (F.sum("_negative") / F.sum("reviews")).alias("negative_share"))


def value_shares(m: Marketplace) -> DataFrame:
    """Count and share of each sentiment label over all reviews."""
    from mercato.plans.profiling import shares

    return shares(review_sentiment_labels(m), "sentiment", "review_count")


# Reference SQL (DuckDB dialect).

REVIEW_SENTIMENT_LABELS_SQL = """
SELECT review_id, order_id, review_score,
  CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score < 3 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM order_reviews
"""

VALUE_SHARES_SQL = f"""
SELECT sentiment, COUNT(*) AS review_count, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM ({REVIEW_SENTIMENT_LABELS_SQL}) GROUP BY 1
"""

REVIEW_SAMPLE_SQL = """
SELECT review_id, order_id, review_comment_message FROM order_reviews
WHERE review_comment_message IS NOT NULL
ORDER BY md5(review_id || order_id || '42'), review_id, order_id
LIMIT 1000
"""

REVIEW_SCORES_BY_DELAY_SQL = """
SELECT DATE_DIFF('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay_days,
  COUNT(DISTINCT order_id) AS orders, COUNT(*) AS reviews, AVG(review_score) AS avg_review_score,
  COUNT(*) FILTER (WHERE review_score < 3) / COUNT(*) AS negative_share
FROM shop_orders JOIN order_reviews USING (order_id) WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1
"""
