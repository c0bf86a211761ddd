"""Delivery regressors and sentiment classifiers against brute force and laws."""

import math
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercato.functions.porter import stem
from mercato.operators import sampling
from mercato.plans import delivery, sentiment
from mercato.sources.tables import load_marketplace
from tests.frames import marketplace, review


@pytest.fixture(scope="module")
def prep(spark, sf001):
    p = delivery.prepare(load_marketplace(spark, sf001))
    p.train.cache()
    p.test.cache()
    return p


def test_split_keeps_orders_whole(prep):
    train = {r["order_id"] for r in prep.train.select("order_id").distinct().collect()}
    test = {r["order_id"] for r in prep.test.select("order_id").distinct().collect()}
    assert not train & test
    assert len(test) == math.floor(0.2 * (len(train) + len(test)))


def test_least_squares_equals_numpy(prep):
    tr, te = prep.train.toPandas(), prep.test.toPandas()
    x = np.column_stack([np.ones(len(tr)), np.stack(tr.features)])
    w = np.linalg.lstsq(x, tr.target.values, rcond=None)[0]
    got = delivery.linear_predictions(prep).toPandas().set_index(["order_id", "order_item_id"])
    te = te.set_index(["order_id", "order_item_id"])
    want = np.column_stack([np.ones(len(te)), np.stack(te.features)]) @ w
    assert np.max(np.abs(got.loc[te.index].predicted.values - want)) < 1e-6


def test_knn_equals_brute_force(prep):
    tr, te = prep.train.toPandas(), prep.test.toPandas()
    ref = np.stack(tr.features)
    want = []
    for q in np.stack(te.features):
        d = np.sqrt(((ref - q) ** 2).sum(1))
        idx = np.lexsort((tr.order_item_id.values, tr.order_id.values, d))[:10]
        dd, tt = d[idx], tr.target.values[idx]
        want.append(tt[dd == 0].mean() if (dd == 0).any() else (tt / dd).sum() / (1 / dd).sum())
    got = delivery.knn_predictions(prep).toPandas().set_index(["order_id", "order_item_id"])
    te = te.set_index(["order_id", "order_item_id"])
    assert np.max(np.abs(got.loc[te.index].predicted.values - np.array(want))) < 1e-9


def test_approximate_knn_is_close(prep):
    exact = delivery.knn_predictions(prep).toPandas()
    approx = delivery.knn_predictions(prep, approximate=True).toPandas()
    j = exact.merge(approx, on=["order_id", "order_item_id"])
    assert len(j) == len(exact)
    assert np.mean(np.abs(j.predicted_x - j.predicted_y)) <= 0.25


def test_encoding_median_and_scale(spark):
    df = spark.createDataFrame([(float(v),) * 8 + ("x", None) for v in (1, 2, 3, 4)],
                               ", ".join(f"{c} double" for c in delivery.NUMERIC_FEATURES)
                               + ", customer_state string, product_category_name string")
    enc = delivery.fit_encoding(df)
    med, mean, scale = enc.numeric["price"]
    assert med == 2.5 and mean == 2.5 and abs(scale - 1.1180339887) < 1e-9
    assert enc.categories["product_category_name"] == ["missing"]
    unseen = spark.createDataFrame([(None,) * 8 + ("y", "z")], df.schema)
    vec = unseen.select(enc.encode(unseen).alias("f")).first()["f"]
    assert vec[8:] == [0.0, 0.0]


def test_regression_metric_laws(spark, prep):
    m = delivery.regression_metrics_of({"linear": delivery.linear_predictions(prep)}).first()
    assert m["mae"] <= m["rmse"] and m["r2"] <= 1


def test_porter_published_examples():
    cases = {
        "caresses": "caress", "ponies": "poni", "cats": "cat", "agreed": "agre", "plastered": "plaster",
        "motoring": "motor", "sing": "sing", "conflated": "conflat", "hopping": "hop", "filing": "file",
        "happy": "happi", "relational": "relat", "digitizer": "digit", "formalize": "formal",
        "replacement": "replac", "adoption": "adopt", "controll": "control", "generalizations": "gener",
    }
    assert {w: stem(w) for w in cases} == cases


def test_cleaning_keeps_digits_and_splits_accents(spark):
    df = spark.createDataFrame([("1", "o1", "Não é péssimo"), ("2", "o2", None)],
                               "review_id string, order_id string, review_comment_message string")
    rows = {r["review_id"]: r for r in sentiment.preprocess(df, stop_words=[]).collect()}
    assert rows["1"]["tokens"] == ["n", "o", "p", "ssimo"]
    assert rows["2"]["tokens"] == [] and rows["2"]["clean_text"] == ""


def test_idf_and_unit_rows(spark):
    rows = spark.createDataFrame(
        [("r1", "o1", ["aa", "bb"]), ("r2", "o2", ["aa"]), ("r3", "o3", ["aa", "cc"]), ("r4", "o4", ["dd"])],
        "review_id string, order_id string, tokens array<string>")
    vocab = sentiment.vocabulary(rows)
    idf = {r["term"]: math.log(5 / (1 + r["doc_count"])) + 1 for r in vocab.collect()}
    assert abs(idf["aa"] - 1.2231435513) < 1e-9
    w = sentiment.tfidf_long(rows, vocab, 4)
    norms = w.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in norms)


def test_naive_bayes_equals_closed_form(spark, sf001):
    td = sentiment.text_data(load_marketplace(spark, sf001))
    vocab = {r["term"]: r["term_index"] for r in td.vocab.collect()}
    train = td.train.toPandas()
    v = len(vocab)
    classes = sorted(train.label.unique())
    counts = {c: np.zeros(v) for c in classes}
    for toks, lab in zip(train.tokens, train.label):
        for t in toks:
            if t in vocab:
                counts[lab][vocab[t]] += 1
    logp = {c: np.log((counts[c] + 1) / (counts[c].sum() + v)) for c in classes}
    prior = {c: math.log((train.label == c).sum() / len(train)) for c in classes}
    got = sentiment.naive_bayes_scores(td).toPandas().set_index(["review_id", "order_id"])
    for _, r in td.test.toPandas().iterrows():
        x = np.zeros(v)
        for t in r.tokens:
            if t in vocab:
                x[vocab[t]] += 1
        scores = {c: prior[c] + x @ logp[c] for c in classes}
        best = max(scores.values())
        want = min(c for c in classes if scores[c] == best)
        assert got.loc[(r.review_id, r.order_id)].prediction == want


def test_classifiers_beat_majority(spark, sf001):
    res = {r["model"]: r for r in sentiment.train_review_sentiment(load_marketplace(spark, sf001)).collect()}
    assert set(res) == {"naive_bayes", "logistic", "forest"}
    for name in ("naive_bayes", "logistic"):
        assert res[name]["accuracy"] > res[name]["majority_share"]
    assert res["forest"]["accuracy"] >= res["forest"]["majority_share"] - 0.02


def test_split_sizes_and_shared_orders(spark, sf001):
    split = sentiment.review_train_test_split(load_marketplace(spark, sf001)).toPandas()
    per_order = split.groupby("order_id")["split"].nunique()
    assert (per_order == 1).all()
    test_orders = split[split.split == "test"].order_id.nunique()
    assert test_orders == math.floor(0.2 * split.order_id.nunique())


def test_negative_terms_equal_counter(spark, sf001):
    from collections import Counter

    m = load_marketplace(spark, sf001)
    neg = sentiment.eligible_reviews(m).where(F.col("label") == "negative").toPandas()
    uni, bi = Counter(), Counter()
    for toks in neg.tokens:
        uni.update(toks)
        bi.update(f"{a} {b}" for a, b in zip(toks, toks[1:]))
    got = {(r["ngram_size"], r["rank"]): (r["term"], r["term_count"])
           for r in sentiment.negative_review_terms(m).collect()}
    for size, counter in ((1, uni), (2, bi)):
        want = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        assert [got[(size, i + 1)] for i in range(len(want))] == want


def test_top_term_matrix_has_every_cell(spark, sf001):
    rows = sentiment.top_term_matrix(load_marketplace(spark, sf001)).toPandas()
    assert len(rows) == 50 and rows.groupby(["review_id", "order_id"]).size().eq(10).all()


def test_cleaning_options(spark):
    df = spark.createDataFrame([("1", "o1", "Não gostei dos produtos")],
                               "review_id string, order_id string, review_comment_message string")
    kept = sentiment.preprocess(df, stop_words=[], stem=False, keep_accents=True).first()["tokens"]
    assert kept == ["não", "gostei", "dos", "produtos"]
    stemmed = sentiment.preprocess(df, stop_words=[], stem=True).first()["tokens"]
    assert stemmed[:2] == ["n", "o"] and stemmed[-1] == "produto"


def test_vocabulary_equals_counter(spark, sf001):
    from collections import Counter

    td = sentiment.text_data(load_marketplace(spark, sf001))
    terms, docs = Counter(), Counter()
    for toks in td.train.toPandas().tokens:
        kept = [t for t in toks if len(t) >= 2]
        terms.update(kept)
        docs.update(set(kept))
    top = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))[:5000]
    want = {t: (c, docs[t], i) for i, (t, c) in enumerate(sorted(top))}
    got = {r["term"]: (r["term_count"], r["doc_count"], r["term_index"]) for r in td.vocab.collect()}
    assert got == {t: (c, d, i) for t, (c, d, i) in want.items()}


def test_report_and_confusion_equal_pandas(spark, sf001):
    pred = sentiment.naive_bayes_scores(sentiment.text_data(load_marketplace(spark, sf001))).cache()
    pdf = pred.toPandas()
    rep = {r["class_label"]: r for r in sentiment.report_of(pred).collect()}
    for c in set(pdf.label) | set(pdf.prediction):
        tp = ((pdf.label == c) & (pdf.prediction == c)).sum()
        p = tp / max((pdf.prediction == c).sum(), 1)
        r = tp / max((pdf.label == c).sum(), 1)
        assert abs(rep[c]["precision"] - p) < 1e-12 and abs(rep[c]["recall"] - r) < 1e-12
        assert rep[c]["support"] == (pdf.label == c).sum()
    assert abs(rep["accuracy"]["f1"] - (pdf.label == pdf.prediction).mean()) < 1e-12
    cm = sentiment.confusion_of(pred).collect()
    assert len(cm) == 9 and sum(r["row_count"] for r in cm) == len(pdf)


def test_model_comparison_tables(spark):
    # Made-up predictions and metrics for the comparison tables.
    preds = {
        "linear": spark.createDataFrame([(1.5, 2.5), (10.2, 9.0), (45.0, 3.0)], "actual double, predicted double"),
        "knn": spark.createDataFrame([(1.5, 1.0), (-1.0, 2.0)], "actual double, predicted double"),
    }
    grid = {(r["model"], r["actual_bin"], r["predicted_bin"]): r["row_count"] for r in delivery.grid_counts(preds).collect()}
    assert grid == {("linear", 1, 2): 1, ("linear", 10, 9): 1, ("knn", 1, 1): 1}
    metrics = spark.createDataFrame([("linear", 0.5), ("forest", 0.4), ("knn", 0.3)], "model string, r2 double")
    gains = {(r["model_a"], r["model_b"]): r["r2_gain_points"] for r in delivery.compare_regressors_of(metrics).collect()}
    assert len(gains) == 6
    assert all(abs(gains[(a, b)] + gains[(b, a)]) < 1e-12 for a, b in gains)
    assert abs(gains[("knn", "linear")] - 20.0) < 1e-9


def test_forest_predictions_stay_in_target_range(spark, tiny):
    p = delivery.prepare(load_marketplace(spark, tiny))
    tr = p.train.toPandas()
    fo = delivery.forest_predictions(p).toPandas()
    assert fo.predicted.min() >= tr.target.min() - 1e-9 and fo.predicted.max() <= tr.target.max() + 1e-9


def test_saved_pipeline_scores_like_the_fitted_model(spark, tiny, workdir):
    m = load_marketplace(spark, tiny)
    scored = sentiment.predict_sentiment(m, workdir).toPandas().set_index(["review_id", "order_id"])
    direct = sentiment.logistic_sentiment(m).toPandas()
    assert len(scored) == m.reviews.where(F.col("review_comment_message").isNotNull()).count()
    probs = scored[["probability_negative", "probability_neutral", "probability_positive"]]
    assert np.allclose(probs.sum(axis=1), 1.0) and (scored.confidence >= 1 / 3 - 1e-12).all()
    for _, r in direct.iterrows():
        assert scored.loc[(r.review_id, r.order_id)].predicted_sentiment == r.prediction


def test_items_are_split_once_for_fitting_and_testing(spark, tiny, workdir, monkeypatch):
    fit, split, calls = delivery.fit_forest, delivery.split_orders, []
    monkeypatch.setattr(delivery, "fit_forest", lambda train: fit(train, num_trees=3, max_depth=4))
    monkeypatch.setattr(delivery, "split_orders", lambda *args: calls.append(args) or split(*args))
    assert delivery.regression_metrics(load_marketplace(spark, tiny), workdir).count() == 3
    assert len(calls) == 1


def test_reviews_are_cleaned_once_for_all_classifiers(spark, tiny, monkeypatch):
    eligible, calls = sentiment.eligible_reviews, []
    monkeypatch.setattr(sentiment, "eligible_reviews", lambda m: calls.append(m) or eligible(m))
    m = load_marketplace(spark, tiny)
    assert sentiment.text_data(m).n_train == sentiment.text_data(m).n_train > 0
    assert len(calls) == 1


def test_saved_delivery_models_score_like_the_fitted_ones(spark, tiny, workdir, monkeypatch):
    fit = delivery.fit_forest
    monkeypatch.setattr(delivery, "fit_forest", lambda train: fitted_on.extend(train.inputFiles()) or fit(train, num_trees=3, max_depth=4))
    fitted_on = []
    m = load_marketplace(spark, tiny)
    reported = {r["model"]: r for r in delivery.train_delivery_time(m, workdir).collect()}
    assert fitted_on and all("/neighbors/" in file for file in fitted_on)  # rows encoded once are used by all
    scored = delivery.score_items(delivery.delivery_features(m), delivery.kept_models(m, workdir))
    held_out = delivery.prepare(m).test.select(*delivery.KEY, "target")
    got = scored.join(held_out, delivery.KEY).toPandas()
    assert scored.count() == delivery.delivery_features(m).count()
    for model in delivery.MODELS:
        assert reported[model]["test_rows"] == len(got)
        assert abs(reported[model]["mae"] - (got[f"predicted_{model}"] - got.target).abs().mean()) < 1e-9
    waiting = delivery.predict_delivery_time(m, workdir).toPandas()
    expected = delivery.delivery_base(m).where("order_status = 'shipped' and order_delivered_customer_date is null")
    targets = delivery.prepare(m).train.toPandas().target
    assert len(waiting) == expected.count() > 0 and waiting.notna().all(axis=None)
    for model in ("predicted_forest", "predicted_knn"):
        assert waiting[model].between(targets.min() - 1e-9, targets.max() + 1e-9).all()


def test_coefficient_rankings(spark):
    from types import SimpleNamespace

    from pyspark.ml.linalg import DenseMatrix

    weights = [[0.5, -2.0, 1.0], [0.0, 0.35, -0.25], [3.0, 0.0, -4.0]]
    model = SimpleNamespace(coefficientMatrix=DenseMatrix(3, 3, sum(weights, []), True))
    terms = ["aa", "bb", "cc"]
    top = {(r["class_label"], r["direction"], r["rank"]): r["term"]
           for r in sentiment.top_coefficients_of(model, terms, spark, 1).collect()}
    largest = {(r["class_label"], r["rank"]): r["term"]
               for r in sentiment.largest_coefficients_of(model, terms, spark, 2).collect()}
    for label, highest, lowest, furthest in zip(
            sentiment.CLASSES, ("cc", "bb", "aa"), ("bb", "aa", "cc"), (("cc", "bb"), ("aa", "bb"), ("cc", "aa"))):
        assert (top[label, "highest", 1], top[label, "lowest", 1]) == (highest, lowest)
        assert (largest[label, 1], largest[label, 2]) == furthest
    every = sentiment.ranked_weights_of(model, terms, spark).toPandas()
    assert sorted(every["rank"]) == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert (every.groupby("term").weight.sum().abs() < 1e-12).all()


def test_tfidf_weights(spark):
    rows = spark.createDataFrame([("r1", "o1", ["aa", "aa", "bb"]), ("r2", "o2", ["aa"]), ("r3", "o3", ["aa"])],
                                 "review_id string, order_id string, tokens array<string>")
    got = {(r["review_id"], r["term"]): r["weight"]
           for r in sentiment.tfidf_long(rows, sentiment.vocabulary(rows), 3).collect()}
    a, b = 2 * 1.0, math.log(4 / 2) + 1  # "aa" is in all three reviews, "bb" in one
    norm = math.hypot(a, b)
    assert abs(got["r1", "aa"] - a / norm) < 1e-12 and abs(got["r1", "bb"] - b / norm) < 1e-12
    assert got["r2", "aa"] == 1.0


def test_models_are_fitted_again_only_for_changed_reviews(spark, workdir, monkeypatch):
    def reviews(message):
        return marketplace(spark, order_reviews=[
            review(f"r{k}", f"o{k}", 1 + 4 * (k % 2), message=("bom produto", message)[k % 2]) for k in range(60)])

    fits, fit = [], sentiment.fit_logistic
    monkeypatch.setattr(sentiment, "fit_logistic", lambda *a: fits.append(1) or fit(*a))
    first = sentiment.predict_sentiment(reviews("muito ruim"), workdir).count()
    assert first == sentiment.predict_sentiment(reviews("muito ruim"), workdir).count() == 60 and len(fits) == 1
    sentiment.predict_sentiment(reviews("muito bom mesmo"), workdir)
    assert len(fits) == 2


def test_classifiers_compared_and_terms_of_the_forest(spark, workdir, monkeypatch):
    """Made-up reviews in which one word tells each class."""
    fit = sentiment.fit_forest
    monkeypatch.setattr(sentiment, "fit_forest", lambda td, fm: fit(td, fm, num_trees=10, max_depth=5))
    words = ("pessimo", "razoavel", "otimo")
    m = marketplace(spark, order_reviews=[
        review(f"r{k}", f"o{k}", (1, 3, 5)[k % 3], message=f"{words[k % 3]} produto {'abcdefg'[k % 7]}xx") for k in range(210)])
    got = {r["model"]: r for r in sentiment.compare_classifiers(m, workdir).collect()}
    assert set(got) == {"naive_bayes", "logistic", "forest"}
    assert all(r[c] == 1.0 for r in got.values() for c in ("accuracy", "f1_negative", "f1_neutral", "f1_positive"))
    terms = sentiment.forest_importances(m, 5, workdir).orderBy("rank").collect()
    assert {r["term"] for r in terms[:3]} == {"pessimo", "razoavel", "otimo"}
    assert 0.9 < sum(r["importance"] for r in terms) <= 1 + 1e-9 and [r["rank"] for r in terms] == [1, 2, 3, 4, 5]


def test_forests_use_a_bounded_number_of_rows(spark):
    df = spark.range(10000).withColumn("k", F.col("id") % 7)
    assert sampling.about_n(df, ["id"], 10000, 10000).count() == 10000
    some = sampling.about_n(df, ["id"], 1000, 10000)
    assert 850 < some.count() < 1150 and some.exceptAll(sampling.about_n(df.repartition(3), ["id"], 1000, 10000)).isEmpty()


def test_logistic_fit_sums_one_gradient_per_core(spark, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    rows = spark.createDataFrame(
        [(f"r{i}", f"o{i}", [("ruim", "medio", "bom")[i % 3], f"w{i % 7}"], sentiment.CLASSES[i % 3], "train") for i in range(90)],
        "review_id string, order_id string, tokens array<string>, label string, split string").repartition(40)
    td = sentiment.TextData(rows, sentiment.vocabulary(rows), 90)
    parts, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    features, _ = sentiment.feature_pipeline(td)
    model = sentiment.fit_logistic(td, features)
    assert parts == [min(40, spark.sparkContext.defaultParallelism)]
    assert sentiment.model_predictions(model.transform(features.transform(rows))).where("label != prediction").count() == 0
