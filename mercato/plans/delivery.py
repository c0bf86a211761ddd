"""Delivery-time modelling: item rows, labels, features, encoding and three
regressors (least squares, random forest, nearest neighbours).

Everything fitted (medians, means, scales, category slots, coefficients,
trees) is computed from training orders only; the split keeps whole orders
together so one order never sits on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.dates import fractional_days
from mercato.operators.forests import Forest, fit_trees, sparse
from mercato.operators.neighbors import knn
from mercato.operators.ranking import rank_counts
from mercato.operators.sampling import hash_split
from mercato.session import reliable_checkpoint
from mercato.sources.tables import Marketplace
from mercato.sources.versions import Versions, content_key

KEY = ["order_id", "order_item_id"]
NUMERIC_FEATURES = [
    "freight_value", "price", "product_weight_g", "product_volume", "zip_distance",
    "time_to_carrier", "purchase_month", "purchase_dayofweek",
]
CATEGORICAL_FEATURES = ["customer_state", "product_category_name"]
TARGET = "actual_delivery_time"
MODELS = ["linear", "forest", "knn"]

#: Approximate neighbour searches skip what could be nearer by less than this share.
APPROXIMATE_SLACK = 0.25

#: Items in a tree's bag at most. The trees are deep, so they grow with their rows.
MAX_FOREST_ROWS = 30_000


def delivery_base(m: Marketplace) -> DataFrame:
    """One row per sold item with order times, locations, price, freight and product size."""
    orders = m.orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    rows = (
        orders.join(m.customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id")
        .join(m.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
              "order_id")
        .join(m.products.select("product_id", "product_category_name", "product_weight_g",
                                "product_length_cm", "product_height_cm", "product_width_cm"), "product_id")
        .join(m.sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id", "left")
    )
    return rows.select(
        *KEY, "order_status", "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "customer_state",
        "customer_zip_code_prefix", "seller_state", "seller_zip_code_prefix", "price", "freight_value",
        "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    )


def _labelled(m: Marketplace) -> DataFrame:
    return _with_days(delivery_base(m).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()
    ))


def _with_days(items: DataFrame) -> DataFrame:
    purchase = F.col("order_purchase_timestamp")
    return items.withColumns({
        "actual_delivery_time": fractional_days(F.col("order_delivered_customer_date"), purchase),
        "estimated_delivery_time": fractional_days(F.col("order_estimated_delivery_date"), purchase),
        "time_to_carrier": fractional_days(F.col("order_delivered_carrier_date"), purchase),
        "is_delayed": F.when(
            F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), 1
        ).otherwise(0),
    })


def delivery_labels(m: Marketplace) -> DataFrame:
    """Per delivered item: fractional delivery, estimate and carrier days and a delay flag."""
    return _labelled(m).select(
        *KEY, "actual_delivery_time", "estimated_delivery_time", "time_to_carrier", "is_delayed"
    )


def _finite(c: Column) -> Column:
    return F.when(~(F.isnan(c) | (F.abs(c) == float("inf"))), c)


def delivery_features(m: Marketplace) -> DataFrame:
    """Calendar, shipment and product features with the delivery target."""
    return _features_of(_labelled(m))


def _features_of(items: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    dow = F.weekday(ts)
    weight = F.col("product_weight_g")
    per_weight = F.col("price").cast("double") / F.when(weight == 0, F.lit(0.1)).otherwise(weight.cast("double"))
    volume = (
        F.col("product_length_cm").cast("bigint") * F.col("product_height_cm").cast("bigint")
        * F.col("product_width_cm").cast("bigint")
    )
    return items.select(
        *KEY,
        F.hour(ts).alias("purchase_hour"),
        F.dayofmonth(ts).alias("purchase_day"),
        F.month(ts).alias("purchase_month"),
        F.year(ts).alias("purchase_year"),
        dow.alias("purchase_dayofweek"),
        F.when(dow >= 5, 1).otherwise(0).alias("purchase_weekend"),
        F.abs(F.col("customer_zip_code_prefix") - F.col("seller_zip_code_prefix")).alias("zip_distance"),
        volume.alias("product_volume"),
        _finite(per_weight).alias("price_per_weight"),
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        "product_weight_g",
        _finite(F.col("time_to_carrier")).alias("time_to_carrier"),
        _finite(F.col("estimated_delivery_time")).alias("estimated_delivery_time"),
        "is_delayed",
        _finite(F.col("actual_delivery_time")).alias("actual_delivery_time"),
        "customer_state",
        "product_category_name",
    )


def split_orders(features: DataFrame, test: float = 0.2, seed: str = "42") -> DataFrame:
    """``features`` with a ``split`` column; whole orders go to one side."""
    return features.join(hash_split(features, "order_id", test, seed), "order_id")


@dataclass
class Encoding:
    """Fitted encoding: per numeric feature (median, mean, scale); per
    categorical feature the sorted training values (slot = position)."""

    numeric: dict[str, tuple[float, float, float]]
    categories: dict[str, list[str]]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.categories.values())

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for f, values in self.categories.items():
            names += [f"{f}={v}" for v in values]
        return names

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, "numeric", None, med, mean, scale, None) for f, (med, mean, scale) in self.numeric.items()]
        rows += [(f, "categorical", v, None, None, None, i)
                 for f, values in self.categories.items() for i, v in enumerate(values)]
        schema = "feature string, kind string, value string, median double, mean double, scale double, slot int"
        return spark.createDataFrame(rows, schema)

    def encode(self, df: DataFrame) -> Column:
        """One ``array<double>``: standardised numerics, then one-hot blocks."""
        parts = []
        for f, (med, mean, scale) in self.numeric.items():
            v = F.coalesce(F.col(f).cast("double"), F.lit(med))
            parts.append(F.array((v - F.lit(mean)) / F.lit(scale)))
        for f, values in self.categories.items():
            if not values:
                continue
            slot_of = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
            slot = slot_of[F.coalesce(F.col(f), F.lit("missing"))]
            zeros = lambda n: F.array_repeat(F.lit(0.0), n)
            flags = F.concat(zeros(slot), F.array(F.lit(1.0)), zeros(F.lit(len(values) - 1) - slot))
            parts.append(F.coalesce(flags, zeros(F.lit(len(values)))))  # a value unseen in training has no slot
        return F.concat(*parts)


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Median of each numeric column (0 if it has no value), from ranks over all tasks."""
    value = F.col("_pair.value")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_pair"))
    ranked = rank_counts(pairs.where(value.isNotNull()).select("_pair.column", "_pair.value"), ["column"], "value")
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    holds = lambda at: (F.col("_less") <= at) & (at < F.col("_n") - F.col("_greater"))
    middle = ranked.where(holds(low) | holds(high)).groupBy("column").agg(F.avg("value").alias("median"))
    return {c: 0.0 for c in columns} | {r["column"]: r["median"] for r in middle.collect()}


def fit_encoding(train: DataFrame) -> Encoding:
    """Medians, then mean and population standard deviation after filling, on training rows."""
    medians = exact_medians(train, NUMERIC_FEATURES)
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(medians[f])) for f in NUMERIC_FEATURES]
    stats_row = train.agg(
        *[F.avg(c).alias(f"m_{f}") for c, f in zip(filled, NUMERIC_FEATURES)],
        *[F.stddev_pop(c).alias(f"s_{f}") for c, f in zip(filled, NUMERIC_FEATURES)],
    ).first()
    numeric = {}
    for f in NUMERIC_FEATURES:
        sd = stats_row[f"s_{f}"] or 0.0
        numeric[f] = (medians[f], float(stats_row[f"m_{f}"] or 0.0), float(sd) if sd > 0 else 1.0)
    categories = {}
    for f in CATEGORICAL_FEATURES:
        # Distinct values of one categorical column: bounded by its domain.
        values = train.select(F.coalesce(F.col(f), F.lit("missing")).alias("v")).distinct()
        categories[f] = sorted(r["v"] for r in values.collect())
    return Encoding(numeric, categories)


@dataclass
class Prepared:
    encoding: Encoding
    train: DataFrame   # KEY, features array<double>, target
    test: DataFrame    # KEY, features array<double>, target


def split_features(m: Marketplace, test: float = 0.2, seed: str = "42") -> DataFrame:
    """Features of all items with a target, with their ``split``; stored once for fitting and testing."""
    return m.shared(f"delivery_features_{test}_{seed}", lambda: reliable_checkpoint(
        split_orders(delivery_features(m), test, seed).where(F.col(TARGET).isNotNull())))


def prepare(m: Marketplace, test: float = 0.2, seed: str = "42") -> Prepared:
    """Features, order split, encoding fitted on training rows, encoded rows of both sides."""
    feats = split_features(m, test, seed)
    train_raw = feats.where(F.col("split") == "train")
    enc = fit_encoding(train_raw)
    encoded = feats.select(*KEY, "split", enc.encode(feats).alias("features"), F.col(TARGET).alias("target"))
    train = encoded.where(F.col("split") == "train").drop("split")
    test_rows = encoded.where(F.col("split") == "test").drop("split")
    return Prepared(enc, train, test_rows)


def delivery_feature_encoding(m: Marketplace) -> DataFrame:
    """Fitted encoding parameters, one row per numeric feature and per category slot."""
    feats = split_orders(delivery_features(m)).where(F.col(TARGET).isNotNull())
    return fit_encoding(feats.where(F.col("split") == "train")).to_frame(m.spark)


_GRAM = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", T.DoubleType())])


def _gram_parts(p: int):
    """Per partition: flattened [X'X | X'y | y'y] with a leading 1 column for the intercept."""

    def run(batches):
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"].to_numpy())])
            y = pdf["target"].to_numpy(dtype=np.float64)
            xtx += x.T @ x
            xty += x.T @ y
        flat = np.concatenate([xtx.ravel(), xty])
        yield pd.DataFrame({"i": np.arange(len(flat), dtype=np.int32), "v": flat})

    return run


def fit_least_squares(train: DataFrame, width: int) -> np.ndarray:
    """Minimum-norm least squares with intercept.

    Spark sums X'X and X'y per partition and across partitions (p² numbers,
    p = features + 1); the small p x p system is solved on the driver with a
    pseudo-inverse, which is unique even where one-hot blocks are collinear.
    """
    p = width + 1
    parts = train.select("features", "target").mapInPandas(_gram_parts(p), schema=_GRAM)
    # p x p + p sums reach the driver, whatever the number of rows.
    sums = {r["i"]: r["v"] for r in parts.groupBy("i").agg(F.sum("v").alias("v")).collect()}
    flat = np.array([sums.get(i, 0.0) for i in range(p * p + p)])
    xtx, xty = flat[: p * p].reshape(p, p), flat[p * p:]
    vals, vecs = np.linalg.eigh(xtx)
    keep = vals > vals.max() * 1e-10
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    return inv @ xty


def predict_linear(rows: DataFrame, coef: np.ndarray) -> Column:
    w = F.array(*[F.lit(float(c)) for c in coef[1:]])
    dot = F.aggregate(F.zip_with("features", w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    return dot + F.lit(float(coef[0]))


def linear_predictions(prep: Prepared) -> DataFrame:
    coef = fit_least_squares(prep.train, prep.encoding.width)
    return prep.test.select(*KEY, F.col("target").alias("actual"), predict_linear(prep.test, coef).alias("predicted"))


def linear_delivery_model(m: Marketplace) -> DataFrame:
    """Least-squares predictions of delivery days for the test items."""
    return linear_predictions(prepare(m))


def fit_forest(train: DataFrame, num_trees: int = 300, max_depth: int = 25, seed: int = 42, max_rows: int = MAX_FOREST_ROWS) -> Forest:
    """Random forest of delivery days.

    Each tree has a bag of its own, drawn from all training items: as many as
    there are, or about ``max_rows`` where there are more.
    """
    slots, amounts = sparse(F.col("features"))
    width = train.select(F.size("features")).first()[0]
    return fit_trees(train.select(*KEY, slots, amounts, F.array("target").alias("outputs")), KEY, width, num_trees, max_depth, seed, max_rows)


def forest_predictions(prep: Prepared) -> DataFrame:
    return _by_forest(prep.test, fit_forest(prep.train))


def predict_forest(model: Forest) -> Column:
    return F.get(model.predict(*sparse(F.col("features"))), 0)


def _by_forest(test: DataFrame, model: Forest) -> DataFrame:
    return test.select(*KEY, F.col("target").alias("actual"), predict_forest(model).alias("predicted"))


def forest_delivery_model(m: Marketplace, models: str | None = None) -> DataFrame:
    """Random-forest predictions (300 trees, depth 25, sqrt features, seed 42), by the forest kept in ``models`` if given."""
    if models is None:
        return forest_predictions(prepare(m))
    folder = kept_models(m, models)
    features = held_out_features(m)
    test = features.select(*KEY, saved_encoding(m.spark, f"{folder}/encoding").encode(features).alias("features"), F.col(TARGET).alias("target"))
    return _by_forest(test, Forest.load(m.spark, f"{folder}/forest"))


def knn_predictions(prep: Prepared, k: int = 10, approximate: bool = False) -> DataFrame:
    query = prep.test.select(*KEY, "features")
    pred = knn(prep.train, query, k, APPROXIMATE_SLACK if approximate else 0.0)
    return prep.test.select(*KEY, F.col("target").alias("actual")).join(pred, KEY)


def knn_delivery_estimate(m: Marketplace) -> DataFrame:
    """Exact distance-weighted 10-nearest-neighbour estimate for each test item."""
    return knn_predictions(prepare(m))


def approx_knn_delivery_estimate(m: Marketplace) -> DataFrame:
    """Approximate 10-nearest-neighbour estimate from a search that leaves out small gains."""
    return knn_predictions(prepare(m), approximate=True)


def regression_metrics_of(preds: dict[str, DataFrame]) -> DataFrame:
    """MAE, RMSE and R² per model from ``actual, predicted`` rows."""
    out = None
    for name, df in preds.items():
        mean = df.agg(F.avg("actual"))
        err = F.col("actual") - F.col("predicted")
        one = df.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.sum(err * err).alias("_sse"),
            F.sum((F.col("actual") - mean.scalar()) ** 2).alias("_sst"),
        ).select(
            F.lit(name).alias("model"), "test_rows", "mae", "rmse",
            (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def held_out_features(m: Marketplace) -> DataFrame:
    """Features and target of the items of test orders."""
    return split_features(m).where(F.col("split") == "test")


def all_predictions(m: Marketplace, models: str | None = None) -> dict[str, DataFrame]:
    """Test predictions of each model, by those kept in ``models`` if given."""
    if models is None:
        prep = prepare(m)
        return {"linear": linear_predictions(prep), "forest": forest_predictions(prep), "knn": knn_predictions(prep)}
    features = held_out_features(m)
    scored = reliable_checkpoint(features.select(*KEY, F.col(TARGET).alias("actual")).join(
        score_items(features, kept_models(m, models)), KEY))
    return {name: scored.select(*KEY, "actual", F.col(f"predicted_{name}").alias("predicted")) for name in MODELS}


def regression_metrics(m: Marketplace, models: str | None = None) -> DataFrame:
    """Test MAE, RMSE and R² of the linear, forest and knn models."""
    return regression_metrics_of({k: v.cache() for k, v in all_predictions(m, models).items()})


def compare_regressors_of(metrics: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(n) for n in MODELS])
    a = metrics.select(F.col("model").alias("model_a"), F.col("r2").alias("_ra"), F.explode(names).alias("model_b"))
    b = metrics.select(F.col("model").alias("model_b"), F.col("r2").alias("_rb"))
    # One row per model on each side.
    return a.where(F.col("model_a") != F.col("model_b")).join(b, "model_b").select(
        "model_a", "model_b", ((F.col("_rb") - F.col("_ra")) * 100).alias("r2_gain_points")
    )


def compare_regressors(m: Marketplace, models: str | None = None) -> DataFrame:
    """R² differences between each ordered pair of models, in points."""
    return compare_regressors_of(regression_metrics(m, models))


def grid_counts(preds: dict[str, DataFrame], lo: int = 0, hi: int = 40) -> DataFrame:
    out = None
    for name, df in preds.items():
        a, p = F.floor("actual").cast("int"), F.floor("predicted").cast("int")
        inside = (F.col("actual") >= lo) & (F.col("actual") < hi) & (F.col("predicted") >= lo) & (
            F.col("predicted") < hi)
        one = df.where(inside).groupBy(a.alias("actual_bin"), p.alias("predicted_bin")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("model"), "actual_bin", "predicted_bin", "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def actual_vs_predicted_grid(m: Marketplace, models: str | None = None) -> DataFrame:
    """Counts of test items on a 1-day grid of actual against predicted days, per model."""
    return grid_counts({k: v.cache() for k, v in all_predictions(m, models).items()})


def save_models(m: Marketplace, folder: str) -> None:
    """Fit all three regressors on training orders and write them to ``folder``.

    These are the encoding, the least-squares coefficients, the forest and
    the neighbours' rows.
    """
    prep = prepare(m)
    prep.encoding.to_frame(m.spark).write.parquet(f"{folder}/encoding")
    prep.train.write.parquet(f"{folder}/neighbors")
    train = m.spark.read.parquet(f"{folder}/neighbors")  # encoded once for all three
    coef = fit_least_squares(train, prep.encoding.width)
    m.spark.createDataFrame([(i, float(c)) for i, c in enumerate(coef)], "i int, coef double").write.parquet(f"{folder}/linear")
    fit_forest(train).save(f"{folder}/forest")


def kept_models(m: Marketplace, models: str) -> str:
    """Folder of the regressors of the present tables under ``models``; they are only fitted if the tables have changed."""
    versions = Versions(m.spark, f"{models}/regressors")
    key = content_key(m.raw("shop_orders"), m.raw("order_items"), m.customers, m.sellers, m.products)
    return versions.current(key) or versions.add(lambda folder: save_models(m, folder), key)


def train_delivery_time(m: Marketplace, models: str | None = None) -> DataFrame:
    """Fit all three regressors on training orders and report hold-out error.

    With ``models`` they are kept there for the other queries, see :func:`kept_models`.
    """
    return regression_metrics(m, models)


def saved_encoding(spark: SparkSession, path: str) -> Encoding:
    """The encoding stored by :func:`train_delivery_time`."""
    rows = spark.read.parquet(path).collect()  # one row per numeric feature and category
    numeric = {r["feature"]: (r["median"], r["mean"], r["scale"]) for r in rows if r["kind"] == "numeric"}
    slots = sorted((r["slot"], r["feature"], r["value"]) for r in rows if r["kind"] == "categorical")
    return Encoding({f: numeric[f] for f in NUMERIC_FEATURES},
                    {f: [value for _, feature, value in slots if feature == f] for f in CATEGORICAL_FEATURES})


def predict_delivery_time(m: Marketplace, models: str, approximate: bool = False) -> DataFrame:
    """Delivery days of every item still on its way, by each model kept in ``models``.

    See :func:`score_items`; ``estimated_delivery_time`` is what the customer was promised.
    """
    on_its_way = (F.col("order_status") == "shipped") & F.col("order_delivered_customer_date").isNull()
    features = _features_of(_with_days(delivery_base(m).where(on_its_way)))
    scored = score_items(features, kept_models(m, models), approximate)
    return features.select(*KEY, "estimated_delivery_time").join(scored, KEY)


def score_items(features: DataFrame, model_dir: str, approximate: bool = False) -> DataFrame:
    """Delivery days by each model stored in ``model_dir``; nothing is fitted.

    ``features`` has the columns of :func:`delivery_features`; the target is
    not read. ``approximate`` searches the neighbours less thoroughly, for large
    tables. Returns ``order_id, order_item_id, predicted_linear,
    predicted_forest, predicted_knn``.
    """
    spark = features.sparkSession
    rows = features.select(*KEY, saved_encoding(spark, f"{model_dir}/encoding").encode(features).alias("features"))
    weights = spark.read.parquet(f"{model_dir}/linear").orderBy("i").collect()  # one row per encoded feature
    coef = np.array([r["coef"] for r in weights])
    scored = rows.select(*KEY, predict_linear(rows, coef).alias("predicted_linear"),
                         predict_forest(Forest.load(spark, f"{model_dir}/forest")).alias("predicted_forest"))
    near = knn(spark.read.parquet(f"{model_dir}/neighbors"), rows, 10, APPROXIMATE_SLACK if approximate else 0.0)
    return scored.join(near.select(*KEY, F.col("predicted").alias("predicted_knn")), KEY)


# Reference SQL (DuckDB dialect).

DELIVERY_BASE_SQL = """
SELECT o.order_id, i.order_item_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_carrier_date,
  o.order_delivered_customer_date, o.order_estimated_delivery_date, c.customer_state, c.customer_zip_code_prefix,
  s.seller_state, s.seller_zip_code_prefix, i.price, i.freight_value, p.product_category_name, p.product_weight_g,
  p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
"""

_FRAC = "(epoch_us({a}) - epoch_us({b})) / 86400e6"

DELIVERY_LABELS_SQL = f"""
SELECT order_id, order_item_id,
  {_FRAC.format(a='order_delivered_customer_date', b='order_purchase_timestamp')} AS actual_delivery_time,
  {_FRAC.format(a='order_estimated_delivery_date', b='order_purchase_timestamp')} AS estimated_delivery_time,
  {_FRAC.format(a='order_delivered_carrier_date', b='order_purchase_timestamp')} AS time_to_carrier,
  CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delayed
FROM ({DELIVERY_BASE_SQL})
WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
"""

DELIVERY_FEATURES_SQL = f"""
SELECT b.order_id, b.order_item_id,
  CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
  CAST(day(order_purchase_timestamp) AS INTEGER) AS purchase_day,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
  CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek,
  CASE WHEN isodow(order_purchase_timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS purchase_weekend,
  CAST(abs(customer_zip_code_prefix - seller_zip_code_prefix) AS INTEGER) AS zip_distance,
  CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS product_volume,
  CAST(price AS DOUBLE) / CASE WHEN product_weight_g = 0 THEN 0.1 ELSE product_weight_g END AS price_per_weight,
  CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value, product_weight_g,
  l.time_to_carrier, l.estimated_delivery_time, l.is_delayed, l.actual_delivery_time,
  customer_state, product_category_name
FROM ({DELIVERY_BASE_SQL}) b JOIN ({DELIVERY_LABELS_SQL}) l
  ON l.order_id = b.order_id AND l.order_item_id = b.order_item_id
"""

_TRAIN_ROWS = f"""
  SELECT f.* FROM ({DELIVERY_FEATURES_SQL}) f
  JOIN (
    SELECT order_id, ROW_NUMBER() OVER (ORDER BY md5(order_id || '42'), order_id) AS rn, COUNT(*) OVER () AS m
    FROM (SELECT DISTINCT order_id FROM ({DELIVERY_FEATURES_SQL}))
  ) r USING (order_id)
  WHERE r.rn > FLOOR(0.2 * r.m)
"""


def _numeric_encoding_sql(col: str) -> str:
    return f"""
  SELECT '{col}' AS feature, 'numeric' AS kind, CAST(NULL AS VARCHAR) AS value, med AS median,
    AVG(COALESCE(CAST({col} AS DOUBLE), med)) AS mean,
    CASE WHEN STDDEV_POP(COALESCE(CAST({col} AS DOUBLE), med)) > 0
      THEN STDDEV_POP(COALESCE(CAST({col} AS DOUBLE), med)) ELSE 1.0 END AS scale,
    CAST(NULL AS INTEGER) AS slot
  FROM t, (SELECT MEDIAN(CAST({col} AS DOUBLE)) AS med FROM t) mm GROUP BY med
"""


def _categorical_encoding_sql(col: str) -> str:
    return f"""
  SELECT '{col}' AS feature, 'categorical' AS kind, v AS value, CAST(NULL AS DOUBLE) AS median,
    CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS scale,
    CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT COALESCE({col}, 'missing') AS v FROM t)
"""


DELIVERY_FEATURE_ENCODING_SQL = (
    f"WITH t AS ({_TRAIN_ROWS})\n"
    + "\nUNION ALL\n".join(
        [_numeric_encoding_sql(c) for c in NUMERIC_FEATURES] + [_categorical_encoding_sql(c) for c in CATEGORICAL_FEATURES]
    )
)
