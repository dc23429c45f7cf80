"""Learned models on the shop data, trained and applied with Spark ML:
delivery-time prediction, low-review risk from order facts, low-review
detection from comment text, and recency/frequency/spend buyer segments.

Features are built with DataFrame expressions and the models are Spark ML
estimators, so training is distributed (tree and gradient statistics are
aggregated across tasks) and scoring is a narrow map over the data.
Held-out rows are chosen by the last hex digit of an id: ids ending in
'c', 'd', 'e' or 'f' (a quarter of them) are scored, the rest train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF, IDF, NGram, OneHotEncoder, RegexTokenizer, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.labels import elapsed_days
from shopstar.functions.parse import parse_int
from shopstar.operators.dashboard import delivery_days, unique_customers
from shopstar.sources.store import materialized

HELD_OUT_SUFFIXES = ("c", "d", "e", "f")


def is_held_out(id_col: str) -> Column:
    return F.substring(F.col(id_col), -1, 1).isin(*HELD_OUT_SUFFIXES)


# ----------------------------------------------------------- delivery days


def order_purchase_features(
    distinct_orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Per order, only what is known at purchase: calendar parts of the
    purchase time, the customer's state, and totals over its lines (items,
    price, freight, weight, sellers, the sellers' states, and the lead time
    from purchase to the lines' shipping limit, which the seller commits to
    when the order is placed)."""
    prod = products.select("product_id", "product_weight_g").distinct()
    sell = sellers.select("seller_id", "seller_state")
    bought = distinct_orders.select("order_id", F.col("order_purchase_ts").alias("_bought"))
    lead = elapsed_days(F.col("shipping_limit_ts"), F.col("_bought"))
    lines = (
        items.join(bought, "order_id")
        .join(prod, "product_id", "left")
        .join(sell, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.max(lead).alias("max_ship_lead"),
            F.min(lead).alias("min_ship_lead"),
            F.count(F.lit(1)).alias("n_items"),
            F.sum("price").alias("total_price"),
            F.sum("freight_value").alias("total_freight"),
            F.sum("product_weight_g").alias("total_weight"),
            F.count_distinct("seller_id").alias("n_sellers"),
            F.max("seller_state").alias("seller_state"),
        )
    )
    cust = unique_customers(customers).select("customer_id", "customer_state")
    ts = F.col("order_purchase_ts")
    return (
        distinct_orders.join(cust, "customer_id", "left")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "order_purchase_ts",
            "order_delivered_customer_ts",
            F.month(ts).cast("double").alias("purchase_month"),
            F.dayofweek(ts).cast("double").alias("purchase_dow"),
            F.hour(ts).cast("double").alias("purchase_hour"),
            F.coalesce(F.col("customer_state"), F.lit("?")).alias("customer_state"),
            F.coalesce(F.col("seller_state"), F.lit("?")).alias("seller_state"),
            F.when(F.col("customer_state") == F.col("seller_state"), 1.0).otherwise(0.0).alias("same_state"),
            F.coalesce(F.col("n_items"), F.lit(0)).cast("double").alias("n_items"),
            F.coalesce(F.col("total_price"), F.lit(0.0)).alias("total_price"),
            F.coalesce(F.col("total_freight"), F.lit(0.0)).alias("total_freight"),
            F.coalesce(F.col("total_weight"), F.lit(0)).cast("double").alias("total_weight"),
            F.coalesce(F.col("n_sellers"), F.lit(0)).cast("double").alias("n_sellers"),
            F.coalesce(F.col("max_ship_lead"), F.lit(-1.0)).alias("max_ship_lead"),
            F.coalesce(F.col("min_ship_lead"), F.lit(-1.0)).alias("min_ship_lead"),
        )
    )


def delivery_days_model(
    distinct_orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    seed: int = 7,
) -> DataFrame:
    """Predict delivery days of held-out orders from purchase-time facts.

    The model learns the time from the latest shipping limit of the order's
    lines to delivery, and the prediction adds back the purchase-to-limit
    lead time. Anchoring on the shipping limit keeps predictions sensible when
    a purchase time carries a wrong year, which would otherwise dominate the
    error. A gradient-boosted tree regressor with absolute loss targets the
    conditional median, the best predictor under mean absolute error.
    """
    feats = order_purchase_features(distinct_orders, items, customers, sellers, products)
    base = F.when(F.col("max_ship_lead") >= 0, F.col("max_ship_lead")).otherwise(F.lit(0.0))
    labelled = materialized(
        delivery_days(feats).where(F.col("days").isNotNull())
        .withColumn("base", base)
        .withColumn("label", F.col("days") - F.col("base")),
        "delivery-features",
    )
    numeric = ["purchase_month", "purchase_dow", "purchase_hour", "same_state", "n_items",
               "total_price", "total_freight", "total_weight", "n_sellers", "max_ship_lead", "min_ship_lead"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["cs_idx", "ss_idx"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["cs_idx", "ss_idx", *numeric], outputCol="features"),
        GBTRegressor(lossType="absolute", maxIter=60, maxDepth=5, stepSize=0.1, maxBins=64, seed=seed),
    ])
    train = labelled.where(~is_held_out("order_id"))
    test = labelled.where(is_held_out("order_id"))
    fitted = pipeline.fit(train)
    return fitted.transform(test).select(
        "order_id", (F.col("base") + F.col("prediction")).alias("predicted_days")
    )


# ------------------------------------------------------ low review (facts)


def order_review_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: status, delivery timing against the estimate and totals
    over its lines. No review score or text is used."""
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.count_distinct("seller_id").alias("n_sellers"),
    )
    delivered, estimated, bought = (
        F.col("order_delivered_customer_ts"), F.col("order_estimated_delivery_ts"), F.col("order_purchase_ts")
    )
    late_days = elapsed_days(delivered, estimated)
    return orders.distinct().join(lines, "order_id", "left").select(
        "order_id",
        F.lower(F.trim(F.col("order_status"))).alias("status"),
        F.coalesce(late_days, F.lit(0.0)).alias("days_late"),
        F.when(late_days > 0, 1.0).otherwise(0.0).alias("is_late"),
        F.when(delivered.isNull(), 1.0).otherwise(0.0).alias("not_delivered"),
        F.coalesce(elapsed_days(delivered, bought), F.lit(0.0)).alias("delivery_days"),
        F.coalesce(elapsed_days(estimated, bought), F.lit(0.0)).alias("promised_days"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("double").alias("n_items"),
        F.coalesce(F.col("total_price"), F.lit(0.0)).alias("total_price"),
        F.coalesce(F.col("total_freight"), F.lit(0.0)).alias("total_freight"),
        F.coalesce(F.col("n_sellers"), F.lit(0)).cast("double").alias("n_sellers"),
    )


def _positive_probability(scored: DataFrame) -> Column:
    """Probability of the positive class from a classifier's output vector."""
    return vector_to_array(F.col("probability"))[1]


def low_review_risk_model(reviews: DataFrame, orders: DataFrame, items: DataFrame, seed: int = 7) -> DataFrame:
    """Chance that a review scores 1 or 2, from the facts of its order, for
    held-out reviews: (review_id, order_id, p_low)."""
    examples = reviews.where(F.col("review_score").between(1, 5)).select(
        "review_id", "order_id", F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0).alias("label")
    ).distinct()
    data = examples.join(order_review_features(orders, items), "order_id", "left").fillna(
        {"status": "?", "days_late": 0.0, "is_late": 0.0, "not_delivered": 1.0, "delivery_days": 0.0,
         "promised_days": 0.0, "n_items": 0.0, "total_price": 0.0, "total_freight": 0.0, "n_sellers": 0.0}
    )
    data = materialized(data, "review-features")
    numeric = ["days_late", "is_late", "not_delivered", "delivery_days", "promised_days",
               "n_items", "total_price", "total_freight", "n_sellers"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="status", outputCol="status_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["status_idx"], outputCols=["status_vec"], handleInvalid="keep"),
        SQLTransformer(statement=(
            "SELECT *, LEAST(GREATEST(days_late, -30.0), 30.0) AS days_late_c, "
            "LN(1.0 + GREATEST(total_price, 0.0)) AS log_price FROM __THIS__")),
        VectorAssembler(inputCols=["status_vec", "days_late_c", "log_price", *numeric], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    train = data.where(~is_held_out("review_id"))
    test = data.where(is_held_out("review_id"))
    scored = pipeline.fit(train).transform(test)
    return scored.select("review_id", "order_id", _positive_probability(scored).alias("p_low"))


# --------------------------------------------------------- low review (text)

# Accented letters and their plain forms, folded before tokenising.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnaaaaaeeeeiiiiooooouuuucn"


def review_text(reviews: DataFrame) -> Column:
    """Lower-cased, accent-folded title and message."""
    text = F.concat_ws(" ", F.col("review_comment_title"), F.col("review_comment_message"))
    return F.translate(F.lower(text), ACCENTED, PLAIN)


def review_text_low_score_model(raw_reviews: DataFrame, seed: int = 7) -> DataFrame:
    """Tell low-score reviews (1 or 2) from their comment text; score held-out
    reviews that have text: (review_id, order_id, p_low).

    Words and word pairs are hashed into a fixed-width vector (no vocabulary
    is collected to the driver), weighted by IDF, and fed to a logistic
    regression.
    """
    msg = F.col("review_comment_message")
    examples = (
        raw_reviews.withColumn("review_score", parse_int("review_score"))
        .where(msg.isNotNull() & (F.length(F.trim(msg)) > 0) & F.col("review_score").between(1, 5))
        .select(
            "review_id", "order_id",
            review_text(raw_reviews).alias("text"),
            F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0).alias("label"),
        )
        .distinct()
    )
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", minTokenLength=2),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    train = examples.where(~is_held_out("review_id"))
    test = examples.where(is_held_out("review_id"))
    scored = pipeline.fit(train).transform(test)
    return scored.select("review_id", "order_id", _positive_probability(scored).alias("p_low"))


# ------------------------------------------------------------ RFM segments


def buyer_rfm_features(distinct_orders: DataFrame, customers: DataFrame, payment_rollup: DataFrame) -> DataFrame:
    """Per person: days since their last purchase (to the latest purchase in
    the data), distinct orders, and summed order payments (missing as 0)."""
    c = unique_customers(customers).select("customer_id", "customer_unique_id")
    o = distinct_orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_ts"
    )
    pay = payment_rollup.select("order_id", "payment_total")
    per_person = (
        o.join(c, "customer_id")
        .join(pay, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_ts").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(F.coalesce(F.col("payment_total"), F.lit(0.0))).alias("monetary"),
        )
    )
    reference = o.agg(F.max("order_purchase_ts").alias("_ref"))
    return per_person.crossJoin(reference).select(
        "customer_unique_id",
        elapsed_days(F.col("_ref"), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def buyer_rfm_segments(
    distinct_orders: DataFrame, customers: DataFrame, payment_rollup: DataFrame,
    k: int = 4, seed: int = 11,
) -> DataFrame:
    """Four segments of people by standardised recency, frequency and spend.

    Features are standardised with the population mean and standard
    deviation; k-means (Lloyd iterations with k-means|| seeding) runs with a
    zero tolerance until no centre moves, so every person's point is nearest
    to the mean of its own segment.
    """
    # Read for the statistics, the fit and the assignment.
    feats = materialized(buyer_rfm_features(distinct_orders, customers, payment_rollup), "rfm-features")
    names = ["recency_days", "frequency", "monetary"]
    stats = feats.agg(*[
        x for n in names for x in (F.avg(n).alias(f"_m_{n}"), F.stddev_pop(n).alias(f"_s_{n}"))
    ])
    z = feats.crossJoin(stats).select(
        "customer_unique_id", *names,
        *[
            F.when(F.col(f"_s_{n}") > 0, (F.col(n) - F.col(f"_m_{n}")) / F.col(f"_s_{n}"))
            .otherwise(F.lit(0.0)).alias(f"z_{n}")
            for n in names
        ],
    )
    assembled = VectorAssembler(inputCols=[f"z_{n}" for n in names], outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, initMode="k-means||").fit(assembled)
    return model.transform(assembled).select(
        "customer_unique_id", "recency_days", F.col("frequency").cast("long").alias("frequency"),
        "monetary", F.col("prediction").cast("int").alias("segment"),
    )
