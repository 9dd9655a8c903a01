"""Customer segments, demand forecast and cancellation risk.

All three are built from Spark aggregations; the cancellation model uses
Spark ML's distributed logistic regression. Nothing is collected except a
handful of global thresholds (three quartiles per measure).
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.plans.kpis import is_cancelled, is_done, money_sum
from ridelake.plans.models import with_order_date



# --- customer segments -----------------------------------------------------------


def customer_features(fact: DataFrame) -> DataFrame:
    """Per customer phone: requests, completions, cancel rate, spend, services,
    active days and days since the last request (to the end of the data)."""
    phone = F.col("customer_phone_number")
    rows = with_order_date(fact.where(phone.isNotNull() & (phone != "")))
    per = rows.groupBy("customer_phone_number").agg(
        F.count_distinct("order_id").alias("requests"),
        F.count_distinct(F.when(is_done(), F.col("order_id"))).alias("completed_trips"),
        F.count_distinct(F.when(is_cancelled(), F.col("order_id"))).alias("cancelled_orders"),
        money_sum(F.when(is_done(), F.col("gmv_raw"))).alias("completed_gmv"),
        F.count_distinct("service_name").alias("services"),
        F.count_distinct(F.when(is_done(), F.col("order_date"))).alias("active_days"),
        F.max("order_date").alias("last_order_date"),
    )
    # the end of the data is one scalar, read once
    end = F.lit(rows.agg(F.max("order_date")).first()[0])
    return per.select(
        "customer_phone_number",
        F.col("requests").cast("long").alias("requests"),
        F.col("completed_trips").cast("long").alias("completed_trips"),
        (F.col("cancelled_orders") / F.col("requests")).alias("cancel_rate"),
        "completed_gmv",
        F.col("services").cast("long").alias("services"),
        F.col("active_days").cast("long").alias("active_days"),
        F.datediff(end, F.col("last_order_date")).alias("recency_days"),
    )


def _quartile_score(c, cuts, higher_is_better=True):
    q1, q2, q3 = cuts
    score = F.when(c <= q1, 1).when(c <= q2, 2).when(c <= q3, 3).otherwise(4)
    return score if higher_is_better else (5 - score)


def customer_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores (1-4, by quartiles over customers)
    and a segment name per customer.

    Segments: ``cancel_prone`` (half or more of at least two requests
    cancelled), ``champion`` (recent, frequent and high-spending), ``loyal``
    (frequent), ``at_risk`` (used to order, not lately), ``new`` (one active
    day, recent) and ``occasional`` (the rest).
    """
    feats = customer_features(fact)
    cuts = feats.agg(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75], 10_000).alias("r"),
        F.percentile_approx("active_days", [0.25, 0.5, 0.75], 10_000).alias("f"),
        F.percentile_approx(F.col("completed_gmv").cast("double"), [0.25, 0.5, 0.75], 10_000).alias("m"),
    ).first()
    r_cuts = cuts["r"] or [0, 0, 0]
    f_cuts = cuts["f"] or [0, 0, 0]
    m_cuts = cuts["m"] or [0.0, 0.0, 0.0]
    scored = (
        feats.withColumn("r_score", _quartile_score(F.col("recency_days"), r_cuts, higher_is_better=False))
        .withColumn("f_score", _quartile_score(F.col("active_days"), f_cuts))
        .withColumn("m_score", _quartile_score(F.col("completed_gmv").cast("double"), m_cuts))
    )
    segment = (
        F.when((F.col("requests") >= 2) & (F.col("cancel_rate") >= 0.5), "cancel_prone")
        .when((F.col("r_score") >= 3) & (F.col("f_score") >= 3) & (F.col("m_score") >= 3), "champion")
        .when(F.col("f_score") >= 3, "loyal")
        .when((F.col("r_score") <= 2) & (F.col("f_score") >= 2), "at_risk")
        .when((F.col("active_days") <= 1) & (F.col("r_score") >= 3), "new")
        .otherwise("occasional")
    )
    return scored.withColumn("segment", segment).select(
        "customer_phone_number",
        "requests",
        "completed_trips",
        "cancel_rate",
        "completed_gmv",
        "services",
        "active_days",
        "recency_days",
        F.col("r_score").cast("int"),
        F.col("f_score").cast("int"),
        F.col("m_score").cast("int"),
        "segment",
    )


# --- demand forecast ------------------------------------------------------------------


def hourly_requests(orders: DataFrame) -> DataFrame:
    """Requests (distinct order numbers) per date, hour and service, with every
    hour of every date between the first and last date present (0 if none).

    ``orders`` carries ``order_id``, ``service_name`` and ``created_at``.
    """
    rows = orders.where(F.col("created_at").isNotNull()).select(
        "order_id", "service_name", F.to_date("created_at").alias("date"), F.hour("created_at").alias("hour")
    )
    counts = rows.groupBy("date", "hour", "service_name").agg(F.count_distinct("order_id").alias("requests"))
    span = rows.groupBy("service_name").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    everywhere = Window.partitionBy()
    span = span.select(
        "service_name", F.min("_lo").over(everywhere).alias("_lo"), F.max("_hi").over(everywhere).alias("_hi")
    )
    grid = span.select(
        "service_name",
        F.explode(F.sequence("_lo", "_hi")).alias("date"),
    ).select("service_name", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["date", "hour", "service_name"], "left").select(
        "date", "hour", "service_name", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )


def demand_forecast(
    orders: DataFrame, horizon_days: int = 7, half_life_weeks: float = 4.0, until: date | None = None, history_weeks: int = 104
) -> DataFrame:
    """Requests per hour and service for the ``horizon_days`` after the history.

    Seasonal-average model: the forecast for a future hour is the weighted mean
    of the requests in the same weekday and hour over the whole history (hours
    without requests count as 0). A week's weight halves every
    ``half_life_weeks`` weeks of age, and weeks older than ``history_weeks`` have none.
    Requests after ``until`` are taken for mistyped dates and left out.
    """
    day = F.to_date("created_at")
    if until is not None:
        orders = orders.where(day <= F.lit(until))
    # the last day of the history is one scalar, read once
    end = orders.agg(F.max(day)).first()[0]
    if end is not None:
        orders = orders.where(day > F.date_sub(F.lit(end), 7 * history_weeks))
    hourly = hourly_requests(orders)
    if end is None:  # no history: an empty forecast with the same columns
        return hourly.where(F.lit(False)).select(
            F.col("date").alias("forecast_date"), F.col("hour").cast("int"), "service_name",
            F.col("requests").cast("double").alias("forecast_requests"),
        )
    age = F.floor(F.datediff(F.lit(end), "date") / 7)
    weighted = hourly.withColumn("_weight", F.pow(F.lit(0.5), age / half_life_weeks))
    profile = weighted.groupBy("service_name", F.dayofweek("date").alias("_dow"), "hour").agg(
        (F.sum(F.col("requests") * F.col("_weight")) / F.sum("_weight")).alias("forecast_requests")
    )
    horizon = F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days))
    future = profile.select("*", F.explode(horizon).alias("forecast_date")).where(
        F.dayofweek("forecast_date") == F.col("_dow")
    )
    return future.select(
        "forecast_date", F.col("hour").cast("int").alias("hour"), "service_name", "forecast_requests"
    )


# --- cancellation risk -----------------------------------------------------------------

RISK_FEATURES = ("service_name", "platform", "payment_method")


def cancel_risk_training_rows(fact: DataFrame) -> DataFrame:
    """Every order with the model's inputs: service, request hour, booking
    platform and payment method (missing and blank values are categories of their
    own; 24 stands for a missing hour). The label of an order still in process is
    NULL."""
    def category(c: str):
        v = F.col(c)
        return F.when(v.isNull(), F.lit("(none)")).when(v == "", F.lit("(blank)")).otherwise(v).alias(c)

    return fact.select(
        "order_id",
        "created_at",
        category("service_name"),
        F.coalesce(F.hour("created_at"), F.lit(24)).alias("hour"),
        category("platform"),
        category("payment_method"),
        F.when(F.col("status") != "IN_PROCESS", is_cancelled().cast("double")).alias("label"),
    )


def cancel_risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in RISK_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in RISK_FEATURES] + ["hour"],
        outputCols=[f"{c}_vec" for c in RISK_FEATURES] + ["hour_vec"],
        handleInvalid="keep",
        dropLast=False,
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in RISK_FEATURES] + ["hour_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def cancel_risk_model(fact: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Cancellation probability of every order from a logistic regression
    trained on the earlier ``train_share`` of orders by request time, as far as
    their outcome is known.

    Where those all ended the same way, every order gets their rate, and NULL where
    there are none. Returns each order's inputs (hour NULL if unknown), ``cancel_probability``,
    its actual outcome (NULL while in process) and whether it was trained on.
    """
    # the model makes several passes over its input: cut the lineage once,
    # into the cluster's checkpoint folder
    rows = cancel_risk_training_rows(fact).withColumn("_t", F.unix_seconds("created_at")).checkpoint(eager=True)
    cutoff = rows.agg(F.percentile_approx("_t", train_share, 10_000)).first()[0]
    rows = rows.withColumn("in_training", F.coalesce((F.col("_t") <= F.lit(cutoff)) & F.col("label").isNotNull(), F.lit(False)))
    known = rows.where(F.col("in_training"))
    rate = known.agg(F.avg("label")).first()[0]
    if rate in (None, 0.0, 1.0):
        scored, probability = rows, F.lit(rate).cast("double")
    else:
        scored, probability = cancel_risk_pipeline().fit(known).transform(rows), vector_to_array("probability")[1]
    return scored.select(
        "order_id",
        "service_name",
        F.when(F.col("hour") < 24, F.col("hour").cast("int")).alias("hour"),
        "platform",
        "payment_method",
        probability.alias("cancel_probability"),
        F.col("label").cast("boolean").alias("cancelled"),
        "in_training",
    )
