"""Models learned from activity: which accounts are still in use, behavioural segments of
users, and a forecast of each installation's daily actions.

Features are built with DataFrame aggregations per user (one partial-aggregate pass over
the deduplicated log); models are Spark ML estimators, trained on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from ..functions.columns import ntz_literal, seconds_between
from ..sources.tables import FleetTables
from .accounts import latest_log_date
from .anomalies import daily_counts_filled

K = "installation_id"

# Features of a user's activity (log-scaled counts and recency, in days).
ACTIVITY_FEATURES = ["log_actions", "log_active_days", "days_inactive", "log_span_days",
                     "recent_share", "log_actions_90d", "has_activity"]

# Users with no activity get this many days of inactivity (longer than any log span).
NEVER_ACTIVE_DAYS = 3650.0


def user_activity_features(t: FleetTables) -> DataFrame:
    """One row per users row: ``installation_id, user_id, active`` and the features."""
    latest = latest_log_date(t)
    ref = ntz_literal(latest) if latest is not None else F.current_timestamp().cast("timestamp_ntz")
    log = t.distinct(t.log.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()))
    days_before_end = seconds_between("date", ref) / 86400.0
    per_user = log.groupBy(K, "user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.to_date("date")).alias("active_days"),
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.count(F.when(days_before_end <= 90, True)).alias("actions_90d"))
    users = t.users.select(K, F.col("id").alias("user_id"), "active")
    joined = users.join(per_user, [K, "user_id"], "left")
    has = F.col("actions").isNotNull()
    return joined.select(
        K, "user_id", "active",
        F.log1p(F.coalesce("actions", F.lit(0))).alias("log_actions"),
        F.log1p(F.coalesce("active_days", F.lit(0))).alias("log_active_days"),
        F.when(has, seconds_between("last", ref) / 86400.0)
        .otherwise(F.lit(NEVER_ACTIVE_DAYS)).alias("days_inactive"),
        F.log1p(F.coalesce(seconds_between("first", "last") / 86400.0, F.lit(0.0))).alias("log_span_days"),
        F.coalesce(F.col("actions_90d") / F.col("actions"), F.lit(0.0)).alias("recent_share"),
        F.log1p(F.coalesce("actions_90d", F.lit(0))).alias("log_actions_90d"),
        has.cast("double").alias("has_activity"))


def in_holdout(user_id: str = "user_id") -> F.Column:
    """Users whose labels are held out of training: ``(floor(id / 100) + installation) % 5 = 0``."""
    return F.pmod(F.floor(F.col(user_id) / 100) + F.col(K), F.lit(5)) == 0


def user_activity_churn_model(t: FleetTables) -> DataFrame:
    """Probability that each account is still in use, learned from the ``active`` flag of
    accounts outside the holdout. Logistic regression (deterministic) on scaled features."""
    # One row per user; checkpointed to the shared folder so the scaler, the model and the
    # scoring read it once instead of recomputing the log aggregation for each.
    features = user_activity_features(t).withColumn("in_holdout", in_holdout()).checkpoint()
    train = features.where(~F.col("in_holdout") & F.col("active").isNotNull()).withColumn(
        "label", F.col("active").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=ACTIVITY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(features)
    return scored.select(K, "user_id",
                         vector_to_array("probability")[1].alias("p_active"), "in_holdout")


# Number of behavioural segments and the seed of their clustering.
SEGMENTS = 5
SEGMENT_SEED = 7

SEGMENT_FEATURES = ["log_actions", "log_active_days", "modules_used", "top_module_share",
                    "weekend_share", "office_hours_share", "actions_per_active_day"]


def user_behaviour(t: FleetTables) -> DataFrame:
    """Per active user: volume, rhythm (weekends, office hours, actions per active day) and
    module mix (modules used, share of the most used one)."""
    log = t.distinct(t.log.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()))
    modules = t.actions.select(F.col(K).alias("_k"), F.col("id").alias("_aid"),
                               F.col("appmod_id").alias("module_id"))
    with_module = log.join(modules, (F.col(K) == F.col("_k")) & (F.col("action_id") == F.col("_aid")),
                           "left")
    weekday = (F.dayofweek("date") + 5) % 7 + 1
    per_user = with_module.groupBy(K, "user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.to_date("date")).alias("active_days"),
        F.avg((weekday >= 6).cast("double")).alias("weekend_share"),
        F.avg(F.hour("date").between(8, 17).cast("double")).alias("office_hours_share"))
    per_module = (with_module.groupBy(K, "user_id", "module_id").agg(F.count(F.lit(1)).alias("m"))
                  .groupBy(K, "user_id").agg(F.count("module_id").alias("modules_used"),
                                             F.max("m").alias("top_m")))
    joined = per_user.join(per_module, [K, "user_id"])
    return joined.select(
        K, "user_id", "actions", "active_days",
        F.log1p("actions").alias("log_actions"), F.log1p("active_days").alias("log_active_days"),
        F.col("modules_used").cast("double").alias("modules_used"),
        (F.col("top_m") / F.col("actions")).alias("top_module_share"),
        "weekend_share", "office_hours_share",
        (F.col("actions") / F.col("active_days")).alias("actions_per_active_day"))


def user_segments(t: FleetTables, k: int = SEGMENTS, seed: int = SEGMENT_SEED) -> DataFrame:
    """Fleet-wide behavioural segments of active users (k-means on scaled features)."""
    behaviour = user_behaviour(t).checkpoint()  # one row per user, read by every stage
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(behaviour)
    return model.transform(behaviour).select(
        K, "user_id", F.col("segment").cast("int"), "actions", "active_days", "modules_used",
        "top_module_share", "weekend_share", "office_hours_share", "actions_per_active_day")


# Forecast horizon; the ages in days at which a day counts half as much for the level and for the
# weekday profile; and the days that pull each weekday's factor towards 1 when its history is thin.
HORIZON_DAYS = 30
LEVEL_HALF_LIFE = 63
PROFILE_HALF_LIFE = 252
PROFILE_SHRINK_DAYS = 14


def forecast_daily_actions(daily: DataFrame, horizon: int = HORIZON_DAYS, level_half_life: float = LEVEL_HALF_LIFE,
                           profile_half_life: float = PROFILE_HALF_LIFE,
                           shrink_days: int = PROFILE_SHRINK_DAYS) -> DataFrame:
    """Forecast ``horizon`` days after each installation's last day from filled daily counts
    ``installation_id, day, actions``: the mean of all days, recent ones weighted most, times
    the weekday's share of it (shrunk towards 1), which is learned over a longer time."""
    last = daily.groupBy(K).agg(F.max("day").alias("_last"))
    age = F.datediff("_last", "day")
    weighted = (daily.join(last, K).withColumn("_dow", F.dayofweek("day"))
                .withColumns({"_w": F.pow(F.lit(0.5), age / level_half_life), "_v": F.pow(F.lit(0.5), age / profile_half_life)}))
    per_dow = weighted.groupBy(K, "_last", "_dow").agg(
        F.sum("_w").alias("_w"), F.sum(F.col("_w") * F.col("actions")).alias("_wa"),
        F.sum("_v").alias("_d"), F.sum(F.col("_v") * F.col("actions")).alias("_s"))
    whole = per_dow.groupBy(K, "_last").agg((F.sum("_wa") / F.sum("_w")).alias("level"), (F.sum("_s") / F.sum("_d")).alias("_m"))
    prior = F.lit(shrink_days) * F.col("_m")
    profile = per_dow.join(whole.select(K, "_m"), K).select(
        K, "_dow", F.when(F.col("_m") > 0, (F.col("_s") + prior) / (F.col("_m") * F.col("_d") + prior))
        .otherwise(F.lit(1.0)).alias("factor"))
    days = whole.select(K, "level", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("day"))
    return (days.withColumn("_dow", F.dayofweek("day")).join(profile, [K, "_dow"], "left")
            .select(K, "day", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_actions")))


def activity_forecast(t: FleetTables, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each installation's daily actions forecast for the ``horizon`` days after its last
    dated day."""
    return forecast_daily_actions(daily_counts_filled(t), horizon)

