"""Per-client behaviour features and the learning jobs built on them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.functions import micros

FEATURES = ["log_requests", "error_share", "share_404", "share_503", "non_browser_share", "non_get_share",
            "page_ratio", "agent_ratio", "log_mean_size", "log_rate"]


def client_features(records: DataFrame, browser_mark: str) -> DataFrame:
    """One row per client: rate, error shares, page and agent variety, agent kind, sizes.

    A user agent that holds ``browser_mark`` counts as a browser's.
    One aggregation with partial aggregation before the shuffle; the distinct
    counts run as their own partial aggregation on (client, value).
    """
    code = F.col("responseCode")
    agg = records.groupBy("id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg((code >= 400).cast("double")).alias("error_share"),
        F.avg((code == 404).cast("double")).alias("share_404"),
        F.avg((code == 503).cast("double")).alias("share_503"),
        F.avg((~F.col("userAgent").contains(browser_mark)).cast("double")).alias("non_browser_share"),
        F.avg((F.col("requestType") != "GET").cast("double")).alias("non_get_share"),
        F.count_distinct("requestPage").alias("pages"),
        F.count_distinct("userAgent").alias("agents"),
        F.avg(F.col("responseSize").cast("double")).alias("mean_size"),
        ((F.max(micros("timestamp")) - F.min(micros("timestamp"))) / F.lit(3.6e9)).alias("active_hours"))
    return agg.select(
        "id", "requests",
        F.log1p("requests").alias("log_requests"), "error_share", "share_404", "share_503",
        "non_browser_share", "non_get_share",
        (F.col("pages") / F.col("requests")).alias("page_ratio"),
        (F.col("agents") / F.col("requests")).alias("agent_ratio"),
        F.log1p(F.greatest(F.col("mean_size"), F.lit(0.0))).alias("log_mean_size"),
        F.log1p(F.col("requests") / (F.col("active_hours") + F.lit(1.0))).alias("log_rate"))


def latest_labels(reviews: DataFrame) -> DataFrame:
    """Each reviewed client's current label: its latest review, ties to the larger review id."""
    latest = F.max(F.struct("reviewed_at", "review_id", "label"))
    return reviews.groupBy("ip").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("reviews"),
        (F.count_distinct("label") > 1).alias("disagree")).select(
        "ip", F.col("l.label").alias("label"), "reviews", "disagree")


def _assembler():
    return [VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)]


def bot_scores(records: DataFrame, labels: DataFrame, browser_mark: str, reg: float = 0.05, max_iter: int = 30) -> DataFrame:
    """A bot score in [0, 1] for every client of the log, learned from reviewed clients.

    Logistic regression on standardized behaviour features; training rows
    are the reviewed clients present in the log, so the model is small and
    scoring is a distributed projection over all clients.
    """
    feats = client_features(records, browser_mark).na.fill(0.0, FEATURES)
    lab = labels.select(F.col("ip").alias("id"), (F.col("label") == "bot").cast("double").alias("y"))
    # Only reviewed clients train, so the cached training set is small; without it every
    # solver iteration would recompute the feature aggregation over the whole log.
    train = feats.join(lab, "id").persist()
    if train.isEmpty():  # nothing to learn from: every client is as likely a bot as not
        train.unpersist()
        return feats.select("id", F.lit(0.5).alias("p_bot"), F.lit("bot").alias("predicted"), F.lit(False).alias("reviewed"))
    # Logistic regression standardizes features itself, so it takes the assembled vector directly.
    model = Pipeline(stages=[_assembler()[0], LogisticRegression(featuresCol="raw", labelCol="y",
                                                                 regParam=reg, elasticNetParam=0.0,
                                                                 standardization=True,
                                                                 maxIter=max_iter)]).fit(train)
    train.unpersist()
    scored = model.transform(feats.join(lab, "id", "left"))
    p_bot = vector_to_array("probability")[1]
    return scored.select("id", p_bot.alias("p_bot"),
                         F.when(p_bot >= 0.5, F.lit("bot")).otherwise(F.lit("human")).alias("predicted"),
                         F.col("y").isNotNull().alias("reviewed"))


def client_clusters(records: DataFrame, browser_mark: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Clients grouped by behaviour with k-means on standardized features."""
    feats = client_features(records, browser_mark).na.fill(0.0, FEATURES)
    # One row per client, spilled to disk if needed, so k-means iterations do not rescan the log.
    train = feats.persist(StorageLevel.MEMORY_AND_DISK)
    if train.isEmpty():
        train.unpersist()
        return feats.select("id", F.lit(0).alias("cluster"), "requests", *FEATURES[1:])
    model = Pipeline(stages=[*_assembler(), KMeans(k=k, seed=seed, featuresCol="features",
                                                   predictionCol="cluster")]).fit(train)
    train.unpersist()
    return model.transform(feats).select("id", F.col("cluster").cast("int").alias("cluster"), "requests",
                                         *FEATURES[1:])


def score_thresholds(scores: DataFrame, audits: DataFrame, reviews: DataFrame, thresholds: range = range(10, 100, 10)) -> DataFrame:
    """How the bot scores fare on audited clients that no review trained on, per threshold in per cent.

    A client is flagged if its score reaches the threshold. There is a row per threshold even without
    such clients; precision is null if none is flagged and recall if none is a bot.
    """
    tested = scores.join(audits.select(F.col("ip").alias("id"), (F.col("label") == "bot").alias("bot")), "id") \
        .join(reviews.select(F.col("ip").alias("id")), "id", "left_anti")
    flags = lambda name, also: [F.count_if((F.col("p_bot") >= t / 100) & also).alias(f"{name}_{t}") for t in thresholds]
    found = tested.agg(F.count(F.lit(1)).alias("test_clients"), F.count_if("bot").alias("test_bots"),
                       *flags("flagged", F.lit(True)), *flags("bots", F.col("bot")))
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"flagged_{t}").alias("flagged"), F.col(f"bots_{t}").alias("flagged_bots"))
                     for t in thresholds])
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return found.select("test_clients", "test_bots", F.explode(rows).alias("r")).select(
        "r.threshold", "test_clients", "test_bots", "r.flagged", "r.flagged_bots") \
        .withColumns({"precision": share("flagged_bots", "flagged"), "recall": share("flagged_bots", "test_bots")})
