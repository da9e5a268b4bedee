"""Models over the video history, trained with Spark ML.

Features are built per video by aggregations over silver (one row per
video and day) and the message stream; training and scoring are Spark ML
pipelines, so data never leaves the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions import utc_date
from viewlake.session import run_folder
from viewlake.sources.sinks import write_table

#: Days after a video's first sighting in which its growth counts as viral or not.
HORIZON = 7


def _first_last(silver: DataFrame, within: int | None = None) -> DataFrame:
    """Per video: first and last observed day with their readings, the last
    one at most ``within`` days after the first."""
    real = silver.where(
        F.col("snapshot_date").isNotNull()
        & ~F.array_contains("imputed", "view_count")
        & (F.col("view_count") >= 0)
    )
    if within is not None:
        first = F.min("snapshot_date").over(Window.partitionBy("video_id"))
        real = real.withColumn("_since", F.datediff("snapshot_date", first)).where(F.col("_since") <= within)
    reading = F.struct("snapshot_date", "view_count", "like_count", "comment_count", "imputed", "snapshot_ts", "published_at")
    return real.groupBy("video_id").agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
    )


def engagement_profile(silver: DataFrame) -> DataFrame:
    """Per video: log views gained per day, like rate and comment rate
    (from the newest reading; null where a counter was filled in)."""
    fl = _first_last(silver)
    span = F.datediff("last.snapshot_date", "first.snapshot_date")
    growth = F.when(
        span > 0, (F.log1p(F.col("last.view_count").cast("double")) - F.log1p(F.col("first.view_count").cast("double"))) / span
    ).otherwise(F.lit(0.0))
    views = F.col("last.view_count")
    imp = F.col("last.imputed")
    like_rate = F.when((views > 0) & ~F.array_contains(imp, "like_count"), F.col("last.like_count") / views)
    comment_rate = F.when((views > 0) & ~F.array_contains(imp, "comment_count"), F.col("last.comment_count") / views)
    return fl.select(
        "video_id",
        growth.alias("views_growth"),
        like_rate.alias("like_rate"),
        comment_rate.alias("comment_rate"),
    )


def engagement_clusters(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment videos by engagement profile with k-means on standardised
    features; videos with a missing rate are left out."""
    prof = engagement_profile(silver).dropna(subset=["views_growth", "like_rate", "comment_rate"])
    # Stored, since scaling, clustering and the result all read it.
    prof = write_table(prof, run_folder(silver.sparkSession, "engagement_profile"))
    assembler = VectorAssembler(inputCols=["views_growth", "like_rate", "comment_rate"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    return model.transform(prof).select(
        "video_id", F.col("segment").cast("int").alias("segment"), "views_growth", "like_rate", "comment_rate"
    )


def early_features(silver: DataFrame, parsed_messages: DataFrame) -> DataFrame:
    """Per video, what is known at its first observed day: views (log),
    like and comment rates, age in days, and stream activity on that day.

    ``last_views`` is the newest reading of the ``HORIZON`` days that follow
    and ``span`` the days up to it.
    """
    fl = _first_last(silver, HORIZON)
    first_day = fl.select(
        "video_id",
        F.col("first.snapshot_date").alias("first_date"),
        F.log1p(F.col("first.view_count").cast("double")).alias("log_views_0"),
        F.when(F.col("first.view_count") > 0, F.col("first.like_count") / F.col("first.view_count")).otherwise(0.0).alias("like_rate_0"),
        F.when(F.col("first.view_count") > 0, F.col("first.comment_count") / F.col("first.view_count")).otherwise(0.0).alias("comment_rate_0"),
        F.coalesce(
            (F.unix_seconds("first.snapshot_ts") - F.unix_seconds("first.published_at")) / F.lit(86400.0), F.lit(-1.0)
        ).alias("age_days_0"),
        F.col("first.view_count").alias("first_views"),
        F.col("last.view_count").alias("last_views"),
        F.datediff("last.snapshot_date", "first.snapshot_date").alias("span"),
    )
    activity = parsed_messages.groupBy("video_id", utc_date("event_time").alias("first_date")).agg(
        F.count(F.lit(1)).alias("messages_0")
    )
    return first_day.join(activity, ["video_id", "first_date"], "left").fillna(0, subset=["messages_0"])


FEATURES = ["log_views_0", "like_rate_0", "comment_rate_0", "age_days_0", "messages_0"]


def viral_labels(features: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Label videos seen again within ``HORIZON`` days of their first sighting.

    A video is viral when its daily growth in those days (difference of log
    views, per day) is in the top ``1 - quantile`` of the training videos
    (``split`` is ``train``).  How long it was watched later doesn't matter.
    """
    growth = F.log1p(F.col("last_views").cast("double")) - F.log1p(F.col("first_views").cast("double"))
    labelled = features.where(F.col("span") > 0).withColumn("_ratio", growth / F.col("span"))
    cut = labelled.where(F.col("split") == "train").approxQuantile("_ratio", [quantile], 0.001)
    threshold = cut[0] if cut else 0.0
    return labelled.withColumn("label", (F.col("_ratio") >= F.lit(threshold)).cast("double")).drop("_ratio")


def holdout_split(df: DataFrame, test_share: float = 0.2) -> DataFrame:
    """A repeatable split by hash of the video id."""
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(1000))
    return df.withColumn("split", F.when(bucket < int(test_share * 1000), F.lit("test")).otherwise(F.lit("train")))


def viral_video_classifier(silver: DataFrame, parsed_messages: DataFrame) -> tuple[DataFrame, float | None]:
    """Train a logistic regression on early readings and score every video.

    Returns the scores (video_id, viral_probability, predicted, label,
    split) and the area under the ROC curve on the held-out videos.  Without
    a training video that was seen again there is no model: scores are null.
    """
    # Stored, since the threshold, the fit, its check and the scores all read them.
    stored = run_folder(silver.sparkSession, "viral_features")
    feats = holdout_split(write_table(early_features(silver, parsed_messages), stored))
    labelled = viral_labels(feats)
    train = labelled.where(F.col("split") == "train")
    if train.isEmpty():
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in (("viral_probability", "double"), ("predicted", "int"), ("label", "int"))]
        return feats.select("video_id", *unknown, "split"), None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    test = model.transform(labelled.where(F.col("split") == "test"))
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    scored = model.transform(feats).join(labelled.select("video_id", "label"), "video_id", "left")
    out = scored.select(
        "video_id",
        vector_to_array("probability")[1].alias("viral_probability"),
        F.col("prediction").cast("int").alias("predicted"),
        F.col("label").cast("int").alias("label"),
        "split",
    )
    return out, auc
