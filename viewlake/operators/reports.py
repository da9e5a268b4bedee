"""Reports over silver (daily history) and gold (current totals).

Inputs:

* ``silver``: one row per (video_id, snapshot_date) - see
  ``operators.silver.daily_silver``.
* ``current``: one silver row per video, the row behind its gold row -
  see ``operators.silver.current_readings``.  Reports that need the
  imputed list, the publish time or the snapshot time of a gold row take
  this frame; the gold counters are its ``view_count``, ``like_count`` and
  ``comment_count``.

Rankings use ``row_number`` over a window partitioned by the ranking
group; Spark inserts a partial group limit before the shuffle, so a group
that holds a third of all rows reaches the final sort already cut to k
rows per input partition.  Global top-k uses ``orderBy().limit()``, which
runs as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions import utc_date, week_start



def ranked_top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_per_group(df: DataFrame, group: list[str], k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each group, with ``rank`` 1..k."""
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rn.cast("int")).where(F.col("rank") <= k)


# -- current totals ---------------------------------------------------------


def channel_totals(gold: DataFrame) -> DataFrame:
    """Views, likes, comments and videos per channel title (exact text)."""
    return gold.groupBy("channel_title").agg(
        F.sum("total_views").alias("total_views"),
        F.sum("total_likes").alias("total_likes"),
        F.sum("total_comments").alias("total_comments"),
        F.count(F.lit(1)).alias("videos"),
    )


def top_categories(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most views; ties by category."""
    agg = (
        gold.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("total_views").alias("total_views"), F.count(F.lit(1)).alias("videos"))
    )
    top = ranked_top(agg, k, [F.col("total_views").desc(), F.col("category").asc()])
    return top.select("rank", "category", "total_views", "videos")


def top_videos_per_channel(gold: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed videos of each channel; ties by video id."""
    ranked = ranked_per_group(
        gold, ["channel_title"], k, [F.col("total_views").desc(), F.col("video_id").asc()]
    )
    return ranked.select("channel_title", "rank", "video_id", "title", "total_views")


def _rate(num: Column, den: Column, ok: Column) -> Column:
    return F.when(ok & (den != 0), num.cast("double") / den.cast("double"))


def video_engagement(current: DataFrame) -> DataFrame:
    """Like rate and engagement rate per video; null on a zero view count
    or when a counter the rate uses was filled in."""
    imp = F.col("imputed")
    views_ok = ~F.array_contains(imp, "view_count")
    likes_ok = ~F.array_contains(imp, "like_count")
    comments_ok = ~F.array_contains(imp, "comment_count")
    v, lk, cm = F.col("view_count"), F.col("like_count"), F.col("comment_count")
    return current.select(
        "video_id",
        "category",
        v.alias("total_views"),
        _rate(lk, v, views_ok & likes_ok).alias("like_rate"),
        _rate(lk + cm, v, views_ok & likes_ok & comments_ok).alias("engagement_rate"),
    )


def category_engagement(current: DataFrame) -> DataFrame:
    """Videos, views and pooled engagement rate per category.

    The pooled rate uses only videos with no filled-in counter.
    """
    clean = F.size("imputed") == 0
    eng_sum = F.sum(F.when(clean, F.col("like_count") + F.col("comment_count")))
    view_sum = F.sum(F.when(clean, F.col("view_count")))
    return (
        current.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.sum("view_count").alias("total_views"),
            eng_sum.alias("_eng"),
            view_sum.alias("_views"),
        )
        .select(
            "category",
            "videos",
            "total_views",
            F.when(F.col("_views") != 0, F.col("_eng") / F.col("_views")).alias("engagement_rate"),
        )
    )


def engagement_outliers(engagement: DataFrame, min_views: int = 1000, z: float = 3.0) -> DataFrame:
    """Videos whose like rate is ``z`` or more population standard
    deviations from their category's mean.

    Category statistics are an aggregation joined back on the category,
    not a window, so a large category is not sorted in one task.
    """
    considered = engagement.where(
        F.col("category").isNotNull()
        & (F.col("total_views") >= min_views)
        & F.col("like_rate").isNotNull()
    )
    stats = considered.groupBy("category").agg(
        F.avg("like_rate").alias("_mean"), F.stddev_pop("like_rate").alias("_sd")
    )
    scored = considered.join(stats, "category").where(F.col("_sd") > 0)
    zs = (F.col("like_rate") - F.col("_mean")) / F.col("_sd")
    return scored.select("video_id", "category", "like_rate", zs.alias("z_score")).where(
        F.abs(F.col("z_score")) >= z
    )


AGE_BUCKETS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-365", 31, 365))


def publish_age_views(current: DataFrame) -> DataFrame:
    """Videos and views by age at the newest reading, in whole days."""
    micros = F.unix_micros("snapshot_ts") - F.unix_micros("published_at")
    age = F.floor(micros / F.lit(86_400_000_000))
    bucket = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for name, lo, hi in AGE_BUCKETS:
        bucket = bucket.when(age.between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit("366+"))
    return (
        current.select(bucket.alias("bucket"), F.col("view_count").alias("total_views"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("total_views").alias("total_views"))
    )


def view_velocity(current: DataFrame) -> DataFrame:
    """Views per day since publication, from each video's newest reading."""
    micros = F.unix_micros("snapshot_ts") - F.unix_micros("published_at")
    age = micros / F.lit(86_400_000_000.0)
    return current.select(
        "video_id",
        F.col("view_count").alias("total_views"),
        age.alias("age_days"),
        F.when(age > 0, F.col("view_count") / age).alias("views_per_day"),
    )


def category_velocity_leaders(current: DataFrame, k: int = 5, max_age_days: float = 30.0) -> DataFrame:
    """Per category, the ``k`` recently published videos gaining views
    fastest: views per day since publication at the newest reading, among
    videos at most ``max_age_days`` old then (and older than zero); ties by
    video id.  Videos without a category or publish time are left out."""
    micros = F.unix_micros("snapshot_ts") - F.unix_micros("published_at")
    age = micros / F.lit(86_400_000_000.0)
    scored = current.where(F.col("category").isNotNull()).select(
        "category",
        "video_id",
        "title",
        F.col("view_count").alias("total_views"),
        age.alias("age_days"),
    ).where((F.col("age_days") > 0) & (F.col("age_days") <= max_age_days))
    scored = scored.withColumn("views_per_day", F.col("total_views") / F.col("age_days"))
    ranked = ranked_per_group(scored, ["category"], k, [F.col("views_per_day").desc(), F.col("video_id").asc()])
    return ranked.select("category", "rank", "video_id", "title", "total_views", "age_days", "views_per_day")


# -- daily history ----------------------------------------------------------


def _previous_day() -> Window:
    # Rows with a null date are never anyone's previous row.
    return Window.partitionBy("video_id", F.col("snapshot_date").isNull()).orderBy("snapshot_date")


def rolling_average_views(silver: DataFrame, days: int = 7) -> DataFrame:
    """Mean views over the observed, non-imputed days of the trailing
    ``days``-day range, per video and day."""
    w = (
        Window.partitionBy("video_id")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
    real = F.when(~F.array_contains("imputed", "view_count"), F.col("view_count"))
    return silver.select(
        "video_id",
        "snapshot_date",
        "view_count",
        F.avg(real).over(w).alias("rolling_avg_views"),
        F.count(real).over(w).alias("days_used"),
    )


def engagement_growth(silver: DataFrame) -> DataFrame:
    """Change in likes plus comments since the previous observed day."""
    w = _previous_day()
    eng = F.col("like_count") + F.col("comment_count")
    like_imp = F.array_contains("imputed", "like_count")
    com_imp = F.array_contains("imputed", "comment_count")
    df = silver.select(
        "video_id",
        "snapshot_date",
        eng.alias("engagement"),
        F.lag(eng).over(w).alias("_prev"),
        F.lag("snapshot_date").over(w).alias("_prev_date"),
        F.lag(like_imp).over(w).alias("_prev_like_imp"),
        F.lag(com_imp).over(w).alias("_prev_com_imp"),
        like_imp.alias("_like_imp"),
        com_imp.alias("_com_imp"),
    )
    comparable = (
        F.col("_prev_date").isNotNull()
        & (F.col("_like_imp") == F.col("_prev_like_imp"))
        & (F.col("_com_imp") == F.col("_prev_com_imp"))
    )
    delta = F.when(comparable, F.col("engagement") - F.col("_prev"))
    return df.select(
        "video_id",
        "snapshot_date",
        "engagement",
        delta.alias("delta"),
        F.when(comparable, F.datediff("snapshot_date", "_prev_date")).cast("int").alias("days_elapsed"),
        F.when(comparable & (F.col("_prev") != 0), delta / F.col("_prev")).alias("rate"),
    )


def video_daily_gains(silver: DataFrame) -> DataFrame:
    """Views gained since the video's previous observed day."""
    w = _previous_day()
    imp = F.array_contains("imputed", "view_count")
    df = silver.select(
        "video_id",
        "snapshot_date",
        "channel_title",
        "view_count",
        imp.alias("_imp"),
        F.lag("view_count").over(w).alias("_prev"),
        F.lag("snapshot_date").over(w).alias("_prev_date"),
        F.lag(imp).over(w).alias("_prev_imp"),
    )
    ok = F.col("_prev_date").isNotNull() & ~F.col("_imp") & ~F.col("_prev_imp")
    return df.select(
        "video_id",
        "snapshot_date",
        "channel_title",
        "view_count",
        F.when(ok, F.col("view_count") - F.col("_prev")).alias("views_gained"),
        F.when(ok, F.datediff("snapshot_date", "_prev_date")).cast("int").alias("days_elapsed"),
    )


def channel_daily_gains(gains: DataFrame) -> DataFrame:
    """Views gained per channel and day, over the channel's videos."""
    return (
        gains.where(F.col("views_gained").isNotNull())
        .groupBy("channel_title", "snapshot_date")
        .agg(F.sum("views_gained").alias("views_gained"), F.count(F.lit(1)).alias("videos"))
    )


def top_channels_per_day(channel_gains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channels that gained most views each day."""
    ranked = ranked_per_group(
        channel_gains,
        ["snapshot_date"],
        k,
        [F.col("views_gained").desc(), F.col("channel_title").asc_nulls_last()],
    )
    return ranked.select("snapshot_date", "rank", "channel_title", "views_gained")


def channel_week_over_week(gains: DataFrame) -> DataFrame:
    """Views gained per channel and week (Monday start), with the change
    against the channel's previous week."""
    weekly = (
        gains.where(F.col("views_gained").isNotNull())
        .groupBy("channel_title", week_start("snapshot_date").alias("week_start"))
        .agg(F.sum("views_gained").alias("views_gained"))
    )
    prev = weekly.select(
        F.col("channel_title").alias("_ch"),
        F.date_add("week_start", 7).alias("_wk"),
        F.col("views_gained").alias("prev_views_gained"),
    )
    joined = weekly.join(
        prev,
        weekly["channel_title"].eqNullSafe(prev["_ch"]) & (weekly["week_start"] == prev["_wk"]),
        "left",
    )
    p = F.col("prev_views_gained")
    return joined.select(
        "channel_title",
        "week_start",
        "views_gained",
        p,
        F.when(p.isNotNull() & (p != 0), (F.col("views_gained") - p) / p).alias("growth"),
    )


def channel_engagement_trend(silver: DataFrame) -> DataFrame:
    """Weekly pooled engagement rate per channel and its change.

    Each video counts once per week (Monday start) with its newest silver
    row of that week, under the channel named on that row.  The pooled
    rate is (likes + comments) / views over those rows with no filled-in
    counter; null when that view sum is 0.  ``change`` is the difference
    from the channel's rate in the previous week, null without one.
    """
    from viewlake.operators.silver import pick_best

    dated = silver.where(F.col("snapshot_date").isNotNull()).withColumn("week_start", week_start("snapshot_date"))
    payload = ("channel_title", "view_count", "like_count", "comment_count", "imputed", "snapshot_ts", "title", "category", "published_at")
    latest = pick_best(dated, ["video_id", "week_start"], payload)
    clean = F.size("imputed") == 0
    weekly = latest.groupBy("channel_title", "week_start").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.sum(F.when(clean, F.col("like_count") + F.col("comment_count"))).alias("_eng"),
        F.sum(F.when(clean, F.col("view_count"))).alias("_views"),
    ).withColumn("engagement_rate", F.when(F.col("_views") != 0, F.col("_eng") / F.col("_views")))
    # One row per channel and week is left, so looking back is cheap and reads the input once.
    in_order = Window.partitionBy("channel_title").orderBy("week_start")
    follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    prev = F.when(follows, F.lag("engagement_rate").over(in_order))
    return weekly.withColumn("prev_engagement_rate", prev).select(
        "channel_title",
        "week_start",
        "videos",
        "total_views",
        "engagement_rate",
        "prev_engagement_rate",
        (F.col("engagement_rate") - F.col("prev_engagement_rate")).alias("change"),
    )


def category_daily_share(silver: DataFrame) -> DataFrame:
    """Each category's share of the day's observed views."""
    per_cat = silver.groupBy("snapshot_date", "category").agg(F.sum("view_count").alias("views"))
    per_day = per_cat.groupBy(F.col("snapshot_date").alias("_d")).agg(F.sum("views").alias("_day"))
    joined = per_cat.where(F.col("category").isNotNull()).join(
        per_day, F.col("snapshot_date").eqNullSafe(F.col("_d"))
    )
    return joined.select(
        "snapshot_date",
        "category",
        "views",
        F.when(F.col("_day") != 0, F.col("views") / F.col("_day")).alias("share"),
    )


def view_growth_fit(silver: DataFrame, min_days: int = 3) -> DataFrame:
    """Least-squares line of ln(1 + views) on days since the first day,
    per video, and the next day's predicted views.

    One aggregation per video; the slope is ``covar_pop / var_pop``, which
    does not depend on where days are counted from.
    """
    usable = silver.where(
        F.col("snapshot_date").isNotNull()
        & ~F.array_contains("imputed", "view_count")
        & (F.col("view_count") >= 0)
    ).select(
        "video_id",
        F.unix_date("snapshot_date").cast("double").alias("x"),
        F.log1p(F.col("view_count").cast("double")).alias("y"),
    )
    fit = usable.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("x").alias("_x0"),
        F.max("x").alias("_x1"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    fit = fit.where(F.col("days") >= min_days).withColumn("slope", slope)
    intercept = F.col("_my") - F.col("slope") * (F.col("_mx") - F.col("_x0"))
    fit = fit.withColumn("intercept", intercept)
    nxt = F.col("_x1") - F.col("_x0") + 1
    return fit.select(
        "video_id",
        "days",
        "slope",
        "intercept",
        F.expm1(F.col("intercept") + F.col("slope") * nxt).alias("predicted_next"),
    )


def window_summary(minute_totals: DataFrame) -> DataFrame:
    """Views and distinct videos per minute, over all videos."""
    return (
        minute_totals.groupBy("window_start")
        .agg(F.sum("total_views").alias("total_views"), F.countDistinct("video_id").alias("videos"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
            "total_views",
            "videos",
        )
    )


def trending_videos(minute_totals: DataFrame, k: int = 10) -> DataFrame:
    """Per minute, the ``k`` videos that gained most views since their
    previous minute with data; windows whose highest reading is 0 are
    skipped.  Works on per-minute totals, so each video's window is a
    handful of rows per minute, not its raw messages."""
    per_video = (
        minute_totals.groupBy("window_start", "video_id")
        .agg(F.max("latest_views").alias("latest_views"))
        .where(F.col("latest_views") != 0)
    )
    w = Window.partitionBy("video_id").orderBy("window_start")
    gains = per_video.withColumn("previous_views", F.lag("latest_views").over(w)).where(
        F.col("previous_views").isNotNull()
    )
    gains = gains.withColumn("gain", F.col("latest_views") - F.col("previous_views"))
    ranked = ranked_per_group(
        gains, ["window_start"], k, [F.col("gain").desc(), F.col("video_id").asc()]
    )
    return ranked.select("window_start", "rank", "video_id", "latest_views", "previous_views", "gain")


# -- best time to publish ------------------------------------------------------

#: Share of a group's values on each side of the middle that are looked at one by one.
NEAR_MIDDLE = 0.01


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, median`` with the exact median of any number of values.

    A sketch gives bounds around the middle, far enough apart for its error.
    Values below them are only counted, and just those between them are put in
    order, so no task holds all values of a group.  The result has one row per
    group and is meant for few groups: the bounds are broadcast.
    """
    shares = F.array(F.lit(0.5 - NEAR_MIDDLE), F.lit(0.5 + NEAR_MIDDLE))
    bounds = df.groupBy(*keys).agg(F.count(value).alias("n"), F.percentile_approx(value, shares, 10_000).alias("b"))
    near = df.join(F.broadcast(bounds), keys).where(F.col(value) <= F.col("b")[1])
    # All values below the bounds count as one.
    shown = F.when(F.col(value) >= F.col("b")[0], F.col(value))
    counted = near.groupBy(*keys, "n", shown.alias("v")).agg(F.count(F.lit(1)).alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    ranked = counted.withColumn("upto", upto)
    # The two middle ranks are the same one when the number of values is odd.
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("v")))
    low, high = at(F.floor((F.col("n") + 1) / 2)), at(F.floor(F.col("n") / 2) + 1)
    return ranked.groupBy(*keys, "n").agg(((low + high) / 2).alias("median"))


def best_publish_times(current: DataFrame) -> DataFrame:
    """Median views per day of videos by the UTC weekday (1 is Monday) and hour
    of their publication."""
    micros = F.unix_micros("snapshot_ts") - F.unix_micros("published_at")
    hour = F.floor(F.unix_seconds("published_at") / F.lit(3600))
    rated = current.select(
        (F.weekday(utc_date("published_at")) + 1).alias("weekday"),
        F.pmod(hour, F.lit(24)).cast("int").alias("hour"),
        F.when(micros > 0, F.col("view_count") / (micros / F.lit(86_400_000_000.0))).alias("views_per_day"),
    ).where("views_per_day is not null")
    found = exact_medians(rated, ["weekday", "hour"], "views_per_day")
    return found.select("weekday", "hour", F.col("n").alias("videos"), F.col("median").alias("median_views_per_day"))
