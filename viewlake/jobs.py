"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the lake's input
tables (``snapshot_files``, ``stream_messages``, ``video_catalog``,
``search_hits``, ``search_terms`` as Parquet) and returns a DataFrame.
Jobs that maintain tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Reports recompute bronze, silver and gold in one plan from the landed
files; a deployment that keeps silver and gold as tables passes those to
the functions in ``viewlake.operators`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators import bronze as bronze_ops
from viewlake.operators import catalog as catalog_ops
from viewlake.operators import history, messages, quality, reconcile, reports, search
from viewlake.operators.silver import current_from_bronze, daily_silver, gold_from_current
from viewlake.plans import medallion
from viewlake.session import run_folder
from viewlake.sources import sinks, tables

# -- shared inputs ------------------------------------------------------------


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.snapshot_files(spark, folder)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_ops.bronze_records(_files(spark, folder))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return daily_silver(_bronze(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_from_bronze(_bronze(spark, folder))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return gold_from_current(_current(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_messages(tables.stream_messages(spark, folder))


def _minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    return messages.minute_totals(_parsed(spark, folder))


# -- bronze and cleaning ------------------------------------------------------


def bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed snapshot file as one typed row per array element."""
    return _bronze(spark, folder)


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages as typed readings with zero-filled counters."""
    return _parsed(spark, folder)


def split_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Label every message good, malformed_json or missing_id.

    Messages are written once, with their raw value, partitioned by
    status: the ``status=good`` partition is what passes on to parsing,
    the others are the quarantine.  Returns the labels.
    """
    labelled = messages.label_messages(tables.stream_messages(spark, folder))
    out = run_folder(spark, "message_quarantine")
    split = messages.write_split(labelled, f"{out}/messages")
    return split.select("topic", "partition", "offset", "status")


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable snapshot files and bad records, written to a quarantine
    table and returned from it."""
    out = run_folder(spark, "record_quarantine")
    return sinks.write_table(quality.bad_records(_files(spark, folder)), f"{out}/quarantine")


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than ten minutes behind earlier offsets of their partition."""
    return messages.late_messages(tables.stream_messages(spark, folder))


# -- medallion jobs -----------------------------------------------------------


def raw_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver history from all landed files and return it."""
    out = run_folder(spark, "raw_to_silver")
    written = medallion.raw_to_silver(_files(spark, folder), f"{out}/silver")
    return written if written is not None else sinks.read_silver(spark, f"{out}/silver")


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, then publish gold from it, and return the serving table."""
    out = run_folder(spark, "silver_to_gold")
    medallion.raw_to_silver(_files(spark, folder), f"{out}/silver", preview_rows=0)
    gold = medallion.silver_to_gold(spark, f"{out}/silver", f"{out}/gold")
    return gold if gold is not None else _gold(spark, folder).limit(0)


def run_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: silver, then gold only if silver succeeded."""
    out = run_folder(spark, "run_medallion")
    gold = medallion.run_medallion(_files(spark, folder), f"{out}/silver", f"{out}/gold")
    return gold if gold is not None else _gold(spark, folder).limit(0)


BACKFILL_FROM = dt.date(2026, 6, 10)
BACKFILL_TO = dt.date(2026, 6, 12)


def backfill_silver_days(
    spark: SparkSession, folder: str, from_date: dt.date = BACKFILL_FROM, to_date: dt.date = BACKFILL_TO
) -> DataFrame:
    """Build silver, then rebuild the given dates from bronze; returns the
    rebuilt dates' rows."""
    out = run_folder(spark, "backfill_silver_days")
    files = _files(spark, folder)
    medallion.raw_to_silver(files, f"{out}/silver", preview_rows=0)
    return medallion.backfill_silver_days(files, f"{out}/silver", from_date, to_date)


MERGE_CUTOFF = dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc)


def merge_gold_upsert(spark: SparkSession, folder: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Gold from files landed before ``cutoff``, then the later files merged
    in by video id; returns the merged serving table."""
    out = run_folder(spark, "merge_gold_upsert")
    files = _files(spark, folder)
    before = files.where(F.col("landed_at") < F.lit(cutoff))
    after = files.where(F.col("landed_at") >= F.lit(cutoff))
    state = sinks.write_table(
        medallion.gold_state(daily_silver(bronze_ops.bronze_records(before))), f"{out}/state_0"
    )
    merged = sinks.write_table(medallion.merge_gold(state, after), f"{out}/state_1")
    return medallion.serving_columns(merged)


RETRACT_SINCE = dt.datetime(2026, 6, 28, 12, tzinfo=dt.timezone.utc)
RETRACT_UNTIL = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)


def retract_snapshots(
    spark: SparkSession, folder: str, since: dt.datetime = RETRACT_SINCE, until: dt.datetime = RETRACT_UNTIL
) -> DataFrame:
    """Build silver and gold, then take back the files landed in a range of
    time; returns the current totals that this changes."""
    from viewlake.plans import retraction

    out = run_folder(spark, "retract_snapshots")
    files = _files(spark, folder)
    medallion.run_medallion(files, f"{out}/silver", f"{out}/gold")
    return retraction.retract_snapshots(files, f"{out}/silver", f"{out}/gold", f"{out}/retracted", since, until)


def erase_channel(spark: SparkSession, folder: str, channel_id: str | None = None) -> DataFrame:
    """Build the archive, silver and gold, then erase a channel from all three
    (by default the largest); returns the archived files that this changes."""
    from viewlake.plans import erasure

    out = run_folder(spark, "erase_channel")
    files, catalog = _files(spark, folder), tables.video_catalog(spark, folder)
    erasure.write_archive(files, f"{out}/archive")
    medallion.run_medallion(files, f"{out}/silver", f"{out}/gold")
    channel = channel_id or erasure.largest_channel(catalog) or ""
    return erasure.erase_channel(f"{out}/archive", f"{out}/silver", f"{out}/gold", catalog, channel)


def gold_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What the gold table showed of each video, and from when until when.

    All runs but the newest come from the files at once; the newest is added to
    the stored versions as a daily run would.
    """
    from viewlake.plans import versions

    path = f"{run_folder(spark, 'gold_versions')}/versions"
    files = _files(spark, folder).withColumn("run", versions.run_after(F.col("landed_at")))
    last = files.agg(F.unix_seconds(F.max("run"))).first()[0]
    if last is not None:
        versions.store_history(files.where(F.unix_seconds("run") < last), path)
        versions.add_run(_gold(spark, folder), path, dt.datetime.fromtimestamp(last, dt.timezone.utc))
    return versions.read_versions(spark, path)


# -- reports over gold --------------------------------------------------------


def channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views, likes, comments and videos per channel title, from current totals."""
    return reports.channel_totals(_gold(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the most current views."""
    return reports.top_categories(_gold(spark, folder))


def top_videos_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed videos of each channel."""
    return reports.top_videos_per_channel(_gold(spark, folder))


def video_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Like rate and engagement rate per video; null where a counter was filled in."""
    return reports.video_engagement(_current(spark, folder))


def category_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Videos, views and pooled engagement rate per category."""
    return reports.category_engagement(_current(spark, folder))


def engagement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose like rate is three or more standard deviations from their category's mean."""
    return reports.engagement_outliers(reports.video_engagement(_current(spark, folder)))


def publish_age_views(spark: SparkSession, folder: str) -> DataFrame:
    """Videos and current views by age at their newest reading."""
    return reports.publish_age_views(_current(spark, folder))


def view_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Views per day since publication, from each video's newest reading."""
    return reports.view_velocity(_current(spark, folder))


def best_publish_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median views per day by the weekday and hour at which videos came out."""
    return reports.best_publish_times(_current(spark, folder))


def category_velocity_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the five videos of at most 30 days gaining views fastest."""
    return reports.category_velocity_leaders(_current(spark, folder))


def approx_view_percentiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current views per category."""
    from viewlake.operators import approx

    return approx.view_percentiles_by_category(_gold(spark, folder))


# -- reports over silver ------------------------------------------------------


def rolling_average_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per video and day, mean views over the observed days of the trailing week."""
    return reports.rolling_average_views(_silver(spark, folder))


def engagement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Change in likes plus comments since each video's previous observed day."""
    return reports.engagement_growth(_silver(spark, folder))


def video_daily_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained by each video since its previous observed day."""
    return reports.video_daily_gains(_silver(spark, folder))


def channel_daily_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained per channel and day."""
    return reports.channel_daily_gains(reports.video_daily_gains(_silver(spark, folder)))


def top_channels_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten channels that gained the most views each day."""
    gains = reports.channel_daily_gains(reports.video_daily_gains(_silver(spark, folder)))
    return reports.top_channels_per_day(gains)


def channel_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained per channel and week, with the change against the previous week."""
    return reports.channel_week_over_week(reports.video_daily_gains(_silver(spark, folder)))


def channel_engagement_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly pooled engagement rate per channel, with the week-on-week change."""
    return reports.channel_engagement_trend(_silver(spark, folder))


def category_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of the day's observed views."""
    return reports.category_daily_share(_silver(spark, folder))


def view_growth_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Log-linear view growth per video and the next day's predicted views."""
    return reports.view_growth_fit(_silver(spark, folder))


# -- reports over bronze ------------------------------------------------------


def video_observation_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, snapshot and record counts and distinct titles per video."""
    return history.observation_span(_bronze(spark, folder))


def counter_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose view count fell below the video's previous snapshot."""
    return history.counter_regressions(_bronze(spark, folder))


def view_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """When each video first reached 1k, 10k, 100k and 1M views while observed."""
    return history.view_milestones(_bronze(spark, folder))


def stale_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue videos never seen, or not seen in the last seven days of snapshots."""
    return history.stale_videos(tables.video_catalog(spark, folder), _bronze(spark, folder))


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of unchanged titles per video (slowly changing history)."""
    return history.title_history(_bronze(spark, folder))


def title_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Views per day before and after each change of a video's title."""
    return history.title_change_effect(_bronze(spark, folder))


def channel_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of unchanged display names per channel id."""
    return history.channel_title_history(_files(spark, folder))


def approx_distinct_videos_per_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct videos per channel and snapshot day."""
    return history.approx_distinct_videos_per_channel_day(_bronze(spark, folder))


def snapshot_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: poll time, landing delay, readability, records, missing ids, repeats."""
    return quality.snapshot_file_quality(_files(spark, folder))


def field_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot day and field: records, missing values and unparseable values."""
    return quality.field_quality_daily(_files(spark, folder))


def missed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of hours in which no usable snapshot was taken."""
    return quality.missed_polls(_files(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path in landed records, how often it occurs and when it first appeared."""
    return quality.schema_drift_report(_files(spark, folder))


# -- messages as a batch --------------------------------------------------------


def minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute, per-video sums over all messages, as a batch."""
    return _minute_totals(spark, folder)


def window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total views and distinct videos per minute."""
    return reports.window_summary(_minute_totals(spark, folder))


def trending_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute, the ten videos that gained most views since their previous minute."""
    return reports.trending_videos(_minute_totals(spark, folder))


def approx_heavy_hitter_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos holding at least one percent of all messages, with their counts."""
    from viewlake.operators import approx

    return approx.heavy_hitters(_parsed(spark, folder))


def merged_current_views(spark: SparkSession, folder: str) -> DataFrame:
    """The newer of each video's gold row and latest stream message."""
    from viewlake.operators import serving

    return serving.merged_current_views(_current(spark, folder), _parsed(spark, folder))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each silver view count fits between the stream's readings around it."""
    return reconcile.reconcile_layers(_silver(spark, folder), _parsed(spark, folder))


def midnight_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's views at every midnight, between its readings around it."""
    return reconcile.midnight_views(_bronze(spark, folder), _parsed(spark, folder))


# -- search and catalogue -------------------------------------------------------


def term_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue video whose title contains a search term, ignoring case."""
    return search.term_matches(tables.search_terms(spark, folder), tables.video_catalog(spark, folder))


def resolve_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Video search hits with the catalogue's current details."""
    return search.resolve_search_hits(tables.search_hits(spark, folder), tables.video_catalog(spark, folder))


def search_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Per term and video: appearances, best and mean rank, first and last time found."""
    return search.search_visibility(tables.search_hits(spark, folder))


def term_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per search term: searches, hits, distinct videos and their current views."""
    return search.term_performance(
        tables.search_terms(spark, folder), tables.search_hits(spark, folder), tables.video_catalog(spark, folder)
    )


def terms_without_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Search terms that never returned a video, with their catalogue title matches."""
    return search.terms_without_hits(
        tables.search_terms(spark, folder), tables.search_hits(spark, folder), tables.video_catalog(spark, folder)
    )


def channel_search_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's weekly share of a term's video hits, against the week before."""
    return search.channel_search_share(tables.search_hits(spark, folder))


def term_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of terms that found the same videos, with Jaccard similarity."""
    return search.term_overlap_pairs(tables.search_hits(spark, folder))


def term_video_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of terms linked through the videos they found."""
    return search.term_video_components(tables.search_hits(spark, folder))


def duration_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue videos and views by length bucket."""
    return catalog_ops.duration_buckets(tables.video_catalog(spark, folder))


def top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tags carried by the most catalogue videos."""
    return catalog_ops.top_tags(tables.video_catalog(spark, folder))


# -- streaming views over the message table -------------------------------------
#
# The message table is read as a file stream and processed to the end with
# an availableNow trigger; the result is read back from the sink.


def _message_stream(spark: SparkSession, folder: str):
    from viewlake.streaming.speed import message_stream

    path = tables.exact_glob(tables.table_path(folder, tables.STREAM_MESSAGES))
    parallelism = tables.missing_parallelism(tables.read_table(spark, folder, tables.STREAM_MESSAGES))
    return message_stream(spark, path, parallelism=parallelism)


def _run_view(spark: SparkSession, name: str, start_fn, read_fn, folder: str, **kw) -> DataFrame:
    from viewlake.streaming import runner

    out = run_folder(spark, name)
    q = start_fn(_message_stream(spark, folder), f"{out}/sink", f"{out}/checkpoint", available_now=True, **kw)
    runner.run_to_end(q)
    return read_fn(spark, f"{out}/sink")


def sliding_window_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: messages and highest views in 10-minute windows sliding every minute."""
    from viewlake.streaming import views

    return _run_view(spark, "sliding_window_views", views.sliding_window_views, views.read_sliding_window_views, folder)


def live_top_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The ten videos with the highest view count seen in the stream."""
    from viewlake.streaming import views

    return _run_view(spark, "live_top_videos", views.video_leaders, views.read_live_top_videos, folder)


def stream_channel_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and channel: views, messages and distinct videos."""
    from viewlake.streaming import views

    return _run_view(
        spark, "stream_channel_minute_totals", views.group_minute_totals, views.read_group_minute_totals, folder
    )


def stream_category_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and catalogue category: views, messages and distinct videos."""
    from viewlake.streaming import views

    catalog = tables.video_catalog(spark, folder)
    return _run_view(
        spark,
        "stream_category_minute_totals",
        lambda s, sink, ck, **kw: views.group_minute_totals(s, sink, ck, group_col="category", catalog=catalog, **kw),
        lambda sp, sink: views.read_group_minute_totals(sp, sink, "category"),
        folder,
    )


def approx_active_videos_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct videos per minute of the stream."""
    from viewlake.streaming import views

    return _run_view(
        spark, "approx_active_videos_per_minute", views.active_videos_per_minute, views.read_active_videos, folder
    )


def dedupe_stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message stream with producer re-sends removed."""
    from viewlake.streaming import views

    return _run_view(spark, "dedupe_stream_messages", views.dedupe_messages, views.read_deduped, folder)


def viral_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for each video whose views doubled within a week."""
    from viewlake.streaming import alerts

    return _run_view(spark, "viral_alerts", alerts.viral_alerts, alerts.read_viral_alerts, folder)


def activity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of messages per video, split by five quiet minutes."""
    from viewlake.streaming import views

    return _run_view(spark, "activity_bursts", views.activity_bursts, views.read_bursts, folder)


def stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The newest reading of each video, upserted from the stream."""
    from viewlake.streaming import views

    return _run_view(spark, "stream_current_state", views.current_state, views.read_current_state, folder)


def harvest_snapshots(spark: SparkSession, folder: str, poll_epoch: int | None = None) -> DataFrame:
    """One poll: top five catalogue videos per search term, written as one
    snapshot file into a landing folder; returns the poll's rows."""
    from viewlake.plans import harvest

    out = run_folder(spark, "harvest_snapshots")
    results, _ = harvest.harvest(
        spark,
        tables.search_terms(spark, folder),
        tables.video_catalog(spark, folder),
        f"{out}/landing",
        f"{out}/results",
        poll_epoch,
    )
    return results


# -- models ---------------------------------------------------------------------


def engagement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of videos by views growth, like rate and comment rate."""
    from viewlake.operators import models

    return models.engagement_clusters(_silver(spark, folder))


def viral_video_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Viral-video scores from early readings, by a model trained on the
    history and checked on held-out videos."""
    from viewlake.operators import models

    out = run_folder(spark, "viral_video_classifier")
    silver = sinks.write_table(_silver(spark, folder), f"{out}/silver")
    scores, _ = models.viral_video_classifier(silver, _parsed(spark, folder))
    return sinks.write_table(scores, f"{out}/scores")
