"""DuckDB SQL stating what the jobs in ``viewlake.jobs`` return.

Each constant is a complete query over the raw input tables, registered as
views under their table names (``snapshot_files``, ``stream_messages``,
``video_catalog``, ``search_hits``, ``search_terms``).  It is written from
the rules, not from the Spark code, so that comparing the two checks both.
Queries whose result holds a run time (ingestion or update stamps) or an
estimate have no statement here.
"""

from __future__ import annotations


def _count(expr: str) -> str:
    """A counter string to BIGINT: integer part of [sign]digits[.digits]."""
    return (
        f"CASE WHEN regexp_matches({expr}, '^[ \\t\\n\\r\\f]*[+-]?[0-9]+(\\.[0-9]+)?[ \\t\\n\\r\\f]*$') "
        f"THEN try_cast(regexp_extract({expr}, '^[ \\t\\n\\r\\f]*([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _ts(expr: str) -> str:
    """An ISO-8601 date-time string to a UTC TIMESTAMP, or NULL."""
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    zoned = f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {expr} ELSE {expr} || 'Z' END"
    return (
        f"CASE WHEN regexp_matches({expr}, '{pattern}') "
        f"THEN make_timestamp(epoch_us(try_cast({zoned} AS TIMESTAMPTZ))) END"
    )


SNAPSHOT_TS = "make_timestamp(try_cast(nullif(regexp_extract(file_name, '([0-9]+)', 1), '') AS BIGINT) * 1000000)"

# Readable files and their elements, as JSON.
ELEMENTS_CTE = f"""
arrays AS (
  SELECT file_name, make_timestamp(epoch_us(landed_at)) AS landed_at, content,
         {SNAPSHOT_TS} AS snapshot_ts,
         CASE WHEN json_type(try_cast(content AS JSON)) = 'ARRAY'
              THEN cast(try_cast(content AS JSON) AS JSON[]) END AS els
  FROM snapshot_files
),
elements AS (
  SELECT file_name, landed_at, snapshot_ts,
         unnest(els) AS e, unnest(range(len(els)))::INTEGER AS position
  FROM arrays WHERE els IS NOT NULL
)"""

BRONZE_CTE = (
    ELEMENTS_CTE
    + f""",
bronze AS (
  SELECT file_name, position, snapshot_ts, landed_at,
         e->>'$.id' AS video_id,
         e->>'$.snippet.title' AS title,
         e->>'$.snippet.channelTitle' AS channel_title,
         e->>'$.snippet.categoryId' AS category,
         {_count("(e->>'$.statistics.viewCount')")} AS view_count,
         {_count("(e->>'$.statistics.likeCount')")} AS like_count,
         {_count("(e->>'$.statistics.commentCount')")} AS comment_count,
         {_ts("(e->>'$.snippet.publishedAt')")} AS published_at
  FROM elements
)"""
)

# The order that picks the best reading (first row wins).
BEST_ORDER = (
    "snapshot_ts DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST, "
    "comment_count DESC NULLS LAST, title DESC NULLS LAST, channel_title DESC NULLS LAST, "
    "category DESC NULLS LAST, published_at DESC NULLS LAST, len(imputed) ASC"
)

SILVER_CTE = (
    BRONZE_CTE
    + f""",
observed AS (
  SELECT video_id, title, channel_title, category, published_at, snapshot_ts,
         CAST(snapshot_ts AS DATE) AS snapshot_date,
         coalesce(view_count, 0) AS view_count,
         coalesce(like_count, 0) AS like_count,
         coalesce(comment_count, 0) AS comment_count,
         list_filter(['view_count', 'like_count', 'comment_count'],
                     lambda x: (x = 'view_count' AND view_count IS NULL)
                       OR (x = 'like_count' AND like_count IS NULL)
                       OR (x = 'comment_count' AND comment_count IS NULL)) AS imputed
  FROM bronze WHERE video_id IS NOT NULL
),
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY {BEST_ORDER}) AS rn
    FROM observed) WHERE rn = 1
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {BEST_ORDER}) AS rn
    FROM silver) WHERE rn = 1
),
gold AS (
  SELECT video_id, title, channel_title, category, view_count AS total_views,
         like_count AS total_likes, comment_count AS total_comments
  FROM current
)"""
)

MESSAGES_CTE = f"""
decoded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 ELSE coalesce(try(decode(value)), '') END AS txt,
         try(decode(value)) IS NOT NULL AS utf8_ok
  FROM stream_messages
),
objects AS (
  SELECT *, CASE WHEN json_type(try_cast(txt AS JSON)) = 'OBJECT' THEN try_cast(txt AS JSON) END AS j
  FROM decoded
),
readings AS (
  SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS event_time,
         j->>'$.id' AS video_id,
         j->>'$.snippet.title' AS title,
         j->>'$.snippet.channelTitle' AS channel_title,
         j->>'$.snippet.categoryId' AS category,
         coalesce({_count("(j->>'$.statistics.viewCount')")}, 0) AS view_count,
         coalesce({_count("(j->>'$.statistics.likeCount')")}, 0) AS like_count,
         coalesce({_count("(j->>'$.statistics.commentCount')")}, 0) AS comment_count
  FROM objects
),
parsed AS (SELECT * FROM readings WHERE video_id IS NOT NULL)"""

MINUTE_CTE = (
    MESSAGES_CTE
    + """,
minutes AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
         time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
         video_id, title, channel_title,
         CAST(sum(view_count) AS BIGINT) AS total_views,
         CAST(sum(like_count) AS BIGINT) AS total_likes,
         CAST(sum(comment_count) AS BIGINT) AS total_comments,
         max(view_count) AS latest_views,
         count(*) AS observations
  FROM parsed GROUP BY ALL
)"""
)

DAILY_GAINS_CTE = (
    SILVER_CTE
    + """,
gains AS (
  SELECT video_id, snapshot_date, channel_title, view_count,
         CASE WHEN prev_date IS NOT NULL AND NOT imp AND NOT prev_imp THEN view_count - prev_views END AS views_gained,
         CASE WHEN prev_date IS NOT NULL AND NOT imp AND NOT prev_imp THEN CAST(snapshot_date - prev_date AS INTEGER) END AS days_elapsed
  FROM (
    SELECT *, list_contains(imputed, 'view_count') AS imp,
           lag(view_count) OVER w AS prev_views,
           lag(snapshot_date) OVER w AS prev_date,
           lag(list_contains(imputed, 'view_count')) OVER w AS prev_imp
    FROM silver
    WINDOW w AS (PARTITION BY video_id, snapshot_date IS NULL ORDER BY snapshot_date))
),
channel_gains AS (
  SELECT channel_title, snapshot_date, CAST(sum(views_gained) AS BIGINT) AS views_gained, count(*) AS videos
  FROM gains WHERE views_gained IS NOT NULL GROUP BY ALL
)"""
)


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


BRONZE_RECORDS = _with(BRONZE_CTE, "SELECT * FROM bronze")

PARSE_MESSAGES = _with(
    MESSAGES_CTE,
    """SELECT topic, "partition", "offset", video_id, title, channel_title, category,
              view_count, like_count, comment_count, event_time FROM parsed""",
)

MESSAGE_STATUS = _with(
    MESSAGES_CTE,
    """SELECT topic, "partition", "offset",
      CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'missing_id'
           WHEN utf8_ok AND j IS NOT NULL AND j->>'$.id' IS NULL THEN 'missing_id'
           WHEN NOT utf8_ok OR j IS NULL THEN 'malformed_json'
           WHEN json_type(j->'$.snippet') NOT IN ('OBJECT', 'NULL') THEN 'malformed_json'
           WHEN json_type(j->'$.statistics') NOT IN ('OBJECT', 'NULL') THEN 'malformed_json'
           ELSE 'good' END AS status
    FROM objects""",
)

LATE_MESSAGES = _with(
    """
scan AS (
  SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
         max(make_timestamp(epoch_us("timestamp"))) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM stream_messages
)""",
    """SELECT topic, "partition", "offset", "timestamp", max_before,
              CAST(floor((epoch_us(max_before) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
       FROM scan WHERE epoch_us(max_before) - epoch_us("timestamp") > 600000000""",
)

MINUTE_TOTALS = _with(MINUTE_CTE, "SELECT * FROM minutes")

WINDOW_SUMMARY = _with(
    MINUTE_CTE,
    """SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
              CAST(sum(total_views) AS BIGINT) AS total_views, count(DISTINCT video_id) AS videos
       FROM minutes GROUP BY window_start""",
)

TRENDING_VIDEOS = _with(
    MINUTE_CTE
    + """,
per_video AS (
  SELECT window_start, video_id, max(latest_views) AS latest_views FROM minutes GROUP BY ALL
  HAVING max(latest_views) <> 0
),
gained AS (
  SELECT *, lag(latest_views) OVER (PARTITION BY video_id ORDER BY window_start) AS previous_views FROM per_video
)""",
    """SELECT window_start, rank, video_id, latest_views, previous_views, gain FROM (
         SELECT *, latest_views - previous_views AS gain,
                CAST(row_number() OVER (PARTITION BY window_start ORDER BY latest_views - previous_views DESC, video_id) AS INTEGER) AS rank
         FROM gained WHERE previous_views IS NOT NULL) WHERE rank <= 10""",
)

CHANNEL_TOTALS = _with(
    SILVER_CTE,
    """SELECT channel_title, CAST(sum(total_views) AS BIGINT) AS total_views,
              CAST(sum(total_likes) AS BIGINT) AS total_likes,
              CAST(sum(total_comments) AS BIGINT) AS total_comments, count(*) AS videos
       FROM gold GROUP BY channel_title""",
)

TOP_CATEGORIES = _with(
    SILVER_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY total_views DESC, category) AS INTEGER) AS rank,
              category, total_views, videos FROM (
         SELECT category, CAST(sum(total_views) AS BIGINT) AS total_views, count(*) AS videos
         FROM gold WHERE category IS NOT NULL GROUP BY category)
       ORDER BY rank LIMIT 10""",
)

TOP_VIDEOS_PER_CHANNEL = _with(
    SILVER_CTE,
    """SELECT channel_title, rank, video_id, title, total_views FROM (
         SELECT *, CAST(row_number() OVER (PARTITION BY channel_title ORDER BY total_views DESC, video_id) AS INTEGER) AS rank
         FROM gold) WHERE rank <= 3""",
)

VIDEO_ENGAGEMENT = _with(
    SILVER_CTE,
    """SELECT video_id, category, view_count AS total_views,
              CASE WHEN view_count <> 0 AND NOT list_contains(imputed, 'view_count')
                        AND NOT list_contains(imputed, 'like_count')
                   THEN like_count / view_count END AS like_rate,
              CASE WHEN view_count <> 0 AND len(imputed) = 0
                   THEN (like_count + comment_count) / view_count END AS engagement_rate
       FROM current""",
)

CATEGORY_ENGAGEMENT = _with(
    SILVER_CTE,
    """SELECT category, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views,
              CASE WHEN sum(view_count) FILTER (WHERE len(imputed) = 0) <> 0
                   THEN sum(like_count + comment_count) FILTER (WHERE len(imputed) = 0)
                        / sum(view_count) FILTER (WHERE len(imputed) = 0) END AS engagement_rate
       FROM current WHERE category IS NOT NULL GROUP BY category""",
)

ENGAGEMENT_OUTLIERS = _with(
    SILVER_CTE
    + """,
eng AS (
  SELECT video_id, category, view_count AS total_views,
         CASE WHEN view_count <> 0 AND NOT list_contains(imputed, 'view_count')
                   AND NOT list_contains(imputed, 'like_count')
              THEN like_count / view_count END AS like_rate
  FROM current
),
considered AS (
  SELECT * FROM eng WHERE category IS NOT NULL AND total_views >= 1000 AND like_rate IS NOT NULL
),
stats AS (SELECT category, avg(like_rate) AS m, stddev_pop(like_rate) AS sd FROM considered GROUP BY category)""",
    """SELECT video_id, category, like_rate, (like_rate - m) / sd AS z_score
       FROM considered JOIN stats USING (category)
       WHERE sd > 0 AND abs((like_rate - m) / sd) >= 3""",
)

PUBLISH_AGE_VIEWS = _with(
    SILVER_CTE
    + """,
aged AS (
  SELECT view_count, floor((epoch_us(snapshot_ts) - epoch_us(published_at)) / 86400000000) AS age FROM current
)""",
    """SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 1 THEN '0-1'
                   WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' WHEN age <= 365 THEN '31-365'
                   ELSE '366+' END AS bucket,
              count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views
       FROM aged GROUP BY bucket""",
)

VIEW_VELOCITY = _with(
    SILVER_CTE,
    """SELECT video_id, view_count AS total_views,
              (epoch_us(snapshot_ts) - epoch_us(published_at)) / 86400000000.0 AS age_days,
              CASE WHEN (epoch_us(snapshot_ts) - epoch_us(published_at)) > 0
                   THEN view_count / ((epoch_us(snapshot_ts) - epoch_us(published_at)) / 86400000000.0) END AS views_per_day
       FROM current""",
)

ROLLING_AVERAGE_VIEWS = _with(
    SILVER_CTE,
    """SELECT video_id, snapshot_date, view_count,
              avg(CASE WHEN NOT list_contains(imputed, 'view_count') THEN view_count END) OVER w AS rolling_avg_views,
              count(CASE WHEN NOT list_contains(imputed, 'view_count') THEN view_count END) OVER w AS days_used
       FROM silver
       WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)""",
)

ENGAGEMENT_GROWTH = _with(
    SILVER_CTE
    + """,
prev AS (
  SELECT video_id, snapshot_date, like_count + comment_count AS engagement,
         list_contains(imputed, 'like_count') AS li, list_contains(imputed, 'comment_count') AS ci,
         lag(like_count + comment_count) OVER w AS pe, lag(snapshot_date) OVER w AS pd,
         lag(list_contains(imputed, 'like_count')) OVER w AS pli,
         lag(list_contains(imputed, 'comment_count')) OVER w AS pci
  FROM silver WINDOW w AS (PARTITION BY video_id, snapshot_date IS NULL ORDER BY snapshot_date)
)""",
    """SELECT video_id, snapshot_date, engagement,
              CASE WHEN pd IS NOT NULL AND li = pli AND ci = pci THEN engagement - pe END AS delta,
              CASE WHEN pd IS NOT NULL AND li = pli AND ci = pci THEN CAST(snapshot_date - pd AS INTEGER) END AS days_elapsed,
              CASE WHEN pd IS NOT NULL AND li = pli AND ci = pci AND pe <> 0 THEN (engagement - pe) / pe END AS rate
       FROM prev""",
)

VIDEO_DAILY_GAINS = _with(DAILY_GAINS_CTE, "SELECT * FROM gains")

CHANNEL_DAILY_GAINS = _with(DAILY_GAINS_CTE, "SELECT * FROM channel_gains")

TOP_CHANNELS_PER_DAY = _with(
    DAILY_GAINS_CTE,
    """SELECT snapshot_date, rank, channel_title, views_gained FROM (
         SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date
                   ORDER BY views_gained DESC, channel_title ASC NULLS LAST) AS INTEGER) AS rank
         FROM channel_gains) WHERE rank <= 10""",
)

CHANNEL_WEEK_OVER_WEEK = _with(
    DAILY_GAINS_CTE
    + """,
weekly AS (
  SELECT channel_title, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
         CAST(sum(views_gained) AS BIGINT) AS views_gained
  FROM gains WHERE views_gained IS NOT NULL GROUP BY ALL
)""",
    """SELECT a.channel_title, a.week_start, a.views_gained, b.views_gained AS prev_views_gained,
              CASE WHEN b.views_gained <> 0 THEN (a.views_gained - b.views_gained) / b.views_gained END AS growth
       FROM weekly a LEFT JOIN weekly b
         ON a.channel_title IS NOT DISTINCT FROM b.channel_title AND b.week_start = a.week_start - 7""",
)

CATEGORY_DAILY_SHARE = _with(
    SILVER_CTE
    + """,
per_cat AS (SELECT snapshot_date, category, CAST(sum(view_count) AS BIGINT) AS views FROM silver GROUP BY ALL),
per_day AS (SELECT snapshot_date, sum(views) AS day_views FROM per_cat GROUP BY ALL)""",
    """SELECT c.snapshot_date, c.category, c.views,
              CASE WHEN d.day_views <> 0 THEN c.views / d.day_views END AS share
       FROM per_cat c JOIN per_day d ON c.snapshot_date IS NOT DISTINCT FROM d.snapshot_date
       WHERE c.category IS NOT NULL""",
)

VIEW_GROWTH_FIT = _with(
    SILVER_CTE
    + """,
pts AS (
  SELECT video_id, CAST(snapshot_date - min(snapshot_date) OVER (PARTITION BY video_id) AS DOUBLE) AS x,
         ln(1 + view_count) AS y
  FROM silver WHERE snapshot_date IS NOT NULL AND NOT list_contains(imputed, 'view_count') AND view_count >= 0
),
fit AS (
  SELECT video_id, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, max(x) AS mx
  FROM pts GROUP BY video_id HAVING count(*) >= 3
)""",
    "SELECT video_id, days, slope, intercept, exp(intercept + slope * (mx + 1)) - 1 AS predicted_next FROM fit",
)

VIDEO_OBSERVATION_SPAN = _with(
    BRONZE_CTE,
    """SELECT video_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
              count(DISTINCT snapshot_ts) AS snapshots, count(*) AS records, count(DISTINCT title) AS titles
       FROM bronze WHERE video_id IS NOT NULL GROUP BY video_id""",
)

_READINGS_CTE = (
    BRONZE_CTE
    + """,
readings AS (
  SELECT video_id, snapshot_ts, max(view_count) AS view_count FROM bronze
  WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL
)"""
)

COUNTER_REGRESSIONS = _with(
    _READINGS_CTE,
    """SELECT video_id, snapshot_ts, prev_snapshot_ts, prev_views, view_count, prev_views - view_count AS "drop" FROM (
         SELECT *, lag(snapshot_ts) OVER w AS prev_snapshot_ts, lag(view_count) OVER w AS prev_views
         FROM readings WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_ts))
       WHERE view_count < prev_views""",
)

VIEW_MILESTONES = _with(
    _READINGS_CTE
    + """,
firsts AS (SELECT video_id, arg_min(view_count, snapshot_ts) AS first_views FROM readings GROUP BY video_id),
marks AS (SELECT unnest([1000, 10000, 100000, 1000000])::BIGINT AS milestone),
reached AS (
  SELECT r.video_id, m.milestone, min(r.snapshot_ts) AS reached_at
  FROM readings r JOIN marks m ON r.view_count >= m.milestone GROUP BY ALL
)""",
    """SELECT x.video_id, x.milestone, x.reached_at, r.view_count AS views_at
       FROM reached x JOIN firsts f USING (video_id)
       JOIN readings r ON r.video_id = x.video_id AND r.snapshot_ts = x.reached_at
       WHERE x.milestone > f.first_views""",
)

STALE_VIDEOS = _with(
    BRONZE_CTE
    + """,
seen AS (SELECT video_id, snapshot_ts FROM bronze WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
latest AS (SELECT max(snapshot_ts) AS as_of FROM seen),
last AS (SELECT video_id, max(snapshot_ts) AS last_seen FROM seen GROUP BY video_id)""",
    """SELECT c.id AS video_id, l.last_seen,
              CAST(floor((epoch_us(a.as_of) - epoch_us(l.last_seen)) / 86400000000) AS BIGINT) AS days_since
       FROM video_catalog c LEFT JOIN last l ON l.video_id = c.id CROSS JOIN latest a
       WHERE l.last_seen IS NULL OR l.last_seen < a.as_of - INTERVAL 7 DAY""",
)

_RUNS = """
SELECT {key}, {value}, valid_from, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) IS NULL AS is_current
FROM (
  SELECT {key}, {value}, snapshot_ts AS valid_from FROM (
    SELECT *, lag(snapshot_ts) OVER w AS pt, lag({value}) OVER w AS pv
    FROM per_snapshot WINDOW w AS (PARTITION BY {key} ORDER BY snapshot_ts))
  WHERE pt IS NULL OR pv IS DISTINCT FROM {value})
"""

TITLE_HISTORY = _with(
    SILVER_CTE
    + f""",
per_snapshot AS (
  SELECT video_id, snapshot_ts, title FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, snapshot_ts ORDER BY {BEST_ORDER}) AS rn
    FROM observed WHERE snapshot_ts IS NOT NULL) WHERE rn = 1
)""",
    _RUNS.format(key="video_id", value="title"),
)

CHANNEL_TITLE_HISTORY = _with(
    ELEMENTS_CTE
    + """,
per_snapshot AS (
  SELECT e->>'$.snippet.channelId' AS channel_id, snapshot_ts, max(e->>'$.snippet.channelTitle') AS channel_title
  FROM elements WHERE e->>'$.snippet.channelId' IS NOT NULL AND snapshot_ts IS NOT NULL GROUP BY ALL
)""",
    _RUNS.format(key="channel_id", value="channel_title"),
)

SNAPSHOT_FILE_QUALITY = _with(
    """
files AS (
  SELECT file_name, make_timestamp(epoch_us(landed_at)) AS landed_at, {ts} AS snapshot_ts,
         CASE WHEN json_type(try_cast(content AS JSON)) = 'ARRAY' THEN cast(try_cast(content AS JSON) AS JSON[]) END AS els
  FROM snapshot_files
),
ids AS (
  SELECT file_name, list_transform(els, lambda x: x->>'$.id') AS ids FROM files
)""".format(ts=SNAPSHOT_TS),
    """SELECT f.file_name, f.snapshot_ts, f.landed_at,
              CAST(floor((epoch_us(f.landed_at) - epoch_us(f.snapshot_ts)) / 1000000) AS BIGINT) AS delay_seconds,
              f.els IS NOT NULL AS readable,
              CAST(coalesce(len(f.els), 0) AS BIGINT) AS records,
              CAST(coalesce(len(list_filter(i.ids, lambda x: x IS NULL)), 0) AS BIGINT) AS missing_ids,
              CAST(coalesce(len(list_filter(i.ids, lambda x: x IS NOT NULL))
                   - len(list_distinct(list_filter(i.ids, lambda x: x IS NOT NULL))), 0) AS BIGINT) AS duplicates
       FROM files f JOIN ids i USING (file_name)""",
)

_FIELDS = [
    ("id", "$.id", None),
    ("title", "$.snippet.title", None),
    ("channelTitle", "$.snippet.channelTitle", None),
    ("categoryId", "$.snippet.categoryId", None),
    ("publishedAt", "$.snippet.publishedAt", "ts"),
    ("viewCount", "$.statistics.viewCount", "count"),
    ("likeCount", "$.statistics.likeCount", "count"),
    ("commentCount", "$.statistics.commentCount", "count"),
]


def _field_rows() -> str:
    parts = []
    for name, path, kind in _FIELDS:
        v = f"(e->>'{path}')"
        if kind == "ts":
            invalid = f"{v} IS NOT NULL AND ({_ts(v)}) IS NULL"
        elif kind == "count":
            invalid = f"{v} IS NOT NULL AND ({_count(v)}) IS NULL"
        elif name == "id":
            invalid = f"{v} = ''"
        else:
            invalid = "false"
        parts.append(
            f"SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, '{name}' AS field, "
            f"{v} IS NULL AS missing, coalesce({invalid}, false) AS invalid FROM elements"
        )
    return "\nUNION ALL\n".join(parts)


FIELD_QUALITY_DAILY = _with(
    ELEMENTS_CTE + f",\nchecks AS (\n{_field_rows()}\n)",
    """SELECT snapshot_date, field, count(*) AS records, count(*) FILTER (WHERE missing) AS missing,
              count(*) FILTER (WHERE invalid) AS invalid FROM checks GROUP BY ALL""",
)

QUARANTINE_BAD_RECORDS = _with(
    ELEMENTS_CTE,
    f"""SELECT file_name, NULL::INTEGER AS position, 'unreadable_file' AS reason FROM arrays WHERE els IS NULL
       UNION ALL
       SELECT file_name, position, 'missing_id' FROM elements WHERE e->>'$.id' IS NULL
       UNION ALL
       SELECT file_name, position, 'bad_counter' FROM elements
       WHERE ((e->>'$.statistics.viewCount') IS NOT NULL AND ({_count("(e->>'$.statistics.viewCount')")}) IS NULL)
          OR ((e->>'$.statistics.likeCount') IS NOT NULL AND ({_count("(e->>'$.statistics.likeCount')")}) IS NULL)
          OR ((e->>'$.statistics.commentCount') IS NOT NULL AND ({_count("(e->>'$.statistics.commentCount')")}) IS NULL)
       UNION ALL
       SELECT file_name, position, 'bad_published_at' FROM elements
       WHERE (e->>'$.snippet.publishedAt') IS NOT NULL AND ({_ts("(e->>'$.snippet.publishedAt')")}) IS NULL""",
)

CATALOG_CTE = f"""
cat AS (
  SELECT id AS video_id, snippet.title AS title, snippet.channelTitle AS channel_title,
         {_count("statistics.viewCount")} AS view_count, contentDetails.duration AS duration, snippet.tags AS tags
  FROM video_catalog
),
vhits AS (
  SELECT hit_id, term_id, make_timestamp(epoch_us(searched_at)) AS searched_at, rank, id.videoId AS video_id
  FROM search_hits WHERE id.videoId IS NOT NULL
)"""

TERM_MATCHES = _with(
    CATALOG_CTE,
    """SELECT t.term_id, t.term, c.video_id, c.title FROM search_terms t JOIN cat c
       ON c.title IS NOT NULL AND contains(lower(c.title), lower(t.term))""",
)

RESOLVE_SEARCH_HITS = _with(
    CATALOG_CTE,
    """SELECT h.hit_id, h.term_id, h.searched_at, h.rank, h.video_id, c.title, c.channel_title, c.view_count
       FROM vhits h JOIN cat c USING (video_id)""",
)

SEARCH_VISIBILITY = _with(
    CATALOG_CTE,
    """SELECT term_id, video_id, count(*) AS appearances, CAST(min(rank) AS INTEGER) AS best_rank,
              avg(rank) AS avg_rank, min(searched_at) AS first_found, max(searched_at) AS last_found
       FROM vhits GROUP BY ALL""",
)

TERM_PERFORMANCE = _with(
    CATALOG_CTE
    + """,
per_term AS (
  SELECT term_id, count(DISTINCT searched_at) AS searches, count(*) AS hits,
         count(id.videoId) AS video_hits, count(DISTINCT id.videoId) AS distinct_videos
  FROM search_hits GROUP BY term_id
),
views AS (
  SELECT p.term_id, CAST(sum(coalesce(c.view_count, 0)) AS BIGINT) AS catalog_views
  FROM (SELECT DISTINCT term_id, video_id FROM vhits) p JOIN cat c USING (video_id) GROUP BY p.term_id
)""",
    """SELECT t.term_id, t.term, coalesce(p.searches, 0) AS searches, coalesce(p.hits, 0) AS hits,
              coalesce(p.video_hits, 0) AS video_hits, coalesce(p.distinct_videos, 0) AS distinct_videos,
              coalesce(v.catalog_views, 0) AS catalog_views
       FROM search_terms t LEFT JOIN per_term p USING (term_id) LEFT JOIN views v USING (term_id)""",
)

TERMS_WITHOUT_HITS = _with(
    CATALOG_CTE,
    """SELECT t.term_id, t.term,
              (SELECT count(*) FROM cat c WHERE c.title IS NOT NULL AND contains(lower(c.title), lower(t.term))) AS catalog_matches
       FROM search_terms t WHERE t.term_id NOT IN (SELECT term_id FROM vhits)""",
)

TERM_OVERLAP_PAIRS = _with(
    CATALOG_CTE
    + """,
sets AS (SELECT DISTINCT term_id, video_id FROM vhits),
sizes AS (SELECT term_id, count(*) AS n FROM sets GROUP BY term_id),
shared AS (
  SELECT a.term_id AS term_a, b.term_id AS term_b, count(*) AS shared_videos
  FROM sets a JOIN sets b ON a.video_id = b.video_id AND a.term_id < b.term_id GROUP BY ALL
)""",
    """SELECT s.term_a, s.term_b, s.shared_videos, s.shared_videos / (x.n + y.n - s.shared_videos) AS jaccard
       FROM shared s JOIN sizes x ON x.term_id = s.term_a JOIN sizes y ON y.term_id = s.term_b""",
)

DURATION_BUCKETS = _with(
    CATALOG_CTE
    + """,
secs AS (
  SELECT view_count,
         CASE WHEN regexp_matches(duration, '^P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?$')
                   AND duration <> 'P' AND NOT duration LIKE '%T'
              THEN coalesce(try_cast(regexp_extract(duration, '([0-9]+)D', 1) AS BIGINT), 0) * 86400
                 + coalesce(try_cast(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT), 0) * 3600
                 + coalesce(try_cast(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT), 0) * 60
                 + coalesce(try_cast(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT), 0) END AS s
  FROM cat
)""",
    """SELECT CASE WHEN s IS NULL THEN 'unknown' WHEN s < 60 THEN 'under 1m' WHEN s < 240 THEN '1-4m'
                   WHEN s < 1200 THEN '4-20m' WHEN s < 3600 THEN '20-60m' ELSE '60m+' END AS bucket,
              count(*) AS videos, CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS total_views
       FROM secs GROUP BY bucket""",
)

TOP_TAGS = _with(
    CATALOG_CTE
    + """,
tagged AS (
  SELECT DISTINCT video_id, coalesce(view_count, 0) AS v, lower(trim(unnest(tags))) AS tag FROM cat
)""",
    """SELECT CAST(row_number() OVER (ORDER BY videos DESC, tag) AS INTEGER) AS rank, tag, videos, total_views FROM (
         SELECT tag, count(*) AS videos, CAST(sum(v) AS BIGINT) AS total_views FROM tagged WHERE tag <> '' GROUP BY tag)
       ORDER BY rank LIMIT 20""",
)

MERGED_CURRENT_VIEWS = _with(
    SILVER_CTE
    + ",\n"
    + MESSAGES_CTE.strip()
    + """,
best_msg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY event_time DESC, view_count DESC, "partition", "offset") AS rn
    FROM parsed) WHERE rn = 1
),
both_sides AS (
  SELECT coalesce(g.video_id, m.video_id) AS video_id,
         g.view_count AS gv, g.like_count AS gl, g.comment_count AS gc, g.snapshot_ts AS gt,
         m.view_count AS mv, m.like_count AS ml, m.comment_count AS mc, m.event_time AS mt,
         m.video_id IS NOT NULL AND (g.video_id IS NULL OR (g.snapshot_ts IS NULL AND m.event_time IS NOT NULL)
                                     OR m.event_time > g.snapshot_ts) AS speed
  FROM current g FULL JOIN best_msg m ON g.video_id = m.video_id
)""",
    """SELECT video_id,
              CASE WHEN speed THEN mv ELSE gv END AS view_count,
              CASE WHEN speed THEN ml ELSE gl END AS like_count,
              CASE WHEN speed THEN mc ELSE gc END AS comment_count,
              CASE WHEN speed THEN mt ELSE gt END AS observed_at,
              CASE WHEN speed THEN 'speed' ELSE 'batch' END AS source
       FROM both_sides""",
)

DEDUPE_STREAM_MESSAGES = """
SELECT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value, "timestamp" ORDER BY "partition", "offset") AS rn
  FROM stream_messages) WHERE rn = 1
"""

SLIDING_WINDOW_VIEWS = _with(
    MESSAGES_CTE
    + """,
starts AS (
  SELECT p.*, time_bucket(INTERVAL 1 MINUTE, event_time) - (k * INTERVAL 1 MINUTE) AS window_start
  FROM parsed p, range(10) r(k)
)""",
    """SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, video_id,
              count(*) AS observations, max(view_count) AS latest_views
       FROM starts GROUP BY window_start, video_id""",
)

LIVE_TOP_VIDEOS = _with(
    MESSAGES_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY latest_views DESC, video_id) AS INTEGER) AS rank, video_id, latest_views, messages
       FROM (SELECT video_id, max(view_count) AS latest_views, count(*) AS messages FROM parsed GROUP BY video_id)
       ORDER BY rank LIMIT 10""",
)

STREAM_CHANNEL_MINUTE_TOTALS = _with(
    MESSAGES_CTE,
    """SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
              time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
              channel_title, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS observations,
              count(DISTINCT video_id) AS videos
       FROM parsed GROUP BY ALL""",
)

STREAM_CATEGORY_MINUTE_TOTALS = _with(
    MESSAGES_CTE,
    """SELECT time_bucket(INTERVAL 1 MINUTE, p.event_time) AS window_start,
              time_bucket(INTERVAL 1 MINUTE, p.event_time) + INTERVAL 1 MINUTE AS window_end,
              c.snippet.categoryId AS category, CAST(sum(p.view_count) AS BIGINT) AS total_views,
              count(*) AS observations, count(DISTINCT p.video_id) AS videos
       FROM parsed p LEFT JOIN video_catalog c ON c.id = p.video_id GROUP BY ALL""",
)

STREAM_CURRENT_STATE = _with(
    MESSAGES_CTE,
    """SELECT video_id, title, channel_title, view_count, like_count, comment_count, event_time FROM (
         SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY event_time DESC, view_count DESC, "partition", "offset") AS rn
         FROM parsed) WHERE rn = 1""",
)

ACTIVITY_BURSTS = _with(
    MESSAGES_CTE
    + """,
gaps AS (
  SELECT video_id, event_time, view_count,
         CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE
              THEN 1 ELSE 0 END AS new_burst
  FROM parsed WINDOW w AS (PARTITION BY video_id ORDER BY event_time)
),
numbered AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY video_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)""",
    """SELECT video_id, min(event_time) AS burst_start, max(event_time) + INTERVAL 5 MINUTE AS burst_end,
              count(*) AS messages, max(view_count) - min(view_count) AS views_gained
       FROM numbered GROUP BY video_id, burst""",
)

CHANNEL_ENGAGEMENT_TREND = _with(
    SILVER_CTE
    + f""",
weekly_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
           row_number() OVER (PARTITION BY video_id, date_trunc('week', snapshot_date) ORDER BY {BEST_ORDER}) AS rn
    FROM silver WHERE snapshot_date IS NOT NULL) WHERE rn = 1
),
weekly AS (
  SELECT channel_title, week_start, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views,
         CASE WHEN sum(view_count) FILTER (WHERE len(imputed) = 0) <> 0
              THEN sum(like_count + comment_count) FILTER (WHERE len(imputed) = 0)
                   / sum(view_count) FILTER (WHERE len(imputed) = 0) END AS engagement_rate
  FROM weekly_rows GROUP BY ALL
)""",
    """SELECT a.channel_title, a.week_start, a.videos, a.total_views, a.engagement_rate,
              b.engagement_rate AS prev_engagement_rate, a.engagement_rate - b.engagement_rate AS change
       FROM weekly a LEFT JOIN weekly b
         ON a.channel_title IS NOT DISTINCT FROM b.channel_title AND b.week_start = a.week_start - 7""",
)

CATEGORY_VELOCITY_LEADERS = _with(
    SILVER_CTE
    + """,
aged AS (
  SELECT category, video_id, title, view_count AS total_views,
         (epoch_us(snapshot_ts) - epoch_us(published_at)) / 86400000000.0 AS age_days
  FROM current WHERE category IS NOT NULL
)""",
    """SELECT category, rank, video_id, title, total_views, age_days, views_per_day FROM (
         SELECT *, total_views / age_days AS views_per_day,
                CAST(row_number() OVER (PARTITION BY category ORDER BY total_views / age_days DESC, video_id) AS INTEGER) AS rank
         FROM aged WHERE age_days > 0 AND age_days <= 30) WHERE rank <= 5""",
)
