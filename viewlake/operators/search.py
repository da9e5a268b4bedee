"""Search analytics: which catalogue videos each term finds, and how
search hits relate terms and videos.

Term matching is a substring test, a theta join.  The term list is small
and its size is checked before it is broadcast; beyond the limit, terms
are matched through equi-joins on n-grams, which need no broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions import parse_count, utc_date, week_start
from viewlake.operators.components import connected_components

BROADCAST_TERMS_LIMIT = 100_000
#: Parts into which the titles that share a short piece are split.
SALTS = 32


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """``video_id, title, channel_title, view_count`` from the catalogue."""
    return catalog.select(
        F.col("id").alias("video_id"),
        F.col("snippet.title").alias("title"),
        F.col("snippet.channelTitle").alias("channel_title"),
        parse_count(F.col("statistics.viewCount")).alias("view_count"),
    )


def _contains(title: Column, term: Column) -> Column:
    return F.contains(F.lower(title), F.lower(term))


def _grams(s: Column, k: int) -> Column:
    """The distinct substrings of length ``k`` of a string (empty if shorter)."""
    n = F.length(s)
    idx = F.sequence(F.lit(1), n - (k - 1))
    grams = F.array_distinct(F.transform(idx, lambda i: F.substring(s, i, k)))
    return F.when(n >= k, grams).otherwise(F.array().cast("array<string>"))


def term_matches(terms: DataFrame, catalog: DataFrame, broadcast_limit: int = BROADCAST_TERMS_LIMIT) -> DataFrame:
    """Every (term, video) whose title contains the term, ignoring case.

    Terms are matched as stored (no trimming); equal texts under different
    ids each get their rows; a null title matches nothing.
    """
    titles = catalog_titles(catalog).where(F.col("title").isNotNull())
    t = terms.select("term_id", "term")
    if t.count() <= broadcast_limit:
        joined = titles.join(F.broadcast(t), _contains(F.col("title"), F.col("term")))
        return joined.select("term_id", "term", "video_id", "title")
    return _indexed_matches(t, titles)


def _indexed_matches(terms: DataFrame, titles: DataFrame) -> DataFrame:
    """Term matching as equi-joins, for term lists too large to broadcast.

    A term of three or more characters can only match titles holding each
    of its trigrams, so it is joined to titles on its rarest trigram (the
    one fewest titles hold), then tested exactly.  A term of up to two
    characters is joined on equality with the titles' substrings of its
    length; the empty term matches every title.  As most titles share such
    short pieces, the join is salted.  No candidate is dropped.
    """
    low_title = F.lower(F.col("title"))
    low_term = F.lower(F.col("term"))
    title_grams = titles.select("video_id", "title", F.explode(_grams(low_title, 3)).alias("_g"))
    frequency = title_grams.groupBy("_g").agg(F.count(F.lit(1)).alias("_df"))
    # Lower case can be longer than the term as written.
    long_terms = terms.where(F.length(low_term) >= 3)
    term_grams = long_terms.select("term_id", "term", F.explode(_grams(low_term, 3)).alias("_g"))
    rarest = (
        term_grams.join(frequency, "_g", "left")
        .groupBy("term_id", "term")
        .agg(F.min(F.struct(F.coalesce("_df", F.lit(0)).alias("_df"), "_g"))["_g"].alias("_g"))
    )
    long_hits = title_grams.join(rarest, "_g").where(_contains(F.col("title"), F.col("term")))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    short_terms = terms.where(F.length(low_term) < 3).select("term_id", "term", low_term.alias("_g"), salts.alias("_s"))
    pieces = F.concat(F.array(F.lit("")), _grams(low_title, 1), _grams(low_title, 2))
    title_pieces = titles.select("video_id", "title", F.explode(F.array_distinct(pieces)).alias("_g"))
    title_pieces = title_pieces.withColumn("_s", F.pmod(F.xxhash64("video_id"), F.lit(SALTS)).cast("int"))
    short_hits = title_pieces.join(short_terms, ["_g", "_s"])
    cols = ["term_id", "term", "video_id", "title"]
    return long_hits.select(*cols).unionByName(short_hits.select(*cols))


def combine_results(*frames: DataFrame) -> DataFrame:
    """Concatenate per-term results, keeping duplicates: a video found by
    two terms appears twice."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def top_videos_per_term(matches: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed matches of each term (nulls last, ties by id)."""
    details = catalog_titles(catalog).select("video_id", "channel_title", "view_count")
    scored = matches.join(details, "video_id")
    w = Window.partitionBy("term_id").orderBy(
        F.col("view_count").desc_nulls_last(), F.col("video_id").asc()
    )
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("term_id", "term", "rank", "video_id", "title", "channel_title", "view_count")


def video_hits(hits: DataFrame) -> DataFrame:
    """Hits that point at a video, with the video id projected."""
    return hits.where(F.col("id.videoId").isNotNull()).withColumn("video_id", F.col("id.videoId"))


def resolve_search_hits(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Video hits joined to the catalogue's current details."""
    h = video_hits(hits).select("hit_id", "term_id", "searched_at", "rank", "video_id")
    return h.join(catalog_titles(catalog), "video_id").select(
        "hit_id", "term_id", "searched_at", "rank", "video_id", "title", "channel_title", "view_count"
    )


def search_visibility(hits: DataFrame) -> DataFrame:
    """Per term and video: appearances, best and mean rank, first and last
    time found."""
    return video_hits(hits).groupBy("term_id", "video_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.min("rank").cast("int").alias("best_rank"),
        F.avg("rank").alias("avg_rank"),
        F.min("searched_at").alias("first_found"),
        F.max("searched_at").alias("last_found"),
    )


def term_performance(terms: DataFrame, hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per term: searches, hits, video hits, distinct videos and their
    current catalogue views; terms without hits get zeros."""
    per_term = hits.groupBy("term_id").agg(
        F.countDistinct("searched_at").alias("searches"),
        F.count(F.lit(1)).alias("hits"),
        F.count("id.videoId").alias("video_hits"),
        F.countDistinct("id.videoId").alias("distinct_videos"),
    )
    pairs = video_hits(hits).select("term_id", "video_id").distinct()
    views = catalog_titles(catalog).select("video_id", F.coalesce("view_count", F.lit(0)).alias("v"))
    term_views = pairs.join(views, "video_id").groupBy("term_id").agg(F.sum("v").alias("catalog_views"))
    out = terms.select("term_id", "term").join(per_term, "term_id", "left").join(term_views, "term_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "term_id",
        "term",
        *[F.coalesce(c, zero).alias(c) for c in ("searches", "hits", "video_hits", "distinct_videos", "catalog_views")],
    )


def terms_without_hits(terms: DataFrame, hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Terms that never returned a video, with how many titles contain them."""
    found = video_hits(hits).select("term_id").distinct()
    missing = terms.select("term_id", "term").join(found, "term_id", "left_anti")
    counts = term_matches(missing, catalog).groupBy("term_id").agg(F.count(F.lit(1)).alias("catalog_matches"))
    return missing.join(counts, "term_id", "left").select(
        "term_id", "term", F.coalesce("catalog_matches", F.lit(0).cast("long")).alias("catalog_matches")
    )


def term_overlap_pairs(hits: DataFrame) -> DataFrame:
    """Pairs of terms that found the same videos: shared count and Jaccard.

    Videos are first grouped by the exact set of terms that found them, so
    pairs are formed once per distinct term set (weighted by its number of
    videos), never once per video.
    """
    pairs = video_hits(hits).select("term_id", "video_id").distinct()
    sizes = pairs.groupBy("term_id").agg(F.count(F.lit(1)).alias("_n"))
    term_sets = pairs.groupBy("video_id").agg(F.array_sort(F.collect_list("term_id")).alias("_terms"))
    combos = term_sets.where(F.size("_terms") > 1).groupBy("_terms").agg(F.count(F.lit(1)).alias("_videos"))
    a = combos.select("_terms", "_videos", F.posexplode("_terms").alias("_i", "term_a"))
    b = a.select("_terms", F.col("_i").alias("_j"), F.col("term_a").alias("term_b"))
    pair_rows = a.join(b, "_terms").where(F.col("_i") < F.col("_j"))
    shared = pair_rows.groupBy("term_a", "term_b").agg(F.sum("_videos").alias("shared_videos"))
    sa = sizes.select(F.col("term_id").alias("term_a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("term_id").alias("term_b"), F.col("_n").alias("_nb"))
    out = shared.join(sa, "term_a").join(sb, "term_b")
    union = F.col("_na") + F.col("_nb") - F.col("shared_videos")
    return out.select(
        "term_a", "term_b", F.col("shared_videos").cast("long"), (F.col("shared_videos") / union).alias("jaccard")
    )


def term_video_components(hits: DataFrame) -> DataFrame:
    """Connected groups of terms linked through the videos they found.

    Every term of a video is linked to the video's smallest term, so the links
    are as many as the hits and never pairs of terms.
    """
    edges = video_hits(hits).select("term_id", "video_id").distinct()
    first = edges.groupBy("video_id").agg(F.min("term_id").alias("b"))
    groups = connected_components(edges.join(first, "video_id").select(F.col("term_id").alias("a"), "b"))
    comp = edges.select("term_id").distinct().join(groups.withColumnRenamed("node", "term_id"), "term_id", "left").select(
        "term_id", F.coalesce("component", "term_id").alias("component_id")
    )
    term_counts = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_terms"))
    video_counts = (
        edges.join(comp, "term_id")
        .select("component_id", "video_id")
        .distinct()
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("component_videos"))
    )
    return comp.join(term_counts, "component_id").join(video_counts, "component_id").select(
        "term_id", "component_id", "component_terms", "component_videos"
    )


def channel_search_share(hits: DataFrame) -> DataFrame:
    """Each channel's weekly share of a term's video hits, and its share in the
    week before.

    That is 0 if the term had video hits then but none of the channel, and null
    if it had none at all.  Hits without a channel form one group.
    """
    found = hits.where(F.col("id.videoId").isNotNull()).groupBy(
        "term_id", week_start(utc_date("searched_at")).alias("week_start"), F.col("snippet.channelId").alias("channel_id")
    )
    shares = found.agg(F.count(F.lit(1)).alias("hits"))
    totals = shares.groupBy("term_id", "week_start").agg(F.sum("hits").alias("total"))
    # A term's total meets that of its previous week before the channels join.
    earlier = totals.select("term_id", F.date_add("week_start", 7).alias("week_start"), F.col("total").alias("total_before"))
    rated = shares.join(totals.join(earlier, ["term_id", "week_start"], "left"), ["term_id", "week_start"])
    in_time = Window.partitionBy("term_id", "channel_id").orderBy("week_start")
    last_week = F.lag("week_start").over(in_time) == F.date_sub("week_start", 7)
    hits_before = F.when(last_week, F.lag("hits").over(in_time)).otherwise(0)
    return rated.select(
        "term_id",
        "week_start",
        "channel_id",
        "hits",
        (F.col("hits") / F.col("total")).alias("share"),
        (hits_before / F.col("total_before")).alias("prev_share"),
    )
