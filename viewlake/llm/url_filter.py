"""Accept or reject web addresses with host rules and a character model.

Rules decide the addresses they fit.  The others are judged by two smoothed
variable-order Markov models of characters, one of the accepted and one of the
rejected addresses: an address is accepted when its mean log-likelihood
difference per character reaches a threshold calibrated on held-out ruled
addresses.

Equal addresses are grouped first, so a page linked very often costs no more
than any other.  Characters of any script count as they are, apart from case.
The model has an entry for every string of up to ``ORDER + 1`` characters met in
the addresses, so it grows with them; it is joined by shuffle unless Spark finds
it small enough to send along.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.staging import lower_ascii, staged

#: Characters of context before the one predicted.
ORDER = 5
#: Characters among which one never met before is an even chance.
ALPHABET = 256
#: Weight of the next shorter context, in characters.
SMOOTHING = 4.0
#: One in so many distinct addresses is held out to set the threshold.
FOLDS = 5
#: Width of the score bins among which the threshold is chosen.
BIN = 0.02


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, such as ``example.com/en/``."""

    site: str
    verdict: str


def host_of(url: Column) -> Column:
    """The part after ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``site, verdict`` of the longest rule that fits, else null.

    A rule fits its host and every subdomain when the path starts with the
    rule's.  Of equally long rules the one listed first wins.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.site)) if rules else []:
        name, slash, rest = rule.site.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(addresses: DataFrame) -> DataFrame:
    """One row per character of each ``address``: it and the ``ORDER`` before it,
    as ``gram``, with the other columns."""
    padded = F.concat(F.lit("^" * ORDER), F.col("address"), F.lit("$"))
    stretches = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{ORDER + 1}}}))"), F.lit(1))
    return addresses.select(*[c for c in addresses.columns if c != "address"], F.explode(stretches).alias("gram"))


def character_model(addresses: DataFrame) -> DataFrame:
    """Log-likelihood ratio of accepted to rejected for each string seen.

    ``addresses`` has ``address, accepted, rejected`` (numbers of pages).  The
    probability of a character is its count after the whole context, smoothed
    with the estimate for the context without its first character, and so on
    down to an even chance.
    """
    kinds = ("accepted", "rejected")
    counts = staged(_grams(addresses).groupBy("gram").agg(*[F.sum(k).alias(k) for k in kinds]), "url_model")
    model = None
    for size in range(1, ORDER + 2):
        level = counts.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        level = level.withColumn("context", F.left("gram", F.lit(size - 1)))
        seen = level.groupBy("context").agg(*[F.sum(k).alias(f"all_{k}") for k in kinds])
        level = level.join(seen, "context")
        shorter = {k: F.lit(1.0 / ALPHABET) for k in kinds}
        if model is not None:
            level = level.withColumn("tail", F.right("gram", F.lit(size - 1))).join(model, "tail")
            shorter = {k: F.col(f"p_{k}") for k in kinds}
        chance = {k: (F.col(k) + SMOOTHING * shorter[k]) / (F.col(f"all_{k}") + SMOOTHING) for k in kinds}
        # Stored, since the next level would otherwise work out all shorter ones again.
        model = staged(level.select(F.col("gram").alias("tail"), *[chance[k].alias(f"p_{k}") for k in kinds]), "url_model_level")
    return model.select(F.col("tail").alias("gram"), (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """The score that parts held-out accepted from rejected addresses best.

    Maximises the mean of both classes' rates over bins of scores, and lies
    half-way across the gap below the best bin; 0 when a class is missing.
    """
    held = scores.where("held_out and accepted + rejected > 0")
    bins = held.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    )
    best = bins.agg(F.array_sort(F.collect_list(F.struct("bin", "accepted", "rejected"))).alias("bins")).first()["bins"]
    good, bad = sum(b.accepted for b in best), sum(b.rejected for b in best)
    if not good or not bad:
        return 0.0
    found, at, kept_good, cut_bad = 0.0, 0.0, good, 0
    for below, b in zip([best[0], *best], best):
        if (rate := kept_good / good + cut_bad / bad) > found:
            found, at = rate, (below.bin + 1 + b.bin) / 2 * BIN
        kept_good, cut_bad = kept_good - b.accepted, cut_bad + b.rejected
    return at


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict, score`` to ``pages``.

    ``verdict`` is ``allow`` or ``block``; ``score`` is null where a rule
    decides.  A null address, or one without ``://``, has an empty host and
    path and is judged like any other.  Columns of ``pages`` with these names
    are replaced; repeated rows get equal verdicts; an empty table stays empty.
    """
    added = ("host", "path", "rule", "verdict", "score")
    kept = [c for c in pages.columns if c not in added]
    parts = pages.select(F.struct(*kept).alias("page"), host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    ruled = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "address", F.lower(F.concat("host", "path"))
    )
    verdict = F.col("found.verdict")
    addresses = staged(
        ruled.groupBy("address")
        .agg(F.count(F.when(verdict == "allow", 1)).alias("accepted"), F.count(F.when(verdict == "block", 1)).alias("rejected"))
        .withColumns({"held_out": F.pmod(F.xxhash64("address"), F.lit(FOLDS)) == 0, "row": F.monotonically_increasing_id()}),
        "url_addresses",
    )
    taught = addresses.select("address", *[F.when(F.col("held_out"), 0).otherwise(F.col(k)).alias(k) for k in ("accepted", "rejected")])
    ratios = _grams(addresses.select("row", "address")).join(character_model(taught), "gram")
    scores = staged(addresses.join(ratios.groupBy("row").agg(F.avg("ratio").alias("score")), "row"), "url_scores")
    judged = F.when(F.col("score") >= _threshold(scores), "allow").otherwise("block")
    return ruled.join(scores.select("address", "score"), "address", "left").select(
        "page.*",
        "host",
        "path",
        F.col("found.site").alias("rule"),
        F.coalesce(verdict, judged).alias("verdict"),
        F.when(verdict.isNull(), F.col("score")).alias("score"),
    )
