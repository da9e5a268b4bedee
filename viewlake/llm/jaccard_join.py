"""Link documents whose sets of word n-grams nearly agree.

N-grams are dealt into groups by their hashes, which gives each document a
vector of group counts.  The overlap of two sets is at most the sum of the
smaller counts, so most pairs are ruled out without comparing the sets.

Which documents to compare at all follows from the threshold: two linked sets
differ in at most a known number of n-grams, so when they are dealt into one
group more than that, one group is the same in both.  Documents are joined on
the contents of such groups, which misses no link.  They are dealt into more
groups than that needs, and each document leaves out as many of its groups as
are to spare, those that most documents share.  So a phrase or passage that many
documents quote doesn't bring them together.  Chains of shared groups form
families, and only the members of a family are compared.  A large family is cut
into blocks, and every pair of blocks goes to a task of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.staging import WORD, staged
from viewlake.operators.components import connected_components

WORDS = re.compile(WORD)
#: Length of the count vectors.
COUNTS = 64
#: Sizes of sets from one band of sizes to the next.
BAND = 1.35
#: Groups for each one needed, so that the most common ones can be left out.
SPARE = 1.25
#: N-grams that one task compares with as many others.
BLOCK = 3_000_000
#: Word hashes kept by a task, which then starts anew.
TABLE_WORDS = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, with A-Z in lower case."""

    def __missing__(self, word: str) -> int:
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word.encode().lower())
        return out

    def ngrams(self, text: str, size: int) -> np.ndarray:
        """The sorted hashes of a text's distinct n-grams; a shorter text is one."""
        words = np.array([self[w] for w in WORDS.findall(text)], np.uint64)
        size = min(size, len(words))
        if not size:
            return words
        out = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            out = _mixed(out * _ODD + words[i : len(words) - size + 1 + i])
        return np.unique(out)


def most_apart(size: int, threshold: Fraction) -> int:
    """How many n-grams may differ in all if the larger set has ``size``."""
    return math.floor(2 * size * (1 - threshold) / (1 + threshold))


def group_signatures(ngrams: np.ndarray, threshold: Fraction) -> list[tuple[int, np.ndarray]]:
    """Hashes of group contents, and how many of them are to spare.

    Sets are grouped as the largest set of their band of sizes needs, and also
    as in the next band if a linked set can lie there.  Linked unequal sets share
    a hash of one band even if each leaves out as many of that band as it has to
    spare, chosen from the end of one order of all hashes.
    """
    size, out = len(ngrams), []
    band = math.floor(math.log(size, BAND) + 1e-9) if size else 0
    for b in (band, band + 1):
        low, high = math.ceil(BAND**b) - 1, math.ceil(BAND ** (b + 1)) + 1
        apart = most_apart(high, threshold)
        if not apart or (b > band and size < threshold * low):
            continue
        groups = math.ceil(SPARE * (apart + 1))
        group = (ngrams >> np.uint64(16)) % np.uint64(groups)
        sums, used = np.zeros(groups, np.uint64), np.bincount(group.astype(np.int64), minlength=groups) > 0
        np.add.at(sums, group, _mixed(ngrams + np.uint64(b)))
        signatures = _mixed(sums + np.arange(groups, dtype=np.uint64) * _ODD + np.uint64(b))
        signatures = signatures & ~np.uint64(1) | np.uint64(b % 2)  # tells a set's two bands apart
        # Empty groups are the last of the order, so they go first.
        filled = int(used.sum())
        out.append((filled - apart - 1, signatures[used]) if filled > apart else (0, signatures))
    return out


def _profiles(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """``id, ngrams`` (their number), ``digest`` of the set, and ``bands``.

    ``bands`` holds the signatures of each band and the number to spare.
    """

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in incoming:
            sets = [table.ngrams(text, size) for text in batch.column(1).to_pylist()]
            bands = [group_signatures(s, threshold) for s in sets]
            flat = [band for found in bands for band in found]
            hashes = np.concatenate([np.zeros(0, np.uint64), *(signatures for _, signatures in flat)]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(s) for _, s in flat)]), pa.int32()), pa.array(hashes))
            each = pa.StructArray.from_arrays([pa.array([spare for spare, _ in flat], pa.int32()), lists], ["spare", "signatures"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, bands)]), pa.int32()), each),
                ],
                ["id", "ngrams", "digest", "bands"],
            )

    return docs.mapInArrow(batches, "id long, ngrams long, digest binary, bands array<struct<spare: int, signatures: array<long>>>")


def _shared_groups(profiles: DataFrame) -> DataFrame:
    """``a, b``: sets to compare, each tied to the first one with an equal group.

    Groups of one set alone come first in the order of groups, then the others
    by the number of documents that have them.
    """
    group = Window.partitionBy("signature")
    bands = profiles.select(F.xxhash64("digest").alias("node"), F.explode("bands").alias("band"))
    groups = bands.select("node", "band.spare", F.explode("band.signatures").alias("signature"))
    shared = groups.select(
        "node", "spare", "signature", F.min("node").over(group).alias("first"), F.max("node").over(group).alias("last"), F.count("*").over(group).alias("rows")
    ).where("first <> last")
    common = shared.groupBy("node", "spare", F.col("signature").bitwiseAND(1).alias("band")).agg(F.array_sort(F.collect_set(F.struct("rows", "signature", "first"))).alias("groups"))
    kept = F.slice("groups", F.lit(1), F.greatest(F.size("groups") - F.col("spare"), F.lit(0)))
    return common.select(F.explode(kept).alias("group"), "node").select(F.col("group.first").alias("a"), F.col("node").alias("b"))


def linked_sets(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: Fraction, copies: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first member of its group, over links between blocks,
    and the number of rows it links with.

    ``left`` and ``right`` tell which sets are in either block, ``copies`` how
    many rows have each set.  Without ``copies`` no links are counted, and sets
    already in one group aren't compared again.
    """
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([np.bincount((s % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS) for s in sets]).astype(np.int32)
    share = threshold / (1 + threshold)  # of both sizes together, that an overlap must reach
    head, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if copies is not None:
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        held = np.zeros(numbers.max() + 1, np.int32)
        numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    for i in range(1, len(sets)):
        other = (left[:i] & right[i]) | (right[:i] & left[i])
        if copies is None:
            other &= head[:i] != head[i]
        near = np.flatnonzero(other & (sizes[:i] >= float(threshold) * sizes[i] - 1) & (sizes[i] >= float(threshold) * sizes[:i] - 1))
        bound = np.minimum(counts[near], counts[i]).sum(1)
        near = near[bound >= float(share) * (sizes[near] + sizes[i]) - 1e-6]
        if copies is not None and len(near):
            held[numbers[i]] = 1
            common = np.add.reduceat(held[np.concatenate([numbers[j] for j in near])], np.cumsum(sizes[near]) - sizes[near])
            held[numbers[i]] = 0
            near = near[common * threshold.denominator >= threshold.numerator * (sizes[i] + sizes[near] - common)]
            links[i] += copies[near].sum()
            links[near] += copies[i]
            if (head[near] != head[i]).any():
                tied = np.append(head[near], i)
                head[np.isin(head, tied)] = tied.min()
            continue
        for j in near:
            if head[j] != head[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common * threshold.denominator >= threshold.numerator * (sizes[i] + sizes[j] - common):
                    low, high = sorted((head[i], head[j]))
                    head[head == high] = low
    return head, links


def _compare(rows: pd.DataFrame, size: int, threshold: Fraction, count_links: bool) -> pd.DataFrame:
    table, found = WordHashes(), []
    for (_, low, high), part in rows.groupby(["family", "low", "high"]):
        part = part.sort_values("id")
        ids, block = part["id"].to_numpy(), part["block"].to_numpy()
        copies = part["copies"].to_numpy() if count_links else None
        head, links = linked_sets([table.ngrams(t, size) for t in part["text"]], block == low, block == high, threshold, copies)
        tied = (head != np.arange(len(ids))) | (links > 0)
        found.append(pd.DataFrame({"a": ids[tied], "b": ids[head[tied]], "links": links[tied]}))
    return pd.concat(found)


def jaccard_groups(
    docs: DataFrame, size: int = 5, threshold: str = "0.8", key: str = "doc_id", text: str = "text", count_links: bool = False
) -> DataFrame:
    """``key, n_shingles, component_id`` of every row.

    Rows link when the Jaccard similarity of their sets of ``size`` words is at
    least ``threshold``, a decimal number taken exactly.  ``component_id`` is
    the smallest key reachable over links.  A text with fewer words is one
    n-gram; null and empty texts have none and link with nothing.  With
    ``count_links``, ``n_links`` is added: the number of other rows that link
    with the row itself.  Every pair that may link is then compared; without
    it, only as many as the groups need.
    """
    limit = Fraction(threshold)
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    profiles = staged(_profiles(texts, size, limit), "ngram_profiles")
    # Equal sets are compared once; 64 bits of the digest suffice to find families.
    families = connected_components(_shared_groups(profiles))
    sets = profiles.where("ngrams > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("ngrams").alias("ngrams"), F.count("*").alias("copies"))
    members = staged(
        sets.withColumn("node", F.xxhash64("digest")).join(families.withColumnRenamed("component", "family"), "node").select("family", "id", "ngrams", "copies"), "ngram_families"
    )
    sizes = members.groupBy("family").agg(F.sum("ngrams").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK).cast("int")
    pairs = (
        members.join(sizes, "family")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("family", "id", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    bundles = 1 + (members.agg(F.sum("ngrams")).first()[0] or 0) // BLOCK
    # The members grow with the input, so they are never broadcast.
    compared = pairs.hint("merge").join(texts, "id").withColumn("bundle", F.pmod(F.xxhash64("family", "low", "high"), F.lit(bundles)))
    links = compared.groupBy("bundle").applyInPandas(lambda p: _compare(p, size, limit, count_links), "a long, b long, links long")
    if count_links:
        links = staged(links, "ngram_links")
    groups = connected_components(links.select("a", "b"))
    found = sets.join(groups, sets["id"] == groups["node"], "left").select("digest", "id", "copies", F.coalesce("component", "id").alias("component"))
    added = []
    if count_links:
        others = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        found = found.join(others, "id", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        added = [F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")]
    return profiles.join(found.drop("id", "copies", "links"), "digest", "left").select(
        F.col("id").alias(key),
        F.col("ngrams").alias("n_shingles"),
        F.when(F.col("ngrams") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
        *added,
    )
