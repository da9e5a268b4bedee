"""Judge documents by simple statistics and an isolation forest over them.

Each text is measured once: length, symbols, repeated lines and phrases and a
few more.  Fixed rules reject very short and very repetitive texts.  A forest
of random splits, grown on ordinary documents, then isolates unusual ones: the
fewer splits part a document from the rest, the more unusual it is.  The score
beyond which a document goes is calibrated on all labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from viewlake.llm.staging import WORD, staged

WORDS = re.compile(WORD)
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words", "n_distinct_words", "n_open_lines")
#: Labelled good documents from which the forest is grown, at most.
TRAINING_ROWS = 20_000
TREES, ROWS_PER_TREE = 100, 256
#: Width of the score bins among which the threshold is chosen, and the share
#: of good documents that may be lost beyond those the fixed rules reject.
BIN, MOST_LOST = 0.005, 0.001


def measure(text: str) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``."""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        upto = 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + 5 - max(i, upto)
                upto = i + 5
    return (
        len(words),
        len("".join(words)),
        sum(text.count(s) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(str.isupper, words)),
        len(set(words)),
        sum(WORDS.findall(line)[-1][-1] not in ".!?\"'”»…:" for line in lines),
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def counts_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t or "") for t in texts], columns=list(COUNTS), dtype="int64")


def base_failed(words: Column, repeated: Column) -> Column:
    """Fewer than ten words, or more than a fifth in repeated phrases."""
    return (words < 10) | (100 * repeated > 20 * words)


def features(counts: pd.DataFrame) -> np.ndarray:
    """Shares that don't grow with a text's length.

    Repetition is left to the fixed rules; here it would only single out short
    texts with a repeated line.
    """
    words, lines = counts["n_words"].clip(lower=1), counts["n_lines"].clip(lower=1)
    return np.column_stack(
        [
            counts["word_chars"] / words,
            counts["n_symbols"] / words,
            counts["n_capital_words"] / words,
            counts["n_distinct_words"] / words**0.85,
            counts["n_open_lines"] / lines,
        ]
    ).astype(float)


def _mean_depth(rows: int) -> float:
    """Mean depth at which a search in a random tree of so many rows ends."""
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


class IsolationForest:
    """Trees of random splits, kept as arrays with a node's children at 2i + 1 and 2i + 2."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = min(ROWS_PER_TREE, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.zeros((TREES, nodes), np.int16)
        self.split = np.full((TREES, nodes), np.inf)
        self.length = np.zeros((TREES, nodes))
        self.scale = _mean_depth(size) or 1.0
        for tree in range(TREES):
            self._grow(tree, 0, 0, rows[rng.choice(len(rows), size, replace=False)], rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        self.length[tree, node] = depth + _mean_depth(len(rows))
        if depth == self.depth or len(rows) < 2:
            return
        # The range is widened, so that a value beyond all seen ones can be parted too.
        low, high = rows.min(0), rows.max(0)
        reach = np.maximum(high - low, 0.02) * 0.5
        f = rng.integers(rows.shape[1])
        at = rng.uniform(low[f] - reach[f], high[f] + reach[f])
        self.feature[tree, node], self.split[tree, node] = f, at
        right = rows[:, f] >= at
        self._grow(tree, 2 * node + 1, depth + 1, rows[~right], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[right], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (ordinary) to 1 (isolated at once)."""
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for tree in range(TREES):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                split = self.split[tree, node]
                node = np.where(np.isinf(split), node, 2 * node + 1 + (rows[index, self.feature[tree, node]] >= split))
            total += self.length[tree, node]
        return 2.0 ** (-total / TREES / self.scale)


def _score(counts: DataFrame, forest: IsolationForest) -> DataFrame:
    sent = counts.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf(DoubleType())
    def unusual(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(sent.value.score(features(pd.concat(columns, axis=1, keys=COUNTS))))

    return counts.withColumn("score", unusual(*COUNTS))


def _threshold(labelled: DataFrame) -> float:
    """The lowest score that costs few good documents, from all labelled rows."""
    bins = labelled.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(F.count(F.when(F.col("quality") == 1, 1)).alias("good"))
    bins = sorted(bins.collect(), key=lambda b: -b.bin)
    spare = MOST_LOST * sum(b.good for b in bins)
    at = 1.0 + BIN
    for b in bins:
        spare -= b.good
        if spare < 0:
            return at
        at = b.bin * BIN
    return at


def _lowest_hashes(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows whose keys hash lowest.

    A limit alone takes that many rows from every partition to the driver.  So
    rows far beyond the limit are left out first, by their hash.
    """
    share = 1.1 * most / max(rows.count(), 1)
    near = rows.where(F.xxhash64("key") < int((share - 0.5) * 2**64)) if share < 1 else rows
    return near.orderBy(F.xxhash64("key"), "key").limit(most)


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the counts, ``base_failed, score`` and ``kept`` for every row.

    ``labels`` has ``key, quality`` (1 good, 0 bad; null is ignored).  Null
    texts count as empty and are rejected as too short.  Without any good
    labelled document only the fixed rules decide and the score is null.
    """
    counts = staged(docs.select(F.col(key).alias("key"), counts_of(text).alias("n")).select("key", "n.*"), "quality_counts")
    counts = counts.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    known = labels.where("quality is not null").select(F.col(key).alias("key"), "quality")
    taught = counts.where("not base_failed").join(known.where("quality = 1"), "key", "left_semi")
    sample = _lowest_hashes(taught, TRAINING_ROWS).select(*COUNTS).toPandas()
    if sample.empty:
        judged = counts.withColumn("score", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    else:
        scored = staged(_score(counts, IsolationForest(features(sample))), "quality_scores")
        limit = _threshold(scored.where("not base_failed").join(known, "key"))
        judged = scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") < limit))
    return judged.withColumnRenamed("key", key)
