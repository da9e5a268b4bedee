"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target divided by its size.  Documents are put in an order within their source
(by length class, then at random), expected copies are summed along it from one
random offset, and a document is taken once for each whole number its stretch
crosses.  Length classes keep the words taken close to the target.

The running sum is a row's rank times a constant, and ranks come from counts of
small blocks, so no task holds a whole source.  Only the table of sources, one
row each, is sorted in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.staging import WORD, staged

#: Length classes per doubling of a document's length.
CLASSES_PER_DOUBLING = 8
#: Blocks in which the rows of one source and length class are numbered.
BLOCKS = 256


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``.

    Sources in order of their names (null last) take the weights in turn and
    share ``share`` times all words by them.  A target stops at ``most`` times
    its source's size; what is over goes to the others by weight.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    table = sources.withColumn("weight", weight.cast("double")).withColumn("cap", most * F.col("source_size"))
    table = table.withColumn("room", F.col("cap") / F.col("weight"))
    # With the sources of least room at their caps, the others share the rest.
    capped, weighed = (F.coalesce(F.sum(c).over(by_room), F.lit(0.0)) for c in ("cap", "weight"))
    level = (share * F.sum("source_size").over(every) - capped) / (F.sum("weight").over(every) - weighed)
    table = table.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(every)["level"]
    return table.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """``key, source, size, source_size, target, copies`` of every document.

    ``size`` counts words (0 for a null text) and ``copies`` says how often
    the mix takes the document, at most ``most`` times rounded up.  The result
    depends only on the rows and the seed.  Null sources are a source of their
    own; a source without words has the target 0 and gives nothing.
    """
    sized = staged(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words_in(F.col(text)).alias("size")), "mix_sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, most)
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    ranked = sized.select(
        "key",
        "size",
        name.alias("name"),
        F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES_PER_DOUBLING)).otherwise(-1).alias("class"),
        F.xxhash64("key", F.lit(seed)).alias("lot"),
    ).withColumn("block", F.pmod("lot", F.lit(BLOCKS)))
    group = ["name", "class", "block"]
    blocks = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    classes = ranked.groupBy("name", "class").agg(F.count(F.lit(1)).alias("rows"))
    up_to = lambda by, order: F.sum("rows").over(Window.partitionBy(*by).orderBy(order)) - F.col("rows")
    starts = blocks.select(*group, up_to(["name", "class"], "block").alias("in_class")).join(
        classes.select("name", "class", up_to(["name"], "class").alias("in_source")), ["name", "class"]
    )
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("lot", "key"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("in_source") + F.col("in_class") + F.col("rank")
    crossed = F.floor(offset + place * F.col("expected")) - F.floor(offset + (place - 1) * F.col("expected"))
    return (
        ranked.withColumn("rank", rank)
        .join(starts, group)
        .join(targets.withColumn("name", name).withColumn("expected", expected), "name")
        .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", F.least(crossed, F.ceil(F.lit(most))).alias("copies"))
    )
