"""Turn the documents table into token ids for training, stage by stage.

Documents that don't read like text go, one document of each group of near
copies stays, secrets are masked, sources are mixed to their weights, and the
texts that are left become SentencePiece ids.  Each stage's result is stored
before the next one reads it, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm.jaccard_join import jaccard_groups
from viewlake.llm.mixing import mix_sources
from viewlake.llm.piece_encoding import decode, encode, read_model
from viewlake.llm.quality_rules import judge_quality
from viewlake.llm.secret_ledger import redact, scan_secrets
from viewlake.llm.staging import staged
from viewlake.session import run_folder
from viewlake.sources.tables import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose statistics look like ordinary text."""
    kept = judge_quality(docs, read_table(spark, sf_dir, "labels")).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = jaccard_groups(docs, size=5, threshold="0.8")
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret found replaced by a mask."""
    found = scan_secrets(docs, run_folder(spark, "secret_ledger")).where(F.size("spans") > 0)
    marked = docs.join(found.select("doc_id", "spans"), "doc_id", "left")
    masked = marked.withColumn("text", redact(F.col("text"), F.col("spans")))
    length = F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return masked.withColumn("n_chars", length.cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "source", "text", encode(F.col("text"), model).alias("ids"))
    exact = decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", keep_readable),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
