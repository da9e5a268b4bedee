"""The operators applied to whole tables.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns one row per input row or conversation, with digests of texts where the
texts themselves would only repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm import (
    byte_pairs,
    chat_examples,
    embedding_dedup,
    fill_in_middle,
    jaccard_join,
    mixing,
    piece_encoding,
    quality_rules,
    repeated_spans,
    secret_ledger,
    sharding,
    token_alignment,
    url_filter,
)
from viewlake.llm.staging import staged
from viewlake.session import run_folder
from viewlake.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("com/", "allow"),
    url_filter.Rule("example.com/en/", "block"),
    url_filter.Rule("www.example.com/en/", "allow"),
    url_filter.Rule("net/es/", "block"),
    url_filter.Rule("net/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to keep, judged by their addresses alone."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 16 shards of near equal size holds each document, and where."""
    text = F.coalesce("text", F.lit(""))
    docs = staged(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            sharding.slot_of(F.col("doc_id")).alias("virtual_slot"),
        ),
        "shard_rows",
    )
    path = run_folder(spark, "shard_map")
    sharding.store_map(sharding.shard_map(sharding.slot_sizes(docs), 16), path, version=1)
    placed = sharding.place(docs, sharding.read_map(spark, path, version=1), "doc_id")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def conversation_examples(conversations: DataFrame) -> DataFrame:
    """What the training examples of each conversation say, read back.

    Roles and texts are taken from the formatted conversation.  The trained
    text and ``formatted_chars`` come from the examples, each with its whole
    context.
    """
    texts = chat_examples.conversation_texts(chat_examples.chat_pieces(conversations))

    def turn_said(t: Column) -> Column:
        body = F.substring(t["piece"], (t["reply_start"] - t["start"] + 1).cast("int"), (t["reply_end"] - t["reply_start"]).cast("int"))
        return F.concat(chat_examples.role_in(t["piece"]), F.lit("\n"), chat_examples.unescape(body), F.lit("\n"))

    said = F.sha2(F.array_join(F.transform("turns", turn_said), ""), 256)
    examples = chat_examples.with_examples(texts.withColumns({"n_turns": F.size("turns").cast("long"), "turns_sha256": said}))
    example = F.col("example")
    reply = F.substring(example["text"], (example["loss_start"] + 1).cast("int"), (example["loss_end"] - example["loss_start"]).cast("int"))
    read = F.struct(example["target"].alias("target"), chat_examples.unescape(reply).alias("text"), F.length(example["text"]).alias("chars"))
    # The generator keeps whole example texts out of the rows that are grouped.
    replies = examples.select("conv_id", "n_turns", "turns_sha256", F.explode(F.array(F.when(example.isNotNull(), read))).alias("read"))
    learnt = F.array_join(F.transform("replies", lambda r: r["text"]), "")
    return (
        replies.groupBy("conv_id", "n_turns", "turns_sha256")
        .agg(F.array_sort(F.collect_list("read")).alias("replies"), F.coalesce(F.sum("read.chars"), F.lit(0)).cast("long").alias("formatted_chars"))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length(learnt).cast("long").alias("loss_chars"),
            F.sha2(learnt, 256).alias("loss_sha256"),
            "formatted_chars",
            F.size("replies").alias("examples"),
        )
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and long hex strings."""
    found = secret_ledger.scan_secrets(read_table(spark, folder, "documents"), run_folder(spark, "secret_ledger"))
    written = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(written, 256).alias("base_sha256"), written.alias("spans"), "blob")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like text, judged by their statistics."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return judged.select("doc_id", *shown)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to.

    ``tokenizers`` is the folder with ``piece_bpe_32k.model``; by default the
    one named by the environment variable ``TOKENIZER_DIR``.
    """
    model = piece_encoding.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = read_table(spark, folder, "documents").select("doc_id", piece_encoding.encode(F.col("text"), model).alias("ids"))
    both = ids.select("doc_id", "ids", piece_encoding.decode(F.col("ids"), model).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings nearly equal others of their label, and which to keep."""
    found = embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 repeated bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = repeated_spans.repeated_spans(docs).select(
        "doc_id", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        (F.col("n_bytes") - F.coalesce("n_removed", F.lit(0))).alias("n_kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share nine tenths of their three-word sequences, and with how many others."""
    return jaccard_join.jaccard_groups(read_table(spark, folder, "documents"), size=3, threshold="0.9", count_links=True)


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, and put back."""
    docs = read_table(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    written, form = F.col("made.text"), F.col("made.form")
    return docs.select(
        "doc_id",
        "made.n",
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2(written, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(written, form), 256).alias("restored_sha256"),
    )


def document_byte_pairs(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level ids and of the bytes they decode to.

    ``tokenizers`` is the folder with ``byte_bpe_50k.tiktoken``; by default the
    one named by the environment variable ``TOKENIZER_DIR``.
    """
    ranks = byte_pairs.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = read_table(spark, folder, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.packed(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; by default the one named by ``TOKENIZER_DIR``.
    """
    named = lambda name: os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)
    with open(named("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    made = token_alignment.align(F.col("text"), vocabulary, piece_encoding.read_model(named("piece_bpe_32k.model")))
    docs = read_table(spark, folder, "documents").select("doc_id", made.alias("made"))
    rows = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "made.n_a",
            "made.n_b",
            F.size("made.links").cast("long").alias("n_groups"),
            F.size("made.links").cast("long").alias("n_links"),
            F.when(F.col("made.groups") == "", "").otherwise(F.sha2("made.groups", 256)).alias("groups_sha256"),
            "made.links",
        ),
        "aligned_tokens",
    )
    return token_alignment.with_link_scores(rows, "row").drop("row")
