"""Find secrets in texts, scanning each distinct text once per set of rules.

A ledger holds, for each text's SHA-256 digest and version of the rules, the
places found.  A run scans only texts that the ledger lacks under the current
version, adds them, and joins the findings back to every row with that text.
Changing a rule changes the version, so everything is scanned anew; old entries
stay readable.

A plain expression in Spark first picks the texts that can hold a secret at
all.  Only those, usually few, are sent to Python for exact positions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.staging import staged
from viewlake.session import exists

SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; one counts when its
    ``group`` has ``least`` characters.  ``hint`` is an expression that every
    text with a finding matches."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
)


def version_of(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """``kind, start, end`` in characters, by start and then rule."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, {"kind": rule.kind, "start": m.start(), "end": m.end()}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"blob": batch["blob"], "spans": [find_secrets(t, rules) for t in batch["text"]]})

    return texts.select("blob", "text").mapInPandas(spans, f"blob string, spans {SPANS}")


def scan_secrets(
    docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``key, blob, spans`` of every row; ``ledger`` is a folder, made if missing.

    Null texts count as empty and have no spans.  Equal texts share one ledger
    entry however often they occur.
    """
    spark, whole = docs.sparkSession, F.coalesce(F.col(text), F.lit(""))
    hint = "|".join(rule.hint for rule in rules)
    paths = staged(
        docs.select(
            F.col(key).alias("path"), F.sha2(whole, 256).alias("blob"), F.when(whole.rlike(hint), whole).alias("text")
        ),
        "secret_paths",
    )
    seen, version = paths.select("blob", "text"), version_of(rules)
    if exists(spark, f"{ledger}/version={version}"):
        known = spark.read.parquet(f"{ledger}/version={version}").select("blob")
        seen = seen.join(known, "blob", "left_anti")
    clean = seen.where("text is null").select("blob").distinct().withColumn("spans", F.array().cast(SPANS))
    found = _scan(seen.where("text is not null").dropDuplicates(["blob"]), rules)
    clean.unionByName(found).write.mode("append").parquet(f"{ledger}/version={version}")
    entries = spark.read.parquet(f"{ledger}/version={version}")
    # Only texts with findings take part in the join; all others have none.
    findings = entries.where(F.size("spans") > 0)
    return paths.select("path", "blob").join(findings, "blob", "left").select(
        F.col("path").alias(key), "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced; overlapping spans become one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        masked = F.concat(done["out"], gap, F.when(span["start"] >= done["at"], mask).otherwise(""))
        return F.struct(masked.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
