"""Secrets in every version of every file, scanning no content twice.

A ledger holds what was found for each (content, rule version) pair. A run scans only
pairs that the ledger lacks, adds them, and joins the findings to all paths that hold
the content, old and new.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.workspace import path_exists


class SecretRule(NamedTuple):
    """Matches count if the given group has at least ``least`` characters."""
    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    SecretRule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    # Runs too short to count needn't be matched first: a run of 32 begins where its run begins.
    SecretRule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
SPANS = "array<struct<start: long, end: long>>"


def _spans(text: Column, rule: SecretRule) -> Column:
    """Where the rule matches, leftmost first and without overlap; characters, end exclusive."""
    matches = F.struct(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
                       F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
                       F.split(text, rule.pattern).alias("between"))

    def place(m: Column) -> Column:
        sizes = F.zip_with(F.slice(m["between"], 1, F.size(m["whole"])), m["whole"], lambda b, w: (F.length(b) + F.length(w)).cast("long"))
        spans = F.zip_with(_with(sizes, _running_sums), m["whole"],
                           lambda end, w: F.struct((end - F.length(w)).alias("start"), end.alias("end")))
        return F.filter(F.zip_with(spans, m["value"], lambda span, v: F.when(F.length(v) >= rule.least, span)), lambda span: span.isNotNull())

    return F.when(text.rlike(rule.pattern), _with(matches, place)).otherwise(F.array()).cast(SPANS)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """The sum up to each number, by adding what stands 1, 2, 4, ... places before: a few passes, however long the array."""
    doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int"))
    return F.aggregate(doublings, numbers, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))))


def scan_versions(versions: DataFrame, ledger: str, path_cols: Sequence[str], text_col: str = "text",
                  rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """The secrets of every version, by a ledger table at the path ``ledger`` that grows with each run.

    Returns the columns ``path_cols`` of every row with ``blob`` (SHA-256 of the content) and
    ``findings``: an array of (kind, spans) in the order of the rules, without kinds that
    have none. A null text counts as empty. Rows that repeat are answered one by one.

    Copies of a content collapse before the shuffle and are scanned once. A rule with a new
    version scans all contents again; findings of its older versions stay in the ledger, unused.
    """
    spark = versions.sparkSession
    content = F.coalesce(versions[text_col], F.lit(""))
    rows = versions.select(*(versions[c].alias(f"path_{i}") for i, c in enumerate(path_cols)), content.alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    key = lambda rule: f"{rule.kind}@{rule.version}"
    every = F.array(*(F.lit(key(r)) for r in rules))

    if path_exists(spark, ledger):
        known = (spark.read.parquet(ledger).groupBy(F.col("blob").alias("known_blob"))
                 .agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("known")).hint("shuffle_hash"))
        unseen = (rows.select("blob", "text").join(known, F.col("blob") == F.col("known_blob"), "left")
                  .select("blob", "text", F.array_except(every, F.coalesce("known", F.array().cast("array<string>"))).alias("due"))
                  .filter(F.size("due") > 0).distinct())
    else:
        unseen = rows.select("blob", "text").distinct().withColumn("due", every)
    scanned = unseen.select("blob", *(F.when(F.array_contains("due", key(r)), _spans(F.col("text"), r)).alias(f"rule_{i}")
                                      for i, r in enumerate(rules)))
    pairs = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.col(f"rule_{i}").alias("spans"))
                      for i, r in enumerate(rules)))
    scanned.select("blob", F.inline(pairs)).filter("spans is not null").write.mode("append").parquet(ledger)

    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(key(r)), F.lit(i))))
    findings = (spark.read.parquet(ledger).withColumn("rule", order[F.concat_ws("@", "kind", "version")])
                .filter(F.col("rule").isNotNull() & (F.size("spans") > 0))
                .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("rule", "kind", "spans"))).alias("found")))
    findings = findings.select(F.col("blob").alias("found_blob"), F.transform(
        "found", lambda f: F.struct(f["kind"].alias("kind"), f["spans"].alias("spans"))).alias("findings"))
    return (rows.drop("text").join(findings, F.col("blob") == F.col("found_blob"), "left")
            .select(*(F.col(f"path_{i}").alias(c) for i, c in enumerate(path_cols)), "blob",
                    F.coalesce("findings", F.array().cast("array<struct<kind: string, spans: " + SPANS + ">>")).alias("findings")))
