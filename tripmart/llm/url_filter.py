"""Allow or block web pages by their address: listed rules first, a learned judge for the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM = 4
FEATURES = 1 << 12
#: The classifier is fitted on at most so many different addresses of either verdict.
TRAINING_ROWS = 20_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """``rule`` and ``verdict`` of the longest rule whose host is the address's or a parent of it, and whose path
    begins the address's; null if none does."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(F.lit(None).cast("struct<rule: string, verdict: string>"), *(
        F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """The addresses that a rule decides, with its verdict: ``url`` and ``verdict``."""
    urls = pages.select(pages[url_col].alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return urls.select("url", matching_rule(rules, F.col("host"), F.col("path"))["verdict"].alias("verdict"))


def _ngrams(host: Column, path: Column) -> Column:
    """Runs of characters of the address between marks, so that ends of host and path tell."""
    text = F.concat(F.lit("<"), host, F.lit("|"), path, F.lit(">"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - NGRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(NGRAM)))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url", training_rows: int = TRAINING_ROWS, default: str = "allow") -> DataFrame:
    """Whether each page's address is allowed.

    A rule decides where one fits. Other addresses are judged by logistic regression on
    hashed character n-grams of host and path, fitted on at most ``training_rows`` different
    addresses of either verdict in ``labelled`` (``url`` and ``verdict``), chosen by a hash of the
    address and weighted so that both verdicts count as often as in all of them. Returns ``id``,
    ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``block_score``.

    Null addresses and such without :// have an empty host and path, and are judged by the
    classifier like others. If no labelled address tells anything, the verdict is ``default``.
    """
    parts = lambda df, url: df.withColumns({"host": host_of(url), "path": path_of(url)})
    rows = parts(pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")), F.col("url"))
    rows = rows.withColumns({"listed": matching_rule(rules, F.col("host"), F.col("path")),
                             "grams": _ngrams(F.col("host"), F.col("path"))})
    known = labelled.select("url", "verdict").filter(F.col("verdict").isin("allow", "block")).distinct()
    totals = {r["verdict"]: r["count"] for r in known.groupBy("verdict").count().collect()}
    if len(totals) == 2:
        allowed, blocked = (
            known.filter(F.col("verdict") == verdict).orderBy(F.xxhash64("url"), "url").limit(training_rows)
            .withColumn("weight", F.lit(max(1.0, totals[verdict] / training_rows))) for verdict in ("allow", "block"))
        chosen = parts(allowed.union(blocked), F.col("url")).select(
            _ngrams(F.col("host"), F.col("path")).alias("grams"), (F.col("verdict") == "block").cast("double").alias("blocked"), "weight")
        judge = Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(labelCol="blocked", weightCol="weight", regParam=0.001, maxIter=30, probabilityCol="odds")]).fit(chosen)
        rows = judge.transform(rows).withColumn("block_score", vector_to_array("odds")[1])
    else:
        rows = rows.withColumn("block_score", F.lit(1.0 if default == "block" else 0.0))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rows.select("id", "host", "path", "listed.rule", F.coalesce("listed.verdict", learned).alias("verdict"), "block_score")
