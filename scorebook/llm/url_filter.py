"""Allow or block URLs: by a list of rules and, where none fits, by their character n-grams.

The n-grams of host and path are hashed into features of a logistic regression. It learns from a small
labelled table of URLs; the verdicts of the rules can serve as one.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
#: About so many labelled URLs of each verdict are learned from.
LEARNED_OF_EACH = 10_000


class Rule(NamedTuple):
    """A verdict for ``host`` and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def best_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """``struct<verdict, host, path>`` of the longest rule that fits, or NULL; of equally long ones a block wins.
    Each URL is compared with all rules, so the list should have thousands of them at most."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r))
    listed = json.dumps([rule._asdict() for rule in ranked])
    known = F.from_json(F.lit(listed), "array<struct<verdict: string, host: string, path: string>>")

    def fits(rule: Column) -> Column:
        below = F.endswith(host, F.concat(F.lit("."), rule["host"]))
        return ((host == rule["host"]) | below) & F.startswith(path, rule["path"])

    return F.get(F.filter(known, fits), F.lit(0))


def _with_grams(urls: DataFrame) -> DataFrame:
    text = F.concat(F.lit(" "), "host", "path", F.lit(" "))
    windows = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in GRAM_LENGTHS]
    return urls.withColumn("_grams", F.concat(*windows))


def sample_of_each(labelled: DataFrame, key: str, size: int = LEARNED_OF_EACH) -> DataFrame:
    """About ``size`` rows of each ``verdict``, chosen by a hash of ``key``, whose values should differ."""
    counts = {row.verdict: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    place = F.pmod(F.xxhash64(key), F.lit(1 << 32)) / (1 << 32)
    share = F.lit(0.0)
    for verdict in (ALLOW, BLOCK):
        share = F.when(F.col("verdict") == verdict, size / max(counts.get(verdict, 0), 1)).otherwise(share)
    return labelled.where(place < share)


def fit(labelled: DataFrame) -> PipelineModel | None:
    """Learn from ``host, path, verdict``. Both verdicts weigh alike, however rare one is. Without examples of
    both there is nothing to learn: None."""
    counts = {row.verdict: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    if not counts.get(ALLOW) or not counts.get(BLOCK):
        return None
    blocked = F.col("verdict") == BLOCK
    rows = _with_grams(labelled).select(
        "_grams", blocked.cast("double").alias("_label"),
        F.when(blocked, 1 / counts[BLOCK]).otherwise(1 / counts[ALLOW]).alias("_weight"),
    )
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_label", weightCol="_weight", rawPredictionCol="_raw",
        probabilityCol="_probability", predictionCol="_prediction", regParam=1e-4, maxIter=60, standardization=False,
    )
    return Pipeline(stages=[hashing, regression]).fit(rows)


def judge(urls: DataFrame, key: str, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """``key, host, path, rule, verdict, score`` for each row of ``urls``, which has a ``url`` column.

    ``rule`` is the longest one that fits. Where none does, ``score``, the chance that the URL is one to block,
    decides: 0.5 or more blocks. ``labelled`` (``url, verdict``) is what the regression learns from; by default a
    bounded sample of ``urls`` with the verdicts of the rules. With nothing to learn from, ``score`` is NULL and
    URLs are allowed. Null and malformed URLs have an empty host and path and are judged like others.
    """
    host, path = host_and_path(F.col("url"))
    split = urls.select(key, host.alias("host"), path.alias("path"))
    ruled = split.withColumn("_best", best_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        examples = ruled.where("_best IS NOT NULL").select(key, "host", "path", "_best.verdict")
        examples = sample_of_each(examples, key)
    else:
        examples = labelled.select(host.alias("host"), path.alias("path"), "verdict")
    model = fit(examples.select("host", "path", "verdict").distinct())
    if model is None:
        scored = ruled.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.transform(_with_grams(ruled)).withColumn("score", vector_to_array("_probability")[1])
    learned = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        key, "host", "path", F.concat("_best.host", "_best.path").alias("rule"), F.coalesce("_best.verdict", learned).alias("verdict"), "score"
    )
