"""Turn a folder of corpus tables into training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``: ``docs`` is what the stage before it kept, and
``data_dir`` holds the tables it consults. Every stage but the last returns the columns of ``docs``.

``documents`` has ``doc_id`` and ``text``; other columns are kept, and ``n_chars`` is brought up to date. A null text
counts as an empty one, rows that repeat are documents of their own, and an empty table gives an empty result. Without
``labels`` no document is rejected, and without ``benchmark`` none counts as contaminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.fs import new_run_dir, remove_own_dir
from scorebook.llm import decontamination, ngram_join, packing, passages, quality, queries
from scorebook.settings import checkpoint, checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    trees = queries.fitted_quality(checkpoint(quality.statistics(docs)), labels)
    return quality.accepted(docs, trees, queries.ACCEPTED_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    cut = passages.without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a ``benchmark`` item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.power_of_two_sequences(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to a folder of this run under the session's
    checkpoint folder; those of earlier stages are removed once they are used."""
    docs, used = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for _, stage in STAGES:
        written = new_run_dir(checkpoint_root(spark), "corpus")
        stage(spark, docs, data_dir).write.parquet(written)
        if used:
            remove_own_dir(spark, used, made_by_this_run=True)
        docs, used = spark.read.parquet(written), written
    return docs
