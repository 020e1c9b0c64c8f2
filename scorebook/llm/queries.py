"""Jobs over a folder of corpus tables, with production settings.

Each takes ``(spark, data_dir)``; ``data_dir`` holds ``documents.parquet (doc_id, text, lang, source)`` and,
where a job names them, ``benchmark``, ``labels`` and ``pages``. They run over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.fs import new_run_dir, remove_own_dir
from scorebook.llm import decontamination, fingerprints, language, licences, ngram_join, packing, passages, quality, sharding, url_filter, warc
from scorebook.settings import checkpoint, checkpoint_root

SHARDS = 40
ACCEPTED_SCORE = 0.7
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return ngram_join.near_duplicate_components(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a model that never saw a third of them (``held_out``)."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language.fit(documents.where(~held_out))
    found = language.label_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages of benchmark items."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose last third is the start of the next document, and how
    alike they are. The next document has the next lower id."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, data_dir, "documents").select("doc_id", text.alias("text"))
    signed = documents.withColumn("signature", fingerprints.signature(F.col("text")))
    paired = fingerprints.next_rows(signed, "doc_id", ["text", "signature"])
    n_chars = F.char_length("text").cast("long")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), n_chars.cast("int") - third), F.substring("next.text", F.lit(1), third)
    )
    changed = paired.select("doc_id", n_chars.alias("n_chars"), "signature", "next.signature", edited.alias("edited")).toDF(
        "doc_id", "n_chars", "signature", "next_signature", "edited"
    )
    changed = changed.withColumn("edited_signature", fingerprints.signature(F.col("edited")))
    return changed.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("signature")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        fingerprints.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur more than once."""
    cleaned = passages.without_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, by a model that never saw the labels of a quarter of them (``held_out``)."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    measured = checkpoint(quality.statistics(_table(spark, data_dir, "documents")))
    trees = fitted_quality(measured.where(~held_out), _table(spark, data_dir, "labels"))
    return quality.with_scores(measured, trees).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )


def fitted_quality(measured: DataFrame, labels: DataFrame) -> quality.Trees:
    labels = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    return quality.fit(measured.join(labels, "doc_id"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard for each document, along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.hilbert_shards(rows, ["source", "lang", "size"], SHARDS, ties=["text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces into which each document is cut for training, with a checksum of their tokens."""
    pieces = packing.power_of_two_sequences(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report each record as it reads back."""
    folder = new_run_dir(checkpoint_root(spark), "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    found = checkpoint(records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    remove_own_dir(spark, folder, made_by_this_run=True)
    return found


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return licences.licence_notices(_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules or by what they teach about n-grams."""
    return url_filter.judge(_table(spark, data_dir, "pages"), "page_id", URL_RULES)
