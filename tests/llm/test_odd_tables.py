"""Many languages, long common beginnings, other splits, and tables without rows or labels. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import language, queries, sharding, warc


def test_more_languages_than_a_byte_counts():
    evidence = np.zeros((4, 300))
    evidence[np.arange(4), [299, 299, 43, 43]] = 50
    assert language.best_path(evidence, np.array([0, 4]), 12.0).tolist() == [299, 299, 43, 43]


def test_strings_that_begin_alike_fall_into_different_cells(spark):
    rows = [(n, f"https://example.org/dump_{n % 8}", None if n % 4 else "x") for n in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string")
    placed = sharding.hilbert_shards(table, ["source"], 8, ["doc_id"]).toPandas()
    assert placed.groupby("shard")["source"].nunique().tolist() == [1] * 8
    assert sharding.hilbert_shards(table, ["lang", "source"], 3).groupBy("shard").count().count() == 3


def test_archives_read_again_in_other_splits(spark, scratch_dir):
    rng = random.Random(6)
    text = lambda: "".join(rng.choices("abc é\r\n", k=rng.randrange(400)))
    pages = [(n, "http://a/", text() + (warc.MAGIC + text() if n % 3 == 0 else "")) for n in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(table, f"{scratch_dir}/a")
    records = warc.read_archives(spark, f"{scratch_dir}/a")
    kept = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key, value in zip(kept, ("3000", "1")):
            spark.conf.set(key, value)
        found = {row.page_id: row.payload_bytes for row in records.collect()}
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert found == {page: len(html.encode()) for page, _, html in pages}


@pytest.fixture()
def corpus(spark, scratch_dir):
    """Writes a small corpus and returns its folder."""

    def write(documents, labels=(), benchmark=(), n_chars=True):
        docs = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string")
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long")) if n_chars else docs
        docs.write.parquet(f"{scratch_dir}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
        return scratch_dir

    return write


def test_pipeline(spark, corpus):
    rng = random.Random(8)
    write = lambda n: " ".join(rng.choice(["sun", "moon", "tree", "river"]) + str(rng.randrange(400)) for _ in range(n))
    passage, item = write(60), write(12)
    texts = {1: write(50), 3: f"{write(30)} {passage}", 4: f"{passage} {write(30)}", 5: f"{write(20)} {item} {write(20)}", 6: write(40), 7: None}
    texts[2] = texts[1] + " end"  # a near copy
    folder = corpus([(key, text, "en", "s") for key, text in texts.items()], benchmark=[(1, item)], n_chars=False)
    sequences = corpus_pipeline.run(spark, folder)
    kept = {row.doc_id for row in sequences.select("doc_id").distinct().collect()}
    assert kept == {1, 3, 4, 6, 7}
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {key: [] for key in kept}
    for row in sequences.orderBy("doc_id", "start").collect():
        ids[row.doc_id] += np.frombuffer(row.ids, dtype="<u4").tolist()
    assert tokenizer.decode(ids[6][:-1]) == texts[6] and ids[7] == [0]
    assert not set(passage.split()[5:-5]) & set(tokenizer.decode(ids[3][:-1]).split()[31:])


def test_tables_without_rows(spark, corpus):
    folder = corpus([])
    jobs = [queries.languages, queries.quality_scores, queries.near_duplicates, queries.benchmark_contamination, corpus_pipeline.run]
    assert [job(spark, folder).count() for job in jobs] == [0] * len(jobs)


def test_texts_without_labels(spark, corpus):
    folder = corpus([(1, "some text", None, None), (2, None, "en", None), (3, "", "en", "s")])
    assert {(row.lang_pred, row.score) for row in queries.languages(spark, folder).collect()} <= {("und", 0.0), ("en", 1.0)}
    assert {row.score for row in queries.quality_scores(spark, folder).collect()} == {0.5}
