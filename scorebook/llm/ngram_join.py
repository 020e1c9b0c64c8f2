"""Similarity join of whole texts by the Jaccard likeness of their word n-grams.

Two documents link when they share at least ``threshold`` of the n-grams that either has. The
result is each document's component: the documents it reaches over links.

How it works, so that no step pairs up a whole group of documents:

1. Documents with the same set of n-grams form one class; only classes are compared.
2. Each class keeps a sketch, its ``SKETCH`` smallest n-gram hashes. Linked classes share many of
   these, so they also share one of the *rarest* few. Only those bring classes together; wide-spread
   passages and boilerplate never do.
3. Classes that meet are compared exactly, in blocks of bounded size, by vertical partitioning:
   the common order of n-grams is cut into fragments, the overlap of all pairs of a block is
   counted for each fragment on its own, and the counts are summed for each pair.
4. Each block returns a spanning set of links, at most one for each class, and the components
   are found from those.

Step 2 is exact for documents of up to ``threshold * SKETCH`` n-grams. For longer ones it misses a
link with a chance below ``MISSED`` (a binomial tail, as n-gram hashes are random).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm import byte_words
from scorebook.llm.components import connected_components
from scorebook.settings import checkpoint

SKETCH = 64
MISSED = 1e-10
#: Largest block of classes compared at once: so many classes, and so many n-grams in all.
BLOCK_CLASSES, BLOCK_NGRAMS = 1024, 4_000_000
#: Distinct n-grams in a fragment of their common order.
FRAGMENT = 2048


def near_duplicate_components(
    documents: DataFrame, ngram_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """One row ``doc_id, n_shingles, component_id`` for each row of ``documents (doc_id, text)``.

    Words are split by white space, with A-Z in lower case. A text with fewer words than an n-gram
    has its whole sequence as its only one. A null or wordless text has none: it links with nothing
    and is its own component. ``component_id`` is the smallest ``doc_id`` of the component (null
    ids don't count). Repeated rows and repeated ids each keep their row. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    rows = checkpoint(_sketches(documents, ngram_words))
    classes = rows.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    members = checkpoint(_meeting_places(classes, threshold_percent / 100))
    sets = _sets_of(documents, rows, members, ngram_words)
    links = _exact_links(members, sets, threshold_percent)
    roots = connected_components(links)
    firsts = rows.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    linked = roots.join(firsts, roots["node"] == firsts["class"]).select("class", "root", "first_id")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(lowest, "root").select("class", "component_id")
    component = firsts.join(linked, "class", "left").select(
        "class", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return (
        rows.drop("sketch")
        .join(component, "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(documents: DataFrame, ngram_words: int = 5, threshold_percent: int = 80) -> DataFrame:
    """``documents`` without those that reach one of a smaller ``doc_id`` over links. Of repeated rows, equal in
    id and text, one stays. Rows without an id stay. All columns are kept."""
    found = checkpoint(near_duplicate_components(documents, ngram_words, threshold_percent))
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = checkpoint(found.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(once)


def _sets(batch: pa.RecordBatch, ngram_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a batch."""
    for part, texts in byte_words.slices(batch, "text"):
        ngrams, text = byte_words.shingles(byte_words.words(texts, byte_words.NOT_SPACE), ngram_words)
        bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
        for first, last in zip(bounds, bounds[1:]):
            yield np.unique(ngrams[first:last])


def _class_of(ngrams: np.ndarray) -> int:
    """Equal for equal sets alone, but for hash collisions."""
    total = byte_words.mix(ngrams).sum(dtype=np.uint64) + np.uint64(len(ngrams))
    return int(byte_words.mix(np.array([total]))[0].view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _sketches(documents: DataFrame, ngram_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, sizes, sketches = [], [], []
            for ngrams in _sets(batch, ngram_words):
                classes.append(_class_of(ngrams))
                sizes.append(len(ngrams))
                sketches.append(ngrams[:SKETCH].copy())
            columns = [batch.column("doc_id"), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, _lists(sketches)], names=["doc_id", "class", "n_shingles", "sketch"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {id_type}, class long, n_shingles long, sketch array<long>")


def shared_at_least(sketch: int, threshold: float, missed: float) -> int:
    """Hashes that the sketches of two linked sets have in common, but for a chance of ``missed``."""
    tail, shared = 0.0, 0
    while (tail := tail + comb(sketch, shared) * threshold**shared * (1 - threshold) ** (sketch - shared)) < missed:
        shared += 1
    return shared


def _meeting_places(classes: DataFrame, threshold: float) -> DataFrame:
    """Rows ``(hub, class, n)``: classes that may be linked are together under some hub."""
    postings = classes.select("class", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("ngram"))
    common = postings.groupBy("ngram").agg(F.count("*").alias("spread")).where("spread > 1")
    own = Window.partitionBy("class")
    alone = F.col("kept") - F.count("*").over(own)  # rarer than any of those in common
    place = alone + F.row_number().over(own.orderBy("spread", "ngram"))
    needed = F.when(F.col("n") <= threshold * SKETCH, F.ceil(F.round(F.col("n") * threshold, 6))).otherwise(
        shared_at_least(SKETCH, threshold, MISSED)
    )
    rare = postings.join(common, "ngram").withColumn("place", place).where(F.col("place") <= F.col("kept") - needed + 1)
    hubs = rare.groupBy("ngram").agg(F.min("class").alias("hub"), F.count("*").alias("met")).where("met > 1")
    return rare.join(hubs, "ngram").select("hub", "class", "n").distinct()


def _sets_of(documents: DataFrame, rows: DataFrame, members: DataFrame, ngram_words: int) -> DataFrame:
    """``(class, ngrams)`` of the classes in ``members``, from the text of one document of each."""
    wanted = members.select("class").distinct()
    chosen = rows.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id")).join(wanted, "class")
    chosen = chosen.select("class", F.col("doc_id").alias("chosen_id"))
    texts = documents.join(chosen, documents["doc_id"].eqNullSafe(chosen["chosen_id"])).select("class", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("class").to_pylist()
            # where ids repeat, a text of another class may have come along
            found = [(key, ngrams) for key, ngrams in zip(keys, _sets(batch, ngram_words)) if _class_of(ngrams) == key]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in found], pa.int64()), _lists([ngrams for _, ngrams in found])],
                names=["class", "ngrams"],
            )

    return texts.mapInArrow(run, "class long, ngrams array<long>").dropDuplicates(["class"])


def _exact_links(members: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is linked within each hub. A hub with many members is cut
    into blocks, and each pair of its blocks is a task of its own."""
    weight = members.groupBy("hub").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n") / BLOCK_NGRAMS)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    placed = members.join(weight, "hub").select(
        "hub", "class", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    placed = placed.select("hub", "class", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def run(block: pa.Table) -> pa.Table:
        classes = block.column("class").to_numpy()
        lists = block.column("ngrams").combine_chunks()
        bounds = lists.offsets.to_numpy()
        ngrams = lists.values.to_numpy()[bounds[0] : bounds[-1]]
        root = linked_to(ngrams, np.diff(bounds), threshold_percent)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": classes[tied], "b": classes[root[tied]]})

    return placed.join(sets, "class").groupBy("hub", "i", "j").applyInArrow(run, "a long, b long")


def linked_to(ngrams: np.ndarray, sizes: np.ndarray, threshold_percent: int) -> np.ndarray:
    """For sets given end to end, the first set that each one reaches over links among them."""
    count = len(sizes)
    overlap = np.zeros((count, count), dtype=np.float32)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(ngrams, kind="stable")
    ngrams, owner = ngrams[order], owner[order]
    new = np.ones(len(ngrams), dtype=bool)
    new[1:] = ngrams[1:] != ngrams[:-1]
    number = np.cumsum(new) - 1
    common = np.bincount(number)[number] > 1
    owner, new = owner[common], new[common]
    number = np.cumsum(new) - 1
    for start in range(0, int(new.sum()), FRAGMENT):
        first, last = np.searchsorted(number, (start, start + FRAGMENT))
        fragment = np.zeros((count, FRAGMENT), dtype=np.float32)
        fragment[owner[first:last], number[first:last] - start] = 1
        overlap += fragment @ fragment.T
    either = sizes[:, None] + sizes[None, :] - overlap
    linked = 100 * overlap.astype(np.float64) >= threshold_percent * either
    root = np.arange(count)
    while True:
        nearest = np.where(linked, root[None, :], count).min(axis=1, initial=count)
        nearest = np.minimum(root, nearest)
        nearest = nearest[nearest]
        if (nearest == root).all():
            return root
        root = nearest
