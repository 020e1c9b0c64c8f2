"""Score the quality of texts with gradient-boosted trees over document statistics.

Statistics are taken from the bytes and words of whole texts. Trees are grown on histograms: each
statistic is cut into a few bins of equal share, and a split is chosen from the sums of gradients in the
bins. All trees of a model are flattened into arrays, and a batch of texts walks down each
tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import byte_words

STATISTICS = [
    "bytes", "words", "lines", "word_length", "letters", "upper", "digits", "spaces", "sentence_marks", "symbols",
    "beyond_ascii", "distinct_words", "commonest_word", "distinct_trigrams", "capital_words",
]
#: Kinds of bytes, counted for each text.
KINDS = ["lower", "upper", "digit", "newline", "space", "sentence mark", "symbol", "beyond ascii"]
_KIND = np.array(
    [
        7 if b >= 0x80 else 3 if b == 0x0A else 4 if b <= 0x20 else 2 if chr(b).isdigit() else 1 if chr(b).isupper()
        else 0 if chr(b).islower() else 5 if chr(b) in ".,;:?'\"-()" else 6
        for b in range(256)
    ]
)
BINS, DEPTH, TREES, RATE, SHRINK = 32, 4, 60, 0.15, 1.0


class Trees(NamedTuple):
    """``cuts[f]``: bin edges of statistic f. Node n of tree t splits by ``feature[t, n]`` after bin
    ``last_bin[t, n]`` into nodes 2n + 1 and 2n + 2; the nodes of the lowest level have ``value[t]``."""

    cuts: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    value: np.ndarray
    base: float


def statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, statistics`` for each row of ``documents (doc_id, text)``; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in byte_words.slices(batch, "text"):
                values = _statistics(texts).astype(np.float32)
                bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
                lists = pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "statistics"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, statistics array<float>")


def _statistics(texts: byte_words.Texts) -> np.ndarray:
    count = len(texts.bounds) - 1
    size = np.diff(texts.bounds)
    text = np.repeat(np.arange(count), size)
    kinds = np.bincount(text * len(KINDS) + _KIND[texts.data], minlength=count * len(KINDS)).reshape(count, -1)
    words = byte_words.words(texts, byte_words.NOT_SPACE)
    number = np.diff(words.first)
    owner = np.repeat(np.arange(count), number)
    distinct, commonest = _repetition(owner, words.hash, count)
    trigrams, trigram_owner = byte_words.shingles(words, 3)
    distinct_trigrams, _ = _repetition(trigram_owner, trigrams, count)
    capital = np.bincount(owner, _KIND[texts.data[words.start]] == 1, count)
    share, each = kinds / np.maximum(size, 1)[:, None], np.maximum(number, 1)
    return np.stack(
        [
            np.log1p(size), np.log1p(number), np.log1p(kinds[:, 3]), np.bincount(owner, words.end - words.start, count) / each,
            share[:, 0] + share[:, 1], share[:, 1], share[:, 2], share[:, 4], share[:, 5], share[:, 6], share[:, 7],
            distinct / each, commonest / each, distinct_trigrams / np.maximum(np.bincount(trigram_owner, minlength=count), 1),
            capital / each,
        ],
        axis=1,
    )


def _repetition(owner: np.ndarray, keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each owner, and how often it has its commonest one."""
    if not len(keys):
        return np.zeros(count), np.zeros(count)
    order = np.sort(owner.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
    new = np.flatnonzero(np.append(True, order[1:] != order[:-1]))
    times = np.diff(np.append(new, len(order)))
    owner = (order[new] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(count)
    np.maximum.at(most, owner, times)
    return np.bincount(owner, minlength=count), most


def fit(labelled: DataFrame, sample: int = 20_000) -> Trees:
    """Grow trees on ``labelled (doc_id, statistics, label)`` with labels 0 and 1; nulls are left out. At most about
    ``sample`` rows are used, chosen by a hash of ``doc_id``. Without rows there are no trees, and all texts score 0.5."""
    labelled = labelled.select("doc_id", "statistics", "label").dropna(subset=["statistics", "label"])
    share = sample / max(sample, labelled.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = labelled.where(chosen).toArrow()
    if not rows.num_rows:
        none = np.zeros((0, 2**DEPTH), dtype=int)
        return Trees(np.zeros((len(STATISTICS), BINS - 1)), none[:, 1:], none[:, 1:], none.astype(float), 0.0)
    lists = rows.column("statistics").combine_chunks()
    values, labels = lists.flatten().to_numpy().reshape(rows.num_rows, -1), rows.column("label").to_numpy()
    order = np.lexsort((labels, *values.T))  # rows arrive in any order, and sums depend on it
    return grow(values[order], labels[order].astype(np.float64))


def grow(values: np.ndarray, labels: np.ndarray) -> Trees:
    cuts = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
    bins = _bins(values, cuts)
    count, features = bins.shape
    prior = (labels.sum() + 1) / (count + 2)
    base = float(np.log(prior / (1 - prior)))
    total = np.full(count, base)
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, last_bin, value = np.zeros((TREES, inner), int), np.full((TREES, inner), BINS), np.zeros((TREES, leaves))
    columns = np.arange(features) * BINS
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(count, dtype=np.int64)
        for level in range(DEPTH):
            width = 2**level
            cell = ((node - width + 1)[:, None] * features * BINS + columns + bins).ravel()
            sums = [
                np.bincount(cell, np.repeat(x, features), width * features * BINS).reshape(width, features, BINS).cumsum(axis=2)
                for x in (slope, weight)
            ]
            (left, left_weight), (all_slope, all_weight) = sums, (x[:, :, -1:] for x in sums)
            gain = left**2 / (left_weight + SHRINK) + (all_slope - left) ** 2 / (all_weight - left_weight + SHRINK)
            gain = (gain - all_slope**2 / (all_weight + SHRINK)).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            at = slice(width - 1, 2 * width - 1)
            feature[tree, at] = best // BINS
            last_bin[tree, at] = np.where(split, best % BINS, BINS)  # without a split, all go left
            node = 2 * node + 1 + (bins[np.arange(count), feature[tree, node]] > last_bin[tree, node])
        leaf = node - inner
        value[tree] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + SHRINK)
        total += value[tree, leaf]
    return Trees(cuts, feature, last_bin, value, base)


def _bins(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(edges, column, side="left") for edges, column in zip(cuts, values.T)], axis=1)


def predict(trees: Trees, values: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of statistics."""
    bins, rows = _bins(values, trees.cuts), np.arange(len(values))
    total = np.full(len(values), trees.base)
    for feature, last_bin, value in zip(trees.feature, trees.last_bin, trees.value):
        node = np.zeros(len(values), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (bins[rows, feature[node]] > last_bin[node])
        total += value[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def with_scores(measured: DataFrame, trees: Trees) -> DataFrame:
    """``measured``, which has ``statistics``, with ``score`` in their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("statistics")
            values = lists.flatten().to_numpy().reshape(len(lists), len(STATISTICS))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "statistics"}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(predict(trees, values))})

    kept = measured.drop("statistics")
    return measured.select(*kept.columns, "statistics").mapInArrow(run, kept.schema.add("score", "double"))


def accepted(documents: DataFrame, trees: Trees, least_score: float) -> DataFrame:
    """The rows of ``documents`` whose text scores ``least_score`` or more, with all their columns; all rows where
    nothing was learned."""
    if not len(trees.value):
        return documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in byte_words.slices(batch, "text"):
                values = _statistics(texts).astype(np.float32)
                yield part.filter(pa.array(predict(trees, values) >= least_score))

    return documents.mapInArrow(run, documents.schema)
