"""Remove passages that occur more than once in a corpus, found by a distributed suffix array.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere else, in another
text or in the same one. Which strings repeat is judged on the input, so all copies go.

Suffixes that start with the same ``length`` bytes are neighbours in the sorted order of all
suffixes. That order is built in buckets: splitters sampled from the leading bytes of suffixes cut it
into ranges, and each bucket is sorted and compared on its own. Suffixes are ordered by their leading
bytes and then by a 64-bit fingerprint of the ``length`` bytes, so equal ones never lie on both sides
of a boundary, and a very common beginning spreads over several buckets.

Most suffixes need not take part. In each window of ``length`` bytes, the smallest hash of
``GRAM`` bytes is the window's anchor. Equal windows have equal anchors, and windows in a row with one
anchor form a run. A first round compares runs: a run that occurs twice repeats as a whole, and one
whose anchor occurs nowhere else (or only in equal runs) needs no look. Only the windows of the
remaining runs, those at the edges of repeated passages, go into the suffix array.

The work moves in blocks of whole documents, compressed. Each block sends a fingerprint once per
bucket however often it holds it, so a passage in a third of all documents loads no bucket more than
any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.llm import byte_words
from scorebook.settings import checkpoint

GRAM = 100
#: Text in a block of documents, and runs for each bucket.
BLOCK_BYTES, BUCKET_RUNS = 4 << 20, 250_000
#: Text searched at a time; temporary arrays take about 100 times as much.
SEARCHED_BYTES = 1 << 19
#: Suffixes that a block gives to the sample from which splitters are taken.
SAMPLED = 64
UNIQUE, REPEATED, REPEATED_FIRST = 0, 1, 2
ADDED = StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")


def without_repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with the repeated bytes taken out of ``text``, and how much went.

    Added: ``n_bytes`` and ``n_removed`` (UTF-8 bytes), ``n_spans`` (removed runs) and ``kept_sha256``
    (of the remaining bytes). Where a removed run begins or ends inside a character, ``text`` also
    loses the rest of that character; ``kept_sha256`` is of the exact bytes. A null text stays null and
    counts as empty. Each row stays, repeated or not. Columns named like the added ones are replaced.
    """
    documents = documents.select(*[c for c in documents.columns if c.lower() not in ADDED.names])
    blocks = checkpoint(_blocks(documents, length))
    buckets = 1 + (blocks.agg(F.sum("runs")).first()[0] or 0) // BUCKET_RUNS
    splitters = _splitters(blocks, buckets)
    blocks = blocks.select("block", "rows")
    runs = checkpoint(_compared(_keys(_with_found(blocks, None), _run_keys(length, buckets))))
    windows = _compared(_keys(_with_found(blocks, runs), _window_keys(length, splitters)))
    return _cleaned(_with_found(blocks, runs.unionByName(windows)), documents, length)


#: How the buckets tell a block about its keys.
KEY_STATE = np.dtype([("key", np.uint64), ("state", np.uint8)])


class Runs(NamedTuple):
    """Runs of windows: the first and last start, the anchor's hash and the hash of all their bytes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _runs(texts: byte_words.Texts, length: int) -> tuple[Runs, byte_words.Rolling]:
    rolling = byte_words.Rolling(byte_words.byte_codes(texts.data))
    gram = min(GRAM, (length + 1) // 2)  # below length, so that no anchor is a whole run
    grams = rolling.windows(gram)
    smallest = sliding_minimum(grams, length - gram + 1)
    bounds = texts.bounds
    inside = np.zeros(len(smallest) + 1, dtype=np.int8)  # windows that lie in one text
    long = np.diff(bounds) >= length
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = inside.copy()
    # the anchor changes when another hash is the smallest, or when the window leaves the anchor behind
    new[1:] &= (smallest[1:] != smallest[:-1]) | (grams[: len(smallest[1:])] == smallest[:-1]) | ~inside[:-1]
    starts = bounds[:-1][long]
    new[starts] = True
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    # anchors are minima, so only mixed ones spread evenly over buckets
    return Runs(first, ends, byte_words.mix(smallest[first]), rolling(first, ends + length)), rolling


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1 : size - 1 + count])


def _blocks(documents: DataFrame, length: int) -> DataFrame:
    """Whole rows in compressed blocks: ``block``, ``rows``, ``runs`` (a count), ``leads`` (a sample)."""

    def packed(number: int, table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        texts = byte_words.as_bytes(batch.column("text"))
        starts = np.linspace(0, max(0, len(texts.data) - 8), SAMPLED if len(texts.data) >= length else 0).astype(int)
        leads = [leading_bytes(texts.data, starts).view(np.int64).tolist()]
        runs = len(texts.data) // 50  # about as many as there are
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([_packed(batch)], pa.binary()), pa.array([runs]), pa.array(leads, pa.list_(pa.int64()))],
            names=["block", "rows", "runs", "leads"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part, texts in byte_words.slices(batch, "text"):
                waiting.append(part)
                size += len(texts.data)
                if size >= BLOCK_BYTES:
                    yield packed(number, pa.Table.from_batches(waiting))
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield packed(number, pa.Table.from_batches(waiting))

    return documents.mapInArrow(run, "block long, rows binary, runs long, leads array<long>")


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(rows: pa.Scalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(rows.as_buffer()) as reader:
        return reader.read_next_batch()


def leading_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one number; numbers sort as the bytes do, below 2**63."""
    lead = np.zeros(len(starts), dtype=np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | data[starts + k].astype(np.uint64)
    return lead >> np.uint64(1)


def _splitters(blocks: DataFrame, buckets: int) -> np.ndarray:
    """One less than ``buckets`` quantiles of the sampled leading bytes."""
    shares = [i / buckets for i in range(1, buckets)]
    if not shares:
        return np.empty(0, dtype=np.uint64)
    sample = blocks.select(F.explode("leads").alias("lead"))
    found = sample.agg(F.percentile_approx("lead", shares, 10 * buckets)).first()[0] or []
    return np.array(found, dtype=np.uint64)


#: Bucket, key and mark of what a block holds; equal keys have equal buckets.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def _merged(buckets: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> Keys:
    """One entry for each key, in order of bucket and key; mark 0 where its marks differ."""
    order = np.lexsort((keys, buckets))
    buckets, keys, marks = buckets[order], keys[order], marks[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return buckets, keys, marks
    same = np.minimum.reduceat(marks, first) == np.maximum.reduceat(marks, first)
    return buckets[first], keys[first], np.where(same, marks[first], 0).astype(np.uint64)


def _occurrences(keys: np.ndarray, block: int) -> np.ndarray:
    """Marks by which a key that occurs twice has different marks or 0."""
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[number] > 1, 0, block + 1).astype(np.uint64)


def _spread(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _run_keys(length: int, buckets: int) -> Callable[..., Keys]:
    """Anchors, marked by the run's content, and contents of runs."""

    def keys(block: int, texts: byte_words.Texts, found: Found) -> Keys:
        parts = [_runs(part, length)[0] for part in byte_words.runs_of_texts(texts, SEARCHED_BYTES)]
        anchor, content = (np.concatenate(x) for x in zip(*((runs.anchor, runs.content) for runs in parts)))
        both = np.concatenate([anchor, content])
        return _merged(_spread(both, buckets), both, np.concatenate([content, _occurrences(content, block)]))

    return keys


def _window_keys(length: int, splitters: np.ndarray) -> Callable[..., Keys]:
    """The suffixes at the edges of repeated passages, by their first ``length`` bytes."""

    def keys(block: int, texts: byte_words.Texts, found: Found) -> Keys:
        parts = []
        for part in byte_words.runs_of_texts(texts, SEARCHED_BYTES):
            _, starts, suffixes = _edge_windows(part, length, found)
            parts.append((leading_bytes(part.data, starts), suffixes))
        lead, suffixes = (np.concatenate(x) for x in zip(*parts))
        low, high = np.searchsorted(splitters, lead, "left"), np.searchsorted(splitters, lead, "right")
        within = (suffixes % (high - low + 1).astype(np.uint64)).astype(np.int64)
        return _merged(low + within, suffixes, _occurrences(suffixes, block))

    return keys


def _edge_windows(texts: byte_words.Texts, length: int, found: Found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of some texts: how many repeated runs begin at each byte, less those that ended before it; starts
    and fingerprints of the windows that must be looked up one by one."""
    runs, rolling = _runs(texts, length)
    content = found.state(runs.content)
    repeated = content != UNIQUE
    cover = np.zeros(len(texts.data) + 1, dtype=np.int32)
    np.add.at(cover, runs.first[repeated], 1)
    np.add.at(cover, runs.last[repeated] + length, -1)
    # of equal runs, those in the first block stand for all, and there the first is enough
    stands = content == REPEATED_FIRST
    stands[np.flatnonzero(stands)] = _is_first(runs.content[stands])
    look = (found.state(runs.anchor) != UNIQUE) & (~repeated | stands)
    sizes = (runs.last - runs.first + 1)[look]
    starts = np.repeat(runs.first[look] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return cover, starts, rolling(starts, starts + length)


def _is_first(keys: np.ndarray) -> np.ndarray:
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


class Found:
    """The keys of a block that occur more than once."""

    def __init__(self, parts: list[bytes] | None) -> None:
        entries = np.frombuffer(b"".join(parts or []), dtype=KEY_STATE)
        self._keys, order = np.unique(entries["key"], return_index=True)
        self._states = entries["state"][order]

    def state(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(keys), UNIQUE, dtype=np.uint8)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._states[at], UNIQUE)


def _with_found(blocks: DataFrame, found: DataFrame | None) -> DataFrame:
    if found is None:
        return blocks.withColumn("found", F.lit(None).cast("array<binary>"))
    return blocks.join(found.groupBy("block").agg(F.collect_list("found").alias("found")), "block", "left")


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Found]]:
    for batch in batches:
        for block, rows, found in zip(*(batch.column(name) for name in ("block", "rows", "found"))):
            yield block.as_py(), _unpacked(rows), Found(found.as_py())


def _keys(blocks: DataFrame, keys_of: Callable[..., Keys]) -> DataFrame:
    """Rows ``(block, bucket, keys, marks)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, found in _each(batches):
            buckets, keys, marks = keys_of(block, byte_words.as_bytes(rows.column("text")), found)
            bucket, first = np.unique(buckets, return_index=True)
            ranges = list(zip(first, [*first[1:], len(keys)]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block] * len(bucket), pa.int64()),
                    pa.array(bucket.astype(np.int64)),
                    pa.array([keys[a:b].tobytes() for a, b in ranges], pa.binary()),
                    pa.array([marks[a:b].tobytes() for a, b in ranges], pa.binary()),
                ],
                names=["block", "bucket", "keys", "marks"],
            )

    return blocks.mapInArrow(run, "block long, bucket long, keys binary, marks binary")


def _compared(keys: DataFrame) -> DataFrame:
    """Sort each bucket and compare neighbours. Rows ``(block, found)``: the keys of the block that
    occur more than once, each with REPEATED or, in the first block that has it, REPEATED_FIRST."""

    def run(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        sent = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in bucket.column("keys")]
        keys = np.concatenate(sent)
        marks = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in bucket.column("marks")])
        order = np.argsort(keys, kind="stable")
        sorted_keys, marks = keys[order], marks[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        first = np.flatnonzero(new)
        low, high = np.minimum.reduceat(marks, first), np.maximum.reduceat(marks, first)
        repeats = ((low != high) | (low == 0))[np.cumsum(new) - 1]
        entries = np.empty(len(keys), dtype=KEY_STATE)
        entries["key"] = keys
        entries["state"][order] = np.where(repeats, np.where(new, REPEATED_FIRST, REPEATED), UNIQUE)
        parts = np.split(entries, np.cumsum([len(x) for x in sent])[:-1])
        found = [part[part["state"] != UNIQUE].tobytes() for part in parts]
        return pa.table({"block": bucket.column("block"), "found": pa.array(found, pa.binary())})

    return keys.groupBy("bucket").applyInArrow(run, "block long, found binary")


def _cleaned(blocks: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, found in _each(batches):
            cleaned = []
            for texts in byte_words.runs_of_texts(byte_words.as_bytes(rows.column("text")), SEARCHED_BYTES):
                cover, starts, suffixes = _edge_windows(texts, length, found)
                starts = starts[found.state(suffixes) != UNIQUE]
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + length, -1)
                removed = np.cumsum(cover[:-1]) > 0
                cleaned += [_cut(texts.data[a:b], removed[a:b]) for a, b in zip(texts.bounds, texts.bounds[1:])]
            kept, *added = zip(*cleaned)
            kept = pa.array(kept, pa.binary()).cast(pa.string())
            columns = {name: rows.column(name) for name in rows.schema.names}
            columns["text"] = pa.compute.if_else(rows.column("text").is_valid(), kept, None)
            columns |= {name: pa.array(values) for name, values in zip(ADDED.names, added)}
            yield pa.RecordBatch.from_pydict(columns)

    return blocks.mapInArrow(run, StructType([*documents.schema.fields, *ADDED.fields]))


def _cut(data: np.ndarray, removed: np.ndarray) -> tuple[bytes, int, int, int, str]:
    """What is left in whole characters, and the values of the added columns."""
    gone = int(removed.sum())
    if not gone:
        whole = data.tobytes()
        return whole, len(data), 0, 0, hashlib.sha256(whole).hexdigest()
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    broken = np.repeat(np.logical_or.reduceat(removed, heads), np.diff([*heads, len(data)]))
    return data[~broken].tobytes(), len(data), gone, spans, hashlib.sha256(data[~removed].tobytes()).hexdigest()
