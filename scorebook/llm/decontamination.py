"""Find the documents that contain passages of benchmark items.

A window is ``window`` words in a row of an item (a shorter item is one window). A document word is hit
when it lies in an exact occurrence of some item's window.

The join of documents and windows is prefix-filtered. Each window is a set of ``SHINGLE``-word shingles,
ordered by rarity over all documents. An occurrence must contain all of them, so the rarest one is a
sufficient prefix: only documents that hold it can hold the window. Its position in the window bounds
where the occurrence starts and ends, and one that would not fit in the document is passed over. What is
left is compared word by word over the length of the window.

Documents are scanned once. A fixed-size table of bits (``FILTER_BITS``, whatever the size of the
benchmark) tells scanning tasks which shingles may occur in an item; everything else is a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm import byte_words
from scorebook.settings import checkpoint

SHINGLE = 5
FILTER_BITS = 1 << 23  # a power of two


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row for each row of ``documents (doc_id, text)``: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case. A
    null or wordless text has no words. ``n_items`` counts the distinct non-null ``item_id`` with a window
    in the document; the digest is of those ids, sorted as strings and joined by commas. Repeated
    rows and ids each keep their row; repeated items count once.
    """
    windows = checkpoint(_windows(benchmark, window))
    documents = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    scanned = checkpoint(_scanned(documents, windows, window))
    hits = _occurrences(scanned.select("row", F.inline("found")), windows, window)
    found = hits.groupBy("row").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that hold a window of a benchmark item. All columns are kept; of
    documents that share an id, all go if one is hit, and rows without an id stay."""
    hit = contamination(documents, benchmark, window).where("contaminated").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)


def _covered(spans: Column) -> Column:
    """Words in any of the sorted ``spans``."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("reached"), zero.alias("words")),
        lambda sum, span: F.struct(
            F.greatest(sum["reached"], span["end"]).alias("reached"),
            (sum["words"] + F.greatest(span["end"] - F.greatest(span["start"], sum["reached"]), zero)).alias("words"),
        ),
        lambda sum: sum["words"],
    )


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, words, shingles)`` for each distinct window of each item; words are hashes, and a
    shingle has its ``offset`` in the window. A window shorter than a shingle is its only one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in byte_words.slices(batch, "text"):
                found = byte_words.words(texts, byte_words.ALPHANUMERIC)
                codes = byte_words.Rolling(found.hash)
                items, words, shingles = [], [], []
                for item, first, last in zip(part.column("item_id").to_pylist(), found.first, found.first[1:]):
                    for start in range(first, max(last - window, first) + 1 if last > first else first):
                        end = min(start + window, last)
                        at = np.arange(start, max(end - SHINGLE, start) + 1)
                        keys = codes(at, np.minimum(at + SHINGLE, end)).view(np.int64)
                        items.append(item)
                        words.append(found.hash[start:end].view(np.int64))
                        shingles.append([{"shingle": k, "offset": o} for o, k in enumerate(keys.tolist())])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(items, part.column("item_id").type),
                        pa.array(words, pa.list_(pa.int64())),
                        pa.array(shingles, pa.list_(pa.struct([("shingle", pa.int64()), ("offset", pa.int64())]))),
                    ],
                    names=["item_id", "words", "shingles"],
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, words array<long>, shingles array<struct<shingle: long, offset: long>>"
    return benchmark.select("item_id", "text").mapInArrow(run, schema).distinct()


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each shingle of the windows, at its lowest bits."""
    bits = windows.select(F.explode("shingles.shingle").alias("shingle")).select(
        # an unsigned remainder, as numpy takes it of the same 64 bits
        F.col("shingle").bitwiseAND(FILTER_BITS - 1).alias("bit")
    )
    octets = bits.groupBy(F.expr("bit div 8").alias("octet")).agg(
        F.expr("bit_or(shiftleft(1, cast(bit % 8 AS int)))").alias("bits")
    )
    found = octets.toArrow()  # FILTER_BITS / 8 rows at most
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    table[found.column("octet").to_numpy()] = found.column("bits").to_numpy().astype(np.uint8)
    return table


def _scanned(documents: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """``(row, doc_id, n_words, found)`` for each document; found: shingles that may be an item's, their
    ``position``, and the hashes of the words ``around`` them (0 beyond the text)."""
    bits = documents.sparkSession.sparkContext.broadcast(_filter(windows))
    short = windows.where(F.size("words") < SHINGLE).select(F.size("words")).distinct().collect()
    sizes = [SHINGLE, *(row[0] for row in short)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.arange(1 - window, window)
        for batch in batches:
            for part, texts in byte_words.slices(batch, "text"):
                words = byte_words.words(texts, byte_words.ALPHANUMERIC)
                keys, at = [], []
                for size in sizes:
                    all_keys = byte_words.Rolling(words.hash).windows(size)
                    place = (all_keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hit = np.flatnonzero((bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1)
                    keys.append(all_keys[hit])
                    at.append(hit)
                keys, at = np.concatenate(keys), np.concatenate(at)
                order = np.argsort(at, kind="stable")
                keys, at = keys[order], at[order]
                text = np.searchsorted(words.first, at, side="right") - 1
                first, last = words.first[text], words.first[text + 1]
                near = at[:, None] + reach
                inside = (near >= first[:, None]) & (near < last[:, None])
                around = np.where(inside, words.hash[np.where(inside, near, 0)] if len(words.hash) else 0, 0).astype(np.uint64)
                around = _lists(pa.array(around.ravel().view(np.int64)), np.full(len(at), len(reach)))
                found = pa.StructArray.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(at - first), around], names=["shingle", "position", "around"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"),
                        part.column("doc_id"),
                        pa.array(np.diff(words.first)),
                        _lists(found, np.bincount(text, minlength=part.num_rows)),
                    ],
                    names=["row", "doc_id", "n_words", "found"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = "array<struct<shingle: long, position: long, around: array<long>>>"
    return documents.mapInArrow(run, f"row long, doc_id {id_type}, n_words long, found {found}")


def _occurrences(candidates: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """``(row, item_id, start, end)`` of each exact occurrence of a window."""
    spread = candidates.groupBy("shingle").agg(F.count("*").alias("spread"))
    shingles = windows.select("item_id", "words", F.inline("shingles"))
    # a window with a shingle that no document holds drops out: its count is null, which sorts first
    rarest = shingles.join(spread, "shingle", "left").groupBy("item_id", "words").agg(
        F.min(F.struct("spread", "shingle", "offset")).alias("rarest")
    )
    prefixes = rarest.where("rarest.spread > 0").select("item_id", "words", "rarest.shingle", "rarest.offset")
    start = F.col("position") - F.col("offset")
    return (
        candidates.join(prefixes, "shingle")
        .where((start >= 0) & (F.slice("around", F.lit(window) - F.col("offset").cast("int"), F.size("words")) == F.col("words")))
        .select("row", "item_id", start.alias("start"), (start + F.size("words")).alias("end"))
    )
