"""Cut tokenised documents into training sequences that never cross a document.

Each document's tokens are split into pieces whose lengths are powers of two: as many of the longest
length as fit, then the binary digits of the rest, longest first. A piece is a sequence of its own, so
there is no padding and no attention across documents; a training batch draws sequences of one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import byte_words

END_OF_DOCUMENT = 0

def power_of_two_sequences(documents: DataFrame, tokenizer_file: str, longest: int = 1024) -> DataFrame:
    """One row for each piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its text's ids by the ``tokenizers`` file (read by each task), then id 0; a null or empty
    text is that id alone. ``longest`` is a power of two. ``start`` counts the document's ids before the
    piece, ``doc_tokens`` all of them; ``ids`` holds little-endian unsigned 32-bit numbers.
    ``sequence_id`` is unique; ``offset``, the place in the sequence, is 0. Each row of ``documents`` is a
    document of its own, also where ids repeat. Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = encoder_of(tokenizer_file), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part, texts in byte_words.slices(batch, "text"):
                ids, bounds = encoder.encode(texts)
                document, start, length = pieces(np.diff(bounds), longest)
                first = bounds[document] + start
                data = ids.tobytes()
                cut = [data[4 * a : 4 * b] for a, b in zip(first.tolist(), (first + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(document)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(cut, pa.binary()),
                        pa.array(np.diff(bounds)[document]),
                        pa.array(np.arange(sequence, sequence + len(document))),
                        pa.array(np.zeros(len(document), dtype=np.int64)),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
                sequence += len(document)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences so that each folder ``length=...`` holds those of one length, spread over files."""
    spread = F.pmod("sequence_id", F.lit(64))
    sequences.repartition("length", spread).write.partitionBy("length").parquet(path)


def pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, start and length of each piece, in order, for documents of so many tokens."""
    powers = [longest >> k for k in range(longest.bit_length())]
    counts = np.stack([tokens // longest, *((tokens & p) // p for p in powers[1:])], axis=1)
    document = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
    length = np.repeat(np.tile(powers, len(tokens)), counts.ravel())
    end = np.cumsum(length)
    return document, end - length - (np.cumsum(tokens) - tokens)[document], length


class SegmentEncoder:
    """Token ids of many texts, with each distinct segment of text encoded once.

    A segment starts where white space follows a character that isn't, and where punctuation follows an
    ASCII letter. The tokenizer's split pattern never joins those two, so the ids of a text are those of
    its segments in a row.
    """

    #: ASCII punctuation but for the apostrophe (it joins endings such as 's) and the bar (it is in the
    #: name of the tokenizer's special token, which must stay whole).
    PUNCTUATION = np.array([chr(b) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~" for b in range(256)])
    LETTER = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A for b in range(256)])

    #: Segments remembered, and ids; beyond them it starts afresh.
    REMEMBERED, REMEMBERED_IDS = 1_500_000, 20_000_000

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, dtype=np.uint64)  # sorted; the ids of key i are those of slot i
        self._slot = np.empty(0, dtype=np.int64)
        self._ids = np.empty(1 << 16, dtype=np.uint32)
        self._bounds = np.zeros(1, dtype=np.int64)

    def encode(self, texts: byte_words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text's followed by the end-of-document id, and bounds."""
        data, bounds = texts
        start = self._starts(data, bounds)
        end = np.append(start[1:], len(data))
        keys = byte_words.Rolling(byte_words.byte_codes(data))(start, end)
        keys, first, number = np.unique(keys, return_index=True, return_inverse=True)
        slots = self._slots(keys, data, start[first], end[first])[number]
        sizes = self._bounds[slots + 1] - self._bounds[slots]
        segments = np.searchsorted(start, bounds)  # first segment of each text
        before = np.append(0, np.cumsum(sizes))
        text_bounds = before[segments] + np.arange(len(bounds))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(segments))
        ids = np.full(text_bounds[-1], END_OF_DOCUMENT, dtype=np.uint32)
        within = np.arange(before[-1]) - np.repeat(before[:-1], sizes)
        ids[np.repeat(before[:-1] + text, sizes) + within] = self._ids[np.repeat(self._bounds[slots], sizes) + within]
        return ids, text_bounds

    @staticmethod
    def _starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        space = ~byte_words.NOT_SPACE[data]
        solid = (data > 0x20) & (data < 0x7F)
        # two-byte characters from U+00C0 on aren't white space; of longer ones some are
        solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = (space[1:] & solid[:-1]) | (SegmentEncoder.PUNCTUATION[data[1:]] & SegmentEncoder.LETTER[data[:-1]])
        begins[bounds] = True
        return np.flatnonzero(begins[:-1])

    def _slots(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the ids of each segment are; ``keys`` are sorted and differ."""
        if len(self._keys) > self.REMEMBERED or self._bounds[-1] > self.REMEMBERED_IDS:
            self._forget()
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == keys[inside]
        slots = np.empty(len(keys), dtype=np.int64)
        slots[known] = self._slot[place[known]]
        new = np.flatnonzero(~known)
        slots[new] = len(self._bounds) - 1 + np.arange(len(new))
        self._remember(data, start[new], end[new])
        self._keys = np.insert(self._keys, place[new], keys[new])
        self._slot = np.insert(self._slot, place[new], slots[new])
        return slots

    def _remember(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode segments and append their ids."""
        sizes = end - start
        bounds = np.append(0, np.cumsum(sizes))
        content = data[np.repeat(start - bounds[:-1], sizes) + np.arange(bounds[-1])]
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
        texts = pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).to_pylist()
        found = [encoding.ids for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        low = self._bounds[-1]
        self._bounds = np.append(self._bounds, low + np.cumsum(counts))
        high = self._bounds[-1]
        if high > len(self._ids):
            self._ids = np.append(self._ids, np.empty(max(len(self._ids), high - low), dtype=np.uint32))
        self._ids[low:high] = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=high - low)


@cache
def encoder_of(tokenizer_file: str) -> SegmentEncoder:
    """One encoder for all tasks that a worker runs one after another, so that they share what it remembers."""
    return SegmentEncoder(tokenizer_file)
