"""Label the languages of texts, word by word.

A word's script narrows the languages it can be in. Each of those scores it by its letter trigrams, and a
Viterbi search over the words of a text finds the best sequence of languages, in which each switch has a
price. The result is spans of one language, so mixed texts are told apart from borrowed words.

Scores are learned from labelled texts (``fit``), so any set of languages can be used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import byte_words

UNDETERMINED = "und"
TRIGRAM_BITS = 16
#: Texts searched together; they advance one word at a time, all at once.
SEARCHED_BYTES = 16 << 20
#: Share of a language's words in a script from which on the script belongs to the language.
SCRIPT_SHARE = 0.01
LETTERS = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

#: First code point of each range of characters, and the script it belongs to.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(script) for _, script in SCRIPT_RANGES])


class LanguageModel(NamedTuple):
    """``trigrams[t, l]``: evidence of trigram t for language l; ``scripts[s, l]``: whether l uses script s."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled (text, lang)``; rows with a null in either are left out. All texts are
    used, so that rare languages are learned from tables of any size. Where no row is left, the model knows no language."""
    labelled = labelled.select("text", "lang").dropna()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch.column("lang").unique():
                own = batch.filter(pa.compute.equal(batch.column("lang"), language))
                trigrams, scripts = np.zeros(1 << TRIGRAM_BITS), np.zeros(len(SCRIPTS))
                for _, texts in byte_words.slices(own, "text"):
                    codes, words = _trigrams(texts)
                    trigrams += np.bincount(codes[_inside(words)], minlength=len(trigrams))
                    scripts += np.bincount(_scripts(texts.data, words.start), minlength=len(scripts))
                both = np.append(trigrams, scripts)
                seen = np.append(0, 1 + np.flatnonzero(both[1:]))  # the first also for texts without words
                columns = [pa.array([language.as_py()] * len(seen), pa.string()), pa.array(seen), pa.array(both[seen])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "code", "times"])

    # codes of trigrams, then of scripts; summed before they come back
    counts = labelled.mapInArrow(run, "lang string, code long, times double").groupBy("lang", "code").agg(F.sum("times").alias("times"))
    summed = counts.groupBy("lang").agg(F.collect_list("code").alias("codes"), F.collect_list("times").alias("times")).toArrow()
    totals: dict[str, list[np.ndarray]] = {}
    for lang, codes, times in zip(*(summed.column(name) for name in ("lang", "codes", "times"))):
        both = np.zeros((1 << TRIGRAM_BITS) + len(SCRIPTS))
        both[codes.values.to_numpy()] = times.values.to_numpy()
        totals[lang.as_py()] = np.split(both, [1 << TRIGRAM_BITS])
    if not totals:
        return LanguageModel([], np.empty((1 << TRIGRAM_BITS, 0)), np.empty((len(SCRIPTS), 0)))
    languages = sorted(totals, key=lambda lang: (-totals[lang][0].sum(), lang))
    trigrams, scripts = (np.stack([totals[lang][i] for lang in languages], axis=1) for i in (0, 1))
    share = trigrams / np.maximum(trigrams.sum(axis=0), 1)
    rare = 1e-6
    evidence = np.log((share + rare) / (share.mean(axis=1, keepdims=True) + rare))
    return LanguageModel(languages, evidence.astype(np.float32), scripts >= SCRIPT_SHARE * scripts.sum(axis=0))


def label_languages(documents: DataFrame, model: LanguageModel, switch_price: float = 12.0) -> DataFrame:
    """One row for each row of ``documents (doc_id, text)``: ``doc_id, lang_pred, score, spans``.

    ``spans`` lists runs of words in one language (``lang, first_word, words``); words are runs of letters.
    ``lang_pred`` has most of the text's letters, by bytes, and ``score`` is its share of them. A text that
    is null or has no letters gets ``und``, 0 and no spans. A word in a script of no known language goes
    with its neighbours; a text of only such words gets the language with most training text. A model that
    knows no language gives all texts ``und``.
    """
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    documents = documents.select("doc_id", "text", has_letters.alias("has_letters"))
    spans = "array<struct<lang: string, first_word: long, words: long>>"
    if not model.languages:
        return documents.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans")
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part, _ in byte_words.slices(batch, "text", SEARCHED_BYTES):
                evidence, sizes, counts = [], [], []
                for _, texts in byte_words.slices(part, "text"):
                    codes, words = _trigrams(texts)
                    evidence.append(_evidence(texts.data, codes, words, model))
                    sizes.append(words.end - words.start)
                    counts.append(np.diff(words.first))
                evidence, sizes, counts = map(np.concatenate, (evidence, sizes, counts))
                first = np.append(0, np.cumsum(counts))
                labels = best_path(evidence, first, switch_price)
                text = np.repeat(np.arange(len(counts)), counts)
                letters = np.bincount(text * len(model.languages) + labels.astype(np.int64), sizes, len(counts) * len(model.languages))
                letters = letters.reshape(len(counts), -1)
                known = part.column("has_letters").to_numpy(zero_copy_only=False) & (counts > 0)
                score = np.where(known, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1), 0.0)
                winner = np.where(known, letters.argmax(axis=1), len(model.languages))
                new = np.ones(len(labels), dtype=bool)
                new[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
                new &= known[text]
                start = np.flatnonzero(new)
                length = np.diff(np.append(start, len(labels)))
                length = np.minimum(length, first[text[start] + 1] - start)
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[labels[start]], pa.string()), pa.array(start - first[text[start]]), pa.array(length)],
                    names=["lang", "first_word", "words"],
                )
                bounds = np.searchsorted(text[start], np.arange(len(counts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(names[winner], pa.string()),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
                    ],
                    names=["doc_id", "lang_pred", "score", "spans"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, spans {spans}")


def _trigrams(texts: byte_words.Texts) -> tuple[np.ndarray, byte_words.Words]:
    """For each byte a code of it and its two neighbours, in lower case and with blanks around words."""
    words = byte_words.words(texts, LETTERS)
    data = byte_words.LOWER[texts.data]
    capital = np.zeros(len(data), dtype=bool)  # of U+00C0 to U+00DE, in their second byte
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)
    data = np.where(LETTERS[data], data + 0x20 * capital, 0x20).astype(np.uint32)
    before, after = np.append(0x20, data[:-1]).astype(np.uint32), np.append(data[1:], 0x20).astype(np.uint32)
    joints = texts.bounds[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    before[joints], after[joints - 1] = 0x20, 0x20
    codes = (before << np.uint32(16) | data << np.uint32(8) | after) * np.uint32(0x9E3779B1)
    return codes >> np.uint32(32 - TRIGRAM_BITS), words


def _inside(words: byte_words.Words) -> np.ndarray:
    """Positions of the bytes of all words."""
    sizes = words.end - words.start
    return np.repeat(words.start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _scripts(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The script of the character at each start."""
    byte = [data[np.minimum(start + k, len(data) - 1)].astype(np.int64) if len(data) else start for k in range(4)]
    tail = [b & 0x3F for b in byte]
    point = np.select(
        [byte[0] < 0x80, byte[0] < 0xE0, byte[0] < 0xF0],
        [byte[0], (byte[0] & 0x1F) << 6 | tail[1], (byte[0] & 0x0F) << 12 | tail[1] << 6 | tail[2]],
        (byte[0] & 0x07) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3],
    )
    return _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, point, side="right") - 1]


def _evidence(data: np.ndarray, codes: np.ndarray, words: byte_words.Words, model: LanguageModel) -> np.ndarray:
    """For each word and language the sum over its trigrams; languages without its script are ruled out."""
    if not len(words.start):
        return np.empty((0, len(model.languages)), dtype=np.float32)
    sums = np.add.reduceat(model.trigrams[codes[_inside(words)]], np.append(0, np.cumsum(words.end - words.start)[:-1]))
    used = model.scripts[_scripts(data, words.start)]
    return np.where(used, sums, np.where(used.any(axis=1, keepdims=True), np.float32(-1e4), np.float32(0)))


def best_path(evidence: np.ndarray, first: np.ndarray, switch_price: float) -> np.ndarray:
    """The language of each word that makes the sum of evidence, less the price of switches, largest in
    each text. Text i has the words ``first[i]`` to ``first[i + 1]``. All texts advance together."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1 if len(counts) else 1), side="right")
    number = np.min_scalar_type(evidence.shape[1])  # of a language: one byte where that is enough
    languages = np.arange(evidence.shape[1], dtype=number)
    came_from = np.empty(evidence.shape, dtype=number)
    labels = np.empty(len(evidence), dtype=number)
    last = np.zeros(len(counts), dtype=number)
    total = np.zeros((len(counts), evidence.shape[1]), dtype=np.float64)
    for step, size in enumerate(active):
        now = total[:size]
        best = now.argmax(axis=1)
        switched = now[np.arange(size), best][:, None] - switch_price
        at = starts[:size] + step
        came_from[at] = np.where(now >= switched, languages, best[:, None])
        now[:] = np.maximum(now, switched) + evidence[at]
    last[:] = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = starts[: active[step]] + step
        labels[at] = last[: active[step]]
        last[: active[step]] = came_from[at, last[: active[step]]]
    return labels
