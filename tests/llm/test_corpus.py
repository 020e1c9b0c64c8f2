"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up."""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from scorebook.llm import decontamination, fingerprints, language, licences, ngram_join, packing, passages, quality, sharding, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "red green blue fox dog sun moon tree river stone bird cloud rain wind fire gold iron salt snow leaf".split()


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, exact and near copies, a shared passage, repetition, accents, empty and null."""
    rng = random.Random(7)
    write = lambda n: [rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n)]
    passage, found = " ".join(write(45)), []
    for _ in range(25):
        words = write(rng.randrange(3, 160))
        found += [" ".join(words), f"{' '.join(write(20))} {passage} {' '.join(write(20))}"]
        changed = list(words)
        changed[rng.randrange(len(changed))] = "é\tNEW"
        found.append(" ".join(changed))
    return [*found, found[0], found[0].upper(), "a b " * 90, "one", "", None]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id here", "x"), (0, texts[0], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)


def test_near_duplicates_match_all_pairs(documents, texts):
    def ngrams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [ngrams(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rows = ngram_join.near_duplicate_components(documents).collect()
    assert len(rows) == len(texts) + 2
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]) for r in rows if r.doc_id is not None)
    kept = ngram_join.keep_one_of_each(documents)
    assert kept.count() == len(set(root)) + 1 and kept.columns == documents.columns


def test_blocks_of_a_large_group_find_the_same_links(documents, monkeypatch):
    whole = sorted(ngram_join.near_duplicate_components(documents).fillna(-1).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 50)
    assert sorted(ngram_join.near_duplicate_components(documents).fillna(-1).collect()) == whole


@pytest.mark.parametrize("length", [12, 200])
def test_repeated_passages_match_a_count_of_all_strings(documents, length):
    data = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    seen = {}
    for _, t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    want = []
    for key, t in data:
        gone = [any(seen.get(t[i : i + length], 0) > 1 for i in range(max(0, p - length + 1), min(p, len(t) - length) + 1)) for p in range(len(t))]
        kept = bytes(b for b, out in zip(t, gone) if not out)
        spans = sum(out and not before for out, before in zip(gone, [False, *gone]))
        want.append((-1 if key is None else key, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = passages.without_repeated_passages(documents, length).fillna(-1, ["doc_id"])
    assert sorted(tuple(r) for r in found.select("doc_id", *passages.ADDED.names).collect()) == sorted(want)


@pytest.mark.parametrize("size", [101, 102, 150, 199, 200])
def test_one_short_text_has_no_repeated_passage(spark, size):
    text = ("".join(map(str, range(100))) * 2)[:size]
    row = passages.without_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), 200).first()
    assert (row.text, row.n_bytes, row.n_removed) == (text, size, 0)


def test_contamination_matches_a_search_for_every_window(spark, documents, texts):
    items = [(1, texts[4]), (2, "one"), (3, None), (3, ""), (4, "not in any document " * 4), (None, texts[2]), (5, texts[7]), (5, texts[7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    for row in decontamination.contamination(documents, benchmark).where("doc_id IS NOT NULL").collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit, found = hit | set(range(i, i + len(window))), found | of
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        assert tuple(row)[1:] == (len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))


def test_fingerprints_follow_order_and_edits(spark, texts):
    base = " ".join(f"w{i}" for i in range(400))
    words = base.split()
    rows = [("same", base), ("edited", base.replace("w200 ", "x ")), ("moved", " ".join(words[200:] + words[:200])), ("other", texts[0]), ("none", None)]
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "name string, text string").withColumn("a", fingerprints.signature(F.lit(base)))
    near = {r[0]: r[1] for r in df.select("name", fingerprints.likeness(F.col("a"), fingerprints.signature(F.col("text")))).collect()}
    assert near["same"] == 1 and near["edited"] > 0.8 and near["moved"] < near["edited"] and near["other"] == near["none"] == 0


def test_fingerprints_count_repeated_passages(spark):
    from pyspark.sql import functions as F

    passage = " ".join(f"w{i}" for i in range(60)) + " "
    rows = [(2, passage * 2), (100, passage * 100)]
    few, many = (fingerprints.signature(F.lit(text)) for _, text in rows)
    assert spark.range(1).select(fingerprints.likeness(few, many)).first()[0] < 0.3


def test_fingerprints_of_texts_without_blanks(spark):
    from pyspark.sql import functions as F

    rng = random.Random(5)
    write = lambda first: "".join(chr(first + rng.randrange(900)) for _ in range(600))
    lines = "\n".join(f"w{i}" for i in range(400))
    rows = [(t, t[: len(t) * 9 // 10] + end) for t, end in [(write(0x4E00), write(0x4E00)[:60]), (lines, "\nother\tend"), ("".join(f"{i:x}" for i in range(900)), "zz")]]
    near = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(fingerprints.signature(F.col("a")), fingerprints.signature(F.col("b"))))
    assert all(row[0] > 0.5 for row in near.collect())


def test_next_rows_go_round(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURHOOD", 3)
    keys = [None, 5, 5, -2, *range(10, 60)]
    rows = spark.createDataFrame([(k, f"{i:03}") for i, k in enumerate(keys)], "k long, t string")
    order = [t for _, t in sorted(((-(k if k is not None else -99), f"{i:03}") for i, k in enumerate(keys)))]
    found = {r.t: r.next.t for r in fingerprints.next_rows(rows, "k", ["t"]).collect()}
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_packing_round_trip(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.power_of_two_sequences(documents.where("doc_id > 0"), TOKENIZER, 64).toPandas()
    assert found.sequence_id.is_unique and set(found.length) <= {1, 2, 4, 8, 16, 32, 64} and not found.offset.any()
    for key, pieces in found.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), np.uint32).tolist()
        assert ids == [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()


def test_shards_are_equal_runs_of_the_curve(documents):
    from pyspark.sql import functions as F

    rows = documents.select("doc_id", F.length("text").alias("size"), F.substring("text", 1, 2).alias("start"))
    found = sharding.hilbert_shards(rows, ["size", "start"], 7, ["doc_id"]).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(found) == documents.count() and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all()
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(sharding.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()  # each step goes to a neighbour


def test_archives_round_trip_with_magic_inside_pages(spark, scratch_dir):
    fake = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["a", None, "", fake, fake * 3 + "é", "a", "WARC/1.1\r\n", fake, *[f"p{i}" * 500 for i in range(40)]]
    pages = spark.createDataFrame([(i, "http://a/\r\nb", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        first = next(k for k, other in enumerate(html) if (other or "") == (text or ""))
        assert (found[i].payload_bytes, found[i].record_type) == (len((text or "").encode()), "response" if first == i else "revisit")
        assert found[i].refers_to == (None if first == i else first)
        assert found[i].payload_digest == found[first].payload_digest


def test_languages_are_told_apart_within_a_text(spark):
    kinds = {"xx": "karo milu tasi", "yy": "strend wulgh oakth", "ru": "слово мир дом"}
    rng = random.Random(1)
    write = lambda lang, n: " ".join(rng.choice(kinds[lang].split()) for _ in range(n))
    model = language.fit(spark.createDataFrame([(write(k, 30), k) for k in kinds for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string"))
    rows = [(1, write("xx", 20) + " " + write("yy", 30)), (2, write("ru", 3)), (3, "12 — !"), (4, None), (5, "中文")]
    found = {r.doc_id: r for r in language.label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [tuple(s) for s in found[1].spans] == [("xx", 0, 20), ("yy", 20, 30)] and found[1].lang_pred == "yy"
    assert found[2].lang_pred == "ru" and found[3].lang_pred == found[4].lang_pred == "und" and found[5].lang_pred in kinds


def test_rare_languages_are_learned_from_large_tables(spark):
    from pyspark.sql import functions as F

    common = spark.range(100_000).select(F.concat(F.lit("karo milu "), F.col("id").cast("string")).alias("text"), F.lit("xx").alias("lang"))
    rare = spark.createDataFrame([(f"strend wulgh {i}", f"r{i}") for i in range(12)], "text string, lang string")
    assert set(language.fit(common.union(rare)).languages) == {"xx", *(f"r{i}" for i in range(12))}


def test_quality_on_held_out_texts(spark, texts):
    from pyspark.sql import functions as F

    good = [t for t in texts if t and len(t) > 60]
    rows = [(i, t if i % 2 else re.sub(r"\d+", "$$ %%", t), i % 2) for i, t in enumerate(good * 6)]
    measured = quality.statistics(spark.createDataFrame(rows, "doc_id long, text string, label int")).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    trees = quality.fit(measured.where("doc_id % 3 > 0"))
    scored = quality.with_scores(measured.where("doc_id % 3 = 0"), trees).toPandas()
    assert ((scored.score > 0.5) == (scored.label == 1)).mean() > 0.95
    odd = quality.statistics(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert quality.with_scores(odd, trees).where("score BETWEEN 0 AND 1").count() == 2


def test_licence_bounds_lose_no_notice(spark):
    def dice(a, b):
        a, b = (set(licences.bigrams_of(licences.words_of(x) if isinstance(x, str) else x)) for x in (a, b))
        return 2 * len(a & b) / max(1, len(a) + len(b))

    rng = random.Random(3)
    rows = []
    for _, notice in licences.NOTICES:
        words = notice.split()
        for cut in range(3):
            changed = list(words)
            for _ in range(cut):
                changed[rng.randrange(len(changed))] = "thing"
            rows.append(" ".join(changed))
    df = spark.createDataFrame([(i, f"Some line\n{t}\nmore text") for i, t in enumerate(rows)] + [(-1, None), (-2, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.licence_notices(df).collect()}
    for i, text in enumerate(rows):
        parts = re.split(r"(?<=[.!?;:])\s+", text)
        if max(dice(part, n) for part in parts for _, n in licences.NOTICES) >= 0.8:
            assert found[i].notices
        for notice in found[i].notices:
            likeness = [dice(notice.passage, n) for name, n in licences.known_wordings() if name == notice.licence]
            assert notice.score >= 0.8 and any(notice.score == pytest.approx(x) for x in likeness)
    assert found[-1].notices == found[-2].notices == [] and found[-1].licence is None
    # with one wording, the score is that of the best of all runs of words
    name, wording = next(n for n in licences.NOTICES if n[0] == "ISC")
    alone = {r.doc_id: r.score for r in licences.licence_notices(df, notices=[(name, wording)]).collect()}
    for i, text in enumerate(rows):
        words = licences.words_of(f"Some line {text} more text")
        best = max(dice(words[a:b], wording) for a in range(len(words)) for b in range(a + 2, min(len(words), a + 40) + 1))
        assert alone[i] == pytest.approx(best if best >= 0.8 else 0)


def test_full_licence_texts_and_headers_across_lines(spark):
    full = dict(licences.known_wordings()[len(licences.NOTICES) :])  # the last wording of each is its full text
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public\n"
        "# License as published by the Free Software Foundation, either version 3\n# of the License, or (at your option) any later version.\n"
    )
    rows = [(name, f"Copyright (c) someone\n\n{text}\nint main;") for name, text in full.items()]
    rows += [(name, " ".join(text.split())) for name, text in full.items()] + [("GPL-3.0", header)]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: r for r in licences.licence_notices(df).collect()}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "AGPL-3.0", "Apache-2.0"} <= set(full)
    assert [(found[i].licence, len(found[i].notices)) for i in range(len(rows))] == [(name, 1) for name, _ in rows]
    twice = spark.createDataFrame([(1, f"{full['MIT']}\nother words\n{full['MIT']}")], "doc_id int, text string")
    assert [n.licence for n in licences.licence_notices(twice).first().notices] == ["MIT", "MIT"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        ngram_join.keep_one_of_each(empty), passages.without_repeated_passages(empty), decontamination.contamination(empty, items),
        fingerprints.next_rows(empty, "doc_id", ["text"]), licences.licence_notices(empty), quality.statistics(empty),
        packing.power_of_two_sequences(empty, TOKENIZER), sharding.hilbert_shards(empty, ["doc_id"], 3),
    ]
    assert [r.count() for r in results] == [0] * len(results)
