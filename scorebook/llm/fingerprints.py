"""Fingerprints whose likeness follows the edit distance of texts (order min-hash).

A text is taken as its runs of ``KMER`` words, each numbered by how often it came before, so that repeated
runs count. Where a text has no blanks between words, its characters are taken for words. Hashes put the numbered runs into ``2**BIN_BITS`` bins. Each bin keeps its two smallest runs,
puts them back into text order and hashes that pair. Two texts agree in a bin only where they share both
runs *in the same order*; moving passages around lowers the likeness, which a set of runs would not see.

All of it is column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER = 3
BIN_BITS = 6
#: Characters of scripts that are written without blanks between words, and white space of all kinds.
UNSPACED = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
SPACE = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Longer words, and words in unspaced scripts, fall into single characters.
LONGEST_WORD = 40
WORD = f"(?<![^{SPACE}{UNSPACED}])[^{SPACE}{UNSPACED}]{{1,{LONGEST_WORD}}}+(?![^{SPACE}{UNSPACED}])|[^{SPACE}]"
#: Rows that are sorted together to find each row's neighbour.
NEIGHBOURHOOD = 2000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signature(text: Column) -> Column:
    """At most ``2**BIN_BITS`` numbers, ascending: one for each bin that holds a run. A text without
    words has one empty word; the last runs of a text are shorter. Null is empty."""
    pair = lambda a, b: F.when(a["at"] < b["at"], F.xxhash64(a["hash"], b["hash"])).otherwise(F.xxhash64(b["hash"], a["hash"]))
    bin_of = lambda run: F.shiftright(run["hash"], 64 - BIN_BITS)

    def of_words(words: Column) -> Column:
        runs = F.transform(
            words, lambda word, i: F.struct(F.xxhash64(word, *[F.get(words, i + k) for k in range(1, KMER)]).alias("hash"), i.alias("at"))
        )
        return _let(F.sort_array(runs), with_numbers)

    def with_numbers(runs: Column) -> Column:
        # Equal runs are neighbours, in text order. The first keeps its hash; later ones get that of run and number.
        again = lambda run, i: (i > 0) & (F.get(runs, i - 1)["hash"] == run["hash"])

        def merged(copies: Column) -> Column:
            firsts = F.filter(runs, lambda run, i: ~again(run, i))
            smallest = _let(firsts, lambda firsts: F.filter(firsts, lambda run, i: (i < 2) | (bin_of(F.get(firsts, i - 2)) != bin_of(run))))
            return F.when(F.size(copies) == 0, runs).otherwise(F.sort_array(F.concat(smallest, numbered(copies))))

        return _let(_let(F.filter(runs, again), merged), of_runs)

    def numbered(copies: Column) -> Column:
        def groups(firsts: Column) -> Column:
            def group(first: Column, i: Column) -> Column:
                equal = F.slice(copies, first + 1, F.coalesce(F.get(firsts, i + 1), F.size(copies)) - first)
                return F.transform(equal, lambda run, number: F.struct(F.xxhash64(run["hash"], number).alias("hash"), run["at"].alias("at")))

            return F.flatten(F.transform(firsts, group))

        first = F.transform(copies, lambda run, i: F.when((i == 0) | (F.get(copies, i - 1)["hash"] != run["hash"]), i))
        return _let(F.filter(first, lambda i: i.isNotNull()), groups)

    def of_runs(runs: Column) -> Column:
        def first_of_bin(run: Column, i: Column) -> Column:
            return (i == 0) | (bin_of(F.get(runs, i - 1)) != bin_of(run))

        def hashed(run: Column, i: Column) -> Column:
            second = F.get(runs, i + 1)
            both = F.when(bin_of(second) == bin_of(run), pair(run, second)).otherwise(F.xxhash64(run["hash"]))
            # the bin in the highest bits
            return F.when(first_of_bin(run, i), F.shiftleft(bin_of(run), 32).bitwiseOR(both.bitwiseAND(0xFFFFFFFF)))

        return F.filter(F.transform(runs, hashed), lambda value: value.isNotNull())

    text = F.coalesce(text, F.lit(""))

    def cut(words: Column) -> Column:
        """Most texts are whole once split at white space; only the others need the slower search for words."""
        odd = F.rlike(text, F.lit(f"[{UNSPACED}]")) | F.exists(words, lambda word: F.char_length(word) > LONGEST_WORD)
        return F.when(odd, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).otherwise(words)

    some = lambda words: F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))
    return _let(_let(_let(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), cut), some), of_words)


def as_text(signature: Column) -> Column:
    """Ten hexadecimal digits for each bin: two for the bin and eight for its hash."""
    return F.array_join(F.transform(signature, lambda value: F.lpad(F.right(F.hex(value), F.lit(10)), 10, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in which two signatures agree: 1 for equal texts, near 0 for unrelated ones."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def next_rows(rows: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """``rows`` with ``next``, a struct of the ``carried`` columns of the row that follows in descending order of
    the integer ``key`` (nulls last, ties by ``carried``). After the last row comes the first.

    Rows are dealt into ranges of about ``NEIGHBOURHOOD``, which end at values taken from the data. Rows at the
    upper end of a range are also guests of the range above it, where they follow its last row.
    """
    side = 1 + isqrt(rows.count() // NEIGHBOURHOOD)
    shares = [(i + 1) / side**2 for i in range(side**2)]
    found = rows.agg(F.percentile_approx(key, shares, 10 * side**2).alias("ends"), F.max(key).alias("top")).first()
    ends = sorted({*(found["ends"] or []), *([] if found["top"] is None else [found["top"]])})
    blocks = [ends[i : i + side] for i in range(0, len(ends), side)] or [[]]
    value = F.col(key).cast("long")
    numbers = lambda values: F.array(*map(F.lit, values)).cast("array<long>")
    below = lambda values: F.coalesce(F.size(F.filter(values, lambda end: end < value)), F.lit(0))
    # first the block of ends, then the place in it
    block = below(numbers([own[-1] for own in blocks[:-1]]))
    within = F.get(F.array(*map(numbers, blocks)), block)
    own_range = block * side + below(within)
    stay = lambda number, guest: F.struct(number.alias("number"), F.lit(guest).alias("guest"))
    above = F.when(F.array_contains(within, value) & (value < F.lit(found["top"])), stay(own_range + 1, 1))
    around = F.when(value.eqNullSafe(F.lit(found["top"]).cast("long")), stay(F.lit(0), 2))
    stays = F.filter(F.array(stay(own_range, 0), above, around), lambda place: place.isNotNull())
    order = Window.partitionBy("_stay.number").orderBy("_stay.guest", F.col(key).desc_nulls_last(), *carried)
    placed = rows.withColumn("_stay", F.explode(stays))
    followed = placed.withColumns({f"_next_{name}": F.lead(name).over(order) for name in carried})
    following = F.struct(*[F.col(f"_next_{name}").alias(name) for name in carried])
    return followed.where("_stay.guest = 0").select(*rows.columns, following.alias("next"))
