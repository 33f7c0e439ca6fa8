"""Winnowed fingerprints of documents, for finding shared passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.storage import unused_name

GRAM_WORDS = 3
WINDOW_GRAMS = 4
# A longer run without white space counts as one word of this many characters from each of
# its places, so passages of unspaced text are found at any offset.
LONGEST_WORD = 16
_SHORT_WORD = rf"(?<!\S)\S{{1,{LONGEST_WORD}}}(?!\S)"
_ROLLING = rf"(?=({_SHORT_WORD}|\S{{{LONGEST_WORD}}}))(?:{_SHORT_WORD}|\S)"
# Bits that hold a position below the hash.
_POSITION_BITS = 24


def add_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with ``out_col``: the text's selected hashes as an array of longs, in order.

    Every run of ``GRAM_WORDS`` words is hashed, ignoring case, and of each
    ``WINDOW_GRAMS`` neighbouring hashes the least is selected, the rightmost of equal
    ones.  So two texts that share ``GRAM_WORDS + WINDOW_GRAMS - 1`` words in a row have a
    selected hash in common; without white space between them, ``LONGEST_WORD +
    GRAM_WORDS + WINDOW_GRAMS - 2`` characters do.  ``fingerprint_hash`` and ``fingerprint_position`` split an
    entry into the hash and the word position of its run.

    A shorter text is hashed whole; a null, empty or blank text has an empty fingerprint.
    Equal texts have equal fingerprints.
    """
    words, grams = (unused_name(docs, f"{out_col}_{part}") for part in ("words", "grams"))
    mask = (1 << _POSITION_BITS) - 1

    def gram(word: Column, i: Column) -> Column:
        following = [F.get(F.col(words), i + n) for n in range(1, GRAM_WORDS)]
        high = F.xxhash64(word, *following).bitwiseAND(F.lit(~mask))
        return high.bitwiseOR(F.lit(mask) - i.cast("bigint").bitwiseAND(F.lit(mask)))

    def least_of_window(first: Column, i: Column) -> Column:
        return F.least(first, *(F.get(F.col(grams), i + n) for n in range(1, WINDOW_GRAMS)))

    def without_last(array: str, n: int) -> Column:
        return F.slice(F.col(array), 1, F.greatest(F.size(array) - n, F.least(F.size(array), F.lit(1))))

    text = F.lower(F.coalesce(text_col, F.lit("")))
    # Most texts have no long run, and plain words are found faster.
    long_run = text.rlike(rf"\S{{{LONGEST_WORD + 1}}}")
    found = F.when(long_run, F.regexp_extract_all(text, F.lit(_ROLLING), F.lit(1))).otherwise(
        F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0))
    )
    split = docs.withColumn(words, found)
    hashed = split.withColumn(grams, F.transform(words, gram)).withColumn(grams, without_last(grams, GRAM_WORDS - 1))
    selected = hashed.withColumn(out_col, F.transform(grams, least_of_window))
    return selected.withColumn(out_col, F.array_distinct(without_last(out_col, WINDOW_GRAMS - 1))).drop(words, grams)


def fingerprint_hash(entry: Column) -> Column:
    return F.shiftright(entry, _POSITION_BITS)


def fingerprint_position(entry: Column) -> Column:
    mask = (1 << _POSITION_BITS) - 1
    return F.lit(mask) - entry.bitwiseAND(F.lit(mask))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints share, from 0 to 1: twice the common hashes over the
    hashes of both.  Two empty ones are alike, an empty and another are not."""
    x, y = (F.array_distinct(F.transform(f, fingerprint_hash)) for f in (a, b))
    total = F.size(x) + F.size(y)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(x, y)) / F.greatest(total, F.lit(1)))
