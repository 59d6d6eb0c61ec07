"""Words and word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, as it stands inside the brackets of a regular expression.
WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


# Scripts that are written without spaces: each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TERM = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"


def terms_of(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` words in a row; empty if there are fewer."""

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        shingle = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size)))
        return F.when(F.size(hashes) >= size, F.transform(starts, shingle)).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda word: F.xxhash64(word)), shingles)
