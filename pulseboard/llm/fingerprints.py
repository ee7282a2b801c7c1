"""Document fingerprints by one-permutation MinHash, as Spark SQL expressions.

Each shingle of five words is hashed once. The high bits of the hash choose one
of 128 bins and the smallest hash of each bin is kept. Empty bins are filled by
optimal densification: each borrows from a bin that a hash of its own number
picks, again and again until one with a value is found. A hash of each bin's number
and value is cut to four bits and stored, one hexadecimal digit per bin. So bins that
share a borrowed value still have digits of their own, and short texts that differ
agree no more often than long ones.

Two texts agree in a digit with probability ``J + (1 - J) / 16`` for a shingle
similarity ``J``; ``likeness`` solves this for ``J``.

Defined results: words are separated by white space and compared in lower case;
a text of fewer than five words is one shingle; a null text is an empty one, and
all texts without words share one fingerprint; other columns pass
through, but one with the name of the fingerprint is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHIFT = 64 - BIN_BITS
EMPTY = (1 << SHIFT) - 1
ROUNDS = 40
"""Filling rounds, enough to leave no bin empty whichever single bin is filled at first.

Once all bins are filled, the others have nothing to do.
"""
SHINGLE = 5


def bin_of(value: Column) -> Column:
    """The bin of a 64-bit hash; ascending hashes have ascending bins."""
    return F.shiftright(value, SHIFT)


def fill(bins: Column) -> Column:
    """Give each empty bin the value that its own sequence of picks finds first.

    A pick may land on a bin filled in an earlier round, which stands for that
    bin's own picks. So the sequence tried is fixed by the bin's number alone, and
    texts with the same bins filled borrow alike.
    """

    def one_round(values: Column, k: Column) -> Column:
        def borrow(value: Column, i: Column) -> Column:
            pick = F.pmod(F.xxhash64(i, k), F.lit(BINS)).cast("int")
            return F.when(value == EMPTY, F.get(values, pick)).otherwise(value)

        return F.when(F.array_contains(values, F.lit(EMPTY).cast("long")),
                      F.transform(values, borrow)).otherwise(values)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), bins, one_round)


def add_fingerprint(df: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of the whole text as 128 hexadecimal digits.

    Store the result before filtering by the fingerprint. Spark moves such a filter
    below the steps that make it, and then cuts the text into words once for each word.
    """
    df = df.drop(output)
    words, hashes = f"_{output}_words", f"_{output}_hashes"
    cut = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    df = df.withColumn(words, F.array_remove(cut, ""))
    w = F.col(words)
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))
    whole = F.array(F.xxhash64(F.array_join(w, " ")))
    # One mark at the upper end of each bin: sorted, the first value of every bin is its smallest.
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                        lambda b: F.shiftleft(b.cast("long"), SHIFT) + EMPTY)
    own = (F.when(F.size(w) >= SHINGLE, shingles).when(F.size(w) > 0, whole)
           .otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn(hashes, F.sort_array(F.concat(own, marks)))
    h = F.col(hashes)
    least = F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))
    values = F.transform(least, lambda x: x.bitwiseAND(F.lit(EMPTY)))
    digits = F.transform(fill(values), lambda v, i: F.substring(
        F.lit("0123456789abcdef"), F.xxhash64(v, i).bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1)))
    return df.withColumn(output, F.array_join(digits, "")).drop(words, hashes)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprints."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(
        a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))) / F.lit(float(BINS))
    return F.greatest(F.lit(0.0), (same - 1 / 16) / F.lit(15 / 16))
