"""Drawing documents so that the sample resembles a target text distribution.

Documents and target texts are described by their words and word pairs, hashed into
buckets. A bucket's gain is the logarithm of how much more frequent it is in the
target than in the corpus, and a document's weight is the mean gain of its features.
Adding independent Gumbel noise to the weights and keeping the highest scores draws
documents without replacement with probabilities that grow with their weights.

1. One pass over the texts stores every document's buckets; counting them gives the gains.
2. Scores are looked up in the array of gains and stored.
3. The cutoff is found by bisection: each step counts the stored scores above a
   threshold. Ties at the cutoff are settled by a second bisection over their ids.
4. Only the selected rows are sorted, in ranges, for their ranks.

Gains and noise are rounded down to thousandths, so that sums are exact.

Defined results: words are runs of a-z, 0-9 and non-ASCII characters, with A-Z
lower-cased; a text without words, empty or null has weight 0 and is never drawn
unless ``least_words`` is 0; a null ``doc_id`` hashes like an empty one and comes
last among ties; each repeated row is a document of its own; other columns are
ignored; an empty table gives an empty result, and an empty target equal gains.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.decontaminate import words_of
from pulseboard.llm.literals import constant
from pulseboard.llm.scratch import Scratch
from pulseboard.operators.ordering import number_rows

BUCKETS = 10_000
LAST_ID = (1 << 63) - 1


def feature_buckets(words: Column) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""

    def bucket(feature: Column) -> Column:
        return F.pmod(F.crc32(feature.cast("binary")), F.lit(BUCKETS)).cast("int")

    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: bucket(F.concat_ws(" ", a, b)))
    return F.concat(F.transform(words, bucket),
                    F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def bucket_counts(buckets: DataFrame) -> list[int]:
    """How many features of all rows fall into each bucket."""
    counts = [0] * BUCKETS
    for row in (buckets.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
                .collect()):
        counts[row.bucket] = row["count"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of smoothed frequencies, target over corpus."""
    in_corpus, in_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
            for s, t in zip(corpus, target)]


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that the seed and the id decide."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def bisect(low: int, high: int, enough) -> int:
    """The least number from ``low`` to ``high`` for which ``enough`` holds; it holds for ``high``."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def above_cutoff(scores: DataFrame, wanted: int) -> Column:
    """The condition that the ``wanted`` highest scores meet, smaller ids first among ties.

    Rows that are equal in score and id all meet it, even if fewer are wanted.
    """
    if not wanted:
        return F.lit(False)
    score, place = F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID))
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    cutoff = -bisect(-high, -low, lambda x: scores.where(score >= -x).count() >= wanted)
    missing = wanted - scores.where(score > cutoff).count()
    ties = scores.where(score == cutoff).select(place.alias("place"))
    low, high = ties.agg(F.min("place"), F.max("place")).first()
    last = bisect(low, high, lambda x: ties.where(F.col("place") <= x).count() >= missing)
    return (score > cutoff) | ((score == cutoff) & (place <= last))


def resample(documents: DataFrame, target: DataFrame, scratch: Scratch, percent: int = 25,
             least_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn and ranked from 1 by descending score; ``rank`` is null for all others.
    """
    def described(texts: DataFrame, *columns: Column) -> DataFrame:
        return texts.select(*columns, words_of(F.col("text")).alias("words")).select(
            *(c for c in ["doc_id"] if columns), F.size("words").alias("n_words"),
            feature_buckets(F.col("words")).alias("buckets"))

    corpus = scratch.save(described(
        documents, F.col("doc_id").cast("long").alias("doc_id")), "buckets")
    gains = constant(bucket_gains(bucket_counts(corpus), bucket_counts(described(target))))
    n_features = F.size("buckets").cast("long")
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda t, b: t + F.get(gains, b))
    weighed = corpus.select("doc_id", "n_words", n_features.alias("n_features"), F.when(
        n_features > 0, F.floor(total / n_features)).otherwise(0).alias("weight"))
    scores = scratch.save(weighed.withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    scratch.drop("buckets")

    long_enough = F.col("n_words") >= least_words
    wanted = scores.where(long_enough).count() * percent // 100
    drawn = long_enough & above_cutoff(scores.where(long_enough), wanted)
    ranked = number_rows(scores.where(drawn), [F.desc("score"), F.asc_nulls_last("doc_id")],
                         "place", partial(scratch.save, name="ranked"))
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scores.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
