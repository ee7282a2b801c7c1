"""Dealing documents to shards of nearly equal bytes, tokens and rows.

Documents with equal texts form a group that stays together, unless it is so large
that it would unbalance a shard. Then it is dealt out in pieces.

1. One pass over the texts stores the size of every document and a hash of its text.
2. Groups that exceed a quarter of a shard in bytes, tokens or rows are found; there
   are at most twelve for each shard. All others are gathered into a bounded number of
   units by text length and hash, so the next step costs the same for any corpus.
3. Units are packed as vectors of bytes, tokens and rows, the largest first. Each goes
   to the shard where the dot product with the room left is highest, that is, where
   there is room for what the unit has most of. Units of long texts and units of many
   short ones so balance each other.
4. Documents look up the shard of their unit and are numbered inside it.

Defined results: a null text has no bytes; tokens are the runs of letters, digits and
other signs that byte-level tokenizers start from; rows with a null or repeated
``doc_id`` are placed like any other; other columns are ignored; an empty table gives
an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.scratch import Scratch
from pulseboard.operators.ordering import number_rows

TOKENS = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
WHOLE_SHARE = 0.25
"""The largest part of a shard that one group of equal texts may take before it is split."""
UNITS = 64
"""Units for each shard and each doubling of text length."""
SIZES = ["size", "tokens", "rows"]


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, tokens, text_hash`` of every document."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(TOKENS)).cast("long").alias("tokens"),
        F.xxhash64(text).alias("text_hash"))


def total_sizes():
    return F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")


def add_units(sized: DataFrame, shards: int) -> DataFrame:
    """Append ``unit``, what a document is placed with."""
    whole = sized.agg(*total_sizes()).first()
    share = F.greatest(*(F.col(name) / max(1, whole[name] or 0) for name in SIZES)) * shards
    large = (sized.groupBy("text_hash").agg(*total_sizes()).where(share > WHOLE_SHARE)
             .select("text_hash", F.ceil(share / WHOLE_SHARE).alias("pieces")))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    length = F.floor(F.log2("size"))
    return sized.join(F.broadcast(large), "text_hash", "left").withColumn("unit", F.when(
        F.col("pieces").isNotNull(), F.xxhash64("text_hash", piece)).otherwise(
        length * (UNITS * shards) + F.pmod("text_hash", F.lit(UNITS * shards)))).drop("pieces")


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``sizes``, whose columns are balanced jointly."""
    shares = sizes / np.maximum(sizes.sum(0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), int)
    for i in np.argsort(-shares.sum(1), kind="stable"):
        chosen[i] = np.argmax(room @ shares[i])
        room[chosen[i]] -= shares[i]
    return chosen


def assign_shards(documents: DataFrame, scratch: Scratch, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, tokens, shard, slot``.

    ``size`` is the bytes of the text in UTF-8 plus one for its end; ``slot`` counts the
    documents of a shard from 0.
    """
    sized = add_units(scratch.save(measure(documents), "sized"), shards)
    units = sized.groupBy("unit").agg(*total_sizes()).orderBy("unit").collect()
    sizes = np.array([[unit[name] for name in SIZES] for unit in units], float).reshape(-1, 3)
    places = documents.sparkSession.createDataFrame(
        [(unit.unit, int(shard)) for unit, shard in zip(units, pack(sizes, shards))],
        "unit long, shard int")
    dealt = sized.join(F.broadcast(places), "unit").select(
        "doc_id", "size", "text_crc32", "tokens", "shard")
    return number_rows(dealt, [F.col("doc_id"), F.col("text_crc32")], "slot",
                       partial(scratch.save, name="dealt"), within="shard")
