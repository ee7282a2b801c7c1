"""Shards against the promises they make, on texts made up for the tests."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from pulseboard.llm import sharding
from pulseboard.llm.scratch import Scratch

DOCS = "doc_id long, text string"


def deal(spark, rows, schema=DOCS, shards=4):
    return sharding.assign_shards(spark.createDataFrame(rows, schema), Scratch(spark, "test-shards"),
                                  shards).collect()


def test_shards_are_balanced_and_keep_groups_together(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 5, 40, 400]))) for _ in range(1500)]
    texts += ["the same text"] * 1000 + [f"pair {k // 2}" for k in range(200)]
    found = deal(spark, list(enumerate(texts)))
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for measure in (lambda r: r.size, lambda r: r.tokens, lambda r: 1):
        sums = np.bincount([r.shard for r in found], [measure(r) for r in found], 4)
        assert sums.max() < 1.03 * sums.min()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    places = {}
    for r in found:
        assert r.size == len(texts[r.doc_id].encode()) + 1
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(shards) == 1 for text, shards in places.items() if text != "the same text")
    assert len(places["the same text"]) > 1  # a third of all rows cannot lie in one of four shards


def test_odd_rows_find_a_shard(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "é", "x"), (None, None, None), (2, "word " * 50000, "")]
    found = deal(spark, rows, "doc_id long, text string, shard string")
    assert sorted(r.size for r in found) == [1, 1, 1, 3, 250001]
    assert deal(spark, []) == []


def test_units_go_where_there_is_room_for_what_they_have_most_of():
    sizes = np.array([[90.0, 10], [10, 90], [10, 90], [90, 10]])
    chosen = sharding.pack(sizes, 2)
    assert chosen[0] != chosen[3] and chosen[1] != chosen[2]
