"""Importance resampling against a plain Python version, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from pulseboard.llm import resample
from pulseboard.llm.scratch import Scratch

DOCS = "doc_id long, text string"


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return words, [zlib.crc32(x.encode()) % resample.BUCKETS for x in words + pairs]


def brute_force(rows, target, percent, least_words, seed):
    corpus, wanted = [0] * resample.BUCKETS, [0] * resample.BUCKETS
    for counts, texts in ((corpus, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    s_all, t_all = sum(corpus) + resample.BUCKETS, sum(wanted) + resample.BUCKETS
    found, long_enough = {}, []
    for doc_id, text in rows:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
                 for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        found[doc_id] = [len(buckets), weight, score, None]
        if len(words) >= least_words:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[:percent * len(long_enough) // 100]):
        found[doc_id][3] = rank + 1
    return {doc_id: tuple(row) for doc_id, row in found.items()}


def test_drawn_documents_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "GAMMA", "d'elta", "é", "Ünï", "42", "日本", "end."]
    rows = [(k, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 60])))) for k in range(300)]
    rows += [(1000, None), (1001, "  ?! ")]
    target = ["alpha beta alpha beta", None, "gamma 42"]
    items = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    for percent in (25, 100, 0):
        found = resample.resample(spark.createDataFrame(rows, DOCS), items,
                                  Scratch(spark, "test-resample"), percent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows, target, percent, 20, 7)


def test_ties_and_repeated_rows_give_the_exact_number(spark):
    rows = [(k // 10 if k < 50 else None, "same words " * 15, k) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = resample.resample(table, table.limit(0), Scratch(spark, "test-ties")).collect()
    assert len(found) == 60
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 16))
    none = resample.resample(table.limit(0), table, Scratch(spark, "test-ties"))
    assert none.count() == 0


def test_ties_at_the_cutoff_go_to_smaller_ids(spark):
    scores = spark.createDataFrame([(k, k % 3) for k in range(30)], "doc_id long, score long")
    kept = scores.where(resample.above_cutoff(scores, 13)).orderBy(F.col("doc_id")).collect()
    assert {(r.doc_id, r.score) for r in kept} == {(k, 2) for k in range(2, 30, 3)} | {
        (k, 1) for k in (1, 4, 7)}
