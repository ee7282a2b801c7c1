"""Finding passages of a benchmark in documents with a prefix-filtered set join.

A window is 13 consecutive words of an item, or a whole shorter item. It lies in
a document only if all its shingles do. So of each window one shingle is enough
to find it: the one that is rarest in the corpus. The steps are

1. find the places of benchmark shingles in all documents, which needs one pass
   over the texts, and count them;
2. order each window's shingles by those counts, keep the rarest, and join it
   with its places, which gives a start for the window;
3. drop starts that would let the window begin before the text or end after it;
4. compare the words of the window with those of the document at that start.

Only Spark SQL expressions are used. Benchmark shingles are joined by Spark,
which broadcasts them while they are small and shuffles them otherwise.

Defined results: words are runs of a-z, 0-9 and non-ASCII characters, with A-Z
lower-cased; null and empty texts have no words; an item without words or
without an id is never found; each row counts as a document of its own, also
where its id is null or repeated; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.scratch import Scratch

WINDOW = 13
SHINGLE = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text; only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-/:-`{-\x7F]+"), "")


def shingles_of(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words, in order."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))).otherwise(
        F.array().cast("array<bigint>"))


def windows_of(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items with the items that hold them: ``window, items``."""
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    starts = items.where(F.size("words") > 0).select(
        "item_id", "words", F.explode(F.sequence(F.lit(1), last + 1)).alias("start"))
    return (starts.select("item_id", F.slice("words", F.col("start"), F.lit(window))
                          .alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def row_key() -> Column:
    """Tells documents apart by id and text; a struct, as its null fields equal each other in joins."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def find_passages(documents: DataFrame, benchmark: DataFrame, scratch: Scratch,
                  window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, n_words, hits, items``.

    ``hits`` holds the positions (from 0) of all words inside an occurrence of a
    window, and ``items`` the ids of the items those windows belong to.
    """
    windows = scratch.save(windows_of(benchmark, window).select(
        F.xxhash64(F.array_join("window", " ")).alias("window_id"), "window", "items",
        F.least(F.size("window"), F.lit(SHINGLE)).alias("size")), "windows")
    sizes = [row.size for row in windows.select("size").distinct().collect()]
    parts = windows.select("window_id", "size", F.size("window").alias("length"), F.posexplode(
        F.coalesce(*(F.when(F.col("size") == k, shingles_of(F.col("window"), k)) for k in sizes),
                   F.array().cast("array<bigint>"))).alias("offset", "shingle"))
    texts = documents.select(row_key().alias("key"), words_of(F.col("text")).alias("words"))
    places = None
    for size in sizes:
        wanted = parts.where(F.col("size") == size).select("shingle").distinct()
        found = (texts.select("key", F.size("words").alias("n_words"),
                              F.posexplode(shingles_of(F.col("words"), size))
                              .alias("position", "shingle"))
                 .join(wanted, "shingle", "left_semi").withColumn("size", F.lit(size)))
        places = found if places is None else places.unionByName(found)
    if places is None:
        none = F.array().cast("array<int>"), F.array().cast("array<string>")
        return texts.select("key.doc_id", F.size("words").cast("long").alias("n_words"),
                            none[0].alias("hits"), none[1].alias("items"))
    places = scratch.save(places, "places")
    counts = places.groupBy("size", "shingle").agg(F.count("*").alias("places"))
    # A window with a shingle that occurs nowhere cannot occur either.
    rarest = (parts.join(counts, ["size", "shingle"], "left").groupBy("window_id", "length").agg(
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "shingle", "offset", "size"))
        .alias("least")).where("least.places > 0")
        .select("window_id", "length", "least.shingle", "least.offset", "least.size"))
    starts = (places.join(rarest, ["size", "shingle"])
              .withColumn("start", F.col("position") - F.col("offset"))
              .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words"))))
    passages = starts.join(windows.select("window_id", "window"), "window_id")
    candidates = passages.groupBy("key").agg(F.collect_set(
        F.struct("start", "length", "window_id", "window")).alias("candidates"))
    # The words are cut after the join, so that the join moves texts and not arrays.
    joined = documents.select(row_key().alias("key"), "text").join(candidates, "key", "left").select(
        "key", words_of(F.col("text")).alias("words"), "candidates")
    checked = joined.select(
        "key", F.size("words").cast("long").alias("n_words"), F.filter(
            "candidates", lambda c: F.slice(F.col("words"), c["start"] + 1, c["length"])
            == c["window"]).alias("found"))
    checked = checked.select("key", "n_words", F.transform(
        "found", lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length")))
        .alias("spans"), F.array_distinct("found.window_id").alias("window_ids"))
    checked = scratch.save(checked, "checked")
    owners = (checked.select("key", F.explode("window_ids").alias("window_id"))
              .join(windows.select("window_id", F.explode("items").alias("item")), "window_id")
              .groupBy("key").agg(F.collect_set("item").alias("items")))
    hits = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
        s["start"], s["start"] + s["length"] - 1))))
    return checked.join(owners, "key", "left").select(
        "key.doc_id", "n_words", F.coalesce(hits, F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def judge(passages: DataFrame, share: int = 20) -> DataFrame:
    """Counts and the verdict: contaminated if at least one in ``share`` words is hit."""
    n_hit = F.size("hits").cast("long")
    return passages.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))
