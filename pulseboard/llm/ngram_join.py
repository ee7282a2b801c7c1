"""An exact Jaccard join of documents' word shingles with PartEnum signatures.

Two sets whose similarity is at least 3/4 differ in few elements for their
size. The elements' domain is cut into more partitions than they can differ in,
so the two sets agree in whole partitions. Each partition's content, hashed, is
a signature, and linked documents share at least one. Small sets have too few
elements for that; there a few partitions are used and every subset of three is
a signature. Sizes are dealt into bands by the factor 4/3, and each set signs
for its own band and the next, which covers all sizes that can be linked.

1. One pass over the texts makes the signatures. They travel packed, and equal
   ones meet in one place, where each set is paired with the least set of its
   signature. Copies and sets that meet in the same task are reduced beforehand.
2. Pairs that can be similar, judging by how their elements spread over the domain and
   by the parities of their counts there, are compared exactly and joined to components.
3. Signatures whose sets are not all in one component are looked at again. First each
   of their sets is compared with the one that shares most with all others, which joins
   most of a large group of near copies.
4. The pairs still in different components are compared. Sets linked with each other
   share several signatures, so each set may leave out its most widespread ones. That
   takes care of passages that very many documents have in common. Where many sets still
   share a signature, as edited copies of one text do, they are not paired with each other:
   each is reduced to its differences from the central one. Two of them can only be linked
   if they have many of these differences in common, which edits made apart do not.

Defined results: A-Z count as a-z; words are separated by ASCII white space; a
text of fewer words than a shingle is one shingle; null and empty texts have an
empty set and are linked with nothing; a null ``doc_id`` stays apart in the
result and never names a component; repeated rows are copies of each other; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.components import connected_components
from pulseboard.llm.hashing import mix, shingle_hashes, text_groups, word_hashes
from pulseboard.llm.scratch import Scratch

SHINGLE = 5
SMALL_DIFFERENCE = 5
BROADCAST_ROWS = 1_000_000
"""Ids of texts to compare are broadcast up to this many (16 MB), and shuffled beyond."""
PART_CHARS = 12_000_000
NEXT = 4
"""Signatures looked ahead at, so that a pair is not found again at each one it shares."""
LOW = 12
"""Smallest signatures that a set carries along, at one of which a pair with much in common is found."""
CROWD = 32
"""Sets of one signature are paired outright up to this many, and by their differences beyond."""
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
TOPS = [1]
while TOPS[-1] < 1 << 40:
    TOPS.append((TOPS[-1] + 1) * 4 // 3)


@lru_cache(4096)
def scheme(level: int) -> tuple[int, int, np.ndarray | None]:
    """Largest difference of a linked pair, number of partitions, and the subsets if any."""
    top = TOPS[level - 1] if level else 0
    most = top // 3
    if most > SMALL_DIFFERENCE:
        return most, top * 9 // 20 + 2, None
    subsets = np.zeros((0, 3), int) if most == 0 else np.array(
        list(combinations(range(most + 3), 3)))
    return most, most + 3, subsets


def signatures(elements: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of a sorted set, and how many of them any linked set must share."""
    band = bisect_left(TOPS, len(elements))
    found, spare = [], 1 << 30
    for level in (band, band + 1):
        most, parts, subsets = scheme(level)
        if not most:
            continue
        place = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        used = place[first].astype(np.int64)
        sums = np.add.reduceat(elements * GOLDEN, first)
        salt = np.uint64(level << 40)
        if subsets is not None:
            filled = np.zeros(parts, np.uint64)
            filled[used] = sums
            content = filled[subsets].sum(1, dtype=np.uint64)
            found.append(mix(mix(content) + salt + np.arange(len(subsets), dtype=np.uint64)))
            spare = 0
            continue
        if len(used) <= most:  # not one filled partition is sure to agree, so empty ones sign too
            filled = np.zeros(parts, np.uint64)
            filled[used] = sums
            used, sums = np.arange(parts), filled
            spare = 0
        else:
            spare = min(spare, len(used) - most)
        found.append(mix(mix(sums) + salt + used.astype(np.uint64)))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), spare


def element_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes = np.sort(shingle_hashes(words[a:b], min(size, b - a))) if b > a else words[:0]
        yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if b > a else hashes


def set_name(elements: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    total = np.add.reduce(mix(elements ^ GOLDEN)) + np.uint64(len(elements))
    return int(mix(np.array([total]))[0].astype(np.int64))


def count_cells(elements: np.ndarray) -> bytes | None:
    """How many elements fall into each of equal cells of the domain, about four in each."""
    bits = max(4, len(elements).bit_length() - 2)
    counts = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def parities(elements: np.ndarray) -> np.ndarray:
    """Whether each of 256 buckets holds an odd number of elements, as four integers."""
    odd = np.bincount((elements & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def close_enough(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough, judging by sizes and parities.

    Each bucket whose parities differ holds an element of only one of the sets, so
    no linked pair is ever ruled out.
    """
    differ = sum(F.bit_count(F.col(f"odd_a{i}").bitwiseXOR(F.col(f"odd_b{i}"))) for i in range(4))
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & (differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def side(nodes: DataFrame, name: str, *others: Column) -> DataFrame:
    """Sets with the columns that ``close_enough`` compares, for one side of a pair."""
    return nodes.select(F.col("set").alias(name), F.col("n").alias(f"n_{name}"),
                        *(F.col("odd")[i].alias(f"odd_{name}{i}") for i in range(4)), *others)


def may_link(x: bytes | None, y: bytes | None, sizes: int, percent: int) -> bool:
    """Whether two sets of ``sizes`` elements together can be similar enough, judging by cells.

    No cell can hold more common elements than the smaller of its two counts, so
    no linked pair is ever ruled out.
    """
    if x is None or y is None:
        return True
    x, y = np.frombuffer(x, np.uint8).astype(int), np.frombuffer(y, np.uint8).astype(int)
    cells = min(len(x), len(y))
    common = int(np.minimum(x.reshape(cells, -1).sum(1), y.reshape(cells, -1).sum(1)).sum())
    return 100 * common >= percent * (sizes - common)


PACKED = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                    ("set", pa.int64()), ("spare", pa.int32()), ("cells", pa.binary()),
                    ("odd", pa.list_(pa.int64())), ("signs", pa.binary()), ("owners", pa.binary())])
PACKED_DDL = ("part int, doc_id long, n_shingles long, set long, spare int, cells binary, "
              "odd array<long>, signs binary, owners binary")
MET = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set", pa.int64()),
                 ("spare", pa.int32()), ("cells", pa.binary()),
                 ("odd", pa.list_(pa.int64())), ("sign", pa.int64()), ("least", pa.int64())])
MET_DDL = ("doc_id long, n_shingles long, set long, spare int, cells binary, "
           "odd array<long>, sign long, least long")


def runs(signs: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each signature once with its least owner; then all owners of those that have several."""
    order = np.argsort(signs, kind="stable")
    signs, owners = signs[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], signs[1:] != signs[:-1]]))
    least = np.minimum.reduceat(owners, first)
    length = np.diff(np.concatenate([first, [len(signs)]]))
    several = np.repeat(length > 1, length)
    return (signs[first], least, signs[several], owners[several],
            np.repeat(least, length)[several])


def sign_texts(bits: int, size: int):
    """A task that makes rows of documents, of packed signatures, and of packed pairs."""

    def columns(n: int, **given) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(given[f.name], f.type) if f.name in given else pa.nulls(n, f.type)
             for f in PACKED], schema=PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, 1):
            names, sizes, spares, cells, odd = [], [], [], [], []
            known: dict[int, tuple[np.ndarray, int]] = {}
            for elements in element_sets(texts, size):
                name = set_name(elements) if len(elements) else None
                if name is not None and name not in known:
                    known[name] = signatures(elements)
                names.append(name)
                sizes.append(len(elements))
                spares.append(known[name][1] if name is not None else 0)
                cells.append(count_cells(elements) if name is not None else None)
                odd.append(parities(elements) if name is not None else None)
            spread = np.arange(len(texts)) % (1 << bits)
            yield columns(len(texts), part=spread, doc_id=rows.column(0), n_shingles=sizes,
                          set=names, spare=np.minimum(spares, 1 << 30), cells=cells, odd=odd)
            if not sum(len(signs) for signs, _ in known.values()):
                continue
            owners = np.repeat(np.array(list(known), np.int64), [len(x) for x, _ in known.values()])
            signs, least, *pairs = runs(np.concatenate([x for x, _ in known.values()]), owners)
            part = (signs >> np.uint64(64 - bits)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            short = (signs >> np.uint64(32 - bits)).astype("<u4")
            cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(signs)]))
            yield columns(len(cuts), part=part[first], signs=[short[a:b].tobytes() for a, b in cuts],
                          owners=[least[a:b].tobytes() for a, b in cuts])
            signs, owners, least = pairs
            if len(signs):
                # Pairs found already go anywhere: deal them out by their place, not by signature.
                cuts = range(0, len(signs), 4096)
                full = (signs >> np.uint64(32 - bits)).astype("<i8")
                yield columns(
                    len(cuts), part=[(spread[-1] + k) % (1 << bits) for k in range(len(cuts))],
                    n_shingles=[-1] * len(cuts), signs=[full[a:a + 4096].tobytes() for a in cuts],
                    owners=[np.stack([owners[a:a + 4096], least[a:a + 4096]]).tobytes()
                            for a in cuts])

    return run


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass documents and pairs on; pair the owners of equal signatures of each part."""
    held: dict[int, list[tuple[bytes, bytes]]] = {}

    def pairs(signs: np.ndarray, owners: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
        n = len(signs)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(owners),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, MET.field("odd").type),
             pa.array(signs), pa.array(least)], schema=MET)

    for batch in batches:
        documents = batch.filter(batch.column("signs").is_null())
        if documents.num_rows:
            n = documents.num_rows
            yield pa.RecordBatch.from_arrays(
                [*(documents.column(f.name) for f in list(MET)[:6]), pa.nulls(n, pa.int64()),
                 pa.nulls(n, pa.int64())], schema=MET)
        for part, kind, signs, owners in zip(*(batch.column(name).to_pylist() for name in (
                "part", "n_shingles", "signs", "owners"))):
            if signs is not None and kind is None:
                held.setdefault(part, []).append((signs, owners))
            elif signs is not None:
                both = np.frombuffer(owners, np.int64).reshape(2, -1)
                yield pairs(np.frombuffer(signs, "<i8"), both[0], both[1])
    for part in list(held):
        blocks = held.pop(part)
        signs = np.frombuffer(b"".join(x for x, _ in blocks), "<u4")
        owners = np.frombuffer(b"".join(x for _, x in blocks), np.int64)
        _, _, signs, owners, least = runs(signs, owners)
        if len(signs):
            yield pairs(signs.astype(np.int64) + (part << 32), owners, least)


def rule_out(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs ``a, b`` that sizes and cell counts show to be too different."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [may_link(*row, percent) for row in zip(
                *(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a = side(nodes, "a", F.col("cells").alias("x"))
    b = side(nodes, "b", F.col("cells").alias("y"))
    return (pairs.join(a, "a").join(b, "b").where(close_enough(percent))
            .select("a", "b", "x", "y", (F.col("n_a") + F.col("n_b")).alias("sizes"))
            .mapInArrow(run, "a long, b long"))


def sets_of(size: int):
    """A task that turns ``set, text`` into ``set, elements``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, 1):
            packed = [elements.tobytes() for elements in element_sets(texts, size)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())],
                                             ["set", "elements"])

    return run


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by exact intersection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(z.as_py(), np.uint64) for z in (x, y))
                at = np.searchsorted(y, x)
                common = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set").alias("a"), F.col("elements").alias("x"))
    other = sets.select(F.col("set").alias("b"), F.col("elements").alias("y"))
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y")
            .mapInArrow(run, "a long, b long"))


def least_common(n: int, centre: int, apart: int, percent: int) -> int:
    """How many differences from a centre a set shares at least with any set it still has to find.

    The set has ``n`` elements and differs from the centre, which has ``centre``, in
    ``apart``. Sets are linked if they differ in at most ``(100 - percent) / (100 + percent)``
    of their sizes' sum. Two sets that are both linked with the centre need not be found.
    """
    less, more = 100 - percent, 100 + percent
    sizes = np.arange(-(-percent * n // 100), 100 * n // percent + 1)
    other = np.maximum(np.abs(sizes - centre), apart - less * (n + sizes) // more)
    if more * apart <= less * (n + centre):
        other = np.maximum(other, less * (sizes + centre) // more + 1)
    return int(-(-(more * (apart + other) - less * (n + sizes)) // (2 * more)).min())


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set, centre, n, apart, place, element``: the first differences of each set from its centre.

    Elements that the centre lacks come first, as few sets share them. So many are
    returned that a linked set of another component has one of them among its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, apart, first = [], [], []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(z.as_py(), np.uint64) for z in (x, y))
                found = np.concatenate([np.setdiff1d(x, y, True), np.setdiff1d(y, x, True)])
                common = least_common(len(x), len(y), len(found), percent)
                sizes.append(len(x))
                apart.append(len(found))
                first.append(found[:max(0, len(found) - common + 1)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(apart, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                ["set", "centre", "n", "apart", "first"])

    found = (pairs.join(sets.select("set", F.col("elements").alias("x")), "set")
             .join(sets.select(F.col("set").alias("centre"), F.col("elements").alias("y")), "centre")
             .select("set", "centre", "x", "y")
             .mapInArrow(run, "set long, centre long, n long, apart long, first array<long>"))
    return found.select("set", "centre", "n", "apart", F.posexplode("first").alias("place", "element"))


def link_documents(documents: DataFrame, scratch: Scratch, percent: int = 75,
                   size: int = SHINGLE) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    The component is named by the least ``doc_id`` that links can reach. A
    similarity below 75 % needs other bands, so ``percent`` may only be raised.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(3, (chars // PART_CHARS).bit_length()))
    met = scratch.save(texts.mapInArrow(sign_texts(bits, size), PACKED_DDL)
                       .repartition(1 << bits, "part").mapInArrow(meet, MET_DDL), "met")
    rows = met.where("sign is null").select("doc_id", "n_shingles", "set")
    nodes = scratch.save(met.where("set is not null and sign is null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.first("spare").alias("spare"), F.first("cells").alias("cells"),
        F.first("odd").alias("odd")), "nodes")
    shared = met.where("sign is not null").select("sign", "set", "least")

    def elements(pairs: DataFrame, name: str) -> DataFrame:
        wanted = pairs.toDF("set", "other")
        wanted = wanted.select("set").union(wanted.select("other")).distinct()
        ids = scratch.save(nodes.select("doc_id", "set").join(wanted, "set", "left_semi"),
                           f"{name}-ids")
        if ids.count() <= BROADCAST_ROWS:
            ids = F.broadcast(ids)
        return scratch.save(texts.join(ids, "doc_id").select("set", "text")
                            .mapInArrow(sets_of(size), "set long, elements binary"), f"{name}-sets")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        possible = scratch.save(rule_out(pairs, nodes, percent), f"{name}-pairs")
        links = scratch.save(compare(possible, elements(possible, name), percent), name)
        scratch.drop(f"{name}-sets")
        return links

    links = compared(shared.where("set <> least").select(
        F.col("set").alias("a"), F.col("least").alias("b")).distinct(), "links")
    roots = connected_components(links, scratch, "round")
    members = scratch.save(mixed_members(shared.select("sign", "set"), roots), "members")
    rows = scratch.save(rows, "rows")
    scratch.drop("met")
    rest = partial(left_over, nodes, elements, percent, scratch)
    for name, pairs in (("central", central_pairs), ("more", rest)):
        found = compared(pairs(members), name)
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected_components(links, scratch, f"{name}-round")
            members = mixed_members(members.select("sign", "set"), roots)

    named = nodes.join(roots, F.col("set") == F.col("node"), "left").select(
        "set", "doc_id", F.coalesce("root", "set").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    sets = named.join(least, "root").select("set", "component_id")
    return rows.join(sets, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def mixed_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``sign, set, root, spread, last`` of the signatures whose sets are in several components.

    ``spread`` orders signatures by the number of their sets (its upper half), and
    keeps those of the same sets together. ``last`` marks one signature, the last in
    order, of all that exactly the same sets have.
    """
    members = members.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "sign", "set", F.coalesce("root", "set").alias("root"))
    mixed = members.groupBy("sign").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    # Copies of a text make the same set report a signature once for every task they are in.
    members = members.join(mixed.where("low < high").select("sign"), "sign", "left_semi").distinct()
    same = F.bit_xor("set").bitwiseAND(F.lit((1 << 32) - 1))
    orders = members.groupBy("sign").agg(
        F.shiftleft(F.count("*"), 32).bitwiseOR(same).alias("spread"),
        F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("sets"))
    lasts = orders.groupBy("spread", "sets").agg(F.max("sign").alias("sign"))
    marked = orders.join(lasts.select("sign", F.lit(True).alias("last")), "sign", "left").select(
        "sign", "spread", F.coalesce("last", F.lit(False)).alias("last"))
    return members.join(marked, "sign")


def centres(members: DataFrame) -> DataFrame:
    """``sign, centre``: the set of each signature that shares most with all others, and its root."""
    weights = members.groupBy("set").agg(F.sum(F.shiftright("spread", 32)).alias("weight"))
    return members.join(weights, "set").groupBy("sign").agg(
        F.max(F.struct("weight", "set", "root")).alias("centre"))


def common_centres(members: DataFrame) -> DataFrame:
    """``sign, centre`` with few different centres: each gives way to the one it meets most often.

    The sets that share an edit have a centre with that edit, which itself meets the
    unedited text at most other signatures.
    """
    first = centres(members)
    usual = (members.join(first, "sign").groupBy("set", "centre").agg(F.count("*").alias("times"))
             .groupBy("set").agg(F.max(F.struct("times", "centre")).alias("usual")))
    return first.join(usual, F.col("centre.set") == F.col("set")).select(
        "sign", F.col("usual.centre").alias("centre"))


def central_pairs(members: DataFrame) -> DataFrame:
    """Each set with the central one of its signature."""
    return (members.join(centres(members), "sign").where("root <> centre.root")
            .select(F.col("set").alias("a"), F.col("centre.set").alias("b")).distinct())


def left_over(nodes: DataFrame, elements: Callable[[DataFrame, str], DataFrame], percent: int,
              scratch: Scratch, members: DataFrame) -> DataFrame:
    """Pairs that share a signature, may be linked, and are not in one component yet."""
    # A linked pair shares at least ``spare`` signatures. So each set can do without the
    # ``spare - 1`` most widespread ones: the pair still has the last one in common.
    # That one is also the last of those that exactly the same sets have, so the others of
    # them are left out.
    order = Window.partitionBy("set").orderBy(F.desc("spread"), "sign")
    by_sign = Window.partitionBy("set").orderBy("sign").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    nobody = F.col("set").bitwiseOR(F.lit(-1 << 63))  # no signature is negative
    following = F.array(*(F.coalesce(F.lead("sign", i + 1).over(order), nobody) for i in range(NEXT)))
    low = F.array(*(F.coalesce(F.nth_value("sign", i + 1).over(by_sign), nobody) for i in range(LOW)))
    # Texts are found by their ids, so sets without one can't be compared.
    known = nodes.where("doc_id is not null").select("set", "spare", "n", "odd")
    kept = scratch.save(
        members.join(known, "set").withColumn("place", F.row_number().over(order))
        .where("place >= spare and last").drop("spare", "place", "last")
        .withColumns({"next": following, "low": low}), "kept")
    crowded = F.shiftright("spread", 32) > CROWD
    # A centre may have left out the signature itself, so it is sought among all members.
    middle = common_centres(members.where(crowded).join(known.select("set"), "set", "left_semi"))
    crowds = scratch.save(kept.where(crowded).join(middle, "sign").select(
        "set", F.col("centre.set").alias("centre"), "root",
        F.col("centre.root").alias("centre_root")).distinct(), "crowds")
    around = crowds.select("set", "centre")
    apart = scratch.save(differences(around, elements(around, "crowds"), percent), "differences")
    scratch.drop("crowds-sets")
    return (meetings(kept.where(~crowded), percent)
            .union(crowds.where("root <> centre_root").select("set", "centre"))
            .union(common_differences(apart, crowds.select("set", "root").distinct(), percent))
            .distinct())


def common_differences(apart: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with so many common differences from a centre that they may be linked.

    A linked pair is found at the first difference it has in common: enough others
    must follow it in both sets.
    """
    less, more = 100 - percent, 100 + percent
    rows = apart.join(roots, "set")
    x, y = (rows.select("centre", "element", F.col("set").alias(name), *(
        F.col(c).alias(f"{c}_{name}") for c in ("root", "n", "apart", "place"))) for name in "ab")
    follow = F.least(F.col("apart_a") - F.col("place_a"), F.col("apart_b") - F.col("place_b"))
    needed = (F.col("apart_a") + F.col("apart_b")) * more - (F.col("n_a") + F.col("n_b")) * less
    return (x.join(y, ["centre", "element"])
            .where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b"))
                   & (follow * (2 * more) >= needed))
            .select("a", "b"))


def meetings(kept: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be linked, each found at few of the signatures they share.

    A pair that shares one of the smallest signatures of both sets is found at the
    least of these alone. Any other pair is found where none of the next signatures of
    both sets is common, too, which holds for the last common one and for few others.
    """
    x, y = (side(kept, name, "sign", *(F.col(c).alias(f"{c}_{name}") for c in ("root", "next", "low")))
            for name in "ab")
    # Spelt out for each two signatures, this would be too much code for the JVM to compile.
    least = F.array_min(F.array_intersect("low_a", "low_b"))
    later = F.arrays_overlap("next_a", "next_b")
    return (x.join(y, "sign").where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b"))
                                    & close_enough(percent)
                                    & F.coalesce(F.col("sign") == least, ~later))
            .select("a", "b"))
