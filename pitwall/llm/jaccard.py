"""Exact groups of documents whose word shingles overlap, as a join in the metric space of Jaccard distances.

Distances to whole documents can't split a corpus into regions, since most
documents share no shingle with any pivot and lie at distance 1 from all. So the
pivots of the first level are single shingles: a document belongs to the regions
of its first shingles in an order that puts rare ones first, as many as it needs
to meet every document within the distance. Inside a region a document is the
pivot, in large ones several: all others are compared with them, and what they do not settle is compared
again, as far as the triangle inequality over the distances to the pivot allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import places, words
from pitwall.llm.components import components
from pitwall.llm.rows import NO_ID
from pitwall.llm.stored import stored
from pitwall.session import shared_root

#: A shingle is frequent if more than so many documents meet in its region, ...
CROWD = 5
#: ... and at most so many count, the largest first, which bounds what every task gets to know.
FREQUENT = 1 << 20
#: Regions with more members than this have several pivots, so that few members of a large group are left for pairs.
MANY = 200
PIVOTS = 4
#: Documents to fetch are told apart from others by so many values of a hash, before they move.
SLOTS = 1 << 20
#: Prefixes are far smaller than texts, so fewer parts hold them.
PREFIX_SHARE = 2
#: Longs of the sketch that every member of a region has; a set's own sketch is a multiple of it.
BRIEF = 8


def shingle_sets(texts: pa.Array, size: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rare ones first, and the index of each text's first.

    A text with fewer words than a shingle has one: all its words.
    """
    found = words.split(texts, lower=True)
    parts = [words.windows(found, size)]
    for few in range(1, size):
        hashes, at = words.windows(found, few)
        short = found.counts[np.searchsorted(found.first, at, "right") - 1] == few
        parts.append((hashes[short], at[short]))
    hashes, at = (np.concatenate(x) for x in zip(*parts))
    row = np.searchsorted(found.first, at, "right") - 1
    rank = hashes >> np.uint64(1)
    if frequent is not None and len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        rank |= (frequent[place] == hashes).astype(np.uint64) << np.uint64(63)
    order = np.lexsort((hashes, rank, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether two members of a region can be close enough: by their sizes, and by what stands after the shared shingle."""
    size, place = (lambda c: F.col(f"{c}.n")), (lambda c: F.col(f"{c}.place"))
    rest = F.least(size(a) - place(a), size(b) - place(b))
    return (100 * F.least(size(a), size(b)) >= percent * F.greatest(size(a), size(b))) & ((100 + percent) * rest >= percent * (size(a) + size(b)))


def jaccard_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of `percent` or more: id, n_shingles, component_id.

    A document's set holds its distinct runs of `size` words between ASCII white
    space, A-Z lowered; a shorter text is one run. Texts without words (null
    ones too) have an empty set and no links. A group is all that links reach,
    named by its smallest id. There is one row for each id: rows that share an
    id are told apart by nothing, so the one with the largest set speaks for
    them; rows without an id share the missing one. Sets are compared exactly,
    by 64-bit hashes of their shingles.
    """
    texts = docs.select(F.coalesce(docs[id].cast("long"), F.lit(NO_ID)).alias("id"), docs[text].cast("string").alias("text"))
    parts = places.part_count(docs, text) // PREFIX_SHARE | 1

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            hashes, first = shingle_sets(chunk["text"], size)
            sums = [np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64)) for h in (hashes, words.mix(hashes))]
            digests = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays([chunk["id"], *map(pa.array, (np.diff(first), *digests)), _sketches(hashes, first)], ["id", "n", "x", "y", "sketch"])

    def prefixes(frequent: np.ndarray | None):
        def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sender = places.Sender(parts, later=False, hashed=True)
            for batch in batches:
                for chunk in words.chunks([batch.take(np.argsort(batch["id"].to_numpy()))]):
                    hashes, first = shingle_sets(chunk["text"], size, frequent)
                    n = np.diff(first)
                    place = np.arange(len(hashes)) - np.repeat(first[:-1], n)
                    early = place <= np.repeat(n - -(-percent * n // 100), n)
                    yield from sender.add(np.repeat(chunk["id"].to_numpy(), n)[early], place[early], hashes[early])
                yield from sender.flush()

        return send

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 64) for b in batches for i in range(0, len(b), 64)):
            ids, place, hashes = places.unpack(batch)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(place)], ["region", "id", "place"])

    shared_root(docs.sparkSession)

    def compared(pairs: DataFrame) -> DataFrame:
        return _compared(pairs, sets, texts, size, percent)

    sets = texts.mapInArrow(describe, "id long, n long, x long, y long, sketch array<long>").groupBy("id").agg(F.max(F.struct("n", "x", "y", "sketch")).alias("s")).select("id", "s.*").checkpoint()
    alike = sets.where("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("first"))

    def regions_by(frequent: np.ndarray | None) -> DataFrame:
        shared = places.repeated_places(texts.mapInArrow(prefixes(frequent), places.PACKED), parts, later=False, hashed=True)
        return shared.mapInArrow(members, "region long, id long, place long")

    # Regions in the order of the hashes show which shingles are frequent; those then come last.
    crowded = regions_by(None).groupBy("region").count().where(F.col("count") > CROWD)
    crowded = crowded.orderBy(F.desc("count"), "region").limit(FREQUENT).select("region").toPandas()
    regions = regions_by(np.sort(crowded["region"].to_numpy(np.int64).view(np.uint64))).join(alike.select(F.col("first").alias("id"), "n"), "id")
    more = [F.when(F.count("*") > MANY, F.min_by("id", F.xxhash64("id", F.lit(k)))) for k in range(1, PIVOTS)]
    pivots = regions.groupBy("region").agg(F.count("*").alias("together"), F.min("id").alias("pivot"), F.array_compact(F.array(*more)).alias("more")).where("together > 1")
    regions = regions.join(pivots, "region").withColumn("leads", (F.col("id") == F.col("pivot")) | F.array_contains("more", F.col("id")))
    regions = regions.select("region", "pivot", "id", "n", "place", "leads").checkpoint()

    first = regions.alias("m").join(regions.where("leads").alias("p"), "region").where((F.col("m.id") != F.col("p.id")) & _fits("p", "m", percent))
    first = compared(first.select(F.least("m.id", "p.id").alias("a"), F.greatest("m.id", "p.id").alias("b")).distinct()).checkpoint()
    near = 100 * F.col("common") >= percent * F.col("either")
    found = components(first.where(near).select("a", "b"))

    left = regions.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = left.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    distance = first.select(F.col("a").alias("pivot"), F.col("b").alias("id"), (1 - F.col("common") / F.col("either")).alias("away"))
    left = left.join(apart.select("region"), "region").join(distance, ["pivot", "id"], "left")
    left = left.withColumn("away", F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.col("away")))
    left = left.join(sets.select("id", *_brief("sketch")), "id").checkpoint()
    within = F.coalesce(F.abs(F.col("a.away") - F.col("b.away")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    second = left.alias("a").join(left.alias("b"), "region").where((F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & _fits("a", "b", percent) & within & _briefly_close("a", "b", percent))
    second = second.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(first.select("a", "b"), ["a", "b"], "left_anti")
    links = first.where(near).select("a", "b").unionByName(compared(second).where(near).select("a", "b"))

    groups = components(links)
    named = alike.join(groups, alike["first"] == groups["id"], "left").select("n", "x", "y", F.coalesce("component", "first").alias("component"))
    result = sets.join(named, ["n", "x", "y"], "left")
    named_id = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return result.select(named_id("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, named_id("component")).otherwise(named_id("id")).alias("component_id"))


def _sketches(hashes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each set, whether an odd number of its shingles fall on each of some bits, two or more for each shingle.

    The number of longs is a power of two; folding a sketch in half gives that of half the size.
    """
    n = np.diff(first)
    size = np.maximum(BRIEF, 1 << np.ceil(np.log2(np.maximum(n, 1) / 32 + 1)).astype(np.int64))
    start = np.append(0, np.cumsum(size))
    bits = np.zeros(start[-1], dtype=np.uint64)
    at = np.repeat(start[:-1], n) + ((hashes >> np.uint64(20)).astype(np.int64) & np.repeat(size - 1, n))
    np.bitwise_xor.at(bits, at, np.uint64(1) << (hashes >> np.uint64(8) & np.uint64(63)))
    return pa.ListArray.from_arrays(start.astype(np.int32), bits.view(np.int64))


def _brief(sketch: str) -> list[Column]:
    """A sketch folded to BRIEF longs, a column for each."""
    xor = lambda x, y: x.bitwiseXOR(y)
    fold = lambda i: F.aggregate(F.filter(sketch, lambda _, at: at % BRIEF == i), F.lit(0).cast("long"), xor)
    return [fold(i).alias(f"sketch{i}") for i in range(BRIEF)]


def _briefly_close(a: str, b: str, percent: int) -> Column:
    """Whether the brief sketches of two members differ in no more bits than close sets may."""
    bits = (F.bit_count(F.col(f"{a}.sketch{i}").bitwiseXOR(F.col(f"{b}.sketch{i}"))) for i in range(BRIEF))
    return (100 + percent) * sum(bits, F.lit(0)) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _folded(sketch: str, other: str) -> Column:
    """A sketch at the size of the other, which may be half as large."""
    half = F.size(other)
    fold = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) == 2 * half, fold).otherwise(F.col(sketch))


def _compared(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) with the sizes of the intersection and the union of their sets.

    Each bit in which two sketches differ takes a shingle that only one set has,
    so pairs with too many of them are left out before any set is fetched.
    """
    side = lambda c: sets.select(F.col("id").alias(c), F.struct(F.col("id"), F.col("n"), F.col("x"), F.col("sketch")).alias(f"of_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    differing = F.aggregate(F.zip_with(_folded("of_a.sketch", "of_b.sketch"), _folded("of_b.sketch", "of_a.sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)
    both = both.where((100 + percent) * differing <= (100 - percent) * (F.col("of_a.n") + F.col("of_b.n")))
    sides = both.select("a", "b", F.explode(F.array(F.struct("of_a.id", "of_a.x"), F.struct("of_b.id", "of_b.x"))).alias("side")).select("a", "b", "side.*")
    sides = stored(sides, "pairs")  # its size is known then, so Spark sends it to the texts if it is small

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            hashes, first = shingle_sets(chunk["text"], size)
            through = np.append(np.uint64(0), np.cumsum(hashes, dtype=np.uint64))
            meant = (through[first[1:]] - through[first[:-1]]).view(np.int64) == chunk["x"].to_numpy()
            packed = pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([chunk["a"], chunk["b"], chunk["id"], packed], ["a", "b", "id", "shingles"]).filter(pa.array(meant))

    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).alias("slot")
    wanted = texts.withColumn("slot", slot).join(F.broadcast(sides.select(slot).distinct()), "slot", "left_semi")
    packed = wanted.join(sides, "id").select("a", "b", "id", "text", "x").mapInArrow(pack, "a long, b long, id long, shingles array<long>")
    met = packed.groupBy("a", "b").agg(F.min_by("shingles", "id").alias("one"), F.max_by("shingles", "id").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    return met.select("a", "b", common.alias("common"), (F.size("one") + F.size("other") - common).alias("either"))
