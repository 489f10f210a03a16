"""Link near-duplicate embeddings found in the leaves of a forest of random-projection trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pitwall.llm import words
from pitwall.llm.components import components
from pitwall.llm.rows import NO_ID
from pitwall.llm.stored import stored

TREES = 4
#: Vectors that a leaf should hold. One with more than BLOCK is split again; if no split helps, it is compared block by block.
LEAF, BLOCK = 512, 2048
#: The splits of a tree are fitted to about so many vectors at most; every vector is then indexed.
SAMPLE = 1 << 15
#: Vectors this close to a split go to both sides, as a part of the spread of random projections.
SPILL = 0.2


class Forest:
    """Trees of random splits. Each level of a tree has its own direction, each node its own threshold."""

    def __init__(self, dim: int, thresholds: np.ndarray, seed: int) -> None:
        self.thresholds, self.depth, self.margin = thresholds, thresholds.shape[1].bit_length() - 1, SPILL / np.sqrt(dim)
        self.directions = np.random.default_rng(seed).standard_normal((len(thresholds), dim, self.depth))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)

    @classmethod
    def grown(cls, sample: np.ndarray, vectors: int, leaf: int, trees: int, seed: int) -> Forest:
        """A forest for so many vectors, fitted to a sample of them.

        A node whose vectors mostly lie close to the split would hand them to
        both sides, so it passes all to its left side, where the next direction
        has its turn.
        """
        depth = int(np.clip(np.ceil(np.log2(max(vectors, 1) / leaf)), 0, np.log2(max(len(sample), 8) / 8)))
        forest = cls(sample.shape[1], np.full((trees if depth else 1, 1 << depth), np.inf), seed)
        for thresholds, directions in zip(forest.thresholds, forest.directions):
            node = np.ones(len(sample), dtype=np.int64)
            for level, along in enumerate((sample @ directions).T):
                for n in range(1 << level, 2 << level):
                    inside = along[node == n]
                    if len(inside) and np.mean(np.abs(inside - np.median(inside)) < forest.margin) < 0.5:
                        thresholds[n] = np.median(inside)
                node = 2 * node + (along >= thresholds[node])
        return forest

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they belong to, one or more in each tree, in order of rows."""
        found = []
        for tree in range(len(self.thresholds)):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
            for along in (vectors @ self.directions[tree]).T:
                off = along[row] - self.thresholds[tree, node]
                low, high = off < self.margin, off >= -self.margin
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
            found.append((row, node + (tree << (self.depth + 1))))
        row, leaf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(rows: pa.Table, least: float) -> pa.Table:
    """Within a block or between two: links of each vector that are not found in an earlier leaf, and what they tie together."""
    unit, ids, copies = _unit(rows["vector"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
    leaf, block = rows["leaf"][0].as_py(), rows["block"].to_numpy()
    across = rows["one"][0].as_py() != rows["other"][0].as_py()
    lists = rows["leaves"].combine_chunks()
    width = int(np.diff(lists.offsets.to_numpy()).max())
    leaves = np.full((len(ids), width), -1, dtype=np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    leaves[np.repeat(np.arange(len(ids)), sizes), np.concatenate([np.arange(s) for s in sizes])] = lists.flatten().to_numpy()
    count, tie = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    pairs = []
    for a in range(0, len(ids), 256):
        i, j = np.nonzero(unit[a : a + 256] @ unit.T >= least)
        i += a
        keep = (i < j) & ((block[i] != block[j]) | (not across))
        i, j = i[keep], j[keep]
        for k in range(0, len(i), 1 << 15):
            x, y = i[k : k + (1 << 15)], j[k : k + (1 << 15)]
            earlier = (leaves[x] < leaf) & (leaves[x] >= 0)
            seen = np.zeros(len(x), dtype=bool)
            for c in range(width):
                seen |= earlier[:, c] & (leaves[y] == leaves[x][:, c : c + 1]).any(axis=1)
            pairs.append((x[~seen], y[~seen]))
    x, y = (np.concatenate(p) for p in zip(*pairs)) if pairs else (tie[:0], tie[:0])
    np.add.at(count, x, copies[y])
    np.add.at(count, y, copies[x])
    while True:
        low = np.minimum(tie[x], tie[y])
        before = tie.copy()
        np.minimum.at(tie, x, low)
        np.minimum.at(tie, y, low)
        if (tie == before).all():
            break
    linked = count > 0
    return pa.table({"node": ids[linked], "links": count[linked], "tie": ids[tie[linked]]})


def _split_large_leaves(indexed: DataFrame, leaf: int, block: int, sample: int) -> DataFrame:
    """Give every leaf with more than `block` vectors a tree of its own, and its leaves again, as long as that at least halves them.

    Trees travel to the vectors of their leaf by a join, since their number grows with the table.
    """

    def grow(rows: pa.Table) -> pa.Table:
        name, count = rows["leaf"][0].as_py(), rows["count"][0].as_py()
        tree = Forest.grown(_unit(rows["vector"]), count, leaf, trees=1, seed=name)
        return pa.table({"leaf": [name], "thresholds": [tree.thresholds[0]]})

    def route(batches):
        for batch in batches:
            for name in pc.unique(batch["leaf"]).to_pylist():
                rows = batch.filter(pc.equal(batch["leaf"], name))
                unit = _unit(rows["vector"])
                row, node = Forest(unit.shape[1], rows["thresholds"][0].values.to_numpy()[None], seed=name).leaves(unit)
                finer = words.mix(node.astype(np.uint64) + words.mix(np.array([name], dtype=np.uint64))) >> np.uint64(1)
                offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, finer.view(np.int64))
                yield pa.RecordBatch.from_arrays([rows["node"], rows["leaf"], rows["count"], lists], ["node", "leaf", "count", "finer"])

    large = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > block)
    while not (large := stored(large, "large-leaves")).isEmpty():
        members = indexed.select("node", "vector", F.explode("leaves").alias("leaf")).join(large, "leaf")
        sampled = members.where(F.pmod(F.xxhash64("node", "leaf"), "count") < sample)
        trees = sampled.groupBy("leaf").applyInArrow(grow, "leaf long, thresholds array<double>")
        routed = stored(members.join(stored(trees, "trees"), "leaf").mapInArrow(route, "node long, leaf long, count long, finer array<long>"), "finer-leaves")
        moved = routed.groupBy("node").agg(F.collect_list("leaf").alias("split"), F.flatten(F.collect_list("finer")).alias("finer"))
        leaves = F.when(F.col("split").isNull(), F.col("leaves")).otherwise(F.concat(F.array_except("leaves", "split"), "finer"))
        indexed = stored(indexed.join(moved, "node", "left").select("node", "copies", "vector", leaves.alias("leaves")), "leaves")
        parts = routed.select(F.explode("finer").alias("leaf"), F.col("count").alias("before")).groupBy("leaf").agg(F.count("*").alias("count"), F.max("before").alias("before"))
        large = parts.where((F.col("count") > block) & (2 * F.col("count") <= F.col("before"))).drop("before")
    return indexed


def link_embeddings(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.95, leaf: int = LEAF, block: int = BLOCK, sample: int = SAMPLE) -> DataFrame:
    """Links between vectors whose cosine is at least `least`: id, n_links, component_id, kept.

    n_links counts the other vectors linked directly, component_id is the
    smallest id within reach, and kept tells whether that is the vector itself.
    Cosines are taken in double precision, between vectors that share a leaf of
    the forest, so none below `least` is linked and few above it are missed.
    Equal vectors are compared as one. Vectors that are null, zero, or hold a
    null or a component that isn't finite link with nothing; others link with
    those of their own length, which have a forest to themselves. There is one
    row for each input row; rows that share an id share its component.

    Leaves should hold `leaf` vectors; those with more than `block` are split
    again, so the work for a vector hardly grows with the table. A tree's splits
    are fitted to about `sample` vectors at most.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = stored(own.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    def grow(size: int, count: int) -> Forest:
        """Few vectors share one leaf, so there is nothing to fit."""
        if count <= leaf:
            return Forest.grown(np.zeros((0, size)), count, leaf, TREES, seed=11)
        some = nodes.where(F.size("vector") == size).orderBy(F.xxhash64("vector")).limit(sample).select("vector").toArrow()
        return Forest.grown(_unit(some["vector"]), count, leaf, TREES, seed=11)

    sizes = nodes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("vectors")).orderBy("size").collect()
    forests = spark.sparkContext.broadcast({row["size"]: (number << 32, grow(row["size"], row["vectors"])) for number, row in enumerate(sizes)})

    def index(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for size in pc.unique(lengths).to_pylist():
                own_size = batch.filter(pc.equal(lengths, size))
                first_leaf, forest = forests.value[size]
                for rows in (own_size.slice(i, 2048) for i in range(0, len(own_size), 2048)):
                    row, place = forest.leaves(_unit(rows["vector"]))
                    offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([rows["node"], rows["copies"], rows["vector"], pa.ListArray.from_arrays(offsets, place + first_leaf)], ["node", "copies", "vector", "leaves"])

    indexed = nodes.select("node", "copies", "vector").mapInArrow(index, nodes.select("node", "copies", "vector").schema.add("leaves", ArrayType(LongType())))
    indexed = _split_large_leaves(stored(indexed, "leaves"), leaf, block, sample)
    blocks = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = indexed.withColumn("leaf", F.explode("leaves")).join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vector"), "blocks"))
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    found = met.groupBy("leaf", "one", "other").applyInArrow(lambda rows: _links(rows, least), "node long, links long, tie long")
    found = stored(found, "links")

    groups = components(found.select(F.col("node").alias("a"), F.col("tie").alias("b"))).withColumnRenamed("id", "node")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(linked, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    result = own.join(known, "vector", "left").withColumn("component", F.coalesce("component", "id"))
    shown = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return result.select(shown("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), shown("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
