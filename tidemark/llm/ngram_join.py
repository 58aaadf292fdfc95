"""Link documents whose sets of word n-grams are nearly equal.

Equal sets are joined first, so each distinct set is looked at once.  Sets that
may be similar are brought together by hashes of their lowest n-grams, and by
counts that bound how much two sets can share; each such block then goes
through a prefix tree.  The tree holds the block's sets,
most frequent n-gram first, so that similar sets share long paths.  A set is
compared with all others by walking down: the overlap with a path counts for
every set below it, and a branch is left as soon as the n-grams that remain
could not lift the overlap to the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from tidemark.llm.batches import append_results
from tidemark.llm.graph import components
from tidemark.sources.storage import fresh_path
from tidemark.sources.tables import read_table

WORDS = 3
# Sets are similar if their overlap is at least 90 in 100 of their union.
PERCENT = 90
# How often two sets at the threshold may share no key, and how often they may share a given one.
MISSED, SHARED = 4e-10, 0.6
# Sets are counted in so many classes of hashes, up to 255 each.
CLASSES = 128
# Blocks, and keys, with more rows are divided; so many of their rows join every part.
BLOCK_ROWS = 200
KEY_ROWS = 1_000
PILOTS = 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The ascending hashes of a text's distinct runs of so many words, letters
    A to Z in lower case; of all its words together if there are fewer."""
    split = text.encode(errors="replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), dtype=np.uint64, count=len(split))
    if not len(hashes):
        return hashes
    span = min(words, len(hashes))
    runs = np.full(len(hashes) - span + 1, span, dtype=np.uint64)
    for i in range(span):
        runs = mix(runs * np.uint64(31) + hashes[i : len(hashes) - span + 1 + i])
    return np.unique(runs)


def key_ranges(percent: int) -> np.ndarray:
    """Where the ranges of hashes begin whose lowest n-grams make up the keys, a row for each key.

    Similar sets have the same lowest n-gram in ``percent`` of 100 ranges.
    More ranges to a key bring fewer other sets together, but take more keys:
    25 of five ranges for 90 percent, 31 of three for 80.
    """
    in_key = math.ceil(math.log(SHARED) / math.log(percent / 100))
    keys = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** in_key))
    ranges = keys * in_key
    return (np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)).reshape(keys, in_key)


def smallest_set(percent: int) -> int:
    """The fewest n-grams of a set that can be similar to an unequal one, which has one more."""
    return -(-percent // (100 - percent))


def block_keys(held: np.ndarray, ranges: np.ndarray, smallest: int) -> list[int]:
    """Keys of which two similar sets share at least one.  An empty range
    takes the next n-gram after it.  Sets that are too small to be similar to
    an unequal one have no keys."""
    if len(held) < smallest:
        return []
    lowest = held[np.searchsorted(held, ranges) % len(held)]
    keys = np.zeros(len(lowest), dtype=np.uint64)
    for column in lowest.T:
        keys = mix(keys * np.uint64(31) + column)
    return np.unique(keys).view(np.int64).tolist()


def class_counts(held: np.ndarray) -> bytes:
    """How many n-grams a set has in each class of hashes."""
    counts = np.bincount((held >> np.uint64(57)).astype(np.int64), minlength=CLASSES)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def near_sets(sizes: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set the first one that a chain of possible links leads to.

    Sets at the threshold differ by a bounded share of their joint size, a
    nineteenth for 90 percent, and their counts by no more than that.  Each set found is compared with
    those not found yet, which are few among near copies.
    """
    first, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            row = queue.pop()
            apart = np.abs(counts[left] - counts[row]).sum(axis=1)
            near = apart * (100 + percent) <= (100 - percent) * (sizes[left] + sizes[row])
            first[left[near]] = start
            queue.extend(left[near].tolist())
            left = left[~near]
    return first


def in_parts(rows: DataFrame, group: str, columns: list[str], first_of: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Link the rows of each ``group`` and ``part``: ``node`` to ``first``, the first row that it is linked to.

    ``first_of`` gets a part's rows and returns the place of each one's first.
    In divided groups all rows are returned, with the first pilot that a row is
    linked to as ``met``; in others only those that have a link.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        # Most groups are pairs, so each is kept as plain arrays.
        frame = frame.sort_values([group, "part"], kind="stable", ignore_index=True)
        ids, pilots = frame[[group, "part"]].to_numpy(), frame["pilot"].fillna(np.inf).to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]).any(axis=1))))
        first, met = np.empty(len(frame), np.int64), np.full(len(frame), np.inf)
        for start, end in zip(starts, [*starts[1:], len(frame)]):
            first[start:end] = start + np.asarray(first_of(frame.iloc[start:end]))
        np.minimum.at(met, first, pilots)
        nodes = frame["node"].to_numpy()
        done = pd.DataFrame({group: frame[group], "parts": frame["parts"], "node": nodes, "first": nodes[first], "met": met[first]})
        return done[(done["node"] != done["first"]) | (done["parts"] > 1)]

    tasks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bundle = F.pmod(F.xxhash64(group, "part"), F.lit(tasks)).alias("bundle")
    narrow = rows.select(group, "part", "parts", "pilot", "node", *columns, bundle)
    return narrow.groupBy("bundle").applyInPandas(run, f"{group} long, parts int, node long, first long, met double")


def near_rows(rows: DataFrame, percent: int) -> DataFrame:
    """Possible links between sets of one key ``k`` and ``part`` (see :func:`in_parts`)."""

    def first_of(own: pd.DataFrame) -> np.ndarray:
        counts = np.frombuffer(b"".join(own["counts"]), dtype=np.uint8).reshape(-1, CLASSES).astype(np.int16)
        return near_sets(own["n_shingles"].to_numpy(), counts, percent)

    return in_parts(rows, "k", ["n_shingles", "counts"], first_of)


class Node:
    """A stretch of n-grams that all sets below share."""

    __slots__ = ("grams", "children", "sets", "least", "most", "one", "same")

    def __init__(self, grams: np.ndarray, row: int, size: int):
        self.grams, self.children, self.sets = grams, {}, []
        self.least = self.most = size
        # One set below, and whether all others below are linked to it.
        self.one, self.same = row, True


class PrefixTree:
    """Sets of numbered n-grams, and which of them are linked, directly or not."""

    def __init__(self, rows: int, grams: int, percent: int):
        self.top = Node(np.zeros(0, dtype=np.int64), -1, 0)
        self.links = list(range(rows))
        self.mask = np.zeros(grams, dtype=bool)
        self.percent = percent

    def find(self, row: int) -> int:
        while self.links[row] != row:
            self.links[row] = self.links[self.links[row]]
            row = self.links[row]
        return row

    def link(self, row: int, held: np.ndarray) -> None:
        """Link a set to every similar one in the tree that it isn't linked to yet."""
        self.mask[held] = True
        size, full, percent = len(held), 100 + self.percent, self.percent
        stack = [(child, 0, 0) for child in self.top.children.values()]
        while stack:
            node, overlap, depth = stack.pop()
            if node.same and self.find(node.one) == self.find(row):
                continue
            overlap += int(self.mask[node.grams].sum())
            depth += len(node.grams)
            # The most that this set can still share, and the size that a set below needs for it.
            left = size - int(np.searchsorted(held, node.grams[-1], side="right"))
            best = min(max(depth + left, node.least), node.most)
            if full * (overlap + min(left, best - depth)) < percent * (size + best):
                continue
            for other, other_size in node.sets:
                if full * overlap >= percent * (size + other_size):
                    self.links[self.find(other)] = self.find(row)
            stack.extend((child, overlap, depth) for child in node.children.values())
        self.mask[held] = False

    def add(self, row: int, held: np.ndarray) -> None:
        node, at, size = self.top, 0, len(held)
        while True:
            child = node.children.get(int(held[at]))
            if child is None:
                child = node.children[int(held[at])] = Node(held[at:], row, size)
                child.sets.append((row, size))
                return
            length = min(len(child.grams), size - at)
            differs = np.flatnonzero(child.grams[:length] != held[at : at + length])
            shared = int(differs[0]) if len(differs) else length
            if shared < len(child.grams):
                upper = Node(child.grams[:shared], child.one, size)
                upper.least, upper.most, upper.same = child.least, child.most, child.same
                child.grams = child.grams[shared:]
                upper.children[int(child.grams[0])] = child
                node.children[int(held[at])] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            child.same = child.same and self.find(child.one) == self.find(row)
            node, at = child, at + shared
            if at == size:
                node.sets.append((row, size))
                return


def link_block(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the number of the first one that it is linked to, itself included."""
    grams, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(grams), dtype=np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    tree, at = PrefixTree(len(sets), len(grams), percent), 0
    for row, held in enumerate(sets):
        ordered = np.sort(place[numbers[at : at + len(held)]])
        at += len(held)
        tree.link(row, ordered)
        tree.add(row, ordered)
    first: dict[int, int] = {}
    return [first.setdefault(tree.find(row), row) for row in range(len(sets))]


def link_rows(rows: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each ``block`` and ``part`` (see :func:`in_parts`)."""
    return in_parts(rows, "block", ["held"], lambda own: np.array(link_block([np.frombuffer(s, dtype=np.uint64) for s in own["held"]], percent)))


def similar_sets(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Append ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Texts are linked if their sets of runs of ``words`` words overlap by at
    least ``percent``, from 1 to 99, in 100 of their union.
    A text without words has an empty set and is linked with nothing.  Rows
    that share a key count as one document.  Rows without a key get no
    component.  An empty table stays empty; extra columns pass through.
    """

    def make():
        ranges, smallest = key_ranges(percent), smallest_set(percent)

        def run(texts: list[str]) -> list[tuple]:
            sets = (shingles(t, words) for t in texts)
            return [(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, class_counts(s), block_keys(s, ranges, smallest)) for s in sets]

        return run

    spark = df.sparkSession
    narrow = df.select(F.col(key).alias("node"), F.col(text).alias("_text"))
    fields = [StructField("n_shingles", LongType()), StructField("digest", BinaryType())]
    fields += [StructField("counts", BinaryType()), StructField("keys", ArrayType(LongType()))]
    folder = fresh_path(spark, "ngram-sets")
    append_results(narrow, "_text", make, fields).drop("_text").write.parquet(folder)
    figures = spark.read.parquet(folder)

    # One row for each distinct set, named by its smallest key.
    known = figures.where("node is not null and digest is not null")
    equal = known.groupBy("digest").agg(F.min("node").alias("first"))
    copies = known.join(equal, "digest").select(F.col("node").alias("a"), F.col("first").alias("b")).where("a != b")
    distinct = known.join(equal.select("digest", F.col("first").alias("node")), ["digest", "node"], "left_semi")
    blocks = components(possible_links(distinct, percent)).withColumnRenamed("component", "block").checkpoint()
    links = link_blocks(narrow, blocks, words, percent)
    found = components(links.union(copies)).withColumnRenamed("component", "_component")
    counted = df.drop("n_shingles", "component_id")
    per_row = figures.select("node", "n_shingles").groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    result = per_row.join(found, "node", "left").withColumn("component_id", F.coalesce("_component", "node")).drop("_component")
    return counted.join(result, counted[key].eqNullSafe(result["node"]), "left").drop("node")


def deal(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Append ``part``: rows of a group in several ``parts`` go to one of them, and a few, the pilots, to all.

    ``pilot`` is a pilot's place in an order of all rows, and null for others."""
    order = F.pmod(F.xxhash64(group, "node"), F.lit(1_000_000_007)) / 1_000_000_007.0
    own = F.array(F.pmod(F.hash(group, "node"), F.col("parts")))
    placed = rows.withColumn("pilot", F.when(order * F.col("parts") * size < PILOTS, order))
    return placed.withColumn("part", F.explode(F.when(F.col("pilot").isNotNull(), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)))


def deal_apart(rows: DataFrame, linked: DataFrame, group: str, size: int) -> DataFrame:
    """Deal divided groups again, so that each row that may be apart from most of its group meets the whole group.

    ``linked`` holds the links that the first dealing led to.  Rows linked to
    the pilot that most rows of the group met are linked to each other; all
    others count as apart.
    """
    divided = linked.where("parts > 1")
    met = divided.where("met < double('infinity')").groupBy(group, "met").agg(F.count("*").alias("n"))
    main = met.groupBy(group).agg(F.max_by("met", F.struct("n", "met")).alias("main"))
    # A pilot has a row in each part, and is not apart if it met the others in one.
    seen = divided.join(main, group, "left").groupBy(group, "node").agg(F.max(F.coalesce(F.col("met") == F.col("main"), F.lit(False))).alias("joined"))
    apart = seen.where("not joined").select(group, "node")
    groups = apart.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("groups"))
    # Every group of rows that are apart meets every part of its block.
    wide = rows.join(groups, group).withColumn("_own", F.pmod(F.hash(group, "node"), F.col("parts")))
    members = wide.withColumn("_g", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).withColumn("part", F.col("_g") * F.col("parts") + F.col("_own"))
    strays = wide.join(apart, [group, "node"], "left_semi").withColumn("_g", F.pmod(F.xxhash64("node"), F.col("groups")))
    strays = strays.withColumn("_p", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("_p != _own")
    strays = strays.withColumn("part", F.col("_g") * F.col("parts") + F.col("_p"))
    columns = [*rows.columns, F.lit(None).cast("double").alias("pilot"), "part"]
    return members.select(columns).union(strays.select(columns))


def links_of(linked: DataFrame) -> DataFrame:
    return linked.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))


def possible_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links between sets that share a key and whose counts let them be similar.

    The rows of a key that very many sets have are dealt into parts, and near
    copies meet through the pilots.  Sets that are still apart from the key's
    largest component are then compared with all others of the key.
    """
    keyed = sets.select("node", F.explode("keys").alias("k"))
    parts = F.ceil(F.count("*") / KEY_ROWS).cast("int")
    shared = keyed.groupBy("k").agg(F.count("*").alias("n"), parts.alias("parts")).where("n > 1").select("k", "parts").checkpoint()
    counts = sets.select("node", "n_shingles", "counts")
    linked = near_rows(deal(keyed.join(shared, "k"), "k", KEY_ROWS).join(counts, "node"), percent)
    divided = shared.where("parts > 1")
    if divided.isEmpty():
        return links_of(linked)
    linked = linked.checkpoint()
    again = deal_apart(keyed.join(divided, "k"), linked, "k", KEY_ROWS)
    return links_of(linked).union(links_of(near_rows(again.join(counts, "node"), percent)))


def link_blocks(texts: DataFrame, blocks: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Links between similar sets within each block.

    A large block is divided, and a few of its rows, the pilots, join every
    part.  The parts of a group of near copies meet through them.  Rows that
    are still apart from the block's largest component are then compared with
    the whole block, so that no link is lost.
    """
    spark = texts.sparkSession

    def make():
        return lambda values: [(shingles(v, words).tobytes(),) for v in values]

    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    placed = texts.join(blocks.join(sizes, "block"), "node")
    folder = fresh_path(spark, "ngram-blocks")
    append_results(placed, "_text", make, [StructField("held", BinaryType())]).drop("_text").write.parquet(folder)
    rows = spark.read.parquet(folder)
    linked = link_rows(deal(rows, "block", BLOCK_ROWS), percent).checkpoint()
    large = rows.where("parts > 1")
    if large.isEmpty():
        return links_of(linked)
    return links_of(linked).union(links_of(link_rows(deal_apart(large, linked, "block", BLOCK_ROWS), percent)))


def similar_set_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of n-grams and the component that links put it in."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return similar_sets(documents).select("doc_id", "n_shingles", "component_id")
