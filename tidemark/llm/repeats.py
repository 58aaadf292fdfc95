"""Remove passages that an earlier document already holds.

A passage is a string of 50 bytes.  Every such string has an anchor, the
20-byte string in it with the lowest hash, so equal strings have equal anchors
and only different stretches around the same anchor need comparing.
Stretches with one anchor go to the same task.  There the Burrows-Wheeler
transforms of shards of them are merged by refining how the shards interleave,
one letter further in each round.  After as many rounds as a passage has bytes,
suffixes that share it stand together as one interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from tidemark.llm.ngram_join import mix
from tidemark.sources.storage import fresh_path, write_and_release
from tidemark.sources.tables import read_table

PASSAGE = 50
ANCHOR = 20
SHARD_BYTES = 200_000
# Stretches compared at a time, so that the work stays in a processor's cache;
# more if more of them have one anchor.
COMPARED = 1_000
# Documents whose stretches a task sorts and packs at a time.
GROUP_ROWS = 2_000
# A stretch on its way to the others around its anchor; 48 bits of its digest go along.
STRETCH = np.dtype([("anchor", "<u4"), ("digest", "<u4"), ("more", "<u2"), ("passages", "<u4"), ("start", "<u4"), ("node", "<i8")])


def powers(factor: int, n: int) -> np.ndarray:
    """The powers of a factor from 0 to ``n``, modulo 2**64."""
    factors = np.full(n + 1, factor, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


# An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def stretches(text: bytes, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages that share an anchor: its hash, the first passage's
    start, the number of passages, and a digest of the bytes they cover.

    ``up`` and ``down`` are :func:`powers` of the factor and of its inverse, at
    least as many as the text has bytes."""
    n = len(text) - PASSAGE + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.frombuffer(text + bytes(8), dtype=np.uint8)
    eight = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(text) + 1, 8), (1, 1)).copy().view("<u8").ravel()
    k = len(text) - ANCHOR + 1
    hashes = mix(eight[:k] * np.uint64(0x9E3779B97F4A7C15) + eight[8 : 8 + k] * np.uint64(0xC2B2AE3D27D4EB4F) + (eight[ANCHOR - 8 : ANCHOR - 8 + k] ^ np.uint64(0x165667B19E3779F9)))
    low, span = hashes, 1
    while 2 * span <= PASSAGE - ANCHOR + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[PASSAGE - ANCHOR + 1 - span :][:n])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    counts = np.diff(np.append(starts, n))
    # A rolling hash over the 20-byte strings of each stretch, moved to its start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:k])])
    digests = (sums[starts + counts + PASSAGE - ANCHOR] - sums[starts]) * down[starts]
    return low[starts], starts, counts, mix(digests + counts.astype(np.uint64))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by doubling the prefix that they are ranked by,
    which at first has the seven letters that fit into a number."""
    span, n = 7, len(text)
    letters = np.concatenate([text.astype(np.int64) + 1, np.zeros(span, dtype=np.int64)])
    keys = np.zeros(n, dtype=np.int64)
    for i in range(span):
        keys = keys << 9 | letters[i : i + n]
    while True:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if span >= n or rank[order[-1]] == n - 1 or span >= 2 * PASSAGE:
            return order
        after = np.zeros(n, dtype=np.int64)
        after[:-span] = rank[span:] + 1
        keys = rank * (rank.max() + 2) + after
        span *= 2


def shard_transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The transform of a shard's strings and the places of its sorted suffixes.

    Each string ends with a mark, the byte 0, that no string holds: the bytes
    of a text move up by one and take two bytes each."""
    marked = np.concatenate([np.append(np.frombuffer(s, dtype=np.uint8).astype(np.uint16) + 1, np.uint16(0)) for s in strings])
    order = suffix_order(marked)
    return marked[order - 1], order


def repeated_intervals(strings: list[bytes], length: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes' places in the joined strings, and for each the number of
    its interval, which it shares with those that begin with the same bytes.

    Merges the shards' transforms: the letter before each suffix gives its
    place in the next round, by a stable sort that keeps each shard's order.
    A suffix parts from the one before it in the round in which their common
    prefix ends, so the rounds also give the common prefixes' lengths.
    """
    shards, held, size = [], [], 0
    for s in strings:
        held.append(s)
        size += len(s)
        if size >= SHARD_BYTES:
            shards.append(held)
            held, size = [], 0
    if held:
        shards.append(held)
    transforms, places, base = [], [], 0
    for shard in shards:
        letters, order = shard_transform(shard)
        transforms.append(letters)
        places.append(order + base)
        base += len(order)
    letters = np.concatenate(transforms)
    kind = np.uint16 if len(shards) < 65536 else np.int64
    shard_of = np.repeat(np.arange(len(shards), dtype=kind), [len(t) for t in transforms])
    interval = np.zeros(len(letters), dtype=np.int64)
    for _ in range(length):
        merged = np.empty_like(letters)
        merged[np.argsort(shard_of, kind="stable")] = letters
        order = np.argsort(merged, kind="stable")
        first, before = merged[order], interval[order]
        # Ends of strings are never equal.
        parts = (first[1:] != first[:-1]) | (before[1:] != before[:-1]) | (first[1:] == 0)
        interval = np.concatenate([[0], np.cumsum(parts)])
        shard_of = shard_of[order]
    merged_places = np.empty(len(letters), dtype=np.int64)
    merged_places[np.argsort(shard_of, kind="stable")] = np.concatenate(places)
    return merged_places, interval


def earlier_passages(strings: list[bytes], owners: np.ndarray) -> list[list[int]]:
    """For each string the starts of its passages that a string with a smaller
    owner also holds."""
    places, interval = repeated_intervals(strings)
    lengths = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(lengths) - lengths
    string = np.searchsorted(starts, places, side="right") - 1
    owner = owners[string]
    lowest = np.full(interval[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, interval, owner)
    offset = places - starts[string]
    hit = (lowest[interval] < owner) & (offset + PASSAGE < lengths[string])
    found: list[list[int]] = [[] for _ in strings]
    for s, o in zip(string[hit].tolist(), offset[hit].tolist()):
        found[s].append(o)
    return found


def cover(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs that the intervals cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), ends[np.append(breaks, len(ends) - 1)].tolist()))


def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Keys and texts of a batch."""
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield key, (text.as_py() or "").encode(errors="replace")


def pack(held: np.ndarray) -> bytes:
    """Stretches as bytes, first bytes first, which leaves little but the hashes."""
    return pa.compress(held.view(np.uint8).reshape(len(held), STRETCH.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    flat = pa.decompress(packed, n * STRETCH.itemsize, "zstd", asbytes=True)
    return np.frombuffer(flat, dtype=np.uint8).reshape(STRETCH.itemsize, n).T.copy().view(STRETCH).ravel()


def first_holders(digests: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each stretch the lowest node among those with its digest."""
    order = np.lexsort((nodes, digests))
    first = np.flatnonzero(np.append(True, digests[order][1:] != digests[order][:-1]))
    lowest = np.empty_like(nodes)
    lowest[order] = np.repeat(nodes[order][first], np.diff(np.append(first, len(nodes))))
    return lowest


def packed_stretches(texts: DataFrame, buckets: int) -> DataFrame:
    """The stretches of all texts, dealt by anchor into buckets.

    Of equal stretches in a group of texts only the first holder's goes to the
    anchor's bucket.  The others are certain to be cut (``settled``) and are
    spread evenly, so a passage that very many texts hold fills no bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = powers(FACTOR, 0), powers(INVERSE, 0)
        for batch in batches:
            for begin in range(0, batch.num_rows, GROUP_ROWS):
                found, digests, bucket = [np.zeros(0, STRETCH)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for key, data in encoded(batch.slice(begin, GROUP_ROWS)):
                    if len(data) >= len(up):
                        up, down = powers(FACTOR, 2 * len(data)), powers(INVERSE, 2 * len(data))
                    anchor, start, passages, digest = stretches(data, up, down)
                    held = np.zeros(len(anchor), STRETCH)
                    held["anchor"], held["digest"], held["more"] = anchor // np.uint64(buckets) & np.uint64(0xFFFFFFFF), digest & np.uint64(0xFFFFFFFF), digest >> np.uint64(48)
                    held["start"], held["passages"], held["node"] = start, passages, key
                    found.append(held)
                    digests.append(digest)
                    bucket.append((anchor % np.uint64(buckets)).astype(np.int64))
                found, digests, bucket = np.concatenate(found), np.concatenate(digests), np.concatenate(bucket)
                if not len(found):
                    continue
                settled = first_holders(digests, found["node"]) < found["node"]
                found["anchor"][settled] = found["digest"][settled] = found["more"][settled] = 0
                bucket[settled] = np.arange(settled.sum()) * buckets // max(1, settled.sum())
                order = np.lexsort((bucket, settled))
                ends = np.flatnonzero(np.diff(2 * bucket[order] + settled[order])) + 1
                parts = np.split(order, ends)
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket[[p[0] for p in parts]],
                    "settled": settled[[p[0] for p in parts]],
                    "n": np.array([len(p) for p in parts], dtype=np.int64),
                    "packed": pa.array([pack(found[p]) for p in parts], type=pa.binary()),
                })

    return texts.mapInArrow(run, "bucket long, settled boolean, n long, packed binary")


def judge_stretches(frame: pd.DataFrame) -> pd.DataFrame:
    """Which stretches of a bucket to cut whole, as an earlier text holds them,
    and which to compare: the first of each kind around an anchor with several
    kinds, with the anchor beside it."""
    judged = []
    for settled, rows in frame.groupby("settled"):
        held = np.concatenate([unpack(packed, n) for packed, n in zip(rows["packed"], rows["n"])])
        anchor, cut = held["anchor"].astype(np.int64), np.full(len(held), settled)
        if not settled:
            digest = held["digest"].astype(np.int64) | held["more"].astype(np.int64) << 32
            order = np.lexsort((held["node"], digest, anchor))
            held, anchor, digest = held[order], anchor[order], digest[order]
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new_kind = new_anchor | np.append(True, digest[1:] != digest[:-1])
            cut = held["node"] > held["node"][np.flatnonzero(new_kind)][np.cumsum(new_kind) - 1]
            group = np.cumsum(new_anchor) - 1
            some = cut | (np.bincount(group, new_kind)[group] > 1)
            held, anchor, cut = held[some], anchor[some], cut[some]
        judged.append(pd.DataFrame({"node": held["node"], "start": held["start"].astype(np.int64), "passages": held["passages"].astype(np.int64), "anchor": pd.arrays.IntegerArray(anchor, cut)}))
    return pd.concat(judged).assign(bucket=frame["bucket"].iloc[0]).sort_values("node")


def compare_stretches(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of bytes in stretches that texts with smaller keys also hold."""
    frame = frame.sort_values("anchor")
    anchor, pieces, nodes = frame["anchor"].to_numpy(), frame["piece"].tolist(), frame["node"].to_numpy()
    passages, begin = [], 0
    while begin < len(frame):
        end = int(np.searchsorted(anchor, anchor[min(begin + COMPARED, len(frame)) - 1], side="right"))
        passages += earlier_passages(pieces[begin:end], nodes[begin:end])
        begin = end
    piece = np.repeat(np.arange(len(frame)), [len(p) for p in passages])
    offset = np.array([o for p in passages for o in sorted(p)], dtype=np.int64)
    breaks = np.append(True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(piece)]
    first, last = np.flatnonzero(breaks), np.flatnonzero(np.append(breaks[1:], True)[: len(piece)])
    start = frame["start"].to_numpy()[piece[first]]
    return pd.DataFrame({"node": nodes[piece[first]], "a": start + offset[first], "b": start + offset[last] + PASSAGE})


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Cut out of each text every byte that lies in a passage of 50 bytes which
    also starts in the text of a document with a smaller key.

    The text column becomes binary, as a cut may part a character.  With
    ``whole_characters`` such characters stay and the text is a string.  Appends
    ``n_bytes``, ``n_removed`` and ``n_spans``, the runs removed.  A null text
    counts as empty; texts of fewer than 50 bytes stay whole, and so do texts
    without a key.  Rows that share a key count as one document, which loses
    nothing to itself.  An empty table stays empty; other columns pass through.
    """
    spark = df.sparkSession
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    # Each step's result is stored, so that its shuffles need no disk in the next.
    packed = packed_stretches(texts, tasks).groupBy("bucket")
    judged = write_and_release(packed.applyInPandas(judge_stretches, "node long, start long, passages long, anchor long, bucket long"), fresh_path(spark, "stretches"))
    wanted = judged.where("anchor is not null").groupBy("node").agg(F.collect_list(F.struct("start", "passages", "anchor", "bucket")).alias("wanted"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(begin, GROUP_ROWS)
                wanted, times = part.column(2).flatten(), part.column(2).value_lengths().to_numpy()
                texts = np.repeat(np.array([data for _, data in encoded(part)], dtype=object), times)
                start, passages = wanted.field("start").to_numpy(), wanted.field("passages").to_numpy()
                pieces = [data[s : s + n + PASSAGE - 1] for data, s, n in zip(texts, start.tolist(), passages.tolist())]
                nodes = np.repeat(part.column(0).to_numpy(), times)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), *(wanted.field(c) for c in ("start", "anchor", "bucket")), pa.array(pieces, type=pa.binary())], names=["node", "start", "anchor", "bucket", "piece"])

    pieces = write_and_release(texts.join(wanted, "node").mapInArrow(cut_out, "node long, start long, anchor long, bucket long, piece binary"), fresh_path(spark, "stretches"))
    bundles = pieces.select("node", "start", "piece", F.xxhash64("anchor", "bucket").alias("anchor")).groupBy(F.pmod("anchor", F.lit(tasks)).alias("bundle"))
    compared = write_and_release(bundles.applyInPandas(compare_stretches, "node long, a long, b long"), fresh_path(spark, "stretches"))
    whole = judged.where("anchor is null").select("node", F.col("start").alias("a"), F.expr(f"start + passages + {PASSAGE - 1}").alias("b"))
    per_text = whole.union(compared).groupBy("node").agg(F.collect_list(F.struct("a", "b")).alias("_cuts"))
    rest = df.drop("n_bytes", "n_removed", "n_spans")
    return cut_texts(rest.join(per_text, rest[key] == per_text["node"], "left").drop("node"), text, whole_characters)


def whole_character_runs(data: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs without the parts of characters at their ends."""
    found = []
    for a, b in runs:
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        if a < b:
            found.append((a, b))
    return found


def cut_texts(df: DataFrame, text: str, whole_characters: bool) -> DataFrame:
    """Take the intervals in ``_cuts`` out of the texts and count what went."""
    fields = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]
    schema = df.drop("_cuts", text).schema
    for field in [StructField(text, StringType() if whole_characters else BinaryType()), *fields]:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, cuts in zip(batch.column(batch.schema.get_field_index(text)), batch.column(batch.schema.get_field_index("_cuts"))):
                data, runs = (value.as_py() or "").encode(errors="replace"), []
                if cuts.is_valid and len(cuts.values):
                    runs = cover(cuts.values.field("a").to_numpy(), cuts.values.field("b").to_numpy())
                if whole_characters:
                    runs = whole_character_runs(data, runs)
                kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(data)]))
                rows.append((kept.decode() if whole_characters else kept, len(data), sum(b - a for a, b in runs), len(runs)))
            passed = [n for n in batch.schema.names if n not in (text, "_cuts")]
            kinds = [pa.string() if whole_characters else pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            new = [pa.array([row[i] for row in rows], type=kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in passed), *new], names=[*passed, text, *(f.name for f in fields)])

    return df.mapInArrow(run, schema)


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to earlier ones, and the digest of what stays."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
