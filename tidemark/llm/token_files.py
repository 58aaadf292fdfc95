"""Token files: a corpus's ids in document order, in packed blocks.

Ids are written as patched frames of reference.  A block of 128 ids keeps its
lowest id and packs the others' distances from it at the width that nine in
ten of them fit; the upper bits of the rest stand in a list of exceptions.  An
index holds where each block starts, so any stretch can be read by itself.
The files are Parquet: each row is a run of whole documents with its payload,
so that any cluster storage holds them and lost tasks are written again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_alphabet, read_vocabulary
from tidemark.sources.storage import fresh_path
from tidemark.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
BLOCK = 128
FITTING = 115
END_ID = 0
# A row of a token file closes once it holds so many ids.
RUN_IDS = 500_000

# The published split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack(ids: np.ndarray) -> bytes:
    """Ids, below 2**32, as packed blocks behind their index."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(3, dtype="<u4").tobytes()
    padded = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1])]).astype(np.uint32).reshape(blocks, BLOCK)
    lows = padded.min(axis=1)
    rest = padded - lows[:, None]
    widths = np.frexp(np.partition(rest, FITTING, axis=1)[:, FITTING].astype(float))[1].astype(np.uint8)
    over = np.flatnonzero(rest.astype(np.uint64) >> widths[:, None].astype(np.uint64))
    high = (rest.ravel()[over].astype(np.uint64) >> widths[over // BLOCK].astype(np.uint64)).astype("<u4")
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :width].reshape(len(own), -1), axis=1, bitorder="little")
        data[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    head = np.array([n, blocks, len(over)], dtype="<u4")
    parts = [head, lows.astype("<u4"), starts.astype("<u4"), over.astype("<u4"), high, widths, data]
    return b"".join(p.tobytes() for p in parts)


def unpack(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to before ``stop``, from the blocks that hold them."""
    n, blocks, n_over = np.frombuffer(payload, dtype="<u4", count=3).tolist()
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, dtype="<u4")
    at = 12

    def read(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, dtype=kind, count=count, offset=at)
        at += found.nbytes
        return found

    lows, starts, over, high = read("<u4", blocks), read("<u4", blocks), read("<u4", n_over), read("<u4", n_over)
    widths = read("u1", blocks)
    data = np.frombuffer(payload, dtype=np.uint8, offset=at)
    first, last = start // BLOCK, -(-stop // BLOCK)
    rest = np.zeros((last - first, BLOCK), dtype="<u4")
    for width in np.unique(widths[first:last]):
        if width:
            own = np.flatnonzero(widths[first:last] == width)
            packed = data[starts[first + own].astype(np.int64)[:, None] + np.arange(int(width) * (BLOCK // 8))]
            bits = np.zeros((len(own), BLOCK, 32), dtype=np.uint8)
            bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
            rest[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    lo, hi = np.searchsorted(over, [first * BLOCK, last * BLOCK])
    patched = over[lo:hi].astype(np.int64)
    rest.ravel()[patched - first * BLOCK] += high[lo:hi] << widths[patched // BLOCK]
    return (rest + lows[first:last, None]).ravel()[start - first * BLOCK : stop - first * BLOCK]


@lru_cache(maxsize=2)
def byte_encoder(spec: str):
    """The vocabulary's encoder: its ids are also the ranks of its merges."""
    import tiktoken

    file, letters = json.loads(spec), {c: b for b, c in byte_alphabet().items()}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def write_token_files(df: DataFrame, folder: str, spec: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Write every text's ids, each text closed by ``end_id``, in ascending key order.

    A null text counts as empty and holds the end id alone.  Rows without a
    key come first; rows that share one stand in the order of their texts'
    hashes.  An empty table gives files without rows.
    """
    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    schema = "part int, run int, start long, keys array<long>, ends array<long>, payload binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        encode = byte_encoder(spec).encode_to_numpy
        keys, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(i) for i in ids])
            row = [part, number, start, keys, ends.tolist(), pack(np.concatenate(ids))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], type=k) for v, k in zip(row, kinds)], names=["part", "run", "start", "keys", "ends", "payload"])

        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.append(encode(value.as_py() or "", allowed_special="all"), np.uint32(end_id))
                keys.append(k)
                ids.append(found)
                held += len(found)
                if held >= RUN_IDS:
                    yield close()
                    number, start, keys, ids, held = number + 1, start + held, [], [], 0
        if keys:
            yield close()

    ordered.sortWithinPartitions("key", F.xxhash64("text")).mapInArrow(run, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``key``, ``start`` (ids of all documents before it) and ``token_ids``."""
    runs = spark.read.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, keys, ends, payload = (batch.column(i)[row].as_py() for i in range(5))
                ids = unpack(payload).astype("<u4").tobytes()
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(keys), type=pa.int32()),
                        pa.array(keys, type=pa.int64()),
                        pa.array([start + b for b in begins], type=pa.int64()),
                        pa.array([ids[4 * b : 4 * e] for b, e in zip(begins, ends)], type=pa.binary()),
                    ],
                    names=["part", "key", "_start", "token_ids"],
                )

    found = runs.select("part", "start", "keys", "ends", "payload").mapInArrow(run, "part int, key long, _start long, token_ids binary")
    # One row per task that wrote; parts follow each other in key order.
    sizes = runs.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_base"))
    return found.join(F.broadcast(bases), "part").select("key", (F.col("_base") + F.col("_start")).alias("start"), "token_ids")


def token_file_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all documents to token files, read the files back and describe each document's ids."""
    files = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), files, read_vocabulary(BYTE_VOCABULARY, folder))
    return read_token_files(spark, files).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
