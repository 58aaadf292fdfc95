"""Byte-pair encoding and decoding with published vocabularies.

A text falls into words that never merge with each other.  Each new word is
encoded by holding its parts and the merge rank of every pair of neighbouring
parts in two contiguous arrays: the lowest rank is found by a scan, the
boundary it stands for is deleted, and the ranks on both sides are refreshed.
Words of like length go through these steps together, as rows of one array.
Texts are then joined from their words' ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from tidemark.llm.batches import append_results
from tidemark.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
# Stretches of text that a process remembers, and as many older ones.
REMEMBERED_STRETCHES = 200_000
# Texts are encoded together up to this length, as new words are merged side by side.
ENCODED_CHARACTERS = 4_000_000
# Longer words merge through a heap, as repeated scans take quadratic time.
SCANNED_PARTS = 200

# The published split patterns of the two vocabulary styles.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
BYTE_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NO_MERGE = 1 << 60
NO_PART = -1


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary:
    itself where it prints, else the next free character from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = (chr(256 + i) for i in range(256))
    return {b: chr(b) if b in printable else next(spare) for b in range(256)}


class Vocabulary:
    """One vocabulary file: its tokens, merges, special tokens and style."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        model = file["model"]
        ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.lookup: dict[int, int] = {}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = sorted(
            (ids[left] << 32 | ids[right], rank << 32 | ids[left + right])
            for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        )
        # Pairs of neighbouring ids, each as one integer, and their rank and merged id, as one integer.
        self.pairs, self.merged = np.array(merges, dtype=np.int64).reshape(-1, 2).T.copy()
        letters = byte_alphabet()
        self.single = np.array([ids.get(letters[b], NO_PART) for b in range(256)], dtype=np.int64)
        self.final = np.array([ids.get(letters[b] + self.suffix, NO_PART) for b in range(256)], dtype=np.int64)
        self.letter_bytes = {c: b for b, c in letters.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair of parts, NO_MERGE if they never merge."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], NO_MERGE)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Each word's ids as little-endian bytes."""
        done: dict[str, bytes] = {}
        by_width = defaultdict(list)
        for word in words:
            raw = word.encode()
            by_width[max(4, 1 << (len(raw) - 1).bit_length())].append((word, raw))
        for width, group in by_width.items():
            if width > SCANNED_PARTS:
                done |= {word: self.encode_long_word(raw) for word, raw in group}
                continue
            lengths = np.array([len(raw) for _, raw in group])
            letters = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in group), dtype=np.uint8).reshape(-1, width)
            parts = np.where(np.arange(width) < lengths[:, None], self.single[letters], NO_PART)
            last = (np.arange(len(group)), lengths - 1)
            parts[last] = self.final[letters[last]]
            for rows, ids in self.merge_parts(parts):
                counts = (ids >= 0).sum(axis=1)
                raw, ends = ids[ids >= 0].astype("<u4").tobytes(), (4 * counts.cumsum()).tolist()
                for row, start, end in zip(rows.tolist(), [0, *ends], ends):
                    done[group[row][0]] = raw[start:end]
        return done

    def merge_parts(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each row of parts to its end; yield row numbers and final parts."""
        rows = np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best != NO_MERGE
            if not going.all():
                yield rows[~going], parts[~going]
                rows, parts, ranks, at, best = rows[going], parts[going], ranks[going], at[going], best[going]
                if not len(rows):
                    return
            n, width = parts.shape
            each = np.arange(n)
            parts[each, at] = best & 0xFFFFFFFF
            boundaries = np.ones((n, width), dtype=bool)
            boundaries[each, at + 1] = False
            parts = parts[boundaries].reshape(n, width - 1)
            ranks = ranks[boundaries[:, 1:]].reshape(n, width - 2)
            if width == 2:
                yield rows, parts
                return
            left = at > 0
            ranks[each[left], at[left] - 1] = self.ranks(parts[each[left], at[left] - 1], parts[each[left], at[left]])
            right = at < width - 2
            ranks[each[right], at[right]] = self.ranks(parts[each[right], at[right]], parts[each[right], at[right] + 1])

    def encode_long_word(self, raw: bytes) -> bytes:
        """The same merges in the same order, from a heap of ranks."""
        parts = [*self.single[list(raw[:-1])].tolist(), int(self.final[raw[-1]])]
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        if not self.lookup:
            self.lookup = dict(zip(self.pairs.tolist(), self.merged.tolist()))
        find = self.lookup.get
        heap = [(m >> 32, i, m) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (m := find(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, merge = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or find(parts[i] << 32 | parts[j]) != merge:
                continue
            parts[i], parts[j] = merge & 0xFFFFFFFF, NO_PART
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (m := find(parts[left] << 32 | parts[right])) is not None:
                    heapq.heappush(heap, (m >> 32, left, m))
        return np.array([p for p in parts if p >= 0], dtype="<u4").tobytes()


class Encoder:
    """Texts to ids and back, remembering the stretches between spaces."""

    def __init__(self, spec: str):
        self.vocabulary = Vocabulary(spec)
        self.lowers = bool(self.vocabulary.suffix)
        self.special = {token: i.to_bytes(4, "little") for token, i in self.vocabulary.special.items()}
        self.stretches: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        if self.lowers:
            from tokenizers import Tokenizer

            self.normalizer = Tokenizer.from_str(spec).normalizer

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, each id as four little-endian bytes.

        Each distinct stretch is looked up once for all texts; Arrow then lays
        out the ids of all stretches one after another."""
        split = self.split(texts)
        stretches = split.flatten().dictionary_encode()
        ids = pa.array(self.recall(stretches.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(stretches.indices)
        _, starts, joined = ids.buffers()
        bounds = np.frombuffer(starts, dtype=np.int64)[split.offsets.to_numpy()].tolist()
        joined = memoryview(joined or b"")
        return [bytes(joined[start:end]) for start, end in zip(bounds, bounds[1:])]

    def split(self, texts: list[str]) -> pa.ListArray:
        """Stretches that can be encoded apart from each other."""
        if self.lowers:
            return pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        return pa.array([self.split_bytewise(text) for text in texts], pa.list_(pa.string()))

    def split_bytewise(self, text: str) -> list[str]:
        # A lone space belongs to the word after it, more of them to one another.
        first, *rest = LONE_SPACE.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
        return [START + first, *rest]

    def recall(self, stretches: list[str]) -> list[bytes]:
        """The ids of distinct stretches.  When the memory is full it becomes the
        older one, from which stretches that come again are taken over."""
        if len(self.stretches) > REMEMBERED_STRETCHES:
            self.stretches, self.older = {}, self.stretches
        found = list(map(self.stretches.get, stretches))
        missing = [s for s, ids in zip(stretches, found) if ids is None]
        added = {s: ids for s in missing if (ids := self.older.get(s)) is not None}
        added |= self.learn([s for s in missing if s not in added])
        self.stretches |= added
        return [added[s] if ids is None else ids for s, ids in zip(stretches, found)]

    def learn(self, stretches: list[str]) -> dict[str, bytes]:
        """Encode the words of new stretches, each distinct word once."""
        pieces = list(map(self.pieces, stretches))
        words = self.vocabulary.encode_words(list(set(chain.from_iterable(pieces)) - self.special.keys())) | self.special
        return {s: words[own[0]] if len(own) == 1 else b"".join(map(words.__getitem__, own)) for s, own in zip(stretches, pieces)}

    def pieces(self, stretch: str) -> list[str]:
        """The words of a stretch; a special token is a word of its own."""
        if not self.lowers:
            stretch = stretch[1:] if stretch[:1] == START else " " + stretch
        special = self.vocabulary.special
        if "<" in stretch and special:
            found = []
            for part in self.vocabulary.split_special.split(stretch):
                found += [part] if part in special else self.plain_pieces(part)
            return found
        return self.plain_pieces(stretch)

    def plain_pieces(self, text: str) -> list[str]:
        if not self.lowers:
            return BYTE_PATTERN.findall(text)
        text = text.lower() if text.isascii() else self.normalize(text)
        return [text] if text.isalpha() else WORD_PATTERN.findall(text)

    def normalize(self, text: str) -> str:
        """Composed and lower case; characters past Latin are left to the
        vocabulary's own normalizer, whose rules for them are finer."""
        if max(text) < "ɐ":
            return unicodedata.normalize("NFC", text).lower()
        return self.normalizer.normalize_str(text)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included.  A vocabulary that
        marks word ends has its tokens set apart by spaces."""
        tokens = map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        if self.lowers:
            return " ".join(tokens)
        letters, special = self.vocabulary.letter_bytes, self.vocabulary.special
        return b"".join(
            t.encode() if t in special else bytes(map(letters.__getitem__, t)) for t in tokens
        ).decode(errors="replace")


# Marks the stretch that a text begins with, before which there is no space.
START = "\0"
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
DOUBLE_SPACE = re.compile(r" \s|[^\S ] ")


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder per Python process, so that words are learned once."""
    return Encoder(spec)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text, read where the job is planned; the folder
    defaults to the one in the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, spec: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Append ``token_ids``, the text's ids as little-endian unsigned 32-bit
    integers, and with ``decoded`` also ``decoded_text``, decoded from them.

    A null or empty text has no ids.  Repeated rows are encoded each; other
    columns pass through, and columns named like the new ones are replaced.
    """

    def make():
        coder = encoder(spec)

        def run(texts: list[str]) -> list[tuple]:
            return [(ids, coder.decode(ids)) if decoded else (ids,) for ids in coder.encode(texts)]

        return run

    fields = [StructField("token_ids", BinaryType())] + [StructField("decoded_text", StringType())] * decoded
    return append_results(df, text, make, fields, ENCODED_CHARACTERS)


def encoding_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; return its number of ids and the
    digests of its ids and of its decoded text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    done = encode_texts(documents, read_vocabulary(WORD_VOCABULARY, folder), decoded=True)
    return done.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
