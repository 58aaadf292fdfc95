"""Encoding, token files and packing against the tokenizers library and exact round trips."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.bpe import WORD_VOCABULARY, Encoder, encode_texts, read_vocabulary
from tidemark.llm.packing import best_fit, pack_documents
from tidemark.llm.token_files import BYTE_VOCABULARY, pack, read_token_files, unpack, write_token_files
from tidemark.sources.storage import fresh_path


def strange_texts():
    """Made-up mixtures of marks, spaces and letters that vocabularies treat apart."""
    rnd = random.Random(1)
    drawn = ["".join(rnd.choice(" \n\tab'ſéΣ1²<|>.\x1c\xa0 Å") for _ in range(30)) for _ in range(500)]
    return ["", " ", "a<|endoftext|>b <|startoftext|>", "I'm DON'T '''s", "ΣΑΣ İi", "ab" * 900, "  a   b\n\n c "] + drawn


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_ids_and_decoded_text_equal_the_library(name):
    spec = read_vocabulary(name)
    library, own, texts = Tokenizer.from_str(spec), Encoder(spec), strange_texts()
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_encoding_keeps_rows_and_replaces_clashing_columns(odd_documents, no_documents, odd_rows):
    spec = read_vocabulary(WORD_VOCABULARY)
    done = encode_texts(odd_documents, spec, decoded=True)
    assert done.columns.count("token_ids") == 1 and done.count() == len(odd_rows)
    assert all(r.token_ids == b"" and r.decoded_text == "" for r in done.where("text is null or text = ''").collect())
    assert encode_texts(no_documents, spec).count() == 0


def test_blocks_give_back_any_stretch():
    rnd = np.random.default_rng(1)
    for ids in (np.zeros(0), np.array([7]), rnd.integers(0, 2**32, 777), np.full(300, 9), np.where(rnd.random(5000) < 0.05, 2**31, rnd.integers(0, 300, 5000))):
        ids = ids.astype(np.uint32)
        payload = pack(ids)
        assert (unpack(payload) == ids).all()
        for _ in range(20):
            a, b = sorted(rnd.integers(0, len(ids) + 1, 2))
            assert (unpack(payload, a, b) == ids[a:b]).all()


def test_token_files_hold_all_documents_in_order(spark, odd_documents, no_documents, odd_rows):
    spec = read_vocabulary(BYTE_VOCABULARY)
    library = Tokenizer.from_str(spec)
    folder = fresh_path(spark, "test-token-files")
    write_token_files(odd_documents, folder, spec)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.key for r in rows] == sorted((r[0] for r in odd_rows), key=lambda k: (k is not None, k))
    at = 0
    texts = {r[0]: r[1] for r in odd_rows if r[0] is not None}
    for row in rows:
        assert row.start == at
        at += len(row.token_ids) // 4
        if row.key is not None:
            expected = library.encode(texts[row.key] or "", add_special_tokens=False).ids + [0]
            assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == expected
    folder = fresh_path(spark, "test-token-files")
    write_token_files(no_documents, folder, spec)
    assert read_token_files(spark, folder).count() == 0


def check_packing(rows, length):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_pieces_fill_sequences_without_gaps(odd_documents, no_documents, odd_rows):
    spec = read_vocabulary(WORD_VOCABULARY)
    rows = pack_documents(odd_documents, spec, length=512, with_ids=True).collect()
    check_packing(rows, 512)
    assert all(zlib.crc32(r.token_ids) == r.ids_crc32 and len(r.token_ids) == 4 * r.length for r in rows)
    whole = Encoder(spec).encode([r[1] or "" for r in odd_rows])
    assert sum(r.length for r in rows) == sum(len(ids) // 4 + 1 for ids in whole)
    assert sorted(r.start for r in rows if r.doc_id == 7) == [512 * i for i in range(sum(r.doc_id == 7 for r in rows))]
    assert pack_documents(no_documents, spec).count() == 0


def test_packing_is_close_to_the_lower_bound(spark):
    rnd = random.Random(3)
    sizes = [(i, min(4096, int(rnd.expovariate(1 / 600)) + 1)) for i in range(3000)]
    pieces = spark.createDataFrame(sizes, "id long, size int")
    placed = best_fit(pieces).join(pieces, "id").select("sequence_id", "offset", F.col("size").alias("length")).collect()
    assert len(placed) == len(sizes)
    assert check_packing(placed, 4096) <= 1.02 * sum(s for _, s in sizes) / 4096 + 1
