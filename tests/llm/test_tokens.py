"""Packing and token files: exact round trips against the tokenizers library."""

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm.packing import best_fit, cut, pack_documents
from shopstream.llm.token_files import decode_block, encode_block, token_file_digests, write_token_files


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text, end: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_blocks_round_trip():
    random = np.random.default_rng(1)
    for ids in (np.zeros(1, np.uint32), random.zipf(1.3, 9999) % 2**32, random.permutation(70_000), np.array([2**32 - 1, 5])):
        ids = ids.astype(np.uint32)
        ranked, control, data = encode_block(ids)
        assert (decode_block(ranked, control, data, len(ids)) == ids).all()
        assert len(control) == -(-len(ids) // 4)


def test_files_hold_all_ids_in_order(spark, odd_docs, no_docs, ids_of):
    docs = odd_docs.union(spark.createDataFrame([(99, "an <|endoftext|> inside", *[None] * 8)], odd_docs.schema))
    folder = tempfile.mkdtemp() + "/files"
    write_token_files(docs, folder)
    got = sorted(token_file_digests(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    place = 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in got:
        ids = ids_of(texts[row.doc_id], 2)
        assert (row.start, row.n_tokens, row.ids_crc32) == (place, len(ids), zlib.crc32(ids.tobytes()))
        place += len(ids)
    write_token_files(no_docs, folder + "-none")
    assert token_file_digests(spark, folder + "-none").count() == 0


def test_long_white_space_is_encoded(spark, ids_of):
    texts = [x + c * 1_100_000 + x for c, x in ((" ", ""), ("\n", "a"), ("\t", " b "))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = tempfile.mkdtemp() + "/files"
    write_token_files(docs, folder)
    assert {r.doc_id: r.ids_crc32 for r in token_file_digests(spark, folder).collect()} == \
        {k: zlib.crc32(ids_of(t, 2).tobytes()) for k, t in enumerate(texts)}
    pieces = pack_documents(docs).collect()
    for k, text in enumerate(texts):
        ids = ids_of(text, 0)
        own = sorted((r.start, r.length, r.ids_crc32) for r in pieces if r.doc_id == k)
        assert sum(n for _, n, _ in own) == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == c for a, n, c in own)


def test_cut_puts_the_rest_first():
    assert cut(5, 10) == [(0, 5)] and cut(20, 10) == [(0, 10), (10, 10)] and cut(23, 10) == [(0, 3), (3, 10), (13, 10)]


def test_best_fit_takes_the_tightest_bin():
    bins, place, room = best_fit(np.array([6, 5, 4, 5, 10]), 10)
    assert room.tolist() == [0, 0, 0] and bins[0] == bins[2] and bins[1] == bins[3] and place[2] == 6


def test_packing_keeps_every_id(spark, odd_docs, no_docs, ids_of, tiny):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    for docs in (odd_docs, documents):
        texts = {r.doc_id: r.text for r in docs.collect()}
        rows = pack_documents(docs).collect()
        sequences, pieces = defaultdict(list), defaultdict(set)
        for r in rows:
            ids = ids_of(texts[r.doc_id], 0)
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
            assert len(ids) > 2048 or r.length == len(ids)
            sequences[r.sequence_id].append((r.offset, r.length))
            pieces[r.doc_id].add((r.start, r.length))
        for places in sequences.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
        assert all(sum(n for _, n in pieces[d]) == len(ids_of(t, 0)) for d, t in texts.items())
        assert len(sequences) <= 1.03 * -(-sum(r.length for r in rows) // 2048) + 1
    assert pack_documents(no_docs).count() == 0
