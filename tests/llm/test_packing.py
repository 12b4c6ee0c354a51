"""Packing: every token lies in exactly one piece, and windows are full."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from ledgerloom.llm.packing import WINDOW, Encoder, fill_windows, in_powers_of_two, pack, packed_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


RANKS = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)


def check(rows, texts, library):
    """``rows`` are the pieces of ``texts``, a dictionary by id."""
    ids = {doc: library.encode(text or "", add_special_tokens=False).ids + [1] for doc, text in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
    for found, totals in ((pieces, {doc: len(x) for doc, x in ids.items()}), (sequences, None)):
        for key, parts in found.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == totals[key] if totals else at <= WINDOW and at & (at - 1) == 0
    assert pieces.keys() == ids.keys()


def test_words_are_encoded_as_the_library_does(library):
    rng = np.random.default_rng(3)
    parts = ["a", "b ", "  ", " ", "\n", "\t", "<|endoftext|>", "é", "1", "'s", "'", ".", "!?", "中", "　", "\xa0",
             "\x1c", "<|end", "\r\n", "😀", "A", "\0", "\x85"]
    texts = ["".join(rng.choice(parts, rng.integers(14))) for _ in range(5000)] + [" " * 3000, "x" * 3000]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, found, want in zip(texts, Encoder(RANKS).encode_all(texts), expected, strict=True):
        assert found.tolist() == want.ids, repr(text)


def test_documents_of_a_table(spark, sf0001, library):
    texts = dict(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()))
    check(packed_documents(spark, sf0001).collect(), texts, library)


def test_odd_rows_and_several_shards(spark, library, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 3000)
    texts = {"n": None, "e": "", "b": " \n", "long": "one two " * 9000, "exact": "a" + " a" * (WINDOW - 2)}
    texts |= {f"d{i}": f"word{i % 7} " * (i * 13 % 900) for i in range(60)}
    docs = spark.createDataFrame([(x, i, t, i) for i, (x, t) in enumerate(texts.items())],
                                 "doc_id string, near int, text string, n int")
    check(pack(docs, RANKS).collect(), texts, library)
    repeated = docs.where("doc_id like 'd1%'").selectExpr("if(near > 20, null, 'same') as doc_id", "text")
    rows = pack(repeated, RANKS).collect()
    assert sum(r.length for r in rows) == sum(len(library.encode(r.text).ids) + 1 for r in repeated.collect())
    assert pack(docs.limit(0), RANKS).count() == 0


def test_windows_hold_similar_documents():
    """Made-up documents of four topics that share no token come out in windows of one topic."""
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 4, 400)
    rests = [(rng.integers(0, 50, 400) + 50 * topic).astype(np.uint16) for topic in topics]
    windows = list(fill_windows(rests, np.ones(200), 400.0))
    assert all(sum(n for _, _, n in w) == WINDOW for w in windows[:-1])
    mixed = sum(len({topics[doc] for doc, _, _ in w}) > 1 for w in windows)
    assert mixed <= 8


def test_last_window_is_cut_into_powers_of_two():
    found = list(in_powers_of_two([(0, 5, 700), (1, 0, 601)]))
    assert [sum(n for _, _, n in w) for w in found] == [1024, 256, 16, 4, 1]
    assert found[0] == [(0, 5, 700), (1, 0, 324)] and found[-1] == [(1, 600, 1)]
