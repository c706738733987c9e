"""Packing: every id once, full windows, balanced steps.  All texts are made up for the tests."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from adrates.llm.packing import balance, pack, pack_documents, pieces_of
from adrates.llm.tokenizer import tokenizer_path

TEXTS = [None, "", " ", "short", "same text here", "same text here", "word " * 3000, "É  ß\t日本 😀", *(f"text {i} " * i for i in range(1, 60))]


@pytest.mark.parametrize("sizes", [[1], [1024], [1025, 1023], [3000] * 7, [1] * 5000, [100, 200, 300], list(range(1, 1500))])
def test_every_id_lies_in_one_full_window(sizes):
    windows = pack(np.array(sizes))
    found = defaultdict(list)
    for window in windows:
        n = sum(length for _, _, length in window)
        assert n <= 1024 and n & (n - 1) == 0
        for document, start, length in window:
            found[document].append((start, length))
    for document, size in enumerate(sizes):
        at = 0
        for start, length in sorted(found[document]):
            assert start == at and length > 0
            at += length
        assert at == size
    assert sum(sum(x[2] for x in w) not in (1024, 512, 256, 128) for w in windows) <= 7  # the last tokens only


def test_documents_that_fit_are_seldom_cut():
    sizes = np.random.default_rng(1).integers(20, 900, 4000)
    assert sum(map(len, pack(sizes))) < 1.35 * len(sizes)


def test_steps_are_balanced():
    lengths = [1024] * 300 + [512] * 100 + [128] * 64
    steps = balance(lengths, 1 << 14)
    tokens, large = defaultdict(int), defaultdict(int)
    for length, step in zip(lengths, steps):
        tokens[step] += length
        large[step] += length == 1024
    assert max(tokens.values()) - min(tokens.values()) <= 128
    assert max(large.values()) - min(large.values()) <= 1


def test_windows_hold_the_encoded_documents(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(i, t, 0, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int, offset int")
    windows = pack_documents(docs, path, end_id=0)
    expected = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, _, _ in rows}
    at, by_window = defaultdict(int), defaultdict(int)
    for r in pieces_of(windows).orderBy("doc_id", "start").collect():
        ids = expected[r["doc_id"]]
        assert r["start"] == at[r["doc_id"]] and r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]])
        at[r["doc_id"]] += r["length"]
        by_window[r["sequence_id"]] += r["length"]
    assert at == {k: len(v) for k, v in expected.items()}
    assert by_window == {r["sequence_id"]: r["context"] for r in windows.collect()}
    assert pieces_of(pack_documents(docs.limit(0), path, 0)).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, path, 0, contexts=(1000,))
