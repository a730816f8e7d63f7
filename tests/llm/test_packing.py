"""Packing: every token in exactly one place, and sequences full. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from arremate.llm import packing


@pytest.mark.parametrize("sizes", [[], [1], [2047], [2047] * 50, [1100] * 99, [1] * 5000, [1025, 1023],
                                   [random.Random(i).randint(1, 2047) for i in range(400)]], ids=lambda s: f"{len(s)}")
def test_all_lengths_are_packed_without_padding(sizes):
    places = {}
    for pieces in packing.pack(sizes):
        length = sum(n for _, _, n in pieces)
        assert length == 2048 or length & (length - 1) == 0
        for i, start, n in pieces:
            places.setdefault(i, []).append((start, n))
    for i, size in enumerate(sizes):
        at = 0
        for start, n in sorted(places[i]):
            assert start == at and n > 0
            at += n
        assert at == size


def test_windows_are_near_equal():
    rng = random.Random(3)
    sizes = [rng.randint(1, 500) for _ in range(800)]
    windows = packing.near_equal_windows(sizes, 100)
    assert sorted(i for _, members in windows for i in members) == list(range(800))
    assert all(total == sum(sizes[i] for i in members) for total, members in windows)
    assert windows[0][0] - windows[-1][0] <= 20


def test_sequences_hold_the_tokens_of_every_document(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ab " * 40000, "x" * 9000, "<|endoftext|> é",
             *[" ".join(rng.choices(["river", "Stone", "漢字", "light."], k=rng.randint(1, 900))) for _ in range(80)]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = packing.packed_sequences(docs).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coder.no_truncation()
    coder.no_padding()
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.token_ids) for p in own) == ids.tobytes()
        assert all(p.doc_tokens == len(ids) and len(p.token_ids) == 4 * p.length for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0
    assert packing.packed_sequences(docs.limit(0)).count() == 0
