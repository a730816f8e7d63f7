"""Text probabilities against plain counts, and what a probability must fulfil. All texts are made up."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arremate.llm import text_model

WORDS = "the of and river stone light sky paper green north winter market bread wood".split()


def sentence(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\xff"]


def test_base_and_tree_scores(spark, monkeypatch):
    monkeypatch.setattr(text_model, "BLOCK_BYTES", 3000)  # so that texts of one task fall into several blocks
    texts = [None, "", " \n\t", "one", "É É\x1cx", sentence(20000, 1), *[sentence(40, i) for i in range(2, 60)],
             "q" * 5000, "漢字" * 400, " ".join(reversed(sentence(40, 2).split()))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    held = set(range(50, len(texts)))
    got = {r.doc_id: r for r in text_model.score_texts(docs, ~F.col("doc_id").isin(*held)).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in tokens(t))
    n, distinct = counts.total(), len(counts)
    for i, text in enumerate(texts):
        own, r = tokens(text), got[i]
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (i not in held, len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert got[55].score > got[55].base_score - 3
    assert got[len(texts) - 1].score < got[2 + 4].score  # the same words in another order
    assert text_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_continuations_of_every_context_share_one_unit():
    text = b"\xff".join(sentence(300, i).encode() for i in range(5)) + b"\xff"
    pairs = np.zeros((256, 256))
    np.add.at(pairs, (np.frombuffer(text[:-1], np.uint8), np.frombuffer(text[1:], np.uint8)), 1)
    low = text_model.low_nodes(pairs)
    seen, times = np.unique(text_model.sequences(text), return_counts=True)
    for context in (b"  river", b"\xff" * 7, b"ongreen", b"zzzzzzz", b"qqqqqth"):
        after = np.uint64(int.from_bytes(context[::-1], "big") << 8) + np.arange(256, dtype=np.uint64)
        keys = np.union1d(seen, after)
        counts = np.zeros(len(keys))
        counts[np.searchsorted(keys, seen)] = times
        chances = 10 ** text_model.code_lengths(keys, counts, low)[np.searchsorted(keys, after)]
        assert abs(chances.sum() - 1) < 1e-9


def test_sequences_do_not_reach_into_the_text_before():
    both, second = text_model.sequences(b"ab cd\xffnew text\xff"), text_model.sequences(b"new text\xff")
    assert (both[6:] == second).all()
    assert hex(int(second[3])) == "0x77656effffffff20"


def test_sequences_and_tokens_equal_a_plain_walk():
    texts = ["", "a", "", "", "ab cd ab", "é abcdefgh", "abcdefghij" * 3, "cd", ""]
    text = b"".join(t.encode() + b"\xff" for t in texts)
    walked = []
    for t in texts:
        padded = b"\xff" * 7 + t.encode() + b"\xff"
        walked += [int.from_bytes(padded[i - 7:i][::-1] + padded[i:i + 1], "big") for i in range(7, len(padded))]
    assert text_model.sequences(text).tolist() == walked
    found, words = text_model._Tokens(text), [w for t in texts for w in tokens(t)]
    assert found.ends.tolist() == [w == b"\xff" for w in words]
    assert found.at.tolist() == [list(dict.fromkeys(words)).index(w) for w in words]
    assert found.texts().tolist() == [i for i, t in enumerate(texts) for _ in tokens(t)]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_texts_beat_the_base(spark, scale):
    rows = text_model.text_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).where("held_out").collect()
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
