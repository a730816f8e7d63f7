"""Phrase mining against counting every phrase. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from arremate.llm import phrases


def expected(rows, least, best):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for k in range(i + 1, min(i + 4, len(words)) + 1):
                    f[lang, tuple(words[i:k])] += 1
    frequent = {k: v for k, v in f.items() if v >= least}
    longer = Counter()
    for (lang, words), count in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    longer[lang, words[i:j]] = max(longer[lang, words[i:j]], count)
    found = defaultdict(list)
    for (lang, w), a in frequent.items():
        if len(w) > 1 and 100 * longer[lang, w] < 80 * a:
            score, k = min((2000000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            found[lang].append((-score, -a, b" ".join(w), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, some in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(some)[:best], 1))


def texts():
    rng = random.Random(7)
    words = ["The", "old", "river", "É", "stone", "\x01", "bank", "a\x02", "of", "漢字"]
    rows = [(rng.choice(["en", "en", "en", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))))
            for _ in range(200)]
    return [*rows, *[("de", "so weit so gut, so weit")] * 5, ("en", None), ("en", ""), ("fr", "mot " * 30000)]


def test_phrases_equal_a_full_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_TASK", 300)  # so that branches run over the ends of ranges
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(5)
    for least, best in ((3, 2000), (20, 7)):
        assert sorted(map(tuple, phrases.collocations(docs, least, best).collect())) == expected(rows, least, best)


def test_no_texts_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
