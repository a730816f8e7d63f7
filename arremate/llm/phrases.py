"""Phrases whose words occur together far more often than their parts do.

Counting every sequence of up to four words of a large corpus at once would need
far more room than the corpus itself. The suffixes of the texts, cut after four
words, are therefore treated as one large tree that is split by its first words:

1. Words and then pairs are counted. Only what starts with frequent pairs can be
   a frequent phrase, so the other branches are never built.
2. The suffixes left are dealt into ranges of word prefixes, each of about as many
   suffixes as a task is given (``SUFFIXES_PER_TASK``); a very frequent prefix is
   split by its further words.
3. Every range builds its subtrees by itself. The totals of the leaves give the
   count of each branch.

Which words and pairs are frequent is told to the tasks by bitmaps of a fixed size.
Two words may share a bit, which only lets a few rare branches be counted as well.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arremate.llm.common import stage, table

MOST_WORDS = 4
SUFFIXES_PER_TASK = 250_000
#: Bits that tell frequent words or pairs: 16 MB.
BITS = 1 << 27
#: Bits of one value of Spark's bitmap aggregate.
BITMAP = 1 << 15
#: Bytes of text that are counted together before anything is handed on.
BYTES_AT_ONCE = 8_000_000

#: Punctuation and line ends part a text into pieces; each becomes a full stop, and a tab becomes a space.
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")

COUNTS = "lang string, phrase binary, count long"


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """About ``BYTES_AT_ONCE`` of the texts of one language, lower-cased, their pieces parted by `` . ``."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def release() -> Iterator[tuple[str, bytes]]:
        while held:
            lang, texts = held.popitem()
            yield lang, b".".join(texts).lower().translate(_SIGNS).replace(b".", b" . ")

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= BYTES_AT_ONCE:
                yield from release()
                size = 0
    yield from release()


def _counts(lang: str, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())],
        ["lang", "phrase", "count"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, text in _texts_by_language(batches):
        words = Counter(text.split())
        del words[b"."]
        if words:
            yield _counts(lang, list(words), list(words.values()))


def _bit(lang: str, phrase: bytes) -> int:
    return zlib.crc32(phrase, zlib.crc32(lang.encode())) % BITS


def _frequent_bits(counts: DataFrame) -> bytes:
    """A bitmap of ``BITS`` bits with the bits of all phrases of ``counts`` set."""
    bit = F.crc32(F.concat(F.col("lang").cast("binary"), "phrase")) % BITS
    parts = (counts.select(F.floor(bit / BITMAP).alias("part"), (bit % BITMAP).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = bytearray(BITS // 8)
    for part, bits in parts.toLocalIterator():  # at most BITS / BITMAP rows
        bitmap[part * BITMAP // 8:(part + 1) * BITMAP // 8] = bits
    return bytes(bitmap)


def _frequent(bitmap: bytes, lang: str, phrases: list[bytes]) -> np.ndarray:
    start = zlib.crc32(lang.encode())
    bits = np.fromiter((zlib.crc32(p, start) for p in phrases), np.int64, len(phrases)) % BITS
    return np.frombuffer(bitmap, np.uint8)[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0


class _Pairs:
    """The neighbouring frequent words of a text: distinct pairs and the number of each at every place (-1: none)."""

    def __init__(self, bitmap: bytes, lang: str, text: bytes):
        tokens = text.split()
        numbers = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
        self.words = list(numbers)
        known = _frequent(bitmap, lang, self.words)
        if b"." in numbers:
            known[numbers[b"."]] = False
        self.at = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        usable = known[self.at]
        both = np.flatnonzero(usable[:-1] & usable[1:])
        keys, self.number, self.count = np.unique(
            (self.at[both] << 32) | self.at[both + 1], return_inverse=True, return_counts=True)
        self.place = both
        self.phrases = [self.words[k >> 32] + b" " + self.words[k & 0xFFFFFFFF] for k in keys.tolist()]


def _count_pairs(words: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            pairs = _Pairs(words, lang, text)
            if pairs.phrases:
                yield _counts(lang, pairs.phrases, pairs.count.tolist())

    return run


def _suffixes(words: bytes, pairs: bytes):
    """Suffixes of three words or more that run on frequent pairs, each with a space behind every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            near = _Pairs(words, lang, text)
            if not near.phrases:
                continue
            number = np.full(len(near.at) + 2, -1, np.int64)  # of the frequent pair that starts at each place
            number[near.place] = np.where(_frequent(pairs, lang, near.phrases)[near.number], near.number, -1)
            at = np.flatnonzero((number[:-2] >= 0) & (number[1:-1] >= 0))
            # The suffix goes on with two more words if they are a frequent pair, else with one.
            longer = number[at + 2] >= 0
            rest = np.where(longer, 2 * number[at + 2], 2 * near.at[at + 2] + 1)
            keys, counts = np.unique((number[at] << 32) | rest, return_counts=True)
            ends = ((k >> 32, (k & 0xFFFFFFFF) >> 1, k & 1) for k in keys.tolist())
            phrases = [near.phrases[a] + b" " + (near.words if single else near.phrases)[b] + b" " for a, b, single in ends]
            if phrases:
                yield _counts(lang, phrases, counts.tolist())

    return run


def _branches(phrase: bytes) -> list[bytes]:
    """The beginnings of a suffix with three words and more, shortest first."""
    found = [phrase]
    while found[-1].count(b" ") > 3:
        found.append(phrase[:found[-1].rindex(b" ", 0, -1) + 1])
    return found[::-1]


def _subtrees(least: int):
    """Counts of the branches of sorted suffixes, read from the totals of their leaves.

    Only the path to the current suffix is held. A branch below ``least`` is left out, unless it may go on
    in the range before or after.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[list] = []  # branch, total, whether it may go on in another range
        current, first = None, True
        done: list[tuple[str, bytes, int]] = []

        def close(keep: int, last: bool = False) -> None:
            while len(path) > keep:
                branch, total, border = path.pop()
                if path:
                    path[-1][1] += total
                if total >= least or border or last:
                    done.append((current, branch[:-1], total))

        for batch in batches:
            for lang, phrase, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lang != current:
                    close(0)
                    current = lang
                shared = 0
                while shared < len(path) and phrase.startswith(path[shared][0]):
                    shared += 1
                close(shared)
                path += [[branch, 0, first] for branch in _branches(phrase)[shared:]]
                path[-1][1] += count
                first = False
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["lang", "phrase", "count"])
                done.clear()
        close(0, last=True)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["lang", "phrase", "count"])

    return run


def _total(counts: DataFrame, least: int = 0) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``least`` times or more in a language, and its number of words.

    ``docs`` need ``text`` and ``lang``. Phrases lie between punctuation marks and line ends; A-Z are
    lower-cased. Missing texts are empty, a missing language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    context = docs.sparkSession.sparkContext
    words = stage(_total(texts.mapInArrow(_count_words, COUNTS)), "phrase-words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("count") >= least)
    word_bits = context.broadcast(_frequent_bits(words))
    pairs = stage(_total(texts.mapInArrow(lambda b: _count_pairs(word_bits.value)(b), COUNTS), least), "phrase-pairs")
    pair_bits = context.broadcast(_frequent_bits(pairs))
    suffixes = stage(texts.mapInArrow(lambda b: _suffixes(word_bits.value, pair_bits.value)(b), COUNTS), "phrase-suffixes")
    ranges = 1 + suffixes.count() // SUFFIXES_PER_TASK
    branches = (suffixes.repartitionByRange(ranges, "lang", "phrase").sortWithinPartitions("lang", "phrase")
                .mapInArrow(_subtrees(least), COUNTS))
    found = words.union(pairs).union(_total(branches, least))
    return found.withColumn("phrase", F.col("phrase").cast("string")), sizes


def _part(phrase: str, first: int, end: int) -> F.Column:
    """Words ``first`` to ``end`` (exclusive, from 0) of a phrase."""
    return F.substring_index(F.substring_index(phrase, " ", end), " ", first - end)


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of two to four words that occurs ``a`` times is cut in two where that tells most against it;
    the parts occur ``l`` and ``r`` times. The score is two million times ``a / (l + r)``, rounded down,
    so a million means that neither part occurs without the other. A phrase is left out if a longer one
    holds it at least four times in five. Equal scores are ordered by ``a``, then by phrase. Repeated
    documents count each; other columns are left out; an empty table gives no rows.
    """
    counts, sizes = phrase_counts(docs, least)
    counts = stage(counts.withColumn("words", F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1), "phrases")
    phrases = counts.where("words > 1")
    size = F.col("words")
    inner = [F.when((size >= end) & (size > end - first), _part("phrase", first, end))
             for first in range(MOST_WORDS) for end in range(first + 2, MOST_WORDS + 1)]
    covered = (phrases.where("words > 2").select("lang", "count", F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    big = "decimal(38,0)"
    kept = (phrases.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast(big) * 5 < F.col("count").cast(big) * 4)))
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for name, part in (("l", F.expr("substring_index(phrase, ' ', k)")), ("r", F.expr("substring_index(phrase, ' ', k - words)"))):
        cuts = cuts.withColumn("part", part).join(
            counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias(name)), ["lang", "part"]).drop("part")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").cast("long")
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents that hold together best, by language."""
    return collocations(table(spark, folder, "documents"))
