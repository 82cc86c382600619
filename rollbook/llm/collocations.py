"""Phrase collocations by partitioned mining: phrases whose words keep company.

A phrase has two to five words of one piece of text (a stretch without
punctuation or line end) and occurs at least ``min_count`` times in its language.

1. Words. Words rarer than ``min_count`` cannot be part of such a phrase; they end a
   piece for all later steps.
2. Shards. Texts are mined in shards of some million words. A phrase is locally
   frequent when it reaches the shard's share of ``min_count``; one that is
   frequent overall reaches it in some shard, so none is missed. Shards also
   report by how much a phrase passes the local support. With the most that the other
   shards may have kept back, this bounds the count from above and drops
   phrases that cannot reach ``min_count``. Pairs are mined first, longer phrases
   only where all pairs inside can be frequent overall.
3. Counts. All remaining candidates are counted exactly over all texts.

A shard holds a bounded number of words. As a corpus grows, local supports fall to
one, shards report every pair of frequent words, and the bound becomes the
count itself: the work then grows in proportion to the corpus. Most pairs
are dropped then, and with them nearly all longer phrases.

Null and empty texts have no words. A null language is ``und``. Repeated rows count
each time. Languages are few: one number for each is kept on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.bitfilter import bit_filter, bits_for, may_hold
from rollbook.llm.sampling import batch_of, pieces
from rollbook.llm.textbytes import LOWER, find_words, mix, span_hashes, text_slices
from rollbook.session import new_run_dir
from rollbook.sources.store import TableStore
from rollbook.sources.tables import read_table

MAX_WORDS = 5
#: A shard has this many words, and less than twice as many at the end of a task.
SHARD_WORDS = 3 << 20
#: Words whose exact counts a task adds up before it hands them on.
COUNT_WORDS = 1 << 20

PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
_WORD_BYTES = ~PIECE_ENDS
_WORD_BYTES[[9, 32]] = False


class _Words:
    """Words of some texts: their keys, whether each continues the piece before it, their languages, bytes and sizes."""

    def __init__(self, keys, joined, lang, data, sizes):
        self.keys, self.joined, self.lang, self.data, self.sizes = keys, joined, lang, data, sizes

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def join(parts: list[_Words]) -> _Words:
        return _Words(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("keys", "joined", "lang", "data", "sizes")))

    @cached_property
    def texts(self) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])
        return pa.Array.from_buffers(pa.large_string(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(self.data)])

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at the words ``at``."""
        parts = [self.texts.take(pa.array(at + i)) for i in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())

    def by_lang(self, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each language of the words ``at`` with its share of them."""
        lang = self.lang[at]
        for number in np.flatnonzero(np.bincount(lang)).tolist():
            yield number, at[lang == number]


def _read_words(batches, langs: list[str], size: int, with_text: bool) -> Iterator[_Words]:
    """Words of ``size`` or more at a time, the last less than twice as many; new languages join ``langs``.

    Equal words of different languages have different keys.
    """
    held: list[_Words] = []
    count = 0
    ready = None
    for batch in batches:
        coded = pc.dictionary_encode(batch.column("lang"))
        for lang in coded.dictionary.to_pylist():
            if lang not in langs:
                langs.append(lang)
        ids = np.array([langs.index(lang) for lang in coded.dictionary.to_pylist()], dtype=np.int16)
        lang_of_row = ids[coded.indices.to_numpy()]
        salts = np.array([int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little") for lang in langs], dtype=np.uint64)
        for first, data, offsets in text_slices(batch.column("text")):
            data = LOWER[data]
            starts, ends, rows = find_words(data, offsets, _WORD_BYTES)
            if not len(starts):
                continue
            stops = np.concatenate([[0], np.cumsum(PIECE_ENDS[data], dtype=np.int32)])
            joined = np.zeros(len(starts), dtype=bool)
            joined[1:] = stops[starts[1:]] == stops[ends[:-1]]
            joined[rows[:-1][rows[:-1] < len(starts)]] = False
            lang = np.repeat(lang_of_row[first : first + len(rows) - 1], np.diff(rows))
            keys = mix(span_hashes(data, starts, ends) + salts[lang])
            kept = (data[_WORD_BYTES[data]], ends - starts) if with_text else (data[:0], starts[:0])
            held.append(_Words(keys, joined, lang, *kept))
            count += len(keys)
            if count >= size:
                if ready is not None:
                    yield ready
                ready, held, count = _Words.join(held), [], 0
    rest = held if ready is None else [ready, *held]
    if rest:
        yield _Words.join(rest)


def _longer(keys: np.ndarray, words: _Words, found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the phrases of ``length`` words at each word, and where both shorter phrases inside are ``found``."""
    count = max(len(words) - length + 1, 0)
    fits = found[:count] & found[1 : count + 1] & words.joined[length - 1 :]
    return mix(keys[:count] * np.uint64(3) + words.keys[length - 1 :]), fits


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, key and n of each word; key 0 has the words of the language."""

    def count(batches):
        langs: list[str] = []
        for words in _read_words(batches, langs, COUNT_WORDS, False):
            for lang, at in words.by_lang(np.arange(len(words))):
                keys, counts = np.unique(words.keys[at], return_counts=True)
                both = np.append(keys, np.uint64(0)).view(np.int64)
                yield from pieces(batch_of(lang=pa.repeat(langs[lang], len(both)), key=both, n=np.append(counts, len(at))))

    return docs.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _local_phrases(docs: DataFrame, known: list[np.ndarray], longest: int, totals: dict[str, int], min_count: int, shard_words: int) -> DataFrame:
    """lang, key and excess over the local support of phrases that are frequent in a shard.

    ``known`` lets through the words, then the pairs and so on that may be frequent overall;
    phrases with more words are reported, up to ``longest``. Languages are numbered as in ``totals``.
    Key 0 has what the shards of the language may have kept back of any phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    numbers = {lang: i for i, lang in enumerate(totals)}

    def report(lang: str, keys: np.ndarray, excess: np.ndarray):
        yield from pieces(batch_of(lang=pa.repeat(pa.scalar(numbers[lang], pa.int32()), len(keys)), key=keys.view(np.int64), excess=excess))

    def mine(batches):
        langs: list[str] = []
        for words in _read_words(batches, langs, shard_words, False):
            support = {}
            for lang, at in words.by_lang(np.arange(len(words))):
                # Rounded up: a phrase with less in every shard has less than min_count overall.
                support[lang] = -(-min_count * len(at) // totals[langs[lang]])
                yield from report(langs[lang], np.zeros(1, dtype=np.int64), np.array([support[lang] - 1]))
            keys, found = words.keys, may_hold(shared.value[0], words.keys.view(np.int64))
            for length in range(2, longest + 1):
                keys, fits = _longer(keys, words, found, length)
                if length <= len(shared.value):
                    found = fits & may_hold(shared.value[length - 1], keys.view(np.int64))
                    continue
                found = fits
                for lang, at in words.by_lang(np.flatnonzero(fits)):
                    phrases, counts = np.unique(keys[at], return_counts=True)
                    if support[lang] > 1:
                        often = counts >= support[lang]
                        phrases, counts = phrases[often], counts[often]
                        found[at] = _among(keys[at], phrases)
                    yield from report(langs[lang], phrases, counts - support[lang] + 1)

    return docs.mapInArrow(mine, "lang int, key long, excess long").groupBy("lang", "key").agg(F.sum("excess").alias("excess"))


def _among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """True where a key is in ``ordered``."""
    if not len(ordered):
        return np.zeros(len(keys), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _exact_counts(docs: DataFrame, known: list[np.ndarray], min_count: int) -> DataFrame:
    """lang, phrase and f of the words and phrases that occur ``min_count`` times or more.

    ``known`` lets through the words, the pairs and all longer phrases that may do so.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        langs: list[str] = []
        for words in _read_words(batches, langs, COUNT_WORDS, True):
            keys, fits = words.keys, True
            for length in range(1, MAX_WORDS + 1):
                if length > 1:
                    keys, fits = _longer(keys, words, found, length)
                found = fits & may_hold(shared.value[min(length, len(shared.value)) - 1], keys.view(np.int64))
                at = np.flatnonzero(found)
                _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                yield from pieces(batch_of(lang=pa.array(langs).take(pa.array(words.lang[at])), phrase=words.phrases(at, length), f=counts))

    counted = docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.where(F.col("f") >= min_count)


def _part(words: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with a, l, r, n and the score of their lowest-scoring cut."""
    words = F.split("phrase", " ")
    length = F.size("words")
    cuts = (
        phrases.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))
        .where(length > 1)
        .select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("head"), _part(F.col("words"), F.col("k") + 1, length).alias("tail"))
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    # 38 digits hold the products exactly; the quotient is at most 1000 n / a.
    score = F.expr("CAST(1000 * a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    return (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _not_inside(scored: DataFrame) -> DataFrame:
    """``scored`` without phrases that never occur outside one longer phrase.

    If a longer phrase is as frequent, so is the one with a single word more.
    """
    words, length = F.split("phrase", " "), F.size("words")
    inner = F.array(_part(F.col("words"), 1, length - 1), _part(F.col("words"), 2, length - 1))
    longer = scored.select("lang", "a", words.alias("words")).where(length > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    return scored.join(longer, ["lang", "phrase", "a"], "left_anti")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then phrase.

    A cut divides a phrase into two parts that occur ``l`` and ``r`` times; its score is
    floor(1000 * a * n / (l * r)) for ``a`` occurrences among ``n`` words of the language. The
    lowest-scoring cut counts, so every part of a phrase must keep company with the rest.
    """
    spark = docs.sparkSession
    store = TableStore(spark, new_run_dir(spark, "collocations"))
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")

    store.write("words", _word_counts(docs).where((F.col("n") >= min_count) | (F.col("key") == 0)))
    words = store.read("words")
    totals = words.where("key = 0 AND n > 0").select("lang", "n")
    often = words.where("key != 0").select("key")
    known = [bit_filter(often, bits_for(often.count()))]

    words_of = {r.lang: r.n for r in totals.collect()}
    for name, longest in (("pairs", 2), ("longer", MAX_WORDS)):
        store.write(name, _local_phrases(docs, known, longest, words_of, min_count, shard_words))
        local = store.read(name)
        kept_back = local.where("key = 0").select("lang", F.col("excess").alias("kept_back"))
        possible = local.where("key != 0").join(kept_back, "lang").where(F.col("excess") + F.col("kept_back") >= min_count).select("key")
        known.append(bit_filter(possible, bits_for(possible.count())))

    store.write("phrases", _exact_counts(docs, known, min_count))
    store.write("scored", _scored(store.read("phrases"), totals))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _not_inside(store.read("scored")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
