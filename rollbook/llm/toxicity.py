"""Toxicity scores from class-conditional language models of words and word pairs.

Words and word pairs are counted over all labelled texts, once for toxic and once
for ordinary documents. A document's score comes from the difference of its two
log-likelihoods per word. Both models back off to the same pooled counts, so an
expression too rare to tell the classes apart moves neither of them.

The model holds every word and pair that tells the classes apart, so it grows
with the labelled texts. It is kept as a table and scores documents in blocks of
``BLOCK_TERMS``; the sums of the blocks add up to the score of the whole model.
Words, pairs and texts are known by 64-bit hashes.

A null or empty text has difference 0 and gets the score that goes with it.
Repeated rows get equal scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.bitfilter import bit_filter, may_hold
from rollbook.llm.sampling import batch_of, fold_of, free_name, pieces
from rollbook.llm.textbytes import ALPHANUMERIC, LOWER, find_words, mix, span_hashes, text_slices
from rollbook.session import new_run_dir
from rollbook.sources.tables import read_table

#: In fewer texts than this no term can differ by ``MIN_RATIO``, so its value is 0.
MIN_COUNT = 3
DISCOUNT = 0.75
BACKOFF = 5.0
MIN_RATIO = math.log(2)
#: Terms of the model that a task holds at a time.
BLOCK_TERMS = 1 << 21
#: Terms that a task adds up before it hands them on.
HELD_TERMS = 1 << 20

_START = np.uint64(1)


def _pairs_by_text(texts):
    """(first row, rows, row of each pair, its second word, the pair) of an Arrow column, slice by slice.

    The first word of a text follows a start mark. A pair counts once per text,
    so that a text that repeats itself weighs no more than another.
    """
    for first, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, rows = find_words(data, offsets, ALPHANUMERIC)
        words = span_hashes(data, starts, ends)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        before = np.concatenate([[_START], words[:-1]])[: len(words)]
        before[rows[:-1][rows[:-1] < len(words)]] = _START
        pairs = mix(before * np.uint64(3) + words)
        _, at = np.unique(mix(pairs + owner.astype(np.uint64)), return_index=True)
        at.sort()
        yield first, len(rows) - 1, owner[at], words[at].view(np.int64), pairs[at].view(np.int64)


def _add_up(parts: list[tuple]) -> tuple:
    """One (term, word, toxic, ordinary) for each term of ``parts``."""
    term, word, toxic, ordinary = (np.concatenate(column) for column in zip(*parts))
    term, first, at = np.unique(term, return_index=True, return_inverse=True)
    toxic, ordinary = (np.bincount(at, weights=n, minlength=len(term)).astype(np.int64) for n in (toxic, ordinary))
    return term, word[first], toxic, ordinary


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and ordinary texts of each term, over all rows.

    A term is a pair, with its second word as ``word``, or a word itself, which
    counts once for each pair that it ends. Term 0 has the sums over all words.
    """

    def by_word(counts):
        # Equal words one after the other compress well in the shuffle.
        order = np.argsort(counts[1], kind="stable")
        return batch_of(**dict(zip(("term", "word", "toxic", "ordinary"), (column[order] for column in counts))))

    def count(batches):
        held, size = [], 0
        for batch in batches:
            labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for first, _, owner, words, pairs in _pairs_by_text(batch.column("text")):
                toxic, none = labels[first + owner], np.zeros(1, dtype=np.int64)
                every = np.concatenate([toxic, toxic, [toxic.sum()]])
                other = np.concatenate([1 - toxic, 1 - toxic, [len(toxic) - toxic.sum()]])
                held.append(_add_up([(np.concatenate([words, pairs, none]), np.concatenate([words, words, none]), every, other)]))
                size += len(held[-1][0])
                if size >= HELD_TERMS:
                    held = [_add_up(held)]
                    size = len(held[0][0])
                    if 2 * size >= HELD_TERMS:
                        yield from pieces(by_word(held[0]))
                        held, size = [], 0
        if held:
            yield from pieces(by_word(_add_up(held)))

    counted = labelled.select("toxic", "text").mapInArrow(count, "term long, word long, toxic long, ordinary long")
    return counted.groupBy("term", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _excess(share: Column) -> Column:
    """Log of toxic over ordinary probability, each interpolated with the pooled one.

    ``share`` is the part of a term's texts that one expects to be toxic.
    ``DISCOUNT`` is taken from every seen count and given, with ``BACKOFF``
    further occurrences, to the probability that both classes share. Classes
    that differ by less than ``MIN_RATIO`` count as alike: such differences
    come from topics and languages, and add up over a long text.
    """
    shared, total = BACKOFF + DISCOUNT, F.col("toxic") + F.col("ordinary")

    def level(count: str, expected: Column) -> Column:
        return (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + shared) / (expected + shared)

    ratio = F.log(level("toxic", total * share) / level("ordinary", total * (1 - share)))
    return F.when(F.abs(ratio) < MIN_RATIO, 0.0).otherwise(ratio)


def _term_values(counts: DataFrame) -> DataFrame:
    """Terms with what they add to the log-likelihood ratio, without those that add nothing."""
    uses = counts.where("term = 0").first()
    toxic, ordinary = (uses.toxic, uses.ordinary) if uses else (0, 0)
    words = counts.where("term = word AND term != 0").withColumn("value", _excess(F.lit(toxic / max(toxic + ordinary, 1))))
    # What the second word alone leads one to expect of the pair in each class.
    odds = F.exp("single") * float(toxic / max(ordinary, 1))
    single = words.select("word", F.col("value").alias("single"))
    pairs = counts.where("term != word").join(single.hint("merge"), "word").withColumn("value", _excess(odds / (1 + odds)))
    return words.select("term", "value").unionAll(pairs.select("term", "value")).where("value != 0")


def _value_of(terms: np.ndarray, block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    known, values = block
    if not len(known):
        return np.zeros(len(terms))
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    return np.where(known[at] == terms, values[at], 0.0)


class ToxicityModel:
    """Blocks of terms with their values, and the probability that goes with a ratio."""

    def __init__(self, values: DataFrame, block_terms: int):
        """``values`` has each term once; the blocks are sent to the tasks one by one."""
        count = max(-(-values.count() // block_terms), 1)
        self.blocks = []
        for k in range(count):
            block = values.where(F.pmod("term", F.lit(count)) == k).toArrow()
            terms, value = (block.column(c).to_numpy() for c in ("term", "value"))
            order = np.argsort(terms)
            self.blocks.append(values.sparkSession.sparkContext.broadcast((terms[order], value[order])))
        self.steps = np.array([0.0, 0.2]), np.array([0.0, 1.0])

    def ratios(self, docs: DataFrame) -> DataFrame:
        """``text_key`` of each different text and its log-likelihood of toxic minus ordinary, per word."""
        docs, parts = docs.select(_text_key().alias("text_key"), "text"), None
        for shared in self.blocks:

            def add(batches, shared=shared, counted=parts is None):
                for batch in batches:
                    sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
                    for first, size, owner, words, pairs in _pairs_by_text(batch.column("text")):
                        value = _value_of(words, shared.value) + _value_of(pairs, shared.value)
                        sums[first : first + size] = np.bincount(owner, weights=value, minlength=size)
                        if counted:
                            sizes[first : first + size] = np.bincount(owner, minlength=size)
                    yield batch_of(text_key=batch.column("text_key"), total=sums, pairs=sizes)

            part = docs.mapInArrow(add, "text_key long, total double, pairs long")
            parts = part if parts is None else parts.unionAll(part)
        # Copies of a text add the same to both sums.
        ratio = F.sum("total") / F.greatest(F.sum("pairs"), F.lit(1))
        return parts.groupBy("text_key").agg(ratio.alias("ratio"))

    def calibrate(self, ratios: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> None:
        """Learn the probability that goes with a ratio: a rising curve through the labelled shares.

        ``toxic`` of the ``texts`` with a ratio are toxic. Neighbouring ratios are
        pooled until the share of toxic texts never falls.
        """
        groups: list[list[float]] = []
        for at in np.argsort(ratios, kind="stable"):
            groups.append([ratios[at] * texts[at], toxic[at], texts[at]])
            while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
                last = groups.pop()
                groups[-1] = [a + b for a, b in zip(groups[-1], last)]
        at, found, weight = np.array(groups, dtype=float).T
        self.steps = at / weight, (found + 0.1) / (weight + 0.2)

    def scores(self, docs: DataFrame) -> DataFrame:
        """``text_key`` of each different text and the probability that it is toxic."""
        steps = self.steps

        def score(batches):
            for batch in batches:
                yield batch_of(text_key=batch.column("text_key"), score=np.interp(batch.column("ratio").to_numpy(), *steps))

        found = self.ratios(docs).mapInArrow(score, "text_key long, score double")
        return _saved(found, "toxicity-scores")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _saved(df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their label. A bit filter spares the shuffle most texts without one."""
    code = F.xxhash64(F.col("doc_id").cast("string")).alias("code")
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(labels.select(code)))

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column("code").to_numpy())))

    docs = docs.select("*", code)
    # One way to join at every size: both sides are shuffled.
    return docs.mapInArrow(keep, docs.schema).drop("code").join(labels.hint("merge"), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, block_terms: int = BLOCK_TERMS) -> ToxicityModel:
    """Fit on ``docs`` by the column ``toxic`` (0 or 1) of ``labels``.

    Terms are counted over all labelled texts but an eighth. That eighth
    calibrates the score.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    docs = docs.select("doc_id", "text").where("text IS NOT NULL")
    aside = F.pmod(F.xxhash64("text", F.lit(8)), F.lit(8)) == 0
    counts = _term_counts(_with_labels(docs.where(~aside), labels))
    counts = _saved(counts.where((F.col("toxic") + F.col("ordinary") >= MIN_COUNT) | (F.col("term") == 0)), "toxicity-counts")
    model = ToxicityModel(_saved(_term_values(counts), "toxicity-model"), block_terms)

    ratios = _saved(model.ratios(docs.where(aside)), "toxicity-ratios")
    labelled = docs.where(aside).select("doc_id", _text_key().alias("text_key")).join(labels, "doc_id").join(ratios, "text_key")
    # Rounded, so that the number of different ratios stays small.
    shares = labelled.groupBy(F.round("ratio", 4).alias("ratio")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toPandas()
    if len(shares):
        model.calibrate(*(shares[c].to_numpy(dtype=float) for c in ("ratio", "toxic", "texts")))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` of every document; only the text is read."""
    return docs.select("doc_id", _text_key().alias("text_key")).join(model.scores(docs), "text_key").select("doc_id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``."""
    name = free_name(docs, "toxic_text_key")
    toxic = model.scores(docs).where(F.col("score") >= threshold).select(F.col("text_key").alias(name))
    return docs.join(toxic, _text_key() == F.col(name), "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs.where(fold_of("doc_id", 5) != 0), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold_of("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
