"""Quality classifier on averaged subword embeddings.

Every word and every run of three characters has a vector in a hashed table. A
document is the average of its vectors; a softmax layer turns it into the
probability of label 1. Vectors and layer are trained by stochastic gradient
descent on a bounded sample of labelled rows. A run of three words that the text
has had before shares one vector, so that repetition itself can be learned.

For scoring, each vector is reduced to its effect on the result, a single number.
A null or empty text has no vectors and gets the score of the bias alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.sampling import batch_of, fold_of, sample_with_labels
from rollbook.llm.textbytes import NOT_BLANK, find_words, mix, output_schema, span_hashes, text_slices
from rollbook.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 8
SAMPLE_ROWS = 3_000
EPOCHS = 8
LEARNING_RATE = 0.5

_REPEATED = 0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of a slice, and the row that each belongs to."""
    starts, ends, rows = find_words(data, offsets, NOT_BLANK)
    words = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    buckets = [1 + words % np.uint64(BUCKETS - 1)]
    owners = [owner]
    if len(words) > 2:
        # Runs of three words within a row; all but the first of equal ones count as repeated.
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        runs = mix(words[:-2] + np.uint64(3) * words[1:-1] + np.uint64(7) * words[2:] + owner[2:].astype(np.uint64))[inside]
        again = np.ones(len(runs), dtype=bool)
        again[np.unique(runs, return_index=True)[1]] = False
        buckets.append(np.full(again.sum(), _REPEATED, dtype=np.uint64))
        owners.append(owner[inside[again]])
    if len(data) > 2:
        codes = data.astype(np.uint64)
        grams = (codes[:-2] << np.uint64(16)) | (codes[1:-1] << np.uint64(8)) | codes[2:]
        by_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = by_byte[2:] == by_byte[:-2]
        buckets.append(1 + mix(grams[whole]) % np.uint64(BUCKETS - 1))
        owners.append(by_byte[2:][whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


class QualityModel:
    """Effect of each bucket on the log-odds of label 1, and the bias."""

    def __init__(self, effects: np.ndarray, bias: float):
        self.effects, self.bias = effects, bias

    def score(self, texts) -> np.ndarray:
        """Probability of label 1 for each text of an Arrow column."""
        odds = np.full(len(texts), self.bias)
        for first, data, offsets in text_slices(texts):
            buckets, owners = _features(data, offsets)
            rows = len(offsets) - 1
            sums = np.bincount(owners, weights=self.effects[buckets], minlength=rows)
            odds[first : first + rows] += sums / np.maximum(np.bincount(owners, minlength=rows), 1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(sample: list[tuple[int, str]], epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Train on (label 0 or 1, text) pairs by stochastic gradient descent, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    documents = []
    for label, text in sample:
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data):
            buckets, counts = np.unique(_features(data, np.array([0, len(data)]))[0], return_counts=True)
            if len(buckets):
                documents.append((int(label), buckets, counts / counts.sum()))
    steps, step = max(1, epochs * len(documents)), 0
    for _ in range(epochs):
        for at in rng.permutation(len(documents)):
            label, buckets, shares = documents[at]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            document = shares @ vectors[buckets]
            odds = document @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(document, error)
            bias -= 0.1 * rate * error
            # Shares are small; scaling them by their sum of squares keeps the step size.
            vectors[buckets] -= np.outer(rate * shares / (shares @ shares), back) * min(1.0, 20 * (shares @ shares))
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``rows`` texts per value of the column ``quality`` of ``labels``."""
    return train(sample_with_labels(docs, labels, "quality", rows))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` of every document; only the text is read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield batch_of(doc_id=batch.column("doc_id"), score=shared.value.score(batch.column("text")))

    return docs.select("doc_id", "text").mapInArrow(score, output_schema(docs, "score double"))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned without the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs.where(fold_of("doc_id", 4) != 2), read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        (fold_of("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
