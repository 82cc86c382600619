"""Benchmark decontamination with a generalised suffix automaton of test items.

The automaton recognises every run of words that occurs in some benchmark item.
Training words are streamed through it, which gives the longest match that ends
at each word. Where that match reaches the window length, the last
``WINDOW_WORDS`` words are a window of an item and count as hit.

The benchmark is a stated set of queries that does not grow with the corpus. It is
read in blocks of at most ``block_words`` words, each with its own automaton; a
task streams its documents through all of them in one pass.

Null texts and texts without words have no hits. Items without words or without
an ``item_id`` are ignored. Repeated rows get equal results, and other columns are left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.llm.sampling import one_pass
from rollbook.llm.textbytes import ALPHANUMERIC, LOWER, find_words, output_schema, span_hashes, text_slices
from rollbook.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_WORDS = 1_000_000

_MATCHES = "benchmark_matches_of_text"


class ItemAutomaton:
    """Generalised suffix automaton over word numbers, with the items behind each window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS):
        self.window = window
        self.length, self.link, self.next = [0], [-1], [{}]
        items = [(name, words) for name, words in items if len(words)]
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        numbered = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in numbered:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by (state, length) of each window that must occur whole.
        self.windows: dict[tuple[int, int], list[str]] = {}
        for name, words in numbered:
            size = min(window, len(words))
            for _, state in self._ends(words, size):
                names = self.windows.setdefault((state, size), [])
                if name not in names:
                    names.append(name)
        self.sizes = sorted({size for _, size in self.windows})

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        state = self._add(self.length[last] + 1, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last == -1:
            self.link[state] = 0
        else:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return state

    def _add(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _clone(self, last: int, word: int, known: int) -> int:
        """Split off the shorter runs of ``known`` that also follow ``last``."""
        state = self._add(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = state
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, state, length) of the longest match that ends at each word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield end, state, length

    def _shorten(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _ends(self, words: list[int], size: int) -> Iterator[tuple[int, int]]:
        for end, state, length in self._matches(words):
            if length >= size:
                yield end, self._shorten(state, size)

    def find(self, hashes: np.ndarray) -> list[tuple[int, int, str]]:
        """(first word, end, item) of every occurrence of a window in one text."""
        if not self.sizes or not len(hashes):
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[at] == hashes, [False]])
        borders = np.flatnonzero(known[1:] != known[:-1])
        found = []
        # No match crosses a word that no item has.
        for first, last in zip(borders[0::2].tolist(), borders[1::2].tolist()):
            if last - first < self.sizes[0]:
                continue
            for end, state, length in self._matches(at[first:last].tolist()):
                for size in self.sizes:
                    if size > length:
                        break
                    for name in self.windows.get((self._shorten(state, size), size), ()):
                        found.append((first + end - size, first + end, name))
        return found


def _words_of(texts) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, word starts, word ends, word hashes) of each text of an Arrow column."""
    for first, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, rows = find_words(data, offsets, ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        for row, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            yield first + row, starts[a:b] - offsets[row], ends[a:b] - offsets[row], hashes[a:b]


def _item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata of consecutive blocks of items, read one partition at a time."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for item in items.where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        ((_, _, _, hashes),) = _words_of(pa.array([item.text]))
        if block and size + len(hashes) > block_words:
            yield ItemAutomaton(block)
            block, size = [], 0
        block.append((item.item_id, hashes))
        size += len(hashes)
    yield ItemAutomaton(block)


_MATCH_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("item", pa.string())]))


def _match(docs: DataFrame, benchmark: DataFrame, block_words: int, then, schema) -> DataFrame:
    """Apply ``then`` to batches of ``docs`` with a last column of (first word, end, item) for all occurring windows."""
    shared = [docs.sparkSession.sparkContext.broadcast(automaton) for automaton in _item_blocks(benchmark, block_words)]

    def scan(batches):
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for row, _, _, hashes in _words_of(batch.column("text")):
                for automaton in shared:
                    found[row] += [dict(zip(("first", "last", "item"), x)) for x in automaton.value.find(hashes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _MATCH_TYPE)], names=[*batch.schema.names, _MATCHES])

    return docs.mapInArrow(one_pass(scan, then), schema)


def _hit_words(matches: list[dict], n_words: int) -> np.ndarray:
    hit = np.zeros(n_words, dtype=bool)
    for match in matches:
        hit[match["first"] : match["last"]] = True
    return hit


def contamination(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: its words, the words hit, the items found, and the verdict.

    ``contaminated`` is true when at least one word in twenty is hit.
    """
    schema = output_schema(
        docs, "n_words long", "n_hit long", "n_items long", "items_sha256 string", "contaminated boolean", "items array<string>"
    )

    def digest(batches):
        for batch in batches:
            found = batch.column(_MATCHES).to_pylist()
            n_words = np.zeros(batch.num_rows, dtype=np.int64)
            n_hit = np.zeros(batch.num_rows, dtype=np.int64)
            for first, data, offsets in text_slices(batch.column("text")):
                rows = find_words(LOWER[data], offsets, ALPHANUMERIC)[2]
                n_words[first : first + len(rows) - 1] = np.diff(rows)
            for row, matches in enumerate(found):
                if matches:
                    n_hit[row] = _hit_words(matches, n_words[row]).sum()
            items = [sorted({m["item"] for m in matches}) for matches in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_words),
                    pa.array(n_hit),
                    pa.array([len(x) for x in items], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]),
                    pa.array((n_hit > 0) & (20 * n_hit >= n_words)),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"],
            )

    return _match(docs.select("doc_id", "text"), benchmark, block_words, digest, schema)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, max_coverage: float = 0.05, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with the hit passages cut out of contaminated texts.

    A text of which less than ``max_coverage`` of the words are hit stays as it
    is; so does every other column. A text that consists of hits becomes empty.
    """

    def cut(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = batch.column(_MATCHES).to_pylist()
            texts = batch.column(at).to_pylist()
            for row, starts, ends, _ in _words_of(batch.column(at)) if any(found) else ():
                if not found[row]:
                    continue
                hit = _hit_words(found[row], len(starts))
                if hit.sum() < max_coverage * len(hit):
                    continue
                data, kept, position = texts[row].encode(), [], 0
                border = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                for first, last in zip(border[0::2].tolist(), border[1::2].tolist()):
                    kept.append(data[position : starts[first]])
                    position = int(ends[last - 1])
                texts[row] = b"".join([*kept, data[position:]]).decode()
            columns = [pa.array(texts, c.type) if i == at else c for i, c in enumerate(batch.columns)]
            names = batch.schema.names
            keep = [i for i, name in enumerate(names) if name != _MATCHES]
            yield pa.RecordBatch.from_arrays([columns[i] for i in keep], names=[names[i] for i in keep])

    return _match(docs, benchmark, block_words, cut, T.StructType(docs.schema.fields))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark items."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
