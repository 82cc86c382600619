"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text recognises every string
that occurs in it. A document is cut greedily into the longest such strings: few
long phrases mean that the text resembles the language, many short ones that it
does not. The language with the lowest phrase cost per character wins.

Documents are parsed in segments of ``SEGMENT`` bytes, many side by side, so a
very long text costs no more memory than many short ones. A segment whose
predecessor ends inside a phrase is parsed again from there, so phrases may be
of any length. A null text, or one without any letter, gets ``und`` and score 0.
Of languages with equal costs the first by name wins. Repeated rows get equal
results. Without labelled texts every document is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.sampling import batch_of, fold_of, sample_per_label
from rollbook.llm.textbytes import ALPHANUMERIC, LOWER, output_schema, text_slices
from rollbook.sources.tables import read_table

SEGMENT = 256
SAMPLE_ROWS = 60
#: Longer texts are not learned from.
SAMPLE_BYTES = 8_000
#: Whole texts are learned from until a language has this many bytes.
TRAINING_BYTES = 32_000
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_SPACE, _OTHER, _PAD = 0, 1, 2


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower-case letters and the bytes of other scripts; the rest becomes a space."""
    data = LOWER[data]
    return np.where(ALPHANUMERIC[data] & ((data < 48) | (data > 57)), data, np.uint8(32))


def _suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``, by state."""
    length, link, following = [0], [-1], [{}]
    last = 0
    for symbol in text:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at != -1 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at != -1:
            known = following[at][symbol]
            if length[known] != length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[known])
                following.append(dict(following[known]))
                link[known] = copy
                while at != -1 and following[at].get(symbol) == known:
                    following[at][symbol] = copy
                    at = link[at]
                known = copy
            link[state] = known
        last = state
    return following


class LanguageParser:
    """Parses texts with one automaton per language; built from (language, text) pairs."""

    def __init__(self, sample: list[tuple[str, str]], training_bytes: int = TRAINING_BYTES):
        joined: dict[str, bytes] = {}
        for language, text in sample:
            more = joined.get(language, b"") + b" " + text.encode()
            if len(more) <= training_bytes:
                joined[language] = more
        self.languages = sorted(joined)
        texts = [bytes(_plain(np.frombuffer(joined[x], np.uint8))) for x in self.languages]
        symbols = sorted({*b"".join(texts)} - {32})
        self.symbols = np.full(256, _OTHER, dtype=np.int32)
        self.symbols[32] = _SPACE
        self.symbols[symbols] = np.arange(3, 3 + len(symbols))
        self.width = 3 + len(symbols)
        self.tables = [self._table(text) for text in texts]
        #: Bits to name a place in the training text: the cost of a phrase.
        self.phrase_cost = np.array([np.log2(len(text) + 2) for text in texts])

    def _table(self, text: bytes) -> np.ndarray:
        """Next state by state and symbol, times the width, with bit 0 set where a phrase begins."""
        following = _suffix_automaton(text)
        root = np.ones(self.width, dtype=np.int32)
        for symbol, state in following[0].items():
            root[self.symbols[symbol]] = (state * self.width << 1) | 1
        table = np.tile(root, (len(following), 1))
        for state, moves in enumerate(following[1:], 1):
            for symbol, after in moves.items():
                table[state, self.symbols[symbol]] = after * self.width << 1
        table[:, _PAD] = 0
        return table.ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of phrases by row and language."""
        sizes = np.diff(offsets)
        segments = -(-sizes // SEGMENT)
        firsts = np.concatenate([[0], np.cumsum(segments)])
        grid = np.full(firsts[-1] * SEGMENT, _PAD, dtype=np.int32)
        grid[np.arange(len(data)) + np.repeat(firsts[:-1] * SEGMENT - offsets[:-1], sizes)] = self.symbols[_plain(data)]
        grid = np.ascontiguousarray(grid.reshape(-1, SEGMENT).T)
        counts = np.zeros((len(sizes), len(self.languages)), dtype=np.int64)
        owner = np.repeat(np.arange(len(sizes)), segments)
        follows = np.zeros(len(owner), dtype=bool)
        follows[1:] = owner[1:] == owner[:-1]
        for k, table in enumerate(self.tables):
            start, end, begun = (np.zeros(len(owner), dtype=np.int32) for _ in range(3))
            todo = np.arange(len(owner))
            while len(todo):
                state, new = start[todo], np.zeros(len(todo), dtype=np.int32)
                for column in grid[:, todo]:
                    state = table[state + column]
                    new += state & 1
                    state >>= 1
                end[todo], begun[todo] = state, new
                # A segment goes on where the one before it ended.
                before = np.concatenate([[0], end[:-1]])[: len(owner)] * follows
                todo = np.flatnonzero(before != start)
                start[todo] = before[todo]
            counts[:, k] = np.bincount(owner, weights=begun, minlength=len(sizes))
        return counts

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """Language and score of each text of an Arrow column.

        The score is the winner's share of the inverse costs, between 0 and 1.
        """
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for first, data, offsets in text_slices(texts) if self.languages else ():
            costs = np.maximum(self.phrases(data, offsets), 1) * self.phrase_cost
            best = costs.argmin(axis=1)
            share = (1 / costs.min(axis=1)) / (1 / costs).sum(axis=1)
            ascii_letter = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
            certain = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
            for row in range(len(best)):
                if certain[row] or _LETTER.search(bytes(data[offsets[row] : offsets[row + 1]]).decode()):
                    names[first + row], scores[first + row] = self.languages[best[row]], share[row]
        return names, scores


def fit_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS, longest: int = SAMPLE_BYTES) -> LanguageParser:
    """Fit on whole texts of at most ``longest`` bytes: about ``rows`` per language (column ``lang``), up to ``TRAINING_BYTES``."""
    return LanguageParser(sample_per_label(labelled.where(F.octet_length("text") <= longest), "lang", rows))


def identify_languages(docs: DataFrame, parser: LanguageParser) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every document; only the text is read."""
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def predict(batches):
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text"))
            yield batch_of(doc_id=batch.column("doc_id"), lang_pred=pa.array(names, pa.string()), score=scores)

    return docs.select("doc_id", "text").mapInArrow(predict, output_schema(docs, "lang_pred string", "score double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    parser = fit_languages(docs.where(fold_of("doc_id", 4) != 2))
    found = identify_languages(docs, parser)
    return found.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
