"""Token counts by byte-pair merging, without producing token ids.

Each word starts as a linked list of symbols. A heap gives the adjacent pair of
lowest rank, which merges into one symbol, until no known pair is left. A word
then counts its first symbols minus the merges. Words are merged once and then
looked up, as text repeats them.

Splitting and lower-casing follow the tokenizer file: a word-level vocabulary in
the ``tokenizers`` format with an end-of-word mark. Strings of its special
tokens count as one token each. Null texts count as empty: no bytes, no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.sampling import batch_of
from rollbook.llm.textbytes import output_schema
from rollbook.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
KNOWN_WORDS = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins for bytes: themselves where visible, else characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeCounter(dict):
    """Token count by word; a missing word is merged and remembered."""

    def __init__(self, ranks: dict[tuple[str, str], int], end: str, pattern: str, specials: list[str]):
        super().__init__()
        self.ranks, self.end = ranks, end
        self.letters = _byte_letters()
        self.pattern = regex.compile(pattern)
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None

    @classmethod
    def from_settings(cls, settings: dict) -> MergeCounter:
        model = settings["model"]
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        return cls(ranks, model["end_of_word_suffix"], split, [t["content"] for t in settings["added_tokens"]])

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = count = self.merged(word)
        return count

    def merged(self, word: str) -> int:
        """Symbols left after merging one word."""
        symbols = list(word.encode().decode("latin-1").translate(self.letters))
        symbols[-1] += self.end
        size = count = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks
        heap = [(ranks[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, at, pair = heapq.heappop(heap)
            right = after[at]
            # An entry is stale when one of its symbols has merged since.
            if right >= size or (symbols[at], symbols[right]) != pair:
                continue
            symbols[at], symbols[right] = pair[0] + pair[1], ""
            after[at] = further = after[right]
            count -= 1
            if further < size:
                before[further] = at
                pair = symbols[at], symbols[further]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], at, pair))
            if before[at] >= 0:
                pair = symbols[before[at]], symbols[at]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], before[at], pair))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if self.specials and (found := len(self.specials.findall(text))):
            return found + sum(map(self.count, self.specials.split(text)))
        if not text.isascii():
            # Lower case goes by character, so a sigma does not depend on its place.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.__getitem__, self.pattern.findall(text.lower())))


def count_tokens(docs: DataFrame, path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, ``n_bytes``, ``n_tokens`` and whether the text is over ``max_tokens``."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    settings["model"].pop("vocab")
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def count(batches):
        counter = MergeCounter.from_settings(shared.value)
        for batch in batches:
            tokens = np.array([counter.count(x.as_py() or "") for x in batch.column("text")], dtype=np.int64)
            yield batch_of(doc_id=batch.column("doc_id"), n_bytes=batch.column("n_bytes"), n_tokens=tokens)

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count, output_schema(docs, "n_bytes long", "n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with the word-level vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(VOCABULARY))
