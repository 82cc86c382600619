"""Cost-balanced packing of documents into training sequences.

A sequence costs a linear part per token and a quadratic part per document
piece, for attention within the piece. Documents are taken from the longest to
the shortest, and each goes to the cheapest sequence that still has room; where
it does not fit whole, it is cut and its rest goes on to the next.

Each task packs its own documents in blocks of about ``BLOCK_TOKENS`` tokens, so
nothing is shuffled and memory does not grow with the table. What does not fill
a sequence is carried to the task's next block. The last of it goes to shorter
sequences whose lengths are powers of two, which need no padding.

A null or empty text is a document of its end mark alone. Repeated rows are
packed like any others.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.sampling import batch_of
from rollbook.llm.textbytes import output_schema
from rollbook.llm.token_counts import tokenizer_file
from rollbook.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
SEQUENCE_TOKENS = 1024
BLOCK_TOKENS = 1 << 20
END_MARK = 0

# Cost of a piece of n tokens: n + n * n / QUADRATIC_FROM.
QUADRATIC_FROM = 4096

# How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def piece_cost(tokens: int) -> float:
    """Estimated cost of computing one document piece."""
    return tokens + tokens * tokens / QUADRATIC_FROM


def pack(sizes: list[int], capacities: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Assign documents, longest first, to the cheapest sequence with room.

    Returns pieces (document, start, length, sequence, offset), and what found
    no room as (document, start, length).
    """
    open_sequences = [(0.0, sequence, 0) for sequence in range(len(capacities))]
    pieces, left = [], []
    for size, document in sorted(((-size, i) for i, size in enumerate(sizes))):
        start, size = 0, -size
        while size:
            if not open_sequences:
                left.append((document, start, size))
                break
            cost, sequence, offset = open_sequences[0]
            length = min(size, capacities[sequence] - offset)
            pieces.append((document, start, length, sequence, offset))
            start, size, offset = start + length, size - length, offset + length
            if offset < capacities[sequence]:
                heapq.heapreplace(open_sequences, (cost + piece_cost(length), sequence, offset))
            else:
                heapq.heappop(open_sequences)
    return pieces, left


def _powers_of_two(total: int) -> list[int]:
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


class _Packer:
    """Packs the documents of one task; holds at most a block and one document."""

    def __init__(self, first_sequence: int):
        self.next_sequence = first_sequence
        self.waiting: list[tuple[object, int, np.ndarray, int]] = []
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.tokens += len(ids)

    def flush(self, last: bool) -> Iterator[dict]:
        """Full sequences of what is waiting; with ``last``, everything."""
        whole, rest = divmod(self.tokens, SEQUENCE_TOKENS)
        capacities = [SEQUENCE_TOKENS] * whole + (_powers_of_two(rest) if last else [])
        pieces, left = pack([len(ids) for _, _, ids, _ in self.waiting], capacities)
        for document, start, length, sequence, offset in pieces:
            doc_id, before, ids, doc_tokens = self.waiting[document]
            own = ids[start : start + length]
            yield {
                "doc_id": doc_id,
                "start": before + start,
                "length": length,
                "ids_crc32": zlib.crc32(own.astype("<u4").tobytes()),
                "doc_tokens": doc_tokens,
                "sequence_id": self.next_sequence + sequence,
                "offset": offset,
                "ids": own,
            }
        self.next_sequence += len(capacities)
        self.waiting = [
            (self.waiting[i][0], self.waiting[i][1] + start, self.waiting[i][2][start : start + size].copy(), self.waiting[i][3])
            for i, start, size in left
        ]
        self.tokens = sum(size for _, _, size in left)


def pack_documents(docs: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document piece, with its place in the document and in its sequence.

    ``path`` is a file of byte-pair ranks. ``ids`` holds the piece's token ids.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    columns = ["start long", "length long", "ids_crc32 long", "doc_tokens long", "sequence_id long", "offset long"]

    def as_batch(pieces: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        values = {c.split()[0]: pa.array([p[c.split()[0]] for p in pieces], pa.int64()) for c in columns}
        if with_ids:
            offsets = np.concatenate([[0], np.cumsum([p["length"] for p in pieces])]).astype(np.int32)
            ids = np.concatenate([p["ids"] for p in pieces]).astype(np.int32)
            values["ids"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
        return batch_of(doc_id=pa.array([p["doc_id"] for p in pieces], kind), **values)

    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={END_OF_TEXT: len(shared.value)}
        )
        packer = _Packer(TaskContext.get().partitionId() << 32)
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                packer.add(doc_id, np.array([*ids, END_MARK], dtype=np.uint32))
                if packer.tokens >= BLOCK_TOKENS:
                    yield as_batch(list(packer.flush(last=False)), kind)
        if packer.tokens:
            yield as_batch(list(packer.flush(last=True)), kind)

    schema = output_schema(docs, *columns, *(["ids array<int>"] if with_ids else []))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(RANKS), with_ids=False)
