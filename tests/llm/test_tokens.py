from __future__ import annotations

import random
import zlib

import numpy as np

from rollbook.llm.packing import RANKS, SEQUENCE_TOKENS, pack, pack_documents
from rollbook.llm.token_counts import VOCABULARY, count_tokens, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, prose

# Invented strings with special tokens, contractions, digits and several scripts.
TEXTS = [*ODD_TEXTS, "It's <|endoftext|>we'LL \x1c٣5½", "ΟΔΟΣ İstanbul é", "漢字🎉 x", *(prose(i, 700) for i in range(12))]


def library(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


def test_counts_match_the_tokenizer_library(spark):
    rng = random.Random(5)
    letters = [chr(i) for i in range(0x250)] + list("ΑΣσς漢ﬁ²½　​") + list(" aeth'") * 20
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(300)]
    tokenizer = library(VOCABULARY)
    rows = count_tokens(documents(spark, texts), tokenizer_file(VOCABULARY), max_tokens=100).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), want, want > 100)


def test_every_token_is_packed_once_without_gaps(spark):
    tokenizer = library("byte_bpe_50k.json")
    docs = documents(spark, TEXTS).repartition(3)
    rows = pack_documents(docs, tokenizer_file(RANKS)).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        assert len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_document[i], key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(ids) for r in pieces)
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size <= SEQUENCE_TOKENS and size & (size - 1) == 0


def test_documents_go_to_the_cheapest_sequence_with_room():
    pieces, left = pack([5, 9, 2, 4], [10, 10])
    assert pieces == [(1, 0, 9, 0, 0), (0, 0, 5, 1, 0), (3, 0, 4, 1, 5), (2, 0, 1, 1, 9), (2, 1, 1, 0, 9)]
    assert left == []
    assert pack([3, 3], [4]) == ([(0, 0, 3, 0, 0), (1, 0, 1, 0, 3)], [(1, 1, 2)])


def test_empty_table(spark):
    docs = documents(spark, ["a"]).where("false")
    assert count_tokens(docs, tokenizer_file(VOCABULARY)).count() == 0
    assert pack_documents(docs, tokenizer_file(RANKS)).count() == 0
