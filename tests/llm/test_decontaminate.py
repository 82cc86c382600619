from __future__ import annotations

import hashlib
import re

from rollbook.llm.decontaminate import contamination, remove_contaminated_spans
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_comparison(text, items):
    """Hit words and found items, by comparing every window with every position."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_contamination_matches_comparison_of_all_windows(spark):
    items = [(i, prose(i, 30, 12)) for i in range(8)] + [(8, prose(1, 22, 12)), (9, "W1 w2, w3"), (10, ""), (11, None), (12, "w5 w1 w5 w1")]
    texts = [prose(100 + i, 300, 12) for i in range(10)]
    texts += [f"{prose(50, 60)} {items[i][1].upper()}. {prose(51, 60)}" for i in range(8)]
    texts += [items[0][1], prose(0, 13, 12), *ODD_TEXTS]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, n_hit int")
    docs = documents(spark, texts)
    for block_words in (10**6, 40):
        got = {r.doc_id: r for r in contamination(docs, benchmark, block_words).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            n, hit, found = by_comparison(text, items)
            r = got[i]
            assert (r.n_words, r.n_hit, r.n_items, r["items"]) == (n, hit, len(found), found)
            assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
            assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_only_contaminated_passages_are_cut(spark):
    item = prose(1, 20)
    texts = [f"Start, {item}! End.", f"{prose(2, 900)} {item}", prose(3, 50), item, *ODD_TEXTS]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = remove_contaminated_spans(docs, benchmark)
    assert got.schema == docs.schema
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["Start, ! End.", *texts[1:3], "", *ODD_TEXTS]


def test_empty_tables(spark):
    docs = documents(spark, ["a b c"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).collect()[0].n_hit == 0
    assert contamination(docs.where("false"), none).count() == 0
