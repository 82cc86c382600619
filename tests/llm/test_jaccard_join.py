from __future__ import annotations

import random
import re

from rollbook.llm import jaccard_join
from rollbook.llm.jaccard_join import keep_one_per_group, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def groups(texts):
    """Size of each set and smallest linked row, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    changed = True
    links = [
        (i, j)
        for i in range(len(texts))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return [(len(s), low) for s, low in zip(sets, least)]


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_texts():
    """Copies, near copies around the threshold, chains of edits, and texts that share a passage."""
    rng = random.Random(11)
    texts = [*ODD_TEXTS, "Short one", "short ONE", "a b c d e", "a b c d e f"]
    for i in range(12):
        base = prose(i, rng.randrange(40, 200), 5000)
        texts += [base, base.upper()] + [edited(base, rng.randrange(1, 9), rng) for _ in range(8)]
    chain = prose(99, 120, 5000)
    for _ in range(12):
        chain = edited(chain, 2, rng)
        texts.append(chain)
    passage = prose(77, 60, 5000)
    texts += [f"{passage} {prose(200 + i, rng.randrange(3, 40), 5000)}" for i in range(40)]
    return texts


def test_groups_match_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    rows = near_duplicates(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == groups(texts)


def test_one_document_of_each_group_stays(spark):
    texts = made_up_texts()[:60]
    docs = documents(spark, texts)
    kept = keep_one_per_group(docs.unionAll(docs))
    assert kept.schema == docs.schema
    want = [i for i, (n, low) in enumerate(groups(texts)) for _ in range(1 if n else 2) if low == i]
    assert sorted(r.doc_id for r in kept.collect()) == want


def test_unlinked_documents_without_own_ids_stay(spark):
    texts = [prose(i, 30, 5000) for i in range(6)]
    docs = documents(spark, [*texts, texts[0], texts[3]], ids=[None, None, None, 7, 7, 7, None, 7])
    assert sorted(r.text for r in keep_one_per_group(docs).collect()) == sorted(texts)


def test_without_links_or_rows(spark):
    docs = documents(spark, [prose(i, 30, 5000) for i in range(3)] + [None])
    assert [r.component_id for r in near_duplicates(docs).orderBy("doc_id").collect()] == [0, 1, 2, 3]
    assert near_duplicates(docs.where("false")).count() == 0


def test_stored_tables_are_smaller_than_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jaccard_join, "new_run_dir", lambda _, job: str(tmp_path / job))
    passage = prose(77, 40, 5000)
    texts = [f"{passage} {prose(i, 3000, 5000)}" for i in range(60)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert all(r.component_id == r.doc_id for r in rows)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts)) / 2
