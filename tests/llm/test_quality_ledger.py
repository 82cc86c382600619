from __future__ import annotations

import re

from rollbook.llm.quality_ledger import RULES, ablation, apply_policy, policy_mask, rule_ledger
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


TEXTS = [
    *ODD_TEXTS,
    prose(1, 300),
    prose(2, 40) + " " + prose(2, 40),
    prose(3, 9) + "\n" + prose(3, 9) + "\n\n \n" + prose(4, 9),
    "a\x1cb c\x85d e f",
    "one two three four five six seven one two three four five six seven one",
    "## | <b> $5 *** 𝒳𝒴 " * 3,
]


def test_measurements_match_plain_python(spark):
    got = {r.doc_id: r for r in rule_ledger(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_lines) == measured(text), i
        assert (r.failures & policy_mask("base") != 0) == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_policies_and_ablation_read_the_bits(spark):
    ledger = rule_ledger(documents(spark, TEXTS))
    bits = [r.failures for r in ledger.collect()]
    assert sum(r.kept for r in apply_policy(ledger, "base").collect()) == sum(b & 3 == 0 for b in bits)
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablation(ledger).collect()}
    assert got == {rule: (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits)) for i, rule in enumerate(RULES)}


def test_empty_table(spark):
    assert rule_ledger(documents(spark, ["a"]).where("false")).count() == 0
