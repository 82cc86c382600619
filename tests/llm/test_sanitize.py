from __future__ import annotations

import hashlib
import random
import re

from rollbook.llm.sanitize import disclosing_terms, find_personal_data, passes_luhn, personal_spans, sanitize
from tests.llm.rows import ODD_TEXTS, documents, prose

# All personal data here is made up for the test.
CARD = "4111 1111-1111 1111"
TEXTS = [
    *ODD_TEXTS,
    f"é Mail a.b+c@mail.example.com, ip 10.0.0.255 and 10.0.0.256, card {CARD}, call +1 (555) 123-4567.",
    "a@b.c_d@e.f @x.y z@ q@nodot 1.2.3.4.5.6.7.8 001.02.3.4",
    "9" * 30_000 + " +" * 500 + "@" * 500,
]


def by_pattern(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_spans_match_the_plain_patterns():
    rng = random.Random(2)
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    for _ in range(3000):
        text = "".join(rng.choices("ab@.._-+ ()0123456789é", k=rng.randrange(60)))
        assert personal_spans(text) == by_pattern(text), text


def test_words_that_disclose_an_entity_are_masked(spark):
    rng = random.Random(4)
    texts = [f"{prose(i, 30)} {rng.choice('abcdefgh')}{i} Zebulon {i}x zeb@mail.example {prose(i + 500, 9)}" for i in range(12)]
    texts += [prose(1000 + i, 60) for i in range(300)]
    texts += [f"{prose(9000, 50, 9000)} copied@mail.example {prose(9001, 50, 9000)}"] * 8
    texts += ["Ask Zebulon about it", None, ""]
    docs = documents(spark, texts)
    terms = disclosing_terms(docs)
    assert terms.count() == 1
    masked = {r.doc_id: r.text for r in sanitize(docs, terms).collect()}
    assert "Zebulon" not in masked[0] and "zeb@" not in masked[0] and "[EMAIL]" in masked[0]
    assert masked[320] in ("Ask  about it", "Ask [TERM] about it")
    assert [masked[i] for i in range(12, 312)] == texts[12:312]
    assert masked[312] == texts[312].replace("copied@mail.example", "[EMAIL]")
    assert masked[321] is None and masked[322] == ""
    assert sanitize(docs, terms).schema == docs.schema


def test_a_fixed_signature_discloses_its_name(spark):
    # The name and address are made up for the test.
    texts = [f"{prose(i, 40)} Zebulon Quill zeb@mail.example" for i in range(12)]
    texts += [prose(1000 + i, 60) for i in range(300)] + ["Ask Quill about it"]
    docs = documents(spark, texts)
    masked = {r.doc_id: r.text for r in sanitize(docs, disclosing_terms(docs)).collect()}
    assert not any("Zebulon" in masked[i] or "Quill" in masked[i] for i in [*range(12), 312])
    assert [masked[i] for i in range(12, 312)] == texts[12:312]


def test_counts_and_digests(spark):
    docs = documents(spark, TEXTS)
    rows = {r.doc_id: r for r in find_personal_data(docs, disclosing_terms(docs)).collect()}
    for i, text in enumerate(TEXTS):
        spans = personal_spans(text or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert rows[i].spans == joined and rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert rows[i].n_email == sum(k == "email" for k, _, _ in spans)
    assert (rows[9].n_email, rows[9].n_ip, rows[9].n_card, rows[9].n_phone) == (1, 1, 1, 1)
    assert find_personal_data(docs.where("false"), disclosing_terms(docs.where("false"))).count() == 0
