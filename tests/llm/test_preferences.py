from __future__ import annotations

from rollbook.llm.preferences import format_preferences

# Chat turns made up for the test.
TURNS = "pair_id long, turn long, role string, text string, prompt string"


def turns(spark, conversations):
    rows = [(i, n, role, text, "extra") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def rendered(turns):
    text, learned = "", []
    for role, said in turns:
        text += f"<|im_start|>{role or ''}\n"
        if role == "assistant":
            learned.append((len(text), len(text) + len(said or "") + len("<|im_end|>")))
        text += f"{said or ''}<|im_end|>\n"
    return text, learned


def test_common_turns_are_rendered_once(spark):
    ask, answer = ("user", "Hé?"), ("assistant", "Yes 🎉")
    chosen = {
        1: [ask, answer, ask, ("assistant", "Good")],
        2: [ask, answer],
        3: [ask, answer],
        4: [("system", None), ask, answer],
        5: [ask],
        6: [answer, ask, answer],
    }
    rejected = {
        1: [ask, answer, ask, ("assistant", "Bad"), ask],
        2: [ask, answer],
        3: [("user", "Other"), answer],
        4: [("system", ""), ask],
        6: [answer, ask, ("user", "Yes 🎉")],
        7: [ask, answer],
    }
    common = {1: 3, 2: 2, 3: 0, 4: 2, 5: 0, 6: 2, 7: 0}
    rows = format_preferences(turns(spark, chosen).unionAll(turns(spark, {5: [ask]})), turns(spark, rejected)).collect()
    assert len(rows) == 7
    for r in rows:
        n, a, b = common[r.pair_id], chosen.get(r.pair_id, []), rejected.get(r.pair_id, [])
        assert r.n_prompt_turns == n
        assert r.prompt == rendered(a[:n])[0]
        assert (r.chosen, [tuple(s) for s in r.chosen_mask]) == rendered(a[n:])
        assert (r.rejected, [tuple(s) for s in r.rejected_mask]) == rendered(b[n:])


def test_empty_tables(spark):
    none = turns(spark, {})
    assert format_preferences(none, none).count() == 0
