"""Transcript parsing. All conversations here are made up for the tests."""

from __future__ import annotations

import pytest

from fareline.llm import chat

NAMES = ({"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
         {"system": "[note] ", "user": "[me] ", "assistant": "[bot] "})


def transcript(style: int, turns: list[tuple[str, str]]) -> tuple[str, list[str]]:
    text = "\n".join(NAMES[style][r] + t for r, t in turns)
    return text, [x for r, t in turns for x in [r] + [""] * t.count("\n")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [transcript(i % 2, [("system", "Be brief.")] * (i % 3 == 0) + [
        ("user", f"What is item {i}?"), ("assistant", f"It is a thing.\nIt has number {i}."), ("user", "Thanks, and the next?"),
        ("assistant", "The same again.")]) for i in range(40)]
    return chat.fit_roles(spark.createDataFrame([*rows, (None, None), ("", [])], "text string, roles array<string>"))


def test_roles_and_texts_come_back(spark, model):
    said = [("user", "Where is it?"), ("assistant", "Here.\nNote: it moves."), ("user", "And now?"), ("assistant", "There.")]
    rows = spark.createDataFrame([(i, transcript(i, said)[0], "old") for i in (0, 1)], "id int, text string, rendered string")
    for row in chat.format_transcripts(rows, model, turn="<{role}>{text}</{role}>").collect():
        assert [tuple(t) for t in row["turns"]] == said
        assert row["rendered"] == "".join(f"<{r}>{t}</{r}>" for r, t in said)


def test_only_speaker_markers_are_removed(spark):
    rows = [transcript(0, [("user", f"What is item {i}?"), ("assistant", "A thing."), ("user", "And the next?"), ("assistant", "The same.")])
            for i in range(30)]
    unmarked = "User: Where?\nAssistant: Here.\n\n{}\nAssistant: Yes.\nUser: Good.\nAssistant: Bye.", ["user", "assistant", "user", "assistant", "user", "assistant"]
    rows += [(unmarked[0].format(x), unmarked[1]) for x in ("Thanks", "Note: it moves.") for _ in range(3)]
    rows += [("Zoe: Where?\nAssistant: Here.\nZoe: And now?\nAssistant: There.", ["user", "assistant"] * 2)]
    model = chat.fit_roles(spark.createDataFrame(rows, "text string, roles array<string>"))
    assert {r["name"] for r in model.names.collect() if r["name"].startswith("t:")} == {"t:user:", "t:assistant:", "t:zoe:"}

    def said(text: str) -> list[str]:
        row, = chat.format_transcripts(spark.createDataFrame([(text,)], "text string"), model).collect()
        return [t["text"] for t in row["turns"]]

    for own in ("Thanks", "Note: it moves."):
        assert own in "\n".join(said(unmarked[0].format(own))).split("\n")
    assert not any("Zoe" in t for t in said(rows[-1][0]))


def test_every_name_counts_however_rare_or_long(spark):
    """Each transcript has speakers of its own, one with a name of 60 characters, and no other sign of their roles."""
    def named(i: int) -> tuple[str, list[str]]:
        asks, answers = f"Guest {'abcdefghij'[i % 10] * (i // 10 + 1)}", f"Clerk {'abcdefghij'[i % 10] * (i // 10 + 1)} of the office for all who have lost things"
        return "\n".join(f"{n}: it is number {i}" for n in (answers, asks, asks, answers, asks)), ["assistant", "user", "user", "assistant", "user"]

    rows = [named(i) for i in range(200)]
    model = chat.fit_roles(spark.createDataFrame(rows, "text string, roles array<string>"))
    given = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] + [(-1, "", [])], "id int, text string, known array<string>")
    found = [{r["id"]: r for r in chat.format_transcripts(given, model, frequent=n).collect()} for n in (1, 1000, 100_000)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 201
    for row in found[0].values():
        assert [t["role"] for t in row["turns"]] == row["known"]
        assert {t["text"] for t in row["turns"]} <= {f"it is number {row['id']}"}


def test_long_runs_of_spaces_take_no_time():
    assert chat.line_features("a" + " " * 1_000_000 + "b" + "\t" * 10, False)[2] == "k:bare"


def test_unmarked_lines_get_a_role_and_blank_texts_none(spark, model):
    texts = [None, "", " \n\t", "just a line", "User: hi?\n\nhello.\nUser: bye?", "x" * 100_000]
    rows = chat.format_transcripts(spark.createDataFrame([*enumerate(texts)], "id int, text string"), model).orderBy("id").collect()
    assert [r["n_turns"] for r in rows[:4]] == [0, 0, 0, 1]
    assert "".join(t["text"] for t in rows[5]["turns"]) == texts[5]
    assert chat.format_transcripts(spark.createDataFrame([], "text string"), model).count() == 0


def test_decoding_finds_the_best_path(model):
    from itertools import product

    lines, blank = ["User: a?", "b", "[bot] c"], [True, False, False]
    seen = [sum(model.features.get(f, model.unseen) for f in chat.line_features(x, b)) for x, b in zip(lines, blank, strict=True)]

    def score(path):
        return model.first[path[0]] + seen[0][path[0]] + sum(model.step[a, b] + seen[i + 1][b] for i, (a, b) in enumerate(zip(path, path[1:], strict=False)))

    best = max(product(range(len(chat.STATES)), repeat=3), key=score)
    assert score(model.decode(lines, blank)) == pytest.approx(score(best))
