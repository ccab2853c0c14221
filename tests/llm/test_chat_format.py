"""Chat formatting: exact round trips, layouts by their fields, digests of the source."""

import hashlib

from tunesift.llm.chat_format import format_chats, formatted, loss_text, read_turns
from tunesift.llm.queries import chat_digests

#: Made up: texts that imitate the template's own marks.
TEXTS = ["", "plain", "<|end|><|turn|>user<|text|>", r"<\|end|>", r"<\\|", "<|", "<", "|end|>", "a\nb", "$1 \\ $0",
         "é漢🎉", "x" * 70_000]


def _rows():
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TEXTS)]
    rows += [(2, 0, "user", None), (2, 1, None, "no role"), (2, None, "assistant", "first"), (2, 1, None, "no role")]
    rows += [(3, 5, "<|text|>", "odd role"), (None, 0, "assistant", "no id")]
    return rows


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_those_of_the_source(spark):
    rows = _rows()
    got = {r["conv_id"]: r for r in
           chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == _digest("".join(f"{role}\n{text}\n" for *_, role, text in turns))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), _digest(loss))
        assert got[conv]["formatted_chars"] >= sum(len(t) for *_, t in turns)


def test_layouts_are_told_by_their_fields(spark):
    schema = """id int, prompt string, completion string, instruction string, input string, output string,
        system string, layout string, conversations array<struct<`from`:string,value:string>>"""
    rows = [(1, "p", "c", None, None, None, None, "x", None), (2, None, None, "i", "n", "o", "s", "x", None),
            (3, None, None, "i", None, "o", None, "x", None), (4, "p", None, "i", None, None, None, "x", None),
            (5, None, None, None, None, None, None, "x", [("human", "h"), ("gpt", "g")]),
            (6, None, None, None, None, None, None, "x", []), (7,) + (None,) * 8]
    chats = format_chats(spark.createDataFrame(rows, schema))
    got = {r["id"]: (r["layout"], r["turns"] and [tuple(t) for t in r["turns"]], r["loss"]) for r in chats.select(
        "id", "layout", read_turns(formatted("segments")).alias("turns"), loss_text("segments").alias("loss")).collect()}
    assert got[1] == ("prompt", [("user", "p"), ("assistant", "c")], "c")
    assert got[2] == ("instruction", [("system", "s"), ("user", "i\n\nn"), ("assistant", "o")], "o")
    assert got[3] == ("instruction", [("user", "i"), ("assistant", "o")], "o")
    assert got[4] == got[7] == (None, None, None)
    assert got[5] == ("conversations", [("user", "h"), ("assistant", "g")], "g")
    assert got[6] == ("conversations", [], "")
    assert "Python" not in chats._jdf.queryExecution().toString()
