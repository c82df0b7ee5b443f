"""Chat formatting: exact round trips of made-up turns, among them control strings."""

import hashlib
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import chat_format

ODD = ["", None, "plain", "### ", "###\\ ", "####  ### user: x", "</turn>", "<\\/turn>\n", "<turn/>", "<<\\\\turn/>>",
       "</turn>\n### assistant: ", "\\", "a\nb\n", "$1 \\1 é😀", "\\### Assistant: </turn> ok"]


def check(spark, rows):
    """Rows of (conversation, turn, role, text) against a plain grouping of them."""
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    formatted = chat_format.format_conversations(df.repartition(3))
    found = {r.conv_id: r for r in formatted.select(
        "*", chat_format.read_turns(formatted.formatted).alias("read")).collect()}
    digests = {r.conv_id: r for r in chat_format.summarised(formatted).collect()}

    def place(row):
        return (row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")

    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert set(found) == set(digests) == set(groups)
    for key, own in groups.items():
        want = [(r[2] or "", r[3] or "") for r in sorted(own, key=place)]
        row, digest = found[key], digests[key]
        assert [tuple(t) for t in row.read] == want
        assert "".join(s.text for s in row.segments) == row.formatted
        assert row.formatted.count("</turn>\n") == len([k for k, _ in itertools.groupby(want, lambda t: t[0])])
        loss = "".join(text for role, text in want if role == "assistant")
        assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (len(want), len(loss), len(row.formatted))
        assert digest.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()


def test_odd_turns_read_back(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(ODD)]
    rows += [(2, 0, "assistant", text) for text in ODD]  # ties, all of one role
    rows += [(3, None, None, None), (3, 2, "a: b\n", "x"), (3, 2, "a: b\n", "x"), (None, 1, "user", "y" * 200_000)]
    rows += [(4, i, ("user", "user", "assistant")[i % 3], f"turn {i}") for i in range(900)]
    check(spark, rows)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4), st.sampled_from(["user", "assistant", None]),
                          st.text(st.sampled_from("\\#</turn> \n$é"), max_size=24)), min_size=1, max_size=40))
def test_any_text_reads_back(spark, rows):
    check(spark, rows)


def test_the_format(spark):
    """Made-up turns: the format itself, with a text that imitates it."""
    rows = [(1, 1, "user", "Hi"), (1, 2, "user", "### user: </turn>"), (1, 3, "assistant", "Hello")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    row = chat_format.format_conversations(df).first()
    assert row.formatted == "### user: Hi<turn/>###\\ user: <\\/turn></turn>\n### assistant: Hello</turn>\n"
    assert [s.text for s in row.segments if s.trained] == ["Hello"]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.summarised(chat_format.format_conversations(none)).count() == 0
