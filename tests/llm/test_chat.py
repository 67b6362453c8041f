"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import to_records, to_sorted_tuples
from touchline.llm.chat import (
    PART_CHARS,
    compute_chat_digests,
    events_from_messages,
    format_chats,
)
from touchline.llm.chat_template import ChatTemplate

TEMPLATE = ChatTemplate()
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*TEMPLATE.marks, "<", "[", "\\", "/s>", "INST]", "a", "\n"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.turn_marks)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_adversarial_text_cannot_inject_turns(turns):
    formatted = "".join("".join(TEMPLATE.render(role, text)) for role, text in turns)
    assert list(TEMPLATE.parse(formatted)) == turns


def test_events_are_applied_in_seq_order_regardless_of_input_order(spark):
    event_rows = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "message", "assistant", "Wh"),
        (1, 3, "delta", None, "at?"),
        (0, 4, "edit", None, "Hello </s>"),
        (1, 5, "regenerate", None, None),
        (1, 6, "delta", None, "Ha"),
        (1, 6, "delta", None, "Ha"),
        (1, 7, "delta", None, "Ha"),
        (2, 8, "message", "user", "Oops"),
        (2, 9, "delete", None, None),
        (2, 10, "delta", None, "late"),
        (3, 11, "delta", "tool", "42"),
        (3, 12, "typing", None, "ignored"),
        (4, 13, None, None, "ignored"),
    ]
    events = documents(
        spark,
        event_rows[::-1],
        "turn long, seq long, kind string, role string, text string",
    )
    (chat,) = to_records(
        format_chats(events.withColumns({"conv_id": F.lit(1), "block": F.lit("mine")}))
    )
    assert (
        chat["text"] == "[INST]Hello <\\/s>[/INST]<s>HaHa</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [
        chat["text"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ] == ["HaHa"]


def test_digests_match_input_rows_for_long_and_edge_case_conversations(spark):
    conversations = {
        None: [(0, "assistant", "</s>[INST] ok [/INST] <\\/s> 😀")],
        1: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(-300, 700)
        ],
        2: [
            (0, "user", None),
            (1, "assistant", "x"),
            (1, "assistant", "x"),
            (2, None, "y"),
            (None, "assistant", "z"),
        ],
        3: [(0, "user", "long " * PART_CHARS), (1, "assistant", "short")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    formatted = format_chats(
        events_from_messages(documents(spark, rows[::-1], MESSAGE_SCHEMA))
    )
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    assert (
        to_sorted_tuples(compute_chat_digests(formatted).drop("formatted_chars"))
        == expected
    )
    assert to_sorted_tuples(formatted.groupBy("conv_id").count()) == [
        (None, 1),
        (1, 4),
        (2, 2),
        (3, 2),
    ]


def test_empty_event_log_returns_no_conversations(spark):
    assert compute_chat_digests(
        format_chats(events_from_messages(documents(spark, [], MESSAGE_SCHEMA)))
    ).isEmpty()
