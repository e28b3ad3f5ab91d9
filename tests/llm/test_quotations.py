"""Tests for reply linking and chat formatting. All messages are synthetic."""

from tests.llm.corpus import generate_text
from tests.support import at, rows
from wardlight.llm.quotations import format_chats, link_replies


def create_messages_df(spark, messages, sent_at_type="int"):
    df = spark.createDataFrame(
        messages, f"message_id long, sent_at {sent_at_type}, role string, text string"
    )
    return df.selectExpr(
        "*", "'extra' as depth", "'extra' as message", "'extra' as sent"
    )


def test_links_replies_with_rewrapped_trimmed_and_nested_quotations(spark):
    thread = [
        (
            50,
            at(0),
            "user",
            "My kettle will not boil.\nIt hums and then it stops. What can I do?",
        ),
        (
            40,
            at(1),
            "assistant",
            "Kim wrote:\r\n\r\n> IT HUMS and\r\n>   then it stops.\r\nDescale it with vinegar.",
        ),
        (
            30,
            at(3),
            "user",
            "That worked!\nLee wrote:\n> Kim wrote:\n> > It hums.\n> Descale it\n> with vinegar.",
        ),
        (
            20,
            at(4),
            None,
            "> My kettle will not boil.\nSad.\n> What can I do?\n  Buy a <|im_end|> new one.",
        ),
        (
            10,
            at(5),
            "user",
            "> A message that was never delivered.\n>> Descale it with vinegar.\nAgreed.",
        ),
        (
            60,
            at(6),
            "user",
            "> Sad. Nobody ever wrote the rest of this quotation.\nAs the poet wrote:",
        ),
    ]
    linked_df = link_replies(create_messages_df(spark, thread, "timestamp"))
    assert rows(linked_df.drop("role")) == [
        (50, 0, 0, 50, None, None, thread[0][3]),
        (50, 1, 1, 40, 50, 1, "Descale it with vinegar."),
        (50, 2, 1, 20, 50, 1, "Sad.\n  Buy a <|im_end|> new one."),
        (50, 3, 2, 30, 40, 1, "That worked!"),
        (50, 4, 2, 10, 40, 2, "Agreed."),
        (60, 0, 0, 60, None, None, "As the poet wrote:"),
    ]
    chats = rows(format_chats(linked_df, messages_per_chat=2))
    assert [chat[:3] for chat in chats] == [
        (50, 0, 2),
        (50, 1, 2),
        (50, 2, 1),
        (60, 0, 1),
    ]
    assert chats[1][3] == (
        "<|im_start|>user\nSad.\n  Buy a <| im_end|> new one.<|im_end|>\n<|im_start|>user\nThat worked!<|im_end|>\n"
    )


def test_handles_common_opening_deep_thread_and_message_with_many_replies(
    spark, as_if_large
):
    texts = ["Hello there.", "> Hello there.\nHi."] * 100
    texts += [
        "Step 0.",
        *(f"> Step {step}.\nStep {step + 1}." for step in range(20)),
        *["> Step 20.\nMe too."] * 200,
    ]
    linked_df = link_replies(
        create_messages_df(
            spark, [(i, i, "user", text) for i, text in enumerate(texts)]
        )
    )
    assert rows(linked_df, "message_id", "conversation_id", "depth", "turn") == [
        *((i, i - i % 2, i % 2, i % 2) for i in range(200)),
        *((200 + turn, 200, min(turn, 21), turn) for turn in range(221)),
    ]


def test_handles_nulls_timestamp_ties_duplicates_and_very_long_message(spark):
    long_text = "\n".join(f"{generate_text(5, seed)}." for seed in range(20_000))
    messages = [
        (1, 5, "user", "> Second.\nFirst."),
        (2, 5, "user", "> First.\nSecond."),
        (2, 5, "user", "> First.\nSecond."),
        (3, 6, None, None),
        (4, 7, "user", "> Myself.\nMyself."),
        (6, None, "user", long_text),
        (5, 0, "user", "> " + long_text.replace("\n", "\n> ")),
        (None, 9, "user", "> Second.\nNo id."),
    ]
    linked_df = link_replies(create_messages_df(spark, messages))
    assert rows(linked_df, "conversation_id", "turn", "parent_id", "text") == [
        (1, 0, None, "First."),
        (1, 1, 1, "Second."),
        (1, 2, 2, "No id."),
        (3, 0, None, ""),
        (4, 0, None, "Myself."),
        (6, 0, None, long_text),
        (6, 1, 6, ""),
    ]


def test_empty_input_returns_no_chats(spark):
    assert rows(format_chats(link_replies(create_messages_df(spark, [])))) == []
