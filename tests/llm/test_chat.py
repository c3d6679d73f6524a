"""Test message reconstruction against a Python replay, and that rendering round-trips exactly."""

import random

import pytest
from pyspark.sql.functions import col

from carryrisk.llm import chat
from tests.llm.support import is_jvm_only_plan, with_conflicting_columns
from tests.support import make_df, to_dicts, to_sorted_tuples

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"
MESSAGE_COLUMNS = ("conv_id", "turn", "message_id", "role", "text")


def test_reconstructs_and_renders_conversation(spark):
    # Synthetic conversation.
    event_log = [
        (7, 1, 0, 6, "delta", None, "ur."),
        (7, 0, 0, 3, "edit", None, "2+2?"),
        (7, 1, 0, 1, "message", "assistant", ""),
        (7, 1, 0, 2, "delta", None, "Five."),
        (7, 0, 0, 0, "message", "user", "2+3?"),
        (7, 1, 0, 4, "regenerate", None, None),
        *[(7, 1, 0, 5, "delta", None, "Fo")] * 2,
    ]
    messages = chat.reconstruct_messages(make_df(spark, EVENTS_SCHEMA, event_log))
    rendered = chat.render_messages(messages)
    expected_text = (
        "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\nFour.<|im_end|>\n"
    )
    assert is_jvm_only_plan(rendered)
    assert (
        rendered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert to_sorted_tuples(rendered) == [(7, 0, 2, expected_text, [(54, 59)])]
    [(start, end)] = (
        chat.render_messages(messages, learn_to_stop=True).first().loss_spans
    )
    assert expected_text[start:end] == "Four.<|im_end|>"


@pytest.mark.parametrize("stretch", [1024, chat.EVENTS_PER_CHUNK])
def test_reconstruction_of_long_shuffled_log_matches_replay(spark, stretch):
    rng = random.Random(2)
    event_log = []
    expected = {}
    for seq in range(6000):
        message_key = (
            (1, 0, 0) if seq % 3 else (rng.randrange(3), rng.randrange(600), 0)
        )
        kind = (
            rng.choice(chat.RESET_EVENT_TYPES)
            if seq < 3500 and rng.random() < 0.1
            else "delta"
        )
        event_log.append((*message_key, seq, kind, "user", f"{seq} "))
        expected[message_key] = (
            expected.get(message_key, "") if kind == "delta" else ""
        ) + f"{seq} "
    event_log = rng.sample(event_log * 2, 2 * len(event_log))
    messages = chat.reconstruct_messages(
        make_df(spark, EVENTS_SCHEMA, event_log).repartition(5),
        events_per_stretch=stretch,
    )
    assert to_sorted_tuples(messages.select(*MESSAGE_COLUMNS)) == sorted(
        (*message_key, "user", text) for message_key, text in expected.items()
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    # Synthetic turns that imitate control tokens.
    rng = random.Random(4)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "$1",
        "%",
        "+",
        " ",
        chat.TURN_START,
        chat.TURN_END,
    ]
    roles = ["assistant", "assistant", "user", "", f"x\n{chat.TURN_END} y+%"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 12)))
        for n in range(400)
    ]
    turns.append(("assistant", "<|" * 200_000))
    event_log = [(1, n, 0, 0, "message", *turn) for n, turn in enumerate(turns)]
    parts = to_dicts(
        chat.render_messages(
            chat.reconstruct_messages(
                make_df(spark, EVENTS_SCHEMA, event_log), turns_per_part=100
            )
        )
        .withColumn("turns", chat.parse_turns(col("text")))
        .withColumn("learned", chat.extract_loss_texts(col("text"), col("loss_spans")))
        .orderBy("part")
    )
    assert [part["text"].count("<|") for part in parts] == [200, 200, 200, 200, 2]
    assert [
        (turn["role"], turn["text"]) for part in parts for turn in part["turns"]
    ] == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [text for part in parts for text in part["learned"]] == assistant_texts


@pytest.mark.parametrize("stretch", [1, chat.EVENTS_PER_CHUNK])
def test_handles_edge_case_events_and_empty_input(spark, stretch):
    event_log = [
        *[(None, None, None, None, "message", None, None)] * 2,
        (1, 0, 0, 1, "delta", None, "c"),
        (1, 0, 0, 1, "delta", None, "b"),
        (1, 0, 0, 1, "edit", None, "a"),
        (1, 0, 0, None, "message", "user", "void"),
        (1, 0, 0, 2, "typing", None, "ignored"),
        (1, 0, 0, 3, None, None, "ignored"),
        (1, 0, 1, 0, "delta", "assistant", "same turn"),
    ]
    events = with_conflicting_columns(
        make_df(spark, EVENTS_SCHEMA, event_log), "part", "change", "count", "through"
    )
    messages = chat.reconstruct_messages(events, events_per_stretch=stretch)
    assert to_sorted_tuples(messages.select(*MESSAGE_COLUMNS)) == [
        (None, None, None, "", ""),
        (1, 0, 0, "user", "abc"),
        (1, 0, 1, "assistant", "same turn"),
    ]
    rendered = chat.render_messages(messages)
    assert to_sorted_tuples(rendered.select("conv_id", "n_turns")) == [
        (None, 1),
        (1, 2),
    ]
    assert (
        chat.render_messages(
            chat.reconstruct_messages(make_df(spark, EVENTS_SCHEMA, []))
        ).count()
        == 0
    )
