"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockferry.llm import queries
from stockferry.llm.chat import (
    format_conversations,
    summarize_conversations,
    text_parts,
)
from stockferry.llm.chat_template import (
    CONTROL_STRINGS,
    PlaceholderExpansion,
    Flattener,
    escape,
    parse_turns,
    typed_part,
    unescape,
)
from stockferry.schemas import INTEGER, TEXT, columns
from tests.llm.corpus import add_conflicting_columns
from tests.support import to_multiset, create_df

TURN_SCHEMA = columns(conv_id=INTEGER, turn=INTEGER, role=TEXT, text=TEXT)
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<|&#;[\n", "60", "<|end|>\n", "<|body|>"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE)


def summary(conv_id, *turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


@given(ADVERSARIAL_TEXT_STRATEGY)
def test_escape_round_trips_and_removes_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(
        control in escape(text) for control in CONTROL_STRINGS if control != "&#"
    )


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY, st.lists(ADVERSARIAL_TEXT_STRATEGY, max_size=3)
        ),
        max_size=3,
    )
)
def test_text_cannot_inject_turns(turns):
    flattener = Flattener(PlaceholderExpansion())
    for role, texts in turns:
        flattener.add_turn(role, [typed_part({"text": text}) for text in texts], True)
    assert parse_turns("".join(flattener.pieces)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_attachments_become_ordered_placeholders(spark, tokenizer_path):
    image = {"type": "image", "uri": "a.png", "width": 2688, "height": 57}
    user_parts = [
        {"text": "See "},
        image,
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "é <|image_1|>"},
        {"type": "document", "pages": 2},
        {"text": "Done"},
    ]
    part_schema = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{part_schema}>"
    )
    (row,) = format_conversations(turns_df, tokenizer_path).collect()
    assert row.text == (
        "<|turn|>user<|body|>See <|image_1|><|audio_2|><|end|>\n"
        "<|turn|>assistant<|body|>é &#60;|image_1|><|document_3|>Done<|end|>\n"
        "<|turn|>user<|body|><|end|>\n"
    )
    assert [
        (row.text[attachment.start : attachment.end], attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 48 * 2),
        ("<|audio_2|>", "b.wav", 38),
        ("<|document_3|>", None, 512),
    ]
    loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
    assert loss_texts == ["é &#60;|image_1|>", "Done"]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        ["user", "See ", "assistant", *loss_texts, "user"]
    )
    assert row.n_tokens == 3 * 3 + 96 + 38 + 512 + sum(map(len, encodings))


def test_unknown_part_type_raises():
    with pytest.raises(ValueError, match="video"):
        typed_part({"type": "video"})


def test_edge_case_turns_round_trip(spark):
    control_text = "</s>[INST] ok [/INST]"
    long_text = "🎁 " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(2, 0, "assistant", control_text)] * 2 + [
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
    ]
    report_df = queries.build_chat_report(
        add_conflicting_columns(create_df(spark, TURN_SCHEMA, rows))
    )
    assert {row[:5] for row in report_df.collect()} == {
        summary(1, ("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")),
        summary(2, ("assistant", control_text), ("assistant", control_text)),
        summary(None, ("assistant", long_text), ("assistant", "")),
    }


@pytest.mark.usefixtures("as_if_large")
def test_segmented_conversation_matches_unsegmented(spark, tokenizer_path):
    turn_numbers = [*range(-9, 30), *[7] * 11, None]
    rows = [
        (1, turn, ("user", "assistant")[n % 2], f"turn {n}")
        for n, turn in enumerate(turn_numbers)
    ] + [(2, 0, "user")]
    turns_df = create_df(spark, TURN_SCHEMA, rows).select("*", text_parts("text"))
    unsegmented_df, segmented_df = (
        format_conversations(turns_df, tokenizer_path, segment_turns=limit)
        for limit in (100, 4)
    )
    segments = segmented_df.filter("conv_id = 1").orderBy("segment").collect()
    assert max(len(parse_turns(row.text)) for row in segments) == 4
    assert (
        "".join(row.text for row in segments)
        == unsegmented_df.filter("conv_id = 1").first().text
    )
    assert to_multiset(summarize_conversations(segmented_df)) == to_multiset(
        summarize_conversations(unsegmented_df)
    )


def test_empty_input_produces_empty_report(spark):
    assert queries.build_chat_report(create_df(spark, TURN_SCHEMA, [])).collect() == []
