"""Tests for chat normalisation and templating. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest

from rxgradient.llm.chat_layouts import TURNS_TYPE, Turn, normalise_turns, group_turns
from rxgradient.llm.chat_template import (
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from rxgradient.llm.queries import compute_chat_digests
from tests.llm import corpus
from tests.support import make_df

SAMPLE_CONVERSATION = [("user", "hi"), ("assistant", "yo")]


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def convert_records(spark, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = corpus.with_conflicting_columns(
        make_df(spark, "id INT, record STRING", enumerate(texts))
    )
    rows_by_id = corpus.collect_by_key(normalise_turns(df, **options), "id")
    return [rows_by_id[i] for i in range(len(records))]


def round_trip(spark, chats, template=ChatTemplate()):
    df = corpus.with_conflicting_columns(
        make_df(spark, f"id INT, turns {TURNS_TYPE}", enumerate(chats))
    )
    parsed_columns = {"parsed": parse_turns(template), "trained": extract_loss_text()}
    return corpus.collect_by_key(
        format_chats(df, template).withColumns(parsed_columns), "id"
    )


def test_all_layouts_normalise_to_same_turns(spark):
    parts = [{"type": "text", "text": "y"}, {"type": "image"}, {"text": "o"}]
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": "hi"},
                {"role": "assistant", "content": parts},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        "instruction": {"instruction": "hi", "input": "", "output": "yo"},
        "prompt": {
            "completion": "yo",
            "prompt": "hi",
            "messages": None,
            "meta": {"prompt": [1]},
        },
        "question": {"question": "hi", "answer": {"text": "yo"}},
    }
    results = convert_records(spark, list(records.values()))
    assert [row["layout"] for row in results] == list(records)
    assert all(
        to_role_text_pairs(row["turns"]) == SAMPLE_CONVERSATION for row in results
    )


def test_fingerprints_depend_on_field_paths_and_unknown_records_are_kept(spark):
    same_layout = [
        {"prompt": "a", "response": "b"},
        {"response": 1, "x": 2, "prompt": "c"},
    ]
    unknown = [
        None,
        "",
        "{cut",
        "[1]",
        {},
        {"text": "a"},
        {"prompt": "a", "question": "b"},
    ]
    first, second, *rest = convert_records(spark, same_layout + unknown)
    assert first["fingerprint"] == second["fingerprint"] != rest[-1]["fingerprint"]
    assert [(row["layout"], row["turns"]) for row in rest] == [(None, None)] * len(
        unknown
    )


def test_handles_structs_custom_layouts_and_missing_values(spark):
    layouts = {
        "ticket": [
            Turn("system", ["desk"]),
            Turn("user", ["mail.subject", "mail.body"]),
        ]
    }
    df = spark.sql(
        "SELECT struct(struct('Help' AS subject, 'Now' AS body) AS mail) AS ticket"
    )
    ticket = normalise_turns(df, "ticket", layouts).first()
    assert to_role_text_pairs(ticket.turns) == [("user", "Help\n\nNow")]
    (row,) = convert_records(
        spark, [{"system": "be kind", "messages": [{"role": "user"}, None]}]
    )
    assert to_role_text_pairs(row["turns"]) == [
        ("system", "be kind"),
        ("user", ""),
        ("", ""),
    ]


def test_groups_turns_into_ordered_parts_with_ties_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [rows[0], (1, 2, "user", "c"), (None, 7, "user", "alone")]
    df = make_df(spark, "conv_id INT, turn INT, role STRING, text STRING", rows)
    parts = group_turns(corpus.with_conflicting_columns(df), 2).orderBy(
        "conv_id", "part"
    )
    assert [
        (row.conv_id, row.whole, to_role_text_pairs(row.turns))
        for row in parts.collect()
    ] == [
        (None, True, [("user", "alone")]),
        (1, False, [("", ""), ("user", "a"), ("user", "b")]),
        (1, False, [("user", "c")]),
        (1, False, [("user", "z")] * 2),
    ]
    assert format_chats(group_turns(df.limit(0))).isEmpty()


def test_split_conversation_has_same_digests_as_unsplit(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"<|{i}é") for i in range(-3, 20)]
    df = make_df(spark, "conv_id INT, turn INT, role STRING, text STRING", rows)
    record_sql = "to_json(struct(transform(turns, t -> struct(t.role, t.text AS content)) AS messages))"
    records = group_turns(df, 4).selectExpr("*", f"{record_sql} AS record")
    (digests,) = compute_chat_digests(records).collect()

    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(text for *_, role, text in rows if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert digests == (
        1,
        23,
        hashes[0],
        len(loss_text),
        hashes[1],
        len(transcript) + 23 * 23,
    )


def test_arbitrary_text_round_trips_and_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        *"<|\\\nn>é\U0001f600\ufeff",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def random_chat(num_turns):
        return [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(num_turns)
        ]

    chats = [random_chat(i % 6) for i in range(400)]
    chats.append([("assistant", "é" * 100), ("user", "x")] * 3000)
    for chat_id, row in round_trip(spark, chats).items():
        assistant_texts = [text for role, text in chats[chat_id] if role == "assistant"]
        span_texts = [
            row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        assert to_role_text_pairs(row["parsed"]) == chats[chat_id]
        assert row["formatted"].count("<|") == 2 * len(chats[chat_id])
        assert [text.replace("<\\", "<") for text in span_texts] == assistant_texts
        assert row["trained"] == "".join(assistant_texts)


def test_custom_template_and_null_turns(spark):
    template = ChatTemplate("<|turn|>", "<|end|>", train_on_end=True)
    rows = round_trip(spark, [[(None, None), *SAMPLE_CONVERSATION[1:]], None], template)
    assert rows[0]["formatted"] == "<|turn|>\n<|end|>\n<|turn|>assistant\nyo<|end|>\n"
    assert rows[0]["trained"] == "yo<|end|>"
    assert rows[1]["formatted"] is rows[1]["loss_spans"] is None
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate("[INST]", "[/INST]")
