"""Tests for chat record normalization and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from tallystar.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    normalize_turns,
    extract_field_paths,
)
from tallystar.llm.chat_template import (
    TURN_START,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tallystar.session import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_id

EXCHANGE = [("user", "q"), ("assistant", "a")]


def create_records_df(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return create_local_df(spark, enumerate(texts), "conv_id BIGINT, record STRING")


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_field_paths_include_nested_objects_and_arrays(spark):
    record = {
        "b": [{"c": 1.5}, {"d": {"e": None}}],
        "a": "x",
        "f": [[]],
        "odd: <name>": 1,
    }
    [[paths]] = (
        create_records_df(spark, [record])
        .select(extract_field_paths(parse_json("record")))
        .collect()
    )
    assert paths == ["a", "b[].c", "b[].d.e", "f[][]", "`odd: <name>`"]


def test_fingerprint_selects_the_layout(spark):
    speakers = [{"from": "human", "value": "q"}, {"value": "a", "from": "gpt"}]
    dialog = [
        {"author": {"role": role}, "body": {"text": text}} for role, text in EXCHANGE
    ]
    with_context = [("user", "q\n\nc"), ("assistant", "7")]
    cases = [
        (messages(EXCHANGE), "messages", EXCHANGE),
        (messages(EXCHANGE) | {"meta": {"prompt": 1}}, "messages", EXCHANGE),
        (
            messages([(None, None)]) | {"system": "s"},
            "messages",
            [("system", "s"), ("", "")],
        ),
        (messages([]), "messages", []),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        ({"dialog": {"turns": dialog}}, "dialog", EXCHANGE),
        ({"completion": "a", "prompt": "q", "system": None}, "prompt", EXCHANGE),
        ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXCHANGE),
        ({"question": "q", "context": "c", "answer": 7}, "question", with_context),
        *(
            (record, None, None)
            for record in ({"prompt": "q"}, {}, "[1]", "3", "{broken", "", None)
        ),
    ]
    normalized_df = normalize_turns(
        create_records_df(spark, [record for record, _, _ in cases])
    )
    actual = collect_by_id(normalized_df, "layout", "turns", "fingerprint")
    assert [actual[i][:2] for i in range(len(cases))] == [case[1:] for case in cases]
    assert actual[0][2] == actual[1][2] != actual[2][2]


def test_supports_declarative_custom_layouts(spark):
    layout = (Turn("user", "pair.in"), Turn("assistant", "pair.out"))
    normalized_df = normalize_turns(
        create_records_df(spark, [{"pair": {"in": "q", "out": "a"}}]), {"pair": layout}
    )
    assert normalized_df.first().turns == EXCHANGE
    with pytest.raises(ValueError, match="share the fields"):
        normalize_turns(normalized_df, LAYOUTS | {"twin": LAYOUTS["prompt"]})


def test_template_round_trips_and_prevents_turn_injection(spark):
    rng = random.Random(9)
    fragments = [
        *"<|\\>\n\r$1😀\ufeff ",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
    ]
    roles = ["user", "assistant", "assistant", "", "tool\n<|im_end|> 100%+"]

    def generate_conversation(n_turns: int) -> list[tuple[str, str]]:
        texts = (
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(n_turns)
        )
        return [(rng.choice(roles), text) for text in texts]

    conversations = [
        *(generate_conversation(i % 7) for i in range(200)),
        generate_conversation(20_000),
    ]
    formatted_df = format_chats(
        create_records_df(spark, map(messages, conversations))
    ).withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "learned": extract_loss_texts(col("formatted"), col("loss_spans")),
        }
    )
    assert not any(
        node in get_physical_plan(formatted_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    actual = collect_by_id(formatted_df, "formatted", "turns", "learned")
    for i, turns in enumerate(conversations):
        loss_texts = [text for role, text in turns if role == "assistant"]
        assert (actual[i][0].count(TURN_START), *actual[i][1:]) == (
            len(turns),
            turns,
            loss_texts,
        )
