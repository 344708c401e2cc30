"""Tests for secret detection, linking and redaction. All credentials are fake."""

from __future__ import annotations

import random

from tallystar.llm.secret_scan import MAX_LINK_DISTANCE, redact_secrets, scan_secrets
from tests.comparing import get_physical_plan
from tests.llm.brute_force import find_standalone_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_TOKEN = "MadeUp0" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2


def test_standalone_secrets_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abcde",
        "Z",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_HEX_TOKEN[:23],
        "secret: ",
        "token=",
        "\n\n",
        "user=",
        "é",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts = dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "token:token:abcdefg",
                f"😀 {FAKE_ACCESS_KEY} " * 20_000,
            ]
        )
    )
    scanned_df = scan_secrets(create_documents_df(spark, texts))
    actual = {
        doc_id: [
            (span.kind, span.start, span.end) for span in spans if not span.is_weak
        ]
        for doc_id, (spans,) in collect_by_id(scanned_df, "spans").items()
    }
    assert actual == {
        doc_id: find_standalone_secrets(text) for doc_id, text in texts.items()
    }
    assert not any(
        node in get_physical_plan(scanned_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        FAKE_TOKEN: [],
        "user=ada at https://db.example.test": [],
        f"{FAKE_TOKEN} and pwd=hunt!": [],
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}\n{FAKE_TOKEN}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_TOKEN}": ["access"],
        FAKE_ACCESS_KEY + " " * MAX_LINK_DISTANCE + FAKE_TOKEN: ["access", "random"],
        FAKE_TOKEN + " " * MAX_LINK_DISTANCE + FAKE_ACCESS_KEY: ["random", "access"],
        FAKE_ACCESS_KEY + " " * (MAX_LINK_DISTANCE + 1) + FAKE_TOKEN: ["access"],
        "host=db.example.test user=ada pwd=hunt!": ["endpoint", "account", "phrase"],
        f"login: ada token={FAKE_TOKEN}": ["account", "assign"],
        f"https://example.test/{FAKE_TOKEN}": [],
        f"see https://example.test {FAKE_HEX_TOKEN}": ["endpoint", "hex"],
    }
    spans = collect_by_id(
        scan_secrets(create_documents_df(spark, enumerate(expected))), "spans"
    )
    kinds = {
        text: [span.kind for span in spans[doc_id][0]]
        for doc_id, text in enumerate(expected)
    }
    assert kinds == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        f'😀 token = "{FAKE_HEX_TOKEN}" é {FAKE_ACCESS_KEY}\ufeffend': '😀 #" é #\ufeffend',
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": "# #",
        f"{FAKE_HEX_TOKEN}{FAKE_ACCESS_KEY}": "#",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_secrets(
        create_documents_df(spark, enumerate(expected)), mark="#"
    )
    assert collect_by_id(redacted_df, "text") == {
        doc_id: (text,) for doc_id, text in enumerate(expected.values())
    }
