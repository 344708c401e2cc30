"""Tests for language identification: evidence weighting and accuracy on held-out documents."""

from __future__ import annotations

import random
from itertools import product

import pytest

from tallystar.llm.language import identify_languages, extract_page_evidence
from tallystar.llm.queries import read_table
from tallystar.llm.text_likelihood import TextModel, fit_text_model
from tallystar.session import create_local_df
from tests.llm.corpus import collect_by_id, generate_words

# Two synthetic languages and a word that is equally frequent in both.
TEXTS = {"aa": "kalo miku rano " * 5, "bb": "zuve thyg wesp " * 5}
SHARED = "ooo"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [(language, text + SHARED) for language, text in TEXTS.items()]
    rows += [(None, "x"), ("aa", None)]
    return fit_text_model(create_local_df(spark, rows, "lang STRING, text STRING"))


def predict_languages(spark, model, rows) -> list[tuple]:
    schema = "page_id BIGINT, text STRING, declared STRING, address STRING"
    evidence_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )
    predictions = collect_by_id(
        identify_languages(evidence_df, model), "language", "accepted", "confidence"
    )
    return [predictions[i] for i in range(len(rows))]


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    hosts = {f"a.{name}.xa": "aa" for name in ("one", "two", "three", "four", "five")}
    hosts |= dict.fromkeys(
        ["b.one.xa", "b.odd.co.xa", "b.six.xb", "b.nine.xb", "b.ten.xb"], "bb"
    )
    unambiguous_rows = [
        (TEXTS[language], language, f"https://{host}/p")
        for host, language in hosts.items()
    ] * 40
    cases = {
        (SHARED, "BB-x", None): ("bb", True),
        (SHARED, None, "HTTP://me@B.one.xa:80/"): ("bb", True),
        (SHARED, None, "new.odd.co.xa"): ("bb", True),
        (SHARED, None, "new.site.co.xa"): ("aa", True),
        (SHARED, None, "new.site.xb"): ("bb", True),
        (TEXTS["aa"], "bb", "b.ten.xb"): ("aa", True),
        ("это совсем другой язык " * 5, "aa", "a.one.xa"): ("und", False),
        ("12 + 34", "aa", "a.one.xa"): ("und", False),
        (None, None, None): ("und", False),
    }
    *predictions, ambiguous = predict_languages(
        spark, model, [*cases, *unambiguous_rows, (SHARED, None, "elsewhere.xc")]
    )
    assert {
        case: prediction[:2] for case, prediction in zip(cases, predictions)
    } == cases
    assert not ambiguous[1]


def test_declared_language_is_not_trusted_when_constant_across_pages(spark, model):
    same_declaration_rows = [(text, "aa", None) for text in TEXTS.values()] * 200
    [(_, accepted, confidence), *_] = predict_languages(
        spark, model, [(SHARED, "aa", None), *same_declaration_rows]
    )
    assert not accepted and confidence < 0.55


def test_identifies_hundreds_of_languages(spark):
    rng = random.Random(18)
    # The language codes and their texts are synthetic.
    codes = map("".join, product("abcdefghijklmno", repeat=2))
    texts = {code: " ".join(generate_words(rng, 30)) for code in codes}
    model = fit_text_model(
        create_local_df(spark, texts.items(), "lang STRING, text STRING")
    )
    predictions = predict_languages(
        spark, model, [(text, None, None) for text in texts.values()]
    )
    assert [prediction[:2] for prediction in predictions] == [
        (code, True) for code in texts
    ]


def test_extracts_text_and_declared_language_from_html(spark):
    html = """<HTML class=x LANG='de-AT'><script>if (a<b) "</p>"</script><nav>menu</nav>
        <!-- note --><p>one&amp;<b>two</b></p><style>never closed"""
    rows = [(1, "u", html), (2, None, None)]
    pages_df = create_local_df(spark, rows, "page_id INT, url STRING, html STRING")
    actual = collect_by_id(extract_page_evidence(pages_df), "text", "declared")
    assert (actual[1][0].split(), actual[1][1], actual[2]) == (
        ["one", "two"],
        "de-AT",
        (None, None),
    )


def test_identifies_held_out_documents_without_declared_language(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "documents")
    model = fit_text_model(documents_df.filter("doc_id % 2 = 0"))
    held_out_df = documents_df.filter("doc_id % 2 = 1")
    evidence_df = held_out_df.selectExpr(
        "doc_id", "text", "'' AS declared", "source AS address"
    )
    predictions_df = identify_languages(evidence_df, model, "doc_id").join(
        held_out_df, "doc_id"
    )
    assert (
        predictions_df.selectExpr("avg(INT(accepted AND language = lang))").first()[0]
        > 0.98
    )
