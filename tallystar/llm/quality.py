"""Quality filtering by rules that are learned from labelled documents and can be read by people.

The statistics and the rules are built-in expressions, so judging a corpus is one pass without a
shuffle and without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallystar.llm.decision_list import Rule, first_matching_rule, learn_rules
from tallystar.llm.expressions import let
from tallystar.llm.tables import sample_labelled, select_doc_texts

# What fails whatever was learned: too short, or mostly repetition.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# What the learned rules can set thresholds on.
STATISTICS = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by its counts, the :data:`STATISTICS` and ``base_failed``.

    Words lie between ASCII white space, and only lines with a word count. ``n_dup_lines`` equal an
    earlier line. ``n_repeat_words`` lie in a run of three words that the text has more than once.
    """
    text = col("text")

    def counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
        return let(lines, lambda found: _text_counts(text, words, found))

    words = regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    # As a generator's output the counts are computed once, whatever filters are put on them.
    counted = texts.select("*", inline(array(let(words, counts)))).drop("text")
    ratios = (f"{ratio} AS {name}" for name, ratio in STATISTICS.items())
    return counted.selectExpr("*", *ratios, f"{BASE_RULE} AS base_failed")


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
) -> list[Rule]:
    """Learn rules for rejection from ``labels``: ``doc_id``, and 0 for poor or 1 for good.

    The statistics of at most ``max_examples`` labelled documents are collected. Those that fail
    the base rule are left out, since no learned rule will judge their like. Without both poor and
    good examples there are no rules.
    """
    sample = compute_text_statistics(
        sample_labelled(documents, labels, label_column, max_examples)
    )
    shuffled = xxhash64("doc_id", "label")
    rows = sorted(
        sample.filter("NOT base_failed")
        .select(shuffled, "label", *STATISTICS)
        .collect()
    )
    statistics = {name: np.array([row[name] for row in rows]) for name in STATISTICS}
    return learn_rules(
        statistics, np.array([row.label == 0 for row in rows], dtype=bool)
    )


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each row's ``doc_id`` and statistics, ``kept``, and the rule that it is ``rejected_by``.

    A document is kept unless the base rule or one of ``rules`` holds. A null or empty text has
    counts of 0 and fails the base rule. Repeated rows and null ids are judged like any other.
    """
    rejected_by = when(col("base_failed"), BASE_RULE).otherwise(
        first_matching_rule(rules)
    )
    judged = compute_text_statistics(select_doc_texts(documents)).withColumn(
        "rejected_by", rejected_by
    )
    return judged.withColumn("kept", col("rejected_by").isNull())


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sort the runs of three words to bring equal ones together, and count what those cover."""

    def run(word: Column, start: Column) -> Column:
        spelled = concat_ws(" ", word, words[start + 1], words[start + 2])
        return struct(spelled.alias("words"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["words"] for step in (-1, 1))
            return (one["words"] == before) | (one["words"] == after)

        starts = F.filter(ordered, has_twin)["start"]
        positions = flatten(transform(starts, lambda at: array(at, at + 1, at + 2)))
        return size(array_distinct(positions))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(sort_array(transform(first_words, run)), covered)
