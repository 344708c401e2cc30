r"""Format conversations as training text with a loss mask, and parse them back into turns.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by inserting a
backslash between ``<`` and ``|``, even if they are already separated by backslashes. This prevents
control token injection, is reversed by removing one backslash, and leaves all other characters
unchanged. Roles are percent-encoded, which does not affect the standard role names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tallystar.llm.chat_layouts import Layout, normalize_turns
from tallystar.llm.expressions import let, extract_spans, prefix_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"

_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E([^\n]*+)\n(.*?)\Q{TURN_END}\E"


def format_chats(
    records: DataFrame,
    layouts: Mapping[str, Layout] | None = None,
    key: str = "conv_id",
) -> DataFrame:
    """Parse each JSON ``record`` with :func:`normalize_turns`, then call :func:`apply_template`."""
    return apply_template(normalize_turns(records, layouts, key))


def apply_template(conversations: DataFrame) -> DataFrame:
    """Replace the ``turns`` column with the ``formatted`` text and its ``loss_spans``.

    Each loss span covers exactly one assistant message, with ``start`` and ``end`` in code points.
    Empty ``turns`` produce an empty string, and null ``turns`` produce nulls. Requires no shuffle.
    """

    def encode_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        is_loss_role = (turn["role"] == LOSS_ROLE).alias("is_learned")
        return struct(
            header.alias("head"),
            escape_control_tokens(turn["text"]).alias("body"),
            is_loss_role,
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = struct((end - length(turn["body"])).alias("start"), end.alias("end"))
        return when(turn["is_learned"], span)

    def render(turns: Column) -> Column:
        blocks = transform(
            turns, lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
        )
        turn_ends = prefix_sums(transform(blocks, lambda block: length(block)))
        spans = array_compact(zip_with(turns, turn_ends, build_loss_span))
        return struct(
            array_join(blocks, "").alias("formatted"), spans.alias("loss_spans")
        )

    rendered = inline(array(let(transform("turns", encode_turn), render)))
    return (
        conversations.drop("formatted", "loss_spans")
        .select("*", rendered)
        .drop("turns")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""
    roles, bodies = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        bodies,
        lambda role, body: struct(
            url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(extract_spans(formatted, loss_spans), unescape)


def escape_control_tokens(text: Column) -> Column:
    """Escape ``text`` so that no part of it can be read as the start of a control token."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape_control_tokens`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")
