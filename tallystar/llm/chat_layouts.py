"""Turning chat records of many JSON layouts into canonical turns, with built-in functions only.

A record's *fingerprint* is the hash of its nested field paths, such as ``messages[].role``. It
selects the *layout*, a declaration of where that kind of record keeps its turns. Supporting
another kind of record takes one more declaration and no code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    element_at,
    left,
    length,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role: the fields at ``path`` and ``addition``, a blank line between.

    The addition may be missing or empty. An ``optional`` turn is left out if its field is null.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def path_sets(self) -> list[set[str]]:
        """The sets of fields that a record with this turn can have."""
        full = [{self.path, self.addition}] if self.addition else []
        return [{self.path}, *full, *([set()] if self.optional else [])]

    def read(self, record: Column) -> Column:
        """The turn, as an array of one or none."""
        text = _get_variant_string(record, self.path)
        added = (
            [nullif(_get_variant_string(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        turns = array(_turn_struct(lit(self.role), concat_ws("\n\n", text, *added)))
        return F.filter(turns, lambda _: text.isNotNull()) if self.optional else turns


@dataclass(frozen=True)
class Messages:
    """One turn for each object of the array at ``path``. ``roles`` renames its speakers."""

    path: str
    role_path: str
    text_path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def path_sets(self) -> list[set[str]]:
        """The fields of the objects, or just the array if it is empty."""
        element = f"{self.path}[]"
        return [
            {f"{element}.{self.role_path}", f"{element}.{self.text_path}"},
            {element},
        ]

    def read(self, record: Column) -> Column:
        """The turns, in the order of the array."""

        def turn(message: Column) -> Column:
            role = _get_variant_string(message, self.role_path)
            renamed = coalesce(_map_lookup(self.roles, role), role)
            return _turn_struct(renamed, _get_variant_string(message, self.text_path))

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), turn
        )


Layout = Sequence[Turn | Messages]

_SYSTEM = Turn("system", "system", optional=True)

LAYOUTS: dict[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "dialog": (Messages("dialog.turns", "author.role", "body.text"),),
    "prompt": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ),
    "question": (
        _SYSTEM,
        Turn("user", "question", "context"),
        Turn("assistant", "answer"),
    ),
}

# In a type such as OBJECT<a: ARRAY<STRING>>: a field's name, an opening, a closing or a leaf.
_TYPE_TOKEN_PATTERN = r"(?:`(?:[^`]++|``)*+`|\w++): |\w++<|>|\w++(?:\([\d,]*+\))?"


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] | None = None,
    key: str = "conv_id",
) -> DataFrame:
    """``key``, ``fingerprint``, ``layout`` and ``turns`` for each JSON text in column ``record``.

    ``turns`` is an array of ``role`` and ``text``, which are empty where the record has null.
    Fields that no layout mentions do not affect the fingerprint. A record that is null, is not
    JSON or fits no layout keeps its row, with a null layout and null turns. Keys may be null or
    repeat. There is no shuffle.
    """
    layouts = LAYOUTS if layouts is None else layouts
    layout_by_paths = _index_layouts_by_paths(layouts)
    mentioned = lit(sorted(set().union(*layout_by_paths)))
    paths = array_sort(array_intersect(extract_field_paths(col("value")), mentioned))
    names = {_fingerprint(paths): name for paths, name in layout_by_paths.items()}
    turns = [
        when(col("layout") == name, concat(*(one.read(col("value")) for one in layout)))
        for name, layout in layouts.items()
    ]
    return (
        records.select(key, try_parse_json("record").alias("value"))
        .withColumn("fingerprint", md5(array_join(paths, "\n")))
        .withColumn("layout", _map_lookup(names, col("fingerprint")))
        .select(key, "fingerprint", "layout", coalesce(*turns).alias("turns"))
    )


def collect_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns`` of each conversation in a table of ``turn``, ``role`` and ``text``.

    Turns ascend, null ones last, and ties go by role and then text. A null role or text is empty,
    a repeated row is a further turn, and the rows with a null key are one conversation. Like a
    document, a conversation becomes a single value.
    """
    turn = _turn_struct(col("role"), col("text")).alias("content")
    placed = struct(col("turn").isNull(), col("turn"), turn)
    return rows.groupBy(key).agg(
        sort_array(collect_list(placed))["content"].alias("turns")
    )


def extract_field_paths(value: Column) -> Column:
    """The paths to the leaves of a variant, as in ``a.b[].c``, read off its type."""

    def walk(state: Column, token: Column) -> Column:
        outer = state["outer"]
        path = state["path"]
        paths = state["paths"]
        inside = concat(path, when(token == "ARRAY<", "[]").otherwise("."))
        named = concat(element_at(outer, -1), left(token, length(token) - 2))
        return (
            when(token.endswith(": "), _parser_state(outer, named, paths))
            .when(
                token.endswith("<"),
                _parser_state(array_append(outer, inside), inside, paths),
            )
            .when(
                token == ">",
                _parser_state(F.slice(outer, 1, size(outer) - 1), path, paths),
            )
            .otherwise(
                _parser_state(outer, path, array_append(paths, substr(path, lit(2))))
            )
        )

    nothing = array().cast("array<string>")
    tokens = regexp_extract_all(schema_of_variant(value), lit(_TYPE_TOKEN_PATTERN), 0)
    return aggregate(tokens, _parser_state(nothing, lit(""), nothing), walk)["paths"]


def _parser_state(outer: Column, path: Column, paths: Column) -> Column:
    """The paths of the open objects and arrays, the current path, and the leaves found so far."""
    return struct(outer.alias("outer"), path.alias("path"), paths.alias("paths"))


def _index_layouts_by_paths(layouts: Mapping[str, Layout]) -> dict[frozenset[str], str]:
    names: dict[frozenset[str], str] = {}
    for name, layout in layouts.items():
        for paths in _iter_path_sets(layout):
            if names.setdefault(paths, name) != name:
                raise ValueError(
                    f"layouts {names[paths]} and {name} share the fields {set(paths)}"
                )
    return names


def _iter_path_sets(layout: Layout) -> Iterator[frozenset[str]]:
    for choice in product(*(part.path_sets() for part in layout)):
        yield frozenset().union(*choice)


def _fingerprint(paths: frozenset[str]) -> str:
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def _map_lookup(table: Mapping[str, str], key: Column) -> Column:
    entries = create_map(*map(lit, chain.from_iterable(table.items())))
    return try_element_at(entries.cast("map<string, string>"), key)


def _get_variant_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _turn_struct(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )
