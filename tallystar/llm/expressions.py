"""Column expressions that avoid quadratic cost on long arrays and strings."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even inside a higher-order function."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda x, i: coalesce(x + get(acc, i - stride), x))

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), floor(log2(greatest(size(values), lit(1)))))
        strides = transform(powers, lambda power: F.pow(2, power).cast("int"))
        return aggregate(strides, values, add_shifted)

    return let(numbers, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract each ``[start, end)`` span from ``text``, using zero-based code point offsets.

    Slices a fixed-width encoding, because ``substring`` on a string would rescan the text from the
    beginning for every span.
    """

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the span itself.
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: slice_span(utf32, s)),
    )
