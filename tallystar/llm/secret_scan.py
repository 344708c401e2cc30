"""Finding secrets in texts, and linking the parts of credentials, with built-in functions only.

Some strings are secrets by their form. Many others are not worth reporting alone: a user name, a
host, or forty random characters. Such *weak* candidates are reported only where a complementary
part lies in the same paragraph and within reach, as an interval join finds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallystar.llm.expressions import let, extract_spans, prefix_sums
from tallystar.llm.tables import select_keyed_texts, row_key, checkpoint_step

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# The most code points that may lie between two linked parts.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """The leftmost, non-overlapping matches of ``pattern``, less those that fail ``check``."""

    kind: str
    role: str | None
    pattern: str
    check: str | None = None
    is_weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""

# At one position, spans are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[a-z0-9+/_.=-]++",
        check=rf"^\w++{_ASSIGNMENT_PATTERN}+.{{6}}",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}+"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}+"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|account|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{3,}}+",
        is_weak=True,
    ),
    Detector(
        "phrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|key|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+""",
        is_weak=True,
    ),
    Detector(
        "random",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}+=*+",
        check=r"^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?=\D*+\d)",
        is_weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"(?i)(?:(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://"
        rf"""|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})[^\s"'<>,;]{{3,}}+""",
        is_weak=True,
    ),
)

_PARAGRAPH_BREAK = Detector("break", None, r"\n[\t\r\x20]*+\n")


def scan_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """``doc_id``, ``row_key`` and the ``spans`` found in each row, by start and then by kind.

    A span has ``start`` and ``end`` in code points, the end excluded, its ``kind``, and
    ``is_weak`` if only a link got it reported. A weak secret needs an identifier or an endpoint,
    and those need a secret. Parts that overlap are not linked, and a weak candidate that lies
    inside a strong one adds nothing.

    A null or empty text has no spans. Repeated rows and null ids are scanned like any other.
    """
    found = select_keyed_texts(documents).select(
        "row_key", _find_candidates(col("text")).alias("parts")
    )
    return _resolve_spans(checkpoint_step(found, "credential-parts"), reach)


def redact_secrets(
    documents: DataFrame, mark: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """The documents, with all their columns, and ``mark`` in place of each run of found spans.

    Only documents with a candidate are shuffled. All others come out as they went in.
    """
    rows = documents.select(
        row_key(documents).alias("row_key"), struct("*").alias("row")
    )
    text = make_valid_utf8(col("row.text"))
    found = checkpoint_step(
        rows.withColumn("parts", let(text, _find_candidates)), "credential-parts"
    )
    suspects = found.filter("size(parts) > 0")
    gaps = checkpoint_step(
        _compute_span_gaps(_resolve_spans(suspects, reach)), "unredacted"
    )

    tail = struct(col("tail_start").alias("start"), length(text).alias("end"))
    redacted = array_join(extract_spans(text, array_append("gaps", tail)), mark)
    row = col("row").withField("text", coalesce(redacted, "row.text")).alias("row")
    untouched = found.filter("size(parts) = 0").select("row")
    return untouched.union(suspects.join(gaps, "row_key", "left").select(row)).select(
        "row.*"
    )


def _resolve_spans(found: DataFrame, reach: int) -> DataFrame:
    """Each row's strong parts, and those weak ones that are linked."""
    linked = _find_linked_candidates(_assign_paragraphs(found), reach).groupBy(
        "row_key"
    )
    linked = linked.agg(collect_list("part").alias("linked"))
    strong = F.filter("parts", lambda part: ~part["is_weak"] & part["role"].isNotNull())
    reported = sort_array(concat(strong, coalesce("linked", array())))
    fields = ("start", "end", "kind", "is_weak")
    spans = transform(
        reported, lambda part: struct(*(part[one].alias(one) for one in fields))
    )
    return found.join(linked, "row_key", "left").select(
        "row_key.doc_id", "row_key", spans.alias("spans")
    )


def _find_candidates(text: Column) -> Column:
    """All candidates in a text and, if some are weak and so need a scope, its paragraph breaks."""
    candidates = concat(
        *(_find_matches(text, one, rank) for rank, one in enumerate(DETECTORS))
    )

    def with_breaks(found: Column) -> Column:
        breaks = _find_matches(text, _PARAGRAPH_BREAK, len(DETECTORS))
        return when(_has_weak_candidate(found), concat(found, breaks)).otherwise(found)

    return let(candidates, with_breaks)


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """A detector's matches. Their positions are the running length of what lies up to them."""

    def locate(matches: Column) -> Column:
        before = F.slice(split(text, detector.pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(before, matches, lambda a, b: length(a) + length(b))
        )
        return when(size(matches) > 0, zip_with(matches, ends, describe)).otherwise(
            array()
        )

    def describe(match: Column, end: Column) -> Column:
        part = struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(detector.kind).alias("kind"),
            lit(detector.role).cast("string").alias("role"),
            lit(detector.is_weak).alias("is_weak"),
        )
        return (
            part if detector.check is None else when(match.rlike(detector.check), part)
        )

    return array_compact(
        let(regexp_extract_all(text, lit(detector.pattern), 0), locate)
    )


def _has_weak_candidate(parts: Column) -> Column:
    return exists(parts, lambda part: part["is_weak"])


def _assign_paragraphs(found: DataFrame) -> DataFrame:
    """One row per candidate of the texts that have a weak one, with its paragraph's number."""
    parts = found.filter(_has_weak_candidate(col("parts"))).selectExpr(
        "row_key", "explode(parts) AS part"
    )
    is_break = col("part.role").isNull()
    so_far = Window.partitionBy("row_key").orderBy("part.start")
    return (
        parts.distinct()
        .withColumn("scope", count_if(is_break).over(so_far))
        .filter(~is_break)
    )


def _find_linked_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complement within reach, and lie inside no strong part.

    Intervals are cut into stretches of ``reach`` code points and joined on those, so a part meets
    only its few neighbours however many parts its text has.
    """

    def stretches(margin: int) -> Column:
        first = col("part.start") - margin
        last = col("part.end") + margin
        return explode(sequence(floor(first / reach), floor(last / reach)))

    weak = parts.filter("part.is_weak").withColumn("stretch", stretches(0))
    nearby = parts.withColumn("stretch", stretches(reach)).withColumnRenamed(
        "part", "other"
    )
    complements = f"""
        (part.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(other.start - part.end, part.start - other.end) BETWEEN 0 AND {reach}"""
    contains = (
        "NOT other.is_weak AND other.start <= part.start AND part.end <= other.end"
    )
    neighbours = weak.join(nearby, ["row_key", "scope", "stretch"]).groupBy(
        "row_key", "part"
    )
    judged = neighbours.agg(
        expr(f"any({complements}) AND NOT any({contains}) AS is_linked")
    )
    return judged.filter("is_linked")


def _compute_span_gaps(scanned: DataFrame) -> DataFrame:
    """For each text with spans, the ``gaps`` before each run of them, and the end of the last."""
    spans = scanned.select("row_key", inline("spans")).distinct()
    in_order = Window.partitionBy("row_key").orderBy("start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.max("end").over(earlier))
    gap = "named_struct('start', coalesce(covered, 0), 'end', start)"
    return spans.groupBy("row_key").agg(
        expr(f"sort_array(collect_list(IF(start <= covered, NULL, {gap}))) AS gaps"),
        F.max("end").alias("tail_start"),
    )
