"""Detect and redact secrets in text, including multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* patterns are
reported wherever they match. *Weak* patterns are prone to false positives, so they are reported
only near a complementary part in the same scope. A scope is a paragraph or a ``[section]``.

Everything here is built-in Spark SQL; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from epimart.llm.frames import Lookup, document_key, pack_rows, materialize_compacted

MAX_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """Detects one kind of credential part by leftmost non-overlapping matches of a Java regex.

    The part is capture group ``value_group``, which must be non-empty and end the match. Values
    shorter than ``min_length`` are dropped. ``needs`` is an optional prefilter: texts containing
    none of these substrings skip the regex, so every match must contain at least one of them.
    """

    kind: str
    role: str
    is_strong: bool
    pattern: str
    value_group: int = 0
    min_length: int = 0
    needs: tuple[str, ...] = ("",)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = ":", "="
_KEYWORD = "password|passwd|secret|token|api_?key"
_VALUE = "[A-Za-z0-9+/_.=-]"
_KEY = "[A-Za-z0-9+/_-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]{2,5})?"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        f"(?i)({_KEYWORD}){_ASSIGNMENT}({_VALUE}+)",
        2,
        6,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, True, "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        False,
        f"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNMENT}([A-Za-z0-9_.@-]+)",
        value_group=1,
        needs=_ASSIGNMENT_OPERATORS,
    ),
    # A value assigned to a less specific keyword, or too short for the strong detector.
    Detector(
        "passcode",
        SECRET,
        False,
        f"(?i)(?:(?:pwd|pass(?:phrase)?|access_?key){_ASSIGNMENT}|(?:{_KEYWORD}){_ASSIGNMENT}(?!{_VALUE}{{6}}))"
        f"({_VALUE}+)",
        value_group=1,
        needs=_ASSIGNMENT_OPERATORS,
    ),
    # URL userinfo ("name:password"). The URL's host serves as the complementary part.
    Detector(
        "url_login", SECRET, False, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", needs=("://",)
    ),
    # A long token with an uppercase letter, a lowercase letter and a digit, outside any URL.
    Detector(
        "random_key",
        SECRET,
        False,
        f"(?<![^\\s\"',;(])(?={_KEY}{{32}})"
        f"(?={_KEY}*?[A-Z])(?={_KEY}*?[a-z])(?={_KEY}*?[0-9]){_KEY}++={{0,2}}",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        False,
        rf"(?i)(?:://(?:[^\s/@]++@)?|(?:host|server|endpoint){_ASSIGNMENT})({_HOST})(?!://)",
        value_group=1,
        needs=_ASSIGNMENT_OPERATORS,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_BREAK = Detector(
    "scope", "scope", False, r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\]\r?\n)"
)


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_DISTANCE,
    whole_matches: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, sorted by start, then detector order.

    Each span has the ``kind`` of the detected value and its ``start`` and ``end``, as zero-based,
    end-exclusive code point offsets. ``is_linked`` is true if it is within ``max_distance``
    characters of a complementary part in the same scope: secrets complement identifiers and
    endpoints. Null texts and texts without findings get an empty array.

    For kinds in ``whole_matches``, the span covers the full match, including a prefix like
    ``token =``.
    """
    start = when(col("kind").isin(*whole_matches), col("match_start"))
    parts = _find_reportable_parts(documents, detectors, max_distance)
    findings = _collect_spans(parts.withColumn("start", start.otherwise(col("start"))))
    spans = transform(
        coalesce("spans", array()), lambda span: span.dropFields("detector")
    )
    document_keys = documents.select(document_key().alias("document"))
    return document_keys.join(findings, "document", "left").select(
        "document.doc_id", spans.alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Return all rows, replacing the spans that ``find_secrets`` reports with the placeholder.

    Overlapping or adjacent spans are merged. Null texts and texts without findings are unchanged.
    """
    parts = _find_reportable_parts(documents, detectors, max_distance)
    span_window = Window.partitionBy("document").orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(
        coalesce(prev_max_end, lit(0)).alias("start"), col("start").alias("end")
    )
    gaps = parts.withColumn(
        "gap", when(prev_max_end.isNull() | (prev_max_end < col("start")), gap)
    )
    redactions = gaps.groupBy("document").agg(
        sort_array(collect_list("gap")).alias("gaps"), F.max("end").alias("last_end")
    )

    text = col("row.text")
    gap_texts = transform(
        "gaps", lambda g: substring(text, g.start + 1, g.end - g.start)
    )
    suffix = substr(text, col("last_end") + 1)
    redacted = coalesce(array_join(array_append(gap_texts, suffix), placeholder), text)
    packed_rows = pack_rows(documents, document_key().alias("document"))
    joined = Lookup(redactions, ["document"], weight=size("gaps")).join(
        packed_rows, "left"
    )
    return joined.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Extract each match's length, value length and end offset from the previous match's end."""
    values = regexp_extract_all("text", lit(detector.pattern), detector.value_group)
    segments = arrays_zip(
        split("text", detector.pattern).alias("before"),
        regexp_extract_all("text", lit(detector.pattern), 0).alias("match"),
        values.alias("value"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment.match.isNotNull()),
        lambda segment, match_no: struct(
            lit(detector_index).alias("detector"),
            match_no.alias("match_no"),
            (length(segment.before) + length(segment.match)).alias("advance"),
            length(segment.match).alias("match_length"),
            length(segment.value).alias("length"),
            (length(segment.value) >= detector.min_length).alias("is_valid"),
        ),
    )
    # Most texts have no match, so check first to run the regex on them at most once.
    text = col("text")
    has_match = reduce(or_, map(text.contains, detector.needs)) & text.rlike(
        detector.pattern
    )
    return when(has_match, matches).otherwise(array())


def _detect_parts(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match in each distinct document, with its offsets and scope index."""
    detector_matches = flatten(
        array(*(_extract_matches(d, index) for index, d in enumerate(detectors)))
    )
    scope_breaks = when(size("own") > 1, _extract_matches(_SCOPE_BREAK, -1)).otherwise(
        array()
    )
    matches = (
        documents.select(
            document_key().alias("document"), "text", detector_matches.alias("own")
        )
        .select("document", inline(concat("own", scope_breaks)))
        .distinct()
        .repartition("document")
    )
    detector_window = Window.partitionBy("document", "detector").orderBy("match_no")
    end = F.sum("advance").over(detector_window).cast("int")
    with_offsets = matches.withColumns(
        {"end": end, "start": end - col("length")}
    ).where("is_valid")
    scope = count_if(col("detector") < 0).over(
        Window.partitionBy("document").orderBy("start")
    )

    def get_detector_attribute(name: str) -> Column:
        return lit([getattr(d, name) for d in detectors])[col("detector")].alias(name)

    with_scope = with_offsets.withColumn("scope", scope).where("detector >= 0")
    attributes = map(get_detector_attribute, ("kind", "role", "is_strong"))
    match_start = (col("end") - col("match_length")).alias("match_start")
    return with_scope.select(
        "document", "scope", match_start, "start", "end", "detector", *attributes
    )


def _find_reportable_parts(
    documents: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    """Return strong parts, plus weak parts that an interval join links to a complementary part.

    Offsets are binned so that any two in a bin are within ``max_distance``, which lets each bin be
    aggregated to its minimum start and maximum end. A part then joins to at most one row per bin,
    regardless of match density.
    """
    parts = materialize_compacted(
        _detect_parts(documents, detectors), "credential_parts"
    )
    is_secret = col("role") == SECRET
    search_range = col("start") - max_distance, col("end") + max_distance

    def explode_bins(start: Column, end: Column) -> Column:
        width = max_distance + 1
        return explode(sequence(floor(start / width), floor(end / width))).alias("bin")

    join_keys = ["document", "scope", "for_secret", "bin"]
    bin_bounds = (
        parts.select(
            "*",
            (~is_secret).alias("for_secret"),
            explode_bins(col("start"), col("end")),
        )
        .groupBy(join_keys)
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    is_in_range = (col("last_end") >= search_range[0]) & (
        col("first_start") <= search_range[1]
    )
    return (
        parts.select("*", is_secret.alias("for_secret"), explode_bins(*search_range))
        .join(bin_bounds, join_keys, "left")
        .groupBy(parts.columns)
        .agg((count_if(is_in_range) > 0).alias("is_linked"))
        .where("is_strong OR is_linked")
    )


def _collect_spans(parts: DataFrame) -> DataFrame:
    span = struct("start", "detector", "end", "kind", "is_linked")
    return parts.groupBy("document").agg(sort_array(collect_list(span)).alias("spans"))
