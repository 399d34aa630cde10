"""Detect secrets in text, link the parts of multipart credentials, and redact them.

Three base detectors are reliable enough to report matches on their own. The others produce weak
candidates, such as a username, server address or short password. A weak candidate is reported only
if a complementary part appears nearby in the same paragraph: an identifier or endpoint needs a
secret, and a secret needs either of those. Uses only built-in Spark SQL functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.frames import row_key, materialize, sanitize_text
from tillhouse.operators.joins import broadcast_if_small, enable_skew_split

# Maximum distance in characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class Detector(NamedTuple):
    """A regex rule that reports captured values of at least ``min_length`` characters.

    ``pattern`` must end with its only capture group. Base and secret detectors, one of which must
    match for a text to have any finding, also define ``clue``: a much cheaper prefilter pattern
    that occurs in every match.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    base: bool = False
    clue: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START_PATTERN = r"(?<![A-Za-z0-9])"
_VALUE_PATTERN = r"""([^\s"',;]+)"""
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/]"
_SEPARATOR = "[:=]"
_LONG_RUN = f"{_KEY_CHAR_PATTERN}{{32}}"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        base=True,
        clue=_SEPARATOR,
    ),
    Detector("access", "identifier", r"(AKIA[A-Z0-9]{12,})", base=True, clue="AKIA"),
    Detector("hex", "secret", r"([0-9a-f]{32,})", base=True, clue=_LONG_RUN),
    Detector(
        "secret",
        "secret",
        r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|private|secret)[_-]?key)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=4,
        clue=_SEPARATOR,
    ),
    # A standalone 40-character mixed-case base64 key.
    Detector(
        "secret",
        "secret",
        rf"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{40}}(?![A-Za-z0-9+/=]))"
        rf"(?=[^A-Z]{{0,39}}[A-Z])(?=[^a-z]{{0,39}}[a-z])({_KEY_CHAR_PATTERN}{{40}})",
        clue=_LONG_RUN,
    ),
    # The next two detectors match the password and the user in scheme://user:password@host.
    Detector("secret", "secret", r"://[^\s/:@]++:([^\s/@]++)(?=@)", clue=_SEPARATOR),
    Detector("identifier", "identifier", r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    Detector(
        "identifier",
        "identifier",
        rf"{_NAME_START_PATTERN}(?i:user(?:[_-]?(?:name|id))?|uid|login"
        rf"|(?:account|app|client|key|tenant)[_-]?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=2,
    ),
    Detector(
        "identifier",
        "identifier",
        rf"{_NAME_START_PATTERN}(ASIA[A-Z0-9]{{16}})(?![A-Za-z0-9])",
    ),
    # An email address, which many services use as the username.
    Detector(
        "identifier", "identifier", r"(?<![\w.+:/-])([\w.+-]++@[\w-]++(?:\.[\w-]++)++)"
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"://(?:[^\s/@]++@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?)",
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"{_NAME_START_PATTERN}(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}"
        r"(?![A-Za-z+]++://)([A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?)",
        min_length=2,
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"(?<![\d.])(\d{1,3}(?:\.\d{1,3}){3}(?::\d{2,5})?)(?!\.?\d)",
    ),
    Detector("blank_line", "scope_end", r"(\n[\x20\t\r]*+\n)"),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)


def with_secrets(
    docs_df: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Add a ``secrets`` array of the spans found in ``text``, ordered by start and then detector.

    Each span has a ``kind`` and zero-based ``start`` and exclusive ``end`` offsets in code points.
    ``base`` marks findings that need no complementary part, and ``linked`` marks those that have
    one within ``max_distance`` characters. For an assignment, the span covers the value, while
    ``match_start`` is the start of the full match, including the name. Matches from the same
    detector never overlap, but matches from different detectors may.

    Null or empty text has no secrets. Rows with duplicate or null IDs are scanned independently and
    all returned. Other columns are preserved, but an existing ``secrets`` column is replaced.
    """
    findings_df = _detect_secrets(docs_df, max_distance)
    span = struct("kind", "start", "end", "base", "linked", "match_start")
    sorted_spans = array_sort(
        collect_list(struct("start", "detector", span.alias("span")))
    )
    spans_df = findings_df.groupBy("key").agg(sorted_spans["span"].alias("spans"))
    joined_df = _join_aggregated_spans(
        docs_df.drop("secrets"), spans_df, findings_df.count()
    )
    return joined_df.select("row.*", coalesce("spans", array()).alias("secrets"))


def redact_secrets(
    docs_df: DataFrame,
    placeholder: str = PLACEHOLDER,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each span reported by ``with_secrets`` with ``placeholder``, merging overlaps.

    All rows and columns are preserved. Rows without secrets, including those with null text, are
    unchanged. For redacted rows, ``n_chars`` is updated to the new length if the column exists.
    """
    findings_df = _detect_secrets(docs_df, max_distance)
    span_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(
        expr("reached IS NULL OR reached < start"),
        expr("struct(coalesce(reached, 0) AS start, start AS end)"),
    )
    gaps_df = (
        findings_df.withColumn("reached", prev_max_end)
        .groupBy("key")
        .agg(array_sort(collect_list(gap)).alias("gaps"), F.max("end").alias("tail"))
    )
    text = sanitize_text("row.text")

    def join_gaps(characters: Column) -> Column:
        segments = transform(
            "gaps", lambda x: F.slice(characters, x.start + 1, x.end - x.start)
        )
        return array_join(transform(segments, lambda x: array_join(x, "")), placeholder)

    # Split once and slice the array, since each substring call would rescan from the start.
    head = transform(array(split(text, "")), join_gaps)[0]
    redacted = concat(head, lit(placeholder), substr(text, col("tail") + 1))
    updated_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs_df.columns:
        length = F.length("redacted").cast(docs_df.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        _join_aggregated_spans(docs_df, gaps_df, findings_df.count())
        .withColumn("redacted", when(isnotnull("tail"), redacted))
        .select(
            when(isnull("redacted"), col("row")).otherwise(updated_row).alias("row")
        )
        .select("row.*")
    )


def _join_aggregated_spans(
    docs_df: DataFrame, spans_df: DataFrame, num_spans: int
) -> DataFrame:
    """Left join each document, wrapped in a ``row`` struct, to the aggregated spans of its text."""
    keyed_df = docs_df.select(row_key("text").alias("key"), struct("*").alias("row"))
    return keyed_df.join(
        broadcast_if_small(enable_skew_split(spans_df, ["key"]), num_spans),
        "key",
        "left",
    )


def _detect_secrets(docs_df: DataFrame, max_distance: int) -> DataFrame:
    """Return all base candidates, plus weak candidates linked to a complementary part."""
    candidates_df = materialize(_find_candidate_spans(docs_df))
    flagged_df = candidates_df.join(
        _linked(candidates_df, max_distance), ["key", "detector", "start"], "left"
    )
    return materialize(flagged_df.fillna(False, "linked").filter("base OR linked"))


def _find_candidate_spans(docs_df: DataFrame) -> DataFrame:
    """Return detector spans and their paragraph scope for each distinct, prefiltered text."""
    texts_df = docs_df.select(
        row_key("text").alias("key"), sanitize_text("text")
    ).filter(_may_contain_secret())
    detector_matches = posexplode(array(*map(_extract_match_offsets, DETECTORS))).alias(
        "detector", "matches"
    )
    matches_df = (
        texts_df.select("key", detector_matches)
        .select("key", "detector", posexplode("matches").alias("number", "match"))
        .distinct()
        .repartition("key")
    )
    end = F.sum("match.advance").over(
        Window.partitionBy("key", "detector").orderBy("number")
    )
    detector_cols = {
        name: lit([getattr(detector, name) for detector in DETECTORS])[col("detector")]
        for name in ("kind", "role", "min_length", "base")
    }
    spans_df = (
        matches_df.withColumns({"end": end.cast("int"), **detector_cols})
        .withColumn("start", expr("end - match.length"))
        .withColumn("match_start", expr("end - match.whole_length"))
        .filter("match.length >= min_length")
    )
    span_window = Window.partitionBy("key").orderBy("start", "end", "detector")
    bounds = struct("start", "end")
    return (
        spans_df.withColumn(
            "scope", count_if(col("role") == "scope_end").over(span_window)
        )
        .withColumn("seen", lag(bounds).over(span_window).eqNullSafe(bounds))
        .filter("role != 'scope_end' AND (base OR NOT seen)")
        .select(
            "key",
            "scope",
            "detector",
            "kind",
            "role",
            "base",
            "start",
            "end",
            "match_start",
        )
    )


def _may_contain_secret() -> Column:
    """Check whether any base or secret detector matches. The prefilters reject most texts."""
    text, has_match = col("text"), lit(False)
    for prefilter in dict.fromkeys(
        detector.clue for detector in DETECTORS if detector.clue
    ):
        patterns = "|".join(
            detector.pattern for detector in DETECTORS if detector.clue == prefilter
        )
        has_match |= text.rlike(prefilter) & text.rlike(patterns)
    return has_match


def _extract_match_offsets(detector: Detector) -> Column:
    """Return each match's end relative to the previous end, full length and captured length."""
    pattern = lit(detector.pattern)
    parts = arrays_zip(
        split("text", detector.pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, 1).alias("value"),
    )
    return transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part: struct(
            (F.length(part.before) + F.length(part.whole)).alias("advance"),
            F.length(part.whole).alias("whole_length"),
            F.length(part.value).alias("length"),
        ),
    )


def _linked(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Return candidates with a complementary part within ``max_distance`` in the same scope.

    The range join uses bins of ``max_distance`` characters. Each bin holds a bounded number of
    spans, so runtime is linear in text length even for a credential dump.
    """
    bin_size = max(max_distance, 1)

    def explode_bins(margin: int, side_expr: str) -> DataFrame:
        bins = f"sequence(greatest(start - {margin}, 0) DIV {bin_size}, (end + {margin}) DIV {bin_size})"
        return candidates_df.selectExpr(
            "*", f"{side_expr} AS side", f"explode({bins}) AS bin"
        )

    partners_df = explode_bins(0, "role != 'secret'").selectExpr(
        "key", "scope", "side", "bin", "start AS partner_start", "end AS partner_end"
    )
    return (
        explode_bins(max_distance, "role = 'secret'")
        .join(partners_df, ["key", "scope", "side", "bin"])
        .filter(
            f"greatest(partner_start - end, start - partner_end) BETWEEN 0 AND {max_distance}"
        )
        .select("key", "detector", "start", lit(True).alias("linked"))
        .distinct()
    )
