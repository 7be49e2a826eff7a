"""Time-versioned blocklists and allowlists, applied to each capture as of its fetch time.

Domains change owners and entries are removed, so the current list can misclassify an old crawl.
Each list is a changelog of timestamped entries. A pattern is a domain, which also matches its
subdomains, with an optional path prefix of whole segments: ``example.org/forum`` matches
``https://www.example.org/forum/1?page=2``. A pattern with a query string matches only that exact
path with those parameters, in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_reflect,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from ledgerwood.llm.columns import pack_columns, unpack_columns
from ledgerwood.llm.staging import stage, stage_result
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.running import highest, lowest, with_running_aggregates

# Ordered from least to most strict; the strictest action wins ties.
ACTIONS = ["remove", "allow", "block"]

# An optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a changelog into half-open intervals during which a list blocks or allows a pattern.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``listed_at`` and optionally
    ``expires_at``. An entry is valid from ``valid_from`` until ``valid_to``, when it expires or is
    superseded by the next entry for its list and pattern; ``valid_to`` is null if open-ended.
    Timestamp ties are broken by strictest action, then latest expiry. Entries without a host,
    date or known action are ignored.
    """
    if "expires_at" not in entries.columns:
        entries = entries.withColumn("expires_at", when(lit(False), col("listed_at")))
    labels = _parse_host_labels(col("pattern"))
    segments = _parse_path_segments(col("pattern"))
    precedence = struct(
        _action_precedence("action"), isnull("expires_at"), "expires_at", "action"
    )
    normalized_pattern = concat(
        _pattern(labels, segments), _normalize_query(col("pattern"))
    )
    changes = stage(
        entries.filter(col("action").isin(ACTIONS) & isnotnull("listed_at"))
        .withColumn("pattern", when(size(labels) > 0, normalized_pattern))
        .filter("pattern IS NOT NULL")
        .groupBy("list_name", "pattern", col("listed_at").alias("valid_from"))
        .agg(F.max(precedence).alias("entry"))
        .select(
            "list_name", "pattern", "entry.action", "valid_from", "entry.expires_at"
        )
    )
    aggregates = {"superseded_at": lowest("valid_from")}
    with_next_change = with_running_aggregates(
        changes,
        ["list_name", "pattern"],
        ["valid_from"],
        aggregates,
        backward=True,
        inclusive=False,
    )
    return (
        with_next_change.withColumn("valid_to", least("superseded_at", "expires_at"))
        .filter("action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
        .select("list_name", "pattern", "action", "valid_from", "valid_to")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best matching ``entry`` to captures with ``url`` and ``fetched_at``.

    Entries active at fetch time are ranked by longest domain, then longest path, then presence of
    a query string; a block wins ties between lists. Matching ignores the scheme, user, port and
    fragment, and normalizes host case, internationalized domain names, percent-encoding and dot
    segments. All rows are preserved, regardless of URL length. A row with no matching entry, no
    host or no fetch time gets a null entry and is not blocked.
    """
    packed = pack_columns(captures, capture=struct("url", "fetched_at"))
    matches = stage_result(
        lambda: _resolve_matching_entries(packed.select("capture"), entries)
    )
    joined = skew_join(packed, matches, "capture", "left")
    return unpack_columns(
        joined, blocked=col("entry.action").eqNullSafe("block"), entry=col("entry")
    )


def _parse_host_labels(url: Column) -> Column:
    """Split the host into DNS labels, normalized to lowercase ASCII (IDNA)."""

    def to_ascii(label: Column) -> Column:
        encoded = try_reflect(lit("java.net.IDN"), lit("toASCII"), label)
        return lower(coalesce(when(label.rlike(r"\P{ASCII}"), encoded), label))

    host = _percent_decode(regexp_extract(url, _URL_PATTERN, 1))
    return transform(array_remove(split(host, "[.。．｡]"), ""), to_ascii)


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _normalize_percent_encoding(text: Column) -> Column:
    """Return the canonical percent-encoding of a path segment or query parameter."""
    return url_encode(_percent_decode(text))


def _parse_path_segments(url: Column, max_segments: int = 2**31 - 1) -> Column:
    """Return the first ``max_segments`` path segments after resolving ``.`` and ``..``."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        depth = greatest(acc.depth + when(segment == "..", -1).otherwise(1), lit(0))
        resolved = F.slice(
            array_append(acc.kept, segment), 1, least(depth, lit(max_segments))
        )
        return struct(depth.alias("depth"), resolved.alias("kept"))

    segments = transform(
        split(regexp_extract(url, _URL_PATTERN, 2), "/"), _normalize_percent_encoding
    )
    filtered_segments = F.filter(segments, lambda segment: ~segment.isin("", "."))
    initial = expr("struct(0 AS depth, CAST(array() AS ARRAY<STRING>) AS kept)")
    return aggregate(filtered_segments, initial, resolve_segment, lambda acc: acc.kept)


def _normalize_query(url: Column) -> Column:
    """Return ``?`` followed by the sorted query parameters, or an empty string if there are none."""
    parameters = array_remove(
        split(regexp_extract(url, r"^[^?#]*\?([^#\s]*)", 1), "&"), ""
    )
    normalized = transform(
        parameters,
        lambda param: array_join(
            transform(split(param, "=", 2), _normalize_percent_encoding), "="
        ),
    )
    query = concat(lit("?"), array_join(sort_array(normalized), "&"))
    return when(size(parameters) > 0, query).otherwise("")


def _pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_precedence(action_col: str) -> Column:
    return array_position(lit(ACTIONS), col(action_col))


def _resolve_matching_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    intervals = stage(build_validity_intervals(entries))
    host = regexp_extract("pattern", "[^/?]*", 0)
    depths = regexp_count(host, lit(r"\.")) + 1, regexp_count("pattern", lit("/"))
    max_labels, max_segments = intervals.agg(*map(F.max, depths)).first()
    candidates = _expand_candidate_patterns(
        captures, max_labels or 1, max_segments or 0
    )
    listed_patterns = intervals.select("list_name", "pattern").distinct()
    active_matches = _asof_join(
        stage(skew_join(candidates, listed_patterns, "pattern")), intervals
    )
    has_query = col("pattern").contains("?")
    precedence = struct(*depths, has_query, _action_precedence("entry.action"), "entry")
    return active_matches.groupBy("capture").agg(
        F.max(precedence)["entry"].alias("entry")
    )


def _expand_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each distinct capture into all patterns that match it, up to the longest listed."""
    url = col("capture.url")
    n_labels = sequence(lit(1), least(size("labels"), lit(max_labels)))
    n_segments = sequence(lit(0), least(size("segments"), lit(max_segments)))
    domain = F.slice("labels", -col("n_labels"), "n_labels")
    prefix = _pattern(domain, F.slice("segments", 1, "n_segments"))
    query_suffix = when(
        col("n_segments") == size("segments"), _normalize_query(url)
    ).otherwise("")
    return (
        captures.filter("capture.fetched_at IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "labels": _parse_host_labels(url),
                "segments": _parse_path_segments(url, max_segments + 1),
            }
        )
        .filter(size("labels") > 0)
        .withColumn("n_labels", explode(n_labels))
        .withColumn("n_segments", explode(n_segments))
        .withColumn("query", explode(array_distinct(array(lit(""), query_suffix))))
        .select("capture", concat(prefix, "query").alias("pattern"))
    )


def _asof_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return candidates fetched within an interval of their list and pattern, added as ``entry``.

    Both inputs are sorted into one timeline, which avoids joining a capture to every interval of
    its pattern. The timeline of a skewed pattern is split into slices.
    """
    keys = ["list_name", "pattern"]
    versioned_entry = struct("valid_from", struct("*").alias("entry"))
    starts = intervals.select(
        *keys, col("valid_from").alias("at"), versioned_entry.alias("last")
    )
    # Interval starts have a null ``tie``, so they sort before captures with the same timestamp.
    fetches = candidates.withColumns(
        {"at": col("capture.fetched_at"), "tie": xxhash64("capture")}
    )
    timeline = with_running_aggregates(
        union_all([fetches, starts]), keys, ["at", "tie"], {"last": highest("last")}
    )
    return timeline.withColumn("entry", col("last.entry")).filter(
        "tie IS NOT NULL AND entry IS NOT NULL AND coalesce(at < entry.valid_to, true)"
    )
