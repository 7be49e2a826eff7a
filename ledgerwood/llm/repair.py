"""Repair conversation structure with minimum-cost edits.

Spark sorts the rows and detects faults. ``edit_search`` receives only a role code and a fault code
per row, never the text. Long conversations are split into segments, which are searched in parallel
for every pair of entry and exit states. A tree reduction over those results resolves each segment's
boundary states, so the repair matches a single search over the whole conversation while the data
per task stays bounded.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_count,
    right,
    rpad,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerwood.llm import edit_search as search
from ledgerwood.llm.blocks import WHITESPACE_BYTES
from ledgerwood.llm.columns import text_or_empty
from ledgerwood.llm.staging import stage, stage_with_metrics
from ledgerwood.operators.folds import fold_groups
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.running import with_row_number

SEGMENT_ROWS = 32
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SORT_COLUMNS = ["turn", "role", "opening", "text_hash"]
_REPAIR_SCHEMA = (
    "struct<audit: string, cost: bigint, sources: array<int>, roles: array<string>>"
)
_REPAIR_PATHS_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: bigint, via: array<int>>>"
)


def _apply_memoized_udf(
    function: Callable, return_type: str, *arguments: Column | str
) -> Column:
    """Call ``function`` once for each distinct tuple of arguments in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(function), *(column.to_pylist() for column in columns)),
            arrow_type,
        )

    return apply_to_batch(*arguments)


def _chain_repair_paths(segment_paths: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_REPAIR_PATHS_SCHEMA))

    @arrow_udf(_REPAIR_PATHS_SCHEMA)
    def chain_paths(groups: pa.Array) -> pa.Array:
        paths = (
            [
                [search.RepairPath(**path) for path in segment]
                for segment in group.as_py()
            ]
            for group in groups
        )
        return pa.array(map(search.chain_ways, paths), arrow_type)

    return chain_paths(segment_paths)


def _collect_sorted_rows(is_duplicate: Column, in_segment: Column) -> Column:
    row = struct(*_SORT_COLUMNS, "text", is_duplicate.alias("repeats"))
    return sort_array(collect_list(when(in_segment, row))).alias("rows")


def _role_initial(role: Column) -> Column:
    return rpad(role, 1, "?")


def _with_role_and_fault_codes(segments: DataFrame) -> DataFrame:
    """Add the role codes (``initials``) and fault codes (``faults``) of each segment's ``rows``."""

    def classify_fault(row: Column, index: Column) -> Column:
        last_char = right(rtrim(row.text, lit(WHITESPACE_BYTES.decode())), lit(1))
        previous_rows = F.slice("rows", 1, index)
        is_duplicate = exists(
            previous_rows,
            lambda other: (other.role == row.role) & (other.text == row.text),
        )
        return (
            when(last_char == "", search.BLANK)
            .when(row.repeats | is_duplicate, search.DUPLICATE)
            .when(~last_char.isin(*".!?"), search.TRUNCATED)
            .otherwise(search.SOUND)
        )

    code_columns = {
        "initials": transform("rows.role", _role_initial),
        "faults": transform("rows", classify_fault),
    }
    return segments.withColumns(
        {name: array_join(codes, "") for name, codes in code_columns.items()}
    )


def _split_into_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into segments, with the preceding turn and role in ``before``."""
    content_hash = sha2(concat(sha2("role", 256), "text"), 256)
    # This id only breaks ties between otherwise identical rows, so its value does not matter.
    rows = stage(
        rows.withColumns({"said": content_hash, "copy": monotonically_increasing_id()})
    )
    positions = stage(
        with_row_number(rows.drop("text"), ["key"], [*_SORT_COLUMNS, "copy"], "place")
    )
    first_positions = positions.groupBy("key", "said").agg(
        F.min("place").alias("first")
    )
    positions = skew_join(positions, first_positions, ["key", "said"]).select(
        "copy", "place", "first"
    )
    # Replicate each segment's last row to the next segment.
    segment_id = expr(f"(place - 1) DIV {segment_rows}")
    target_segments = explode(
        sequence(segment_id, expr(f"least(place, count - 1) DIV {segment_rows}"))
    )
    in_segment = col("segment") == segment_id
    return (
        rows.join(positions, "copy")
        .withColumn("segment", target_segments)
        .groupBy("key", "segment")
        .agg(
            _collect_sorted_rows(col("place") > col("first"), in_segment),
            F.max(when(~in_segment, struct("turn", "role"))).alias("before"),
            bool_or(col("place") == col("count")).alias("is_last"),
        )
    )


def _resolve_boundary_states(segments: DataFrame, fan_in: int) -> DataFrame:
    """Find the optimal ``entry`` and ``exit`` state per ``segment`` from its paths in ``ways``."""
    sorted_paths = sort_array(collect_list(struct("segment", "ways")))["ways"].alias(
        "parts"
    )
    groups = segments.groupBy("key", expr(f"segment DIV {fan_in} AS group")).agg(
        sorted_paths
    )
    chained = groups.select(
        "key", col("group").alias("segment"), _chain_repair_paths("parts").alias("ways")
    )
    groups, (max_segment,) = stage_with_metrics(chained, F.max("segment"))
    if max_segment:
        groups = groups.join(
            _resolve_boundary_states(groups, fan_in), ["key", "segment"]
        )
    else:
        groups = groups.withColumns(
            {"entry": lit(search.START), "exit": lit(search.END_STATE)}
        )
    boundary_states = expr(
        "filter(ways, way -> way.entry = entry AND way.exit = exit)[0].via"
    )
    return (
        groups.select("key", "segment", boundary_states.alias("via"))
        .selectExpr("*", "posexplode(slice(via, 2, size(via))) AS (part, exit)")
        .selectExpr(
            "key", f"segment * {fan_in} + part AS segment", "via[part] AS entry", "exit"
        )
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    def build_turn(source_index: Column, role: Column) -> Column:
        row = get("rows", source_index)
        text = coalesce(row.text, lit(""))
        return struct(coalesce(role, row.role).alias("role"), text.alias("text"))

    def is_invalid_transition(_: Column, index: Column) -> Column:
        previous_role = coalesce(get("rows", index - 1).role, "before.role")
        transition = concat(
            _role_initial(previous_role), substr("initials", index + 1, lit(1))
        )
        return ~transition.isin(*search.VALID_ROLE_TRANSITIONS)

    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("before.turn")))
    )
    turn_range = try_subtract(array_max(turn_numbers), array_min(turn_numbers))
    fault_codes = {
        "blank": search.BLANK,
        "duplicate": search.DUPLICATE,
        "truncated": search.TRUNCATED,
    }
    counts = {
        "gaps": when(size(turn_numbers) == 0, 0).otherwise(
            turn_range - size(turn_numbers) + 1
        ),
        **{
            name: regexp_count("faults", lit(code))
            for name, code in fault_codes.items()
        },
        "illegal": size(F.filter("rows", is_invalid_transition)),
    }
    repair = _apply_memoized_udf(
        search.cheapest_repair, _REPAIR_SCHEMA, "initials", "faults", "entry", "exit"
    )
    # Wrap the UDF in explode so the search runs only once, even if callers filter on its results.
    return segments.withColumn("repair", explode(array(repair))).select(
        "key.conv_id",
        "segment",
        "is_whole",
        zip_with("repair.sources", "repair.roles", build_turn).alias("turns"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
        "repair.cost",
        "repair.audit",
    )


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Repair conversations so that roles alternate as a chat template requires.

    Expects the columns ``conv_id``, ``turn``, ``role`` and ``text``. In order of precedence, a row
    is flagged as ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated``
    (does not end in one of ``.!?``). The edit costs are Keep 0, Rerole (change the role) 2,
    Delete 3 and Insert (an empty turn) 2. Blank and duplicate rows must be deleted, and retaining a
    truncated row costs an extra 1. Roles are compared by their first letter.

    Returns one row per conversation with the repaired ``turns``, an ``audit`` string of edit
    initials, the total ``cost``, and counts of faults, ``gaps`` in the turn numbers and ``illegal``
    role transitions. A conversation with more than ``segment_rows`` rows is instead returned as one
    row per ``segment``, with ``is_whole`` set to false.

    A null role or text is treated as empty, and a null id as a regular conversation. Null turn
    numbers sort first. Ties are broken by role, text prefix and then text hash; repeated rows count
    as duplicates. Long texts are preserved in full. ``gaps`` is null if the range of turn numbers
    overflows 64 bits. Empty input gives empty output, and other columns are ignored.
    """
    if not 2 <= segment_rows <= 256:
        raise ValueError("a segment must have from 2 to 256 rows")
    rows = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).selectExpr("*", "left(text, 64) AS opening", "xxhash64(text) AS text_hash")
    long_convs = rows.groupBy("key").count().where(col("count") > segment_rows)
    long_convs, (n_long,) = stage_with_metrics(long_convs, F.count("*"))

    short_convs = skew_join(rows, long_convs, "key", "left_anti") if n_long else rows
    short_convs = _with_role_and_fault_codes(
        short_convs.groupBy("key").agg(_collect_sorted_rows(lit(False), lit(True)))
    )
    single_segment_columns = {
        "segment": lit(0).cast("long"),
        "is_whole": lit(True),
        "before": lit(None).cast("struct<turn: bigint, role: string>"),
        "entry": lit(search.START),
        "exit": lit(search.END_STATE),
    }
    repaired = _repair_segments(short_convs.withColumns(single_segment_columns))
    if not n_long:
        return repaired
    segments = _with_role_and_fault_codes(
        _split_into_segments(skew_join(rows, long_convs, "key"), segment_rows)
    )
    paths = _apply_memoized_udf(
        search.ways_through, _REPAIR_PATHS_SCHEMA, "initials", "faults", "is_last"
    )
    segments = stage(segments.withColumn("ways", paths))
    resolved_segments = segments.join(
        _resolve_boundary_states(segments, segment_rows), ["key", "segment"]
    )
    return repaired.unionByName(
        _repair_segments(resolved_segments.withColumn("is_whole", lit(False)))
    )


def _summarize_segments(segments: Iterator[tuple]) -> Iterator[dict]:
    totals = dict.fromkeys(COUNT_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        for name, total in totals.items():
            count = getattr(segment, name)
            fits_int64 = None not in (total, count) and total + count < 2**63
            totals[name] = total + count if fits_int64 else None
        audits.append(segment.audit)
        if segment.transcript:
            digest.update(separator + segment.transcript)
            separator = b"\n"
    yield {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, audit and a hash of its ``role:text`` lines.

    SHA-256 cannot be parallelized, so the segments of a long conversation stream through one task.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    rows = repaired.withColumn("transcript", array_join(lines, "\n").cast("binary"))
    digest = sha2("transcript", 256).alias("repaired_sha256")
    unsegmented = rows.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    segmented = rows.where("NOT is_whole").drop("turns", "is_whole")
    schema = unsegmented.schema.toNullable().toDDL()
    return unsegmented.unionByName(
        fold_groups(segmented, "conv_id", ["segment"], _summarize_segments, schema)
    )
