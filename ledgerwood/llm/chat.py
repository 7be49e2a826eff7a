"""Format conversations of text, images, audio and documents as training text with a loss mask."""

from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    isnull,
    left,
    length,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwood.llm.chat_template import (
    PLACEHOLDERS,
    TURN_END,
    TURN_START,
    AttachmentTokenRates,
    TurnWriter,
    parse_turns,
    unescape,
)
from ledgerwood.llm.columns import SPANS_SCHEMA
from ledgerwood.llm.staging import stage
from ledgerwood.operators.running import with_running_aggregates, total

PART_FIELDS = {
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_SEGMENT_SCHEMA = (
    f"text string, loss_spans {SPANS_SCHEMA}, attachments"
    " array<struct<offset: long, type: string, uri: string, n_tokens: long, downscaled: boolean>>,"
    " attachment_tokens long"
)
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH, _CHARS_PER_BATCH = 1024, 4 << 20


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part: ``text``, or an ``image``, ``audio`` or ``document`` with a ``uri``.

    Sizes are optional: ``width`` and ``height`` in pixels, ``seconds`` of audio, and ``pages``.
    """
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no field {', '.join(sorted(unknown))}")
    values = (
        lit(fields.get(name)).cast(PART_FIELDS[name]).alias(name)
        for name in PART_FIELDS
    )
    return struct(lit(part_type).alias("type"), *values)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    rates: AttachmentTokenRates = AttachmentTokenRates(),
    trained_roles: Collection[str] = ("assistant",),
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and content.

    Content comes from the ``parts`` array if given, and otherwise from the ``text`` column.

    Returns ``conv_id``, ``segment``, ``text``, ``loss_spans`` covering the text of trained roles,
    ``attachments`` in placeholder order, and their total ``attachment_tokens``. Offsets are code
    points into the row's text. Each conversation produces one row unless it exceeds roughly
    ``segment_chars``, in which case it is flagged ``is_long`` and split at turn boundaries into
    rows with increasing ``segment``. Only long conversations are sorted to find split points; the
    rest are shuffled once.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are kept.
    Null roles, texts and parts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Images over the ``rates`` limit are ``downscaled``.
    """
    parts = array(part("text", text=col("text"))) if parts is None else parts
    role = coalesce(col("role").cast("string"), lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts"))
    sort_keys = {
        "unnumbered": isnull("turn"),
        "turn": col("turn"),
        "opening": left(concat_ws("\n", "role", "parts.text"), lit(100)),
        "content": xxhash64("role", to_json("parts")),
    }

    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(_size()).alias("size")
    )
    long_ids = stage(sizes.where(col("size") > segment_chars).select("long_id"))
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    short_turns = turns.join(long_ids, join_condition, "left_anti").withColumn(
        "segment", expr("0L")
    )
    long_turns = turns.join(long_ids, join_condition, "left_semi").withColumns(
        sort_keys
    )
    long_turns = with_running_aggregates(
        long_turns, ["conv_id"], list(sort_keys), {"end": total(_size())}
    )
    long_turns = long_turns.withColumn(
        "segment", floor((col("end") - _size()) / segment_chars)
    )

    def format_segments(segmented_turns: DataFrame, is_long: bool) -> DataFrame:
        keys = ["conv_id", "segment"]
        partitioned = segmented_turns.select(
            *keys, "turn", "role", "parts"
        ).repartition(*keys)
        format_fn = partial(_format_segment, rates, trained_roles)
        segments = _aggregate_sorted_groups(
            partitioned.sortWithinPartitions(*keys, *sort_keys.values()),
            keys,
            format_fn,
            _SEGMENT_SCHEMA,
        )
        return segments.withColumn("is_long", lit(is_long))

    return format_segments(short_turns, False).union(format_segments(long_turns, True))


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations into counts and checksums for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each newline-terminated role and
    text; ``loss_chars`` and ``loss_sha256`` for the unescaped text in the loss spans; and
    ``formatted_chars``. Hashing is order-dependent, so the segments of a long conversation are
    streamed in order through a single task. Other conversations need no shuffle.
    """

    def audit(df: DataFrame) -> DataFrame:
        return _aggregate_sorted_groups(
            df.select("conv_id", "text", "loss_spans"),
            ["conv_id"],
            _audit_segments,
            _AUDIT_SCHEMA,
        )

    long_conversations = formatted.where("is_long").repartition("conv_id")
    long_conversations = long_conversations.sortWithinPartitions("conv_id", "segment")
    return audit(formatted.where("NOT is_long")).union(audit(long_conversations))


def _size() -> Column:
    """Return an upper bound on a formatted turn's length in characters, excluding escapes."""
    template_chars = length("role").cast("long") + len(f"{TURN_START}\n{TURN_END}")
    max_placeholder_chars = max(map(len, PLACEHOLDERS.values()))

    def add_part_length(acc: Column, text: Column) -> Column:
        return acc + greatest(length(text), lit(max_placeholder_chars))

    return coalesce(
        aggregate("parts.text", template_chars, add_part_length), template_chars
    )


def _aggregate_sorted_groups(
    df: DataFrame,
    keys: list[str],
    agg_fn: Callable[[Iterable[dict]], dict],
    result_ddl: str,
) -> DataFrame:
    """Aggregate consecutive rows with equal keys into one. Groups are streamed, not buffered."""
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for key, group in groupby(rows, lambda row: {name: row[name] for name in keys}):
            buffer.append(key | agg_fn(group))
            buffered_chars += len(buffer[-1].get("text", ""))
            if len(buffer) == _ROWS_PER_BATCH or buffered_chars >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(aggregate_partition, schema)


def _format_segment(
    rates: AttachmentTokenRates, trained: Collection[str], turns: Iterable[dict]
) -> dict:
    texts = []
    loss_spans = []
    attachments = []
    offset = 0
    for turn in turns:
        writer = TurnWriter(turn["role"], turn["role"] in trained, rates, start=offset)
        for content_part in filter(None, turn["parts"] or ()):
            writer.visit(content_part)
        formatted_turn = writer.finish()
        texts.append(formatted_turn["text"])
        loss_spans += formatted_turn["loss_spans"]
        attachments += formatted_turn["attachments"]
        offset += len(formatted_turn["text"])
    return {
        "text": "".join(texts),
        "loss_spans": loss_spans,
        "attachments": attachments,
        "attachment_tokens": sum(map(itemgetter("n_tokens"), attachments)),
    }


def _audit_segments(segments: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        formatted_chars += len(segment["text"])
        for role, text in parse_turns(segment["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
