"""Maintain a deduplicated ledger and its derived positions from the trade stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import DataStreamWriter

from ledgerwood.functions.verdicts import is_not_true, first_matching_rule
from ledgerwood.operators.portfolio.closes import PositionStore
from ledgerwood.operators.portfolio.ledger import (
    INSTRUMENT_KEY,
    build_ledger_entries,
    trade_validation_rules,
)
from ledgerwood.operators.screening import reject_orphans
from ledgerwood.sources.partitions import AppendOnlyTable, hash_partition_expr
from ledgerwood.sources.store import Commit, PendingCommit, Store
from ledgerwood.sources.tables import FED_INTO
from ledgerwood.streaming.commits import commit_each_batch

_TRADE_ID_RANGE_KEY = "trade_ids"


def _find_overlapping_commits(
    pending: PendingCommit, batch_df: DataFrame
) -> list[Commit]:
    """Record the batch's trade id range and return the commits that may contain any of its trades."""
    batch_min, batch_max = pending.facts[_TRADE_ID_RANGE_KEY] = batch_df.agg(
        F.min("trade_id"), F.max("trade_id")
    ).first()

    def overlaps(commit_min: int | None, commit_max: int | None) -> bool:
        return (
            None not in (batch_min, commit_min)
            and commit_min <= batch_max
            and batch_min <= commit_max
        )

    return [
        commit
        for commit in pending.store.commits()
        if overlaps(*commit.facts.get(_TRADE_ID_RANGE_KEY, (batch_min, batch_max)))
    ]


def _filter_new_trades(
    trades: DataFrame, table: str, commits: list[Commit]
) -> DataFrame:
    """Anti-join ``trades`` against the stored table to drop duplicates, however late they arrive."""
    if not commits:
        return trades
    return trades.join(
        commits[0].store.read_all(table, commits), "trade_id", "left_anti"
    )


def ingest_trades(
    trades: DataFrame, instruments: DataFrame, store: Store
) -> DataStreamWriter:
    """Append valid trades to ``ledger`` and invalid trades, with a ``reason``, to ``quarantine``."""
    rejection_rules = {
        name: is_not_true(condition)
        for name, condition in trade_validation_rules().items()
    }

    def ingest_batch(pending: PendingCommit, batch_df: DataFrame) -> None:
        validated_df = reject_orphans(
            batch_df.distinct().withColumn(
                "outcome", first_matching_rule(**rejection_rules)
            ),
            "unknown_instrument",
            "instrument_id",
            instruments.select("instrument_id"),
        ).withColumnRenamed("outcome", "reason")
        overlapping_commits = _find_overlapping_commits(pending, batch_df)
        is_valid = isnull("reason")
        pending.facts[FED_INTO] = {"trades": "ledger"}
        pending.write_all(
            ledger=_filter_new_trades(
                validated_df.filter(is_valid).drop("reason"),
                "ledger",
                overlapping_commits,
            ),
            quarantine=_filter_new_trades(
                validated_df.filter(~is_valid), "quarantine", overlapping_commits
            ),
        )

    return commit_each_batch(trades, store, ingest_batch)


def track_positions(trades: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update the ``PositionStore`` to match a full recomputation over all trades so far."""
    positions = PositionStore(store)
    ledger = AppendOnlyTable(
        store, "ledger", hash_partition_expr(store.spark, *INSTRUMENT_KEY)
    )

    def update_positions(pending: PendingCommit, batch_df: DataFrame) -> None:
        new_entries_df = _filter_new_trades(
            build_ledger_entries(batch_df),
            ledger.name,
            _find_overlapping_commits(pending, batch_df),
        )
        appended_df = ledger.append(pending, new_entries_df)
        if pending.number:
            positions.roll_forward(
                pending,
                appended_df,
                lambda keys_df: ledger.matching(keys_df, INSTRUMENT_KEY),
            )
        else:
            positions.open(pending, appended_df)

    return commit_each_batch(trades, store, update_positions)
