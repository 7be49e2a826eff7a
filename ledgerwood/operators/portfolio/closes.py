"""Persist a portfolio close (positions and open lots) and update it incrementally from trades."""

from collections.abc import Callable
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.money import coalesce_zero, round_to_four_decimals
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.portfolio.ledger import (
    ENTRY_COLUMNS,
    INSTRUMENT_KEY,
    LEDGER_ORDER,
    build_ledger_entries,
    net_positions,
    with_open_qty,
)
from ledgerwood.sources.partitions import PartitionOverwriteTable, hash_partition_expr
from ledgerwood.sources.scratch import stage, stage_and_count
from ledgerwood.sources.store import Commit, PendingCommit, Store


def _summarize_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("instrument_id").agg(
        count("*").alias("trade_count"),
        bit_xor(xxhash64(*ENTRY_COLUMNS)).alias("checksum"),
        struct(*(F.min(name).alias(name) for name in LEDGER_ORDER)).alias("earliest"),
        struct(*(F.max(name).alias(name) for name in LEDGER_ORDER)).alias("latest"),
    )


def _find_stale_instruments(positions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the instruments whose stored trade count or checksum does not match ``entries``."""
    fingerprint = struct("trade_count", "checksum")
    stored = positions.select("instrument_id", fingerprint.alias("stored"))
    actual = _summarize_entries(entries).select(
        "instrument_id", fingerprint.alias("actual")
    )
    compared = stored.join(actual, INSTRUMENT_KEY, "full")
    return compared.filter("NOT stored <=> actual").select(*INSTRUMENT_KEY)


def _compute_positions_and_lots(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the positions after ``entries``, and the open lots as replayable ledger entries.

    An instrument's fully closed entries are aggregated into one row before the result is staged.
    """
    lot = struct("trade_id", "trade_date", "price", "open_qty")
    aggregated = stage(
        with_open_qty(entries)
        .groupBy("instrument_id", when(col("open_qty") != 0, lot).alias("lot"))
        .agg(F.sum("closed_cash").alias("closed_cash"))
        .select("instrument_id", "lot.*", "closed_cash")
    )
    lots = aggregated.filter("open_qty <> 0").withColumnRenamed(
        "open_qty", "signed_qty"
    )
    return net_positions(aggregated), lots.select(*ENTRY_COLUMNS)


class PositionStore:
    """Manage a store's ``positions`` and ``open_lots`` tables.

    A position has ``qty``, ``avg_cost``, unrounded ``realized``, the ``trade_count`` and
    ``checksum`` of its trades, and ``latest``, a high-water mark for their dates and ids.
    """

    def __init__(self, store: Store):
        bucket = hash_partition_expr(store.spark, *INSTRUMENT_KEY)
        self.positions = PartitionOverwriteTable(store, "positions", bucket)
        self.lots = PartitionOverwriteTable(store, "open_lots", bucket)
        self._spark = store.spark

    def open(self, pending: PendingCommit, entries: DataFrame) -> None:
        """Write the initial close from all ledger entries to date."""
        positions, lots = _compute_positions_and_lots(entries)
        self._merge(
            pending,
            positions.join(_summarize_entries(entries), INSTRUMENT_KEY).drop(
                "earliest"
            ),
            lots,
        )

    def roll_forward(
        self,
        pending: PendingCommit,
        new_entries: DataFrame,
        load_history: Callable[[DataFrame], DataFrame],
        stale: DataFrame | None = None,
    ) -> None:
        """Merge new ledger entries into the close.

        An instrument is updated incrementally from its open lots. It is restated from its full
        history only if a new entry may precede one of its booked trades, or if it is in ``stale``.
        ``load_history`` returns the given instruments' entries, excluding ``new_entries``.
        """
        stale = new_entries.select(*INSTRUMENT_KEY).limit(0) if stale is None else stale
        prior_state = struct("realized", "trade_count", "checksum", "latest").alias(
            "prior"
        )
        prior = (
            self.positions.matching(
                new_entries.select(*INSTRUMENT_KEY).union(stale), INSTRUMENT_KEY
            )
            .select("instrument_id", prior_state)
            .join(stale.withColumn("stale", lit(True)), INSTRUMENT_KEY, "full")
        )
        changed = stage(
            _summarize_entries(new_entries)
            .join(prior, INSTRUMENT_KEY, "full")
            .withColumn("restated", expr("coalesce(stale, earliest < prior.latest)"))
            .selectExpr(
                "instrument_id", "restated", "IF(restated, NULL, prior) AS prior"
            )
        )
        old_lots = self.lots.matching(changed, INSTRUMENT_KEY)
        carried_lots = skew_join(
            old_lots, changed.filter("NOT restated"), INSTRUMENT_KEY, "left_semi"
        )
        trades = new_entries.unionByName(load_history(changed.filter("restated")))
        entries = stage(
            union_all([trades, carried_lots.withColumn("is_lot", lit(True))])
        )
        positions, lots = _compute_positions_and_lots(entries.select(*ENTRY_COLUMNS))
        updated = (
            positions.join(
                _summarize_entries(entries.filter("is_lot IS NULL")), INSTRUMENT_KEY
            )
            .join(changed, INSTRUMENT_KEY)
            .select(
                "instrument_id",
                "qty",
                "avg_cost",
                (coalesce_zero("prior.realized") + col("realized")).alias("realized"),
                (coalesce_zero("prior.trade_count") + col("trade_count")).alias(
                    "trade_count"
                ),
                coalesce_zero("prior.checksum")
                .bitwiseXOR(col("checksum"))
                .alias("checksum"),
                greatest("latest", "prior.latest").alias("latest"),
            )
        )
        self._merge(pending, updated, lots, stale, old_lots)

    def _merge(
        self,
        pending: PendingCommit,
        positions: DataFrame,
        lots: DataFrame,
        old_positions: DataFrame | None = None,
        old_lots: DataFrame | None = None,
    ) -> None:
        run_concurrently(
            self._spark,
            lambda: self.positions.upsert(
                pending, positions, INSTRUMENT_KEY, deleting=old_positions
            ),
            lambda: self.lots.upsert(pending, lots, ["trade_id"], deleting=old_lots),
        )


class _Coverage(NamedTuple):
    """The trade date and booking time cutoffs of a close, stored as its commit label."""

    dated_by: date
    booked_by: datetime

    @classmethod
    def of(cls, commit: Commit) -> "_Coverage":
        dated_by, booked_by = commit.label.split("_")
        return cls(date.fromisoformat(dated_by), datetime.fromisoformat(booked_by))

    def label(self) -> str:
        return f"{self.dated_by}_{self.booked_by.isoformat()}"

    def includes(self) -> Column:
        booked_by = lit(self.booked_by.isoformat()).cast("timestamp_ntz")
        return (col("trade_date") <= self.dated_by) & (col("booked_at") <= booked_by)


def advance_close(
    store: Store, trades: DataFrame, first_close: date, as_of: date
) -> DataFrame:
    """Roll the latest close forward to ``as_of`` and write a ``comparison`` of the two closes.

    An empty store is initialized with the close of ``first_close``, as known on that day. An
    instrument is ``restated`` if its trades dated on or before the previous close have changed.
    Booking times alone cannot detect this, since a trade may arrive long after it was booked, so
    counts and checksums are compared. Nothing is written if neither the date nor the trades have
    changed since the last run.
    """
    position_store = PositionStore(store)
    if not store.latest():
        initial_coverage = _Coverage(
            first_close, datetime.combine(first_close, time.max)
        )
        with store.commit(initial_coverage.label()) as pending:
            position_store.open(
                pending,
                build_ledger_entries(trades.filter(initial_coverage.includes())),
            )

    stored = _Coverage.of(store.latest())
    if as_of < stored.dated_by:
        raise ValueError(
            f"the close of {stored.dated_by} cannot be rolled back to {as_of}"
        )
    max_booked_at = trades.agg(F.max("booked_at")).first()[0] or datetime.min
    target = _Coverage(as_of, max(max_booked_at, stored.booked_by))
    booked = trades.filter(stored.includes())
    stale, n_stale = stage_and_count(
        _find_stale_instruments(
            position_store.positions.read(), build_ledger_entries(booked)
        )
    )

    def load_history(instruments: DataFrame) -> DataFrame:
        return build_ledger_entries(
            skew_join(booked, instruments, INSTRUMENT_KEY, "left_semi")
        )

    if target != stored or n_stale or not store.latest().number:
        new_entries = stage(
            build_ledger_entries(trades.filter(target.includes() & ~stored.includes()))
        )
        backdated = new_entries.filter(col("trade_date") <= stored.dated_by).select(
            *INSTRUMENT_KEY
        )
        restated = backdated.union(stale).distinct().withColumn("restated", lit(True))
        prior = position_store.positions.read().selectExpr(
            "instrument_id", "qty AS prior_qty"
        )
        with store.commit(target.label()) as pending:
            position_store.roll_forward(pending, new_entries, load_history, stale)
            comparison = (
                position_store.positions.read_drafted(pending)
                .join(prior, INSTRUMENT_KEY, "left")
                .join(restated, INSTRUMENT_KEY, "left")
                .fillna({"prior_qty": 0, "restated": False})
                .withColumn("realized", round_to_four_decimals("realized"))
                .select(
                    "instrument_id",
                    "prior_qty",
                    "qty",
                    "avg_cost",
                    "realized",
                    "restated",
                )
            )
            pending.replace(comparison=comparison)
    return store.read("comparison")
