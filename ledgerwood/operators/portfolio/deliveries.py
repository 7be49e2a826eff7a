"""Load deliveries incrementally into a portfolio store, with the same result as one full load.

Each delivery is validated against the stored data, reading only the month partitions it touches.
Row outcomes are final, with two exceptions: a corrected quote replaces the stored one, which moves
to quarantine, and a late-arriving instrument releases the quarantined rows that reference it.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, monotonically_increasing_id

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.verdicts import is_not_true
from ledgerwood.operators.checks import validate_primary_keys
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.portfolio.ledger import INSTRUMENT_KEY, is_valid_trade
from ledgerwood.operators.portfolio.quotes import QUOTE_KEY, is_valid_quote
from ledgerwood.operators.portfolio.valuation import position_snapshot
from ledgerwood.operators.screening import (
    reject_rows,
    reject_orphans,
    reject_duplicates,
)
from ledgerwood.sources.partitions import (
    AppendOnlyTable,
    PartitionOverwriteTable,
    month_partition_expr,
)
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.scratch import stage, stage_and_count, staging_scope
from ledgerwood.sources.store import Commit, PendingCommit, Store
from ledgerwood.sources.tables import FED_INTO, ORIGIN_COLUMNS

TABLES = ("instruments", "quotes", "trades")

_DELIVERY = "delivery."
_WAITING = "unknown_instrument"


class _LoadRules(NamedTuple):
    """A table's validation predicate, deduplication key and tie-breaker columns."""

    is_valid: Callable[[], Column]
    key: Sequence[str]
    prefer: Sequence[str]


_LOAD_RULES = {
    "quotes": _LoadRules(is_valid_quote, QUOTE_KEY, ["booked_at", "price"]),
    # Duplicate trades match on every column, so the key can include the date for partition pruning.
    "trades": _LoadRules(is_valid_trade, ["trade_id", "trade_date"], []),
}


class PortfolioStore:
    """Store validated ``instruments``, ``quotes`` and ``trades``, quarantined rows, and closes."""

    def __init__(self, store: Store):
        self.store = store
        self.quotes = PartitionOverwriteTable(
            store, "quotes", month_partition_expr("quote_date")
        )
        self.trades = AppendOnlyTable(
            store, "trades", month_partition_expr("trade_date")
        )

    def instruments(self) -> DataFrame:
        return self.store.read_all("instruments")

    def quarantine(self, table: str) -> PartitionOverwriteTable:
        """Return the quarantine table: rejected rows with outcome, origin and commit number."""
        return PartitionOverwriteTable(self.store, f"refused_{table}", "refused_in")

    def deliveries(self) -> list[str]:
        """Return the names of the loaded deliveries, oldest first."""
        labels = (commit.label for commit in self.store.commits())
        return [
            label.removeprefix(_DELIVERY)
            for label in labels
            if label.startswith(_DELIVERY)
        ]

    def load(
        self, name: str, tables: Mapping[str, DataFrame], is_invalid_instrument: Column
    ) -> bool:
        """Load a delivery in one commit and return True, or False if ``name`` is already loaded.

        Each of ``TABLES`` must have ``ORIGIN_COLUMNS`` and an ``outcome`` that is null unless the
        row is already rejected. A duplicate instrument id, within or across deliveries, fails the
        load.
        """
        previous = self.deliveries()
        if name in previous:
            return False
        with staging_scope(), self.store.commit(_DELIVERY + name) as pending:
            instruments = reject_rows(
                tables["instruments"], "invalid", is_invalid_instrument
            )
            new_ids, new_count = self._admit_shares(
                pending, instruments, bool(previous)
            )
            known = (
                new_ids.union(self.instruments().select(*INSTRUMENT_KEY))
                if previous
                else new_ids
            )
            late = new_ids if previous and new_count else None
            load_table = partial(
                self._admit, pending, known=known, late=late, is_first=not previous
            )
            run_concurrently(
                self.store.spark,
                *(partial(load_table, table, tables[table]) for table in _LOAD_RULES),
            )
            pending.facts[FED_INTO] = {"instruments": "instruments", "trades": "trades"}
        return True

    def _admit_shares(
        self, pending: PendingCommit, df: DataFrame, has_existing: bool
    ) -> tuple[DataFrame, int]:
        df, valid_count = stage_and_count(df, isnull("outcome"))
        dfs = [df]
        if has_existing:
            dfs += [self.instruments(), self.quarantine("instruments").read()]
        parsed = union_all(dfs).filter("outcome IS NULL OR outcome = 'invalid'")
        valid = df.filter("outcome IS NULL").select(*SCHEMAS["instruments"].names)
        inserted, *_ = run_concurrently(
            self.store.spark,
            lambda: pending.write("instruments", valid),
            lambda: self._quarantine(pending, "instruments", df),
            lambda: validate_primary_keys(instruments=parsed.select(*INSTRUMENT_KEY)),
        )
        return inserted.select(*INSTRUMENT_KEY), valid_count

    def _admit(
        self,
        pending: PendingCommit,
        table: str,
        df: DataFrame,
        known: DataFrame,
        late: DataFrame | None,
        is_first: bool,
    ) -> None:
        rules = _LOAD_RULES[table]
        target = getattr(self, table)
        df, released = reject_rows(df, "invalid", is_not_true(rules.is_valid())), None
        if late is not None:
            orphans = self.quarantine(table).read().filter(col("outcome") == _WAITING)
            released = stage(skew_join(orphans, late, INSTRUMENT_KEY, "semi"))
            df = union_all([df, released.drop("outcome", "refused_in")])
        df = reject_orphans(df, _WAITING, "instrument_id", known)
        # The id exists only so that a large group of exact duplicates can be split into slices.
        df = stage(df.withColumn("_copy", monotonically_increasing_id()))
        df = df.withColumn("_held", lit(False))
        if not is_first:
            existing = target.matching(df.filter("outcome IS NULL"), rules.key)
            df = union_all([df, stage(existing.withColumn("_held", lit(True)))])
        classified = stage(
            reject_duplicates(df, rules.key, [*rules.prefer, "_held", "_copy"])
        )
        accepted = classified.filter("outcome IS NULL AND NOT _held").select(
            *SCHEMAS[table].names
        )
        write = (
            target.append
            if table == "trades"
            else partial(target.upsert, keys=rules.key)
        )
        run_concurrently(
            self.store.spark,
            lambda: write(pending, accepted),
            lambda: self._quarantine(pending, table, classified, released),
        )

    def _quarantine(
        self,
        pending: PendingCommit,
        table: str,
        classified: DataFrame,
        released: DataFrame | None = None,
    ) -> None:
        """Add a partition of newly rejected rows, and rewrite only partitions with released rows."""
        quarantine = self.quarantine(table)
        affected_partitions = set()
        rejected = classified.filter("outcome IS NOT NULL").select(
            *SCHEMAS[table].names,
            "outcome",
            *ORIGIN_COLUMNS,
            lit(pending.number).alias("refused_in"),
        )
        if released is not None:
            affected_partitions = quarantine.partitions_of(released)
            join_keys = [*INSTRUMENT_KEY, "outcome"]
            released_keys = released.select(*join_keys).distinct()
            rejected = rejected.unionByName(
                skew_join(
                    quarantine.read(affected_partitions),
                    released_keys,
                    join_keys,
                    "anti",
                )
            )
        quarantine.overwrite(pending, affected_partitions, rejected)

    def account(self) -> DataFrame:
        """Count all delivered rows by table and current outcome."""
        clean_tables = zip(
            TABLES, (self.instruments(), self.quotes.read(), self.trades.read())
        )
        outcomes = union_all(
            df.select(lit(table).alias("table_name"), "outcome")
            for table, loaded in clean_tables
            for df in (
                loaded.selectExpr("'loaded' AS outcome"),
                self.quarantine(table).read(),
            )
        )
        return outcomes.groupBy("table_name", "outcome").agg(
            count("*").alias("row_count")
        )

    def close(self, as_of: date) -> Commit:
        """Rebuild ``positions`` from the stored tables and append the snapshot to ``closes``.

        ``closes`` also records each instrument's stored and rejected trade counts across all dates.
        """

        def count_by_instrument(trades: DataFrame, name: str) -> DataFrame:
            return trades.groupBy(*INSTRUMENT_KEY).agg(count("*").alias(name))

        trades = self.trades.read()
        rejected = self.quarantine("trades").read()
        delivery = self.deliveries()[-1]
        if (existing_close := self.close_after(delivery, as_of)) == self.store.latest():
            return existing_close
        with staging_scope(), self.store.commit(f"close.{as_of}.{delivery}") as pending:
            snapshot = position_snapshot(
                self.instruments(), trades, self.quotes.read(), as_of
            )
            pending.replace(positions=snapshot)
            close = (
                pending.read("positions")
                .join(
                    count_by_instrument(trades, "stored_trades"), INSTRUMENT_KEY, "left"
                )
                .join(
                    count_by_instrument(rejected, "refused_trades"),
                    INSTRUMENT_KEY,
                    "left",
                )
                .fillna(0, ["stored_trades", "refused_trades"])
                .withColumns({"delivery": lit(delivery), "as_of": lit(as_of)})
            )
            pending.write("closes", close)
        return self.store.latest()

    def close_after(self, delivery: str, as_of: date) -> Commit | None:
        """Return the last close for ``as_of`` committed while ``delivery`` was the latest, if any."""
        label = f"close.{as_of}.{delivery}"
        return next(
            (
                commit
                for commit in reversed(self.store.commits())
                if commit.label == label
            ),
            None,
        )
