"""Jobs that validate and load raw tables, recording an outcome for every input row.

Each job publishes its tables in one commit. Read them with ``screening.read_clean_rows`` and
``screening.read_quarantined_rows``. A schema mismatch or primary key violation fails the load.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.money import exact_sum
from ledgerwood.functions.verdicts import is_not_true
from ledgerwood.operators.banking import STATEMENT_ORDER
from ledgerwood.operators.checks import violates_any_constraint, validate_primary_keys
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.portfolio.ledger import is_valid_trade
from ledgerwood.operators.portfolio.quotes import QUOTE_KEY, is_valid_quote
from ledgerwood.operators.screening import (
    reject_rows,
    reject_orphans,
    reject_duplicates,
    write_clean_and_quarantine,
)
from ledgerwood.operators.trees.forest import Forest
from ledgerwood.operators.trees.ids import id_counters
from ledgerwood.plans.rules import get_domains
from ledgerwood.sources.store import Commit, Store
from ledgerwood.sources.tables import read_tables


def _summarize_load(
    commit: Commit, tables: Sequence[str], *aggregates: Column
) -> DataFrame:
    written = union_all(
        commit.read(name).withColumn("table_name", lit(name)) for name in tables
    )
    return written.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count"), *aggregates
    )


def portfolio_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate instruments, quotes and trades and load them into the portfolio tables.

    This gives valuation clean input. Rejected rows are marked ``invalid``, ``unknown_instrument``
    or ``duplicate``. Returns row counts per table and outcome.
    """
    tables = ("instruments", "quotes", "trades")
    instruments, quotes, trades = read_tables(
        spark, data_dir, *tables, with_origin=True
    )
    validate_primary_keys(instruments=instruments.select("instrument_id"))
    with Store(spark, out_dir).commit() as commit:
        instruments = reject_rows(
            instruments, "invalid", violates_any_constraint(get_domains("instruments"))
        )
        instrument_ids = write_clean_and_quarantine(
            commit, "instruments", instruments
        ).select("instrument_id")

        def validate_and_write(
            table: str, df: DataFrame, is_valid: Column, *dedup_args: Sequence[str]
        ) -> None:
            df = reject_rows(df, "invalid", is_not_true(is_valid))
            df = reject_orphans(
                df, "unknown_instrument", "instrument_id", instrument_ids
            )
            write_clean_and_quarantine(
                commit, table, reject_duplicates(df, *dedup_args)
            )

        run_concurrently(
            spark,
            lambda: validate_and_write(
                "quotes", quotes, is_valid_quote(), QUOTE_KEY, ["booked_at", "price"]
            ),
            lambda: validate_and_write(
                "trades", trades, is_valid_trade(), ["trade_id"]
            ),
        )
    return _summarize_load(commit, tables)


def bank_ledger_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load clients, documents and transactions that pass length and client foreign key checks.

    Transactions are clustered by client and time for efficient reads of one client's history.
    Returns row counts and total amounts per table and outcome, to reconcile with the source.
    """
    tables = ("persons", "id_docs", "txns")
    persons, docs, txns = read_tables(spark, data_dir, *tables, with_origin=True)
    validate_primary_keys(
        persons=persons.select("person_id"),
        id_docs=docs.select("doc_id"),
        txns=txns.select("txn_id"),
    )
    with Store(spark, out_dir).commit() as commit:
        persons = reject_rows(
            persons,
            "too_long",
            violates_any_constraint(get_domains("persons", "surname")),
        )
        client_ids = write_clean_and_quarantine(commit, "persons", persons).select(
            "person_id"
        )

        def validate_and_write(
            table: str, df: DataFrame, cluster_by: Sequence[str] = ()
        ) -> None:
            df = reject_rows(
                df, "too_long", violates_any_constraint(get_domains(table))
            )
            df = reject_orphans(df, "unknown_client", "client_id", client_ids)
            write_clean_and_quarantine(commit, table, df, cluster_by)

        run_concurrently(
            spark,
            lambda: validate_and_write("id_docs", docs),
            lambda: validate_and_write("txns", txns, STATEMENT_ORDER),
        )
    return _summarize_load(commit, tables, exact_sum("amount", 1).alias("amount_total"))


def activity_store_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the activity, user and link tables.

    An activity loads even if its parent does not, but a link is rejected if its activity or user is
    missing. Writes the next free ids to ``id_counters``. Returns row counts per table and outcome.
    """
    tables = ("activities", "persons", "activity_members")
    activities, persons, links = read_tables(spark, data_dir, *tables, with_origin=True)
    validate_primary_keys(
        activities=activities.select("m_id"),
        activity_nodes=activities.select("mer_node"),
        persons=persons.select("person_id"),
        activity_members=links.select("mtu_id"),
    )
    with Store(spark, out_dir).commit() as commit:
        nodes = reject_rows(
            activities, "invalid", violates_any_constraint(get_domains("activities"))
        )
        users = reject_rows(
            persons,
            "invalid",
            violates_any_constraint(get_domains("persons", "user_name")),
        )
        activity_ids, user_ids, _ = run_concurrently(
            spark,
            lambda: write_clean_and_quarantine(commit, "activities", nodes).select(
                "m_id"
            ),
            lambda: write_clean_and_quarantine(commit, "persons", users).select(
                "person_id"
            ),
            partial(
                commit.write,
                "id_counters",
                id_counters(Forest(activities, links), persons),
            ),
        )
        links = reject_orphans(links, "dangling", "mer_id", activity_ids)
        links = reject_orphans(links, "dangling", "usr_id", user_ids)
        write_clean_and_quarantine(commit, "activity_members", links)
    return _summarize_load(commit, tables)
