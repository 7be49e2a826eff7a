"""Jobs that validate the input tables against their declared constraints."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators import checks
from ledgerwood.operators.joins import union_all
from ledgerwood.plans.rules import (
    DEPENDENCIES,
    ENTRY_IDS,
    FOREIGN_KEYS,
    KEYS,
    RELATIONS,
    get_domains,
)
from ledgerwood.sources.tables import read_tables

MONITORED_COLUMNS = {
    "trades": ["side", "qty"],
    "persons": ["full_name", "surname", "user_name"],
    "id_docs": ["doc_type", "doc_number"],
    "txns": ["currency"],
    "purchases": ["customer_id", "amount", "ord_time"],
    "activities": ["mer_name", "type_fin", "fin"],
}


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    names = sorted(set(names))
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that do not uniquely identify a row.

    These cause join fan-out and ambiguous lookups. Returns one row per table and key value that is
    duplicated or contains a null. A valid table produces no rows.
    """
    tables = _read_tables_by_name(spark, data_dir, KEYS)
    violations = union_all(
        checks.find_key_violations(tables[name], name, KEYS[name]) for name in tables
    )
    return violations.select("table_name", "key_1", "key_2", "problem", "row_count")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, whose rows an inner join would silently drop.

    Returns one row per foreign key column and missing id, with the number of affected rows. Null
    foreign keys are not violations.
    """
    columns = {
        name: name.split(".") for name in chain(FOREIGN_KEYS, *FOREIGN_KEYS.values())
    }
    tables = _read_tables_by_name(
        spark, data_dir, (table for table, _ in columns.values())
    )
    ids = {
        name: tables[table].select(column) for name, (table, column) in columns.items()
    }
    return union_all(
        checks.find_orphan_ids({child: ids[child] for child in children}, ids[parent])
        for parent, children in FOREIGN_KEYS.items()
    )


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of the monitored columns before a load rejects invalid rows.

    Returns one row per column with counts of rows, nulls, and violations of length, range or
    allowed-value constraints.
    """
    return union_all(
        checks.count_domain_violations(
            df, table, get_domains(table, *MONITORED_COLUMNS[table])
        )
        for table, df in _read_tables_by_name(
            spark, data_dir, MONITORED_COLUMNS
        ).items()
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate relationship cardinalities in the lending library's data model.

    Returns one row per relationship with the maximum cardinality observed on each side and whether
    it satisfies the declared 1-1, 1-M or M-M.
    """
    tables = _read_tables_by_name(
        spark, data_dir, (table for table, *_ in RELATIONS.values())
    )
    return union_all(
        checks.profile_cardinality(tables[table], relation, left, right, declared)
        for relation, (table, left, right, declared) in RELATIONS.items()
    )


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sections and firms whose name, limit or address violates a functional dependency."""
    return union_all(
        checks.count_dependency_violations(df, table, *DEPENDENCIES[table])
        for table, df in _read_tables_by_name(spark, data_dir, DEPENDENCIES).items()
    )


def check_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated under a new id, which pass key checks but are double-counted."""
    return union_all(
        checks.find_duplicate_records(df, table, ENTRY_IDS[table])
        for table, df in _read_tables_by_name(spark, data_dir, ENTRY_IDS).items()
    )
