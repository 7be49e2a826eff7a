"""Catalog tables are published and read by name, and single-client reports use bucket pruning."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from ledgerwood.plans import banking, named_tables_sql
from ledgerwood.plans.named_tables import catalog_publish, client_turnover
from ledgerwood.sources.schemas import SchemaMismatch
from tests.support.tables import assert_same_rows, read_rows, collect_rows, run_sql


@pytest.fixture
def published(spark, datasets, tmp_path_factory):
    """Publish the sample data and return the store directory, which shares its database's name."""
    store = tmp_path_factory.mktemp("bank")
    catalog_publish(
        spark, datasets["sample"], store.name, buckets=4, out_dir=str(store)
    )
    return store


def run_turnover_report(spark, store: Path, **options):
    return client_turnover(
        spark, f"{store.name}.persons", f"{store.name}.txns", **options
    )


def test_sql_and_jobs_read_same_rows_after_republishing(spark, datasets, published):
    data_dir = datasets["sample"]
    database = published.name
    catalog_publish(spark, f"catalog:{database}", database, out_dir=str(published))
    for table in ("persons", "txns"):
        assert_same_rows(
            spark.sql(f"SELECT * FROM {database}.{table}"), read_rows(data_dir, table)
        )
    catalog_df = banking.txn_document_asof(spark, f"catalog:{database},{data_dir}")
    assert_same_rows(
        catalog_df, collect_rows(banking.txn_document_asof(spark, data_dir))
    )


def test_single_client_report_prunes_other_buckets(spark, datasets, published):
    all_rows = run_sql(datasets["sample"], named_tables_sql.CATALOG_CLIENT_TURNOVER)
    client_id = all_rows[0]["client_id"]
    client_df = spark.table(f"{published.name}.txns").filter(f"client_id = {client_id}")
    plan = (
        client_df.groupBy("client_id")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SelectedBucketsCount: 1 out of 4" in plan

    bucket = client_df.selectExpr("pmod(hash(client_id), 4)").first()[0]
    other_files = [
        f for f in published.glob("*/txns/*.parquet") if f"_{bucket:05d}." not in f.name
    ]
    for file in other_files:
        file.write_text("corrupted on purpose, so that opening it fails")
    expected = [row for row in all_rows if row["client_id"] == client_id]
    assert other_files
    assert_same_rows(
        run_turnover_report(spark, published, client_id=client_id), expected
    )


def test_reading_dropped_table_fails_until_store_is_attached(spark, published):
    expected = collect_rows(run_turnover_report(spark, published))
    spark.sql(f"DROP TABLE {published.name}.txns")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_turnover_report(spark, published)
    with pytest.raises(FileNotFoundError):
        banking.daily_commission_sum(spark, f"catalog:{published.name}")
    assert_same_rows(
        run_turnover_report(spark, published, attach=str(published)), expected
    )


def test_schema_mismatch_raises_and_attach_does_not_replace_view(spark, published):
    spark.sql(f"DROP TABLE {published.name}.persons")
    spark.sql(f"CREATE VIEW {published.name}.persons AS SELECT 1 AS person_id")
    with pytest.raises(SchemaMismatch, match="person_id is int.*surname is missing"):
        run_turnover_report(spark, published)
    with pytest.raises(ValueError, match="left as it is"):
        run_turnover_report(spark, published, attach=str(published))
