"""Jobs that incrementally update an activity store.

``activity_store_maintenance`` runs all stages in order. The other jobs run one stage on a store
initialized by it or ``activity_store_load``. No request is applied twice and no id is reused.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators.trees.upkeep import ADD, DELETE, ActivityStore
from ledgerwood.plans.loads import activity_store_load
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table


def _list_activities(activities: ActivityStore) -> DataFrame:
    node_columns = ["mer_name", "mer_code", "mer_parent", "mer_node"]
    detail_columns = ["year_start", "year_stop", "fin", "link_count"]
    return activities.listing().select(
        "m_id", "request_id", *node_columns, *detail_columns
    )


def _apply_requests(
    spark: SparkSession, data_dir: str, out_dir: str, kind: str
) -> DataFrame:
    activities = ActivityStore(Store(spark, out_dir))
    activities.apply(kind, read_table(spark, data_dir, "activity_requests"))
    return _list_activities(activities)


def activity_store_maintenance(
    spark: SparkSession, data_dir: str, batches: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Apply pending requests to the activity store, running the initial load if it is empty.

    Requests are split into equal ``batches``. Each batch inserts activities with the next ids,
    deletes subtrees and recomputes derived budgets. An interrupted run resumes at its next stage.
    Returns one row per stored activity with its link count and the request that created it.
    """
    store = Store(spark, out_dir)
    if not store.last_with("id_counters"):
        activity_store_load(spark, data_dir, store.root)
    activities = ActivityStore(store)
    activities.catch_up(read_table(spark, data_dir, "activity_requests"), batches)
    return _list_activities(activities)


def activity_store_add(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply pending ``add_node`` requests from ``data_dir`` and return the stored activities."""
    return _apply_requests(spark, data_dir, out_dir, ADD)


def activity_store_delete(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Apply pending ``delete_node`` requests from ``data_dir`` and return the stored activities."""
    return _apply_requests(spark, data_dir, out_dir, DELETE)


def activity_store_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Recompute derived budgets and return the stored activities."""
    activities = ActivityStore(Store(spark, out_dir))
    activities.roll_up()
    return _list_activities(activities)
