"""Insert activities in request order, so that each request sees the results of earlier ones.

Request ids alone determine which request inserts a name and code, and under which parent, so accepted
requests are numbered without gaps. Years, caps and links then propagate from parent to child. Each
connected component of new activities is resolved independently, in one pass regardless of depth. A
large component is processed in bounded batches, and splits into its remaining subtrees after each.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.money import cap_amount, coalesce_zero
from ledgerwood.functions.verdicts import first_matching_rule
from ledgerwood.operators.folds import (
    REQUEST_BATCH_SIZE,
    fold_groups,
    split_into_batches,
)
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.operators.trees.budgets import CeilingLookup
from ledgerwood.operators.trees.forest import (
    FIXED,
    TOTAL,
    Forest,
    aggregate_children,
    reassign_links,
    with_parent,
)
from ledgerwood.operators.trees.funding import fund_new_activities
from ledgerwood.operators.trees.ids import FreeIds
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    OTHER_KEY,
    build_activity_index,
    look_up,
    filter_activities_by_keys,
    filter_by_kind,
)
from ledgerwood.operators.trees.structure import (
    extract_activity_subforest,
    as_nodes,
    traverse_ancestors,
)
from ledgerwood.sources.scratch import stage

CAP_MODES = ("allowed", "headroom")

_YEAR_COLUMNS = ("year_start", "year_stop")
# State that propagates from an activity to a new child.
_INHERITED_FIELDS = {
    "mer_parent": "bigint",
    "year_start": "int",
    "year_stop": "int",
    "fin": TOTAL,
    "fixed_fin": TOTAL,
    "distance": "int",
    "links_from": "bigint",
    "links": "bigint",
}


def clamp_years_to_parent(requested: dict, parent: dict) -> dict:
    """Apply the ``forest.years_within_parent`` rule to a single activity."""
    start, stop = (parent[name] for name in _YEAR_COLUMNS)

    def is_in_range(year: int | None) -> bool:
        return (
            start is None or stop is None or year is not None and start <= year <= stop
        )

    return {
        name: requested[name] if is_in_range(requested[name]) else parent[name]
        for name in _YEAR_COLUMNS
    }


def _resolve_requests(
    activities: DataFrame, requests: DataFrame, refuse_loops: bool
) -> DataFrame:
    """Return ``add_node`` requests with their key's lookup status, and their parent if already stored."""
    if refuse_loops:
        candidates = traverse_ancestors(activities).finish()
    else:
        candidates = activities.withColumn("loop", lit(None).cast("long"))
    inserts = filter_by_kind(requests, "add_node")
    candidates = filter_activities_by_keys(
        candidates, inserts.select(*ACTIVITY_KEY).union(inserts.select(*OTHER_KEY))
    )
    index = stage(
        build_activity_index(candidates.select(*ACTIVITY_KEY, "mer_node", "loop"))
    )
    inserts = look_up(inserts, index, ACTIVITY_KEY, "status")
    parent_columns = ["mer_node AS mer_parent", "loop"]
    return stage(look_up(inserts, index, OTHER_KEY, "parent_status", *parent_columns))


def _classify_requests(requests: DataFrame, ids: FreeIds) -> DataFrame:
    """Add each request's ``outcome``, its ids, and its parent if an earlier request inserts it."""
    first_inserts = (
        requests.filter(
            "status = 'not_found' AND parent_status <> 'ambiguous' AND loop IS NULL"
        )
        .groupBy(*ACTIVITY_KEY)
        .agg(F.min("request_id").alias("first_call"))
    )
    requests = skew_join(requests, first_inserts, ACTIVITY_KEY, "left")
    requests = skew_join(
        requests, first_inserts.toDF(*OTHER_KEY, "parent_call"), OTHER_KEY, "left"
    )
    outcome = first_matching_rule(
        exists=expr("status <> 'not_found' OR first_call < request_id"),
        ambiguous=col("parent_status") == "ambiguous",
        looped=isnotnull("loop"),
        child=expr("mer_parent IS NOT NULL OR parent_call < request_id"),
        otherwise="root",
    )
    is_added = col("outcome").isin("root", "child")
    aggregates = {"serial": total(is_added.cast("int"))}
    requests = with_running_aggregates(
        stage(requests.withColumn("outcome", outcome)), [], ["request_id"], aggregates
    )
    offset = when(is_added, col("serial") - 1)
    requests = requests.withColumns(
        {"m_id": offset + ids.m_id, "mer_node": offset + ids.mer_node}
    )
    parents = requests.selectExpr("request_id AS parent_call", "mer_node AS new_parent")
    parent = expr("IF(parent_call < request_id, new_parent, mer_parent)")
    return stage(
        skew_join(requests, parents, "parent_call", "left").withColumn(
            "mer_parent", parent
        )
    )


def _get_stored_parents(forest: Forest, requests: DataFrame) -> DataFrame:
    """Return the inheritable state of each stored activity that a request references as its parent."""
    parent_keys = stage(requests.selectExpr("mer_parent AS mer_node").distinct())
    parents = forest.activities.join(parent_keys, "mer_node")
    ceilings = CeilingLookup(extract_activity_subforest(forest.activities, parent_keys))
    link_counts = (
        forest.links.groupBy(col("mer_id").alias("m_id"))
        .agg(count("*").alias("links"), count("usr_id").alias("users"))
        .filter("users > 0")
        .selectExpr("m_id", "m_id AS links_from", "links")
    )
    return stage(
        ceilings.attach(parents)
        .join(link_counts, "m_id", "left")
        .select("mer_node", *_INHERITED_FIELDS)
    )


def _with_family_fin(waiting: DataFrame, settled_fins: DataFrame) -> DataFrame:
    """Add ``family_fin``: the total budget of a resolved grandparent's children as of each request.

    This only matters under a fixed grandparent, whose budget is the only cap on its pending children.
    """
    ceiling = col("parent.fixed_fin")
    capped_children = waiting.filter("parent.distance = 0").withColumn(
        "fin", cap_amount(col("fin"), ceiling)
    )
    amounts = union_all([settled_fins, capped_children]).filter(
        "mer_parent IS NOT NULL"
    )
    amounts = amounts.selectExpr(
        "mer_parent AS grandparent", "request_id", "fin AS family_fin"
    )
    pending_parents = waiting.selectExpr(
        "mer_node AS mer_parent", "mer_parent AS grandparent"
    )
    requests = skew_join(waiting, pending_parents, "mer_parent", "left").withColumn(
        "grandparent", coalesce("grandparent", "parent.mer_parent")
    )
    events = stage(union_all([requests, amounts]))
    totals = with_running_aggregates(
        events, ["grandparent"], ["request_id"], {"family_fin": total("family_fin")}
    )
    return totals.filter("m_id IS NOT NULL")


def _propagate_inherited_state(rows: Iterator[tuple]) -> Iterator[dict]:
    """Yield the inheritable state of each new activity in a connected component, in request order."""
    states, children_fin = {}, Counter()
    for row in rows:
        parent = states.get(row.mer_parent) or {
            n: getattr(row, f"parent_{n}") for n in _INHERITED_FIELDS
        }
        limit = parent["fixed_fin"]
        distance = parent["distance"]
        grandparent = parent["mer_parent"]
        if limit is not None and distance == 1:
            allocated_fin = (
                children_fin[grandparent] if grandparent in states else row.family_fin
            )
            limit -= (allocated_fin or 0) - (parent["fin"] or 0)
        fin = row.fin if row.fin is None or limit is None else min(row.fin, limit)
        children_fin[row.mer_parent] += fin or 0
        state = states[row.mer_node] = {
            **clamp_years_to_parent(row._asdict(), parent),
            **{
                name: parent[name] if row.is_eldest else None
                for name in ("links_from", "links")
            },
            "mer_node": row.mer_node,
            "mer_parent": row.mer_parent,
            "request_id": row.request_id,
            "fin": fin,
            "fixed_fin": parent["fixed_fin"],
            "distance": None if distance is None else distance + 1,
        }
        if row.type_fin == FIXED:
            state |= {"fixed_fin": fin, "distance": 0}
        yield state


def _resolve_inherited_state(
    inserts: DataFrame, stored_parents: DataFrame, forest: Forest, wave_size: int
) -> DataFrame:
    """Compute the inheritable state of every new activity, including its years, budget and members."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _INHERITED_FIELDS.items()
    )
    schema += ", pool bigint, request_id bigint, mer_node bigint"
    input_columns = [
        "pool",
        "request_id",
        "mer_node",
        "mer_parent",
        *_YEAR_COLUMNS,
        "fin",
        "type_fin",
    ]
    input_columns += ["family_fin", "m_id = eldest AS is_eldest"]
    input_columns += [f"parent.{name} AS parent_{name}" for name in _INHERITED_FIELDS]
    stored_totals = aggregate_children(forest.activities).selectExpr(
        "mer_node mer_parent", "children_sum fin"
    )
    first_children = inserts.groupBy("mer_parent").agg(F.min("m_id").alias("eldest"))
    pending = skew_join(inserts, first_children, "mer_parent", "left")
    results = []
    while True:
        enriched = stage(
            with_parent(
                pending, union_all([stored_parents, *results]), *_INHERITED_FIELDS
            )
        )
        initial_pool = {"pool": col("mer_node")}
        pools, totals = run_concurrently(
            inserts.sparkSession,
            partial(
                climb,
                as_nodes(enriched).withColumns(initial_pool),
                {"pool": "upper.pool"},
            ),
            partial(_with_family_fin, enriched, union_all([stored_totals, *results])),
        )
        pooled = stage(
            pools.finish(as_nodes(totals).withColumns(initial_pool)).selectExpr(
                *input_columns
            )
        )
        batch, *remaining_batches = split_into_batches(
            pooled, "pool", "request_id", wave_size
        )
        results.append(
            stage(
                fold_groups(
                    batch, "pool", ["request_id"], _propagate_inherited_state, schema
                )
            )
        )
        if not remaining_batches:
            return union_all(results)
        pending = enriched.drop("parent").join(results[-1], "mer_node", "left_anti")


def add_nodes(
    forest: Forest,
    requests: DataFrame,
    ids: FreeIds | None = None,
    cap: str = "allowed",
    wave_size: int = REQUEST_BATCH_SIZE,
) -> tuple[Forest, DataFrame]:
    """Apply ``add_node`` requests sequentially; return the forest and a report.

    A child's years are clamped to its parent's range, and the parent's members move to the child. An
    activity whose parent is unknown is inserted unchanged as a root. With ``cap="allowed"``, a child
    has the same cap as its parent, regardless of sibling budgets. With ``cap="headroom"``, it gets
    only what remains under the nearest fixed budget, intermediate derived budgets are raised to
    cover it, and the request is rejected if the parent's ancestors contain a cycle.

    The report has each request's ``outcome``, its assigned ``m_id``, years and ``fin``, and
    ``links_moved``. In ``headroom`` mode it also has the available ``headroom`` and ``ancestors_raised``.
    """
    if cap not in CAP_MODES:
        raise ValueError(f"cap must be one of {', '.join(CAP_MODES)}")
    spark = requests.sparkSession
    columns = forest.activities.columns
    resolved, ids = run_concurrently(
        spark,
        lambda: _resolve_requests(
            forest.activities, requests, refuse_loops=cap == "headroom"
        ),
        lambda: ids or FreeIds.after(forest),
    )
    classified, stored_parents = run_concurrently(
        spark,
        lambda: _classify_requests(resolved, ids),
        lambda: _get_stored_parents(forest, resolved),
    )
    accepted = classified.filter("m_id IS NOT NULL").select("request_id", *columns)
    states = _resolve_inherited_state(accepted, stored_parents, forest, wave_size)
    cast_fin = col("fin").cast(forest.activities.schema["fin"].dataType)
    clamped_columns = [*_YEAR_COLUMNS, "fin"] if cap == "allowed" else _YEAR_COLUMNS
    states = states.withColumn("fin", cast_fin).select(
        "mer_node", *clamped_columns, "links_from", "links"
    )
    new_activities = accepted.drop(*clamped_columns).join(states, "mer_node")
    if cap == "allowed":
        activities = forest.activities.unionByName(new_activities.select(*columns))
        funding_columns = []
    else:
        activities, results = fund_new_activities(
            forest.activities, new_activities, wave_size
        )
        new_activities = new_activities.drop("fin").join(
            results.withColumnRenamed("granted", "fin"), "request_id"
        )
        funding_columns = [
            "headroom",
            coalesce_zero("ancestors_raised").alias("ancestors_raised"),
        ]

    # Links move down a chain of first children to the last one inserted, which has the highest id.
    link_targets = accepted.join(
        states.selectExpr("mer_node", "links_from mer_id").dropna(), "mer_node"
    )
    moves = link_targets.groupBy("mer_id").agg(F.max("m_id").alias("new_mer_id"))
    report = classified.select("request_id", "outcome").join(
        new_activities, "request_id", "left"
    )
    links_moved = coalesce_zero("links").alias("links_moved")
    report = report.select(
        "request_id",
        "outcome",
        "m_id",
        *_YEAR_COLUMNS,
        "fin",
        links_moved,
        *funding_columns,
    )
    return Forest(activities, reassign_links(forest.links, moves)), report
