"""Mix sources to target weights using replication and Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document. The
remainder is sampled without replacement, with inclusion probability proportional to priority.
Documents are ranked by the ratio of random odds to inclusion odds, and those with the lowest ratios
are selected. The sample size is fixed in advance from the inclusion probabilities.

Targets are word counts, and a few long documents would give a single sample's word count high
variance. Sampling is therefore stratified into power-of-two size classes, processed longest first.
Each class's surplus or shortfall is carried into the sample size of the next class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.llm.columns import (
    ROW_COLUMN,
    WORD_PATTERN,
    document_key,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ledgerwood.llm.staging import stage, stage_with_metrics, stage_result
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.running import with_row_number, with_running_aggregates, total

_SIZE_CLASS = "length(bin(size)) - 1"


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources = stage(docs.select(isnull("source").alias("unnamed"), "source").distinct())
    ranked = with_row_number(sources, [], ["unnamed", "source"], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for source word counts to match ``weights``.

    The word budget is ``share`` of the corpus, allocated by each ``source``'s ``weight``. A source
    is capped at ``max_copies`` times its size, and any excess is redistributed to the others by
    weight. ``priority`` defaults to a document's size divided by its size class's lower bound, so
    that long and short classes are sampled at similar rates.

    Adds ``size`` and ``source_size`` in words, the source's ``target``, the ``inclusion``
    probability, the ranking ``odds``, ``copies`` and the words ``taken``. A very long document may
    be included or excluded regardless of its odds if the target cannot otherwise be met.

    All rows are preserved, and the result depends on the seed but not on row order. Duplicate rows
    get separate sampling keys. Null is treated as a regular source. Documents with no words or no
    positive source weight get zero copies; those without a positive priority are not sampled.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be positive")
    rows = pack_columns(
        docs,
        group=struct("source"),
        lot=xxhash64(lit(seed), document_key()),
        size=regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
        **({} if priority is None else {"priority": priority}),
    )
    default_priority = expr(f"size / pow(2, {_SIZE_CLASS})")
    raw_priority = (
        default_priority if priority is None else col("priority").cast("double")
    )
    is_eligible = (col("size") > 0) & (raw_priority > 0) & (raw_priority < float("inf"))
    rows = rows.withColumn("priority", when(is_eligible, raw_priority).otherwise(0.0))
    rows, doc_metadata = _assign_unique_sampling_keys(rows)

    plan = stage_result(
        lambda: _build_sampling_plan(doc_metadata, weights, share, max_copies, seed)
    )
    rows_with_plan = skew_join(rows, plan, "group").withColumn(
        "inclusion", _inclusion_probability()
    )
    rows_with_plan = rows_with_plan.withColumn("odds", _odds_ratio())
    is_sampled = expr(
        f"odds = 0 OR odds > 0 AND (odds, lot) <= cuts[{_SIZE_CLASS}]"
    ).eqNullSafe(True)
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("long")).otherwise(0)
    rows_with_plan = rows_with_plan.withColumn("copies", copies).withColumn(
        "taken", expr("copies * size")
    )
    return unpack_columns(
        rows_with_plan,
        "size",
        "source_size",
        "target",
        "inclusion",
        "odds",
        "copies",
        "taken",
    )


def expand_copies(mixed: DataFrame) -> DataFrame:
    """Explode each document into ``copies`` rows, numbered from 1 in ``copy``."""
    return mixed.withColumn(
        "copy", explode(F.slice(sequence(lit(1), "copies"), 1, "copies"))
    )


def _assign_unique_sampling_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate sampling keys and return the rows plus staged metadata for planning."""
    doc_metadata = stage(rows.drop(ROW_COLUMN))
    duplicate_keys = (
        doc_metadata.groupBy("lot").count().filter("count > 1").select("lot")
    )
    duplicate_keys, (n_duplicate_keys,) = stage_with_metrics(duplicate_keys, count("*"))
    if not n_duplicate_keys:
        return rows, doc_metadata
    # The generated id only breaks ties between identical rows, so its value does not matter.
    tiebreakers = {
        "content": xxhash64(to_json(ROW_COLUMN)),
        "tie": monotonically_increasing_id(),
    }
    duplicates = stage(
        skew_join(rows, duplicate_keys, "lot", "semi").withColumns(tiebreakers)
    )
    duplicates = with_row_number(duplicates, ["lot"], list(tiebreakers), "twin")
    duplicates = stage(
        duplicates.withColumn("lot", xxhash64("lot", "twin")).select(*rows.columns)
    )
    rows, doc_metadata = (
        skew_join(df, duplicate_keys, "lot", "anti") for df in (rows, doc_metadata)
    )
    return rows.unionByName(duplicates), stage(
        doc_metadata.unionByName(duplicates.drop(ROW_COLUMN))
    )


def _inclusion_probability() -> Column:
    return least(lit(1.0), col("level") * col("priority"))


def _odds_ratio() -> Column:
    """Return random odds divided by inclusion odds: zero if ``inclusion`` is 1, null if it is 0."""
    uniform = (shiftrightunsigned(col("lot"), 12) + 0.5) / 2.0**52
    inclusion = col("inclusion")
    return try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)


def _build_sampling_plan(
    doc_metadata: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Return one row per source with the parameters that determine its documents' copy counts."""
    sources = stage(_compute_source_targets(doc_metadata, weights, share, max_copies))

    eligible_docs = doc_metadata.filter("priority > 0")
    priority_groups = eligible_docs.groupBy("group", "priority").agg(
        F.sum("size").alias("cap")
    )
    spare_capacity = sources.selectExpr(
        "group", "eligible_size - (target - whole * source_size) AS spare"
    )
    priority_groups = skew_join(priority_groups, spare_capacity, "group").withColumn(
        "weight", expr("priority * cap")
    )
    levels = _solve_water_filling(stage(priority_groups), ["group"], "priority")
    sources = stage(sources.join(levels, "group", "left").fillna({"level": 0.0}))
    return _with_sampling_cutoffs(doc_metadata, sources, seed)


def _compute_source_targets(
    doc_metadata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    source_sizes = doc_metadata.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        expr("sum(size) FILTER (WHERE priority > 0) AS eligible_size"),
    )
    positive_weights = weights.filter("weight > 0").groupBy(
        struct("source").alias("group")
    )
    positive_weights = positive_weights.agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(positive_weights, "group", "left").fillna(
        {"weight": 0.0}
    )
    sources = stage(sources.withColumn("cap", max_copies * col("source_size")))

    spare_capacity = F.sum(when(col("weight") > 0, col("cap"))) - share * F.sum(
        "source_size"
    )
    spare_capacity = lit(float(sources.agg(spare_capacity).first()[0] or 0))
    weighted_sources = sources.filter("weight > 0").withColumns(
        {"spare": spare_capacity, "tie": xxhash64("group")}
    )
    level = _solve_water_filling(weighted_sources, [], "tie").first().level or 0.0
    target = greatest(lit(0.0), least(col("cap"), level * col("weight")))
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "group",
        "source_size",
        "eligible_size",
        target.alias("target"),
        full_copies.alias("whole"),
    )


def _solve_water_filling(
    items: DataFrame, keys: list[str], tiebreaker: str
) -> DataFrame:
    """Find the ``level`` per key at which ``min(cap, level * weight)`` leaves ``spare`` capacity.

    Items saturate in order of ``cap / weight``. Each gives a candidate level by assuming all
    earlier items are saturated. A wrong assumption underestimates it, so the maximum is correct.
    """
    with_saturation_level = items.withColumn("full_at", col("cap") / col("weight"))
    unsaturated_totals = {"open_cap": total("cap"), "open_weight": total("weight")}
    suffix_sums = with_running_aggregates(
        with_saturation_level,
        keys,
        ["full_at", tiebreaker],
        unsaturated_totals,
        backward=True,
    )
    return suffix_sums.groupBy(*keys).agg(
        expr("max((open_cap - spare) / open_weight) AS level")
    )


def _with_sampling_cutoffs(
    doc_metadata: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``cuts``, mapping each size class to the ``(odds, lot)`` of its last sampled document."""
    candidates = skew_join(doc_metadata, sources.select("group", "level"), "group")
    candidates = candidates.withColumn("inclusion", _inclusion_probability()).filter(
        "inclusion > 0"
    )
    candidates, (size_classes,) = stage_with_metrics(
        candidates.withColumns(
            {"odds": _odds_ratio(), "size_class": expr(_SIZE_CLASS)}
        ),
        collect_set(when(col("odds") > 0, col("size_class"))),
    )
    sampling_pool = candidates.filter("odds > 0")
    keys = ["group", "size_class"]
    running_totals = {"count": total(lit(1)), "words": total("size")}
    samples = with_running_aggregates(
        sampling_pool, keys, ["odds", "lot"], running_totals
    )
    samples = stage(
        samples.select(*keys, *running_totals, struct("odds", "lot").alias("cut"))
    )
    # Cast to decimal so that the sums do not depend on row order.
    inclusion = col("inclusion").cast("decimal(13, 12)")
    class_totals = sampling_pool.groupBy(*keys).agg(
        F.sum("size").alias("all_words"),
        F.sum(inclusion).cast("double").alias("due_count"),
        F.sum(inclusion * col("size")).cast("double").alias("due_words"),
    )
    shorter_classes_window = Window.partitionBy("group").orderBy("size_class")
    shorter_classes_window = shorter_classes_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    shorter_class_sums = {
        name: coalesce_zero(F.sum(name).over(shorter_classes_window))
        for name in ("all_words", "due_words")
    }
    shorter_class_columns = (
        words.alias(f"later_{name}") for name, words in shorter_class_sums.items()
    )
    class_stats = struct(
        "size_class", struct("due_count", "due_words", *shorter_class_columns)
    ).alias("terms")
    class_stats = class_totals.select("group", class_stats).groupBy("group")
    class_stats = class_stats.agg(
        map_from_entries(collect_list("terms")).alias("terms")
    )
    guaranteed_words = (
        candidates.filter("odds = 0")
        .groupBy("group")
        .agg(F.sum("size").alias("certain"))
    )
    initial_columns = {
        "missing": expr("target - whole * source_size - nvl(certain, 0)"),
        "cuts": create_map().cast("map<int, struct<odds: double, lot: bigint>>"),
    }
    plan = (
        sources.join(guaranteed_words, "group", "left")
        .join(class_stats, "group", "left")
        .withColumns(initial_columns)
    )
    for size_class in sorted(size_classes, reverse=True):
        plan = _sample_size_class(stage(plan), samples, size_class, seed)
    return plan.select(*sources.columns, "cuts")


def _sample_size_class(
    plan: DataFrame, samples: DataFrame, size_class: int, seed: int
) -> DataFrame:
    """Choose the sample size for one size class and deduct its words from the remaining budget.

    The size reserves the shorter classes' expected words and uses stochastic rounding. It is
    overridden only if the shorter classes could not compensate for the surplus or shortfall.
    """
    class_stats = plan.selectExpr("group", "missing", f"terms[{size_class}] AS terms")
    candidates = skew_join(
        samples.filter(col("size_class") == size_class), class_stats, "group"
    )
    candidates = union_all(
        [candidates, class_stats.withColumns({"count": lit(0), "words": lit(0)})]
    )
    rounding_offset = f"xxhash64({seed}L, {size_class}, group) / pow(2, 64)"
    scale = "try_divide(missing - terms.later_due_words, terms.due_words)"
    sort_key = struct(
        expr("greatest(words - missing, missing - words - terms.later_all_words, 0)"),
        expr(f"abs(terms.due_count * {scale} + {rounding_offset} - count)"),
        "words",
        "cut",
    )
    plan_with_cutoff = plan.join(
        candidates.groupBy("group").agg(F.min(sort_key).alias("chosen")), "group"
    )
    updates = {
        "missing": expr("missing - chosen.words"),
        "cuts": expr(f"map_concat(cuts, map({size_class}, chosen.cut))"),
    }
    return plan_with_cutoff.withColumns(updates).drop("chosen")
