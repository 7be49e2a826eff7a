"""Mine hard negatives: rows of a different label that score nearly as high as an anchor's positive.

Vectors are quantized to integers, so scores and rankings are reproducible across machines. Both
positives and negatives come from exact searches of the same ``MultiIndex``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    lit,
    struct,
    transform,
    when,
)

from ledgerwood.llm.multi_index import STEP_CELLS, MultiIndex

_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    scaled_df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("string"),
        scaled.alias("vector"),
    )
    # This overflow check also rejects vectors with a null, NaN or infinite component.
    is_scorable = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) < 9e18
    quantized = struct("label", transform("vector", lambda x: floor(x)).alias("vector"))
    valid_df = scaled_df.dropna().filter(is_scorable)
    return (
        valid_df.groupBy("id").agg(F.min(quantized).alias("row")).select("id", "row.*")
    )


def _floor_percent_of(score: Column, percent: int) -> Column:
    return floor(score.cast("decimal(19,0)") * percent / 100).cast("long")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    step_cells: int = STEP_CELLS,
    **index_sizes: int,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from ``vec_id``, ``embedding`` and ``label``.

    Components are quantized to ``floor(scale * x)``, and rows are ranked by descending inner
    product with the anchor, with ties broken by lowest id. An anchor's positives are the top-ranked
    other rows with the same label. Each positive is paired with the top-ranked rows of a different
    label that score within the ``percent`` range of its score: lower-scoring rows give little
    training signal, and higher-scoring ones are often mislabelled. The output columns are
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Results are exact for any ``index_sizes`` passed to ``MultiIndex.build``.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or
    if its squared norm would overflow 64 bits. Rows are deduplicated by id, keeping the smallest
    (label, vector). Short or empty vectors are zero-padded. A positive that scores below zero has
    no negatives. Empty input returns no rows, and other columns are used only by ``is_anchor``.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError(
            "ask for at least one of each, within a range from 0 to 100 percent"
        )
    index = MultiIndex.build(_quantize_embeddings(embeddings, scale), **index_sizes)
    anchor_ids_df = embeddings.filter(is_anchor).select(
        col("vec_id").cast("long").alias("id")
    )
    anchors_df = index.rows.join(anchor_ids_df.distinct(), "id")
    full_range = {"lows": lit([_LOWEST]), "highs": lit([_HIGHEST])}
    positives_df = index.search(
        anchors_df.withColumns(full_range), positives, True, step_cells
    ).selectExpr(
        "id", "rank - 1L AS window", "hit AS positive_id", "score AS positive_score"
    )

    score = col("positive_score")
    low = -_floor_percent_of(-score, percent[0])
    high = _floor_percent_of(score, percent[1])

    def collect_bounds(bound: Column, default: int) -> Column:
        window_bounds = (
            F.max(when(col("window") == i, bound)) for i in range(positives)
        )
        return array(*(coalesce(column, lit(default)) for column in window_bounds))

    bounds = collect_bounds(low, _HIGHEST).alias("lows"), collect_bounds(
        high, _LOWEST
    ).alias("highs")
    bounds_df = positives_df.filter(low <= high).groupBy("id").agg(*bounds)
    negatives_df = index.search(
        index.rows.join(bounds_df, "id"), negatives, False, step_cells
    )
    return negatives_df.join(positives_df, ["id", "window"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "hit AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
