"""Item-to-item SKU recommendations.

The model scores SKUs by how often they co-occur in consecutive user interactions, smoothed with a
global popularity prior for sparse data. Each user's scores are based on their most recent SKU.
Only adjacent interactions are paired, so training scales linearly even for resellers.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_local_date
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key, top
from tillhouse.operators.salting import salted_join
from tillhouse.operators.timeline import add_window_columns, add_row_number, previous
from tillhouse.plans.facts.trade import SharedTradeFacts, TradeFacts
from tillhouse.session import materialize
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.inputs import Inputs

logger = logging.getLogger(__name__)

RECOMMENDATIONS = SnapshotTable(
    "ads_sku_recommendations",
    "user_id string, rank_no int, sku_id string, score double",
)
HIT_METRICS = SnapshotTable(
    "ads_sku_recommendation_metrics", "hit_ct bigint, held_out_ct bigint"
)

# Weight of the popularity prior, equivalent to this many observed co-occurrences per SKU.
POPULARITY_WEIGHT = 200


def _rank_candidates(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank SKUs by descending ``weight``, both globally and per co-occurring ``last_sku``."""
    share_expr = f"count(*) / {max(interactions.count(), 1)}"
    popular = aggregate_by_key(
        interactions, ["sku_id"], f"{POPULARITY_WEIGHT} * {share_expr} AS weight"
    )
    lagged = add_window_columns(
        interactions, ["user_id"], ["ts_ms", "sku_id"], {"earlier": previous("sku_id")}
    )
    pairs = lagged.filter("earlier IS NOT NULL").selectExpr(
        "stack(2, earlier, sku_id, sku_id, earlier) AS (last_sku, sku_id)"
    )
    pair_counts = join_dimension(
        aggregate_by_key(pairs, ["last_sku", "sku_id"], "count(*) AS seen_ct"),
        popular,
        ["sku_id"],
    )
    related = pair_counts.selectExpr("last_sku", "sku_id", "seen_ct + weight AS weight")

    def rank_by_weight(skus: DataFrame, group_keys: list[str]) -> DataFrame:
        return add_row_number(
            skus.selectExpr("*", "-weight AS rarity"), group_keys, ["rarity", "sku_id"]
        ).drop("rarity")

    return rank_by_weight(popular, []), rank_by_weight(related, ["last_sku"])


def recommend(interactions: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unseen SKUs per user, given distinct user-SKU ``interactions``.

    For a user with n interactions, the best unseen SKUs are within the top n + ``count`` of the two
    rankings, so the result is exact without scoring every SKU for every user.
    """
    popular, related = _rank_candidates(interactions)
    users = aggregate_by_key(
        interactions,
        ["user_id"],
        "max_by(sku_id, struct(ts_ms, sku_id)) AS last_sku",
        "count(*) AS known_ct",
    )
    candidate_ranks = materialize(users).selectExpr(
        "*", f"explode(sequence(1, known_ct + {count})) AS rank_no"
    )
    candidates = union_by_name(
        salted_join(candidate_ranks, materialize(popular), ["rank_no"], "user_id"),
        salted_join(
            candidate_ranks, materialize(related), ["last_sku", "rank_no"], "user_id"
        ),
        interactions.selectExpr("user_id", "sku_id", "true AS is_known"),
    )
    scored = aggregate_by_key(
        candidates,
        ["user_id", "sku_id"],
        "max(weight) AS score",
        "max(is_known) AS is_known",
    )
    return top(
        scored.filter("is_known IS NULL"), ["user_id"], ["score DESC", "sku_id"], count
    ).drop("is_known")


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    facts: TradeFacts | None = None,
    held_out_from: str = "2025-03-05",
    count: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Train on cart additions and orders before ``held_out_from`` and write recommendations for each user.

    The hit count on the holdout set is written to ``ads_sku_recommendation_metrics``.
    """
    facts = facts or SharedTradeFacts(Inputs(spark, data_dir))
    key_cols = ["user_id", "sku_id"]
    events = union_by_name(
        *(
            df.select(*key_cols, "ts_ms")
            for df in (facts.cart_additions(), facts.order_lines())
        )
    )
    interactions = materialize(
        aggregate_by_key(events.dropna(), key_cols, "min(ts_ms) AS ts_ms")
    )
    is_training = (
        f"{to_local_date('ts_ms')} < DATE '{date.fromisoformat(held_out_from)}'"
    )
    location = WarehouseLocation.or_scratch(spark, output)
    recommendations = RECOMMENDATIONS.at(location).replace(
        recommend(interactions.filter(is_training), count)
    )
    holdout = interactions.filter(f"NOT {is_training}").join(
        recommendations, key_cols, "left"
    )
    metrics = holdout.selectExpr("count(rank_no) AS hit_ct", "count(*) AS held_out_ct")
    logger.info(
        "%d of %d held-out pairs were recommended",
        *HIT_METRICS.at(location).replace(metrics).first(),
    )
    return recommendations
