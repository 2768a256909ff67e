"""SCD Type 2 user dimension for point-in-time lookups by event time."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.timeline import add_window_columns, following, previous
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs

TRACKED_FIELDS = ("login_name", "nick_name", "user_level")

USER_HISTORY = SnapshotTable(
    "dim_user_history",
    """user_id string, valid_from_ms bigint, valid_to_ms bigint, login_name string, nick_name string,
    user_level string""",
)


def parse_user_inserts(messages: DataFrame) -> DataFrame:
    """Parse inserts into the user table. The first insert for a ``user_id`` is that user's registration."""
    inserts = parse_changes(messages, ["user_info"], fields=()).filter("op = 'c'")
    return inserts.selectExpr("id AS user_id", *CHANGE_ORDER)


def build_user_versions(messages: DataFrame) -> DataFrame:
    """Build one version per interval in which a user existed and the tracked fields were unchanged."""
    tracked_columns = ", ".join(f"image.{name}" for name in TRACKED_FIELDS)
    changes = parse_changes(messages, ["user_info"], TRACKED_FIELDS).selectExpr(
        "id AS user_id",
        *CHANGE_ORDER,
        f"struct(op = 'd' AS is_deleted, {tracked_columns}) AS state",
    )
    has_changed = "NOT state <=> previous_state"
    timeline = add_window_columns(
        changes,
        ["user_id"],
        CHANGE_ORDER,
        {"previous_state": previous("state")},
        {"valid_to_ms": following(f"if({has_changed}, ts_ms, NULL)")},
    )
    version_starts = timeline.filter(
        f"{has_changed} AND NOT state.is_deleted AND NOT valid_to_ms <=> ts_ms"
    )
    return version_starts.selectExpr(
        "user_id", "ts_ms AS valid_from_ms", "valid_to_ms", "state.*"
    ).drop("is_deleted")


def user_dimension_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the versioned user dimension. ``valid_to_ms`` is null for current versions."""
    versions = build_user_versions(Inputs(spark, data_dir).topic(CHANGE_TOPIC))
    return USER_HISTORY.at(WarehouseLocation.or_scratch(spark, output)).replace(
        versions
    )
