"""Shopping carts: add-to-cart facts and a lake table of each cart row's daily state."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import compact_day, time_field
from tillhouse.functions.fields import whole_number
from tillhouse.operators.merging import combine, versioned_value, versioned_type
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.jobs import TableJob, Warehouse

# Lake columns that are merged independently, as name -> (SQL type, parser).
LAKE_COLUMNS = {
    "is_ordered": ("bigint", whole_number),
    "sku_num": ("bigint", whole_number),
    "create_time": ("bigint", time_field),
    "user_id": ("string", str),
    "sku_id": ("bigint", whole_number),
    "sku_name": ("string", str),
    "operate_time": ("bigint", time_field),
}
LAKE_SCHEMA = "id bigint, ds string, ts_ms bigint, " + ", ".join(
    f"{name} {versioned_type(dtype)}" for name, (dtype, _) in LAKE_COLUMNS.items()
)


def parse_lake_updates(messages: DataFrame) -> DataFrame:
    """Parse cart inserts and updates into lake rows, keeping ``arrival_ms``."""
    changes = parse_changes(messages, ["cart_info"], list(LAKE_COLUMNS))
    typed_changes = changes.filter("op IN ('c', 'u')").selectExpr(
        f"{whole_number('id')} AS id",
        f"{compact_day('day')} AS ds",
        *CHANGE_ORDER,
        "arrival_ms",
        *(
            f"{parser(f'image.{name}')} AS {name}"
            for name, (_, parser) in LAKE_COLUMNS.items()
        ),
    )
    versioned_columns = [f"{versioned_value(name)} AS {name}" for name in LAKE_COLUMNS]
    return typed_changes.filter("id IS NOT NULL").selectExpr(
        "id", "ds", "ts_ms", *versioned_columns, "arrival_ms"
    )


def cart_additions(messages: DataFrame) -> DataFrame:
    """Extract add-to-cart events: new rows with their full quantity, and quantity increases with the delta."""
    quantity_delta = f"try_subtract({whole_number('after.sku_num')}, {whole_number('before.sku_num')})"
    changes = parse_changes(messages, ["cart_info"], ["user_id", "sku_id", "sku_num"])
    return changes.filter(
        f"op IN ('c', 'r') OR op = 'u' AND {quantity_delta} > 0"
    ).selectExpr(
        "msg_id",
        "id",
        "image.user_id",
        "image.sku_id",
        f"if(op = 'u', {quantity_delta}, {whole_number('image.sku_num')}) AS sku_num",
        "ts_ms",
    )


class CartAddFact(TableJob):
    """Publish every add-to-cart event, with the cart row's id as the message key."""

    name = "cart_add_fact"
    publishes = "additions"
    additions = Table(
        "dwd_cart_add",
        "key string, msg_id bigint, id string, user_id string, sku_id string, sku_num bigint, ts_ms bigint",
    )

    def source(self) -> DataFrame:
        return cart_additions(self.inputs.stream(CHANGE_TOPIC)).selectExpr(
            "id AS key", "*"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.additions.write(batch, batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("key")


class CartLake(TableJob):
    """Upsert cart changes into a day-partitioned table, keeping the latest non-null value of each column.

    Deletes are ignored. Each column is versioned separately, so late-arriving changes merge correctly.
    """

    name = "cart_lake_merge"
    publishes = "lake"
    lake = KeyedTable(
        "dwd_cart_lake", LAKE_SCHEMA, partition_by="ds", key=("id", "ds"), merge=combine
    )

    def source(self) -> DataFrame:
        return parse_lake_updates(self.inputs.stream(CHANGE_TOPIC))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.lake.upsert(batch, batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "id", "ds", "ts_ms", *(f"{name}.value AS {name}" for name in LAKE_COLUMNS)
        )


def cart_add_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per add-to-cart event, with the quantity added."""
    return CartAddFact.run_once(spark, data_dir)


def cart_lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart lake table: the latest non-null value of each column per cart row and day."""
    return CartLake.run_once(spark, data_dir)


def cart_lake_day_read(
    spark: SparkSession, data_dir: str, ds: str = "20250301"
) -> DataFrame:
    """Return the cart lake rows for day ``ds`` (``yyyyMMdd``), reading only that partition."""
    job = CartLake(Warehouse.scratch(spark, data_dir))
    job.house.run(job)
    return job.present(job.lake.read([ds]))
