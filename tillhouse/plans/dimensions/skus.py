"""Merge CDC changes into the stored dimensions and denormalize SKUs with their related dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import (
    combine,
    union_by_name,
    versioned_value,
    versioned_type,
)
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.dictionary import read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs
from tillhouse.streaming.jobs import TableJob

SKU_FIELDS = ("sku_name", "spu_id", "category3_id", "tm_id", "price")

# Non-key fields of each stored dimension, by source table.
DIMENSION_FIELDS = {
    "sku_info": SKU_FIELDS,
    "spu_info": ("spu_name", "category3_id", "tm_id"),
    "base_trademark": ("tm_name",),
    "base_category3": ("name", "category2_id"),
    "base_category2": ("name", "category1_id"),
    "base_category1": ("name",),
    "base_province": ("name",),
    "base_dic": ("dic_name", "parent_code"),
}

# Join key -> (dimension table, columns to select), in join order.
_DIMENSION_JOINS = {
    "spu_id": ("dim_spu_info", ["spu_name"]),
    "trademark_id": ("dim_base_trademark", ["tm_name AS trademark_name"]),
    "category3_id": ("dim_base_category3", ["name AS category3_name", "category2_id"]),
    "category2_id": ("dim_base_category2", ["name AS category2_name", "category1_id"]),
    "category1_id": ("dim_base_category1", ["name AS category1_name"]),
}

SKU_ATTRIBUTES = (
    "sku_name",
    "spu_id",
    "spu_name",
    "trademark_id",
    "trademark_name",
    "category3_id",
    "category3_name",
    "category2_id",
    "category2_name",
    "category1_id",
    "category1_name",
)


def denormalize_skus(inputs: "Inputs | DimensionMerge", *join_keys: str) -> DataFrame:
    """Return one row per SKU, joined to its dimensions on ``join_keys`` (default: all). Unmatched keys yield nulls."""
    skus = inputs.table("dim_sku_info").selectExpr(
        "id AS sku_id", "sku_name", "spu_id", "tm_id AS trademark_id", "category3_id"
    )
    for join_key in join_keys or _DIMENSION_JOINS:
        table, columns = _DIMENSION_JOINS[join_key]
        skus = join_dimension(
            skus,
            inputs.table(table).selectExpr(f"id AS {join_key}", *columns),
            [join_key],
        )
    return skus


def _get_dimension_fields(sources: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(name for source in sources for name in DIMENSION_FIELDS[source])
    )


def _define_merged_table(name: str, sources: Sequence[str]) -> KeyedTable:
    fields = ("last_op", "last_delete", *_get_dimension_fields(sources))
    versioned_columns = ", ".join(
        f"{field} {versioned_type('string')}" for field in fields
    )
    return KeyedTable(
        name,
        f"source_table string, id string, {versioned_columns}",
        partition_by="source_table",
        key=("source_table", "id"),
        merge=combine,
        visible="last_op.value <> 'd'",
    )


class DimensionMerge(TableJob):
    """Merge inserts, updates and deletes into a stored copy of every dimension.

    Each column is versioned by the change that set it, so a late-arriving change never overwrites a newer one.
    """

    name = "dimension_merge"
    publishes = "copies"
    sources = tuple(DIMENSION_FIELDS)
    copies = _define_merged_table("dim_merged", sources)

    def prepare(self) -> None:
        if not self.copies.batch_count():
            snapshot = union_by_name(
                *(
                    self._stored(name).selectExpr("*", f"'{name}' AS source_table")
                    for name in self.sources
                )
            )
            initial_version = ("'r' AS op", "-1L AS ts_ms", "-1L AS msg_id")
            self.copies.write(
                self._stamped(snapshot.selectExpr("*", *initial_version)), 0
            )

    def source(self) -> DataFrame:
        fields = _get_dimension_fields(self.sources)
        changes = parse_changes(self.inputs.stream(CHANGE_TOPIC), self.sources, fields)
        return changes.select(
            "source_table",
            "id",
            "op",
            *CHANGE_ORDER,
            *(f"image.{name}" for name in fields),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.copies.upsert(self._stamped(batch), batch_id + 1)

    def present(self, df: DataFrame) -> DataFrame:
        delete_version = "(last_delete.ts_ms, last_delete.msg_id)"
        value_exprs = [
            f"if(({name}.ts_ms, {name}.msg_id) <= {delete_version}, NULL, {name}.value) AS {name}"
            for name in _get_dimension_fields(self.sources)
        ]
        return df.selectExpr(*self.public_key or self.copies.key, *value_exprs)

    def table(self, name: str) -> DataFrame:
        """Return the current state of ``dim_<source table>`` for lookups, reading only its partition."""
        source = name.removeprefix("dim_")
        return self.present(self.copies.read([source])).select(
            "id", *DIMENSION_FIELDS[source]
        )

    def _stored(self, source: str) -> DataFrame:
        if source == "base_dic":
            return read_dictionary(self.inputs).withColumnRenamed("dic_code", "id")
        return self.inputs.table(f"dim_{source}")

    def _stamped(self, changes: DataFrame) -> DataFrame:
        value_exprs = {"last_op": "op", "last_delete": "if(op = 'd', op, NULL)"} | {
            c: c for c in _get_dimension_fields(self.sources)
        }
        return changes.selectExpr(
            *self.copies.key,
            *(
                f"{versioned_value(expr)} AS {name}"
                for name, expr in value_exprs.items()
            ),
        )


class SkuDimensionMerge(DimensionMerge):
    """Merge inserts, updates and deletes into a stored copy of the SKU dimension only."""

    name = "sku_dimension_merge"
    public_key = ("id",)
    sources = ("sku_info",)
    copies = _define_merged_table("dim_sku_merged", sources)


def sku_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored SKU dimension with all SKU changes applied."""
    return SkuDimensionMerge.run_once(spark, data_dir)


def sku_dimension_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SKU with its product, trademark and three category levels."""
    return denormalize_skus(Inputs(spark, data_dir)).selectExpr(
        "sku_id", *SKU_ATTRIBUTES
    )
