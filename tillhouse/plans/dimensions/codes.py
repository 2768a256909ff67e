"""The code dictionary as a catalog table and as a hierarchy."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.graphs import find_ancestors
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.dictionary import lookup_code_name, read_dictionary
from tillhouse.sources.inputs import Inputs

logger = logging.getLogger(__name__)

DICTIONARY = SnapshotTable(
    "dim_base_dic", "rk string, info struct<dic_name: string, parent_code: string>"
)


def dictionary_catalog_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register a copy of the dictionary as the catalog table ``dim_base_dic`` and read it by name."""
    location = WarehouseLocation.or_scratch(spark, output)
    table = DICTIONARY.at(location)
    table.replace(
        Inputs(spark, data_dir)
        .table("dim_base_dic")
        .withColumnRenamed("dic_code", "rk")
    )

    catalog = Database(location, database)
    logger.info("tables in %s before: %s", catalog.name, catalog.tables())
    catalog.drop_table(table.name)
    catalog.create_table(table.name, table.schema, table.current_folders()[table.name])
    logger.info("tables in %s after: %s", catalog.name, catalog.tables())
    return spark.table(catalog.qualified(table.name)).select(
        "rk", "info.dic_name", "info.parent_code"
    )


def dictionary_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (code, ancestor) pairs for rolling facts up to any level. Terminates even with cycles."""
    dictionary = read_dictionary(Inputs(spark, data_dir))
    ancestors = find_ancestors(
        dictionary.selectExpr("dic_code AS node", "parent_code AS parent")
    )
    return lookup_code_name(
        ancestors, dictionary, "ancestor", "ancestor_name"
    ).selectExpr(
        "node AS dic_code", "ancestor AS ancestor_code", "depth", "ancestor_name"
    )
