"""Rule-based routing from the change topic for simple facts that need no dedicated job."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import format_map_entries
from tillhouse.operators.salting import salted_join
from tillhouse.operators.sizes import collect_if_small
from tillhouse.plans.dimensions.rules import PROJECTED_FIELDS, read_rule_history
from tillhouse.sinks.external import to_kafka_messages
from tillhouse.sinks.tables import Table
from tillhouse.sources.changes import MAX_PRESELECTED_TABLES, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.jobs import TableJob


def build_fact_rule_periods(rule_history: DataFrame) -> DataFrame:
    """Return each fact rule with its validity period. Periods for the same route never overlap.

    A rule expires at the earliest effective time of any subsequent change to its route.
    """
    later_changes_window = """PARTITION BY source_table, change_op ORDER BY seq DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    rules = rule_history.filter("kind = 'fact' AND change_op IS NOT NULL")
    rule_periods = rules.selectExpr(
        "*", f"min(ts_ms) OVER ({later_changes_window}) AS until_ms"
    ).filter("op <> 'd'")
    return rule_periods.selectExpr(
        "source_table",
        "change_op AS op",
        "ts_ms AS from_ms",
        "until_ms",
        "sink_table",
        "column_names",
    )


def route_changes(messages: DataFrame, rule_periods: DataFrame) -> DataFrame:
    """Return changes that match a rule valid at their event time, with its ``sink_table`` and projected ``fields``."""
    source_tables = (
        collect_if_small(
            rule_periods.select("source_table").distinct(), MAX_PRESELECTED_TABLES
        )
        or ()
    )
    with_rules = salted_join(
        parse_changes(messages, source_tables),
        rule_periods,
        ["source_table", "op"],
        "msg_id",
    )
    return with_rules.filter(
        "ts_ms >= from_ms AND (until_ms IS NULL OR ts_ms < until_ms)"
    ).selectExpr(
        "msg_id",
        "source_table",
        "op",
        "ts_ms",
        "sink_table",
        f"{PROJECTED_FIELDS} AS fields",
    )


class FactRouting(TableJob):
    """Write each change as JSON to its rule's target topic directory. Rules are reloaded for each batch."""

    name = "fact_routing"
    publishes = "topics"
    topics = Table(
        "dwd_routed",
        """msg_id bigint, source_table string, op string, ts_ms bigint, sink_table string,
        fields map<string, string>""",
        format="json",
        split_by="sink_table",
    )

    def source(self) -> DataFrame:
        return self.inputs.stream(CHANGE_TOPIC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.topics.write(
            route_changes(
                batch_df, build_fact_rule_periods(read_rule_history(self.inputs))
            ),
            batch_id,
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (fields)", f"{format_map_entries('fields')} AS fields"
        )

    def outgoing(self, df: DataFrame) -> DataFrame:
        """Serialize each change's projected fields and event time as an unkeyed Kafka message for its target topic."""
        fields_expr = "CAST(map_filter(fields, (name, _) -> name <> 'ts_ms') AS map<string, variant>)"
        value_expr = (
            f"to_json(map_concat({fields_expr}, map('ts_ms', CAST(ts_ms AS variant))))"
        )
        return to_kafka_messages(df, "sink_table", value=value_expr)


def fact_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every routed change with its fact topic and its projected fields as ``name=value``."""
    return FactRouting.run_once(spark, data_dir)
