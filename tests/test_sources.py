"""Tests for payload parsing and connectors. The malformed payloads are synthetic."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from tests.comparing import assert_rows
from tillhouse.plans.ingest.cleaning import RedeliveryDedup
from tillhouse.session import get_checkpoint_dir
from tillhouse.sinks.external import to_kafka_messages
from tillhouse.sources.inputs import KafkaInputs, from_kafka
from tillhouse.sources.jdbc import KeyRange, build_jdbc_options
from tillhouse.sources.payloads import prefilter_payloads, parse_payload
from tillhouse.streaming.jobs import Warehouse


def _create_payloads_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload string")


def test_exact_numbers_preserves_numeric_literals(spark):
    long_text = 'x\\":1.50, ' * 20_000
    payload = (
        f'{{"a":12.50,"b": -12345678.90 ,"c":1E+3,"d":7,"e":"{long_text}","f":0.10}}'
    )
    schema = ", ".join(f"{name} string" for name in "abcdef")
    doc = (
        parse_payload(_create_payloads_df(spark, [payload]), schema, exact_numbers=True)
        .first()
        .doc
    )
    assert tuple(doc)[:6] == (
        "12.50",
        "-12345678.90",
        "1E+3",
        "7",
        long_text.replace("\\", ""),
        "0.10",
    )


def test_is_object_rejects_truncated_and_non_object_payloads(spark):
    payload = '{"a":"1","b":{"c":"text","d":[1,2.5]}}'
    payloads = [payload[:end] for end in range(len(payload) + 1)] + [
        f"[{payload}]",
        "null",
        '{"b":"wrong shape"}',
        None,
    ]
    parsed_df = parse_payload(
        _create_payloads_df(spark, payloads),
        "a string, b struct<c: string>",
        exact_numbers=True,
    )
    assert_rows(
        parsed_df.filter("is_object").select("payload"),
        [(payload,), ('{"b":"wrong shape"}',)],
    )


def test_payload_is_parsed_once_with_multiple_filters(spark):
    parsed_df = parse_payload(_create_payloads_df(spark, ["{}"]), "a string, b string")
    plan = (
        parsed_df.filter("is_object AND doc.a = '1'")
        .filter("doc.b = '2'")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("from_json(") == 1


def test_prefilter_keeps_unicode_escaped_names(spark):
    expected = ['{"t":"cart_info"}', '{"t":"c\\u0061rt_info"}']
    assert_rows(
        prefilter_payloads(
            _create_payloads_df(spark, [*expected, '{"t":"other"}']), ["cart_info"]
        ),
        [(payload,) for payload in expected],
    )


def test_from_kafka_converts_records_to_topic_messages(spark):
    sent_at = datetime.fromtimestamp(5, UTC)
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = spark.createDataFrame(
        [(b"m1", b"{}", 2, 1, sent_at), (None, None, 3, 0, sent_at)], schema
    )
    assert_rows(
        from_kafka(kafka_df), [(65_538, 5_000, "m1", "{}"), (3, 5_000, None, None)]
    )


def test_kafka_dedup_keeps_earliest_arrival(spark, tmp_path):
    job = RedeliveryDedup(Warehouse(KafkaInputs(spark, "unused"), str(tmp_path)))
    duplicates_df = spark.createDataFrame(
        [(9, 1), (2, 5)], "msg_id bigint, arrival_ms bigint"
    )
    deduplicated_df = job.kept.merged(
        duplicates_df.selectExpr("*", "0 AS day", "0 AS digest", "0 AS revision")
    )
    assert_rows(deduplicated_df.select("msg_id"), [(9,)])


def test_to_kafka_messages_routes_by_topic_column(spark):
    df = spark.createDataFrame([("fact_a", 1)], "sink string, id int")
    assert_rows(
        to_kafka_messages(df, "sink", "id"),
        [("fact_a", "1", '{"sink":"fact_a","id":1}')],
    )


def test_key_range_partitions_jdbc_read():
    options = build_jdbc_options(
        {"url": "jdbc:made-up"}, "sku_info", KeyRange("id", 0, 100, 4)
    )
    assert (
        options["dbtable"],
        options["partitionColumn"],
        options["numPartitions"],
    ) == ("sku_info", "id", "4")


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
