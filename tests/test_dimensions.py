"""End-to-end dimension tests, from routing rules and CDC events to the catalog, lookups and downstream topics."""

import json
from pathlib import Path

from tests.comparing import assert_rows
from tests.messages import MIDNIGHT_MS, make_cdc_payload, make_rule
from tillhouse.functions.clock import DAY_MS
from tillhouse.plans.dimensions.serving import DimensionCatalog
from tillhouse.plans.dimensions.sync import DimensionSync
from tillhouse.plans.exports import ResultExport, publish_results, replay_messages
from tillhouse.plans.facts.named_lines import order_line_wide_synced
from tillhouse.plans.ingest.mirror import ChangeCompaction
from tillhouse.sources.inputs import CHANGE_TOPIC

SINK_CONFIG = {"sink_table": "dim_t", "sink_row_key": "id"}


def test_catalog_tables_are_created_populated_shared_recreated_and_dropped(
    spark, house, folder, run
):
    job = DimensionCatalog(house)
    rules = [
        make_rule(1, "dim", "r", 0, sink_columns="name,b", **SINK_CONFIG),
        make_rule(
            2, "dim", "r", 0, source_table="u", sink_columns="name", **SINK_CONFIG
        ),
        make_rule(3, "dim", "u", 9, sink_columns="c,odd name", **SINK_CONFIG),
        make_rule(4, "dim", "d", 20, **SINK_CONFIG),
    ]

    def run_and_query(rule_count, columns, *payloads):
        folder.store("route_config", rules[:rule_count])
        run(job, *payloads)
        return spark.sql(f"SELECT _row_key, {columns} FROM {job.catalog.name}.dim_t")

    inserts = [
        make_cdc_payload("u", "c", 2, id=1, name="new"),
        *(make_cdc_payload("t", "c", 1, id=n, name="old", b=n) for n in (1, 2)),
    ]
    assert_rows(
        run_and_query(2, "name, b", *inserts), [("1", "new", "1"), ("2", "old", "2")]
    )
    assert_rows(
        run_and_query(2, "name, b", make_cdc_payload("u", "d", 3, id=2)),
        [("1", "new", "1")],
    )
    assert_rows(
        run_and_query(3, "name, c", make_cdc_payload("t", "c", 9, id=3, c=7)),
        [("1", "new", None), ("3", None, "7")],
    )
    folder.store("route_config", rules)
    assert_rows(run(job, make_cdc_payload("other", "c", 21, id=1)), [])
    assert job.catalog.tables() == []


def test_new_rule_backfills_only_from_archive_partitions_in_its_date_range(
    house, folder, run
):
    job = DimensionSync(house)
    folder.store("route_config", [])
    run(
        job,
        *(make_cdc_payload("t", "c", day * DAY_MS, id=day, a=1) for day in range(3)),
    )
    # Deliberately corrupt these files to verify that neither the topic nor an earlier partition is reread.
    for file in [
        *Path(job.archive.path).glob("*/day=2025-03-01/*.parquet"),
        *folder.path.glob("db_topic.parquet/*"),
    ]:
        file.write_bytes(b"spoilt")
    folder.store(
        "route_config",
        [make_rule(1, "dim", "c", DAY_MS, sink_columns="a", **SINK_CONFIG)],
    )
    assert_rows(
        run(job, make_cdc_payload("other", "c", 0, id=1)).select("row_key"),
        [("1",), ("2",)],
    )


def test_order_line_is_enriched_with_late_arriving_sku(spark, folder):
    order_changes = [
        make_cdc_payload("order_detail", "c", 5, id=1, order_id=1, sku_id="new"),
        make_cdc_payload("order_info", "c", 5, id=1),
    ]
    dim_changes = [
        make_cdc_payload(
            "sku_info", "c", 0, id="new", sku_name="kettle", tm_id="mark", spu_id="gone"
        )
    ]
    dim_changes += [
        make_cdc_payload("base_trademark", "u", ms, id="mark", tm_name=name)
        for ms, name in ((9, "renamed"), (1, "old"))
    ]
    dim_changes += [
        make_cdc_payload("spu_info", op, ms, id="gone", spu_name="range")
        for ms, op in enumerate("cd")
    ]
    folder.deliver(CHANGE_TOPIC, order_changes + dim_changes)
    lines_df = order_line_wide_synced(spark, str(folder)).select(
        "sku_name", "trademark_name", "spu_id", "spu_name"
    )
    assert_rows(lines_df, [("kettle", "renamed", "gone", None)])


def test_deleted_rows_and_expired_rules_emit_tombstones(house, folder):
    rules = [
        make_rule(1, "dim", "r", 0, sink_columns="a,b", **SINK_CONFIG),
        make_rule(2, "dim", "u", 7, sink_columns="b", **SINK_CONFIG),
    ]
    batches = [
        (1, [make_cdc_payload("t", "c", 1, id=n, a=n) for n in (1, 2, 3)]),
        (
            1,
            [
                make_cdc_payload("t", "d", 2, id=1),
                make_cdc_payload("t", "u", 8, id=2, b=5),
                make_cdc_payload("t", "u", 2, id=3, a=3),
            ],
        ),
        (2, [make_cdc_payload("t", "d", 9, id=4)]),
    ]
    for rule_count, payloads in batches:
        folder.store("route_config", rules[:rule_count])
        folder.deliver(CHANGE_TOPIC, payloads)
        messages_df = publish_results(house, ["dimension_sync"])
    expected = [(0, n, f'{{"a":"{n}"}}') for n in (1, 2, 3)]
    expected += [
        (1, 1, None),
        (1, 2, '{"a":"2","b":"5"}'),
        (2, 2, '{"b":"5"}'),
        (2, 3, None),
    ]
    assert_rows(
        messages_df,
        [
            ("dim_t", f'{{"row_key":"{n}"}}', value, load_id)
            for load_id, n, value in expected
        ],
    )
    assert_rows(replay_messages(messages_df), [("dim_t", "2", ["b=5"])])


def test_messages_are_flattened_and_routed_to_configured_topic(house, folder):
    rule_fields = {
        "source_table": "cart_info",
        "source_type": "insert",
        "sink_table": "Carts",
        "sink_columns": "sku_num",
    }
    folder.store("route_config", [make_rule(1, "fact", "r", 0, **rule_fields)])
    folder.deliver(
        CHANGE_TOPIC, [make_cdc_payload("cart_info", "c", 0, id=1, sku_num=2)]
    )
    messages = publish_results(house, ["fact_routing", "cart_lake_merge"]).collect()
    assert [
        (message.topic, message.key, json.loads(message.value)) for message in messages
    ] == [
        ("Carts", None, {"sku_num": "2", "ts_ms": MIDNIGHT_MS}),
        (
            "cart_lake_merge",
            '{"id":1,"ds":"20250301"}',
            {"id": 1, "ds": "20250301", "ts_ms": MIDNIGHT_MS, "sku_num": 2},
        ),
    ]


def test_upsert_topic_receives_latest_rows_and_tombstones_despite_late_events(
    house, run, monkeypatch
):
    sent = []
    monkeypatch.setattr(
        "tillhouse.sinks.external.send_to_kafka",
        lambda messages_df, _: sent.extend(messages_df.collect()),
    )
    for op, offset_ms in (("u", 5), ("c", 1), ("d", 9)):
        run(ChangeCompaction(house), make_cdc_payload("sku_info", op, offset_ms, id=7))
        house.run(ResultExport(ChangeCompaction(house), "kafka"))
    assert {message[:2] for message in sent} == {
        (ChangeCompaction.name, '{"source_table":"sku_info","row_id":"7"}')
    }
    assert [message.value and json.loads(message.value)["op"] for message in sent] == [
        "u",
        None,
    ]
