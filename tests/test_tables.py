import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from tests.comparing import assert_rows
from tillhouse.folders import HadoopFileSystem
from tillhouse.operators.merging import latest
from tillhouse.sinks import tables
from tillhouse.sinks.tables import KeyedTable, WarehouseLocation, SnapshotTable, Table
from tillhouse.streaming.window_reports import create_window_report

SCHEMA = "part string, k int, version int, ds string"


@pytest.fixture
def location(spark, tmp_path):
    return WarehouseLocation(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_unwritten_table_is_empty(location):
    assert_rows(Table("t", SCHEMA, partition_by="ds").at(location).read(), [])


def test_batch_write_is_idempotent(location, rows):
    table = Table("t", SCHEMA).at(location)
    for _ in range(2):
        table.write(rows(("a", 1, 1, "01")), 0)
    assert_rows(table.read(), [("a", 1, 1, "01")])


def test_write_rejects_gap_in_batch_ids(location, rows):
    with pytest.raises(ValueError, match="lacks the batches before 3"):
        Table("t", SCHEMA).at(location).write(rows(), 3)


@pytest.mark.parametrize("failing_step", range(3))
def test_retry_completes_partial_split_write(location, rows, monkeypatch, failing_step):
    table = Table("t", SCHEMA, split_by="part").at(location)
    batch = [("a", 1, 1, "01"), ("b/../c", 2, 1, "01")]
    original_publish = HadoopFileSystem.publish
    steps = iter(range(10))

    def fail_once(fs, staging_path, path):
        if next(steps) == failing_step:
            raise OSError("made-up failure")
        original_publish(fs, staging_path, path)

    monkeypatch.setattr(HadoopFileSystem, "publish", fail_once)
    with pytest.raises(OSError):
        table.write(rows(*batch), 0)
    table.write(rows(*batch), 0)
    assert_rows(table.read(), batch)
    assert Path(table.path, "table_name=a", "batch=0").is_dir()


@pytest.mark.parametrize("split_by", [None, "part"])
def test_compaction_preserves_result_and_tombstones(
    location, rows, monkeypatch, split_by
):
    monkeypatch.setattr(tables, "COMPACTION_BATCHES", 2)
    merge = partial(latest, order=["abs(version)"])
    table = KeyedTable(
        "t", SCHEMA, split_by=split_by, partition_by="ds", key=("ds", "k"), merge=merge
    )
    table = replace(table, visible="version > 0").at(location)
    for batch_id, version in enumerate([1, -9, 3, 4, 5, 6, 7, 8]):
        table.upsert(
            rows(("a", 0, version, "01"), ("b", 1, batch_id + 1, "02")), batch_id
        )
        table.compact()
    assert table.batch_count() == 8
    assert table.history().count() == 6
    assert table.history(before=3).count() == 4
    assert_rows(table.read(), [("b", 1, 8, "02")])
    assert_rows(table.read(["02", "03"]), [("b", 1, 8, "02")])


def test_compaction_rewrites_only_affected_partitions_and_handles_moved_rows(
    location, rows, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_BATCHES", 2)
    merge = partial(latest, order=["version"])
    table = KeyedTable("t", SCHEMA, partition_by="ds", key=("k",), merge=merge).at(
        location
    )
    for batch_id, (k, ds) in enumerate(
        [(1, "01"), (2, "02"), (2, "03"), (3, "03"), (4, "04")]
    ):
        table.upsert(rows(("a", k, batch_id, ds)), batch_id)
        table.compact()
    assert sorted(
        path.name for path in Path(table.path, "_compacted/before=4").glob("ds=*")
    ) == ["ds=02", "ds=03"]
    assert_rows(
        table.history().select("k", "ds"), [(1, "01"), (2, "03"), (3, "03"), (4, "04")]
    )


def test_read_prunes_buckets_after_compaction(location, rows, as_if_large):
    table = KeyedTable(
        "t", SCHEMA, key=("k",), merge=partial(latest, order=["version"])
    ).at(location)
    for batch_id in range(20):
        table.write(
            rows(("a", batch_id, batch_id, "01"), ("a", batch_id + 1, batch_id, "01")),
            batch_id,
        )
        table.compact()
    assert Path(table.path, "_compacted/before=16").is_dir()
    assert {Path(file).parent.name for file in table.read(["3"]).inputFiles()} == {
        "bucket=3"
    }
    assert_rows(
        table.read().select("k", "version"), [(k, min(k, 19)) for k in range(21)]
    )


@pytest.mark.parametrize("split_by", [None, "part"])
def test_large_table_merges_only_partitions_with_multiple_batches(
    location, rows, as_if_large, split_by
):
    def merge_and_negate_version(versions_df, key):
        return latest(versions_df, key, ["version"]).selectExpr(
            "* EXCEPT (version)", "-version AS version"
        )

    table = KeyedTable(
        "t",
        SCHEMA,
        split_by=split_by,
        partition_by="ds",
        key=("ds", "k"),
        merge=merge_and_negate_version,
    ).at(location)
    for batch_id, days in enumerate(
        [["01", "02", None], ["02", "03", "04"], ["04", "05", None]]
    ):
        table.write(rows(*(("a", 1, batch_id + 1, day) for day in days)), batch_id)
    expected = [("01", 1), ("02", -2), ("03", 2), ("04", -3), ("05", 3), (None, -3)]
    assert_rows(table.read().select("ds", "version"), expected)


def test_large_table_deduplicates_keys_across_partitions(location, rows, as_if_large):
    merge = partial(latest, order=["version"])
    table = KeyedTable("t", SCHEMA, partition_by="ds", key=("k",), merge=merge).at(
        location
    )
    for batch_id, day in enumerate(["01", "02"]):
        table.write(rows(("a", 1, batch_id, day)), batch_id)
    assert_rows(table.read(), [("a", 1, 1, "02")])


def test_read_prunes_partitions(location, rows):
    table = Table("t", SCHEMA, partition_by="ds").at(location)
    table.write(rows(("a", 1, 1, "01"), ("a", 2, 1, "02")), 0)
    assert [Path(file).parent.name for file in table.read(["02"]).inputFiles()] == [
        "ds=02"
    ]
    assert_rows(table.read(["03"]), [])
    assert_rows(table.read([]), [])


def test_snapshot_replace_overwrites_all_rows(location, rows):
    table = SnapshotTable("t", SCHEMA).at(location)
    table.replace(rows(("a", 1, 1, "01")))
    table.replace(rows(("b", 2, 1, "01")))
    assert_rows(table.read(), [("b", 2, 1, "01")])


def test_window_report_writes_cumulative_totals(spark, location):
    report = create_window_report(
        "r", 10, {"n": "bigint"}, groups=["g"], visible="n > 0"
    ).at(location)
    for batch_id, deltas in enumerate(
        [[(1, None, 2), (1, "", 1)], [(9_999, None, 3), (2, "", -1)]]
    ):
        report.add(
            spark.createDataFrame(deltas, "ts bigint, g string, n bigint"),
            batch_id,
            "ts",
        )
    windows_df = report.read().select("stt", "edt", "cur_date", "g", "n")
    assert_rows(
        windows_df,
        [("1970-01-01 08:00:00", "1970-01-01 08:00:10", "1970-01-01", None, 5)],
    )
    files = Path(report.path, "batch=1").rglob("*.json")
    assert sorted(
        json.loads(line)["n"]
        for file in files
        for line in file.read_text().splitlines()
    ) == [0, 5]
