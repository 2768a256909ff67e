"""Tests for stateful jobs: micro-batch cost scales with batch size, not with stored device, user or order state."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows
from tests.messages import InputFolder, make_cdc_payload, make_log_payload
from tillhouse.functions.clock import DAY_MS
from tillhouse.operators.merging import combine
from tillhouse.plans.facts.log_split import LogSplit
from tillhouse.plans.facts.orders import OrderStatusHistory, UnpaidOrderAlerts
from tillhouse.plans.windows.page_views import PageViewWindow
from tillhouse.plans.windows.users import UserLoginWindow, UserRegisterWindow
from tillhouse.session import default_settings
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs
from tillhouse.streaming.jobs import CLUSTER_SETTINGS, Warehouse
from tillhouse.streaming.memory import StateTable

STATEFUL_JOBS = (
    LogSplit,
    PageViewWindow,
    UserLoginWindow,
    UserRegisterWindow,
    OrderStatusHistory,
    UnpaidOrderAlerts,
)


def rows_read_by_stage(spark) -> dict[int, int]:
    """Return the input record count of each recent stage from Spark's status store, keyed by stage ID."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = sc.statusStore().stageList(
        None, False, False, no_quantiles, jvm.java.util.ArrayList()
    )
    java_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.inputRecords() for stage in java_stages}


@pytest.fixture
def rows_read_after(spark, sample_dir, tmp_path):
    def measure_rows_read(state_key_count: int) -> int:
        root = tmp_path / str(state_key_count)
        folder = InputFolder(root / "input", sample_dir)
        warehouse = Warehouse(
            Inputs(spark, str(folder)), f"{root}/tables", f"{root}/state"
        )
        for keys, day in ((range(state_key_count), 0), ([0], 5)):
            folder.deliver(
                LOG_TOPIC,
                [
                    make_log_payload(f"m{n}", day * DAY_MS, "1", uid=str(n))
                    for n in keys
                ],
            )
            users = [
                make_cdc_payload("user_info", "c", day * DAY_MS, id=n) for n in keys
            ]
            orders = [
                make_cdc_payload(
                    "order_info",
                    "c",
                    day * DAY_MS,
                    id=f"{day}-{n}",
                    order_status="1001",
                )
                for n in keys
            ]
            folder.deliver(
                CHANGE_TOPIC,
                [
                    *users,
                    *orders,
                    make_cdc_payload("clock", "c", (day + 2) * DAY_MS, id=1),
                ],
            )
            last_stage_id = max(rows_read_by_stage(spark), default=-1)
            warehouse.run(*(job_cls(warehouse) for job_cls in STATEFUL_JOBS))
        return sum(
            row_count
            for stage_id, row_count in rows_read_by_stage(spark).items()
            if stage_id > last_stage_id
        )

    return measure_rows_read


def test_small_batch_reads_do_not_grow_with_state_size(rows_read_after):
    assert 0 < rows_read_after(3_000) <= rows_read_after(300) < 300


def test_batch_replay_is_idempotent_with_cluster_state_store(spark, house):
    state_table = StateTable(
        "m", "k string, day int, top int", key=("k", "day"), scope=("k",), merge=combine
    ).at(house.output)

    def update_state(batch_id, *rows):
        return state_table.updating(
            spark.createDataFrame(rows, state_table.schema), batch_id
        )

    with default_settings(spark, CLUSTER_SETTINGS):
        with update_state(
            0, (None, 1, 1), (None, 1, 2), (None, 2, 7), ("other", 1, 1)
        ) as (before_df, _):
            assert before_df is None
        for _ in range(2):
            with update_state(1, (None, 1, 5), ("new", 1, 0)) as (before_df, after_df):
                assert_rows(before_df, [(None, 1, 2), (None, 2, 7)])
                assert_rows(after_df, [(None, 1, 5), (None, 2, 7), ("new", 1, 0)])


def test_warehouse_continues_after_state_queries_finish_and_stops_on_job_failure(
    house, folder
):
    class FailOnSecondBatch(UserRegisterWindow):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            assert batch_id == 0, "made-up failure"
            folder.deliver(CHANGE_TOPIC, [make_cdc_payload("user_info", "c", 1, id=2)])

    folder.deliver(CHANGE_TOPIC, [make_cdc_payload("user_info", "c", 0, id=1)])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        house.run(FailOnSecondBatch(house), every="1 second")
    assert_rows(UserRegisterWindow(house).result().select("register_ct"), [(2,)])
