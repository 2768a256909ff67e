"""Check that each job's final result is independent of input batching, restarts and failures."""

import threading

import pytest

from tests.awkward import generate_edge_case_topics, write_edge_case_tables
from tests.background import submit_checks, selected_names
from tests.comparing import assert_matches_reference_sql, assert_rows
from tests.messages import InputFolder
from tests.test_results import QUERIES
from tillhouse.plans.exports import EXPORTABLE, ResultExport, compact_messages
from tillhouse.plans.layers import JOBS
from tillhouse.plans.windows.page_views import PageViewWindow
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.jobs import TableJob, Warehouse

NUM_BATCHES = 3
FAILING_BATCH = 1

RESUMABLE_JOBS = {name: (job, name) for name, job in JOBS.items() if name in QUERIES}
RESUMABLE_JOBS[PageViewWindow.name] = (PageViewWindow, "page_view_window")

# Compacting the exported messages of a keyed result, including tombstones, must also reproduce that result.
EXPORTED_JOBS = [
    name
    for name in EXPORTABLE
    if isinstance(getattr(JOBS[name], JOBS[name].publishes), KeyedTable)
]


class InjectedFailure(Exception):
    pass


def _inject_failure_after_first_write(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail one micro-batch of every job after its first table write, then retry the batch."""
    thread_state = threading.local()
    original_write = Table.write

    def write_then_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if getattr(thread_state, "doomed", False):
            thread_state.doomed = False
            raise InjectedFailure

    def build_writer(job):
        def process_batch(batch_df, batch_id):
            if batch_id == FAILING_BATCH:
                thread_state.doomed = True
                with pytest.raises(InjectedFailure):
                    job.apply(batch_df, batch_id)
            job.apply(batch_df, batch_id)

        return job.source().writeStream.foreachBatch(process_batch)

    monkeypatch.setattr(Table, "write", write_then_fail)
    monkeypatch.setattr(TableJob, "writer", build_writer)


@pytest.fixture(scope="module")
def resumed(request, spark, sample_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("resumed")
    input_dir = InputFolder(root / "input", sample_dir)
    write_edge_case_tables(input_dir)
    session = spark.newSession()
    # Dozens of streams run with only a few rows each, so two shuffle partitions are enough.
    session.conf.set("spark.sql.shuffle.partitions", 2)
    inputs = Inputs(session, str(input_dir))
    warehouse = Warehouse(inputs, f"{root}/tables", f"{root}/state")
    unlayered_warehouse = Warehouse(inputs, f"{root}/unlayered", f"{root}/state")
    jobs = {
        name: RESUMABLE_JOBS[name][0](
            unlayered_warehouse if name == PageViewWindow.name else warehouse
        )
        for name in selected_names(request)
    }
    exports = {
        name: ResultExport(job) for name, job in jobs.items() if name in EXPORTED_JOBS
    }
    topics = generate_edge_case_topics(seed=1)
    with pytest.MonkeyPatch.context() as monkeypatch:
        _inject_failure_after_first_write(monkeypatch)
        for batch_index in range(NUM_BATCHES):
            for topic, payloads in topics.items():
                input_dir.deliver(topic, payloads[batch_index::NUM_BATCHES])
            warehouse.run(*jobs.values())
            if exports:
                warehouse.run(*exports.values())
    warehouse.run(*jobs.values())

    def check_result(name):
        job = jobs[name]
        assert_matches_reference_sql(
            job.result(), RESUMABLE_JOBS[name][1], str(input_dir)
        )
        if name in exports:
            assert_rows(
                compact_messages(exports[name].result()),
                job.outgoing(job.published.read()).collect(),
            )

    return submit_checks(request, check_result)


@pytest.mark.parametrize("name", sorted(RESUMABLE_JOBS))
def test_result_is_correct_after_restarts_failures_and_late_data(resumed, name):
    resumed[name].result()
