import pytest

from tests.comparing import assert_matches_reference_sql
from tillhouse.cli import main
from tillhouse.plans.batch import REPORTS
from tillhouse.plans.layers import JOBS


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.cli.build_session", lambda: spark)


def test_list_prints_all_jobs_and_reports(capsys):
    main(["list"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        *JOBS,
        *REPORTS,
    ]


def test_report_reads_stored_fact_tables(spark, awkward_dir, tmp_path):
    output_args = ["--output", f"{tmp_path}/tables"]
    state_args = ["--state", f"{tmp_path}/state"]
    jobs = [
        "order_cancel_fact",
        "payment_success_fact",
        "refund_request_fact",
        "refund_paid_fact",
    ]
    main(["run", *jobs, "--input", awkward_dir, *output_args, *state_args])
    main(["export", "refund_paid_fact", "--to", "console", *output_args, *state_args])
    main(["show", "refund_paid_fact", *output_args, "--save", f"{tmp_path}/shown"])
    main(
        [
            "report",
            "daily_trade_summary",
            "--input",
            "unused",
            "--stored-facts",
            *output_args,
            "--save",
            f"{tmp_path}/day",
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/shown"), "refund_paid_fact", awkward_dir
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/day"), "daily_trade_summary", awkward_dir
    )


def test_report_parameters_are_parsed_and_validated(spark, awkward_dir, tmp_path):
    command = ["report", "late_record_audit", "--input", awkward_dir]
    main([*command, "--set", "delays_s=[60]", "--save", f"{tmp_path}/late"])
    assert {
        row.delay_s for row in spark.read.parquet(f"{tmp_path}/late").collect()
    } == {60}
    with pytest.raises(SystemExit, match="no parameter delay"):
        main([*command, "--set", "delay=1"])
