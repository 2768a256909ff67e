"""Command-line interface to run streaming jobs, inspect their stored results, and run batch reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.clock import DEFAULT_ZONE, in_zone
from tillhouse.plans.batch import REPORTS
from tillhouse.plans.exports import DESTINATIONS, EXPORTABLE, ResultExport
from tillhouse.plans.facts.trade import StoredTradeFacts
from tillhouse.plans.layers import (
    CORE_JOBS,
    JOBS,
    compute_control_totals,
    run_warehouse,
)
from tillhouse.session import SettingsError, build_session
from tillhouse.sources.inputs import Inputs, KafkaInputs
from tillhouse.streaming.jobs import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        raise SystemExit(f"tillhouse: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run)
    export = add_command("export", _export)
    show = add_command("show", _show)
    report = add_command("report", _report)
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }

    run.add_argument(
        "jobs",
        nargs="*",
        default=list(CORE_JOBS),
        metavar="JOB",
        help="default: the core jobs",
    )
    run.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these Kafka servers"
    )
    run.add_argument(
        "--source-option",
        help="an option for the topic source, such as maxFilesPerTrigger",
        **key_value_kwargs,
    )
    export.add_argument("job", choices=EXPORTABLE, metavar="JOB")
    export.add_argument("--to", required=True, choices=DESTINATIONS)
    export.add_argument(
        "--option", help="an option for the destination's connector", **key_value_kwargs
    )
    show.add_argument("job", choices=JOBS, metavar="JOB")
    report.add_argument("report", choices=REPORTS, metavar="REPORT")
    report.add_argument(
        "--stored-facts", action="store_true", help="read the trade facts from --output"
    )

    parser.set_defaults(input="", state=None)
    for subparser in (run, report):
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--set",
            dest="parameters",
            help="a parameter, as JSON or plain text",
            **key_value_kwargs,
        )
        subparser.add_argument(
            "--time-zone",
            default=DEFAULT_ZONE,
            help="the zone of all days and clock times",
        )
    for subparser in (run, export, show, report):
        subparser.add_argument(
            "--output",
            required=subparser is not report,
            help="folder of the warehouse's tables",
        )
    for subparser in (run, export):
        subparser.add_argument(
            "--state", required=True, help="folder for the saved progress"
        )
        subparser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
        )
    for subparser in (show, report):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all rows to this new folder as Parquet",
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_parameters(options: argparse.Namespace) -> dict[str, object]:
    parameters = {}
    for name, raw_value in options.parameters:
        try:
            parameters[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            parameters[name] = raw_value
    return parameters


def _list(_: argparse.Namespace) -> None:
    """List all jobs and reports."""
    for kind, entries in (("job", JOBS), ("report", REPORTS)):
        for name, entry in entries.items():
            print(f"{kind:7}{name:32}{entry.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run streaming jobs and their upstream dependencies, resuming from their checkpoints."""
    spark = build_session()
    source_options = dict(options.source_option)
    if options.kafka:
        inputs = KafkaInputs(
            spark,
            options.input,
            {"kafka.bootstrap.servers": options.kafka, **source_options},
        )
    else:
        inputs = Inputs(spark, options.input, source_options)
    warehouse = run_warehouse(
        options.jobs,
        inputs,
        options.output,
        options.state,
        options.every,
        options.time_zone,
        **_parse_parameters(options),
    )
    control_columns = {
        name: column for name, column in CORE_JOBS.items() if name in options.jobs
    }
    if control_columns:
        compute_control_totals(warehouse, control_columns).show(truncate=False)


def _export(options: argparse.Namespace) -> None:
    """Export changes in a job's result to topic directories, Kafka, a database or the console."""
    job = ResultExport(
        JOBS[options.job](_build_warehouse(options)), options.to, dict(options.option)
    )
    job.house.run(job, every=options.every)


def _show(options: argparse.Namespace) -> None:
    """Print or save the stored result of a job."""
    _write_or_show(JOBS[options.job](_build_warehouse(options)).result(), options.save)


def _report(options: argparse.Namespace) -> None:
    """Run a batch report and print or save it."""
    report = REPORTS[options.report]
    accepted_params = inspect.signature(report).parameters
    parameters = _parse_parameters(options)
    if unknown_params := parameters.keys() - accepted_params.keys():
        raise SettingsError(
            f"{options.report} has no parameter {', '.join(sorted(unknown_params))}"
        )
    parameters = {
        name: getattr(options, name)
        for name in ("output", "time_zone")
        if name in accepted_params
    } | parameters
    if options.stored_facts:
        if "facts" not in accepted_params or not options.output:
            raise SettingsError(
                "--stored-facts needs --output and a report on the trade facts"
            )
        parameters["facts"] = StoredTradeFacts(_build_warehouse(options))
    with in_zone(options.time_zone):
        _write_or_show(
            report(build_session(), options.input, **parameters), options.save
        )


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        Inputs(build_session(), options.input), options.output, options.state
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)
