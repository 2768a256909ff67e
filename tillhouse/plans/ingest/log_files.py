"""Ingestion of application log files into a topic."""

from pyspark.sql import DataFrame

from tillhouse.folders import NO_FILE_AGE_LIMIT_OPTIONS
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.streaming.jobs import FileSinkJob, Warehouse


class LogFileIngest(FileSinkJob):
    """Ingest every line of new log files unchanged, tagged with the date from its directory name.

    Files are expected in ``<log_dir>/<yyyyMMdd>/`` or ``<log_dir>/ds=<yyyyMMdd>/`` and must be complete
    when they appear. The checkpoint tracks which files have been ingested.
    """

    name = "log_file_ingest"
    folder_name = "ods_log_lines"
    schema = "ds string, line string"

    def __init__(self, warehouse: Warehouse, log_dir: str | None = None) -> None:
        super().__init__(warehouse)
        self.log_folder = log_dir or f"{warehouse.inputs.folder}/log_files"

    def rows(self) -> DataFrame:
        log_lines = self.house.spark.readStream.options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        ).text(self.log_folder, recursiveFileLookup=True)
        day_expr = r"regexp_extract(_metadata.file_path, r'([0-9]{8})/[^/]*$', 1)"
        return log_lines.selectExpr(f"{day_expr} AS ds", "value AS line")

    def result(self) -> DataFrame:
        """Count the occurrences of each distinct log line per day."""
        return aggregate_by_key(super().result(), ["ds", "line"], "count(*) AS copy_ct")
