"""Corpus table readers and column expressions shared by the operators."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

from tillhouse.operators.sizes import estimate_source_bytes
from tillhouse.session import SettingsError, store

# Text is far more expensive to process than to read, so even this much input justifies a separate task.
_BYTES_PER_TASK = 1 << 20
_UNSPLIT_FILE_BYTES = 128 << 20
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_MIN_SPLITS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single file too small to be split is repartitioned to use the idle cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = estimate_source_bytes(df)
    num_partitions = min(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if (
        num_partitions > 1
        and size_bytes < _UNSPLIT_FILE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions, df.columns[0])
    return df


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def flatten_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``result_cols``, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *result_cols)


def ensure_deterministic(df: DataFrame) -> DataFrame:
    """Return ``df`` with rows, partitioning and ordering that are stable across evaluations and task retries.

    A file scan is already deterministic once its split size is independent of the number of live executors, so
    this pins the session's ``spark.sql.files.minPartitionNum`` if it is unset. Any other plan is materialized.
    """
    spark = df.sparkSession
    if spark.conf.get(_SPLITS_SETTING, None) is None:
        spark.conf.set(
            _SPLITS_SETTING, max(spark.sparkContext.defaultParallelism, _MIN_SPLITS)
        )
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_file_scan = (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().getClass().getName().endswith("FsRelation")
    )
    return df if is_file_scan else store(df)
