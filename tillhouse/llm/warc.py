"""Write web pages to WARC archives, and read archives of any size in parallel byte ranges.

Tasks open the files with PyArrow, which supports local and mounted file systems, HDFS and common object stores.
"""

import base64
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    expr,
    least,
    length,
    lpad,
    sha1,
    sha2,
    substring,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.folders import HadoopFileSystem
from tillhouse.llm.corpus import read_table, sanitize_text
from tillhouse.llm.kernels.warc_records import compress_record, read_records_in_range
from tillhouse.operators.salting import salted_join
from tillhouse.session import new_scratch_path, store

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(
        range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INT + 1]
    ), '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM response_id, 'response', 'revisit') AS record_type,
    if(page_id IS NOT DISTINCT FROM response_id, NULL, response_id) AS refers_to
FROM payloads
"""

_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is stored as a
    response and the others as revisits that refer to it. The ID is written to the Page-ID header. Each task
    writes one archive to a hidden temporary file and renames it on completion, so task retries are idempotent.

    A null html becomes an empty payload, and payloads are never truncated. A null or empty url becomes
    about:blank; characters that are invalid in a header are percent-encoded. A page with a null ID has no Page-ID
    and is a revisit of any identical page that has one. Duplicate rows are written as identical records. Empty
    input produces an empty directory. Other columns are ignored.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, output_dir)
    if hadoop_fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    hadoop_fs.create(output_dir)
    output_uri = hadoop_fs.qualified(output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content_key", unhex(sha2("payload", 256)))
    groups = payloads.where(length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    duplicates = store(
        groups.agg(
            F.max("page_id").alias("response_id"), count("*").alias("copies")
        ).where("copies > 1")
    )
    records = salted_join(
        payloads, duplicates, ["content_key"], "page_id", "left", counted_in="copies"
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_member := next(gzip_members, None):
            filesystem, base_path = _resolve_filesystem(output_uri)
            temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
            record_count = 0
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as archive:
                for member in chain([first_member], gzip_members):
                    archive.write(member)
                    record_count += 1
            filesystem.move(
                temp_path,
                f"{base_path}/part-{TaskContext.get().partitionId():05d}.warc.gz",
            )
            yield pa.record_batch({"records": [record_count]})

    return (
        records.mapInArrow(write_archive, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _build_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['content_key'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    is_revisit = page["response_id"] not in (None, page["page_id"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": make_record_id(page["response_id"]) if is_revisit else None,
        "WARC-Profile": (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if is_revisit
            else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return compress_record(
        fields, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, which must contain one gzip member per record.

    Returns ``path``, ``offset``, ``fields`` (the header, with lowercase names) and ``payload`` (the raw block
    without HTTP headers). Files are split into ranges of ``split_bytes`` and need no index: a task scans its
    range for the gzip magic bytes, accepts a candidate once it decodes as a WARC record, and reads the records
    that start inside the range. The result is independent of ``split_bytes``.

    A record may span many ranges or contain a nested archive. Empty files and directories produce no rows.
    A corrupt or truncated archive fails the job with an error that reports the file and the offset.
    """
    listing = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz"
    ).select("path", "length")
    starts = listing.where("length > 0").selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    ranges = starts.withColumn("end", least(col("start") + split_bytes, "length"))
    range_count, total_bytes = ranges.agg(
        count("*"), F.sum(col("end") - col("start"))
    ).first()
    partitions_by_size = ceil((total_bytes or 1) / max(split_bytes, _BATCH_BYTES))
    num_partitions = max(
        partitions_by_size, min(range_count, spark.sparkContext.defaultParallelism)
    )
    return ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for record in read_records_in_range(
                    file, split["length"], split["start"], split["end"]
                ):
                    values = (
                        split["path"],
                        record.start,
                        list(record.fields.items()),
                        record.payload(),
                    )
                    rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
                    buffered_bytes += len(record.block) + record.end - record.start
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except OSError as error:
                raise OSError(f"{split['path']}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _base32_sha1(payload: Column) -> Column:
    hex_digest = sha1(payload)
    chunks = [
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return their record metadata, resolving revisits to their responses."""
    archive_dir = new_scratch_path(spark)
    write_warc(read_table(spark, sf_dir, "pages"), archive_dir)
    records = store(
        read_warc(spark, archive_dir).select(
            col("fields")["page-id"].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            _base32_sha1(col("payload")).alias("payload_digest"),
            col("fields")["warc-type"].alias("record_type"),
            expr("coalesce(fields['warc-refers-to'], fields['warc-record-id'])").alias(
                "response"
            ),
        )
    )
    responses = records.where("record_type = 'response'")
    targets = responses.selectExpr(
        "response", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    resolved = salted_join(revisits, targets, ["response"], "page_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")
