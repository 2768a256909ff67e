import gzip
import io
import random

import pytest

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.rows import EDGE_CASE_TEXTS, save, with_conflicting_columns
from tillhouse.llm.kernels.warc_records import compress_record, read_records_in_range
from tillhouse.llm.warc import ARCHIVED_PAGES_SQL, archived_pages, read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block: bytes, level: int = 4) -> bytes:
    return compress_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2025"},
        block,
        level,
    )


def read_in_ranges(archive: bytes, step: int) -> list[bytes]:
    size = len(archive)
    splits = (
        read_records_in_range(io.BytesIO(archive), size, start, min(start + step, size))
        for start in range(0, size, step)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_archived_pages_match_reference_sql(spark, request, data):
    input_dir = request.getfixturevalue(data)
    assert_matches_sql(archived_pages(spark, input_dir), ARCHIVED_PAGES_SQL, input_dir)


def test_handles_edge_case_pages_and_payload_skew(spark, tmp_path, as_if_large):
    # The last URL is a synthetic CRLF header injection attempt.
    urls = [
        None,
        "",
        "https://example.com/é x",
        "https://example.com/\r\nWARC-Type: revisit\r\n\r\n",
    ]
    rows = [
        (page_id, urls[i % 4], html)
        for i, (page_id, html) in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (page_id, None, "WARC/1.1\r\n\r\nsame") for page_id in [None, *range(100, 500)]
    ]
    input_dir = save(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        tmp_path,
        "pages",
    )
    assert_matches_sql(archived_pages(spark, input_dir), ARCHIVED_PAGES_SQL, input_dir)


def test_read_warc_matches_gzip_reader_for_any_split_size(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, f"https://example.com/{n}", "ab" * (n % 5)) for n in range(60)],
        PAGES_SCHEMA,
    )
    warc_dir = tmp_path / "with space"
    assert write_warc(pages_df.coalesce(1), str(warc_dir), min_revisit_bytes=8) == 60
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in warc_dir.glob("*.gz")
        )
        == 60
    )
    revisit_ids = range(4, 59, 5)
    expected = [
        (n, "revisit", "") if n in revisit_ids else (n, "response", "ab" * (n % 5))
        for n in range(60)
    ]
    for split_bytes in (97, 1 << 20):
        records_df = read_warc(spark, str(warc_dir), split_bytes)
        assert_rows(
            records_df.selectExpr(
                "int(fields['page-id'])", "fields['warc-type']", "string(payload)"
            ),
            expected,
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(warc_dir))


@pytest.mark.parametrize("step", [1, 2, 3, 50, 4_099, 1 << 20])
def test_gzip_headers_inside_payloads_are_not_parsed_as_records(step):
    # Synthetic payloads, stored uncompressed: bare gzip magic bytes, non-WARC gzip data, and a nested archive.
    noise = random.Random(0).randbytes(20_000)
    blocks = [
        b"plain",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner") * 3,
        noise,
        b"",
    ]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), step
        )
        == blocks
    )


@pytest.mark.parametrize("step", [1_000, 70_000, 1 << 20])
def test_corrupt_archive_raises_error(step):
    archive = b"".join(
        make_gzip_member(random.Random(n).randbytes(9_000)) for n in range(30)
    )
    # Deliberately corrupt the archive at each of three offsets, and also by truncating it.
    corrupt_archives = [
        archive[:offset] + b"broken" + archive[offset + 6 :]
        for offset in (0, 71_000, 200_000)
    ]
    for corrupt_archive in [*corrupt_archives, archive[:-5]]:
        with pytest.raises(OSError, match="damaged"):
            read_in_ranges(corrupt_archive, step)
