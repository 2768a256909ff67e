"""Helpers for building topic messages and input folders. All generated data is synthetic test data."""

import json
import os
import shutil
import time
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, SCHEMAS

# 2025-03-01 00:00:00 in the shop's time zone.
MIDNIGHT_MS = 1_740_758_400_000

_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_id": pa.int64(),
        "arrival_ms": pa.int64(),
        "sender": pa.string(),
        "payload": pa.string(),
    }
)


def make_cdc_payload(
    table: str, op: str, offset_ms: int, before: dict | None = None, **row
) -> str:
    """Build a CDC payload timestamped ``offset_ms`` after midnight. ``before`` holds the old values of updated columns."""
    images = (
        {"before": row, "after": None}
        if op == "d"
        else {"before": before and row | before, "after": row}
    )
    return json.dumps(
        {
            **images,
            "source": {"db": "shop", "table": table},
            "op": op,
            "ts_ms": MIDNIGHT_MS + offset_ms,
        }
    )


def make_log_payload(
    mid: str, offset_ms: int, is_new: str = "0", uid: str | None = None, **sections
) -> str:
    """Build a log record payload timestamped ``offset_ms`` after midnight."""
    return json.dumps(
        {
            "common": {"mid": mid, "is_new": is_new, "uid": uid},
            **sections,
            "ts": MIDNIGHT_MS + offset_ms,
        }
    )


def make_rule(seq: int, kind: str, op: str, offset_ms: int, **fields) -> dict:
    """Build a routing rule history row. The source table defaults to ``t``."""
    return {
        "seq": seq,
        "kind": kind,
        "op": op,
        "ts_ms": MIDNIGHT_MS + offset_ms,
        "source_table": "t",
        **fields,
    }


class InputFolder:
    """An input folder seeded with the sample's static tables and empty topics that ``deliver`` appends to."""

    def __init__(self, path: Path, sample_dir: str) -> None:
        self.path = path
        self.delivered = 0
        self.delivered_at = 0.0
        for name in SCHEMAS:
            if name in (LOG_TOPIC, CHANGE_TOPIC):
                (path / f"{name}.parquet").mkdir(parents=True)
            else:
                shutil.copyfile(
                    f"{sample_dir}/{name}.parquet", path / f"{name}.parquet"
                )

    def __str__(self) -> str:
        return str(self.path)

    def deliver(self, topic: str, payloads: Sequence[str | None]) -> None:
        """Append one Parquet file of messages to a topic, continuing the message IDs from the previous batch."""
        numbered_payloads = enumerate(payloads, start=self.delivered + 1)
        rows = [
            {
                "msg_id": msg_id,
                "arrival_ms": MIDNIGHT_MS + msg_id * 97_003,
                "sender": f"s{msg_id % 3}",
                "payload": payload,
            }
            for msg_id, payload in numbered_payloads
        ]
        self.delivered += len(rows)
        topic_dir = self.path / f"{topic}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, _MESSAGE_SCHEMA), topic_dir / "_unfinished"
        )
        # The file stream source orders files by millisecond modification time, which can tie for back-to-back writes.
        self.delivered_at = max(time.time(), self.delivered_at + 0.01)
        os.utime(topic_dir / "_unfinished", (self.delivered_at, self.delivered_at))
        (topic_dir / "_unfinished").rename(
            topic_dir / f"part-{len(list(topic_dir.iterdir()))}.parquet"
        )

    def store(self, table: str, rows: Sequence[dict]) -> None:
        """Overwrite a static table with ``rows``, preserving its schema."""
        table_path = self.path / f"{table}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(table_path)), table_path
        )
