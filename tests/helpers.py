"""Builders for small landed-feed tables used by the tests."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = datetime.datetime(2026, 9, 1, 0, 0, 0)


def feed_rows(payloads, part_no: int = 0, start_offset: int = 0, minute: int = 0, topic: str = "social-posts"):
    """Landed rows for payloads (str, bytes or None), one offset and one second apart,
    logged from ``minute`` minutes after the start of the test clock."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        ts = T0 + datetime.timedelta(minutes=minute, seconds=start_offset + i)
        rows.append((topic, part_no, start_offset + i, ts, value))
    return rows


def post(id_, text, **extra) -> str:
    """A post payload with the given id and text (made up for the tests)."""
    doc = {"created_at": "Tue Sep 01 00:00:00 +0000 2026", "id": id_, "id_str": str(id_), "text": text,
           "favorite_count": 1, "retweet_count": 0}
    doc.update(extra)
    return json.dumps(doc)


_ARROW_FEED = pa.schema([
    ("topic", pa.string()), ("part_no", pa.int32()), ("msg_offset", pa.int64()),
    ("log_ts", pa.timestamp("us", tz="UTC")), ("value", pa.binary()),
])


def write_feed(folder: str, rows, name: str = "feed_messages.parquet") -> str:
    """Land rows as one Parquet file, as the feed landing does."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
    ts = [t.replace(tzinfo=datetime.timezone.utc) for t in cols[3]]
    table = pa.table([list(cols[0]), list(cols[1]), list(cols[2]), ts, list(cols[4])], schema=_ARROW_FEED)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    # A file source takes new files in modification-time order; land each file a second after the last.
    landed = [os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)
              if f.startswith("feed_messages") and f != name]
    stamp = max(landed, default=os.path.getmtime(path) - 1) + 1
    os.utime(path, (stamp, stamp))
    return path


def copy_table(src_dir: str, dst_dir: str, name: str) -> None:
    os.makedirs(dst_dir, exist_ok=True)
    pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), os.path.join(dst_dir, f"{name}.parquet"))
