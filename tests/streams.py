"""Helpers that deliver invented topic messages as files, one batch per file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

T0 = dt.datetime(2016, 9, 4, 0, 0, 1, tzinfo=dt.timezone.utc)
TOPIC_ARROW_SCHEMA = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string())])


def deliver(batches: list[list[str | None]], topic: str = "t", step_seconds: int = 2) -> str:
    """Write each batch of message values as its own Parquet file; batch i
    arrives at T0 + i * step_seconds.  Returns the folder."""
    folder = tempfile.mkdtemp(prefix="topic-")
    offset = 0
    for i, values in enumerate(batches):
        ts = T0 + dt.timedelta(seconds=i * step_seconds)
        rows = {"topic": [], "partition": [], "offset": [], "timestamp": [], "key": [],
                "value": []}
        for v in values:
            rows["topic"].append(topic)
            rows["partition"].append(0)
            rows["offset"].append(offset)
            rows["timestamp"].append(ts)
            rows["key"].append(None)
            rows["value"].append(v)
            offset += 1
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(pa.table(rows, schema=TOPIC_ARROW_SCHEMA), path)
        stamp = 1_000_000_000 + i * 10
        os.utime(path, (stamp, stamp))
    return folder


def run_dir() -> str:
    return tempfile.mkdtemp(prefix="job-")


def stages_run(spark, query) -> int:
    """Stages that a finished stream has run, without those that were skipped."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    stages = {s: tracker.getStageInfo(s) for job in jobs for s in job.stageIds}
    return sum(s is not None and s.numCompletedTasks > 0 for s in stages.values())


def deliver_table(path: str, parts: int) -> str:
    """Copy a topic table into ``parts`` files cut at arrival-time boundaries,
    delivered in arrival order.  Returns the folder."""
    table = pq.read_table(path).sort_by([("timestamp", "ascending")])
    folder = tempfile.mkdtemp(prefix="topic-")
    n = table.num_rows
    ts = table.column("timestamp").to_pylist()
    start = 0
    for i in range(parts):
        end = n if i == parts - 1 else max(start, (n * (i + 1)) // parts)
        while 0 < end < n and ts[end] == ts[end - 1]:
            end += 1  # keep equal arrival times in one delivery
        file = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(start, end - start), file)
        stamp = 1_000_000_000 + i * 10
        os.utime(file, (stamp, stamp))
        start = end
    return folder


def deliver_by_partition(path: str, parts: int = 2) -> str:
    """Copy a topic table so that one topic partition comes after the other, each
    in ``parts`` files: the last one lags behind by the whole topic.  Returns the folder."""
    table = pq.read_table(path)
    folder = tempfile.mkdtemp(prefix="topic-")
    number = 0
    for partition in sorted(set(table.column("partition").to_pylist()), reverse=True):
        rows = table.filter(pc.equal(table.column("partition"), partition)).sort_by("offset")
        size = -(-rows.num_rows // parts)
        for start in range(0, rows.num_rows, size):
            file = os.path.join(folder, f"part-{number:04d}.parquet")
            pq.write_table(rows.slice(start, size), file)
            stamp = 1_000_000_000 + number * 10
            os.utime(file, (stamp, stamp))
            number += 1
    return folder
