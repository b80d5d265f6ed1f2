"""Watch the landing zone for filings that an index announces but whose statements don't arrive.

Every archive has an index member that lists filings, and statement members
that deliver them, often in other archives. The stream keeps one small state per
filing: when it was first announced, and when each statement came. Once the
archives' own time has passed the wait, the missing statements are reported. The
state stays, so that a repeated announcement reports nothing twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.schema import STATEMENTS
from ledgerlens.session import path_exists, work_path
from ledgerlens.sources.archives import _member_batches, _open, _read_member, consolidated_members
from ledgerlens.sources.tables import read_table_stream

log = logging.getLogger(__name__)

# Executors receive these functions by value and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX = "index"
READ, UNREADABLE = "read", "unreadable"
#: How much older than the newest one an archive may come; it doesn't delay reports.
LATE_DAYS = 365
INDEX_PATTERN = r"^dfp_cia_aberta_\d{4}\.csv$"

NEWS = "cd_cvm long, dt_refer string, versao int, kind string, at long, path string"
#: Findings, and unreadable archives, which have a path only.
REPORT = "cd_cvm long, dt_refer string, versao int, statement string, anunciada_em timestamp, path string"
#: When a filing was announced, whether its wait is over, and when its statements came (in microseconds).
STATE = "announced long, done boolean, statements array<string>, times array<long>"


def _filings(data: bytes) -> set[tuple[int, str, int]]:
    """Company, reference date and version of every filing that a member's rows name."""
    found = set()
    for part in _member_batches(data):
        if {"cd_cvm", "dt_refer", "versao"} <= set(part.schema.names):
            rows = pa.Table.from_batches([part.select(["cd_cvm", "dt_refer", "versao"])]).group_by(["cd_cvm", "dt_refer", "versao"])
            found.update(tuple(r.values()) for r in rows.aggregate([]).to_pylist())
    return {(int(c), d, int(v)) for c, d, v in found if d and all(x and x.strip().isdigit() for x in (c, v))}


def _news(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each archive announces and delivers, once a filing; or that it can't be read."""
    names = [f.split()[0] for f in NEWS.split(", ")]
    types = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string())
    for batch in batches:
        for path, at, content in zip(*(c.to_pylist() for c in batch.columns)):
            archive = _open(content)
            rows = [(None, None, None, READ if archive else UNREADABLE, at, path)]  # every archive moves the time on
            if archive:
                members = [(n, INDEX) for n in archive.namelist() if re.match(INDEX_PATTERN, n)]
                for name, kind in members + [(n, s) for n, s, _ in consolidated_members(archive.namelist())]:
                    data = _read_member(archive, name)
                    rows += [(*f, kind, at, None) for f in (_filings(data) if data else ())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _watch(wait: int):
    """The stateful function: reports for one filing, from its news or at the end of its wait."""

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        announced, done, statements, times = state.get if state.exists else (None, False, [], [])
        came = set(zip(statements, times))
        unreadable, filing = [], key[3] is None
        for part in parts:
            for kind, at, path in zip(part["kind"], part["at"], part["path"]):
                if kind == UNREADABLE:
                    unreadable.append((None, None, None, None, None, path))
                elif kind in STATEMENTS:
                    came.add((kind, int(at)))
                elif kind == INDEX and not done:
                    announced = int(at) if announced is None else min(announced, int(at))
        if unreadable:
            yield pd.DataFrame(unreadable, columns=[f.split()[0] for f in REPORT.split(", ")])
        if not filing:
            return
        now = state.getCurrentWatermarkMs()
        if announced is not None and not done and (state.hasTimedOut or (announced + wait) // 1000 < now):
            there = {s for s, at in came if abs(at - announced) <= wait}
            since = pd.Timestamp(announced, unit="us")
            missing = [(*key[:3], s, since, None) for s in STATEMENTS if s not in there]
            done, came = True, set()
            if missing:
                yield pd.DataFrame(missing, columns=[f.split()[0] for f in REPORT.split(", ")])
        if done:
            came = set()
        elif announced is None and state.hasTimedOut:  # too old for any announcement to come
            came = {(s, at) for s, at in came if (at + wait) // 1000 >= now}
            if not came:
                state.remove()
                return
        state.update((announced, done, [s for s, _ in came], [at for _, at in came]))
        if not done:
            since = max(at for _, at in came) if announced is None else announced
            state.setTimeoutTimestamp(max(now + 1, (since + wait) // 1000))

    return watch


def start_watch(archives: DataFrame, target: str, wait: dt.timedelta = dt.timedelta(days=30), trigger: dict | None = None):
    """Start watching a streaming archives DataFrame (path, modified, content).

    Findings are appended at ``target/findings`` as soon as some archive, readable
    or not, is more than ``wait`` younger than the announcement.
    """
    news = archives.select("path", F.unix_micros("modified").alias("at"), "content").mapInArrow(_news, NEWS)
    # Put forward and taken back again, so that the time is that of the newest archive, yet no other is late.
    ahead = F.timestamp_micros(F.col("at") + LATE_DAYS * 86_400_000_000)
    timed = news.withColumn("clock", ahead).withWatermark("clock", f"{LATE_DAYS} days")
    found = timed.groupBy("cd_cvm", "dt_refer", "versao", "path").applyInPandasWithState(
        _watch(int(wait.total_seconds() * 1_000_000)), REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{target}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start(f"{target}/findings")


def findings(spark: SparkSession, target: str) -> DataFrame:
    """What the watch at ``target`` has reported so far; unreadable archives have a ``path`` only."""
    path = f"{target}/findings"
    return spark.read.schema(REPORT).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REPORT)


def unmatched_deliveries_stream(
    spark: SparkSession, root: str, target: str | None = None, wait: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """Statements that an index announced and that no archive brought within ``wait``, before or after.

    Runs the watch over the table of deliveries until it has caught up; run
    again with the same ``target``, it goes on from its checkpoint. Another
    version of a filing is another filing. Unreadable archives are logged.
    """
    target = target or work_path(spark, "unmatched_deliveries")
    archives = read_table_stream(spark, root, "archives").select("path", "modified", "content")
    start_watch(archives, target, wait).awaitTermination()
    found = findings(spark, target)
    if n := found.filter("path IS NOT NULL").count():
        log.warning("unmatched_deliveries_stream: %s archives can't be read, listed in %s/findings", n, target)
    return found.filter("path IS NULL").drop("path")
