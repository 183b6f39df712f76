"""Drop complaints that the topic repeats within some days, in memory that doesn't grow with the stream's age."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import ship_package
from .ingest import BACKLOG, POSITION, decoded

PASSED_DDL = "topic_partition int, msg_offset bigint, broker_ts timestamp, title string, body string, link string, collected_at string"
# Stream time from one look for links to forget to the next, if a group gets no messages.
PAUSE_MS = 3_600_000


def pass_first(messages: Iterable[tuple[str, int]], passed: dict[str, list[int]], span: int) -> list[bool]:
    """For each link and time in order, whether nothing of that link within ``span`` was passed on before; adds those passed on to ``passed``."""
    kept = []
    for link, time in messages:
        times = passed.setdefault(link, [])
        kept.append(all(abs(time - earlier) > span for earlier in times))
        if kept[-1]:
            times.append(time)
    return kept


def drop_recent_repeats(stream: DataFrame, path: str, checkpoint: str, days: int = 7, groups: int = 1024, trigger: dict | None = None) -> StreamingQuery:
    """Append each message with a link to the table at ``path``, unless one with the same link was passed on at most ``days`` before.

    Messages should arrive in order of broker time; within a batch any order will do. One that comes up to ``days`` late is
    compared with all that were passed on around its time, and a still later one is dropped. The state
    holds only links and those times, and forgets them once the stream's time is ``days`` beyond them and nothing late can concern them.

    Links are spread over ``groups`` groups, whose state is read and written as a whole: a backlog takes one step for each
    group, not for each link. A topic with very many links a week and short triggers is better off with more. The number can't change after a restart.
    """
    ship_package(stream.sparkSession)
    span = timedelta(days=days) // timedelta(microseconds=1)

    def choose(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed: dict[str, list[int]] = {}
        for link, time in zip(*state.get) if state.exists else ():
            passed.setdefault(link, []).append(time)
        if not state.hasTimedOut:
            rows = pd.concat(list(batches)).sort_values(["broker_ts", *POSITION])
            times = rows["broker_ts"].astype("datetime64[us]").astype("int64")
            yield rows[pass_first(zip(rows["link"], times), passed, span)][names]
        now = state.getCurrentWatermarkMs()
        # The watermark is ``days`` behind the newest message, so late ones were still compared.
        left = [(link, time) for link, times in passed.items() for time in times if time >= now * 1000 - span]
        if left:
            links, times = map(list, zip(*left))
            state.update((links, times))
            state.setTimeoutTimestamp(max((min(times) + span) // 1000, now) + PAUSE_MS)
        elif state.exists:
            state.remove()

    names = [part.split()[0] for part in PASSED_DDL.split(", ")]
    rows = decoded(stream).filter("link is not null").withWatermark("broker_ts", f"{days} days")
    chosen = rows.select(*names, F.pmod(F.xxhash64("link"), F.lit(groups)).alias("part")).groupBy("part").applyInPandasWithState(
        choose, PASSED_DDL, "links array<string>, times array<bigint>", "append", GroupStateTimeout.EventTimeTimeout)
    return chosen.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint).trigger(
        **(trigger or BACKLOG)).start()
