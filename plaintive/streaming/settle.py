"""Give complaints their severity while messages and model replies both keep arriving."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.columns import with_computed
from ..functions.keywords import RuleSet
from ..functions.text import clean_text
from ..operators.severity import rule_decision, unpack_replies
from ..schemas import RULE_UNDECIDED, SEVERITY_FALLBACK
from ..session import ship_package
from .ingest import BACKLOG, POSITION, decoded

SETTLED_DDL = ("topic_partition int, msg_offset bigint, link string, clean_text string, severity string, severity_source string, "
               "replied_at timestamp")
MARK, COMPLAINT, LABEL = range(3)
EVENT = ("kind", "link", "time", "first", "second", "value")
# The events of a group that are still needed, column by column.
NEEDED_DDL = "kind array<int>, link array<string>, time array<bigint>, first array<bigint>, second array<bigint>, value array<string>"


def settle(waiting: list[tuple], labels: list[tuple], now: int, span: int) -> tuple[list[tuple], list[tuple], list[tuple], int | None]:
    """``(settled, still waiting, labels still needed, when to look again)`` for the complaints of one link.

    ``waiting`` holds ``(time, topic_partition, msg_offset, text)`` and ``labels`` ``(time, batch_id, position, severity)``. A complaint takes
    the first label from its own time to ``span`` later. It is settled once ``now`` is past that label, as no earlier
    one can come then, or past the span. Settled ones come with their label, or None.
    """
    labels = sorted(labels)
    times, settled, left, due = [label[0] for label in labels], [], [], []
    for complaint in waiting:
        at = bisect_left(times, complaint[0])
        label = labels[at] if at < len(labels) and times[at] <= complaint[0] + span else None
        end = label[0] if label else complaint[0] + span
        if end < now:
            settled.append((complaint, label))
        else:
            left.append(complaint)
            due.append(end)
    labels = [label for label in labels if label[0] >= now]
    return settled, left, labels, min(due + [label[0] for label in labels], default=None)


def settle_severity(messages: DataFrame, replies: DataFrame, marks: DataFrame, high: RuleSet, low: RuleSet, path: str, checkpoint: str,
                    days: int = 30, late: str = "1 hour", parts: int = 8, groups: int = 128, trigger: dict | None = None) -> StreamingQuery:
    """Append each complaint of the topic to the table at ``path`` once its severity is settled.

    Keyword rules settle a complaint at once. One that they leave open takes the first label that a model reply gives its link within
    ``days``, and the medium label if there is none. A complaint without a link can't be matched and gets the medium label at once.
    Both streams may run ahead of each other by any time; each should be in order of its own times, give or take ``late``.

    ``marks`` is a stream of times (column ``at``) that both streams are known to have passed. It lets
    complaints be settled while one of them is quiet or after it has ended; after a restart, time moves on once
    both streams, or the marks, have brought new rows.

    Links are spread over ``groups`` groups, whose state is read and written as a whole: a backlog takes one step for each group, not for
    each link. A topic with very many waiting complaints and short triggers is better off with more. Each group has ``parts`` parts; a link's complaints
    are spread over them, and each has all labels of the link, so that a frequent link is no single task's work. Neither number can change after a restart.
    """
    ship_package(messages.sparkSession)
    span = timedelta(days=days) // timedelta(microseconds=1)
    names = [part.split()[0] for part in SETTLED_DDL.split(", ")]

    cleaned = with_computed(decoded(messages), "clean_text", clean_text("body")).filter("clean_text is not null")
    judged = with_computed(rule_decision(cleaned.select(*POSITION, "broker_ts", "link", "clean_text"), "clean_text", high, low, "_decision"),
                           "rule_decision", F.col("_decision"))
    is_open = (F.col("rule_decision") == RULE_UNDECIDED) & F.col("link").isNotNull()
    undecided = F.col("rule_decision") == RULE_UNDECIDED
    at_once = judged.filter(~is_open).select(
        *POSITION, "link", "clean_text", F.when(undecided, SEVERITY_FALLBACK).otherwise(F.col("rule_decision")).alias("severity"),
        F.when(undecided, "fallback").otherwise("rule").alias("severity_source"), F.lit(None).cast("timestamp").alias("replied_at"))

    def events(rows: DataFrame, kind: int, at: str, part, first: str, second: str, value: str) -> DataFrame:
        """Both streams in one shape; marks have no link, and only move the time on."""
        own = rows.select(F.col(at).alias("at"), "link", part.alias("part"), F.lit(kind).alias("kind"), F.unix_micros(at).alias("time"),
                          F.col(first).cast("bigint").alias("first"), F.col(second).cast("bigint").alias("second"), F.col(value).alias("value"))
        passed = marks.select("at", F.lit(None).cast("string").alias("link"), F.lit(0).alias("part"), F.lit(MARK).alias("kind"), F.unix_micros("at").alias("time"),
                              F.lit(0).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("second"), F.lit("").alias("value"))
        return own.unionByName(passed).withWatermark("at", late)

    labels = unpack_replies(replies, "replied_at").filter("severity_source = 'model' and link is not null and replied_at is not null")
    both = events(judged.filter(is_open), COMPLAINT, "broker_ts", F.pmod(F.hash(*POSITION), F.lit(parts)), *POSITION, "clean_text").unionByName(
        events(labels, LABEL, "replied_at", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "batch_id", "position", "severity"))

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = list(zip(*state.get)) if state.exists else []
        if not state.hasTimedOut:
            for batch in batches:
                events.extend(batch[list(EVENT)].itertuples(index=False, name=None))
        of_link: dict[str, tuple[list, list]] = defaultdict(lambda: ([], []))
        for kind, link, *event in events:
            if kind != MARK:
                of_link[link][kind == LABEL].append(tuple(event))
        now, rows, needed, looks = state.getCurrentWatermarkMs(), [], [], []
        for link, (waiting, known) in of_link.items():
            settled, waiting, known, due = settle(waiting, known, now * 1000, span)
            rows.extend((partition, offset, link, text, label[3] if label else SEVERITY_FALLBACK, "model" if label else "fallback", label and label[0])
                        for (_, partition, offset, text), label in settled)
            needed.extend((kind, link, *event) for kind, kept in ((COMPLAINT, waiting), (LABEL, known)) for event in kept)
            if due is not None:
                looks.append(due)
        if needed:
            state.update(tuple(map(list, zip(*needed))))
            state.setTimeoutTimestamp(max(min(looks) // 1000, now + 1))
        elif state.exists:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=names, dtype=object)

    later = both.withColumn("group", F.pmod(F.xxhash64("link"), F.lit(groups))).groupBy("group", "part").applyInPandasWithState(
        step, SETTLED_DDL.replace("replied_at timestamp", "replied_at bigint"), NEEDED_DDL, "append",
        GroupStateTimeout.EventTimeTimeout).withColumn("replied_at", F.timestamp_micros("replied_at"))
    return at_once.unionByName(later).writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG)).start()
