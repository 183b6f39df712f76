"""Interleaving sources in fixed proportions, block by block.

Each source is cut into blocks of rows. A source with a share ``w`` of all weights
gets release times and deadlines as in Pfair scheduling: its i-th block may not come
before turn ``floor(i / w)`` and must be out by ``ceil((i + 1) / w)``. Serving the earliest deadline
among released blocks then keeps each source less than one block from its target at every
point. When a source ends, the others go on from there in their own proportions, and no row is lost
or repeated. The driver orders the blocks, of which there are a limited number; all rows
find their place by arithmetic.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import number_in_groups

#: Blocks that the driver orders; larger inputs get longer blocks.
MOST_BLOCKS = 1 << 20


def round_order(weights: list[int], blocks: list[int] | None = None) -> list[int]:
    """The source of each turn until every source ``s`` has had ``blocks[s]`` turns, by default ``weights[s]``."""
    left, order = list(blocks or weights), []
    while sources := [s for s, n in enumerate(left) if n]:
        total, start = sum(weights[s] for s in sources), len(order)
        waiting = [(0, s, 0) for s in sources]  # release time, source, which block
        released: list[tuple[int, int, int]] = []  # deadline, source, which block
        while True:
            while waiting and waiting[0][0] <= len(order) - start:
                _, s, i = heapq.heappop(waiting)
                heapq.heappush(released, (-(-(i + 1) * total // weights[s]), s, i))
            _, s, i = heapq.heappop(released)
            if not left[s]:  # it has ended, and its share goes to the others
                break
            order.append(s)
            left[s] -= 1
            heapq.heappush(waiting, ((i + 1) * total // weights[s], s, i + 1))
    return order


def flattened_weights(sizes: dict, exponent: float = 0.5) -> dict:
    """Targets between the sources' own shares (exponent 1) and equal shares (exponent 0)."""
    return {s: n ** exponent for s, n in sizes.items()}


def mix_sources(rows: DataFrame, source_col: str, identity: list[str], weights: dict | None = None,
                block_rows: int = 32, out: str = "position") -> DataFrame:
    """Add ``out``: each row's place, 0, 1, 2, ..., in the interleaved order.

    ``weights`` maps each source to its target weight; by default the square root of its
    number of rows. Sources without a positive weight get the least positive one.
    A null source is a source like others. ``identity``
    should identify a row. ``rows`` is read several times; pass a stored table. There must be few
    enough sources to name each in ``weights``.
    """
    spark, rows = rows.sparkSession, rows.drop(out)
    sizes = {r[0]: r[1] for r in rows.groupBy(source_col).count().collect()}
    if not sizes:
        return rows.withColumn(out, F.lit(0).cast("bigint"))
    given = weights or flattened_weights(sizes)
    least = min((w for w in given.values() if w > 0), default=1)
    sources = sorted(sizes, key=lambda s: (s is None, str(s)))
    targets = [max(given.get(s) or 0, 0) or least for s in sources]
    block_rows = max(block_rows, -(-sum(sizes.values()) // MOST_BLOCKS))
    # Whole numbers, so that no rounding adds up over the run.
    order = np.array(round_order([max(1, round(w / sum(targets) * 2 ** 60)) for w in targets], [-(-sizes[s] // block_rows) for s in sources]))
    lengths = np.full(len(order), block_rows)
    turns = [np.flatnonzero(order == i) for i in range(len(sources))]
    for s, own in zip(sources, turns):
        lengths[own[-1]] = sizes[s] - (len(own) - 1) * block_rows
    starts = np.cumsum(lengths) - lengths
    kind = rows.schema[source_col].dataType.simpleString()
    table = F.broadcast(spark.createDataFrame([(s, starts[own].tolist()) for s, own in zip(sources, turns)], f"_source {kind}, _starts array<bigint>"))

    numbered = number_in_groups(rows, [source_col], identity, "_row")
    start = F.get("_starts", F.floor(F.col("_row") / block_rows).cast("int"))
    return (numbered.join(table, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn(out, start + F.col("_row") % block_rows).select(*rows.columns, out))


def write_order(rows: DataFrame, position_col: str, total: int, rows_per_file: int = 10_000) -> DataFrame:
    """Rows in the order of their gapless positions, split into consecutive partitions of about equal length."""
    files = max(1, -(-total // rows_per_file))
    part = F.floor(F.col(position_col) * files / max(1, total)).cast("int")
    return rows.repartitionById(files, part).sortWithinPartitions(position_col)


def mix_documents(docs: DataFrame, source_col: str = "source", identity: str = "doc_id", weights: dict | None = None,
                  out: str | None = None) -> DataFrame:
    """The same rows and columns, stored in interleaved order, so that any stretch of files has the target mix.

    ``out`` names a column to keep each row's place in that order. ``docs`` is read several times; pass a stored table.
    """
    placed = mix_sources(docs, source_col, [identity], weights, out=out or "_position")
    return write_order(placed, out or "_position", docs.count()).drop(*[] if out else ["_position"])
