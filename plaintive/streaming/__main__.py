"""Start a topic job that runs until stopped.

    python -m plaintive.streaming JOB --servers HOST:PORT --topic NAME --out PATH --checkpoint PATH

JOB is ``append`` (every message, decoded) or ``best-records`` (one best record per complaint).
With ``--folder`` instead of ``--servers`` and ``--topic``, message files are read as they appear in a folder.
Kafka needs Spark's Kafka connector on the classpath; on a cluster, call :func:`main` from a script given to ``spark-submit``.
"""

from __future__ import annotations

import argparse

from ..session import build_session
from ..sources.topic import read_topic_folder, read_topic_kafka
from .best_records import maintain_best_records
from .ingest import ingest_append

JOBS = {"append": ingest_append, "best-records": maintain_best_records}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plaintive.streaming", description="Keep a table up to date with the complaint topic.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--servers", help="Kafka brokers, host:port separated by commas")
    parser.add_argument("--topic")
    parser.add_argument("--folder", help="read message files from this folder instead of Kafka")
    parser.add_argument("--out", required=True, help="where the table lies")
    parser.add_argument("--checkpoint", required=True, help="shared folder with the job's progress; a restart goes on from there")
    parser.add_argument("--every", default="60 seconds", help="time between micro-batches")
    parser.add_argument("--most", type=int, help="most messages (or files) in one micro-batch")
    parser.add_argument("--once", action="store_true", help="stop when all messages so far are processed")
    parser.add_argument("--master", help="Spark master; by default the one that spark-submit sets, or this machine")
    args = parser.parse_args(argv)
    if not args.folder and not (args.servers and args.topic):
        parser.error("give --servers and --topic, or --folder")
    spark = build_session(args.master, app_name=f"plaintive-{args.job}", shuffle_partitions=None)
    stream = (read_topic_folder(spark, args.folder, max_files_per_trigger=args.most) if args.folder
              else read_topic_kafka(spark, args.servers, args.topic, max_offsets_per_trigger=args.most))
    JOBS[args.job](stream, args.out, args.checkpoint, {"availableNow": True} if args.once else {"processingTime": args.every}).awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
