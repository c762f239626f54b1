"""Command line: run one query or job over a tables folder, or the live ingest.

    python -m flightfold list
    python -m flightfold <query> <tables_dir> [--as-of "YYYY-MM-DD HH:MM:SS"] [--out folder] [--show N]
    python -m flightfold ingest <store> (--kafka SERVERS --topic NAME | --landed FOLDER) [--once]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``ingest`` starts the streaming ingest into a table store and waits for it:
until stopped, or until the available input is consumed with ``--once``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import timedelta

from flightfold.config import AS_OF_OPTION
from flightfold.plans import dashboard, history, jobs, snapshots, streams, topic
from flightfold.session import build_session

MODULES = (dashboard, history, topic, snapshots, jobs, streams)


def catalog() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def ingest_main(argv) -> None:
    from flightfold.sources.messages import read_message_stream
    from flightfold.sources.store import TableStore
    from flightfold.streaming.ingest import IngestJob

    parser = argparse.ArgumentParser(prog="flightfold ingest")
    parser.add_argument("store")
    parser.add_argument("--kafka")
    parser.add_argument("--topic")
    parser.add_argument("--landed")
    parser.add_argument("--starting", choices=["latest", "earliest"],
                        help="where a new ingest begins: by default at the latest message of a Kafka topic, at the earliest landed one")
    parser.add_argument("--max-per-trigger", type=int)
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--quarantine", action="store_true")
    parser.add_argument("--retention-days", type=float,
                        help="drop history older than this, once per day, inside the stream")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.kafka:
        stream = read_message_stream(spark, args.kafka, fmt="kafka", topic=args.topic, starting=args.starting or "latest",
                                     max_per_trigger=args.max_per_trigger)
    else:
        stream = read_message_stream(spark, args.landed, max_per_trigger=args.max_per_trigger)
    retention = timedelta(days=args.retention_days) if args.retention_days else None
    job = IngestJob(TableStore(spark, args.store), quarantine=args.quarantine, retention=retention)
    # Kafka keeps the position by itself; for landed files the job does.
    query = job.start(stream, available_now=args.once, starting="earliest" if args.kafka else args.starting or "earliest")
    query.awaitTermination()


def main(argv=None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["ingest"]:
        ingest_main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="flightfold")
    parser.add_argument("query")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--as-of")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    queries = catalog()
    if args.query == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    if args.as_of:
        spark.conf.set(AS_OF_OPTION, args.as_of)
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
