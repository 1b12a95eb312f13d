"""Command-line entry: ``spark-submit -m loglatency <job> ...`` or
``python -m loglatency <job> ...``.

Jobs:

* ``slow-call-report``        one service's log files of one day -> report
* ``api-call-records``        log files -> typed call records + quarantine
* ``slow-call-report-stream`` watched folder of log files -> running report
* ``host-latency-kafka``      message topic -> sliding-window host latency
* ``host-latency-shards``     shard stream -> sliding-window host latency
* ``host-snapshot-shards``    shard stream -> each second, the hosts of the last ten seconds
* ``host-latency-folder``     watched folder of request logs -> host latency
* ``host-latency-backfill``   archived request logs -> window history (batch)
* ``merge-windows``           a stream's batch folders so far -> one table
* ``hourly-host-report``      newly landed request logs -> hourly report, updated at once
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from loglatency.session import configure_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loglatency", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("slow-call-report")
    r.add_argument("--archive", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--service", default="apid")
    r.add_argument("--day", default="2014-04-28")
    r.add_argument("--threshold", type=float, default=250)
    r.add_argument("--on-error", choices=["drop", "fail"], default="fail")
    r.add_argument("--text-output")
    r.add_argument("--print", action="store_true")

    c = sub.add_parser("api-call-records")
    c.add_argument("--pattern", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--quarantine", required=True)
    c.add_argument("--relative-to")

    s = sub.add_parser("slow-call-report-stream")
    s.add_argument("--folder", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--service", default="apid")
    s.add_argument("--trigger", default="10 seconds")

    k = sub.add_parser("host-latency-kafka")
    k.add_argument("--bootstrap-servers", required=True)
    k.add_argument("--topic", default="edge-timings")
    k.add_argument("--checkpoint", required=True)
    k.add_argument("--output", required=True)
    k.add_argument("--starting-offsets", default="latest")
    k.add_argument("--trigger", default="1 second")
    k.add_argument("--watermark-delay")
    k.add_argument("--on-error", choices=["drop", "fail"], default="drop")
    k.add_argument("--max-offsets-per-trigger", type=int)
    k.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="connector option, such as kafka.group.id")
    k.add_argument("--text-output", help="folder for the windows as text lines")

    h = sub.add_parser("host-latency-shards")
    h.add_argument("--format", required=True, help="name of the connector, as spark.readStream.format takes it")
    h.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="connector option; may be repeated")
    h.add_argument("--checkpoint", required=True)
    h.add_argument("--output", required=True)
    h.add_argument("--text-output", help="folder for the windows as text lines")
    h.add_argument("--start-at", help="'latest' or a timestamp: ignore what arrived before the first start")
    h.add_argument("--trigger", default="1 second")
    h.add_argument("--watermark-delay")
    h.add_argument("--on-error", choices=["drop", "fail"], default="drop")

    n = sub.add_parser("host-snapshot-shards")
    n.add_argument("--format", required=True, help="name of the connector, as spark.readStream.format takes it")
    n.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="connector option; may be repeated")
    n.add_argument("--checkpoint", required=True)
    n.add_argument("--output", required=True)
    n.add_argument("--delay", type=int, default=0, help="seconds to wait for records on their way before a second is reported")
    n.add_argument("--trigger", default="1 second")
    n.add_argument("--on-error", choices=["drop", "fail"], default="drop")

    f = sub.add_parser("host-latency-folder")
    f.add_argument("--folder", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--output", required=True)
    f.add_argument("--trigger", default="1 second")
    f.add_argument("--watermark-delay")
    f.add_argument("--on-error", choices=["drop", "fail"], default="drop")
    f.add_argument("--max-files-per-trigger", type=int)
    f.add_argument("--start-at", help="'latest' or a timestamp: ignore files that were there before the first start")
    f.add_argument("--text-output", help="folder for the windows as text lines")

    b = sub.add_parser("host-latency-backfill")
    b.add_argument("--pattern", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--from-second", type=int, required=True)
    b.add_argument("--to-second", type=int, required=True)

    m = sub.add_parser("merge-windows")
    m.add_argument("--output", required=True, help="where a host-latency stream writes its batches")
    m.add_argument("--merged", required=True, help="table to merge them into")

    u = sub.add_parser("hourly-host-report")
    u.add_argument("--pattern", required=True, help="landed request log files")
    u.add_argument("--table", required=True, help="the report, updated at once")
    u.add_argument("--run-at", type=int, help="epoch second; files that landed before it are taken in (default: now)")
    return p


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure_session(SparkSession.builder.appName(f"loglatency-{args.job}").getOrCreate())
    if args.job == "slow-call-report":
        from loglatency.plans.slow_calls import run_slow_call_report

        run_slow_call_report(spark, args.archive, args.output, args.service, args.day, args.threshold,
                             args.on_error, args.text_output, args.print)
    elif args.job == "api-call-records":
        from loglatency.plans.slow_calls import run_api_call_records

        run_api_call_records(spark, args.pattern, args.output, args.quarantine, args.relative_to)
    elif args.job == "slow-call-report-stream":
        from loglatency.streaming.slow_calls import running_report_from_folder

        running_report_from_folder(spark, args.folder, args.checkpoint, args.output,
                                   service=args.service, trigger=args.trigger).awaitTermination()
    elif args.job == "host-latency-kafka":
        from loglatency.sources.messages import kafka_stream
        from loglatency.streaming.host_latency import host_latency_from_messages

        options = _options(args.option)
        if args.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(args.max_offsets_per_trigger)
        messages = kafka_stream(spark, args.bootstrap_servers, args.topic, args.starting_offsets, options)
        host_latency_from_messages(messages, args.checkpoint, args.output, args.topic, args.on_error,
                                   text_output=args.text_output, trigger=args.trigger, watermark_delay=args.watermark_delay).awaitTermination()
    elif args.job == "host-latency-shards":
        from loglatency.sources.messages import shard_stream
        from loglatency.streaming.host_latency import host_latency_from_shards

        records = shard_stream(spark, args.format, _options(args.option))
        host_latency_from_shards(records, args.checkpoint, args.output, args.on_error, args.start_at,
                                 text_output=args.text_output, trigger=args.trigger,
                                 watermark_delay=args.watermark_delay).awaitTermination()
    elif args.job == "host-snapshot-shards":
        from loglatency.plans.requests import shard_timings
        from loglatency.sources.messages import shard_stream
        from loglatency.streaming.snapshot import live_snapshot_job

        records = shard_stream(spark, args.format, _options(args.option))
        live_snapshot_job(shard_timings(records, args.on_error), args.checkpoint, args.output,
                          trigger=args.trigger, delay=args.delay).awaitTermination()
    elif args.job == "host-latency-folder":
        from loglatency.streaming.host_latency import host_latency_from_folder

        host_latency_from_folder(spark, args.folder, args.checkpoint, args.output, args.on_error,
                                 max_files_per_trigger=args.max_files_per_trigger,
                                 start_at=args.start_at, text_output=args.text_output,
                                 trigger=args.trigger, watermark_delay=args.watermark_delay).awaitTermination()
    elif args.job == "host-latency-backfill":
        from loglatency.plans.host_latency import write_backfill
        from loglatency.plans.requests import landed_timings
        from loglatency.sources.files import read_landed_files

        timings = landed_timings(read_landed_files(spark, args.pattern))
        write_backfill(timings, "modified_at", args.output, args.from_second, args.to_second)
    elif args.job == "merge-windows":
        from loglatency.streaming.host_latency import merge_window_rows

        merge_window_rows(spark, args.output, args.merged)
    elif args.job == "hourly-host-report":
        from loglatency.plans.hourly_report import run_hourly_report
        from loglatency.sources.files import read_landed_files
        from loglatency.sources.versions import VersionedTables

        run_hourly_report(read_landed_files(spark, args.pattern), VersionedTables(spark, args.table), args.run_at or int(time.time()))


if __name__ == "__main__":
    main()
