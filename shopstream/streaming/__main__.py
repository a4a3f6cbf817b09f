"""Run one stream from the command line, again and again over the same folder.

    python -m shopstream.streaming daily_uv /jobs/daily_uv --messages /feeds/site_clicks
    python -m shopstream.streaming word_count /jobs/words --kafka broker:9092 --topic word_lines --every "2 seconds"

The job folder holds the checkpoint and the output; a later run with the same
folder reads only messages that arrived since.  Without ``--every`` the run
ends when it has caught up.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstream.session import build_session
from shopstream.sources.messages import parse_click_messages, parse_order_messages
from shopstream.sources.topics import read_kafka_stream, read_topic_stream
from shopstream.streaming import campaigns, landing, sales, seeded, visitors, visits, words

#: Each takes (messages, job folder, trigger).
STREAMS: dict[str, Callable[[DataFrame, str, dict | None], StreamingQuery]] = {
    "click_landing": landing.start_click_landing,
    "order_landing": landing.start_order_landing,
    "word_count": words.start_batch_word_count,
    "daily_uv": lambda feed, base, trigger: visitors.start_daily_uv(parse_click_messages(feed), base, trigger),
    "latest_batch_uv": lambda feed, base, trigger: visitors.start_latest_batch_uv(
        parse_click_messages(feed), base, trigger),
    "campaign_traffic": lambda feed, base, trigger: campaigns.start_campaign_traffic(
        parse_click_messages(feed), base, trigger),
    "click_sessions": lambda feed, base, trigger: visits.start_click_sessions(
        parse_click_messages(feed), base, trigger),
    "visitor_runs": visits.start_visitor_runs,
    "running_sales": lambda feed, base, trigger: sales.start_running_sales(parse_order_messages(feed), base, trigger),
    "window_sales": lambda feed, base, trigger: sales.start_window_sales(
        parse_order_messages(feed), base, "timestamp", trigger),
    "seeded_totals": lambda feed, base, trigger: seeded.start_seeded_totals(
        parse_order_messages(feed), None, base, trigger),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstream.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("stream", choices=sorted(STREAMS))
    parser.add_argument("folder", help="job folder on shared storage, one for each stream")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="folder of Parquet message files")
    source.add_argument("--kafka", help="Kafka servers, with --topic")
    parser.add_argument("--topic", help="comma-separated topics")
    parser.add_argument("--seeds", help="Parquet table (key, total) that seeded_totals starts from the first time")
    parser.add_argument("--every", help='trigger interval of a job that keeps running, e.g. "2 seconds"')
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.kafka and not args.topic:
        parser.error("--kafka needs --topic")
    spark = build_session(args.master, app_name=f"shopstream-{args.stream}")
    feed = (read_kafka_stream(spark, args.kafka, args.topic) if args.kafka
            else read_topic_stream(spark, args.messages))
    if args.seeds:
        seeded.load_seeds(spark.read.parquet(args.seeds), args.folder)
    trigger = {"processingTime": args.every} if args.every else None
    STREAMS[args.stream](feed, args.folder, trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
