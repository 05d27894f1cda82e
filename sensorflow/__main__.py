"""Command-line entry points.

    python -m sensorflow train (--readings PATH | --csv DIR) --models DIR
    python -m sensorflow publish (--readings PATH | --csv DIR) --topic NAME (--bootstrap HOSTS | --topic-folder DIR)
                                 [--tags COLUMNS]
    python -m sensorflow score-stream --topic NAME --models DIR --output DIR --checkpoint DIR
                                      (--bootstrap HOSTS | --topic-folder DIR) [--starting-offsets JSON]
    python -m sensorflow export-lines --writes PATH --out DIR

Each command starts (or joins) a Spark session; cluster settings come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.schema import DEFAULT_MEASUREMENT, LABEL, ROOM


def _kafka(args) -> dict | None:
    if args.bootstrap:
        return {"kafka.bootstrap.servers": args.bootstrap, "subscribe": args.topic}
    return None


def cmd_train(spark: SparkSession, args) -> None:
    from sensorflow.plans.training import train_from_csv, train_models
    from sensorflow.session import use_utc, work_dir

    use_utc(spark)
    if args.csv:
        summary = train_from_csv(spark, args.csv, args.models, args.quarantine or work_dir(spark, "train_quarantine"))
    else:
        summary = train_models(spark, spark.read.parquet(args.readings), args.models)
    summary.show(truncate=False)


def cmd_publish(spark: SparkSession, args) -> None:
    from sensorflow.plans.readings import table_messages
    from sensorflow.session import use_utc, work_dir
    from sensorflow.sources.csv_folder import staged_readings
    from sensorflow.sources.topic import publish

    use_utc(spark)
    if args.csv:
        quarantine = args.quarantine or work_dir(spark, "publish_quarantine")
        table = staged_readings(spark, args.csv, quarantine, dated=True).drop("file", "line_no")
    else:
        table = spark.read.parquet(args.readings)
    tags = [t for t in args.tags.split(",") if t]
    messages = table_messages(table, tags, args.time, args.measurement).withColumn("value", F.col("_value"))
    # One tag set's points stay in order within a partition of the topic.
    messages = messages.withColumn("key", F.to_json(F.struct(*[F.col(f"`{t}`") for t in tags])) if tags else F.lit(""))
    kafka = {"kafka.bootstrap.servers": args.bootstrap, "kafka.retries": "10"} if args.bootstrap else None
    publish(messages, args.topic, kafka_options=kafka, folder=args.topic_folder, key="key")


def cmd_score_stream(spark: SparkSession, args) -> None:
    from sensorflow.operators.models import load_models
    from sensorflow.session import use_utc
    from sensorflow.sources.topic import read_topic_stream
    from sensorflow.streaming import jobs

    use_utc(spark)
    models = load_models(spark, args.models)
    raw = args.starting_offsets or "earliest"
    offsets = raw
    if raw.strip().startswith("{"):
        offsets = {int(k): int(v) for k, v in json.loads(raw).items()}
    stream = read_topic_stream(
        spark, kafka_options=_kafka(args), folder=args.topic_folder, table=None, starting_offsets=offsets
    )
    paths = jobs.StreamPaths(args.output, args.checkpoint)
    queries = jobs.start_scoring(stream, models, paths, available_now=args.available_now)
    jobs.await_all(queries)


def cmd_export_lines(spark: SparkSession, args) -> None:
    from sensorflow.operators.point_store import line_protocol

    line_protocol(spark.read.parquet(args.writes)).select("line").write.mode("overwrite").text(args.out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="sensorflow")
    sub = p.add_subparsers(dest="command", required=True)

    t = sub.add_parser("train", help="fit scaler, logistic model and tree; write model tables")
    rows = t.add_mutually_exclusive_group(required=True)
    rows.add_argument("--readings", help="a Parquet table")
    rows.add_argument("--csv", help="a folder of CSV files")
    t.add_argument("--models", required=True)
    t.add_argument("--quarantine", help="where CSV rows go that cannot be used")

    pub = sub.add_parser("publish", help="publish readings as point messages")
    rows = pub.add_mutually_exclusive_group(required=True)
    rows.add_argument("--readings", help="a Parquet table")
    rows.add_argument("--csv", help="a folder of CSV files")
    pub.add_argument("--quarantine", help="where CSV rows go that cannot be used")
    pub.add_argument("--topic", required=True)
    pub.add_argument("--measurement", default=DEFAULT_MEASUREMENT)
    pub.add_argument("--tags", default=f"{LABEL},{ROOM}", help="columns sent as tags; all others are fields")
    pub.add_argument("--time", default="date", help="column with the points' time")
    pub.add_argument("--bootstrap")
    pub.add_argument("--topic-folder")

    s = sub.add_parser("score-stream", help="score the topic as a stream")
    s.add_argument("--topic", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--starting-offsets", help='"earliest", "latest" or {"partition": offset}')
    s.add_argument("--bootstrap")
    s.add_argument("--topic-folder")
    s.add_argument("--available-now", action="store_true", help="consume what is there, then stop")

    e = sub.add_parser("export-lines", help="write store writes as line protocol text")
    e.add_argument("--writes", required=True)
    e.add_argument("--out", required=True)

    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorflow-{args.command}").getOrCreate()
    {
        "train": cmd_train,
        "publish": cmd_publish,
        "score-stream": cmd_score_stream,
        "export-lines": cmd_export_lines,
    }[args.command](spark, args)


if __name__ == "__main__":
    main()
