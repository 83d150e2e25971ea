"""Structured Streaming jobs over scoring requests as they arrive.

``score_request_stream`` applies the batch serving rules to each micro-batch:
requests are independent, so the query is stateless and every row is scored
on its own (redeliveries included). Scored and failed requests go to one Parquet
file sink, in separate partitions; its commit log makes it exactly-once, so a
job stopped at any point and restarted from its checkpoints neither loses nor
repeats rows.

``unique_request_stream`` scores only the first copy of a request. The ids seen in the
last hours are kept in the checkpointed state store and survive a restart. For very
many ids choose the RocksDB state store, which keeps them on disk.

``decision_count_stream`` keeps a running count per outcome in the streaming
state store (checkpointed), and writes each micro-batch's complete counts into
its own ``epoch`` partition with dynamic partition overwrite, which makes a
retried batch idempotent. The latest epoch is the current monitoring table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanlens import credit
from loanlens.functions.columns import col
from loanlens.operators.scoring import RequestRules
from loanlens.sources.bundle import ModelBundle
from loanlens.sources.tables import read_table

REQUEST_SCHEMA = ("request_id long, channel string, sent_at timestamp, received_at timestamp, "
                  "payload string")
RESULT_COLUMNS = ["request_id", "received_at", "score", "decision", "features_input", "features_scaled",
                  "error"]


def request_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Requests read as a stream from the Parquet files in ``source``, a folder or a pattern.

    A micro-batch takes all files that have arrived, or ``files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def scored_stream(stream: DataFrame, rules: RequestRules) -> DataFrame:
    return rules.score(rules.parse(stream), ["request_id", "received_at", "payload"])


def _file_sink(rows: DataFrame, out_dir: str, name: str, available_now: bool) -> DataStreamWriter:
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
    return writer.trigger(availableNow=True) if available_now else writer


def score_request_stream(spark: SparkSession, source: str, rules: RequestRules, out_dir: str,
                         available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the scoring stream; read it with :func:`stream_results` and :func:`stream_quarantine`.

    ``rules`` holds the model, loaded once before the stream starts. The payload is
    kept for failed requests only.
    """
    failed = col("error").isNotNull()
    rows = scored_stream(request_stream(spark, source, files_per_trigger), rules).select(
        *RESULT_COLUMNS, "field", F.when(failed, col("payload")).alias("payload"),
        F.when(failed, "failed").otherwise("scored").alias("outcome"))
    return _file_sink(rows, out_dir, "requests", available_now).partitionBy("outcome").start()


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every request of the stream with its score and decision, or its error."""
    return spark.read.parquet(f"{out_dir}/requests").select(*RESULT_COLUMNS)


def stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The requests of the stream that could not be scored, with the reason and the failing input."""
    return (spark.read.parquet(f"{out_dir}/requests").where(col("outcome") == "failed")
            .select("request_id", "received_at", col("error").alias("reason"), "field", "payload"))


def unique_request_stream(spark: SparkSession, source: str, rules: RequestRules, out_dir: str, remember: str = "24 hours",
                          available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that appends one result per request id to ``{out_dir}/unique``.

    An id is forgotten when requests received ``remember`` after its first copy have been
    read. Files must arrive in the order of ``received_at``, give or take that time: what was
    received even earlier than the ids still known is skipped, as it could be a copy.
    """
    first = (request_stream(spark, source, files_per_trigger).withWatermark("received_at", remember)
             .dropDuplicatesWithinWatermark(["request_id"]))
    rows = scored_stream(first, rules).select("request_id", "received_at", "score", "decision", "error")
    return _file_sink(rows, out_dir, "unique", available_now).start()


def decision_count_stream(spark: SparkSession, source: str, rules: RequestRules, out_dir: str,
                          available_now: bool = True, files_per_trigger: int | None = None):
    """Start the running outcome count; returns the running query."""
    scored = scored_stream(request_stream(spark, source, files_per_trigger), rules)
    counts = (scored.select(F.coalesce(col("decision"), F.lit("ERROR")).alias("decision"))
              .groupBy("decision").agg(F.count(F.lit(1)).alias("requests")))
    table = f"{out_dir}/counts"

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(table))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_epoch)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/counts"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of the latest completed micro-batch, with each outcome's share."""
    counts = spark.read.parquet(f"{out_dir}/counts")
    last = counts.agg(F.max("epoch").alias("epoch"))
    current = counts.join(F.broadcast(last), "epoch")
    total = F.sum("requests").over(Window.partitionBy())
    return current.select("decision", "requests", (col("requests") * 100.0 / total).alias("share"))


def load_rules(spark: SparkSession, data_dir: str) -> RequestRules:
    return RequestRules(ModelBundle.from_frame(read_table(spark, data_dir, credit.RISK_MODEL)))
