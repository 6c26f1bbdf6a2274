"""Request/response matching across two queues read as streams.

Each micro-batch's requests are joined to all responses stored so far, and its
responses to all requests, within the timeout.  A response that is delivered
late therefore still finds its request, and the result does not depend on how
the messages are split over deliveries.  Only stored messages from around the
batch's own times are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import stored
from hearth.streaming.sources import batch_name, file_stream, other_batches, read_batches, run_until_caught_up, write_batch

#: How much later than its sending a message is waited for before a request counts as unanswered.
DELAY_S = 600
PAIR = "req_id bigint, requested_at timestamp, responded_at timestamp, resp_message_id bigint, status string"


def _sides(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    req = messages.where(F.col("queue") == "catalog_requests").select(
        F.col("correlation_id").alias("req_id"), F.col("sent_at").alias("requested_at")
    )
    resp = messages.where(F.col("queue") == "catalog_responses").select(
        F.col("correlation_id").alias("resp_id"),
        F.col("sent_at").alias("responded_at"),
        F.col("message_id").alias("resp_message_id"),
        F.get_json_object("body", "$.status").alias("status"),
    )
    return req, resp


def _pairs(req: DataFrame, resp: DataFrame, timeout_s: int) -> DataFrame:
    cond = (
        (F.col("req_id") == F.col("resp_id"))
        & (F.col("responded_at") >= F.col("requested_at"))
        & (F.col("responded_at") <= F.col("requested_at") + F.expr(f"INTERVAL {int(timeout_s)} SECONDS"))
    )
    return req.join(resp, cond, "inner").select("req_id", "requested_at", "responded_at", "resp_message_id", "status")


def earliest_response(pairs: DataFrame) -> DataFrame:
    """One row per request: its earliest response (then lowest message id), else a timeout."""
    best = pairs.groupBy("req_id", "requested_at").agg(
        F.min_by(F.struct("responded_at", "status"), F.struct("responded_at", "resp_message_id")).alias("r")
    )
    responded = F.col("r.responded_at")
    return best.select(
        F.col("req_id").alias("correlation_id"),
        "requested_at",
        responded.alias("responded_at"),
        F.floor((F.unix_micros(responded) - F.unix_micros("requested_at")) / 1000).cast("bigint").alias("latency_ms"),
        F.when(responded.isNull(), "timeout").otherwise(F.col("r.status")).alias("outcome"),
    )


def match_batch(messages: DataFrame, name: str, store: str, timeout_s: int = 300) -> None:
    """Store one micro-batch's requests and responses, and the pairs that they complete."""
    spark = messages.sparkSession
    req, resp = (stored(side) for side in _sides(messages))
    asked = req.agg(F.min("requested_at"), F.max("requested_at") + F.make_dt_interval(secs=F.lit(timeout_s))).first()
    answered = resp.agg(F.min("responded_at") - F.make_dt_interval(secs=F.lit(timeout_s)), F.max("responded_at")).first()
    pairs = _pairs(req, resp, timeout_s)
    earlier = other_batches(spark, f"{store}/responses", name)
    if earlier is not None and asked[0] is not None:
        pairs = pairs.unionByName(_pairs(req, earlier.where(F.col("responded_at").between(*asked)), timeout_s))
    earlier = other_batches(spark, f"{store}/requests", name)
    if earlier is not None and answered[0] is not None:
        pairs = pairs.unionByName(_pairs(earlier.where(F.col("requested_at").between(*answered)), resp, timeout_s))
    write_batch(pairs, f"{store}/pairs", name)
    write_batch(req, f"{store}/requests", name)
    write_batch(resp, f"{store}/responses", name)


def read_outcomes(spark: SparkSession, store: str, timeout_s: int = 300, ended: bool = True) -> DataFrame:
    """One row per request: its earliest response, or a timeout.

    Unless the input has `ended`, requests that may still be answered in time are left out.
    """
    nothing = spark.createDataFrame([], PAIR)
    requests, pairs = (read_batches(spark, f"{store}/{part}") for part in ("requests", "pairs"))
    requests, pairs = (nothing if df is None else df for df in (requests, pairs))
    keys = ["req_id", "requested_at"]
    outcomes = earliest_response(requests.select(*keys).distinct().join(pairs.drop("batch"), keys, "left"))
    if ended:
        return outcomes
    newest = requests.agg(F.max("requested_at")).first()[0]
    deadline = F.col("requested_at") + F.make_dt_interval(secs=F.lit(timeout_s + DELAY_S))
    return outcomes.where(F.col("responded_at").isNotNull() | (deadline < F.lit(newest)))


def match_requests(
    spark: SparkSession, source: str, schema, store: str, checkpoint: str, timeout_s: int = 300, max_files_per_trigger: int | None = None, ended: bool = True
) -> DataFrame:
    """Run the matching stream into the tables under `store` until caught up; return the outcome of each request."""
    messages = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    writer = messages.writeStream.foreachBatch(lambda df, bid: match_batch(df, batch_name(spark, bid), store, timeout_s))
    run_until_caught_up(writer, checkpoint)
    return read_outcomes(spark, store, timeout_s, ended)
