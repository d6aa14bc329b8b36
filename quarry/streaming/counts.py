"""Running counts over a folder of JSON record files, watched as a stream.

Records carry a fractional epoch time. Declaring that field a timestamp makes Spark read it as
NULL, so it is declared a double and converted with ``timestamp_seconds``. There is no
watermark: late and repeated records always count and state never expires, which suits a key
space as small as the numbers 1 to 10. The complete result is published in a memory table under
the query's name, readable while the stream runs and after it stops.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TICK_SCHEMA = "unix_timestamp double, random_number int"

log = logging.getLogger(__name__)


def own_queries(spark: SparkSession, names: set[str]) -> list[tuple[str, str]]:
    """(name, id) of the active streaming queries whose name is in ``names``; others are
    neither listed nor touched."""
    return [(q.name, str(q.id)) for q in spark.streams.active if q.name in names]


def stop_own(spark: SparkSession, names: set[str]) -> list[tuple[str, str]]:
    """Stop this job's own active queries (by name) and return what was stopped."""
    stopped = []
    for q in spark.streams.active:
        if q.name in names:
            stopped.append((q.name, str(q.id)))
            q.stop()
    return stopped


def start_number_counts(spark: SparkSession, folder: str, query_name: str, checkpoint: str,
                        until_caught_up: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Start the counting stream: one file per micro-batch, complete output to a memory table.

    With ``until_caught_up`` the query processes every file present and then ends; otherwise it
    keeps watching the folder, starting each micro-batch as soon as the previous one is done.
    Restarting on the same ``checkpoint`` resumes where the previous run stopped, without
    counting any file twice.
    """
    ticks = (spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
             .json(folder).withColumn("event_time", F.timestamp_seconds("unix_timestamp")))
    counts = ticks.groupBy("random_number").count()
    writer = (counts.writeStream.format("memory").queryName(query_name).outputMode("complete")
              .option("checkpointLocation", checkpoint))
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def number_counts(spark: SparkSession, folder: str, query_name: str, checkpoint: str) -> DataFrame:
    """Run the counting stream until every file present in ``folder`` is counted, list this
    job's running queries by name and id, stop them, and return the published result (which
    stays readable after the stop). Other streams in the session are left alone."""
    query = start_number_counts(spark, folder, query_name, checkpoint, until_caught_up=False)
    try:
        query.processAllAvailable()
        for name, qid in own_queries(spark, {query_name}):
            log.info("stopping stream %s (%s)", name, qid)
    finally:
        stop_own(spark, {query_name})
    return spark.table(query_name)
