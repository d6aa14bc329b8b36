"""Records of a JSON file stream counted per window of their own timestamps, each repeated record once.

A record may come again however late, so the stream remembers all records it has seen: there is no watermark, and this
state grows with the number of different records. It is kept in RocksDB on the executors' disks, not in their memory.
The windows themselves are few. After every micro-batch their complete counts become the result table in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.saved import SavedTable
from quarry.streaming.counts import TICK_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def window_report(ticks: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Records per window and the mean of their numbers, for a table or a stream of ticks. Repeated records count once,
    NULLs comparing equal; records without a timestamp don't count."""
    timed = ticks.where("unix_timestamp is not null").dropDuplicates(["unix_timestamp", "random_number"])
    start = F.window(F.timestamp_seconds("unix_timestamp"), length)
    return (timed.groupBy(start.alias("window")).agg(F.count(F.lit(1)).alias("records"), F.avg("random_number").alias("avg_number"))
            .select(F.col("window.start").alias("window_start"), "records", "avg_number"))


def number_windows(spark: SparkSession, folder: str, result_table: str, checkpoint: str, length: str = "5 minutes",
                   files_per_trigger: int = 1000) -> DataFrame:
    """Count all record files in ``folder`` and return the saved table ``result_table``.

    The table can be read while the stream runs. Records without a timestamp are added to ``<result_table>_refused`` by a
    stream of their own. A restart on the same ``checkpoint`` goes on with the files that came since.
    """
    result, refused = SavedTable(spark, result_table), f"{SavedTable(spark, result_table).folder}_refused"

    def read() -> DataFrame:
        return spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).json(folder)

    untimed = (read().where("unix_timestamp is null").writeStream.format("parquet").option("path", refused)
               .option("checkpointLocation", f"{checkpoint}/refused").trigger(availableNow=True).start())
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        counts = (window_report(read(), length).writeStream.outputMode("complete")
                  .foreachBatch(lambda batch, _: result.replace(batch) and None)
                  .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    for query in (counts, untimed):
        query.awaitTermination()
    return result.read()
