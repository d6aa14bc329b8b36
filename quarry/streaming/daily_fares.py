"""The daily fare table maintained incrementally from trip files arriving in a watched folder.

State holds one running total per (day of month, passenger count), at most 31 times the number
of passenger counts, whatever the volume of trips. Totals accumulate as decimals, so the result
equals the batch table exactly however the files are split. After every micro-batch the
complete result becomes the result table in one step, so readers always see a whole table. There
is no watermark: late trips always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import exact_sum_state, finish_exact_sum
from quarry.sources.saved import SavedTable

TRIP_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, source_month string"
)


def daily_fare_stream(spark: SparkSession, folder: str, result_table: str, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over every trip file in ``folder`` (parquet, declared schema) and return the
    rows of the saved table ``result_table``, which belongs to this stream: each micro-batch replaces it
    with the complete result. Restarting on the same ``checkpoint`` and table resumes without recounting."""
    trips = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    totals = (trips.groupBy(F.dayofmonth("tpep_pickup_datetime").alias("day"), F.col("passenger_count"))
              .agg(*exact_sum_state("fare_amount", "_total")))

    table = SavedTable(spark, result_table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch.select("day", "passenger_count", finish_exact_sum("_total").alias("total_fare_amount")))

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
