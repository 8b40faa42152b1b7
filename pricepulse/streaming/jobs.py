"""The streaming jobs; see the package docstring for the delivery guarantees."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricepulse import AS_OF_DAY
from pricepulse.functions import age_days, parse_price, share, two_places
from pricepulse.operators import bounded_broadcast
from pricepulse.plans import demography, prices, quotes, shop
from pricepulse.schemas import INPUTS
from pricepulse.sources import latest_version, publish_version


NO_STATE_YET = ("STDS_COMMITTED_BATCH_UNAVAILABLE", "STDS_NO_PARTITION_DISCOVERED_IN_STATE_STORE")
"""What reading the state of a stream that never had a row reports."""


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of input ``name`` at ``path``.

    ``path`` is a folder that new files keep arriving in, or a glob of file
    names inside one folder (for example ``/data/prices*.parquet``), whose
    folder then serves as the base path.
    """
    reader = spark.readStream.schema(INPUTS[name])
    if any(ch in path for ch in "*?[{"):
        reader = reader.option("basePath", path.rstrip("/").rsplit("/", 1)[0])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _publish_by_batch(out_dir: str):
    """foreachBatch writer: each attempt of a batch writes its own new folder.

    Folders are named ``batch-<id>-<attempt>``; a replayed batch writes a
    second folder with the same content instead of touching the first, so
    readers take the folder published last (snapshots) or fold repeats
    away (change logs).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(folder)
        publish_version(batch.sparkSession, folder)
    return write


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent complete snapshot published by a snapshot-writing stream."""
    newest = latest_version(spark, out_dir)
    if newest is None:
        raise FileNotFoundError(f"no complete snapshot in {out_dir}")
    return spark.read.parquet(newest)


# -- price statistics -----------------------------------------------------------------------

def price_stats_stream(spark: SparkSession, prices_path: str, watchlist: DataFrame,
                       out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the watched-product statistics current; return the latest snapshot.

    State per product holds min, max, sum and count of readable prices; after
    each batch the full current statistics are published.
    """
    rows = (stream_table(spark, prices_path, "prices", max_files_per_trigger)
            .join(prices.watchlist_keys(watchlist), "product_id", "left_semi")
            .select("product_id", parse_price("price").alias("price")))
    state = rows.groupBy("product_id").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"),
        F.sum(F.col("price").cast("double")).alias("total"), F.count("price").alias("n"))
    report = state.select("product_id", two_places("lo").alias("min_price"),
                          two_places("hi").alias("max_price"),
                          two_places(F.try_divide("total", "n")).alias("avg_price"))
    run_to_end(report.writeStream.outputMode("complete")
               .option("checkpointLocation", checkpoint_dir)
               .foreachBatch(_publish_by_batch(out_dir)))
    return latest_snapshot(spark, out_dir)


# -- city demographics ----------------------------------------------------------------------

def city_demographics_stream(spark: SparkSession, users_path: str, qualifying: DataFrame,
                             cities: DataFrame, city_bridge: DataFrame, out_dir: str,
                             checkpoint_dir: str, as_of_day: int = AS_OF_DAY,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the demography report current as profiles arrive; return the latest snapshot.

    Qualifying cities come from the fixed price tables.  The state per city
    holds exact integer sums, so the mean age and shares never depend on
    how rows were split into batches.
    """
    locations = demography.location_map(qualifying, cities, city_bridge)
    locations = bounded_broadcast(locations, bound=demography.location_map(None, cities, city_bridge))
    users = stream_table(spark, users_path, "users", max_files_per_trigger)
    rows = users.join(locations, users["id_location"] == locations["ok_city_id"], "inner")
    state = rows.groupBy("city").agg(
        F.count("gender").alias("user_cnt"),
        F.sum(age_days("birth_date", as_of_day)).alias("days"),
        F.count("birth_date").alias("born"),
        F.count_if(F.col("gender") == 1).alias("men_cnt"),
        F.count_if(F.col("gender") == 2).alias("women_cnt"))
    report = state.select(
        "city", "user_cnt",
        (F.try_divide("days", "born") / F.lit(365.25)).try_cast("int").alias("age_avg"),
        "men_cnt", "women_cnt",
        share("men_cnt", "user_cnt").alias("men_share"),
        share("women_cnt", "user_cnt").alias("women_share"))
    run_to_end(report.writeStream.outputMode("complete")
               .option("checkpointLocation", checkpoint_dir)
               .foreachBatch(_publish_by_batch(out_dir)))
    return latest_snapshot(spark, out_dir)


# -- shop join ------------------------------------------------------------------------------

def shop_join_stream(spark: SparkSession, price_lines_path: str, product_lines: DataFrame,
                     out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Join arriving price lines with the fixed product lines; bad lines go aside.

    Two queries share the source: joined rows go to ``{out_dir}/joined`` and
    malformed price lines with their reason to ``{out_dir}/bad_lines``, both
    through the exactly-once file sink.  Returns all joined rows so far.
    """
    classified = shop.classify_lines(stream_table(spark, price_lines_path, "shop_price_lines",
                                                  max_files_per_trigger),
                                     shop.PRICE_LINE_RULES)
    good = (classified.where(F.col("reason").isNull())
            .select("product_id", F.col("value").alias("price")))
    joined = shop.join_key_values(good, shop.parse_shop_product_lines(product_lines), rows_per_bucket=None)
    bad = classified.where(F.col("reason").isNotNull()).select("line", "reason")
    run_to_end(joined.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{checkpoint_dir}/joined")
               .option("path", f"{out_dir}/joined"))
    run_to_end(bad.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{checkpoint_dir}/bad_lines")
               .option("path", f"{out_dir}/bad_lines"))
    return spark.read.parquet(f"{out_dir}/joined")


# -- profile rows ---------------------------------------------------------------------------

def distinct_within_batches(df: DataFrame) -> DataFrame:
    """Drop repeats inside each Arrow batch of each partition before any shuffle.

    A stateful dedup sends all copies of a row to one task; collapsing the
    copies map-side first bounds what a heavily repeated row can send to
    that task.  Nulls count as equal, as in the stateful step after it.
    """
    columns = df.columns

    def distinct(batches):
        import pyarrow as pa
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(columns, use_threads=False).aggregate([]).select(columns).to_batches()

    return df.mapInArrow(distinct, df.schema)


def user_dedup(spark: SparkSession, users_path: str, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each distinct profile row once, remembering seen rows across restarts."""
    users = distinct_within_batches(stream_table(spark, users_path, "users", max_files_per_trigger))
    run_to_end(users.dropDuplicates(users.columns).writeStream.format("parquet")
               .outputMode("append")
               .option("checkpointLocation", checkpoint_dir)
               .option("path", out_dir))
    return spark.read.parquet(out_dir)


def registrations_daily(spark: SparkSession, users_path: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct registrations per UTC day, counting late and out-of-order rows.

    The stream keeps each user's earliest registration time as aggregation
    state in its checkpoint; a late row with an earlier time simply lowers
    that user's state.  The daily counts are read from the committed state
    itself (Spark's state data source), so no change log accumulates and the
    read is one row per user.  ``out_dir`` is not needed by this job and is
    accepted for a uniform signature.
    """
    users = stream_table(spark, users_path, "users", max_files_per_trigger)
    firsts = (users.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
              .groupBy("user_id").agg(F.min("create_date").alias("create_date")))
    run_to_end(firsts.writeStream.outputMode("update").format("noop")
               .option("checkpointLocation", checkpoint_dir))
    schema = "day date, registrations long"
    try:
        state = spark.read.format("statestore").load(checkpoint_dir)
        value = state.select("value.*").columns[0]
        latest = state.select(F.col("key.user_id").alias("user_id"),
                              F.col(f"value.{value}").alias("create_date"))
    except AnalysisException as error:
        if error.getCondition() not in NO_STATE_YET:
            raise
        return spark.createDataFrame([], schema)
    day = F.date_from_unix_date(
        ((F.col("create_date") - F.pmod("create_date", F.lit(86_400_000))) / F.lit(86_400_000)).cast("int"))
    return latest.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("registrations"))


# -- alerts ---------------------------------------------------------------------------------

def above_mean_alerts(spark: SparkSession, prices_path: str, stats: DataFrame, watchlist: DataFrame,
                      out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag arriving price rows above their product's mean from the fixed ``stats``.

    Alerts are appended exactly once across restarts; returns all so far.
    """
    arriving = stream_table(spark, prices_path, "prices", max_files_per_trigger)
    alerts = (prices.above_mean_prices(arriving, stats, watchlist)
              .withColumn("excess", F.col("price").cast("double") - F.col("avg_price").cast("double")))
    run_to_end(alerts.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint_dir)
               .option("path", out_dir))
    return spark.read.parquet(out_dir)


# -- quotes ---------------------------------------------------------------------------------

def quote_corrections(spark: SparkSession, quotes_path: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every price quote at its latest delivered value; return all quotes as they stand.

    Each batch appends the quotes that it changed to ``out_dir``.  Every
    change of a quote raises its number of deliveries, so its row with the
    highest number is current, and rows written twice by a replayed batch
    do no harm.  No correction is too late: the state of a quote never expires.
    """
    changes = quotes.current_quotes(stream_table(spark, quotes_path, "price_quotes", max_files_per_trigger))
    spark.createDataFrame([], changes.schema).write.mode("ignore").parquet(out_dir)
    run_to_end(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
               .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(out_dir)))
    current = F.max(F.struct("deliveries", "price", "first_price")).alias("current")
    return (spark.read.schema(changes.schema).parquet(out_dir).groupBy(*quotes.QUOTE).agg(current)
            .select(*quotes.QUOTE, "current.price", "current.first_price", "current.deliveries"))
