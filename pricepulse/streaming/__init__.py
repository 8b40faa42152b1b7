"""Structured Streaming jobs: the reports kept current as input files arrive.

Every job reads its growing table with ``readStream`` from a folder of
Parquet files, keeps its progress and state in a checkpoint folder so a
restart resumes without recounting, and writes through a sink that is
exactly-once across restarts: the file sink (its commit log), or
``foreachBatch`` writes of a new folder per batch attempt, of which readers take the newest
complete snapshot.  Per-user state (first registrations) is read back from the checkpoint with
Spark's state data source.
"""

from pricepulse.streaming.jobs import (above_mean_alerts, city_demographics_stream,
                                       latest_snapshot, price_stats_stream, quote_corrections,
                                       registrations_daily, run_to_end,
                                       shop_join_stream, stream_table, user_dedup)

__all__ = [
    "above_mean_alerts", "city_demographics_stream", "latest_snapshot", "price_stats_stream", "quote_corrections",
    "registrations_daily", "run_to_end", "shop_join_stream", "stream_table", "user_dedup",
]
