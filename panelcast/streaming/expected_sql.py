"""What each streaming job leaves in its stored result once the feed is read to the end.

DuckDB statements over the raw tables, with the jobs' defaults; the test
suite compares them with the streams' stored output.
"""

from __future__ import annotations

from panelcast.plans.expected_sql import (
    DISPATCH_HOURLY_COUNTS,
    END,
    PANEL_PARQUET_ROUNDTRIP,
    START,
    TRIP_TEST_CTES,
    with_ctes,
)


STREAM_HOURLY_COUNTS = f"""WITH valid AS (
  SELECT pickup_ts, pickup_zone, ingest_ts FROM trips
  WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
    AND pickup_ts >= {START} AND pickup_ts < {END} AND pickup_zone BETWEEN 1 AND 263)
SELECT date_trunc('hour', pickup_ts) AS bucket_ts, pickup_zone AS series_id, count(*)::BIGINT AS demand
FROM valid
WHERE ingest_ts < date_trunc('hour', pickup_ts) + INTERVAL 97 HOUR
GROUP BY 1, 2"""

STREAM_DEDUP_TRIPS = """SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1"""

STREAM_LATE_ARRIVALS = f"""WITH valid AS (
  SELECT pickup_zone AS series_id, date_trunc('hour', pickup_ts) AS bucket_ts, ingest_ts FROM trips
  WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
    AND pickup_ts >= {START} AND pickup_ts < {END} AND pickup_zone BETWEEN 1 AND 263)
SELECT series_id, bucket_ts::DATE AS bucket_date, count(*)::BIGINT AS valid_trips,
  count(*) FILTER (WHERE ingest_ts - (bucket_ts + INTERVAL 1 HOUR) > INTERVAL 1 HOUR)::BIGINT AS late_trips,
  floor(max(epoch_us(ingest_ts) - epoch_us(bucket_ts + INTERVAL 1 HOUR)) / 1000000.0)::BIGINT
    AS max_lateness_seconds
FROM valid GROUP BY 1, 2"""

STREAM_DENSE_PANEL = PANEL_PARQUET_ROUNDTRIP

STREAM_DISPATCH_COUNTS = DISPATCH_HOURLY_COUNTS

STREAM_BASELINE_SCORING = with_ctes(*TRIP_TEST_CTES) + """SELECT bucket_ts,
  sum(n) OVER (ORDER BY bucket_ts)::BIGINT AS scored_rows,
  sum(e) OVER (ORDER BY bucket_ts) / sum(n) OVER (ORDER BY bucket_ts) AS running_mae
FROM (SELECT bucket_ts, count(*) AS n, sum(abs(demand - lag_168)) AS e FROM test GROUP BY bucket_ts)"""


def by_stream() -> dict[str, str]:
    return {
        "stream_hourly_counts": STREAM_HOURLY_COUNTS,
        "stream_dedup_trips": STREAM_DEDUP_TRIPS,
        "stream_late_arrivals": STREAM_LATE_ARRIVALS,
        "stream_dense_panel": STREAM_DENSE_PANEL,
        "stream_dispatch_counts": STREAM_DISPATCH_COUNTS,
        "stream_baseline_scoring": STREAM_BASELINE_SCORING,
    }
