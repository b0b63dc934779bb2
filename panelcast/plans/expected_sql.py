"""What each job returns, stated as DuckDB SQL over the raw tables.

These queries are independent statements of the jobs' results, written for
DuckDB over views named ``trips``, ``dispatches``, ``zones`` and
``zone_forecasts``.  The test suite runs each one next to its Spark job and
compares the rows.  They use the jobs' default settings: the period
[2025-01-01, 2025-02-01), zones 1-263, the holdout from 2025-01-25, lags 1, 24
and 168, trailing means over 24 and 168 rows.
"""

from __future__ import annotations

START = "TIMESTAMP '2025-01-01 00:00:00'"
END = "TIMESTAMP '2025-02-01 00:00:00'"
LAST_HOUR = "TIMESTAMP '2025-01-31 23:00:00'"
CUTOFF = "TIMESTAMP '2025-01-25 00:00:00'"

# Shared building blocks -----------------------------------------------------

TRIP_VALID = f"""valid AS (
  SELECT pickup_ts, pickup_zone FROM trips
  WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
    AND pickup_ts >= {START} AND pickup_ts < {END}
    AND pickup_zone BETWEEN 1 AND 263)"""

TRIP_COUNTS = """counts AS (
  SELECT date_trunc('hour', pickup_ts) AS bucket_ts, pickup_zone AS series_id, count(*)::BIGINT AS demand
  FROM valid GROUP BY 1, 2)"""

DISPATCH_VALID = f"""valid AS (
  SELECT request_ts, base_code FROM dispatches
  WHERE request_ts IS NOT NULL AND base_code IS NOT NULL
    AND request_ts >= {START} AND request_ts < {END})"""

DISPATCH_COUNTS = """counts AS (
  SELECT date_trunc('hour', request_ts) AS bucket_ts, base_code AS series_id, count(*)::BIGINT AS demand
  FROM valid GROUP BY 1, 2)"""

KEYS = "keys AS (SELECT DISTINCT series_id FROM counts)"

HOURS = f"""hours AS (
  SELECT unnest(generate_series({START}, {LAST_HOUR}, INTERVAL 1 HOUR)) AS bucket_ts)"""

PANEL = """panel AS (
  SELECT h.bucket_ts, k.series_id, coalesce(c.demand, 0)::BIGINT AS demand
  FROM keys k CROSS JOIN hours h
  LEFT JOIN counts c ON c.series_id = k.series_id AND c.bucket_ts = h.bucket_ts)"""


def _rolling(n: int) -> str:
    frame = f"(PARTITION BY series_id ORDER BY bucket_ts ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(demand) OVER {frame} = {n} THEN avg(demand) OVER {frame} END AS rolling_mean_{n}"


FEATURES_ALL = f"""feats_all AS (
  SELECT bucket_ts, series_id, demand,
    hour(bucket_ts)::INT AS hour,
    (isodow(bucket_ts) - 1)::INT AS day_of_week,
    day(bucket_ts)::INT AS day_of_month,
    CASE WHEN isodow(bucket_ts) >= 6 THEN 1 ELSE 0 END::INT AS is_weekend,
    sin(2 * pi() * hour(bucket_ts) / 24) AS hour_sin,
    cos(2 * pi() * hour(bucket_ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(bucket_ts) - 1) / 7) AS day_sin,
    cos(2 * pi() * (isodow(bucket_ts) - 1) / 7) AS day_cos,
    lag(demand, 1) OVER (PARTITION BY series_id ORDER BY bucket_ts) AS lag_1,
    lag(demand, 24) OVER (PARTITION BY series_id ORDER BY bucket_ts) AS lag_24,
    lag(demand, 168) OVER (PARTITION BY series_id ORDER BY bucket_ts) AS lag_168,
    {_rolling(24)},
    {_rolling(168)}
  FROM panel)"""

FEATURES = """feats AS (
  SELECT * FROM feats_all
  WHERE lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_168 IS NOT NULL
    AND rolling_mean_24 IS NOT NULL AND rolling_mean_168 IS NOT NULL)"""

TEST = f"test AS (SELECT * FROM feats WHERE bucket_ts >= {CUTOFF})"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TRIP_PANEL_CTES = (TRIP_VALID, TRIP_COUNTS, KEYS, HOURS, PANEL)
TRIP_FEATURE_CTES = TRIP_PANEL_CTES + (FEATURES_ALL, FEATURES)
TRIP_TEST_CTES = TRIP_FEATURE_CTES + (TEST,)
DISPATCH_PANEL_CTES = (DISPATCH_VALID, DISPATCH_COUNTS, KEYS, HOURS, PANEL)
DISPATCH_TEST_CTES = DISPATCH_PANEL_CTES + (FEATURES_ALL, FEATURES, TEST)


def _pooled(actual: str, forecast: str, present: str = "TRUE") -> str:
    ok = f"({actual} IS NOT NULL AND {forecast} IS NOT NULL AND NOT isnan({forecast}::DOUBLE) AND {present})"
    err = f"({actual} - {forecast})"
    return f"""avg(abs({err})) FILTER (WHERE {ok}) AS mae,
    sqrt(avg({err} * {err}) FILTER (WHERE {ok})) AS rmse,
    CASE WHEN sum(abs({actual})) FILTER (WHERE {ok}) = 0 THEN 0.0
         ELSE sum(abs({err})) FILTER (WHERE {ok}) / sum(abs({actual})) FILTER (WHERE {ok}) END AS wape,
    count(*) FILTER (WHERE {ok}) AS scored_rows,
    count(*) FILTER (WHERE NOT {ok}) AS missing_rows"""


# Live features and disruptions -------------------------------------------------


def _received(name: str, first: int, last: int, share: str = "") -> str:
    hours = f"t.pickup_ts >= f.bucket_ts - INTERVAL {first} HOUR AND t.pickup_ts < f.bucket_ts - INTERVAL {last} HOUR"
    return f"count(t.pickup_ts) FILTER (WHERE {hours}){share} AS {name}"


LIVE_FEATURE_TABLE = with_ctes(*TRIP_FEATURE_CTES) + f"""SELECT f.bucket_ts, f.series_id, f.demand, f.hour, f.day_of_week, f.day_of_month, f.is_weekend,
  f.hour_sin, f.hour_cos, f.day_sin, f.day_cos,
  {_received("lag_1", 1, 0)}, {_received("lag_24", 24, 23)}, {_received("lag_168", 168, 167)},
  {_received("rolling_mean_24", 24, 0, " / 24.0::DOUBLE")}, {_received("rolling_mean_168", 168, 0, " / 168.0::DOUBLE")}
FROM feats f LEFT JOIN trips t ON t.pickup_zone = f.series_id AND t.ingest_ts < f.bucket_ts
  AND t.pickup_ts >= {START} AND t.pickup_ts >= f.bucket_ts - INTERVAL 168 HOUR AND t.pickup_ts < f.bucket_ts
GROUP BY ALL"""

DISRUPTION_FREE_BASELINE = with_ctes(*TRIP_PANEL_CTES)[:-1] + f""",
totals AS (SELECT bucket_ts, sum(demand) AS total FROM panel WHERE bucket_ts < {CUTOFF} GROUP BY 1),
usual AS (
  SELECT a.bucket_ts, a.total, median(b.total) AS usual FROM totals a
  JOIN totals b ON a.bucket_ts != b.bucket_ts AND isodow(a.bucket_ts) = isodow(b.bucket_ts) AND hour(a.bucket_ts) = hour(b.bucket_ts)
  GROUP BY 1, 2),
fine AS (SELECT bucket_ts FROM usual WHERE NOT (total < usual / 2 OR total > usual * 2)),
sources AS (
  SELECT h.bucket_ts, coalesce(max(f.bucket_ts), h.bucket_ts - INTERVAL 168 HOUR) AS source_ts
  FROM hours h LEFT JOIN fine f ON isodow(f.bucket_ts) = isodow(h.bucket_ts) AND hour(f.bucket_ts) = hour(h.bucket_ts)
  WHERE h.bucket_ts >= {CUTOFF} GROUP BY h.bucket_ts)
SELECT p.bucket_ts, p.series_id, p.demand, b.demand::DOUBLE AS baseline_prediction, s.source_ts, a.demand::DOUBLE AS adjusted_prediction
FROM panel p JOIN sources s USING (bucket_ts)
JOIN panel b ON b.series_id = p.series_id AND b.bucket_ts = p.bucket_ts - INTERVAL 168 HOUR
JOIN panel a ON a.series_id = p.series_id AND a.bucket_ts = s.source_ts"""

PANEL_SETTINGS_CHANGE = """WITH valid AS (
  SELECT date_trunc('hour', pickup_ts) AS bucket_ts, pickup_zone AS series_id FROM trips
  WHERE pickup_ts >= TIMESTAMP '2025-01-08' AND pickup_ts < TIMESTAMP '2025-02-01' AND pickup_zone BETWEEN 1 AND 265),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-08', TIMESTAMP '2025-01-31 23:00:00', INTERVAL 1 HOUR)) AS bucket_ts),
before AS (
  SELECT DISTINCT pickup_zone AS series_id FROM trips
  WHERE pickup_ts >= TIMESTAMP '2025-01-01' AND pickup_ts < TIMESTAMP '2025-01-25' AND pickup_zone BETWEEN 1 AND 263),
counts AS (SELECT bucket_ts, series_id, count(*) AS demand FROM valid GROUP BY ALL)
SELECT h.bucket_ts, k.series_id, coalesce(c.demand, 0)::BIGINT AS demand,
  (h.bucket_ts < TIMESTAMP '2025-01-25' AND k.series_id IN (SELECT series_id FROM before)) AS carried_over
FROM (SELECT DISTINCT series_id FROM counts) k CROSS JOIN hours h
LEFT JOIN counts c ON c.series_id = k.series_id AND c.bucket_ts = h.bucket_ts"""


# Prepare ---------------------------------------------------------------------

VALID_TRIPS = with_ctes(TRIP_VALID) + "SELECT pickup_ts, pickup_zone FROM valid"

TRIP_REJECTS_BY_REASON = f"""WITH tagged AS (
  SELECT CASE
    WHEN pickup_ts IS NULL THEN 'missing_pickup_ts'
    WHEN pickup_zone IS NULL THEN 'missing_pickup_zone'
    WHEN NOT (pickup_ts >= {START} AND pickup_ts < {END}) THEN 'outside_period'
    WHEN pickup_zone NOT BETWEEN 1 AND 263 THEN 'zone_out_of_range' END AS reason
  FROM trips),
reasons AS (SELECT * FROM (VALUES ('missing_pickup_ts'), ('missing_pickup_zone'),
                                  ('outside_period'), ('zone_out_of_range')) t(reason))
SELECT r.reason, count(t.reason)::BIGINT AS rejected_rows
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason GROUP BY r.reason"""

HOURLY_TRIP_COUNTS = with_ctes(TRIP_VALID, TRIP_COUNTS) + "SELECT bucket_ts, series_id, demand FROM counts"

ACTIVE_ZONES = with_ctes(TRIP_VALID, TRIP_COUNTS, KEYS) + "SELECT series_id FROM keys ORDER BY series_id"

ZONE_HOUR_GRID = (
    with_ctes(TRIP_VALID, TRIP_COUNTS, KEYS, HOURS)
    + "SELECT k.series_id, h.bucket_ts FROM keys k CROSS JOIN hours h"
)

HOURLY_DEMAND_PANEL = with_ctes(*TRIP_PANEL_CTES) + "SELECT * FROM panel ORDER BY bucket_ts, series_id"

PANEL_ROW_AUDIT = with_ctes(*TRIP_FEATURE_CTES) + f"""SELECT
  (SELECT count(*) FROM trips)::BIGINT AS raw_rows,
  (SELECT count(*) FROM valid)::BIGINT AS valid_rows,
  (SELECT count(*) FROM panel)::BIGINT AS panel_rows,
  (SELECT count(*) FROM feats)::BIGINT AS feature_rows,
  (SELECT count(*) FROM feats WHERE bucket_ts < {CUTOFF})::BIGINT AS training_rows,
  (SELECT count(*) FROM feats WHERE bucket_ts >= {CUTOFF})::BIGINT AS testing_rows"""

# Featurize -------------------------------------------------------------------

CALENDAR_FEATURES = (
    with_ctes(*TRIP_PANEL_CTES, FEATURES_ALL)
    + "SELECT bucket_ts, series_id, hour, day_of_week, day_of_month, is_weekend FROM feats_all"
)

CYCLICAL_FEATURES = (
    with_ctes(*TRIP_PANEL_CTES, FEATURES_ALL)
    + "SELECT bucket_ts, series_id, hour_sin, hour_cos, day_sin, day_cos FROM feats_all"
)

LAG_FEATURES = (
    with_ctes(*TRIP_PANEL_CTES, FEATURES_ALL)
    + "SELECT bucket_ts, series_id, demand, lag_1, lag_24, lag_168 FROM feats_all"
)

ROLLING_MEAN_FEATURES = (
    with_ctes(*TRIP_PANEL_CTES, FEATURES_ALL)
    + "SELECT bucket_ts, series_id, demand, rolling_mean_24, rolling_mean_168 FROM feats_all"
)

DEMAND_FEATURE_TABLE = with_ctes(*TRIP_FEATURE_CTES) + "SELECT * FROM feats"

TRAIN_TEST_SPLIT = with_ctes(*TRIP_FEATURE_CTES) + (
    f"SELECT bucket_ts, series_id, CASE WHEN bucket_ts < {CUTOFF} THEN 'train' ELSE 'test' END AS split FROM feats"
)

MODEL_INPUT_ORDER = [
    "series_id", "hour", "day_of_week", "day_of_month", "is_weekend", "hour_sin", "hour_cos",
    "day_sin", "day_cos", "lag_1", "lag_24", "lag_168", "rolling_mean_24", "rolling_mean_168",
]

MODEL_INPUTS = with_ctes(*TRIP_FEATURE_CTES) + (
    f"SELECT bucket_ts, series_id, CASE WHEN bucket_ts < {CUTOFF} THEN 'train' ELSE 'test' END AS split, "
    + "[" + ", ".join(f"{c}::DOUBLE" for c in MODEL_INPUT_ORDER) + "] AS features, demand AS label FROM feats"
)

# Evaluate --------------------------------------------------------------------

SEASONAL_NAIVE_FORECAST = with_ctes(*TRIP_TEST_CTES) + (
    "SELECT bucket_ts, series_id, demand, lag_168::DOUBLE AS baseline_prediction FROM test"
)

CLIPPED_FORECAST = with_ctes(*TRIP_TEST_CTES) + """SELECT bucket_ts, series_id, demand, raw_forecast,
  CASE WHEN raw_forecast < 0 THEN 0.0 ELSE raw_forecast END AS clipped_forecast
FROM (SELECT *, (2 * lag_1 - lag_24)::DOUBLE AS raw_forecast FROM test)"""

BASELINE_HOLDOUT_METRICS = with_ctes(*TRIP_TEST_CTES) + (
    "SELECT mae, rmse, wape, scored_rows FROM (SELECT " + _pooled("demand", "lag_168") + " FROM test)"
)

FORECAST_METRICS = with_ctes(*TRIP_TEST_CTES) + "SELECT " + _pooled("demand", "rolling_mean_24") + " FROM test"

MODEL_COMPARISON = with_ctes(*TRIP_TEST_CTES) + f"""SELECT model, mae, rmse, wape,
  CASE WHEN first_value(mae) OVER (ORDER BY ord) = 0 THEN NULL
       ELSE 100 * (first_value(mae) OVER (ORDER BY ord) - mae) / first_value(mae) OVER (ORDER BY ord) END
       AS mae_improvement_pct
FROM (
  SELECT 0 AS ord, 'weekly_baseline' AS model, {_pooled("demand", "lag_168")} FROM test
  UNION ALL
  SELECT 1, 'moving_average', {_pooled("demand", "rolling_mean_24")} FROM test)"""

ZONE_ERRORS = with_ctes(*TRIP_TEST_CTES) + """SELECT series_id, avg(demand)::DOUBLE AS average_actual_demand,
  avg(abs(demand - lag_168))::DOUBLE AS mean_absolute_error FROM test GROUP BY series_id"""

WORST_ZONES_LAST_WEEK = with_ctes(*TRIP_TEST_CTES) + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY round(mean_absolute_error, 9) DESC, series_id)::INT AS rank,
         series_id, average_actual_demand, mean_absolute_error
  FROM (SELECT series_id, avg(demand)::DOUBLE AS average_actual_demand,
               avg(abs(demand - lag_168))::DOUBLE AS mean_absolute_error FROM test GROUP BY series_id))
WHERE rank <= 15"""

ROLLING_ORIGIN_BASELINE = with_ctes(*TRIP_FEATURE_CTES) + """SELECT o.origin, count(*)::BIGINT AS testing_rows,
  avg(abs(demand - lag_168)) AS mae, sqrt(avg((demand - lag_168) * (demand - lag_168))) AS rmse,
  CASE WHEN sum(abs(demand)) = 0 THEN 0.0 ELSE sum(abs(demand - lag_168)) / sum(abs(demand)) END AS wape
FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-15 00:00:00', TIMESTAMP '2025-01-25 00:00:00',
                                    INTERVAL 1 DAY)) AS origin) o
JOIN feats f ON f.bucket_ts >= o.origin AND f.bucket_ts < o.origin + INTERVAL 7 DAY
GROUP BY o.origin ORDER BY o.origin"""

HOLDOUT_HOURLY_TOTALS = with_ctes(*TRIP_TEST_CTES) + """SELECT bucket_ts, sum(demand)::BIGINT AS actual_demand,
  sum(rolling_mean_24) AS predicted_demand, sum(lag_168)::DOUBLE AS baseline_demand
FROM test GROUP BY bucket_ts ORDER BY bucket_ts"""

HOLDOUT_ZONE_VIEW = with_ctes(*TRIP_TEST_CTES) + """SELECT bucket_ts, series_id, demand AS actual_demand,
  rolling_mean_24 AS predicted_demand, lag_168::DOUBLE AS baseline_demand
FROM test WHERE series_id = 97 ORDER BY bucket_ts"""

NEXT_WEEK_BASELINE_FORECAST = with_ctes(*TRIP_PANEL_CTES) + """SELECT bucket_ts + INTERVAL 168 HOUR AS bucket_ts,
  series_id, demand::DOUBLE AS forecast
FROM panel WHERE bucket_ts >= TIMESTAMP '2025-01-25 00:00:00'"""

RECURSIVE_MOVING_AVERAGE_FORECAST = "WITH RECURSIVE " + ",\n".join(TRIP_PANEL_CTES) + """,
base AS (
  SELECT series_id, list(demand::DOUBLE ORDER BY bucket_ts) AS vals
  FROM panel WHERE bucket_ts >= TIMESTAMP '2025-01-31 00:00:00' GROUP BY series_id),
rec AS (
  SELECT series_id, 0 AS step, list_append(vals, list_avg(vals)) AS vals FROM base
  UNION ALL
  SELECT series_id, step + 1, list_append(vals, list_avg(vals[len(vals) - 23:len(vals)]))
  FROM rec WHERE step < 23)
SELECT TIMESTAMP '2025-02-01 00:00:00' + to_hours(step) AS bucket_ts, series_id, vals[len(vals)] AS forecast
FROM rec"""

BASELINE_FORECAST_COMPARISON = with_ctes(*TRIP_TEST_CTES) + """SELECT model, mae, rmse, wape, scored_rows,
  CASE WHEN b.base = 0 THEN NULL ELSE 100 * (b.base - mae) / b.base END AS mae_improvement_pct
FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{name}' AS model, {_pooled('demand', expr)} FROM test"
    for name, expr in [
        ("weekly_baseline", "lag_168"),
        ("daily_naive", "lag_24"),
        ("last_hour", "lag_1"),
        ("moving_average_24", "rolling_mean_24"),
        ("moving_average_168", "rolling_mean_168"),
        ("clipped_trend", "(CASE WHEN 2 * lag_1 - lag_24 < 0 THEN 0.0 ELSE (2 * lag_1 - lag_24)::DOUBLE END)"),
    ]
) + """) m, (SELECT avg(abs(demand - lag_168)) AS base FROM test) b
ORDER BY mae, model"""

# Dispatches ------------------------------------------------------------------

VALID_DISPATCHES = with_ctes(DISPATCH_VALID) + "SELECT request_ts, base_code FROM valid"

ACTIVE_BASES = with_ctes(DISPATCH_VALID, DISPATCH_COUNTS, KEYS) + "SELECT series_id FROM keys ORDER BY series_id"

DISPATCH_HOURLY_COUNTS = with_ctes(DISPATCH_VALID, DISPATCH_COUNTS) + "SELECT bucket_ts, series_id, demand FROM counts"

DISPATCH_DEMAND_PANEL = with_ctes(*DISPATCH_PANEL_CTES) + "SELECT * FROM panel ORDER BY bucket_ts, series_id"

DISPATCH_FEATURE_TABLE = with_ctes(*DISPATCH_PANEL_CTES, FEATURES_ALL, FEATURES) + "SELECT * FROM feats"

DISPATCH_BASELINE_METRICS = with_ctes(*DISPATCH_TEST_CTES) + (
    "SELECT mae, rmse, wape, scored_rows FROM (SELECT " + _pooled("demand", "lag_168") + " FROM test)"
)

DISPATCH_WORST_BASES = with_ctes(*DISPATCH_TEST_CTES) + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY round(mean_absolute_error, 9) DESC, series_id)::INT AS rank,
         series_id, average_actual_demand, mean_absolute_error
  FROM (SELECT series_id, avg(demand)::DOUBLE AS average_actual_demand,
               avg(abs(demand - lag_168))::DOUBLE AS mean_absolute_error FROM test GROUP BY series_id))
WHERE rank <= 15"""

# Forecast archive ------------------------------------------------------------

ARCHIVE_CELLS = """latest AS (
  SELECT run_id, zone_id, bucket_ts, model, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, model, zone_id, bucket_ts
                                 ORDER BY issued_ts DESC, forecast_id DESC) AS rn
    FROM zone_forecasts WHERE model IN ('weekly_baseline', 'boosted_trees'))
  WHERE rn = 1),
cells AS (
  SELECT run_id, zone_id, bucket_ts,
    max(prediction) FILTER (WHERE model = 'weekly_baseline') AS baseline_prediction,
    max(prediction) FILTER (WHERE model = 'boosted_trees') AS tree_prediction
  FROM latest GROUP BY run_id, zone_id, bucket_ts),
preds AS (
  SELECT c.run_id, c.bucket_ts, c.zone_id AS series_id, p.demand, c.baseline_prediction,
    CASE WHEN c.tree_prediction < 0 THEN 0.0 ELSE c.tree_prediction END AS model_prediction
  FROM cells c JOIN panel p ON p.series_id = c.zone_id AND p.bucket_ts = c.bucket_ts)"""

ARCHIVE_CTES = TRIP_PANEL_CTES + (ARCHIVE_CELLS,)

ARCHIVE_PREDICTIONS = with_ctes(*ARCHIVE_CTES) + "SELECT * FROM preds"

ARCHIVE_MODEL_COMPARISON = with_ctes(*ARCHIVE_CTES) + f"""SELECT run_id, model, mae, rmse, wape, scored_rows, missing_rows
FROM (
  SELECT run_id, 'weekly_baseline' AS model, {_pooled("demand", "baseline_prediction")} FROM preds GROUP BY run_id
  UNION ALL
  SELECT run_id, 'boosted_trees', {_pooled("demand", "model_prediction")} FROM preds GROUP BY run_id)"""

ARCHIVE_RUN_KPIS = with_ctes(*ARCHIVE_CTES) + f"""SELECT m.run_id, m.mae AS model_mae, m.rmse AS model_rmse,
  m.wape AS model_wape, b.mae AS baseline_mae,
  CASE WHEN b.mae = 0 OR b.mae IS NULL OR m.mae IS NULL THEN NULL ELSE 100 * (b.mae - m.mae) / b.mae END
    AS mae_improvement_pct
FROM (SELECT run_id, {_pooled("demand", "model_prediction")} FROM preds GROUP BY run_id) m
JOIN (SELECT run_id, {_pooled("demand", "baseline_prediction")} FROM preds GROUP BY run_id) b USING (run_id)"""

ARCHIVE_HOURLY_TOTALS = with_ctes(*ARCHIVE_CTES) + """SELECT run_id, bucket_ts, sum(demand)::BIGINT AS actual_demand,
  sum(CASE WHEN NOT isnan(model_prediction) THEN model_prediction END) AS predicted_demand,
  sum(CASE WHEN NOT isnan(baseline_prediction) THEN baseline_prediction END) AS baseline_demand
FROM preds GROUP BY run_id, bucket_ts"""

ARCHIVE_ZONE_VIEW = with_ctes(*ARCHIVE_CTES) + """SELECT run_id, bucket_ts, demand AS actual_demand,
  model_prediction AS predicted_demand, baseline_prediction AS baseline_demand
FROM preds WHERE series_id = 97"""

ARCHIVE_FORECAST_LONG = with_ctes(*ARCHIVE_CTES) + """SELECT run_id, bucket_ts, 'actual_demand' AS series, demand::DOUBLE AS value
FROM preds WHERE series_id = 97
UNION ALL SELECT run_id, bucket_ts, 'predicted_demand', model_prediction FROM preds WHERE series_id = 97
UNION ALL SELECT run_id, bucket_ts, 'baseline_demand', baseline_prediction FROM preds WHERE series_id = 97"""

ARCHIVE_ZONE_ERRORS_CTE = """zone_err AS (
  SELECT run_id, series_id, avg(demand)::DOUBLE AS average_actual_demand,
    avg(abs(demand - model_prediction)) AS mean_absolute_error
  FROM preds WHERE model_prediction IS NOT NULL AND NOT isnan(model_prediction)
  GROUP BY run_id, series_id)"""

ARCHIVE_ZONE_ERRORS = with_ctes(*ARCHIVE_CTES, ARCHIVE_ZONE_ERRORS_CTE) + "SELECT * FROM zone_err"

ARCHIVE_WORST_ZONES = with_ctes(*ARCHIVE_CTES, ARCHIVE_ZONE_ERRORS_CTE) + """SELECT * FROM (
  SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY round(mean_absolute_error, 9) DESC, series_id)::INT AS rank,
    series_id, average_actual_demand, mean_absolute_error
  FROM zone_err)
WHERE rank <= 15"""

ARCHIVE_ZONE_LIST = with_ctes(*ARCHIVE_CTES) + "SELECT DISTINCT series_id FROM preds ORDER BY series_id"

BOROUGH_HOURLY_TOTALS = with_ctes(*TRIP_PANEL_CTES) + """SELECT z.borough, p.bucket_ts, sum(p.demand)::BIGINT AS demand,
  count(*)::BIGINT AS zone_count
FROM panel p LEFT JOIN (SELECT zone_id, min(borough) AS borough FROM zones GROUP BY zone_id) z
  ON z.zone_id = p.series_id
GROUP BY z.borough, p.bucket_ts"""

# Storage ---------------------------------------------------------------------

PANEL_PARQUET_ROUNDTRIP = with_ctes(*TRIP_PANEL_CTES) + "SELECT * FROM panel"

PANEL_RERUN_AFTER_STOP = PANEL_PARQUET_ROUNDTRIP

PANEL_BY_DAY_PARTITIONS = with_ctes(*TRIP_PANEL_CTES) + (
    "SELECT bucket_ts::DATE AS bucket_date, bucket_ts, series_id, demand FROM panel"
)

COMPARISON_CSV_ROUNDTRIP = MODEL_COMPARISON

METRICS_JSON_ROUNDTRIP = with_ctes(*TRIP_TEST_CTES) + f"""SELECT '2025-01-25' AS test_start_date,
  (SELECT count(*) FROM feats WHERE bucket_ts < {CUTOFF})::BIGINT AS training_rows,
  (SELECT count(*) FROM test)::BIGINT AS testing_rows,
  {{'mae': b.mae, 'rmse': b.rmse, 'wape': b.wape}} AS baseline,
  {{'mae': m.mae, 'rmse': m.rmse, 'wape': m.wape}} AS model
FROM (SELECT {_pooled("demand", "lag_168")} FROM test) b,
     (SELECT {_pooled("demand", "rolling_mean_24")} FROM test) m"""

LATE_TRIP_PANEL_UPSERT = "WITH " + ",\n".join(TRIP_PANEL_CTES) + f""",
early_valid AS (
  SELECT pickup_ts, pickup_zone FROM trips
  WHERE ingest_ts < TIMESTAMP '2025-01-29 00:00:00'
    AND pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
    AND pickup_ts >= {START} AND pickup_ts < {END} AND pickup_zone BETWEEN 1 AND 263),
early_counts AS (
  SELECT date_trunc('hour', pickup_ts) AS bucket_ts, pickup_zone AS series_id, count(*)::BIGINT AS demand
  FROM early_valid GROUP BY 1, 2),
early_panel AS (
  SELECT h.bucket_ts, k.series_id, coalesce(c.demand, 0)::BIGINT AS demand
  FROM (SELECT DISTINCT series_id FROM early_counts) k CROSS JOIN hours h
  LEFT JOIN early_counts c ON c.series_id = k.series_id AND c.bucket_ts = h.bucket_ts)
SELECT p.bucket_ts, p.series_id, p.demand, (e.demand IS DISTINCT FROM p.demand) AS changed
FROM panel p LEFT JOIN early_panel e ON e.series_id = p.series_id AND e.bucket_ts = p.bucket_ts"""

def by_query() -> dict[str, str]:
    """Every statement above, keyed by the name of the job it describes."""
    names = {
        "valid_trips": VALID_TRIPS,
        "trip_rejects_by_reason": TRIP_REJECTS_BY_REASON,
        "hourly_trip_counts": HOURLY_TRIP_COUNTS,
        "active_zones": ACTIVE_ZONES,
        "zone_hour_grid": ZONE_HOUR_GRID,
        "hourly_demand_panel": HOURLY_DEMAND_PANEL,
        "panel_row_audit": PANEL_ROW_AUDIT,
        "calendar_features": CALENDAR_FEATURES,
        "cyclical_features": CYCLICAL_FEATURES,
        "lag_features": LAG_FEATURES,
        "rolling_mean_features": ROLLING_MEAN_FEATURES,
        "demand_feature_table": DEMAND_FEATURE_TABLE,
        "train_test_split": TRAIN_TEST_SPLIT,
        "model_inputs": MODEL_INPUTS,
        "seasonal_naive_forecast": SEASONAL_NAIVE_FORECAST,
        "clipped_forecast": CLIPPED_FORECAST,
        "baseline_holdout_metrics": BASELINE_HOLDOUT_METRICS,
        "forecast_metrics": FORECAST_METRICS,
        "model_comparison": MODEL_COMPARISON,
        "baseline_forecast_comparison": BASELINE_FORECAST_COMPARISON,
        "zone_errors": ZONE_ERRORS,
        "worst_zones_last_week": WORST_ZONES_LAST_WEEK,
        "rolling_origin_baseline": ROLLING_ORIGIN_BASELINE,
        "holdout_hourly_totals": HOLDOUT_HOURLY_TOTALS,
        "holdout_zone_view": HOLDOUT_ZONE_VIEW,
        "next_week_baseline_forecast": NEXT_WEEK_BASELINE_FORECAST,
        "recursive_moving_average_forecast": RECURSIVE_MOVING_AVERAGE_FORECAST,
        "valid_dispatches": VALID_DISPATCHES,
        "active_bases": ACTIVE_BASES,
        "dispatch_hourly_counts": DISPATCH_HOURLY_COUNTS,
        "dispatch_demand_panel": DISPATCH_DEMAND_PANEL,
        "dispatch_feature_table": DISPATCH_FEATURE_TABLE,
        "dispatch_baseline_metrics": DISPATCH_BASELINE_METRICS,
        "dispatch_worst_bases": DISPATCH_WORST_BASES,
        "archive_predictions": ARCHIVE_PREDICTIONS,
        "archive_model_comparison": ARCHIVE_MODEL_COMPARISON,
        "archive_run_kpis": ARCHIVE_RUN_KPIS,
        "archive_hourly_totals": ARCHIVE_HOURLY_TOTALS,
        "archive_zone_view": ARCHIVE_ZONE_VIEW,
        "archive_forecast_long": ARCHIVE_FORECAST_LONG,
        "archive_zone_errors": ARCHIVE_ZONE_ERRORS,
        "archive_worst_zones": ARCHIVE_WORST_ZONES,
        "archive_zone_list": ARCHIVE_ZONE_LIST,
        "borough_hourly_totals": BOROUGH_HOURLY_TOTALS,
        "panel_parquet_roundtrip": PANEL_PARQUET_ROUNDTRIP,
        "panel_rerun_after_stop": PANEL_RERUN_AFTER_STOP,
        "panel_by_day_partitions": PANEL_BY_DAY_PARTITIONS,
        "comparison_csv_roundtrip": COMPARISON_CSV_ROUNDTRIP,
        "metrics_json_roundtrip": METRICS_JSON_ROUNDTRIP,
        "late_trip_panel_upsert": LATE_TRIP_PANEL_UPSERT,
        "live_feature_table": LIVE_FEATURE_TABLE,
        "disruption_free_baseline": DISRUPTION_FREE_BASELINE,
        "panel_settings_change": PANEL_SETTINGS_CHANGE,
    }
    from panelcast.streaming.expected_sql import by_stream

    names.update(by_stream())
    return names
