"""DuckDB reference SQL for the model-fitting queries that have deterministic results."""

from trackwatch.plans.sectors_sql import SECTOR_ACCELERATIONS
from trackwatch.plans.shared_sql import steps

LEARN_MOTION_OUTLIERS = f"""
    WITH motion AS (
        SELECT icao24, last_contact, CAST(floor(prev_velocity / 50) AS INT) AS speed_band,
               (velocity - prev_velocity) / time_gap_seconds AS a,
               least(abs(heading - prev_heading), 360 - abs(heading - prev_heading)) / time_gap_seconds AS t
        FROM {steps('flight_positions', 'velocity BETWEEN 0 AND 1000 AND heading BETWEEN 0 AND 360')}
        WHERE time_gap_seconds BETWEEN 1 AND 25),
    fits AS (
        SELECT speed_band, avg(a) AS mean_a, avg(t) AS mean_t, stddev_pop(a) AS spread_a, stddev_pop(t) AS spread_t,
               corr(a, t) AS r
        FROM motion GROUP BY 1 HAVING count(*) >= 30 AND var_pop(a) * var_pop(t) - pow(covar_pop(a, t), 2) >= 1e-9)
    SELECT icao24, last_contact, speed_band, (x * x - 2 * r * x * y + y * y) / (1 - r * r) AS score
    FROM (SELECT *, (a - mean_a) / spread_a AS x, (t - mean_t) / spread_t AS y FROM motion JOIN fits USING (speed_band))
    WHERE score > 13.8
"""

CALIBRATE_THRESHOLDS = f"""
    WITH RECURSIVE remaining AS (
        SELECT sector_code, accel, 0 AS pass FROM ({SECTOR_ACCELERATIONS}) WHERE time_gap_seconds >= 1
        UNION ALL
        SELECT sector_code, accel, pass + 1 FROM remaining WHERE pass < 10
        WINDOW sector AS (PARTITION BY sector_code)
        QUALIFY accel <= greatest(avg(accel) OVER sector + 3 * stddev_pop(accel) OVER sector, min(accel) OVER sector))
    SELECT sector_code, count(*) FILTER (pass = 0) AS pairs, count(*) FILTER (pass = 10) AS remaining,
           avg(accel) FILTER (pass = 10) + 3 * stddev_pop(accel) FILTER (pass = 10) AS threshold
    FROM remaining GROUP BY 1
"""
