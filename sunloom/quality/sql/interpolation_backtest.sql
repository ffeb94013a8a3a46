-- uses: resample_hourly
WITH known AS (
    SELECT *, epoch(hour_ts) AS t,
        lag(t) OVER series AS t0, lag(v) OVER series AS v0, lead(t) OVER series AS t1, lead(v) OVER series AS v1,
        v0 + (v1 - v0) * (t - t0) / (t1 - t0) - v AS e
    FROM resample_hourly UNPIVOT (v FOR measure IN (solar_production_mw, consumption_mw))
    WINDOW series AS (PARTITION BY grid_id, region_name, measure ORDER BY hour_ts)
)
SELECT grid_id, region_name, measure, count(*) AS n_tested, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    avg(abs(v - v0)) AS carry_mae
FROM known
WHERE e IS NOT NULL
GROUP BY ALL
