-- uses: resample_hourly
WITH calendar AS (
    SELECT grid_id, region_name, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM resample_hourly
    GROUP BY grid_id, region_name
), cells AS (
    SELECT *, epoch(hour_ts) / 3600 AS t, if(value IS NULL, NULL, {'t': t, 'v': value}) AS known
    FROM (SELECT * FROM calendar LEFT JOIN resample_hourly USING (grid_id, region_name, hour_ts))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (solar_production_mw, consumption_mw))
), anchored AS (
    SELECT *,
        max(known) OVER (PARTITION BY grid_id, region_name, measure ORDER BY t) AS a,
        min(known) OVER (PARTITION BY grid_id, region_name, measure ORDER BY t DESC) AS b
    FROM cells
), filled AS (
    SELECT *, coalesce(value, a.v + (b.v - a.v) * (t - a.t) / (b.t - a.t), a.v) AS v,
        value IS NULL AND a IS NOT NULL AS is_filled
    FROM anchored
)
SELECT grid_id, region_name, hour_ts,
    max(v) FILTER (measure = 'solar_production_mw') AS solar_production_mw,
    max(v) FILTER (measure = 'consumption_mw') AS consumption_mw,
    n_instants IS NULL AS is_added,
    bool_or(is_filled AND measure = 'solar_production_mw') AS solar_filled,
    bool_or(is_filled AND measure = 'consumption_mw') AS consumption_filled
FROM filled
GROUP BY ALL
