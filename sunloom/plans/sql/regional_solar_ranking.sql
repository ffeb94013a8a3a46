-- uses: interpolate_time
WITH days AS (
    SELECT grid_id, hour_ts::DATE AS utc_day, region_name, sum(greatest(solar_production_mw, 0)) AS solar_mwh,
        count(*) FILTER (solar_filled) AS n_filled
    FROM interpolate_time
    WHERE solar_production_mw <= 22000
    GROUP BY ALL
)
SELECT * EXCLUDE (all_mwh),
    if(list_sum(all_mwh) > 1e-6, solar_mwh / list_sum(all_mwh), NULL) AS grid_share,
    1 + len([other FOR other IN all_mwh IF other - solar_mwh > 1e-6])::INT AS day_rank
FROM (SELECT *, list(solar_mwh) OVER (PARTITION BY grid_id, utc_day) AS all_mwh FROM days)
