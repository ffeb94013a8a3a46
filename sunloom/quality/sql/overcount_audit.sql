-- uses: national_sum
WITH raw AS (
    SELECT grid_id, reading_ts::DATE AS utc_day, count(*) AS n_rows,
        count(DISTINCT (region_name, reading_ts)) AS n_instants,
        count(DISTINCT (region_name, date_trunc('hour', reading_ts))) AS n_region_hours,
        coalesce(sum(solar_production_mw), 0) AS raw_sum
    FROM regional_feed
    GROUP BY ALL
), resampled AS (
    SELECT grid_id, hour_ts::DATE AS utc_day, sum(solar_production_mw_csv) AS hourly_sum
    FROM national_sum
    GROUP BY ALL
)
SELECT *, if(hourly_sum > 1e-6, raw_sum / hourly_sum, NULL) AS inflation
FROM raw JOIN resampled USING (grid_id, utc_day)
