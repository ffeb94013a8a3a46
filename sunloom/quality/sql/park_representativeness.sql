-- uses: dedup_mean, outer_join_sources
WITH parks AS (
    SELECT grid_id, park_id, date_trunc('hour', reading_ts) AS hour_ts, greatest(avg(ghi), 0) AS park_ghi
    FROM dedup_mean
    GROUP BY ALL
    HAVING avg(ghi) <= 1400
)
SELECT grid_id, park_id, count(*) AS n_hours,
    nullif(corr(solar_production_mw, park_ghi), 'nan') AS r_park,
    nullif(corr(solar_production_mw, ghi), 'nan') AS r_all_parks
FROM parks JOIN outer_join_sources USING (grid_id, hour_ts)
WHERE solar_production_mw IS NOT NULL AND ghi IS NOT NULL
GROUP BY ALL
