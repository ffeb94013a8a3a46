-- uses: collect_generation, collect_irradiance, export_totals
WITH generation AS (
    SELECT grid_id, date_trunc('hour', reading_ts) AS hour_ts,
        if(avg(solar_production_mw) <= 22000, greatest(avg(solar_production_mw), 0), NULL) AS solar_production_mw
    FROM collect_generation
    GROUP BY ALL
), irradiance AS (
    SELECT grid_id, date_trunc('hour', reading_ts) AS hour_ts,
        if(avg(ghi) <= 1400, greatest(avg(ghi), 0), NULL) AS ghi,
        if(avg(dni) <= 1000, greatest(avg(dni), 0), NULL) AS dni,
        if(avg(dhi) <= 600, greatest(avg(dhi), 0), NULL) AS dhi
    FROM collect_irradiance
    GROUP BY ALL
)
SELECT *
FROM generation JOIN irradiance USING (grid_id, hour_ts) JOIN export_totals USING (grid_id, hour_ts)
WHERE hour_ts::DATE BETWEEN '2025-10-23' AND '2025-10-29'
