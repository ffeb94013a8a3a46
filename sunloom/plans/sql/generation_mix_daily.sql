-- uses: generation_feed
WITH hours AS (
    SELECT grid_id, production_type, date_trunc('hour', reading_ts) AS hour_ts, avg(production_mw) AS mw
    FROM generation_feed
    WHERE production_type IS NOT NULL AND reading_ts IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT grid_id, hour_ts::DATE AS utc_day, production_type, count(*) AS n_hours,
        sum(greatest(mw, 0)) AS energy_mwh
    FROM hours
    WHERE mw IS NOT NULL AND NOT (production_type = 'SOLAR' AND mw > 22000)
    GROUP BY ALL
)
SELECT *, energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY grid_id, utc_day), 0) AS mix_share FROM days
