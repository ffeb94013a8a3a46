-- uses: irradiance_feed
SELECT grid_id, park_id, reading_ts, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi, count(*) AS n_rows
FROM irradiance_feed
WHERE park_id IS NOT NULL AND reading_ts IS NOT NULL
GROUP BY ALL
