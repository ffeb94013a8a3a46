-- uses: irradiance_feed
SELECT grid_id, reading_ts, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi, count(DISTINCT park_id) AS n_parks
FROM irradiance_feed
WHERE reading_ts IS NOT NULL
GROUP BY ALL
