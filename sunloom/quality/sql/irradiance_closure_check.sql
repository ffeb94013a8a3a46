-- uses: irradiance_feed
SELECT grid_id, park_id, count(*) AS n_readings, sum(dni + dhi) / sum(ghi) AS closure_ratio,
    count(*) FILTER (abs(dni + dhi - ghi) - 0.1 * ghi > 1e-9) AS n_off
FROM (SELECT DISTINCT * FROM irradiance_feed)
WHERE park_id IS NOT NULL AND ghi > 0 AND dni IS NOT NULL AND dhi IS NOT NULL
GROUP BY ALL
