-- uses: site_values
SELECT payload_id, grid_id, reading_ts, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi, count(*) AS n_readings
FROM site_values
GROUP BY ALL
