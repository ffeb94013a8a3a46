-- uses: site_values
WITH errors AS (
    SELECT *, ghi - avg(ghi) FILTER (endpoint = 'archive')
        OVER (PARTITION BY grid_id, latitude, longitude, reading_ts) AS e
    FROM site_values
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT grid_id,
    CASE WHEN reading_ts <= fetched_at THEN 'past'
        WHEN reading_ts::DATE = fetched_at::DATE THEN 'same_day'
        ELSE 'later_day' END AS horizon,
    count(*) AS n_pairs, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors
WHERE endpoint = 'forecast' AND e IS NOT NULL
GROUP BY ALL
