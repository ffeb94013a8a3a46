-- uses: feed_hours
SELECT grid_id, count(*) AS n_hours,
    count(*) FILTER (NOT has_generation) AS missing_generation,
    count(*) FILTER (NOT has_irradiance) AS missing_irradiance,
    count(*) FILTER (NOT has_regional) AS missing_regional,
    count(*) FILTER (has_generation AND has_irradiance AND has_regional) AS n_joined,
    1 - n_joined / n_hours AS lost_share
FROM feed_hours
GROUP BY grid_id
