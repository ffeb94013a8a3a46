-- uses: history
SELECT grid_id, count(*) AS n_pairs,
    avg(a) AS national_mean, max(a) AS national_max, stddev_samp(a) AS national_sd,
    avg(b) AS regional_mean, max(b) AS regional_max, stddev_samp(b) AS regional_sd,
    avg(b) / nullif(avg(a), 0) AS mean_ratio, avg(abs(a - b)) AS mean_abs_diff
FROM (SELECT grid_id, solar_production_mw AS a, solar_production_mw_csv AS b FROM history)
WHERE a IS NOT NULL AND b IS NOT NULL
GROUP BY grid_id
