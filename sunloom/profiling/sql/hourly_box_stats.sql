-- uses: hourly_zscores_long
WITH marked AS (
    SELECT *, quantile_cont(z_score, [0.25, 0.5, 0.75]) OVER (PARTITION BY grid_id, hour_of_day, measure) AS q,
        1.5 * (q[3] - q[1]) + 1e-9 AS margin,
        z_score BETWEEN q[1] - margin AND q[3] + margin AS inside
    FROM hourly_zscores_long
    WHERE z_score IS NOT NULL AND measure NOT IN ('ghi', 'dhi')
)
SELECT grid_id, hour_of_day, measure, count(*) AS n_values, min(z_score) FILTER (inside) AS lower_whisker,
    q[1] AS q1, q[2] AS median_z, q[3] AS q3, max(z_score) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS n_outliers
FROM marked
GROUP BY ALL
