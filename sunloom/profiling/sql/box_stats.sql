-- uses: history_values
WITH sorted AS (
    SELECT measure, list(value ORDER BY value) AS v, median(value) AS median_value, (count(*) + 3) // 2 / 2 AS d
    FROM history_values
    WHERE value IS NOT NULL
    GROUP BY ALL
), boxes AS (
    SELECT measure, median_value,
        (v[floor(d)::INT] + v[ceil(d)::INT]) / 2 AS lower_hinge,
        (v[-floor(d)::INT] + v[-ceil(d)::INT]) / 2 AS upper_hinge,
        1.5 * (upper_hinge - lower_hinge) + 1e-9 AS margin
    FROM sorted
), marked AS (
    SELECT *, value BETWEEN lower_hinge - margin AND upper_hinge + margin AS inside
    FROM history_values JOIN boxes USING (measure)
)
SELECT measure, count(value) AS n_values, min(value) FILTER (inside) AS lower_whisker, lower_hinge, median_value,
    upper_hinge, max(value) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS n_outliers
FROM marked
GROUP BY ALL
