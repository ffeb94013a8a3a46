-- uses: history_values
WITH sorted AS (
    SELECT grid_id, measure, list(value ORDER BY value) AS v, (count(*) + 3) // 2 / 2 AS d
    FROM history_values
    WHERE value IS NOT NULL
    GROUP BY ALL
), fences AS (
    SELECT grid_id, measure,
        (v[floor(d)::INT] + v[ceil(d)::INT]) / 2 AS lower_hinge,
        (v[-floor(d)::INT] + v[-ceil(d)::INT]) / 2 AS upper_hinge,
        lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS low,
        upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS high
    FROM sorted
)
SELECT grid_id, hour_ts, measure, value AS observed, if(value < low, 'low', 'high') AS side,
    if(value < low, low, high) AS fence
FROM history_values JOIN fences USING (grid_id, measure)
WHERE value NOT BETWEEN low - 1e-9 AND high + 1e-9
