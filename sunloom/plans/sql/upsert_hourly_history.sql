-- uses: history, unified_hourly
SELECT *, 'kept' AS change_kind FROM history ANTI JOIN unified_hourly USING (grid_id, hour_ts)
UNION ALL
SELECT *, 'updated' FROM unified_hourly SEMI JOIN history USING (grid_id, hour_ts)
UNION ALL
SELECT *, 'inserted' FROM unified_hourly ANTI JOIN history USING (grid_id, hour_ts)
