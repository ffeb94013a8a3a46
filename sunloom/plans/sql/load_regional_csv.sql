-- uses: export_values
SELECT file_id, line_no, grid_id, reading_ts, region_name, solar_production_mw, consumption_mw FROM export_values
