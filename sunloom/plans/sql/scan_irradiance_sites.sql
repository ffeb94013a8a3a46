-- uses: site_values
SELECT payload_id, site_no, slot_no, grid_id, latitude, longitude, reading_ts, ghi, dni, dhi FROM site_values
