-- uses: collect_generation, collect_irradiance, load_regional_csv
WITH items AS (
    SELECT 'generation' AS source, payload_id AS item_id, json_valid(body) AS is_readable,
        if(json_type(if(is_readable, body, NULL), '$.actual_generations_per_production_type') = 'ARRAY',
            NULL, 'actual_generations_per_production_type') AS absent
    FROM generation_payloads
    UNION ALL
    SELECT 'irradiance', payload_id, json_valid(body),
        if(payload_id IN (SELECT payload_id FROM weather_sites WHERE json_type(site, '$.hourly') = 'OBJECT'),
            NULL, 'hourly')
    FROM irradiance_payloads
    UNION ALL
    SELECT 'regional', file_id, names IS NOT NULL,
        [name FOR name IN ['Date', 'Date - Heure', 'Région', 'Solaire (MW)', 'Consommation (MW)']
            IF NOT list_contains(names, name)][1]
    FROM (SELECT DISTINCT file_id FROM regional_csv_lines)
    LEFT JOIN (SELECT * FROM export_lines WHERE line_no = 1) USING (file_id)
), sizes AS (
    SELECT 'generation' AS source, payload_id AS item_id, count(*) AS n FROM collect_generation GROUP BY ALL
    UNION ALL
    SELECT 'irradiance', payload_id, count(*) FROM collect_irradiance GROUP BY ALL
    UNION ALL
    SELECT 'regional', file_id, count(*) FROM load_regional_csv GROUP BY ALL
)
SELECT source, item_id,
    CASE WHEN is_readable IS NOT TRUE THEN 'unreadable'
        WHEN absent IS NOT NULL THEN 'missing_field'
        WHEN n IS NULL THEN 'empty'
        ELSE 'ok' END AS status,
    if(is_readable, absent, NULL) AS missing_name,
    coalesce(n, 0) AS n_rows
FROM items LEFT JOIN sizes USING (source, item_id)
