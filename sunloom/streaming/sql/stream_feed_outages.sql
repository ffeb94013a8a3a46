-- uses: irradiance_feed
SELECT grid_id, park_id, received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY grid_id, park_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT grid_id, park_id, received_at FROM irradiance_feed WHERE park_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM irradiance_feed)) > silent_since + INTERVAL 150 MINUTE
