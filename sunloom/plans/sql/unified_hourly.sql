-- uses: outer_join_sources
SELECT * EXCLUDE (has_generation, has_irradiance, has_regional)
FROM outer_join_sources
WHERE has_generation AND has_irradiance AND has_regional
