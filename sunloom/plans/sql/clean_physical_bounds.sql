-- uses: history
SELECT * REPLACE (
        if(solar_production_mw <= 22000, greatest(solar_production_mw, 0), NULL) AS solar_production_mw,
        if(ghi <= 1400, greatest(ghi, 0), NULL) AS ghi,
        if(dni <= 1000, greatest(dni, 0), NULL) AS dni,
        if(dhi <= 600, greatest(dhi, 0), NULL) AS dhi,
        if(solar_production_mw_csv <= 22000, greatest(solar_production_mw_csv, 0), NULL) AS solar_production_mw_csv,
        if(consumption_mw <= 102000, greatest(consumption_mw, 0), NULL) AS consumption_mw),
    len([v FOR v IN [solar_production_mw, ghi, dni, dhi, solar_production_mw_csv, consumption_mw] IF v < 0])::INT
        AS n_clipped,
    len([is_above FOR is_above IN [solar_production_mw > 22000, ghi > 1400, dni > 1000, dhi > 600,
        solar_production_mw_csv > 22000, consumption_mw > 102000] IF is_above])::INT AS n_nulled
FROM history
