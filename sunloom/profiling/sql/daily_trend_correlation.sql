-- uses: daily_mean_zscores
SELECT grid_id, count(*) AS n_days, corr(ghi_z, solar_z) AS r_ghi_solar, corr(solar_z, csv_z) AS r_solar_csv,
    regr_slope(solar_production_mw, ghi) FILTER (ghi_z IS NOT NULL) AS slope,
    regr_intercept(solar_production_mw, ghi) FILTER (ghi_z IS NOT NULL) AS intercept,
    regr_slope(solar_z, ghi_z) AS slope_z
FROM daily_mean_zscores
GROUP BY grid_id
