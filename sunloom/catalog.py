"""Job registry and reference SQL.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. If its result can be expressed
exactly in SQL, its package has a DuckDB reference query in ``sql/<job>.sql``, written for readability
rather than scale. The tests compare each job's output with its reference query.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from sunloom.learning import evaluation, forecast, regression, robust, training
from sunloom.plans import (
    build,
    collect,
    direct_normal,
    downloads,
    end_to_end,
    energy,
    history,
    hourly,
    late,
    requests,
    series,
    serve,
)
from sunloom.profiling import datasets, lag, sketches
from sunloom.profiling import history as history_profile
from sunloom.quality import exports, landed, parks, regions
from sunloom.quality import hourly as hourly_quality
from sunloom.streaming import (
    generation,
    irradiance,
    outages,
    reconciliation,
    regional,
    unified,
)

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Collecting": (
        downloads.fetch_remote_payloads,
        collect.collect_generation,
        collect.collect_irradiance,
        collect.scan_irradiance_sites,
        collect.load_regional_csv,
        collect.load_dataset_csv,
    ),
    "Regularising": (
        series.find_duplicates,
        series.dedup_mean,
        series.dedup_auto,
        series.site_mean,
        series.resample_hourly,
        series.interpolate_time,
        series.national_sum,
        series.compact_regional_series,
        direct_normal.convert_direct_normal,
    ),
    "Building": (
        hourly.unified_hourly,
        hourly.outer_join_sources,
        build.build_hourly_dataset,
        end_to_end.build_profile_train,
        requests.validate_run_periods,
        requests.extract_run_periods,
        requests.plan_missing_fetches,
        serve.run_requested_builds,
    ),
    "Maintaining": (
        history.clean_physical_bounds,
        history.export_hourly_csv,
        history.export_hourly_json,
        history.upsert_hourly_history,
        history.resume_daily_backfill,
        late.refresh_late_hours,
    ),
    "Reporting": (
        energy.solar_share_rollup,
        energy.regional_solar_ranking,
        energy.generation_mix_daily,
    ),
    "Auditing": (
        landed.validate_landed_sources,
        landed.summarise_quarantine,
        landed.check_time_range,
        landed.payload_disagreements,
        landed.forecast_archive_error,
        exports.count_skipped_lines,
        exports.count_null_tokens,
        exports.utc_offset_audit,
        regions.overcount_audit,
        regions.interpolated_share,
        regions.find_series_gaps,
        regions.reading_cadence,
        regions.interpolation_backtest,
        regions.detect_total_regions,
        parks.match_parks_to_sites,
        parks.park_representativeness,
        parks.irradiance_closure_check,
        parks.find_masked_outliers,
        hourly_quality.validate_feeds,
        hourly_quality.count_out_of_bounds,
        hourly_quality.count_nulls,
        hourly_quality.join_coverage,
        hourly_quality.reconcile_sources,
    ),
    "Profiling": (
        datasets.profile_dataset,
        datasets.compare_dataset_editions,
        history_profile.column_summary,
        history_profile.box_stats,
        history_profile.box_outliers,
        history_profile.daily_mean_zscores,
        history_profile.hourly_zscores_long,
        history_profile.hourly_box_stats,
        history_profile.daily_trend_correlation,
        history_profile.peak_hour_offset,
        lag.irradiance_lag_correlation,
        lag.realign_irradiance,
        sketches.approx_fleet_quantiles,
        sketches.approx_hourly_box_stats,
        sketches.approx_duplicate_rate,
        sketches.approx_arrival_delay,
        sketches.sample_scatter_points,
    ),
    "Learning": (
        training.train_test_split,
        training.train_production_model,
        training.fit_boosting_per_grid,
        training.model_error_by_hour,
        training.irradiance_feature_importance,
        regression.fit_ridge_per_grid,
        regression.fit_lasso_path,
        regression.underperforming_days,
        regression.fill_missing_production,
        robust.robust_daily_trend,
        evaluation.regression_metrics,
        evaluation.compare_regressors,
        evaluation.tune_boosting,
        evaluation.rolling_backtest,
        forecast.forecast_day_ahead,
        forecast.verify_day_ahead,
    ),
    "Streaming": (
        generation.stream_generation_payloads,
        generation.stream_dedup_readings,
        regional.stream_regional_hourly,
        unified.stream_unified_hourly,
        irradiance.stream_bounds_alerts,
        irradiance.stream_score_irradiance,
        outages.stream_feed_outages,
        reconciliation.stream_rolling_reconciliation,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}


def get_job_sql(name: str) -> str | None:
    """Return the job's reference query over views named after the input tables, or None if it has none.

    A SQL file can declare dependencies with a ``-- uses: a, b`` line; they are included as CTEs.
    """
    sql_by_name = _load_sql_files()
    if name not in sql_by_name:
        return None
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(_resolve_sql_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    dependencies = (
        [
            cte
            for dep in uses_match[1].split(", ")
            for cte in _resolve_sql_dependencies(dep)
        ]
        if uses_match
        else []
    )
    return [*dependencies, name]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
