"""Tests for operators against worked examples and brute-force references, under both execution plans."""

import logging
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from sunloom.operators import skew
from sunloom.operators.bounds import apply_bounds
from sunloom.operators.interpolate import (
    fill_hours,
    fill_hours_within,
    find_affected_ranges,
)
from sunloom.operators.nearest import MAX_SITES_PER_CELL, candidate_pairs, nearest_site
from sunloom.operators.periods import Period
from sunloom.operators.quantiles import (
    QUARTILES,
    TUKEY_HINGES,
    compute_exact_box_stats,
    exact_quantiles,
)
from sunloom.operators.ranges import expand_range, subtract_day_ranges
from sunloom.operators.ranking import add_running_totals, rank_with_tolerance
from sunloom.operators.resample import hourly_mean, hourly_mean_of_instants
from sunloom.operators.shift import expand_lags
from sunloom.operators.standardise import standardise
from sunloom.session import create_small_dataframe
from tests.support import assert_same_rows, to_pandas, tuples, utc

SERIES_SCHEMA = "k bigint, hour_ts timestamp, a double, b double"


def hour(offset: float):
    return utc("2026-01-15T00:00") + timedelta(hours=offset)


def make_series_with_gaps(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (key, hour(offset), *(rng.choice([None, rng.randrange(100)]) for _ in "ab"))
        for key in range(60)
        for offset in rng.sample(range(40), rng.randint(1, 10))
    ]


def test_apply_bounds_clips_or_nulls_invalid_values_and_is_idempotent(spark):
    values = [-1, 0, 600, 600.5, None, math.nan, -math.inf, 1e9]
    df = create_small_dataframe(
        spark,
        [(index, v, v) for index, v in enumerate(values)],
        "place int, dhi double, other double",
    )
    cleaned_df = apply_bounds(df, ["dhi", "other", "absent"])
    _, dhi, other = zip(*tuples(cleaned_df))
    assert dhi == (0, 0, 600, None, None, None, None, None)
    assert other == (0, 0, 600, 600.5, None, None, None, 1e9)
    assert tuples(apply_bounds(cleaned_df, ["dhi", "other"])) == tuples(cleaned_df)


def test_hourly_mean_of_instants_weights_duplicate_timestamps_once(spark):
    rows = [
        (1, hour(0), 100),
        (1, hour(0), 200),
        (1, hour(0.5), 300),
        (1, None, 9),
        (None, hour(0), 9),
    ]
    readings_df = create_small_dataframe(
        spark, rows, "k int, reading_ts timestamp, v double"
    )
    assert tuples(hourly_mean_of_instants(readings_df, ["k"], ["v"])) == [
        (1, hour(0), 225, 2, 3)
    ]
    assert tuples(hourly_mean(readings_df, ["k"], ["v"])) == [(1, hour(0), 200, 3)]


def test_fill_hours_matches_numpy(spark):
    rows = [
        *make_series_with_gaps(1),
        (99, hour(0), 0, None),
        (99, hour(10_000), 1, None),
    ]
    rows += [
        (98, hour(n), None if n % 4_500 else n % 7, n % 5 or None)
        for n in range(10_000)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = sorted(
            ((row[1] - hour(0)) // timedelta(hours=1), *row[2:])
            for row in rows
            if row[0] == key
        )
        offsets = range(key_rows[0][0], key_rows[-1][0] + 1)
        columns = []
        for column_index in (1, 2):
            known_points = [
                (row[0], row[column_index])
                for row in key_rows
                if row[column_index] is not None
            ]
            filled = (
                np.interp(offsets, *zip(*known_points), left=np.nan)
                if known_points
                else [np.nan] * len(offsets)
            )
            columns.append([None if np.isnan(value) else value for value in filled])
        expected += [
            (key, hour(offset), a, b) for offset, a, b in zip(offsets, *columns)
        ]
    filled = fill_hours(
        create_small_dataframe(spark, rows, SERIES_SCHEMA), ["k"], "ab"
    ).select("k", "hour_ts", "a", "b")
    assert_same_rows(filled, create_small_dataframe(spark, expected, SERIES_SCHEMA))


def test_fill_hours_within_matches_filtered_full_fill(spark):
    series_df = create_small_dataframe(spark, make_series_with_gaps(2), SERIES_SCHEMA)
    with_range_df = series_df.withColumns(
        {"from_ts": lit(hour(15)), "until_ts": lit(hour(22))}
    )
    expected_df = fill_hours(series_df, ["k"], "ab").where(
        col("hour_ts").between(hour(15), hour(22))
    )
    assert_same_rows(
        fill_hours_within(with_range_df, ["k"], "ab"),
        expected_df.select(*series_df.columns),
    )


def test_affected_ranges_cover_all_changed_interpolated_values(spark):
    updated_df = create_small_dataframe(spark, make_series_with_gaps(3), SERIES_SCHEMA)
    is_changed = xxhash64("k", "hour_ts") % 5 == 0
    filled_dfs = [
        fill_hours(df, ["k"], "ab").select(*updated_df.columns)
        for df in (updated_df, updated_df.where(~is_changed))
    ]
    changed_rows = set(tuples(filled_dfs[0])) - set(tuples(filled_dfs[1]))
    affected_ranges = {
        key: bounds
        for key, *bounds in tuples(
            find_affected_ranges(updated_df, updated_df.where(is_changed), ["k"], "ab")
        )
    }
    assert changed_rows
    assert all(
        affected_ranges[key][0] <= timestamp <= affected_ranges[key][1]
        for key, timestamp, *_ in changed_rows
    )


def test_expand_lags_shifts_by_time_across_gaps_and_blocks(spark):
    offsets = {offset for offset in range(5_000) if offset % 7} | {10.5}
    series_df = create_small_dataframe(
        spark, [(1, hour(n), n) for n in offsets], "k int, hour_ts timestamp, v double"
    )
    expected = [
        (n, lag, n + lag if n + lag in offsets else None)
        for n in sorted(offsets)
        for lag in (-24, 0, 3)
    ]
    assert (
        tuples(
            expand_lags(series_df, ["k"], "v", [-24, 0, 3]), "v", "lag_hours", "shifted"
        )
        == expected
    )


def test_expand_range_crosses_blocks(spark):
    ranges_df = create_small_dataframe(spark, [(-5, 9_000)], "a bigint, b bigint")
    assert tuples(expand_range(ranges_df, "a", "b", "n"), "n") == [
        (n,) for n in range(-5, 9_001)
    ]


def test_fill_hours_spreads_gap_before_misdated_reading_across_partitions(spark):
    rows = [(1, hour(0), 0.0, None), (1, hour(1_000_000), 1_000_000.0, None)]
    filled_df = fill_hours(
        create_small_dataframe(spark, rows, SERIES_SCHEMA), ["k"], "ab"
    )
    partition_stats = to_pandas(
        filled_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.sum("a"))
    )
    assert (
        list(partition_stats.sum())[1:] == [1_000_001, sum(range(1_000_001))]
        and partition_stats["count(1)"].max() < 250_000
    )


def test_subtract_day_ranges(spark):
    def make_ranges(*day_ranges):
        rows = [
            (1, date(2026, 1, first), date(2026, 1, last)) for first, last in day_ranges
        ]
        return create_small_dataframe(
            spark, rows, "k int, first_day date, last_day date"
        )

    requested_df = make_ranges((1, 3), (4, 9), (2, 5), (20, 21), (28, 25))
    covered_df = make_ranges((6, 7), (7, 7), (21, 30), (3, 1))
    assert tuples(subtract_day_ranges(requested_df, covered_df, ["k"])) == tuples(
        make_ranges((1, 5), (8, 9), (20, 20))
    )


def test_standardise(spark):
    rows = [(1, 1), (1, 2), (1, 3), (1, None), (2, 0.1), (2, 0.1), (2, 0.1), (3, 5)]
    z_scores_df = standardise(
        create_small_dataframe(spark, rows, "k int, v double"), ["k"], {"v": "z"}
    )
    assert tuples(z_scores_df, "k", "z") == [
        (1, -1),
        (1, 0),
        (1, 1),
        (1, None),
        *[(2, None)] * 3,
        (3, None),
    ]


@pytest.mark.parametrize(
    ("rules", "box"), [(TUKEY_HINGES, (2, 3.5, 5)), (QUARTILES, (2.25, 3.5, 4.75))]
)
def test_box_stats_with_tukey_hinges_and_quartiles(spark, rules, box):
    df = create_small_dataframe(
        spark, [(value,) for value in (1, 2, 3, 4, 5, 100, None)], "v double"
    )
    assert tuples(compute_exact_box_stats(df, [], ["v"], rules)) == [
        ("v", 6, 1, *box, 5, 1)
    ]


def test_exact_quantiles_match_pandas(spark, either_plan):
    rng = random.Random(4)
    sizes = [1, 2, 3, 4, 5, 900, 60]
    rows = [
        (key, rng.choice([0, rng.random()]), None)
        for key, size in enumerate(sizes)
        for _ in range(size)
    ]
    df = create_small_dataframe(spark, rows, "k bigint, v double, never double")
    expected = (
        to_pandas(df)
        .groupby("k")["v"]
        .quantile([0.25, 0.5, 0.75])
        .unstack()
        .set_axis(list(QUARTILES), axis=1)
    )
    assert_same_rows(
        exact_quantiles(df, ["k"], ["v", "never"], QUARTILES).drop("measure"),
        expected.reset_index(),
    )


def test_running_totals_handle_hot_keys_duplicates_and_null_keys(spark, either_plan):
    groups = {"hot": list(range(500)), "copies": [7] * 300, None: [3, 4, 4]}
    df = create_small_dataframe(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "k string, v int",
    )
    expected = {
        (key, v, row_number, len(values), values[0])
        for key, values in groups.items()
        for row_number, v in enumerate(values, 1)
    }
    actual = tuples(
        add_running_totals(df, ["k"], "v"), "k", "v", "running", "total", "lowest"
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_rank_with_tolerance_matches_brute_force(spark, either_plan):
    values = [random.Random(seed).randrange(80) / 4 for seed in range(200)]
    df = create_small_dataframe(
        spark, [(1, value) for value in values], "k int, v double"
    )
    expected = sorted(
        (value, 1 + sum(other - value > 0.5 for other in values)) for value in values
    )
    assert tuples(rank_with_tolerance(df, ["k"], "v", 0.5), "v", "rank") == expected


def test_hot_keys_are_detected_only_in_skewed_data(spark):
    ids_df = spark.range(600_000)
    assert (
        skew.split_skewed_groups(ids_df.selectExpr("id % 1000 AS k"), ["k"])[1] is None
    )
    regular_df, hot_df = skew.split_skewed_groups(
        ids_df.selectExpr("if(id % 3 = 0, 0, id) AS k"), ["k"]
    )
    assert hot_df.where("k = 0").count() == 200_000 and regular_df.count() > 390_000


def test_join_lookup_spreads_hot_key_when_it_cannot_broadcast(spark, at_scale):
    df = spark.range(6_000).selectExpr("id", "if(id % 2 = 0, 0, nullif(id, 1)) AS k")
    lookup_df = spark.range(3_000).selectExpr("id AS k", "-id AS v")
    joined_df = skew.join_lookup(df, lookup_df, ["k"], "left")
    assert tuples(joined_df) == tuples(df.join(lookup_df, "k", "left"))
    assert (
        to_pandas(joined_df.withColumn("task", spark_partition_id()))["task"]
        .value_counts()
        .max()
        < 1_500
    )


def test_salted_join_preserves_maps_variants_and_dotted_column_names(spark, at_scale):
    df = spark.range(100).selectExpr(
        "0L AS k", "id AS `a.b`", "map('n', id) AS headers", "parse_json('1') AS meta"
    )
    joined_df = skew.salted_join(
        df, spark.range(1).selectExpr("id AS k", "7 AS v"), ["k"]
    )
    assert joined_df.columns == [*df.columns, "v"]
    projected_df = joined_df.selectExpr(
        "`a.b` AS id", "headers.n AS n", "int(meta) AS meta", "v"
    )
    assert tuples(projected_df) == [(n, n, 1, 7) for n in range(100)]


def test_nearest_site_is_exact_without_cross_join(spark):
    rng = np.random.default_rng(5)
    sites = np.vstack(
        [
            rng.normal([46, 2], 2, (1_500, 2)),
            rng.normal([46, 2], 0.01, (500, 2)),
            [[0, 179.9]],
        ]
    )
    sites = np.vstack(
        [sites, [[90, longitude] for longitude in range(40)], [[10, 9], [10, 11]]]
    )
    points = np.vstack(
        [
            rng.normal([46, 2], 2, (200, 2)),
            sites[1_500:1_510],
            [[2, 46], [0, -179.9], [89, 0]],
        ]
    )
    points = np.vstack([points, [[10, 10], [-46, -178]]])

    expected = []
    for point_id, (latitude, longitude) in enumerate(np.radians(points)):
        latitudes, longitudes = np.radians(sites).T
        longitude_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        distances = (
            2
            * 6371
            * np.arcsin(
                np.sqrt(np.sin((latitudes - latitude) / 2) ** 2 + longitude_term)
            )
        )
        tied_sites = np.column_stack([sites, distances])[
            distances <= distances.min() + 1e-6
        ]
        expected.append((point_id, *min(map(tuple, tied_sites))))

    schema = "k int, id bigint, latitude double, longitude double"
    points, sites = (
        create_small_dataframe(
            spark, [(1, n, *p) for n, p in enumerate(coordinates)], schema
        )
        for coordinates in (points, sites)
    )
    columns = ["id", "site_latitude", "site_longitude", "distance_km"]
    assert_same_rows(
        nearest_site(points, sites, ["k"], "id"),
        pd.DataFrame(expected, columns=columns),
    )
    assert candidate_pairs(
        points, sites, ["k"], "id"
    ).count() < 2 * MAX_SITES_PER_CELL * len(expected)


def test_period_defaults_and_warnings(caplog):
    today = date(2026, 3, 1)
    assert Period.parse(None, None, today) == Period(date(2026, 2, 28), today)
    assert not caplog.records
    with caplog.at_level(logging.WARNING):
        Period.parse("2026-03-01", "2026-03-02", today)
    assert (
        "end date 2026-03-02 is in the future" in caplog.text
        and "start date" not in caplog.text
    )


@pytest.mark.parametrize("start", ["2026-03-03", "20260301", "2026-02-30", ""])
def test_period_rejects_invalid_start_date(start):
    with pytest.raises(ValueError):
        Period.parse(start, "2026-03-02")


def test_period_includes_entire_end_date(spark):
    microsecond = timedelta(microseconds=1)
    df = create_small_dataframe(
        spark,
        [(hour(0) - microsecond,), (hour(0),), (hour(24) - microsecond,), (hour(24),)],
        "t timestamp",
    )
    assert tuples(Period.parse("2026-01-15", "2026-01-15").restrict(df, "t")) == [
        (hour(0),),
        (hour(24) - microsecond,),
    ]
