"""Download the API responses required by build runs.

Spark determines which requests are needed and fit within the quota, and a few tasks execute them. Each
request is recorded in a ledger before it is sent, and each response is written to its own file immediately.
An interrupted run therefore keeps its downloaded responses and a record of all quota usage.
"""

from collections.abc import Iterator, Mapping
from dataclasses import fields
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sunloom.measures import GRID_KEYS
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.ranking import add_running_totals
from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup
from sunloom.plans.requests import (
    GRID_PERIOD,
    REMOTE_SOURCES,
    is_ok,
    expand_remote_sources,
    read_runs,
    usable_periods,
    weather_endpoint,
)
from sunloom.sources.file_names import file_name
from sunloom.sources.generation import GENERATION
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.sources.services import ServiceCall, Service
from sunloom.sources.tables import SOLAR_PARKS
from sunloom.storage.day_table import DayTable
from sunloom.storage.files import Folder, TaskFolder
from sunloom.storage.workspace import checkpoint, output_folder

DAILY_QUOTA = 10_000
# Coordinates are passed in the URL, so grids with more parks are split across multiple requests.
SITES_PER_CALL = 100
MAX_CONNECTIONS = 8

_PERIOD_KEY = ["source", *GRID_PERIOD]
_CALL_KEY = [*_PERIOD_KEY, "part_no"]
_LEDGER_SCHEMA = """
    source string, grid_id bigint, first_day date, last_day date, part_no int, payload_id bigint,
    fetched_at timestamp
"""


def fetch_remote_payloads(
    spark: SparkSession,
    data_dir: str,
    services: Mapping[str, Service] | None = None,
    output_dir: str | None = None,
    daily_quota: int = DAILY_QUOTA,
    now: datetime | None = None,
) -> DataFrame:
    """Fetch generation and irradiance for the grid and period of every valid run, and return a request log.

    Responses are written under ``output_dir``, which ingestion jobs can use as a data directory. ``status`` is:

    - ``reused``: a usable response is already saved. Unusable responses are ignored.
    - ``no_sites`` or ``in_future``: there is no data to request.
    - ``deferred``: the service's quota for this UTC day is exhausted. The oldest requests take priority.
    - ``fetched`` or ``failed``, with the ``error``. Failed and deferred requests are retried on the next run.
    - ``due``: the request would be sent, but this is a dry run because no ``services`` were given.
    """
    now = (now or datetime.now(UTC)).astimezone(UTC)
    output_dir = output_folder(spark, "downloads", output_dir)
    for source in REMOTE_SOURCES:
        Folder(spark, f"{output_dir}/{source.table.name}").create()
    ledger = DayTable(spark, f"{output_dir}/ledger", _LEDGER_SCHEMA, "fetched_at")

    site_batches = checkpoint(_batch_sites(SOLAR_PARKS.read(spark, data_dir)))
    calls = _plan_calls(read_runs(spark, data_dir), site_batches, now)
    calls = checkpoint(
        _mark_reused_calls(
            calls, usable_periods(spark, data_dir), _completed_calls(ledger, output_dir)
        )
    )
    pending = calls.filter(isnull("status")).drop("status")

    scheduled = checkpoint(
        _limit_to_quota(
            pending, ledger.read([now.date().isoformat()]), daily_quota, now
        )
    )
    if services:
        ledger.append(scheduled)
        results = _execute_calls(
            scheduled.join(site_batches, ["source", "grid_id", "part_no"], "left"),
            services,
            output_dir,
        )
    else:
        results = scheduled.selectExpr(
            *_CALL_KEY, "'due' AS status", "string(NULL) AS error"
        )

    outcomes = pending.join(results, _CALL_KEY, "left").fillna("deferred", ["status"])
    request_log = union_by_name([calls.filter(isnotnull("status")), outcomes])
    return request_log.select(*_CALL_KEY, "endpoint", "status", "error")


def _batch_sites(parks: DataFrame) -> DataFrame:
    """Split each grid's park coordinates into request-sized batches, skipping parks without coordinates."""
    numbered = add_running_totals(
        drop_incomplete(parks, ["latitude", "longitude"]), GRID_KEYS, "park_id"
    )
    sites = sort_array(collect_list(struct("park_id", "latitude", "longitude")))
    return numbered.groupBy(
        lit(IRRADIANCE_SITES.name).alias("source"),
        "grid_id",
        ceil(col("running") / SITES_PER_CALL).cast("int").alias("part_no"),
    ).agg(sites["latitude"].alias("latitudes"), sites["longitude"].alias("longitudes"))


def _plan_calls(runs: DataFrame, site_batches: DataFrame, now: datetime) -> DataFrame:
    """Return one row per request, with ``status`` set if the request cannot be sent."""
    periods = (
        runs.filter(is_ok())
        .groupBy(*GRID_PERIOD)
        .agg(F.min("requested_at").alias("requested_at"))
    )
    is_generation = col("source") == GENERATION.name
    status = when(~is_generation & isnull("part_no"), "no_sites").when(
        is_generation & expr("first_day > today"), "in_future"
    )
    return (
        join_lookup(
            expand_remote_sources(periods),
            site_batches.select("source", "grid_id", "part_no"),
            ["source", "grid_id"],
            "left",
        )
        .withColumn("today", lit(now.date()))
        .withColumns({"status": status, "endpoint": weather_endpoint()})
        .fillna(1, ["part_no"])
    )


def _completed_calls(ledger: DayTable, output_dir: str) -> DataFrame:
    """Return requests from previous runs that have a usable saved response."""
    usable_ids = union_by_name(
        source.usable(ledger.spark, output_dir).select("payload_id")
        for source in REMOTE_SOURCES
    )
    return (
        ledger.read()
        .join(usable_ids.distinct(), "payload_id", "left_semi")
        .select(*_CALL_KEY)
        .distinct()
    )


def _mark_reused_calls(
    calls: DataFrame, saved_periods: DataFrame, completed: DataFrame
) -> DataFrame:
    reused = lit("reused")
    return (
        calls.join(saved_periods.withColumn("saved", reused), _PERIOD_KEY, "left")
        .join(completed.withColumn("answered", reused), _CALL_KEY, "left")
        .select(
            *_CALL_KEY,
            "endpoint",
            "requested_at",
            coalesce("saved", "answered", "status").alias("status"),
        )
    )


def _limit_to_quota(
    pending: DataFrame, calls_today: DataFrame, daily_quota: int, now: datetime
) -> DataFrame:
    """Select the oldest pending requests within each service's remaining daily quota and assign payload IDs."""
    queue = add_running_totals(
        pending.withColumn("turn", struct("requested_at", *_CALL_KEY)),
        ["source"],
        "turn",
    )
    return (
        queue.join(broadcast(calls_today.groupBy("source").count()), "source", "left")
        .filter(col("running") + coalesce("count", lit(0)) <= daily_quota)
        .select(*_CALL_KEY, "endpoint", lit(now).alias("fetched_at"))
        .withColumn(
            "payload_id", shiftrightunsigned(xxhash64(*_CALL_KEY, "fetched_at"), 1)
        )
    )


def _execute_calls(
    scheduled: DataFrame, services: Mapping[str, Service], output_dir: str
) -> DataFrame:
    """Execute the requests eagerly. A retried task skips requests whose response files already exist."""
    base_uri = Folder(scheduled.sparkSession, output_dir).uri
    landing_uris = {
        source.name: f"{base_uri}/{source.table.name}" for source in REMOTE_SOURCES
    }

    @arrow_udf("string")
    def fetch(requests: Iterator[pa.Array]) -> Iterator[pa.Array]:
        landing_dirs = {source: TaskFolder(uri) for source, uri in landing_uris.items()}
        for batch in requests:
            errors = [
                _fetch_response(
                    services[row["source"]],
                    ServiceCall(**row["call"]),
                    landing_dirs[row["source"]],
                    row["name"],
                )
                for row in batch.to_pylist()
            ]
            yield pa.array(errors, pa.string())

    response_file = coalesce(
        *(
            when(col("source") == source.name, file_name(source.table))
            for source in REMOTE_SOURCES
        )
    )
    request = struct(
        "source",
        response_file.alias("name"),
        struct(*(field.name for field in fields(ServiceCall))).alias("call"),
    )
    results = (
        scheduled.withColumns(
            {"start_date": col("first_day"), "end_date": col("last_day")}
        )
        .repartition(MAX_CONNECTIONS, "payload_id")
        .select(*_CALL_KEY, fetch.asNondeterministic()(request).alias("error"))
    )
    return checkpoint(results).withColumn(
        "status", when(isnull("error"), "fetched").otherwise("failed")
    )


def _fetch_response(
    service: Service, call: ServiceCall, folder: TaskFolder, response_file: str
) -> str | None:
    """Download and save a response unless it exists. Return an error message if the request fails, else None."""
    if folder.has(response_file):
        return None
    try:
        body = service(call)
    except (OSError, HTTPException) as error:
        return f"{type(error).__name__}: {error}"
    folder.put(response_file, [body])
    return None
