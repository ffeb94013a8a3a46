"""Command-line interface. Exits with status 1 and a one-line error on invalid arguments or an unusable source."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from sunloom.catalog import JOB_GROUPS, JOBS
from sunloom.plans.build import build_hourly_dataset
from sunloom.plans.downloads import DAILY_QUOTA, fetch_remote_payloads
from sunloom.plans.ingest import SOURCES, ReadingStore
from sunloom.session import create_session
from sunloom.sources.services import GenerationService, WeatherService
from sunloom.sources.tables import SOLAR_PARKS
from sunloom.storage.publish import DEFAULT_FORMAT, FORMATS
from sunloom.storage.workspace import save_table
from sunloom.streaming.generation import NationalSolarStream, ReadingLandingStream
from sunloom.streaming.irradiance import BoundsAlertStream, ScoringStream
from sunloom.streaming.outages import OutageStream
from sunloom.streaming.reconciliation import ReconciliationStream
from sunloom.streaming.regional import RegionalHourlyStream
from sunloom.streaming.unified import UnifiedHourlyStream

log = logging.getLogger(__name__)

CREDENTIAL_VARIABLES = ("SUNLOOM_CLIENT_ID", "SUNLOOM_CLIENT_SECRET")
STREAMS = {
    "national-solar": NationalSolarStream,
    "generation-readings": ReadingLandingStream,
    "regional-hourly": RegionalHourlyStream,
    "unified-hourly": UnifiedHourlyStream,
    "bounds-alerts": BoundsAlertStream,
    "estimates": ScoringStream,
    "outages": OutageStream,
    "reconciliation": ReconciliationStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sunloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    """List the jobs."""
    for group, jobs in JOB_GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__:31}{inspect.getdoc(job).splitlines()[0]}")


def _build(options: argparse.Namespace) -> None:
    """Build and publish the hourly dataset for a date range."""
    date_range = (options.start_date, options.end_date)
    build_hourly_dataset(
        create_session(),
        options.data_dir,
        options.output_dir,
        *date_range,
        options.output_format,
    )


def _run(options: argparse.Namespace) -> None:
    """Run one job, write its result as Parquet under the output directory and show the first rows."""
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: getattr(options, name)
        for name in ("grid_id", "quoted")
        if getattr(options, name) is not None
    }
    if unsupported := kwargs.keys() - job_params.keys():
        raise ValueError(
            f"{options.job} does not take {' or '.join(sorted(unsupported))}"
        )
    kwargs |= {"output_dir": options.output_dir} if "output_dir" in job_params else {}
    save_table(
        job(create_session(), options.data_dir, **kwargs),
        f"{options.output_dir}/{options.job}",
    ).show()


def _ingest(options: argparse.Namespace) -> None:
    """Ingest new responses and exports from DATA_DIR (a directory or a single file) into the readings table."""
    store = ReadingStore(create_session(), options.output_dir)
    store.take_in(
        options.data_dir, options.source, options.grid_id, bool(options.quoted)
    )


def _fetch(options: argparse.Namespace) -> None:
    """Download the missing API responses for the requested runs."""
    credentials = [os.environ.get(name) for name in CREDENTIAL_VARIABLES]
    if not all(credentials):
        raise ValueError(
            f"set {' and '.join(CREDENTIAL_VARIABLES)} to the generation service's credentials"
        )
    services = {
        "generation": GenerationService(
            options.generation_url, options.token_url, *credentials
        ),
        "irradiance": WeatherService(
            {"forecast": options.forecast_url, "archive": options.archive_url}
        ),
    }
    spark = create_session()
    requests = fetch_remote_payloads(
        spark, options.data_dir, services, options.output_dir, options.daily_quota
    )
    save_table(requests, f"{options.output_dir}/requests").groupBy(
        "source", "status"
    ).count().show()


def _stream(options: argparse.Namespace) -> None:
    """Stream the Parquet files under DATA_DIR/<table>/ into an output table, resuming from its checkpoint."""
    spark = create_session()
    stream_cls = STREAMS[options.stream]
    extra_args = []
    if stream_cls is BoundsAlertStream:
        extra_args = [SOLAR_PARKS.read_raw(spark, options.data_dir)]
    elif stream_cls is ScoringStream:
        if not options.model_dir:
            raise ValueError("the estimates stream needs --model-dir")
        extra_args = [options.model_dir]
    stream_cls(spark, *extra_args, options.output_dir).start(
        options.data_dir, options.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunloom", description="Solar-energy time series on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    dir_options = argparse.ArgumentParser(add_help=False)
    dir_options.add_argument(
        "--data-dir", required=True, help="the folder of input tables or landed files"
    )
    dir_options.add_argument(
        "--output-dir", required=True, help="a folder that all executors can write to"
    )
    file_options = argparse.ArgumentParser(add_help=False)
    file_options.add_argument(
        "--grid-id", type=int, help="the grid of files that don't tell it"
    )
    file_options.add_argument(
        "--quoted",
        action="store_const",
        const=True,
        help="allow double-quoted CSV fields",
    )

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list)
    add_command("run", _run, dir_options, file_options).add_argument(
        "job", choices=JOBS, metavar="job"
    )
    add_command("ingest", _ingest, dir_options, file_options).add_argument(
        "--source", choices=SOURCES, help="default: by file name"
    )

    build_parser = add_command("build", _build, dir_options)
    build_parser.add_argument(
        "--start-date", help="first UTC day, YYYY-MM-DD (default: yesterday)"
    )
    build_parser.add_argument(
        "--end-date", help="last UTC day, YYYY-MM-DD (default: today)"
    )
    build_parser.add_argument(
        "--output-format", choices=FORMATS, default=DEFAULT_FORMAT
    )

    fetch_parser = add_command("fetch", _fetch, dir_options)
    for name in ("generation", "token", "forecast", "archive"):
        fetch_parser.add_argument(f"--{name}-url", required=True)
    fetch_parser.add_argument(
        "--daily-quota",
        type=int,
        default=DAILY_QUOTA,
        help="requests per service and UTC day",
    )

    stream_parser = add_command("stream", _stream, dir_options)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often, like '10 minutes'"
    )
    stream_parser.add_argument(
        "--model-dir", help="the stored model that makes the estimates"
    )
    return parser
