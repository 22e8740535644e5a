"""Command-line entry point for running a job directly or through `spark-submit`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from clickledger.jobs import Job, discover_jobs
from clickledger.plans import incremental
from clickledger.session import build_session
from clickledger.sources.readers import SourceError
from clickledger.sources.scratch import temporary_steps
from clickledger.sources.store import Store
from clickledger.streaming.sink import Pace

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_LOCATIONS_ARG = {
    "type": lambda text: json.loads(text) if text.startswith("{") else text
}

# argparse options for each job parameter. `run_at` and `as_of` default to now, as scheduled runs expect.
_OPTIONS = {
    "run_at": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "time of the run in UTC (default: now)",
    },
    "as_of": {
        **_DATE_ARG,
        "default": None,
        "help": "date to report on (default: today)",
    },
    "cutoffs": {
        **_DATE_ARG,
        "nargs": "*",
        "help": "dates at which one delivery ends and the next begins",
    },
    "first": {**_DATE_ARG, "help": "first date to reload"},
    "last": {**_DATE_ARG, "help": "last date to reload"},
    "loaded_before": {
        **_DATE_ARG,
        "help": "end of the first load, if there is none yet",
    },
    "held_out_from": {
        **_DATE_ARG,
        "help": "first date that the model may not learn from",
    },
    "first_day": {**_DATE_ARG, "help": "first date to forecast"},
    "min_rate": {"type": Decimal, "help": "lowest attributed share that passes"},
    "top": {"type": int, "help": "number of rows to report"},
    "exports": {
        **_LOCATIONS_ARG,
        "help": "where the two exports are, written like --inputs (default: there)",
    },
    "database": {"help": "catalog database in which to publish the marts"},
    "expected": {
        "type": json.loads,
        "help": "JSON object of metrics and their expected counts",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)

    name = arguments.pop("job")
    num_rows = arguments.pop("show")
    parameters = inspect.signature(jobs[name]).parameters
    if "pace" in parameters:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("every")
        )
    output_path = None if "output" in parameters else arguments.pop("output")

    spark = build_session(f"clickledger {name}")
    with temporary_steps():
        try:
            result_df = jobs[name](spark, **arguments)
        except SourceError as error:
            parser.exit(1, f"{error}\n")
        if output_path:
            with Store(spark, output_path).commit() as transaction:
                result_df = transaction.replace(name, result_df)
        result_df.show(num_rows, truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickledger", description="Affiliate attribution and commission jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--inputs",
            required=True,
            **_LOCATIONS_ARG,
            help="folder of sources, table:DATABASE, or a JSON object with each source's location",
        )
        parameters = inspect.signature(job).parameters
        is_stateful = "pace" in parameters or job.__module__ == incremental.__name__
        subparser.add_argument(
            "--output",
            required=is_stateful,
            help="folder in which to store the job's tables",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        for option in filter(_OPTIONS.__contains__, parameters):
            option_kwargs = {"default": parameters[option].default} | _OPTIONS[option]
            subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, help="most files in one micro-batch"
            )
            subparser.add_argument(
                "--every",
                help="keep running with this trigger interval, such as '5 minutes'",
            )
    return parser
