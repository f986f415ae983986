"""Command-line interface. See `python -m optionledger --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from optionledger.jobs import JOBS
from optionledger.plans.ingest.load import RETRY_SECONDS, load_folder
from optionledger.plans.ingest.raw import load_json_files
from optionledger.plans.own_sql import store_query
from optionledger.session import build_session
from optionledger.sources.catalog import parse_sources
from optionledger.sources.claim import claimed
from optionledger.sources.scratch import temporary_scratch
from optionledger.sources.store import TableStore
from optionledger.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("optionledger").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="optionledger")
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser("list", help="name and describe the jobs")
    list_parser.set_defaults(command=_list_jobs)

    load_parser = subparsers.add_parser(
        "load", help="load a folder of delivered files through to profit"
    )
    load_parser.add_argument("landing_dir")
    load_parser.add_argument("output_dir")
    load_parser.add_argument(
        "--sources", type=Path, help="TOML file that describes further sources"
    )
    load_parser.set_defaults(command=_run_load)

    load_json_parser = subparsers.add_parser(
        "load-json", help="load JSON lines files into a raw table"
    )
    load_json_parser.add_argument("path")
    load_json_parser.add_argument("output_dir")
    load_json_parser.set_defaults(command=_run_load_json)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--every", help='keep a stream running at an interval such as "1 minute"'
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="limit the size of a stream's batches"
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", help="store the result of a SQL file under the file's name"
    )
    sql_parser.add_argument("file", type=Path)
    sql_parser.add_argument("output_dir")
    sql_parser.add_argument("parameters", nargs="*", metavar="name=value")
    sql_parser.set_defaults(command=_run_sql)

    leftovers_parser = subparsers.add_parser(
        "leftovers", help="list the paths that no job reads any more"
    )
    leftovers_parser.add_argument("output_dir")
    leftovers_parser.set_defaults(command=_list_orphaned_paths)

    for subparser in (load_parser, run_parser):
        subparser.add_argument(
            "--retry-seconds",
            type=float,
            default=RETRY_SECONDS,
            help="wait after a failed write",
        )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run_load(arguments: argparse.Namespace) -> None:
    extra_sources = (
        parse_sources(arguments.sources.read_text("utf-8")) if arguments.sources else {}
    )
    spark = build_session()
    with temporary_scratch(spark):
        load_folder(
            spark,
            arguments.landing_dir,
            arguments.output_dir,
            [*extra_sources.values()],
            retry_seconds=arguments.retry_seconds,
        )


def _run_load_json(arguments: argparse.Namespace) -> None:
    load_json_files(build_session(), arguments.path, arguments.output_dir)


def _run(arguments: argparse.Namespace) -> None:
    """Run a job. If it takes no `output_dir`, write its result to a table named after the job."""
    spark, job = build_session(), JOBS[arguments.job]
    options = {
        "output_dir": arguments.output_dir,
        "pace": TriggerConfig(arguments.every, arguments.files_per_batch),
        "retry_seconds": arguments.retry_seconds,
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    with temporary_scratch(spark):
        result = job(spark, arguments.data_dir, **kwargs)
        if "output_dir" not in kwargs:
            result = TableStore(spark, arguments.output_dir).replace(
                arguments.job, result
            )
        result.show()


def _run_sql(arguments: argparse.Namespace) -> None:
    query = arguments.file.read_text("utf-8")
    table = arguments.file.stem
    parameters = dict(setting.split("=", 1) for setting in arguments.parameters)
    store_query(build_session(), arguments.output_dir, query, table, parameters).show()


def _list_orphaned_paths(arguments: argparse.Namespace) -> None:
    store = TableStore(build_session(), arguments.output_dir)
    with claimed(store.root):
        for path in store.leftovers():
            print(path)


if __name__ == "__main__":
    main()
