"""CLI entry point: ``python -m musicmart JOB FOLDER [options]``. Options are generated from each job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Collection, Sequence
from datetime import date
from types import UnionType

from musicmart.jobs import JOBS, SECTIONS, Job
from musicmart.plans.credits import query_warehouse
from musicmart.plans.daily import skipped_records
from musicmart.session import build_session
from musicmart.storage.compaction import compact_tables
from musicmart.storage.run_log import read_run_log

_TOOLS = [query_warehouse, read_run_log, skipped_records, compact_tables]
_COMMANDS_BY_NAME = JOBS | {tool.__name__: tool for tool in _TOOLS}
_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = _COMMANDS_BY_NAME[args.pop("job")]
    num_rows = args.pop("show")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("musicmart").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    epilog = "\n\n".join(
        f"{section}:\n"
        + "\n".join(f"  {job.__name__:30} {_get_help_summary(job)}" for job in jobs)
        for section, jobs in (SECTIONS | {"Tools": _TOOLS}).items()
    )
    parser = argparse.ArgumentParser(
        "musicmart", epilog=epilog, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _COMMANDS_BY_NAME.items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of printing it",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif typing.get_origin(param_type) is Collection:
        parser.add_argument(
            flag, nargs="+", type=_CONVERTERS[typing.get_args(param_type)[0]]
        )
    elif param_type in _CONVERTERS:
        parser.add_argument(
            flag,
            type=_CONVERTERS[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_help_summary(job: Job) -> str:
    return (
        inspect.getdoc(job).splitlines()[0].split(". ")[0].rstrip(".").replace("``", "")
    )
