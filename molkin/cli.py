"""Run a job from the command line. Each job's parameters are exposed as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from molkin.registry import Job, all_jobs
from molkin.session import build_session

_HELP = {
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "output_dir": "warehouse folder; give the same one again to update its tables or to resume",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, then write or print its result."""
    options = vars(_build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    result_path = options.pop("result")
    n_rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("molkin").setLevel(logging.INFO)

    result_df = job(build_session(settings=dict(options.pop("conf"))), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(n_rows_to_show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="molkin", description="Molecule similarity search on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print otherwise (default: 20)",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_parse_key_value,
            action="append",
            default=[],
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        if name in _HELP or parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, help=_HELP.get(name))
        elif parameter.default is False:
            parser.add_argument(flag, action="store_true")
        else:
            default = parameter.default
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
