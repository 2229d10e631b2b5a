"""Command-line interface: ``python -m casario <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from casario.catalog import jobs
from casario.session import build_session
from casario.streaming.runner import TriggerConfig

# argparse settings for each job parameter. Numeric parameters need no entry.
_OPTIONS = {
    "output_dir": {"required": True, "help": "folder that holds the job's tables"},
    "runs": {"nargs": "+", "metavar": "RUN_ID", "help": "process only these runs"},
    "config_dir": {
        "help": "read <profile>/*.json from this folder instead of the site_configs table"
    },
    "files_dir": {
        "help": "read the files below this folder instead of a table of files"
    },
    "site": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:NAME",
        "help": "use this SiteProfile",
    },
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one micro-batch"
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running and look for files this often",
        )
        parser.add_argument(
            "--state-partitions",
            type=int,
            help="shuffle partitions; the first start fixes them",
        )
        return
    numeric_kwargs = {
        "type": type(parameter.default),
        "help": f"default: {parameter.default}",
    }
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **_OPTIONS.get(parameter.name, numeric_kwargs),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="casario", description="Turn captured portal pages into listing tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.set_defaults(job=job, save=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if trigger_options := {
        name: options.pop(name) for name in vars(TriggerConfig()) if name in options
    }:
        options["pace"] = TriggerConfig(**trigger_options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casario").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
