"""Run a job from the command line. Options are generated from the job's function signature."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence

from loadlens.catalog import Job, get_all_jobs
from loadlens.session import build_session


class _KeyValueAction(argparse.Action):
    """Parse ``NAME=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


_OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+", "metavar": "NAME"},
    "Mapping[str, str]": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "action": _KeyValueAction,
    },
}

_OPTION_HELP = {
    "output": "folder for the job's tables (default: a new folder in spark.checkpoint.dir)",
    "inbox": "folder in which new input lands (default: replay the source)",
    "every_s": "keep running, with a batch every so many seconds",
    "release": "the release label of the proxies under test (default: %(default)s)",
    "range_s": "seconds that a window covers (default: %(default)s)",
    "step_s": "seconds from one window to the next (default: %(default)s)",
    "patience_s": "seconds by which a sample may be late (default: %(default)s)",
    "namespace": "keep to this test bed",
    "namespaces": "keep to these test beds",
    "runs": "keep to the run folders of these names",
    "labels": "folder that holds the table sequence_labels (default: the source)",
    "max_age_s": "seconds after which a live row no longer holds (default: %(default)s)",
    "timeout_s": "seconds for which a job may be silent (default: %(default)s)",
    "wait_s": "seconds by which a reply may be apart from its poll (default: %(default)s)",
    "since": "the first UTC time to include, such as 2025-03-03T12:00",
    "until": "the first UTC time to leave out",
    "compacted": "read the samples from this output of compact_samples",
    "run_name": "keep to the run folder of this name",
    "fixed_prefix": "how the names of sequences with a fixed fleet begin (default: %(default)s)",
    "autoscaled_name": "the name of the autoscaled sequence (default: %(default)s)",
    "sequences": "the sequences to include",
    "patterns": "regular expressions whose first group captures a number",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadlens", description="Analyse load tests with Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    try:
        result = job(build_session(), **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"loadlens: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    elif show_rows:
        result.show(show_rows, truncate=False)
    return 0


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("source", help="folder that holds the input")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
            **_OPTION_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
        )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet table"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or print some of it"
    )
