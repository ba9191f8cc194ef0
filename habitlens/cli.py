"""Command-line interface: ``python -m habitlens JOB --input DATA_DIR [--output DIR] [job options]``.

Each public function in the job modules becomes a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from habitlens.plans import (
    baskets,
    churn,
    evaluation,
    ingest,
    itemsets,
    model_selection,
    ratings,
    recommendations,
    segments,
    training,
)
from habitlens.session import build_session
from habitlens.sources.outputs import Outputs
from habitlens.streaming import baskets as basket_streams
from habitlens.streaming import ratings as rating_streams
from habitlens.streaming import pairs, refresh, scoring
from habitlens.streaming.runner import Pace

_RATING_MODULES = (ratings, training, model_selection, recommendations, evaluation)
_BATCH_MODULES = (ingest, *_RATING_MODULES, segments, churn, baskets, itemsets)
_STREAM_MODULES = (rating_streams, scoring, basket_streams, pairs, refresh)
JOB_MODULES = _BATCH_MODULES + _STREAM_MODULES


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        parser.add_argument(
            "--every", help='keep polling at this interval, such as "5 minutes"'
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    elif default is None:
        parser.add_argument(flag, type=get_args(parameter.annotation)[0])
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="habitlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder that holds the tables or text feeds",
        )
        subparser.add_argument(
            "--output",
            help="the folder to write to; without it, the first rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. If the job does not write its own output, save its result under the job name."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    if "output_dir" in parameters:
        options["output_dir"] = output_dir

    spark = build_session()
    result = job(spark, data_dir, **options)
    if output_dir is None:
        result.show(truncate=60)
    elif "output_dir" not in parameters:
        Outputs(spark, output_dir).write(job.__name__, result)
