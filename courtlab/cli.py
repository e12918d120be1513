"""Command-line interface: ``courtlab study``, ``load``, ``run`` and ``list``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtlab import plans, streaming
from courtlab.operators.least_squares import Penalty
from courtlab.plans.loading import load_files
from courtlab.plans.shots import DEFAULT_CONFIG, Design
from courtlab.plans.study import run_study
from courtlab.session import build_session
from courtlab.sources.store import Store

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Collect the ``JOBS`` of every ``plans`` and ``streaming`` module, keyed by job name."""
    return {
        job.__name__: job
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for job in getattr(importlib.import_module(module.name), "JOBS", ())
    }


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courtlab", description="Basketball shot analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    common_parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )

    file_commands = {
        "study": "run the whole study on raw files",
        "load": "make a data folder of them",
    }
    for name, help_text in file_commands.items():
        file_parser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text
        )
        file_parser.add_argument(
            "--seasons", required=True, help="season CSV files, or a table of lines"
        )
        file_parser.add_argument(
            "--rosters", required=True, help="roster CSV files, or a table of files"
        )
        file_parser.add_argument(
            "--output", required=True, help="folder for the resulting tables"
        )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a data folder"
    )
    run_parser.add_argument(
        "job", choices=job_names, metavar="JOB", help="a name from 'courtlab list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder to write to; give a stream the same one to resume it"
    )
    run_parser.add_argument(
        "--refit", action="store_true", help="replace the fit saved in --output"
    )
    model_group = run_parser.add_argument_group("choices of a model job")
    model_group.add_argument(
        "--features", nargs="+", default=DEFAULT_CONFIG.features, metavar="COLUMN"
    )
    model_group.add_argument(
        "--penalty", type=float, default=DEFAULT_CONFIG.penalty.reg_param
    )
    model_group.add_argument(
        "--l1-share", type=float, default=DEFAULT_CONFIG.penalty.elastic_net
    )
    model_group.add_argument("--seed", type=int, default=DEFAULT_CONFIG.seed)
    model_group.add_argument(
        "--train-percent", type=int, default=DEFAULT_CONFIG.train_percent
    )
    model_group.add_argument(
        "--split", choices=("id", "row"), default="id", help="what is drawn"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_job_overrides(args: argparse.Namespace) -> dict[str, object]:
    """Return job keyword arguments for the CLI options that differ from their defaults."""
    config = Design(
        tuple(args.features),
        Penalty(args.penalty, args.l1_share),
        args.seed,
        args.train_percent,
        split_by_id=args.split == "id",
    )
    overrides = {} if config == DEFAULT_CONFIG else {"design": config}
    return overrides | {"refit": True} if args.refit else overrides


def _run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output_dir: str | None,
    **choices: object,
) -> DataFrame:
    """Run a job, saving its result under the job name if it does not write its own tables."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir, **choices)
    result = job(spark, data_dir, **choices)
    if output_dir is None:
        return result
    with Store(spark, output_dir).commit() as commit:
        return commit.write(job.__name__, result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:35}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return
    if args.command == "run":
        job = jobs[args.job]
        overrides = _get_job_overrides(args)
        if unsupported := overrides.keys() - inspect.signature(job).parameters.keys():
            parser.error(
                f"{args.job} has no choice of {' or '.join(sorted(unsupported))}"
            )

    spark = build_session(dict(args.conf))
    if args.command == "study":
        results = run_study(spark, args.seasons, args.rosters, args.output)
    elif args.command == "load":
        counts = load_files(spark, args.seasons, args.rosters, args.output)
        results = {"outcome_counts": counts}
    else:
        results = {args.job: _run_job(spark, job, args.data, args.output, **overrides)}
    for name, df in results.items():
        print(name)
        df.show(args.rows, truncate=60)
