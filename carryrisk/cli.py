"""Command-line interface: ``carryrisk <job> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from carryrisk.jobs import (
    commodities,
    loading,
    merging,
    model_review,
    modelling,
    profiling,
    release,
    report,
    rescoring,
)
from carryrisk.plans.catalog import named_queries
from carryrisk.session import build_session
from carryrisk.sources.outputs import Outputs
from carryrisk.streaming import loans, prices, scores, storage
from carryrisk.streaming.runner import Pace

JOBS = (
    loading.load_prices,
    loading.load_loans,
    commodities.forecast_prices,
    commodities.value_storage,
    release.release_storage,
    profiling.profile_loans,
    profiling.build_features,
    profiling.export_cohorts,
    modelling.logistic_losses,
    modelling.boosted_losses,
    modelling.rating_model,
    modelling.rating_priors,
    modelling.score_book,
    model_review.score_loan_files,
    model_review.review_holdout,
    model_review.compare_income_ratios,
    rescoring.rescore_changed_loans,
    merging.merge_price_curve,
    merging.merge_loan_book,
    report.risk_report,
    prices.track_price_trends,
    storage.track_contract_values,
    storage.track_inventory_breaches,
    loans.track_rating_exposure,
    loans.score_loan_updates,
    scores.track_portfolio_loss,
    scores.monitor_daily_scores,
)

# A job exposes an option only if its signature has a parameter of the same name.
_OPTIONS = {
    "files": (str, "read this file, folder or pattern in place of the table of lines"),
    "horizon": (int, "months to forecast"),
    "trees": (int, "number of boosted trees"),
    "recovery": (float, "share of a defaulted loan that is recovered"),
    "ratios": (bool, "give the trees the two income ratios as well"),
    "model": (str, "output folder of the job that saved the model"),
    "strict": (bool, "fail if a leg has no price"),
    "batches": (int, "number of batches to cut the new arrivals into"),
}


def _add_job_command(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    job_parser.set_defaults(job=job)
    job_parser.add_argument("--input", default=".", help="folder with the input tables")
    job_parser.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    parameters = inspect.signature(job).parameters
    for name, (option_type, help_text) in _OPTIONS.items():
        if name in parameters and option_type is bool:
            job_parser.add_argument(f"--{name}", action="store_true", help=help_text)
        elif name in parameters:
            default = parameters[name].default
            job_parser.add_argument(
                f"--{name}",
                type=option_type,
                default=default,
                required=default is inspect.Parameter.empty,
                help=help_text,
            )
    if "pace" in parameters:
        job_parser.add_argument(
            "--files-per-batch", type=int, help="most files in a micro-batch"
        )
        job_parser.add_argument(
            "--interval", help="keep running and look this often, as '1 minute'"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, plus ``query`` for named queries."""
    parser = argparse.ArgumentParser(prog="carryrisk")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_job_command(subparsers, job)
    query = subparsers.add_parser(
        "query", help="Run a named query; show its first rows or store it."
    )
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--input", default=".", help="folder with the input tables")
    query.add_argument("--output", help="folder in which to store the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if "job" in args:
        options = {
            name: value for name, value in vars(args).items() if name in _OPTIONS
        }
        if "interval" in args:
            options["pace"] = Pace(args.files_per_batch, args.interval)
        result = args.job(spark, args.input, args.output, **options)
    else:
        result = named_queries()[args.name](spark, args.input)
        if args.output:
            result = Outputs(spark, args.output).write(args.name, result)
    result.show(truncate=False)
