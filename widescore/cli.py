"""Command-line interface: ``widescore JOB INPUT_DIR OUTPUT_DIR [--set NAME=VALUE ...] [--conf KEY=VALUE ...]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from widescore.plans import (
    blend_jobs,
    boosting_jobs,
    dataset_jobs,
    incremental_jobs,
    model_jobs,
    network_jobs,
    posterior_jobs,
)
from widescore.plans.feature_report import feature_report
from widescore.runtime import build_session
from widescore.streaming import customers, scores

JOBS = {
    "feature-report": feature_report,
    "csv-import": dataset_jobs.csv_import_job,
    "csv-scan": dataset_jobs.csv_scan_job,
    "holdout-split": dataset_jobs.holdout_split_job,
    "xlog-export": dataset_jobs.xlog_export_job,
    "frequency-excess": dataset_jobs.frequency_excess_job,
    "density-encode": dataset_jobs.density_encode_job,
    "fold-training-sets": dataset_jobs.fold_training_sets_job,
    "bayes": posterior_jobs.bayes_job,
    "bayes-fit": posterior_jobs.bayes_fit_job,
    "bayes-cv": posterior_jobs.bayes_cv_job,
    "posterior-export": posterior_jobs.posterior_export_job,
    "boosted-fit": boosting_jobs.boosted_fit_job,
    "boosted-cv": boosting_jobs.boosted_cv_job,
    "boosted-holdout": boosting_jobs.boosted_holdout_job,
    "boosted-labels": boosting_jobs.boosted_label_job,
    "boosted-raw-labels": boosting_jobs.boosted_raw_label_job,
    "feature-trials": boosting_jobs.feature_trials_job,
    "network-fit": network_jobs.network_fit_job,
    "network-cv": network_jobs.network_cv_job,
    "training-log": model_jobs.training_log_job,
    "model-score": model_jobs.model_score_job,
    "score-import": incremental_jobs.score_import_job,
    "blend": blend_jobs.blend_job,
    "ensemble": blend_jobs.ensemble_job,
    "score-upsert": incremental_jobs.score_upsert_job,
    "value-counts-merge": incremental_jobs.value_counts_merge_job,
    "stream-csv-ingest": customers.ingest_csv_lines,
    "stream-bayes-score": customers.score_customers,
    "stream-feature-profile": customers.profile_features,
    "stream-posterior-refresh": customers.refresh_posteriors,
    "stream-blend": scores.blend_scores,
    "stream-fold-average": scores.average_folds,
    "stream-loss-monitor": scores.monitor_loss,
}


def parse_job_arguments(job: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` overrides into a job's keyword arguments.

    Values are parsed as JSON, falling back to plain strings, and timestamps use ISO format. A dotted name such as
    ``boosting.max_rounds`` overrides one field of a dataclass parameter and keeps the job's defaults for the rest.
    """
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: param.default
        for name, param in parameters.items()
        if param.default is not param.empty
    }
    for override in overrides:
        name, _, raw_value = override.partition("=")
        job_kwargs = _set_nested_field(
            job_kwargs, name.split("."), _parse_value(name, raw_value)
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="widescore", description="Profile, train and score wide tables on Spark."
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    parser.add_argument("input_dir", help="folder with the input tables")
    parser.add_argument(
        "output_dir",
        help="folder for the results; give the same one to continue a stopped run",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("widescore").setLevel(logging.INFO)
    spark = build_session(
        f"widescore {args.job}", dict(setting.split("=", 1) for setting in args.conf)
    )
    job(spark, args.input_dir, args.output_dir, **job_kwargs)


def _parse_value(name: str, raw_value: str) -> object:
    if name in ("now", "written_at"):
        return datetime.fromisoformat(raw_value)
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value


def _set_nested_field(
    fields: dict[str, object], path: Sequence[str], value: object
) -> dict[str, object]:
    name, *rest = path
    if name not in fields or (rest and not dataclasses.is_dataclass(fields[name])):
        raise ValueError(
            f"Unknown parameter {'.'.join(path)}; choose from {', '.join(fields)}"
        )
    if rest:
        value = dataclasses.replace(
            fields[name], **_set_nested_field(vars(fields[name]), rest, value)
        )
    return {**fields, name: value}
