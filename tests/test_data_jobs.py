import gzip
import json
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.samples import (
    NAN,
    SYNTHETIC_FEATURES,
    read_csv_output_lines,
    make_synthetic_rows,
    collect_sorted_tuples,
)
from widescore.cli import JOBS, parse_job_arguments, main
from widescore.columns import FEATURES
from widescore.operators.reshape import STRIPE_WIDTH
from widescore.operators.scores import current_scores
from widescore.plans.feature_report import feature_report
from widescore.plans.incremental_jobs import (
    score_import_job,
    score_upsert_job,
    value_counts_merge_job,
)
from widescore.plans.posterior_jobs import bayes_cv_job
from widescore.sources.tables import read_table


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def read_csv_folder(directory):
    return pd.concat(pd.read_csv(path) for path in sorted(directory.glob("*.csv")))


def test_feature_report_writes_sorted_profiles_and_overwrites_on_rerun(
    spark, planted_dir, tmp_path, job_log
):
    feature_report(spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES, n_features=5)
    report_df = feature_report(
        spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES, n_features=3, bins=4
    )
    assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report")
    )
    assert collect_sorted_tuples(
        report_df.where("section = 'histogram'").groupBy("feature").count()
    ) == [("coarse", 4), ("constant", 4)]
    for split in ("train", "test"):
        profile = read_csv_folder(tmp_path / f"profile_{split}")
        assert (
            sorted(profile.feature) == sorted(SYNTHETIC_FEATURES)
            and profile.num_unique.is_monotonic_increasing
        )
    assert any(line.startswith("Class: target=1, n=") for line in job_log.messages)


@pytest.fixture
def odd_features(tmp_path):
    """Write training rows with null and duplicate IDs and an empty test table. Return three stripes of feature names."""
    columns = {
        name: [i, i + 1.0, i + 1.0, i + 4.0, NAN] for i, name in enumerate(FEATURES)
    }
    columns |= {
        "var_0": [0.0, -0.0, 0.0, None, 0.0],
        "var_1": pa.nulls(5, pa.float64()),
    }
    train_table = pa.table(
        {
            "id_code": ["a", "b", "b", None, "c"],
            "target": np.zeros(5, np.int32),
            **columns,
        }
    )
    pq.write_table(train_table, tmp_path / "train_rows.parquet")
    pq.write_table(
        train_table.drop_columns("target").slice(0, 0), tmp_path / "test_rows.parquet"
    )
    return FEATURES[: 3 * STRIPE_WIDTH]


def test_score_upsert_resumes_after_last_completed_delivery(spark, data_dir, tmp_path):
    deliveries = pq.read_table(f"{data_dir}/score_files.parquet")
    is_early = deliveries["delivery_no"].to_numpy() <= 5
    landing_dir = tmp_path / "score_files.parquet"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    pq.write_table(deliveries.filter(is_early), landing_dir / "early.parquet")
    score_upsert_job(spark, str(tmp_path), str(output_dir))
    initial_mtimes = get_parquet_mtimes(output_dir)
    assert len({path.parent.parent for path in initial_mtimes}) == 5

    pq.write_table(deliveries.filter(~is_early), landing_dir / "late.parquet")
    expected = collect_sorted_tuples(
        current_scores(read_table(spark, data_dir, "score_files"))
    )
    assert (
        collect_sorted_tuples(score_upsert_job(spark, str(tmp_path), str(output_dir)))
        == expected
    )
    final_mtimes = get_parquet_mtimes(output_dir)
    assert (
        initial_mtimes.items() < final_mtimes.items()
        and len({path.parent.parent for path in final_mtimes}) == 5 + 7
    )
    assert (
        collect_sorted_tuples(score_upsert_job(spark, str(tmp_path), str(output_dir)))
        == expected
        and get_parquet_mtimes(output_dir) == final_mtimes
    )


def test_value_counts_merge_is_idempotent(spark, planted_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_tuples(
            value_counts_merge_job(
                spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run and ("constant", 0.1, 2000, 600, 2600) in first_run


def test_score_upsert_handles_delivery_split_across_runs(spark, data_dir, tmp_path):
    deliveries = pd.read_parquet(f"{data_dir}/score_files.parquet").query(
        "delivery_no <= 2"
    )
    (tmp_path / "score_files.parquet").mkdir()
    for part in (0, 1):
        deliveries[part::2].to_parquet(
            tmp_path / "score_files.parquet" / f"{part}.parquet", index=False
        )
        upserted_df = score_upsert_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(upserted_df) == collect_sorted_tuples(
        current_scores(read_table(spark, str(tmp_path), "score_files"))
    )


def test_value_counts_merge_adds_new_batches_without_double_counting_customers(
    spark, tmp_path
):
    def write_and_merge(table_name, batch):
        pq.write_table(batch, tmp_path / f"{table_name}.parquet")
        return collect_sorted_tuples(
            value_counts_merge_job(
                spark, str(tmp_path), f"{tmp_path}/out", ["constant"]
            )
        )

    pq.write_table(make_synthetic_rows(50, 0), tmp_path / "train_rows.parquet")
    assert write_and_merge("valid_rows", make_synthetic_rows(60, 1)) == [
        ("constant", 0.1, 50, 10, 60)
    ]
    assert write_and_merge("valid_rows", make_synthetic_rows(7, 2, "new")) == [
        ("constant", 0.1, 60, 7, 67)
    ]
    assert write_and_merge("valid_rows", make_synthetic_rows(7, 2, "new")) == [
        ("constant", 0.1, 60, 7, 67)
    ]
    assert write_and_merge("train_rows", make_synthetic_rows(63, 3)) == [
        ("constant", 0.1, 67, 3, 70)
    ]


def test_score_import_ingests_each_new_file_exactly_once(spark, tmp_path):
    def write_score_file(path, text):
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_text("id_code,target\n" + text)

    def run_import(**kwargs):
        imported_df = score_import_job(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", **kwargs
        )
        return collect_sorted_tuples(
            imported_df.selectExpr(
                "model_name", "id_code", "target", "string(written_at)", "delivery_no"
            )
        )

    partition_path = "delivery_no=3/model_name=a+b%2F[c] d/2025-04-03_09_05_sub"
    write_score_file(
        f"{partition_path}/first.csv", 'x,0.5\nx,0.5\n,\n"two\nlines",NaN\n'
    )
    assert len(run_import()) == len(run_import()) == 4
    write_score_file(f"{partition_path}/second.csv", " y,7\n")
    write_score_file("blend.csv", "z,-1\n")
    with pytest.raises(Exception, match="this path does not tell it"):
        run_import()
    records = [("x", 0.5), ("x", 0.5), (None, None), ("two\nlines", None), (" y", 7.0)]
    expected = [("a+b/[c] d", *record, "2025-04-03 09:05:00", 3) for record in records]
    expected += [("mix", "z", -1.0, "2025-05-01 00:00:00", 9)]
    assert run_import(
        model_name="mix", written_at=datetime(2025, 5, 1), delivery_no=9
    ) == sorted(expected, key=repr)


def test_cli_fits_scores_and_blends_two_models_from_csv(spark, planted_dir, tmp_path):
    def run_job(job, input_dir, output_dir, *settings):
        main(
            [
                job,
                f"{tmp_path}/{input_dir}",
                f"{tmp_path}/{output_dir}",
                *(f"--set={setting}" for setting in settings),
            ]
        )

    (tmp_path / "labelled").mkdir()
    labelled_files = {
        "train_rows": "labelled/train.csv",
        "valid_rows": "labelled/valid.csv",
    }
    for name, path in (
        labelled_files | {"test_rows": "new customers", "score_template": "wanted.txt"}
    ).items():
        pd.read_parquet(f"{planted_dir}/{name}.parquet").to_csv(
            tmp_path / path, index=False
        )
    features = f"features={json.dumps(SYNTHETIC_FEATURES)}"
    run_job("bayes-fit", "labelled", "curves", features, "curves.min_support=50")
    run_job("boosted-fit", "labelled", "trees", features, "boosting.max_rounds=100")
    for delivery_no, model in enumerate(["curves", "trees"]):
        run_job(
            "model-score", model, f"{model}-scores", f"table={tmp_path}/new customers"
        )
        run_job(
            "score-import",
            f"{model}-scores",
            "delivered",
            f"model_name={model}",
            f"delivery_no={delivery_no}",
        )
    weights = (
        'first_weights={"trees": 1}',
        'second_weights={"curves": 0.25, "trees": 0.75}',
    )
    run_job(
        "blend", "delivered", "final", f"template_path={tmp_path}/wanted.txt", *weights
    )
    score_dirs = (
        *tmp_path.glob("curves-scores/*"),
        *tmp_path.glob("trees-scores/*"),
        tmp_path / "final" / "blend",
    )
    bayes_scores, boosted_scores, blended_scores = (
        read_csv_folder(score_dir).set_index("id_code").target
        for score_dir in score_dirs
    )
    assert (
        len(blended_scores) == 300
        and blended_scores.count() == 299
        and blended_scores.nunique() > 200
    )
    np.testing.assert_allclose(
        blended_scores,
        (0.25 * bayes_scores + 0.75 * boosted_scores).reindex(blended_scores.index),
    )


def test_cli_runs_job_with_parameter_overrides(spark, data_dir, tmp_path, job_log):
    main(
        [
            "blend",
            data_dir,
            str(tmp_path),
            "--set",
            "single_file=true",
            "--set",
            'second_weights={"model_b": 0}',
        ]
    )
    ((header, *lines),) = read_csv_output_lines(tmp_path / "blend")
    assert header == "id_code,target" and {line.split(",")[1] for line in lines} <= {
        "0.0",
        "-0.0",
        "",
    }
    assert any(
        line.startswith("Ids: model_name=model_d, n_absent_ids=")
        for line in job_log.messages
    )


@pytest.mark.parametrize(
    "assignment",
    ["hue=1", "network.hue=1", "parallelism.x=1", "network.rate.policy=cosine"],
)
def test_rejects_invalid_job_parameters(assignment):
    with pytest.raises(ValueError, match="Unknown"):
        parse_job_arguments(JOBS["network-cv"], [assignment])
