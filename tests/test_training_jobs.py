import shutil
from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.samples import compute_split_auc, collect_sorted_tuples
from widescore.queries import learners
from widescore.sources.tables import read_table

NOW = datetime(2025, 4, 3, 9, 5)


class SimulatedInterruption(Exception):
    pass


def spy_on(monkeypatch, module, name, fail_on_call=None):
    """Record calls to a module's function and raise ``SimulatedInterruption`` on call number ``fail_on_call``."""
    original, calls = getattr(module, name), []

    def spy(*args):
        calls.append(args)
        if len(calls) == fail_on_call:
            raise SimulatedInterruption
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def assert_logs_every_customer(spark, output_dir, steps):
    grouped_log = (
        read_table(spark, str(output_dir), "fold_scores")
        .toPandas()
        .groupby(["run_id", "repeat_no", "fold_no", "step"])
    )
    assert (
        grouped_log.size().to_dict()
        == grouped_log.id_code.nunique().to_dict()
        == dict.fromkeys(steps, 2000)
    )


def test_boosted_fit_trains_until_early_stopping(spark, data_dir, job_log):
    result = learners.boosted_fit(spark, data_dir).toPandas()
    *periodic_rounds, last_round = (
        record.args[1] for record in job_log.records if "train AUC" in record.msg
    )
    assert set(result.best_round) == {last_round - 3000} and periodic_rounds == list(
        range(500, last_round, 500)
    )
    assert compute_split_auc(result, data_dir, "valid") > 0.9
