"""Generate a full set of valid input tables covering edge cases, each split across multiple files.

All data is synthetic, including the deliberately malformed CSV lines and ids.
"""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import NAN, make_table_with_schema
from widescore.columns import FEATURES

EDGE_CASE_IDS = [
    *(
        "",
        " ",
        "a",
        "A",
        " a",
        "a ",
        "a,b",
        'a"b',
        '"a"',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "a\\",
        "a\tb",
        "#a",
        "null",
    ),
    *("id_code", "\ufeffa", "\u00e9", "e\u0301", "\uff5e", "\U0001f600", "x" * 5000),
]
EDGE_CASE_FIELDS = [
    *(
        "",
        "NA",
        "NaN",
        "null",
        "nan",
        "NULL",
        ".5",
        "-7.",
        "2E+1",
        "+3",
        "-0",
        " 1.5\r",
        "1e-999",
        "1e999",
        "-1e999",
    ),
    *(
        "inf",
        "4.5d",
        "0x1F",
        ".",
        "-",
        "1e",
        "1.2.3",
        "1 2",
        "\t1",
        "1\n",
        "\u0663",
        "\u22121",
        '"1"',
        "1" * 19,
    ),
]
START_TIME = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    train_ids = EDGE_CASE_IDS + [f"L{i}" for i in range(1480)]
    test_ids = EDGE_CASE_IDS + [f"U{i}" for i in range(60)]
    tables = {
        "train_rows": _make_customers(rng, train_ids),
        "valid_rows": _make_customers(
            rng, train_ids[:5] + [f"H{i}" for i in range(70)]
        ),
        "test_rows": _make_customers(rng, test_ids).drop_columns("target"),
        "score_template": make_table_with_schema(
            "score_template",
            [(id_code, 0.5) for id_code in [*test_ids[:-3], "stranger"]],
        ),
        "csv_lines": _make_csv_lines(),
        "score_files": _make_score_files(rng, test_ids),
        "fold_scores": _make_fold_scores(rng, train_ids[:120]),
        "booster_trees": _make_trees(rng),
        "net_weights": _make_net_weights(rng),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part_no, row_indices in enumerate(
            np.array_split(rng.permutation(table.num_rows), 2)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part_no}.parquet",
            )
    return str(output_dir)


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _make_customers(rng, ids: list[str]) -> pa.Table:
    n_rows = len(ids)
    label = (rng.random(n_rows) < 0.3).astype(np.int32)
    values = (rng.normal(size=(len(FEATURES), n_rows)) + 0.2 * label).round(1)
    values[0] = 0.1
    values[1] = NAN
    values[2, np.arange(n_rows) != 30] = NAN
    values[3] = np.where(
        rng.random(n_rows) < 0.5, rng.choice([0.0, -0.0], n_rows), values[3]
    )
    values[4] = np.where((label == 0) & (rng.random(n_rows) < 0.6), 9.0, values[4])
    values[5] = (1000 + rng.normal(0, 0.01, n_rows)).round(4)
    values[6, 31:34] = 98765432.1, -1e6, 0.0001
    values[7, label == 1] = NAN
    values[8:20] = rng.random((12, n_rows)) < 0.4 + 0.2 * label
    values[20:][rng.random((len(FEATURES) - 20, n_rows)) < 0.02] = NAN
    values[:, 40] = NAN
    values[:, 42] = values[:, 41]
    is_null = np.isnan(values) & (rng.random(values.shape) < 0.5)
    columns = {
        name: pa.array(values[i], mask=is_null[i]) for i, name in enumerate(FEATURES)
    }
    return pa.table({**dict(sorted(columns.items())), "target": label, "id_code": ids})


def _make_csv_lines() -> pa.Table:
    def make_line(*leading_fields: str, index: int = 0, field: str = "1") -> str:
        fields = ["1"] * len(FEATURES)
        fields[index] = field
        return ",".join([*leading_fields, *fields])

    header = ",".join(["id_code", "target", *FEATURES])
    labelled = [
        make_line(f"n{i}", "1", index=3 * i, field=field)
        for i, field in enumerate(EDGE_CASE_FIELDS)
    ]
    labelled += [
        make_line(id_code, target)
        for id_code in ("twice", " twice\r", "", " ", "\u00e9")
        for target in ("0", " 1 ")
    ]
    labelled += [
        make_line("bad", target, field="x") for target in ("", "2", "1.0", "01", "yes")
    ]
    labelled += [
        "",
        " \r",
        ",",
        "lonely",
        header,
        make_line("long", "0") * 3,
        make_line("cut", "0")[:50],
        make_line("end", "0") + ",",
    ]
    files = {
        ("a.csv", "train"): [header + "\r", *labelled],
        ("B.csv", "train"): [header, make_line("twice", "0", index=199, field="")],
        ("empty.csv", "valid"): [header],
        ("blank.csv", "valid"): ["", "", "7"],
        ("t.csv", "test"): [
            ",".join(["id_code", *FEATURES]),
            make_line("twice"),
            make_line("12", field="NA"),
            make_line("x", "0"),
        ],
    }
    rows = [
        (name, line_no, split, text)
        for (name, split), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_table_with_schema("csv_lines", rows)


def _make_score_files(rng, ids: list[str]) -> pa.Table:
    models = [
        "model_a",
        "model_b",
        "model_c",
        "model_d",
        "model_e",
        "Model_C",
        "model_c ",
    ]
    id_codes = [*ids, None, "unknown", *["U1"] * 40]
    scores = [
        None,
        NAN,
        -0.5,
        0.0,
        0.0005,
        0.001,
        0.25,
        0.5,
        1 / 3,
        0.98,
        0.99,
        1.0,
        7.0,
        1e-300,
    ]
    rows = [
        (
            _random_choice(rng, models),
            _random_choice(rng, id_codes),
            _random_choice(rng, scores),
            START_TIME + timedelta(minutes=_random_choice(rng, range(3))),
            _random_choice(rng, [-1, 0, 2, 10]),
        )
        for _ in range(2500)
    ]
    return make_table_with_schema(
        "score_files",
        [*rows, ("flat", "a", 3.0, START_TIME, 2), ("void", None, NAN, START_TIME, 11)],
    )


def _make_fold_scores(rng, ids: list[str]) -> pa.Table:
    id_codes = [*ids, None, "unknown", *["L1"] * 60]
    logits = [None, NAN, -800.0, 800.0, 0.0, -0.0, *np.linspace(-3, 3, 13).tolist()]
    rows = [
        (
            _random_choice(rng, [1] * 20 + [2] * 4 + [2**40]),
            _random_choice(rng, range(2)),
            _random_choice(rng, range(2)),
            _random_choice(rng, [1, 1000, 3001, 4000, 8000]),
            _random_choice(rng, ["train", "valid", "valid", "test"]),
            _random_choice(rng, id_codes),
            _random_choice(rng, logits),
            START_TIME + timedelta(hours=_random_choice(rng, [0, 2, 30])),
        )
        for _ in range(3000)
    ]
    return make_table_with_schema(
        "fold_scores", [*rows, *rows[:200], (3, 0, 0, 1, "train", "a", 1.0, START_TIME)]
    )


def _make_trees(rng) -> pa.Table:
    """Build trees where node 1 is a child of node 2 and split thresholds exactly equal some feature values."""
    rows = [
        (
            10 * i,
            rng.integers(30, size=3).tolist(),
            rng.choice([0.0, 0.1, 1.0], 3).tolist(),
            (rng.random(3) < 0.5).tolist(),
            [2, -1, -3],
            [-4, -2, 1],
            rng.normal(size=4).tolist(),
        )
        for i in range(12)
    ]
    return make_table_with_schema("booster_trees", rows)


def _make_net_weights(rng) -> pa.Table:
    width = len(FEATURES)
    shapes = {1: (1, 1), 2: (width, width), 3: (width, width), 4: (1, width)}
    rows = [
        (
            layer_no,
            unit_no,
            rng.normal(),
            (rng.normal(size=n_inputs) / n_inputs**0.5).tolist(),
        )
        for layer_no, (n_units, n_inputs) in shapes.items()
        for unit_no in range(n_units)
    ]
    return make_table_with_schema("net_weights", rows)
