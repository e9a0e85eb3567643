import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, format_string
from tests.samples import collect_column, collect_sorted_tuples
from widescore.functions.matrices import to_numpy
from widescore.operators.ordering import every_nth, range_holdout


def make_numbered_rows(spark, n_negatives, n_positives, n_features=4):
    """Build packed rows with every feature set to the row number, so values can be traced to their source row."""
    row_number = col("id")
    return spark.range(n_negatives + n_positives).select(
        format_string("c%06d", row_number).alias("id_code"),
        (row_number >= n_negatives).cast("int").alias("target"),
        array_repeat(row_number.cast("double"), n_features).alias("features"),
    )


@pytest.mark.parametrize(("n_rows", "n_train"), [(0, 0), (1, 0), (5, 4), (103, 82)])
def test_holdout_assigns_first_80_percent_to_train(spark, many_pieces, n_rows, n_train):
    split_df = range_holdout(make_numbered_rows(spark, n_rows, 0).repartition(3))
    assert collect_column(split_df, "row_pos") == list(range(n_rows))
    assert collect_column(split_df, "split") == ["train"] * n_train + ["valid"] * (
        n_rows - n_train
    )


def test_every_nth_starts_with_first_row(spark, many_pieces):
    assert collect_column(
        every_nth(make_numbered_rows(spark, 51, 0), 25), "id_code"
    ) == ["c000000", "c000025", "c000050"]


def packed(spark, matrix):
    """Convert a matrix to packed rows with 10% positive labels, a null ID, a duplicate ID and a null label."""
    ids = [None, *(f"c{i:06d}" for i in range(1, len(matrix)))]
    labels = pa.array(
        [None if i == 1 else int(i % 10 == 0) for i in range(len(matrix))], pa.int32()
    )
    table = pa.table({"id_code": ids, "target": labels, "features": matrix.tolist()})
    return spark.createDataFrame(pa.concat_tables([table, table.slice(2, 1)]))
