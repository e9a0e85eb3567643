"""Conversions between the wide, packed and cell (long) table formats (see ``widescore.columns``)."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat, lit, sort_array, struct

from widescore.columns import FEATURE, ID, LABEL, SPLIT, VALUE, VECTOR
from widescore.functions.wide import name_at, quote_identifier, assemble_vector

STRIPE_WIDTH = 25


def select_model_columns(
    df: DataFrame,
    id_column: str = ID,
    label_column: str | None = LABEL,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Project a DataFrame to the wide schema: the id, the optional label, then the features cast to double.

    ``features`` defaults to all remaining columns and must not include the id or the label.
    """
    if features is None:
        features = [
            name for name in df.columns if name not in (id_column, label_column)
        ]
    if {id_column, label_column} & set(features):
        raise ValueError("The id and the label cannot be features")
    exprs = [f"string({quote_identifier(id_column)}) AS {ID}"]
    if label_column is not None:
        exprs.append(f"int({quote_identifier(label_column)}) AS {LABEL}")
    return df.selectExpr(
        *exprs,
        *(
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in features
        ),
    )


def filter_by_class(df: DataFrame, positive: bool) -> DataFrame:
    """Return the rows of the positive or the negative class."""
    return df.filter(col(LABEL) > 0 if positive else col(LABEL) == 0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(dfs: Mapping[str, DataFrame], source_col: str = SPLIT) -> DataFrame:
    """Union named DataFrames, prepending a column that identifies the source of each row."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def pack(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single vector column, using null for missing values."""
    feature_set = set(features)
    other_cols = [
        quote_identifier(name) for name in df.columns if name not in feature_set
    ]
    return df.select(*other_cols, assemble_vector(features).alias(VECTOR))


def append_vector(packed_df: DataFrame, derived_col: str) -> DataFrame:
    """Append the vector in ``derived_col`` to the feature vector and drop ``derived_col``."""
    return packed_df.withColumn(VECTOR, concat(VECTOR, derived_col)).drop(derived_col)


def unpack(df: DataFrame, names: Sequence[str], vector_col: str = VECTOR) -> DataFrame:
    """Replace a vector column with one named column per element."""
    other_cols = [quote_identifier(name) for name in df.columns if name != vector_col]
    elements = [
        f"{quote_identifier(vector_col)}[{i}] AS {quote_identifier(name)}"
        for i, name in enumerate(names)
    ]
    return df.selectExpr(*other_cols, *elements)


def to_stripes(
    df: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str] = (),
    width: int = STRIPE_WIDTH,
) -> DataFrame:
    """Scan a columnar table in stripes of up to ``width`` columns, returning ``(*keep_cols, start, stripe)``.

    ``stripe`` is an array of the features beginning at index ``start``. Each feature is still read only once, but each
    scan is narrow enough for whole-stage code generation, and each task handles only a few features, which keeps its
    hash tables small.
    """
    stripe_dfs = (
        df.selectExpr(
            *map(quote_identifier, keep_cols),
            f"{start} AS start",
            f"CAST(array({', '.join(map(quote_identifier, features[start : start + width]))}) AS array<double>) AS stripe",
        )
        for start in range(0, len(features), width)
    )
    return reduce(DataFrame.union, stripe_dfs)


def to_cells(
    df: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str] = (),
    striped: bool = True,
) -> DataFrame:
    """Unpivot to one ``(*keep_cols, feature, value)`` row per input row and feature, using null for missing values.

    ``feature`` is the index into ``features``, since integer keys aggregate about twice as fast as strings; use
    ``name_features`` to map it back to the name. Pass ``striped=False`` if the input would be recomputed for every
    stripe, as a join would be.
    """
    quoted_cols = list(map(quote_identifier, keep_cols))
    return (
        to_stripes(df, features, keep_cols, STRIPE_WIDTH if striped else len(features))
        .selectExpr(
            *quoted_cols, "start", "posexplode_outer(stripe) AS (_offset, _value)"
        )
        .selectExpr(
            *quoted_cols,
            f"start + _offset AS {FEATURE}",
            f"nanvl(_value, double(NULL)) AS {VALUE}",
        )
    )


def feature_indices(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return one row per feature index, for results that must list every feature even when the input is empty."""
    return spark.range(0, len(features), 1, 1).select(
        col("id").cast("int").alias(FEATURE)
    )


def name_features(
    df: DataFrame, features: Sequence[str], columns: Sequence[str] = (FEATURE,)
) -> DataFrame:
    """Replace feature indices with feature names."""
    return df.withColumns(
        {column: name_at(col(column), features) for column in columns}
    )


def collect_vector(position_col: str, value_col: str) -> Column:
    """Aggregate a group's values into an array ordered by position. Expects one row per position in each group."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]
