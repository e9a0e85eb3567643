import random
import zlib
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, get_physical_plan, make_documents_df
from widescore.llm import queries
from widescore.llm.sharding import assign_shards, shard_documents, write_shards


def compute_optimal_capacity(sizes, n_shards):
    @cache
    def get_min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), get_min_capacity(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return get_min_capacity(0, n_shards)


@pytest.mark.parametrize(
    ("n_shards", "largest", "probes"),
    [(1, 9, 4096), (3, 3, 2), (8, 10**7, 4096), (18, 50, 4096)],
)
def test_minimizes_max_shard_size(spark, n_shards, largest, probes):
    rng = random.Random(n_shards)
    rows = [(pos, rng.randrange(60), rng.randint(0, largest)) for pos in range(150)]
    df = spark.createDataFrame(rows, "place long, key long, size long")
    result = (
        assign_shards(df, n_shards, "size", "key", "place", probes)
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    groups = result.groupby("key").agg(
        first=("place", "min"), size=("size", "sum"), shards=("shard", "nunique")
    )
    ordered_sizes = list(groups.sort_values("first")["size"])
    assert result.groupby("shard")["size"].sum().max() == compute_optimal_capacity(
        ordered_sizes, n_shards
    )
    assert result.key.map(groups["first"]).is_monotonic_increasing and set(
        groups.shards
    ) == {1}
    assert (
        list(result.slot) == list(result.groupby("shard").cumcount())
        and result.shard.max() < n_shards
    )


def test_handles_hot_key_edge_case_texts_and_column_name_collisions(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["the same"] * 2000]
    documents = make_documents_df(spark, texts).withColumns(
        {name: lit("mine") for name in ("size", "shard", "id")}
    )
    assignment = shard_documents(documents, 3)
    result = assignment.toPandas().sort_values("doc_id").assign(text=texts)
    assert list(result["size"]) == [len((text or "").encode()) + 1 for text in texts]
    assert list(result.text_crc32) == [
        zlib.crc32((text or "").encode()) for text in texts
    ]
    assert set(result.groupby("text", dropna=False).shard.nunique()) == {1}
    assert (
        result.groupby("shard")["size"].sum().max()
        == result.groupby("text")["size"].sum().max()
    )
    write_shards(documents, assignment, f"{tmp_path}/shards")
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pq.read_table(shard_dir)["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = shard_documents(
        make_documents_df(spark, ["a", "a", "b"], [1, 1, None]), 4
    ).collect()
    assert sorted((row.shard, row.slot, row.doc_id) for row in rows) == [
        (0, 0, None),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert shard_documents(make_documents_df(spark, []), 8).collect() == []


def test_query_balances_shards_without_python_udfs(spark, data_dir):
    result = queries.document_shards(spark, data_dir)
    sizes = result.toPandas().groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.05 * sizes.mean()
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
