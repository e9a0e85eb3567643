import numpy as np

from widescore.llm.key_filter import KeyFilter


def test_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark, monkeypatch
):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    keys = np.array([row.key for row in sorted(hashes_df.collect())])
    members_df = hashes_df.filter("id < 5000")
    matches = KeyFilter.of(members_df).admits(keys)
    assert matches[:5000].all() and matches[5000:].mean() < 0.01
    assert not KeyFilter.of(hashes_df.limit(0)).admits(keys).any()
    monkeypatch.setattr("widescore.llm.key_filter.MAX_BROADCAST_ROWS", 100)
    capped_filter = KeyFilter.of(members_df)
    assert len(capped_filter.words) == 100 and capped_filter.admits(keys[:5000]).all()
