"""Partition an ordered table into contiguous shards, minimising the largest shard without splitting any group.

Groups occupy consecutive byte ranges. A shard capacity is feasible if greedy packing, which starts a new shard at the
first group that no longer fits, covers all groups. Each greedy step is one join that looks up the group at an offset.
It runs for about a thousand candidate capacities at once, so each pass replaces ten iterations of binary search.

Everything here uses DataFrame expressions; only the shard boundaries are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    element_at,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from widescore.functions.wide import quote_identifier
from widescore.llm.hot_keys import join_skewed_groups
from widescore.operators.ordering import assign_range_ids, with_positions
from widescore.runtime import broadcast_if_small, checkpoint

_STEPS_PER_PLAN = 16

# The boundaries of all probes are broadcast at every step, so higher shard counts get fewer probes per pass.
_MAX_CUTS_IN_FLIGHT = 2**16


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size_col: str,
    group_col: str,
    order_col: str,
    probes: int = 1024,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it, replacing columns of those names.

    Rows with equal ``group_col`` stay together, and groups are ordered by their smallest ``order_col``. Shards are
    filled greedily, so the last ones stay empty if one group is far larger than the average shard. The rows are
    shuffled, so pass a narrow table and join the result to the wide one.

    Null group keys form one group, null order values sort first, a null or negative size counts as 0, duplicate rows
    each get a slot, and empty input yields no rows. ``probes`` capacities are tried per pass; 2 is plain bisection.
    """
    if n_shards < 1 or probes < 2:
        raise ValueError("Sharding needs one shard or more and two probes or more")
    rows = checkpoint(
        df.select(
            struct(*map(quote_identifier, df.columns)).alias("row"),
            struct(col(group_col).alias("key")).alias("group"),
            col(order_col).alias("place"),
            greatest(col(size_col).cast("long"), lit(0)).alias("size"),
        )
    )
    group_aggs = (
        F.min("place").alias("first"),
        F.sum("size").alias("bytes"),
        count("*").alias("members"),
    )
    groups = rows.groupBy("group").agg(*group_aggs)
    sort_keys = ["first", "group"]
    group_offsets = with_positions(
        checkpoint(assign_range_ids(groups, sort_keys)), sort_keys, weight="bytes"
    )
    groups = checkpoint(
        group_offsets.select(
            *sort_keys, "bytes", "members", col("row_pos").alias("begin")
        )
    )
    boundaries = find_minimax_boundaries(groups, n_shards, probes)
    group_shards = groups.select(
        *sort_keys, "members", _lookup_shard(col("begin"), boundaries).alias("shard")
    )
    sharded = join_skewed_groups(rows, group_shards, "group", "members").drop("members")

    # A heavily skewed group is spread over many ranges here, and each range is numbered independently.
    sort_keys = [*sort_keys, "place"]
    numbered = with_positions(
        checkpoint(assign_range_ids(sharded, sort_keys)), sort_keys, ["shard"]
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(*passthrough_cols, "shard", col("row_pos").alias("slot"))


def shard_documents(
    documents: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(id_col, size, text_crc32, shard, slot)`` for size-balanced shards that keep identical texts together.

    A text's size is its UTF-8 byte length plus one for a separator, and a null text is treated as empty. Otherwise this
    behaves like ``assign_shards``; the texts are not shuffled.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    metadata = documents.select(
        col(id_col).alias("id"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    return (
        assign_shards(metadata, n_shards, "size", "digest", "id")
        .drop("digest")
        .withColumnRenamed("id", id_col)
    )


def write_shards(
    documents: DataFrame, assignment: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write documents with unique ids to a new Parquet directory per shard, sorted by slot within and across files."""
    shard_lookup = broadcast_if_small(assignment.select(id_col, "shard", "slot"))
    sharded = (
        documents.drop("shard", "slot")
        .join(shard_lookup, id_col)
        .repartitionByRange("shard", "slot")
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_minimax_boundaries(groups: DataFrame, n_shards: int, probes: int) -> list[int]:
    """Return the start offsets of shards 1, 2, ..., omitting empty shards.

    ``groups`` holds contiguous byte ranges, each starting at ``begin`` with length ``bytes``.
    """
    total, max_group_size = groups.agg(F.sum("bytes"), F.max("bytes")).first()
    if not total:
        return []
    avg_shard_size = -(-total // n_shards)
    probes = max(2, min(probes, _MAX_CUTS_IN_FLIGHT // n_shards))
    low = max(avg_shard_size, max_group_size)
    high = avg_shard_size + max_group_size
    # Index each group by the page it starts in, with the next power of 16 above its size as the page size. The group at
    # an offset is then in one of two pages of each size. A sentinel group covers the offset just past the end.
    sentinel = groups.sparkSession.range(1).select(
        lit(total).alias("begin"), lit(total + 1).alias("end")
    )
    spans = (
        groups.filter(col("bytes") > 0)
        .select("begin", expr("begin + bytes").alias("end"))
        .union(sentinel)
    )
    pages = spans.selectExpr(
        "*", "4 * length(hex(end - begin)) AS bits", "shiftright(begin, bits) AS page"
    )
    page_sizes = f"explode(sequence(4, {4 * len(f'{max_group_size:x}')}, 4)) AS bits"
    candidate_pages = (
        "explode(array(shiftright(reach, bits) - 1, shiftright(reach, bits))) AS page"
    )
    while True:
        stride = -(-(high - low + 1) // probes)
        candidates = groups.sparkSession.range(high, low - 1, -stride, 1).selectExpr(
            "id AS capacity", "array(0L) AS cuts"
        )
        for step in range(1, n_shards):
            shard_limits = candidates.withColumn(
                "reach", least(element_at("cuts", -1) + col("capacity"), lit(total))
            )
            pruned_pages = pages.filter(
                (col("end") > min(step * (low - max_group_size), total))
                & (col("begin") <= step * high)
            )
            lookups = broadcast(
                shard_limits.selectExpr("*", page_sizes).selectExpr(
                    "*", candidate_pages
                )
            )
            boundary_groups = pruned_pages.join(lookups, ["bits", "page"]).filter(
                "begin <= reach AND reach < end"
            )
            candidates = boundary_groups.selectExpr(
                "capacity", "array_append(cuts, begin) AS cuts"
            )
            candidates = (
                candidates if step % _STEPS_PER_PLAN else checkpoint(candidates)
            )
        feasible = candidates.filter(element_at("cuts", -1) + col("capacity") >= total)
        high, boundaries = feasible.agg(F.min(struct("capacity", "cuts"))).first()[0]
        low = max(low, high - stride + 1)
        if low == high:
            return [boundary for boundary in boundaries[1:] if boundary < total]


def _lookup_shard(
    offset: Column, boundaries: list[int], first_shard: int = 0
) -> Column:
    """Return an offset's shard by counting the sorted boundaries at or before it, using a balanced comparison tree."""
    if not boundaries:
        return lit(first_shard)
    middle = len(boundaries) // 2
    left = _lookup_shard(offset, boundaries[:middle], first_shard)
    right = _lookup_shard(offset, boundaries[middle + 1 :], first_shard + middle + 1)
    return when(offset < boundaries[middle], left).otherwise(right)
