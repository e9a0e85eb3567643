"""Build duplicate clusters from overlapping candidate neighbourhoods without materialising all pairs.

A *neighbourhood* is identified by its ``root``. It starts as one *region* and may be split into subregions, identified
by their ``path``. Members on side 0 are self-joined; otherwise side 1 (left) is joined with side 2 (right). A pair is
compared in at most one region per neighbourhood, and is counted only in the first neighbourhood that contains both.

*Members* are ``(root, path, side, id, weight)``. *Items* are ``(id, copies, roots, ...)``: one row per group of exact
duplicates, with all its neighbourhoods and any columns the comparison needs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from widescore.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from widescore.llm.components import connected_components
from widescore.llm.frames import checkpoint_bulk, map_groups
from widescore.llm.hot_keys import broadcast_or_salted_join
from widescore.runtime import checkpoint

REGION_COLUMNS = ["root", "path"]
MEMBER_COLUMNS = [*REGION_COLUMNS, "side", "id", "weight"]

# Takes a region's items and two arrays of row indices, and returns a boolean matrix of the pairs that match.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

_COLUMNS_PER_BATCH = 2048
_MIN_CROWD = 16


def mark_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add ``original``, the smallest ``id`` with the row's ``fingerprint``, and ``copies``, the number of such rows.

    Rows with a null fingerprint are treated as unique.
    """
    duplicate_groups = (
        df.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    defaults = {
        "original": coalesce("original", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return checkpoint(
        broadcast_or_salted_join(
            df, duplicate_groups, ["fingerprint"], "left"
        ).withColumns(defaults)
    )


def build_root_regions(neighbourhoods: DataFrame) -> DataFrame:
    """Build region members from distinct ``(root, id, weight)`` rows, dropping neighbourhoods with no pairs to count.

    A group of near duplicates appears in many neighbourhoods. Members that share a first neighbourhood (a *cohort*) are
    already compared there, so in later ones the largest such cohort, if big enough, is compared only with the rest.
    """
    neighbourhoods = checkpoint(neighbourhoods)
    members = neighbourhoods.join(
        neighbourhoods.groupBy("id").agg(F.min("root").alias("first")), "id"
    )
    largest_cohort = F.max(when(col("first") < col("root"), struct("count", "first")))
    cohorts = members.groupBy("root", "first").count()
    sizes = cohorts.groupBy("root").agg(
        F.sum("count").alias("n"), largest_cohort.alias("crowd")
    )
    roots_with_pairs = sizes.filter(col("n") > coalesce("crowd.count", lit(1)))
    members = broadcast_or_salted_join(members, roots_with_pairs, ["root"]).withColumns(
        {"path": lit(""), "side": lit(0)}
    )
    has_large_cohort = col("crowd.count") >= _MIN_CROWD
    home_cell = when(
        has_large_cohort & (col("first") == col("crowd.first")), 1
    ).otherwise(0)
    candidate_cells = when(has_large_cohort & (home_cell == 0), lit([0, 1])).otherwise(
        lit([0])
    )
    return checkpoint(
        subdivide(members, home_cell, candidate_cells).select(*MEMBER_COLUMNS)
    )


def compute_side_weights(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the weights of each region's left and right join sides, as ``(root, path, down, across, *extra_aggs)``."""
    sides = {"down": col("side") != 2, "across": col("side") != 1}
    weights = (
        F.sum(when(on_side, col("weight")).otherwise(0)).alias(name)
        for name, on_side in sides.items()
    )
    return members.groupBy(*REGION_COLUMNS).agg(*weights, *extra_aggs)


def group_roots_by_id(members: DataFrame) -> DataFrame:
    """Collect the neighbourhoods of each member as ``(id, roots)``."""
    return members.groupBy("id").agg(collect_set("root").alias("roots"))


def subdivide(
    members: DataFrame, home_cell: Column, candidate_cells: Column
) -> DataFrame:
    """Split regions into one subregion per pair of cells.

    A member belongs to ``home_cell`` and is paired with those members of its ``candidate_cells`` that also have its
    cell as a candidate.
    """
    side = col("side")
    own = col("own")
    other = col("other")
    new_side = (
        when(side != 0, side).when(own == other, 0).when(own < other, 1).otherwise(2)
    )
    cell_pair = when(new_side == 2, concat_ws("-", other, own)).otherwise(
        concat_ws("-", own, other)
    )
    return (
        members.select(
            "*", home_cell.alias("own"), explode(candidate_cells).alias("other")
        )
        .withColumns({"path": concat_ws("/", "path", cell_pair), "side": new_side})
        .drop("own", "other")
    )


def join_regions(
    members: DataFrame, items: DataFrame, compare: Comparison, capacity: int
) -> DataFrame:
    """Compare the pairs in every region and return ``(id, neighbour, n_links)``, at most one row per member and tile.

    A side whose weight exceeds ``capacity`` is salted into tiles, so no task holds a large group. Each tile reports how
    many rows a member is linked to, and the smallest id in its connected component within that tile.
    """
    is_right = col("side") == 2
    left = col("down")
    right = col("across")
    salt_counts = compute_side_weights(members).withColumns(
        {"down": ceil(left / capacity), "across": ceil(right / capacity)}
    )
    salt_overrides = salt_counts.filter(left * right != 1)
    sized = (
        broadcast_or_salted_join(members, salt_overrides, REGION_COLUMNS, "left")
        .fillna(1, ["down", "across"])
        .filter(left * right > 0)
    )
    n_salts = when(is_right, right).otherwise(left)
    n_other_salts = when(is_right, left).otherwise(right)
    tiles = subdivide(
        sized, pmod(xxhash64("id"), n_salts), sequence(lit(0), n_other_salts - 1)
    ).select(*MEMBER_COLUMNS)

    def count_tile_links(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        return _count_links(tile, compare)

    return checkpoint_bulk(
        map_groups(
            tiles.join(items, "id"),
            REGION_COLUMNS,
            count_tile_links,
            "id long, neighbour long, n_links long",
        )
    )


def assign_duplicate_clusters(df: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of ``mark_exact_duplicates``, given the originals' link counts."""
    components = connected_components(link_counts.select("id", "neighbour"))
    linked = (
        link_counts.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "id", "left")
    )
    return broadcast_or_salted_join(
        df, linked.withColumnRenamed("id", "original"), ["original"], "left"
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
            "component_id": coalesce("component_id", "original"),
        }
    )


def intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets at ``rows`` and ``columns`` by multiplying incidence matrices."""
    set_indices = np.union1d(rows, columns)
    rows = np.searchsorted(set_indices, rows)
    columns = np.searchsorted(set_indices, columns)
    sizes = np.array([len(sets[index]) for index in set_indices])
    values = np.concatenate([sets[index] for index in set_indices])
    order = np.argsort(values)
    postings = lengths_to_parent_indices(sizes)[order]
    starts, lengths = find_runs(values[order])
    is_shared = lengths > 1
    for side in (rows, columns):
        if len(side) < len(set_indices):
            is_shared &= np.logical_or.reduceat(
                np.isin(postings, side, kind="table"), starts
            )
    postings = postings[np.repeat(is_shared, lengths)]
    lengths = lengths[is_shared]
    offsets = lengths_to_offsets(lengths)
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(lengths), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(lengths))
        incidence = np.zeros((len(set_indices), end - start), np.float32)
        incidence[
            postings[offsets[start] : offsets[end]],
            lengths_to_parent_indices(lengths[start:end]),
        ] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return np.where(rows[:, None] == columns, sizes[columns], overlaps)


def _count_links(tile: pa.Table, compare: Comparison) -> Iterator[pa.RecordBatch]:
    ids, sides, copies = (tile[name].to_numpy() for name in ("id", "side", "copies"))
    _, unique_indices = np.unique(ids, return_index=True)
    rows = unique_indices[sides[unique_indices] != 2]
    columns = unique_indices[sides[unique_indices] != 1]
    if not len(rows) or not len(columns):
        return
    linked = compare(tile, rows, columns)
    if sides[0] == 0:
        linked = np.triu(linked | linked.T, 1)
    if not linked.any():
        return
    root = tile["root"][0].as_py()
    earlier_roots = [roots[roots < root] for roots in tile["roots"].to_numpy()]
    if any(map(len, earlier_roots)):
        linked &= intersection_sizes(earlier_roots, rows, columns) == 0
    left, right = np.nonzero(linked)
    src = np.concatenate([rows[left], columns[right]])
    dst = np.concatenate([columns[right], rows[left]])
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    has_links = n_links > 0
    component_ids = _find_component_ids(ids, src, dst)
    yield pa.record_batch(
        {
            "id": ids[has_links],
            "neighbour": component_ids[has_links],
            "n_links": n_links[has_links],
        }
    )


def _find_component_ids(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    src, dst = ranks[src], ranks[dst]
    parents = np.arange(len(sorted_ids))
    while len(src):
        np.minimum.at(parents, src, dst)
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return sorted_ids[parents[ranks]]
