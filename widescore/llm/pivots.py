"""Recursive pivot-based partitioning of regions, in any metric (after Jacox and Samet, 2008, and Silva and Reed, 2012).

Pivots partition a region into Voronoi cells. By the triangle inequality, a member can be within ``radius`` of one in
another cell only if that cell's pivot is at most ``2 * radius`` farther from it than its own. Such boundary members
are replicated into a window region for the two cells. Cells and windows are partitioned again while they exceed the
task capacity, and are then compared exactly.

The same inequality guarantees that all members within ``radius / 2`` of a pivot, its *core*, match each other. Their
links are counted without pairwise comparison, so a huge, tight cluster of near duplicates takes linear work. A looser
cluster takes quadratic work, distributed over tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from widescore.llm import regions
from widescore.llm.arrays import mix64, lengths_to_offsets
from widescore.llm.frames import checkpoint_bulk, map_groups
from widescore.llm.hot_keys import broadcast_or_salted_join
from widescore.llm.regions import MEMBER_COLUMNS, REGION_COLUMNS, Comparison
from widescore.operators.ordering import top_k_per_group
from widescore.runtime import broadcast_if_small

# Stop splitting a region that retains more than this fraction of its parent's pairs: its members are too similar.
MAX_KEPT_SHARE = 0.75

# Windows are widened and cores narrowed by this much, so that rounding causes neither missed nor false matches.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class MetricJoin:
    """Configuration for a similarity join of items within ``radius`` of each other under the ``distances`` metric.

    ``compare`` is the exact test of the same condition. Both functions take a table of items and two arrays of row
    indices, and return a matrix. One task handles a region whose side weights are at most ``capacity``; a larger
    region is partitioned using ``n_pivots`` of its members as pivots.
    """

    distances: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]
    compare: Comparison
    radius: float
    capacity: int
    n_pivots: int = 4


def join_recursively(
    members: DataFrame, items: DataFrame, config: MetricJoin
) -> DataFrame:
    """Return the link counts of all regions, splitting them level by level until each fits a task or stops shrinking."""
    leaves, core_link_counts = [], []
    members = members.withColumn("parent_pairs", lit(float("inf")))
    while True:
        sizes = regions.compute_side_weights(
            members, F.max("parent_pairs").alias("before")
        )
        sizes = sizes.withColumns(
            {"total": expr("down + across"), "pairs": expr("double(down) * across")}
        )
        is_oversized = least("down", "across") > config.capacity
        oversized = broadcast_if_small(
            sizes.filter(
                is_oversized & (col("pairs") <= MAX_KEPT_SHARE * col("before"))
            )
        )
        if oversized.count() == 0:
            break
        assigned = checkpoint_bulk(
            _assign_members_to_cells(
                members.join(oversized, REGION_COLUMNS), items, config
            )
        )
        leaves.append(
            members.join(oversized, REGION_COLUMNS, "left_anti").select(*MEMBER_COLUMNS)
        )
        core_link_counts.append(
            _count_core_links(assigned.filter(col("home") >= config.n_pivots))
        )
        subregions = regions.subdivide(assigned, col("home"), col("visited"))
        members = subregions.selectExpr(*MEMBER_COLUMNS, "pairs AS parent_pairs")
    members = reduce(DataFrame.union, leaves, members.select(*MEMBER_COLUMNS))
    return reduce(
        DataFrame.union,
        core_link_counts,
        regions.join_regions(members, items, config.compare, config.capacity),
    )


def assign_voronoi_cells(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's nearest pivot and a mask of the cells that may contain a match, given its pivot distances.

    Ties are broken by hash to spread members across cells.
    """
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    tie_breakers = mix64(np.arange(distances.size)).reshape(distances.shape) | 1
    return (
        np.argmax(tie_breakers * (excess_distances == 0), axis=1),
        excess_distances <= 2 * radius + _ROUNDING_TOLERANCE,
    )


def assign_cells_and_cores(
    distances: np.ndarray, radius: float, may_be_core: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend ``assign_voronoi_cells`` with one core cell per pivot, whose members need no pairwise comparison."""
    home_cells, windows = assign_voronoi_cells(distances, radius)
    core_mask = may_be_core[:, None] & (distances <= radius / 2 - _ROUNDING_TOLERANCE)
    in_core = core_mask.any(axis=1)
    cores = core_mask.argmax(axis=1)
    near_core = distances <= 1.5 * radius + _ROUNDING_TOLERANCE
    near_core[in_core, cores[in_core]] = False
    return np.where(in_core, distances.shape[1] + cores, home_cells), np.hstack(
        [windows | in_core[:, None], near_core]
    )


def _assign_members_to_cells(
    members: DataFrame, items: DataFrame, config: MetricJoin
) -> DataFrame:
    """Assign ``home`` and ``visited`` cells to members of oversized regions by pivot distance, in task-sized slices."""
    n_slices = ceil(col("total") / (2 * config.capacity))
    passthrough_cols = [*MEMBER_COLUMNS, "pairs", "copies"]
    pivots = top_k_per_group(
        members, REGION_COLUMNS, [xxhash64("id", "path"), "id"], config.n_pivots
    )
    sliced = members.withColumns(
        {"rank_no": lit(0), "slice": pmod(xxhash64("id"), n_slices)}
    )
    sliced = sliced.unionByName(
        pivots.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    )
    # Comparison can be skipped only where every pair counts: in a self-join, among members in their first neighbourhood.
    sliced = sliced.join(items, "id").withColumn(
        "may_be_core", expr("side = 0 AND root = array_min(roots)")
    )

    def assign_cells(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ranks = group["rank_no"].to_numpy()
        rows = np.flatnonzero(ranks == 0)
        if len(rows):
            rows = rows[np.unique(group["id"].to_numpy()[rows], return_index=True)[1]]
            pivot_rows = np.resize(
                np.unique(ranks, return_index=True)[1][1:], config.n_pivots
            )
            distances = config.distances(group, rows, pivot_rows)
            home_cells, windows = assign_cells_and_cores(
                distances, config.radius, group["may_be_core"].to_numpy()[rows]
            )
            candidate_cells = pa.ListArray.from_arrays(
                lengths_to_offsets(windows.sum(axis=1)), np.nonzero(windows)[1]
            )
            output = group.select(passthrough_cols).take(rows)
            yield from output.append_column("home", [home_cells]).append_column(
                "visited", candidate_cells
            ).to_batches()

    schema = f"{sliced.select(passthrough_cols).schema.toDDL()}, home long, visited array<long>"
    return map_groups(
        sliced.drop("roots"), [*REGION_COLUMNS, "slice"], assign_cells, schema
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    core_keys = [*REGION_COLUMNS, "home"]
    totals = members.groupBy(*core_keys).agg(
        F.min("id").alias("neighbour"), F.sum("copies").alias("n_rows")
    )
    return broadcast_or_salted_join(members, totals, core_keys).selectExpr(
        "id", "neighbour", "n_rows - copies AS n_links"
    )
