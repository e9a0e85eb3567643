"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in eight dimensions (Jégou et al., 2008).

Each hash table projects a unit vector onto several random blocks of eight coordinates and quantises each block to its
nearest lattice point. Together these points identify the vector's cell. Multi-probe lookup also assigns the vector to
the neighbouring cells whose boundaries are closest to it.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

# The 240 shortest lattice vectors, which are the offsets from a Voronoi cell to the cells that share a facet with it.
ROOTS = np.array(
    [
        root
        for root in itertools.product((-1, 0, 1), repeat=8)
        if np.abs(root).sum() == 2
    ]
    + [root for root in itertools.product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Projections are scaled so that two vectors at the threshold differ with this standard deviation in each coordinate.
_DEVIATION_AT_THRESHOLD = 0.19

# Each additional block reduces collisions between unrelated vectors by roughly this factor, at equal recall.
_SELECTIVITY_PER_BLOCK = 32
_SIMULATED_PAIRS = 4000


def find_nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of its nearest D8 and D8 + 1/2 points (Conway and Sloane)."""
    d8_points = _find_nearest_d8_points(points)
    coset_points = _find_nearest_d8_points(points - 0.5) + 0.5
    is_d8_closer = np.square(points - d8_points).sum(axis=1) <= np.square(
        points - coset_points
    ).sum(axis=1)
    return np.where(is_d8_closer[:, None], d8_points, coset_points)


@dataclass(frozen=True)
class LatticeHash:
    """A seeded family of ``tables`` hash tables with ``blocks`` lattices each."""

    scale: float
    blocks: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def for_search(
        cls, n_vectors: int, cosine: float, recall: float, probes: int, seed: int
    ) -> "LatticeHash":
        """Build a hash with enough blocks for ``n_vectors`` and enough tables to reach ``recall`` at ``cosine``."""
        blocks = max(2, math.ceil(math.log(max(n_vectors, 1), _SELECTIVITY_PER_BLOCK)))
        one_table = cls(
            _DEVIATION_AT_THRESHOLD / math.sqrt(max(2 - 2 * cosine, 1e-6)),
            blocks,
            probes,
            1,
            seed,
        )
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_SIMULATED_PAIRS, 8 * blocks))
        perturbed = points + rng.normal(0, _DEVIATION_AT_THRESHOLD, points.shape)
        collided = (
            one_table._cells(points, 0)[:, :, None]
            == one_table._cells(perturbed, 0)[:, None]
        ).any(axis=(1, 2))
        miss_rate = 1 - collided.sum() / (_SIMULATED_PAIRS + 1)
        return cls(
            one_table.scale,
            blocks,
            probes,
            math.ceil(math.log(1 - recall, miss_rate)),
            seed,
        )

    @property
    def cells_per_vector(self) -> int:
        return self.tables * (self.probes + 1)

    def visited_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit ids of each unit vector's primary and probed cells across all tables."""
        cells = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], 8 * self.blocks)
            )
            cells.append(
                self._cells(
                    unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks),
                    table,
                )
            )
        return np.hstack(cells)

    def _cells(self, projected: np.ndarray, table: int) -> np.ndarray:
        # A cell id is linear in the cell's coordinates, so each neighbour's id differs from it by a fixed offset.
        coefficients = np.random.default_rng([self.seed, table]).integers(
            -(2**63), 2**63, (self.blocks, 8)
        )
        blocks = projected.reshape(-1, 8)
        points = find_nearest_e8_points(blocks)
        cell_ids = (2 * points).astype(np.int64).reshape(
            len(projected), -1
        ) @ coefficients.ravel()
        neighbour_offsets = (coefficients @ (2 * ROOTS).astype(np.int64).T).ravel()
        facet_distances = ((points - blocks) @ ROOTS.T).reshape(len(projected), -1)
        nearest_facets = np.argpartition(facet_distances, self.probes, axis=1)[
            :, : self.probes
        ]
        return np.column_stack(
            [cell_ids, cell_ids[:, None] + neighbour_offsets[nearest_facets]]
        ).view(np.uint64)


def _find_nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Round every coordinate; if a row's sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.where(
        errors[np.arange(len(odd_rows)), max_error_idx] >= 0, 1, -1
    )
    return rounded
