"""An exact n-gram Jaccard self-join in metric space.

Jaccard distance is a metric, so ``pivots`` can partition the documents into Voronoi regions and replicate those near a
boundary into triangle-inequality windows. Spark splits regions until they fit in a single task. Each task then splits
them further in memory and compares the remaining pairs exactly.

Unrelated texts are all at distance 1 from every pivot and would fall into every window, so the recursion starts
from the lossless neighbourhoods of ``shingle_neighbourhoods`` instead of from the whole corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, size

from widescore.llm import regions
from widescore.llm.arrays import mix64
from widescore.llm.frames import (
    broadcast_if_light,
    checkpoint_bulk,
    select_texts_with_id,
    get_unused_column_name,
)
from widescore.llm.pivots import (
    MAX_KEPT_SHARE,
    MetricJoin,
    join_recursively,
    assign_voronoi_cells,
)
from widescore.llm.regions import intersection_sizes
from widescore.llm.shingle_neighbourhoods import (
    find_neighbourhoods,
    fingerprint_sets,
    compute_shingle_sets,
)
from widescore.llm.texts import from_binary, slice_text_batch
from widescore.runtime import broadcast_if_small


@dataclass(frozen=True)
class JaccardParams:
    """Parameters for the Jaccard self-join.

    ``shingle_words`` and ``threshold`` define a match; the other fields only affect performance, never the result.
    A task processes a region of up to ``task_shingles`` shingles or ``task_documents`` documents, and stops
    partitioning it at ``leaf_pairs`` pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    pivots: int = 4
    task_shingles: int = 1_000_000
    task_documents: int = 1000
    leaf_pairs: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.pivots < 2:
            raise ValueError(
                "A join needs a threshold in (0, 1], shingles of one word or more, and two pivots or more"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_by_jaccard(
    documents: DataFrame,
    params: JaccardParams = JaccardParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return one ``(id_col, n_shingles, component_id, n_links)`` row per document.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each document is represented by its set of word shingles,
    compared as 64-bit hashes; a document with fewer words than a shingle gets a single shorter shingle. Two documents
    match if their Jaccard similarity reaches the threshold. ``n_links`` counts a document's matches, including exact
    duplicates, and ``component_id`` is the smallest id in its connected component.

    Null or blank texts never match. Rows with a null id are dropped, rows that share an id count as one document
    with the largest of their shingle sets, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts_with_id(documents, id_col, text_col)
    doc_stats, neighbourhoods = find_neighbourhoods(
        texts, params.shingle_words, params.ratio
    )
    weight = greatest("n_shingles", lit(params.task_shingles // params.task_documents))
    members = regions.build_root_regions(
        neighbourhoods.select("root", "id", weight.alias("weight"))
    )
    candidates = regions.group_roots_by_id(members).join(
        doc_stats.select("id", "copies", "fingerprint"), "id"
    )
    items = _with_shingle_sets(
        texts.join(broadcast_if_light(candidates, size("roots") + 4), "id"),
        params.shingle_words,
    )
    clusters = regions.assign_duplicate_clusters(
        doc_stats, join_recursively(members, items, _build_metric_join(params))
    )
    return clusters.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    params: JaccardParams = JaccardParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    clusters = cluster_by_jaccard(
        select_texts_with_id(documents, id_col, text_col), params, "id"
    )
    dup_col = get_unused_column_name(documents, "copy_id")
    duplicates = broadcast_if_small(
        clusters.filter(F.col("id") != F.col("component_id")).select(
            F.col("id").alias(dup_col)
        )
    )
    return documents.join(duplicates, F.col(id_col) == F.col(dup_col), "left_anti")


def join_in_memory(
    sets: Sequence[np.ndarray],
    rows: np.ndarray,
    columns: np.ndarray,
    params: JaccardParams,
) -> np.ndarray:
    """Return a boolean match matrix for the sets indexed by ``rows`` and ``columns``.

    If the two index arrays are equal, each matching pair is marked in at least one direction.
    """
    ratio = params.ratio
    n_pairs = len(rows) * len(columns)
    if n_pairs > params.leaf_pairs:
        members = np.union1d(rows, columns)
        pivots = members[np.argsort(mix64(members + n_pairs))[: params.pivots]]
        cells, windows = assign_voronoi_cells(
            _compute_jaccard_distances(sets, members, pivots), float(1 - ratio)
        )
        row_idx = np.searchsorted(members, rows)
        col_idx = np.searchsorted(members, columns)
        partitions = {
            (left_cell, right_cell): (
                np.flatnonzero(
                    (cells[row_idx] == left_cell) & windows[row_idx, right_cell]
                ),
                np.flatnonzero(
                    (cells[col_idx] == right_cell) & windows[col_idx, left_cell]
                ),
            )
            for left_cell, right_cell in np.ndindex(len(pivots), len(pivots))
        }
        if (
            sum(len(left) * len(right) for left, right in partitions.values())
            <= MAX_KEPT_SHARE * n_pairs
        ):
            matches = np.zeros((len(rows), len(columns)), bool)
            is_symmetric = np.array_equal(rows, columns)
            for (left_cell, right_cell), (left, right) in partitions.items():
                if (
                    len(left)
                    and len(right)
                    and not (is_symmetric and left_cell > right_cell)
                ):
                    matches[np.ix_(left, right)] = join_in_memory(
                        sets, rows[left], columns[right], params
                    )
            return matches
    intersection, union = _compute_intersection_and_union_sizes(sets, rows, columns)
    return intersection * ratio.denominator >= union * ratio.numerator


def _build_metric_join(params: JaccardParams) -> MetricJoin:
    def compute_distances(
        items: pa.Table, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return _compute_jaccard_distances(_decode_shingle_sets(items), rows, columns)

    def find_matches(
        items: pa.Table, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return join_in_memory(_decode_shingle_sets(items), rows, columns, params)

    return MetricJoin(
        compute_distances,
        find_matches,
        float(1 - params.ratio),
        params.task_shingles,
        params.pivots,
    )


def _with_shingle_sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in slice_text_batch(batch["text"])
        ):
            sets = compute_shingle_sets(rows["text"], shingle_words)
            items = rows.select(["id", "copies", "roots"]).append_column(
                "shingles", sets.to_binary()
            )
            yield items.filter(pc.equal(fingerprint_sets(sets), rows["fingerprint"]))

    return checkpoint_bulk(
        candidates.mapInArrow(
            add_shingles, "id long, copies long, roots array<long>, shingles binary"
        )
    )


def _decode_shingle_sets(items: pa.Table) -> list[np.ndarray]:
    return from_binary(items["shingles"], np.uint64).lists()


def _compute_intersection_and_union_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_shared = intersection_sizes(sets, rows, columns)
    return (
        n_shared,
        np.add.outer(
            [len(sets[row]) for row in rows], [len(sets[col]) for col in columns]
        )
        - n_shared,
    )


def _compute_jaccard_distances(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return 1 - np.divide(*_compute_intersection_and_union_sizes(sets, rows, columns))
