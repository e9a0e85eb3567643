"""Near-duplicate detection for embeddings: vectors sharing a lattice cell are compared by exact cosine similarity.

Angular distance is a metric, so dense neighbourhoods are first partitioned by ``pivots``, which establishes the
links within a tight cluster of duplicates without comparing every pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when, xxhash64

from widescore.llm import regions
from widescore.llm.arrays import mix64
from widescore.llm.first_holders import (
    RECORDS_PER_BUCKET,
    find_repeat_occurrences,
    make_occurrence_dtype,
)
from widescore.llm.frames import compute_bucket_count, sort_partitions_deterministically
from widescore.llm.lattice import LatticeHash
from widescore.llm.pivots import MetricJoin, join_recursively
from widescore.llm.texts import from_binary
from widescore.operators.ordering import deduplicate_by_max
from widescore.runtime import checkpoint, repartition_if_single_file

_PROBE_DTYPE = make_occurrence_dtype()
_VECTORS_PER_BATCH = 2048


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    recall: float = 0.99,
    n_probes: int = 7,
    tile_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``(id_col, n_links, component_id, kept)`` for each vector.

    Two vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``. There are no false positives, identical vectors are always linked, and a pair exactly at the
    threshold is found with probability ``recall``. ``component_id`` is the smallest id in the vector's connected
    component, and ``kept`` flags the vector with that id.

    Vectors that are null, empty or zero, contain non-finite values or have a null label are never linked;
    ``label_col=None`` compares all vectors. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must lie in (0, 1] and recall in (0, 1)")
    unit_vectors = _build_unit_vectors(embeddings, id_col, vector_col, label_col)
    duplicate_info = regions.mark_exact_duplicates(
        deduplicate_by_max(
            unit_vectors.select("id", "fingerprint"), ["id"], ["fingerprint"]
        )
    )
    representatives = duplicate_info.filter(col("id") == col("original")).select(
        "id", "fingerprint", "copies"
    )
    n_vectors, max_scope_size = (
        unit_vectors.groupBy("scope")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    hash_family = LatticeHash.for_search(
        max_scope_size or 0, min_cosine, recall, n_probes, seed
    )
    neighbourhoods = _find_neighbourhoods(
        unit_vectors.filter(col("fingerprint").isNotNull()), hash_family, n_vectors or 0
    )
    members = regions.build_root_regions(
        neighbourhoods.join(representatives, "id", "left_semi").withColumn(
            "weight", lit(1)
        )
    )
    items = (
        regions.group_roots_by_id(members)
        .join(representatives, "id")
        .join(unit_vectors, ["id", "fingerprint"])
        .drop("fingerprint")
    )
    clusters = regions.assign_duplicate_clusters(
        duplicate_info,
        join_recursively(members, items, _build_metric_join(min_cosine, tile_size)),
    )
    is_canonical = col("id") == col("component_id")
    return clusters.select(
        col("id").alias(id_col), "n_links", "component_id", is_canonical.alias("kept")
    )


def _build_unit_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """L2-normalise the embeddings and return ``(id, scope, unit, fingerprint)``.

    Vectors in the same scope are comparable. Invalid vectors have a null fingerprint.
    """
    label = lit(0) if label_col is None else col(label_col)
    vector = when(label.isNotNull(), col(vector_col).cast("array<double>"))
    vectors = embeddings.select(
        col(id_col).cast("long").alias("id"),
        xxhash64(label, size(vector)).alias("scope"),
        vector.alias("vector"),
    )

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().fill_null(0).to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                yield _normalise_batch(
                    dim_batch,
                    dim_batch["vector"]
                    .flatten()
                    .to_numpy(False)
                    .reshape(len(dim_batch), dim),
                )

    schema = "id long, scope long, unit binary, fingerprint binary"
    return checkpoint(
        repartition_if_single_file(vectors.filter(col("id").isNotNull())).mapInArrow(
            normalise, schema
        )
    )


def _normalise_batch(batch: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
    max_abs = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    is_invalid = ~(np.isfinite(max_abs) & (max_abs > 0)).ravel()
    with np.errstate(invalid="ignore", divide="ignore"):
        # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
        scaled = vectors / max_abs
        unit_vectors = [
            vector.tobytes()
            for vector in scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ]
    digests = list(
        map(
            xxhash.xxh3_128_digest,
            unit_vectors,
            batch["scope"].to_numpy().view(np.uint64).tolist(),
        )
    )
    binary_columns = [
        pa.array(values, pa.binary(), mask=is_invalid)
        for values in (unit_vectors, digests)
    ]
    return pa.record_batch(
        [batch["id"], batch["scope"], *binary_columns],
        ["id", "scope", "unit", "fingerprint"],
    )


def _find_neighbourhoods(
    unit_vectors: DataFrame, hash_family: LatticeHash, n_vectors: int
) -> DataFrame:
    """Return distinct ``(root, id)`` pairs for vectors sharing a cell, where ``root`` is the cell's smallest id."""

    def generate_probes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lengths = from_binary(batch["unit"]).lengths
        for dim_batch in (
            batch.filter(lengths == length) for length in np.unique(lengths)
        ):
            for chunk in (
                dim_batch.slice(start, _VECTORS_PER_BATCH)
                for start in range(0, len(dim_batch), _VECTORS_PER_BATCH)
            ):
                records = np.zeros(
                    (len(chunk), hash_family.cells_per_vector), _PROBE_DTYPE
                )
                scopes = chunk["scope"].to_numpy().view(np.uint64)
                records["key"] = mix64(
                    hash_family.visited_cells(_decode_matrix(chunk["unit"]))
                    ^ scopes[:, None]
                )
                records["id"] = chunk["id"].to_numpy()[:, None]
                yield records.ravel()

    def build_memberships(repeats: np.ndarray) -> pa.RecordBatch:
        pairs = pa.table(
            {
                "root": np.tile(repeats["source"], 2),
                "id": np.concatenate([repeats["id"], repeats["source"]]),
            }
        )
        return (
            pairs.group_by(["root", "id"], use_threads=False)
            .aggregate([])
            .combine_chunks()
            .to_batches()[0]
        )

    n_buckets = compute_bucket_count(
        unit_vectors.sparkSession,
        n_vectors * hash_family.cells_per_vector,
        RECORDS_PER_BUCKET,
    )
    memberships = find_repeat_occurrences(
        sort_partitions_deterministically(unit_vectors),
        generate_probes,
        _PROBE_DTYPE,
        n_buckets,
        build_memberships,
        "root long, id long",
    )
    return memberships.distinct()


def _build_metric_join(min_cosine: float, tile_size: int) -> MetricJoin:
    def compute_angles(
        items: pa.Table, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return np.arccos(_compute_cosine_similarities(items, rows, columns).clip(-1, 1))

    def is_similar(
        items: pa.Table, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return _compute_cosine_similarities(items, rows, columns) >= min_cosine

    return MetricJoin(compute_angles, is_similar, math.acos(min_cosine), tile_size)


def _compute_cosine_similarities(
    items: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the pairwise cosine similarities of two lists of items. Vectors in different scopes get -1."""
    similarities = np.full((len(rows), len(columns)), -1.0)
    scopes = items["scope"].to_numpy()
    unit_vectors = items["unit"]
    for scope in np.intersect1d(scopes[rows], scopes[columns]):
        row_mask = scopes[rows] == scope
        column_mask = scopes[columns] == scope
        similarities[np.ix_(row_mask, column_mask)] = (
            _decode_matrix(unit_vectors.take(rows[row_mask]))
            @ _decode_matrix(unit_vectors.take(columns[column_mask])).T
        )
    return similarities


def _decode_matrix(unit_vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(unit_vectors, np.float64).values.reshape(len(unit_vectors), -1)
