"""Resolve every occurrence of a hashed key to that key's first occurrence.

Each document has many occurrences, so they are shuffled as packed binary blocks instead of rows. A batch sends only
its local first occurrence of a key to that key's bucket. The rest go to the batch's home bucket and are resolved
there, so even a hot key found in a third of the corpus adds at most one record per batch to the key's bucket.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from widescore.llm.arrays import mix64, find_runs
from widescore.llm.frames import map_groups

RECORDS_PER_BUCKET = 500_000

_BLOCK_SCHEMA = "bucket long, payload binary"


def make_occurrence_dtype(*extra_fields: tuple[str, str]) -> np.dtype:
    """Build the dtype for ``key`` occurring at ``pos`` in row ``id``, with its earliest source and any extra fields."""
    base_fields = [
        ("key", "<u8"),
        ("id", "<i8"),
        ("pos", "<i4"),
        ("source", "<i8"),
        ("source_pos", "<i4"),
        ("home", "<i4"),
    ]
    return np.dtype([*base_fields, *extra_fields])


def pack_records(records: np.ndarray) -> bytes:
    """Serialise records as byte planes (all first bytes, then all second bytes, etc.) to improve compression."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()


def unpack_records(payloads: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialise one or more packed blocks into a record array, preserving order."""
    planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    return np.concatenate([block.T.ravel() for block in planes]).view(dtype)


def find_repeat_occurrences(
    table: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    dtype: np.dtype,
    n_buckets: int,
    build_output: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Find all but the first occurrence of each key, ordered by ``(id, pos)``, and convert them to rows.

    ``extract_occurrences`` yields record arrays with ``key``, ``id`` and ``pos`` for each batch of ``table``, whose
    row order must be deterministic. ``build_output`` receives the repeats with ``source`` and ``source_pos``
    populated; repeats from one array arrive in the same call. If the records have a ``uses`` field, it then holds the
    sum over all records with that key.
    """

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in (
            records
            for batch in batches
            for records in extract_occurrences(batch)
            if len(records)
        ):
            home_bucket = mix64(records["id"][:1])[0] % n_buckets
            records["source"], records["source_pos"], records["home"] = (
                records["id"],
                records["pos"],
                home_bucket,
            )
            is_repeat = _propagate_first_source(records, np.add)
            if has_use_counts:
                _deduplicate_use_counts(records, is_repeat)
            yield _pack_blocks(
                records, np.where(is_repeat, home_bucket, records["key"] % n_buckets)
            )

    def resolve_key_bucket(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        records = unpack_records(bucket["payload"].to_pylist(), dtype)
        is_repeat = _propagate_first_source(records, np.add)
        # Also forward the global first occurrence, so the repeats in its home bucket receive the total count.
        forwarded = records.compress(
            is_repeat | (records["uses"] > 1) if has_use_counts else is_repeat
        )
        yield _pack_blocks(forwarded, forwarded["home"])

    def resolve_home_bucket(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        records = unpack_records(bucket["payload"].to_pylist(), dtype)
        yield build_output(
            records.compress(_propagate_first_source(records, np.maximum))
        )

    has_use_counts = "uses" in dtype.names
    resolved_blocks = map_groups(
        table.mapInArrow(partition_occurrences, _BLOCK_SCHEMA),
        ["bucket"],
        resolve_key_bucket,
        _BLOCK_SCHEMA,
    )
    return map_groups(resolved_blocks, ["bucket"], resolve_home_bucket, schema)


def _propagate_first_source(records: np.ndarray, agg_func: np.ufunc) -> np.ndarray:
    """Set each record to its key's earliest source and aggregated ``uses`` in place, and return a mask of repeats."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    dup_indices = order[np.repeat(lengths > 1, lengths)]
    starts, lengths = find_runs(keys[dup_indices])
    sources = records["source"][dup_indices]
    first_sources = np.repeat(np.minimum.reduceat(sources, starts), lengths)
    positions = np.where(
        sources == first_sources,
        records["source_pos"][dup_indices],
        np.iinfo(np.int32).max,
    )
    records["source"][dup_indices] = first_sources
    records["source_pos"][dup_indices] = np.repeat(
        np.minimum.reduceat(positions, starts), lengths
    )
    if "uses" in records.dtype.names:
        records["uses"][dup_indices] = np.repeat(
            agg_func.reduceat(records["uses"][dup_indices], starts), lengths
        )
    return (records["source"] != records["id"]) | (
        records["source_pos"] != records["pos"]
    )


def _deduplicate_use_counts(records: np.ndarray, is_repeat: np.ndarray) -> None:
    """Zero ``uses`` on all but one first occurrence per key; duplicate rows can produce several first occurrences."""
    first_indices = np.flatnonzero(~is_repeat)
    keep_mask = np.zeros(len(records), bool)
    keep_mask[
        first_indices[np.unique(records["key"][first_indices], return_index=True)[1]]
    ] = True
    records["uses"] *= keep_mask


def _pack_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    sort_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(records)))
    records, buckets = records.take(sort_keys & 0xFFFFFFFF), sort_keys >> 32
    starts, lengths = find_runs(buckets)
    payloads = [
        pack_records(records[start : start + length])
        for start, length in zip(starts, lengths, strict=True)
    ]
    return pa.record_batch(
        {"bucket": buckets[starts], "payload": pa.array(payloads, pa.binary())}
    )
