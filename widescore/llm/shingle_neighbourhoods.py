"""Group documents into candidate neighbourhoods that cover every pair above a Jaccard threshold.

This uses prefix filtering, with all shingles in the corpus ordered from rare to frequent. Every shingle that two
similar documents share comes at or after their first shared shingle, so at least ``threshold`` of each document lies
at or after it. A document therefore joins the neighbourhood of every shared shingle in that prefix. Shingles with the
same minimum document id, their *root*, form one neighbourhood, so a cluster of near duplicates needs only a few.
Boilerplate sorts last and only groups documents that contain little else.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widescore.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from widescore.llm.first_holders import pack_records, unpack_records
from widescore.llm.frames import (
    compute_bucket_count,
    checkpoint_bulk,
    sort_partitions_deterministically,
    map_groups,
    count_text_bytes,
)
from widescore.llm.regions import mark_exact_duplicates
from widescore.llm.texts import (
    Ragged,
    distinct,
    from_binary,
    hash_shingles,
    split_on_whitespace,
    slice_text_batch,
)
from widescore.operators.ordering import deduplicate_by_max

TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024

# Each batch slice emits a shingle once, keyed by its *holder*: the set of documents in the slice that contain it.
_POSTING_DTYPE = np.dtype(
    [("holder", "<i8"), ("first_id", "<i8"), ("n_documents", "<i4"), ("n_keys", "<i4")]
)

# Document metadata rows are shuffled together with the shingles so that the texts are parsed only once.
_DOCUMENT_SCHEMA = "id long, n_shingles long, fingerprint binary, holders array<long>"
_POSTINGS_SCHEMA = f"bucket long, keys binary, held_by binary, {_DOCUMENT_SCHEMA}"
_COUNTS_SCHEMA = f"holder long, commonness int, root long, n long, {_DOCUMENT_SCHEMA}"


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    return distinct(hash_shingles(split_on_whitespace(texts).hashed(), shingle_words))


def fingerprint_sets(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each set, or null for an empty set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(values) if len(values) else None
            for values in sets.lists()
        ],
        pa.binary(),
    )


def find_neighbourhoods(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, n_shingles, fingerprint, original, copies)`` metadata and neighbourhoods for ``(id, text)`` rows.

    Neighbourhoods are distinct ``(root, id, n_shingles)`` rows. Of identical shingle sets, only the original appears.
    """
    n_buckets = compute_bucket_count(
        texts.sparkSession, count_text_bytes(texts), TEXT_BYTES_PER_BUCKET
    )
    postings_schema, counts_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_POSTINGS_SCHEMA, _COUNTS_SCHEMA)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_text_batch(batch["text"]):
                shingle_sets = compute_shingle_sets(
                    batch["text"][row_slice], shingle_words
                )
                for columns in _emit_shingle_postings(
                    batch["id"][row_slice].to_numpy(), shingle_sets, n_buckets
                ):
                    yield from _pad_to_schema(pa.table(columns), postings_schema)

    def aggregate_bucket(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from _pad_to_schema(bucket.filter(bucket["id"].is_valid()), counts_schema)
        if blocks := bucket.select(["keys", "held_by"]).drop_null():
            yield from _pad_to_schema(_count_shared_shingles(blocks), counts_schema)

    postings = sort_partitions_deterministically(texts).mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    counts = checkpoint_bulk(
        map_groups(postings, ["bucket"], aggregate_bucket, _COUNTS_SCHEMA)
    )
    metadata = counts.where(col("id").isNotNull()).select(
        "id", "n_shingles", "fingerprint", "holders"
    )
    documents = mark_exact_duplicates(
        deduplicate_by_max(metadata, ["id"], ["n_shingles", "fingerprint"])
    )
    shared_counts = (
        counts.where(col("id").isNull())
        .groupBy("holder", "commonness", "root")
        .agg(F.sum("n").alias("n"))
    )
    suffix_size = F.sum("n").over(
        Window.partitionBy("id").orderBy(desc("commonness"), desc("root"))
    )
    neighbourhoods = (
        documents.where(col("id") == col("original"))
        .select("id", "n_shingles", explode("holders").alias("holder"))
        .join(shared_counts, "holder")
        .withColumn("rest", suffix_size)
        .where(
            col("rest") * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
    )
    return (
        documents.drop("holders"),
        neighbourhoods.select("root", "id", "n_shingles").distinct(),
    )


def _emit_shingle_postings(
    ids: np.ndarray, shingle_sets: Ragged, n_buckets: int
) -> Iterator[dict[str, object]]:
    """Yield the document metadata columns for a batch slice, then the columns of its posting blocks."""
    order = np.argsort(shingle_sets.values)
    hashes = shingle_sets.values[order]
    doc_indices = lengths_to_parent_indices(shingle_sets.lengths)[order]
    starts, doc_counts = find_runs(hashes)
    first_ids = np.minimum.reduceat(ids[doc_indices], starts)
    holders = np.where(
        doc_counts == 1,
        first_ids,
        np.add.reduceat(mix64(ids)[doc_indices], starts).view(np.int64),
    )
    holders_by_document = np.empty(len(hashes), np.int64)
    holders_by_document[order] = np.repeat(holders, doc_counts)
    memberships = distinct(Ragged(holders_by_document, shingle_sets.offsets))
    yield {
        "bucket": mix64(ids) % n_buckets,
        "id": ids,
        "n_shingles": shingle_sets.lengths,
        "fingerprint": fingerprint_sets(shingle_sets),
        "holders": pa.ListArray.from_arrays(memberships.offsets, memberships.values),
    }

    # The high 32 bits of a hash select the bucket and only the low 32 bits are shuffled. Collisions only inflate a
    # shingle's document frequency, which can cause false positives but never false negatives.
    hashes = hashes[starts]
    buckets = (hashes >> 32) * np.uint64(n_buckets) >> 32
    order = np.argsort(buckets << 32 | holders.view(np.uint64) & 0xFFFFFFFF)
    buckets = buckets[order]
    starts, n_keys = find_runs(buckets, holders[order])
    run_heads = order[starts]
    holder_records = np.rec.fromarrays(
        [holders[run_heads], first_ids[run_heads], doc_counts[run_heads], n_keys],
        _POSTING_DTYPE,
    )
    block_starts, block_lengths = find_runs(buckets)
    blocks = Ragged(
        np.asarray(holder_records), lengths_to_offsets(find_runs(buckets[starts])[1])
    )
    yield {
        "bucket": buckets[block_starts],
        "keys": Ragged(
            hashes[order].astype("<u4"), lengths_to_offsets(block_lengths)
        ).to_binary(),
        "held_by": pa.array(map(pack_records, blocks.lists()), pa.binary()),
    }


def _count_shared_shingles(blocks: pa.Table) -> pa.Table:
    """Count shared shingles by ``holder``, ``root`` and ``commonness`` (the bit length of the document frequency)."""
    holder_records = unpack_records(blocks["held_by"].to_pylist(), _POSTING_DTYPE)
    postings = from_binary(blocks["keys"], "<i4").values.astype(
        np.int64
    ) << 32 | lengths_to_parent_indices(holder_records["n_keys"])
    postings.sort()
    _, lengths = find_runs(postings >> 32)
    postings = postings[
        np.repeat(lengths > 1, lengths)
        | (holder_records["n_documents"] > 1)[postings & 0xFFFFFFFF]
    ]
    holder_records = holder_records.take(postings & 0xFFFFFFFF)
    starts, lengths = find_runs(postings >> 32)
    _, log_doc_freq = np.frexp(
        np.add.reduceat(holder_records["n_documents"], starts, dtype=np.int64)
    )
    roots = np.minimum.reduceat(holder_records["first_id"], starts)
    group_keys = {
        "holder": holder_records["holder"],
        "commonness": log_doc_freq.repeat(lengths),
        "root": roots.repeat(lengths),
    }
    counts = (
        pa.table(group_keys)
        .group_by(list(group_keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "n"})


def _pad_to_schema(table: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Convert a table to batches with a wider schema, filling missing columns with nulls."""
    columns = [
        table[field.name] if field.name in table.schema.names else pa.nulls(len(table))
        for field in schema
    ]
    return pa.table(columns, schema.names).cast(schema).to_batches()
