"""Store token ids on disk as one zstandard frame per document, compressed with a shared dictionary.

A store is a directory containing:

- ``frames/``: files of concatenated frames, sorted by document id within and across files. Each frame holds one
  document's token ids as little-endian unsigned integers.
- ``index/``: Parquet with each document's file, byte offset and size, for random access.
- ``manifest/``: Parquet with the dictionary, its SHA-256 hash, the token id dtype and the token count per shard. It is
  written last, so a store without a manifest is incomplete.

Each task attempt writes its own files, and only files referenced by the committed index belong to the store.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.types import StructType

from widescore.llm.arrays import lengths_to_offsets, find_runs, slice_by_weight
from widescore.llm.frames import get_shuffle_partitions
from widescore.llm.texts import Ragged, from_binary
from widescore.llm.vocabularies import id_type
from widescore.runtime import bulk_step
from widescore.sources import files

_INDEX_SCHEMA = "id long, shard int, file string, offset long, n_bytes long, start_in_shard long, n_tokens long"
_MANIFEST_SCHEMA = "dictionary binary, dictionary_sha256 string, id_type string, shard_tokens array<long>"

# A dictionary only helps at the start of a frame, so train it on each document's leading token ids.
_SAMPLE_IDS = 2048
_TOKENS_PER_BATCH = 2_000_000


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary_size: int,
    id_col: str = "doc_id",
    tokens_col: str = "token_ids",
    n_shards: int | None = None,
    sample_documents: int = 2000,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
) -> None:
    """Write each row's token ids to a new store. ``path`` must not already contain a store.

    The dictionary is trained on at most ``sample_documents`` documents sampled by id hash, and is left empty if the
    sample is too small. Null lists are stored as empty lists, null document ids sort first, duplicate rows are kept,
    other columns are ignored, and empty input produces an empty store. An out-of-vocabulary token id raises an error.
    Token ids are compressed before the shuffle.
    """
    spark = documents.sparkSession
    dtype = id_type(vocabulary_size)
    df = documents.select(
        col(id_col).cast("long").alias("id"), col(tokens_col).alias("tokens")
    )
    n_shards = n_shards or get_shuffle_partitions(spark)
    percentiles = [shard / n_shards for shard in range(1, n_shards + 1)]
    n_rows, last_ids = df.agg(
        F.count("*"), percentile_approx("id", percentiles, max(10_000, 10 * n_shards))
    ).first()
    dictionary = _train_dictionary(
        df, n_rows, dtype, sample_documents, dictionary_bytes, level
    )
    shard_bounds = np.array((last_ids or [])[:-1], np.int64)

    @arrow_udf("n_tokens long, frame binary")
    def compress(token_lists: pa.Array) -> pa.Array:
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        ids = token_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
            raise ValueError(f"Token ids must lie between 0 and {vocabulary_size - 1}")
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        frames = pa.array(
            map(
                compressor.compress,
                Ragged(ids.astype(dtype), lengths_to_offsets(lengths)).lists(),
            ),
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [lengths.astype(np.int64), frames], ["n_tokens", "frame"]
        )

    @arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_bounds, ids.fill_null(-(2**63)).to_numpy()),
            pa.int32(),
        )

    frames_uri = _resolve_frames_uri(spark, path)
    compressed = df.select(
        "id", assign_shard("id").alias("shard"), compress("tokens").alias("packed")
    )
    sorted_frames = (
        compressed.select("shard", "id", "packed.*")
        .repartition("shard")
        .sortWithinPartitions("shard", "id", "frame")
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    index = sorted_frames.mapInArrow(
        lambda batches: _write_frames(batches, frames_uri), _INDEX_SCHEMA
    )
    with bulk_step(spark):
        index.withColumn("dictionary_sha256", lit(digest)).write.parquet(
            f"{path}/index"
        )
    totals = dict(
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    shard_tokens = [totals.get(shard, 0) for shard in range(n_shards)]
    manifest = pa.table(
        [[dictionary], [digest], [dtype.str], [shard_tokens]],
        StructType.fromDDL(_MANIFEST_SCHEMA).names,
    )
    spark.createDataFrame(manifest, _MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession,
    path: str,
    ids: DataFrame | None = None,
    id_col: str = "doc_id",
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``(id_col, start, n_tokens, token_ids)`` for all documents, or those in the one-column DataFrame ``ids``.

    ``start`` is the document's global token offset. Only the requested documents' frames are read. The read fails
    if the dictionary does not match its recorded hash or a frame does not match its checksum. ``as_bytes`` returns the
    token ids as one binary value of little-endian unsigned 32-bit integers, the format data loaders expect.
    """
    dictionary, digest, dtype, shard_tokens = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").first()
    )
    dictionary, shard_starts, frames_uri = (
        bytes(dictionary),
        lengths_to_offsets(shard_tokens),
        _resolve_frames_uri(spark, path),
    )
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"The dictionary of {path} does not match its hash")
    index = spark.read.schema(f"{_INDEX_SCHEMA}, dictionary_sha256 string").parquet(
        f"{path}/index"
    )
    if ids is not None:
        index = index.join(ids.toDF("id"), "id", "left_semi")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, frames_dir = FileSystem.from_uri(frames_uri)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_weight(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            )
        ):
            if rows["dictionary_sha256"].unique().to_pylist() != [digest]:
                raise ValueError(
                    f"The index of {path} was written with another dictionary"
                )
            decompressed = [
                decompressor.decompress(frame)
                for frame in _read_frames(rows, file_system, frames_dir)
            ]
            tokens = from_binary(pa.array(decompressed, pa.large_binary()), dtype)
            starts = (
                shard_starts[rows["shard"].to_numpy()]
                + rows["start_in_shard"].to_numpy()
            )
            tokens = tokens._replace(values=tokens.values.astype("<i4"))
            token_ids = (
                tokens.to_binary()
                if as_bytes
                else pa.ListArray.from_arrays(tokens.offsets, tokens.values)
            )
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "start": starts,
                    "n_tokens": tokens.lengths,
                    "token_ids": token_ids,
                }
            )

    # The index is much smaller than the frames, so set the partition count explicitly to preserve parallelism.
    sorted_index = index.repartition(len(shard_tokens), "shard").sortWithinPartitions(
        "shard", "offset"
    )
    schema = f"id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return sorted_index.mapInArrow(read_partition, schema).withColumnRenamed(
        "id", id_col
    )


def _train_dictionary(
    df: DataFrame,
    n_rows: int,
    dtype: np.dtype,
    max_samples: int,
    dictionary_bytes: int,
    level: int,
) -> bytes:
    candidates = df.filter(pmod(xxhash64("id"), max(n_rows, 1)) < max_samples)
    sample = (
        candidates.select("id", F.slice("tokens", 1, _SAMPLE_IDS).alias("head"))
        .orderBy("id")
        .limit(max_samples)
    )
    prefixes = [
        np.asarray(prefix.values.drop_null(), dtype).tobytes()
        for prefix in sample.toArrow()["head"].drop_null()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, prefixes, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _resolve_frames_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the frames directory, so that tasks resolve it the same way as Spark."""
    file_system, frames_dir = files.resolve_hadoop_path(spark, f"{path}/frames")
    return file_system.makeQualified(frames_dir).toUri().toASCIIString()


def _write_frames(
    batches: Iterator[pa.RecordBatch], frames_uri: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted frames into one file per shard and yield their index rows."""
    file_system, frames_dir = FileSystem.from_uri(frames_uri)
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["shard"].to_numpy()), strict=True)
    )
    for shard, shard_batches in groupby(
        slices, key=lambda rows: rows["shard"][0].as_py()
    ):
        file_name = f"{shard:06d}-{uuid.uuid4().hex}.zst"
        token_offset = 0
        file_system.create_dir(frames_dir)
        with file_system.open_output_stream(
            f"{frames_dir}/{file_name}", compression=None
        ) as stream:
            for rows in shard_batches:
                frames, starts = from_binary(
                    rows["frame"]
                ), token_offset + lengths_to_offsets(rows["n_tokens"].to_numpy())
                location = {
                    "file": pa.repeat(file_name, len(rows)),
                    "offset": stream.tell() + frames.offsets[:-1],
                }
                extent = {
                    "n_bytes": frames.lengths,
                    "start_in_shard": starts[:-1],
                    "n_tokens": rows["n_tokens"],
                }
                stream.write(frames.values)
                token_offset = starts[-1]
                yield pa.record_batch(
                    {"id": rows["id"], "shard": rows["shard"], **location, **extent}
                )


def _read_frames(
    rows: pa.RecordBatch, file_system: FileSystem, frames_dir: str
) -> Iterator[np.ndarray]:
    """Yield the frames for sorted index rows, coalescing adjacent frames in a file into a single read."""
    offsets = rows["offset"].to_numpy()
    sizes = rows["n_bytes"].to_numpy()
    for first, count in zip(
        *find_runs(rows["shard"].to_numpy(), offsets - lengths_to_offsets(sizes)[:-1]),
        strict=True,
    ):
        bounds = lengths_to_offsets(sizes[first : first + count])
        with file_system.open_input_file(
            f"{frames_dir}/{rows['file'][first].as_py()}"
        ) as file:
            yield from Ragged(
                np.frombuffer(file.read_at(bounds[-1], offsets[first]), np.uint8),
                bounds,
            ).lists()
