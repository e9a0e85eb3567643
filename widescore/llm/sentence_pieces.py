"""SentencePiece encoding via a lookup table of distinct words, and decoding.

If no piece spans a word boundary, a text's token ids are the concatenated ids of its marker-prefixed words. Each block
of texts is dictionary-encoded into its distinct words and a *layout* of their positions. The words are
hash-partitioned, so that every distinct word in the corpus is tokenised once, by one task; the ids are then shuffled
back to their block and joined by position. A word takes one entry per block, regardless of its frequency.
"""

import pickle
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from widescore.llm.arrays import lengths_to_offsets, find_runs, slice_by_weight
from widescore.llm.first_holders import pack_records, unpack_records
from widescore.llm.frames import (
    sort_partitions_deterministically,
    map_groups,
    get_shuffle_partitions,
)
from widescore.llm.texts import Ragged, from_binary, hash_spans, slice_text_batch
from widescore.llm.vocabularies import Chunks, gather_sequences, id_type

MARKER = "▁"

BLOCK_BYTES = 16 * 1024 * 1024
_WORDS_PER_BATCH = 250_000
_WORD_CACHE_SIZE = 500_000

# A payload's entries are a block's words in one bucket, later replaced by their ids. It also holds part of the layout.
_PAYLOAD_SCHEMA = "block long, bucket int, layout binary, entries binary"

# Words are delimited by a byte that never occurs in UTF-8.
_SEPARATOR = b"\xff"

# Zstandard levels: sorted entries benefit from match finding, while a layout benefits only from entropy coding.
_ENTRY_LEVEL, _LAYOUT_LEVEL = 6, 1


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Return ``(id_col, token_ids)`` for every row, matching SentencePiece's ``encode`` without BOS or EOS ids.

    ``decode`` adds the text ``decoded`` from those ids, avoiding the second Python worker that ``decode_pieces`` needs.

    Null and empty texts yield empty lists. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input yields no rows. Raises ``ValueError`` if the model's pieces or normalisation span word boundaries.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    _require_independent_words(processor)
    word_end_id = id_type(len(processor) + 1).type(len(processor))
    n_buckets = get_shuffle_partitions(documents.sparkSession)

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["text"], BLOCK_BYTES)
        )
        for block_id, rows in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield _split_block(block_id, rows, n_buckets)
            pa.default_memory_pool().release_unused()

    def encode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SentencePieceProcessor(model_proto=model).encode

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: bytes) -> bytes:
            return np.array(
                [*encode(word.decode()), word_end_id], word_end_id.dtype
            ).tobytes()

        for batch in batches:
            word_lists = (
                zstandard.decompress(words.as_py()).split(_SEPARATOR)
                for words in batch["entries"]
            )
            encoded = [
                zstandard.compress(b"".join(map(encode_word, words)), _ENTRY_LEVEL)
                for words in word_lists
            ]
            yield batch.drop_columns("entries").append_column(
                "entries", pa.array(encoded, pa.binary())
            )

    def reassemble(block: pa.Table) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model)
        for doc_ids, ids in _reassemble_block(block.sort_by("bucket"), word_end_id):
            id_lists = pa.ListArray.from_arrays(
                ids.offsets, ids.values.astype(np.int32)
            )
            rows = pa.record_batch(
                {"id": pa.array(doc_ids, pa.int64()), "token_ids": id_lists}
            )
            yield (
                rows.append_column("decoded", _decode_batch(decoder, id_lists))
                if decode
                else rows
            )

    texts = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).cast("string").alias("text")
    )
    # The payloads are compressed, so their size must not determine the number of tasks.
    payloads = (
        sort_partitions_deterministically(texts)
        .mapInArrow(build_payloads, _PAYLOAD_SCHEMA)
        .repartition(n_buckets, "bucket")
    )
    schema = "id long, token_ids array<int>" + (", decoded string" if decode else "")
    return map_groups(
        payloads.mapInArrow(encode_payloads, _PAYLOAD_SCHEMA),
        ["block"],
        reassemble,
        schema,
    ).withColumnRenamed("id", id_col)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode each list of token ids with SentencePiece's ``decode``. A null list yields null."""
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for id_lists in batches:
            yield _decode_batch(processor, id_lists)

    return decode(ids)


def _require_independent_words(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(len(processor))))
    marks_word_starts = processor.normalize("a b") == f"{MARKER}a{MARKER}b"
    if not marks_word_starts or any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError(
            "This model does not segment words independently of each other"
        )


def _split_space_prefixed_words(texts: pa.Array) -> Chunks:
    """Split texts into words that each include all their leading spaces. A space is prepended to the first word."""
    prefixed = from_binary(pc.binary_join_element_wise("", texts.fill_null(""), " "))
    data = prefixed.values
    is_space = data == ord(" ")
    after_marker = np.zeros(len(data), bool)
    first, second, third = MARKER.encode()
    after_marker[3:] = (
        (data[:-3] == first) & (data[1:-2] == second) & (data[2:-1] == third)
    )
    after_marker[1:] |= is_space[:-1]
    is_word_start = is_space & ~after_marker
    # On its own, a trailing space would be indistinguishable from an empty text.
    is_word_start[prefixed.offsets[1:] - 1] = False
    return Chunks.cut(prefixed, is_word_start)


def _split_block(block_id: int, rows: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Split a block into one payload per non-empty hash bucket.

    Words are ranked by descending log-scale frequency and then alphabetically, and positions are grouped by the bit
    length of their rank. Both help the payloads compress close to their entropy.
    """
    chunks = _split_space_prefixed_words(rows["text"])
    log_frequencies = np.frexp(np.bincount(chunks.positions.values))[1]
    order = pc.sort_indices(chunks.distinct).to_numpy()
    order = order[np.argsort(-log_frequencies[order], kind="stable")]
    words = from_binary(chunks.distinct)
    buckets = (
        hash_spans(words.values, words.offsets[:-1], words.offsets[1:]) % n_buckets
    ).astype(np.int32)[order]

    ranks = np.argsort(order).astype(np.int32)[chunks.positions.values]
    bit_widths = np.frexp(ranks.astype(np.float32))[1].astype(np.uint8)
    arrays = (
        chunks.positions.lengths,
        buckets,
        bit_widths,
        ranks[np.argsort(bit_widths, kind="stable")],
    )
    frames = [
        (zstandard.compress(pack_records(array), _LAYOUT_LEVEL), array.dtype)
        for array in arrays
    ]
    layout = np.frombuffer(pickle.dumps((rows["id"].to_pylist(), frames)), np.uint8)

    bucket_order = np.argsort(buckets, kind="stable")
    starts, lengths = find_runs(buckets[bucket_order])
    # SentencePiece marks the start of its input itself, so strip each word's first space before the shuffle.
    stripped = pc.binary_slice(
        chunks.distinct.take(order[bucket_order]).cast(pa.binary()),
        1,
        len(words.values),
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), stripped), _SEPARATOR
    )
    return pa.record_batch(
        {
            "block": np.full(len(starts), block_id),
            "bucket": buckets[bucket_order[starts]],
            "layout": [part.tobytes() for part in np.array_split(layout, len(starts))],
            "entries": [
                zstandard.compress(entries.as_py(), _ENTRY_LEVEL) for entries in joined
            ],
        }
    )


def _reassemble_block(
    payloads: pa.Table, word_end_id: np.integer
) -> Iterator[tuple[list, Ragged]]:
    """Yield batches of document ids and their token ids from a block's encoded payloads, given in bucket order."""
    doc_ids, frames = pickle.loads(b"".join(payloads["layout"].to_pylist()))
    lengths, buckets, bit_widths, ranks_by_width = (
        unpack_records([zstandard.decompress(frame)], dtype) for frame, dtype in frames
    )
    ids = np.frombuffer(
        b"".join(map(zstandard.decompress, payloads["entries"].to_pylist())),
        word_end_id.dtype,
    )
    lookup = Ragged(
        ids[ids != word_end_id],
        lengths_to_offsets(np.diff(np.flatnonzero(ids == word_end_id), prepend=-1) - 1),
    )
    lookup = lookup.to_binary().take(np.argsort(np.argsort(buckets, kind="stable")))
    positions = Ragged(np.empty_like(ranks_by_width), lengths_to_offsets(lengths))
    positions.values[np.argsort(bit_widths, kind="stable")] = ranks_by_width
    for row_slice in slice_by_weight(lengths, _WORDS_PER_BATCH):
        yield doc_ids[row_slice], gather_sequences(
            lookup, positions.part(row_slice), word_end_id.dtype
        )


def _decode_batch(
    processor: SentencePieceProcessor, id_lists: pa.ListArray
) -> pa.StringArray:
    rows = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else None
        for row in id_lists
    )
    return pa.array(
        [None if row is None else processor.decode(row) or "" for row in rows],
        pa.string(),
    )
