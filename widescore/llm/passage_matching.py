"""Executor-side steps of substring deduplication: signatures, the interval join and verification.

A *window* is a run of ``width`` shingles, the minimum passage length. Intervals are ranges of window start positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from widescore.llm.arrays import (
    merge_intervals,
    mix64,
    lengths_to_offsets,
    overlaps_any,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from widescore.llm.compact_windows import find_quorum_intervals, find_compact_windows
from widescore.llm.first_holders import make_occurrence_dtype
from widescore.llm.key_filter import KeyFilter
from widescore.llm.texts import Ragged, from_binary, hash_shingles, split_on_whitespace

SIGNATURE_DTYPE = make_occurrence_dtype(
    ("hash_no", "u1"), ("lead", "<u2"), ("n_starts", "<i4")
)
FINGERPRINT_DTYPE = make_occurrence_dtype()
SHINGLE_DTYPE = make_occurrence_dtype(("uses", "<u4"))

# Verification fetches a text's shingles in aligned chunks of this size.
CHUNK_SIZE = 64

# A candidate with ``source = id`` is a span whose windows all have an earlier occurrence under every hash function.
# A null source marks a span where ``votes`` hash functions find an earlier occurrence, possibly in different documents.
CANDIDATE_SCHEMA = "id long, source long, start long, stop long, shift long"
MATCH_SCHEMA = "id long, source long, start long, stop long"
VERIFICATION_SCHEMA = f"{MATCH_SCHEMA}, doubtful binary"

# ``before`` is the key of the preceding shingle if it is listed, or 0. Consecutive positions with the same ``key`` and
# ``before``, as with a repeated word, are run-length encoded as one entry from ``pos`` to ``last_pos``.
POSITION_SCHEMA = "id long, key long, pos long, last_pos long, before long"

# A probe is a single shingle or a *bridge*: the ``anchor`` shingle paired with another at a given distance after it.
_PROBE_TYPE = "struct<key:long,pos:long,last_pos:long,before:long,anchor:long>"
SUSPECT_SCHEMA = f"id long, start long, stop long, probes array<{_PROBE_TYPE}>"

# A shingle with more occurrences than this is considered frequent.
_RARE_USES = 16

# Ranges with a gap too long for a bridge of this length fall back to single-shingle probes.
_MAX_BRIDGE_LENGTH = 32

_LOW_32_MASK = 0xFFFFFFFF
_SHINGLES_PER_BATCH = 500_000

# Bounds are widened by this much so that rounding error never drops a range exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-5

# The starts and ends of sorted, disjoint position ranges.
_Spans = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PassageParams:
    """Match criteria and search parameters for duplicate passages.

    A duplicate passage has at least ``min_words`` words, and its word shingles reach a Jaccard ``similarity`` with
    those of the aligned passage in an earlier document. Words may be inserted or deleted up to a net offset of
    ``drift``. Passages are verified where ``votes`` of the ``hashes`` MinHash functions agree.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    votes: int = 2
    drift: int = 3

    def __post_init__(self):
        if not (
            1 <= self.width < 2**16
            and 0 < self.similarity <= 1
            and 1 <= self.votes <= self.hashes < 256
        ):
            raise ValueError(
                "Passages need a whole shingle, a similarity in (0, 1] and 1 <= votes <= hashes < 256"
            )

    @property
    def width(self) -> int:
        return self.min_words - self.shingle_words + 1


def compute_signatures(
    ids: np.ndarray, texts: pa.Array, params: PassageParams
) -> np.ndarray:
    """Compute two ``SIGNATURE_DTYPE`` records for each compact window of each hash function.

    In a large corpus, almost any shingle has occurred before by chance. The MinHash is therefore combined with a
    quarter window of context, once on the left and once on the right; one of the two lies inside any duplicate window.
    """
    shingles = hash_shingles(split_on_whitespace(texts).hashed(), params.shingle_words)
    prefix_sums = _compute_prefix_sums(shingles.values)
    context_len = params.width // 4
    results = []
    for hash_no, multiplier in enumerate(mix64(np.arange(params.hashes)) | 1):
        windows = find_compact_windows(
            shingles.values * multiplier >> 32, shingles.offsets, params.width
        )
        centre = windows.centre
        begin = shingles.offsets[windows.text]
        end = shingles.offsets[windows.text + 1]
        start, stop = windows.starts(params.width)
        for first in (centre - context_len, centre):
            in_bounds = (first >= begin) & (first + context_len < end)
            records = np.zeros(in_bounds.sum(), SIGNATURE_DTYPE)
            context_hashes = (
                prefix_sums[first[in_bounds] + context_len + 1]
                - prefix_sums[first[in_bounds]]
            )
            records["key"] = mix64(
                context_hashes + shingles.values[centre[in_bounds]] * multiplier
            )
            records["id"], records["pos"] = (
                ids[windows.text[in_bounds]],
                (centre - begin)[in_bounds],
            )
            records["lead"], records["n_starts"] = (centre - start)[in_bounds], (
                stop - start
            )[in_bounds]
            records["hash_no"] = hash_no
            # Emit an extra record for periodic text so that even its first occurrence reaches the exact-match check.
            repeats = records[(windows.last_tie > centre)[in_bounds]]
            repeats["pos"] += 1
            results += [records.view(np.uint8), repeats.view(np.uint8)]
    return np.concatenate(results).view(SIGNATURE_DTYPE)


def generate_candidates(later: np.ndarray, params: PassageParams) -> pa.RecordBatch:
    """Build ``CANDIDATE_SCHEMA`` rows for a batch of documents from their signatures that have an earlier occurrence.

    A source is a candidate where one hash function points to it and at least ``votes`` point to any earlier text.
    Each candidate is padded by one window on both sides so that verification does not miss the ends of a passage.
    """
    ids = later["id"]
    sources = later["source"]
    hash_nos = later["hash_no"]
    start = later["pos"].astype(np.int64) - later["lead"]
    stop = start + later["n_starts"]
    shift = later["source_pos"].astype(np.int64) - later["pos"]
    doc_offsets, doc_rows = _compute_key_offsets(ids)
    quorum_spans = find_quorum_intervals(
        doc_offsets + start, doc_offsets + stop, hash_nos, params.votes
    )
    unanimous_spans = find_quorum_intervals(
        doc_offsets + start, doc_offsets + stop, hash_nos, params.hashes
    )
    selected = overlaps_any(doc_offsets + start, doc_offsets + stop, quorum_spans)
    start = np.maximum(start - params.width, 0)
    stop = stop + params.width
    unpaired = _merge_intervals_by_key(
        start[selected], stop[selected], id=ids[selected]
    )
    for name in ("source", "shift"):
        unpaired = unpaired.append_column(name, pa.nulls(len(unpaired), pa.int64()))
    selected &= sources != ids
    unanimous_ids = ids[doc_rows[unanimous_spans[0] >> 32]]
    paired = _merge_intervals_by_key(
        np.concatenate([start[selected], unanimous_spans[0] & _LOW_32_MASK]),
        np.concatenate([stop[selected], unanimous_spans[1] & _LOW_32_MASK]),
        id=np.concatenate([ids[selected], unanimous_ids]),
        source=np.concatenate([sources[selected], unanimous_ids]),
        shift=np.concatenate([shift[selected], np.zeros_like(unanimous_ids)]),
    )
    return _concat_batches(
        [
            rows.select(["id", "source", "start", "stop", "shift"])
            for rows in (paired, unpaired)
        ]
    )


def extract_chunks(
    ids: np.ndarray, texts: pa.Array, wanted: pa.ListArray, params: PassageParams
) -> pa.RecordBatch:
    """Return ``(holder, chunk_no, shingles)`` for each requested chunk: 32-bit hashes, zero-padded outside the text."""
    shingles = hash_shingles(split_on_whitespace(texts).hashed(), params.shingle_words)
    rows = lengths_to_parent_indices(wanted.value_lengths().to_numpy())
    chunk_nos = wanted.flatten().to_numpy()
    positions = chunk_nos[:, None] * CHUNK_SIZE + np.arange(CHUNK_SIZE)
    in_bounds = (positions >= 0) & (positions < shingles.lengths[rows, None])
    values = np.zeros(positions.shape, np.uint32)
    values[in_bounds] = (
        shingles.values[(positions + shingles.offsets[rows, None])[in_bounds]] >> 32 | 1
    )
    packed = Ragged(values.ravel(), np.arange(len(rows) + 1) * CHUNK_SIZE).to_binary()
    return pa.record_batch(
        {"holder": ids[rows], "chunk_no": chunk_nos, "shingles": packed}
    )


def verify_candidates(
    wanted: pa.Table, chunks: pa.Table, params: PassageParams
) -> pa.Table:
    """Verify the candidates of a batch of documents, given the chunks that cover them and their sources.

    Returns ``VERIFICATION_SCHEMA`` rows. Verified windows carry their source. Spans flagged by every hash function
    that overlap no match are returned as ``doubtful`` shingles instead: the documents where their signatures first
    occur may each contain only part of what another document duplicates in full.
    """
    store = _ChunkStore(chunks)
    ids, sources, start, stop, shift = (
        wanted[name].to_numpy() for name in ("id", "source", "start", "stop", "shift")
    )
    lengths, doc_starts = stop - start + params.width - 1, store.address(ids, start)
    src_starts = store.address(sources, start + shift)
    paired = np.flatnonzero(sources != ids)
    unanimous = np.flatnonzero(sources == ids)
    results = [(ids[:0], ids[:0], ids[:0])]
    for rows in (
        paired[batch] for batch in slice_by_weight(lengths[paired], _SHINGLES_PER_BATCH)
    ):
        span_idx, first, last = _find_similar_windows(
            store.values, doc_starts[rows], src_starts[rows], lengths[rows], params
        )
        results.append(
            (
                rows[span_idx],
                start[rows[span_idx]] + first,
                start[rows[span_idx]] + last,
            )
        )
    rows, first, last = map(np.concatenate, zip(*results))
    matches = _merge_intervals_by_key(first, last, id=ids[rows], source=sources[rows])

    offsets, doc_rows = _compute_key_offsets(ids)
    covered = merge_intervals(
        offsets[rows] + first - params.min_words + 1,
        offsets[rows] + last + params.min_words - 1,
    )
    window_starts = concat_ranges(
        offsets[unanimous] + start[unanimous], (stop - start)[unanimous]
    )
    window_starts = window_starts[
        ~overlaps_any(window_starts, window_starts + 1, covered)
    ]
    first, last = merge_intervals(window_starts, window_starts + 1)
    doc_ids, lengths = ids[doc_rows[first >> 32]], last - first + params.width - 1
    shingles = Ragged(
        store.values[
            concat_ranges(store.address(doc_ids, first & _LOW_32_MASK), lengths)
        ],
        lengths_to_offsets(lengths),
    )
    unresolved = {
        "id": doc_ids,
        "source": doc_ids,
        "start": first & _LOW_32_MASK,
        "stop": last & _LOW_32_MASK,
        "doubtful": shingles.to_binary(),
    }
    return pa.concat_tables(
        [pa.table(matches), pa.table(unresolved)], promote_options="default"
    )


def compute_fingerprints(
    unresolved: pa.RecordBatch, params: PassageParams
) -> np.ndarray:
    """Compute a ``FINGERPRINT_DTYPE`` record for every window in the unresolved spans."""
    spans = from_binary(unresolved["doubtful"], np.uint32)
    n_windows = spans.lengths - params.width + 1
    prefix_sums = _compute_prefix_sums(mix64(spans.values))
    positions = concat_ranges(spans.offsets[:-1], n_windows)
    records = np.zeros(len(positions), FINGERPRINT_DTYPE)
    records["key"] = prefix_sums[positions + params.width] - prefix_sums[positions]
    records["id"] = np.repeat(unresolved["id"].to_numpy(), n_windows)
    records["pos"] = concat_ranges(unresolved["start"].to_numpy(), n_windows)
    return records


def find_exact_matches(later: np.ndarray) -> pa.RecordBatch:
    """Build ``MATCH_SCHEMA`` rows from the fingerprints that also occur in an earlier document."""
    later = later[later["source"] != later["id"]]
    start = later["pos"].astype(np.int64)
    return _merge_intervals_by_key(
        start, start + 1, id=later["id"], source=later["source"]
    )


def extract_span_shingles(rows: pa.RecordBatch, params: PassageParams) -> np.ndarray:
    """Return a ``SHINGLE_DTYPE`` record for every position in the ``stretches`` of each ``text``.

    A run of identical shingles counts as one occurrence.
    """
    shingles = hash_shingles(
        split_on_whitespace(rows["text"]).hashed(), params.shingle_words
    )
    row_idx = lengths_to_parent_indices(rows["stretches"].value_lengths().to_numpy())
    spans = rows["stretches"].flatten()
    start, stop = (spans.field(name).to_numpy() for name in ("start", "stop"))
    lengths = np.maximum(
        np.minimum(stop + params.width - 1, shingles.lengths[row_idx]) - start, 0
    )
    records = np.zeros(lengths.sum(), SHINGLE_DTYPE)
    records["key"] = shingles.values[
        concat_ranges(shingles.offsets[row_idx] + start, lengths)
    ]
    records["id"], records["pos"] = np.repeat(
        rows["id"].to_numpy()[row_idx], lengths
    ), concat_ranges(start, lengths)
    records["uses"][
        find_runs(records["key"], lengths_to_parent_indices(lengths))[0]
    ] = 1
    return records


def get_shingle_positions(records: np.ndarray) -> pa.RecordBatch:
    """Convert the output of ``extract_span_shingles`` to ``POSITION_SCHEMA`` rows."""
    return _build_position_batch(
        *(records[name].astype(np.int64) for name in ("id", "key", "pos"))
    )


def get_bridge_positions(
    rows: pa.RecordBatch, wanted: KeyFilter, params: PassageParams
) -> Iterator[pa.RecordBatch]:
    """Yield ``POSITION_SCHEMA`` rows for bridges in each ``text`` whose key and anchor pass the ``wanted`` filter."""
    shingles = hash_shingles(
        split_on_whitespace(rows["text"]).hashed(), params.shingle_words
    )
    keys = shingles.values.view(np.int64)
    row_idx = lengths_to_parent_indices(shingles.lengths)
    anchors = np.flatnonzero(wanted.admits(keys))
    n_remaining = shingles.offsets[row_idx[anchors] + 1] - anchors
    for length in range(1, _MAX_BRIDGE_LENGTH + 1):
        first = anchors[n_remaining > length]
        bridges = _compute_bridge_keys(keys[first], keys[first + length], length)
        if len(hits := np.flatnonzero(wanted.admits(bridges))):
            hit_rows = row_idx[first[hits]]
            pos = first[hits] - shingles.offsets[hit_rows]
            columns = {
                "key": bridges[hits],
                "pos": pos,
                "last_pos": pos,
                "before": np.zeros_like(pos),
            }
            yield pa.record_batch({"id": rows["id"].take(hit_rows), **columns})


def generate_suspects(later: np.ndarray, params: PassageParams) -> pa.RecordBatch:
    """Build ``SUSPECT_SCHEMA`` rows for a batch of documents from their shingles that occur in an earlier document.

    A *suspect* is a range that would reach the similarity threshold against a source containing all those shingles.
    Its probes are the rare shingles that entered the corpus last or, if none are rare, the least frequent ones. A
    source with none of the probes can only match on the remaining shingles, so the probes are removed and the process
    repeats until no range qualifies.

    Frequent shingles are therefore probed only if they reach the threshold on their own. If that also requires a
    source with fewer words than the range, bridges distinguish such sources from the many that just share the text.
    """
    later = later[later["source"] != later["id"]]
    doc_offsets, doc_rows = _compute_key_offsets(later["id"])
    ids = later["id"][doc_rows]
    positions, rows = np.unique(doc_offsets + later["pos"], return_index=True)
    keys, sources, results = (
        later["key"][rows].astype(np.int64),
        later["source"][rows],
        [],
    )
    freq_bins = np.ceil(
        np.log2(np.maximum(later["uses"][rows] / _RARE_USES, 1))
    ).astype(np.int8)
    while len(positions) or not results:
        spans = _find_similar_spans(positions, params, slack=2 * params.drift)
        pos_idx, span_idx = _within(positions, spans)
        positions, keys, sources, freq_bins = (
            column[pos_idx] for column in (positions, keys, sources, freq_bins)
        )
        first, _ = find_runs(span_idx)
        min_bin = np.minimum.reduceat(freq_bins, first)[span_idx]
        latest_source = np.maximum.reduceat(
            np.where(freq_bins == 0, sources, np.iinfo(np.int64).min), first
        )[span_idx]
        is_probe = (freq_bins == min_bin) & ((min_bin > 0) | (sources == latest_source))
        bridged = min_bin > 0
        bridged[bridged] = _can_be_bridged(
            positions[bridged], keys[bridged], span_idx[bridged], params
        )
        strict_spans = _find_similar_spans(positions[bridged], params, slack=0)
        for probe_spans, probes in (
            (
                spans,
                _build_shingle_probes(
                    positions[is_probe & ~bridged], keys[is_probe & ~bridged], spans
                ),
            ),
            (
                strict_spans,
                _build_shingle_probes(
                    positions[is_probe & bridged],
                    keys[is_probe & bridged],
                    strict_spans,
                ),
            ),
            (
                spans,
                _build_bridge_probes(
                    positions[bridged], keys[bridged], span_idx[bridged], params
                ),
            ),
        ):
            results.append(_build_suspect_rows(ids, probe_spans, probes, params))
        positions, keys, sources, freq_bins = (
            column[~is_probe] for column in (positions, keys, sources, freq_bins)
        )
    return _concat_batches(results)


def verify_suspects(
    wanted: pa.Table, chunks: pa.Table, params: PassageParams
) -> pa.Table:
    """Return ``MATCH_SCHEMA`` rows for suspects that align with a source at any shift from ``shift`` to ``last_shift``.

    Periodic text aligns at many shifts, so a coarse pass tries a few of them first. The rest are tried only where the
    source could still match a word not covered by the document's ``cuts`` or the new matches.
    """
    store = _ChunkStore(chunks)
    names = ("id", "source", "start", "stop", "shift", "last_shift")
    ids, sources, start, stop, shift, last_shift = (
        wanted[name].to_numpy() for name in names
    )
    lengths, shift_range, (doc_offsets, _) = (
        stop - start + params.width - 1,
        last_shift - shift,
        _compute_key_offsets(ids),
    )
    doc_starts = store.address(ids, start)
    src_starts = store.address(sources, start + shift)
    candidates, first_word, end_word = _find_candidate_passages(
        store.values, doc_starts, src_starts, lengths, shift_range, params
    )
    first_word, end_word = (
        doc_offsets[candidates] + start[candidates] + pos
        for pos in (first_word, end_word)
    )
    span_idx, cuts = lengths_to_parent_indices(
        pc.list_value_length(wanted["cuts"]).to_numpy()
    ), pc.list_flatten(wanted["cuts"])
    cut_starts, cut_ends = (
        [doc_offsets[span_idx] + pc.struct_field(cuts, name).to_numpy()]
        for name in ("start", "end")
    )
    results = [(ids[:0], ids[:0], ids[:0])]
    for is_coarse in (True, False):
        begins, ends = merge_intervals(
            np.concatenate(cut_starts), np.concatenate(cut_ends)
        )
        pending = np.unique(
            candidates[
                np.append(0, ends)[np.searchsorted(begins, first_word, side="right")]
                < end_word
            ]
        )
        for subset in (
            pending[batch]
            for batch in slice_by_weight(shift_range[pending] + 1, _SHINGLES_PER_BATCH)
        ):
            trial_rows = np.repeat(subset, shift_range[subset] + 1)
            deltas = concat_ranges(np.zeros_like(subset), shift_range[subset] + 1)
            in_pass = (
                (deltas % params.width == 0) | (deltas == shift_range[trial_rows])
            ) == is_coarse
            trial_rows, trial_starts = (
                trial_rows[in_pass],
                (src_starts[trial_rows] + deltas)[in_pass],
            )
            for batch in slice_by_weight(lengths[trial_rows], _SHINGLES_PER_BATCH):
                rows = trial_rows[batch]
                span_idx, first, last = _find_similar_windows(
                    store.values,
                    doc_starts[rows],
                    trial_starts[batch],
                    lengths[rows],
                    params,
                )
                rows, first, last = (
                    rows[span_idx],
                    start[rows[span_idx]] + first,
                    start[rows[span_idx]] + last,
                )
                results.append((rows, first, last))
                cut_starts.append(doc_offsets[rows] + first)
                cut_ends.append(doc_offsets[rows] + last + params.min_words - 1)
    rows, first, last = map(np.concatenate, zip(*results))
    return pa.table(
        _merge_intervals_by_key(first, last, id=ids[rows], source=sources[rows])
    )


class _ChunkStore:
    """Stores fetched chunks in one flat array, keeping consecutive chunks of a text contiguous."""

    def __init__(self, chunks: pa.Table):
        self._holders, doc_idx = np.unique(
            chunks["holder"].to_numpy(), return_inverse=True
        )
        self._keys, rows = np.unique(
            (doc_idx << 32) + chunks["chunk_no"].to_numpy(), return_index=True
        )
        self.values = (
            from_binary(chunks["shingles"], np.uint32)
            .values.reshape(-1, CHUNK_SIZE)[rows]
            .ravel()
        )

    def address(self, holders: np.ndarray, places: np.ndarray) -> np.ndarray:
        keys = (np.searchsorted(self._holders, holders) << 32) + places // CHUNK_SIZE
        return np.searchsorted(self._keys, keys) * CHUNK_SIZE + places % CHUNK_SIZE


def _find_similar_spans(
    places: np.ndarray, params: PassageParams, slack: int
) -> _Spans:
    """Return the merged ranges that would reach the threshold if a source contained all the shingles at ``places``."""
    start, stop = _similar_ranges(places, np.zeros_like(places), params, slack)
    return merge_intervals(start, stop + params.width - 1)


def _within(places: np.ndarray, spans: _Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sorted positions that fall inside a span, and the span index of each."""
    first, end = (np.searchsorted(places, bounds) for bounds in spans)
    return concat_ranges(first, end - first), lengths_to_parent_indices(end - first)


def _build_suspect_rows(
    ids: np.ndarray, spans: _Spans, probes: pa.RecordBatch, params: PassageParams
) -> pa.RecordBatch:
    """Group probes into ``SUSPECT_SCHEMA`` rows. Probes must be sorted by ``id``, which holds their span index."""
    span_idx = probes["id"].to_numpy()
    first, sizes = find_runs(span_idx)
    start, end = (bounds[span_idx[first]] for bounds in spans)
    bounds = {
        "start": start & _LOW_32_MASK,
        "stop": (end & _LOW_32_MASK) - params.width + 1,
    }
    probe_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), probes.drop_columns("id").to_struct_array()
    )
    return pa.record_batch({"id": ids[start >> 32], **bounds, "probes": probe_lists})


def _build_shingle_probes(
    places: np.ndarray, keys: np.ndarray, spans: _Spans
) -> pa.RecordBatch:
    pos_idx, span_idx = _within(places, spans)
    probes = _build_position_batch(
        span_idx, keys[pos_idx], places[pos_idx] & _LOW_32_MASK
    )
    return probes.append_column("anchor", pa.nulls(len(probes), pa.int64()))


def _can_be_bridged(
    places: np.ndarray, keys: np.ndarray, span_idx: np.ndarray, params: PassageParams
) -> np.ndarray:
    """Return a mask of the positions whose span has no long gaps and no periodic text.

    Periodic text is excluded because any document containing it also matches a shortened version of it.
    """
    slack = 2 * params.drift
    excluded_spans = [span_idx[:0]]
    for step in range(1, slack + 1):
        distances = places[step:] - places[:-step]
        is_periodic = (keys[step:] == keys[:-step]) & (distances <= slack)
        has_long_gap = (distances > _MAX_BRIDGE_LENGTH + 1) & bool(
            _get_viable_deletion_lengths(step - 1, params)
        )
        excluded_spans.append(
            span_idx[step:][
                (is_periodic | has_long_gap) & (span_idx[step:] == span_idx[:-step])
            ]
        )
    return ~np.isin(span_idx, np.concatenate(excluded_spans))


def _build_bridge_probes(
    places: np.ndarray, keys: np.ndarray, span_idx: np.ndarray, params: PassageParams
) -> pa.RecordBatch:
    """Build a probe for each deletion between two shingles of a span whose gain outweighs the shingles it skips.

    A source that reaches the threshold only by being shorter has such a bridge between consecutive shared shingles.
    """
    results = [(span_idx[:0], span_idx[:0], span_idx[:0])]
    for step in range(1, 2 * params.drift + 1):
        for n_deleted in _get_viable_deletion_lengths(step - 1, params):
            first = np.flatnonzero(
                (places[step:] - places[:-step] > n_deleted)
                & (span_idx[step:] == span_idx[:-step])
            )
            results.append((first, first + step, np.full(len(first), n_deleted)))
    bridges = np.concatenate(results, axis=1)
    first, last, deletions = bridges[:, np.argsort(bridges[0], kind="stable")]
    pos = places[first] & _LOW_32_MASK
    lengths = places[last] - places[first] - deletions
    columns = {
        "pos": pos,
        "last_pos": pos + deletions,
        "before": np.zeros_like(pos),
        "anchor": keys[first],
    }
    return pa.record_batch(
        {
            "id": span_idx[first],
            "key": _compute_bridge_keys(keys[first], keys[last], lengths),
            **columns,
        }
    )


def _get_viable_deletion_lengths(n_missing: int, params: PassageParams) -> list[int]:
    """Return the deletion lengths, in words, that shorten a source enough to offset ``n_missing`` missing shingles."""
    threshold = params.similarity
    return [
        n
        for n in range(1, 2 * params.drift + 1)
        if threshold * n + _ROUNDING_TOLERANCE > (1 + threshold) * n_missing
    ]


def _compute_bridge_keys(
    anchors: np.ndarray, end_keys: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    return mix64(mix64(anchors + lengths) + end_keys.view(np.uint64)).view(np.int64)


def _find_similar_windows(
    values: np.ndarray,
    doc_starts: np.ndarray,
    src_starts: np.ndarray,
    lengths: np.ndarray,
    params: PassageParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align spans with their sources and return ``(span index, start, stop)`` for the windows in similar passages.

    A similar passage starts and ends with a shared shingle, so a match never includes the surrounding words.
    """
    drift = params.drift
    padded_lengths = lengths + 2 * params.drift
    offsets = lengths_to_offsets(padded_lengths)
    src_shingles = values[concat_ranges(src_starts - drift, padded_lengths)]
    doc_shingles = values.take(concat_ranges(doc_starts, padded_lengths), mode="clip")
    doc_shingles[concat_ranges(offsets[:-1] + lengths, padded_lengths - lengths)] = 0
    doc_shingles = doc_shingles[: len(doc_shingles) - 2 * drift]
    unmatched = doc_shingles != 0
    shifts = np.zeros(len(doc_shingles), np.int32)
    for shift in sorted(range(-drift, drift + 1), key=abs):
        is_match = unmatched & (
            doc_shingles == src_shingles[drift + shift :][: len(doc_shingles)]
        )
        shifts[is_match] = shift
        unmatched ^= is_match
    shared = np.flatnonzero(unmatched ^ (doc_shingles != 0))
    span_offsets = np.repeat(
        (np.arange(len(lengths)) << 32) - offsets[:-1],
        np.diff(np.searchsorted(shared, offsets)),
    )
    start, stop = _similar_ranges(span_offsets + shared, shifts[shared], params)
    return start >> 32, start & _LOW_32_MASK, stop & _LOW_32_MASK


def _find_candidate_passages(
    values: np.ndarray,
    doc_starts: np.ndarray,
    src_starts: np.ndarray,
    lengths: np.ndarray,
    shift_range: np.ndarray,
    params: PassageParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(span index, first word, end word)`` for every passage that could match under a best-case alignment.

    This depends only on which of a span's shingles the source contains. The many sources that share a frequent line
    or periodic text mostly contain the same subset, so each distinct subset is evaluated once.
    """
    slack, (max_shared, digests) = 2 * params.drift, _count_shared_shingles(
        values, doc_starts, src_starts, lengths, shift_range, params.drift
    )
    eligible = np.flatnonzero(
        max_shared + _ROUNDING_TOLERANCE >= params.similarity * params.width
    )
    group_offsets, group_rows = _compute_key_offsets(
        doc_starts[eligible], lengths[eligible], digests[eligible]
    )
    results = [(doc_starts[:0], doc_starts[:0])]
    group_rows = eligible[group_rows]
    for batch in slice_by_weight(
        (lengths + shift_range)[group_rows], _SHINGLES_PER_BATCH
    ):
        pairs = group_rows[batch]
        offsets = np.arange(batch.start, batch.stop) << 32
        doc_sizes = lengths[pairs]
        src_sizes = lengths[pairs] + shift_range[pairs] + slack
        doc_keys = (
            np.repeat(offsets, doc_sizes)
            + values[concat_ranges(doc_starts[pairs], doc_sizes)]
        )
        src_keys = (
            np.repeat(offsets, src_sizes)
            + values[concat_ranges(src_starts[pairs] - params.drift, src_sizes)]
        )
        positions = concat_ranges(offsets, doc_sizes)[
            pc.is_in(doc_keys, pa.array(src_keys)).to_numpy(False)
        ]
        results.append(
            _similar_ranges(positions, np.zeros_like(positions), params, slack)
        )
    start, stop = map(np.concatenate, zip(*results))
    first = np.searchsorted(start, group_offsets)
    n_ranges = np.searchsorted(start, group_offsets + _LOW_32_MASK) - first
    rows = concat_ranges(first, n_ranges)
    return (
        np.repeat(eligible, n_ranges),
        start[rows] & _LOW_32_MASK,
        (stop[rows] & _LOW_32_MASK) + params.min_words - 1,
    )


def _count_shared_shingles(
    values: np.ndarray,
    doc_starts: np.ndarray,
    src_starts: np.ndarray,
    lengths: np.ndarray,
    shift_range: np.ndarray,
    drift: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an upper bound on matching shingles and a digest of the distinct shared ones for each span and source.

    Sources are scanned as runs of identical shingles, skipping runs whose shingle does not occur in any span.
    """
    slack, (span_offsets, span_rows) = 2 * drift, _compute_key_offsets(
        doc_starts, lengths
    )
    max_shared = np.zeros(len(doc_starts))
    digests = np.zeros(len(doc_starts), np.uint64)
    run_starts, run_sizes = find_runs(values)
    run_keys = values[run_starts]
    span_order = np.argsort(span_offsets)
    bounds = np.searchsorted(
        span_offsets[span_order] >> 32, np.arange(len(span_rows) + 1)
    )
    for span_batch in slice_by_weight(lengths[span_rows], _SHINGLES_PER_BATCH):
        rows = span_rows[span_batch]
        pairs = span_order[bounds[span_batch.start] : bounds[span_batch.stop]]
        keys = values[concat_ranges(doc_starts[rows], lengths[rows])]
        doc_keys = np.sort(np.repeat(span_offsets[rows], lengths[rows]) + keys)
        doc_keys = doc_keys[find_runs(doc_keys)[0]]
        is_relevant = pc.is_in(run_keys, pa.array(keys)).to_numpy(False)
        starts = run_starts[is_relevant]
        ends = (run_starts + run_sizes)[is_relevant]
        begin = src_starts[pairs] - drift
        end = begin + lengths[pairs] + shift_range[pairs] + slack
        first = np.searchsorted(ends, begin, side="right")
        n_runs = np.searchsorted(starts, end) - first
        for batch in slice_by_weight(n_runs, _SHINGLES_PER_BATCH):
            pair_idx = lengths_to_parent_indices(n_runs[batch]) + batch.start
            run_idx = concat_ranges(first[batch], n_runs[batch])
            src_keys = span_offsets[pairs[pair_idx]] + values[starts[run_idx]]
            is_shared = (
                doc_keys.take(np.searchsorted(doc_keys, src_keys), mode="clip")
                == src_keys
            )
            pair_idx = pair_idx[is_shared]
            run_idx = run_idx[is_shared]
            low = np.maximum(starts[run_idx], begin[pair_idx])
            high = np.minimum(ends[run_idx], end[pair_idx])
            # Within the allowed drift, one source shingle can match several shingles of the span.
            gaps = np.where(
                np.diff(pair_idx, prepend=-1) > 0,
                slack,
                np.minimum(low - np.roll(high, 1), slack),
            )
            max_shared[pairs[batch]] = np.bincount(
                pair_idx - batch.start, high - low + gaps, batch.stop - batch.start
            )
            distinct = np.sort((pair_idx << 32) + values[low])
            distinct = distinct[find_runs(distinct)[0]]
            np.add.at(digests, pairs[distinct >> 32], mix64(distinct & _LOW_32_MASK))
    return max_shared, digests


def _similar_ranges(
    places: np.ndarray, slips: np.ndarray, params: PassageParams, slack: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of all ranges between shared shingles that cover at least one window and reach the threshold.

    ``places`` holds the sorted positions of the shared shingles, offset per key as in ``_compute_key_offsets``. A
    range's source may be up to ``slack`` shingles shorter than the alignment shifts in ``slips`` imply.
    """
    indices = np.arange(len(places))
    threshold = params.similarity
    # The threshold test is linear in the counts, so the prefix scores at a range's two ends show whether it can pass.
    # Each key's scores start far enough below the previous key's that no range crosses a key boundary.
    steps, (starts, sizes) = np.diff(places, prepend=places[:1]), find_runs(
        places >> 32
    )
    steps[starts[1:]] = (
        np.ceil((sizes[:-1] + sizes[1:]) / threshold) + 2 * params.drift + slack + 1
    )
    scores = (1 + threshold) * indices - threshold * (2 * np.cumsum(steps) + slips)
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    first = indices
    last = (
        np.searchsorted(
            -suffix_max,
            1 - threshold + threshold * slack + _ROUNDING_TOLERANCE - scores,
        )
        - 1
    )
    results = [(places[:0], places[:0])]
    while (is_long_enough := places[last] - places[first] + 1 >= params.width).any():
        first = first[is_long_enough]
        last = last[is_long_enough]
        length = places[last] - places[first] + 1
        n_shared = last - first + 1
        src_length = np.maximum(length + slips[last] - slips[first] - slack, n_shared)
        is_similar = n_shared / (length + src_length - n_shared) >= threshold
        results.append(
            (places[first[is_similar]], places[last[is_similar]] - params.width + 2)
        )
        first = first[~is_similar]
        last = last[~is_similar] - 1
    return merge_intervals(*map(np.concatenate, zip(*results)))


def _build_position_batch(
    ids: np.ndarray, keys: np.ndarray, pos: np.ndarray
) -> pa.RecordBatch:
    prev_keys = np.where(
        (np.roll(ids, 1) == ids) & (np.roll(pos, 1) == pos - 1), np.roll(keys, 1), 0
    )
    first, sizes = find_runs(ids, keys, prev_keys, pos - np.arange(len(pos)))
    span = {"pos": pos[first], "last_pos": pos[first] + sizes - 1}
    return pa.record_batch(
        {"id": ids[first], "key": keys[first], **span, "before": prev_keys[first]}
    )


def _compute_key_offsets(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row offsets that keep intervals of different keys disjoint, and a representative row index per key."""
    order = np.lexsort(keys[::-1])
    starts, lengths = find_runs(*(key[order] for key in keys))
    offsets = np.empty(len(order), np.int64)
    offsets[order] = lengths_to_parent_indices(lengths) << 32
    return offsets, order[starts]


def _merge_intervals_by_key(
    start: np.ndarray, stop: np.ndarray, **keys: np.ndarray
) -> pa.RecordBatch:
    """Merge the intervals of each key and return one row per merged interval."""
    offsets, key_rows = _compute_key_offsets(*keys.values())
    start, stop = merge_intervals(offsets + start, offsets + stop)
    columns = {name: key[key_rows[start >> 32]] for name, key in keys.items()}
    return pa.record_batch(
        {**columns, "start": start & _LOW_32_MASK, "stop": stop & _LOW_32_MASK}
    )


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.concat_arrays([batch.to_struct_array() for batch in batches])
    )


def _compute_prefix_sums(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
