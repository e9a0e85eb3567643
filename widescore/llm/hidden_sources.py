"""Find the sources of near-duplicate passages whose signatures all resolved to earlier, partial matches.

Pairing all documents that share a signature would be quadratic in the number containing a frequent line. Instead,
*candidate spans*, where enough hash functions match some earlier text, go through a Jaccard similarity join with a
lossless prefix filter. A *suspect* is a range with enough previously seen shingles to be a near-duplicate, and any
source must be a *holder*: a document containing one of the suspect's *probes*. Probes are selected by their frequency
across the spans, so members of a large duplicate group are paired on their rare edits.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from widescore.llm import passage_matching as matching
from widescore.llm.first_holders import RECORDS_PER_BUCKET, find_repeat_occurrences
from widescore.llm.frames import (
    broadcast_if_light,
    compute_bucket_count,
    checkpoint_bulk,
    sort_partitions_deterministically,
)
from widescore.llm.hot_keys import broadcast_or_salted_join
from widescore.llm.key_filter import KeyFilter
from widescore.llm.passage_matching import CHUNK_SIZE, PassageParams
from widescore.llm.texts import slice_text_batch
from widescore.runtime import (
    WorkingTable,
    broadcast_if_small,
    bulk_step,
    scoped_broadcast,
)

# The number of holders checked per probe grows by about this factor each pass, until all have been checked.
_GROWTH_FACTOR = 16


def with_hidden_matches(
    matches: DataFrame,
    candidate_spans: DataFrame,
    texts: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    params: PassageParams,
) -> DataFrame:
    """Extend ``matches`` with the matches found among ``candidate_spans``.

    ``verify_pairs`` converts candidate pairs to ``MATCH_SCHEMA`` rows. A suspect is dropped once all its words are
    matched or all earlier holders of its probes have failed verification. One source is sufficient, so a large
    duplicate group is resolved long before all its pairs are generated.
    """
    spans_by_text = candidate_spans.groupBy("id").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("stretches")
    )
    texts_with_spans = texts.join(
        broadcast_if_light(spans_by_text, 2 * size("stretches")), "id"
    )
    matches = checkpoint_bulk(matches)
    suspects = _filter_unresolved_suspects(
        _find_suspects(texts_with_spans, candidate_spans, params), matches, params
    )
    if suspects.isEmpty():
        return matches
    with WorkingTable(texts.sparkSession, "probe-holders") as working_table:
        holders = _holders(texts_with_spans, suspects, working_table, params)
        for pass_id in sorted(
            row.turn for row in holders.select("turn").distinct().collect()
        ):
            pairs = checkpoint_bulk(
                _pairs(suspects, holders.filter(col("turn") == pass_id))
            )
            if not pairs.isEmpty():
                matches = matches.unionByName(verify_pairs(pairs))
                if (
                    suspects := _filter_unresolved_suspects(suspects, matches, params)
                ).isEmpty():
                    break
    return matches


def _find_suspects(
    texts_with_spans: DataFrame, candidate_spans: DataFrame, params: PassageParams
) -> DataFrame:
    def extract_shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice in slice_text_batch(batch["text"]):
            yield matching.extract_span_shingles(batch[row_slice], params)

    def build_suspects(repeats: np.ndarray) -> pa.RecordBatch:
        return matching.generate_suspects(repeats, params)

    n_shingles = (
        candidate_spans.agg(F.sum(col("stop") - col("start") + params.width)).first()[0]
        or 0
    )
    n_buckets = compute_bucket_count(
        texts_with_spans.sparkSession, n_shingles, RECORDS_PER_BUCKET
    )
    return find_repeat_occurrences(
        sort_partitions_deterministically(texts_with_spans),
        extract_shingles,
        matching.SHINGLE_DTYPE,
        n_buckets,
        build_suspects,
        matching.SUSPECT_SCHEMA,
    )


def _filter_unresolved_suspects(
    suspects: DataFrame, matches: DataFrame, params: PassageParams
) -> DataFrame:
    """Return suspects with at least one unmatched word, adding their overlapping matched word ranges as ``cuts``."""
    end = col("stop") + params.min_words - 1
    longest_matches = matches.groupBy("id", "start").agg(F.max(end).alias("end"))
    cuts_by_text = longest_matches.groupBy("id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("cuts")
    )
    covered_end = aggregate(
        "cuts",
        "start",
        lambda acc, span: greatest(acc, when(span["start"] <= acc, span["end"])),
    )
    joined = suspects.drop("cuts").join(
        broadcast_if_light(cuts_by_text, 2 * size("cuts")), "id", "left"
    )
    overlapping = F.filter(
        "cuts", lambda span: (span["start"] < end) & (span["end"] > col("start"))
    )
    unresolved = joined.withColumn("cuts", coalesce(overlapping, array())).filter(
        covered_end < end
    )
    return checkpoint_bulk(unresolved.withColumn("cuts", _merge_ranges("cuts")))


def _merge_ranges(cuts: str) -> Column:
    """Merge sorted ranges. The result is copied to every pair of a suspect, so it must not grow with the match count."""

    def merge_next(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(
        cuts, array().cast("array<struct<start:long,end:long>>"), merge_next
    )


def _holders(
    texts_with_spans: DataFrame,
    suspects: DataFrame,
    working_table: WorkingTable,
    params: PassageParams,
) -> DataFrame:
    """Return each probe occurrence with its preceding shingle (``source_before``) and assigned pass (``turn``)."""

    def extract_probe_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["text"])
        ):
            positions = matching.get_shingle_positions(
                matching.extract_span_shingles(rows, params)
            )
            yield positions.filter(
                broadcast_filters.value["shingles"].admits(positions["key"].to_numpy())
            )
            yield from matching.get_bridge_positions(
                rows, broadcast_filters.value["bridges"], params
            )

    spark = texts_with_spans.sparkSession
    probes = suspects.select("id", inline("probes")).groupBy("key")
    probes = checkpoint_bulk(
        probes.agg(F.max("id").alias("last"), F.max("anchor").alias("anchor"))
    )
    bridges = probes.filter(col("anchor").isNotNull()).select(
        explode(array("key", "anchor")).alias("key")
    )
    filters = {
        "shingles": KeyFilter.of(probes.filter(col("anchor").isNull())),
        "bridges": KeyFilter.of(bridges),
    }
    with scoped_broadcast(spark, filters) as broadcast_filters, bulk_step(spark):
        positions = broadcast_or_salted_join(
            texts_with_spans.mapInArrow(
                extract_probe_positions, matching.POSITION_SCHEMA
            ),
            probes.drop("anchor"),
            ["key"],
        )
        positions = working_table.advance(
            positions.filter(col("id") < col("last")).drop("last")
        )
        key_stats = positions.groupBy("key").agg(
            count_distinct("id").alias("n_holders"), F.min("id").alias("first")
        )
        hash_fraction = when(col("id") == col("first"), 0).otherwise(
            xxhash64("id") / 2.0**64 + 0.5
        )
        pass_id = floor(
            log(
                float(_GROWTH_FACTOR),
                greatest(hash_fraction * col("n_holders"), lit(1)),
            )
        ).alias("turn")
        source_columns = [
            col(name).alias(f"source_{name}") for name in ("pos", "last_pos", "before")
        ]
        holders = broadcast_or_salted_join(positions, key_stats, ["key"]).select(
            "key", col("id").alias("source"), *source_columns, pass_id
        )
        return working_table.advance(holders)


def _pairs(suspects: DataFrame, holders: DataFrame) -> DataFrame:
    """Pair suspects with earlier holders and compute alignment shifts, joining each shared run only at its start."""
    probes = suspects.select("id", "start", "stop", inline("probes"))
    first_sources = holders.groupBy("key", "source_before").agg(
        F.min("source").alias("first")
    )
    is_run_start = (col("before") == 0) | (col("before") != col("source_before"))
    run_starts = probes.join(broadcast_if_small(first_sources), "key").filter(
        is_run_start & (col("first") < col("id"))
    )
    pairs = holders.join(
        broadcast_if_light(run_starts, lit(4)), ["key", "source_before"]
    )
    min_shift = col("source_pos") - col("last_pos")
    max_shift = col("source_last_pos") - col("pos")
    bands = explode(
        sequence(floor(min_shift / CHUNK_SIZE), floor(max_shift / CHUNK_SIZE))
    )
    suspect_keys = ["id", "start", "stop"]
    pairs_by_band = (
        pairs.filter(col("source") < col("id"))
        .withColumn("band", bands)
        .groupBy(*suspect_keys, "source", "band")
    )
    min_shift = greatest(min_shift, col("band") * CHUNK_SIZE)
    max_shift = least(max_shift, (col("band") + 1) * CHUNK_SIZE - 1)
    aligned = pairs_by_band.agg(
        F.min(min_shift).alias("shift"), F.max(max_shift).alias("last_shift")
    ).drop("band")
    return aligned.join(suspects.select(*suspect_keys, "cuts").distinct(), suspect_keys)
