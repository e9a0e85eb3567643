"""A keyed Parquet table with exactly-once merges of numbered batches."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from widescore.operators.ordering import deduplicate_by_max
from widescore.sources import files

Combine = Callable[[DataFrame], DataFrame]

MANIFEST = "_manifest.json"


class StoredTable:
    """A merge-on-read table, hash-bucketed by some of its key columns. Each bucket is a list of Parquet directories.

    ``combine`` reduces rows to one per key, for example by summing them or keeping the latest. A merge appends a
    directory (a part) to each bucket the batch affects, and compacts an affected bucket into one part once it reaches
    ``max_parts``. Other buckets are neither read nor written, so the cost scales with the batch, not the table.

    A batch is committed once its manifest, which lists the active parts, is written: a replayed batch is skipped and a
    partially written one is rewritten. Concurrent writers are not supported. Parts missing from the latest manifest
    are no longer read, and their cleanup is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Combine,
        bucket_by: Sequence[str] = (),
        n_buckets: int = 32,
        max_parts: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._max_parts = max_parts
        self._bucket = (
            pmod(xxhash64(*bucket_by), lit(n_buckets)) if bucket_by else lit(0)
        )
        manifest_path = files.last_glob_match(spark, f"{path}/batch_*/{MANIFEST}")
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self._parts: dict[int, list[int]] = dict(manifest.get("parts", []))
        self.last_batch: int | None = manifest.get("batch_no")
        self.notes: dict[str, object] = manifest.get("notes", {})

    @property
    def next_batch(self) -> int:
        """The number following the last committed batch. Batches must arrive in ascending order, starting at 0."""
        return 0 if self.last_batch is None else self.last_batch + 1

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, with one row per key.

        ``only`` filters by key values. It must include every ``bucket_by`` column, and only matching buckets are read.
        """
        buckets = (
            self._parts.keys() if only is None else self._touched_by(only, self._parts)
        )
        df = (
            self._rows_of(buckets)
            if only is None
            else self._rows_of(buckets).join(only, only.columns, "left_semi")
        )
        return (
            self._combine(df)
            if any(len(self._parts[bucket]) > 1 for bucket in buckets)
            else df
        )

    def merge(
        self,
        batch_df: DataFrame,
        batch_no: int,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Insert new keys and update existing ones. ``notes`` is metadata committed with the batch."""
        if batch_no >= self.next_batch:
            full_buckets = [
                bucket
                for bucket, parts in self._parts.items()
                if len(parts) >= self._max_parts
            ]
            buckets_to_compact = self._touched_by(batch_df, full_buckets)
            self._commit(
                self._combine(self._rows_of(buckets_to_compact).unionByName(batch_df)),
                batch_no,
                buckets_to_compact,
                notes or {},
            )

    def replace(self, snapshot_df: DataFrame, batch_no: int) -> None:
        """Overwrite the table with a full snapshot as of a batch, for callers that derive it from ``read``."""
        if batch_no >= self.next_batch:
            self._commit(snapshot_df, batch_no, self._parts, {})

    def _touched_by(self, df: DataFrame, buckets: Collection[int]) -> list[int]:
        if not buckets:
            return []
        return [
            bucket
            for (bucket,) in df.select(self._bucket).distinct().collect()
            if bucket in buckets
        ]

    def _folder(self, batch_no: int) -> str:
        return f"{self._path}/batch_{batch_no:012d}"

    def _rows_of(self, buckets: Collection[int]) -> DataFrame:
        part_dirs = [
            f"{self._folder(part)}/bucket={bucket}"
            for bucket in buckets
            for part in self._parts[bucket]
        ]
        return self._spark.read.schema(self._schema).parquet(*part_dirs)

    def _commit(
        self,
        df: DataFrame,
        batch_no: int,
        replaced_buckets: Collection[int],
        notes: Mapping[str, object],
    ) -> None:
        batch_dir = self._folder(batch_no)
        df.withColumn("bucket", self._bucket).hint("rebalance", "bucket").write.parquet(
            batch_dir, "overwrite", "bucket"
        )
        parts = {
            bucket: list(batch_nos)
            for bucket, batch_nos in self._parts.items()
            if bucket not in replaced_buckets
        }
        for name in files.glob_names(self._spark, f"{batch_dir}/bucket=*"):
            parts.setdefault(int(name.removeprefix("bucket=")), []).append(batch_no)
        manifest = {
            "batch_no": batch_no,
            "parts": list(parts.items()),
            "notes": {**self.notes, **notes},
        }
        files.write_text_atomic(
            self._spark, f"{batch_dir}/{MANIFEST}", json.dumps(manifest)
        )
        self.last_batch, self._parts, self.notes = batch_no, parts, manifest["notes"]


class UpsertTable(StoredTable):
    """A stored table with upsert semantics: each key keeps the row from its latest batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **layout,
    ):
        versioned_schema = StructType([*schema, StructField("batch_no", LongType())])
        super().__init__(
            spark,
            path,
            versioned_schema,
            lambda df: deduplicate_by_max(df, keys, ["batch_no"]),
            **layout,
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        return super().read(only).drop("batch_no")

    def merge(
        self,
        batch_df: DataFrame,
        batch_no: int,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        super().merge(
            batch_df.withColumn("batch_no", lit(batch_no).cast("long")), batch_no, notes
        )
