"""A merge-on-read table that supports upserts on plain files."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchframe.operators.relational import (
    latest_per_key,
    split_by_bloom_filter,
    union_by_name,
)
from pitchframe.sources import folders

# Limits the number of bucket IDs that a lookup collects to the driver.
_MAX_BUCKETS = 1 << 16


class _Part(NamedTuple):
    """A directory holding one batch's changes or a bucketed snapshot of a range of batches."""

    first: int
    last: int
    buckets: int = 0

    @classmethod
    def named(cls, name: str) -> "_Part":
        last_batch, *rest = map(int, name.split("-")[:-1])
        return (
            cls(rest[0], last_batch, rest[1]) if rest else cls(last_batch, last_batch)
        )

    @property
    def name(self) -> str:
        suffix = f"{self.first}-{self.buckets}-snapshot" if self.buckets else "changes"
        return f"{self.last:010d}-{suffix}"


class KeyedTable:
    """A table with one row per non-null key, stored as numbered batches of changed rows.

    An upsert writes only its input rows, and the highest batch containing a key holds its current
    row. A batch is committed once its write completes, so a failed job leaves the table unchanged.
    A job that computes batch n from ``before=n`` is idempotent.

    Large batches, and small ones once there are more than ``compact_after``, are compacted into
    snapshots bucketed by the first key column, at about ``bucket_bytes`` per bucket. A lookup reads
    only the buckets for its keys, and a snapshot is rewritten only once later changes reach its
    size. Directories superseded by a snapshot are no longer read and can be archived.

    Concurrent writers are not supported. Input DataFrames are evaluated more than once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        file_format: str = "parquet",
        file_options: Mapping[str, str] | None = None,
        compact_after: int = 16,
        bucket_bytes: int = 64 << 20,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._format = file_format
        self._options = dict(file_options or {})
        self._compact_after = compact_after
        self._bucket_bytes = bucket_bytes

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return max((part.last + 1 for part in self._parts()), default=0)

    def locations(self) -> list[str]:
        """Return the directories that make up the current table state."""
        return [self._location(part) for part in self._parts()]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state prior to batch ``before``.

        Only the changes are sorted for deduplication; the large base part is just filtered.
        """
        parts = self._parts(before)
        base_df, *change_dfs = self._numbered([self._scan(part) for part in parts])
        if not change_dfs:
            return base_df.drop("_batch")
        changes_df = union_by_name(change_dfs)
        unmatched_dfs = []
        if self._is_large(parts):
            base_df, *unmatched_dfs = split_by_bloom_filter(
                base_df, changes_df, self._keys
            )
        unchanged_df = base_df.join(
            changes_df.select(self._keys), self._keys, "left_anti"
        )
        return union_by_name(
            [*unmatched_dfs, unchanged_df, self._newest(changes_df)]
        ).select(self._schema.names)

    def rows_for(self, keys: DataFrame, before: int) -> DataFrame:
        """Look up the latest rows prior to batch ``before``, by full key or key prefix."""
        join_keys = [name for name in self._keys if name in keys.columns]
        versions_df = self.candidates(keys, before).join(
            keys.select(join_keys).distinct(), join_keys, "semi"
        )
        return self._newest(versions_df)

    def candidates(
        self, keys: DataFrame, before: int, *, sifted: bool = True
    ) -> DataFrame:
        """Return a superset of the stored row versions for the given keys, without a shuffle.

        Besides pruning buckets, the scan applies a min/max filter on the first key column, by which
        files are sorted. Large tables are also Bloom-filtered by key; pass ``sifted=False`` if the
        caller does its own filtering.
        """
        parts = self._parts(before)
        leading_key = self._schema[self._keys[0]]
        scans = []
        if parts:
            bounds = [
                agg_func(leading_key.name).cast("string") for agg_func in (F.min, F.max)
            ]
            finest_bucket_id = self._bucket(max(part.buckets or 1 for part in parts))
            *bounds, bucket_ids = keys.agg(
                *bounds, F.collect_set(finest_bucket_id)
            ).first()
            in_range = F.col(leading_key.name).between(
                *(F.lit(bound).cast(leading_key.dataType) for bound in bounds)
            )
            scans = [self._scan(part, bucket_ids).filter(in_range) for part in parts]
        join_keys = [name for name in self._keys if name in keys.columns]
        versions_df = union_by_name(self._numbered(scans))
        return (
            split_by_bloom_filter(versions_df, keys, join_keys)[0]
            if sifted and self._is_large(parts)
            else versions_df
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return rows whose key was not stored prior to batch ``before``. Keys must be unique."""
        return df.join(self.rows_for(df, before), self._keys, "left_anti")

    def newer_rows(self, df: DataFrame, order: Sequence[str], before: int) -> DataFrame:
        """Return each key's latest row by ``order``, if newer than any stored row (``previous``)."""
        stored_df = self.rows_for(df, before).select(
            *self._keys, F.struct("*").alias("previous")
        )
        stored_sort_key = F.struct(
            *(F.col("previous")[name].alias(name) for name in order)
        )
        joined_df = latest_per_key(df, self._keys, order).join(
            stored_df, self._keys, "left"
        )
        return joined_df.filter(
            F.col("previous").isNull() | (F.struct(*order) > stored_sort_key)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows as the given batch and return a scan of them. Keys must be unique."""
        self._compact(self._parts(before=batch_id))
        return self._write(
            df.select(self._schema.names).to(self._schema), _Part(batch_id, batch_id)
        )

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add increments, one row per key, to the stored values of a counter table."""
        stored_df = self.rows_for(increments_df, before=batch_id)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._keys
        ]
        self.upsert(
            union_by_name([stored_df, increments_df])
            .groupBy(*self._keys)
            .agg(*sum_exprs),
            batch_id,
        )

    def _compact(self, parts: list[_Part]) -> None:
        num_uncompacted = sum(not part.buckets for part in parts)
        if not num_uncompacted:
            return
        if (
            num_uncompacted <= self._compact_after
            and self._bytes(parts[-1]) < 2 * self._bucket_bytes
        ):
            return
        sizes, start = [self._bytes(part) for part in parts], len(
            parts
        ) - num_uncompacted
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        required_buckets = max(sum(sizes[start:]) / self._bucket_bytes, 1)
        num_buckets = min(2 ** math.ceil(math.log2(required_buckets)), _MAX_BUCKETS)
        scans = [self._scan(part) for part in parts[start:]]
        snapshot_df = (
            self._newest(union_by_name(self._numbered(scans)))
            if scans[1:]
            else scans[0]
        )
        self._write(snapshot_df, _Part(parts[start].first, parts[-1].last, num_buckets))

    def _write(self, df: DataFrame, part: _Part) -> DataFrame:
        partition_cols = ["bucket"] if part.buckets > 1 else []
        if partition_cols:
            df = df.withColumn("bucket", self._bucket(part.buckets)).hint(
                "rebalance", "bucket"
            )
        writer = (
            df.sortWithinPartitions(*partition_cols, *self._keys)
            .write.mode("overwrite")
            .partitionBy(partition_cols)
        )
        writer.options(**self._options).save(self._location(part), self._format)
        folders.mark_complete(self._spark, self._location(part))
        return self._scan(part)

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of committed parts that covers all batches, oldest first."""
        all_parts = map(_Part.named, folders.list_children(self._spark, self._folder))
        parts = []
        for part in sorted(
            all_parts, key=lambda part: (-part.last, part.first, -part.buckets)
        ):
            is_needed = before is None or part.last < before
            if is_needed and folders.is_complete(self._spark, self._location(part)):
                parts.insert(0, part)
                before = part.first
        return parts

    def _location(self, part: _Part) -> str:
        return f"{self._folder}/{part.name}"

    def _bytes(self, part: _Part) -> int:
        return folders.size_in_bytes(self._spark, self._location(part))

    def _is_large(self, parts: list[_Part]) -> bool:
        """Return whether the parts are large enough to justify a Bloom filter before a join."""
        return sum(map(self._bytes, parts)) > self._bucket_bytes / 4

    def _bucket(self, num_buckets: int) -> Column:
        leading_key = self._schema[self._keys[0]]
        return F.pmod(
            F.xxhash64(F.col(leading_key.name).cast(leading_key.dataType)),
            F.lit(num_buckets),
        )

    def _scan(self, part: _Part, bucket_ids: Sequence[int] | None = None) -> DataFrame:
        """Scan a part, optionally pruned to ``bucket_ids`` modulo the part's bucket count."""
        paths = [self._location(part)]
        if bucket_ids is not None and part.buckets > 1:
            required_dirs = {
                f"bucket={bucket_id % part.buckets}" for bucket_id in bucket_ids
            }
            existing_dirs = folders.list_children(self._spark, paths[0])
            paths = [
                f"{paths[0]}/{name}" for name in existing_dirs if name in required_dirs
            ]
        reader = self._spark.read.options(**self._options, recursiveFileLookup=True)
        return reader.load(
            [*map(folders.literal_path, paths)], self._format, self._schema
        )

    def _numbered(self, scans: list[DataFrame]) -> list[DataFrame]:
        """Add each scan's index as ``_batch``, using one empty DataFrame if there are no scans."""
        scans = scans or [self._spark.createDataFrame([], self._schema).limit(0)]
        return [
            scan.withColumn("_batch", F.lit(index)) for index, scan in enumerate(scans)
        ]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self._keys, ["_batch"]).select(
            self._schema.names
        )
