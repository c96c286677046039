"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, and cannot read the table it
replaces. So every write here goes to a new directory, and then commits a small version file listing
the directories that make up the table::

    transactions/load=3f2a.../month_key=202401/part-*.parquet
    transactions/_versions/00000002.json

Readers see the latest version, so a change becomes visible atomically with its commit metadata
(which deliveries or stream batches it includes). Nothing is ever deleted; ``unused_folders`` lists
what a retention job can remove. A table must have one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.session import new_scratch_path, run_concurrently
from cardlens.sources.folder import HadoopFolder
from cardlens.sources.lookup_keys import (
    MONTH,
    PURCHASE_DATE,
    with_lookup_keys,
    without_lookup_keys,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS_DIR = "_versions"
_PATCH_COLUMN = "patch_no"

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    patch_key: str | None = None


class Table:
    """A versioned Parquet table, partitioned by ``month_key`` if it has that column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._folder = HadoopFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest().number > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata accumulated since the last full load."""
        return self._latest().notes

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        return without_lookup_keys(self.name, self.read_with_keys())

    def read_with_keys(self) -> DataFrame:
        """Like :meth:`read`, but include the table's :mod:`cardlens.sources.lookup_keys`."""
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        df = self._read(version.folders, StructType.fromJson(version.schema))
        if not version.patches:
            return df
        patches_df = self._read_patches(version, version.patches).drop(_PATCH_COLUMN)
        unchanged_df = df.join(
            patches_df.select(version.patch_key), version.patch_key, "left_anti"
        )
        return patches_df.unionByName(unchanged_df)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> "Table":
        """Overwrite both the table's data and its commit metadata (a full load)."""
        return self._write(df, _TableVersion(self._latest().number), [], metadata)

    def rewrite(self, df: DataFrame, metadata: CommitMetadata | None = None) -> "Table":
        """Overwrite the table's data, merging ``metadata`` into the existing commit metadata."""
        return self.replace(df, {**self.notes(), **(metadata or {})})

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> "Table":
        """Append rows and commit metadata, creating the table if needed.

        Schemas are merged; columns missing from either side are read as null.
        """
        if self._latest().patches:
            self.rewrite(self.read_with_keys())
        base = self._latest()
        return self._write(df, base, base.folders, metadata)

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[str | None],
        metadata: CommitMetadata | None = None,
    ) -> "Table":
        """Overwrite the given month partitions with ``df``, leaving all others untouched."""
        base = self._latest()
        suffixes = tuple(f"/{MONTH}={month or _NULL_PARTITION}" for month in months)
        retained = [folder for folder in base.folders if not folder.endswith(suffixes)]
        return self._write(df, base, retained, metadata)

    def patch(
        self, df: DataFrame, key: str, metadata: CommitMetadata | None = None
    ) -> "Table":
        """Upsert ``df`` as a merge-on-read patch that supersedes all rows with matching keys."""
        base = self._latest()
        if MONTH in df.columns or base.patch_key not in (None, key):
            raise ValueError("only a table without months is patched, and by one key")
        columns = StructType.fromJson(base.schema).names
        keyed_df = with_lookup_keys(self.name, df)
        new_patches = self._store(
            keyed_df.select(*columns, F.lit(base.number).alias(_PATCH_COLUMN))
        )
        return self._save(
            base, metadata, patches=base.patches + new_patches, patch_key=key
        )

    def compact(
        self,
        max_folders: int = 16,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Table":
        """Compact the small directories of each partition that has more than ``max_folders``.

        An unpartitioned table counts as one partition. ``combine`` may aggregate the compacted rows.
        If there are more than ``max_folders`` patches, those are compacted instead, or merged into
        the base table once they exceed a quarter of its size.
        """
        base = self._latest()
        if len(base.patches) > max_folders:
            if 4 * self._bytes(base.patches) > self._bytes(base.folders):
                return self.rewrite(self.read_with_keys().hint("rebalance"))
            to_compact = self._small_pieces(base.patches)
            merged = self._store(self._read_patches(base, to_compact).hint("rebalance"))
            return self._save(
                base, None, patches=sorted({*base.patches} - {*to_compact}) + merged
            )
        folders_by_month = defaultdict(list)
        for folder in base.folders:
            folders_by_month[folder.partition("/")[2]].append(folder)
        fragmented = [
            folders
            for folders in folders_by_month.values()
            if len(folders) > max_folders
        ]
        if not fragmented:
            return self
        to_compact = [
            folder for folders in fragmented for folder in self._small_pieces(folders)
        ]
        df = self._read(to_compact, StructType.fromJson(base.schema))
        df = df if combine is None else combine(df)
        compacted_df = df if MONTH in df.columns else df.hint("rebalance")
        return self._write(
            compacted_df, base, sorted({*base.folders} - {*to_compact}), None
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories: superseded data, aborted writes and in-progress writes."""
        loads = [name for name in self._folder.list() if name.startswith("load=")]
        stored = {
            folder for load in loads for folder in self._month_folders(load) or [load]
        }
        latest = self._latest()
        return [
            f"{self.path}/{name}"
            for name in sorted(stored - {*latest.folders, *latest.patches})
        ]

    def _bytes(self, folders: list[str]) -> int:
        return sum(map(self._folder.size, folders))

    def _small_pieces(self, folders: list[str]) -> list[str]:
        """Select the directories to compact.

        To limit write amplification, repeatedly skip the largest while it exceeds the rest combined.
        """
        sizes = {folder: self._folder.size(folder) for folder in folders}
        candidates = sorted(folders, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            nulls = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *schema.names
        )

    def _read_patches(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        df = self._read(
            folders, StructType.fromJson(version.schema).add(_PATCH_COLUMN, "integer")
        )
        latest_df = df.groupBy(version.patch_key).agg(
            F.max(_PATCH_COLUMN).alias(_PATCH_COLUMN)
        )
        return df.join(latest_df, latest_df.columns, "left_semi").select(df.columns)

    def _write(
        self,
        df: DataFrame,
        base: _TableVersion,
        retained: list[str],
        metadata: CommitMetadata | None,
    ) -> "Table":
        if self.name == "transactions":
            # Recompute the purchase date, since rows added by a merge do not have one yet.
            df = df.drop(PURCHASE_DATE)
        df = with_lookup_keys(self.name, df)
        schema = (
            _merge_schemas(StructType.fromJson(base.schema), df.schema)
            if retained
            else df.schema
        )
        return self._save(
            base,
            metadata,
            schema=schema.jsonValue(),
            folders=retained + self._store(df),
        )

    def _store(self, df: DataFrame) -> list[str]:
        load = f"load={uuid.uuid4()}"
        if MONTH not in df.columns:
            df.write.parquet(f"{self.path}/{load}")
            return [load]
        # Rebalancing splits large partitions and coalesces small ones, giving evenly sized files.
        df.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(
            f"{self.path}/{load}"
        )
        return self._month_folders(load)

    def _save(
        self, base: _TableVersion, metadata: CommitMetadata | None, **changes: Any
    ) -> "Table":
        number = base.number + 1
        merged_metadata = {**base.notes, **(metadata or {})}
        version = {
            **asdict(base),
            **changes,
            "number": number,
            "notes": merged_metadata,
        }
        self._folder.create(f"{_VERSIONS_DIR}/{number:08d}.json", json.dumps(version))
        return self

    def _month_folders(self, load: str) -> list[str]:
        return [
            f"{load}/{name}"
            for name in self._folder.list(load)
            if name.startswith(MONTH)
        ]

    def _latest(self) -> _TableVersion:
        name = self._folder.last(f"{_VERSIONS_DIR}/*.json")
        if name is None:
            return _TableVersion()
        return _TableVersion(**json.loads(self._folder.read(f"{_VERSIONS_DIR}/{name}")))


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, raising if the schemas are incompatible."""
    if (MONTH in existing.names) != (MONTH in incoming.names):
        raise ValueError(f"either all rows of a table have a {MONTH} or none")
    for name in {*existing.names} & {*incoming.names}:
        if existing[name].simpleString() != incoming[name].simpleString():
            raise ValueError(
                f"column {name} is stored as {existing[name].dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )


class Warehouse:
    """A directory of tables. Defaults to a new path in the cluster's shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            new_scratch_path(spark, "warehouse") if path is None else path.rstrip("/")
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def replace_all(self, **tables: DataFrame) -> "Warehouse":
        """Overwrite several tables concurrently. Commits are atomic per table, not across tables."""
        writes = [partial(self[name].replace, df) for name, df in tables.items()]
        run_concurrently(self.spark, *writes)
        return self


def get_distinct_months(df: DataFrame) -> list[str | None]:
    """Return the distinct month keys. Their low cardinality makes them safe to collect."""
    return [row[MONTH] for row in df.select(MONTH).distinct().collect()]


def in_months(months: Collection[str | None]) -> Column:
    """Build a partition-pruning filter for the given months. ``None`` matches undated rows."""
    predicate = F.col(MONTH).isin([month for month in months if month is not None])
    return predicate | F.isnull(MONTH) if None in months else predicate
