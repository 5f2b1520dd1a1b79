"""Versioned tables that support compaction and upserts with snapshot isolation for readers.

Streaming appends are immutable, plain Parquet files directly under the table directory. Spark
cannot atomically replace a subset of those files, so rewrites go to new directories. A versioned
manifest lists the active directories and records how much of the appended data they replace::

    _upkeep/data/write=w1f3.../window_date=2025-01-01/part-....parquet
    _upkeep/versions/version=7/_note.json

Commits use optimistic concurrency: if two rewrites share a base version, the second fails. Streams
can keep appending during a rewrite. A named table is also exposed to plain SQL as a catalog view.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import LongType, StructType

from sensorlake.schemas import optional
from sensorlake.sources import catalog
from sensorlake.sources.journal import (
    BATCH_COLUMN,
    Journal,
    CommitLog,
    TableError,
    enforce_schema,
    read_partition_dirs,
)

# Key of the high-water mark up to which appended rows have been compacted.
_COMPACTED_THROUGH = "taken_in"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table's rewritten data. ``marks`` holds the high-water mark of each input."""

    number: int = -1
    columns: str = ""
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    name: str | None = None


class Table:
    """A versioned table at ``path``, partitioned by ``partitions``. Jobs append through its ``journal``."""

    # Column of the appended data whose values strictly increase from one batch to the next.
    position = BATCH_COLUMN
    # Derived columns exposed in the SQL view, mapped to their expressions.
    derived: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: Mapping[str, Column] | None = None,
        journal_cls: type[Journal] = Journal,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitions = dict(partitions or {})
        self.journal = journal_cls(spark, self.path, schema, partitions)
        self._data = f"{self.path}/_upkeep/data"
        self._versions = CommitLog(spark, f"{self.path}/_upkeep/versions", "version")
        self._storage = self._versions.storage

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default."""
        return TableVersion(**self._versions.note(number))

    def exists(self) -> bool:
        return self._versions.last() >= 0

    def existing(self) -> Self:
        """Return this table, or raise if it is missing, so that a wrong path is not mistaken for an empty table."""
        if not self.exists():
            raise TableError(f"there is no table at {self.path}")
        return self

    def create_if_missing(self, name: str | None = None) -> Self:
        """Create the table if it is missing. With ``name``, also create its catalog view and database."""
        schema_string = self.schema.simpleString()
        if not self.exists():
            self._versions.publish(
                self._versions.draft(), 0, vars(TableVersion(0, schema_string))
            )
        if (version := self.version()).columns != schema_string:
            raise TableError(
                f"{self.path} has columns {version.columns}, not {schema_string}"
            )
        if name:
            name = catalog.qualify_name(self.spark, name)
            if not self._may_use(name):
                raise TableError(f"the name {name} is taken by another table")
            if name != version.name:
                self.commit(replace(version, name=name), [])
            else:
                self._update_view()
        return self

    def read(
        self, directories: Sequence[str] | None = None, *, with_partitions: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table, or only the given rewritten ``directories``. Later changes are not visible.

        ``with_partitions`` includes the partition columns, so that filters on them can prune partitions.
        """
        schema = self._partitioned_schema if with_partitions else self.schema
        if directories is not None:
            return read_partition_dirs(
                self.spark,
                self._data,
                [f"{self._data}/{folder}" for folder in directories],
                schema,
            )
        version = self.version()
        return self.read(version.folders, with_partitions=with_partitions).union(
            self._appended(version, schema).drop(self.position)
        )

    def settled(self) -> TableVersion:
        """Compact all rows appended so far and return the resulting version as the base for a rewrite."""
        base = self.version()
        appended_df = self._appended(base, self.schema)
        max_position = appended_df.agg(F.max(self.position)).first()[0]
        if max_position is None:
            return base
        return self.commit(
            base,
            self.restage(appended_df.drop(self.position)),
            **{_COMPACTED_THROUGH: max_position},
        )

    def folders_like(self, base: TableVersion, df: DataFrame) -> list[str]:
        """Return the directories of the partitions that ``df`` touches. Date-based partitioning keeps these few."""
        if not base.folders:
            return []
        partitions_df = (
            df.withColumns(self.partitions)
            .selectExpr(self._folder_name(*self.partitions))
            .distinct()
        )
        affected_partitions = {name for (name,) in partitions_df.collect()}
        return [
            folder
            for folder in base.folders
            if partition_of(folder) in affected_partitions
        ]

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` into few files per partition, sorted by the table's first column.

        Spark splits oversized partitions. Sorting lets later scans skip row groups.
        """
        rebalanced_df = df.withColumns(self.partitions).hint(
            "rebalance", *self.partitions
        )
        return rebalanced_df.sortWithinPartitions(
            *self.partitions, self.schema.names[0]
        )

    def stage(self, df: DataFrame, prefix: str = "w") -> list[str]:
        """Write ``df`` to new directories, not yet visible to readers, and return them for ``commit``."""
        folders = [f"write={prefix}{uuid.uuid4().hex}"]
        output_df = enforce_schema(df, self.schema).withColumns(self.partitions)
        output_df.write.parquet(
            f"{self._data}/{folders[0]}", partitionBy=list(self.partitions)
        )
        for _ in self.partitions:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._storage.names(f"{self._data}/{parent}")
            ]
        return folders

    def restage(self, df: DataFrame) -> list[str]:
        """Stage a clustered copy of existing rows and verify by checksum that none were lost, added or changed."""
        observation = Observation()
        folders = self.stage(
            self.clustered(df.observe(observation, *_checksum_exprs(df.columns)))
        )
        checksum = _compute_checksum(self.read(folders))
        # Observed metrics may be missing for empty input or double-count retried tasks. Only then is the source rescanned.
        if not (
            checksum["rows"] and checksum == observation.get
        ) and checksum != _compute_checksum(df):
            raise TableError(
                f"the rewritten rows of {self.path} differ from the original"
            )
        return folders

    def commit(
        self,
        base: TableVersion,
        add: Sequence[str],
        drop: Sequence[str] = (),
        **marks: int,
    ) -> TableVersion:
        """Atomically replace the ``drop`` directories with ``add``. Raise if ``base`` is no longer the latest version."""
        dropped = set(drop)
        folders = [folder for folder in base.folders if folder not in dropped] + list(
            add
        )
        new_version = TableVersion(
            base.number + 1,
            self.schema.simpleString(),
            folders,
            base.marks | marks,
            base.name,
        )
        is_latest = self._versions.last() == base.number
        if not (
            is_latest
            and self._versions.publish(
                self._versions.draft(), new_version.number, vars(new_version)
            )
        ):
            raise TableError(
                f"another job changed {self.path} meanwhile; run this again"
            )
        self._update_view()
        return new_version

    def overwrite(self, df: DataFrame) -> None:
        base = self.settled()
        self.commit(base, self.stage(df), base.folders)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        base = self.settled()
        staged = self.stage(self.clustered(df))
        affected_partitions = set(map(partition_of, staged))
        self.commit(
            base,
            staged,
            [
                folder
                for folder in base.folders
                if partition_of(folder) in affected_partitions
            ],
        )

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """Return the directories needed only by versions before the last ``keep_versions``, in safe deletion order."""
        expired_versions = self._versions.numbers()[: -max(keep_versions, 1)]
        if not expired_versions:
            return []
        oldest_retained = self.version(expired_versions[-1] + 1)
        unreferenced = {
            folder
            for number in expired_versions
            for folder in self.version(number).folders
        }.difference(oldest_retained.folders)
        compacted_batches = (
            number
            for number in self._spare_batches()
            if number <= oldest_retained.marks.get(_COMPACTED_THROUGH, -1)
        )
        paths = [
            *(f"{self._data}/{folder}" for folder in sorted(unreferenced)),
            *map(self.journal.folder, compacted_batches),
        ]
        return [
            *filter(self._storage.exists, paths),
            *map(self._versions.folder, expired_versions),
        ]

    def statements(self, name: str) -> list[str]:
        """Return the Spark SQL statements that define view ``name`` over the current version and later appends."""
        version = self.version()
        path = self._storage.qualified(self.path)
        columns = [
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self._partitioned_schema
        ]
        select_clause = f"SELECT {', '.join([*columns, *(f'{sql} AS {alias}' for alias, sql in self.derived.items())])}"
        setup_statements, appended_ref = self._appended_in_sql(name)
        query = f"{select_clause} FROM {appended_ref} WHERE {self._not_taken_in(version.marks.get(_COMPACTED_THROUGH, -1))}"
        if version.folders:
            active_folders = ", ".join(map(catalog.quoted, version.folders))
            active_filter = (
                f"{self._folder_name('write', *self.partitions)} IN ({active_folders})"
            )
            query += f" UNION ALL {select_clause} FROM {catalog.parquet_table_ref(self.spark, self._data)} WHERE {active_filter}"
        return catalog.build_view_statements(name, path, query, setup_statements)

    def _appended(self, version: TableVersion, schema: StructType) -> DataFrame:
        """Return the appended rows not yet compacted into ``version``, with their position column."""
        read_schema = StructType(
            [*self._partitioned_schema, optional(self.position, LongType())]
        )
        df = read_partition_dirs(
            self.spark, self.path, [self.path] * self._has_appended(), read_schema
        )
        return df.filter(
            self._not_taken_in(version.marks.get(_COMPACTED_THROUGH, -1))
        ).select(*schema.names, self.position)

    def _has_appended(self) -> bool:
        return self.journal.last() >= 0

    def _not_taken_in(self, high_water_mark: int) -> str:
        return f"{self.position} > {high_water_mark}"

    def _appended_in_sql(self, name: str) -> tuple[list[str], str]:
        """Return the setup statements and the SQL table reference for the appended rows."""
        # Spark SQL needs a file to infer a directory's schema, so always keep an empty placeholder.
        placeholder_dir = "/".join(
            [
                self.journal.folder(-1),
                *(f"{column}={_NULL_PARTITION}" for column in self.partitions),
            ]
        )
        if not self._storage.exists(f"{placeholder_dir}/_SUCCESS"):
            self.read([]).drop(*self.partitions).write.parquet(
                placeholder_dir, "append"
            )
        return [], catalog.parquet_table_ref(self.spark, self.path)

    def _spare_batches(self) -> list[int]:
        return self.journal.expired()

    @cached_property
    def _partitioned_schema(self) -> StructType:
        return self.read([]).withColumns(self.partitions).schema

    def _folder_name(self, *partition_columns: str) -> str:
        parts = "".join(
            f", '{column}=' || coalesce(string({column}), '{_NULL_PARTITION}')"
            for column in partition_columns
        )
        return f"concat_ws('/'{parts})"

    def _may_use(self, name: str) -> bool:
        return catalog.get_table_path(self.spark, name) in (
            None,
            self._storage.qualified(self.path),
        )

    def _update_view(self) -> None:
        """Refresh the catalog view until it reflects the latest version, in case of concurrent commits."""
        view_version = None
        while (
            (version := self.version()).name
            and version != view_version
            and self._may_use(version.name)
        ):
            catalog.run_statements(self.spark, self.statements(version.name))
            view_version = version


def partition_of(folder: str) -> str:
    """Return the ``name=value`` partition path of a rewritten directory."""
    return folder.partition("/")[2]


def _compute_checksum(df: DataFrame) -> dict:
    return df.agg(*_checksum_exprs(df.columns)).first().asDict()


def _checksum_exprs(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count and sum of row hashes, both independent of row order and file layout."""
    return [
        count("*").alias("rows"),
        F.sum(xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"),
    ]
