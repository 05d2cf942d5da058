"""Manifest-based Parquet tables that jobs write to incrementally."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from threadmood.sources import files
from threadmood.sources.tables import get_overwrite_writer

PARTS_PER_MERGE = 16


class _TablePart(NamedTuple):
    """A data directory, identified by its compaction ``level`` and the last ``commit`` it holds."""

    level: int
    commit: int


@dataclass(frozen=True)
class ManifestTable:
    """A table of numbered commits, each a directory that becomes visible once a manifest lists it.

    Writes are atomic: a partial write leaves the table unchanged. With a ``key``, writes are
    upserts: the latest row for a key supersedes earlier ones. Concurrent writers are not supported.
    Streams pass their batch ID as ``commit``, so that replaying a batch is idempotent.

    Unless ``merges`` is False, every 16 parts at one level are compacted into one at the next. This
    keeps directories scanned per read and rewrites per row logarithmic in the number of commits.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    merges: bool = True

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._manifest()[1]

    def write(self, df: DataFrame, commit: int | None = None) -> None:
        """Append the rows, or upsert them if the table has a key. Keys must be unique in ``df``."""
        self._commit(df, commit, keeps_earlier=True)

    def replace(self, df: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table's contents with ``df``."""
        self._commit(df, commit, keeps_earlier=False)

    def compact(self) -> None:
        """Merge all parts into one. Only the table's writer may do this."""
        version, parts = self._manifest()
        if len(parts) > 1:
            self._publish(version + 1, [self._merge(parts)])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._read(self._manifest()[1])

    def _read(self, parts: list[_TablePart]) -> DataFrame:
        # limit(0) lets the optimiser detect the empty relation and eliminate joins against it.
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        if not parts:
            return empty_df
        if self.key and len(parts) > 1:
            return self._apply(self._scan(parts[:1]), self._scan(parts[1:])).select(
                empty_df.columns
            )
        return self._scan(parts).select(empty_df.columns)

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert the latest change for each key into the base.

        Only the changes are ranked, so the base needs no shuffle while the change set is small.
        """
        latest_first_window = Window.partitionBy(*self.key).orderBy(desc("commit"))
        ranked_df = changes_df.withColumn(
            "_age", row_number().over(latest_first_window)
        )
        changed_keys_df = changes_df.select(
            *(col(name).alias(f"_{name}") for name in self.key)
        )
        join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in self.key]
        unchanged_df = base_df.join(changed_keys_df, join_conditions, "left_anti")
        return unchanged_df.unionByName(ranked_df.filter("_age = 1").drop("_age"))

    def _commit(self, df: DataFrame, commit: int | None, keeps_earlier: bool) -> None:
        version, parts = self._manifest()
        next_commit = parts[-1].commit + 1 if parts else 0
        if commit is not None and commit < next_commit:
            return
        new_part = self._store(
            df, _TablePart(0, next_commit if commit is None else commit)
        )
        parts = [*parts, new_part] if keeps_earlier else [new_part]
        while (
            self.merges
            and sum(p.level == parts[-1].level for p in parts) >= PARTS_PER_MERGE
        ):
            parts[-PARTS_PER_MERGE:] = [self._merge(parts[-PARTS_PER_MERGE:])]
        self._publish(version + 1, parts)

    def _merge(self, parts: list[_TablePart]) -> _TablePart:
        return self._store(
            self._read(parts), _TablePart(parts[0].level + 1, parts[-1].commit)
        )

    def _store(self, df: DataFrame, part: _TablePart) -> _TablePart:
        part_dir = self._folder(part)
        get_overwrite_writer(df, part_dir).partitionBy(*self.partition_by).parquet(
            part_dir
        )
        return part

    def _publish(self, version: int, parts: list[_TablePart]) -> None:
        """Write the manifest, alternating between two files so one survives a partial write."""
        files.write_json(
            self.spark, f"{self.path}/manifest-{version % 2}.json", [version, parts]
        )

    def _manifest(self) -> tuple[int, list[_TablePart]]:
        manifests = [[0, []]]
        for slot in (0, 1):
            with suppress(FileNotFoundError, ValueError):
                manifests.append(
                    files.read_json(self.spark, f"{self.path}/manifest-{slot}.json")
                )
        version, parts = max(manifests)
        return version, [_TablePart(*part) for part in parts]

    def _folder(self, part: _TablePart) -> str:
        return f"{self.path}/level={part.level}/commit={part.commit}"

    def _scan(self, parts: list[_TablePart]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, level int, commit bigint")
        return reader.option("basePath", self.path).parquet(*map(self._folder, parts))
