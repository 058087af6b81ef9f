"""Date-partitioned Parquet tables with atomic writes.

Each write creates one *part* per date, ``_data/write=<id>/date=<date>/``, and then commits a small
manifest listing the parts of each partition. A job that fails midway leaves the table unchanged,
and readers are isolated from writers. This module never deletes or overwrites files; see
:meth:`Table.unused_folders`. Plain Parquet readers skip ``_data``, so they cannot mistake replaced
rows for current ones. A table supports one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aneroid.functions import clock
from aneroid.sources.files import Folder
from aneroid.sources.keys import KeySet
from aneroid.sources.overlap import run_concurrently

# The partition for rows without a timestamp.
DEFAULT_PARTITION_DATE = date(1970, 1, 1)

# Maximum number of parts in a partition before a merge or an upsert compacts it.
MAX_PARTS = 16

WritesByDate = dict[date, list[str]]

_log = logging.getLogger(__name__)


def _partition_date(df: DataFrame, time_col: str) -> Column:
    return (
        F.col(time_col)
        if dict(df.dtypes)[time_col] == "date"
        else clock.utc_date(time_col)
    )


def collect_distinct_dates(df: DataFrame, *time_cols: str) -> set[date]:
    """Collect the distinct UTC dates in the given columns: at most one value per calendar day."""
    dates = F.array_compact(
        F.array(*[_partition_date(df, time_col) for time_col in time_cols])
    )
    return {day for (day,) in df.select(F.explode(dates)).distinct().collect()}


def _merge_writes(left: WritesByDate, right: WritesByDate) -> WritesByDate:
    return {day: left.get(day, []) + right.get(day, []) for day in sorted(left | right)}


def _parse_version(version: str | None) -> int:
    return int(version.split(".")[0]) if version else 0


class Table:
    """The table at ``path``, partitioned by the UTC date of the ``dated_by`` column.

    A missing table reads as empty and is created by its first write. Columns of ``schema`` that
    are missing from the input are stored as null. A write with a ``label`` is applied at most once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.data_path = f"{self.path}/_data"
        self.schema = StructType.fromDDL(schema)
        self.dated_by = dated_by
        self._versions = Folder(spark, f"{self.path}/_versions")

    def parts(self, dates: Collection[date] | None = None) -> WritesByDate:
        """Return the current write ids of each partition, optionally limited to ``dates``."""
        parts = self._parts_at(self._version())
        return {day: parts[day] for day in parts if dates is None or day in dates}

    def write_count(self) -> int:
        """Return the number of committed writes."""
        return _parse_version(self._version())

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._version() is not None

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the given dates (default: all), unaffected by later writes."""
        return self._scan(self.parts(dates)).select(*self.schema.names)

    def matching(
        self, keys: KeySet, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys``, optionally limited to ``dates``."""
        return keys.among(self.read(dates)) if self.parts(dates) else self.read(dates)

    def dates_between(self, start: datetime | None, end: datetime | None) -> set[date]:
        """Return the stored partition dates that overlap a time range. ``None`` means unbounded."""
        start_date = clock.as_utc(start).date() if start else date.min
        end_date = clock.as_utc(end).date() if end else date.max
        return {day for day in self.parts() if start_date <= day <= end_date}

    def dates_for(self, df: DataFrame) -> set[date]:
        """Return the partition dates that ``df`` would be written to."""
        if not self.dated_by:
            return {DEFAULT_PARTITION_DATE}
        return collect_distinct_dates(self._with_date(df), "date")

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, filling missing columns with null."""
        quoted = {name: f"`{name}`" for name in df.columns}
        columns = [
            f"CAST({quoted.get(name, 'NULL')} AS {field.dataType.simpleString()}) AS `{name}`"
            for name, field in zip(self.schema.names, self.schema, strict=True)
        ]
        return df.selectExpr(*columns)

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label has only letters, digits, - and _, unlike {label!r}"
            )
        return self._versions.last_name(f"*.{label}.json") is not None

    def append(
        self, df: DataFrame, label: str | None = None, rebalance: bool = True
    ) -> None:
        """Append rows. Pass ``rebalance=False`` if they are already partitioned by time."""
        if not (label and self.has_applied(label)):
            self._publish(self._version(), self._write_files(df, rebalance), {}, label)

    def append_new(
        self, df: DataFrame, key: Sequence[str], within_dates: bool = False
    ) -> None:
        """Append the rows whose ``key`` is not already in the table.

        If a key always maps to the same date, set ``within_dates`` to skip other partitions.
        """
        existing = self.matching(
            KeySet(df, key), self.dates_for(df) if within_dates else None
        )
        self.append(df.join(existing.select(*key), list(key), "anti"))

    def upsert(
        self,
        df: DataFrame,
        keys: KeySet,
        dates: Collection[date] | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Replace the rows matching ``keys`` with ``df``, and return the new rows as stored.

        Only parts containing a matching key are rewritten. Their remaining rows are stored apart
        from the new rows, which are the most likely to be updated next. If the keys are known to
        occur only on certain ``dates``, other partitions are skipped. Pass ``rebalance=False`` if
        ``df`` spans few dates and comes directly from a shuffle.
        """
        version = self._version()
        parts = self.parts(dates)
        new_parts, (stale_parts, rewritten_parts) = run_concurrently(
            self.spark,
            lambda: self._write_files(df, rebalance),
            lambda: self._write_without(keys, parts),
        )
        self._publish(version, _merge_writes(rewritten_parts, new_parts), stale_parts)
        return self._scan(new_parts).select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        dates: Collection[date] | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df``."""
        if not (label and self.has_applied(label)):
            self._publish(
                self._version(), self._write_files(df), self.parts(dates), label
            )

    @contextmanager
    def replacing(
        self, df: DataFrame, dates: Collection[date] | None
    ) -> Iterator[DataFrame]:
        """Like :meth:`replace`, but yield the staged rows and commit on successful exit."""
        version = self._version()
        new_parts = self._write_files(df)
        yield self._scan(new_parts).select(*self.schema.names)
        self._publish(version, new_parts, self.parts(dates))

    def replace_from(self, df: DataFrame, start: datetime) -> None:
        """Overwrite the rows at or after ``start`` with the rows of ``df`` in that range."""
        dates = self.dates_between(start, None)
        is_recent = F.col(self.dated_by) >= clock.literal(start)
        retained = self.read(dates).filter(~is_recent)
        self.replace(retained.unionByName(self.conform(df).filter(is_recent)), dates)

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folders, which can be deleted while the table is idle."""
        in_use = {
            (f"write={write_id}", f"date={day}")
            for day, write_ids in self.parts().items()
            for write_id in write_ids
        }
        return [
            f"{self.data_path}/{write_dir}/{date_dir}"
            for write_dir in Folder(self.spark, self.data_path).names("write=*")
            for date_dir in Folder(self.spark, f"{self.data_path}/{write_dir}").names(
                "{date=*,_temporary}"
            )
            if (write_dir, date_dir) not in in_use
        ]

    def _version(self) -> str | None:
        return self._versions.last_name("*.json")

    def _state_at(self, version: str | None) -> dict:
        return (
            json.loads(self._versions.read_text(version)) if version else {"parts": {}}
        )

    def _parts_at(self, version: str | None) -> WritesByDate:
        parts = self._state_at(version)["parts"]
        return {date.fromisoformat(day): write_ids for day, write_ids in parts.items()}

    def _write_without(
        self, keys: KeySet, parts: WritesByDate
    ) -> tuple[WritesByDate, WritesByDate]:
        """Rewrite affected parts without ``keys``; return the old and the uncommitted new parts."""
        if not parts:
            return {}, {}
        matched_parts = (
            keys.among(self._scan(parts)).groupBy("date").agg(F.collect_set("write"))
        )
        stale_parts = {
            day: write_ids if len(parts[day]) < MAX_PARTS else parts[day]
            for day, write_ids in matched_parts.collect()
        }
        if not stale_parts:
            return {}, {}
        # Stored rows are already grouped by date, so a shuffle is only needed for compaction.
        needs_compaction = any(len(parts[day]) >= MAX_PARTS for day in stale_parts)
        return stale_parts, self._write_files(
            keys.removed_from(self._scan(stale_parts)), rebalance=needs_compaction
        )

    def _with_date(self, df: DataFrame) -> DataFrame:
        date_cols = [_partition_date(df, self.dated_by)] if self.dated_by else []
        return df.withColumn(
            "date", F.coalesce(*date_cols, F.lit(DEFAULT_PARTITION_DATE))
        )

    def _scan(self, parts: WritesByDate) -> DataFrame:
        """Read the given parts, including the ``write`` and ``date`` partition columns."""
        names = [
            f"write={write_id}/date={day}" for day in parts for write_id in parts[day]
        ]
        if not names:
            empty_df = self.conform(self.spark.range(0).drop("id").limit(0))
            return empty_df.selectExpr(
                "*", "string(NULL) AS write", "date(NULL) AS date"
            )
        return self._scan_folders(names)

    def _scan_folders(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema.toDDL()}, write string, date date"
        )
        paths = [f"{self.data_path}/{name}" for name in names]
        return reader.option("basePath", self.data_path).parquet(*paths)

    def _write_files(self, df: DataFrame, rebalance: bool = True) -> WritesByDate:
        write_id = uuid.uuid4().hex
        folder = Folder(self.spark, f"{self.data_path}/write={write_id}")
        output_df = self._with_date(self.conform(df))
        if rebalance:
            # Unlike repartitioning by date, this splits skewed partitions across many tasks.
            output_df = output_df.hint("rebalance", "date")
        self._save(output_df, write_id)
        written_dates = [name.removeprefix("date=") for name in folder.names("date=*")]
        return {date.fromisoformat(day): [write_id] for day in written_dates}

    def _save(self, df: DataFrame, write_id: str) -> None:
        if self.dated_by:
            df = df.sortWithinPartitions("date", self.dated_by)
        df.write.partitionBy("date").parquet(f"{self.data_path}/write={write_id}")

    def _publish(
        self,
        version: str | None,
        added: WritesByDate,
        removed: WritesByDate,
        label: str | None = None,
        **metadata,
    ) -> None:
        """Commit the next version. ``metadata`` persists in later versions until overwritten."""
        retained = {
            day: [
                write_id
                for write_id in write_ids
                if write_id not in removed.get(day, ())
            ]
            for day, write_ids in self._parts_at(version).items()
        }
        parts = {
            str(day): write_ids
            for day, write_ids in _merge_writes(retained, added).items()
            if write_ids
        }
        manifest = self._state_at(version) | metadata | {"parts": parts}
        if self._version() != version:
            raise RuntimeError(
                f"another writer changed {self.path}; nothing was published"
            )
        name = ".".join(
            filter(None, [f"{_parse_version(version) + 1:012d}", label, "json"])
        )
        self._versions.publish_text(name, json.dumps(manifest))
        _log.info(
            "published %s of %s with new files for %d dates",
            name,
            self.path,
            len(added),
        )


class MergeTable:
    """A merge-on-read table of partial results. ``merge`` must be associative and commutative.

    The cost of adding a batch depends only on its size, however late its rows are. A partition is
    compacted when it would exceed ``max_parts`` parts; until then, parts are merged at read time.
    """

    def __init__(
        self,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int | None = None,
    ):
        self.table = table
        self._merge = merge
        self._max_parts = max_parts or MAX_PARTS

    def add(self, df: DataFrame, label: str) -> None:
        """Add a batch of partial results, unless ``label`` has already been committed."""
        parts = self.table.parts()
        full_dates = {
            day for day, write_ids in parts.items() if len(write_ids) >= self._max_parts
        }
        dates_to_compact = (
            full_dates & self.table.dates_for(df) if full_dates else set()
        )
        if dates_to_compact:
            combined = self.table.read(dates_to_compact).union(self.table.conform(df))
            self.table.replace(self._merge(combined), dates_to_compact, label)
        else:
            self.table.append(df, label)

    def read(self) -> DataFrame:
        """Read and merge all partial results."""
        return self._merge(self.table.read())

    def read_from(self, start: datetime) -> DataFrame:
        """Read and merge the partial results at or after ``start``."""
        recent = self.table.read(self.table.dates_between(start, None))
        return self._merge(
            recent.filter(F.col(self.table.dated_by) >= clock.literal(start))
        )


def latest_revision(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``revision`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in df.columns if name not in key])
        return (
            df.groupBy(*key)
            .agg(F.max_by(values, "revision").alias("row"))
            .select(*key, "row.*")
        )

    return merge
