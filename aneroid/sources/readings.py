"""The main readings table, optimized for point lookups and written by both jobs and SQL users.

``INSERT INTO weather`` writes each statement's rows to a separate folder, ``write=sql-<time>``,
where they are immediately visible to readers. Spark's column defaults are constants, so they can
supply a timestamp, but not a per-row id or date. Such inserts stay *pending* until
:meth:`ReadingsTable.file_inserts` assigns their ids and moves them into date partitions in one
commit. Every job processes pending inserts before it assigns ids.

Only one INSERT statement may run at a time, but it may run concurrently with a job.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aneroid.operators.rollups import time_range
from aneroid.operators.segments import SegmentedSeries
from aneroid.schemas import MEASUREMENT_FIELDS
from aneroid.sources.files import Folder
from aneroid.sources.keys import KeySet
from aneroid.sources.table import WritesByDate, Table
from aneroid.sources.tally import ObservedMetric

STORED_READINGS_SCHEMA = (
    f"id bigint, station_id bigint, cycle_id bigint, {MEASUREMENT_FIELDS}, created_at timestamp, "
    "upload_id bigint, received_at timestamp, streamed boolean, source_id bigint"
)

# Session config: maximum rows per Parquet row group, the unit of data skipping for lookups.
ROW_GROUP_CONF_KEY = "spark.aneroid.rowGroupRows"
_ROW_GROUP_OPTION = "parquet.block.row.count.limit"
_GROUP_ROWS = 2**17

# Columns with an adaptively sized Bloom filter in each row group.
LOOKUP_COLUMNS = ("station_id", "id", "upload_id")
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2048,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2**18,
    **{f"parquet.bloom.filter.enabled#{name}": True for name in LOOKUP_COLUMNS},
    **{f"parquet.bloom.filter.candidates.number#{name}": 8 for name in LOOKUP_COLUMNS},
    # Parquet omits the Bloom filter for dictionary-encoded columns.
    **{f"parquet.enable.dictionary#{name}": False for name in LOOKUP_COLUMNS},
}

INSERT_PREFIX = "sql-"

# For pending rows: the time of the INSERT statement, and a synthetic id that is greater than all
# assigned ids and preserves row order within a file.
INSERTED_AT_SQL = f"timestamp_micros(bigint(substr(write, {len(INSERT_PREFIX) + 1})))"
PLACE_SQL = f"{2**62} + (xxhash64(_metadata.file_name) >>> 3) + _metadata.row_index"

# Statistics observed during each write, as name -> (SQL aggregate, merge function).
_WRITE_STATS = {
    "row_count": ("count(*)", sum),
    "first_id": ("min(id)", min),
    "last_id": ("max(id)", max),
    "first_at": ("unix_micros(min(created_at))", min),
    "last_at": ("unix_micros(max(created_at))", max),
}


def _merge_write_stats(write_stats: Sequence[Row]) -> dict[str, int]:
    return {
        name: combine(values)
        for name, (_, combine) in _WRITE_STATS.items()
        if (values := [stats[name] for stats in write_stats if stats[name] is not None])
    }


class ReadingsTable(Table):
    """The readings table at ``path``. ``on_publish`` is called after every commit by a job.

    A reading's cycle and upload ids are null when unknown. ``streamed`` is true for readings
    written by the streaming collector, and ``source_id`` is the reading's original id in the
    station's database. Within a date partition, files are sorted by station and time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[["ReadingsTable"], None],
    ):
        super().__init__(spark, path, STORED_READINGS_SCHEMA, "created_at")
        self._on_publish = on_publish
        self._receipts: dict[str, Row] = {}
        self._numbered_above: int | None = None

    def contents(self) -> tuple[WritesByDate, list[str]]:
        """Return a consistent snapshot of the committed parts and the pending inserts."""
        version = self._version()
        processed = set(self._state_at(version).get("filed", ()))
        return self._parts_at(version), [
            name for name in self._inserts() if name not in processed
        ]

    def exists(self) -> bool:
        return super().exists() or bool(self._inserts())

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        df = self._read_with_inserts(dates)
        return (df if dates is None else df.filter(F.col("date").isin(*dates))).drop(
            "date"
        )

    def read_dated(self) -> DataFrame:
        """Read all rows with the ``date`` column. Filtering on it enables partition pruning."""
        return self._read_with_inserts(None)

    def read_filed(self, dates: Collection[date] | None = None) -> DataFrame:
        """Process pending inserts, then read the rows a rewrite of these dates must preserve."""
        self.file_inserts()
        return super().read(dates)

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the readings in ``(start, end]`` without listing other date partitions."""
        df = self._read_with_inserts(self.dates_between(start, end))
        return time_range(df.drop("date"), start, end)

    def lookup(
        self,
        column: str,
        values: Collection[int],
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Look up readings by station, id or upload, skipping row groups with no match."""
        if column not in LOOKUP_COLUMNS:
            raise ValueError(
                f"readings are looked up by one of {LOOKUP_COLUMNS}, not {column!r}"
            )
        return self.between(start, end).filter(F.col(column).isin(*values))

    def matching(
        self, keys: KeySet, dates: Collection[date] | None = None
    ) -> DataFrame:
        return keys.among(self.read(dates)) if self.exists() else super().read()

    def upsert(
        self,
        df: DataFrame,
        keys: KeySet,
        dates: Collection[date] | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        # Processing pending inserts would reuse any ids just assigned to the incoming rows.
        if self._numbered_above is None:
            self.file_inserts()
        return super().upsert(df, keys, dates, rebalance)

    def receipts(self) -> DataFrame:
        """Return the row count, id range and time range of each non-empty write, by ``write_no``.

        Rows rewritten unchanged by an update are included. Only table metadata is read.
        """
        stats_fields = ", ".join(f"{name} bigint" for name in _WRITE_STATS)
        reader = self.spark.read.schema(
            f"receipt struct<write_no bigint, {stats_fields}>"
        )
        versions = reader.json(
            [f"{self._versions.path}/*.json"] if self.write_count() else []
        )
        timestamps = {
            name: F.timestamp_micros(name) for name in ("first_at", "last_at")
        }
        return (
            versions.select("receipt.*").filter("row_count > 0").withColumns(timestamps)
        )

    def unused_folders(self) -> list[str]:
        unreferenced = super().unused_folders()
        pending_prefixes = tuple(
            f"{self.data_path}/write={name}/" for name in self.contents()[1]
        )
        return [
            folder for folder in unreferenced if not folder.startswith(pending_prefixes)
        ]

    def with_new_ids(
        self, df: DataFrame, order_by: Sequence[str], row_count: int | None = None
    ) -> DataFrame:
        """Assign sequential ids above the current maximum, sorted by the unique key ``order_by``.

        The ids are deterministic, so a retried task produces the same ones.
        Passing an approximate ``row_count`` saves one pass over the data.
        """
        self.file_inserts()
        return self._numbered(df, order_by, row_count)

    def file_inserts(self) -> None:
        """Assign ids to pending SQL inserts in statement order and partition them by date."""
        version, (_, inserts) = self._version(), self.contents()
        # While Spark's staging folder exists, the last statement may still be committing files.
        if inserts and Folder(self.spark, self.data_path).names("_temporary"):
            inserts.pop()
        if inserts:
            df = self._scan_inserts(inserts).drop("id", "date")
            new_parts = self._write_files(
                self._numbered(df, ["inserted_at", "place"]), False
            )
            processed = set(self._state_at(version).get("filed", ())) & set(
                self._inserts()
            )
            self._publish(
                version, new_parts, {}, filed=sorted(processed.union(inserts))
            )

    def _numbered(
        self, df: DataFrame, order_by: Sequence[str], row_count: int | None = None
    ) -> DataFrame:
        max_id = self._numbered_above = self._state_at(self._version()).get(
            "highest", 0
        )
        ranked = SegmentedSeries(df, [], order_by, row_count).rank(df)
        return ranked.select((F.col("n") + max_id).alias("id"), *df.columns)

    def _inserts(self) -> list[str]:
        folders = Folder(self.spark, self.data_path).names(f"write={INSERT_PREFIX}*")
        return [name.removeprefix("write=") for name in folders]

    def _scan_inserts(self, inserts: Sequence[str]) -> DataFrame:
        df = self._scan_folders([f"write={name}" for name in inserts])
        return (
            df.selectExpr(
                "*", f"{INSERTED_AT_SQL} AS inserted_at", f"{PLACE_SQL} AS place"
            )
            .withColumn("created_at", F.coalesce("created_at", "inserted_at"))
            .transform(self._with_date)
        )

    def _read_with_inserts(self, dates: Collection[date] | None) -> DataFrame:
        parts, inserts = self.contents()
        selected_parts = {
            day: parts[day] for day in parts if dates is None or day in dates
        }
        df = self._scan(selected_parts).drop("write")
        return (
            df.union(self._scan_inserts(inserts).select(*df.columns)) if inserts else df
        )

    def _save(self, df: DataFrame, write_id: str) -> None:
        metric = ObservedMetric(
            F.struct(
                *[F.expr(sql).alias(name) for name, (sql, _) in _WRITE_STATS.items()]
            )
        )
        sorted_df = metric.watch(df).sortWithinPartitions(
            "date", "station_id", "created_at"
        )
        row_limit = self.spark.conf.get(ROW_GROUP_CONF_KEY, str(_GROUP_ROWS))
        writer = sorted_df.write.options(**_PARQUET_OPTIONS).option(
            _ROW_GROUP_OPTION, row_limit
        )
        writer.partitionBy("date").parquet(f"{self.data_path}/write={write_id}")
        self._receipts[write_id] = metric.value(
            lambda: self._scan_folders([f"write={write_id}"])
        )

    def _publish(
        self,
        version: str | None,
        added: WritesByDate,
        removed: WritesByDate,
        label: str | None = None,
        **metadata,
    ) -> None:
        max_id = self._state_at(version).get("highest", 0)
        expected_max_id, self._numbered_above = self._numbered_above, None
        if expected_max_id not in (None, max_id):
            raise RuntimeError(
                f"another writer issued ids of {self.path}; nothing was published"
            )
        write_ids = {write_id for write_ids in added.values() for write_id in write_ids}
        stats = _merge_write_stats([self._receipts[write_id] for write_id in write_ids])
        metadata["highest"] = max(max_id, stats.get("last_id", 0))
        metadata["receipt"] = stats | {"write_no": self.write_count() + 1}
        self._receipts.clear()
        super()._publish(version, added, removed, label, **metadata)
        self._on_publish(self)
