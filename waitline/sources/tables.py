"""Plain Parquet tables with overwrites and updates that can be safely interrupted at any time.

New rows are first written in full to a staging folder, then moved into place. Replaced files are
moved to the warehouse's ``retired`` folder, and are deleted from there only if the same application
wrote them. Versions from earlier runs are retained until their owner clears that folder.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waitline.sources.splits import count_splits, small_tasks
from waitline.sources.storage import (
    exists,
    resolve_hadoop_path,
    move,
    list_data_entries,
    read_json,
    write_bytes,
    write_json,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAYOUT_FILE = "_layout.json"

# Paths of the tables, partitions and files that this process has written and committed.
_placed: set[PurePosixPath] = set()


class TableNotReadyError(FileNotFoundError):
    """Raised when the table was never written, or a job was interrupted while committing new files."""


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A Parquet table stored at ``root/name``.

    ``partition_by`` is the partition column: either an existing column or one derived by
    ``partition_value``. Set ``rows_per_file`` for tables that receive small updates, because an
    update by key rewrites only the files containing those keys. Set ``wide`` if rows cost several
    times their stored size to shuffle; for inputs larger than one split, the shuffle is then
    skipped and each task writes its own file per partition.
    """

    spark: SparkSession
    root: str
    name: str
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    rows_per_file: int = 0
    wide: bool = False

    @property
    def path(self) -> str:
        """The path of the table's folder."""
        return f"{self.root}/{self.name}"

    def is_ready(self) -> bool:
        """Return whether the table has been fully written."""
        return read_json(self.spark, f"{self.path}/{_LAYOUT_FILE}") is not None

    def schema(self) -> StructType:
        """Return the schema from the table's metadata, without reading any data files."""
        return StructType.fromJson(self._layout()["schema"])

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        if read_json(self.spark, self._pending_note):
            raise TableNotReadyError(
                f"An update of {self.path} has not finished; if it stopped, run it again."
            )
        return self._scan([self.path])

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table, unless its path already exists."""
        if not exists(self.spark, self.path):
            self._claim_folder()
            self._note_layout(self.path, schema, self.partition_by)

    def overwrite(self, df: DataFrame) -> "StoredTable":
        """Overwrite the whole table. Readers see the old data until the new data is fully written."""
        self._claim_folder()
        self.finish_update()
        change_id = self._stage(df)
        self._note_layout(self._staged(change_id), df.schema, self.partition_by)
        return self._switch(
            change_id, retire=[""] if exists(self.spark, self.path) else [], add=[""]
        )

    def update(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> None:
        """Rewrite only the partitions that the rows of ``affected_df`` belong to.

        If ``keys`` is given, only files in those partitions that share a key with ``affected_df`` are rewritten.
        ``transform`` takes the existing rows of those partitions or files and returns their replacement.
        """
        self._require_layout(self.partition_by)
        self.finish_update()
        if not (partition_paths := self._folders_of(affected_df)):
            return
        old_paths = [
            folder
            for folder in partition_paths
            if exists(self.spark, self.path + folder)
        ]
        if keys or not self.partition_by:
            old_paths = self._files_holding(old_paths, affected_df, keys)
        change_id = self._stage(
            transform(self._scan([self.path + rel_path for rel_path in old_paths]))
        )
        staging_path = self._staged(change_id)
        new_paths = [f"/{name}" for name in list_data_entries(self.spark, staging_path)]
        if keys and self.partition_by:
            new_paths = [
                f"{folder}/{name}"
                for folder in new_paths
                for name in list_data_entries(self.spark, staging_path + folder)
            ]
        self._switch(change_id, retire=old_paths, add=new_paths)

    def finish_update(self) -> "StoredTable":
        """Complete any pending or interrupted commit. A job that updates a table calls this before reading it."""
        if pending := read_json(self.spark, self._pending_note):
            staging_path = self._staged(pending["id"])
            retired_path = self._retired(pending["id"])
            for rel_path in pending["retire"]:
                move(self.spark, self.path + rel_path, retired_path + rel_path)
            for rel_path in pending["add"]:
                move(self.spark, staging_path + rel_path, self.path + rel_path)
            write_json(self.spark, self._pending_note, None)
            self._refresh_view()
        return self

    def upsert(self, df: DataFrame, keys: Sequence[str], keep: str = "true") -> None:
        """Upsert ``df`` by ``keys``. Rows that fail the ``keep`` predicate act as deletes.

        Key matching is null-safe, and a key must always map to the same partition. The first call
        creates the table.
        """

        def merge(existing_df: DataFrame) -> DataFrame:
            return _join_on_keys(existing_df, df, keys, "left_anti").unionByName(
                df.filter(keep)
            )

        if self.finish_update().is_ready():
            self.update(df, merge, keys)
        else:
            self.overwrite(df.filter(keep))

    def put_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return it as stored. A replayed batch overwrites its earlier attempt.

        New columns are added to the table schema and are null in earlier rows. A table written
        this way is partitioned by ``batch_id`` and cannot also be updated.
        """
        if not self.finish_update().is_ready():
            self._claim_folder()
            self._note_layout(self.path, df.schema, "batch_id")
        self._require_layout("batch_id")
        existing_schema = self.schema()
        if new_fields := [
            field for field in df.schema if field.name not in existing_schema.names
        ]:
            self._note_layout(
                self.path, StructType([*existing_schema, *new_fields]), "batch_id"
            )
        partition_path = f"/batch_id={batch_id}"
        change_id = uuid.uuid4().hex
        df.write.parquet(self._staged(change_id) + partition_path)
        self._switch(
            change_id,
            retire=(
                [partition_path]
                if exists(self.spark, self.path + partition_path)
                else []
            ),
            add=[partition_path],
        )
        return self._scan([self.path + partition_path])

    def register(self, database: str | None = None) -> None:
        """Register the table as a SQL view under its name.

        By default this is a temporary view, whose files are listed now and after each write by this session.
        A view in a ``database`` lists the files on every query, since other applications may write them.
        """
        df = self.read()
        if database:
            columns = ", ".join(f"`{name}`" for name in df.columns)
            source = f"parquet.`{self.path}`"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{self.name} AS SELECT {columns} FROM {source}"
            )
        else:
            df.createOrReplaceTempView(self.name)
            self.spark.conf.set(self._registration, self.path)

    @property
    def _pending_note(self) -> str:
        return f"{self.root}/_tables/{self.name}.pending.json"

    @property
    def _registration(self) -> str:
        return f"waitline.registered.{self.name}"

    def _staged(self, change_id: str) -> str:
        return f"{self.root}/staging/{self.name}-{change_id}"

    def _retired(self, change_id: str) -> str:
        return f"{self.root}/retired/{self.name}-{change_id}"

    def _stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging folder using the table's layout, and return the change ID."""
        change_id = uuid.uuid4().hex
        if self.partition_by:
            df = self._with_partition(df)
            if not self.wide or count_splits(df) <= 1:
                # Without this, every task would write a small file into every partition. Unlike a
                # repartition, a rebalance splits a large partition over many tasks.
                df = df.hint("rebalance", self.partition_by)
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = df.write.options(
            maxRecordsPerFile=self.rows_per_file, compression=codec
        )
        with small_tasks(df):
            writer.parquet(self._staged(change_id), partitionBy=self.partition_by)
        return change_id

    def _switch(
        self, change_id: str, retire: list[str], add: list[str]
    ) -> "StoredTable":
        """Commit a change by replacing the ``retire`` paths with the staged ``add`` paths, both table-relative."""
        write_json(
            self.spark,
            self._pending_note,
            {"id": change_id, "retire": retire, "add": add},
        )
        self.finish_update()
        fs, staging_path = resolve_hadoop_path(self.spark, self._staged(change_id))
        fs.delete(staging_path, True)
        replaced_paths = [PurePosixPath(self.path + rel_path) for rel_path in retire]
        if all(
            not _placed.isdisjoint([path, *path.parents]) for path in replaced_paths
        ):
            fs.delete(
                resolve_hadoop_path(self.spark, self._retired(change_id))[1], True
            )
        _placed.difference_update(replaced_paths)
        _placed.update(PurePosixPath(self.path + rel_path) for rel_path in add)
        return self

    def _claim_folder(self) -> None:
        """Create an ownership marker before the first write, so unrelated files are never overwritten."""
        marker_path = f"{self.root}/_tables/{self.name}"
        if not exists(self.spark, marker_path):
            if exists(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} was not written by these jobs, and will not be replaced."
                )
            write_bytes(self.spark, marker_path, b"")

    def _note_layout(
        self, folder: str, schema: StructType, partition_by: str | None
    ) -> None:
        write_json(
            self.spark,
            f"{folder}/{_LAYOUT_FILE}",
            {"schema": schema.jsonValue(), "partition_by": partition_by},
        )

    def _layout(self) -> dict:
        layout = read_json(self.spark, f"{self.path}/{_LAYOUT_FILE}")
        if layout is None:
            raise TableNotReadyError(
                f"{self.path} is missing or half written; run the job that builds it."
            )
        return layout

    def _require_layout(self, partition_by: str | None) -> None:
        if (actual := self._layout()["partition_by"]) != partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {actual}, but this job needs {partition_by}."
            )

    def _reader(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self._reader(paths).to(self.schema().toNullable())

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.partition_by, self.partition_value())
            if self.partition_value
            else df
        )

    def _folder(self) -> Column:
        """Return an expression for each row's partition path, relative to the table."""
        if not self.partition_by:
            return F.lit("")
        value = (
            self.partition_value() if self.partition_value else F.col(self.partition_by)
        )
        return F.concat(
            F.lit(f"/{self.partition_by}="),
            F.nvl(value.cast("string"), F.lit(_NULL_PARTITION)),
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        return sorted(df.agg(F.collect_set(self._folder())).first()[0])

    def _files_holding(
        self,
        partition_paths: Sequence[str],
        affected_df: DataFrame,
        keys: Sequence[str],
    ) -> list[str]:
        file_col = F.concat_ws("/", self._folder(), "_metadata.file_name").alias("file")
        existing_df = self._reader(
            [self.path + folder for folder in partition_paths]
        ).select(*keys, file_col)
        matched_df = (
            _join_on_keys(existing_df, affected_df, keys, "left_semi")
            if keys
            else existing_df
        )
        return (
            sorted(matched_df.agg(F.collect_set("file")).first()[0])
            if partition_paths
            else []
        )

    def _refresh_view(self) -> None:
        if self.spark.conf.get(self._registration, None) == self.path:
            self.register()


def _join_on_keys(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = updates_df.select(F.struct(*keys).alias("key"))
    return existing_df.join(
        keys_df, F.struct(*(existing_df[key] for key in keys)) == keys_df["key"], how
    )
