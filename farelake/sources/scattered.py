"""Tables with many small partitions.

Spark's Parquet source adds tens of milliseconds of overhead per file, and commits and lists all
files on the driver. Here Spark still distributes the rows, but executors write, rename, list and
read the files through Arrow. The result is a standard partitioned Parquet dataset.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    nullif,
    replace,
    some,
    split_part,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.relational.joins import join_null_safe
from farelake.schemas import BOOLEAN, STRING, extend_schema, struct_of
from farelake.session import file_settings, create_df_from_rows, materialize
from farelake.sources import small_files
from farelake.sources.store import HIVE_DEFAULT_PARTITION
from farelake.sources.tables import Table
from farelake.sources.task_files import is_arrow_accessible

_PATH_SCHEMA = struct_of(path=STRING)
_WRITTEN_FILE_SCHEMA = extend_schema(_PATH_SCHEMA, piece=STRING)


@dataclass(frozen=True)
class NestedPartitionTable(Table):
    """A table with two or more partition levels. Falls back to `Table` if Arrow cannot access it."""

    def read(self) -> DataFrame:
        return self.read_where(lit(True))

    def read_where(self, partition_filter: Column) -> DataFrame:
        root = self._root
        if not is_arrow_accessible(root):
            return super().read().filter(partition_filter)
        parallelism = self.spark.sparkContext.defaultParallelism
        partition_prefix = f"{self.partition_by[0]}="
        top_level_dirs = [
            (name,)
            for name in self._store.names(root)
            if name.startswith(partition_prefix)
        ]
        paths_df = create_df_from_rows(self.spark, top_level_dirs, _PATH_SCHEMA)
        for list_paths in (small_files.children, small_files.leaves):
            paths_df = paths_df.mapInArrow(
                partial(list_paths, root), _PATH_SCHEMA
            ).repartition(parallelism, "path")
        matching_paths_df = (
            materialize(paths_df)
            .withColumns(self._values_in("path"))
            .filter(partition_filter)
            .select("path")
        )
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        read_files = partial(small_files.read, root, to_arrow_schema(data_schema))
        df = matching_paths_df.mapInArrow(
            read_files, extend_schema(data_schema, _folder=STRING)
        )
        return df.withColumns(self._values_in("_folder")).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        if not self.open_to_tasks():
            super().append(df)
            return
        with self._pieces(df) as staged_df:
            self._publish(staged_df)

    def open_to_tasks(self) -> bool:
        """Create the table directory if needed and return whether tasks can write to it via Arrow."""
        self._store.make_folder(self.path)
        return is_arrow_accessible(self._root)

    def replace_folders(self, partitions_df: DataFrame, df: DataFrame) -> None:
        """Clear the partitions in `partitions_df`, keyed by leading partition columns, and add `df`.

        Requires `open_to_tasks()` to be true. Nothing is deleted until all rows are staged, and
        partitions that already contain identical files are skipped.
        """
        key_columns = [
            name for name in self.partition_by if name in partitions_df.columns
        ]
        key_exprs = [
            nullif(col(name).cast(STRING), lit("")).alias(name) for name in key_columns
        ]
        compare_partitions = partial(small_files.compare, self._root, key_columns)
        status_schema = struct_of(
            **dict.fromkeys(key_columns, STRING), is_current=BOOLEAN
        )
        with self._pieces(df) as staged_df:
            staged_with_keys_df = staged_df.withColumns(self._values_in("path"))
            new_files_df = staged_with_keys_df.select(
                *key_exprs, struct(*_WRITTEN_FILE_SCHEMA.names).alias("file")
            )
            status_df = materialize(
                new_files_df.unionByName(
                    partitions_df.select(*key_exprs), allowMissingColumns=True
                )
                .groupBy(*key_columns)
                .agg(
                    collect_list("file").alias("new"),
                    some(isnull("file")).alias("named"),
                )
                .filter("named")
                .mapInArrow(compare_partitions, status_schema)
            )
            if not (
                stale_partitions_df := status_df.filter("NOT is_current")
            ).isEmpty():
                self.clear_partitions(stale_partitions_df)
            pending_files_df = join_null_safe(
                new_files_df, status_df.filter("is_current"), key_columns, "left_anti"
            )
            self._publish(pending_files_df.select("file.*"))

    @property
    def _root(self) -> str:
        return self._store.qualify(self.path)

    @contextmanager
    def _pieces(self, df: DataFrame) -> Iterator[DataFrame]:
        """Write `df` to a staging directory and yield only the files from successful tasks."""
        partition_casts = {name: col(name).cast(STRING) for name in self.partition_by}
        # Sort deterministically so that identical rows produce identical files.
        sort_keys = (*self.partition_by, xxhash64(*self.schema.names))
        sorted_df = (
            self._arranged(df)
            .withColumns(partition_casts)
            .sortWithinPartitions(*sort_keys)
        )
        with file_settings(df.sparkSession), self._store.work_folder(
            self._root
        ) as staging_dir:
            write_files = partial(small_files.write, staging_dir, self.partition_by)
            yield materialize(sorted_df.mapInArrow(write_files, _WRITTEN_FILE_SCHEMA))

    def _publish(self, staged_df: DataFrame) -> None:
        published_df = staged_df.mapInArrow(
            partial(small_files.publish, self._root), _PATH_SCHEMA
        )
        published_df.write.format("noop").mode("append").save()

    def _values_in(self, path_column: str) -> dict[str, Column]:
        """Parse partition values from a relative path column. Plus signs are treated as literals."""
        partition_values = {}
        for level, name in enumerate(self.partition_by, start=1):
            segment = split_part(col(path_column), lit("/"), lit(level))
            encoded_value = replace(
                substr(segment, lit(len(name) + 2)), lit("+"), lit("%2B")
            )
            decoded_value = when(
                encoded_value != HIVE_DEFAULT_PARTITION, url_decode(encoded_value)
            )
            partition_values[name] = decoded_value.cast(self.schema[name].dataType)
        return partition_values
