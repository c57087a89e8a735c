"""Parquet tables with an explicit schema: append, partition overwrite, merge and SQL registration.

All writes go through Spark's own writer, and each table supports only one writer at a time.
"""

import hashlib
import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_contains, col, count, from_json, isnull, lit
from pyspark.sql.types import ArrayType, StructType

from farelake.errors import LakeError
from farelake.relational.joins import join_lookup
from farelake.schemas import BOOLEAN, FILE, extend_schema
from farelake.session import file_settings, create_empty_df, settings
from farelake.sources.store import Store, escape_glob, temporary_path

log = logging.getLogger(__name__)

_INFER_PARTITION_TYPES = "spark.sql.sources.partitionColumnTypeInference.enabled"

# On mounted file systems Hadoop writes a .crc file for every file. Parquet has its own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Marker file names for a staged rewrite, before and after it is applied.
_PENDING, _APPLIED = "_PENDING", "_APPLIED"


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in the shared directory for the duration of the context.

    Unlike `materialize`, this allows column pruning, which helps with wide, frequently read data.
    """
    spark = rows.sparkSession
    with temporary_path(spark) as path:
        with file_settings(spark):
            rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(escape_glob(path))


def register_view(spark: SparkSession, name: str, path: str, query: str) -> None:
    """Create or atomically redefine the SQL view `name` over the table at `path`."""
    location = Store(spark, path).qualify(path)
    location_tag = f"location {hashlib.sha256(location.encode()).hexdigest()}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} COMMENT '{location_tag}' AS {query}")
    elif spark.catalog.getTable(name).description == location_tag:
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        raise LakeError(f"The table {name} already exists, and not over {location}")


@dataclass(frozen=True)
class Table:
    """A Parquet table. "Partition" below means a value of the first partition column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table's directory exists."""
        return self._store.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table. A missing directory is treated as empty; other read errors propagate."""
        return self._load("parquet", self.schema).select(*self.schema.names)

    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows that match a partition predicate, pruning all other files."""
        return self.read().filter(condition)

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions listed in `partitions_df`, pruning all others."""
        partition_col = self.partition_by[0]
        # Collects one value per directory, less than Spark's own file index holds. Values stay
        # strings because Python supports a narrower date range than Spark.
        raw_values = [
            value
            for (value,) in partitions_df.selectExpr(f"string({partition_col})")
            .distinct()
            .collect()
        ]
        values = from_json(lit(json.dumps(raw_values)), "array<string>")
        predicate = array_contains(
            values.cast(ArrayType(self.schema[partition_col].dataType)),
            col(partition_col),
        )
        return self.read_where(
            predicate | isnull(partition_col) if None in raw_values else predicate
        )

    def files(self) -> DataFrame:
        """List each data file's `path`, `length` and partition values without opening it."""
        partition_types = {
            name: self.schema[name].dataType for name in self.partition_by
        }
        with settings(self.spark, {_INFER_PARTITION_TYPES: "false"}):
            files_df = self._load("binaryFile", FILE)
        # Spark discovers partition columns from file paths, so they are missing without files.
        values = {
            name: col(name) if name in files_df.columns else lit(None)
            for name in partition_types
        }
        typed_cols = [
            values[name].cast(data_type).alias(name)
            for name, data_type in partition_types.items()
        ]
        return files_df.select("path", "length", *typed_cols)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._save(self._arranged(rows), "append")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. It is empty during the write, so it must be rebuildable."""
        self._save(self._arranged(rows), "overwrite", partitionOverwriteMode="static")

    def clear_partitions(self, partitions_df: DataFrame) -> None:
        """Truncate the given partitions, identified by leading partition columns, in one job.

        Dynamic overwrite only replaces partitions it writes to, so each gets one marker file.
        The file name starts with an underscore, so Spark and Hive readers ignore it.
        """
        partition_cols = [
            name for name in self.partition_by if name in partitions_df.columns
        ]
        markers_df = (
            partitions_df.select(*partition_cols)
            .distinct()
            .withColumn("marker", lit(""))
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": "_cleared",
        }
        with file_settings(markers_df.sparkSession):
            self._writer(markers_df, "overwrite", options).partitionBy(
                *partition_cols
            ).text(self.path)

    def rewrite_partitions(self, rows: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, and truncate any others in `partitions_df`.

        `rows` may derive from this table. Directories cannot be swapped atomically, so the rows are
        staged next to the table first. If the swap is interrupted, `recover` retries from that copy.
        """
        target_partitions_df = partitions_df.select(self.partition_by[0]).distinct()
        plan_df = rows.withColumn("_keep", lit(True)).unionByName(
            target_partitions_df, allowMissingColumns=True
        )
        with file_settings(plan_df.sparkSession), self._store.work_folder(
            self._rewrites
        ) as staging_dir:
            plan_df.write.parquet(f"{staging_dir}/plan")
            self._store.touch(f"{staging_dir}/{_PENDING}")
            self._apply_rewrite(staging_dir)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Jobs call this before using the table."""
        store = self._store
        for name in store.names(self._rewrites):
            if store.exists(f"{self._rewrites}/{name}/{_PENDING}"):
                log.warning("Finishing an interrupted rewrite of %s", self.path)
                self._apply_rewrite(f"{self._rewrites}/{name}")

    def merge(self, removed: DataFrame, added: DataFrame) -> None:
        """Delete the rows that match `removed` on all of its columns, then insert `added`.

        `removed` must be deduplicated and include the partition column. Only affected partitions
        are rewritten. Both inputs are evaluated several times, so materialize expensive ones.
        """
        partition_col = self.partition_by[0]
        affected_partitions_df = removed.select(partition_col).union(
            added.select(partition_col)
        )
        retained_df = join_lookup(
            self.read_partitions(affected_partitions_df),
            removed,
            removed.columns,
            "left_anti",
        )
        self.rewrite_partitions(
            retained_df.unionByName(added.select(*self.schema.names)),
            affected_partitions_df,
        )

    def register(self, name: str) -> None:
        """Register the directory as the external SQL table `name` and sync its partitions."""
        store, sql = self._store, self.spark.sql
        location = store.qualify(self.path)
        if self.spark.catalog.tableExists(name):
            self._require_location(name, location)
        else:
            store.make_folder(location)
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            definition = (
                f"{name} ({self.schema.toDDL()}) USING parquet {partition_clause}"
            )
            sql(f"CREATE TABLE {definition} LOCATION :location", {"location": location})
        if self.partition_by and not self._knows_all_partitions(name):
            # Gathering statistics would require listing every partition.
            with settings(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
                sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(name)

    def _require_location(self, name: str, location: str) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        actual_location = next(
            (row.data_type for row in details if row.col_name == "Location"), None
        )
        if (
            actual_location is None
            or Store(self.spark, actual_location).qualify(actual_location) != location
        ):
            raise LakeError(
                f"The table {name} already exists over {actual_location}, not over {location}"
            )

    def _knows_all_partitions(self, name: str) -> bool:
        catalog_partitions = {
            row.partition for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        return catalog_partitions == {
            folder for folder in self._store.names(self.path) if "=" in folder
        }

    @property
    def _rewrites(self) -> str:
        return f"{self.path}_rewrites"

    def _apply_rewrite(self, staging_dir: str) -> None:
        schema = extend_schema(self.schema, _keep=BOOLEAN)
        plan_df = self.spark.read.schema(schema).parquet(
            escape_glob(f"{staging_dir}/plan")
        )
        output_df = self._arranged(plan_df.filter("_keep"))
        self._save(output_df, "overwrite", partitionOverwriteMode="dynamic")
        row_counts_df = plan_df.groupBy(self.partition_by[0]).agg(
            count("_keep").alias("kept_rows")
        )
        if not (empty_partitions_df := row_counts_df.filter("kept_rows = 0")).isEmpty():
            self.clear_partitions(empty_partitions_df)
        self._store.move(f"{staging_dir}/{_PENDING}", f"{staging_dir}/{_APPLIED}")

    def _load(self, file_format: str, schema: StructType) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, schema)
        with file_settings(self.spark):
            return self.spark.read.load(escape_glob(self.path), file_format, schema)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema and rebalance: small partitions get one task, large ones more."""
        conformed_df = rows.to(self.schema)
        return (
            conformed_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else conformed_df
        )

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        with file_settings(rows.sparkSession):
            self._writer(rows, mode, options).partitionBy(*self.partition_by).parquet(
                self.path
            )

    def _writer(
        self, rows: DataFrame, mode: str, options: Mapping[str, str]
    ) -> DataFrameWriter:
        writer = rows.write.mode(mode).options(**options)
        is_mounted = self._store.qualify(self.path).startswith("file:")
        return writer.options(**_NO_CHECKSUM_FILES) if is_mounted else writer
