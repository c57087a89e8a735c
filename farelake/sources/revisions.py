"""Merge-on-read tables that support upserts and deletes by key without a full rewrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import StructType

from farelake.errors import LakeError
from farelake.relational.ranking import first_per_key
from farelake.schemas import BOOLEAN, LONG, STRING, extend_schema
from farelake.session import file_settings, create_empty_df
from farelake.sources.store import Store, escape_glob
from farelake.sources.tables import Table, register_view


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores each write as a revision partition and reads the latest row per key.

    An update writes only the changed rows, and rewriting the latest revision is idempotent.
    Beyond `most_revisions`, revisions are compacted into a new generation. Readers use only the
    latest generation, so storage retention policies may expire older ones. With `sorted_by`, files
    are range-partitioned on that column, which enables data skipping for filters on it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    most_revisions: int = 100
    sorted_by: str | None = None

    def history(self) -> DataFrame:
        """Return the change log, including each row's `revision` and `removed` tombstone flag."""
        return self._changes_in(self._folder(self._generation())).read()

    def current(self, history_df: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. Filter the input to read less."""
        latest_df = first_per_key(
            history_df, self.keys, [desc("revision"), asc("removed")]
        )
        return latest_df.filter("removed IS NOT TRUE").select(*self.schema.names)

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        return self.current(self.history())

    def put(
        self,
        df: DataFrame,
        revision: int | None = None,
        removed: DataFrame | None = None,
        writer: str | None = None,
    ) -> None:
        """Delete the keys in `removed`, then upsert `df`, as the next or the specified revision.

        An explicit revision is rejected if another `writer` has written it or a later one.
        """
        changes_df = df.select(*self.schema.names, lit(False).alias("removed"))
        if removed is not None:
            changes_df = changes_df.union(removed.select(*self.schema.names, lit(True)))
        changes_df = changes_df.withColumn("writer", lit(writer).cast(STRING))
        generation_dir = self._folder(self._generation())
        existing_revisions = self._numbers(generation_dir, "revision")
        next_revision = max(existing_revisions, default=-1) + 1
        target_revision = next_revision if revision is None else revision
        if target_revision < next_revision:
            self._require_own(target_revision, writer)
        # A concurrent writer may have claimed the new revision number, so do not overwrite it.
        mode = "overwrite" if target_revision < next_revision else "errorifexists"
        with file_settings(changes_df.sparkSession):
            self._in_order(changes_df).write.parquet(
                f"{generation_dir}/revision={target_revision}", mode
            )
        if len(existing_revisions) >= self.most_revisions:
            self._fold_before(target_revision)

    def register(self, name: str) -> None:
        """Register the current state as the SQL view `name`, which also reflects later writes."""
        store = Store(self.spark, self.path)
        if not store.exists(self.path):
            self.put(create_empty_df(self.spark, self.schema))
        location = escape_glob(store.qualify(self.path)).replace("`", "``")
        query = f"""
            WITH changes AS (SELECT * FROM parquet.`{location}`), ranked AS (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.keys)} ORDER BY revision DESC, removed
                ) AS recency
                FROM changes
                WHERE generation = (SELECT max(generation) FROM changes)
            )
            SELECT {", ".join(self.schema.names)}
            FROM ranked
            WHERE recency = 1 AND removed IS NOT TRUE
        """
        register_view(self.spark, name, self.path, query)

    def _require_own(self, revision: int, writer: str | None) -> None:
        is_conflict = (col("revision") >= revision) & ~col("writer").eqNullSafe(writer)
        if not self.history().filter(is_conflict).isEmpty():
            raise LakeError(
                f"{self.path} holds another writer's revisions from {revision} on"
            )

    def _in_order(self, changes_df: DataFrame, *partition_columns: str) -> DataFrame:
        if self.sorted_by is None:
            return changes_df
        sort_keys = (*partition_columns, self.sorted_by)
        return changes_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )

    def _fold_before(self, latest_revision: int) -> None:
        """Compact older revisions. The latest stays separate, as a restarted stream may replay it."""
        history_df = self.history()
        store = Store(self.spark, self.path)
        is_older = col("revision") < latest_revision
        base_df = self.current(history_df.filter(is_older)).withColumn(
            "revision", lit(latest_revision - 1)
        )
        compacted_df = history_df.filter(~is_older).unionByName(
            base_df, allowMissingColumns=True
        )
        with file_settings(self.spark), store.work_folder(self.path) as staging_dir:
            self._in_order(compacted_df, "revision").write.partitionBy(
                "revision"
            ).parquet(f"{staging_dir}/new")
            store.move(f"{staging_dir}/new", self._folder(self._generation() + 1))

    def _changes_in(self, generation_dir: str) -> Table:
        schema = extend_schema(
            self.schema, removed=BOOLEAN, writer=STRING, revision=LONG
        )
        return Table(self.spark, generation_dir, schema, ("revision",))

    def _generation(self) -> int:
        return max(self._numbers(self.path, "generation"), default=0)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation={generation}"

    def _numbers(self, folder: str, partition_column: str) -> list[int]:
        return [
            int(value)
            for value in Store(self.spark, folder).partitions(folder, partition_column)
        ]
