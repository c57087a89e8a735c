"""A versioned table whose entire contents can be replaced atomically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources.store import Store
from farelake.sources.tables import Table, register_view


@dataclass(frozen=True)
class VersionedTable:
    """A blue-green table: each version is written to the inactive directory, then committed by marker.

    Readers see either the old or the new version, even if a replacement is interrupted. Reads in
    progress on the old version remain valid until the following replacement begins.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the current version's directory exists."""
        return self._current.exists()

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._current.read()

    def append(self, rows: DataFrame) -> None:
        """Append rows to the current version."""
        self._current.append(rows)

    def merge(self, removed: DataFrame, added: DataFrame) -> None:
        """Merge changes into the current version in place. See `Table.merge`."""
        self._current.merge(removed, added)

    def recover(self) -> None:
        """Complete any interrupted merge."""
        self._current.recover()

    def replace(self, rows: DataFrame, view_name: str) -> None:
        """Replace the table's contents with `rows` and point the SQL view at the new version."""
        version = self._version
        # A crash just after the last commit leaves the view on the directory about to be reused.
        if self.spark.catalog.tableExists(f"{view_name}_v{version - 1}"):
            self.register(view_name)
        inactive_table = self._table(version + 1)
        inactive_table.recover()
        inactive_table.overwrite(rows)
        self.switch_to(version + 1)
        self.register(view_name)

    def switch_to(self, version: int) -> None:
        """Atomically make a written version current by creating its commit marker."""
        Store(self.spark, self.path).touch(f"{self.path}_versions/{version}")

    def register(self, view_name: str) -> None:
        """Point the SQL view at an external table over the current version."""
        version = self._version
        columns = ", ".join(self.schema.names)
        self._table(version).register(f"{view_name}_v{version}")
        register_view(
            self.spark,
            view_name,
            self.path,
            f"SELECT {columns} FROM {view_name}_v{version}",
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {view_name}_v{version - 1}")

    @property
    def _version(self) -> int:
        markers = Store(self.spark, self.path).names(f"{self.path}_versions")
        return max(map(int, filter(str.isdigit, markers)), default=1)

    @property
    def _current(self) -> Table:
        return self._table(self._version)

    def _table(self, version: int) -> Table:
        version_path = self.path if version % 2 else f"{self.path}_alternate"
        return Table(self.spark, version_path, self.schema, self.partition_by)
