"""The table layout of a lake under its root directory."""

import hashlib
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.sources.bronze import BronzeSource, BronzeFolder
from farelake.sources.quarantine import Layout, Quarantine
from farelake.sources.revisions import MergeOnReadTable
from farelake.sources.store import Store
from farelake.sources.tables import Table
from farelake.sources.versions import VersionedTable


@dataclass(frozen=True)
class Lake:
    """All tables in a lake. Storage is the source of truth; the SQL catalog only references it."""

    spark: SparkSession
    root: str
    database: str
    bronze: BronzeSource
    silver: Table
    quarantine: Quarantine
    gold: Table
    corrected_groups: Table
    published: VersionedTable
    audit: Table
    attempts: MergeOnReadTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        bronze: BronzeSource | None = None,
        quarantine_layout: Layout | None = None,
    ) -> Self:
        """Return the lake at `root`, which need not exist yet.

        `database` holds its SQL tables and defaults to a name derived from the root. `bronze`
        overrides the default batch source, the `bronze/trips` directory under the root.
        """
        root = root.rstrip("/")
        location = Store(spark, root).qualify(root)
        partition_cols = ("event_date",)
        return cls(
            spark=spark,
            root=root,
            database=database
            or f"lake_{hashlib.sha256(location.encode()).hexdigest()[:12]}",
            bronze=bronze or BronzeFolder(spark, f"{root}/bronze/trips"),
            silver=Table(spark, f"{root}/silver/trips", schemas.SILVER, partition_cols),
            quarantine=Quarantine.at(spark, f"{root}/quarantine", quarantine_layout),
            gold=Table(
                spark, f"{root}/gold/daily_zone_metrics", schemas.GOLD, partition_cols
            ),
            corrected_groups=Table(
                spark, f"{root}/gold/corrected_groups", schemas.CORRECTED_GROUP
            ),
            published=VersionedTable(
                spark, f"{root}/serving/published_metrics", schemas.GOLD, partition_cols
            ),
            audit=Table(spark, f"{root}/ledger/batch_audit", schemas.AUDIT),
            attempts=MergeOnReadTable(
                spark, f"{root}/ledger/batch_attempts", schemas.ATTEMPT, ("attempt_id",)
            ),
        )

    def register_silver(self) -> str:
        """Register Silver in the catalog, including new date partitions, and return its name."""
        return self._register("silver_trips", self.silver)

    def register_published(self) -> str:
        """Register the published metrics table in the catalog and return its name."""
        return self._register("published_metrics", self.published)

    def register_audit(self) -> str:
        """Register the audit ledger in the catalog and return its table name."""
        return self._register("batch_audit", self.audit)

    def register_attempts(self) -> str:
        """Register a view of each attempt's current state and return its name."""
        return self._register("batch_attempts", self.attempts)

    def publish(self, metrics: DataFrame) -> None:
        """Atomically replace the published metrics for both path-based and SQL readers."""
        self.published.replace(metrics, self._in_database("published_metrics"))

    def _register(
        self, name: str, table: Table | VersionedTable | MergeOnReadTable
    ) -> str:
        table.register(self._in_database(name))
        return f"{self.database}.{name}"

    def _in_database(self, name: str) -> str:
        location = Store(self.spark, self.root).qualify(f"{self.root}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :home",
            {"home": location},
        )
        return f"`{self.database}`.{name}"
