"""The warehouse: two namespaces of Parquet tables in the session catalog.

``staging`` holds the typed copies of the raw inputs and ``dwh`` the star
schema. Tables live under a root folder the caller names (by default the
session's warehouse directory), so they survive the session and can be
re-attached by a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import warehouse_root

STAGING_TABLES = {
    "staging_events": schemas.STAGING_EVENTS,
    "staging_songs": schemas.STAGING_SONGS,
}


def star_tables(scale: int = 5) -> dict[str, T.StructType]:
    return {
        "songplays": schemas.SONGPLAYS,
        "users": schemas.USERS,
        "songs": schemas.songs_schema(scale),
        "artists": schemas.artists_schema(scale),
        "time": schemas.TIME,
    }


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Namespaces and tables of one warehouse under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        staging: str = "staging",
        dwh: str = "dwh",
        scale: int = 5,
    ):
        self.spark = spark
        self.root = (root or f"{warehouse_root(spark)}/starmart").rstrip("/")
        self.staging = staging
        self.dwh = dwh
        self.scale = scale
        self._created = False

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, purpose: str = "", scale: int = 5) -> "Warehouse":
        """The warehouse that jobs over ``source_dir`` write to.

        Each input folder gets its own namespaces and folder under the
        session's warehouse directory, so merges and appends over one input
        never mix with another's tables, and rerunning a job on the same
        input replaces or merges into the same tables.
        """
        import hashlib
        import re

        norm = source_dir.rstrip("/")
        base = re.sub(r"[^A-Za-z0-9]+", "_", norm.split("/")[-1]).strip("_").lower() or "data"
        tag = f"{base}_{hashlib.sha1(norm.encode()).hexdigest()[:8]}"
        if purpose:
            tag = f"{purpose}_{tag}"
        return cls(
            spark,
            root=f"{warehouse_root(spark)}/starmart/{tag}",
            staging=f"staging_{tag}",
            dwh=f"dwh_{tag}",
            scale=scale,
        )

    # -- names and places -------------------------------------------------
    def namespace_of(self, table: str) -> str:
        return self.staging if table in STAGING_TABLES or table.startswith("quarantine") else self.dwh

    def qualified(self, table: str) -> str:
        return f"`{self.namespace_of(table)}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{self.namespace_of(table)}.db/{table}"

    def schema_of(self, table: str) -> T.StructType | None:
        return {**STAGING_TABLES, **star_tables(self.scale)}.get(table)

    # -- table management -------------------------------------------------
    def create_tables(self, force: bool = False) -> None:
        """Create both namespaces and the seven typed tables if absent.

        Done once per Warehouse object unless ``force`` is set.
        """
        if self._created and not force:
            return
        for ns in (self.staging, self.dwh):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}.db'"
            )
        for name, schema in {**STAGING_TABLES, **star_tables(self.scale)}.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) "
                f"USING parquet LOCATION '{self.path(name)}'"
            )
        self._created = True

    def reset(self) -> None:
        """Drop the seven tables and both namespaces, then create them empty.

        Table names are always qualified, so a reset never touches tables of
        the same name in another namespace.
        """
        for name in {**STAGING_TABLES, **star_tables(self.scale)}:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        for ns in (self.staging, self.dwh):
            self.spark.sql(f"DROP SCHEMA IF EXISTS `{ns}` CASCADE")
        self.create_tables(force=True)
        for name, schema in {**STAGING_TABLES, **star_tables(self.scale)}.items():
            self.spark.createDataFrame([], schema).write.insertInto(
                self.qualified(name), overwrite=True
            )

    # -- reading and writing ----------------------------------------------
    def read(self, table: str) -> DataFrame:
        """Read a table by name; declared tables through the catalog.

        Tables without a declared schema (quarantine, progress, state) are
        read through the catalog when this session registered them, else
        from their folder, so a new session sees what an earlier one wrote.
        """
        if self.schema_of(table) is None:
            name = f"{self.namespace_of(table)}.{table}"
            if self.spark.catalog.tableExists(name):
                # Through the catalog, so bucketing metadata is kept.
                self.spark.catalog.refreshTable(name)
                return self.spark.table(self.qualified(table))
            return self.spark.read.parquet(self.path(table))
        self.spark.catalog.refreshTable(f"{self.namespace_of(table)}.{table}")
        return self.spark.table(self.qualified(table))

    def read_path_if_exists(self, path: str) -> DataFrame | None:
        """Parquet files under ``path``, or None when nothing was written there."""
        from pyspark.errors import AnalysisException

        try:
            df = self.spark.read.parquet(path)
            _ = df.schema
            return df
        except AnalysisException:
            return None

    def read_if_exists(self, table: str) -> DataFrame | None:
        """Like ``read``, or None when the table was never written."""
        from pyspark.errors import AnalysisException

        try:
            df = self.read(table)
            _ = df.schema
            return df
        except AnalysisException:
            return None

    def insert(self, df: DataFrame, table: str, columns=None, overwrite: bool = True) -> None:
        """Insert a query's rows into a declared table (S5).

        ``columns`` names the table columns the query's columns fill, in
        order; missing columns become NULL. Values are cast to the table's
        types on insert.
        """
        schema = self.schema_of(table)
        self.create_tables()
        if columns is not None:
            df = df.toDF(*columns)
        if schema is not None:
            present = set(df.columns)
            df = df.select(
                *[
                    (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        df.write.insertInto(self.qualified(table), overwrite=overwrite)
        self.spark.catalog.refreshTable(f"{self.namespace_of(table)}.{table}")

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Write a table that has no declared schema (quarantine, reports)."""
        for ns in (self.staging, self.dwh):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}.db'"
            )
        df.write.mode(mode).option("path", self.path(table)).saveAsTable(
            f"{self.namespace_of(table)}.{table}"
        )

    def write_batch(self, df: DataFrame, table: str, batch: int) -> None:
        """Write one batch of a table partitioned by ``batch``, replacing what an earlier try at it wrote."""
        name, namespace = self.qualified(table), self.namespace_of(table)
        known = self.spark.catalog.tableExists(f"{namespace}.{table}")
        if known and "batch" not in self.spark.table(name).columns:
            raise ValueError(f"{table} was written by another load; use a warehouse of its own")
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch={batch}")
        if known:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (batch = {batch})")
        else:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{self.root}/{namespace}.db'")
            self.spark.sql(f"CREATE TABLE {name} ({_ddl(df.schema)}, batch BIGINT) USING parquet PARTITIONED BY (batch) LOCATION '{self.path(table)}'")
            # A new session also finds the batches that earlier ones wrote.
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
        self.spark.catalog.refreshTable(f"{namespace}.{table}")

    def write_bucketed(
        self, df: DataFrame, table: str, key: str, buckets: int, sort: bool = True
    ) -> None:
        """Store a table bucketed (and sorted) by ``key`` in ``buckets`` files.

        Two tables bucketed on the join key with equal counts join without
        an exchange on either side.
        """
        self.create_tables()
        w = df.write.mode("overwrite").bucketBy(buckets, key)
        if sort:
            w = w.sortBy(key)
        w.option("path", self.path(table)).saveAsTable(f"{self.namespace_of(table)}.{table}")
