"""Warehouse tables in Spark's catalogue, stored as Parquet.

A table that is replaced is first written whole to a new folder; then its catalogue entry moves there. So a write that
fails leaves the stored table as it was, and a table can be rebuilt from itself. Tables that grow or change part by
part are partitioned; only the partitions that new rows belong to are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.session import shared_scratch


class Warehouse:
    """The tables of one database of the catalogue.

    Earlier versions of a replaced table stay in the database's folder until someone who knows that no job reads them removes them.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str | None = None):
        """Use ``database``, which is created in ``folder`` if it does not exist."""
        self.spark, self.database = spark, database
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE {database}" + (f" LOCATION '{folder}'" if folder else ""))
        self.folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        #: Rows of each table as last staged, counted while they were written.
        self.rows: dict[str, int] = {}
        self._staged: dict[str, tuple[str, StructType]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the cluster's shared checkpoint folder."""
        return cls(spark, f"{purpose}_{uuid.uuid4().hex}", shared_scratch(spark, purpose))

    def table(self, name: str) -> str:
        """The full name of a table, for use in SQL."""
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table; with ``schema``, a missing table reads as empty."""
        if schema is not None and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.table(self.table(name))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return it read back (a lineage cut).

        The stored table ``name`` stays as it is until :meth:`publish`.
        """
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        self.rows[name], self._staged[name] = counted.get["rows"], (path, df.schema)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, *names: str) -> None:
        """Let what was last staged under each name become the stored table.

        Nothing is written or read here: only the catalogue entries change, one after the other.
        """
        for name in names:
            path, schema = self._staged[name]
            if self.exists(name) and self.read(name).schema != schema:
                self.spark.sql(f"DROP TABLE {self.table(name)}")
            if self.exists(name):
                self.spark.sql(f"ALTER TABLE {self.table(name)} SET LOCATION '{path}'")
            else:
                self.spark.catalog.createTable(self.table(name), path=path, source="parquet", schema=schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return the stored table."""
        self.stage(name, df)
        self.publish(name)
        return self.read(name)

    def replace_bucketed(self, name: str, df: DataFrame, column: str, buckets: int) -> DataFrame:
        """Replace table ``name``, its rows dealt into ``buckets`` by a hash of ``column`` and sorted by it.

        Tables with as many buckets of the same column join and group on it without a shuffle, and a search for one value reads one bucket.
        """
        path, draft = f"{self.folder}/{name}-{uuid.uuid4().hex}", f"{name}_{uuid.uuid4().hex}"
        writer = df.repartition(buckets, column).write.format("parquet").option("path", path)
        writer.bucketBy(buckets, column).sortBy(column).saveAsTable(self.table(draft))
        # The draft has the buckets in its definition; a table defined alike can just move to its folder.
        if self.exists(name) and self._definition(name) == self._definition(draft):
            self.spark.sql(f"ALTER TABLE {self.table(name)} SET LOCATION '{path}'")
            self.spark.sql(f"DROP TABLE {self.table(draft)}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
            self.spark.sql(f"ALTER TABLE {self.table(draft)} RENAME TO {self.table(name)}")
        return self.read(name)

    def _definition(self, name: str) -> tuple:
        details = self.spark.sql(f"DESCRIBE FORMATTED {self.table(name)}").where("col_name in ('Num Buckets', 'Bucket Columns')")
        return self.read(name).schema, sorted(map(tuple, details.collect()))

    def create_partitioned(self, name: str, schema: StructType, by: Sequence[str]) -> None:
        """Create an empty table partitioned by the columns ``by``, unless it exists."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], schema)
            empty.write.format("parquet").option("partitionOverwriteMode", "dynamic").partitionBy(*by).saveAsTable(self.table(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append the rows of ``df`` to table ``name``, matching columns by name."""
        df.select(*self.read(name).columns).write.insertInto(self.table(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace the partitions of table ``name`` that ``df`` has rows for; the others stay untouched."""
        df.select(*self.read(name).columns).write.insertInto(self.table(name), overwrite=True)

    def drop_partitions(self, name: str, column: str, values: Iterable[str | None]) -> None:
        """Remove the rows of table ``name`` whose partition column ``column`` has one of ``values``."""
        for value in values:
            text = "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
            self.spark.sql(f"ALTER TABLE {self.table(name)} DROP IF EXISTS PARTITION ({column} = {text})")
