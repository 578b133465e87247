"""A day-partitioned table registered in the session catalog, so it can be queried by name instead of by path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.sinks.day_table import DayTable


class NamedDayTable(DayTable):
    """A ``DayTable`` registered in the catalog as ``name``. The ``public`` table property is set once it is built."""

    def __init__(self, name: str, table: DayTable) -> None:
        super().__init__(table.spark, table.path.uri, table.schema, table.day_column)
        self.name = name

    def read(self) -> DataFrame:
        """Read the table through the catalog, with columns in schema order."""
        return self.spark.table(self.name).select(*self.schema.names)

    def replace_days(self, rows: DataFrame) -> None:
        super().replace_days(rows)
        self._register_days()

    def empty_day(self, day: date | None) -> None:
        super().empty_day(day)
        self._register_days()

    def mark_built(self) -> None:
        super().mark_built()
        self._register()
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('public' = 'true')")

    def describe_columns(self) -> DataFrame:
        """Return each column's catalog metadata and null count, with the table's ``public`` flag and row count."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        column_stats = [
            F.struct(
                F.lit(self.name.rpartition(".")[2]).alias("table_name"),
                F.lit(column.name).alias("column_name"),
                F.lit(column.dataType).alias("data_type"),
                F.lit(column.isPartition).alias("is_partition"),
                F.lit(properties.get("public") == "true").alias("is_public"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column.name)).alias("null_count"),
            )
            for column in self.spark.catalog.listColumns(self.name)
        ]
        return (
            self.spark.table(self.name)
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    def _register(self) -> None:
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet
            PARTITIONED BY ({self.day_column}) LOCATION {{folder}}""",
            folder=self.path.uri,
        )

    def _register_days(self) -> None:
        """Register new partitions in the catalog and invalidate this session's cached file listing."""
        self._register()
        self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
