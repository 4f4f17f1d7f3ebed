"""Loading frames into a relational database and reading them back.

Writes go through Spark's JDBC sink in parallel, one connection per
partition; reads split the key range into ``num_partitions`` slices so
each task fetches its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10000) -> None:
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).mode(mode).save())


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in parallel slices of ``partition_column``'s range."""
    bounds = (spark.read.format("jdbc").option("url", url).options(**(properties or {}))
              .option("query", f"select min({partition_column}) lo, max({partition_column}) hi from {table}")
              .load().first())
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})))
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(bounds["lo"])).option("upperBound", int(bounds["hi"]) + 1)
            .option("numPartitions", num_partitions).load())


def jdbc_roundtrip(spark: SparkSession, frames: dict[str, DataFrame], url: str,
                   key_columns: dict[str, str], num_partitions: int = 8,
                   properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Load each frame into the database, parents first in the given order,
    and read every table back in parallel."""
    for table, df in frames.items():
        write_jdbc(df, url, table, properties)
    return {table: read_jdbc(spark, url, table, key_columns[table], num_partitions, properties)
            .select(*[F.col(c) for c in frames[table].columns])
            for table in frames}
