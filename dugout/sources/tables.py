"""Reading the stored tables with their declared schemas.

A table folder holds Parquet files, either as ``<root>/<name>.parquet`` (a
single file or folder) or as ``<root>/<name>`` (a folder written by this
library, possibly partitioned).  Columns are always read with the declared
schema so that every job sees the same types whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.schemas import TABLE_SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The storage path of table ``name`` below ``root``, or None if absent."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose write has finished, in order; none if ``path`` does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (extra columns dropped)."""
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} not found below {root}")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_bodies(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of JSON bodies, in at least as many partitions as there are cores."""
    return over_all_cores(read_table(spark, root, name))


def over_all_cores(bodies: DataFrame) -> DataFrame:
    """Landed bodies in at least as many partitions as there are cores.

    Bodies compress so well that one piece of a file can hold minutes of
    parsing.  Bodies in enough pieces are left as they are, without a shuffle.
    """
    cores = bodies.sparkSession.sparkContext.defaultParallelism
    return bodies.repartition(cores, "path") if bodies.rdd.getNumPartitions() < cores else bodies


def high_water_mark(raw_games: DataFrame) -> DataFrame:
    """One row: the greatest loaded ``official_date``, compared as ISO text.

    NULL when the table is empty.  Duplicated rows do not matter.
    """
    return raw_games.agg(F.max("official_date").alias("mark"))


def high_water_mark_of(spark: SparkSession, root: str) -> DataFrame:
    """The mark of the raw games table below ``root``; NULL if it does not exist."""
    if table_path(spark, root, "raw_games") is None:
        return spark.createDataFrame([(None,)], "mark string")
    return high_water_mark(read_table(spark, root, "raw_games"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a raw table kept in a relational database, cast to its declared schema.

    ``table`` is the database table (``raw.games`` for example) and ``name``
    the raw table it holds (``raw_games``).  For large tables pass a numeric
    ``partition_column`` (such as ``game_pk``) with bounds, so Spark reads it
    in parallel ranges instead of through one connection.  The database's
    JDBC driver must be on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    schema = TABLE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
