"""Parquet datasets bucketed and sorted by a join key to avoid shuffling them in joins.

Spark only reads bucketing metadata from its catalog, so an external table is registered
temporarily. Dropping it leaves the files in place, and the DataFrame retains the bucket spec.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's maximum bucket count."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)


def write_bucketed(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write `df` to a new folder, as one sorted file per bucket."""
    table_name = f"tallygrid_{uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=_qualify_path(df.sparkSession, folder)
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`. `key` and `num_buckets` must match the write."""
    table_name = f"tallygrid_{uuid4().hex}"
    path = _qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (path '{path}')
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS""")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Fully qualify a path so the catalog doesn't resolve it against the warehouse directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
