"""Readers and writers for non-Parquet data: ID files, feed and cache folders, and JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.sources.storage import resolve_hadoop_path

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of text files, as one ``line`` per row."""
    return spark.read.text(path).toDF("line")


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of saved XML responses as ``(page_id, fetched_at, body)`` for the ingest jobs."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_name) AS page_id",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def read_cache_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read files as ``(file_path, content)``, with paths relative to ``folder``.

    Spark lists empty files but returns no rows for them, so they are added from its file listing.
    Files that Spark treats as hidden (names starting with ``.`` or ``_``) are excluded.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")

    def to_relative_path(uri_col: str) -> Column:
        path = F.url_decode(
            F.replace(F.parse_url(uri_col, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        return F.substr(path, F.lit(len(root) + 2)).alias("file_path")

    non_empty_files = scan.select(to_relative_path("_metadata.file_path"), "content")
    empty_files = (
        _list_scan_files(scan)
        .select(to_relative_path("value"))
        .join(non_empty_files.select("file_path"), "file_path", "left_anti")
    )
    return non_empty_files.unionByName(empty_files.withColumn("content", F.lit(b"")))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).options(mode="FAILFAST", **_JSON_OPTIONS).json(path)
    )


def save_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines, preserving nulls and microsecond precision, and read it back."""
    df.write.mode("overwrite").options(ignoreNullFields=False, **_JSON_OPTIONS).json(
        path
    )
    return read_json_lines(df.sparkSession, path, df.schema)


def _list_scan_files(scan: DataFrame) -> DataFrame:
    """Parallelize the scan's already listed file URIs in the JVM, without transferring them to Python."""
    spark = scan.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), string_encoder).toDF(), spark
    )
