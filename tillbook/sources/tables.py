"""Readers for the input tables in a data directory, each stored as a file or directory named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_warehouse(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Create a warehouse and register the given tables from `data_dir` so they can be read by name."""
    warehouse = Warehouse.private(spark)
    for name in names:
        warehouse.attach(name, table_path(data_dir, name), TABLE_SCHEMAS[name])
    return warehouse


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in bounded micro-batches and never skips old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(
            "spark.tillbook.bytesPerTrigger", str(64 << 30)
        ),
        maxFileAge="36500d",
        recursiveFileLookup="true",
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # Use a glob so that a single file also matches; a plain streaming source path must be a directory.
    return (
        build_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, "{" + name + "}"))
    )
