"""Read delivered CSV files as numbered physical lines.

Spark's CSV reader silently drops blank lines and does not expose a row's source position. The audit needs
both, so files are read as text. Large files are still split across tasks: each task numbers its own
lines, and a per-split offset converts those numbers to line numbers within the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    url_decode,
    when,
    xxhash64,
)

from tillbook.operators.sizes import broadcast_if_small
from tillbook.sources import storage
from tillbook.sources.tables import build_file_stream_reader


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return `(file_name, split_start, line)` for every line in the given files, directories or glob patterns."""
    return _select_lines_with_file_metadata(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    )


def list_hidden_files(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """List the hidden paths that `scan_lines` skips under `paths`, excluding commit markers and checksums."""
    paths = [paths] if isinstance(paths, str) else paths
    return [
        hidden_path
        for path in paths
        for hidden_path in storage.list_hidden_paths(spark, path)
    ]


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files as they arrive in a directory, with the same columns as `scan_lines`."""
    return _select_lines_with_file_metadata(
        build_file_stream_reader(spark).text(path, lineSep="\n")
    )


def _select_lines_with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    # Spark URL-encodes the path, which changes its sort order. Escape "+" so it is not decoded as a space.
    path = col("_metadata.file_path")
    file_name = when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)
    return raw_lines.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        line.alias("line"),
    )


def add_line_numbers(
    scanned_lines: DataFrame, folder: str, **per_file_cols: Column
) -> DataFrame:
    """Replace `split_start` with `line_no`, the 1-based line number within the file.

    `scanned_lines` may have extra columns, but must not have been filtered, reordered or repartitioned since the
    scan. It is written to `folder`, so the source files are read and parsed only once even if the result is reused.
    `per_file_cols` are additional columns derived from `file_name`, evaluated once per split.
    """
    # Key each split by two numbers instead of its path, so the offsets for 90 TB of text can still be broadcast.
    split_keys = {
        "task": spark_partition_id(),
        "split": xxhash64("file_name", "split_start"),
    }
    numbered_lines = scanned_lines.withColumns(
        {**split_keys, "sequence": monotonically_increasing_id()}
    )
    stored_lines = storage.write_table(numbered_lines, f"{folder}/lines")
    split_stats = stored_lines.groupBy("file_name", "split_start", *split_keys).agg(
        count("*").alias("lines"), F.max("sequence").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    per_split_cols = {"offset": last_line_no - col("last"), **per_file_cols}
    offsets = storage.materialize(
        split_stats.withColumns(per_split_cols).select(*split_keys, *per_split_cols)
    )
    return (
        stored_lines.join(broadcast_if_small(offsets), list(split_keys))
        .withColumn("line_no", col("sequence") + col("offset"))
        .drop("split_start", "sequence", "offset", *split_keys)
    )
