"""SparkSession setup with default configuration tuned for the tillbook jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A shared class loader and a large codegen cache let jobs and streams reuse most generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams accept arbitrarily late records, so keep their state on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The master and cluster size come from `spark-submit`."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
