"""SparkSession factory with the recommended configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # AQE renders the plan for listeners on every re-optimization, and the verbose format is slow to generate.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their stages, so reuse compiled classes from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The recommended configuration does not affect results."""
    conf = {"spark.app.name": "formbook", **RECOMMENDED_CONF, **(overrides or {})}
    return SparkSession.builder.config(map=conf).getOrCreate()
