"""SparkSession setup and default configuration for lintel jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this bytecode size, and projections over all features exceed it.
    METHOD_LIMIT_SETTING: "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The request stream keeps state for every ID it has seen, so use RocksDB to store that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "lintel", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, unless it is already configured."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, DEFAULT_SPARK_CONF[METHOD_LIMIT_SETTING])
