"""A SparkSession builder tuned for these jobs. The jobs also run on any other classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive query execution sizes shuffle partitions, broadcasts small join inputs, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated per month. Above this many groups, a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen output above this size would be interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression takes several extra calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillcast", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with RECOMMENDED_CONF, overridden by `extra_conf`. Other settings come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
