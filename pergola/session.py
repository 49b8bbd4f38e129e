"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running streams checkpoint every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for each column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs reuse a few hundred generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot does not JIT-compile larger methods, making them far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "pergola",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local") and os.name == "posix":
        # Over TCP, each Python task waits about 40 ms for a delayed ACK. Clusters can enable this
        # too, provided spark.python.unix.domain.socket.dir is set to a short path.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
        # For batch jobs, ParallelGC's higher throughput outweighs its longer pauses.
        builder = builder.config(
            "spark.driver.defaultJavaOptions", "-XX:+UseParallelGC"
        )
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
