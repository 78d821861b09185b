"""A Spark session configured for the marketplace jobs.

Adaptive execution re-plans each stage from measured sizes: it coalesces
small shuffle partitions, turns a join into a broadcast join only when the
measured side is under the broadcast threshold (falling back to a shuffle
join otherwise), and splits skewed join partitions.  Streaming state lives in
RocksDB so de-duplication state can outgrow executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MB = 1024 * 1024
# Target size of one task's input split and of one shuffle partition.
SCAN_SPLIT_BYTES = 256 * MB
SHUFFLE_PARTITION_BYTES = 128 * MB


def settings_for_input(input_bytes: int) -> dict[str, str]:
    """Scan and shuffle sizing for a given total input size.

    Scan splits of 256 MB keep a task's input well inside executor memory;
    the initial shuffle partition count gives about 128 MB per partition for a
    shuffle as large as the input, and adaptive execution coalesces smaller
    shuffles down to the same advisory size and splits skewed join partitions
    past five times the median.
    """
    partitions = max(200, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
    }


def build_session(
    app_name: str = "marketlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """A session with adaptive execution; ``input_bytes`` sizes scans and shuffles for that input."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Coalesce shuffle partitions to the advisory size rather than keeping
        # one per core: fewer, fuller tasks on small stages.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.ui.enabled": "false",
    }
    if input_bytes:
        settings.update(settings_for_input(input_bytes))
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
