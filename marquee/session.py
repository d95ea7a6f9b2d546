"""A SparkSession configured for the catalog jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from; cluster deployments add their own sizing on top.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF`, plus any ``conf`` overrides.

    ``shuffle_partitions`` should be about the cores for local runs and sized to the shuffle
    volume (a few hundred MB per partition) on a cluster; adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Settings sized to the input for a large cluster, to pass to :func:`build_session`.

    The cleaning shuffles about the whole input once, so shuffle partitions are sized to hold
    ``partition_bytes`` each (and at least two per core); scans split files to the same size.
    Adaptive execution then merges small partitions and splits skewed ones at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    size = f"{partition_bytes // 1024 ** 2}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * partition_bytes // 1024 ** 2}m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
