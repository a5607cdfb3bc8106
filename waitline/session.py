"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from waitline.sources.scratch import create_scratch_folder
from waitline.sources.storage import write_bytes

# Static configs, which can only be set at application startup.
STARTUP_SETTINGS = {
    # A monthly run generates a few hundred classes; evicting one discards its compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults, applied only if neither the cluster nor the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it adds a shuffle: one provider can be far larger than all others.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # RTT data compresses to about 8 bytes per line, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Streaming state grows with the number of providers, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("waitline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    archive_name = f"{package_dir.name}-code.zip"
    # If the package is not a directory, it was already imported from an archive passed to spark-submit.
    if not package_dir.is_dir() or any(
        added_file.endswith(archive_name) for added_file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = f"{create_scratch_folder(spark)}/{archive_name}"
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
