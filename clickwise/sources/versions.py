"""Tables of which every write is a new folder, so that a failed one changes nothing and readers are never disturbed.

A folder counts once Spark has marked it as finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished_folders(spark: SparkSession, path: str, holding: str = "_SUCCESS") -> list[str]:
    """The names of the finished folders in ``path``, in order, or of those that hold a file or folder of another name."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{holding}")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def _newest(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The number of the table's newest version, 0 if there is none, and the folders that it consists of."""
    folders = finished_folders(spark, path)
    version = folders[-1].split("-")[0] if folders else "0"
    return int(version), [name for name in folders if name.split("-")[0] == version]


def write_version(rows: DataFrame, path: str, replace: bool) -> DataFrame:
    """Replace the table's rows, or add to them, and return what was written.

    Until the write is complete, readers see the table as it was.  Earlier
    versions stay; delete them when no reader needs them.
    """
    spark = rows.sparkSession
    folder = f"{path}/{max(1, _newest(spark, path)[0] + replace):012d}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    folders = _newest(spark, path)[1]
    if not folders:
        raise FileNotFoundError(f"no finished table in {path}")
    return spark.read.parquet(*(f"{path}/{name}" for name in folders))
