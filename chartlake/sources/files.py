"""Path utilities for any Hadoop-compatible file system."""

import datetime
import re

from pyspark.sql import SparkSession

# Write options. On a local or mounted disk, Hadoop writes a hidden checksum file for every file
# by default, which doubles a table's file count. Other file systems ignore these options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Write options for large rows. Readers detect each file's compression codec automatically.
COMPRESSED_PARQUET = {"compression": "zstd"}
COMPRESSED_TEXT = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark's partition name for null or empty values, and the characters it escapes in partition paths.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists. Errors other than a missing path are raised."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def has_matching_name(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any name in `directory` matches a glob pattern."""
    return len(_list_status(spark, directory, pattern)) > 0


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in `directory` that match a glob, or [] if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_status(spark, directory, pattern)
    )


def has_matching_path(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path under `directory` matches a glob of one or more levels."""
    return len(_glob_status(spark, directory, pattern)) > 0


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the full paths under `directory` that match a glob of one or more levels."""
    return sorted(
        status.getPath().toString()
        for status in _glob_status(spark, directory, pattern)
    )


def folder_value(value: object) -> str:
    """Escape a value as Spark does in partition directory names."""
    text = "" if value is None else str(value)
    return (
        _ESCAPE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        or NULL_PARTITION
    )


def build_since_date_glob(start_date: datetime.date) -> str:
    """Build a glob matching `start_date` and later ISO dates (first differing digit is greater)."""
    iso_date = start_date.isoformat()
    later_patterns = [
        f"{iso_date[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(iso_date)
        if digit not in "-9"
    ]
    return "{" + ",".join([iso_date, *later_patterns]) + "}"


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename the directory at `location` to `new_location`, which must not exist."""
    file_system, path = resolve_path(spark, location)
    if exists(spark, new_location) or not file_system.rename(
        path, resolve_path(spark, new_location)[1]
    ):
        raise OSError(f"Could not rename {location} to {new_location}.")


def get_hadoop_tmp_dir(spark: SparkSession) -> str:
    """Return Hadoop's configured temporary directory."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its file system scheme."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = _get_hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _list_status(spark: SparkSession, directory: str, pattern: str):
    file_system, path = resolve_path(spark, directory)
    if not file_system.exists(path):
        return []
    return file_system.listStatus(path, _get_hadoop_class(spark, "GlobFilter")(pattern))


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    file_system, path = resolve_path(spark, f"{directory}/{pattern}")
    return file_system.globStatus(path) or []


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
