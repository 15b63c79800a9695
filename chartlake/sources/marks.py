"""High-water marks persisted outside the lake's tables."""

from pyspark.sql import SparkSession

from chartlake.sources import files


class HighWaterMark:
    """A monotonically increasing value, stored as an empty file's name so writes are atomic."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self) -> int:
        """Return the highest recorded value, or 0 if there is none."""
        return max(
            map(int, files.list_matching_names(self.spark, self.location, "[0-9]*")),
            default=0,
        )

    def raise_to(self, value: int | None) -> None:
        """Persist `value` if it exceeds the current high-water mark."""
        if value is not None and value > self.read():
            file_system, path = files.resolve_path(
                self.spark, f"{self.location}/{value}"
            )
            file_system.createNewFile(path)
