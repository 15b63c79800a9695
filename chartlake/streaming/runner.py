"""Base class for streaming jobs: file source, checkpointing and replay of a stored table."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartlake.scratch import new_scratch_location, workspace
from chartlake.sources.tables import AppendTable


class StreamJob(ABC):
    """A job that incrementally updates tables from Parquet files in a landing directory.

    Spark checkpoints the files in each micro-batch and retries a batch if the job stopped before
    completing it, so every `process` implementation must be idempotent.
    """

    input_schema: StructType
    output_mode = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self,
        spark: SparkSession,
        inbox: str,
        checkpoint_dir: str,
        batch_bytes: int | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start or resume from `checkpoint_dir`. `trigger` is passed to `writeStream.trigger`.

        If `batch_bytes` is set, a backlog is split into micro-batches of about that many input bytes.
        """
        read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        stream = (
            spark.readStream.schema(self.input_schema)
            .options(**read_options)
            .parquet(inbox)
        )
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_in_workspace)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, spark: SparkSession, inbox: str, checkpoint_dir: str) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(spark, inbox, checkpoint_dir, availableNow=True).awaitTermination()

    def replay(self, df: DataFrame, arrived_at: Column, deliveries: int = 3) -> None:
        """Replay a stored table in arrival order, split into deliveries of roughly equal size.

        The stream stops after each delivery and resumes from its checkpoint for the next.
        """
        spark = df.sparkSession
        replay_dir = new_scratch_location(spark, "replay")
        inbox = AppendTable(spark, f"{replay_dir}/inbox", self.input_schema)
        delivery_index = _delivery_index(df, arrived_at, deliveries)
        for index in range(deliveries):
            inbox.append(df.filter(delivery_index == index))
            self.catch_up(spark, inbox.location, f"{replay_dir}/progress")

    def _process_in_workspace(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(batch.sparkSession):
            self.process(batch, batch_id)


def _delivery_index(df: DataFrame, arrived_at: Column, deliveries: int) -> Column:
    """Return each row's zero-based delivery index. Rows with a null arrival time go last."""
    arrival_micros = unix_micros(arrived_at)
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    index_cases = [
        when(arrival_micros <= bound, index) for index, bound in enumerate(upper_bounds)
    ]
    return coalesce(*index_cases, lit(deliveries - 1))
