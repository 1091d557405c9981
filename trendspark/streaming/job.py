"""Base class for streaming jobs, providing exactly-once writes and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendspark.sources.batches import BatchStore, BatchTable
from trendspark.sources.filesystem import join_path
from trendspark.sources.tables import InputTable


class StreamJob(ABC):
    """Apply each micro-batch of a ``source`` stream to the tables under ``output``.

    On restart, Spark replays the unfinished micro-batch with the same batch number and
    rows. The batch is skipped if it is already committed, and rewritten otherwise.
    """

    source: InputTable
    result_table: BatchTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.store = BatchStore(spark, join_path(output, "tables"))
        self._progress = join_path(output, "progress")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, df: DataFrame, batch: int) -> None:
        """Write one micro-batch's changes to each table."""

    def result(self) -> DataFrame:
        """Return the job's result table as of the last committed batch."""
        return self.store.read(self.result_table)

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or restart the query, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress)
            .foreachBatch(self._apply)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _apply(self, df: DataFrame, batch: int) -> None:
        if self.store.is_committed(batch):
            # Stateful operators only save their state when their output is consumed.
            df.write.format("noop").mode("append").save()
        else:
            self.write_batch(df, batch)
            self.store.commit(batch)
