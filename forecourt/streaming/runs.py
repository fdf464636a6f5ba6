"""File stream readers and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forecourt.sources.files import escape_glob
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import Table


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Restarting with the same ``checkpoint`` resumes the query. With an ``interval`` such as
    ``"1 minute"`` it keeps running; without one it processes the available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        job: Callable[..., None],
        *tables: Table,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``job(batch_df, *tables)`` per micro-batch; it may write each table at most once.

        Each table commits the batch id with its data, so a batch replayed after a restart updates
        only the tables that have not committed it yet.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handles = [
                table.at_step(f"stream {query_id}", batch_id) for table in tables
            ]
            if all(handle.step_is_done() for handle in handles):
                # Spark commits aggregation state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope():
                job(batch_df, *handles)

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an append-only landing folder of Parquet files as a stream."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(escape_glob(folder))
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files moved into ``folder`` as a stream of lines."""
    return _create_stream_reader(spark, files_per_batch).text(escape_glob(folder))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
