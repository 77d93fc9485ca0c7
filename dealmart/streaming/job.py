"""Base class for streaming jobs that run a checkpointed `foreachBatch` query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Processes the `rows` stream with `on_batch`. Stores its tables and checkpoint in `folder`."""

    def __init__(self, rows: DataFrame, folder: str):
        self.rows = rows
        self.folder = folder

    def prepare(self) -> None:
        """Initialize any state needed before the first micro-batch. Called on every start."""

    @abstractmethod
    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark retries it after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        With a trigger `interval` such as "5 minutes", the query keeps running. Without one, it
        processes all available data and stops.
        """
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self.on_batch).trigger(**trigger).start()
