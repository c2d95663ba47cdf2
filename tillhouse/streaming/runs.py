"""Helpers for starting streaming queries and processing their micro-batches with regular batch code."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.evolution import union_all
from tillhouse.session import apply_stream_defaults
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import intermediates, materialize
from tillhouse.storage.table import Watermarks


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval of a streaming query.

    With ``interval=None`` the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = "5 minutes"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, Watermarks], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and the batch id watermarks that let a table detect a replay."""
        spark = stream.sparkSession
        apply_stream_defaults(spark)
        view_name = f"batch_{uuid4().hex}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, so they are only unique together with the query id.
            query_id = json.loads(Folder(spark, self.checkpoint).read_text("metadata"))[
                "id"
            ]
            # AQE is disabled in a stateful query's session, so use the caller's session, which can split skewed keys.
            batch_df.createOrReplaceGlobalTempView(view_name)
            try:
                with intermediates():
                    handler(
                        spark.table(f"global_temp.{view_name}"),
                        {f"stream {query_id}": batch_id},
                    )
            finally:
                spark.catalog.dropGlobalTempView(view_name)

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def each_joint_batch(
        self,
        streams: Mapping[str, DataFrame],
        handler: Callable[[dict[str, DataFrame], Watermarks], None],
    ) -> StreamingQuery:
        """Like ``each_batch`` for several named streams that advance together under one checkpoint."""

        def split_batch(batch_df: DataFrame, watermarks: Watermarks) -> None:
            materialized_df = materialize(batch_df)
            handler(
                {
                    name: materialized_df.filter(col(name).isNotNull()).select(
                        f"{name}.*"
                    )
                    for name in streams
                },
                watermarks,
            )

        combined_stream = union_all(
            stream.select(struct("*").alias(name)) for name, stream in streams.items()
        )
        return self.each_batch(combined_stream, split_batch)
