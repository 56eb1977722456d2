"""Keep the posting store current from the feed read as a stream.

The stream is read with the feed's declared schema. Each micro-batch is
merged into a ``PostingStore`` with ``foreachBatch``: the merge keeps the
latest version per posting, so re-deliveries add nothing, a correction
replaces the version it supersedes and an older version arriving late
changes nothing. Because a merge is idempotent and the store finishes a merge
that was stopped before it starts another, a batch replayed after a stop
(Spark re-runs the last uncommitted batch from the checkpoint) counts no
posting twice and loses none. No watermark drops late rows: lateness against the
posting date is irrelevant to the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revcast.plans.feed_store import PostingStore


def start_feed_stream(stream: DataFrame, store: PostingStore, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Start merging ``stream`` into ``store``; ``checkpoint`` holds offsets and commits."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: store.merge(df, batch_id)) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(stream: DataFrame, store: PostingStore, checkpoint: str) -> None:
    """Process everything available now, then stop (the batch-style run of the stream)."""
    query = start_feed_stream(stream, store, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_store(spark: SparkSession, stream: DataFrame, root: str, derived=(), dims=None) -> PostingStore:
    """Run ``stream`` into a new store under ``root`` until caught up; returns the store."""
    store = PostingStore(spark, f"{root}/store", list(derived), dims=dims)
    run_until_caught_up(stream, store, f"{root}/checkpoint")
    return store
