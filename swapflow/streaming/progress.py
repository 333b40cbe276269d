"""Progress logging for a session's streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)

_LAST_EVENT_WAIT_SECONDS = 30


class ProgressLogger(StreamingQueryListener):
    """Logs the start, micro-batch progress and termination of every streaming query."""

    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ended.setdefault(event.runId, Event())
        log.info("Stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log.info(
            "Stream %s ran batch %d in %d ms",
            progress.id,
            progress.batchId,
            progress.batchDuration,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("Stream %s stopped", event.id)
        self.ended.setdefault(event.runId, Event()).set()


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Register a `ProgressLogger` for the queries that start and terminate within this context."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Events are delivered asynchronously, so a query's final events arrive after it terminates.
        for terminated in list(listener.ended.values()):
            terminated.wait(_LAST_EVENT_WAIT_SECONDS)
        spark.streams.removeListener(listener)
