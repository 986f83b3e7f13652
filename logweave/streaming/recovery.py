"""Restarting a failed streaming query on its checkpoint, a bounded number of times."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


class StreamFailed(RuntimeError):
    """A streaming job failed after its last allowed restart; ``__cause__`` says why."""


def run_with_restarts(
    start: Callable[[], StreamingQuery],
    max_restarts: int = 3,
    delay_seconds: float = 5.0,
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Start the query and wait; on failure start it again on the same checkpoint.

    The checkpoint makes a restart resume at the failed batch, which runs
    again under the same batch id.  After ``max_restarts`` restarts the last
    error is raised wrapped in ``StreamFailed``.
    """
    restarts = 0
    while True:
        query = start()
        try:
            if timeout_seconds is None:
                query.awaitTermination()
            elif not query.awaitTermination(timeout_seconds):
                return query
            return query
        except StreamingQueryException as exc:
            if restarts >= max_restarts:
                raise StreamFailed(
                    f"stream {query.name or query.id} failed after {restarts} restarts"
                ) from exc
            restarts += 1
            log.warning("stream failed (%s); restart %d of %d", exc, restarts, max_restarts)
            time.sleep(delay_seconds)
