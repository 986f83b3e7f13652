"""Running counts kept in Spark's state store, as a streaming operator.

An alternative to the ``foreachBatch`` sequencer for count-only streams: each
(topic, partition) keeps two numbers in the query's state store (messages
counted, highest offset), and ``applyInPandasWithState`` numbers the
partition's new offsets of every micro-batch.  Only three narrow columns reach
Python.  The output is an append-mode stream, so any sink works; with the file
sink the result is exactly once across restarts.

Trade-off: a partition's rows of one micro-batch are numbered in a single
Python call, so a partition holding a large share of a batch is handled by
one task; bound batches with ``maxOffsetsPerTrigger``/``maxFilesPerTrigger``.
The ``foreachBatch`` sequencer ranks inside offset buckets instead and stays
parallel under such skew.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.schema import MESSAGE_KEY, PARTITION_KEY

# The numbering function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT_SCHEMA = "topic string, partition int, offset long, running_count long"
STATE_SCHEMA = "records_seen long, high_offset long"


def _number(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen, high = state.get if state.exists else (0, None)
    offsets = np.unique(np.concatenate([b["offset"].to_numpy(dtype="int64") for b in batches]))
    if high is not None:
        offsets = offsets[offsets > high]
    if len(offsets):
        state.update((int(seen + len(offsets)), int(offsets[-1])))
        topic, partition = key
        yield pd.DataFrame(
            {
                "topic": topic,
                "partition": partition,
                "offset": offsets,
                "running_count": np.arange(seen + 1, seen + len(offsets) + 1, dtype="int64"),
            }
        )


def running_counts_in_state(stream: DataFrame) -> DataFrame:
    """Append-mode stream of (topic, partition, offset, running_count).

    Copies of a message, in the same or a later micro-batch, add no row and do
    not advance the count, provided each partition arrives in offset order.
    """
    return (
        stream.select(*MESSAGE_KEY)
        .groupBy(*PARTITION_KEY)
        .applyInPandasWithState(
            _number, COUNT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    )
