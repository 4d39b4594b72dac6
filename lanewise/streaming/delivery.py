"""Exactly-once streaming writes to a layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanewise.maintenance.compaction import compact
from lanewise.session import temporary_checkpoints
from lanewise.sinks.layer import Layer, Load

# The keyword arguments of ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_STREAM_MARK = "stream"

# Each micro-batch adds a directory to every date partition it appends to. Above this limit, they are compacted.
MAX_FOLDERS_PER_DAY = 100


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_dir``."""
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_layer_stream(
    stream: DataFrame,
    target: Layer,
    process_batch: Callable[[Load, DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Commit each micro-batch to ``target`` as a single load, calling ``process_batch`` to apply the changes.

    The batch ID is committed with the load, so a batch that Spark replays after a restart is detected
    and skipped. The checkpoint is stored in the layer's directory because neither is usable without the
    other, so a layer can be written by only one stream. DataFrame checkpoints created during a batch
    are deleted when it ends.

    Spark cannot prune columns through ``process_batch``, so select the required columns beforehand.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(target.root / "_work"), target.load() as load:
            if batch_id > load.marks.get(_STREAM_MARK, -1):
                process_batch(load, batch_df)
                load.marks[_STREAM_MARK] = batch_id
        for table_name in target.tables:
            compact(target, table_name, MAX_FOLDERS_PER_DAY)

    return start(
        stream.writeStream.foreachBatch(load_batch),
        (target.root / "_checkpoint").path,
        trigger,
    )
