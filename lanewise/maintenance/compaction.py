"""Compaction of the small part directories created by late-arriving rows and micro-batches."""

from __future__ import annotations

import logging
from collections import Counter

from lanewise.sinks.layer import Layer

log = logging.getLogger(__name__)


def compact(layer: Layer, table_name: str, max_parts: int = 1) -> int:
    """Rewrite each date partition written by more than ``max_parts`` loads as evenly sized files.

    The data is unchanged, so downstream layers need no refresh. Other partitions are not read.
    Returns the number of rows rewritten.
    """
    with layer.load() as load:
        parts_per_day = Counter(part.day for part in load.base.parts_of(table_name))
        fragmented_days = {
            day for day, part_count in parts_per_day.items() if part_count > max_parts
        }
        if not fragmented_days:
            return 0
        rewritten_count = load.compact_days(table_name, fragmented_days)
    log.info("compacted %d rows of %s", rewritten_count, table_name)
    return rewritten_count
