"""Deduplicate redelivered broker messages, with no limit on how late a duplicate may arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.streaming.history import HistoryTable
from tidewatch.streaming.job import MicroBatch

MESSAGE_KEY = ["partition_no", "offset_no"]
OFFSETS_PER_BUCKET = 1 << 20


def deduplicate_messages(batch: MicroBatch, messages: DataFrame) -> DataFrame:
    """Deduplicate messages across batches by ``source``, partition and offset.

    Offsets above a partition's high-water mark are new by definition. The others are checked
    against the offset history, reading only the buckets they fall in.
    """
    dedup_keys = ["source", *MESSAGE_KEY]
    messages = batch.cache(messages.distinct())
    history = HistoryTable(batch, "messages", F.col("offset_no"), OFFSETS_PER_BUCKET)
    offset_ranges_df = messages.groupBy("source", "partition_no").agg(
        F.min("offset_no"), F.max("offset_no")
    )
    high_water_marks = batch.marks.setdefault("offsets", {})
    has_overlap = False
    for source, partition, min_offset, max_offset in offset_ranges_df.collect():
        previous_max = high_water_marks.get(f"{source}:{partition}", min_offset - 1)
        has_overlap |= min_offset <= previous_max
        high_water_marks[f"{source}:{partition}"] = max(previous_max, max_offset)
    if has_overlap:
        messages = batch.cache(
            messages.join(
                history.near(messages.select(*dedup_keys)), dedup_keys, "anti"
            )
        )
    history.add(messages.select(*dedup_keys))
    return messages
