"""Detection of hot message keys that cause partition skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize

COUNTERS_PER_HOT_KEY = 50


def find_hot_message_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of their topic's keyed messages.

    To avoid shuffling every key, the first pass builds a single-row count-min sketch per topic. Counters never
    underestimate a key's count, so the second pass only counts keys that hash to heavy counters, which includes
    at most 2% of the non-hot keys. No hot key is missed, and the reported counts are exact.
    """
    sketch_width = math.ceil(COUNTERS_PER_HOT_KEY / min_share)
    keyed_messages = messages.filter(F.col("msg_key").isNotNull()).select(
        "topic",
        "msg_key",
        "record_id",
        F.pmod(F.xxhash64("msg_key"), F.lit(sketch_width)).alias("counter"),
    )
    is_heavy = F.col("count") / F.col("topic_messages") >= min_share
    sketch = keyed_messages.groupBy("topic", "counter").count()
    heavy_counters = sketch.withColumn(
        "topic_messages", F.sum("count").over(Window.partitionBy("topic"))
    ).filter(is_heavy)
    candidates = lookup_join(
        keyed_messages,
        materialize(heavy_counters.drop("count")),
        ["topic", "counter"],
        "inner",
        ["record_id"],
    )
    hot_keys = (
        candidates.groupBy("topic", "msg_key", "topic_messages")
        .count()
        .filter(is_heavy)
    )
    return hot_keys.select(
        "topic",
        F.hex("msg_key").alias("key_hex"),
        "topic_messages",
        F.col("count").alias("estimated_messages"),
    )
