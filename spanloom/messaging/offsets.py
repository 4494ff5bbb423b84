"""Reports on topic partitions and consumer group offsets.

Topic partitions can be heavily skewed, so these reports avoid running a single window over a whole partition.
Rows are scanned in time or offset chunks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.times import SECOND, floor_to
from spanloom.plans.joins import lookup_join
from spanloom.plans.ordered import ChunkedOrder
from spanloom.plans.scratch import materialize

PARTITION_KEY = ("topic", "partition_no")
GROUP_PARTITION_KEY = ("group_name", *PARTITION_KEY)
COMMIT_COLUMNS = (*GROUP_PARTITION_KEY, "next_offset", "commit_ts")

TIME_CHUNK_US = 10 * SECOND
OFFSET_CHUNK = 2**18


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if an earlier commit has a higher offset."""
    latest = commits.groupBy(*GROUP_PARTITION_KEY).agg(
        F.max(F.struct("commit_ts", "next_offset")).alias("latest")
    )
    return latest.select(*GROUP_PARTITION_KEY, "latest.*")


def resolve_start_offsets(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return ``first_offset``, ``end_offset``, ``policy`` and ``policy_start`` per group and subscribed partition.

    With the ``latest`` policy, ``policy_start`` is null if no message has been sent since the group joined.
    """
    from_earliest = F.col("start_policy").eqNullSafe("earliest")
    offset_aggs = alias_columns(
        first_offset=F.min("log_offset"),
        end_offset=F.max("log_offset") + 1,
        policy_start=F.min(
            F.when(
                from_earliest | (F.col("ts") >= F.col("joined_ts")), F.col("log_offset")
            )
        ),
    )
    subscribed_messages = lookup_join(
        messages, subscriptions, ["topic"], "inner", ["log_offset"]
    )
    policy = F.when(from_earliest, "earliest").otherwise("latest").alias("policy")
    return subscribed_messages.groupBy(*GROUP_PARTITION_KEY, policy).agg(*offset_aggs)


def compute_backlog(
    messages: DataFrame, subscriptions: DataFrame, commits: DataFrame
) -> DataFrame:
    """Summarize each group's unread stored messages in every partition it subscribes to or has committed in.

    ``basis`` indicates whether ``next_offset`` comes from the latest commit or falls back to the start policy.
    """
    offsets = get_latest_commits(commits).join(
        resolve_start_offsets(messages, subscriptions),
        list(GROUP_PARTITION_KEY),
        "full",
    )
    position_cols = alias_columns(
        basis=F.when(F.col("commit_ts").isNotNull(), "commit").otherwise(
            F.col("policy")
        ),
        next_offset=F.coalesce("next_offset", "policy_start", "end_offset"),
    )
    positions = materialize(
        offsets.select(*GROUP_PARTITION_KEY, "commit_ts", *position_cols)
    )
    log = messages.select(
        *PARTITION_KEY,
        "log_offset",
        "ts",
        F.zeroifnull(F.octet_length("msg_value")).alias("size"),
    )
    unread = lookup_join(log, positions, PARTITION_KEY, "inner", ["log_offset"]).filter(
        "log_offset >= next_offset"
    )
    unread_aggs = alias_columns(
        unread_messages=F.count("*"),
        unread_bytes=F.sum("size"),
        oldest_unread_ts=F.min("ts"),
    )
    backlog = positions.join(
        unread.groupBy(*GROUP_PARTITION_KEY).agg(*unread_aggs),
        list(GROUP_PARTITION_KEY),
        "left",
    )
    return backlog.fillna(0, ["unread_messages", "unread_bytes"])


def compute_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each distinct commit with the log's ``end_offset`` at commit time, ``offset_lag`` and ``is_current``.

    Commits and messages are unioned into one sorted timeline per partition to avoid a range join.
    Producer clocks can move backwards, so the log end offset is a running maximum.
    """
    produced = messages.groupBy(*PARTITION_KEY, F.col("ts").alias("commit_ts")).agg(
        F.max("log_offset").alias("sent")
    )
    timeline = produced.unionByName(
        commits.select(*COMMIT_COLUMNS).distinct(), allowMissingColumns=True
    )
    time_order = ChunkedOrder(
        PARTITION_KEY,
        ["commit_ts", F.asc_nulls_last("sent")],
        floor_to(F.unix_micros("commit_ts"), TIME_CHUNK_US),
    )
    history = time_order.max_before(timeline, F.col("sent") + 1, "end_offset").filter(
        F.col("sent").isNull()
    )
    latest_commits = get_latest_commits(commits).withColumn("is_current", F.lit(True))
    lag = F.col("end_offset") - F.least("end_offset", "next_offset")
    return history.join(latest_commits, list(COMMIT_COLUMNS), "left").select(
        *COMMIT_COLUMNS,
        "end_offset",
        *alias_columns(offset_lag=lag, is_current=F.col("is_current").isNotNull()),
    )


def find_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits with a lower offset than the previous commit, and count the stored messages ``replayed``.

    The count is the difference between two ranks in the partition's log, so its cost is independent of rewind length.
    """
    time_order = ChunkedOrder(
        GROUP_PARTITION_KEY,
        ["commit_ts", "next_offset"],
        floor_to(F.unix_micros("commit_ts"), TIME_CHUNK_US),
    )
    distinct_commits = commits.select(*COMMIT_COLUMNS).distinct()
    with_previous = time_order.max_before(
        distinct_commits, F.struct("commit_ts", "next_offset"), "previous"
    )
    bounds = alias_columns(
        from_offset=F.col("previous.next_offset"), to_offset=F.col("next_offset")
    )
    rewinds = with_previous.select(*GROUP_PARTITION_KEY, "commit_ts", *bounds).filter(
        "to_offset < from_offset"
    )

    endpoints = materialize(rewinds).withColumn(
        "log_offset", F.explode(F.array("from_offset", "to_offset"))
    )
    log = messages.select(*PARTITION_KEY, "log_offset", F.lit(1).alias("stored"))
    offset_order = ChunkedOrder(
        PARTITION_KEY, ["log_offset", "stored"], floor_to("log_offset", OFFSET_CHUNK)
    )
    ranked = offset_order.sum_before(
        log.unionByName(endpoints, allowMissingColumns=True), F.col("stored"), "below"
    )
    replayed = (F.max("below") - F.min("below")).alias("replayed")
    return (
        ranked.filter(F.col("stored").isNull()).groupBy(*rewinds.columns).agg(replayed)
    )


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Return each partition's volume, load relative to the topic average, offset gaps and out-of-order statistics."""
    log = messages.select(
        *PARTITION_KEY,
        "log_offset",
        *alias_columns(sent_us=F.unix_micros("ts"), size=F.octet_length("msg_value")),
    )
    offset_order = ChunkedOrder(
        PARTITION_KEY, ["log_offset"], floor_to("log_offset", OFFSET_CHUNK)
    )
    late_us = F.greatest(F.col("latest_us") - F.col("sent_us"), F.lit(0))
    profile_aggs = alias_columns(
        messages=F.count("*"),
        value_bytes=F.sum(F.zeroifnull("size")),
        first_offset=F.min("log_offset"),
        last_offset=F.max("log_offset"),
        late_messages=F.count_if(late_us > 0),
        max_late_us=F.max(late_us),
    )
    partitions = (
        offset_order.max_before(log, F.col("sent_us"), "latest_us")
        .groupBy(*PARTITION_KEY)
        .agg(*profile_aggs)
    )
    return partitions.select(
        *PARTITION_KEY,
        "messages",
        "value_bytes",
        (F.col("messages") / F.avg("messages").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias(
            "missing_offsets"
        ),
        "late_messages",
        "max_late_us",
    )
