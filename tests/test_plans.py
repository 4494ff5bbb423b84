"""Tests that compare skew-resistant algorithms with brute-force results and check physical plan structure."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spanloom.catalog import all_queries
from spanloom.operators.deliveries import deduplicate_spans, save_bucketed_by_span
from spanloom.plans import joins
from spanloom.plans.components import connected_components
from spanloom.plans.jumping import fold_root_paths
from spanloom.plans.ordered import MAP_SIDE_RANK_LIMIT, ChunkedOrder, top_n_per_key
from spanloom.plans.percentiles import exact_percentiles
from spanloom.sources.dataset import read_table
from tests.compare import assert_same_rows, normalize_rows

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        joins.salted_join(skewed_df, lookup_df, ["key"], how, ["id"]),
        skewed_df.join(lookup_df, ["key"], how),
    )


def test_salted_join_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(1_200_000).selectExpr(
        "id", "md5(string(id)) AS bulk", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "true AS found").hint("merge")
    joined = joins.salted_join(
        skewed_df, lookup_df, ["key"], "left", ["id"]
    ).withColumn("task", F.spark_partition_id())
    task_stats = joined.groupBy("task").agg(
        F.count_if(F.col("key") == 0).alias("hot"), F.max("bulk"), F.max("found")
    )
    assert max(row.hot for row in task_stats.collect()) <= 400_000 / 2


def test_broadcast_eligibility_depends_on_measured_size(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(
        spark.range(1000).select(F.array(F.repeat(F.lit("x"), 50_000)).alias("wide"))
    )


def test_running_aggregates_carry_across_chunks(spark):
    rng = random.Random(1)
    amounts = [rng.randrange(-9, 10) for _ in range(100)]
    df = spark.createDataFrame(
        [(None, n, amount) for n, amount in enumerate(amounts)],
        "key int, n int, amount int",
    )
    order = ChunkedOrder(["key"], ["n"], F.floor(F.col("n") / 7))
    cumulative_df = order.max_before(
        order.sum_before(df, F.col("amount"), "total"), F.col("amount"), "most"
    )
    result = cumulative_df.orderBy("n").collect()
    assert [row.total for row in result] == [0, *accumulate(amounts)][:-1]
    assert [row.most for row in result] == [None, *accumulate(amounts, max)][:-1]


def test_percentiles_are_exact_at_every_magnitude(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(
            rng.choice([-1, 1, 1]) * rng.randrange(10 ** rng.randrange(19))
            for _ in range(size)
        )
        for size in (1, 2, 3, 20, 100, 101, 1000)
    }
    groups[5] = [-(2**63), -(2**63) + 1, 0, 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame(
        [(size, value) for size in groups for value in groups[size]],
        "size int, value long",
    )
    percentiles = [0, 1, 7, 50, 95, 99, 100]
    result = exact_percentiles(
        df, ["size"], "value", {f"p{p}": p for p in percentiles}, {"rows": F.lit(1)}
    )
    assert set(normalize_rows(result)) == {
        (
            size,
            size,
            *(values[max(1, math.ceil(p * size / 100)) - 1] for p in percentiles),
        )
        for size, values in groups.items()
    }


def test_fold_root_paths_resolves_long_chain_in_few_passes(spark):
    chain = spark.range(20_000).selectExpr(
        "id AS node", "nullif(id, 0) - 1 AS up", "1 AS value"
    )
    result = fold_root_paths(
        chain, [], lambda ancestor, descendant: ancestor + descendant
    )
    assert len(result.levels) == 5 and result.stuck_count == 0
    assert result.rooted.filter("value = node + 1").count() == 20_000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    component_by_node = defaultdict(set)
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b] | {a, b}
            component_by_node.update(dict.fromkeys(merged, merged))
    result = connected_components(spark.createDataFrame(edges, "a int, b int")).select(
        "node", "component"
    )
    assert sorted(result.collect()) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.parametrize(
    "name",
    [
        "route_readings",
        "merge_readings",
        "tag_readings",
        "uppercase_records",
        "trace_publish",
        "trace_consume",
    ],
)
def test_message_transforms_avoid_shuffles_and_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "service_graph",
        "span_latency_percentiles",
        "queue_wait_by_topic",
        "span_self_time",
    ],
)
def test_report_branches_share_single_file_scan(spark, data_dir, plan_of, name):
    report = QUERIES[name](spark, data_dir)
    report.collect()
    assert plan_of(report).count("FileScan") == 1


def test_reports_prune_columns_and_limit_groups_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["slowest_span_exemplars"](spark, data_dir))
    assert "attributes" not in plan
    assert "row_number(), 3, Partial" in plan


def test_deduplicating_table_bucketed_by_span_avoids_shuffle(
    spark, awkward_dir, tmp_path, plan_of
):
    deliveries = read_table(spark, awkward_dir, "spans")
    spans = deduplicate_spans(
        save_bucketed_by_span(
            deliveries, "spans_by_span", str(tmp_path / "table"), buckets=4
        )
    )
    assert "Exchange" not in plan_of(spans)
    assert_same_rows(spans, deduplicate_spans(deliveries))


def test_payload_parsing_is_not_duplicated_in_filters(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["ingest_span_attributes"](spark, data_dir))
    assert not any(
        "from_json" in line for line in plan.splitlines() if "Filter" in line
    )


@pytest.mark.parametrize("count", [3, MAP_SIDE_RANK_LIMIT + 1])
def test_top_n_per_key_below_and_above_map_side_rank_limit(spark, count):
    df = spark.range(9_000, numPartitions=3).withColumn("key", F.least("id", F.lit(1)))
    top_rows = top_n_per_key(df, ["key"], [F.desc("id")], count, "place").collect()
    assert sorted(top_rows) == [
        (0, 0, 1),
        *((9_000 - rank, 1, rank) for rank in range(count, 0, -1)),
    ]
