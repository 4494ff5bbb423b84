"""K-means clustering of traces by behaviour."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.models.timings import clamped_log1p
from spanloom.operators.deliveries import summarize_traces
from spanloom.plans.scratch import cached, materialize

MEASURES = ("span_count", "duration_us", "longest_us", "error_spans")

SEED = 7
CELLS_PER_STDDEV = 16
CELLS_PER_PARTITION = 100_000


def cluster_by_behaviour(deliveries: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each trace's four measures and ``cluster_no``, using k-means on the standardized log measures.

    Traces are binned into a fine grid and k-means is fitted on the count-weighted cells, so iteration cost depends
    on the number of cells rather than traces. Each trace is then assigned using its exact feature values.
    """
    traces = materialize(summarize_traces(deliveries))
    features = _standardize_features(traces)
    centres = _fit_centres(traces, features, num_clusters)
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
            for centre in centres
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return traces.withColumn("distances", distances).select(
        "trace_id", *MEASURES, nearest.alias("cluster_no")
    )


def _standardize_features(traces: DataFrame) -> list[Column]:
    log_cols = [clamped_log1p(name) for name in MEASURES]
    # Round to nine decimals to remove floating-point noise from summation order, so reruns get the same grid.
    moments = traces.agg(
        *(
            F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_cols
        )
    ).first()
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]


def _fit_centres(
    traces: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    cell = F.array(
        *(F.rint(feature * CELLS_PER_STDDEV) / CELLS_PER_STDDEV for feature in features)
    )
    with cached(traces.groupBy(cell.alias("cell")).count()) as cells:
        num_partitions = math.ceil(cells.count() / CELLS_PER_PARTITION)
        if not num_partitions:
            return [[0.0] * len(features)]
        repartitioned = cells.repartition(num_partitions, "cell").sortWithinPartitions(
            "cell"
        )
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            maxIter=30,
            tol=0.01,
            solver="row",
            seed=SEED,
        )
        model = kmeans.fit(
            repartitioned.withColumn("features", array_to_vector("cell"))
        )
    return sorted(centre.tolist() for centre in model.clusterCenters())
