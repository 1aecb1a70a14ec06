"""Connected components of a similarity graph whose component sizes may be arbitrarily skewed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.graph import label_local_components
from wayline.sources.scratch import stage

_ROWS_PER_CHUNK = 4096


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Find connected components from rows of `node` and `neighbours`, a short array. A node may have many such rows.

    Returns `node` and `component`, the minimum node ID in its component. The minimum node itself is omitted.

    Each task first reduces its edges to a spanning forest, so a dense cluster's full edge set is never shuffled. Each
    iteration then merges trees and halves their depth, using one aggregation and two joins that Spark can split.
    """
    edges = stage(
        adjacency_df.select("node", "neighbours")
        .mapInArrow(_build_spanning_forests, "node long, lower long")
        .distinct()
    )
    while True:
        labels = stage(edges.groupBy("node").agg(F.min("lower").alias("component")))
        labelled_edges = edges.join(labels, "node").join(
            labels.toDF("lower", "beyond"), "lower", "left"
        )
        labelled_edges = labelled_edges.withColumn(
            "beyond", F.coalesce("beyond", "lower")
        )
        # Apply pointer jumping to the edge to a node's minimum neighbour. Other edges merge their endpoints' trees.
        updated_edges = labelled_edges.selectExpr(
            "IF(lower = component, node, greatest(component, beyond)) AS node",
            "least(component, beyond) AS lower",
            "component != beyond AS changed",
        )
        updated_edges = stage(updated_edges.filter("node != lower").distinct())
        if updated_edges.filter("changed").isEmpty():
            return labels
        edges = updated_edges.drop("changed")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            nodes, neighbours = batch.slice(offset, _ROWS_PER_CHUNK).columns
            sources = nodes.to_numpy().repeat(neighbours.value_lengths().to_numpy())
            node_ids, labels = label_local_components(
                sources, neighbours.flatten().to_numpy()
            )
            yield pa.record_batch({"node": node_ids, "lower": labels}).filter(
                node_ids != labels
            )
