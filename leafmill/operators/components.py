"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.operators.skew import lookup_join
from leafmill.sources.staging import MeasuredDataFrame, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the graph of ``left, right`` edges. A component's ID is one of its nodes.

    Each pass rehashes the nodes and contracts each into its minimum-hash neighbour, until no edges remain. A pass
    shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of passes. Self-loops and
    edges with a null endpoint are ignored.
    """
    contractions: list[DataFrame] = []
    remaining_edges = measure(_normalize_edges(edges))
    while remaining_edges.count:
        node_mapping = measure(
            _map_to_min_hash_neighbour(remaining_edges.rows, seed=len(contractions))
        )
        contractions.append(node_mapping.rows)
        remaining_edges = measure(
            _normalize_edges(_contract_edges(remaining_edges.rows, node_mapping))
        )

    components = (
        contractions.pop()
        if contractions
        else remaining_edges.rows.toDF("node", "component")
    )
    for contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        joined = lookup_join(
            contraction, final_labels, ["component"], "left", spread_by=["node"]
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid = edges.filter(F.col("left") != F.col("right"))
    return valid.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _map_to_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    left_hash, right_hash, target_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("left", "right", "target")
    )
    min_hash_node = F.when(left_hash < right_hash, F.col("left")).otherwise(
        F.col("right")
    )
    return (
        edges.select(
            F.explode(F.array("left", "right")).alias("node"),
            min_hash_node.alias("target"),
        )
        .groupBy("node")
        .agg(F.min_by("target", target_hash).alias("component"))
    )


def _contract_edges(edges: DataFrame, node_mapping: MeasuredDataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("left", "right"), ("right", "left")):
        joined = lookup_join(
            edges.withColumnRenamed(endpoint, "node"),
            node_mapping,
            ["node"],
            spread_by=[other_endpoint],
        )
        edges = joined.select(F.col("component").alias(endpoint), other_endpoint)
    return edges
