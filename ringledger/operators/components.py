"""Connected components by iterative graph contraction, repeated until no edges remain.

Each iteration merges every node into its lowest-ranked neighbour. The ranking alternates between the
node's own value, which collapses a clique or a star around its smallest node in one step, and a
reseeded hash, which removes a steady fraction of the nodes regardless of topology. Even a long chain
therefore converges in O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.skew import lookup_join
from ringledger.storage.workspace import interim_tables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`, identified by a member node."""
    with interim_tables(edges.sparkSession) as store:
        edges = store(_normalise_edges(edges))
        mappings = []
        while not mappings or not edges.isEmpty():
            mapping = store(_find_merge_targets(edges, turn=len(mappings)))
            edges = store(
                _normalise_edges(
                    _relabel(_relabel(edges, "a", mapping), "b", mapping, edges)
                )
            )
            mappings.append(mapping)

        labels = mappings.pop()
        while mappings:
            labels = _relabel(mappings.pop(), "component", labels)
            labels = store(labels) if mappings else labels
        return materialize(labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, turn: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours. Aggregating avoids skew from high-degree nodes."""
    ranks = {
        endpoint: F.xxhash64(F.lit(turn), endpoint) if turn % 2 else F.lit(0)
        for endpoint in "ab"
    }
    endpoints = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("component"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["component"].alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    joined = lookup_join(
        df, labels.toDF(column, "_label"), [column], keys_from=keys_from
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
