"""Connected components by iterative graph contraction, in pure Spark SQL.

Each step maps every node to the node with the minimum hash among itself and its neighbours.
Reseeding the hash at every step shrinks any graph by a constant factor in expectation, so even long
chains need only a logarithmic number of steps (Bögeholz et al., "In-database Connected Component
Analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.llm.storage import materialize
from sessionscore.operators.skew import lookup_join


def _choose_roots(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node_col: str):
        return F.xxhash64(F.lit(step), node_col)

    min_node = F.when(hash_node("left") < hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_node.alias("root")
    )
    return candidates.groupBy("node").agg(
        F.min_by("root", hash_node("root")).alias("root")
    )


def map_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its ``root``, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, roots.toDF(node_col, "_root"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every id in the long columns ``left`` and ``right``.

    Nodes share a root if and only if they are connected, and the root belongs to their component.
    ``edges`` is read more than once, so it should be materialized.
    """
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        roots = materialize(_choose_roots(edges, len(root_mappings)), "roots")
        contracted = map_to_roots(map_to_roots(edges, "left", roots), "right", roots)
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges = materialize(
            contracted.filter("`left` != `right`").select(*endpoints).distinct(),
            "links",
        )
        root_mappings.append(roots)
    roots = root_mappings.pop()
    while root_mappings:
        roots = materialize(map_to_roots(root_mappings.pop(), "root", roots), "roots")
    return roots


def distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate by ``fingerprint``, with row count ``copies`` and minimum id ``first_id``."""
    counts = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return materialize(counts, "distinct-fingerprints")


def fingerprint_classes(distinct_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``root`` and minimum id ``class_id`` for clusters of 2+ rows."""
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = materialize(
        lookup_join(distinct_df, roots, ["fingerprint"], "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint")),
        "class-members",
    )
    class_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("class_id")), "class-ids"
    )
    return lookup_join(members, class_ids, ["root"]).select(
        "fingerprint", "root", "class_id"
    )
