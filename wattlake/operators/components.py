"""Find the connected components of a graph by iterative contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from wattlake.session import checkpoint_with_sums


def _replace_with_parent(
    df: DataFrame, column: str, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        *keys, col("node").alias(column), col("root").alias("_parent")
    )
    joined = df.join(parent_lookup, [*keys, column], "left")
    return joined.withColumn(column, coalesce("_parent", column)).drop("_parent")


def _compress_paths(parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Point every node of a forest at its root, halving the depth with each join."""
    while True:
        grandparents = _replace_with_parent(
            parents.withColumn("_before", col("root")), "root", parents, keys
        )
        checkpointed, changed_count = checkpoint_with_sums(
            grandparents, col("root") != col("_before")
        )
        parents = checkpointed.drop("_before")
        if not changed_count:
            return parents


def find_component_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` connects nodes ``a`` and ``b``; each value of ``keys`` is a separate graph. Each node
    is attached to its smallest neighbour, the resulting trees are contracted into their roots, and
    this repeats on the remaining edges. The number of steps is logarithmic even for long chains.
    """

    def normalize_edges(edge_df: DataFrame) -> tuple[DataFrame, int]:
        endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
        return checkpoint_with_sums(
            edge_df.where("a != b").select(*keys, *endpoints).distinct(), lit(1)
        )

    def build_forest(edge_df: DataFrame) -> DataFrame:
        parents = edge_df.groupBy(*keys, col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        return _compress_paths(parents, keys)

    edges, _ = normalize_edges(edges)
    roots = parents = build_forest(edges)
    while True:
        edges, edge_count = normalize_edges(
            _replace_with_parent(
                _replace_with_parent(edges, "a", parents, keys), "b", parents, keys
            )
        )
        if not edge_count:
            return roots
        parents = build_forest(edges)
        roots = _replace_with_parent(roots, "root", parents, keys).unionByName(parents)
