"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Hashable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wattlake.llm.tasks import Batches, Columns, map_partitions
from wattlake.operators.skew import join_materialized_lookup
from wattlake.session import stored

# To bound memory, a task flushes its union-find forest and starts a new one at this size.
MAX_UNION_FIND_NODES = 500_000


class _UnionFind:
    """Disjoint-set forest in which each set's root is its smallest member."""

    def __init__(self):
        self.parents: dict[Hashable, Hashable] = {}

    def find(self, node: Hashable) -> Hashable:
        while (parent := self.parents.get(node, node)) != node:
            grandparent = self.parents[node] = self.parents.get(parent, parent)
            node = grandparent
        return node

    def unite(self, a: Hashable, b: Hashable) -> None:
        low, high = sorted((self.find(a), self.find(b)))
        if low != high:
            self.parents[high] = low

    def stars(self) -> Columns:
        return {"node": list(self.parents), "root": list(map(self.find, self.parents))}


def _contract_edges(edges: DataFrame, forest_nodes: int) -> DataFrame:
    """Contract each partition's edges into star graphs with the same connectivity."""

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        forest, previous_node = _UnionFind(), None
        for batch in batches:
            for node, neighbour in zip(
                batch["node"].to_pylist(), batch["root"].to_pylist()
            ):
                if node != previous_node and len(forest.parents) >= forest_nodes:
                    yield forest.stars()
                    forest = _UnionFind()
                forest.unite(node, neighbour)
                previous_node = node
        yield forest.stars()

    return stored(map_partitions(edges, contract_partition, edges.schema))


def find_roots(edges: DataFrame, forest_nodes: int = MAX_UNION_FIND_NODES) -> DataFrame:
    """Return a materialised mapping from ``node`` to ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns. Roots have no row of their own. Edges are partitioned
    by their larger endpoint, so a high-degree root causes no skew. If the contracted edges fit in
    one forest, they are merged in a single task to avoid pointer jumping's many small shuffles.
    """
    stars = _contract_edges(edges.toDF("node", "root"), forest_nodes)
    if 2 * stars.count() <= forest_nodes:
        return _contract_edges(stars.coalesce(1), forest_nodes)
    while True:
        min_root = F.min("root").alias("root")
        has_multiple_roots = F.min("root") != F.max("root")
        parents = stored(
            stars.groupBy("node").agg(min_root, has_multiple_roots.alias("forked"))
        )
        grandparents = parents.selectExpr("node AS root", "root AS above")
        joined = join_materialized_lookup(stars, grandparents, ["root"], "node", "left")
        if not (
            parents.where("forked").count() or joined.where("above IS NOT NULL").count()
        ):
            return parents.select("node", "root")
        next_edges = joined.select("node", coalesce("above", "root").alias("root"))
        stars = _contract_edges(
            next_edges.repartition("node").sortWithinPartitions("node"), forest_nodes
        )
