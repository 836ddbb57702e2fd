"""Compute connected components by iterative local contraction.

Each task runs union-find on chunks of its own edges. A node that appears in several chunks connects
their local roots, and these connections form a smaller graph that is contracted in the same way.
Edges are range-partitioned by node id, so chains of adjacent ids collapse in one pass. The largest
node of a component is never a root, so the graph always shrinks until it fits in a single chunk.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import skew_join
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.workspace import ScratchSpace, materialize

MAX_EDGES_IN_MEMORY = 250_000


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    scope: Sequence[str] = (),
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Map each linked `node` to `root`, the smallest node in its component, within each scope."""
    register_pickle_by_value()
    node_key = [*scope, "node"]
    root_key = [*scope, "root"]
    high = F.greatest(src_col, dst_col)
    low = F.least(src_col, dst_col)
    links = edges.select(*scope, high.alias("node"), low.alias("root")).where(
        "node != root"
    )
    contract = partial(_contract_edges, edges_in_memory)
    levels = []
    with ScratchSpace() as scratch:
        links = scratch.table(links.distinct())
        while links.count() > edges_in_memory:
            partitioned = links.repartitionByRange(
                *node_key, "root"
            ).sortWithinPartitions(*node_key)
            local_roots = scratch.table(partitioned.mapInPandas(contract, links.schema))
            scratch.release(links)
            min_roots = local_roots.groupBy(*node_key).agg(F.min("root").alias("root"))
            levels.append(min_roots)
            links = scratch.table(
                local_roots.withColumnRenamed("root", "bridged")
                .join(min_roots, node_key)
                .where("bridged != root")
                .select(*scope, F.col("bridged").alias("node"), "root")
                .distinct()
            )
        roots = links.coalesce(1).mapInPandas(contract, links.schema)
        for level in reversed(levels):
            final_roots = scratch.table(roots).toDF(*scope, "root", "final")
            roots = skew_join(level, final_roots, root_key, "left", "node").select(
                *node_key, F.coalesce("final", "root").alias("root")
            )
        return materialize(roots)


def _contract_edges(
    edges_in_memory: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    edges = (
        edge for frame in frames for edge in frame.itertuples(index=False, name=None)
    )
    for chunk in batched(edges, edges_in_memory):
        yield pd.DataFrame(_find_local_roots(chunk))


def _find_local_roots(edges: Iterable[tuple]) -> list[tuple]:
    """Run union-find on (*scope, src, dst) rows; return (*scope, node, smallest connected node)."""
    parents = {}

    def find(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for *scope, src, dst in edges:
        low, high = sorted((find((*scope, src)), find((*scope, dst))))
        parents[high] = low
    return [(*node, find(node)[-1]) for node in parents]
