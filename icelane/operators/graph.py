"""Shortest paths in a directed graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icelane.operators.keyed import union_all
from icelane.session import run_concurrently
from icelane.sources.filesystem import WorkingTable

# Broadcast frontiers of up to this many nodes to avoid shuffling the edges.
MAX_BROADCAST_NODES = 250_000

# Compact the deltas from this many passes into one table, then release the originals.
PASSES_PER_COMPACTION = 8


def _relax_edges(
    distances_df: DataFrame,
    frontier_df: DataFrame,
    edges_df: DataFrame,
    weight_columns: Sequence[str],
) -> DataFrame:
    """Relax the frontier's outgoing edges and return the nodes whose distance improves."""
    candidates_df = (
        frontier_df.alias("known")
        .join(edges_df.alias("edge"), F.expr("known.node = edge.source"))
        .selectExpr(
            "edge.target AS node",
            *(f"known.{name} + edge.{name} AS {name}" for name in weight_columns),
            "true AS offered",
        )
    )
    improved_sql = " OR ".join(
        f"min({name}) IS DISTINCT FROM min({name}) FILTER (WHERE NOT offered)"
        for name in weight_columns
    )
    return (
        distances_df.selectExpr("node", *weight_columns, "false AS offered")
        .unionByName(candidates_df)
        .groupBy("node")
        .agg(
            *(F.expr(f"min({name}) AS {name}") for name in weight_columns),
            F.expr(f"{improved_sql} AS improved"),
        )
        .filter("improved")
        .drop("improved")
    )


def shortest_distances(
    edges_df: DataFrame, sources_df: DataFrame, weight_columns: Sequence[str]
) -> DataFrame:
    """Compute the shortest distance from any `node` in `sources_df` to every reachable node.

    `edges_df` has `source`, `target` and one positive bigint column per name in `weight_columns`.
    Each column defines a separate graph, in which a null weight removes the edge; all graphs are
    processed in the same passes. Runs Bellman-Ford until no distance changes. Each pass
    materializes only the nodes it improves, so a lost executor requires recomputing at most that pass.
    """
    min_aggs = [F.min(name).alias(name) for name in weight_columns]

    def compact(tables: list[WorkingTable]) -> WorkingTable:
        distances_df = union_all(table.rows for table in tables)
        compacted = WorkingTable(
            distances_df.groupBy("node").agg(*min_aggs), "distances"
        )
        for table in tables:
            table.release()
        return compacted

    min_edges_df = edges_df.groupBy("source", "target").agg(*min_aggs)
    initial_df = sources_df.selectExpr(
        "node", *(f"0L AS {name}" for name in weight_columns)
    )
    edge_table, *deltas = run_concurrently(
        edges_df.sparkSession,
        [
            lambda: WorkingTable(min_edges_df, "edges"),
            lambda: WorkingTable(initial_df, "improved"),
        ],
    )
    while frontier_size := deltas[-1].rows.count():
        if len(deltas) > PASSES_PER_COMPACTION:
            deltas = [compact(deltas[:-1]), deltas[-1]]
        distances_df, frontier_df = (
            union_all(table.rows for table in deltas),
            deltas[-1].rows,
        )
        if frontier_size <= MAX_BROADCAST_NODES:
            frontier_df = F.broadcast(frontier_df)
        deltas.append(
            WorkingTable(
                _relax_edges(
                    distances_df, frontier_df, edge_table.rows, weight_columns
                ),
                "improved",
            )
        )
    edge_table.release()
    return compact(deltas).rows
