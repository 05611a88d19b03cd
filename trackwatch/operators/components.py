"""Connected components for graphs and for the occupied cells of a 3D grid."""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    sequence,
    sort_array,
)

from trackwatch.functions.times import floor_div
from trackwatch.operators.groups import map_groups
from trackwatch.operators.keys import salted_join
from trackwatch.session import checkpoint

AXES = ("x", "y", "z")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, given edges from ``node`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so a chain of n nodes takes
    about log n iterations. Each iteration is checkpointed to truncate the lineage and tolerate executor loss.
    """
    edges = checkpoint(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        min_roots = (
            edges.groupBy("node")
            .agg(F.min("root").alias("least"))
            .withColumnRenamed("node", "root")
        )
        large_star = salted_join(edges, min_roots, ["root"], "node").select(
            "node", coalesce("least", "root").alias("root")
        )
        with_min_root = large_star.join(
            large_star.groupBy("node").agg(F.min("root").alias("least")), "node"
        )
        edges = checkpoint(
            with_min_root.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_checks = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1").alias("tangled")
    )
    return node_checks.filter("tangled").isEmpty()


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's minimum node, given undirected edges (src, dst)."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def grid_components(cells: DataFrame, block: int = 64) -> DataFrame:
    """Label each cell (``x``, ``y``, ``z``, ``node``) with the minimum node in its connected component.

    Cells are neighbours if they share a face, edge or corner (26-connectivity). Cubes of ``block`` cells per side,
    overlapping by one cell, are labelled locally first, so the graph algorithm only has to merge their labels.
    """
    block_columns = [f"block_{axis}" for axis in AXES]
    for axis, name in zip(AXES, block_columns):
        block_ids = sequence(
            floor_div(col(axis), block), floor_div(col(axis) + 1, block)
        )
        cells = cells.withColumn(axis, col(axis).cast("long")).withColumn(
            name, explode(block_ids)
        )
    local_labels = map_groups(
        cells,
        block_columns,
        AXES,
        partial(_label_blocks, block),
        "x long, y long, z long, label long",
    )
    labelled = checkpoint(
        local_labels.groupBy(*AXES).agg(
            sort_array(collect_set("label")).alias("labels")
        )
    )
    edges = labelled.selectExpr(
        "explode(slice(labels, 2, size(labels))) AS node", "labels[0] AS root"
    )
    merged = labelled.withColumn("node", expr("labels[0]")).join(
        connected_components(edges), "node", "left"
    )
    return merged.select(*AXES, coalesce("root", "node").alias("component"))


def _label_blocks(block: int, cells: pa.Table, bounds: np.ndarray) -> pa.Table:
    stride = block + 2
    cell_keys = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for axis in AXES:
        cell_keys = (
            cell_keys * stride
            + cells[axis].to_numpy()
            - cells[f"block_{axis}"].to_numpy() * block
            + 1
        )
    offsets = np.array(
        [(x * stride + y) * stride + z for x, y, z in product((-1, 0, 1), repeat=3)]
    )
    neighbour_keys = cell_keys[:, None] + offsets[offsets > 0]
    neighbour_rows = np.minimum(
        np.searchsorted(cell_keys, neighbour_keys), len(cell_keys) - 1
    )
    is_occupied = cell_keys[neighbour_rows] == neighbour_keys
    parent = label_components(
        len(cell_keys), np.nonzero(is_occupied)[0], neighbour_rows[is_occupied]
    )
    min_nodes = cells["node"].to_numpy().copy()
    np.minimum.at(min_nodes, parent, cells["node"].to_numpy())
    return cells.select(list(AXES)).append_column("label", pa.array(min_nodes[parent]))
