"""Connected components for general graphs and for adjacent cells on a grid."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.session import materialize, release

# Tile side length in cells. A task labels one tile at a time, so it holds at most about TILE_CELLS ** 2 cells.
TILE_CELLS = 512

_CELL = ("cell_lat", "cell_lng")
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to `root`, the minimum node of its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. Long chains shrink geometrically, and no step collects
    a node's neighbours in memory.
    """
    links = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = materialize(links.where("node != root").distinct(), "components")
    while not _is_star_forest(links):
        previous_links = links
        links = materialize(_small_star(_large_star(links)), "components")
        release(previous_links)
    return links


def label_patches(
    cells: DataFrame, group_cols: Sequence[str], tile_size: int = TILE_CELLS
) -> DataFrame:
    """Label each cell with the struct `patch`, the minimum cell of its connected component within its group.

    Cells (`cell_lat`, `cell_lng`) must be unique per group. Diagonal neighbours are adjacent (8-connectivity).
    The grid is split into tiles that are labelled independently. Tiles overlap by one row and column, and the
    shared cells are used to merge labels across tiles.
    """

    def explode_tiles(col_name: str) -> Column:
        index = F.col(col_name)
        offset = F.pmod(index, F.lit(tile_size))
        tile_index = F.call_function("div", index - offset, F.lit(tile_size))
        return F.explode(
            F.when(offset == 0, F.array(tile_index, tile_index - 1)).otherwise(
                F.array(tile_index)
            )
        )

    def label_cells(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _label_tile(
            pdf, key[-2] * tile_size, key[-1] * tile_size, tile_size
        ).drop(columns=["_tile_lat", "_tile_lng"])

    tiled = cells.withColumn("_tile_lat", explode_tiles("cell_lat")).withColumn(
        "_tile_lng", explode_tiles("cell_lng")
    )
    schema = f"{cells.schema.toDDL()}, _least_lat bigint, _least_lng bigint, _is_home boolean, _is_shared boolean"
    local_label = F.struct(
        *group_cols,
        F.col("_least_lat").alias("cell_lat"),
        F.col("_least_lng").alias("cell_lng"),
    )
    labelled = materialize(
        tiled.groupBy(*group_cols, "_tile_lat", "_tile_lng")
        .applyInPandas(label_cells, schema)
        .withColumn("node", local_label),
        "patches",
    )
    boundary_labels = (
        labelled.where("_is_shared")
        .groupBy(*group_cols, *_CELL)
        .agg(F.collect_set("node").alias("labels"))
    )
    roots = connected_components(
        boundary_labels.select(
            F.array_min("labels").alias("a"), F.explode("labels").alias("b")
        )
    )
    joined = labelled.where("_is_home").join(roots, "node", "left")
    return joined.select(*cells.columns, F.coalesce("root", "node").alias("patch"))


def _label_tile(
    cells: pd.DataFrame, origin_lat: int, origin_lng: int, tile_size: int
) -> pd.DataFrame:
    """Label each cell with the minimum cell of its connected component within one tile."""
    cells = cells.sort_values(list(_CELL), ignore_index=True)
    rows = np.array([index - int(origin_lat) for index in cells.cell_lat.tolist()])
    columns = np.array([index - int(origin_lng) for index in cells.cell_lng.tolist()])
    stride = tile_size + 2
    keys = rows * stride + columns

    offsets = np.array(
        [
            row_offset * stride + col_offset
            for row_offset, col_offset in _FORWARD_NEIGHBOURS
        ]
    )
    neighbour_keys = keys[:, None] + offsets
    positions = np.searchsorted(keys, neighbour_keys).clip(max=len(keys) - 1)
    has_neighbour = keys[positions] == neighbour_keys
    src = np.nonzero(has_neighbour)[0]
    dst = positions[has_neighbour]

    parent = np.arange(len(keys))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]

    return cells.assign(
        _least_lat=cells.cell_lat.to_numpy()[parent],
        _least_lng=cells.cell_lng.to_numpy()[parent],
        _is_home=(rows < tile_size) & (columns < tile_size),
        _is_shared=(rows % tile_size == 0) | (columns % tile_size == 0),
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return links.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    relinked = links.join(min_neighbours, "node").select(
        F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
    )
    return relinked.where("node != root").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node links to a single root and no root has a root of its own."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.bool_or(F.col("side") == 0).alias("has_root")
    )
    return degrees.where("has_root AND links > 1").isEmpty()
