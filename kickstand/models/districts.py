"""Community detection for service districts: connected areas of a city that most rides stay within.

Starting from single cells, adjacent districts are merged while the flow between them exceeds what their sizes
predict, which greedily increases modularity (Clauset, Newman and Moore 2004). The districts of all cities are the
nodes of one sparse graph. Each iteration selects the best neighbour of every node and contracts the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.crowds import join_lookup
from kickstand.reports.places import CELL_KEY, ride_routes
from kickstand.schemas import CITY
from kickstand.session import materialize, release

# Merge reasons by priority. Each iteration applies only the highest-priority reason present in a city.
_RAISES_MODULARITY = 3
_KEEPS_TOO_FEW = 2
_CITY_KEEPS_TOO_FEW = 1

_NEIGHBOUR_OFFSETS = [
    (north, east) for north in (-1, 0, 1) for east in (-1, 0, 1) if north or east
]


def flow_districts(rides: DataFrame, min_coverage: float = 0.6) -> DataFrame:
    """Assign every coarse cell in which a plausible ride starts or ends to a district of its city.

    Merging continues until every district has more internal rides than expected by chance, and the city's fraction of
    intra-district rides is at least `min_coverage`. Districts are numbered from 1, busiest first. `rides_out` counts
    the rides that start in the cell, and `rides_staying` counts the subset that end in the same district.
    """
    endpoints = (
        _cell(F.col(f"{end}_lat"), F.col(f"{end}_lng")).alias(node)
        for end, node in (("from", "a"), ("to", "b"))
    )
    routes = materialize(
        ride_routes(rides.filter("plausible")).select(*CITY, *endpoints, "rides_num"),
        "routes",
    )
    links = materialize(_cell_links(routes), "links")
    cells = links.groupBy(*CITY, F.col("a").alias("cell")).agg(
        F.sum("rides").alias("size")
    )
    num_cities = routes.select(*CITY).distinct().count()

    assignments = materialize(cells.withColumn("a", F.col("cell")), "cells")
    while (merges := _find_merges(links, min_coverage, num_cities)) is not None:
        prev_links = links
        links = materialize(
            _aggregate_links(
                _remap_districts(_remap_districts(links, merges, "a"), merges, "b")
            ),
            "links",
        )
        assignments = _remap_districts(assignments, merges, "a")
        release(prev_links)
    return _count_rides(routes, materialize(assignments, "districts"))


def _cell(lat: Column, lng: Column) -> Column:
    return F.struct(lat.alias("cell_lat"), lng.alias("cell_lng"))


def _cell_links(routes: DataFrame) -> DataFrame:
    """Build a symmetric edge list of cells `a` and `b`, with ride count (`rides`) and adjacency flag (`touches`)."""
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    flows = routes.select(
        *CITY,
        both_directions,
        F.col("rides_num").alias("rides"),
        F.lit(False).alias("touches"),
    )
    cells = flows.select(*CITY, "a").distinct()
    neighbours = (
        _cell(F.try_add("a.cell_lat", F.lit(n)), F.try_add("a.cell_lng", F.lit(e)))
        for n, e in _NEIGHBOUR_OFFSETS
    )
    adjacency = cells.withColumn("b", F.explode(F.array(*neighbours))).join(
        cells.withColumnRenamed("a", "b"), [*CITY, "b"]
    )
    return _aggregate_links(
        flows.unionByName(
            adjacency.withColumns({"rides": F.lit(0), "touches": F.lit(True)})
        )
    )


def _aggregate_links(links: DataFrame) -> DataFrame:
    return links.groupBy(*CITY, "a", "b").agg(
        F.sum("rides").alias("rides"), F.max("touches").alias("touches")
    )


def _remap_districts(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Remap the districts in `column` using the `a` to `b` mapping, leaving unmatched districts unchanged."""
    lookup = mapping.select(*CITY, F.col("a").alias(column), F.col("b").alias("target"))
    return (
        df.join(lookup, [*CITY, column], "left")
        .withColumn(column, F.coalesce("target", column))
        .drop("target")
    )


def _find_merges(
    links: DataFrame, min_coverage: float, num_cities: int
) -> DataFrame | None:
    """Return this iteration's merges of district `a` into district `b`, or None on convergence.

    Districts that select each other merge. A district also merges if its target is in such a pair or has no selection
    of its own. All other merges are deferred.
    """
    candidates = materialize(
        _select_merge_partners(links, min_coverage, num_cities), "choices"
    )
    if candidates.isEmpty():
        return None
    city_stats = candidates.groupBy(*CITY).agg(
        F.max("reason").alias("strongest"), F.median("gain").alias("usual_gain")
    )
    # Merging only to reach `min_coverage` costs modularity, so require at least the median gain in each iteration.
    is_eligible = (
        f"reason = strongest AND (reason > {_CITY_KEEPS_TOO_FEW} OR gain >= usual_gain)"
    )
    selected = materialize(
        join_lookup(candidates, city_stats, CITY, lookup_rows=num_cities).filter(
            is_eligible
        ),
        "picks",
    )
    next_hops = _remap_districts(
        selected.withColumn("next", F.col("b")), selected, "next"
    )
    mergeable = _remap_districts(
        next_hops.withColumn("after_next", F.col("next")), selected, "after_next"
    ).filter("after_next = b")
    merges = materialize(
        mergeable.select(*CITY, "a", F.least("b", "next").alias("b")), "mergers"
    )
    release(candidates, selected)
    return merges


def _select_merge_partners(
    links: DataFrame, min_coverage: float, num_cities: int
) -> DataFrame:
    """Select the best partner `b` for each district `a` with a merge `reason`, preferring adjacent districts."""
    ride_totals = F.sum("rides").cast("double").alias("size"), F.expr(
        "sum(if(a = b, rides, 0))"
    ).alias("kept")
    district_stats = links.groupBy(*CITY, "a").agg(*ride_totals)
    city_stats = (
        links.groupBy(*CITY).agg(*ride_totals).toDF(*CITY, "city_size", "city_kept")
    )
    pairs = (
        join_lookup(links.filter("a != b"), city_stats, CITY, lookup_rows=num_cities)
        .join(
            district_stats.toDF(*CITY, "b", "partner_size", "partner_kept"),
            [*CITY, "b"],
        )
        .join(district_stats, [*CITY, "a"])
    )
    # Normalize the modularity gain by size so that one large district does not absorb all its neighbours first.
    gain = F.expr(
        "(rides * city_size - size * partner_size) / sqrt(size * partner_size)"
    ).alias("gain")
    # The tie-breaker is symmetric in `a` and `b`, which rules out cycles other than mutual pairs.
    rank_key = F.struct(
        "touches", gain, F.xxhash64(F.least("a", "b"), F.greatest("a", "b")), "b"
    )
    reason = (
        F.when(F.col("best.gain") > 0, _RAISES_MODULARITY)
        .when(F.expr("kept * city_size <= size * size"), _KEEPS_TOO_FEW)
        .when(
            F.col("city_kept") < min_coverage * F.col("city_size"), _CITY_KEEPS_TOO_FEW
        )
    )
    best = pairs.groupBy(*CITY, "a", "size", "kept", "city_size", "city_kept").agg(
        F.max(rank_key).alias("best")
    )
    return best.select(
        *CITY, "a", "best.b", "best.gain", reason.alias("reason")
    ).filter("reason IS NOT NULL")


def _count_rides(routes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Number the assigned districts `a` by descending size, and count each cell's outgoing and intra-district rides."""
    district_no = (
        F.row_number()
        .over(Window.partitionBy(*CITY).orderBy(F.desc("size"), "a"))
        .alias("district_no")
    )
    districts = (
        assignments.groupBy(*CITY, "a")
        .agg(F.sum("size").alias("size"))
        .select(*CITY, "a", district_no)
    )
    cell_districts = assignments.join(districts, [*CITY, "a"]).select(
        *CITY, "cell", "district_no"
    )
    for end in ("a", "b"):
        routes = routes.join(
            cell_districts.toDF(*CITY, end, f"{end}_district"), [*CITY, end]
        )
    outflows = routes.groupBy(*CITY, F.col("a").alias("cell")).agg(
        F.sum("rides_num").alias("rides_out"),
        F.expr("sum(if(a_district = b_district, rides_num, 0))").alias("rides_staying"),
    )
    cell_counts = cell_districts.join(outflows, [*CITY, "cell"], "left").fillna(0)
    return cell_counts.select(
        *CITY,
        *(f"cell.{axis}" for axis in CELL_KEY),
        "district_no",
        "rides_out",
        "rides_staying",
    )
