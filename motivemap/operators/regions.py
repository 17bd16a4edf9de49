"""Map regions: connected components of points linked within a distance threshold.

Point-to-point edges are never materialised, because a dense map has quadratically many. The map is
split into grid cells small enough that all points in a cell are connected, so one witness edge is
enough to connect two nearby cells. A sample of each cell's points is tested first. If the samples
are incomplete and contain no edge, the cells are repeatedly subdivided into quadrants and retested
until every pair is resolved exactly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.operators.components import connected_components
from motivemap.operators.joins import lookup_join, split_by_keys
from motivemap.operators.ranking import top_n_per_group
from motivemap.sources.storage import checkpoint

MAX_SAMPLE_POINTS = 16

# The cell size is half the distance threshold, so edges span at most two cells in each direction.
_FORWARD_NEIGHBOUR_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]
# Edges are first merged within coarse cells (``district``) of this many cells per side.
_COARSE_CELL_FACTOR = 64


def connected_regions(
    points: DataFrame, max_distance: float, witnesses: int = MAX_SAMPLE_POINTS
) -> DataFrame:
    """Add ``region_id``, the lowest id in the region, and ``region_size`` to ``(id, layer, x, y)``.

    Two points share an edge if they are in the same layer and at most ``max_distance`` apart.
    """
    gridded_points = checkpoint(
        points.withColumn("square", _grid_cell(max_distance / 2))
    )
    locations = gridded_points.groupBy("square", "layer", "x", "y").agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS n_points")
    )
    cells = checkpoint(_summarise_cells(locations, witnesses))
    components = connected_components(
        _find_cell_edges(cells, locations, max_distance, witnesses)
    )
    cell_components = checkpoint(
        cells.join(components, "node", "left").selectExpr(
            "square", "node", "n_points", "coalesce(component, node) AS component"
        )
    )
    region_stats = cell_components.groupBy("component").agg(
        F.expr("min(node) AS region_id"), F.expr("sum(n_points) AS region_size")
    )
    cell_regions = lookup_join(
        cell_components, region_stats, ["component"], spread_by="node"
    )
    point_regions = lookup_join(
        gridded_points, cell_regions, ["square"], spread_by="id"
    )
    return point_regions.select(*points.columns, "region_id", "region_size")


def _find_cell_edges(
    cells: DataFrame, locations: DataFrame, max_distance: float, witnesses: int
) -> DataFrame:
    """Return the node ids ``(a, b)`` of every pair of directly connected cells."""
    offsets_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    pairs = (
        cells.selectExpr(
            "node AS a", "box AS one", "square.*", f"inline(array({offsets_sql}))"
        )
        .withColumn(
            "square", F.expr("struct(layer, column + dx AS column, row + dy AS row)")
        )
        .join(cells.selectExpr("node AS b", "box AS other", "square"), "square")
        .withColumn("district", _parent_grid_cell(_COARSE_CELL_FACTOR))
    )
    edge_dfs, cell_size = [], max_distance / 2
    while True:
        candidates = checkpoint(_filter_candidate_pairs(pairs, max_distance))
        edge_dfs.append(candidates.filter("linked").select("a", "b", "district"))
        unresolved = candidates.filter("NOT linked").join(
            edge_dfs[-1].distinct(), ["a", "b"], "anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs).repartition("district")
        cells_to_split = unresolved.selectExpr(
            "explode(array(one_square, other_square)) AS square"
        )
        locations = split_by_keys(locations, cells_to_split, ["square"])[0]
        cell_size = cell_size / 2
        locations = checkpoint(locations.withColumn("square", _grid_cell(cell_size)))
        quadrants = checkpoint(
            _summarise_cells(locations, witnesses).select(_parent_grid_cell(2), "box")
        )
        pairs = unresolved.join(quadrants.toDF("one_square", "one"), "one_square")
        pairs = pairs.join(quadrants.toDF("other_square", "other"), "other_square")


def _summarise_cells(locations: DataFrame, witnesses: int) -> DataFrame:
    """Return each cell's lowest id as ``node``, and its bounds and sample points as ``box``."""
    bounds = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in "xy"
        for bound in ("min", "max")
    }
    cell_stats = locations.groupBy("square").agg(
        F.expr("min(id) AS node"),
        F.expr("sum(n_points) AS n_points"),
        F.expr(f"count(*) > {witnesses} AS has_more"),
        *[F.expr(f"{agg_sql} AS {name}") for name, agg_sql in bounds.items()],
    )
    sampled_points = top_n_per_group(
        locations, ["square"], [F.xxhash64("id"), "id"], witnesses
    )
    samples = sampled_points.groupBy("square").agg(
        F.expr("collect_list(struct(x, y)) AS spots")
    )
    box = F.struct("square", "spots", "has_more", *bounds)
    return cell_stats.join(samples, "square").select(
        "square", "node", "n_points", box.alias("box")
    )


def _filter_candidate_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Keep the ``(one, other)`` bounding box pairs that are ``linked`` or still unresolved."""

    def within_distance_sql(dx: str, dy: str) -> str:
        return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy})) <= {max_distance!r}D"

    gaps = (
        f"greatest(0, one.min_{a} - other.max_{a}, other.min_{a} - one.max_{a})"
        for a in "xy"
    )
    is_near = within_distance_sql("p.x - q.x", "p.y - q.y")
    return (
        pairs.filter(within_distance_sql(*gaps))
        .withColumn(
            "linked",
            F.expr(f"exists(one.spots, p -> exists(other.spots, q -> {is_near}))"),
        )
        .filter("one.has_more OR other.has_more OR linked")
        .selectExpr(
            "a",
            "b",
            "district",
            "linked",
            "one.square AS one_square",
            "other.square AS other_square",
        )
    )


def _grid_cell(cell_size: float) -> Column:
    """Return the grid cell that contains the row's point."""
    column, row = (_double_floor_sql(f"{axis} / {cell_size!r}D") for axis in "xy")
    return F.expr(f"struct(layer, {column} AS column, {row} AS row)")


def _parent_grid_cell(factor: int) -> Column:
    """Return the cell that contains the row's ``square`` in a grid ``factor`` times coarser."""
    column, row = (
        _double_floor_sql(f"square.{axis} / {factor}") for axis in ("column", "row")
    )
    return F.expr(
        f"struct(square.layer, {column} AS column, {row} AS row) AS enclosing"
    )


def _double_floor_sql(expr: str) -> str:
    """Return SQL for the floor as a double, avoiding the 64-bit limit of Spark's ``floor``."""
    return f"(rint({expr}) + if(rint({expr}) > {expr}, -1, 0))"
