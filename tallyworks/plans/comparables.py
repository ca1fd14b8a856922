"""House valuation from comparable sales, using a k-nearest-neighbour search over prior sales."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import fits_broadcast, join_lookup, prefilter_by_keys
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.operators.regression import all_finite
from tallyworks.plans.houses import finite_price
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000
# The initial search radius depends on the number of earlier points in grid cells of these sizes.
NEIGHBOURHOOD_METRES, PLOT_METRES = 64.0, 4.0
RADIUS_GROWTH_FACTOR = 4
# Target points per task (queries plus candidates), sized so that sorting the pairs does not spill.
SPOTS_PER_TASK = 30_000
# Large enough that few sales are near a tile boundary, small enough that a task gets many tiles.
TILE_SIDE_IN_RADII = 16
# Bits per coordinate in a cube id; ids can only collide for cubes that are far apart.
CUBE_BITS = 21

# Coordinates come first because sorting is fastest with a high-cardinality leading column.
QUERY_POINT_COLUMNS = ["north", "east", "date"]
SALE_COLUMNS = [*QUERY_POINT_COLUMNS, "sale_no", "label"]
AXES = ["x", "y", "z"]


def value_by_comparables(sales: DataFrame, count: int = 5) -> DataFrame:
    """Value each sale with a valid date and location from its ``count`` nearest priced prior sales.

    ``comparables`` is ordered by great-circle distance rounded to the millimetre, then by sale
    number. ``reach_m`` is the distance to the last comparable, ``estimate`` is their mean price,
    and ``label`` is the sale's actual price. Sales with the same location and date share a query
    point (``spot``), which is searched only once.
    """
    has_valid_coords = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    point_columns = (
        F.radians("latitude"),
        F.radians("longitude"),
        F.col("transaction_date"),
    )
    # Adding zero normalises -0.0 to 0.0, so equal points produce the same string join key.
    valid_sales = sales.filter(
        all_finite(["transaction_date"]) & has_valid_coords
    ).select("sale_no", finite_price(), *(column + 0 for column in point_columns))
    valid_sales = valid_sales.toDF("sale_no", "label", *QUERY_POINT_COLUMNS)
    first_sales = materialize(_first_sales_per_point(valid_sales, count), "sales")
    candidates = first_sales.filter(
        F.col("label").isNotNull() & (F.col("place") <= count)
    )
    earliest_dates = candidates.select("date").orderBy("date").take(count)
    required_count = sum(
        ((F.col("date") > date).cast("int") for (date,) in earliest_dates), F.lit(0)
    )

    # A single-sale point carries its sale through the search, so only shared points are joined back.
    spots = first_sales.filter(F.col("place") == 1)
    spots = spots.withColumn("sale_no", F.when(F.col("is_alone"), F.col("sale_no")))
    nearest = _find_nearest_prior_sales(
        spots.select(SALE_COLUMNS),
        candidates.select(SALE_COLUMNS),
        count,
        required_count,
    )
    single_results = nearest.filter(F.col("sale_no").isNotNull()).drop(
        *QUERY_POINT_COLUMNS
    )
    shared_results = materialize(
        nearest.filter(F.col("sale_no").isNull()).drop("sale_no", "label"), "shared"
    )

    join_key = F.struct(*QUERY_POINT_COLUMNS).cast("string")
    valid_sales, shared_results = (
        df.withColumn("spot", join_key) for df in (valid_sales, shared_results)
    )
    remaining = join_lookup(
        valid_sales.drop("north", "east"),
        shared_results.drop(*QUERY_POINT_COLUMNS),
        "spot",
        "left",
    )
    remaining = remaining.filter(
        F.col("comparables").isNotNull() | (required_count == 0)
    )
    valuations = single_results.unionByName(remaining.drop("spot", "date"))
    comparables = F.coalesce("comparables", F.array()).alias("comparables")
    return valuations.select("sale_no", comparables, "reach_m", "estimate", "label")


def _first_sales_per_point(sales: DataFrame, count: int) -> DataFrame:
    """Return each point's first sales, priced ones first; ``is_alone`` flags single-sale points."""
    first_sales = top_n_per_group(
        sales, QUERY_POINT_COLUMNS, [F.col("label").isNull(), "sale_no"], max(count, 2)
    )
    return first_sales.withColumn(
        "is_alone", F.count("*").over(Window.partitionBy(QUERY_POINT_COLUMNS)) == 1
    )


def _find_nearest_prior_sales(
    spots: DataFrame, candidates: DataFrame, count: int, required_count: Column
) -> DataFrame:
    """Expand each query point's search radius until it contains ``required_count`` prior sales.

    The radius is set per point, so few extra candidates are scanned at any density and most points
    finish in the first pass. The radius affects only performance, never the result.
    """
    is_done = F.size("comparables") == required_count
    pending = _with_initial_radius(spots, count).filter(required_count > 0)
    results = []
    num_tasks = spots.sparkSession.sparkContext.defaultParallelism
    num_candidates = candidates.count()
    max_date = F.max("date").alias("date")
    while True:
        pending = materialize(pending, "spots").withColumn(
            "tile", _containing_cube_id(_tile_side())
        )
        tiles = pending.groupBy("reach", "tile").agg(
            F.count("*").alias("spots"), max_date
        )
        tiles = materialize(tiles, "tiles")
        radius_stats = (
            tiles.groupBy("reach")
            .agg(F.sum("spots").alias("spots"), max_date)
            .collect()
        )
        if results and not radius_stats:
            return reduce(DataFrame.union, results)
        # Never reduce the task count: later passes have fewer points but more pairs per point.
        num_tasks = max(
            num_tasks,
            (sum(row.spots for row in radius_stats) + num_candidates) // SPOTS_PER_TASK,
        )
        tiled_candidates = _explode_to_nearby_tiles(
            _explode_to_searched_cubes(candidates, pending, radius_stats)
        )
        pairs = _within_reach(
            pending,
            prefilter_by_keys(tiled_candidates, tiles.select("tile")),
            num_tasks,
        )
        nearest = materialize(_collect_nearest(pairs, count), "comparables")
        results.append(nearest.filter(is_done).drop("reach"))
        next_radius = F.col("reach") * RADIUS_GROWTH_FACTOR
        pending = nearest.filter(~is_done).select(
            *SALE_COLUMNS, next_radius.alias("reach")
        )


def _collect_nearest(pairs: DataFrame, count: int) -> DataFrame:
    """Aggregate each query point's ``count`` nearest ``pairs``, ranking them without a shuffle."""
    distance = F.col("metres")
    group_columns = [*SALE_COLUMNS, "reach", "task"]
    order_by = [_to_millimetres(distance).asc_nulls_last(), "from_sale_no"]
    neighbour = F.when(
        distance.isNotNull(), F.struct("place", "from_sale_no", "metres")
    )
    neighbours = F.sort_array(F.collect_list(neighbour))
    return (
        top_n_per_group(pairs, [*QUERY_POINT_COLUMNS, "task"], order_by, count)
        .groupBy(group_columns)
        .agg(
            neighbours["from_sale_no"].alias("comparables"),
            F.try_element_at(neighbours["metres"], F.lit(-1)).alias("reach_m"),
            F.avg("from_label").alias("estimate"),
        )
        .drop("task")
    )


def _with_initial_radius(spots: DataFrame, count: int) -> DataFrame:
    """Add ``reach``, a power-of-two radius in metres likely to contain ``count`` prior sales.

    Density is estimated from the point's plot cell if that is dense, else from its neighbourhood.
    """
    cell_sizes = {"neighbourhood": NEIGHBOURHOOD_METRES, "plot": PLOT_METRES}
    spots = spots.withColumns(
        {name: _equal_area_cell_id(side) for name, side in cell_sizes.items()}
    )
    neighbourhood_rank = F.rank().over(
        Window.partitionBy("neighbourhood").orderBy("date")
    )
    plot_rank = F.rank().over(
        Window.partitionBy("neighbourhood", "plot").orderBy("date")
    )
    area_per_point = F.when(
        plot_rank > 2 * count, PLOT_METRES**2 / plot_rank
    ).otherwise(NEIGHBOURHOOD_METRES**2 / neighbourhood_rank)
    radius = F.pow(2.0, F.ceil(F.log2(F.sqrt(area_per_point * count / 2))))
    return spots.select(*SALE_COLUMNS, radius.alias("reach"))


def _within_reach(spots: DataFrame, candidates: DataFrame, num_tasks: int) -> DataFrame:
    """Spatially join each query point to the prior sales within its radius, using 3D cube grids.

    A 3D grid has no discontinuity at the poles or the date line, and each search covers eight cubes.
    Both sides are partitioned by ``tile``, a much larger cube, so all pairs for a point are produced
    in one ``task``. A point with no match in its own cube is kept as a row with null ``metres``.
    """
    # Partition explicitly: AQE would size this stage by its input, not by the pairs it produces.
    task_id = F.pmod(F.hash("tile"), F.lit(num_tasks))
    radius = F.col("reach")
    spots, candidates = (
        df.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for df in (spots, candidates)
    )
    candidates = candidates.withColumn("cube", _containing_cube_id(2 * radius))
    candidates = candidates.toDF(*(f"from_{name}" for name in candidates.columns))
    same_cube = [
        F.col(name) == F.col(f"from_{name}")
        for name in ("cube", "reach", "tile", "task")
    ]
    is_earlier = F.col("from_date") < F.col("date")
    is_matched = F.col("from_date").isNotNull()
    distance = _haversine_distance()
    # The latitude difference gives a cheap lower bound on the distance.
    latitude_filter = (
        EARTH_RADIUS_METRES * F.abs(F.col("north") - F.col("from_north")) < radius
    )
    is_within_radius = latitude_filter & (
        _to_millimetres(distance) + 1 <= radius * 1000
    )
    # Force a sort-merge join: Spark would choose a broadcast from the file size before the explodes.
    return (
        _explode_to_overlapping_cubes(spots)
        .join(
            candidates.hint("merge"), [*same_cube, is_earlier, is_within_radius], "left"
        )
        .filter(is_matched | (F.col("cube") == _containing_cube_id(2 * radius)))
        .withColumn("metres", F.when(is_matched, distance))
        .select(*SALE_COLUMNS, "reach", "task", "from_sale_no", "from_label", "metres")
    )


def _explode_to_overlapping_cubes(spots: DataFrame) -> DataFrame:
    """Explode each query point to one row per ``cube`` that its search radius overlaps."""
    radius = F.col("reach")
    for axis, coord in zip(AXES, _cartesian_coordinates()):
        first = F.floor((coord - radius) / (2 * radius))
        spots = spots.withColumn(axis, F.explode(F.array(first, first + 1)))
    return spots.withColumn("cube", _encode_cube_id([*map(F.col, AXES)])).drop(*AXES)


def _explode_to_searched_cubes(
    sales: DataFrame, spots: DataFrame, radius_stats: Sequence[Row]
) -> DataFrame:
    """Explode each sale to one row per radius (``reach``) at which a later point may match it.

    Each row of ``radius_stats`` holds the latest query ``date`` for that radius. If the searched
    cubes fit in a broadcast, a sale must also predate the latest point that searches its cube.
    """
    radii = F.array(
        *(F.when(F.col("date") < row.date, row.reach) for row in radius_stats)
    )
    sales = sales.withColumn("reach", F.explode(radii.cast("array<double>")))
    sales = sales.filter(F.col("reach").isNotNull())
    searched_cubes = (
        _explode_to_overlapping_cubes(spots)
        .groupBy("cube")
        .agg(F.max("date").alias("latest"))
    )
    searched_cubes = materialize(searched_cubes, "cubes")
    if not fits_broadcast(searched_cubes):
        return sales
    join_condition = [
        _containing_cube_id(2 * F.col("reach")) == F.col("cube"),
        F.col("date") < F.col("latest"),
    ]
    return sales.join(F.broadcast(searched_cubes), join_condition, "left_semi")


def _explode_to_nearby_tiles(sales: DataFrame) -> DataFrame:
    """Explode each sale to one row per ``tile`` within its radius, usually just its own tile."""
    radius = F.col("reach")
    for axis, coord in zip(AXES, _cartesian_coordinates()):
        first, last = (
            F.floor(bound / _tile_side()) for bound in (coord - radius, coord + radius)
        )
        sales = sales.withColumn(axis, F.explode(F.sequence(first, last)))
    return sales.withColumn("tile", _encode_cube_id([*map(F.col, AXES)])).drop(*AXES)


def _tile_side() -> Column:
    return TILE_SIDE_IN_RADII * F.col("reach")


def _cartesian_coordinates() -> list[Column]:
    xy_radius = EARTH_RADIUS_METRES * F.cos("north")
    return [
        xy_radius * F.cos("east"),
        xy_radius * F.sin("east"),
        EARTH_RADIUS_METRES * F.sin("north"),
    ]


def _containing_cube_id(side: Column) -> Column:
    return _encode_cube_id(
        [F.floor(coord / side) for coord in _cartesian_coordinates()]
    )


def _equal_area_cell_id(side: float) -> Column:
    """Return the grid cell id in an equal-area projection.

    Cubes would underestimate density where they barely intersect the Earth's surface.
    """
    projected = F.col("north"), F.col("east") * F.cos("north")
    return _encode_cube_id(
        [F.floor(EARTH_RADIUS_METRES * coord / side) for coord in projected]
    )


def _encode_cube_id(coordinates: Sequence[Column]) -> Column:
    low_bits = (coordinate.bitwiseAND(2**CUBE_BITS - 1) for coordinate in coordinates)
    return reduce(lambda acc, bits: F.shiftleft(acc, CUBE_BITS) + bits, low_bits)


def _haversine_distance() -> Column:
    lat_term, lon_term = (
        F.sin((F.col(name) - F.col(f"from_{name}")) / 2) ** 2
        for name in QUERY_POINT_COLUMNS[:2]
    )
    haversine = lat_term + F.cos("north") * F.cos("from_north") * lon_term
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def _to_millimetres(metres: Column) -> Column:
    return F.floor(metres * 1000 + 0.5)


def house_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each house's price from the five nearest prior sales."""
    return value_by_comparables(read_table(spark, data_dir, "real_estate"))
