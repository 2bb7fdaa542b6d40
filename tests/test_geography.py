import random
import statistics
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise, product

import pytest

from tests.comparison import assert_same_table, collect_rows, run_sql
from tests.tables import build_arrow_table, write_tables
from zoneweave.operators import neighbourhoods
from zoneweave.operators.crosswalk import build_crosswalk, count_pairs
from zoneweave.operators.nearest import CROWDED, locate_unassigned_codes
from zoneweave.operators.neighbourhood_search import (
    FIXED_POINT_SCALE,
    search_neighbourhoods,
)
from zoneweave.operators.zone_graph import zone_components
from zoneweave.queries import geography
from zoneweave.sources.tables import create_literal_table

DEGREES_PER_METRE = 1 / 111_194.92664455873


def build_postal_lookup(table, edges):
    """Build a postal lookup in which the two zones of each edge share one unit."""
    codes = [
        (f"{n}{zone}", zone, f"unit{n}")
        for n, zones in enumerate(edges)
        for zone in zones
    ]
    return table("postal_codes", codes)


def is_connected(zones, edges):
    visited, prev_size = {min(zones)}, 0
    while prev_size < len(visited):
        prev_size = len(visited)
        visited |= {
            zone for edge in edges if visited & set(edge) for zone in edge
        } & zones
    return visited == zones


def group_zones_by_neighbourhood(assignments):
    members = defaultdict(set)
    for row in assignments:
        members[row.catchment, row.neighbourhood].add(row.fsa)
    return members


@pytest.mark.usefixtures("as_if_huge")
class TestAcrossManyTasks:
    def test_chain_and_star_graphs_each_form_one_component(self, table):
        chain = random.Random(0).sample([f"C{n:03d}" for n in range(300)], 300)
        star_edges = [("H~", f"H{n:03d}") for n in range(100)]
        components_df = zone_components(
            count_pairs(build_postal_lookup(table, [*pairwise(chain), *star_edges]))
        )
        assert collect_rows(components_df.drop("fsa")) == {
            ("C000", 300, 299): 300,
            ("H000", 101, 100): 101,
        }


def test_finds_nearest_code_in_dense_cluster(spark, tmp_path):
    rng = random.Random(0)

    def random_coordinates(metres):
        return (
            45 + rng.uniform(-metres, metres) * DEGREES_PER_METRE,
            rng.uniform(-metres, metres) * DEGREES_PER_METRE,
        )

    assigned = [
        (f"A{n}", "Z", f"{n:05d}", None, None, *random_coordinates(20))
        for n in range(10 * CROWDED)
    ]
    unassigned = [
        (f"U{n}", "Z", None, None, None, *random_coordinates(n * 10)) for n in range(80)
    ]
    input_dir = write_tables(tmp_path, postal_codes=assigned + unassigned)
    actual = geography.locate_unassigned_codes(spark, input_dir).toArrow()
    assert_same_table(actual, run_sql(geography.LOCATE_UNASSIGNED_CODES_SQL, input_dir))


def test_search_radius_is_exact_and_near_ties_resolve_to_lowest_unit_id(table):
    def make_postal_row(longitude, metres_north, unit=None):
        return (
            f"{longitude}:{metres_north}",
            "Z",
            unit,
            None,
            None,
            metres_north * DEGREES_PER_METRE,
            longitude,
        )

    codes = [
        make_postal_row(10, 0),
        make_postal_row(10, 100, "c"),
        make_postal_row(10, -100.0005, "b"),
        make_postal_row(10, 100.002, "a"),
    ]
    codes += [
        make_postal_row(20, 0),
        make_postal_row(20, 499.9998, "in"),
        make_postal_row(20, -500.0002, "beyond"),
    ]
    codes += [
        make_postal_row(30, 0),
        make_postal_row(30, 500.01, "beyond"),
        make_postal_row(0, 0),
        make_postal_row(0, 1, "next to the placeholder"),
    ]
    rows = locate_unassigned_codes(table("postal_codes", codes)).collect()
    assert {code: nearest for code, *nearest in rows} == {
        "10:0": ["b", pytest.approx(100)],
        "20:0": ["in", pytest.approx(499.9998)],
        "30:0": [None, None],
        "0:0": [None, None],
    }


def test_handles_nulls_duplicates_and_ties_across_dense_and_sparse_cells(table):
    def make_postal_row(code, metres_north, unit=None):
        return (code, "Z", unit, None, None, 45 + metres_north * DEGREES_PER_METRE, 10)

    codes = [make_postal_row(f"A{n}", 0, f"m{n:04d}") for n in range(CROWDED + 1)]
    codes += [
        make_postal_row("north", 960.0005, "a"),
        make_postal_row("south", -960, "z"),
        make_postal_row("blank", -1500, ""),
    ] * 2
    codes += [
        make_postal_row("twice", 0),
        make_postal_row("twice", 0),
        make_postal_row("twice", 900),
        make_postal_row(None, 10),
        make_postal_row("", -1400),
    ]
    codes += [
        make_postal_row("tie north", 480),
        make_postal_row("tie south", -480),
        make_postal_row("far", 9000),
        ("nowhere", "Z"),
    ]
    result_df = locate_unassigned_codes(table("postal_codes", codes))
    assert collect_rows(
        result_df.selectExpr("postal_code", "nearest_da_id", "round(distance_m, 5)")
    ) == {
        ("twice", "m0000", 0): 2,
        ("twice", "a", 60.0005): 1,
        (None, "m0000", 10): 1,
        ("", "", 100): 1,
        ("tie north", "a", 480): 1,
        ("tie south", "m0000", 480): 1,
        ("far", None, None): 1,
        ("nowhere", None, None): 1,
    }


def run_neighbourhood_search(spark, loads, edge_weights):
    """Group zones 0, 1, 2, ... into neighbourhoods, given zone loads and edge weights."""
    zones = [(zone, int(load * FIXED_POINT_SCALE)) for zone, load in enumerate(loads)]
    endpoints = [
        (str(edge), zone, int(weight * FIXED_POINT_SCALE))
        for edge, weight in edge_weights.items()
        for zone in edge
    ]
    members = defaultdict(list)
    for zone, neighbourhood in sorted(
        search_neighbourhoods(
            create_literal_table(spark, zones, "zone bigint, load bigint"),
            create_literal_table(
                spark, endpoints, "bridge string, zone bigint, strength bigint"
            ),
        ).collect()
    ):
        members[neighbourhood].append(zone)
    return sorted(members.values())


def build_grid_edges(side):
    grid = list(product(range(side), repeat=2))
    edges = [((x, y), (x + 1, y)) for x, y in grid if x < side - 1]
    edges += [((x, y), (x, y + 1)) for x, y in grid if y < side - 1]
    return [(f"{side}{start}", f"{side}{end}") for start, end in edges]


def partition_grid_catchments(spark, sides):
    """Partition square catchments with random populations; return assignments and quality report."""
    edges = [edge for side in sides for edge in build_grid_edges(side)]
    catchment_zones = [
        (str(side), zone)
        for side in sides
        for edge in build_grid_edges(side)
        for zone in edge
    ]

    def create_df(name, rows):
        return spark.createDataFrame(build_arrow_table(name, rows))

    rng = random.Random(0)
    crosswalk_df = build_crosswalk(build_postal_lookup(create_df, edges))
    assignments_df = neighbourhoods.divide_catchments(
        crosswalk_df,
        create_df(
            "area_population",
            [(f"unit{n}", rng.randrange(900)) for n in range(len(edges))],
        ),
        create_df("catchment_zones", catchment_zones),
        zones_per_neighbourhood=10,
    )
    return (
        assignments_df.collect(),
        neighbourhoods.evaluate_neighbourhoods(assignments_df, crosswalk_df).collect(),
    )


@pytest.fixture(scope="module")
def grids(spark):
    """Return results for 100- and 2,500-zone grids, and the smaller grid with different Spark partitioning."""
    alt_session = spark.newSession()
    alt_session.conf.set("spark.sql.shuffle.partitions", 3)
    alt_session.conf.set("spark.sql.adaptive.enabled", False)
    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(partition_grid_catchments, [spark, alt_session], [(10, 50), (10,)])
        )


class TestNeighbourhoods:
    def test_splits_at_lowest_weight_edge(self, spark):
        edge_weights = {(a, b): 0.01 if a == 2 else 0.2 for a, b in pairwise(range(6))}
        assert run_neighbourhood_search(spark, [1 / 3] * 6, edge_weights) == [
            [0, 1, 2],
            [3, 4, 5],
        ]

    def test_zone_moves_preserve_connectivity(self, spark):
        edge_weights = {(0, 1): 0.04, (1, 2): 0.04, (1, 3): 0.0, (3, 4): 0.0}
        zone_groups = run_neighbourhood_search(
            spark, [0.6, 0.1, 0.6, 0.6, 0.05], edge_weights
        )
        assert all(is_connected(set(zones), edge_weights) for zones in zone_groups)

    def test_non_dominant_zones_sharing_a_unit_are_adjacent(self, table):
        codes = [(f"P{n}", zone, "unit") for n, zone in enumerate("AAAAAAAABC")]
        assignments_df = neighbourhoods.divide_catchments(
            build_crosswalk(table("postal_codes", codes)),
            table("area_population", [("unit", 1000)]),
            table("catchment_zones", [("team", zone) for zone in "ABC"]),
            zones_per_neighbourhood=1,
        )
        assert sorted(
            map(sorted, group_zones_by_neighbourhood(assignments_df.collect()).values())
        ) == [["A"], ["B", "C"]]

    @pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
    def test_assigns_each_catchment_zone_to_one_connected_neighbourhood(
        self, request, spark, tables
    ):
        input_dir = request.getfixturevalue(tables)
        assignments = geography.planning_neighbourhoods(spark, input_dir).collect()
        catchment_zones = run_sql(
            "SELECT DISTINCT catchment, fsa FROM catchment_zones", input_dir
        ).to_pylist()
        assert sorted(row[:2] for row in assignments) == sorted(
            tuple(z.values()) for z in catchment_zones
        )
        zones_by_unit_sql = (
            "SELECT list(fsa) FROM postal_codes WHERE da_id IS NOT NULL GROUP BY da_id"
        )
        edges = run_sql(zones_by_unit_sql, input_dir).column(0).to_pylist()
        assert all(
            is_connected(zones, edges)
            for zones in group_zones_by_neighbourhood(assignments).values()
        )

    @pytest.mark.parametrize("side", [10, 50])
    def test_grid_neighbourhoods_are_balanced(self, grids, side):
        edges = build_grid_edges(side)
        rows, (report,) = (
            [row for row in result if row.catchment == str(side)] for result in grids[0]
        )
        neighbourhood_by_zone = {row.fsa: row.neighbourhood for row in rows}
        populations = {
            row.neighbourhood: row.neighbourhood_population for row in rows
        }.values()
        population_cv = statistics.pstdev(populations) / statistics.mean(populations)
        cut_size = sum(
            neighbourhood_by_zone[a] != neighbourhood_by_zone[b] for a, b in edges
        )

        assert all(
            is_connected(zones, edges)
            for zones in group_zones_by_neighbourhood(rows).values()
        )
        assert (
            len(neighbourhood_by_zone) == side**2
            and 0.08 <= len(populations) / len(neighbourhood_by_zone) <= 0.12
        )
        assert population_cv < 0.2 and cut_size < 0.45 * len(edges)
        assert (report.split_units, report.straddlers) == (cut_size, len(edges))
        assert report.population_variation == pytest.approx(population_cv)

    def test_assignments_are_independent_of_partitioning_and_other_catchments(
        self, grids
    ):
        (combined_rows, _), (standalone_rows, _) = grids
        assert sorted(standalone_rows) == sorted(
            row for row in combined_rows if row.catchment == "10"
        )
