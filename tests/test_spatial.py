"""Compare spatial joins with brute-force results. Small leaf sizes exercise dense-area handling on small inputs."""

import math
import random
from itertools import combinations, pairwise

import pytest

from gridspill.operators.graph import find_connected_components
from gridspill.operators.spatial import find_nearest_site, with_cluster
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows

LOCATION_SCHEMA_TEMPLATE = "{} bigint, region string, latitude double, longitude double"


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[2:], *b[2:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def lowest_connected(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def generate_locations(rng: random.Random, areas: list[tuple]) -> list[tuple]:
    """Generate locations with unique random IDs. Each area is (region, centre lat, centre lon, spread in degrees, count)."""
    locations = []
    for region, centre_lat, centre_lon, spread, count in areas:
        for _ in range(count):
            latitude, longitude = (
                centre + rng.uniform(-spread, spread)
                for centre in (centre_lat, centre_lon)
            )
            locations.append((region, min(latitude, 90), (longitude + 180) % 360 - 180))
    return [
        (location_id, *location)
        for location_id, location in zip(
            rng.sample(range(10_000), len(locations)), locations, strict=True
        )
    ]


def test_connected_components_handle_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 230)),
        (401, 402),
        (402, 401),
        (403, 403),
    ]
    expected = lowest_connected({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize("leaf_places", [1000, 6])
def test_clusters_match_brute_force(spark, leaf_places):
    dense_areas = [("dense", 36 + 0.107 * step, -119, 0.01, 15) for step in range(8)]
    other_areas = [("sparse", 36, -119, 0.5, 80), ("date line", 0, 180, 0.15, 12)]
    other_areas += [("pole", 90, 0, 0.2, 12), ("pile", 1, 1, 0, 50)]
    locations = generate_locations(random.Random(2), dense_areas + other_areas)
    edges = [
        (a[0], b[0])
        for a, b in combinations(locations, 2)
        if a[1] == b[1] and haversine_km(a, b) <= 10
    ]

    clustered_df = with_cluster(
        make_df(spark, LOCATION_SCHEMA_TEMPLATE.format("plant_id"), locations),
        "plant_id",
        10,
        leaf_places,
    )

    assert dict(
        collect_rows(clustered_df.select("plant_id", "cluster"))
    ) == lowest_connected([loc[0] for loc in locations], edges)


@pytest.mark.parametrize("leaf_places", [1000, 8])
def test_nearest_sites_match_brute_force(spark, leaf_places):
    rng = random.Random(3)
    sites = generate_locations(
        rng,
        [("big", 36, -119, 3, 120), ("big", 37, -119, 0, 20), ("small", 0, 180, 2, 4)],
    )
    sites += [(20_002, "tie", 10.0, 11.0), (20_001, "tie", 10.0, 9.0)]
    areas = [
        ("big", 36, -119, 4, 60),
        ("big", -40, 60, 9, 5),
        ("small", 0, 180, 2, 9),
        ("bare", 0, 0, 1, 2),
    ]
    plants = [*generate_locations(rng, areas), (20_000, "tie", 10.0, 10.0)]
    expected = [
        (
            plant[0],
            min(
                (round(haversine_km(plant, site), 9), site[0])
                for site in sites
                if site[1] == plant[1]
            )[1],
        )
        for plant in plants
        if plant[1] != "bare"
    ]

    plants_df = make_df(spark, LOCATION_SCHEMA_TEMPLATE.format("plant_id"), plants)
    sites_df = make_df(spark, LOCATION_SCHEMA_TEMPLATE.format("point_id"), sites)

    assert_rows_equal(
        find_nearest_site(plants_df, "plant_id", sites_df, "point_id", leaf_places),
        expected,
    )
