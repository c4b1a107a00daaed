"""Synthetic test data for a small town, covering ties, touching geometries, nulls and deliberately malformed text.

Coordinates use a grid of binary fractions of a degree, so points fall exactly on boundaries and lines.
"""

import json
import random

from tests.builders import BRIDGE_TAGS, STREET_TAGS, build_map_tables

CITY_TAGS = {"type": "boundary", "place": "city", "name": "Тестград"}


def at(i: float, j: float) -> tuple[float, float]:
    """Convert a grid position to (longitude, latitude). One step is about 39 m east or 54 m north."""
    return 20.453125 + i / 2048, 44.796875 + j / 2048


def _make_box_ring(west, south, east, north) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def _samples(rng: random.Random) -> list[dict]:
    rows = []
    for vehicle_id in (-3, 0, None, *range(1, 15), 2**40):
        # Start just before zero or a multiple of a common time bucket size.
        time = rng.choice([-40.0, 1770.0, 3560.0, 21570.0, 23960.0, 35970.0])
        i = rng.randrange(20)
        j = rng.randrange(12)
        lane = "a_0"
        speed = 0.0
        for _ in range(70):
            time += rng.choices(
                [1, 0, 0.5, 5, 5.5, 10, 11, 60, 61], [50, 4, 3, 3, 1, 1, 1, 1, 1]
            )[0]
            if rng.random() < 0.2:
                lane = rng.choice(
                    ["a_0", "a_1", "B_0", ":j_0", "ж_0", " a_0", "", 'q";_0', None]
                )
                speed = rng.choice([0.0, 0.0625, 0.1, 2.0, 5.0, 12.5, -1.0])
            if speed > 1:
                i = i + rng.choice([-1, 0, 0.25, 1])
                j = j + rng.choice([-1, 0, 0.25, 1])
            row = {
                "timestep_time": time,
                "vehicle_id": vehicle_id,
                "lane_id": lane,
                "vehicle_speed": speed,
            }
            row["vehicle_x"], row["vehicle_y"] = at(i, j)
            for name in (
                "co",
                "co2",
                "hc",
                "nox",
                "pmx",
                "fuel",
                "electricity",
                "noise",
            ):
                row[f"vehicle_{name}"] = rng.choices(
                    [rng.randrange(1, 640) / 8, 0.0, -1.0], [30, 1, 1]
                )[0]
            row.update(
                vehicle_pos=float(rng.randrange(4)),
                vehicle_waiting=float(rng.randrange(3)),
            )
            row.update(
                vehicle_eclass=rng.choice(["car", "Car"]),
                vehicle_type=rng.choice(["bus", "truck"]),
            )
            row["vehicle_pmx"] *= lane != "B_0"
            rows += [
                {name: value for name, value in row.items() if rng.random() > 0.02}
            ] * rng.choice([1, 1, 2])
    base_row = {"timestep_time": 7.0, "vehicle_id": 99, "vehicle_pos": 1.0}
    cell_boundary_row = {
        **base_row,
        "lane_id": "tie_0",
        "vehicle_x": 20.46,
        "vehicle_y": 44.801,
    }
    outlier_row = {
        **base_row,
        "lane_id": "far_0",
        "vehicle_x": -170.5,
        "vehicle_y": -80.25,
        "vehicle_id": 98,
    }
    return [*rows, cell_boundary_row, outlier_row, {}, {}]


def _make_lane_stats(rng: random.Random) -> list[dict]:
    rows = []
    for lane in ("a_0", "a_1", "B_0", "idle_0", "", None):
        for begin, end in (
            (-50, 1800),
            (0, 24000),
            (0, 24000),
            (24000, 48000),
            (3600, 3600),
            (9, 3),
            (-1e9, 1e9),
        ):
            row = {
                "lane_id": lane,
                "edge_id": lane and lane[0],
                "interval_begin": float(begin),
                "interval_end": end,
            }
            row.update(
                interval_id=rng.choice("xy"),
                lane_entered=rng.choice([0, 7, 600_000, 2**31 - 1]),
            )
            row.update(
                lane_left=rng.randrange(99),
                lane_speed=rng.choice([0.0, 4.0, 10.0, 30.0]),
            )
            for name in ("lanedensity", "sampledseconds", "speedrelative", "timeloss"):
                row[f"lane_{name}"] = rng.choice([0.0, 0.75, 3.5, 800.0, -1.0])
            rows += [
                {name: value for name, value in row.items() if rng.random() > 0.05}
            ] * rng.choice([1, 2])
    return [*rows, {}]


def _make_bridge_features() -> list[tuple]:
    def make_linestring(*points) -> str:
        return json.dumps(
            {"coordinates": [at(*point) for point in points], "type": "LineString"}
        )

    zigzag = make_linestring(*((i, 4 + i % 2 * 2) for i in range(22)))
    geometries = [
        *(
            zigzag,
            zigzag,
            zigzag,
            make_linestring((3, 3), (3, 3)),
            make_linestring(*_make_box_ring(8, 8, 11, 10)),
        ),
        *(
            make_linestring((0, 0), (9, 2)),
            make_linestring((90, 9), (99, 9)),
            make_linestring((1, 1)),
            make_linestring(),
        ),
        *(
            zigzag[:-1],
            zigzag[:40],
            zigzag.replace("LineString", "MultiPoint"),
            "null",
            "",
            None,
        ),
        '{"type": "LineString", "coordinates": [[20.46, 44.8, 1], [20.47, 44.8, 1]]}',
        '{"type": "LineString", "coordinates": [[20.46, null], [20.47, 44.8]]}',
        '{"type": "LineString", "coordinates": [null, [20.46, 44.8], [20.47, 44.8]]}',
    ]
    properties = [
        '{"name": " \\u0416 \\"x\\" \\\\ "}',
        "{}",
        None,
        "[1]",
        '{"name": "cut',
        '{"layer": "1"}',
    ]
    return [
        (100 - i, "Feature", geojson, properties[i % len(properties)])
        for i, geojson in enumerate(geometries)
    ]


def _make_shapes() -> list[tuple]:
    def format_coords(points) -> str:
        return "({})".format(", ".join("{} {}".format(*at(*point)) for point in points))

    diamond = [(10, 0), (16, 6), (10, 12), (4, 6), (10, 0)]
    comb = [
        (0, 0),
        (20, 0),
        (20, 9),
        (16, 2),
        (12, 9),
        (8, 2),
        (8, 2),
        (4, 9),
        (0, 2),
        (0, 0),
    ]
    wkt_strings = [
        f"POLYGON ({format_coords(_make_box_ring(0, 0, 20, 12))}, {format_coords(_make_box_ring(4, 4, 8, 8))})",
        f"polygon({format_coords(diamond)})",
        f" Polygon\t( {format_coords(diamond[::-1])} )\n",
        f"POLYGON ({format_coords(comb)})",
        f"POLYGON ({format_coords([(0, 0), (12, 12), (12, 0), (0, 12), (0, 0)])})",
        f"POLYGON ({format_coords([(-700, 3), (700, 5), (0, 9), (-700, 3)])})",
        f"MULTIPOLYGON (({format_coords(_make_box_ring(1, 1, 15, 11))}, {format_coords(_make_box_ring(3, 3, 13, 9))}), ({format_coords(_make_box_ring(5, 5, 9, 7))}))",
        f"POLYGON ({format_coords(_make_box_ring(300, 300, 300.25, 300.25))})",
        *(
            f"LINESTRING {format_coords(points)}"
            for points in (comb, [(10, -9), (10, 20)], [(2, 2), (2, 2)])
        ),
        *(
            f"POINT {format_coords([(9, 6)])}",
            "point(+2.046E1 .448e+2)",
            "POINT (21. -45)",
        ),
        *(
            f"POLYGON ({format_coords(diamond[:-1])})",
            f"POLYGON ({format_coords(diamond)}",
            f"POLYGON {format_coords(diamond)}",
            "POINT (1 2) x",
        ),
        *(
            "POINT EMPTY",
            "POINT Z (1 2 3)",
            "POINT (1 2 3)",
            "POINT (1, 2)",
            "POINT (NaN 1)",
        ),
        *("LINESTRING (1 2)", "POLYGON ((0 0, 1 1, 0 0))", "", None),
    ]
    wkt_strings += [wkt_strings[0], wkt_strings[0], wkt_strings[8], wkt_strings[11]]
    coords = [
        "1,2",
        " +1.5 , -2e1,.5,4. ",
        "1,2,3",
        "1,2,",
        "",
        "1;2",
        "1,,2,3",
        "1f,2",
        "NaN,2",
        "1 2,3 4",
        None,
    ]
    return [
        (i, f"shape {i}", wkt, coords[i % len(coords)])
        for i, wkt in enumerate(wkt_strings)
    ]


def _make_map_tables() -> dict[str, list]:
    node_ids = {}

    def make_way(points, tags=None) -> tuple:
        return [
            node_ids.setdefault(point, len(node_ids) + 1) if point else -1
            for point in points
        ], tags

    ways = {
        1: make_way([(0, 0), (16, 0), (16, 10)]),
        2: make_way([(0, 0), (0, 10), (8, 6), (16, 10)], {}),
        3: make_way(_make_box_ring(4, 2, 8, 4)),
        4: make_way(_make_box_ring(18, 2, 20, 4)),
        5: make_way(_make_box_ring(2, 1, 12, 12), CITY_TAGS),
        6: make_way([(1, 1), (3, 3), (5, 1)], {"place": "city"}),
        7: make_way([(1, 1), None, (3, 3), (1, 1)], {"place": "village"}),
        8: make_way(_make_box_ring(5, 2.5, 6, 3.5)),
        10: make_way([(-2, 1), (17, 1)], BRIDGE_TAGS),
        11: make_way([(6.5, 3), (7.5, 3)], BRIDGE_TAGS | {"name": "in the hole"}),
        12: make_way([(16, 5), (17, 5)], BRIDGE_TAGS | {"highway": "primary_link"}),
        13: make_way(
            [(2, 9), (6, 7), (6, 7), (6, 14)], BRIDGE_TAGS | {"highway": "secondary"}
        ),
        14: make_way([(14, 0), (19, 0), (19, 3)], BRIDGE_TAGS),
        15: make_way([(17, 1), (17, 5)], BRIDGE_TAGS),
        16: make_way([(15, 11), (17, 9)], BRIDGE_TAGS),
        17: make_way(_make_box_ring(30, 0, 31, 1), BRIDGE_TAGS),
        18: make_way([(3, 5), None, (5, 5)], BRIDGE_TAGS),
        19: make_way([(3, 5), (3, 5)], BRIDGE_TAGS),
        20: make_way([(3, 5)], STREET_TAGS),
        21: make_way([], STREET_TAGS),
        22: make_way([(9, 9), (9, 5)], BRIDGE_TAGS | {"highway": "secondary_link"}),
        23: make_way([(9, 5), (12, 5)], BRIDGE_TAGS | {"bridge": "viaduct"}),
        24: make_way([(-2, 1), (-2, 5), (9, 5), (16, 5)], STREET_TAGS),
        25: make_way([(16, 5), (9, 5)], STREET_TAGS),
        26: make_way([(40, 40), (41, 41)], {"highway": ""}),
        27: make_way([(17, 1), (17, 5)], STREET_TAGS),
    }
    relations = {
        1: ([3, 2, 4, 1, 2, 8], CITY_TAGS),
        2: ([1, 3], CITY_TAGS),
        3: ([1, 2, 404], CITY_TAGS),
        4: ([], CITY_TAGS),
        5: ([5], {"type": "multipolygon", "place": "city"}),
        6: ([5], CITY_TAGS | {"type": "site"}),
        7: ([5, 20, 21], {"type": "boundary", "place": "suburb"}),
        8: ([24, 24, 404], None),
    }
    return build_map_tables(
        {node_id: at(*point) for point, node_id in node_ids.items()}, ways, relations
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    features = {"bridge_features": _make_bridge_features(), "shapes": _make_shapes()}
    return {
        "emissions": _samples(rng),
        "lane_stats": _make_lane_stats(rng),
        **features,
        **_make_map_tables(),
    }
