"""End-to-end pipeline tests on a synthetic town dominated by edge cases: stops exactly on vertices,
self-overlapping lines, duplicate or decreasing timestamps, closed-loop roads and zero-length roads.
"""

import itertools
import math
import random
from collections import defaultdict

import pytest
from tests.samples import (
    DAILY_SERVICE,
    timestamp_after,
    make_data_dir,
    nearest_on_edge,
    place,
    make_matcher_reply,
    ring_wkt,
    make_road,
    shape,
    stop,
)
from wayline.cli import jobs


class RandomTown:
    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.tables = defaultdict(list)
        self.junctions = {
            node: tuple(230 * k + self.chance.uniform(-30, 30) for k in node)
            for node in itertools.product(range(-3, 4), repeat=2)
        }
        self.tables["service_calendar"] = [DAILY_SERVICE]
        self.tables["routes"] = [
            (f"r{i}", str(i % 3), None, None, "3") for i in range(4)
        ]
        self.add_map()
        for shape_no in range(60):
            nodes = self.wander(
                self.chance.randint(1, 12), may_return=self.chance.random() < 0.3
            )
            self.tables["shapes"] += shape(
                f"s{shape_no}", *(self.junctions[node] for node in nodes)
            )
            for trip_id in (f"t{shape_no}-{k}" for k in range(4)):
                self.tables["trips"].append(
                    (
                        trip_id,
                        f"r{shape_no % 4}",
                        "daily",
                        f"s{shape_no}",
                        self.pick(0, 1, None),
                    )
                )
                start_s = self.add_calls(trip_id, nodes)
                for vehicle_no in range(self.pick(1, 1, 1, 2)):
                    self.add_drive(
                        (f"v{vehicle_no}", trip_id, str(shape_no % 3)),
                        nodes,
                        start_s - 8 * 3600,
                    )

    def pick(self, *options):
        return self.chance.choice(options)

    def neighbours(self, node):
        return [other for other in self.junctions if math.dist(node, other) == 1]

    def wander(self, n_steps, may_return):
        nodes = [self.pick(*self.junctions)]
        for _ in range(n_steps):
            nodes.append(
                self.pick(
                    nodes[-1],
                    *[
                        n
                        for n in self.neighbours(nodes[-1])
                        if may_return or n not in nodes
                    ],
                )
            )
        return nodes

    def blob(self, east, radius):
        polar_coords = [
            (radius * self.chance.uniform(0.4, 1), k * math.pi / 8) for k in range(16)
        ]
        ring = [
            place(east + r * math.cos(angle), r * math.sin(angle))
            for r, angle in polar_coords
        ]
        return ring_wkt([*ring, ring[0]])

    def add_map(self):
        layers = self.tables["map_layers"]
        district_polygons = f"({self.blob(400, 390)}), ({self.blob(-400, 390)})"
        layers.append(
            (
                0,
                "province",
                None,
                None,
                f"SRID=4326;POLYGON ({self.blob(0, 1000)}, {self.blob(0, 250)})",
            )
        )
        layers.append(
            (
                1,
                "district",
                "Both banks",
                None,
                f"SRID=4326;MULTIPOLYGON ({district_polygons})",
            )
        )
        for node, start in self.junctions.items():
            self.tables["stops"] += [
                stop(f"{node}{offset_m}", start[0] + offset_m, start[1] + offset_m)
                for offset_m in (0, 6)
            ]
            for end in (
                self.junctions[other]
                for other in self.neighbours(node)
                if self.chance.random() < 0.6
            ):
                bend = tuple(
                    (a + b) / 2 + self.chance.uniform(-20, 20)
                    for a, b in zip(start, end)
                )
                line = self.pick(
                    *[[start, end], [start, bend, bend, end]] * 6,
                    [start, bend, end, start],
                    [start] * 2,
                )
                layers.append(
                    make_road(len(layers), *line, oneway=self.pick(True, False, None))
                )

    def add_calls(self, trip_id, nodes):
        start_s = time_s = 3600 * self.pick(
            8, 15, 16, 23, 24
        ) + 60 * self.chance.randrange(60)
        stop_sequence = self.pick(0, 1, 1, 1, 5)
        for node in (node for node in nodes if self.chance.random() < 0.7):
            time_s += self.pick(0, 10, 60, 60, 120, -30)
            gtfs_time = (
                f"{time_s // 3600}:{time_s // 60 % 60:02d}:{time_s % 60:02d}"
                if self.chance.random() < 0.95
                else None
            )
            self.tables["stop_times"].append(
                (
                    trip_id,
                    stop_sequence,
                    f"{node}{self.pick(0, 6)}",
                    gtfs_time,
                    gtfs_time,
                )
            )
            stop_sequence += self.pick(1, 1, 2)
        return start_s

    def add_drive(self, track_key, nodes, time_s):
        line = [self.junctions[node] for node in nodes]
        fixes = []
        position = 0
        while position < len(line) - 1:
            edge_no, fraction = int(position), position % 1
            fixes.append(
                (
                    time_s,
                    *(
                        a + fraction * (b - a)
                        for a, b in zip(line[edge_no], line[edge_no + 1])
                    ),
                )
            )
            position = max(
                0, position + self.pick(*[0, 0.25, 0.5, 0.75, 1, 1.5] * 4, -0.25)
            )
            time_s += self.pick(0, 20, 20, 20, 20)
        self.tables["matcher_replies"].append(
            make_matcher_reply(
                len(self.tables["matcher_replies"]), track_key, line, fixes
            )
        )
        noise_std_m = self.pick(0, 8)
        self.tables["vehicle_positions"] += [
            (
                *track_key,
                timestamp_after(seconds),
                *place(*(self.chance.gauss(coord, noise_std_m) for coord in offset)),
            )
            for seconds, *offset in fixes
        ]


@pytest.fixture(scope="module")
def village():
    return RandomTown(seed=16)


@pytest.fixture(scope="module")
def folder(spark, village, tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("village"), **village.tables)


def parse_edges(wkt):
    vertices = wkt[wkt.index("(") + 1 : -1].split(",")
    return list(
        itertools.pairwise(tuple(map(float, vertex.split())) for vertex in vertices)
    )


def test_matched_lines_lie_on_road_edges(spark, village, folder):
    road_edges = [
        edge
        for _, layer, *_, wkt in village.tables["map_layers"]
        if layer == "road"
        for edge in parse_edges(wkt)
    ]
    matched_edges = {
        edge
        for row in jobs()["map_match_lines"](spark, folder).collect()
        for edge in parse_edges(row.geometry)
    }
    assert len(matched_edges) > 300
    for endpoints in matched_edges:
        assert any(
            all(nearest_on_edge(point, *edge)[0] < 1e-7 for point in endpoints)
            for edge in road_edges
        )
