"""Random geometries on a small lattice, where touching, collinear and coincident parts are common."""

import math
import random

from tests.brute.geometry import is_valid

GEOMETRY_TYPES = [
    "Point",
    "MultiPoint",
    "LineString",
    "MultiLineString",
    "Polygon",
    "MultiPolygon",
    "GeometryCollection",
]


class Lattice:
    """Random geometry generator with vertices on a square lattice.

    With ``decimal``, nodes are 0.1 apart and far from the origin, so floating-point
    rounding makes most collinear nodes only nearly collinear.
    """

    def __init__(self, seed, size=5, decimal=False):
        self.random = random.Random(seed)
        self.size = size
        self.decimal = decimal

    def place(self, i, j):
        return (
            (round(30 + i / 10, 1), round(50 + j / 10, 1))
            if self.decimal
            else (i - 2.0, j - 2.0)
        )

    def positions(self, min_count, max_count):
        count = self.random.randint(min_count, max_count)
        return [
            self.place(
                self.random.randrange(self.size), self.random.randrange(self.size)
            )
            for _ in range(count)
        ]

    def ring(self):
        vertices = self.positions(3, 5)
        if self.random.random() < 0.4:
            (x1, y1), (x2, y2) = vertices[:2]
            vertices = [(x1, y1), (x2, y1), (x2, y2), (x1, y2)]
        return [*vertices, vertices[0]]

    def polygon(self):
        if self.random.random() < 0.5:
            return [self.ring()]
        last = self.size - 1
        exterior = [
            self.place(*node)
            for node in [(0, 0), (last, 0), (last, last), (0, last), (0, 0)]
        ]
        return [exterior, *(self.ring() for _ in range(self.random.randint(1, 2)))]

    def any(self, geometry_type=None):
        geometry_type = geometry_type or self.random.choice(GEOMETRY_TYPES)
        factories = {
            "Point": lambda: self.positions(1, 1)[0],
            "MultiPoint": lambda: self.positions(1, 4),
            "LineString": lambda: self.positions(2, 4),
            "MultiLineString": lambda: [
                self.positions(2, 3) for _ in range(self.random.randint(1, 3))
            ],
            "Polygon": self.polygon,
            "MultiPolygon": lambda: [self.polygon(), [self.ring()]],
            "GeometryCollection": lambda: [
                self.valid(self.random.choice([*GEOMETRY_TYPES[:5], "Polygon"]))
                for _ in range(2)
            ],
        }
        return geometry_type, factories[geometry_type]()

    def valid(self, geometry_type=None):
        geometry_type = geometry_type or self.random.choice(GEOMETRY_TYPES)
        while not is_valid(geometry := self.any(geometry_type)):
            pass
        return geometry


def make_disc(radius, vertex_count):
    angles = [n * math.tau / vertex_count for n in range(vertex_count)]
    ring = [(radius * math.cos(angle), radius * math.sin(angle)) for angle in angles]
    return "Polygon", [[*ring, ring[0]]]


def generate_mutations(texts, count, alphabet='[]{},:". -10e'):
    """Sample ``count`` texts and delete, insert or replace at most one character in each."""
    rng, mutations = random.Random(0), []
    for text in rng.choices(texts, k=count):
        offset = rng.randrange(len(text))
        mutations.append(
            text[:offset]
            + rng.choice(["", rng.choice(alphabet)])
            + text[offset + rng.randint(0, 1) :]
        )
    return mutations
