"""Tests for the shuffle size of a self-join on a synthetic grid of polygons with many vertices."""

import random
from itertools import product

from featurequery import settings
from featurequery.operators.spatial_join import self_join
from tests.helpers import create_shapes_df


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_geometry_is_not_shuffled_once_per_neighbour(spark):
    rng = random.Random(5)
    grid_size = 20
    extra_vertices = 200

    def make_polygon(x, y):
        south_edge = [
            (x + offset, y)
            for offset in sorted(rng.random() for _ in range(extra_vertices))
        ]
        return "Polygon", [
            [(x, y), *south_edge, (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
        ]

    areas_df = create_shapes_df(
        spark, [make_polygon(x, y) for x, y in product(range(grid_size), repeat=2)]
    )
    initial_bytes = get_shuffle_write_bytes(spark)
    areas_df.repartition(4, "id").write.format("noop").mode("overwrite").save()
    single_shuffle_bytes = get_shuffle_write_bytes(spark) - initial_bytes
    with settings.configured(spark, {settings.BROADCAST_BYTES: 200_000}):
        lengths = [row.length for row in self_join(areas_df, "id", "touches").collect()]
    assert (
        sorted(round(length, 9) for length in lengths)
        == [0] * 2 * 19 * 19 + [1] * 2 * 19 * 20
    )
    assert (
        get_shuffle_write_bytes(spark) - initial_bytes - single_shuffle_bytes
        < 3 * single_shuffle_bytes
    )
