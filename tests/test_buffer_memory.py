"""Memory usage tests for buffering synthetic roads whose curves are tighter than the buffer distance."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from featurequery import kernels, settings
from featurequery.functions import geometry
from featurequery.kernels import udfs


def measure_peak_bytes(road_count):
    roads = (
        np.random.default_rng(0).normal(0, 0.004, (road_count, 100, 2)).cumsum(axis=1)
        + 30
    )
    shapes = pa.array(
        [
            {"members": [{"dim": 1, "parts": [[road.ravel().tolist()]]}]}
            for road in roads
        ]
    )
    tracemalloc.start()
    try:
        buffers = udfs.buffer(shapes, pa.array([0.01] * road_count))
        assert buffers.value_lengths().to_pylist() == [1] * road_count
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_scale_with_batch_size():
    assert measure_peak_bytes(150) < 1.5 * measure_peak_bytes(30)


def test_arrow_batch_bytes_are_bounded_for_long_roads(spark):
    def get_batch_bytes(roads: pa.Array) -> pa.Array:
        return pa.array([roads.nbytes] * len(roads))

    session = spark.newSession()
    kernels.register(session)
    road_expr = geometry.from_path(
        "'LineString'", "array_join(sequence(id, id + 2999), ',')"
    )
    roads_df = session.range(1000, numPartitions=1).selectExpr(
        f"{road_expr} AS geometry"
    )
    sizes = [
        size
        for (size,) in roads_df.select(
            F.arrow_udf(get_batch_bytes, "BIGINT")("geometry")
        ).collect()
    ]
    assert len(sizes) == 1000 and max(sizes) < 3 << 20


def test_register_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(settings.ARROW_BATCH_BYTES, "123456")
    kernels.register(session)
    assert session.conf.get(settings.ARROW_BATCH_BYTES) == "123456"
