"""Vectorized kernels for the final, exact geometry computations that Spark built-ins cannot express.

Spark generates the candidate pairs, groups the rows and limits the group size. Each kernel then takes an Arrow
batch of those rows and processes all of their segments at once with NumPy.
"""

from weakref import WeakSet

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.functions.geometry import MEMBERS_DDL, PARTS_DDL
from featurequery.functions.raster import RASTER_DDL
from featurequery.kernels import udfs

RELATION_DDL = "STRUCT<meet: BOOLEAN, interior: INT, a_beyond: BOOLEAN, b_beyond: BOOLEAN, length: DOUBLE, area: DOUBLE>"

_KERNELS = {
    "fq_intersects": (udfs.intersects, "BOOLEAN"),
    "fq_relate": (udfs.relate, RELATION_DDL),
    "fq_is_valid": (udfs.is_valid, "BOOLEAN"),
    "fq_union": (udfs.union, PARTS_DDL),
    "fq_buffer": (udfs.buffer, PARTS_DDL),
    "fq_repair": (
        udfs.repair,
        f"ARRAY<STRUCT<polygons: {PARTS_DDL}, flat: ARRAY<BOOLEAN>>>",
    ),
    "fq_clip": (udfs.clip, PARTS_DDL),
    "fq_distance": (udfs.distance, "DOUBLE"),
    "fq_raster": (udfs.draw_raster, RASTER_DDL),
    "fq_write_wkb": (udfs.write_wkb, "BINARY"),
    "fq_read_wkb": (udfs.read_wkb, MEMBERS_DDL),
    "fq_simplify": (udfs.simplify, f"ARRAY<{PARTS_DDL}>"),
}
_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register(spark: SparkSession) -> None:
    """Register the kernels as UDFs and limit the Arrow batch size. Repeated calls for the same session are no-ops."""
    if spark not in _registered_sessions:
        settings.limit_arrow_batch_size(spark)
        for name, (kernel, return_type) in _KERNELS.items():
            spark.udf.register(name, F.arrow_udf(kernel, return_type))
        _registered_sessions.add(spark)
