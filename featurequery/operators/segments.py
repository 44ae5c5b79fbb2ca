"""Geometries taken apart into rows, so that the work on their paths and segments runs as generated code."""

from pyspark.sql import DataFrame

from featurequery.functions import location

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def paths(shapes: DataFrame) -> DataFrame:
    """One row per path, with ``_path`` as ``(dim, hole, xy)`` in place of ``geometry``."""
    return (
        shapes.selectExpr("* EXCEPT (geometry)", "explode(geometry.members) AS _member")
        .selectExpr(
            "* EXCEPT (_member)",
            "_member.dim AS _dim",
            "explode(_member.parts) AS _part",
        )
        .selectExpr("* EXCEPT (_part)", "posexplode(_part) AS (_n, _xy)")
        .selectExpr(
            "* EXCEPT (_dim, _n, _xy)",
            "struct(_dim AS dim, _dim = 2 AND _n > 0 AS hole, _xy AS xy) AS _path",
        )
    )


def segments(path_rows: DataFrame) -> DataFrame:
    """One row per segment of :func:`paths`, with its ``ENDS``. A point gives one without length."""
    ahead = "IF(_path.dim = 0, 0, 2)"
    ends = (
        f"_path.xy[_i + {offset}] AS {name}"
        for name, offset in zip(ENDPOINT_COLUMNS, (0, 1, ahead, f"{ahead} + 1"))
    )
    numbered = path_rows.selectExpr(
        "*", f"explode(sequence(0, size(_path.xy) - 2 - {ahead}, 2)) AS _i"
    )
    return numbered.selectExpr("* EXCEPT (_path, _i)", *ends)


def edges(shapes: DataFrame) -> DataFrame:
    """One row per segment, in the columns of :func:`featurequery.functions.location.upward_edge`."""
    directed = segments(
        paths(shapes).selectExpr(
            "*", f"{location.ring_direction('_path')} AS _direction"
        )
    )
    return directed.selectExpr(
        f"* EXCEPT ({', '.join(ENDPOINT_COLUMNS)}, _direction)",
        *location.upward_edge(*ENDPOINT_COLUMNS, "_direction"),
    )
