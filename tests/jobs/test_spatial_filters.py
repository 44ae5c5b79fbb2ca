"""Test filters on geometry literals against exact predicates, with the extent prefilter enabled and disabled."""

import pytest

from featurequery import settings
from featurequery.jobs import spatial_filters as jobs
from tests.brute.formats import read_wkt
from tests.brute.geometry import Shape, holds, intersects
from tests.helpers import assert_same_rows

BOX, POINT, LINE = (
    Shape(read_wkt(wkt))
    for wkt in (jobs.SEARCH_BOX, jobs.SEARCH_POINT, jobs.SEARCH_LINE)
)


@pytest.fixture(autouse=True, params=["true", "false"])
def prefilter(request, spark):
    with settings.configured(spark, {settings.EXTENT_PREFILTER: request.param}):
        yield


def get_area_attributes(area):
    return (
        area.id,
        area.name,
        area.admin_level,
        *(getattr(area, name) for name in jobs.BBOX_COLUMNS),
    )


def test_spatial_filter_report(run, data, caplog):
    expected = [
        (shape_name, *get_area_attributes(area))
        for shape_name, shape in (("box", BOX), ("point", POINT))
        for area in data.usable("boundaries")
        if intersects(area.shape, shape)
    ]
    with caplog.at_level("INFO", "featurequery"):
        assert_same_rows(run(jobs.spatial_filter_report), expected)
    box_count = sum(shape_name == "box" for shape_name, *_ in expected)
    assert (
        f"{box_count} areas meet the box and {len(expected) - box_count} the point"
        in caplog.messages
    )


def test_boundaries_in_box_by_level(run, data):
    expected = [
        get_area_attributes(area)
        for area in data.usable("boundaries")
        if area.admin_level == 3 and intersects(area.shape, BOX)
    ]
    assert_same_rows(run(jobs.boundaries_in_box_by_level), expected)


def test_boundaries_at_point_by_name(run, data):
    matches = [
        area for area in data.usable("boundaries") if "Velmora" in (area.name or "")
    ]
    assert_same_rows(
        run(jobs.boundaries_at_point_by_name),
        [get_area_attributes(a) for a in matches if holds("contains", a.shape, POINT)],
    )


def test_filter_intersects_shape(run, data):
    shape = Shape(read_wkt(jobs.NOTCHED_BOX_AND_ORIGIN))
    locations = [
        (row, shape.locate(row.position)) for row in data.points("observations")
    ]
    expected = [
        (row.id, *row.position, loc == "boundary")
        for row, loc in locations
        if loc != "exterior"
    ]
    assert_same_rows(run(jobs.filter_intersects_shape), expected)


def test_filter_shape_contains(run, data):
    shape = Shape(read_wkt(jobs.NOTCHED_BOX))
    expected = [
        (road.id, road.road_class)
        for road in data.usable("roads")
        if holds("within", road.shape, shape)
    ]
    assert_same_rows(run(jobs.filter_shape_contains), expected)


def test_filter_within_box(run, data):
    expected = [
        (parcel.id, parcel.land_use)
        for parcel in data.usable("parcels")
        if holds("within", parcel.shape, BOX)
    ]
    assert_same_rows(run(jobs.filter_within_box), expected)


def test_filter_overlaps_box(run, data):
    expected = [
        get_area_attributes(area)[:3]
        for area in data.usable("boundaries")
        if holds("overlaps", area.shape, BOX)
    ]
    assert_same_rows(run(jobs.filter_overlaps_box), expected)


def test_filter_touches_box(run, data):
    layers = ("places", "roads", "parcels")
    expected = [
        (layer, row.id)
        for layer in layers
        for row in data.usable(layer)
        if holds("touches", row.shape, BOX)
    ]
    assert_same_rows(run(jobs.filter_touches_box), expected)


def test_filter_crosses_shapes(run, data):
    expected = [
        (shape_name, road.id, road.road_class)
        for shape_name, shape in (("box", BOX), ("line", LINE))
        for road in data.usable("roads")
        if holds("crosses", road.shape, shape)
    ]
    assert_same_rows(run(jobs.filter_crosses_shapes), expected)


def test_filter_several_shapes(run, data):
    intersecting = [
        area
        for area in data.usable("boundaries")
        if intersects(area.shape, BOX) and intersects(area.shape, LINE)
    ]
    expected = [
        get_area_attributes(area)[:3]
        for area in intersecting
        if not holds("contains", area.shape, POINT)
    ]
    assert_same_rows(run(jobs.filter_several_shapes), expected)
