"""Test the source data audit jobs against row-by-row reference implementations."""

from featurequery.jobs import audits
from featurequery.jobs.spatial_filters import BBOX_COLUMNS
from tests.brute.tables import group_by_key
from tests.helpers import assert_same_rows


def test_find_repeated_scan_features(run, data):
    occurrences_by_feature = group_by_key(
        (
            (scan.id, repr(sorted(properties.items())), repr(geometry)),
            (page_no, position),
        )
        for scan in data.scans
        for page_no, response in enumerate(scan.read)
        for position, (properties, geometry) in enumerate(response.page.features)
    )
    expected = [
        (key[0], *occurrences[0], len(occurrences))
        for key, occurrences in occurrences_by_feature.items()
        if len(occurrences) > 1
    ]
    assert_same_rows(run(audits.find_repeated_scan_features), expected)


def test_find_stale_extents(run, data):
    expected = []
    for boundary in data.usable("boundaries"):
        published, computed = (
            tuple(getattr(boundary, name) for name in BBOX_COLUMNS),
            boundary.shape.extent,
        )
        if None in published:
            expected.append((boundary.id, "missing", *computed))
        elif published != computed:
            covers = all(
                published[axis] <= computed[axis]
                and published[axis + 2] >= computed[axis + 2]
                for axis in (0, 1)
            )
            expected.append(
                (boundary.id, "too_wide" if covers else "cuts_off", *computed)
            )
    assert_same_rows(run(audits.find_stale_extents), expected)
