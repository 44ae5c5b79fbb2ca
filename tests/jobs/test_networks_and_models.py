"""Test graph jobs against reference algorithms and evaluate model accuracy on held-out rows."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from featurequery.jobs import models, networks
from tests.brute import graphs
from tests.brute.geometry import components
from tests.checks import check_centres
from tests.helpers import assert_same_rows


def links(data):
    for road in data.usable("roads"):
        for line in road.shape.lines:
            yield road.id, tuple(map(float, line[0])), tuple(map(float, line[-1])), sum(
                math.dist(*segment) for segment in pairwise(line)
            )


def test_road_network_components(run, data):
    groups = components(
        (road_id, node) for road_id, *endpoints, _ in links(data) for node in endpoints
    )
    road_groups = [
        [node for node in group if isinstance(node, int)]
        for group in {id(g): g for g in groups.values()}.values()
    ]
    assert_same_rows(
        run(networks.road_network_components),
        [(road_id, min(ids), len(ids)) for ids in road_groups for road_id in ids],
    )


def test_road_distance_to_hospital(run, data):
    edges = [link[1:] for link in links(data)]
    hospitals = [
        place.position
        for place in data.points("places")
        if place.category == "hospital"
    ]
    sources = {
        node
        for *nodes, _ in edges
        for node in nodes
        if any(math.dist(node, pos) <= 0.001 + 1e-12 for pos in hospitals)
    }
    assert_same_rows(
        run(networks.road_distance_to_hospital),
        graphs.shortest_distances(edges, sources),
    )


def test_cluster_places_by_density(run, data):
    positions = {place.id: place.position for place in data.points("places")}
    assert_same_rows(
        run(models.cluster_places_by_density),
        graphs.density_clusters(positions, 0.002, 5),
    )


def test_kmeans_service_centres(run, data):
    check_centres(
        run(models.kmeans_service_centres),
        {place.id: place.position for place in data.points("places")},
    )


def test_predict_land_use(run, data):
    rows = run(models.predict_land_use)
    splits = [
        (
            p.id,
            "unlabelled" if p.land_use is None else "train" if p.id % 5 else "test",
            p.land_use,
        )
        for p in data.usable("parcels")
    ]
    assert_same_rows([row[:3] for row in rows], splits)
    train_label_counts = Counter(row.land_use for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    assert {row.predicted for row in rows} <= train_label_counts.keys()
    if len(test_rows) < 100:
        pytest.skip("too few held-out parcels to measure accuracy")
    [(majority_class, _)] = train_label_counts.most_common(1)
    assert (
        np.mean([row.predicted == row.land_use for row in test_rows])
        >= np.mean([row.land_use == majority_class for row in test_rows]) + 0.1
    )


def test_interpolate_temperature(run, data):
    rows = run(models.interpolate_temperature)
    samples = [
        point
        for point in data.points("observations")
        if point.kind == "temperature" and point.observed_at
    ]
    splits = [
        (
            p.id,
            "missing" if p.reading is None else "train" if p.id % 5 else "test",
            p.reading,
        )
        for p in samples
    ]
    assert_same_rows(
        [row[:3] for row in rows], [row for row in splits if row[1] != "train"]
    )
    assert all(math.isfinite(row.predicted) for row in rows)
    train_mean = np.mean([reading for _, split, reading in splits if split == "train"])
    readings, predicted = np.array([row[2:] for row in rows if row.role == "test"]).T
    assert np.linalg.norm(readings - predicted) <= 0.7 * np.linalg.norm(
        readings - train_mean
    )


@pytest.mark.parametrize(
    ("job", "name", "label", "wrong"),
    [
        (models.predict_land_use, "parcels", "land_use", "quarry"),
        (models.interpolate_temperature, "observations", "reading", 99.0),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, run, data, tmp_path, job, name, label, wrong
):
    table = pq.read_table(f"{data.folder}/{name}.parquet")
    corrupted = pc.if_else(pa.array(table[0].to_numpy() % 5 == 0), wrong, table[label])
    pq.write_table(
        table.set_column(table.column_names.index(label), label, corrupted),
        tmp_path / f"{name}.parquet",
    )
    assert {row[0]: row.predicted for row in job(spark, str(tmp_path)).collect()} == {
        row[0]: row.predicted for row in run(job)
    }
