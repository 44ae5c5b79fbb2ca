"""Test the CLI and each job's handling of empty input tables."""

import pyarrow.parquet as pq
import pytest

from featurequery import cli
from featurequery.jobs import tables


def test_job_accepts_options_and_writes_output(spark, data, tmp_path):
    cli.main(
        [
            "preview_boundaries",
            data.folder,
            "--rows",
            "3",
            "--write",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


@pytest.fixture(scope="module")
def without_rows(data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in tables.TABLES:
        table = pq.read_table(f"{data.folder}/{name}.parquet")
        pq.write_table(
            table if name == "dataset_docs" else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    sorted(
        cli.discover_jobs().keys() - {"read_dataset_catalog", "infer_dataset_schemas"}
    ),
)
def test_job_handles_empty_tables(spark, without_rows, name):
    expected_counts = {
        "attribute_filter_report": 3,
        "boundary_area_report": 1,
        "balanced_spatial_tiles": 1,
    }
    assert len(
        cli.discover_jobs()[name](spark, without_rows).collect()
    ) == expected_counts.get(name, 0)
