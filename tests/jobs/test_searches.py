"""Test stored search requests against a row-by-row reference evaluator."""

from collections import Counter

from featurequery.jobs import searches
from featurequery.sources.quarantine import read_quarantine
from tests.brute.searches import matches_request, parse_request
from tests.helpers import assert_same_rows


def parse_requests(data):
    return [(row.id, parse_request(row.body)) for row in data.rows("search_requests")]


def test_validate_search_requests(run, data):
    assert_same_rows(
        run(searches.validate_search_requests),
        [(request_id, r.status, r.op) for request_id, r in parse_requests(data)],
    )


def test_run_search_requests(spark, run, data, tmp_path):
    expected = [
        (request_id, row.id, request.collection)
        for request_id, request in parse_requests(data)
        if request.status == "ok" and request.collection != "observations"
        for row in data.rows(request.collection)
        if matches_request(request, row)
    ]
    assert_same_rows(run(searches.run_search_requests, out_dir=str(tmp_path)), expected)
    invalid_requests = [
        (request_id, r.status, r.op)
        for request_id, r in parse_requests(data)
        if r.status != "ok"
    ]
    assert_same_rows(read_quarantine(spark, str(tmp_path)).collect(), invalid_requests)


def test_count_cql2_outcomes(run, data):
    expected = []
    for request_id, request in parse_requests(data):
        if request.status == "ok" and request.test:
            outcomes = Counter(map(request.test, data.rows(request.collection)))
            expected.append(
                (
                    request_id,
                    request.collection,
                    outcomes[True],
                    outcomes[False],
                    outcomes[None],
                )
            )
    assert_same_rows(run(searches.count_cql2_outcomes), expected)
