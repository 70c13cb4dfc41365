"""Failure factors over made-up archive rows."""

from logweave import schemas
from logweave.operators.triage import failure_factors


def test_only_a_json_object_has_extra_fields(spark):
    extras = ['{"k":"v"}', '{"k":"v"}x', '["k"]', "", None]
    rows = [("t", 1, "trip", "ERROR", f"c{k}", "m", 0, "none", 0.0, "r", "", "", "", 1, extra, "h") for k, extra in enumerate(extras)]
    found = failure_factors(spark.createDataFrame(rows, schemas.ARCHIVE), min_requests=1).collect()
    assert sorted((r.field, r.value, r.requests) for r in found) == [("extra.k", "v", 1), ("region", "r", 5)]
