"""Small tables for the training-data operators."""

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, grp string"


@pytest.fixture()
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with columns whose names clash with those the operators use."""
    def build(*rows):
        return spark.createDataFrame([(k, t, "en" if k else None, None, 0, 1.0, "x") for k, t in rows], DOCUMENT)

    return build
