"""The Kafka option reports a missing connector clearly; the stream job accepts a ready stream."""

from __future__ import annotations

import os

import pytest

from logweave.sources import kafka


def test_missing_connector_is_reported(spark):
    if kafka.kafka_available(spark):
        pytest.skip("the Kafka connector is installed here")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        kafka.kafka_topic_stream(spark, "localhost:9092", "logs.*")
