"""Fixtures for the synthetic corpus and a session that forces large-table plans on small data."""

import pytest

from shelfsort.llm.blocks import BLOCK_BYTES
from shelfsort.llm.counting import KEYS_PER_BUCKET, FAN_OUT_BITS
from shelfsort.tuning import BROADCAST_BYTES
from tests.llm import made_up
from tests.llm.helpers import table


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that forces many blocks and buckets, multi-stage shuffles and few broadcasts."""
    session = spark.newSession()
    overrides = {
        BLOCK_BYTES: 60_000,
        KEYS_PER_BUCKET: 5000,
        FAN_OUT_BITS: 3,
        BROADCAST_BYTES: 500,
    }
    for option, value in overrides.items():
        session.conf.set(option.name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def rows():
    return made_up.make_documents_with_edge_case_ids()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return table(spark, made_up.DOC_SCHEMA, rows)
