"""Test the release registry, responses, audits and explanations across promotion and rollback."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col
from aislerank.operators.models import Boosting
from aislerank.plans import registry
from tests.planted import PAIR_KEYS, roc_auc

SMALL_BOOSTING_PARAMS = Boosting(3, 0.1, 30)
JULY = datetime(2018, 7, 1)
AUGUST = datetime(2018, 8, 1)
TICK = timedelta(microseconds=1)
REQUESTS_SQL = """(
    SELECT DISTINCT request_id, customer_unique_id, coalesce(k, 10) AS k, wants_explanation,
           if(date_trunc('month', served_at) = '2018-07-01', 'trained', 'saved') AS release_name
    FROM serve_log
)"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("rehearsal")


def test_deployment_history_resolves_version_as_of_timestamp(spark, tmp_path):
    registry_dir = str(tmp_path)
    for version in "abc":
        (tmp_path / "releases" / version).mkdir(parents=True)
        (tmp_path / "releases" / version / "release.json").write_text("{}")
    june = datetime(2018, 6, 1)
    registry.promote(spark, registry_dir, "a", june)
    registry.promote(spark, registry_dir, "b", JULY)
    registry.promote(spark, registry_dir, "c", JULY, replacing="b")
    assert registry.roll_back(spark, registry_dir, AUGUST) == "b"

    with pytest.raises(RuntimeError, match="no longer in service"):
        registry.promote(spark, registry_dir, "a", replacing="c")
    for timestamp in (JULY, datetime.max):
        with pytest.raises(ValueError, match="in the future, or before"):
            registry.roll_back(spark, registry_dir, timestamp)
    with pytest.raises(Py4JJavaError, match="release.json"):
        registry.promote(spark, registry_dir, "half-stored")
    assert registry.get_current_version(spark, registry_dir) == "b"

    expected = {
        june - TICK: None,
        june: "a",
        JULY - TICK: "a",
        JULY: "c",
        AUGUST: "b",
        None: None,
    }
    timestamps = spark.createDataFrame(
        [(timestamp,) for timestamp in expected], "moment timestamp_ntz"
    )
    version = registry.version_as_of(
        registry.load_deployment_history(spark, registry_dir), col("moment")
    )
    assert dict(timestamps.select("moment", version).collect()) == expected
