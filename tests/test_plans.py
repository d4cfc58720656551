"""Test the outputs, rerun behaviour and input validation of jobs that write data."""

import json
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pytest

from aislerank.__main__ import main
from aislerank.operators import cleaning, explanations
from aislerank.operators.ranking import AdditiveRanker
from aislerank.plans import serving
from aislerank.plans.registry import get_current_version, roll_back
from aislerank.settings import DEFAULT_SETTINGS, Settings
from tests.comparison import assert_same_rows, run_sql
from tests.marketplace import CUTOFF


def test_leakage_error_reports_column_and_timestamp(spark):
    df = spark.createDataFrame(
        [(datetime(2018, 2, 28),), (CUTOFF,), (None,)], "seen timestamp_ntz"
    )
    with pytest.raises(cleaning.LeakageError, match="seen reaches 2018-03-01 00:00:00"):
        cleaning.assert_before_cutoff(df, ["seen"], DEFAULT_SETTINGS.cutoff)
    cleaning.assert_before_cutoff(df, ["seen"], date(2018, 3, 2))


def test_settings_round_trip_and_reject_overlapping_windows():
    settings = Settings(label_start=date(2018, 1, 1), blend_weight=0.5)
    assert (
        Settings.from_document(json.loads(json.dumps(settings.to_document())))
        == settings
    )
    with pytest.raises(ValueError, match="windows"):
        Settings(label_start=date(2018, 7, 1))


@pytest.mark.parametrize("k", [0, 51])
def test_out_of_range_k_is_rejected(spark, tiny_dir, k):
    with pytest.raises(ValueError, match="from 1 to 50"):
        serving.generate_recommendations(spark, tiny_dir, k=k)


def test_cli_rerun_overwrites_output(spark, tiny_dir, tmp_path):
    for _ in range(2):
        main(["geo_centroids", "--data-dir", tiny_dir, "--output-dir", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "geo_centroids"))
    assert_same_rows(output_df, run_sql(tiny_dir, "SELECT * FROM geo_centroids"))


def test_ice_curves_match_partial_dependence_grid(spark, data_dir, tmp_path):
    means = explanations.partial_dependence(spark, data_dir, str(tmp_path)).toPandas()
    curves = pd.read_parquet(tmp_path / "individual_curves")
    grid_stats = curves.groupby(["feature", "step", "grid_value"]).score.agg(
        ["size", "mean", "sem"]
    )
    merged = means.merge(grid_stats.reset_index())
    assert len(merged) == len(means) == 300 and (merged["size"] == 200).all()
    assert ((merged["mean"] - merged.mean_score).abs() < 5 * merged["sem"]).all()
