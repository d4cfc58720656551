"""Inspect query plans with automatic broadcast joins disabled, to simulate large tables."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`, with the final operator first."""
    conf = df.sparkSession.conf
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = conf.get(conf_key)
    conf.set(conf_key, "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.select("*").explain()
    finally:
        conf.set(conf_key, original_threshold)
    return output.getvalue()
