"""Run any job from the command line: `python -m aislerank JOB --data-dir ... [options]`."""

import argparse
import inspect
import json
import logging
import tempfile
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from aislerank.operators import (
    candidates,
    cleaning,
    evaluation,
    explanations,
    exploration,
    factorization,
    fairness,
    features,
    mapping,
    monitoring,
    profiling,
    ranking,
    surrogates,
    training,
    verification,
)
from aislerank.plans import (
    audit,
    backtests,
    explainability,
    registry,
    releases,
    responses,
    serving,
    shadow,
)
from aislerank.settings import Settings
from aislerank.sources import ingest
from aislerank.streaming import jobs as streams

JOB_MODULES = [
    ingest,
    cleaning,
    profiling,
    exploration,
    mapping,
    features,
    candidates,
    factorization,
    ranking,
    training,
    evaluation,
    fairness,
    explanations,
    surrogates,
    verification,
    monitoring,
    serving,
    registry,
    releases,
    responses,
    audit,
    explainability,
    backtests,
    shadow,
    streams,
]

# Parsers for command-line option values, keyed by the parameter's type annotation.
CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    tuple[date, ...]: lambda days: tuple(map(date.fromisoformat, days.split(","))),
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Settings: lambda path: Settings.from_document(json.loads(Path(path).read_text())),
}

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def discover_jobs(modules: list[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions that require only `spark` and `*_dir` arguments, by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            is_public_member = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_member
                and required[:1] == ["spark"]
                and all(p.endswith("_dir") for p in required[1:])
            ):
                jobs[name] = function
    return jobs


def build_parser(modules: list[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislerank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="write the rows here as Parquet instead of showing them"
        )
        for parameter in inspect.signature(job).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif parameter.annotation in CONVERTERS:
                subparser.add_argument(
                    option,
                    type=CONVERTERS[parameter.annotation],
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(
    argv: list[str] | None = None, modules: list[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aislerank").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(f"aislerank {job.__name__}")
        # Let Spark delete each checkpoint once no DataFrame references it.
        .config(
            "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
        ).getOrCreate()
    )
    if job.__module__ == streams.__name__:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE
        )
    if spark.sparkContext.getCheckpointDir() is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise SystemExit(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aislerank-"))

    result = job(spark, **options)
    if isinstance(result, DataFrame) and result_path:
        result.write.parquet(result_path)
    elif isinstance(result, DataFrame):
        result.show(100, truncate=60)
    elif result is not None:
        print(result)


if __name__ == "__main__":
    main()
