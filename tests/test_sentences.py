"""Tests for explanation generation and validation. All explanations and responses are synthetic."""

import threading
from datetime import datetime

import pandas as pd
from pyspark.sql.functions import col, concat, lit

from aislerank.operators import explanations, verification
from aislerank.sources import schemas
from aislerank.sources.storage import read_latest_commit

CACHE_WRITES_SCHEMA = "cache_key string, written_at timestamp_ntz, explanation string"


def test_validation_rules_flag_expected_violations(spark):
    cases = [
        ("ana:p", "Picked for YOUR home in the south.", 7, set()),
        ("ana:q", "You " + "very " * 34, 35, {"too_long"}),
        ("ana:r", "You " + "very " * 32 + "much. \r\n", 34, set()),
        ("ana:s", "Great! You pay R$ 9.90", 5, {"not_one_sentence"}),
        ("ana:t", " \t", 0, {"not_one_sentence", "lacks_you"}),
        ("ana:u", "Your (shap) score", 3, {"has_jargon"}),
        ("ana:v", "Your price_delta is low", 4, {"has_jargon"}),
        ("ana:w", "Your models, model_2 and ſhap", 5, set()),
        ("ana:x", "Young yours", 2, {"lacks_you"}),
        ("ana:y", "éyou, not in the Southeast", 5, {"other_region"}),
        ("a:b:p", "For you in the center-west", 5, set()),
        ("ana", "For you in the South", 5, {"other_region"}),
        ("Ana:p", "For you in the South", 5, {"other_region"}),
        ("lost:p", "For you in the North", 5, {"other_region"}),
    ]
    entries = spark.createDataFrame(
        [case[:2] for case in cases] + [("ana:z", None)],
        "cache_key string, explanation string",
    )
    customer_regions = spark.createDataFrame(
        [("ana", "South"), ("a:b", "Center-West"), ("lost", None), ("", "South")],
        "customer_unique_id string, region string",
    )
    results = verification.validate_explanations(
        entries, customer_regions, ["price_delta"]
    ).collect()
    assert {
        row.cache_key: (
            row.n_words,
            {rule for rule in verification.RULES if row[rule]},
            row.passed,
        )
        for row in results
    } == {
        key: (n_words, violations, not violations)
        for key, _, n_words, violations in cases
    }


def test_log_merge_is_incremental_and_verification_leaves_cache_unchanged(
    spark, tiny_dir, tmp_path
):
    log_path = str(tmp_path / "log")
    cache = explanations.open_cache_table(spark, str(tmp_path / "cache"))
    explanations.merge_new_writes(cache, log_path)
    batches = [
        [("a:p", "Old."), ("b:p", "For you.")],
        [("a:p", "The model chose.")],
        [],
    ]
    for day, writes in enumerate(batches, 1):
        if writes:
            rows = [(key, datetime(2018, 6, day), text) for key, text in writes]
            spark.createDataFrame(rows, CACHE_WRITES_SCHEMA).write.mode(
                "append"
            ).parquet(log_path)
        explanations.merge_new_writes(cache, log_path)
    latest_commit = read_latest_commit(spark, cache.location)
    assert [part["n_rows"] for part in latest_commit[1]["parts"]] == [2, 1]

    for location in (cache.location, log_path):
        results = verification.verify_cache(spark, tiny_dir, location, str(tmp_path))
        assert dict(results.select("cache_key", "passed").collect()) == {
            "a:p": False,
            "b:p": True,
        }
        ((key, text, rules),) = pd.read_parquet(tmp_path / "flagged_sentences").values
        assert (key, text, list(rules)) == (
            "a:p",
            "The model chose.",
            ["has_jargon", "lacks_you"],
        )
    assert read_latest_commit(spark, cache.location) == latest_commit


def test_replay_uses_only_first_text_block_of_successful_response(spark):
    responses = {
        "good": (
            200,
            [("draft", "no"), ("text", " {category}, {category}\r\n"), ("text", "b")],
        ),
        "failed": (503, [("text", "Left over.")]),
        "blank": (200, [("text", " "), ("text", "Too late.")]),
        "no text": (200, [("draft", "no"), (None, "no")]),
        "nothing": (200, None),
    }
    recorded_responses = spark.createDataFrame(
        [
            (f"{case}\nsecond", status, "any", blocks)
            for case, (status, blocks) in responses.items()
        ],
        schemas.WRITER_REPLIES_SCHEMA,
    )
    prompts = spark.createDataFrame(
        [
            (case, f"{case}\nsecond\nthird", ("$1 toys",))
            for case in [*responses, "unknown"]
        ],
        "customer_unique_id string, signal_lines string, context struct<category: string>",
    )
    replayed = explanations.replay_explanations(prompts, recorded_responses)
    expected = dict.fromkeys([*responses, "unknown"]) | {"good": "$1 toys, $1 toys"}
    assert (
        dict(replayed.select("customer_unique_id", "explanation").collect()) == expected
    )


def test_generator_calls_run_concurrently_within_task(spark):
    barriers = {}

    def blocking_generator(prompt: str) -> str:
        barriers.setdefault("place", threading.Barrier(4)).wait(timeout=10)
        return prompt.upper()

    blocking_generator.model = "patient"
    prompts = spark.range(24).select(
        col("id").alias("customer_unique_id"),
        concat(lit("p"), col("id") % 8).alias("prompt"),
    )
    generated = explanations.generate_explanations(
        prompts, blocking_generator, n_callers=4
    ).collect()
    assert len(generated) == 24 and all(
        row.explanation == row.prompt.upper() for row in generated
    )


def test_prompted_items_are_read_back_from_columnar_storage(spark, tmp_path):
    responses = spark.createDataFrame(
        [("a\nb", 200, "any", [("text", "Hi.")])], schemas.WRITER_REPLIES_SCHEMA
    )
    responses.write.parquet(str(tmp_path / "writer_replies.parquet"))
    prompts = spark.createDataFrame(
        [("ana", "p", "hybrid_only", "a\nb", [("x=1",)], ("toys", 1.0, 2, 3.0))],
        "customer_unique_id string, product_id string, route string, signal_lines string,"
        " signals array<struct<note: string>>, context struct<category: string, price_brl: double,"
        " popularity: long, review_mean: double>",
    )
    items = explanations.explanation_sentences(
        spark, str(tmp_path), str(tmp_path), prompts=prompts
    )
    assert items.collect() == [("ana", "p", "Hi.", "live")]
    assert any(
        "prompted_items" in file and "zstd" in file for file in items.inputFiles()
    )
    (entry,) = (
        explanations.open_cache_table(spark, str(tmp_path / "explanation_cache"))
        .read()
        .collect()
    )
    assert (entry.cache_key, entry.signals) == ("ana:p", ["x=1"])
