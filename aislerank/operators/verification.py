"""Validate cached explanations against the rules given to the language model.

The model may exceed the word limit, use jargon or hallucinate a customer's location, and the cache
would keep serving that explanation. The rules are regex-based, so validation scans the cache once.
"""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    left,
    length,
    lit,
    regexp_count,
    size,
    substring_index,
    when,
)

from aislerank.functions.geography import REGION_STATES
from aislerank.functions.joins import look_up
from aislerank.operators.cleaning import customer_geo
from aislerank.operators.explanations import (
    explanation_sentences,
    latest_entries,
    open_cache_table,
)
from aislerank.operators.ranking import AdditiveRanker
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import read_latest_commit, new_run_directory

WORD_COUNT_LIMIT = 35
JARGON_TERMS = ["algorithm", "model", "SHAP"]
SECOND_PERSON_TERMS = ["you", "your"]
RULES = ["too_long", "not_one_sentence", "has_jargon", "lacks_you", "other_region"]

WORD = r"\P{IsWhite_Space}+"
SENTENCE_BREAK_PATTERN = r"[.!?]\p{IsWhite_Space}++\P{IsWhite_Space}"


def contains_any_term(text: Column, terms: list[str]) -> Column:
    """Return whether the text contains any of the terms as a whole word, ignoring ASCII case."""
    return text.rlike(rf"(?i)(?<!\w)(?:{'|'.join(map(re.escape, terms))})(?!\w)")


def validate_explanations(
    entries: DataFrame, locations: DataFrame, features: list[str]
) -> DataFrame:
    """Validate each non-null `explanation`, adding `n_words`, a flag per rule and `passed`.

    The customer ID is the part of `cache_key` before its last colon. Mentioning any region other
    than the customer's is a violation, even if negated. Customers not in `locations` have no region.

    Args:
        features: the ranker's feature names, which count as jargon.
    """
    text = col("explanation")
    cache_key = col("cache_key")
    mentioned_regions = array(
        [when(contains_any_term(text, [region]), region) for region in REGION_STATES]
    )
    customer_id = left(
        cache_key, length(cache_key) - length(substring_index(cache_key, ":", -1)) - 1
    )
    explanations = (
        entries.filter(text.isNotNull())
        .select(
            "cache_key",
            "explanation",
            when(cache_key.contains(":"), customer_id).alias("customer_unique_id"),
            array_compact(mentioned_regions).alias("named"),
        )
        .checkpoint()
    )
    # Few explanations mention a region, so only those are shuffled for the customer region lookup.
    needs_lookup = (size("named") > 0) & col("customer_unique_id").isNotNull()
    regions = locations.select("customer_unique_id", "region")
    with_region = look_up(
        explanations.filter(needs_lookup),
        regions,
        ["customer_unique_id"],
        ["cache_key"],
    )

    n_words = col("n_words")
    flags = {
        "too_long": n_words >= WORD_COUNT_LIMIT,
        "not_one_sentence": (n_words == 0) | text.rlike(SENTENCE_BREAK_PATTERN),
        "has_jargon": contains_any_term(text, [*JARGON_TERMS, *features]),
        "lacks_you": ~contains_any_term(text, SECOND_PERSON_TERMS),
        "other_region": exists("named", lambda name: ~name.eqNullSafe(col("region"))),
    }
    return (
        with_region.unionByName(
            explanations.filter(~needs_lookup), allowMissingColumns=True
        )
        .withColumn("n_words", regexp_count(text, lit(WORD)))
        .select(
            "cache_key", "explanation", "n_words", *[flags[r].alias(r) for r in RULES]
        )
        .withColumn("passed", ~functools.reduce(operator.or_, map(col, RULES)))
    )


def verify_cache(
    spark: SparkSession, data_dir: str, cache_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every explanation in a cache table or cache write log without modifying it.

    Entries that fail validation are written to `flagged_sentences` for review, with their text and
    their `broken_rules`.
    """
    output_dir = output_dir or new_run_directory(spark, "sentence_verification")
    if read_latest_commit(spark, cache_dir)[1]:
        entries = open_cache_table(spark, cache_dir).read()
    else:
        entries = latest_entries(
            spark.read.schema(schemas.EXPLANATION_CACHE_SCHEMA).parquet(cache_dir)
        )
    terms = AdditiveRanker.load(spark, f"{data_dir}/ranker_terms.parquet").terms
    results = validate_explanations(
        entries, customer_geo(spark, data_dir), [term.feature for term in terms]
    ).checkpoint()

    violations = array_compact(array([when(col(rule), rule) for rule in RULES]))
    (
        results.filter(~col("passed"))
        .select("cache_key", "explanation", violations.alias("broken_rules"))
        .write.mode("overwrite")
        .parquet(f"{output_dir}/flagged_sentences")
    )
    return results.drop("explanation")


def sentence_verification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate any missing explanations, then validate the whole cache."""
    output_dir = output_dir or new_run_directory(spark, "sentence_verification")
    explanation_sentences(spark, data_dir, output_dir, settings=settings)
    return verify_cache(spark, data_dir, f"{output_dir}/explanation_cache", output_dir)
