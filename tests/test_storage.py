"""Tests for CSV ingestion, keyed tables and the explanation cache. All text is synthetic."""

import csv
import io
import json
import urllib.request
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, raise_error

from aislerank.operators import explanations, profiling
from aislerank.sources import ingest, storage
from aislerank.sources.storage import KeyedTable
from tests.comparison import run_sql

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


@pytest.mark.parametrize("record_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_csv_parsing_preserves_special_characters(spark, tmp_path, record_end):
    texts = [
        'a,"b"',
        "back\\",
        '\\"',
        " padded\t",
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "é😀",
        "NULL",
        "#",
        '"',
    ]
    rows = [(f"s{index}", index, text, text) for index, text in enumerate(texts)]
    with open(tmp_path / "sellers.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=record_end)
        writer.writerows(
            [SELLER_HEADER.strip().split(","), *rows, rows[0], ("empty", None, "", "")]
        )
    loaded = [
        tuple(row)
        for row in ingest.parse_table(spark, str(tmp_path), "sellers").collect()
    ]
    assert loaded == [*rows, rows[0], ("empty", None, None, None)]


@pytest.mark.parametrize(
    "content",
    [
        SELLER_HEADER.replace("city", "town") + "s,1,x,SP\n",
        SELLER_HEADER.upper() + "s,1,x,SP\n",
        SELLER_HEADER + "s,one,x,SP\n",
        SELLER_HEADER + "s,1,x\n",
        SELLER_HEADER + "s,1,x,SP,extra\n",
        SELLER_HEADER + 's,1,"x"y,SP\n',
    ],
    ids=["header", "header case", "type", "short", "long", "quote"],
)
def test_malformed_csv_raises_error_with_table_name(spark, tmp_path, content):
    (tmp_path / "sellers.csv").write_text(content)
    with pytest.raises(ingest.MalformedTableError, match="sellers"):
        ingest.parse_table(spark, str(tmp_path), "sellers")


def test_headers_and_line_endings_are_handled_per_file(spark, tmp_path):
    table_dir = tmp_path / "sellers.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_bytes(f'{SELLER_HEADER}a,1,"x\r\ny",SP\n'.encode())
    (table_dir / "b 1.csv").write_bytes(
        f'{SELLER_HEADER[:-1]}\r\nb,2,"x\ny",RJ\r\n'.encode()
    )
    loaded = ingest.parse_table(spark, str(tmp_path), "sellers").collect()
    assert sorted(loaded) == [("a", 1, "x\r\ny", "SP"), ("b", 2, "x\ny", "RJ")]

    (table_dir / "c.csv").write_text(SELLER_HEADER.upper() + "c,3,x,SP\n")
    with pytest.raises(ingest.MalformedTableError, match="sellers in .*c.csv"):
        ingest.parse_table(spark, str(tmp_path), "sellers")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_unit_counts_df(spark, n_rows: int):
    return spark.range(n_rows).select(
        col("id").alias("key"), lit(1).cast("long").alias("n")
    )


def test_merge_handles_replayed_batches_failures_and_concurrent_writes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key long, n long", ("key",), add_up, n_buckets=3
    )
    assert table.read().isEmpty()
    table.merge(make_unit_counts_df(spark, 6), batch_id=0)
    table.merge(make_unit_counts_df(spark, 6), batch_id=0)

    with pytest.raises(Exception, match="stopped"):
        table.merge(
            make_unit_counts_df(spark, 6).withColumn(
                "n", raise_error(lit("stopped")).cast("long")
            )
        )
    assert dict(table.read().collect()) == dict.fromkeys(range(6), 1)

    concurrent_batches = [make_unit_counts_df(spark, 1)]

    def combine_with_concurrent_commit(rows):
        if concurrent_batches:
            table.merge(concurrent_batches.pop())
        return add_up(rows)

    replace(table, combine=combine_with_concurrent_commit).merge(
        make_unit_counts_df(spark, 6)
    )
    assert dict(table.read().collect()) == dict.fromkeys(range(6), 2) | {0: 3}


def test_small_merges_preserve_base_files_and_lookups_prune_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key long, n long", ("key",), add_up, max_deltas=2
    )
    table.merge(make_unit_counts_df(spark, 200_000))
    base_files = set(table.read().inputFiles())
    for n_rows in (100, 0, 100, 100):
        table.merge(make_unit_counts_df(spark, n_rows))
    delta_files = set(table.read().inputFiles()) - base_files
    assert (
        base_files <= set(table.read().inputFiles())
        and spark.read.parquet(*delta_files).count() == 200
    )

    lookup_df = table.read(keys_of=make_unit_counts_df(spark, 1))
    assert (
        lookup_df.collect() == [(0, 4)]
        and len(base_files.intersection(lookup_df.inputFiles())) == 1
    )

    table.merge(make_unit_counts_df(spark, 50_000))
    assert not base_files.intersection(table.read().inputFiles())
    assert table.read().agg(count("*"), F.sum("n")).first() == (200_000, 250_300)


def test_commit_rejects_duplicate_version(spark, tmp_path):
    assert storage.commit(spark, str(tmp_path), 1, {"writer": "first"})
    assert not storage.commit(spark, str(tmp_path), 1, {"writer": "second"})
    assert storage.read_latest_commit(spark, str(tmp_path)) == (1, {"writer": "first"})


def test_missing_or_corrupt_cache_is_treated_as_empty(spark, tmp_path, caplog):
    (tmp_path / "corrupt.parquet").write_text("deliberately not Parquet")
    for name in ("corrupt.parquet", "missing.parquet"):
        assert explanations.read_cache_log(spark, str(tmp_path / name)).isEmpty()
    assert caplog.text.count("treating the explanation cache as empty") == 2


def test_failed_calls_leave_null_explanations_and_are_retried_on_next_run(
    spark, data_dir, tmp_path
):
    def flaky_generator(prompt: str) -> str:
        if "repeat customer" in prompt:
            raise TimeoutError("no answer")
        return " A made-up sentence. "

    def reliable_generator(prompt: str) -> str:
        return "Another made-up sentence."

    flaky_generator.model, reliable_generator.model = "moody", "steady"
    runs = [
        explanations.explanation_sentences(
            spark, data_dir, str(tmp_path), generator
        ).toPandas()
        for generator in (
            flaky_generator,
            explanations.TemplateGenerator(),
            reliable_generator,
        )
    ]
    routes = pd.DataFrame(
        run_sql(data_dir, "SELECT * FROM scored_candidates WHERE rank <= 3")
    )
    first, second, third = (routes.merge(run, validate="one_to_one") for run in runs)
    assert len(first) == len(second) == len(routes)

    failed = first.explanation_source.isna()
    generated = first.explanation_source == "live"
    assert (
        set(first.route[failed]) == {"hybrid_only"}
        and first.explanation[failed].isna().all()
    )
    assert set(first.explanation[generated]) == {"A made-up sentence."}
    assert (second.explanation_source[~failed] == "cache").all()
    assert second.explanation[~failed].equals(first.explanation[~failed])
    assert (second.explanation_source[failed] == "template").all()
    assert third.explanation[~failed].equals(first.explanation[~failed])
    assert set(third.explanation[failed]) == {"Another made-up sentence."}


def test_prompts_include_context_and_omit_customer_id(spark, data_dir):
    products = {
        row["product_id"]: row
        for row in run_sql(data_dir, "SELECT * FROM product_features")
    }
    for row in explanations.explanation_prompts(spark, data_dir).collect():
        product = products[row.product_id]
        assert row.shopper in row.prompt and row.signal_lines in row.prompt
        assert (
            product["category"] in row.prompt
            and f"orders: {product['popularity']}\n" in row.prompt
        )
        assert (
            "under 35 words" in row.prompt and row.customer_unique_id not in row.prompt
        )


def test_chat_generator_uses_chat_completions_protocol(monkeypatch):
    def fake_urlopen(request, timeout):
        content = json.loads(request.data)["messages"][0]["content"].upper()
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        explanations.ChatGenerator("https://models.example/chat", "any")("why?")
        == "WHY?"
    )


def test_profile_omits_review_text_and_approximations_are_within_tolerance(
    spark, tiny_dir, tmp_path
):
    exact_profile = profiling.column_profile(spark, tiny_dir, str(tmp_path)).toPandas()
    report = (tmp_path / "data_profile.md").read_text()
    assert (
        report.count("\n## ") == 9 and "| review_comment_message | string |" in report
    )
    messages = run_sql(
        tiny_dir, "SELECT review_comment_message[:20] AS start FROM order_reviews"
    )
    assert not any(
        row["start"] in report for row in messages if len(row["start"] or "") == 20
    )

    joined = (
        profiling.profile_columns_approx(spark, tiny_dir)
        .toPandas()
        .merge(exact_profile)
    )
    assert len(joined) == len(exact_profile)
    assert (
        (joined.approx_distinct - joined.n_distinct).abs()
        <= (0.05 * joined.n_distinct).clip(lower=2)
    ).all()
    numeric_columns = joined.dropna(subset="median_value")
    for column in numeric_columns.itertuples():
        source_table = pd.read_parquet(f"{tiny_dir}/{column.table_name}.parquet")
        values = source_table[column.column_name].dropna()
        for quantile, estimate in [
            (0.5, column.approx_median),
            (0.99, column.approx_p99),
        ]:
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01

    summary = profiling.build_data_overview(spark, tiny_dir, str(tmp_path)).first()
    overview = json.loads((tmp_path / "data_overview.json").read_text())
    assert (
        sum(overview["orders_per_month"].values())
        == overview["n_orders"]
        == summary.n_orders
    )
    assert datetime.fromisoformat(overview["first_order"]) == summary.first_order


def test_iteration_store_retains_only_latest_state_and_survives_failed_step(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage, "new_run_directory", lambda _, name: f"{tmp_path}/{name}"
    )
    (tmp_path / "neighbour").mkdir()
    state_store = storage.IterationStateStore(spark, "doubling")
    state = state_store.advance(spark.range(3))
    for _ in range(2):
        state = state_store.advance(state.select((2 * col("id")).alias("id")))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["doubling", "neighbour"]
    assert [path.name for path in (tmp_path / "doubling").iterdir()] == ["2"]

    with pytest.raises(Exception, match="a failing step"):
        state_store.advance(
            state.where(assert_true(col("id") < 0, "a failing step").isNull())
        )
    assert sorted(row.id for row in state.collect()) == [0, 4, 8]
