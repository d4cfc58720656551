"""Test that each corpus pipeline stage changes only the documents it targets."""

import pytest

import corpus_pipeline
from tests.llm.corpus import make_random_text
from tests.llm.test_toxicity import LABELS_SCHEMA, TEXTS

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, n_chars long, row string, score string, rank string"
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    passage = make_random_text(9_000, 120)
    original = make_random_text(9_001, 300)
    injected_texts = {
        1_001: original,
        1_002: f"{original} and more",
        1_003: f"{make_random_text(9_002, 200)} {passage}",
        1_004: f"{passage} {make_random_text(9_003, 200)}",
        # Synthetic email address.
        1_005: f"{make_random_text(9_004, 60)} someone@example.org",
        1_006: None,
        1_007: "",
        1_008: make_random_text(9_005, 20_000),
    }
    rows = [*(TEXTS | injected_texts).items(), (1_001, original), (None, "no id")]
    data_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [
            (doc_id, text, text and len(text) or None, "a", "b", None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    ).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in TEXTS], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dtypes = docs_df.dtypes
    snapshots = [{row.doc_id: row.text for row in docs_df.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows = docs_df.collect()
        assert docs_df.dtypes == dtypes and {(row.row, row.score) for row in rows} == {
            ("a", "b")
        }
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
        snapshots.append({row.doc_id: row.text for row in rows})
    assert len(rows) == len(snapshots[-1])

    def get_changed_ids(stage_index: int) -> set:
        before = snapshots[stage_index]
        after = snapshots[stage_index + 1]
        return {
            doc_id for doc_id in before if after.get(doc_id, "gone") != before[doc_id]
        }

    toxic_ids = {n for n in TEXTS if n % 4 == 0}
    assert len(get_changed_ids(0) ^ toxic_ids) <= 5 and get_changed_ids(0) <= set(TEXTS)
    assert (get_changed_ids(1), get_changed_ids(2), get_changed_ids(3)) == (
        {1_002},
        {1_004},
        {1_005},
    )
    assert (
        snapshots[-1][1_005].endswith(" [EMAIL]")
        and len(snapshots[-1][1_004].split()) < 230
    )

    spark.conf.set(corpus_pipeline.ARROW_BATCH_SETTING, "64MB")
    packed = corpus_pipeline.run(spark, corpus_dir).collect()
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "64MB"
    assert {row.doc_id for row in packed} == set(snapshots[-1])
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (4_096 - row.offset) for row in packed
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name, stage):
    assert stage(
        spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), corpus_dir
    ).isEmpty()
