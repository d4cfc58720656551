"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is written as Parquet to shared storage, so losing
an executor only reruns tasks of the current stage.

Every stage handles texts of any length without truncation and returns no rows for empty input. All
but the last preserve extra columns, even if their names collide with intermediate columns. Only
near-duplicate removal deduplicates rows; the other stages process each duplicate identically.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from aislerank.llm import near_duplicates, overlap, privacy, sequences, toxicity
from aislerank.sources.storage import new_run_directory

# Arrow batch size for Python workers. The 64 MB default is buffered twice per core, off-heap.
# Stages are evaluated lazily, so the setting stays in effect until `run` restores it.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 2**20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts carry no signal and are kept."""
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~toxicity.is_held_out()
    )
    model = toxicity.fit_toxicity(docs, labels_df)
    scored_df = model.score(docs.select("text", struct("*").alias("row")))
    return scored_df.filter((col("predicted") == 0) | (col("log_ratio") <= 0)).select(
        "row.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Texts without words never match and are kept. Rows with a null or duplicate ID are evaluated by
    their own text, and rows with the same ID and text are deduplicated.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    # Replace null IDs with a sentinel so the window and the join can share one shuffle.
    join_keys = {"id": coalesce("doc_id", lit(-(2**63))), "text_hash": xxhash64("text")}
    retained_keys_df = (
        near_duplicates.find_near_duplicates(docs)
        .filter(col("kept"))
        .select(join_keys["id"].alias("id"), "text_hash")
        .distinct()
    )
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        docs.select(
            struct("*").alias("row"),
            *[key.alias(name) for name, key in join_keys.items()],
        )
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .join(retained_keys_df, list(join_keys), "left_semi")
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long repeated passage only in its first document, and drop documents left blank.

    Texts that were already null or empty are kept.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    deduplicated_df = overlap.remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    should_keep = (col("n_removed_words") == 0) | col("text").rlike(r"\S")
    return _with_edited_text(deduplicated_df.filter(should_keep), docs.columns)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    classifier = privacy.fit_span_classifier(docs)
    input_df = docs.select("text", struct("*").alias("row"))
    return _with_edited_text(
        privacy.redact_personal_data(input_df, classifier), docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs, sequence and offset as a row.

    A null or empty text yields only the end token. Columns other than ID and text are dropped.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return sequences.pack_pieces(
        sequences.tokenize_and_split(docs), sequences.choose_shard_count(docs)
    )


def _with_edited_text(edited_df: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the columns of `row` with the edited `text`, updating `n_chars` for changed texts."""
    is_changed = ~col("text").eqNullSafe(col("row.text"))
    column_exprs = {name: col("row")[name] for name in columns} | {"text": col("text")}
    if "n_chars" in column_exprs:
        column_exprs["n_chars"] = when(is_changed, length("text")).otherwise(
            column_exprs["n_chars"]
        )
    return edited_df.select([expr.alias(name) for name, expr in column_exprs.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces."""
    output_dir = new_run_directory(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs
