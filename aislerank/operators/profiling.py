"""Profile the raw tables before cleaning: sizes, key integrity, column and summary statistics."""

import functools
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, NumericType, StructType

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.geography import state_to_region
from aislerank.functions.statistics import exact_quantiles
from aislerank.operators.cleaning import window_name
from aislerank.operators.features import MIN_SATISFIED_REVIEW_SCORE
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import new_run_directory, write_document

# Customer-written text may contain PII, so profiles never include its values.
FREE_TEXT_COLUMNS = ["review_comment_title", "review_comment_message"]
N_EXAMPLES = 4
EXAMPLE_LENGTH = 40

# Sketch sizes that give about 0.8% distinct count error and 0.01% quantile rank error.
SKETCH_LOG2_BUCKETS = 14
QUANTILE_ACCURACY = 10_000

COLUMN_KEYS = ["table_name", "column_name"]


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and exact duplicate rows in each raw table."""
    profiles = []
    for table_name, schema in schemas.RAW_TABLE_SCHEMAS.items():
        table = spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
        n_rows = coalesce(F.sum("count"), lit(0))
        profiles.append(
            table.groupBy(table.columns)
            .count()
            .agg(
                lit(table_name).alias("table_name"),
                n_rows.alias("n_rows"),
                lit(len(table.columns)).alias("n_columns"),
                (n_rows - count("*")).alias("duplicate_rows"),
            )
        )
    return functools.reduce(DataFrame.unionByName, profiles)


def check_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the unique and foreign keys downstream jobs rely on, without raising."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )

    n = col("count")
    n_extra_rows = F.sum(n - 1)
    n_duplicate_keys = count_if(n > 1)
    review_id_counts = reviews.groupBy("review_id").count()
    # Pre-aggregate items by join key so that best-selling products don't skew the join.
    checks = {
        "order_id_surplus": orders.groupBy("order_id").count().agg(n_extra_rows),
        "customer_id_surplus": customers.groupBy("customer_id")
        .count()
        .agg(n_extra_rows),
        "product_id_surplus": products.groupBy("product_id").count().agg(n_extra_rows),
        "review_id_surplus": review_id_counts.agg(n_extra_rows),
        "review_id_repeated": review_id_counts.agg(n_duplicate_keys),
        "orders_with_many_reviews": reviews.groupBy("order_id")
        .count()
        .agg(n_duplicate_keys),
        "items_without_order": (
            items.groupBy("order_id")
            .count()
            .join(orders, "order_id", "left_anti")
            .agg(F.sum(n))
        ),
        "items_without_product": (
            items.groupBy("product_id")
            .count()
            .join(products, "product_id", "left_anti")
            .agg(F.sum(n))
        ),
    }
    results = [
        result.toDF("n_violations").select(
            lit(check_name).alias("check_name"), "n_violations"
        )
        for check_name, result in checks.items()
    ]
    return (
        functools.reduce(DataFrame.unionByName, results)
        .fillna(0)
        .withColumn("passed", col("n_violations") == 0)
    )


def _unpivot_raw_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return column metadata and the raw tables unpivoted to one `text`/`number` row per cell.

    Floating-point cells populate only `number`, and free text is replaced by its SHA-256 hash.
    """
    column_metadata, cell_dfs = [], []
    for table_name, schema in schemas.RAW_TABLE_SCHEMAS.items():
        table = spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
        cell_structs = []
        for field in table.schema:
            value = col(field.name)
            is_numeric = isinstance(field.dataType, NumericType)
            if field.name in FREE_TEXT_COLUMNS:
                value = sha2(value, 256)
            text = lit(None) if field.dataType == DoubleType() else value
            cell_structs.append(
                struct(
                    lit(field.name).alias("column_name"),
                    text.cast("string").alias("text"),
                    (value if is_numeric else lit(None)).cast("double").alias("number"),
                )
            )
            column_metadata.append(
                (
                    table_name,
                    field.name,
                    not is_numeric and field.name not in FREE_TEXT_COLUMNS,
                )
            )
        cell_dfs.append(
            table.select(
                lit(table_name).alias("table_name"), inline(array(*cell_structs))
            )
        )
    return (
        spark.createDataFrame(
            column_metadata,
            "table_name string, column_name string, is_quotable boolean",
        ),
        functools.reduce(DataFrame.unionByName, cell_dfs),
    )


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every raw column exactly, and store the profile as the Markdown `data_profile.md`."""
    output_dir = output_dir or new_run_directory(spark, "column_profile")
    column_metadata, cells = _unpivot_raw_tables(spark, data_dir)
    value_counts = (
        cells.groupBy(*COLUMN_KEYS, "text", "number")
        .agg(count("*").alias("n"))
        .checkpoint()
    )

    is_missing = col("text").isNull() & col("number").isNull()
    column_stats = value_counts.groupBy(COLUMN_KEYS).agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_missing, col("n"))).alias("n_missing"),
        count_if(~is_missing).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    examples = (
        value_counts.filter(col("text").isNotNull() & col("number").isNull())
        .withColumn(
            "place", row_number().over(Window.partitionBy(COLUMN_KEYS).orderBy("text"))
        )
        .filter(col("place") <= N_EXAMPLES)
        .groupBy(COLUMN_KEYS)
        .agg(
            sort_array(collect_list(substring("text", 1, EXAMPLE_LENGTH))).alias(
                "examples"
            )
        )
    )
    profile = (
        column_metadata.join(column_stats, COLUMN_KEYS, "left")
        .join(
            exact_quantiles(value_counts, COLUMN_KEYS, "number", [0.5], weight="n"),
            COLUMN_KEYS,
            "left",
        )
        .join(examples, COLUMN_KEYS, "left")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
        .select(
            *COLUMN_KEYS,
            "n_rows",
            "n_missing",
            try_divide(100 * col("n_missing"), "n_rows").alias("missing_pct"),
            "n_distinct",
            "min_value",
            "max_value",
            col("quantiles")[0].alias("median_value"),
            when(col("is_quotable"), coalesce("examples", array())).alias("examples"),
        )
        .checkpoint()
    )

    profile_rows = {(row.table_name, row.column_name): row for row in profile.collect()}
    lines = ["# Data profile"]
    for table_name, schema in schemas.RAW_TABLE_SCHEMAS.items():
        fields = StructType.fromDDL(schema)
        lines += [
            "",
            f"## {table_name} ({profile_rows[table_name, fields[0].name].n_rows} rows)",
            "",
        ]
        lines += [
            "| column | type | missing % | distinct | range or examples |",
            "|---" * 5 + "|",
        ]
        for field in fields:
            row = profile_rows[table_name, field.name]
            if row.min_value is not None:
                detail = f"{row.min_value:g} to {row.max_value:g}, median {row.median_value:g}"
            else:
                detail = " ".join(
                    "; ".join(row.examples or []).replace("|", "\\|").split()
                )
            dtype = field.dataType.simpleString()
            missing_pct = row.missing_pct or 0
            lines.append(
                f"| {field.name} | {dtype} | {missing_pct:.1f} | {row.n_distinct} | {detail} |"
            )
    write_document(spark, f"{output_dir}/data_profile.md", "\n".join(lines) + "\n")
    return profile


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in one pass, using mergeable sketches to avoid shuffling values."""
    column_metadata, cells = _unpivot_raw_tables(spark, data_dir)
    is_missing = col("text").isNull() & col("number").isNull()
    hll_sketch = hll_sketch_agg(
        when(~is_missing, xxhash64("text", "number")), SKETCH_LOG2_BUCKETS
    )
    column_stats = cells.groupBy(COLUMN_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(is_missing).alias("n_missing"),
        hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
        approx_percentile("number", [0.5, 0.99], QUANTILE_ACCURACY).alias("quantiles"),
    )
    return (
        column_metadata.join(column_stats, COLUMN_KEYS, "left")
        .fillna(0)
        .select(
            *COLUMN_KEYS,
            "n_rows",
            "n_missing",
            "approx_distinct",
            col("quantiles")[0].alias("approx_median"),
            col("quantiles")[1].alias("approx_p99"),
        )
    )


def count_monthly_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count total and delivered orders per month, labelled with the window the month starts in."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    return (
        orders.groupBy(
            trunc(to_date("order_purchase_timestamp"), "month").alias("month")
        )
        .agg(
            count("*").alias("n_orders"),
            count_if(col("order_status") == "delivered").alias("n_delivered"),
        )
        .select(
            date_format("month", "yyyy-MM").alias("order_month"),
            "n_orders",
            "n_delivered",
            window_name(col("month"), settings).alias("window_name"),
        )
    )


def compute_value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and shares for order status, review score, customer state and region."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    region = coalesce(state_to_region(col("customer_state")), lit("unknown"))
    source_dfs = [
        orders.select("order_status"),
        reviews.select(col("review_score").cast("string")),
        customers.select("customer_state", region.alias("region")),
    ]
    unpivoted_dfs = [
        df.unpivot([], df.columns, "dimension", "value") for df in source_dfs
    ]
    return (
        functools.reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("dimension", "value")
        .agg(count("*").alias("n"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("dimension"))
        )
    )


def compute_order_frequency_distribution(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count customers by order count to show how many have enough history for personalisation."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    # The unpartitioned windows stay small: T orders give fewer than sqrt(2T) distinct order counts.
    n_persons = col("n_persons")
    total = F.sum(n_persons).over(Window.partitionBy())
    cumulative_count = F.sum(n_persons).over(Window.orderBy(desc("n_orders")))
    return (
        orders.join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(count("*").alias("n_orders"))
        .groupBy("n_orders")
        .agg(count("*").alias("n_persons"))
        .withColumns(
            {"share": n_persons / total, "share_at_least": cumulative_count / total}
        )
    )


def build_data_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the raw data in one row and write it as JSON with monthly and regional detail."""
    output_dir = output_dir or new_run_directory(spark, "data_overview")
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    sellers = spark.read.schema(schemas.SELLERS_SCHEMA).parquet(
        f"{data_dir}/sellers.parquet"
    )
    translation = spark.read.schema(schemas.CATEGORY_TRANSLATION_SCHEMA).parquet(
        f"{data_dir}/category_translation.parquet"
    )

    customer_orders = orders.join(customers, "customer_id")
    n_orders = col("count")
    english_name = col("product_category_name_english")
    sold_categories = (
        products.join(items.select("product_id").distinct(), "product_id", "left_semi")
        .select("product_category_name")
        .distinct()
        .join(translation, "product_category_name", "left")
    )
    metric_dfs = [
        orders.agg(
            F.min("order_purchase_timestamp").alias("first_order"),
            F.max("order_purchase_timestamp").alias("last_order"),
            count("*").alias("n_orders"),
            avg((col("order_status") == "delivered").cast("int")).alias(
                "delivered_share"
            ),
        ),
        customer_orders.groupBy("customer_unique_id")
        .count()
        .agg(
            count("*").alias("n_unique_customers"),
            avg((n_orders == 1).cast("int")).alias("single_order_share"),
            count_if(n_orders > 1).alias("repeat_buyers"),
            F.max(n_orders).alias("max_orders"),
        ),
        products.agg(count("*").alias("n_products")),
        sellers.agg(count("*").alias("n_sellers")),
        sold_categories.agg(
            count_distinct(english_name).alias("n_categories"),
            count(when(english_name.isNull(), col("product_category_name"))).alias(
                "n_untranslated"
            ),
        ),
        reviews.agg(
            avg((col("review_score") >= MIN_SATISFIED_REVIEW_SCORE).cast("int")).alias(
                "review_share_ge4"
            )
        ),
        items.agg(count("*").alias("order_item_rows")),
        customer_orders.join(items, "order_id")
        .select("customer_unique_id", "product_id")
        .distinct()
        .agg(count("*").alias("unique_pairs")),
    ]
    region_shares = compute_value_distributions(spark, data_dir).filter(
        col("dimension") == "region"
    )
    monthly_counts, region_shares, *metric_rows = run_concurrently(
        spark,
        count_monthly_orders(spark, data_dir).collect,
        region_shares.collect,
        *[df.first for df in metric_dfs],
    )

    summary = {
        name: value for row in metric_rows for name, value in row.asDict().items()
    }
    overview = {
        **summary,
        "orders_per_month": {
            row.order_month: row.n_orders for row in sorted(monthly_counts)
        },
        "customer_share_per_region": {
            row.value: row.share for row in sorted(region_shares)
        },
    }
    write_document(
        spark,
        f"{output_dir}/data_overview.json",
        json.dumps(overview, indent=2, default=str),
    )
    schema = StructType([field for df in metric_dfs for field in df.schema])
    return spark.createDataFrame([tuple(summary.values())], schema)
