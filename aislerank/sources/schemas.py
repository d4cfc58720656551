"""Explicit schemas for all input tables. Schema inference is never used.

Timestamps are local times without a zone, so no result depends on the session's time zone.
"""

MARKET_ORDERS_SCHEMA = """
    order_id string, customer_id string, order_status string,
    order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
    order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
    order_estimated_delivery_date timestamp_ntz
"""

# One row per order. customer_unique_id identifies the customer across orders.
ORDER_CUSTOMERS_SCHEMA = """
    customer_id string, customer_unique_id string, customer_zip_code_prefix bigint,
    customer_city string, customer_state string
"""

# One row per unit sold.
ORDER_ITEMS_SCHEMA = """
    order_id string, order_item_id bigint, product_id string, seller_id string,
    shipping_limit_date timestamp_ntz, price double, freight_value double
"""

ORDER_PAYMENTS_SCHEMA = """
    order_id string, payment_sequential bigint, payment_type string,
    payment_installments bigint, payment_value double
"""

ORDER_REVIEWS_SCHEMA = """
    review_id string, order_id string, review_score bigint, review_comment_title string,
    review_comment_message string, review_creation_date timestamp_ntz,
    review_answer_timestamp timestamp_ntz
"""

PRODUCTS_SCHEMA = """
    product_id string, product_category_name string, product_name_lenght double,
    product_description_lenght double, product_photos_qty double, product_weight_g double,
    product_length_cm double, product_height_cm double, product_width_cm double
"""

SELLERS_SCHEMA = """
    seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string
"""

GEOLOCATION_SCHEMA = """
    geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double,
    geolocation_city string, geolocation_state string
"""

CATEGORY_TRANSLATION_SCHEMA = (
    "product_category_name string, product_category_name_english string"
)

# One row per logged request; a request logged more than once has exact duplicate rows.
SERVE_LOG_SCHEMA = """
    request_id bigint, customer_unique_id string, served_at timestamp_ntz,
    logged_at timestamp_ntz, k bigint, wants_explanation boolean, http_status bigint,
    latency_ms double, route string, shown array<struct<product_id: string, score: double>>
"""

EXPLANATION_CACHE_SCHEMA = """
    cache_key string, written_at timestamp_ntz, explanation string, model string, route string,
    signals array<string>,
    context struct<category: string, price_brl: double, popularity: bigint, review_mean: double>
"""

RANKER_TERMS_SCHEMA = """
    feature string, feature_index bigint, cuts array<double>, points array<double>,
    gloss string, absent_gloss string
"""

# Recorded LLM responses, keyed by `cue`: the two signals that the prompt starts with.
WRITER_REPLIES_SCHEMA = """
    cue string, http_status bigint, model string,
    blocks array<struct<kind: string, text: string>>
"""

# The nine tables that the marketplace exports.
RAW_TABLE_SCHEMAS = {
    "market_orders": MARKET_ORDERS_SCHEMA,
    "order_customers": ORDER_CUSTOMERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "order_payments": ORDER_PAYMENTS_SCHEMA,
    "order_reviews": ORDER_REVIEWS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "sellers": SELLERS_SCHEMA,
    "geolocation": GEOLOCATION_SCHEMA,
    "category_translation": CATEGORY_TRANSLATION_SCHEMA,
}

# Product listing attributes. The "lenght" misspelling matches the source catalog.
PRODUCT_ATTRIBUTES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
