"""Test data: a sample marketplace extended with synthetic edge-case rows."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aislerank.sources.schemas import PRODUCT_ATTRIBUTES
from tests.comparison import INPUT_TABLES

CUTOFF = datetime(2018, 3, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_edge_case_rows(catalog: list[str], seller_id: str) -> dict[str, list[dict]]:
    """Build rows per table covering window boundaries, ties, unknown IDs and near-identical IDs."""
    rows = {name: [] for name in INPUT_TABLES}

    def add_order(
        customer: str, purchased_at: datetime, products: list[str], state: str = "SP"
    ) -> str:
        order_id = f"odd-order-{len(rows['market_orders']):03d}"
        rows["market_orders"].append(
            {
                "order_id": order_id,
                "customer_id": order_id,
                "order_status": "delivered",
                "order_purchase_timestamp": purchased_at,
                "order_delivered_customer_date": purchased_at - timedelta(hours=1),
                "order_estimated_delivery_date": CUTOFF,
            }
        )
        rows["order_customers"].append(
            {
                "customer_id": order_id,
                "customer_unique_id": customer,
                "customer_zip_code_prefix": 1,
                "customer_city": "nowhere",
                "customer_state": state,
            }
        )
        rows["order_items"] += [
            {
                "order_id": order_id,
                "order_item_id": item_id,
                "product_id": product,
                "seller_id": "unlisted seller" if product == "free" else seller_id,
                "shipping_limit_date": purchased_at,
                "price": 0.0 if product == "free" else 10.0 + item_id,
                "freight_value": 3.0,
            }
            for item_id, product in enumerate(products, 1)
        ]
        return order_id

    def add_request(
        customer: str, served_at: datetime, products: list[str | None], **overrides
    ) -> None:
        shown = [{"product_id": product, "score": 0.272046} for product in products]
        rows["serve_log"] += 2 * [
            {
                "request_id": -len(rows["serve_log"]),
                "customer_unique_id": customer,
                "served_at": served_at,
                "logged_at": served_at,
                "wants_explanation": False,
                "http_status": 200,
                "route": "two_stage",
                "shown": shown,
                **overrides,
            }
        ]

    rows["products"] += [
        {"product_id": "free"},
        {"product_id": "Éclair", "product_category_name": ""},
        *[
            {"product_id": name, "product_category_name": "twins"}
            | dict.fromkeys(PRODUCT_ATTRIBUTES, 7.0)
            for name in ("twin a", "twin b", "twin B")
        ],
    ]
    june = datetime(2018, 6, 4)
    add_order("reseller", datetime(2017, 1, 1), catalog[:120])
    add_order("reseller", CUTOFF, catalog[100:140])
    add_order("reseller", june, catalog[:30], state="BA")
    add_order("a:b", CUTOFF - ONE_MICROSECOND, ["twin b", "twin b", "free"], state="sp")
    add_order("a:b", june + timedelta(days=7) - ONE_MICROSECOND, ["twin a"], state="sp")
    add_order("A:B", datetime(2017, 5, 5), ["not in the catalog"], state="ZZ")
    add_order(
        "A:B", june + timedelta(days=7), ["Éclair", "not in the catalog"], state="ZZ"
    )
    add_order("twice at once", june, [catalog[0]])
    add_order("twice at once", june, [])
    # This timestamp falls in a daylight saving time gap in the test session's time zone.
    reviewed_order_id = add_order(
        "night owl", datetime(2017, 10, 15, 0, 30), ["Éclair"], state="AM"
    )
    add_order("night owl", datetime(2018, 9, 1), [catalog[1]], state="AM")
    for review_id, created_at, score in [
        ("r", CUTOFF - timedelta(days=9), 5),
        ("ř", CUTOFF, 1),
    ]:
        rows["order_reviews"].append(
            {
                "review_id": review_id,
                "order_id": reviewed_order_id,
                "review_score": score,
                "review_creation_date": created_at,
                "review_answer_timestamp": CUTOFF,
            }
        )

    add_request("a:b", june, [None, "twin a", "twin a", "gone"], k=50)
    add_request("A:B", june, ["Éclair"], route="Two_Stage", k=0)
    add_request(
        "twice at once",
        june,
        [catalog[0]],
        shown=[{"product_id": catalog[0], "score": None}],
    )
    add_request(" guest", june, [], route=None, k=1)
    add_request("reseller", june - ONE_MICROSECOND, [], shown=None, http_status=503)
    for month_offset, text in enumerate(["old", None], 1):
        rows["explanation_cache"].append(
            {
                "cache_key": "a:b:twin b",
                "written_at": datetime(2018, 6 + month_offset, 1),
                "explanation": text,
            }
        )
    return rows


def write_edge_case_marketplace(source: Path, target: Path) -> None:
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in INPUT_TABLES}
    catalog = sorted(tables["products"]["product_id"].to_pylist())
    edge_case_rows = make_edge_case_rows(
        catalog, tables["sellers"]["seller_id"][0].as_py()
    )
    for name, table in tables.items():
        edge_case_table = pa.Table.from_pylist(edge_case_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target / f"{name}.parquet"
        )


def copy_tables(source: str, target: Path, **transforms) -> str:
    """Copy all input tables, applying any transform passed under a table's name."""
    target.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        pq.write_table(
            transforms.get(name, lambda x: x)(table), target / f"{name}.parquet"
        )
    return str(target)
