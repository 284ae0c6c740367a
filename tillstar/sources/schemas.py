"""Declared schemas of the twelve source tables of the retailer's extract.

Ids are ``bigint``, money ``decimal(12,2)`` and timestamps are local wall-clock
``timestamp_ntz`` values. The first column of every table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL = {
    "province": "province_id bigint, name string, code string",
    "product_category": "category_id bigint, name string, parent_id bigint",
    "product": (
        "product_id bigint, sku string, name string, category_id bigint, list_price decimal(12,2), "
        "status string, created_at timestamp_ntz"
    ),
    "store": "store_id bigint, name string, address_id bigint",
    "shopper": (
        "customer_id bigint, email string, first_name string, last_name string, phone string, "
        "status string, created_at timestamp_ntz"
    ),
    "address": (
        "address_id bigint, line1 string, line2 string, city string, province_id bigint, "
        "postal_code string, country_code string, created_at timestamp_ntz"
    ),
    "sales_order": (
        "order_id bigint, customer_id bigint, channel_id bigint, store_id bigint, order_date timestamp_ntz, "
        "billing_address_id bigint, shipping_address_id bigint, status string, currency_code string, "
        "subtotal decimal(12,2), tax_amount decimal(12,2), shipping_fee decimal(12,2), total_amount decimal(12,2)"
    ),
    "sales_order_item": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
        "discount_amount decimal(12,2), line_total decimal(12,2)"
    ),
    "payment": (
        "payment_id bigint, order_id bigint, method string, status string, amount decimal(12,2), "
        "paid_at timestamp_ntz, transaction_ref string"
    ),
    "shipment": (
        "shipment_id bigint, order_id bigint, carrier string, tracking_number string, status string, "
        "shipped_at timestamp_ntz, delivered_at timestamp_ntz"
    ),
    "web_session": (
        "session_id bigint, customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "source string, device string"
    ),
    "nps_response": (
        "nps_id bigint, customer_id bigint, channel_id bigint, score smallint, comment string, "
        "responded_at timestamp_ntz"
    ),
    "order_event": "event_id bigint, order_id bigint, event_type string, occurred_at timestamp_ntz",
}

#: Only the order lifecycle reads the events; an extract may lack them.
OPTIONAL_TABLES = ("order_event",)
SOURCE_TABLES = tuple(name for name in SOURCE_DDL if name not in OPTIONAL_TABLES)


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])


def column_names(name: str) -> list[str]:
    """Column names in declared order, read from the DDL text (no session needed)."""
    return [part.strip().split()[0] for part in SOURCE_DDL[name].split(", ")]


def primary_key(name: str) -> str:
    return column_names(name)[0]
