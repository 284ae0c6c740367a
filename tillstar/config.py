"""Business parameters of the warehouse.

Everything the build treats as a fixed rule of the retailer lives here, so a
different extract (another calendar span, tax rate or tariff table) needs a new
``WarehouseConfig`` rather than code changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class WarehouseConfig:
    # Reporting calendar, both ends inclusive.
    calendar_start: dt.date = dt.date(2024, 1, 1)
    calendar_end: dt.date = dt.date(2025, 10, 31)
    # Extraction window of the sources.
    period_start: dt.datetime = dt.datetime(2024, 1, 1, 0, 0, 0)
    cutoff: dt.datetime = dt.datetime(2025, 9, 30, 23, 59, 59)

    tax_rate: str = "0.21"
    free_shipping_threshold: int = 45000
    # Shipping tariff by destination province_id.
    tariffs: tuple = ((1, 1200), (2, 1500), (3, 1500), (4, 1800), (5, 1800), (6, 2400))
    # Days when the online shop waives the shipping fee (inclusive ranges).
    free_shipping_ranges: tuple = (
        (dt.date(2024, 5, 13), dt.date(2024, 5, 15)),
        (dt.date(2024, 11, 4), dt.date(2024, 11, 6)),
        (dt.date(2025, 5, 12), dt.date(2025, 5, 14)),
    )
    # Fixed holidays as (month, day), every year.
    holidays: tuple = ((1, 1), (5, 1), (12, 25))
    # Store opening hours: Monday to Saturday, hour 10 to 20 inclusive.
    store_open_hour: int = 10
    store_close_hour: int = 20

    # Order statuses that count as a sale.
    sale_statuses: tuple = ("PAID", "FULFILLED")
    # Late delivery: order-to-door days above this value.
    late_days: float = 7.0
    # Growth comparison: same months of two years.
    growth_base_year: int = 2024
    growth_current_year: int = 2025
    growth_last_month: int = 9
    # Inactive customers must not have ordered in this many days before the cut-off.
    inactivity_days: int = 90
    # Store payments must complete within this many seconds.
    store_payment_seconds: int = 300
    # Business days from dispatch to the promised delivery.
    dispatch_business_days: int = 3

    # Province code to map code (exact match; anything else maps to NULL).
    iso_codes: tuple = (("TAL", "XA-T"), ("LLV", "XA-L"), ("CSE", "XA-C"), ("MAR", "XA-M"), ("BÑA", "XA-N"))
    country_name: str = "Argentina"

    extra: dict = field(default_factory=dict)

    def tariff_map(self) -> dict:
        return dict(self.tariffs)


DEFAULT_CONFIG = WarehouseConfig()

# Literal dimensions: (key, code, label[, flag]).
CHANNELS = ((1, 1, "ONLINE", "Online shop"), (2, 2, "OFFLINE", "Physical stores"))
ORDER_STATUSES = (
    (1, "CREATED", "Created", False),
    (2, "PAID", "Paid", True),
    (3, "FULFILLED", "Fulfilled", True),
    (4, "CANCELLED", "Cancelled", False),
    (5, "REFUNDED", "Refunded", False),
)
PAYMENT_METHODS = ((1, "CASH", "Cash"), (2, "CARD", "Card"), (3, "TRANSFER", "Bank transfer"), (4, "GATEWAY", "Payment gateway"))
TRAFFIC_SOURCES = (
    (1, "ads", "Paid ads", True),
    (2, "direct", "Direct", False),
    (3, "referral", "Referral", False),
    (4, "organic", "Organic search", False),
    (-1, "unknown", "Unknown", False),
)
DEVICES = ((1, "desktop", "Desktop"), (2, "mobile", "Mobile"), (3, "tablet", "Tablet"), (-1, "unknown", "Unknown"))

# English month and weekday names (Monday first), used by the calendar.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

ALL = "all"
UNKNOWN_PROVINCE = "Unknown"
ONLINE_STORE_LABEL = "Online shop"
ANONYMOUS_NAME = "Anonymous"
UNKNOWN_STATUS = "Unknown"
