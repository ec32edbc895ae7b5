"""Settings of an audit run and the fixed vocabularies of the analytics export.

Every knob of the daily audit is a field of :class:`AuditConfig`, so a job never
reads a clock or a global: ``as_of`` (the day treated as "today") and the
look-backs are explicit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Platforms the export writes, in the order result columns use them.
PLATFORMS = ("WEB", "ANDROID", "IOS")

# Parameter scopes of the tracking plan.
SCOPES = ("EVENT", "USER", "ITEM")

# The three documentation statuses of an audit row.
DOCUMENTED_AND_DATA = "Documented and Data"
DOCUMENTED_NO_DATA = "Documented no Data"
NOT_DOCUMENTED = "Not Documented"

# Name of the pseudo-event whose parameter lists apply to every event.
GLOBAL_EVENT = "ga4_config"

# Recommended e-commerce events whose standard item fields are audited.
COMMERCE_EVENTS = (
    "add_payment_info", "add_shipping_info", "add_to_cart", "add_to_wishlist",
    "begin_checkout", "purchase", "refund", "remove_from_cart", "select_item",
    "select_promotion", "view_cart", "view_item", "view_item_list", "view_promotion",
)

# The 21 standard fields of an item in the export, in schema order.
ITEM_FIELDS = (
    "item_id", "item_name", "item_brand", "item_variant", "item_category",
    "item_category2", "item_category3", "item_category4", "item_category5",
    "price", "quantity", "coupon", "affiliation", "location_id", "item_list_id",
    "item_list_name", "item_list_index", "promotion_id", "promotion_name",
    "creative_name", "creative_slot",
)

# Value marking an unset parameter in the export.
NOT_SET = "(not set)"


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of one daily audit run.

    ``as_of`` is "today" (its data is partial). A first run (no stored snapshot)
    looks back ``extended_days``, a later one ``short_days``; the window is
    ``[as_of - n, as_of]``, i.e. ``n + 1`` days.
    """

    as_of: dt.date
    short_days: int = 1
    extended_days: int = 28
    count_retention_days: int = 365
    anomaly_retention_days: int = 365
    # anomaly detection
    detection_days: int = 1
    new_name_days: int = 1
    min_days: int = 28
    horizon_days: int = 90
    model: str = "standard"  # or "dayofweek"
    min_expected: float = 10.0
    k: float = 3.0
    event_stability: float = 0.1
    parameter_stability: float = 0.1
    clamp_low: float = 0.5
    clamp_high: float = 3.0
    min_change: float = 0.10
    consistency_tolerance: float = 0.01
    commerce_events: tuple[str, ...] = field(default=COMMERCE_EVENTS)
    item_fields: tuple[str, ...] = field(default=ITEM_FIELDS)

    def window_start(self, first_run: bool) -> dt.date:
        n = self.extended_days if first_run else self.short_days
        return self.as_of - dt.timedelta(days=n)

    @property
    def rolling_rows(self) -> int:
        """Rows in the trailing baseline frame (W)."""
        if self.model == "dayofweek":
            return int(round(self.horizon_days / 7))
        return self.horizon_days

    def with_as_of(self, as_of: dt.date) -> "AuditConfig":
        return replace(self, as_of=as_of)
