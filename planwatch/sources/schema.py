"""Declared layouts of the stored result tables, and upgrading older tables to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEEN = [(f"{k}_seen_{p}", "date", f"{'First' if k == 'first' else 'Last'} day with data"
          + ("" if p == "total" else f" on {p.upper()}"))
         for k in ("first", "last") for p in ("total", "web", "android", "ios")]
_COUNTS = [("count_total", "bigint", "Events in the audit window, all platforms"),
           ("count_web", "bigint", "Events in the audit window on WEB"),
           ("count_android", "bigint", "Events in the audit window on ANDROID"),
           ("count_ios", "bigint", "Events in the audit window on IOS")]
_FLAGS = [("platform_web", "boolean", "Declared (or observed) on WEB"),
          ("platform_android", "boolean", "Declared (or observed) on ANDROID"),
          ("platform_ios", "boolean", "Declared (or observed) on IOS")]

# Current layout of each stored table: (column, type, comment).
RESULT_LAYOUTS: dict[str, list[tuple[str, str, str]]] = {
    "event_status": [("property_id", "bigint", "Analytics property"),
                     ("event_name", "string", "Event name as collected or planned"),
                     ("event_group", "string", "Plan group of the event"),
                     ("event_description", "string", "Plan description of the event"),
                     ("status", "string", "Documentation status"),
                     *_FLAGS, *_COUNTS, *_SEEN],
    "parameter_status": [("property_id", "bigint", "Analytics property"),
                         ("event_name", "string", "Event the parameter was sent or planned with"),
                         ("parameter_name", "string", "Parameter key"),
                         ("parameter_scope", "string", "EVENT, USER or ITEM"),
                         ("parameter_display_name", "string", "Dictionary display name"),
                         ("is_global", "boolean", "Listed on the global pseudo-event"),
                         ("status", "string", "Documentation status on this event"),
                         ("status_aggregated", "string", "Documentation status across events"),
                         *_FLAGS, *_COUNTS, *_SEEN],
    "event_first_seen": [("property_id", "bigint", "Analytics property"),
                         ("event_name", "string", "Event name"),
                         ("platform", "string", "Platform"),
                         ("first_seen_date", "date", "First day the event was seen on the platform")],
}


def conform_schema(df: DataFrame, layout: list[tuple[str, str, str]]) -> DataFrame:
    """Bring a stored table to ``layout``: missing columns added as NULL, others cast,
    retired columns dropped, column comments attached. Applying it twice changes nothing."""
    present = set(df.columns)
    cols = []
    for name, typ, comment in layout:
        c = F.col(name).cast(typ) if name in present else F.lit(None).cast(typ)
        cols.append(c.alias(name, metadata={"comment": comment}))
    return df.select(*cols)
