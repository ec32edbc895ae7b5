"""Builders for small event-log and plan rows used by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

KV = ("array<struct<key:string,value:struct<string_value:string,int_value:bigint,"
      "float_value:double,double_value:double>>>")
ITEM = ("struct<item_id:string,item_name:string,item_brand:string,item_variant:string,"
        "item_category:string,item_category2:string,item_category3:string,item_category4:string,"
        "item_category5:string,price:double,quantity:bigint,coupon:string,affiliation:string,"
        "location_id:string,item_list_id:string,item_list_name:string,item_list_index:string,"
        "promotion_id:string,promotion_name:string,creative_name:string,creative_slot:string,"
        f"item_params:{KV}>")
LOG_SCHEMA = (f"property_id bigint, event_date string, event_timestamp timestamp, event_name string, "
              f"event_params {KV}, user_pseudo_id string, user_properties {KV}, platform string, "
              f"stream_id string, items array<{ITEM}>")
ITEM_FIELDS = ["item_id", "item_name", "item_brand", "item_variant", "item_category", "item_category2",
               "item_category3", "item_category4", "item_category5", "price", "quantity", "coupon",
               "affiliation", "location_id", "item_list_id", "item_list_name", "item_list_index",
               "promotion_id", "promotion_name", "creative_name", "creative_slot"]


def kv(key, s=None, i=None, f=None, d=None):
    return (key, (s, i, f, d))


def item(params=None, **fields):
    return tuple(fields.get(f) for f in ITEM_FIELDS) + (params,)


def event(day: str, name, platform="WEB", params=None, user=None, items=None, device="d1", prop=1):
    ts = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(hours=12)
    return (prop, day, ts, name, params if params is not None else [], device, user, platform, "s1", items)


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def found(df, *columns):
    """The rows of ``df`` in a fixed order, as plain tuples of the given columns."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda row: [(v is not None, v) for v in row])
