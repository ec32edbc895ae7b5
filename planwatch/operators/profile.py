"""What the collected data itself tells about the plan: kinds of values, misspelled names, corrected days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.config import NOT_DOCUMENTED, NOT_SET
from planwatch.operators.counts import filter_events

_ENTRY = "array<struct<scope:string,key:string,text:string,is_number:boolean>>"


def _entries(params: Column, scope: str) -> Column:
    def entry(p: Column) -> Column:
        v = p["value"]
        number = v["int_value"].isNotNull() | v["float_value"].isNotNull() | v["double_value"].isNotNull()
        return F.struct(F.lit(scope).alias("scope"), p["key"].alias("key"), v["string_value"].alias("text"),
                        F.coalesce(number, F.lit(False)).alias("is_number"))
    return F.coalesce(F.transform(F.filter(params, lambda p: p["key"].isNotNull()), entry), F.array().cast(_ENTRY))


def parameter_values(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per parameter: how many entries hold a number, a text or nothing, beside its documented type.

    Text that is blank or ``(not set)`` counts as missing. ``number_texts`` are texts that spell a
    number; other texts of a parameter documented as a metric are ``wrong_entries``. Entries are first
    counted per text, which also gives the exact number of different texts and spreads a parameter that
    most rows carry over many tasks.
    """
    items = F.flatten(F.transform("items", lambda item: F.coalesce(item["item_params"], F.array().cast(
        log.schema["event_params"].dataType))))
    rows = log.select("property_id", F.inline(F.concat(
        _entries(F.col("event_params"), "EVENT"), _entries(F.col("user_properties"), "USER"), _entries(items, "ITEM"))))
    trimmed = F.btrim("text", F.lit(" \t\n\r"))
    is_text = ~F.col("is_number") & F.coalesce(~trimmed.isin("", NOT_SET), F.lit(False))
    keys = ["property_id", F.col("key").alias("parameter_name"), F.col("scope").alias("parameter_scope")]
    per_text = (rows.select(*keys, "is_number", F.when(is_text, F.col("text")).alias("text"))
                .groupBy("property_id", "parameter_name", "parameter_scope", "is_number", "text")
                .agg(F.count(F.lit(1)).alias("n")))
    spells_number = F.btrim("text", F.lit(" \t\n\r")).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    counts = per_text.groupBy("property_id", "parameter_name", "parameter_scope").agg(
        F.sum("n").alias("entries"), total(F.col("is_number")).alias("numeric_entries"),
        total(F.col("text").isNotNull()).alias("text_entries"),
        total(~F.col("is_number") & F.col("text").isNull()).alias("missing_entries"),
        total(spells_number).alias("number_texts"), F.count("text").alias("distinct_texts"))
    declared = dictionary.select("property_id", "parameter_name", "parameter_scope",
                                 F.col("parameter_type").alias("declared_type"))
    wrong = F.when(F.col("declared_type") == "Metric", F.col("text_entries") - F.col("number_texts")).otherwise(0)
    return counts.join(declared, ["property_id", "parameter_name", "parameter_scope"], "left").select(
        "property_id", "parameter_name", "parameter_scope", "declared_type", "entries", "numeric_entries", "text_entries",
        "missing_entries", "number_texts", "distinct_texts", wrong.cast("bigint").alias("wrong_entries"))


def misspelled_events(status: DataFrame) -> DataFrame:
    """Undocumented events that differ from a documented one only in letter case, spaces, ``-`` or ``_``."""
    plain = F.regexp_replace(F.lower("event_name"), r"[ \t\n\r_-]", "")
    names = status.withColumn("_plain", plain).where(F.col("_plain") != "")
    unplanned = F.col("status") == NOT_DOCUMENTED
    planned = names.where(~unplanned).select("property_id", "_plain", F.col("event_name").alias("planned_name"),
                                             F.col("count_total").alias("planned_count"))
    return names.where(unplanned).join(planned, ["property_id", "_plain"]).select(
        "property_id", "event_name", "planned_name", F.col("count_total").alias("event_count"), "planned_count",
        F.col("last_seen_total").alias("last_seen"))


def platform_counts(log: DataFrame, excluded: DataFrame) -> DataFrame:
    """Rows per property, day, event and platform, without events that the audits leave out."""
    return (filter_events(log, excluded).groupBy("property_id", "event_date", "event_name", "platform")
            .agg(F.count(F.lit(1)).alias("event_count")))


def count_corrections(provisional: DataFrame, final: DataFrame, excluded: DataFrame) -> DataFrame:
    """The counts of both feeds for every event, on the days of a property that both feeds hold."""
    day = ["property_id", "event_date"]
    keys = [*day, "event_name", "platform"]
    both = provisional.select(*day).distinct().join(final.select(*day).distinct(), day)
    before = platform_counts(provisional, excluded).withColumnRenamed("event_count", "provisional_count")
    after = platform_counts(final, excluded).withColumnRenamed("event_count", "final_count")
    return (before.join(after, keys, "full").join(both, day, "left_semi").na.fill(0, ["provisional_count", "final_count"])
            .select(*keys, "provisional_count", "final_count",
                    (F.col("final_count") - F.col("provisional_count")).alias("difference")))
