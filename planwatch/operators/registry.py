"""Plan checks and reconciliation with registered definitions and key events.

Registries are snapshots of what the analytics property has registered
(custom dimensions and metrics, key events), supplied as tables. Everything is
a join between plan rows and registry rows per property; nothing calls a
remote service. ``selected`` is the sheet's edit checkbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.functions.text import split_comma_list

# Naming rules of custom definitions and event names.
NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_]*$"
DISPLAY_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_ ]*$"
# Words with white space between them, as teams of different languages may set it for display names.
DISPLAY_NAME_LANGUAGES = {
    "english": r"\A[A-Za-z0-9_](?:[A-Za-z0-9_ \t\r\n]*[A-Za-z0-9_])?\z",
    "any_language": r"\A[A-Za-z0-9_\p{L}\p{M}](?:[A-Za-z0-9_\p{L}\p{M} \t\r\n]*[A-Za-z0-9_\p{L}\p{M}])?\z",
}
SNAKE_CASE_PATTERN = r"^[a-z0-9_]+$"
NAME_MAX, USER_NAME_MAX, DISPLAY_NAME_MAX, DESCRIPTION_MAX, EVENT_NAME_MAX = 40, 24, 82, 150, 40


def _rules(pairs: list[tuple[Column, str]]) -> Column:
    return F.explode(F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r))
                                               for c, r in pairs])))


def parameter_violations(plan_parameters: DataFrame, display_pattern: str = DISPLAY_NAME_PATTERN) -> DataFrame:
    """One row per dictionary row and broken registration rule; teams may set the pattern of display names."""
    name, disp, desc = F.col("parameter_name"), F.col("parameter_display_name"), F.col("parameter_description")
    limit = F.when(F.col("parameter_scope") == "USER", USER_NAME_MAX).otherwise(NAME_MAX)
    rules = [
        (name.isNull(), "name_missing"),
        (name.isNotNull() & ~name.rlike(NAME_PATTERN), "name_pattern"),
        (F.length(name) > limit, "name_length"),
        (disp.isNull(), "display_name_missing"),
        (disp.isNotNull() & ~disp.rlike(display_pattern), "display_name_pattern"),
        (F.length(disp) > DISPLAY_NAME_MAX, "display_name_length"),
        (F.length(desc) > DESCRIPTION_MAX, "description_length"),
    ]
    return plan_parameters.select("row_id", "property_id", "parameter_name", _rules(rules).alias("rule"))


def display_name_mismatches(plan_parameters: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """One row per dictionary row and named pattern that its display name doesn't match as a whole."""
    name = F.col("parameter_display_name")
    broken = F.array_compact(F.array(*[F.when(~name.rlike(pattern), F.lit(label)) for label, pattern in patterns.items()]))
    return plan_parameters.select("row_id", "property_id", F.explode(broken).alias("pattern"), "parameter_display_name")


def event_name_violations(plan_events: DataFrame, snake_case: bool = True) -> DataFrame:
    """One row per plan row and broken rule: length, duplicate name, snake_case."""
    name = F.col("event_name")
    dup = F.count(F.lit(1)).over(Window.partitionBy("property_id", "event_name"))
    rules = [
        (name.isNull() | (F.length(name) < 1) | (F.length(name) > EVENT_NAME_MAX), "name_length"),
        (name.isNotNull() & (F.col("_copies") > 1), "duplicate_name"),
    ]
    if snake_case:
        rules.append((name.isNotNull() & ~name.rlike(SNAKE_CASE_PATTERN), "not_snake_case"))
    return (plan_events.withColumn("_copies", dup)
            .select("row_id", "property_id", "event_name", _rules(rules).alias("rule")))


def _kind_of_type(c: Column) -> Column:
    return F.when(c == "Metric", F.lit("customMetric")).otherwise(F.lit("customDimension"))


def merge_definitions(plan_parameters: DataFrame, registry: DataFrame) -> DataFrame:
    """The dictionary with registered definitions merged in.

    A row matches a definition of its property with the same kind
    (``Dimension``/``Metric``), name and scope. Matched rows always take the
    registry resource name; selected ones also take display name,
    description, unit (as format) and the ads flag. Definitions no row
    matches are appended with ``origin='registry'`` and a NULL ``row_id``.
    """
    keys = ["property_id", "parameter_name", "parameter_scope", "_kind"]
    plan = plan_parameters.withColumn(
        "_kind", F.when(F.col("parameter_type") == "Dimension", F.lit("customDimension"))
        .when(F.col("parameter_type") == "Metric", F.lit("customMetric")))
    reg = registry.select("property_id", "parameter_name", "parameter_scope", F.col("kind").alias("_kind"),
                          F.col("resource_name").alias("_r_resource"), F.col("display_name").alias("_r_display"),
                          F.col("description").alias("_r_description"),
                          F.col("measurement_unit").alias("_r_unit"),
                          F.col("disallow_ads_personalization").alias("_r_ads"))
    j = plan.join(reg, keys, "left")
    matched = F.col("_r_resource").isNotNull()
    sel = matched & F.coalesce(F.col("selected"), F.lit(False))
    plan_rows = j.select(
        "property_id", "row_id", F.lit("plan").alias("origin"), "parameter_name", "parameter_scope",
        "parameter_type",
        F.when(sel, F.col("_r_display")).otherwise(F.col("parameter_display_name")).alias("parameter_display_name"),
        F.when(sel, F.col("_r_description")).otherwise(F.col("parameter_description")).alias("parameter_description"),
        F.when(sel, F.col("_r_unit")).otherwise(F.col("parameter_format")).alias("parameter_format"),
        F.when(sel, F.col("_r_ads")).otherwise(F.col("disallow_ads_personalization")).alias("disallow_ads_personalization"),
        F.when(matched, F.col("_r_resource")).otherwise(F.col("resource_name")).alias("resource_name"))
    extra = reg.join(plan.select(*keys).where(F.col("_kind").isNotNull()).distinct(), keys, "left_anti")
    reg_rows = extra.select(
        "property_id", F.lit(None).cast("bigint").alias("row_id"), F.lit("registry").alias("origin"),
        "parameter_name", "parameter_scope",
        F.when(F.col("_kind") == "customMetric", F.lit("Metric")).otherwise(F.lit("Dimension")).alias("parameter_type"),
        F.col("_r_display").alias("parameter_display_name"),
        F.col("_r_description").alias("parameter_description"), F.col("_r_unit").alias("parameter_format"),
        F.col("_r_ads").alias("disallow_ads_personalization"), F.col("_r_resource").alias("resource_name"))
    return plan_rows.unionByName(reg_rows)


def merge_key_events(plan_events: DataFrame, registry: DataFrame) -> DataFrame:
    """The event sheet with registered key events merged in.

    Matched rows take the registry resource name; selected ones also become
    key events with the registered counting method. Registered key events no
    row matches are appended with ``origin='registry'``.
    """
    keys = ["property_id", "event_name"]
    reg = registry.select(*keys, F.col("resource_name").alias("_r_resource"),
                          F.col("counting_method").alias("_r_method"))
    j = plan_events.join(reg, keys, "left")
    matched = F.col("_r_resource").isNotNull()
    sel = matched & F.coalesce(F.col("selected"), F.lit(False))
    plan_rows = j.select(
        "property_id", "row_id", F.lit("plan").alias("origin"), "event_name",
        F.when(sel, F.lit(True)).otherwise(F.col("key_event")).alias("key_event"),
        F.when(sel, F.col("_r_method")).otherwise(F.col("key_event_counting")).alias("key_event_counting"),
        F.when(matched, F.col("_r_resource")).otherwise(F.col("resource_name")).alias("resource_name"))
    extra = reg.join(plan_events.select(*keys).where(F.col("event_name").isNotNull()).distinct(),
                     keys, "left_anti")
    reg_rows = extra.select("property_id", F.lit(None).cast("bigint").alias("row_id"),
                            F.lit("registry").alias("origin"), "event_name", F.lit(True).alias("key_event"),
                            F.col("_r_method").alias("key_event_counting"),
                            F.col("_r_resource").alias("resource_name"))
    return plan_rows.unionByName(reg_rows)


def definition_changes(plan_parameters: DataFrame, registry: DataFrame) -> DataFrame:
    """Create, update and archive requests for the selected dictionary rows.

    Create and update skip rows that break a registration rule. A metric with
    format ``CURRENCY`` carries its restricted metric types on create; an
    update of a currency metric the registry already holds as currency changes
    only display name and description. Archive removes the row from the plan.
    """
    sel = plan_parameters.where(F.col("selected"))
    bad = parameter_violations(sel).select("row_id").distinct().withColumn("_bad", F.lit(True))
    rows = (sel.withColumn("kind", _kind_of_type(F.col("parameter_type")))
            .join(bad, "row_id", "left").withColumn("_bad", F.coalesce("_bad", F.lit(False))))
    reg = registry.select("property_id", "kind", "parameter_name", "parameter_scope",
                          F.col("resource_name").alias("_r_resource"), F.col("measurement_unit").alias("_r_unit"))
    j = rows.join(reg, ["property_id", "kind", "parameter_name", "parameter_scope"], "left")
    matched = F.col("_r_resource").isNotNull()
    metric = F.col("kind") == "customMetric"
    currency = metric & (F.col("parameter_format") == "CURRENCY")
    unit = F.when(metric, F.col("parameter_format"))
    restricted = F.when(currency, split_comma_list("restricted_metric_type"))
    only_text = currency & (F.col("_r_unit") == "CURRENCY")
    none_s = F.lit(None).cast("string")
    base = ["property_id", "row_id", "kind"]
    create = j.where(~matched & ~F.col("_bad")).select(
        F.lit("create").alias("action"), *base, none_s.alias("resource_name"), "parameter_name",
        "parameter_scope", F.col("parameter_display_name").alias("display_name"),
        F.col("parameter_description").alias("description"), unit.alias("measurement_unit"),
        restricted.alias("restricted_metric_type"))
    update = j.where(matched & ~F.col("_bad")).select(
        F.lit("update").alias("action"), *base, F.col("_r_resource").alias("resource_name"), "parameter_name",
        F.when(only_text, none_s).otherwise(F.col("parameter_scope")).alias("parameter_scope"),
        F.col("parameter_display_name").alias("display_name"),
        F.col("parameter_description").alias("description"),
        F.when(only_text, none_s).otherwise(unit).alias("measurement_unit"),
        F.when(only_text, F.lit(None).cast("array<string>")).otherwise(restricted).alias("restricted_metric_type"))
    archive = j.where(matched).select(
        F.lit("archive").alias("action"), *base, F.col("_r_resource").alias("resource_name"), "parameter_name",
        "parameter_scope", none_s.alias("display_name"), none_s.alias("description"),
        none_s.alias("measurement_unit"), F.lit(None).cast("array<string>").alias("restricted_metric_type"))
    return create.unionByName(update).unionByName(archive)


def key_event_changes(plan_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Create, update, unmark and delete requests for the selected plan events."""
    sel = plan_events.where(F.col("selected"))
    reg = registry.select("property_id", "event_name", F.col("resource_name").alias("_r_resource"),
                          F.col("counting_method").alias("_r_method"))
    j = sel.join(reg, ["property_id", "event_name"], "left")
    matched = F.col("_r_resource").isNotNull()
    is_key = F.coalesce(F.col("key_event"), F.lit(False))
    cols = lambda action, res, method: [F.lit(action).alias("action"), "property_id", "row_id", "event_name",
                                        res.alias("resource_name"), method.alias("counting_method")]
    none_s = F.lit(None).cast("string")
    create = j.where(~matched & is_key).select(
        *cols("create", none_s, F.coalesce(F.col("key_event_counting"), F.lit("ONCE_PER_EVENT"))))
    update = j.where(matched & is_key).select(
        *cols("update", F.col("_r_resource"), F.coalesce(F.col("key_event_counting"), F.col("_r_method"))))
    unmark = j.where(matched).select(*cols("unmark", F.col("_r_resource"), none_s))
    delete = j.where(matched).select(*cols("delete", F.col("_r_resource"), none_s))
    return create.unionByName(update).unionByName(unmark).unionByName(delete)


def refresh_plan(plan_events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Observed totals and platforms written onto plan rows, plus stubs for unplanned events.

    Platform flags change only on selected rows that were observed.
    """
    keys = ["property_id", "event_name"]
    inv = inventory.select(*keys, F.col("event_count").alias("observed_count"), "platforms")
    j = plan_events.join(inv, keys, "left")
    touch = F.coalesce(F.col("selected"), F.lit(False)) & F.col("observed_count").isNotNull()
    flag = lambda p, c: F.when(touch, F.array_contains("platforms", p)).otherwise(F.col(c)).alias(c)
    plan_rows = j.select("property_id", "row_id", "event_name", "observed_count",
                         flag("WEB", "platform_web"), flag("ANDROID", "platform_android"),
                         flag("IOS", "platform_ios"))
    stubs = inv.join(plan_events.select(*keys).where(F.col("event_name").isNotNull()).distinct(),
                     keys, "left_anti").select(
        "property_id", F.lit(None).cast("bigint").alias("row_id"), "event_name", "observed_count",
        F.array_contains("platforms", "WEB").alias("platform_web"),
        F.array_contains("platforms", "ANDROID").alias("platform_android"),
        F.array_contains("platforms", "IOS").alias("platform_ios"))
    return plan_rows.unionByName(stubs)


def lookup_records(plan_events: DataFrame) -> DataFrame:
    """One collection-time lookup record per property and event (first sheet row wins)."""
    w = Window.partitionBy("property_id", "event_name").orderBy("row_id")
    return (plan_events.where(F.col("event_name").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("property_id", "event_name", "event_group", "event_parameters", "item_parameters",
                    "user_parameters", "edited_at"))
