"""Operators over the tracking plan itself: edges, dangling references, publishing, checks.

A plan is small next to the log (one sheet per property), but every operator
is keyed by ``property_id`` so one job audits any number of plans, and all of
them are joins and aggregations rather than per-row loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.config import GLOBAL_EVENT
from planwatch.sources.plan import any_platform

# Which list of the event sheet holds which parameter scope.
LIST_SCOPES = (("event_parameters", "EVENT"), ("item_parameters", "ITEM"), ("user_parameters", "USER"))


def list_entries(plan_events: DataFrame) -> DataFrame:
    """One row per list entry: ``row_id, property_id, event_name, parameter_scope, pos, parameter_name``."""
    lists = F.array(*[F.struct(F.lit(s).alias("scope"), F.col(c).alias("names")) for c, s in LIST_SCOPES])
    return (plan_events.select("row_id", "property_id", "event_name", F.explode(lists).alias("l"))
            .select("row_id", "property_id", "event_name", F.col("l.scope").alias("parameter_scope"),
                    F.posexplode(F.col("l.names")).alias("pos", "parameter_name")))


def edges(plan_events: DataFrame) -> DataFrame:
    """Distinct ``(property_id, event_name, parameter_name, parameter_scope)`` listed by plan rows."""
    return (list_entries(plan_events)
            .select("property_id", "event_name", "parameter_name", "parameter_scope").distinct())


def first_per_key(df: DataFrame, keys: list[str], order: str = "row_id") -> DataFrame:
    """The row with the smallest ``order`` value per key (sheet order: the first copy wins)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dictionary_keys(plan_parameters: DataFrame) -> DataFrame:
    return plan_parameters.select("property_id", "parameter_name", "parameter_scope").distinct()


def dangling_references(plan_events: DataFrame, plan_parameters: DataFrame) -> DataFrame:
    """Listed ``(event, name, scope)`` that no dictionary row of the property defines (exact names)."""
    return (list_entries(plan_events)
            .join(dictionary_keys(plan_parameters),
                  ["property_id", "parameter_name", "parameter_scope"], "left_anti")
            .select("property_id", "event_name", "parameter_name", "parameter_scope").distinct())


def prune_references(plan_events: DataFrame, plan_parameters: DataFrame) -> DataFrame:
    """Remove list entries the property's dictionary does not define; other entries keep their order.

    Entries are exploded with their position, semi-joined to the dictionary,
    and regrouped per sheet row (a group is one row's lists).
    """
    kept = list_entries(plan_events).join(dictionary_keys(plan_parameters),
                                          ["property_id", "parameter_name", "parameter_scope"],
                                          "left_semi")
    regrouped = kept.groupBy("row_id").agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("parameter_scope") == s,
                                                       F.struct("pos", "parameter_name")))),
                    lambda x: x["parameter_name"]).alias("_" + c)
        for c, s in LIST_SCOPES])
    out = plan_events.join(regrouped, "row_id", "left")
    empty = F.array().cast("array<string>")
    for c, _ in LIST_SCOPES:
        out = out.withColumn(c, F.coalesce(F.col("_" + c), empty)).drop("_" + c)
    return out.select(*plan_events.columns)


def complete_events(plan_events: DataFrame) -> DataFrame:
    """Rows with a group, name, description and at least one true platform flag."""
    return plan_events.where(F.col("event_group").isNotNull() & F.col("event_name").isNotNull()
                             & F.col("event_description").isNotNull() & any_platform())


def publish_plan(plan_events: DataFrame, plan_parameters: DataFrame) -> DataFrame:
    """Prune dangling references, then keep complete rows (the pseudo-event must pass too)."""
    return complete_events(prune_references(plan_events, plan_parameters))


def published_events(published: DataFrame, include_global: bool = False) -> DataFrame:
    """The first published row per property and event name (optionally with the pseudo-event)."""
    out = first_per_key(published, ["property_id", "event_name"])
    if not include_global:
        out = out.where(F.col("event_name") != GLOBAL_EVENT)
    return out


def plan_edges(published: DataFrame) -> DataFrame:
    """Edges of the first published row per event name, pseudo-event included."""
    return edges(published_events(published, include_global=True))


def global_edges(edges_df: DataFrame) -> DataFrame:
    """``(property_id, parameter_name, parameter_scope)`` listed on the pseudo-event."""
    return (edges_df.where(F.col("event_name") == GLOBAL_EVENT)
            .select("property_id", "parameter_name", "parameter_scope").distinct())


def expand_globals(edges_df: DataFrame, events: DataFrame) -> DataFrame:
    """Attach every global parameter to each given ``(property_id, event_name)``.

    Result: the edges of other events plus the attached globals, without the
    pseudo-event's own edges, distinct, with ``is_global`` true for any global
    ``(name, scope)`` even when the event also lists it. The attach is an
    equi-join on ``property_id`` whose output is exactly the expected pairs.
    """
    globs = global_edges(edges_df)
    attached = (events.select("property_id", "event_name").distinct()
                .join(globs, "property_id", "inner"))
    own = edges_df.select("property_id", "event_name", "parameter_name", "parameter_scope")
    allp = own.unionByName(attached).where(F.col("event_name") != GLOBAL_EVENT).distinct()
    flag = globs.withColumn("is_global", F.lit(True))
    return (allp.join(flag, ["property_id", "parameter_name", "parameter_scope"], "left")
            .select("property_id", "event_name", "parameter_name", "parameter_scope",
                    F.coalesce("is_global", F.lit(False)).alias("is_global")))


def publishable_parameters(plan_parameters: DataFrame, listed_edges: DataFrame) -> DataFrame:
    """Dictionary rows listed by some event, first copy per name and scope, then complete.

    Completeness is tested after choosing the first copy, so an incomplete first
    copy publishes neither copy.
    """
    listed = plan_parameters.join(
        listed_edges.select("property_id", "parameter_name", "parameter_scope").distinct(),
        ["property_id", "parameter_name", "parameter_scope"], "left_semi")
    first = first_per_key(listed, ["property_id", "parameter_name", "parameter_scope"])
    return first.where(F.col("parameter_group").isNotNull()
                       & F.col("parameter_display_name").isNotNull()
                       & F.col("parameter_description").isNotNull() & any_platform())


def unused_parameters(plan_parameters: DataFrame, listed_edges: DataFrame) -> DataFrame:
    """Dictionary rows whose ``(name, scope)`` no event of the property lists."""
    return (plan_parameters.join(
        listed_edges.select("property_id", "parameter_name", "parameter_scope").distinct(),
        ["property_id", "parameter_name", "parameter_scope"], "left_anti")
        .select("row_id", "property_id", "parameter_name", "parameter_scope"))


def nest_edges(edges_df: DataFrame) -> DataFrame:
    """Rebuild each event's three lists from edges: distinct names sorted by code point."""
    return edges_df.groupBy("property_id", "event_name").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("parameter_scope") == s, F.col("parameter_name"))))
        .alias(c) for c, s in LIST_SCOPES])


def plan_matrix(plan_events: DataFrame, plan_parameters: DataFrame) -> DataFrame:
    """Event-by-parameter documentation from the plan alone.

    Planned events (first row per name, no completeness requirement) get their
    own edges plus every pseudo-event edge; each pair takes the first dictionary
    row of its name and scope, pairs without one are dropped. ``is_global`` is
    true only for a pseudo-event pair the event does not list itself.
    """
    named = first_per_key(plan_events.where(F.col("event_name").isNotNull()),
                          ["property_id", "event_name"])
    e = edges(named)
    own = e.where(F.col("event_name") != GLOBAL_EVENT).withColumn("_own", F.lit(True))
    globs = global_edges(e)
    events = named.where(F.col("event_name") != GLOBAL_EVENT).select("property_id", "event_name")
    attached = events.join(globs, "property_id").withColumn("_own", F.lit(False))
    pairs = own.unionByName(attached).groupBy(
        "property_id", "event_name", "parameter_name", "parameter_scope").agg(
        F.bool_or("_own").alias("_own"))
    dictionary = first_per_key(plan_parameters, ["property_id", "parameter_name", "parameter_scope"])
    return (pairs.join(dictionary.select("property_id", "parameter_name", "parameter_scope",
                                         "parameter_display_name", "parameter_description"),
                       ["property_id", "parameter_name", "parameter_scope"], "inner")
            .select("property_id", "event_name", "parameter_name", "parameter_scope",
                    (~F.col("_own")).alias("is_global"), "parameter_display_name",
                    "parameter_description"))


def event_images(plan_events: DataFrame, share_host: str) -> DataFrame:
    """One row per event and image URL; share links ``<host>/file/d/ID/view...`` become ``<host>/uc?id=ID``.

    Share links without ``/view`` and other URLs pass through; distinct on
    property, event and URL.
    """
    prefix = share_host.rstrip("/") + "/file/d/"
    url = F.col("image_url")
    rest = F.substring_index(F.expr("substr(image_url, {})".format(len(prefix) + 1)), "/view", 1)
    rewritten = F.when(url.startswith(prefix) & url.contains("/view"),
                       F.concat(F.lit(share_host.rstrip("/") + "/uc?id="), rest)).otherwise(url)
    return (plan_events.where(F.col("event_name").isNotNull())
            .select("property_id", "event_name", F.explode("image_urls").alias("image_url"))
            .select("property_id", "event_name", rewritten.alias("image_url")).distinct())
