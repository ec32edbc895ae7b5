"""Exclusion lists from the per-property audit settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.config import SCOPES
from planwatch.functions.text import split_comma_list, strip_ws


def event_exclusions(settings: DataFrame) -> DataFrame:
    """``(property_id, applies_to, event_name)`` of events left out of audits or of detection.

    ``audit`` rows hold ``events_exclusion``; ``anomaly`` rows hold it together
    with ``events_anomaly_exclusion``. Entries are trimmed; blanks dropped.
    """
    audit = settings.select("property_id", F.lit("audit").alias("applies_to"),
                            F.explode(split_comma_list("events_exclusion")).alias("event_name"))
    anomaly = settings.select(
        "property_id", F.lit("anomaly").alias("applies_to"),
        F.explode(F.concat(split_comma_list("events_exclusion"),
                           split_comma_list("events_anomaly_exclusion"))).alias("event_name"))
    return audit.unionByName(anomaly).distinct()


def audit_excluded_events(settings: DataFrame) -> DataFrame:
    """``(property_id, event_name)`` left out of the event and parameter audits."""
    return (event_exclusions(settings).where(F.col("applies_to") == "audit")
            .select("property_id", "event_name"))


def anomaly_excluded_events(settings: DataFrame) -> DataFrame:
    """``(property_id, event_name)`` left out of anomaly detection."""
    return (event_exclusions(settings).where(F.col("applies_to") == "anomaly")
            .select("property_id", "event_name"))


def parameter_exclusions(settings: DataFrame) -> DataFrame:
    """``(property_id, parameter_name, parameter_scope)`` whose keys the parameter audit ignores.

    An entry ``name`` excludes the name in all three scopes, ``name|scope`` in
    that scope only (any case); an unknown scope excludes nothing.
    """
    entries = settings.select("property_id",
                              F.explode(split_comma_list("parameters_exclusion")).alias("entry"))
    parts = F.split(F.col("entry"), r"\|")
    name = strip_ws(F.get(parts, 0))
    scope = F.upper(strip_ws(F.coalesce(F.get(parts, 1), F.lit(""))))
    all_scopes = F.array(*[F.lit(s) for s in SCOPES])
    scopes = (F.when(scope == "", all_scopes)
              .when(scope.isin(*SCOPES), F.array(scope))
              .otherwise(F.array().cast("array<string>")))
    return (entries.select("property_id", name.alias("parameter_name"),
                           F.explode(scopes).alias("parameter_scope"))
            .where(F.col("parameter_name") != "").distinct())
