"""Column expressions over the nested key/value parameter arrays of the event log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planwatch.config import NOT_SET
from planwatch.functions.text import strip_ws


def text_is_valued(t: Column) -> Column:
    """True when text is not NULL and, trimmed, neither empty nor ``(not set)``."""
    return F.coalesce(~strip_ws(t).isin("", NOT_SET), F.lit(False))


def first_slot_text(value: Column, slots=("string_value", "int_value", "float_value")) -> Column:
    """The first non-NULL slot of a parameter value struct, as text.

    By default ``double_value`` is not read, as the export's own documentation
    check does not read it either.
    """
    return F.coalesce(*[value[s].cast("string") for s in slots])


def has_value(value: Column, slots=("string_value", "int_value", "float_value")) -> Column:
    """A parameter value counts as set: first slot non-NULL, not blank, not ``(not set)``.

    Zero counts as a value.
    """
    return text_is_valued(first_slot_text(value, slots))


def param_value(params, key: str, slot: str) -> Column:
    """One typed slot of the first entry named ``key`` in a key/value array; NULL when absent."""
    arr = F.col(params) if isinstance(params, str) else params
    return F.get(F.filter(arr, lambda p: p["key"] == F.lit(key)), 0)["value"][slot]


def session_id() -> Column:
    """The integer ``ga_session_id`` event parameter that identifies a session."""
    return param_value("event_params", "ga_session_id", "int_value")
