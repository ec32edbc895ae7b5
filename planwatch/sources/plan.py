"""Loading the tracking-plan sheets (event sheet and parameter dictionary) into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.functions.text import clean_text, parse_flag, parse_list

EVENT_TEXT = ("event_group", "event_name", "event_method", "event_type", "key_event_counting",
              "event_description", "event_comment", "resource_name", "tag_comment")
EVENT_FLAGS = ("key_event", "platform_web", "platform_ios", "platform_android")
EVENT_LISTS = ("event_parameters", "item_parameters", "user_parameters", "image_urls")

PARAM_TEXT = ("parameter_group", "parameter_display_name", "parameter_name", "parameter_type",
              "parameter_format", "restricted_metric_type", "example_value",
              "parameter_description", "resource_name", "tag_comment")
PARAM_FLAGS = ("disallow_ads_personalization", "platform_web", "platform_ios", "platform_android")


def _load_time(loaded_at) -> Column:
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at).cast("timestamp_ntz")


def normalize_scope(c) -> Column:
    """Scope text trimmed and upper-cased; ``ITEMS`` becomes ``ITEM``; blank is NULL."""
    u = F.upper(clean_text(c))
    return F.when(u == "ITEMS", F.lit("ITEM")).otherwise(u)


def parse_plan_events(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Typed event-sheet rows: trimmed text (blank as NULL), boolean flags, parsed lists.

    ``loaded_at`` stamps one load time on every row (default: the query's
    start time, the same for all rows).
    """
    return raw.select(
        "row_id", "property_id", "selected",
        clean_text("event_group").alias("event_group"),
        clean_text("event_name").alias("event_name"),
        clean_text("event_method").alias("event_method"),
        clean_text("event_type").alias("event_type"),
        parse_flag("key_event").alias("key_event"),
        clean_text("key_event_counting").alias("key_event_counting"),
        clean_text("event_description").alias("event_description"),
        parse_list("event_parameters").alias("event_parameters"),
        parse_list("item_parameters").alias("item_parameters"),
        parse_list("user_parameters").alias("user_parameters"),
        clean_text("event_comment").alias("event_comment"),
        parse_list("image_urls").alias("image_urls"),
        F.col("edited_at").cast("timestamp_ntz").alias("edited_at"),
        parse_flag("platform_web").alias("platform_web"),
        parse_flag("platform_ios").alias("platform_ios"),
        parse_flag("platform_android").alias("platform_android"),
        clean_text("resource_name").alias("resource_name"),
        clean_text("tag_comment").alias("tag_comment"),
        _load_time(loaded_at).alias("loaded_at"),
    )


# Columns of the event sheet as they stand in exported text files, with the types of those that aren't text.
EVENT_SHEET = {"row_id": "bigint", "property_id": "bigint", "selected": "boolean", "edited_at": "timestamp_ntz",
               **dict.fromkeys((*EVENT_TEXT, *EVENT_FLAGS, *EVENT_LISTS), "string")}


def _unescape(cell: Column) -> Column:
    """Undo ``\\\\``, ``\\n``, ``\\r`` and ``\\t``, which JSON text writes alike; other text stays as it is."""
    quoted = F.concat(F.lit('["'), F.replace(cell, F.lit('"'), F.lit('\\"')), F.lit('"]'))
    plain = F.get(F.from_json(quoted, "array<string>", {"allowUnquotedControlChars": "true"}), F.lit(0))
    return F.when(cell.contains("\\"), F.coalesce(plain, cell)).otherwise(cell)


def read_event_sheets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Raw event-sheet rows of all comma-separated files in ``folder``, and the lines that are no row.

    Every file has a line with the column names, in an order of its own. Each sheet row is one line:
    text stands in quotes, with quotes doubled and backslashes and line breaks escaped. Lines with
    another number of cells come back with their file's name.
    """
    cells = ", ".join(f"c{i} string" for i in range(len(EVENT_SHEET)))
    lines = spark.read.text(folder, recursiveFileLookup=True).select("value", F.col("_metadata.file_path").alias("file"))
    read = lines.where("value != ''").withColumn("row", F.from_csv("value", f"{cells}, broken string", {
        "escape": '"', "columnNameOfCorruptRecord": "broken", "maxCharsPerColumn": "-1"}))
    good = read.where("row.broken IS NULL").select("file", F.array(*[f"row.c{i}" for i in range(len(EVENT_SHEET))]).alias("cells"))
    names = F.array_sort(F.lit(sorted(EVENT_SHEET)))
    is_header = F.coalesce(F.array_sort("cells") == names, F.lit(False))
    headers = good.where(is_header).select("file", F.col("cells").alias("names")).distinct()
    by_name = good.where(~is_header).join(headers, "file").select(F.map_from_arrays("names", "cells").alias("cell"))
    rows = by_name.select(*[_unescape(F.col("cell")[name]).try_cast(kind).alias(name) for name, kind in EVENT_SHEET.items()])
    return rows, read.where("row.broken IS NOT NULL").select("file", F.col("value").alias("line"))


# Columns of the dictionary and of the annotation sheet, with their types.
PARAMETER_SHEET = {"row_id": "bigint", "property_id": "bigint", "selected": "boolean", "parameter_scope": "string",
                   **dict.fromkeys((*PARAM_TEXT, *PARAM_FLAGS), "string")}
ANNOTATION_SHEET = {"property_id": "bigint", "annotation_id": "string", "start_date": "date", "end_date": "date", "added_by": "string",
                    "category": "string", "color": "string", "description": "string", "origin": "string"}


def read_sheets(spark: SparkSession, folder: str, columns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows of all comma-separated files in ``folder`` whose quoted cells may hold line breaks, and the broken records.

    Every file starts with the column names, in an order of its own. Quotes within a cell are doubled; line
    breaks and backslashes stand as they are; an empty cell is null. Records with another number of cells come back with their file's
    name and the cells found. A file is read by one task, so large sheets should come in several files.
    """
    cells = [f"c{i}" for i in range(len(columns))]
    records = (spark.read.schema(", ".join(f"{c} string" for c in cells) + ", broken string")
               .csv(folder, multiLine=True, lineSep="\n", escape='"', columnNameOfCorruptRecord="broken", maxCharsPerColumn=-1,
                    recursiveFileLookup=True).select(F.array(*cells).alias("cells"), "broken", F.col("_metadata.file_path").alias("file")))
    good, broken = records.where("broken IS NULL"), records.where("broken IS NOT NULL")
    is_header = F.coalesce(F.array_sort("cells") == F.array_sort(F.lit(sorted(columns))), F.lit(False))
    headers = good.where(is_header).select("file", F.col("cells").alias("names")).distinct()
    by_name = good.where(~is_header).join(headers, "file").select(F.map_from_arrays("names", "cells").alias("cell"))
    return by_name.select(*[F.col("cell")[name].try_cast(kind).alias(name) for name, kind in columns.items()]), \
        broken.select("file", F.col("broken").alias("record"), F.array_compact("cells").alias("cells"))


def parse_plan_parameters(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Typed dictionary rows with the scope normalised to ``EVENT``, ``USER`` or ``ITEM``."""
    return raw.select(
        "row_id", "property_id", "selected",
        clean_text("parameter_group").alias("parameter_group"),
        clean_text("parameter_display_name").alias("parameter_display_name"),
        clean_text("parameter_name").alias("parameter_name"),
        normalize_scope("parameter_scope").alias("parameter_scope"),
        clean_text("parameter_type").alias("parameter_type"),
        clean_text("parameter_format").alias("parameter_format"),
        clean_text("restricted_metric_type").alias("restricted_metric_type"),
        parse_flag("disallow_ads_personalization").alias("disallow_ads_personalization"),
        clean_text("example_value").alias("example_value"),
        clean_text("parameter_description").alias("parameter_description"),
        clean_text("resource_name").alias("resource_name"),
        clean_text("tag_comment").alias("tag_comment"),
        parse_flag("platform_web").alias("platform_web"),
        parse_flag("platform_ios").alias("platform_ios"),
        parse_flag("platform_android").alias("platform_android"),
        _load_time(loaded_at).alias("loaded_at"),
    )


def any_platform(prefix: str = "") -> Column:
    """At least one platform flag is true (NULL flags count as false)."""
    return (F.coalesce(F.col(prefix + "platform_web"), F.lit(False))
            | F.coalesce(F.col(prefix + "platform_ios"), F.lit(False))
            | F.coalesce(F.col(prefix + "platform_android"), F.lit(False)))
