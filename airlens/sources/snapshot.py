"""Load a plain-text table export (``COPY ... FROM stdin`` sections) into typed rows.

The export is one text line per row of ``snapshot_lines(line_no, line)``. A
header ``COPY public.<table> (<columns>) FROM stdin;`` opens a section and a
line ``\\.`` closes it; the lines between are tab-separated rows with ``\\N``
for NULL. Lines are matched to their section by a fill-down over line
numbers, then each data line is split and every field is converted with
``try_cast``, so a line either fits its table's types or is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators.ordering import fill_down
from airlens.schemas import RAW_AIR_QUALITY, RAW_WEATHER

NULL_TOKEN = "\\N"
TERMINATOR = "\\."
HEADER_PATTERN = r"^COPY\s+(?:[A-Za-z_][A-Za-z0-9_]*\.)?([A-Za-z_][A-Za-z0-9_]*)\s*\((.*)\)\s+FROM\s+stdin;\s*$"

# Spark also reads a bare year or month as a time; an export always writes the whole date.
WHOLE_DATE = r"^\s*[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"

SNAPSHOT_TABLES = {"raw_air_quality": RAW_AIR_QUALITY, "raw_weather": RAW_WEATHER}
OUTCOME_COLUMNS = ["line_no", "table_name", "loaded", "id", "city"]


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    return F.when(raw != F.lit(NULL_TOKEN), raw)


def _typed(fields: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Struct of typed fields, and whether every non-NULL field converted."""
    typed, ok = [], F.lit(True)
    for i, f in enumerate(schema.fields):
        text = _field(fields, i)
        value = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
        if isinstance(f.dataType, T.TimestampNTZType):
            value = F.when(text.rlike(WHOLE_DATE), value)
        typed.append(value.alias(f.name))
        ok = ok & (text.isNull() | value.isNotNull())
    return F.struct(*typed), ok


def parse_snapshot(lines: DataFrame) -> DataFrame:
    """Every data line with its table, whether it loads, and its typed row.

    Columns: line_no, table_name, loaded, id, city, the line text, plus one
    struct column per known table holding the typed fields (NULL unless the
    line belongs to that table and loads).
    """
    line = F.col("line")
    header_table = F.regexp_extract(line, HEADER_PATTERN, 1)
    marker = (
        F.when(line.rlike(HEADER_PATTERN), F.concat(F.lit("+"), header_table))
        .when(line == F.lit(TERMINATOR), F.lit("-"))
    )
    marked = fill_down(lines.withColumn("_marker", marker), "line_no", "_marker", "_section")
    data = marked.where(
        F.col("_marker").isNull()
        & F.col("_section").startswith("+")
        & (F.trim(line) != "")
        & ~line.startswith("--")
    ).select("line_no", "line", F.substring(F.col("_section"), 2, 1 << 20).alias("table_name"))
    fields = F.split(line, "\t", -1)
    out = data.select("line_no", "table_name", "line", fields.alias("_fields"))
    loaded = F.lit(False)
    structs = []
    for name, schema in SNAPSHOT_TABLES.items():
        row, ok = _typed(F.col("_fields"), schema)
        fits = (F.col("table_name") == name) & (F.size("_fields") == len(schema.fields)) & ok
        loaded = loaded | fits
        structs.append(F.when(fits, row).alias(name))
    result = out.select("line_no", "table_name", "line", loaded.alias("loaded"), "_fields", *structs)
    return result.select(
        "line_no",
        "table_name",
        "loaded",
        F.when(F.col("loaded"), _field(F.col("_fields"), 0).try_cast("bigint")).alias("id"),
        F.when(F.col("loaded"), _field(F.col("_fields"), 1)).alias("city"),
        "line",
        *SNAPSHOT_TABLES,
    )


def snapshot_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table from parsed snapshot lines."""
    return parsed.where(F.col("loaded") & (F.col("table_name") == table)).select(f"{table}.*")


def snapshot_rejects(parsed: DataFrame) -> DataFrame:
    """Data lines that do not fit their table, with the original text."""
    return parsed.where(~F.col("loaded")).select("line_no", "table_name", "line")
