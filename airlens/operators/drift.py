"""Which fields and types landed JSON documents hold, without declaring them first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nesting that is looked into at first; doubled for as long as a document goes deeper.
DEPTH = 8
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parsed(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a JSON text as a variant; NULL where it is not one valid document.

    As the only element of a list, a text with more after its document is
    invalid or makes the list longer. Of a key that an object repeats, the last
    value stays; Spark takes that choice from the session when the column is
    made, so it is set for that moment only.
    """
    session = docs.sparkSession.conf
    before = session.get(_REPEATED_KEYS)
    session.set(_REPEATED_KEYS, "true")
    try:
        listed = F.expr(f"try_cast(try_parse_json(concat('[', {text}, ']')) AS array<variant>)")
        found = docs.withColumn(name, F.when(F.size(listed) == 1, F.get(listed, F.lit(0))))
        found.schema  # plans the column
    finally:
        session.set(_REPEATED_KEYS, before)
    return found


def json_type(value: Column) -> Column:
    """object, array, string, number, boolean or null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in known.items() for x in pair)), name), F.lit("number"))


def _inside(found: Column) -> Column:
    """The values directly inside some values, each with its path and type."""

    def at(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), json_type(value).alias("type"), value.alias("value"))

    def children(x: Column) -> Column:
        under = F.when(x["path"].isNull(), "").otherwise(F.concat(x["path"], F.lit(".")))
        fields = F.transform(F.map_entries(x["value"].try_cast("map<string, variant>")), lambda e: at(F.concat(under, e["key"]), e["value"]))
        element = F.concat(F.coalesce(x["path"], F.lit("")), F.lit("[]"))
        elements = F.transform(x["value"].try_cast("array<variant>"), lambda e: at(element, e))
        return F.when(x["type"] == "object", fields).otherwise(elements)

    return F.flatten(F.transform(F.filter(found, lambda x: x["type"].isin("object", "array")), children))


def shapes(docs: DataFrame, depth: int) -> DataFrame:
    """Distinct shapes of ``docs(document, poll_id, polled_at, body)``.

    A shape is the sorted list of paths and types in a body. Columns: document,
    shape, deeper (whether something lies below ``depth``), polls, and the
    first and last time they were made. Bodies are taken apart within their
    rows; only their shapes are shuffled.
    """
    root = F.struct(F.lit(None).cast("string").alias("path"), json_type(F.col("_body")).alias("type"), F.col("_body").alias("value"))
    levels = [f"_level{i}" for i in range(depth + 1)]
    taken = parsed(docs, "body", "_body").where(F.col("_body").isNotNull()).withColumn(levels[0], F.array(root))
    for above, level in zip(levels, levels[1:]):
        taken = taken.withColumn(level, _inside(F.col(above)))
    listed = [F.transform(level, lambda x: F.struct(x["path"].alias("path"), x["type"].alias("json_type"))) for level in levels[1:]]
    deeper = F.size(_inside(F.col(levels[-1]))) > 0
    shaped = taken.select(
        "document", "poll_id", "polled_at", F.array_sort(F.array_distinct(F.flatten(F.array(*listed)))).alias("shape"),
        deeper.alias("deeper"),
    )
    polls = shaped.dropDuplicates(["document", "poll_id"])
    return polls.groupBy("document", "shape", "deeper").agg(
        F.count(F.lit(1)).alias("polls"), F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at")
    )


def schema_drift(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Every path and type in ``docs(document, poll_id, polled_at, body)``, with the number of polls and their first and last time.

    A path joins the keys that lead to a value by ``.``, with ``[]`` after a
    list's path for its elements. Bodies that are NULL or not valid JSON are
    skipped; a poll delivered again counts once. Nesting has no limit.
    """
    found = shapes(docs, depth).checkpoint()
    while found.where("deeper").limit(1).count():
        depth *= 2
        found = shapes(docs, depth).checkpoint()
    return found.select("*", F.explode("shape").alias("_field")).groupBy("document", "_field.path", "_field.json_type").agg(
        F.sum("polls").alias("polls"), F.min("first_polled_at").alias("first_polled_at"), F.max("last_polled_at").alias("last_polled_at")
    )
