"""Which fields a semi-structured column holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value: STRING, NUMBER, BOOLEAN, NULL, OBJECT or ARRAY."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(kind == "VOID", "NULL").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), kind).otherwise("NUMBER")


def fields_of(rows: DataFrame) -> DataFrame:
    """``rows`` (column ``node``, a VARIANT, and ``path``) once for each field of their node, which is
    the new ``node`` and whose name goes on with the path. Nodes that are no objects have none."""
    objects = rows.where(json_type(F.col("node")) == "OBJECT")
    keep = ", ".join(f"r.{c}" for c in rows.columns if c not in ("path", "node"))
    return rows.sparkSession.sql(f"SELECT {keep}, concat_ws('.', r.path, f.key) AS path, f.value AS node FROM {{objects}} r, LATERAL variant_explode(r.node) f", objects=objects)


def field_catalog(rows: DataFrame, column: str, key: list[str], time: str) -> DataFrame:
    """Per field of a VARIANT column and type: field_path, value_type, transactions (rows that have
    it), first_event_ts and last_event_ts.

    Objects are opened level by level, as deep as any row goes; arrays are not looked into. ``key``
    names a row. ``rows`` should be a stored table.
    """
    # Names with a dot may give one path twice in a row; only such rows need to be told apart.
    dotted = F.to_json(column).rlike(r'\.[^"]*"\s*:')
    level = rows.select(*key, F.col(time).alias("at"), F.coalesce(dotted, F.lit(False)).alias("dotted"), F.lit(None).cast("string").alias("path"), F.col(column).alias("node"))
    found = None
    while True:
        level = fields_of(level)
        here = level.select(*key, "at", "dotted", "path", json_type(F.col("node")).alias("value_type"))
        if found is not None and here.isEmpty():
            break
        found = here if found is None else found.unionByName(here)
    once = found.where("not dotted").unionByName(found.where("dotted").dropDuplicates([*key, "path", "value_type"]))
    return once.groupBy(F.col("path").alias("field_path"), "value_type").agg(
        F.count("*").alias("transactions"), F.min("at").alias("first_event_ts"), F.max("at").alias("last_event_ts")
    )
