"""Schema inference over JSON records, computed as a distributed aggregate.

Each record's top-level fields are exploded and their value schemas merged
per field with ``schema_of_variant_agg``, which combines partial results
across tasks.  The merged variant schema is then named the way Spark's JSON
reader infers types:

* all booleans -> ``boolean``; all integers -> ``bigint``;
* numbers with fractions -> ``double``; whole numbers too long for it -> ``decimal``;
* any string, or mixed kinds -> ``string``; only nulls -> ``string``;
* arrays and objects are typed element- and field-wise by the same rules,
  object fields sorted by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _split_top(text: str) -> list[str]:
    """Split ``a: T, b: U`` at commas that are not nested inside ``<...>``."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i].strip())
            start = i + 1
    tail = text[start:].strip()
    if tail:
        parts.append(tail)
    return parts


def json_type(variant_schema: str) -> DataType:
    """Spark JSON-inference type for a merged variant schema name."""
    s = variant_schema.strip()
    upper = s.upper()
    if upper.startswith("ARRAY<") and s.endswith(">"):
        return ArrayType(json_type(s[6:-1]))
    if upper.startswith("OBJECT<") and s.endswith(">"):
        fields = []
        for part in _split_top(s[7:-1]):
            name, _, typ = part.partition(":")
            fields.append(StructField(name.strip().strip("`"), json_type(typ)))
        return StructType(sorted(fields, key=lambda f: f.name))
    if upper == "BOOLEAN":
        return BooleanType()
    if upper in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return LongType()
    if upper in ("DOUBLE", "FLOAT"):
        return DoubleType()
    if upper.startswith("DECIMAL"):
        # Whole numbers are bigint up to 19 digits, and 20 digits hold them together with
        # fractions such as 5.0; only longer whole numbers need more.
        precision, scale = map(int, upper[8:-1].split(","))
        return DecimalType(precision, 0) if scale == 0 and precision > 20 else DoubleType()
    return StringType()


def field_type_names(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Per top-level field of the JSON objects in ``body``: the merged variant schema."""
    fields = bodies.select(F.explode(F.from_json(F.col(body), "map<string,variant>")))
    return fields.groupBy(F.col("key").alias("field")).agg(
        F.schema_of_variant_agg(F.col("value")).alias("variant_schema"))


def infer_schema(bodies: DataFrame, body: str = "body", known: StructType | None = None) -> StructType:
    """Inferred record schema of the JSON objects in ``body``, fields sorted by name.

    A field that is null in every record has its type in ``known``, if it has one there.
    Only the small per-field result (one row per distinct field name) is
    brought to the driver.
    """
    rows = field_type_names(bodies, body).collect()
    stored = {f.name: f.dataType for f in known or ()}

    def type_of(field: str, found: str) -> DataType:
        return stored[field] if found == "VOID" and field in stored else json_type(found)

    return StructType(sorted((StructField(r["field"], type_of(r["field"], r["variant_schema"]))
                              for r in rows), key=lambda f: f.name))
