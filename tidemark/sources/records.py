"""Turning raw JSON Lines into classified order records.

Every line gets a ``status``:

* ``blank``     - empty or white space only; skipped silently;
* ``malformed`` - does not parse as exactly one JSON object;
* ``no_key``    - an object whose key (``orderid`` unless the caller names another field) is
  missing, null, empty or of another type than the key's;
* ``valid``     - a record.

All checks are built-in JSON expressions evaluated in the JVM.  String
fields keep the JSON text of their value (numbers as spelled in the line),
``gift`` is the JSON boolean and ``items`` the array of ``{sku, qty}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Field names and types of an order record, in the order they are stored.
ITEM_TYPE = StructType([StructField("qty", LongType()), StructField("sku", StringType())])
ORDER_SCHEMA = StructType(
    [StructField(name, StringType()) for name in
     ("orderid", "customer_id", "ts", "order_value", "priority", "channel")]
    + [StructField("gift", BooleanType()), StructField("items", ArrayType(ITEM_TYPE)),
       StructField("note", StringType())])
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
# The five fields every producer writes.
CORE_COLUMNS = ["orderid", "customer_id", "ts", "order_value", "priority"]

_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_blank(body: Column) -> Column:
    return body.rlike(r"^\s*$")


def is_one_object(body: Column) -> Column:
    """True when the text is exactly one JSON object (nothing before or after it).

    ``json_object_keys`` accepts only objects; wrapping the text in brackets
    and asking for the array length rejects a second value after the first,
    and parsing it as the value of a wrapper object rejects a stray ``]``.
    """
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    wrapped_value = F.concat(F.lit('{"v":'), body, F.lit("}"))
    one = (F.json_object_keys(body).isNotNull() & (F.json_array_length(wrapped) == 1)
           & (~body.contains("]") | F.json_object_keys(wrapped_value).isNotNull()))
    return F.coalesce(one, F.lit(False))


def spelled(body: Column, field: str, parsed: Column) -> Column:
    """The field's text as written in the line when its value is a JSON number.

    Spark renders parsed numbers canonically (``148.50`` -> ``148.5``); this
    recovers the original spelling of a top-level number token.
    """
    name = r"\Q" + field.replace(r"\E", r"\E\\E\Q") + r"\E"
    token = F.regexp_extract(body, r'"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}]', 1)
    # A field of the same name inside another value has another number.
    same = token.try_cast("double") == parsed.try_cast("double")
    # Spark only respells numbers with a point or an exponent, which it writes with a point, and -0.
    respelled = (parsed.contains(".") | (parsed == "0")) & parsed.rlike(_NUMBER_TEXT)
    # Nested, so that the line is searched only for such numbers.
    return F.when(respelled, F.when(same, token).otherwise(parsed)).otherwise(parsed)


def parse_lines(lines: DataFrame, schema: StructType = ORDER_SCHEMA, key: str = "orderid",
                key_type: str = "string") -> DataFrame:
    """Classify each line and extract the record fields of ``schema``, parsing once.

    The line is parsed as the JSON array ``[<line>]``: exactly one object
    gives one element, several values give several (or a syntax error), and
    anything that is not an object gives a null element.  A line must also
    end with ``}``, and a line holding ``]`` must parse as the value of a
    wrapper object, so that nothing trails the object.  The key is parsed as a
    variant so that its JSON kind is known exactly; ``key_type`` is ``string`` or
    ``bigint``.  ``lines`` needs
    ``body``; all its columns are kept.
    """
    fields = [f for f in schema.fields if f.name != key]
    element = StructType([StructField(key, VariantType())] + fields)
    body = F.col("body")
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(element),
                          {"allowSingleQuotes": "false"})
    with_parsed = lines.withColumn("_arr", wrapped)
    rec = F.get(F.col("_arr"), 0)
    # Text after the object can slip past the array parse only by closing the
    # array early with ']'; for such lines the object is also parsed as the
    # value of a wrapper object, which rejects anything that follows it.
    wrapped_value = F.concat(F.lit('{"v":'), body, F.lit("}"))
    nothing_after = ~body.contains("]") | F.json_object_keys(wrapped_value).isNotNull()
    found = rec[key]
    right_kind = F.schema_of_variant(found) == key_type.upper()
    # Trimming is slow, and few lines end in white space.
    ends_object = body.endswith("}") | F.rtrim(body, F.lit(" \t\n\v\f\r")).endswith("}")
    # Columns of their own, as the generator below works out an expression anew for each field that uses it.
    with_parsed = with_parsed.withColumns({
        "_one": F.coalesce((F.size("_arr") == 1) & rec.isNotNull() & ends_object & nothing_after, F.lit(False)),
        "_key": F.when(right_kind, found.try_cast(key_type))})
    one_object, key_value = F.col("_one"), F.col("_key")
    status = (F.when(~one_object, F.when(is_blank(body), F.lit("blank")).otherwise(F.lit("malformed")))
              .when(key_value.isNull() | (key_value.cast("string") == ""), F.lit("no_key"))
              .otherwise(F.lit("valid")))
    out_cols = [key_value.alias(key)]
    for f in fields:
        c = rec[f.name]
        if isinstance(f.dataType, StringType):
            c = spelled(body, f.name, c)
        out_cols.append(F.when(one_object, c).alias(f.name))
    # The status and fields leave through a generator: a later filter on them
    # (for example status = 'valid') stays above it instead of being pushed
    # down and re-parsing the line for every reference.
    parsed = F.array(F.struct(status.alias("status"), *out_cols))
    return with_parsed.select(*[F.col(c) for c in lines.columns], F.inline(parsed))


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid").drop("status")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be ingested, with the reason (``malformed`` or ``no_key``)."""
    return parsed.where(F.col("status").isin("malformed", "no_key")).select(
        "file_path", "line_no", "status", "body")
