"""Reports and merges over order records parsed from the landing area.

Batches used by the merge reports: *base* holds the batch winners of files
landed before the split time, *incoming* those of the files landed from it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import day_of_instant, utc_instant
from tidemark.operators import history, merge
from tidemark.operators.transform import apply_sql
from tidemark.sinks import history as history_sink
from tidemark.sinks import tables
from tidemark.sources import landing as landing_src
from tidemark.sources import orders as src
from tidemark.sources.records import CORE_COLUMNS, ORDER_COLUMNS, is_blank, is_one_object
from tidemark.sources.schema import field_type_names, json_type
from tidemark.workspace import new_folder

# Landing time that splits the area into a base batch and an incoming batch.
SPLIT_TIME = "2024-04-01 00:00:00"
# Point in time for the as-of reconstruction.
AS_OF_TIME = "2024-03-01 00:00:00"
# Interval of the change report.
CHANGES_FROM, CHANGES_TO = "2024-03-01 00:00:00", "2024-04-01 00:00:00"
# Versions kept per order by the retention report.
KEEP_VERSIONS = 3
PARTITION = ["priority"]


def _landing(spark: SparkSession, data_dir: str) -> landing_src.Landing:
    return landing_src.read_tables(spark, data_dir)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsable line as a row, all order fields kept as JSON text."""
    parsed = src.parsed_lines(_landing(spark, data_dir))
    return (parsed.where(F.col("status").isin("valid", "no_key"))
            .select("file_path", "line_no", *ORDER_COLUMNS))


def line_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be ingested, with the reason, written as a quarantine table.

    ``status`` is ``malformed`` or ``no_key``; the table is read back.
    """
    path = new_folder(spark, "order-quarantine")
    tables.write_parquet(src.quarantine(_landing(spark, data_dir)), path)
    return spark.read.parquet(path)


def latest_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch winner per orderid over every valid record of the landing area."""
    return src.batch_winners(src.file_records(_landing(spark, data_dir)))


def base_and_incoming(spark: SparkSession, data_dir: str, keys=src.KEY,
                      split: str = SPLIT_TIME) -> tuple[DataFrame, DataFrame]:
    """Winners of files landed before ``split`` and of the files landed from it on."""
    records = src.file_records(_landing(spark, data_dir))
    cut = utc_instant(split)
    base = src.batch_winners(records.where(F.col("landed_at") < cut), keys)
    incoming = src.batch_winners(records.where(F.col("landed_at") >= cut), keys)
    return base, incoming


def upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows replace base rows of the same orderid whole; new keys are added."""
    base, incoming = base_and_incoming(spark, data_dir)
    path = new_folder(spark, "order-upsert")
    tables.write_parquet(merge.upsert(base, incoming, src.KEY), path)
    return spark.read.parquet(path)


def upsert_by_ordering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For orderids on both sides the greater ts wins; incoming wins ties."""
    base, incoming = base_and_incoming(spark, data_dir)
    return merge.upsert_by_ordering(base, incoming, src.KEY, [merge.text_rank("ts")])


def upsert_partition_scoped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key unique within its priority partition; other partitions of the key stay."""
    keys = [*src.KEY, *PARTITION]
    base, incoming = base_and_incoming(spark, data_dir, keys)
    path = new_folder(spark, "orders-by-priority")
    tables.write_parquet(base, path, PARTITION)
    current = tables.read_partitioned(spark, path, PARTITION)
    touched = incoming.select(*PARTITION).distinct()
    in_touched = current.join(touched, merge.keys_match(current, touched, PARTITION),
                              "left_semi")
    # New content of the touched partitions only, staged because it reads the target.
    stage = new_folder(spark, "orders-by-priority-stage")
    tables.write_parquet(merge.upsert(in_touched, incoming, keys), stage, PARTITION)
    tables.write_parquet(tables.read_partitioned(spark, stage, PARTITION), path, PARTITION,
                         mode="overwrite", dynamic=True)
    return tables.read_partitioned(spark, path, PARTITION).select(*ORDER_COLUMNS)


def write_delete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows whose orderid does not occur in the incoming batch."""
    base, incoming = base_and_incoming(spark, data_dir)
    return merge.delete_keys(base, incoming, src.KEY)


def write_insert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows (batch 1) and incoming rows (batch 2), no key matching."""
    base, incoming = base_and_incoming(spark, data_dir)
    return merge.insert(base, incoming)


def write_replace_partitions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority partitions present in incoming replace the base rows of those partitions."""
    base, incoming = base_and_incoming(spark, data_dir)
    path = new_folder(spark, "orders-replace-partitions")
    tables.write_parquet(base, path, PARTITION)
    # A dynamic overwrite replaces exactly the partitions present in the batch.
    tables.write_parquet(incoming, path, PARTITION, mode="overwrite", dynamic=True)
    return tables.read_partitioned(spark, path, PARTITION).select(*ORDER_COLUMNS)


def history_retention(spark: SparkSession, data_dir: str, keep: int = KEEP_VERSIONS
                      ) -> DataFrame:
    """The ``keep`` newest versions of each order (ts as text desc, later arrival first)."""
    records = src.file_records(_landing(spark, data_dir)).select(*ORDER_COLUMNS, "arrival")
    newest_first = [F.col("ts").desc_nulls_last(), F.col("arrival").desc()]
    kept = history.keep_newest(records, src.KEY, newest_first, keep)
    return kept.select("version", *ORDER_COLUMNS)


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    records = src.file_records(_landing(spark, data_dir))
    return src.arrivals(src.read_snapshot(spark, data_dir), records)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order in arrival order, snapshot rows first."""
    numbered = history.number_versions(_arrivals(spark, data_dir), src.KEY)
    return numbered.select("orderid", "version", "customer_id", "ts", "order_value",
                           "priority", "file_path", "landed_at", "is_current")


def state_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF_TIME) -> DataFrame:
    """The order table as it stood at ``as_of``: snapshot plus files landed by then."""
    t = utc_instant(as_of)
    visible = F.col("landed_at").isNull() | (F.col("landed_at") <= t)
    arr = _arrivals(spark, data_dir).select(*CORE_COLUMNS, "landed_at", "arrival")
    return history.state_as_of(arr, src.KEY, visible).select(*CORE_COLUMNS)


def changes_between(spark: SparkSession, data_dir: str, t1: str = CHANGES_FROM,
                    t2: str = CHANGES_TO) -> DataFrame:
    """Orders whose stored row changed between ``t1`` and ``t2``, old and new values."""
    fields = [c for c in CORE_COLUMNS if c != "orderid"]
    a, b = utc_instant(t1), utc_instant(t2)
    landed = F.col("landed_at")
    arr = _arrivals(spark, data_dir)
    states = history.states_at_two_times(arr, src.KEY, fields, landed.isNull() | (landed <= a),
                                         landed.isNull() | (landed <= b))
    changed = states.where(F.col("s2").isNotNull() & (
        F.col("s1").isNull() | ~history.all_same("s1", "s2", fields)))
    return changed.select(
        "orderid", F.when(F.col("s1").isNull(), "insert").otherwise("update").alias("change"),
        F.col("s1.ts").alias("old_ts"), F.col("s2.ts").alias("new_ts"),
        F.col("s1.order_value").alias("old_order_value"),
        F.col("s2.order_value").alias("new_order_value"),
        F.col("s1.priority").alias("old_priority"), F.col("s2.priority").alias("new_priority"))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-arrival, the fields whose text differs from the previous arrival."""
    fields = ["customer_id", "ts", "order_value", "priority"]
    return history.changed_fields(_arrivals(spark, data_dir), src.KEY, fields)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines (byte-equal bodies) delivered more than once, with first delivery."""
    lines = _landing(spark, data_dir).data_lines()
    body = F.col("body")
    objects = lines.where(~is_blank(body) & is_one_object(body))
    first = F.min(F.struct("landed_at", "file_path", "line_no"))
    return (objects.groupBy("body")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("file_path").alias("files"),
                 first.alias("first"))
            .where(F.col("copies") >= 2)
            .select("body", "copies", "files", F.col("first.file_path").alias("first_file")))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, the top-level fields records carry and their JSON kinds."""
    lines = _landing(spark, data_dir).data_lines()
    body = F.col("body")
    objects = lines.where(~is_blank(body) & is_one_object(body))
    fields = F.from_json(body, "map<string,variant>")
    kind = F.schema_of_variant(F.col("value"))
    json_kind = (F.when(kind == "VOID", "null").when(kind == "STRING", "string")
                 .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array")
                 .when(kind.startswith("OBJECT"), "object").otherwise("number"))
    exploded = objects.select(day_of_instant(F.col("landed_at")).alias("day"),
                              F.explode(fields))
    return (exploded.select("day", F.col("key").alias("field"), json_kind.alias("kind"))
            .groupBy("day", "field", "kind").agg(F.count(F.lit(1)).alias("records")))


# The caller's transform of the SQL-transform report: urgent orders, value as integer.
URGENT_ORDERS_SQL = """
SELECT file_path, line_no, orderid, customer_id, ts,
       CASE WHEN order_value RLIKE '^-?[0-9]+(\\\\.[0-9]+)?$'
            THEN CAST(CAST(order_value AS DECIMAL(38, 10)) AS BIGINT) END AS order_value,
       priority
FROM temp
WHERE upper(regexp_replace(priority, '^[ \\t]+|[ \\t]+$', '')) = 'URGENT'
"""


def sql_transform(spark: SparkSession, data_dir: str, query: str = URGENT_ORDERS_SQL
                  ) -> DataFrame:
    """Run the caller's SQL over every parsable line, exposed as view ``temp``."""
    parsed = src.parsed_lines(_landing(spark, data_dir))
    batch = parsed.where(F.col("status").isin("valid", "no_key")).select(
        "file_path", "line_no", *ORDER_COLUMNS)
    return apply_sql(batch, query)


def current_state_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and incoming appended to a history (batch 1 and 2), read through a view.

    Batch 2 is appended twice to show that a repeated append adds nothing.
    """
    base, incoming = base_and_incoming(spark, data_dir)
    path = new_folder(spark, "order-history")
    history_sink.append_batch(path, base, 1)
    history_sink.append_batch(path, incoming, 2)
    history_sink.append_batch(path, incoming, 2)
    db = "tm_" + path.rsplit("-", 1)[-1]
    tables.ensure_database(spark, f"{db}.order_history", f"{path}_db")
    history_sink.register_history(spark, f"{db}.order_history", path)
    history_sink.register_current_view(spark, f"{db}.orders_current", f"{db}.order_history",
                                       src.KEY)
    return spark.table(f"{db}.orders_current").select(*ORDER_COLUMNS)


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every top-level field over all parsable lines."""
    lines = _landing(spark, data_dir).data_lines()
    objects = lines.where(is_one_object(F.col("body")))
    # One row per distinct field name: the merged schemas are metadata-sized.
    rows = [(r["field"], json_type(r["variant_schema"]).simpleString())
            for r in field_type_names(objects).collect()]
    return spark.createDataFrame(rows, "field string, data_type string")
