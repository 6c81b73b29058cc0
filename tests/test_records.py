"""Line classification and field extraction on hand-made lines (made up for the test)."""

from pyspark.sql import functions as F

from tidemark.sources.records import parse_lines

LINES = [
    (1, '{"orderid":"a","ts":"2024-01-01T00:00:00","order_value":148.50,"gift":true,'
        '"items":[{"sku":"x","qty":2}],"priority":" low"}'),
    (2, '{"orderid":"b","order_value":"12","gift":"true","items":"nope"}'),
    (3, '{"orderid":"c"} {"orderid":"d"}'),
    (4, '[1,2]'),
    (5, '{"orderid":"f","x":{"y":1}'),
    (6, '   '),
    (7, ''),
    (8, '{"orderid":123,"order_value":-0.50}'),
    (9, '{"orderid":null,"ts":"2024"}'),
    (10, '{"orderid":""}'),
    (11, '{"ts":"2024-01-01"}'),
    (12, '{"orderid":"E","note":"tab\\there \\u00e9 \\ud83d\\ude00","order_value":1e3}'),
    (13, '"just text"'),
    (14, '{"orderid":"t1"}]'),
    (15, '{"orderid":"t2"}]}'),
    (16, '{"orderid":"t3"}}'),
    (17, '{"orderid":"t4","items":[{"sku":"a","qty":1}]}'),
]


def parsed(spark):
    df = spark.createDataFrame([("f.json", n, b) for n, b in LINES],
                               "file_path string, line_no int, body string")
    return {r["line_no"]: r for r in parse_lines(df).collect()}


def test_statuses(spark):
    rows = parsed(spark)
    status = {n: r["status"] for n, r in rows.items()}
    assert status == {1: "valid", 2: "valid", 3: "malformed", 4: "malformed", 5: "malformed",
                      6: "blank", 7: "blank", 8: "no_key", 9: "no_key", 10: "no_key",
                      11: "no_key", 12: "valid", 13: "malformed", 14: "malformed",
                      15: "malformed", 16: "malformed", 17: "valid"}


def test_text_kept_as_written(spark):
    rows = parsed(spark)
    assert rows[1]["order_value"] == "148.50"
    assert rows[1]["priority"] == " low"
    assert rows[1]["gift"] is True
    assert [tuple(i) for i in rows[1]["items"]] == [(2, "x")]
    assert rows[2]["order_value"] == "12"
    assert rows[2]["gift"] is None and rows[2]["items"] is None
    assert rows[12]["orderid"] == "E"
    assert rows[12]["note"] == "tab\there é \U0001F600"
    assert rows[12]["order_value"] == "1e3"


def test_invalid_key_not_reported_as_key(spark):
    rows = parsed(spark)
    assert rows[8]["orderid"] is None
    assert rows[8]["order_value"] == "-0.50"


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([("f", 1, "{}")], "file_path string, line_no int, body string")
    plan = parse_lines(df).where(F.col("status") == "valid")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan


def test_inferred_field_names_with_pattern_characters(spark):
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField("orderid", StringType()), StructField("a.b(c", StringType())])
    df = spark.createDataFrame([("f", 1, '{"orderid":"x","a.b(c":12.50}')],
                               "file_path string, line_no int, body string")
    row = parse_lines(df, schema).first()
    assert row["status"] == "valid" and row["a.b(c"] == "12.50"


def test_object_check_agrees_with_classification(spark):
    from tidemark.sources.records import is_one_object
    df = spark.createDataFrame([("f.json", n, b) for n, b in LINES],
                               "file_path string, line_no int, body string")
    rows = parse_lines(df).select("line_no", "status",
                                  is_one_object(F.col("body")).alias("obj")).collect()
    for r in rows:
        assert r["obj"] == (r["status"] in ("valid", "no_key")), r


def test_schema_inference_equals_spark_json_reader(spark, small_dir):
    from tidemark.plans import orders
    from tidemark.sources.landing import read_tables
    from tidemark.sources.records import is_one_object
    lines = read_tables(spark, small_dir).data_lines()
    bodies = [r["body"] for r in lines.where(is_one_object(F.col("body"))).collect()]
    reference = spark.read.json(spark.sparkContext.parallelize(bodies)).schema
    got = {r["field"]: r["data_type"] for r in orders.schema_inference(spark, small_dir).collect()}
    assert got == {f.name: f.dataType.simpleString() for f in reference.fields}


def test_a_line_is_checked_once_and_not_for_each_field(spark):
    parsed = parse_lines(spark.createDataFrame([('{"orderid":"a"}',)], "body string"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("jsonobjectkeys(") == 1


def test_a_text_is_not_taken_for_a_number_further_inside(spark):
    bodies = ['{"orderid":"a","order_value":"5","note":{"order_value":5.0}}', '{"orderid":"b","order_value":-0}',
              '{"orderid":"c","order_value":12345678901234567890}', '{"orderid":"d","order_value":2E+1}']
    rows = parse_lines(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r["orderid"]: r["order_value"] for r in rows.collect()} == {
        "a": "5", "b": "-0", "c": "12345678901234567890", "d": "2E+1"}
