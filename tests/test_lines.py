"""Parsing of purchase lines, topic messages and product attribute text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.attributes import (category_key, parse_distinct_texts, product_item_key,
                                            typed_attributes, with_attribute_map)
from shelfwise.functions.lines import message_lines
from shelfwise.operators.ingest import customer_item_pairs, item_keys, parse_lines, split_messages

GOOD = "7,1.5,3,02134,0,Ada Example,00501,category=bird seed;brand=Acme;size=7.0;per_unit_cost=2.25;"


def _parse(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    return {r["line_no"]: r for r in parse_lines(df).collect()}


def test_valid_record_keeps_text_fields_as_written(spark):
    rows = _parse(spark, [GOOD, " 007 ,  2.5 ,3, 0213 ,0,Ada Example ,x,p=1\r"])
    first = rows[0]
    assert first["reason"] is None
    assert (first["transaction_id"], first["day_offset"], first["store_id"], first["customer_id"]) == (7, 1.5, 3, 0)
    assert first["store_zip"] == "02134" and first["customer_zip"] == "00501"
    second = rows[1]
    assert second["reason"] is None
    assert second["transaction_id"] == 7 and second["day_offset"] == 2.5
    assert second["store_zip"] == " 0213 " and second["customer_name"] == "Ada Example "
    assert second["product"] == "p=1"


def test_invalid_lines_get_first_failing_reason(spark):
    lines = [
        "",                                   # blank: dropped everywhere
        "   ",                                # white space only: dropped
        "8,2.0,3",                            # short
        GOOD + ",extra",                      # nine fields
        "x12,1.0,3,02134,1,A,1,p=1",          # non-numeric id
        "1,1.0,3,02134,n/a,A,1,p=1",          # n/a customer
        "-1,1.0,3,02134,1,A,1,p=1",           # sign is not a digit
        "99999999999999999999,1.0,3,z,1,A,1,p=1",  # does not fit BIGINT
        "1,abc,3,02134,1,A,1,p=1",            # bad number
        "1,NaN,3,02134,1,A,1,p=1",            # not finite
        "x,abc,3",                            # field count wins over the rest
    ]
    rows = _parse(spark, lines)
    assert 0 not in rows and 1 not in rows
    reasons = {i: rows[i]["reason"] for i in rows}
    assert reasons == {2: "field_count", 3: "field_count", 4: "bad_integer", 5: "bad_integer",
                       6: "bad_integer", 7: "bad_integer", 8: "bad_number", 9: "bad_number",
                       10: "field_count"}


def test_message_lines_split_on_crlf_or_lf(spark):
    values = ["a\r\nb\nc", "a\r\n", "a\rb\n\nc", "x"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "message_id long, value string")
    got = {(r.message_id, r.line_index): r.line for r in split_messages(df).collect()}
    assert got == {(0, 0): "a", (0, 1): "b", (0, 2): "c", (1, 0): "a",
                   (2, 0): "a\rb", (2, 1): "", (2, 2): "c", (3, 0): "x"}
    keys = item_keys(split_messages(df)).collect()
    assert sorted(r.item for r in keys) == ["a", "a", "a\rb", "b", "c", "c", "x"]


def test_item_key_is_untrimmed_first_field(spark):
    df = spark.createDataFrame([(1, "07,x"), (2, "7,y"), (3, " 7 ,z"), (4, "nocomma"), (5, " ")],
                               "message_id long, line string")
    got = {r.message_id: r.item for r in item_keys(df).collect()}
    assert got == {1: "07", 2: "7", 3: " 7 ", 4: "nocomma"}
    blanks = {r.message_id: r.item for r in item_keys(df, blank="none").collect()}
    assert blanks[5] == "none"


def test_customer_item_pairs_use_fields_four_and_zero(spark):
    lines = [("f", 1, "7,1.5,3,02134,0,Ada Example"), ("f", 2, "07,1.5,3,02134,0"),
             ("f", 3, ""), ("f", 4, "8,2.0,3"), ("f", 5, "x,2.0,3,02134,1"),
             ("f", 6, "9, 2.0,3,02134, 1\r"), ("f", 7, "5,1,2,3,n/a,z")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.line_no: (r.customer_id, r.item) for r in customer_item_pairs(df).collect()}
    assert got == {1: (0, 7), 2: (0, 7), 6: (1, 9)}


def test_attribute_parsing_rules(spark):
    texts = [
        "category=bird seed;brand=Acme;flavor=Nut & Berry (Light);size=7.0;per_unit_cost=2.25;",
        "Brand = Acme ; CATEGORY=Bedding;size=20;per_unit_cost=1.105",
        "category=a;category=b;;=x;junk;size=abc;per_unit_cost=n/a;",
        "note=café ☃ long text;category= Dry Cat Food ;brand=B;size=1.0",
    ]
    df = with_attribute_map(spark.createDataFrame([(t,) for t in texts], "product string"))
    rows = df.select("product", "attributes", *typed_attributes("attributes"),
                     product_item_key("attributes").alias("key"),
                     category_key("attributes").alias("cat")).collect()
    rows = sorted(rows, key=lambda r: texts.index(r["product"]))
    first, second, third, fourth = rows
    assert first["flavor"] == "Nut & Berry (Light)" and first["size"] == 7.0
    assert first["per_unit_cost"] == Decimal("2.25")
    assert first["key"] == "bird seed|acme|nut & berry (light)|7.0"
    assert second["brand"] == "Acme" and second["category"] == "Bedding"
    assert second["flavor"] is None and second["per_unit_cost"] == Decimal("1.11")
    assert second["key"] == "bedding|acme||20"
    assert third["attributes"] == {"category": "b", "size": "abc", "per_unit_cost": "n/a"}
    assert third["size"] is None and third["per_unit_cost"] is None and third["key"] is None
    assert fourth["cat"] == "dry cat food" and fourth["attributes"]["note"] == "café ☃ long text"


def test_message_lines_expression_handles_trailing_break(spark):
    df = spark.createDataFrame([("a\nb\n",), ("",)], "v string")
    got = [r[0] for r in df.select(message_lines("v")).collect()]
    assert got == [["a", "b"], [""]]
    assert df.select(F.size(message_lines("v"))).collect()[0][0] == 2


def test_distinct_texts_are_parsed_once_and_joined_back(spark):
    rows = [(1, "category=a;brand=b;size=1"), (2, "category=a;brand=b;size=1"), (3, None)]
    df = spark.createDataFrame(rows, "id long, product string")
    got = {r.id: r.attributes for r in parse_distinct_texts(df).collect()}
    assert got[1] == got[2] == {"category": "a", "brand": "b", "size": "1"}
    assert got[3] is None


def test_only_plain_numbers_are_numbers(spark):
    from shelfwise.functions.attributes import typed_attributes, with_attribute_map
    from shelfwise.functions.lines import fields, parse_record

    line = "{},{},3,01234,5,Ann,98765,category=x"
    bad = [("1\r", "2.5"), ("1", "1.5d"), ("1", "0x1p3"), ("1", "NaN"), ("1", "2\r")]
    rows = spark.createDataFrame([(line.format(*b),) for b in bad + [("1", " 2.5e0")]], "line string")
    reasons = [r[0] for r in rows.select(parse_record(fields("line"))["reason"]).collect()]
    assert all(reasons[:-1]) and reasons[-1] is None
    texts = [("size=NaN;per_unit_cost=123456789012",), ("size=7d;per_unit_cost=1.00499999999999",),
             ("size=7.5;per_unit_cost=2.345",)]
    typed = with_attribute_map(spark.createDataFrame(texts, "product string")).select(
        *typed_attributes("attributes")).collect()
    assert [(r.size, r.per_unit_cost and str(r.per_unit_cost)) for r in typed] == [
        (None, None), (None, "1.00"), (7.5, "2.35")]
