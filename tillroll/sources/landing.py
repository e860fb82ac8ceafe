"""Landed delivery logs: JSON order files and CSV product files held as text bodies.

A landing log has one row per delivery (file_name, landed_at, body).  A file
may be delivered more than once; each distinct file name counts once, at its
earliest delivery.

Order bodies are parsed with Spark's VARIANT type, which keeps each value's
JSON type so that typing rules can be strict (a quoted number is not a
number) without leaving the JVM.  Product bodies are split into CSV records
per file by a small Python helper; typing and validation are Spark
expressions.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The order fields of a JSON order object: source key, standard name and the
# JSON kind it must hold ('string' also takes the text of a JSON number).
ORDER_FIELDS = [
    ("Row ID", "row_id", "string"),
    ("Order ID", "order_id", "string"),
    ("Order Date", "order_date", "string"),
    ("Ship Date", "ship_date", "string"),
    ("Ship Mode", "ship_mode", "string"),
    ("Customer ID", "customer_id", "string"),
    ("Product ID", "product_id", "string"),
    ("Quantity", "quantity", "integer"),
    ("Price", "price", "number"),
    ("Discount", "discount", "number"),
    ("Profit", "profit", "number"),
]
ORDER_KEYS = [key for key, _, _ in ORDER_FIELDS]

# Declared product CSV header and the standard names its fields bind to by position.
PRODUCT_HEADER = ["Product ID", "Category", "Sub-Category", "Product Name", "State", "Price per product"]
PRODUCT_FIELDS = ["product_id", "category", "sub_category", "product_name", "state", "price_per_product"]
# A price field is a decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def earliest_delivery(landed: DataFrame, key: str = "file_name", when: str = "landed_at") -> DataFrame:
    """One row per ``key``: its earliest delivery (ties by the remaining columns)."""
    rest = [c for c in landed.columns if c not in (key, when)]
    first = F.min(F.struct(F.col(when), *[F.col(c) for c in rest])).alias("_first")
    return landed.groupBy(key).agg(first).select(
        key, *[F.col("_first").getField(c).alias(c) for c in [when] + rest]
    )


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """A landing log (file_name, landed_at, body) of the text files delivered under ``folder``, a path or glob."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("landed_at"),
                        F.col("content").cast("string").alias("body"))


def _json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: string, integer, number, boolean, object, array or null.

    NULL when the value is absent (a missing key).
    """
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def _accepts(expected: str, kind: Column) -> Column:
    if expected == "string":
        return kind.isin("string", "integer", "number")
    if expected == "integer":
        return kind == "integer"
    return kind.isin("integer", "number")


def _key_path(key: str) -> str:
    return '$["' + key.replace('"', '\\"') + '"]'


PARSED = "_json"


def _with_mark(text: Column, mark: str, kind: str) -> Column:
    """[text's JSON value, mark] as an array of ``kind``; NULL unless ``text`` is exactly one such value.

    The parser ignores what follows a complete value, so the text is parsed with
    its own hash behind it, put into ``mark``, and the hash must come out second.
    """
    number = F.xxhash64(text)
    end = F.format_string(mark, number)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), f"array<{kind}>")
    second = F.get(parsed, F.lit(1))
    found = F.try_variant_get(second if kind == "variant" else F.get(second, F.lit(0)), "$", "bigint")
    return F.when((F.size(parsed) == 2) & (found == number), parsed)


def _whole_value(text: Column) -> Column:
    return _with_mark(text, "%s", "variant")


def _whole_array(text: Column) -> Column:
    """The elements of a text that is one JSON array; only each element is bound by VARIANT's size limit."""
    return F.get(_with_mark(text, "[%s]", "array<variant>"), F.lit(0))


def with_parsed_body(files: DataFrame, body: str = "body") -> DataFrame:
    """Add the elements of the body's JSON array (column ``_json``, NULL when the body is anything else)."""
    return files.withColumn(PARSED, _whole_array(F.col(body)))


def json_body_reason(body: str | Column = "body", parsed: Column | None = None) -> Column:
    """NULL for a body that is one JSON array of objects, else why it is not.

    'json_lines': at least two non-blank lines, each alone a JSON object;
    'not_array': one valid JSON value that is not an array;
    'malformed': anything else (truncated, followed by other text or otherwise broken).
    ``parsed`` holds the elements already parsed by :func:`with_parsed_body`.
    """
    text = F.col(body) if isinstance(body, str) else body
    elements = parsed if parsed is not None else _whole_array(text)
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(r"^\s*$"))
    each_object = F.forall(lines, lambda line: F.coalesce(_is_object(F.get(_whole_value(line), F.lit(0))), F.lit(False)))
    objects_only = F.forall(elements, lambda e: F.coalesce(_is_object(e), F.lit(False)))
    return (
        F.when(elements.isNotNull(), F.when(~objects_only, F.lit("malformed")))
        .when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (F.size(lines) >= 2) & each_object, F.lit("json_lines"))
        .when(_whole_value(text).isNotNull(), F.lit("not_array"))
        .otherwise(F.lit("malformed"))
    )


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def json_elements(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per array element of good bodies: the file's other columns, element, e.

    ``element`` is the 0-based array position and ``e`` the VARIANT object.
    Each body is parsed once.
    """
    keep = [c for c in files.columns if c not in (body, PARSED)]
    parsed = files if PARSED in files.columns else with_parsed_body(files, body)
    good = parsed.where(json_body_reason(body, F.col(PARSED)).isNull())
    return good.select(
        *keep,
        F.posexplode(PARSED).alias("element", "e"),
    )


def typed_order_fields(element: Column) -> list[Column]:
    """The eleven standard order columns typed from one JSON order object.

    Keys match exactly.  Strings take a JSON string or the text of a number;
    quantity only a JSON integer; price, discount and profit only JSON
    numbers.  Anything else nulls that field alone.
    """
    columns = []
    for key, name, expected in ORDER_FIELDS:
        value = F.try_variant_get(element, _key_path(key), "variant")
        kind = _json_kind(value)
        target = {"string": "string", "integer": "int", "number": "double"}[expected]
        typed = F.when(_accepts(expected, kind), F.try_variant_get(value, "$", target))
        columns.append(typed.alias(name))
    return columns


def order_field_problems(element: Column) -> Column:
    """Array of (field, problem) structs for one JSON order object.

    'unknown_key' for a key that is not exactly an order key; 'wrong_type' for
    an order key holding a value of the wrong JSON kind.  JSON null is never
    a problem.
    """
    known = []
    for key, _, expected in ORDER_FIELDS:
        kind = _json_kind(F.try_variant_get(element, _key_path(key), "variant"))
        bad = kind.isNotNull() & (kind != "null") & ~_accepts(expected, kind)
        known.append(F.when(bad, F.struct(F.lit(key).alias("field"), F.lit("wrong_type").alias("problem"))))
    keys = F.map_keys(F.try_variant_get(element, "$", "map<string,variant>"))
    unknown = F.transform(
        F.filter(keys, lambda k: ~k.isin(*ORDER_KEYS)),
        lambda k: F.struct(k.alias("field"), F.lit("unknown_key").alias("problem")),
    )
    flagged = F.filter(F.array(*known), lambda p: p.isNotNull())
    problem_type = "array<struct<field:string,problem:string>>"
    return F.concat(flagged, F.coalesce(unknown, F.array().cast(problem_type)))


def _csv_records(files: pd.DataFrame) -> pd.DataFrame:
    """Split CSV bodies into records: (file_name, line_no, fields, n_fields).

    Standard CSV: comma separator, double-quote quoting with doubled quotes,
    quoted line breaks kept, CRLF or LF record ends, blank lines skipped and
    not counted.  A leading byte-order mark is dropped; empty fields are NULL.
    """
    out_file, out_line, out_fields, out_count = [], [], [], []
    csv.field_size_limit(2**31 - 1)
    for file_name, body in zip(files["file_name"], files["body"]):
        text = body[1:] if body.startswith("\ufeff") else body
        # The reader also ends records at a CR alone, so those are hidden from it.
        mark = next(chr(c) for c in range(0xE000, 0x110000) if chr(c) not in text)
        text = re.sub("\r(?!\n)", mark, text)
        number = 0
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"'):
            if not record:
                continue
            number += 1
            out_file.append(file_name)
            out_line.append(number)
            out_fields.append([field.replace(mark, "\r") if field != "" else None for field in record])
            out_count.append(len(record))
    return pd.DataFrame({"file_name": out_file, "line_no": out_line, "fields": out_fields, "n_fields": out_count})


CSV_RECORD_SCHEMA = "file_name string, line_no int, fields array<string>, n_fields int"


def csv_records(files: DataFrame) -> DataFrame:
    """Every CSV record of every body, numbered from 1 (the header) per file.

    Bodies are split one file per Python call, so a task holds one file at a
    time in memory however large the delivery log is.
    """
    return files.select("file_name", "body").groupBy("file_name").applyInPandas(
        _csv_records, CSV_RECORD_SCHEMA
    )


def product_record_problem(fields: Column, n_fields: Column) -> Column:
    """'field_count' unless 6 fields, 'bad_price' for a non-decimal price, else NULL."""
    price = fields.getItem(5)
    return (
        F.when(n_fields != len(PRODUCT_FIELDS), F.lit("field_count"))
        .when(price.isNotNull() & ~price.rlike(DECIMAL_PATTERN), F.lit("bad_price"))
    )


def first_line(body: Column) -> Column:
    """The body's first line without a leading byte-order mark and without CR/LF."""
    line = F.substring_index(body, "\n", 1)
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def header_matches(header: Column, expected: list[str]) -> Column:
    """Whether comma-split ``header`` equals ``expected`` name by name, ignoring case."""
    names = F.split(header, ",")
    same = [F.lower(names.getItem(i)) == F.lit(name.lower()) for i, name in enumerate(expected)]
    return (F.size(names) == len(expected)) & F.coalesce(reduce(lambda a, b: a & b, same), F.lit(False))


# Functions of this module run inside Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
