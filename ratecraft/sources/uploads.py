"""Parse uploaded files, given as rows of `file_id` and `file_text`, into typed records.

Spark's CSV source expects one header for all files. Each upload has its own, so files are split
into records here, and the records are repartitioned before their fields are parsed.

Every parser returns `file_id`, `record_no`, the typed values, the record's `text`, and a `reason`
that is null for valid records. All typed values of an invalid record are null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from ratecraft.operators.ids import rebase_ids
from ratecraft.runtime import estimate_task_count

BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers keep matching linear and free of recursion, however long a field is.
LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n))++"
CSV_RECORD_PATTERN = r'(?:"[^"]*+"?+|[^"\r\n]++|\r(?!\n))++'
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'
FILM_RECORD_PATTERN = r"\A[0-9]{1,18}(?:\t[0-9]{1,18}){3}\z"

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


class FieldSpec(NamedTuple):
    """An output column's accepted header names, in priority order, and its parser."""

    headers: Sequence[str]
    parse: Callable[[Column], Column]


def _make_strict_parser(pattern: str, data_type: str) -> Callable[[Column], Column]:
    return lambda text: when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _parse_string(text: Column) -> Column:
    return text


RATING_FIELDS = {
    "user_id": FieldSpec(["user_id"], _make_strict_parser(INTEGER_PATTERN, "bigint")),
    "item_id": FieldSpec(
        ["activity_id", "item_id"], _make_strict_parser(INTEGER_PATTERN, "bigint")
    ),
    "rating": FieldSpec(["rating"], _make_strict_parser(DECIMAL_PATTERN, "double")),
    "rated_at": FieldSpec(
        ["timestamp"], _make_strict_parser(TIMESTAMP_PATTERN, "timestamp_ntz")
    ),
}
CATALOG_FIELDS = {
    "item_id": FieldSpec(["item_id"], _make_strict_parser(INTEGER_PATTERN, "bigint")),
    "category": FieldSpec(["category"], _parse_string),
    "destination": FieldSpec(["destination"], _parse_string),
    "price": FieldSpec(["price"], _make_strict_parser(DECIMAL_PATTERN, "double")),
    "duration": FieldSpec(["duration"], _make_strict_parser(DECIMAL_PATTERN, "double")),
    "description": FieldSpec(["description"], _parse_string),
}


def parse_rating_files(files: DataFrame) -> DataFrame:
    """Parse rating CSV files into `user_id`, `item_id`, `rating` and `rated_at`."""
    return parse_csv_files(files, RATING_FIELDS)


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Parse catalog CSV files, preserving text fields verbatim."""
    return parse_csv_files(files, CATALOG_FIELDS)


def parse_film_files(files: DataFrame) -> DataFrame:
    """Parse tab-separated numeric lines into `user_idx`, `item_idx`, `rating` and `unix_time`."""
    types = {
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "unix_time": "bigint",
    }
    is_valid = col("text").rlike(FILM_RECORD_PATTERN)
    fields = when(is_valid, split("text", "\t"))
    lines = _explode_records(files.select("file_id", "file_text"), LINE_PATTERN).select(
        "file_id",
        (col("record_no") + 1).alias("record_no"),
        *(
            fields[index].cast(types[name]).alias(name)
            for index, name in enumerate(types)
        ),
        "text",
        when(~is_valid, "not_four_numbers").alias("reason"),
    )
    return rebase_ids(lines)


def parse_csv_files(files: DataFrame, fields: Mapping[str, FieldSpec]) -> DataFrame:
    """Parse RFC 4180 files using each file's own header. Empty or missing fields are null."""
    without_bom = regexp_replace("file_text", rf"\A{BYTE_ORDER_MARK}", "")
    texts = files.select("file_id", without_bom.alias("file_text"))
    with_header = texts.withColumn(
        "header", _split_csv_fields(regexp_extract("file_text", CSV_RECORD_PATTERN, 0))
    )
    positions = {
        f"{name}_place": _find_header_position(field.headers)
        for name, field in fields.items()
    }
    with_positions = with_header.withColumns(
        {"n_fields": size("header"), **positions}
    ).drop("header")
    records = _explode_records(with_positions, CSV_RECORD_PATTERN).filter(
        "record_no > 0"
    )
    records = records.withColumn("fields", _split_csv_fields(col("text")))

    raw_values = {
        name: try_element_at("fields", col(f"{name}_place")) for name in fields
    }
    records = records.withColumns(
        {name: fields[name].parse(text) for name, text in raw_values.items()}
    )
    reason = coalesce(
        when(
            ~concat("text", lit(",")).rlike(rf"\A(?:{CSV_FIELD_PATTERN})++\z"),
            "broken_quoting",
        ),
        when(size("fields") != col("n_fields"), "field_count"),
        *(
            when(text.isNotNull() & isnull(name), f"bad_{name}")
            for name, text in raw_values.items()
        ),
    )
    values = (when(isnull("reason"), col(name)).alias(name) for name in fields)
    return records.withColumn("reason", reason).select(
        "file_id", "record_no", *values, "text", "reason"
    )


def _explode_records(files: DataFrame, pattern: str) -> DataFrame:
    """Explode `file_text` into one `text` row per match, with a zero-based `record_no`."""
    matches = posexplode(regexp_extract_all("file_text", lit(pattern), 0))
    records = files.select("*", matches.alias("record_no", "text")).drop("file_text")
    return records.withColumn("record_no", col("record_no").cast("bigint")).repartition(
        estimate_task_count(files.sparkSession), "file_id", expr("record_no DIV 1024")
    )


def _split_csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G{CSV_FIELD_PATTERN}"), 1
    )
    return transform(raw_fields, unquote)


def _find_header_position(names: Sequence[str]) -> Column:
    """Return the one-based `header` position of the first matching name, or null if none match."""
    positions = (nullif(array_position("header", name), lit(0)) for name in names)
    return coalesce(*positions).cast("int")
