"""App records stored as JSON lines.

Each line is parsed on its own into a ``VARIANT`` (``try_parse_json``), which keeps the JSON types,
so a number given as a string or a fraction can be told apart from an integer, and a line that
is not a JSON object can be set aside instead of failing the job.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.functions.cleaning import is_blank
from kestrel.session import shared_folder

RAW_LINE_SCHEMA = StructType([StructField("line", StringType(), True)])

STRING_FIELDS = ("country", "gpcategory", "pkname")
INTEGER_FIELDS = ("num",)

_JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+\z"


def one_json_object(text):
    """``text`` as a ``VARIANT`` when it holds exactly one JSON object, else null.

    The parser stops after the first value, so the text is put into a list in front of a marker: if
    anything follows the object, the marker is not the second element.
    """
    body = F.regexp_replace(text, _JSON_SPACE, "")
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end of text"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == "end of text"
    return F.when(body.startswith("{") & alone, F.try_variant_get(pair, "$[0]", "variant"))


def _field_type(v, name: str):
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def json_field_string(v, name: str):
    """The field as text when it is a JSON string, else null."""
    return F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def json_field_integer(v, name: str):
    """The field when it is a JSON integer that fits 64 bits, else null (strings and fractions too)."""
    return F.when(_field_type(v, name) == "BIGINT", F.try_variant_get(v, f"$.{name}", "bigint"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (``record``, ``blank`` or ``malformed``) and the parsed ``doc`` to each line."""
    kind = (F.when(is_blank(F.col(line_col)), F.lit("blank"))
            .when(F.col("doc").isNotNull(), F.lit("record"))
            .otherwise(F.lit("malformed")))
    return lines.withColumn("doc", one_json_object(F.col(line_col))).withColumn("kind", kind)


def inferred_schema(classified: DataFrame) -> str:
    """The schema that all records together have, extra fields included, as a DDL string."""
    found = classified.where(F.col("kind") == "record").agg(F.schema_of_variant_agg("doc")).first()[0]
    return found or "OBJECT<>"


JSON_TYPES = ["nulls", "strings", "integers", "fractions", "booleans", "arrays", "objects"]
_TYPE_OF = {type(None): "nulls", str: "strings", int: "integers", float: "fractions", bool: "booleans", list: "arrays",
            dict: "objects"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _field_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each field of a batch of lines has each JSON type; the row without a name counts the records."""
    # only the kind of a number matters, so its digits are not read
    decode = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant).decode
    for batch in batches:
        counts: dict[str | None, Counter] = {}
        for line in batch.column(0).to_pylist():
            try:
                record = decode(line or "")
            except (ValueError, RecursionError):
                continue
            if isinstance(record, dict):
                counts.setdefault(None, Counter())["records"] += 1
                for name, value in record.items():
                    counts.setdefault(name.encode("utf-8", "replace").decode(), Counter())[_TYPE_OF[type(value)]] += 1
        columns = [pa.array(list(counts), pa.string())]
        columns += [pa.array([c[kind] for c in counts.values()], pa.int64()) for kind in ["records", *JSON_TYPES]]
        yield pa.record_batch(columns, ["field", "records", *JSON_TYPES])


def field_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``field, type, present, missing`` and a count per JSON type for every top-level field of the records.

    Lines that are not one JSON object are passed over. Each task sums up its own lines, and only these
    sums are shuffled. ``type`` describes all values that are not null: one type, ``fraction`` for mixed
    numbers, else ``string``. A name repeated within an object counts with its last value.
    """
    shared_folder(lines.sparkSession)
    kinds = ["records", *JSON_TYPES]
    parts = lines.select(line_col).mapInArrow(_field_counts, "field STRING, " + ", ".join(f"{k} BIGINT" for k in kinds))
    sums = parts.groupBy("field").agg(*[F.sum(k).cast("bigint").alias(k) for k in kinds]).checkpoint()
    total = sums.where("field is null").agg(F.max("records")).scalar()
    present = sum((F.col(k) for k in JSON_TYPES), F.lit(0).cast("bigint"))
    values = F.col("present") - F.col("nulls")
    name = F.lit("string")
    for kind, names in (("fraction", ["integers", "fractions"]), ("integer", ["integers"]), ("boolean", ["booleans"]),
                        ("array", ["arrays"]), ("object", ["objects"])):
        name = F.when((values > 0) & (sum((F.col(k) for k in names), F.lit(0)) == values), F.lit(kind)).otherwise(name)
    counted = sums.where("field is not null").withColumn("present", present)
    return counted.select("field", name.alias("type"), "present", (total - F.col("present")).alias("missing"), *JSON_TYPES)


def records(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed app records: ``keep`` columns then ``country, gpcategory, pkname, num``."""
    recs = classified.where(F.col("kind") == "record")
    v = F.col("doc")
    return recs.select(*keep, *[json_field_string(v, f).alias(f) for f in STRING_FIELDS],
                       *[json_field_integer(v, f).alias(f) for f in INTEGER_FIELDS])


def quarantine(classified: DataFrame, keep: tuple[str, ...] = ("file_name",), line_col: str = "line") -> DataFrame:
    """Lines that are neither blank nor a JSON object, with where they came from."""
    return classified.where(F.col("kind") == "malformed").select(*keep, line_col)


def raw_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines under the declared one-column text schema, unparsed."""
    return lines.select(F.col(line_col).alias("line")).to(RAW_LINE_SCHEMA)
