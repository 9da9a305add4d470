"""Install-status files read by column position.

The warehouse stores these files with positional names (``_col0`` ... ``_col6``) or with real
names, depending on the writer. Reading by position under a declared schema makes both work;
reading with ``.schema(...)`` instead would silently give all nulls for unmatched names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, IntegerType, LongType, ShortType, ByteType, StringType,
                               StructField, StructType)

# declared install-status schema, by position
DECLARED_SCHEMA = StructType([
    StructField("aid", StringType()), StructField("pkgname", StringType()), StructField("uptime", LongType()),
    StructField("type", IntegerType()), StructField("country", StringType()),
    StructField("gpcategory", StringType())])

# names given to the seven stored columns by the derived-table report
POSITIONAL_NAMES = ["id", "page", "timetemp", "number", "country", "detaill", "date"]

_WIDENS_TO = {
    LongType(): (ByteType(), ShortType(), IntegerType(), LongType()),
    IntegerType(): (ByteType(), ShortType(), IntegerType()),
    StringType(): (StringType(),),
}


def _compatible(stored: DataType, declared: DataType) -> bool:
    return stored in _WIDENS_TO.get(declared, (declared,))


def by_position(raw: DataFrame, schema: StructType = DECLARED_SCHEMA) -> DataFrame:
    """Column i of the result is stored column i under the declared name and type.

    Extra stored columns are dropped. Fewer stored columns than declared, or a stored type that
    cannot be read as the declared one without loss, is an error.
    """
    stored = raw.schema.fields
    if len(stored) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, found {len(stored)}")
    cols = []
    for have, want in zip(stored, schema.fields):
        if not _compatible(have.dataType, want.dataType):
            raise TypeError(f"column {have.name} is {have.dataType.simpleString()}, "
                            f"declared {want.name} {want.dataType.simpleString()}")
        cols.append(raw[have.name].cast(want.dataType).alias(want.name))
    return raw.select(*cols)


def read_by_position(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: StructType = DECLARED_SCHEMA) -> DataFrame:
    """Read an ORC or Parquet dataset and apply ``by_position``."""
    return by_position(spark.read.format(fmt).load(path), schema)


def rename_by_position(raw: DataFrame, names: list[str]) -> DataFrame:
    """Give the first ``len(names)`` stored columns these names, whatever they are called."""
    if len(raw.columns) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, found {len(raw.columns)}")
    return raw.select(*[raw[c].alias(n) for c, n in zip(raw.columns, names)])
