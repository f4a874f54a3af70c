"""CSV and JSON Lines files: header CSV with a declared schema, UTF-8 JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Options that let every text survive: edge spaces, quotes and line feeds are kept, an
# empty text is written as "" and NULL as nothing between the separators.
CSV_FORMAT = {"header": True, "escape": '"', "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a header CSV folder (UTF-8, no byte-order mark), replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   name_glob: str | None = None) -> DataFrame:
    """Read header CSV files; a leading byte-order mark is ignored.

    With ``schema`` the columns are typed as declared (no inference, so codes
    such as '007' keep their zeros); ``name_glob`` selects files by name.
    """
    # Reading takes an empty field as its null text, and then every null text as NULL. A
    # NUL character stands for it here, which no text holds, so that "" stays a text.
    reader = spark.read.options(**CSV_FORMAT | {"emptyValue": "", "nullValue": "\0"}).option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines with non-ASCII text unescaped, keeping NULL fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
