"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps types stable when a
file is empty or a column is all NULL, and lets the Parquet scan prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


THEME_COLUMNS = ("semiconductor", "defense", "battery", "reit", "finance")

_SEARCH_COLUMNS = _schema(
    ("response_id", _L), ("fetched_at", _TS), ("kind", _S), ("keyword", _S), ("sort", _S),
    ("start", _I), ("error", _S), ("body", _S))

SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": _schema(
        ("customer_id", _S), ("name", _S), ("age", _L), ("job_type", _S),
        ("avg_balance", _L), ("transfer_ratio", _D),
        *[(c, _L) for c in THEME_COLUMNS]),
    "retention_marks": _schema(("customer_id", _S), ("marked_at", _TS), ("agent_id", _L)),
    "crm_actions": _schema(
        ("event_id", _L), ("ts", _TS), ("agent_id", _L), ("customer_id", _S), ("channel", _S)),
    "theme_offers": _schema(("theme", _S), ("position", _I), ("product", _S), ("template", _S)),
    "food_catalog": _schema(
        ("code", _S), ("name", _S), ("category", _S), ("ingredient", _S), ("energy_kcal", _L),
        ("protein_g", _D), ("fat_g", _D), ("carb_g", _D), ("sugar_g", _D), ("fiber_g", _D),
        ("sodium_mg", _D), ("calcium_mg", _D), ("iron_mg", _D), ("vitamin_c_mg", _D),
        ("vitamin_d_ug", _D), ("serving_size", _S), ("doses_per_day", _S), ("imported", _S),
        ("origin", _S), ("maker", _S), ("source_name", _S), ("data_date", _S),
        ("type_name", _S), ("target_group", _S)),
    "registry_responses": _schema(
        ("response_id", _L), ("fetched_at", _TS), ("start_row", _L), ("body", _S)),
    "search_responses": _SEARCH_COLUMNS,
    "watch_responses": _SEARCH_COLUMNS,
    "trend_responses": _schema(
        ("response_id", _L), ("fetched_at", _TS), ("kind", _S), ("category", _S),
        ("time_unit", _S), ("keywords_param", _S), ("body", _S)),
    "annotation_responses": _schema(
        ("response_id", _L), ("created_at", _TS), ("search_response_id", _L), ("body", _S)),
    "health_checkups": _schema(
        ("checkup_id", _L), ("user_id", _L), ("taken_at", _TS), ("sbp", _I), ("glucose", _I),
        ("alt", _I), ("sport", _S)),
    "basket_events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("name", _S), ("op", _S)),
    "rule_terms": _schema(
        ("rule_set", _S), ("rule_key", _S), ("position", _I), ("term", _S), ("label", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int = 1000) -> DataFrame:
    """Read raw table ``name`` as a stream of newly arriving Parquet files, ``max_files`` a batch.

    The table may be a single file or a folder of part files. The location is
    given as an exact-match glob (last letter as a one-letter class), which
    lets the file source treat both forms alike.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
