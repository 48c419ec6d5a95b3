"""Readers for the raw roster tables, each with an explicit schema.

Reading with a fixed schema keeps IDs as text (no inferred numbers) and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REGISTER_TEXT_COLUMNS = (
    "serial_no",
    "nik",
    "patient_name",
    "age_text",
    "sex_text",
    "visit_date_text",
    "birth_date_text",
    "address",
    "village_text",
    "district_text",
    "notes_text",
    "exam_text",
    "insurance_no",
    "phone_text",
)

SCHEMAS: dict[str, T.StructType] = {
    "visit_register": _schema(
        ("source", S), ("program", S), ("row_idx", L), *[(c, S) for c in REGISTER_TEXT_COLUMNS], ("loaded_at", TS)
    ),
    "sheet_cells": _schema(
        ("source", S), ("sheet_idx", I), ("sheet_name", S), ("row_idx", L), ("cells", T.ArrayType(S)), ("error", S)
    ),
    "send_offsets": _schema(("source", S), ("last_row", L)),
    "response_log": _schema(
        ("run_id", L), ("source", S), ("ordinal", L), ("kind", S), ("status", I),
        ("redirects", T.ArrayType(S)), ("body", S), ("error", S), ("sent_at", TS),
    ),
    "program_config": _schema(
        ("program", S), ("layout", S), ("header_row", I), ("data_start", I), ("facility_code", S),
        ("province_id", S), ("regency_id", S), ("activity_id", S), ("method_id", S), ("place_id", S),
        ("unit_type_id", S), ("default_district_id", S), ("default_village_id", S),
    ),
    "district_codes": _schema(("code", S), ("name", S)),
    "village_codes": _schema(
        ("entry_idx", L), ("district_id", S), ("district_name", S), ("village_id", S), ("village_name", S)
    ),
    "village_aliases": _schema(("alias", S), ("village_name", S)),
    "facility_codes": _schema(("code", S), ("name", S)),
    "workbook_files": _schema(("source", S), ("content", T.BinaryType())),
    "lookup_responses": _schema(("district_id", S), ("fetched_at", TS), ("status", I), ("body", S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


def read_in_file_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a code list keeping its file order as ``file_pos`` (file path, then row index).

    Code lists carry meaning in their order (a later entry replaces an earlier
    one), so the position is taken from the Parquet row index, never from a
    generated id.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))
    return df.withColumn(
        "file_pos", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )
