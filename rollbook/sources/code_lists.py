"""Readers for code lists and village hierarchies stored as JSON files.

A code list file is one JSON array of ``{"value", "text"}`` objects, and later
entries replace earlier ones, so the position of each entry matters.  Each file
is read whole as text and its array exploded with positions, which keeps the
file order exactly (a generated id would not).  A file that is not a JSON array
(an error page, an empty file) gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Entries of a code-list file: the code and its name.
CODE_ENTRY = "array<struct<value:string,text:string>>"
# Entries of a village-hierarchy file: district id and name, village id and name.
HIERARCHY_ENTRY = (
    "array<struct<kecamatan_id:string,kecamatan_nama:string,kelurahan_id:string,kelurahan_nama:string>>"
)
VILLAGE_TABLE_SCHEMA = "district_id string, district_name string, village_id string, village_name string"


def _entries(spark: SparkSession, path: str, entry_type: str) -> DataFrame:
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
    arrays = raw.where(F.ltrim(F.col("value")).startswith("["))
    return arrays.select("file", F.posexplode(F.from_json("value", entry_type)).alias("entry_idx", "e")).withColumn(
        "entry_idx", F.col("entry_idx").cast("bigint")
    )


def scan_code_list(spark: SparkSession, path: str) -> DataFrame:
    """``file, entry_idx, code, name`` of every code-list file under ``path``, in file order."""
    return _entries(spark, path, CODE_ENTRY).select(
        "file", "entry_idx", F.col("e.value").alias("code"), F.col("e.text").alias("name")
    )


def scan_village_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """``file, entry_idx, district_id, district_name, village_id, village_name`` of every
    village-hierarchy file under ``path``, in file order."""
    return _entries(spark, path, HIERARCHY_ENTRY).select(
        "file",
        "entry_idx",
        F.col("e.kecamatan_id").alias("district_id"),
        F.col("e.kecamatan_nama").alias("district_name"),
        F.col("e.kelurahan_id").alias("village_id"),
        F.col("e.kelurahan_nama").alias("village_name"),
    )


def read_village_table(spark: SparkSession, path: str) -> DataFrame:
    """The village table as written by the village-table job (UTF-8 JSON lines)."""
    return spark.read.schema(VILLAGE_TABLE_SCHEMA).json(path)
