"""Dictionary lookups: place names to village, district and facility codes.

Every lookup is a many-to-one left equi-join against a small code list that is
first reduced to one entry per normalised name.  Code lists are broadcast only
after their size is checked (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import col, strip, village_key
from rollbook.operators.joins import small_side


def prepare_village_dimension(village_codes: DataFrame) -> DataFrame:
    """One entry per normalised village name; the entry latest in file order wins.

    Entries with an empty village id or an empty name are ignored.  Returns
    ``name_key, village_id, district_id, district_name, n_candidates``, where
    ``n_candidates`` counts the entries that competed for the name.
    """
    usable = village_codes.where((strip("village_id") != "") & (village_key("village_name") != ""))
    return (
        usable.groupBy(village_key("village_name").alias("name_key"))
        .agg(
            F.max_by(F.struct("village_id", "district_id", "district_name"), F.col("entry_idx")).alias("best"),
            F.count(F.lit(1)).alias("n_candidates"),
        )
        .select("name_key", "best.village_id", "best.district_id", "best.district_name", "n_candidates")
    )


def prepare_code_dimension(codes: DataFrame, order: str = "file_pos") -> DataFrame:
    """One ``(name_key, code)`` per normalised name of a ``(code, name)`` list; later entries win.

    Entries whose code is empty after stripping are ignored.
    """
    usable = codes.where(strip("code") != "")
    return usable.groupBy(village_key("name").alias("name_key")).agg(F.max_by("code", F.col(order)).alias("code"))


def aliased_village(text: Column | str, aliases: DataFrame, df: DataFrame, out: str = "village_alias") -> DataFrame:
    """Add ``out``: the village text stripped and lower-cased, replaced by its official name
    when it is a known misspelling (whole-value match only).  Blank text gives NULL."""
    v = F.lower(strip(col(text)))
    a = small_side(aliases.select(F.col("alias").alias("_alias"), F.col("village_name").alias("_alias_to")))
    joined = df.withColumn("_v", F.when(v != "", v)).join(a, F.col("_v") == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias_to"), F.col("_v"))).drop("_v", "_alias", "_alias_to")


def with_village_key(df: DataFrame, text: Column | str, aliases: DataFrame, out: str = "village_key") -> DataFrame:
    """Add the lookup key of a raw village name: aliases applied, then upper case."""
    return aliased_village(text, aliases, df, "_aliased").withColumn(out, F.upper("_aliased")).drop("_aliased")


def lookup_hierarchy(
    df: DataFrame, text: Column | str, dimension: DataFrame, aliases: DataFrame, key: str = "village_key"
) -> DataFrame:
    """Attach ``village_id, district_id, district_name`` (NULL when unknown) from a raw village name.

    Never adds or drops rows: the dimension holds one entry per key.
    """
    keyed = with_village_key(df, text, aliases, key)
    dim = small_side(
        dimension.select(
            F.col("name_key").alias("_dim_key"), "village_id", "district_id", "district_name"
        )
    )
    return keyed.join(dim, F.col(key) == F.col("_dim_key"), "left").drop("_dim_key")


def lookup_within(df: DataFrame, text: Column | str, district: Column | str, village_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Attach ``state, village_id, district_id, districts`` from a raw village name and the district code written beside it.

    ``districts`` lists the districts that have a village of this name.  The written district picks among them; without one, the name must
    lie in a single district.  ``state`` is ``matched``, ``unknown`` (no such village), ``other_district`` (none in the written one)
    or ``ambiguous`` (several, none written).  The entry latest in file order wins inside a district.
    """
    usable = village_codes.where((strip("village_id") != "") & (village_key("village_name") != ""))
    latest = usable.groupBy(village_key("village_name").alias("_name"), F.col("district_id").alias("_in")).agg(F.max_by("village_id", "entry_idx").alias("_id"))
    places = latest.groupBy("_name").agg(F.array_sort(F.collect_list(F.struct("_in", "_id"))).alias("_places"))
    named = with_village_key(df.withColumn("_written", col(district)), text, aliases, "_key")
    joined = named.join(small_side(places), F.col("_key") == F.col("_name"), "left")
    fitting = F.filter("_places", lambda p: F.col("_written").isNull() | (p["_in"] == F.col("_written")))
    state = (
        F.when(F.col("_places").isNull(), "unknown")
        .when(F.size("_fitting") == 1, "matched")
        .when(F.size("_fitting") == 0, "other_district")
        .otherwise("ambiguous")
    )
    found = joined.withColumn("_fitting", fitting).withColumn("state", state).withColumn("_one", F.when(F.col("state") == "matched", F.get("_fitting", F.lit(0))))
    return (
        found.withColumn("village_id", F.col("_one._id"))
        .withColumn("district_id", F.col("_one._in"))
        .withColumn("districts", F.coalesce("_places._in", F.array().cast("array<string>")))
        .drop("_written", "_key", "_name", "_places", "_fitting", "_one")
    )


def lookup_code(df: DataFrame, text: Column | str, dimension: DataFrame, out: str) -> DataFrame:
    """Attach ``out``: the code whose normalised name equals the normalised text (NULL if none)."""
    dim = small_side(dimension.select(F.col("name_key").alias("_code_key"), F.col("code").alias(out)))
    return df.withColumn("_text_key", village_key(col(text))).join(
        dim, F.col("_text_key") == F.col("_code_key"), "left"
    ).drop("_text_key", "_code_key")
