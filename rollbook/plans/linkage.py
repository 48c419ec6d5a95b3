"""Record linkage: persons across rows, and alias suggestions for unknown village names.

Both jobs avoid comparing all pairs.  Persons are the connected components of a
graph in which each row is joined to its *group keys* (the 16-digit ID, and the
name with the birth date) rather than to every other row of the group, so a
group of any size costs one edge per row.  Alias candidates are found through
shared deletion variants, which are exact for small edit distances, before the
real edit distance is computed on the few candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, text
from rollbook.operators import lookup
from rollbook.operators.components import connected_components
from rollbook.operators.joins import small_side
from rollbook.plans import register
from rollbook.session import cut_lineage
from rollbook.sources.tables import read_table

# ----------------------------------------------------------------------------- persons


def person_keys(rows: DataFrame) -> DataFrame:
    """Membership edges ``(node, group)``: a row and each key it shares with other rows.

    ``node`` is ``struct(source, row_idx)``; a group is ``i:<16-digit id>`` or
    ``n:<name>|<birth date>`` (both present).
    """
    node = F.struct("source", "row_idx").alias("node")
    by_id = rows.where(text.is_16_digits("national_id")).select(node, F.concat(F.lit("i:"), "national_id").alias("group"))
    by_name = rows.where(F.col("name").isNotNull() & F.col("birth_date").isNotNull()).select(
        node, F.concat(F.lit("n:"), "name", F.lit("|"), F.col("birth_date").cast("string")).alias("group")
    )
    return by_id.unionByName(by_name)


def with_person(rows: DataFrame) -> DataFrame:
    """``rows`` with ``first``, the least (source, row_idx) of all rows of the same person, and ``person_rows``, their number.

    Two rows are linked by an equal 16-digit ``national_id``, or by an equal ``name`` and ``birth_date``. Rows that agree in all of
    these enter the graph as one node, so repeat visits don't make it larger.
    """
    place, has_id = F.struct("source", "row_idx"), F.coalesce(text.is_16_digits("national_id"), F.lit(False))
    named = F.col("name").isNotNull() & F.col("birth_date").isNotNull()
    who = F.struct(
        F.when(has_id, F.col("national_id")).alias("national_id"),
        F.when(named, F.col("name")).alias("name"),
        F.when(named, F.col("birth_date")).alias("birth_date"),
        F.when(~has_id & ~named, place).alias("alone"),
    )
    rows = cut_lineage(rows.withColumn("who", who))
    alike = cut_lineage(rows.groupBy("who").agg(F.min(place).alias("node"), F.count("*").alias("n")))
    linked = alike.where("who.alone is null")
    members = linked.select("node.*", "who.national_id", "who.name", "who.birth_date")
    labels = cut_lineage(linked.join(connected_components(linked.select("node"), person_keys(members)), "node").select("who", "label", "n"))
    sizes = labels.groupBy("label").agg(F.sum("n").alias("person_rows"))
    several = labels.join(sizes, "label").select("who", F.col("label").alias("first"), "person_rows")
    single = rows.where("who.alone is not null").withColumn("first", F.col("who.alone")).withColumn("person_rows", F.lit(1).cast("bigint"))
    return rows.where("who.alone is null").join(several, "who").unionByName(single).drop("who")


def person_name() -> F.Column:
    """``first`` as text: source#row_idx."""
    return F.concat("first.source", F.lit("#"), F.col("first.row_idx").cast("string"))


def link_person_records(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct register row with the person it belongs to and the size of that person's group.

    Two rows are linked by an equal 16-digit national ID or by an equal name and
    birth date; persons are the connected components.  ``person`` is the least
    ``(source, row_idx)`` of the component, as ``source#row_idx``.
    """
    rows = register.register_rows(spark, root).select(
        "source",
        "row_idx",
        text.national_id("nik").alias("national_id"),
        text.normalize_name("patient_name").alias("name"),
        dates.parse_birth_date("birth_date_text").alias("birth_date"),
    )
    return with_person(rows).select("source", "row_idx", person_name().alias("person"), F.col("person_rows").alias("component_rows"))


def build_person_table(spark: SparkSession, root: str) -> DataFrame:
    """One master record per person: the value most of the person's rows carry for each field (the least on ties).

    ``id_count`` above one marks persons whose rows carry several 16-digit IDs. Equal values of a person are counted together
    before the shuffle, so a person with very many rows costs one row per different value.
    """
    needed = ["nik", "patient_name", "sex_text", "birth_date_text", "visit_date_text", "village_text"]
    lines = register.data_lines(read_table(spark, root, "visit_register"), needed)
    dim, aliases = register.village_tables(spark, root)
    typed = lookup.lookup_hierarchy(lines, "village_text", dim, aliases).select(
        "source",
        "row_idx",
        text.national_id("nik").alias("national_id"),
        text.normalize_name("patient_name").alias("name"),
        text.sex_code("sex_text").alias("sex_code"),
        dates.parse_birth_date("birth_date_text").alias("birth_date"),
        "village_id",
        dates.parse_visit_date("visit_date_text").alias("visit_date"),
    )
    values = {c: F.col(c).cast("string") for c in ("name", "sex_code", "birth_date", "village_id", "source")}
    values["national_id"] = F.when(text.is_16_digits("national_id"), F.col("national_id"))
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in values.items()])).alias("x")
    counted = (
        with_person(typed)
        .select(person_name().alias("person"), "visit_date", each)
        .where("x.value is not null")
        .groupBy("person", "x.field", "x.value")
        .agg(F.count("*").alias("count"), F.min("visit_date").alias("first_visit"), F.max("visit_date").alias("last_visit"))
    )

    def of(field: str, value: F.Column) -> F.Column:
        return F.when(F.col("field") == field, value)

    def usual(field: str) -> F.Column:
        return F.min(of(field, F.struct(-F.col("count"), "value")))["value"]

    return counted.groupBy("person").agg(
        usual("national_id").alias("national_id"),
        usual("name").alias("name"),
        usual("sex_code").alias("sex_code"),
        usual("birth_date").cast("date").alias("birth_date"),
        usual("village_id").alias("village_id"),
        F.count_if(F.col("field") == "national_id").alias("id_count"),
        F.sum(of("source", F.col("count"))).alias("records"),
        F.count_if(F.col("field") == "source").alias("files"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    )


def restore_national_ids(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose national ID is missing or not 16 digits long, with the full ID if other rows name exactly one.

    A candidate is a full ID recorded with the same name and birth date, or with the same name if dropping one of its digits
    gives the row's ID. Candidates of the first kind are counted per name and birth date and only the others are listed,
    so a name shared by very many rows makes no pairs.
    """
    lines = register.data_lines(read_table(spark, root, "visit_register"), ["nik", "patient_name", "birth_date_text"])
    rows = lines.select(
        "source",
        "row_idx",
        text.national_id("nik").alias("national_id"),
        text.normalize_name("patient_name").alias("name"),
        dates.parse_birth_date("birth_date_text").alias("birth_date"),
    )
    is_full = F.coalesce(text.is_16_digits("national_id"), F.lit(False))
    full = rows.where(is_full & F.col("name").isNotNull()).select("name", "birth_date", F.col("national_id").alias("full_id")).distinct()
    born = full.where("birth_date is not null").groupBy("name", "birth_date").agg(F.count("*").alias("_born"), F.min("full_id").alias("_born_id"))

    shorter = F.transform(F.sequence(F.lit(1), F.lit(16)), lambda i: F.concat(F.substr("full_id", F.lit(1), i - 1), F.substr("full_id", i + 1)))
    cut = full.select("name", "full_id").distinct().select("name", "full_id", F.explode(F.array_distinct(shorter)).alias("national_id"))
    broken = rows.where(~is_full)
    near = broken.select("name", "national_id", "birth_date").distinct().join(cut, ["name", "national_id"])
    other = near.join(full, ["name", "birth_date", "full_id"], "left_anti").groupBy("name", "national_id", "birth_date")
    other = other.agg(F.count("*").alias("_near"), F.min("full_id").alias("_near_id")).withColumnsRenamed({"name": "_name", "national_id": "_cut", "birth_date": "_birth"})

    same = (F.col("name") == F.col("_name")) & (F.col("national_id") == F.col("_cut")) & F.col("birth_date").eqNullSafe(F.col("_birth"))
    found = broken.join(born, ["name", "birth_date"], "left").join(other, same, "left")
    # A name without a birth date is no member of ``born``, so its IDs all count as near ones.
    candidates = F.coalesce("_born", F.lit(0)) + F.coalesce("_near", F.lit(0))
    return found.select(
        "source", "row_idx", "national_id", F.when(candidates == 1, F.coalesce("_born_id", "_near_id")).alias("restored_id"), candidates.alias("candidates")
    )


# ----------------------------------------------------------------------------- village aliases


def deletion_variants(key: str, max_distance: int) -> F.Column:
    """Deletion variants of ``key`` up to ``max_distance`` deletions (0, 1 or 2)."""
    k = F.col(key)
    if max_distance <= 0:
        return F.array(k)
    d1 = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(k), F.lit(1))),
        lambda i: F.concat(F.substr(k, F.lit(1), i - 1), F.substr(k, i + 1)),
    )
    if max_distance == 1:
        return F.array_distinct(F.concat(F.array(k), d1))
    d2 = F.flatten(
        F.transform(
            d1,
            lambda x: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
                lambda j: F.concat(F.substr(x, F.lit(1), j - 1), F.substr(x, j + 1)),
            ),
        )
    )
    return F.array_distinct(F.concat(F.array(k), d1, d2))


def nearest_names(queries: DataFrame, names: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each ``query`` key, the ``name`` keys at the least edit distance, when it is <= max_distance.

    If two strings are within edit distance d, deleting at most d characters from
    each makes them equal, so every such pair shares a deletion variant: joining
    on variants finds all candidates, and no pair without one is ever compared.
    """
    if max_distance > 2:
        raise ValueError("deletion variants are generated for distances up to 2")
    qv = queries.select("query", F.explode(deletion_variants("query", max_distance)).alias("v"))
    nv = small_side(names.select("name", F.explode(deletion_variants("name", max_distance)).alias("v")))
    pairs = qv.join(nv, "v").select("query", "name").distinct()
    scored = pairs.select("query", "name", F.levenshtein("query", "name").alias("distance")).where(
        F.col("distance") <= max_distance
    )
    best = scored.groupBy("query").agg(F.min("distance").alias("_min"))
    return scored.join(best, "query").where(F.col("distance") == F.col("_min")).drop("_min")


def suggest_village_aliases(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Official village names nearest (edit distance <= ``max_distance``) to each unmatched name."""
    unmatched = register.unmatched_village_names(spark, root)
    official = lookup.prepare_village_dimension(read_table(spark, root, "village_codes")).select(
        F.col("name_key").alias("name")
    )
    near = nearest_names(unmatched.select(F.col("village_key").alias("query")), official, max_distance)
    return near.join(unmatched, near["query"] == unmatched["village_key"]).select(
        "village_key", F.col("name").alias("suggestion"), F.col("distance").cast("int").alias("distance"), "rows"
    )
