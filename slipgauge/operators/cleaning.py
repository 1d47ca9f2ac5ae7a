"""Clean up site data entry errors in codes, finish dates and contractor names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    nth_value,
    regexp_replace,
    sequence,
    struct,
    udf,
    when,
)

from slipgauge.functions.conditions import flag
from slipgauge.functions.parsing import parse
from slipgauge.operators.quality import KNOWN_CODES, match_known_code
from slipgauge.operators.skew import salted_join
from slipgauge.schemas import DATE, UPDATES, Table
from slipgauge.session import checkpoint

REPAIR_COUNT_COLUMNS = ("repaired_codes", "repaired_dates", "dropped_dates")

_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def normalise_name(column: str) -> Column:
    """Upper-case a name, strip accents, and keep only Unicode letters, marks and numbers."""

    # Use a UDF because Spark has no built-in Unicode normalisation.
    @udf("string", useArrow=True)
    def normalise(name: str) -> str:
        decomposed = unicodedata.normalize("NFKD", name or "")
        upper_cased = "".join(
            c for c in decomposed if not 0x300 <= ord(c) <= 0x36F
        ).upper()
        return "".join(c for c in upper_cased if unicodedata.category(c)[0] in "LMN")

    return normalise(column)


def contractor_name_variants(projects: DataFrame) -> DataFrame:
    """Map each contractor name variant to its firm and the largest firm at edit distance 1.

    Variants with the same normalised name form one firm. Its canonical name is the variant with
    the most projects, with ties going to the name that sorts first. Names that are null or
    normalise to an empty string are excluded.
    """
    variants, firms = _group_name_variants(projects)
    enriched_firms = firms.join(_find_similar_firms(firms), "plain", "left")
    return salted_join(
        variants, enriched_firms, "plain", spread_by="contractor_name"
    ).select(
        "contractor_name",
        "firm_name",
        "project_count",
        "firm_projects",
        "firm_spellings",
        "similar_firm",
    )


def standardise_contractor_names(projects: DataFrame) -> DataFrame:
    """Replace each contractor name with its canonical firm name, or null if there is none."""
    variants, firms = _group_name_variants(projects)
    lookup = salted_join(variants, firms, "plain", spread_by="contractor_name")
    joined = salted_join(
        projects, lookup, "contractor_name", spread_by="project_id", how="left"
    )
    return joined.withColumn("contractor_name", col("firm_name")).select(
        *projects.columns
    )


def repair_rows(df: DataFrame, table: Table) -> DataFrame:
    """Repair misspelled codes and malformed finish dates in an input table."""
    return df.withColumns(_build_code_repairs(table) | _build_date_repairs(table))


def find_repaired_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the project and ``REPAIR_COUNT_COLUMNS`` per distinct row ``repair_rows`` changes."""
    date_repairs = _build_date_repairs(table).items()
    changes = (
        [
            repaired != col(name)
            for name, repaired in _build_code_repairs(table).items()
        ],
        [repaired != col(name) for name, repaired in date_repairs],
        [repaired.isNull() & (col(name) != "") for name, repaired in date_repairs],
    )
    count_cols = (
        sum(map(flag, conditions), lit(0)).alias(name)
        for name, conditions in zip(REPAIR_COUNT_COLUMNS, changes)
    )
    repair_counts = df.select(table.key, "project_id", *count_cols)
    return (
        repair_counts.where(greatest(*REPAIR_COUNT_COLUMNS) > 0)
        .distinct()
        .drop(table.key)
    )


def _build_code_repairs(table: Table) -> dict[str, Column]:
    return {
        name: coalesce(
            when(~col(name).isin(*allowed), match_known_code(name, allowed)), name
        )
        for (source_table, name), allowed in KNOWN_CODES.items()
        if source_table is table
    }


def _build_date_repairs(table: Table) -> dict[str, Column]:
    iso_date = regexp_replace("actual_finish_date", _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    valid_date = when(parse(iso_date, DATE).isNotNull(), iso_date)
    return {"actual_finish_date": valid_date} if table is UPDATES else {}


def _group_name_variants(projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    name_counts = projects.groupBy("contractor_name").agg(
        count("*").alias("project_count")
    )
    variants = checkpoint(
        name_counts.withColumn("plain", normalise_name("contractor_name"))
    )
    variants = variants.where("plain != ''")
    most_frequent = F.min(struct(-col("project_count"), "contractor_name"))
    firms = variants.groupBy("plain").agg(
        most_frequent["contractor_name"].alias("firm_name"),
        F.sum("project_count").alias("firm_projects"),
        count("*").alias("firm_spellings"),
    )
    return variants, firms


def _find_similar_firms(firms: DataFrame) -> DataFrame:
    """Find the largest firm at edit distance 1 from each normalised name, without a self-join.

    Two names are one edit apart if and only if they share a blocking key, built by replacing one
    character with a wildcard or inserting one. Block size is bounded by the alphabet size.
    """
    blocking_key = (
        "md5(concat(left(plain, cut div 2), '*', substr(plain, (cut + 1) div 2 + 1)))"
    )
    sort_key = struct(-col("firm_projects"), "firm_name")
    block_window = (
        Window.partitionBy(expr(blocking_key))
        .orderBy("standing")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    first, second = (nth_value("standing", rank).over(block_window) for rank in (1, 2))
    wildcard_positions = explode(sequence(lit(0), 2 * length("plain")))
    return (
        firms.select(
            "plain", sort_key.alias("standing"), wildcard_positions.alias("cut")
        )
        .withColumn("other", when(first != col("standing"), first).otherwise(second))
        .groupBy("plain")
        .agg(F.min("other")["firm_name"].alias("similar_firm"))
    )
