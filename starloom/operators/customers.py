"""One record per customer, and the states that a customer's record went through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import matching_key
from starloom.functions.text import composed
from starloom.operators.quality import latest_customer_rows
from starloom.operators.staging import trim_spaces

# What ERP demographics keys may have in front of the customer key, longest first.
DEMOGRAPHICS_PREFIXES = ("NASA", "NAS")

# Country spellings that stand for one country, in lower case.
COUNTRY_NAMES = {
    "us": "United States",
    "usa": "United States",
    "united states": "United States",
    "uk": "United Kingdom",
    "de": "Germany",
}
GENDER_NAMES = {"m": "M", "male": "M", "f": "F", "female": "F"}


def _named(c: Column, names: dict[str, str]) -> Column:
    """The name that ``names`` gives to the text in any case, or NULL."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.lower(c))


def country_name(c: Column) -> Column:
    """A country without outer spaces, known short forms written out; blank text is NULL."""
    trimmed = F.nullif(trim_spaces(c), F.lit(""))
    return F.coalesce(_named(trimmed, COUNTRY_NAMES), trimmed)


def _agreed(rows: DataFrame, key: Column, values: dict[str, Column]) -> DataFrame:
    """Per key the one value its rows hold for each field; ``<field>_differs`` marks several different ones.

    The least and the greatest value tell whether there are several, so a key
    repeated very often is reduced inside the map tasks.
    """
    low = {f: F.min(f) for f in values}
    high = {f: F.max(f) for f in values}
    return (
        rows.select(key.alias("_key"), *[v.alias(f) for f, v in values.items()])
        .where("_key is not null")
        .groupBy("_key")
        .agg(
            *[F.when(low[f] == high[f], low[f]).alias(f) for f in values],
            *[F.coalesce(low[f] != high[f], F.lit(False)).alias(f"{f}_differs") for f in values],
        )
    )


def customer_master(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One record per customer id: the latest CRM row, completed from the ERP tables.

    ERP rows belong to a customer when the keys agree in ``matching_key`` form,
    so hyphens, spaces, case and prefixes don't matter.  Birth date and country
    come from ERP, the gender only where CRM has no 'M' or 'F'.  A field whose
    ERP rows hold several different values stays NULL and is listed in
    ``conflicts``.  Rows without a customer id are left out.
    """
    latest = latest_customer_rows(customers).where(F.col("cst_id").isNotNull())
    people = _agreed(
        demographics,
        matching_key(F.col("CID"), DEMOGRAPHICS_PREFIXES),
        {"erp_gender": _named(F.btrim("GEN", F.lit(" \t\r\n")), GENDER_NAMES), "birth_date": F.col("BDATE")},
    )
    places = _agreed(locations, matching_key(F.col("CID")), {"country": country_name(F.col("CNTRY"))})
    own = F.when(F.col("cst_gndr").isin("M", "F"), F.col("cst_gndr"))
    conflicts = {
        "gender": own.isNull() & F.col("erp_gender_differs"),
        "birth_date": F.col("birth_date_differs"),
        "country": F.col("country_differs"),
    }
    keyed = latest.withColumn("_key", matching_key(F.col("cst_key")))
    return keyed.join(people, "_key", "left").join(places, "_key", "left").select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.coalesce(own, "erp_gender").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        "birth_date",
        "country",
        F.col("cst_create_date").alias("create_date"),
        F.array_compact(F.array(*[F.when(found, F.lit(field)) for field, found in conflicts.items()])).alias("conflicts"),
    )


STATE = {
    "customer_key": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "gender": "cst_gndr",
    "marital_status": "cst_marital_status",
}


def customer_history(customers: DataFrame) -> DataFrame:
    """One row per state of a customer's CRM record, with the first and last day it was valid.

    A row describes the customer from its create date on; a missing date comes
    before all others.  Rows that change nothing continue the state before
    them, and text that differs in its Unicode form only is no change.  Of
    several rows for one day, the one with the greatest values in column order
    counts.  The last state has no ``valid_to``.

    Rows are first reduced to one per customer and day, so the windows hold a
    row per day at most, however often a customer is delivered again.
    """
    details = [c for c in customers.columns if c not in ("cst_id", "cst_create_date")]
    daily = (
        customers.where(F.col("cst_id").isNotNull())
        .select("cst_id", "cst_create_date", *[composed(F.col(c)).alias(c) for c in details])
        .groupBy("cst_id", "cst_create_date")
        .agg(F.max(F.struct(*details)).alias("_row"))
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_create_date").alias("valid_from"),
            F.struct(*[F.col("_row")[c].alias(name) for name, c in STATE.items()]).alias("_state"),
        )
    )
    in_order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    before = F.lag("_state").over(in_order)
    starts = daily.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
    # Only a customer's first state can lack a start, so a missing next start means that there is no next state.
    following = F.lead("valid_from").over(in_order)
    return starts.withColumn("_next", following).select(
        "customer_id",
        *[F.col("_state")[name].alias(name) for name in STATE],
        "valid_from",
        F.date_sub("_next", 1).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
