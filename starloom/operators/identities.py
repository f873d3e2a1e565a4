"""People who hold several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import composed
from starloom.operators.components import components


def _plain(c: Column) -> Column:
    """A name in lower case and one Unicode form, each run of white space one space, none at the ends."""
    return F.btrim(F.regexp_replace(composed(F.lower(c)), r"(?U)\s+", " "))


def name_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect names of one birth date which differ by at most one character.

    ``names`` has different rows (birth_date, name, node).  No two names are
    compared: each is listed under every text that it becomes when one character
    is dropped.  Names that lack the same place of the same text differ in that
    character only, so a group never has more names than there are characters,
    and a name that is itself such a text lacks one character of the others.
    Each group is tied to one of its names, so links grow with its size, and a
    frequent birth date is spread over as many groups as it has names.
    """
    place = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place")
    dropped = names.select("*", place).select(
        "birth_date", "place", "node", F.expr("concat(left(name, place - 1), substring(name, place + 1))").alias("rest")
    )
    replaced = dropped.groupBy("birth_date", "place", "rest").agg(F.min("node").alias("b"), F.collect_list("node").alias("_nodes"))
    replaced = replaced.where(F.size("_nodes") > 1).select(F.explode("_nodes").alias("a"), "b")
    shorter = names.select("birth_date", F.col("name").alias("rest"), F.col("node").alias("b"))
    inserted = dropped.join(shorter, ["birth_date", "rest"]).select(F.col("node").alias("a"), "b")
    return replaced.unionByName(inserted).where("a <> b")


def customer_identities(master: DataFrame) -> DataFrame:
    """Each customer of the master with the lowest customer id of the same person, and how many ids that person has.

    Two customers are one person if they share the birth date and their full
    names differ by at most one character inserted, dropped or replaced, or if
    others link them.  Case, white space around and between names and the
    Unicode form don't matter.  A customer without a birth date, or with a first
    or last name missing or blank, is linked to nobody.
    """
    first, last = _plain(F.col("first_name")), _plain(F.col("last_name"))
    known = (first != "") & (last != "") & F.col("birth_date").isNotNull()
    named = master.select("customer_id", "birth_date", F.when(known, F.concat(first, F.lit(" "), last)).alias("name"))
    names = named.where("name is not null").groupBy("birth_date", "name").agg(F.min("customer_id").alias("node"))
    people = components(name_links(names)).withColumnRenamed("id", "node")
    owners = names.join(people, "node", "left").select("birth_date", "name", F.coalesce("component_id", "node").alias("_person"))
    found = named.join(owners, ["birth_date", "name"]).select("customer_id", F.col("_person").alias("person_id"))
    # Customers without a name to compare don't take part in the join, where they would all share one key.
    found = found.unionByName(named.where("name is null").select("customer_id", F.col("customer_id").alias("person_id")))
    return found.join(found.groupBy("person_id").agg(F.count(F.lit(1)).alias("customer_count")), "person_id").select(
        "customer_id", "person_id", "customer_count"
    )
