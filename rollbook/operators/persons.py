"""Persons: voter ids that likely belong to one person who registered again under a new id.

Two voter ids are linked when they share a birth date and one name, and the other name
differs by one character at most. Names are never compared pair by pair. Each name is
spelled out with every single character left out, and equal spellings meet:

* both without the character at one place: the names are equal or differ there;
* one name whole, the other without a character: the other has one more.

All ids that meet at a spelling are linked to the least id among them, so a common name
gives one link for each id. Only ids that share a birth date and a name with another id
are spelled out.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators.households import connected_components
from rollbook.operators.skew import spread_join
from rollbook.sources.store import TableStore


def plain_letters(name: str) -> str:
    """Upper-case letters of a name, without accents, spaces, hyphens or other marks."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c).startswith("L")).upper()


@F.pandas_udf(T.StringType())
def _plain_letters(names: pd.Series) -> pd.Series:
    return names.map(plain_letters, na_action="ignore")


def identities(roll: DataFrame) -> DataFrame:
    """Different ``(voter_id, birth_date, first, last)`` of all rows that have both names and a birth date."""
    found = roll.select("voter_id", "birth_date", "name_first", "name_last").filter("birth_date != ''").dropna().distinct()
    plain = found.select("voter_id", "birth_date", _plain_letters("name_first").alias("first"), _plain_letters("name_last").alias("last"))
    return plain.filter("first != '' AND last != ''").distinct()


def person_links(people: DataFrame, store: TableStore) -> DataFrame:
    """Links ``(a, b)`` between voter ids whose connected sets are the persons."""
    either = F.array(
        F.struct(F.lit("first").alias("same"), F.col("first").alias("name"), F.col("last").alias("other")),
        F.struct(F.lit("last").alias("same"), F.col("last").alias("name"), F.col("first").alias("other")),
    )
    store.write("person_names", people.select("voter_id", "birth_date", F.inline(either)))
    names, key = store.read("person_names"), ["birth_date", "same", "name"]
    shared = names.groupBy(*key).agg(F.min("voter_id").alias("least"), F.max("voter_id").alias("greatest")).filter("least != greatest")
    names = spread_join(names, shared.select(*key), key)

    # Place 0 stands for names of different lengths; only a whole name may be the hub there.
    shorter = "transform(sequence(1, length(other)), i -> struct({at} AS at, concat(left(other, i - 1), substring(other, i + 1)) AS spelling, {hub} AS hub))"
    spellings = F.concat(
        F.expr("array(struct(0 AS at, other AS spelling, true AS hub))"), F.expr(shorter.format(at="0", hub="false")), F.expr(shorter.format(at="i", hub="true"))
    )
    spelled, key = names.select("voter_id", *key, F.inline(spellings)), [*key, "at", "spelling"]
    hubs = spelled.groupBy(*key).agg(F.min(F.when(F.col("hub"), F.col("voter_id"))).alias("b")).filter("b IS NOT NULL")
    return spread_join(spelled, hubs, key).filter("voter_id != b").select(F.col("voter_id").alias("a"), "b").distinct()


def person_index(roll: DataFrame, store: TableStore) -> DataFrame:
    """Per voter id: the least voter id of its person and how many ids the person has.

    Ids without a usable name and birth date are persons of their own.
    """
    persons = connected_components(person_links(identities(roll), store), store, "person_edges").withColumnRenamed("node", "voter_id")
    voters = roll.select("voter_id").distinct().join(persons, "voter_id", "left")
    store.write("person_members", voters.select("voter_id", F.coalesce("component", "voter_id").alias("person_id")))
    members = store.read("person_members")
    sizes = members.groupBy("person_id").agg(F.count(F.lit(1)).alias("voter_ids"))
    return spread_join(members, sizes, ["person_id"]).select("voter_id", "person_id", "voter_ids")
