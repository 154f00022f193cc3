"""Pairs of products whose names differ only in writing: case, spaces, accents or a typing error.

Names are compared in a plain form.  Two forms within ``max_distance`` edits
share a text that is left after deleting at most that many characters from
each, so names meet through such texts and never all against all; the exact
edit distance then decides.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def plain_form(name: str) -> str:
    """``name`` without accents, in lower case, with single spaces between words."""
    marked = unicodedata.normalize("NFD", name)
    bare = "".join(c for c in marked if unicodedata.category(c) != "Mn")
    return re.sub(SPACE, " ", bare.lower()).strip(" ")


def plain_forms(name: Column) -> Column:
    """``plain_form`` of a column; Spark has no function that splits accents from letters."""
    @F.pandas_udf("string")
    def forms(names: pd.Series) -> pd.Series:
        return names.map(plain_form, na_action="ignore")

    return forms(name)


def _shortened(forms: DataFrame, times: int) -> DataFrame:
    """Every form with each text left after deleting up to ``times`` characters, hashed as ``rest``."""
    left = forms.select("form", F.col("form").alias("rest"))
    found = left
    for _ in range(times):
        places = F.sequence(F.lit(1), F.length("rest"))
        without = lambda i: F.concat(F.substring("rest", F.lit(1), i - 1), F.substring("rest", i + 1, F.length("rest")))
        left = left.where(F.length("rest") > 0).select(
            "form", F.explode(F.array_distinct(F.transform(places, without))).alias("rest"))
        found = found.union(left)
    return found.select("form", F.xxhash64("rest").alias("rest")).distinct()


def near_equal_names(products: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pairs ``id_a < id_b`` with different names at most ``max_distance`` edits apart in plain form.

    Digits must be equal, since numbers tell models apart.  Products without a
    name are in no pair; pairs are judged one by one, not chained.
    """
    names = products.select("name").where(F.col("name").isNotNull()).distinct().select(
        "name", plain_forms(F.col("name")).alias("form")).checkpoint()
    keys = _shortened(names.select("form").distinct(), max_distance).withColumn(
        "digits", F.regexp_replace("form", "[^0-9]", ""))
    other = keys.select(F.col("form").alias("other_form"), "digits", "rest")
    forms = (keys.join(other, ["digits", "rest"]).where(F.col("form") <= F.col("other_form"))
             .select("form", "other_form").distinct()
             .withColumn("distance", F.levenshtein("form", "other_form", max_distance))
             .where(F.col("distance") >= 0))
    same_form = F.col("form") == F.col("other_form")
    alike = (forms.join(names, "form")
             .join(names.select(F.col("name").alias("other_name"), F.col("form").alias("other_form")), "other_form")
             .where(~same_form | (F.col("name") < F.col("other_name"))))
    ids = products.select("id", "name").distinct()
    pairs = (alike.join(ids, "name")
             .join(ids.select(F.col("id").alias("other_id"), F.col("name").alias("other_name")), "other_name")
             .where(F.col("id") != F.col("other_id")))
    one, two = F.struct("id", "name"), F.struct(F.col("other_id").alias("id"), F.col("other_name").alias("name"))
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), "distance").select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "distance")
