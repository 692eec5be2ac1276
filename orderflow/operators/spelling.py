"""Proper names for values that people have typed: case, stray spaces and typing errors undone.

Two names that are one typing error apart are equal once a letter is left out of one or of
both. So names are never compared all with all: each is looked up by what is left of it
without one of its letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.rules import trimmed

#: How many times as frequent a name must be for a close one to be a typing error of it.
MIN_RATIO = 10


def _without(text: str, place: str) -> Column:
    """The text without its letter at ``place``, counted from 1; all of it for place 0."""
    return F.expr(f"if({place} = 0, {text}, concat(substring({text}, 1, {place} - 1), substring({text}, {place} + 1)))")


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of ``names`` (``form``, ``weight``) one error apart where the other is much more frequent.

    An error is a letter too many, a missing one, a wrong one or two neighbours swapped.
    Returns ``form`` and the other's ``other`` and ``other_weight``, sometimes more than once.
    """
    cut = names.select("form", "weight", F.explode(F.expr("sequence(0, char_length(form))")).alias("place"))
    cut = cut.select("form", "weight", "place", F.expr("substring(form, place, 1)").alias("letter"),
                     F.xxhash64(_without("form", "place")).alias("rest"))
    other = cut.select("rest", *[F.col(c).alias(f"other_{c}") for c in ("form", "weight", "place", "letter")])
    added_or_missing = F.expr("(place = 0) != (other_place = 0)")
    wrong = F.expr("place > 0 and place = other_place")
    swapped = F.expr("place > 0 and other_place > 0 and abs(place - other_place) = 1 and letter = other_letter")
    return cut.join(other, "rest").where((F.col("other_weight") >= MIN_RATIO * F.col("weight"))
                                         & (F.col("form") != F.col("other_form"))
                                         & (added_or_missing | wrong | swapped)
                                         & (_without("form", "place") == _without("other_form", "other_place"))) \
        .select("form", F.col("other_form").alias("other"), "other_weight")


def standard_names(df: DataFrame, work_dir: str, column: str = "category") -> DataFrame:
    """The proper name of every distinct value: ``raw_<column>, rows, standard_<column>, mistyped``.

    Values that differ only in case or outer white space are spellings of one form. A form is
    mistyped if one that is an error away is at least ten times as frequent. It stands for the
    most frequent of these, or for what that one stands for. The proper name is the form's most
    frequent spelling. All ties go to the first by code point, and NULL is left out.
    ``work_dir`` is a new folder for the steps in between.
    """
    spark = df.sparkSession

    def stored(part: DataFrame, name: str) -> DataFrame:
        part.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    raw = stored(df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("form", F.lower(trimmed("raw"))), "spellings")
    forms = raw.groupBy("form").agg(F.sum("rows").alias("weight"), F.min_by("raw", F.struct(-F.col("rows"), "raw")).alias("spelling"))
    target = stored(close_names(forms.select("form", "weight")).groupBy("form").agg(
        F.min_by("other", F.struct(-F.col("other_weight"), "other")).alias("target")), "targets_0")
    mistyped, step = target.select("form", F.lit(True).alias("mistyped")), 0
    # Each step doubles how far a form looks; as frequencies grow tenfold, a few are enough.
    while True:
        further = target.select(F.col("form").alias("target"), F.col("target").alias("further"))
        ahead = target.join(further, "target", "left")
        if ahead.where("further is not null").isEmpty():
            break
        step += 1
        target = stored(ahead.select("form", F.coalesce("further", "target").alias("target")), f"targets_{step}")
    named = raw.join(target, "form", "left").join(mistyped, "form", "left") \
        .withColumn("proper", F.coalesce("target", "form"))
    return named.join(forms.select(F.col("form").alias("proper"), "spelling"), "proper").select(
        F.col("raw").alias(f"raw_{column}"), "rows", F.col("spelling").alias(f"standard_{column}"),
        F.coalesce("mistyped", F.lit(False)).alias("mistyped"))


def with_standard_names(df: DataFrame, names: DataFrame, column: str = "category") -> DataFrame:
    """``df`` with every value of ``column`` replaced by its proper name."""
    proper = names.select(F.col(f"raw_{column}").alias(column), F.col(f"standard_{column}").alias("_standard"))
    return df.join(proper, column, "left").select(*[F.col("_standard").alias(c) if c == column else F.col(f"`{c}`") for c in df.columns])
