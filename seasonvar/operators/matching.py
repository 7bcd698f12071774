"""Match misspelt names to official ones.

Two names at most two edits apart share one of three parts of the longer or shorter one unchanged, at
nearly the same place. So names only meet where such a part agrees, not all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.functions.spelling import name_forms

MAX_EDITS = 2


def _part(name: Column, size: Column, number: Column, shift: Column, edits: int) -> Column:
    """Part ``number`` of a name of ``size`` characters, as it stands ``shift`` characters further on."""
    first = F.floor(size * number / (edits + 1)).cast("int")
    end = F.floor(size * (number + 1) / (edits + 1)).cast("int")
    place = first + shift
    return F.when((place >= 0) & (place + end - first <= F.length(name)), F.substring(name, place + 1, end - first))


def close_names(spellings: DataFrame, official: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """All pairs of plain names at most ``max_edits`` single-character edits apart.

    Both tables have a column ``plain``. Returns ``plain``, ``other`` and ``distance``, each pair once. Empty names
    match nothing.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("number")
    size, number = F.col("size"), F.col("number")
    parts = official.select(F.col("plain").alias("other")).where("other <> ''").distinct()
    parts = parts.select("other", F.length("other").alias("size"), numbers)
    parts = parts.withColumn("part", _part(F.col("other"), size, number, F.lit(0), max_edits))
    own = spellings.select("plain").where("plain <> ''").distinct()
    around = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    sought = own.select("plain", F.explode(around).alias("more"), numbers)
    sought = sought.select("plain", "number", (F.length("plain") + F.col("more")).alias("size"), F.explode(around).alias("shift"))
    sought = sought.where("size > 0").withColumn("part", _part(F.col("plain"), size, number, F.col("shift"), max_edits))
    pairs = sought.select("plain", "size", "number", "part").join(parts, ["size", "number", "part"])
    pairs = pairs.select("plain", "other").distinct()
    # Beyond the limit the distance is -1.
    distance = F.levenshtein("plain", "other", max_edits).alias("distance")
    return pairs.select("plain", "other", distance).where("distance >= 0")


def match_names(spellings: DataFrame, official: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The official name behind each spelling, despite case, accents, punctuation and small errors.

    ``spellings`` has a column ``spelling``, ``official`` a column ``official_name``. The official names that are nearest
    in plain form match if they are at most ``max_edits`` edits away; of these, those nearest with
    accents. Returns each distinct spelling with every match and its plain ``distance``, or with NULL.

    Both tables are read once, at once; their distinct names are kept in the session's checkpoint folder.
    """
    own = spellings.where("spelling is not null").distinct().select("spelling", name_forms("spelling").alias("own"))
    names = official.where("official_name is not null").distinct()
    names = names.select("official_name", name_forms("official_name").alias("its"))
    # Otherwise Spark drops the first of two distinct steps, and puts every row's name into its forms.
    own, names = own.checkpoint(eager=True), names.checkpoint(eager=True)
    plain = F.col("own.plain")
    pairs = close_names(own.select("own.plain"), names.select("its.plain"), max_edits)
    nearest = pairs.groupBy("plain").agg(F.min("distance").alias("distance"))
    pairs = pairs.join(nearest, ["plain", "distance"])
    named = pairs.join(names.select("official_name", "its", F.col("its.plain").alias("other")), "other")
    found = own.select("spelling", "own", plain.alias("plain")).join(named, "plain")
    accents = F.levenshtein("own.accented", "its.accented")
    found = found.select("spelling", "official_name", "distance", accents.alias("accents"))
    best = found.groupBy("spelling").agg(F.min("accents").alias("accents"))
    found = found.join(best, ["spelling", "accents"]).drop("accents")
    return own.select("spelling").join(found, "spelling", "left")
