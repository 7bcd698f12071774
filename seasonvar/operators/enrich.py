"""Attach town populations to readings.

The readings are the large side and the town table the small one. The town table is broadcast
only after its size is checked: its row count must stay within ``max_broadcast_rows``. Beyond it
the join is a shuffled sort-merge join in which hot codes, and readings without a usable code, are
salted over many partitions.

The aggregate jobs take another route when the town table is too large to broadcast (see
:func:`seasonvar.plans.features.large_town_monthly_stats`): readings are first reduced to
per-(code, group) partial aggregates, so the shuffled join sees a handful of rows per code
however hot the code is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.functions.casts import is_plain_decimal, to_int_truncated

STRATEGIES = ("auto", "broadcast", "sort_merge")
# Largest town table, in rows, that is broadcast to every task. Each broadcast row holds a code
# and a population, a few tens of bytes.
MAX_BROADCAST_ROWS = 2_000_000
# In the shuffled join, a code with more readings than this is hot: it is split into parts of about
# this many readings, and its town rows are copied to each part.
HOT_KEY_ROWS = 1_000_000
# Most hot codes that are split, the largest ones; they are broadcast, so they must stay bounded.
MAX_HOT_KEYS = 100_000

# Stands for no code in a broadcast join: no 32-bit town code equals it.
_NO_CODE = 1 << 40

_KEY = "_town_key"
_SALT = "_salt"
_JOINED_COLUMNS = ("CodePostal", "Date", "Communes", "Temperature", "year", "month", "Population")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count: each task counts its own rows and only one number per task is shuffled. A
    limit-then-count would stop early, but it funnels up to ``max_rows`` rows from every task
    through one partition, which is ruinous exactly when the table is too large.
    """
    return df.count() <= max_rows


def choose_strategy(dim: DataFrame, strategy: str, max_rows: int = MAX_BROADCAST_ROWS) -> str:
    """Resolve ``auto`` to ``broadcast`` or ``sort_merge`` by the measured size of ``dim``.

    A forced broadcast of a larger table is refused: it would have to fit into every task.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "sort_merge":
        return strategy
    if fits_broadcast(dim, max_rows):
        return "broadcast"
    if strategy == "broadcast":
        raise ValueError(f"the town table has more than {max_rows} rows; join it with sort_merge")
    return "sort_merge"


def reading_key(code_match: str = "int", code_column: str = "CodePostal") -> Column:
    """The reading's join key: its code text by the integer rule, or the text itself."""
    if code_match == "int":
        return to_int_truncated(code_column)
    if code_match == "text":
        return F.col(code_column)
    raise ValueError(f"unknown code match {code_match!r}")


def _keyed_dimension(towns: DataFrame) -> DataFrame:
    return towns.where(F.col("CodePostal").isNotNull()).select(
        F.col("CodePostal").alias(_KEY), "Population"
    )


def left_join_enrich(
    readings: DataFrame,
    towns: DataFrame,
    strategy: str = "auto",
    code_match: str = "int",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left outer join of cleaned readings to the cleaned town table.

    Each reading pairs with every town row whose ``CodePostal`` equals the reading's code, so
    repeated town codes repeat the reading; a reading with no match (NULL, unknown or
    non-numeric code) appears once with NULL ``Population``. Returns ``CodePostal`` (the
    reading's text), ``Date, Communes, Temperature, year, month, Population``.

    ``strategy`` is ``broadcast``, ``sort_merge`` or ``auto`` (broadcast when the town table
    has at most ``max_broadcast_rows`` rows). The sort-merge join splits codes with more than
    ``hot_rows`` readings (see :func:`salted_merge_join`).
    """
    dim = _keyed_dimension(towns)
    how = choose_strategy(dim, strategy, max_broadcast_rows)
    facts = readings.withColumn(_KEY, reading_key(code_match))
    return _left_join(facts, dim, how, hot_rows, max_hot_keys).select(*_JOINED_COLUMNS)


def _left_join(
    facts: DataFrame,
    dim: DataFrame,
    how: str,
    hot_rows: int = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    if how == "broadcast":
        return facts.join(F.broadcast(dim), _KEY, "left")
    return salted_merge_join(facts, dim, "left", hot_rows, max_hot_keys)


def hot_keys(
    facts: DataFrame, hot_rows: int = HOT_KEY_ROWS, max_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """The join keys held by more than ``hot_rows`` facts, and into how many parts to split each.

    Returns at most ``max_keys`` keys. If more are hot, those stay out that hold less than an even
    share, one in ``max_keys``, of all hot facts: no more than ``max_keys`` keys can hold that much.

    The count reads only the key's source columns and combines map-side, so it costs a fraction of
    the join. It is checkpointed to the session's checkpoint folder, so it runs once.
    """
    counts = facts.where(F.col(_KEY).isNotNull()).groupBy(_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > F.lit(hot_rows)).checkpoint(eager=True)
    held = hot.agg(F.sum("_rows")).first()[0] or 0
    largest = hot.where(F.col("_rows") * F.lit(max_keys) >= F.lit(held))
    return largest.select(_KEY, F.ceil(F.col("_rows") / F.lit(hot_rows)).alias("_parts"))


def salted_merge_join(
    facts: DataFrame,
    dim: DataFrame,
    how: str,
    hot_rows: int = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Shuffled sort-merge join on key and salt, which splits each hot key by its size.

    A fact of a hot key gets the salt of one of the key's parts, and each dimension row of that
    key is copied once per part, so every fact still meets every dimension row of its key exactly
    once. Facts without a key match nothing and are spread evenly. Other keys have salt 0.

    The salt is a hash of the fact's values and of its input partition: a recomputed task gives the
    same salts, and equal facts from different partitions are spread too.
    """
    hot = hot_keys(facts, hot_rows, max_hot_keys)
    any_hot = not hot.isEmpty()

    def with_parts(side: DataFrame) -> DataFrame:
        if any_hot:
            # At most max_hot_keys rows: a proven bound for the broadcast.
            return side.join(F.broadcast(hot), _KEY, "left")
        return side.withColumn("_parts", F.lit(None).cast("long"))

    spread = F.xxhash64(*[F.col(c) for c in facts.columns], F.spark_partition_id())
    salt = F.when(F.col(_KEY).isNull(), spread).otherwise(
        F.coalesce(F.pmod(spread, F.col("_parts")), F.lit(0))
    )
    salted_facts = with_parts(facts).withColumn(_SALT, salt).drop("_parts")
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_parts"), F.lit(1)) - 1)
    salted_dim = with_parts(dim).withColumn(_SALT, F.explode(copies)).drop("_parts")
    return salted_facts.join(salted_dim.hint("merge"), [_KEY, _SALT], how).drop(_SALT)


def large_town_rows(
    readings: DataFrame,
    towns: DataFrame,
    threshold: int = 1000,
    strategy: str = "auto",
    code_match: str = "int",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Readings of towns with at least ``threshold`` residents, with their population.

    The same rows as :func:`left_join_enrich` followed by the population filter; the filter is
    applied to the town table first, so the join is an inner join with a smaller build side.
    """
    kept = towns.where(F.col("Population") >= F.lit(threshold))
    dim = _keyed_dimension(kept)
    how = choose_strategy(dim, strategy, max_broadcast_rows)
    facts = readings.withColumn(_KEY, reading_key(code_match)).where(F.col(_KEY).isNotNull())
    if how == "broadcast":
        joined = facts.join(F.broadcast(dim), _KEY, "inner")
    else:
        joined = salted_merge_join(facts, dim, "inner", hot_rows)
    return joined.select(*_JOINED_COLUMNS)


def large_town_keys(towns: DataFrame, threshold: int = 1000) -> DataFrame:
    """One row per town row with at least ``threshold`` residents: just its join key.

    Repeated codes stay repeated, which is what makes a reading that matches two town rows count
    twice downstream.
    """
    kept = towns.where(F.col("Population") >= F.lit(threshold))
    return _keyed_dimension(kept).select(_KEY)


def join_large_towns(
    rows: DataFrame,
    keys: DataFrame,
    how: str,
    code_match: str = "int",
) -> DataFrame:
    """Inner join of keyed rows to :func:`large_town_keys`, broadcasting the keys if asked."""
    key = reading_key(code_match)
    if how == "broadcast" and code_match == "int":
        # With a key that is never NULL, Spark adds no filter that would type each code once more.
        facts = rows.withColumn(_KEY, F.coalesce(key.cast("long"), F.lit(_NO_CODE)))
        side = F.broadcast(keys.select(F.col(_KEY).cast("long")))
    else:
        facts = rows.withColumn(_KEY, key).where(F.col(_KEY).isNotNull())
        side = F.broadcast(keys) if how == "broadcast" else keys.hint("merge")
    return facts.join(side, _KEY, "inner").drop(_KEY)


# Outcome classes of a reading-town pair of the enrichment join, in the order they are tested.
OUTCOMES = (
    "missing_code",
    "non_numeric_code",
    "unmatched_code",
    "unknown_population",
    "small_town",
    "large_town",
)


def join_outcome(threshold: int = 1000, code_match: str = "int") -> Column:
    """Why a row of :func:`left_join_enrich` is kept or dropped by the population filter."""
    code = F.col("CodePostal")
    population = F.col("Population")
    outcome = F.when(code.isNull(), F.lit(OUTCOMES[0]))
    if code_match == "int":
        outcome = outcome.when(~is_plain_decimal(code), F.lit(OUTCOMES[1]))
    return (
        outcome.when(population.isNull() & ~F.col("_matched"), F.lit(OUTCOMES[2]))
        .when(population.isNull(), F.lit(OUTCOMES[3]))
        .when(population < F.lit(threshold), F.lit(OUTCOMES[4]))
        .otherwise(F.lit(OUTCOMES[5]))
    )


def enrichment_coverage(
    readings: DataFrame,
    towns: DataFrame,
    threshold: int = 1000,
    strategy: str = "auto",
    code_match: str = "int",
) -> DataFrame:
    """Rows of the enrichment join per outcome, and how many distinct code texts each involves.

    Returns ``outcome, rows, codes``, one row per outcome that occurs: a reading with no town
    counts once under ``missing_code``, ``non_numeric_code`` or ``unmatched_code``; a reading
    matching town rows counts once per matched row, as ``unknown_population``, ``small_town``
    or ``large_town``. Only ``large_town`` rows reach the variability features. A grouped
    count with a handful of groups, combined map-side.
    """
    dim = _keyed_dimension(towns).withColumn("_matched", F.lit(True))
    how = choose_strategy(dim, strategy)
    facts = readings.withColumn(_KEY, reading_key(code_match))
    joined = _left_join(facts, dim, how).withColumn(
        "_matched", F.coalesce(F.col("_matched"), F.lit(False))
    )
    return joined.groupBy(join_outcome(threshold, code_match).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CodePostal").alias("codes"),
    )
