"""The tourist dimension: keys, invented names and countries.

A tourist is a (grid cell, calling code) pair, keyed ``'<GridID>_<code>'``.
Its names are a pure function of the key (a stable draw into the name pool)
and its country a pure function of the code (a prefix match against the
calling-code table). Both lookups are small fixed tables. The name pool is
joined without hints, so Spark's size-based join selection
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) broadcasts it and would fall back to a shuffle join above the
threshold; countries come from a derived table of exactly 999 rows that is
broadcast explicitly. Per-row tables thus get names and countries by
map-side hash joins without shuffling the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.draw import stable_draw
from gridpulse.functions.keys import composite_key
from gridpulse.schemas import KEY

NAME_SEED = 42
NAME_KINDS = ("first", "last")
# E.164 country calling codes have one to three digits.
MAX_CODE_DIGITS = 3


def _key_present() -> Column:
    return F.col("GridID").isNotNull() & F.col("countrycode").isNotNull()


# ---------------------------------------------------------------- keys


def tourist_keys(bronze: DataFrame) -> DataFrame:
    """One row per non-NULL key of bronze with its cell, code and row count.

    The aggregation is partial per map task, so a hot key is pre-reduced
    before the shuffle.
    """
    return (
        bronze.where(_key_present())
        .groupBy("GridID", "countrycode")
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
        .select(composite_key("GridID", "countrycode").alias(KEY), "GridID", "countrycode", "bronze_rows")
    )


# ---------------------------------------------------------------- names


def indexed_name_pool(name_pool: DataFrame) -> DataFrame:
    """The pool with a 0-based ``idx`` per kind in ascending ``name_id`` order.

    The pool is a fixed reference list (a few thousand names), so it is
    ranked in a single partition: no shuffle stage is needed to build it.
    """
    w = Window.partitionBy("kind").orderBy("name_id")
    return name_pool.coalesce(1).select("kind", (F.row_number().over(w) - 1).alias("idx"), "name")


def name_pool_sizes(name_pool: DataFrame) -> dict[str, int]:
    """Number of names per kind (a two-row aggregate read on the driver)."""
    counts = name_pool.coalesce(1).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    return {r["kind"]: r["n"] for r in counts.collect()}


def with_names(
    df: DataFrame,
    name_pool: DataFrame,
    key_col: str = KEY,
    seed: int = NAME_SEED,
    first_col: str = "first_name",
    last_col: str = "last_name",
    memo_col: str | None = None,
) -> DataFrame:
    """Add invented names for ``key_col``: for kind k, the ``(d mod n_k)``-th
    name of kind k in ``name_id`` order, with d the draw of
    ``'<k>|<seed>|<key>'`` and n_k the number of names of kind k. NULL keys
    get NULL names.

    ``memo_col`` adds a column to the draw text before the key, so that the
    same key can get different names in different groups of that column.
    """
    sizes = name_pool_sizes(name_pool)
    for kind in NAME_KINDS:
        if not sizes.get(kind):
            raise ValueError(f"name pool has no names of kind '{kind}'")
    pool = indexed_name_pool(name_pool)
    key = F.col(key_col)
    ids = (memo_col, key_col) if memo_col else (key_col,)
    out = df
    for kind, col_name in zip(NAME_KINDS, (first_col, last_col)):
        idx_col = f"_{kind}_idx"
        idx = F.when(key.isNotNull(), F.pmod(stable_draw(kind, seed, *ids), F.lit(sizes[kind])).cast("int"))
        names = pool.where(F.col("kind") == kind).select(F.col("idx").alias(idx_col), F.col("name").alias(col_name))
        out = out.withColumn(idx_col, idx).join(names, idx_col, "left").drop(idx_col)
    return out


def tourist_names(bronze: DataFrame, name_pool: DataFrame) -> DataFrame:
    """One row per distinct non-NULL key with its invented names."""
    keys = tourist_keys(bronze).select(KEY)
    return with_names(keys, name_pool).select(KEY, "first_name", "last_name")


def names_per_record(bronze: DataFrame, name_pool: DataFrame) -> DataFrame:
    """Names in the per-record shape: one row per bronze row (NULL key, NULL
    names). No shuffle: the names come from a broadcast lookup."""
    keyed = bronze.select(composite_key("GridID", "countrycode").alias(KEY))
    return with_names(keyed, name_pool).select(KEY, "first_name", "last_name")


def names_per_partition(bronze: DataFrame, name_pool: DataFrame) -> DataFrame:
    """Per-record names remembered per input partition: a key seen in several
    partitions can get a different name in each, as with a name memo kept per
    worker. Depends on the file layout by design."""
    keyed = bronze.select(
        composite_key("GridID", "countrycode").alias(KEY),
        F.spark_partition_id().alias("_partition"),
    )
    return with_names(keyed, name_pool, memo_col="_partition").select(KEY, "first_name", "last_name")


# ---------------------------------------------------------------- countries


def code_lookup(calling_codes: DataFrame) -> DataFrame:
    """One row per calling code: its decimal text, the code, and the country
    of its main region (NULL for non-geographic codes). One aggregation: each
    code has exactly one main row, whose country the ``max`` picks. The table
    is a fixed list of a few hundred codes, aggregated in a single partition
    so that building it needs no shuffle stage. A code of more than three digits
    is an error, as no lookup would find it."""
    digits = F.col("calling_code").cast("string")
    too_long = F.raise_error(F.concat(F.lit("calling codes have one to three digits: "), digits)).cast("string")
    return (
        calling_codes.coalesce(1)
        .where(F.col("calling_code").isNotNull())
        .groupBy("calling_code")
        .agg(F.max(F.when(F.col("main_region"), F.col("country"))).alias("_country"))
        .select(
            F.when(F.length(digits) <= MAX_CODE_DIGITS, digits).otherwise(too_long).alias("_prefix"),
            F.col("calling_code").alias("_matched"),
            "_country",
        )
    )


def prefix_countries(calling_codes: DataFrame) -> DataFrame:
    """For every decimal string of one to three digits without a leading zero
    ('1' to '999'): the calling code that is a prefix of it, and that code's
    country (``_p``, ``_matched``, ``_country``; 999 rows).

    Calling codes have at most three digits, so the code matching any number
    is decided by its first three digits alone; this table answers every
    lookup with one equi-join. It is derived from the code table only, in a
    single partition, and has exactly 999 rows (each number meets at most one
    code per prefix length, the code table being grouped by code).
    """
    spark = calling_codes.sparkSession
    lookup = code_lookup(calling_codes)
    out = spark.range(1, 10**MAX_CODE_DIGITS, 1, 1).select(F.col("id").cast("string").alias("_p"))
    matched, country = None, None
    for k in range(1, MAX_CODE_DIGITS + 1):
        m, c = f"_m{k}", f"_c{k}"
        side = lookup.select(F.col("_prefix").alias(f"_k{k}"), F.col("_matched").alias(m), F.col("_country").alias(c))
        out = out.join(side, F.substring("_p", 1, k) == F.col(f"_k{k}"), "left").drop(f"_k{k}")
        matched = F.col(m) if matched is None else F.coalesce(matched, F.col(m))
        country = (
            F.when(F.col(m).isNotNull(), F.col(c))
            if country is None
            else country.when(F.col(m).isNotNull(), F.col(c))
        )
    return out.select("_p", matched.alias("_matched"), country.alias("_country"))


def with_country(
    df: DataFrame,
    calling_codes: DataFrame,
    code_col: str = "countrycode",
    country_col: str = "country",
    matched_col: str | None = None,
    on_unknown: str = "null",
) -> DataFrame:
    """Add the country of the calling code that is a decimal prefix of
    ``code_col`` (so 1246 resolves through 1, 3906 through 39).

    ``on_unknown="error"`` fails the job when a non-NULL code matches no
    calling code, instead of giving a NULL country.

    Calling codes are prefix-free, so at most one matches. Each row needs one
    left equi-join on its first three digits against :func:`prefix_countries`,
    which has exactly 999 rows by construction (every number from 1 to 999,
    each joined to at most one code), so it is broadcast explicitly: the
    optimizer's size estimate for that derived table is far too high, and no
    row of ``df`` should be shuffled for it. No match, or a non-geographic
    code, gives NULL.
    """
    digits = F.col(code_col).cast("string")
    out = df.withColumn("_p", F.substring(digits, 1, MAX_CODE_DIGITS)).join(
        F.broadcast(prefix_countries(calling_codes)), "_p", "left"
    )
    matched, country = F.col("_matched"), F.col("_country")
    if on_unknown == "error":
        unmatched = F.col(code_col).isNotNull() & matched.isNull()
        message = F.concat(F.lit("calling code matches no known code: "), F.col(code_col).cast("string"))
        country = F.when(unmatched, F.raise_error(message).cast("string")).otherwise(country)
    elif on_unknown != "null":
        raise ValueError("on_unknown must be 'null' or 'error'")
    new = {country_col: country}
    if matched_col:
        new[matched_col] = matched
    return out.withColumns(new).drop("_p", "_matched", "_country")


def tourist_country(bronze: DataFrame, name_pool: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """The silver tourist table: one row per key with names and country."""
    keys = tourist_keys(bronze).select(KEY, "countrycode")
    named = with_names(keys, name_pool)
    return with_country(named, calling_codes).select(KEY, "first_name", "last_name", "country")


def tourist_per_record(bronze: DataFrame, name_pool: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """The tourist table in the per-record shape: one row per bronze row."""
    keyed = bronze.select(composite_key("GridID", "countrycode").alias(KEY), "countrycode")
    named = with_country(with_names(keyed, name_pool), calling_codes)
    # A row without a key has no tourist, hence no country either.
    country = F.when(F.col(KEY).isNotNull(), F.col("country")).alias("country")
    return named.select(KEY, "first_name", "last_name", country)


def calling_code_country(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Every non-NULL bronze code with the calling code it begins with, that
    code's country and the number of bronze rows carrying it."""
    codes = (
        bronze.where(F.col("countrycode").isNotNull())
        .groupBy("countrycode")
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
    )
    return with_country(codes, calling_codes, matched_col="matched_code").select(
        "countrycode", "matched_code", "country", "bronze_rows"
    )


def unknown_calling_codes(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Bronze codes that resolve to no country, with the reason, rows and keys."""
    per_key = (
        bronze.where(F.col("countrycode").isNotNull())
        .groupBy("countrycode", "GridID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_code = per_key.groupBy("countrycode").agg(
        F.sum("n").alias("bronze_rows"), F.count("GridID").alias("tourist_keys")
    )
    resolved = with_country(per_code, calling_codes, matched_col="matched_code")
    return resolved.where(F.col("country").isNull()).select(
        "countrycode",
        F.when(F.col("matched_code").isNotNull(), "non_geographic").otherwise("unassigned").alias("reason"),
        "bronze_rows",
        "tourist_keys",
    )
