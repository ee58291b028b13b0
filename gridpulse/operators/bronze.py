"""Bronze layer: impute unknown calling codes, fill missing measures, sample.

All three are per-row (narrow) transformations: no shuffle, no state, and
every random choice is a stable draw from the row's own values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.draw import DRAW_RANGE, stable_draw, weighted_choice
from gridpulse.schemas import ACTIVITY_COLUMNS, MEASURES
from gridpulse.sources.csv_files import rebalance

# Replacement codes for the unknown code 0 and their shares in basis points:
# 48 Poland 20%, 49 Germany 32%, 30 Greece 28.8%, 33 France 15.36%,
# 32 Belgium 3.84%.
IMPUTE_CODES = (48, 49, 30, 33, 32)
IMPUTE_WEIGHTS_BP = (2000, 3200, 2880, 1536, 384)
IMPUTE_SEED = 42
UNKNOWN_CODE = 0


def imputed_code(
    id_cols: Sequence[str] = ("GridID", "TimeInterval"),
    codes: Sequence[int] = IMPUTE_CODES,
    weights_bp: Sequence[int] = IMPUTE_WEIGHTS_BP,
    seed: int = IMPUTE_SEED,
):
    """The replacement code a row would get, from the draw 'impute|seed|ids'."""
    return weighted_choice(stable_draw("impute", seed, *id_cols), codes, weights_bp)


def impute_country_code(
    df: DataFrame,
    id_cols: Sequence[str] = ("GridID", "TimeInterval"),
    codes: Sequence[int] = IMPUTE_CODES,
    weights_bp: Sequence[int] = IMPUTE_WEIGHTS_BP,
    seed: int = IMPUTE_SEED,
    code_col: str = "countrycode",
    sentinel: int = UNKNOWN_CODE,
) -> DataFrame:
    """Replace the unknown code ``sentinel`` by a stable weighted choice.

    Rows with equal ``id_cols`` get the same code. Other codes, NULL
    included, pass through; the column stays an integer.
    """
    code = F.col(code_col)
    new = F.when(code == F.lit(sentinel), imputed_code(id_cols, codes, weights_bp, seed)).otherwise(code)
    return df.withColumn(code_col, new.cast("int"))


def fill_measures(df: DataFrame, columns: Sequence[str] = MEASURES, value: float = 0.0) -> DataFrame:
    """Set NULL and NaN to ``value`` in the measure columns only."""
    return df.withColumns(
        {c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(float(value))) for c in columns}
    )


def build_bronze(raw: DataFrame, partitions: int | None = None, seed: int = IMPUTE_SEED) -> DataFrame:
    """Raw activity to bronze: impute code 0, fill measures, keep every row.

    ``partitions`` optionally spreads the rows round-robin over that many
    partitions before writing; by default no shuffle is added, since the
    transformation is row-local and the scan is already split by file size.
    """
    out = raw.transform(impute_country_code, seed=seed).transform(fill_measures)
    return rebalance(out.select(*ACTIVITY_COLUMNS), partitions)


def imputed_code_shares(raw: DataFrame) -> DataFrame:
    """Audit of the imputation: rows of code 0 per replacement code and share."""
    zero = raw.where(F.col("countrycode") == UNKNOWN_CODE).select(imputed_code().alias("imputed_code"))
    counts = zero.groupBy("imputed_code").agg(F.count(F.lit(1)).alias("row_count"))
    # At most five rows; the total is a window over that tiny result.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        F.col("imputed_code").cast("int"),
        "row_count",
        (F.col("row_count") / total).alias("share"),
    )


def sample_activity(
    raw: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    id_cols: Sequence[str] = ("GridID", "TimeInterval", "countrycode"),
) -> DataFrame:
    """Reproducible sample: keep a row when its draw is below ``fraction * 2**32``.

    Unlike ``DataFrame.sample`` the choice depends only on the row's values,
    not on partitioning or order; rows with equal ids are kept together.
    """
    return raw.where(stable_draw("sample", seed, *id_cols) < F.lit(fraction * DRAW_RANGE))
