"""Column expressions for raw on-chain amounts, unit conversions and trade directions.

Raw amounts use the whole 64-bit range, so even `abs` can overflow. Exact arithmetic uses
`decimal(38,0)`, and human-readable amounts use doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, try_divide, when
from pyspark.sql.types import DecimalType

from swapflow.functions.columns import ColumnOrName, as_column

# The mint of the native coin, the raw units in one SOL, and the decimals assumed for any token.
NATIVE_MINT = "So11111111111111111111111111111111111111112"
LAMPORTS_PER_SOL = 10**9
ASSUMED_DECIMALS = 6

BUY = "B"
SELL = "S"

EXACT_DECIMAL = DecimalType(38, 0)
_MIN_BIGINT = -(2**63)


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to `decimal(38,0)` so that sums and differences cannot overflow."""
    return as_column(value).cast(EXACT_DECIMAL)


def abs_decimal(value: ColumnOrName) -> Column:
    """Return the absolute value of a raw amount as an exact decimal."""
    return F.abs(to_exact_decimal(value))


def abs_bigint(value: ColumnOrName) -> Column:
    """Return the absolute value as a bigint, or null for the minimum bigint, which overflows."""
    return when(as_column(value) != _MIN_BIGINT, F.abs(value))


def to_sol(lamports: ColumnOrName) -> Column:
    """Convert lamports to SOL, preserving the sign."""
    return as_column(lamports).cast("double") / float(LAMPORTS_PER_SOL)


def to_tokens(raw_amount: ColumnOrName) -> Column:
    """Convert raw token units to tokens using `ASSUMED_DECIMALS`, preserving the sign."""
    return as_column(raw_amount).cast("double") / float(10**ASSUMED_DECIMALS)


def usdt_value() -> Column:
    """Return a trade's absolute USDT value from its `lamports` and `sol_price`."""
    return F.abs(to_sol("lamports")) * col("sol_price")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def all_positive(*columns: str) -> Column:
    """Return true if all the columns are non-null and greater than 0."""
    condition = lit(True)
    for name in columns:
        condition &= col(name) > 0
    return condition


def pool_price() -> Column:
    """Return the post-swap pool price in SOL per token."""
    return safe_divide(to_sol("native_after"), to_tokens("token_after")).alias(
        "price_sol"
    )


def digit_count(value: ColumnOrName) -> Column:
    """Count the decimal digits of an integer. The result is exact even near powers of ten."""
    return length(abs_decimal(value).cast("string"))


def within_one_percent(value: Column, of: Column) -> Column:
    """Return true if the exact amount `value` is within 1% of the reference amount `of`."""
    return F.abs(value - of) * 100 <= of


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows that satisfy `where`, returning 0 instead of null."""
    filtered_value = (
        as_column(value) if where is None else when(where, as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def is_buy(direction: ColumnOrName = "direction") -> Column:
    """Return true if the token was bought."""
    return as_column(direction) == BUY


def is_sell(direction: ColumnOrName = "direction") -> Column:
    """Return true if the token was sold."""
    return as_column(direction) == SELL


def has_direction(direction: ColumnOrName = "direction") -> Column:
    """Return true if the direction is exactly B or S, and false (never null) otherwise."""
    return as_column(direction).isNotNull() & as_column(direction).isin(BUY, SELL)
