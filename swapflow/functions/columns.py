"""General-purpose column helpers."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def digest(*names: str) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so null flags are included."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in names)
    return expr(f"xxhash64({hash_args})")


def max_row_aggregates(*order_by: str) -> list[Column]:
    """Return aggregates that select the `order_by` columns of the row that sorts last by them."""
    max_row = F.max(struct(*order_by))
    return [max_row[name].alias(name) for name in order_by]


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
