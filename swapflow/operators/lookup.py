"""Joins between a large fact table and a much smaller dimension table of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from swapflow.functions.columns import quoted_column, temp_column_name
from swapflow.storage import files
from swapflow.storage.scratch import StagedData, stage

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Skip the size estimation job when the files are at least this many times smaller than the limit.
UNMEASURED_SAFETY_FACTOR = 64
ROWS_PER_SALT = 500_000

_HASH_TABLE_BYTES_PER_ROW = 48


class Dimension:
    """A dimension table with one or a few rows per `key`, staged once to measure its size.

    If it fits within `BROADCAST_LIMIT_BYTES` in memory, it is broadcast and the fact table is not
    shuffled. Otherwise both sides are shuffled, with hot keys salted according to their fact count.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        staged = stage(df)
        self.rows = staged.rows
        self.key = key
        self.is_small = _fits_in_memory(staged)

    def attach_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join `facts` to this table; `how` is left, inner, left_semi or left_anti.

        A large dimension requires an extra scan of the join key in `facts`, so join early.
        """
        if self.is_small:
            return self._join(facts, how)

        salt_col = f"{temp_column_name()}_salt"
        count_col = temp_column_name()
        salt_counts = facts.groupBy(self.key).agg(
            ceil(count("*") / ROWS_PER_SALT).alias(count_col)
        )
        hot_keys = Dimension(salt_counts.where(col(count_col) > 1), self.key)
        num_salts = coalesce(count_col, lit(1))
        hash_cols = [
            quoted_column(name) for name, dtype in facts.dtypes if "map<" not in dtype
        ]
        salted_facts = hot_keys._join(facts).withColumn(
            salt_col, pmod(xxhash64(*hash_cols), num_salts)
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted_dim = hot_keys._join(self.rows).withColumn(salt_col, all_salts)
        return (
            salted_facts.drop(count_col)
            .join(salted_dim.drop(count_col), [self.key, salt_col], how)
            .drop(salt_col)
        )

    def _join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        return facts.join(
            broadcast(self.rows) if self.is_small else self.rows, self.key, how
        )


def _fits_in_memory(staged: StagedData) -> bool:
    disk_bytes = files.size_in_bytes(staged.rows.sparkSession, staged.path)
    if disk_bytes > BROADCAST_LIMIT_BYTES:
        return False
    if disk_bytes * UNMEASURED_SAFETY_FACTOR <= BROADCAST_LIMIT_BYTES:
        return True
    row_bytes = (
        _estimate_memory_bytes(struct("*"), staged.rows.schema)
        + _HASH_TABLE_BYTES_PER_ROW
    )
    (memory_bytes,) = staged.rows.agg(F.sum(row_bytes)).first()
    return (memory_bytes or 0) <= BROADCAST_LIMIT_BYTES


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of `value`: an 8-byte slot plus any variable-length data."""
    slot_bytes = lit(8)
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, (ArrayType, MapType)):
        return slot_bytes + zeroifnull(
            slot_bytes * size(value) + octet_length(value.cast("string"))
        )
    return slot_bytes
