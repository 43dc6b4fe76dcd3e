"""Range-partition a table by key so that long-running jobs can be resumed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType, StringType

from tremorbook.functions.rows import quoted

# None means unbounded.
type Bound = str | int | None

# These cap the size of the sample collected to the driver, and therefore of the bounds.
MAX_PARTITIONS = 256
_SAMPLES_PER_PARTITION = 256
_BOUND_CHARACTERS = 128


def compute_range_bounds(
    df: DataFrame, key: str, num_partitions: int, max_rows: int
) -> list[Bound]:
    """Return ascending bounds for up to ``num_partitions`` key ranges of similar size.

    ``df`` must have unique keys and at most ``max_rows`` rows. The first and last bounds are None.
    The rest are sampled from the key column and only affect load balancing: every key falls in
    exactly one range. A single partition needs no scan, and only string and integer keys are split.
    """
    num_partitions, key_type = (
        min(num_partitions, MAX_PARTITIONS),
        df.schema[key].dataType,
    )
    if num_partitions < 2 or not isinstance(key_type, StringType | IntegralType):
        return [None, None]
    key_col = col(quoted(key))
    sample_size = num_partitions * _SAMPLES_PER_PARTITION
    bound_col = (
        key_col.substr(1, _BOUND_CHARACTERS)
        if isinstance(key_type, StringType)
        else key_col
    )
    is_sampled = pmod(xxhash64(key_col), lit(max(max_rows // sample_size, 1))) == 0
    sample_df = (
        df.filter(key_col.isNotNull() & is_sampled)
        .select(bound_col)
        .limit(4 * sample_size)
    )
    sample = sorted(value for (value,) in sample_df.collect())
    split_indices = {
        len(sample) * i // num_partitions for i in range(num_partitions)
    } - {0}
    return [None, *sorted({sample[index] for index in split_indices}), None]


def in_range(key: str, low: Bound, high: Bound) -> Column:
    """Return a predicate for ``low <= key < high``. Null keys sort before all others."""
    key_col = col(quoted(key))
    is_below_high = lit(True) if high is None else key_col < high
    return (
        key_col.isNull() | is_below_high
        if low is None
        else (key_col >= low) & is_below_high
    )
