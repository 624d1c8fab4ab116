"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import null_safe_join
from meteolake.session import setting
from meteolake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Size of the id Bloom filter in 64-bit words. Only non-zero words are broadcast.
_BITMAP_WORDS = 2**21


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if a downstream filter uses them."""
    temp_name = f"_{uuid4().hex}"
    # Predicate pushdown inlines a plain projection into downstream filters, but does not inline a generator.
    with_struct = rows.withColumn(temp_name, F.explode(F.array(struct_column)))
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared directory and clean up the resulting shuffle files."""
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(rows, label)


def sift(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``ids`` on ``column``, shuffling neither.

    Uses a single-hash Bloom filter of bounded size. More ids mean more false positives for an exact join to remove.
    """

    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        hashed = F.xxhash64(df[column].cast("long"))
        return F.pmod(F.shiftright(hashed, 6), _BITMAP_WORDS), F.call_function(
            "shiftleft", F.expr("1L"), hashed % 64
        )

    word_index, bit_mask = get_word_and_mask(ids)
    bitmap = F.broadcast(
        ids.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = get_word_and_mask(rows)
    is_set = (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")


def with_prefix_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    range_id: Column,
    order_by: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add per-group sums of ``value_column`` over preceding rows (``before``) and rows with the same sort key (``tied``).

    ``range_id`` numbers consecutive ranges of the ``order_by`` ordering. Each range is sorted independently and
    offset by the totals of the preceding ranges, so no task holds an entire group. ``rows`` is scanned twice.
    """
    rows = rows.withColumn("_range", range_id)
    keys = [*group_by, "_range"]
    range_totals = rows.groupBy(*keys).agg(F.sum(value_column).alias("_total"))
    range_offset = F.sum("_total").over(
        Window.partitionBy(*group_by).orderBy("_range")
    ) - F.col("_total")
    range_window = Window.partitionBy(*keys).orderBy(*order_by)
    tied_sum = F.sum(value_column).over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    with_offsets = null_safe_join(
        rows, range_totals.select(*keys, range_offset.alias("_earlier")), keys
    )
    sums = {
        "before": F.col("_earlier") + F.sum(value_column).over(range_window) - tied_sum,
        "tied": tied_sum,
    }
    return with_offsets.withColumns(sums).drop("_range", "_earlier")
