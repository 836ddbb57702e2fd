"""Find definite orphans in a ledger using a Bloom filter of all order ids.

A single bit array for all ids would exceed executor memory, so the filter is a table of blocks. An
id sets two bits in each of the four words of one block: building is an aggregation and probing is
a join. At two bytes per id, the false positive rate is about 1 in 700.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.workspace import save_output

IDS_PER_BLOCK = 16
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `order_id_filter` for later ledgers, and return this ledger's definite orphans."""
    id_filter = save_output(
        build_id_filter(read_lines(spark, data_dir)), output_dir, "order_id_filter"
    )
    return find_definite_orphans(read_ledger(spark, data_dir), id_filter).select(
        "settlement_row", "shop_id", "order_id", "settled_amount"
    )


def build_id_filter(lines: DataFrame) -> DataFrame:
    """Build the Bloom filter's non-empty blocks, each carrying the total `block_count`."""
    ids = lines.select("order_id").dropna()
    block_count = (
        ids.agg(F.approx_count_distinct("order_id")).first()[0] // IDS_PER_BLOCK + 1
    )
    return (
        ids.groupBy(_block_index(block_count).alias("block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()])
        .withColumn("block_count", F.lit(block_count).cast("bigint"))
    )


def find_definite_orphans(ledger: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Return the ledger rows whose non-null order id is definitely not in the filter."""
    first_block = id_filter.first()
    probes = ledger.filter("order_id IS NOT NULL").withColumn(
        "block", _block_index(first_block.block_count if first_block else 1)
    )
    missing_bit_checks = [
        zero_if_null(word).bitwiseAND(mask) != mask
        for word, mask in _bit_masks().items()
    ]
    return (
        lookup_join(probes, id_filter, ["block"], "left", "settlement_row")
        .filter(reduce(operator.or_, missing_bit_checks))
        .select(*ledger.columns)
    )


def _block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(block_count))


def _bit_masks() -> dict[str, Column]:
    """Build each word's two-bit mask from 6-bit slices of a hash separate from the block hash."""
    bit_hash = F.xxhash64(F.lit("bits"), "order_id")

    def single_bit_mask(slice_index: int) -> Column:
        position = F.shiftright(bit_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }
