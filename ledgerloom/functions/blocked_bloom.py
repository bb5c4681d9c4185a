"""A blocked Bloom filter made and probed by SQL expressions.

Each key sets four bits within one 64-bit block, so a probe reads a single number. The blocks are
one array value, which Spark sends along with the tasks that probe it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

KEYS_PER_BLOCK = 2
#: The filter never has more blocks (2 MB). Longer lists let more false hits through, which the
#: exact join after the filter removes.
MAX_BLOCKS = 2**18


def _bits(code: Column) -> Column:
    """Four bits of a block, taken from separate parts of a 64-bit hash."""
    def one(part: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(code, part).bitwiseAND(63).cast("int"))

    return one(40).bitwiseOR(one(46)).bitwiseOR(one(52)).bitwiseOR(one(58))


@dataclass(frozen=True)
class BlockedBloom:
    blocks: int
    table: DataFrame

    def may_hold(self, code: Column) -> Column:
        """Whether the hash may be among the keys; never false for one that is."""
        return self.may_hold_in(self.table.scalar(), code)

    def may_hold_in(self, table: Column, code: Column) -> Column:
        """The same with the filter's value given, for use within a lambda."""
        bits = _bits(code)
        return F.get(table, F.pmod(code, F.lit(self.blocks)).cast("int")).bitwiseAND(bits) == bits


def build(keys: DataFrame, code: str, folder: str, name: str = "bloom") -> BlockedBloom:
    """A filter of the 64-bit hashes in column ``code``; an empty list gives a filter that holds none."""
    wanted = keys.count() // KEYS_PER_BLOCK + 1
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    filled = keys.groupBy(F.pmod(code, F.lit(blocks)).alias("block")).agg(F.bit_or(_bits(F.col(code))).alias("bits"))
    empty = keys.sparkSession.range(blocks).select(F.col("id").alias("block"), F.lit(0).cast("bigint").alias("bits"))
    whole = (filled.unionByName(empty).groupBy("block").agg(F.bit_or("bits").alias("bits"))
             .agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("all")))
    return BlockedBloom(blocks, materialize(whole.select(F.col("all.bits").alias("bits")), folder, name))


def without(rows: DataFrame, key: str | Column, listed: DataFrame, folder: str) -> DataFrame:
    """The rows whose ``key`` (a column or an expression of some) isn't in ``listed`` (one column), nulls included.

    Only rows that the filter takes for listed ones are shuffled; all others pass as they are.
    """
    key = rows[key] if isinstance(key, str) else key
    listed = materialize(listed.toDF("listed_key").where("listed_key is not null").distinct(), folder, "listed")
    possible = build(listed.select(F.xxhash64("listed_key").alias("code")), "code", folder).may_hold(F.xxhash64(key))
    checked = rows.where(possible).join(listed, key == listed["listed_key"], "left_anti")
    return rows.where(~possible).unionByName(checked)


def within(rows: DataFrame, key: str, listed: DataFrame, folder: str) -> DataFrame:
    """The rows whose ``key`` is in ``listed`` (one column), each once.

    Hashes of the keys are shuffled to find which listed ones the rows have. Of the rows themselves only
    those with such a key are shuffled, and a few that the filter takes for one.
    """
    listed = materialize(listed.toDF("listed_key").where("listed_key is not null").distinct(), folder, "listed")
    codes = rows.select(F.xxhash64(key).alias("code")).join(listed.select(F.xxhash64("listed_key").alias("code")), "code", "left_semi")
    bloom = build(materialize(codes.distinct(), folder, "found"), "code", folder)
    possible = listed.where(bloom.may_hold(F.xxhash64("listed_key")))
    return rows.where(bloom.may_hold(F.xxhash64(key))).join(possible, rows[key] == possible["listed_key"], "left_semi")
