"""Mix sources to target weights: which words of which document go to which output shard.

Each source is one long text, its documents in an order drawn from their ids, cut into blocks of equal
length. A source's target, in words, becomes a number of block draws: all its blocks as often as the target
holds it whole, and a part of them once more. A splitting tree deals these draws to the output shards: it
halves the range of shards again and again, and at each node draws from a multivariate hypergeometric
distribution how many of each source's draws go left. So every shard gets an exact number of blocks of each
source, as if all draws had been shuffled together, though no task ever holds more than one path of the
tree and its own shards. A shard takes the next draws of each source's permutation, which no other shard
takes, and shuffles them.

Every choice follows from the seed, the ids and the sizes, so a repeated run gives the same mix. A third of
all documents in one source is no burden: offsets are added up by hashed parts of a source, and blocks are
joined by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize, run_folder

#: Words in a block at most, while a mix has no more blocks than ``MAX_DRAWS``; beyond that blocks grow.
BLOCK_WORDS = 2048
#: A source is cut into so many blocks at least (if it has as many words), so that it meets its target to within 0.1 %.
MIN_BLOCKS = 2048
#: Draws of all sources together; numpy's hypergeometric draws end at 10^9.
MAX_DRAWS = 2**29
#: Blocks of one output shard: about 50 MB of text.
SHARD_BLOCKS = 4096
#: A source's documents are spread over parts of about so many to add up their offsets.
PART_DOCUMENTS = 2_000


def size_in_words(text: str = "text") -> Column:
    """How many runs of characters other than ASCII white space a text has; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Words to take from each source: the sum of ``sizes`` shared by weight, but no more than ``most``
    times a source's size; what a source can't take is shared among the others in the same way."""
    found, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share > most * sizes[i]]
        if not full:
            for i in open_:
                found[i] = weights[i] * share
            return found
        for i in full:
            found[i] = most * sizes[i]
            left -= found[i]
        open_ = [i for i in open_ if i not in full]
    return found


@dataclass(frozen=True)
class Draws:
    """Per source: how many blocks it has and how often blocks are drawn from it."""

    blocks: np.ndarray
    draws: np.ndarray
    seed: int
    shard_blocks: int = SHARD_BLOCKS

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def _end(self, shard: int) -> int:
        """Draws in all shards before this one."""
        return int(self.draws.sum()) * shard // max(self.shards, 1)

    def quotas(self, first: int, stop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, start, quota) for the shards from ``first`` to before ``stop``: each source's draws from
        ``start`` on, ``quota`` many, belong to the shard. Only nodes above these shards are drawn."""
        def split(low: int, high: int, start: np.ndarray, quota: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            if high <= first or low >= stop:
                return
            if high - low == 1:
                yield low, start, quota
                return
            middle = (low + high) // 2
            random = np.random.default_rng([self.seed, low, high])
            left = random.multivariate_hypergeometric(quota, self._end(middle) - self._end(low), method="marginals")
            yield from split(low, middle, start, left)
            yield from split(middle, high, start + left, quota - left)

        if self.shards:
            yield from split(0, self.shards, np.zeros_like(self.draws), self.draws)


def permuted(at: np.ndarray, count: int, seed: list[int]) -> np.ndarray:
    """Where a random permutation of range(count) sends ``at``, without listing the permutation: four
    Feistel rounds on the next power of four, repeated for values that fall outside the range."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
    out = at.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for key in keys:
            mixed = (right + key) * key
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * key >> np.uint64(32)) & mask
        out[outside] = left << np.uint64(half) | right
        outside = out >= count
    return out.astype(np.int64)


def shard_draws(spark, draws: Draws) -> DataFrame:
    """``shard, place, source_no, block``: the blocks of every output shard in their shuffled order."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for shard, start, quota in draws.quotas(int(ids.min()), int(ids.max()) + 1) if len(ids) else ():
                source, block = [], []
                for number in np.flatnonzero(quota):
                    at = np.arange(start[number], start[number] + quota[number])
                    count = int(draws.blocks[number])
                    for turn in np.unique(at // count):
                        block.append(permuted(at[at // count == turn] % count, count, [draws.seed, int(number), int(turn)]))
                        source.append(np.full(len(block[-1]), number))
                source, block = np.concatenate(source), np.concatenate(block)
                place = np.random.default_rng([draws.seed, shard]).permutation(len(block))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), shard)), pa.array(place), pa.array(source.astype(np.int64)), pa.array(block)],
                                                 ["shard", "place", "source_no", "block"])

    # consecutive shards share most of their path through the tree
    return spark.range(0, draws.shards, 1, draws.shards // 8 + 1).mapInArrow(deal, "shard bigint, place bigint, source_no bigint, block bigint")


@dataclass
class Mix:
    """``documents``: doc_id, source_no, size, and start, the document's first word in its source.
    ``sources``: source, source_no, source_size, and target in words. ``spans``: what the mix takes, one row
    per document in each drawn block: shard, place (of the block in its shard), source_no, start, doc_id,
    first_word (from 0 in the document) and words. A document with words is named by source_no and start."""

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame


def _offsets(numbered: DataFrame) -> DataFrame:
    """Where each document starts in its source: after the parts before its own, and the documents
    before it in its part."""
    def before(*by: str):
        return Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)

    parts = numbered.groupBy("source_no", "part").agg(F.sum("size").alias("_size")).select(
        "source_no", "part", F.coalesce(F.sum("_size").over(before("source_no").orderBy("part")), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum("size").over(before("source_no", "part").orderBy("row_key", "doc_id", "size")), F.lit(0))
    return numbered.withColumn("_within", within).join(parts, ["source_no", "part"]).withColumn("start", F.col("_before") + F.col("_within"))


def _pieces(placed: DataFrame) -> DataFrame:
    """Each document once per block that it has words in. Block b of a source with n blocks holds its
    words from b * size div n on; word w is in block ((w + 1) * n - 1) div size."""
    big = "cast({} as decimal(38,0))".format
    first, last = (F.expr(f"({big(word)} * blocks - 1) div source_size") for word in ("start + 1", "start + size"))
    split = placed.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
    low = F.greatest("start", F.expr(f"{big('block')} * source_size div blocks"))
    high = F.least(F.col("start") + F.col("size"), F.expr(f"{big('block + 1')} * source_size div blocks"))
    return split.select("source_no", "block", "start", "doc_id", (low - F.col("start")).alias("first_word"), (high - low).alias("words"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 1) -> Mix:
    """Mix ``documents`` (doc_id, text, source) to as many words as they have, sources by weight.

    Sources take the weights in turn by code point, a null source last, and give at most ``most`` times
    their words (see :func:`targets`). Empty and null texts have no words and aren't taken. Repeated rows and
    missing ids are mixed like any other row; other columns are left out. The list of sources, one row each,
    passes through the driver; documents don't. An empty table gives an empty mix.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "mix")
    sized = materialize(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("_source"), size_in_words().alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("row_key")), folder, "sizes")
    found = sized.groupBy("_source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).orderBy(F.col("_source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    block_words = max(BLOCK_WORDS, -(-2 * sum(sizes) // MAX_DRAWS))
    blocks = [max(-(-size // block_words), min(size, MIN_BLOCKS), 1) for size in sizes]
    drawn = [round(target * count / size) if size else 0 for target, count, size in zip(wanted, blocks, sizes)]

    rows = [(row["_source"], number, row["size"], wanted[number], blocks[number], row["documents"] // PART_DOCUMENTS + 1) for number, row in enumerate(found)]
    sources = spark.createDataFrame(rows, "source string, source_no bigint, source_size bigint, target double, blocks bigint, parts bigint")
    numbered = sized.join(sources, F.col("_source").eqNullSafe(F.col("source"))).withColumn("part", F.pmod("row_key", "parts"))
    placed = materialize(_offsets(numbered).select("doc_id", "source_no", "size", "start", "blocks", "source_size"), folder, "documents")
    chosen = shard_draws(spark, Draws(np.array(blocks, np.int64), np.array(drawn, np.int64), seed))
    spans = chosen.join(_pieces(placed), ["source_no", "block"]).select(
        "shard", "place", "source_no", "start", "doc_id", "first_word", "words")
    return Mix(placed.select("doc_id", "source_no", "size", "start"), sources.select("source", "source_no", "source_size", "target"),
               materialize(spans, folder, "spans"))


def taken_words(mixed: Mix) -> DataFrame:
    """Each document with the words that the mix takes of it, repeats counted, and its source's size and
    target: ``doc_id, size, source_size, target, taken``."""
    key = ["source_no", "start"]
    taken = mixed.spans.groupBy(*key).agg(F.sum("words").alias("taken")).withColumn("has_words", F.lit(True))
    marked = mixed.documents.withColumn("has_words", F.when(F.col("size") > 0, True))  # texts without words share their start with the next
    return marked.join(taken, [*key, "has_words"], "left").join(mixed.sources, "source_no").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
