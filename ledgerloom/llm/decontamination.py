"""Finding benchmark passages in training documents by spaced seeds.

A spaced seed is a mask over successive words that ignores some of them, so a passage is still found
where single words were replaced. Together the masks meet every passage that the final check accepts. Seeds of the benchmark and of all documents are
joined by hash; around each hit the two texts are laid over each other word by word, and the
passage counts if enough words of some stretch agree.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import blocked_bloom
from ledgerloom.session import materialize, run_folder

#: A leak is a stretch of this many words of an item (or the whole item, if shorter) of which at
#: least this share stands in the document at the same distances.
STRETCH = 13
SHARE = 0.8
#: Items of fewer words are too short to tell a leak from ordinary speech.
LEAST_WORDS = 5

#: Positions that each mask compares (1) or ignores (0). Wherever two words of a stretch of 13 are
#: replaced, one of these masks fits into the stretch without comparing either.
MASKS = ("10011111", "11001111", "11101011")

#: Long documents are read in pieces of so many words, so that no row grows with a text.
PIECE_WORDS = 2048


def word_codes(text: str) -> Column:
    """Hashes of a text's lower-cased words, white space being ASCII white space."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def item_masks(words: int) -> tuple[str, ...]:
    """The masks that find an item of so many words.

    An item shorter than a stretch has masks of its own length. It is cut into blocks, and each mask ignores
    as many blocks as words may be replaced, so one mask ignores all that were.
    """
    if words >= STRETCH:
        return MASKS
    replaced = next(n for n in range(words + 1) if words - n - 1 < SHARE * words)
    block = max(1, (words - LEAST_WORDS) // replaced)
    ignored = combinations(range(-(-words // block)), replaced)
    return tuple("".join("0" if k // block in blocks else "1" for k in range(words)) for blocks in ignored)


def seeds(words: DataFrame, masks: tuple[str, ...], *keys: str) -> DataFrame:
    """One row per mask (all of one length) and position with enough words ahead: ``keys``, at (from 0), seed.

    ``words`` has the keys and ``codes``, the text's word hashes.
    """
    span = len(masks[0])
    last = F.greatest(F.size("codes") - span, F.lit(-1))
    pieces = words.where(last >= 0).select(*keys, F.explode(F.transform(
        F.sequence(F.lit(0), last, F.lit(PIECE_WORDS)),
        lambda at: F.struct(at.alias("start"), F.slice("codes", at + 1, PIECE_WORDS + span - 1).alias("codes")))).alias("piece"))
    codes = F.col("piece.codes")
    count = F.size(codes) - span + 1
    shifted = F.arrays_zip(
        F.sequence(F.col("piece.start"), F.col("piece.start") + count - 1).alias("at"),
        *[F.slice(codes, k + 1, count).alias(f"w{k}") for k in range(span)])
    rows = pieces.select(*keys, F.inline(shifted)).toDF(*keys, "at", *[f"w{k}" for k in range(span)])
    return rows.select(*keys, "at", F.explode(F.array(*[
        F.xxhash64(F.lit(mask), *[f"w{k}" for k in range(span) if mask[k] == "1"]) for mask in masks])).alias("seed"))


def _leaking_rows(documents: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """The leaks of each row: row_key (the hash of its doc_id and text), doc_id, item_id, at, matched, stretch."""
    items = benchmark.select("item_id", word_codes("text").alias("codes")).where(F.size("codes") >= LEAST_WORDS).distinct()
    items = materialize(items, folder, "items")
    length = F.least(F.size("codes"), F.lit(STRETCH))
    # one entry per length of items, nine at most; the documents are read once for each
    lengths = [r["n"] for r in items.select(length.alias("n")).distinct().orderBy("n").collect()] or [STRETCH]
    listed = reduce(DataFrame.unionByName, [seeds(items.where(length == n), item_masks(n), "item_id") for n in lengths])
    listed = materialize(listed.withColumnRenamed("at", "item_at"), folder, "item-seeds")
    bloom = blocked_bloom.build(listed.select("seed").distinct(), "seed", folder)

    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    words = keyed.select("row_key", word_codes("text").alias("codes"))
    possible = reduce(DataFrame.unionByName, [seeds(words, item_masks(n), "row_key") for n in lengths]).where(bloom.may_hold(F.col("seed")))
    hits = materialize(possible.join(listed, "seed").select(
        "row_key", "item_id", (F.col("at") - F.col("item_at")).alias("at")).distinct(), folder, "hits")

    found = (hits.select("row_key").distinct()
             .join(keyed, "row_key").select("row_key", "doc_id", word_codes("text").alias("doc_codes")).dropDuplicates(["row_key"]))
    # of a document, only the words that the item is laid over go on
    ahead = F.greatest(-F.col("at"), F.lit(0))
    laid = hits.join(items, "item_id").join(found, "row_key").select(
        "row_key", "doc_id", "item_id", "at", "codes", ahead.alias("ahead"),
        F.slice("doc_codes", F.greatest("at", F.lit(0)) + 1, F.size("codes") - ahead).alias("around"))
    equal = F.transform("codes", lambda code, k: F.when(k >= F.col("ahead"), F.get("around", k - F.col("ahead")) == code))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("codes") - length + 1),
        lambda start: F.size(F.filter(F.slice("equal", start, F.col("stretch")), lambda same: F.coalesce(same, F.lit(False))))))
    judged = laid.select("row_key", "doc_id", "item_id", "at", "codes", equal.alias("equal"), length.alias("stretch")).select(
        "row_key", "doc_id", "item_id", "at", best.alias("matched"), "stretch")
    return judged.where(F.col("matched") >= F.ceil(SHARE * F.col("stretch")))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, at (word of the document where
    the item would begin), matched (words of the best stretch that agree), stretch (its length).

    One row per document and item, for the best position. Null texts and items of fewer than five
    words are never found. Rows that repeat a document give its leaks once. Benchmark texts that
    occur under several item_ids are all reported.
    """
    found = _leaking_rows(documents, benchmark, run_folder(documents.sparkSession, "decontamination"))
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("at", "matched", "stretch"), F.struct("matched", -F.col("at"))).alias("best")).select(
        "doc_id", "item_id", "best.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows without any benchmark passage, with all their columns as they are.

    Each row is judged by its own text, also where it has no doc_id or shares one.
    """
    folder = run_folder(documents.sparkSession, "decontamination")
    listed = _leaking_rows(documents, benchmark, folder).select("row_key")
    return blocked_bloom.without(documents, F.xxhash64(documents["doc_id"], documents["text"]), listed, folder)
