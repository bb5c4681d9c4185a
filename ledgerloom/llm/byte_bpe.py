"""Byte-level BPE encoding and decoding of whole texts as Spark expressions.

A text is cut into words by the vocabulary's split pattern. A word starts as an array of its
bytes, and a fold merges the neighbours whose joint bytes have the lowest rank until none has one.
The most frequent distinct words of the corpus are folded once, ahead; documents look them up in Arrow
batches and fold only their other words. Decoding takes each id's bytes from the token table, in Arrow batches too. The rank table and the words folded ahead are values that Spark
sends along with the tasks. Which words were folded ahead changes the speed, never the result.

The fold works on token ids: a token's id is its rank, so the best rank among neighbours is the id of what
they become. Where bytes are text, they are characters U+0000 to U+00FF ("byte characters"), so that any
part of a character is a valid string.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerloom.session import materialize, run_folder

#: Unicode white space; Java's \s has only its ASCII part.
SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: How the vocabulary splits a text into words; every character falls into exactly one.
SPLIT = (rf"'(?:[stmd]|re|ve|ll)| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Distinct words folded ahead at most, and the longest that may be among them, in characters.
WORDS_AHEAD = 2**20
LONGEST_AHEAD = 32
#: An unbroken word of more characters is merged through a heap, as a fold's time grows with the square of its length.
LONGEST_FOLD = 256
#: Bits of a token id and of a byte's place in a word, of which a fold's state is made; the highest id stands for none.
ID_BITS, PLACE_BITS = 24, 12
NO_ID = 2**ID_BITS - 1
#: Entries of one bucket of a lookup table, about. Spark searches a map entry by entry.
BUCKET_ENTRIES = 2


class WordsAhead:
    """The words folded ahead with their token ids, and the ranks that very long words are merged by."""

    def __init__(self, words: pa.Array, ids: pa.Array, ranks: dict[bytes, int]):
        self.words, self.ids, self.ranks = words, ids, ranks

    def look_up(self, texts: pa.ListArray) -> pa.ListArray:
        """Each text's words as runs: the token ids of known words, then one unknown word (null in its last run)."""
        words = texts.flatten().dictionary_encode()
        distinct = words.dictionary
        # the known words are looked up among the texts' words, as a table of these takes far less memory
        met = pc.index_in(self.words, value_set=distinct)
        places = np.full(len(distinct), -1)
        places[met.drop_null().to_numpy()] = np.flatnonzero(met.is_valid().to_numpy(zero_copy_only=False))
        ids = self.ids.take(pa.array(places[places >= 0]))
        long = np.flatnonzero((places < 0) & (pc.utf8_length(distinct).to_numpy() > LONGEST_FOLD))
        merged = [merge_long(word.encode(), self.ranks) for word in distinct.take(pa.array(long)).to_pylist()]
        known = pa.concat_arrays([ids, pa.array(merged, ids.type)])
        places[places >= 0] = np.arange(len(ids))
        places[long] = len(ids) + np.arange(len(long))
        place = places[words.indices.to_numpy()]
        unknown = np.flatnonzero(place < 0)
        found = known.take(pa.array(place[place >= 0]))
        sizes = np.zeros(len(place) + 1, dtype=np.int64)
        sizes[1:][place >= 0] = found.value_lengths().to_numpy()
        text_ends = texts.value_lengths().to_numpy().cumsum()
        # a run ends after each unknown word and at the end of each text, in this order where both meet
        ends = np.concatenate([unknown + 1, text_ends])
        order = ends.argsort(kind="stable")
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], sizes.cumsum()[ends[order]]]), pa.int32()), found.flatten())
        at = np.concatenate([unknown, np.zeros(len(texts), dtype=np.int64)])[order]
        rest = words.take(pa.array(at, mask=order >= len(unknown))).dictionary_decode()
        runs = pa.StructArray.from_arrays([ids, rest], ["ids", "rest"])
        row_ends = np.searchsorted(unknown, text_ends) + np.arange(1, len(texts) + 1)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], row_ends]), pa.int32()), runs)


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of one row, by which words are folded, the bytes of each token by its id, and the words folded ahead."""

    ranks: DataFrame
    buckets: tuple[int, int]
    tokens: pa.Array
    words: Broadcast[WordsAhead]


def _tidied(result: pa.Array) -> pa.Array:
    """The same array; memory that Arrow keeps after making it goes back, as several Python workers share an executor's."""
    pa.default_memory_pool().release_unused()
    return result


def spell(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each row's token ids stand for; ``tokens`` has those of each id."""
    pieces = tokens.take(ids.flatten())
    # the pieces lie in one buffer, one after the other, so only the rows' ends are to be found
    _, ends, letters = pieces.buffers()
    rows = np.concatenate([[0], ids.value_lengths().fill_null(0).to_numpy().cumsum()]).astype(np.int64)
    ends = np.frombuffer(ends, np.int32)[rows] if len(pieces) else np.zeros(len(rows), np.int32)
    spelled = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), letters or pa.py_buffer(b"")])
    return pc.if_else(ids.is_valid(), spelled, None) if ids.null_count else spelled


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of a very long word: a heap holds its pairs by rank, the leftmost first among equals."""
    ends = list(range(1, len(word) + 1))  # of the token that starts at a byte
    starts = list(range(-1, len(word)))  # of the token that ends before a byte
    pairs = [(ranks[word[k : k + 2]], k, k + 1, k + 2) for k in range(len(word) - 1) if word[k : k + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, left, middle, end = heapq.heappop(pairs)
        if ends[left] != middle or (ends[middle] if middle < len(word) else None) != end:
            continue  # one of the two has been merged since
        ends[left], ends[middle], starts[end] = end, None, left
        for a, b, c in ((starts[left], left, end), (left, end, ends[end] if end < len(word) else 0)):
            if a >= 0 and c > b and word[a:c] in ranks:
                heapq.heappush(pairs, (ranks[word[a:c]], a, b, c))
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return ids


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """The rank file (base64 token and rank a line) as rows of token (byte characters) and id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return spark.createDataFrame([(base64.b64decode(t).decode("latin-1"), int(r)) for t, r in pairs], "token string, id int")


def _buckets(entries: int) -> int:
    return 1 << max(0, (entries // BUCKET_ENTRIES).bit_length())


def _lookup_table(pairs: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """One row and column: an array of ``buckets`` maps, each key in the one its hash names."""
    kinds = ",".join(pairs.schema[name].dataType.simpleString() for name in (key, value))
    entry = F.struct(F.col(key).alias("key"), F.col(value).alias("value"))
    filled = pairs.groupBy(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("entries"))
    every = pairs.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
    none = F.expr(f"cast(map() as map<{kinds}>)")
    return every.join(filled, "bucket", "left").select("bucket", F.coalesce("entries", none).alias("entries")).agg(
        F.sort_array(F.collect_list(F.struct("bucket", F.map_entries("entries").alias("entries")))).alias("all")).select(
        F.transform("all.entries", lambda e: F.map_from_entries(e)).alias("table"))


def _joint(left: Column, right: Column) -> Column:
    """Two neighbouring token ids as one number."""
    return left.cast("bigint") * 2**32 + right


def _rank_tables(pairs: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """One row and column with ``bytes`` (token id of each byte), ``whole`` (id by token) and ``joined`` (id
    by the two tokens it can be joined from), and the buckets of the latter two."""
    parts = pairs.select("id", F.posexplode(F.split("token", "")).alias("at", "_")).where("at > 0").join(pairs, "id").select(
        F.col("id").alias("joined"), F.expr("left(token, at)").alias("left"), F.expr("substring(token, at + 1)").alias("right"))
    tokens = F.broadcast(pairs)  # a vocabulary: a few megabytes at most
    splits = parts.join(tokens.toDF("left", "l"), "left").join(tokens.toDF("right", "r"), "right").select(_joint(F.col("l"), F.col("r")).alias("pair"), "joined")
    buckets = _buckets(pairs.count()), _buckets(splits.count())
    single = pairs.where("char_length(token) = 1").agg(F.sort_array(F.collect_list(F.struct(F.ascii("token").alias("byte"), "id"))).alias("all"))
    tables = [single.select("all.id"), _lookup_table(pairs, "token", "id", buckets[0]), _lookup_table(splits, "pair", "joined", buckets[1])]
    return pairs.sparkSession.range(1).select(F.struct(*[t.scalar().alias(name) for t, name in zip(tables, ("bytes", "whole", "joined"))]).alias("ranks")), buckets


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _find(table: Column, buckets: int, key: Column) -> Column:
    return F.get(table, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))[key]


def fold_word(word: Column, ranks: Column, buckets: tuple[int, int]) -> Column:
    """The token ids of one word, by merging its bytes in the order of the ranks.

    The fold's state is one number per token: from the highest bits, the id of the token joined with the next
    one, the place of its first byte, and its own id. So the least number is the best pair, the leftmost among
    equals. A step merges that pair and looks up only its two new neighbours.
    """
    def pack(left: Column, right: Column, place: Column) -> Column:
        joined = F.coalesce(_find(ranks["joined"], buckets[1], _joint(left, right)), F.lit(NO_ID))
        return joined.cast("bigint") * 2 ** (ID_BITS + PLACE_BITS) + place * 2**ID_BITS + left

    def token(state: Column) -> Column:
        return state.bitwiseAND(NO_ID)

    def place(state: Column) -> Column:
        return F.shiftright(state, ID_BITS).bitwiseAND(2**PLACE_BITS - 1)

    def merge(states: Column, _: Column) -> Column:
        def at_best(best: Column, before: Column) -> Column:  # before: the index of the token before the pair
            joined = F.shiftright(best, ID_BITS + PLACE_BITS)
            return F.transform(F.array_remove(states, F.get(states, before + 2)), lambda state, k: F.when(
                k == before, pack(token(state), joined, place(state))).when(
                state == best, pack(joined, token(F.get(states, before + 3)), place(state))).otherwise(state))

        return _with(F.array_min(states), lambda best: F.when(best >= NO_ID * 2 ** (ID_BITS + PLACE_BITS), states).otherwise(
            _with(F.array_position(states, best).cast("int") - 2, lambda before: at_best(best, before))))

    def folded(letters: Column) -> Column:
        tokens = F.transform(F.split(letters, ""), lambda letter: F.get(ranks["bytes"], F.ascii(letter)))
        start = _with(tokens, lambda ids: F.transform(ids, lambda i, at: pack(i, F.get(ids, at + 1), at.cast("bigint"))))
        return F.aggregate(F.sequence(F.lit(2), F.char_length(letters)), start, merge, lambda states: F.transform(
            states, lambda state: token(state).cast("int")))

    whole = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")
    return _with(whole, lambda letters: _with(_find(ranks["whole"], buckets[0], letters), lambda token: F.when(
        token.isNotNull(), F.array(token)).otherwise(folded(letters))))


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))


def frequent_words(documents: DataFrame, most: int, folder: str) -> DataFrame:
    """The distinct words (``word``) that occur at least so often that there are no more than ``most``."""
    counted = materialize(documents.select(F.explode(words_of("text")).alias("word")).groupBy("word").count()
                          .where(F.char_length("word") <= LONGEST_AHEAD), folder, "counts")
    above, least = 0, 2**63 - 1
    # as many rows as there are different counts: far fewer than words
    for row in counted.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).toLocalIterator():
        above += row["words"]
        if above > most:
            break
        least = row["count"]
    return counted.where(F.col("count") >= least).select("word")


def vocabulary(documents: DataFrame, rank_file: str, words_ahead: int = WORDS_AHEAD) -> Vocabulary:
    """Read the ranks and fold the most frequent distinct words of all documents, ``words_ahead`` at most."""
    spark = documents.sparkSession
    folder = run_folder(spark, "byte-bpe")
    pairs = materialize(read_ranks(spark, rank_file), folder, "pairs")
    ranks, buckets = _rank_tables(pairs)
    ranks = materialize(ranks, folder, "ranks")
    words = frequent_words(documents, words_ahead, folder).repartition(spark.sparkContext.defaultParallelism * 4)
    ids = _with(F.col("table"), lambda table: fold_word(F.col("word"), table, buckets))
    words = materialize(words.select("word", ranks.scalar().alias("table")).select("word", ids.alias("ids")), folder, "folded")
    ahead = words.toArrow().combine_chunks()
    ranks_by_bytes = {row["token"].encode("latin-1"): row["id"] for row in pairs.toLocalIterator()}
    known = WordsAhead(*[pa.concat_arrays(ahead[name].chunks or [pa.array([], kind)]) for name, kind in (
        ("word", pa.string()), ("ids", pa.list_(pa.int32())))], ranks_by_bytes)
    by_id = {token_id: token for token, token_id in ranks_by_bytes.items()}
    tokens = pa.array([by_id.get(k) for k in range(max(by_id, default=-1) + 1)], pa.binary())
    return Vocabulary(ranks, buckets, tokens, spark.sparkContext.broadcast(known))


def encode(documents: DataFrame, known: Vocabulary, text: str = "text") -> DataFrame:
    """doc_id and the token ids of each whole text, without special tokens; a null text has none.

    The rank table enters as a column that is used once, which Spark folds into the expression;
    it is never written into rows.
    """
    ahead = known.words

    @arrow_udf("array<struct<ids: array<int>, rest: string>>")
    def look_up(words: pa.Array) -> pa.Array:
        return _tidied(ahead.value.look_up(words))

    runs = documents.select("doc_id", look_up(words_of(text)).alias("runs"))
    ids = _with(F.col("ranks"), lambda ranks: F.flatten(F.transform("runs", lambda run: F.when(run["rest"].isNull(), run["ids"]).otherwise(
        F.concat(run["ids"], fold_word(run["rest"], ranks, known.buckets))))))
    found = runs.select("*", known.ranks.scalar().alias("ranks")).select("doc_id", ids.alias("ids"))
    # behind a generator, the ids are computed once, however often they are used
    return found.select("doc_id", F.inline(F.array(F.struct("ids"))))


def decode(encoded: DataFrame, known: Vocabulary) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for."""
    tokens = known.tokens

    @arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return _tidied(spell(ids, tokens))

    return encoded.select("*", decoded("ids").alias("decoded"))


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Each document's token ids and, decoded from them, its bytes: doc_id, ids, decoded.

    A null text counts as empty: no ids, no bytes. Repeated rows are returned as often as they come.
    """
    known = vocabulary(documents, rank_file)
    return decode(encode(documents, known), known)
