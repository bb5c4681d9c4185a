"""Removal of passages of lines that repeat across documents.

A passage is a run of lines with enough words. Content cuts each text into chunks: in every shortest
passage, the line with the most words is a chunk, so equal passages are cut alike wherever they stand and
whatever is around them. A chunk that occurs in several places starts a match: its bytes are compared with
those of an earlier place, and from there the match grows line by line, up and down, while the lines are
equal. If it has enough words to be a passage, it goes; the earlier place stays.

A common chunk has many earlier places. Those to compare with are the first ones where it has the same lines
around it: the hashes of the shortest passages about the chunk find them. Every line of a longer passage that
repeats is in one of these, so passages are found whole. Of a line that repeats, one always stays.

Only hashes are shuffled to find the places. Of the texts, each earlier place's lines alone travel, to the
documents that may lose equal ones.
"""

from __future__ import annotations

from collections import deque
from hashlib import blake2b
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.functions import blocked_bloom
from ledgerloom.session import materialize, run_folder

#: A line of this many words is a passage by itself.
PASSAGE_WORDS = 50
#: A passage of several lines needs this many words, so that blank or trivial lines stay.
CHUNK_WORDS = 20
CHUNK_LINES = 2
#: Runs of lines are hashed as polynomials of their lines' hashes, modulo this prime.
PRIME = 2**64 - 59
BASE = int.from_bytes(blake2b(b"lines", digest_size=7).digest())


def is_passage(words: int, lines: int) -> bool:
    return words >= (CHUNK_WORDS if lines >= CHUNK_LINES else PASSAGE_WORDS)


def chunks(text: str | None, modulus: int = PRIME) -> list[tuple[int, int, int, int, int]]:
    """The shortest passages from and up to each line: first line (from 0), number of lines and hash, and hash
    and line of the chunk in it."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    words, hashes, powers, keys = [0], [0], [1], []
    for line in lines:
        size, code = len(line.split()), int.from_bytes(blake2b(line, digest_size=8).digest()) % modulus
        keys.append((size, code))
        words.append(words[-1] + size)
        hashes.append((hashes[-1] * BASE + code) % modulus)
        powers.append(powers[-1] * BASE % modulus)

    def enough(start: int, end: int) -> bool:
        return is_passage(words[end] - words[start], end - start)

    found, start, end = set(), 0, 1
    for at in range(len(lines)):
        while start < at and enough(start + 1, at + 1):
            start += 1
        if enough(start, at + 1):
            found.add((start, at + 1))
        end = max(end, at + 1)
        while end < len(lines) and not enough(at, end):
            end += 1
        if enough(at, end):
            found.add((at, end))

    # neither the starts nor the ends of sorted passages go back, so the line with the most words is kept track of
    passages, most, read = [], deque(), 0
    for start, end in sorted(found):
        for at in range(max(read, start), end):
            while most and keys[most[-1]] < keys[at]:
                most.pop()
            most.append(at)
        read = end
        while most[0] < start:
            most.popleft()
        passages.append((start, end - start, (hashes[end] - hashes[start] * powers[end - start]) % modulus, keys[most[0]][1], most[0]))
    return passages


def chunks_of(text: str, modulus: int = PRIME) -> Column:
    """The chunks of a text column as an array of (chunk, at, start, end, passages): hash and line of the chunk,
    the lines of all shortest passages about it, and their hashes."""

    def one(text: str | None) -> list[dict]:
        found = []
        for at, group in groupby(chunks(text, modulus), key=lambda passage: passage[4]):
            about = list(group)
            found.append({"chunk": about[0][3] - 2**63, "at": at, "start": about[0][0], "end": about[-1][0] + about[-1][1],
                          "passages": [code - 2**63 for _, _, code, _, _ in about]})
        return found

    @pandas_udf("array<struct<chunk: bigint, at: int, start: int, end: int, passages: array<bigint>>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(one)

    return found(text)


def matching_places(documents: DataFrame, folder: str, modulus: int = PRIME) -> DataFrame:
    """Where matches with earlier places may start in each text: row_key, places (array of at, lines, inner, apart).

    The chunk at line ``at`` of the text may equal line ``inner`` of ``lines``, the earlier place. ``apart`` is how many
    lines later the chunk is if both are in the same text, else 0. ``row_key`` hashes doc_id and text: it tells rows
    apart that share a doc_id. ``modulus`` bounds the hashes.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = materialize(keyed.select("doc_id", "row_key", F.inline(chunks_of("text", modulus))), folder, "chunks")
    shared = materialize(found.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk"), folder, "shared")
    place = F.struct("doc_id", "row_key", "at", "start", "end")
    candidates = found.where(blocked_bloom.build(shared, "chunk", folder, "shared-bloom").may_hold(F.col("chunk"))).select(
        place.alias("place"), F.explode("passages").alias("hash"))
    repeats = candidates.groupBy("hash").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1").drop("n")
    repeats = materialize(repeats, folder, "repeats")

    # the lines about first places; rows equal in doc_id and text all have them
    firsts = materialize(repeats.groupBy("first.row_key").agg(F.collect_set(F.struct("first.at", "first.start", "first.end")).alias("firsts")), folder, "firsts")
    holds = blocked_bloom.build(firsts, "row_key", folder, "firsts-bloom").may_hold(F.col("row_key"))
    split = keyed.where(holds).join(firsts, "row_key").select("row_key", "firsts", F.split("text", "\n", -1).alias("all_lines"))
    wording = split.select(F.col("row_key").alias("first_key"), F.inline(F.transform("firsts", lambda f: F.struct(
        f["at"].alias("first_at"), (f["at"] - f["start"]).alias("inner"),
        F.array_join(F.slice("all_lines", f["start"] + 1, f["end"] - f["start"]), "\n").alias("lines")))))
    wording = materialize(wording.groupBy("first_key", "first_at").agg(
        F.any_value("inner").alias("inner"), F.any_value("lines").alias("lines")), folder, "wording")

    later = (candidates.where(blocked_bloom.build(repeats, "hash", folder).may_hold(F.col("hash")))
             .join(repeats, "hash").where("place != first")
             .select("place.row_key", "place.at", F.col("first.row_key").alias("first_key"), F.col("first.at").alias("first_at")).distinct())
    apart = F.when(F.col("row_key") == F.col("first_key"), F.col("at") - F.col("first_at")).otherwise(0)
    return later.join(wording, ["first_key", "first_at"]).groupBy("row_key").agg(
        F.collect_list(F.struct("at", "lines", "inner", apart.alias("apart"))).alias("places"))


def grow(lines: list[str], at: int, other: list[str], inner: int, apart: int = 0) -> tuple[int, int] | None:
    """The run of lines (start, end) to remove that equals lines of an earlier place, grown from line ``at``, which
    is compared with ``other[inner]``; None if too few words are equal."""
    if lines[at] != other[inner]:
        return None
    start, end, shift = at, at + 1, inner - at
    while start > 0 and start + shift > 0 and lines[start - 1] == other[start + shift - 1]:
        start -= 1
    while end < len(lines) and end + shift < len(other) and lines[end] == other[end + shift]:
        end += 1
    words = 0
    for stop in range(start + 1, end + 1):
        words += len(lines[stop - 1].encode("utf-8", "surrogatepass").split())
        if is_passage(words, stop - start):
            # where a passage overlaps its own earlier place, as in a line said over and over, that one stays whole
            return (max(start, stop - apart) if apart else start), end
    return None


def without_repeats(text: Column, places: Column) -> Column:
    """The text without the passages that equal earlier places; all of it where none are listed."""
    def one(whole: str | None, places) -> str | None:
        if whole is None or places is None:
            return whole
        lines, kept, at = whole.split("\n"), [], 0
        runs = (grow(lines, place["at"], place["lines"].split("\n"), place["inner"], place["apart"]) for place in places)
        for start, end in sorted(run for run in runs if run):
            kept += lines[at:start]
            at = max(at, end)
        return "\n".join(kept + lines[at:])

    @pandas_udf("string")
    def left(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([one(*row) for row in zip(texts, places)], dtype=object)

    return left(text, places)


def drop_repeated_chunks(documents: DataFrame, modulus: int = PRIME) -> DataFrame:
    """Every document with repeated chunks taken out of its text; other columns as they are.

    A column n_chars, where there is one, follows the new text. A text that only repeats earlier
    ones becomes empty; its row stays. Null texts stay null. Rows equal in doc_id and text are
    one document and keep the same text. "First" is by doc_id, null ids before others.
    """
    folder = run_folder(documents.sparkSession, "line-dedup")
    found = materialize(matching_places(documents, folder, modulus), folder, "places").toDF("found_key", "places")
    row_key = F.xxhash64(documents["doc_id"], documents["text"])
    changed = blocked_bloom.build(found, "found_key", folder, "changed").may_hold(row_key)
    joined = documents.where(changed).join(found, row_key == found["found_key"], "left")
    text = without_repeats(documents["text"], found["places"])
    new = {"text": text}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(found["places"].isNull(), documents["n_chars"]).otherwise(F.char_length(text))
    edited = joined.select(*[new.get(c, documents[c]).alias(c) for c in documents.columns])
    return documents.where(~changed).unionByName(edited)
