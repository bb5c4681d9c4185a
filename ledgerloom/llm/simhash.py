"""Near-duplicate texts by SimHash, compared exactly in tiles.

A text's 64-bit fingerprint has a bit set where more than half of its shingle hashes have it.
Two fingerprints are linked if they differ in few bits. Equal fingerprints are one class, so
copies cost nothing; classes are dealt into tiles by their number of set bits. Fingerprints
whose numbers of set bits differ by more than the radius can't be linked, so only tiles within
the radius meet; each meeting is one numpy task of bounded size. It returns a spanning forest of the links
it found, not every pair, and the forests are joined into components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.functions.blocked_bloom import without
from ledgerloom.llm.components import components
from ledgerloom.session import materialize, run_folder

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints of one tile, about; a task compares two tiles and holds no more than them.
TILE_ROWS = 32_768
BLOCK_ROWS = 16
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    shingles = zip(*(tokens[k:] for k in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (bigint) of every document."""

    @pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, words)).astype("int64")

    return documents.select("doc_id", of("text").alias("fingerprint"))


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all pairs (one fingerprint of each array) within ``radius`` bits.

    Every pair counts, but only a spanning forest of them is returned. Rows are sorted by the set
    bits of their lower half, so that a block of ``left`` meets only the slice of ``right`` whose
    count is within the radius too.
    """
    half = np.uint64(0xFFFFFFFF)
    left, right = (x[np.argsort(np.bitwise_count(x & half), kind="stable")] for x in (left, right))
    left_bits, right_bits = (np.bitwise_count(x & half).astype(np.int64) for x in (left, right))
    nodes, label = np.unique(np.concatenate([left, right]), return_inverse=True)
    of_left, of_right = label[: len(left)], label[len(left) :]
    label = np.arange(len(nodes))
    ends: list[tuple[int, int]] = []
    for at in range(0, len(left), BLOCK_ROWS):
        block = left[at : at + BLOCK_ROWS]
        start = np.searchsorted(right_bits, left_bits[at] - radius, "left")
        stop = np.searchsorted(right_bits, left_bits[at + len(block) - 1] + radius, "right")
        near = np.bitwise_count(block[:, None] ^ right[None, start:stop]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            node, others = of_left[at + i], of_right[start:stop][near[i]]
            groups, first = np.unique(label[others], return_index=True)
            for group, k in zip(groups, first):
                if group != label[node]:
                    ends.append((node, others[k]))
                    label[label == group] = label[node]
    found = np.array(ends, dtype=np.int64).reshape(-1, 2)
    return nodes[found[:, 0]], nodes[found[:, 1]]


def link_classes(classes: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``classes`` has one row per distinct fingerprint. The driver sees only how many have each
    number of set bits (65 counts); from these it splits each band into tiles of about
    ``tile_rows`` and lists which tiles meet.
    """
    spark = classes.sparkSession
    bits = classes.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    counts = {r["bits"]: r["count"] for r in bits.groupBy("bits").count().collect()}
    split = {band: -(-n // tile_rows) for band, n in counts.items()}
    meetings = [
        (band, tile, other, at)
        for band in split for other in range(band, band + radius + 1) if other in split
        for tile in range(split[band]) for at in range(tile if other == band else 0, split[other])
    ]
    work = sum(counts[a] / split[a] * counts[b] / split[b] for a, _, b, _ in meetings)
    tasks = 8 + int(4 * work / tile_rows**2)  # a task compares about a quarter of two full tiles

    pieces = F.element_at(F.array(*[F.lit(split.get(band, 1)) for band in range(65)]), F.col("bits") + 1)
    tiles = (bits.groupBy("bits", F.pmod(F.xxhash64("fingerprint"), pieces).alias("tile"))
             .agg(F.collect_list("fingerprint").alias("rows")))
    sides = [tiles.select(F.col("bits").alias(f"band_{s}"), F.col("tile").alias(f"tile_{s}"), F.col("rows").alias(s))
             for s in ("a", "b")]
    pairs = spark.createDataFrame(meetings, "band_a int, tile_a bigint, band_b int, tile_b bigint")
    pairs = pairs.join(sides[0], ["band_a", "tile_a"]).join(sides[1], ["band_b", "tile_b"]).select("a", "b")

    @pandas_udf("array<struct<a: bigint, b: bigint>>")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        def forest(x: np.ndarray, y: np.ndarray) -> list[dict[str, int]]:
            ends = spanning_links(np.asarray(x).view(np.uint64), np.asarray(y).view(np.uint64), radius)
            return [{"a": i, "b": j} for i, j in zip(*(e.view(np.int64).tolist() for e in ends))]

        return pd.Series([forest(x, y) for x, y in zip(a, b)])

    return pairs.repartition(tasks).select(F.inline(compare("a", "b")))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint (bigint) and group: doc_id, fingerprint, component_id.

    Two documents are in one group if a chain of links joins them; component_id is the group's smallest
    doc_id. Texts without words (null, empty or blank) all have fingerprint zero and link like
    any others. Rows without a doc_id take part, and a group of only such rows has a null
    component_id. Repeated rows are returned as often as they come.
    """
    folder = run_folder(documents.sparkSession, "simhash")
    prints = materialize(fingerprints(documents, words), folder, "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = materialize(classes, folder, "classes")
    stars = components(link_classes(classes, radius), folder)
    grouped = classes.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Rows that repeat a doc_id are rows of one document and stay or go together. Rows without a doc_id
    can't be named in a decision and stay.
    """
    dropped = near_duplicates(documents, words, radius).where("component_id < doc_id").select("doc_id")
    return without(documents, "doc_id", dropped, run_folder(documents.sparkSession, "simhash"))
