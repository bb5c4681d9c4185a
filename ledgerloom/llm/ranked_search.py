"""Rank all documents for each query text, by integer scores of the terms they share.

A term is a run of letters, digits and characters outside ASCII, with A-Z lower-cased. N counts the
documents with a term, L all their terms, n those of one document, df the documents holding a term and
tf its occurrences in one. A term weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, its impact on a
document is ``w * (10^9 tf div (1000 tf + 20 m))`` with ``m = 50 + 50 n N div L``, and a document's score
is the sum over the query's distinct terms.

Documents stay where they are: every task keeps the impact lists of its own documents, a bounded number
at a time, and answers all queries with the Best Position Algorithm. It reads each list from its
greatest impact down, looks every new document up in the query's other lists, and remembers which
positions of each list it has met in either way. No document still unmet can score more than the sum of
the impacts right after the gapless beginnings of the lists. Once that is below the k-th best score, the
rest is left unread; equal scores are read on, as a smaller document id may still win. Only the k best of
each task are shuffled.

Queries are handled in blocks with a bounded vocabulary, which is sent to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize, run_folder

#: Query terms whose weights are sent to the tasks at a time (about 50 MB); more are handled in further passes.
BLOCK_TERMS = 500_000
#: A task holds the impact lists of so many documents at a time, or of fewer with so many postings.
LIST_DOCUMENTS, LIST_POSTINGS = 50_000, 4_000_000
#: Entries read from each list before the first look at the stopping threshold; doubled each time.
FIRST_DEPTH = 32
#: Stands for a missing document id within a task, so that it comes last among equal scores.
NO_ID = np.iinfo(np.int64).max

#: What each byte of a text becomes: letters a-z and digits stay, A-Z are lower-cased, other ASCII separates.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split() if text else []


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of each query; rows with the same id are one query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, term) for item, text in zip(*[c.to_pylist() for c in batch.columns]) for term in set(terms_of(text))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], ["item_id", "term"])

    texts = queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(split, "item_id bigint, term binary").distinct()


def postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: how many terms each document has, and which of the vocabulary (by
    number, ascending) how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(vocabulary) + 1
        for batch in batches:
            lengths, numbers = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                numbers.extend(map(vocabulary.get, terms, repeat(-1)))
            numbers = np.array(numbers, np.int64)
            document = np.repeat(np.arange(len(lengths)), lengths)
            found, counts = np.unique((document * width + numbers)[numbers >= 0], return_counts=True)
            ends = np.searchsorted(found, np.arange(len(lengths) + 1) * width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array((found % width).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class ImpactLists:
    """The impact lists of some documents: per term its documents by falling impact, and each one's
    impact and position by direct access. ``document`` and ``term`` ascend together."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, width: int):
        document, term, self.impact = document[impact > 0], term[impact > 0], impact[impact > 0]
        self.documents, self.width = documents, width
        self.key = document * width + term
        order = np.lexsort((-self.impact, term))
        self.start = np.searchsorted(term[order], np.arange(width + 1))
        self.listed, self.listed_impact = document[order], self.impact[order]
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order)) - self.start[term[order]]

    def best(self, terms: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, among them all that belong to the k best of these lists and
        the ``known`` scores together."""
        terms = terms[self.start[terms] < self.start[terms + 1]]
        lists = [slice(self.start[t], self.start[t + 1]) for t in terms]
        met = [np.zeros(s.stop - s.start, bool) for s in lists]
        gapless = [0] * len(lists)
        found, scores, unmet = [np.empty(0, np.int64)], [known], np.ones(self.documents, bool)
        read, depth = 0, FIRST_DEPTH
        while lists:
            new = np.unique(np.concatenate([self.listed[s][read:read + depth] for s in lists]))
            new = new[unmet[new]]
            unmet[new] = False
            wanted = new[:, None] * self.width + terms
            at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            held = self.key[at] == wanted
            found.append(new)
            scores.append(np.where(held, self.impact[at], 0).sum(1))
            bound = 0
            for i, s in enumerate(lists):
                met[i][self.position[at[held[:, i], i]]] = True
                rest = met[i][gapless[i]:]
                gapless[i] += len(rest) if rest.all() else int(rest.argmin())
                if gapless[i] < len(met[i]):
                    bound += int(self.listed_impact[s][gapless[i]])
            read, depth = read + depth, 2 * depth
            reached = np.concatenate(scores)
            if bound == 0 or (len(reached) >= k and bound < np.partition(reached, -k)[-k]):
                break
        return np.concatenate(found), np.concatenate(scores)[len(known):]


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _search_parts(counted: DataFrame, items: dict[int | None, np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """The k best documents of every task's part for each query: ``item_id, doc_id, score``."""
    width = len(weights) + 1

    def lists_of(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, ImpactLists]:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        n = table["n"].to_numpy()
        held = table["terms"].combine_chunks()
        document = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy(zero_copy_only=False))
        term, tf = held.flatten().to_numpy().astype(np.int64), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = 50 + (50 * n * documents) // max(terms, 1)
        return ids, ImpactLists(document, term, weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[document])), len(ids), width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in items}

        def answer(rows: list[pa.RecordBatch]) -> None:
            ids, lists = lists_of(rows)
            for item, wanted in items.items():
                known_ids, known = best[item]
                found, scores = lists.best(wanted, k, known)
                best[item] = _top(np.concatenate([known_ids, ids[found]]), np.concatenate([known, scores]), k)

        rows, held = [], 0
        for batch in batches:
            rows.append(batch)
            held += len(batch.column(2).flatten())
            if held >= LIST_POSTINGS or sum(map(len, rows)) >= LIST_DOCUMENTS:
                answer(rows)
                rows, held = [], 0
        if rows:
            answer(rows)
        for item, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint").where("score > 0")


def search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id, text``, ``queries`` has ``item_id, text``; other columns are left out.
    Equal scores rank by ascending id, missing ids last. Documents scoring 0 aren't returned, so a query
    has fewer than k rows, or none, if few or no documents share a term with it. Null and empty texts
    have no terms. Repeated document rows are ranked each on their own; query rows with the same id are
    one query.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "ranked-search")
    wanted = materialize(query_terms(queries), folder, "query-terms")
    blocks = wanted.count() // BLOCK_TERMS + 1
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        names = rows["term"].unique().to_pylist()
        vocabulary = {bytes(term): number for number, term in enumerate(names)}
        counted = materialize(postings(documents, vocabulary), folder, f"postings-{block}")
        total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for number, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[number] = df
        weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        items: dict[int | None, list[int]] = {}
        for item, term in zip(rows["item_id"].to_pylist(), rows["term"].to_pylist()):
            items.setdefault(item, []).append(vocabulary[bytes(term)])
        part = _search_parts(counted, {item: np.array(sorted(terms)) for item, terms in items.items()}, weights, total["documents"], total["terms"], k)
        found = part if found is None else found.unionByName(part)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    found = materialize(found, folder, "found")
    # each task's best come together in two steps, so that no single task gets those of all tasks
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    fewer = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    return fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(
        F.col("rank") <= k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
