"""Document quality: exact text statistics, base rules, and a boosted-tree verdict.

A text's words are its runs of characters other than ASCII white space. Two base rules reject
texts that are too short or mostly repeat themselves; the rest are judged by gradient-boosted
trees over statistics of the text. The trees are fitted to a bounded sample of labelled
documents and held monotonic: more symbols, repeated lines or repeated words never help.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.llm.boosted_trees import Forest, fit

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Labelled documents that the trees are fitted to, at most.
SAMPLE_ROWS = 12_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_TYPE = ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean, score double"

#: The trees' features, and for the monotonic ones the direction in which quality may move.
FEATURES = {
    "log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_lines_per_line": -1,
    "repeat_words_per_word": -1, "distinct_words_per_word": 1, "upper_per_char": -1, "digits_per_char": -1,
    "bare_symbol_words_per_word": -1, "top_word_share": 0, "words_per_line": 0, "marks_per_word": -1,
}
MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(ids: np.ndarray) -> int:
    """How many words lie in a window of eight words that occurs twice or more."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        codes += ids[k : k + n].astype(np.uint64) * MULTIPLIERS[k]
    order = np.sort(codes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(codes, twice))  # windows with equal codes; now compare the words themselves
    _, group, sizes = np.unique(
        np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[at], axis=0, return_inverse=True, return_counts=True)
    edge = np.zeros(len(ids) + 1, dtype=np.int64)
    starts = at[sizes[group.ravel()] > 1]
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((edge.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """The five counts of ``COUNTS`` and the features of ``FEATURES`` for one whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, n_chars = raw.split(), len(text or "")
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    lines, earlier, dup_lines = raw.split(b"\n"), set(), 0
    filled = 0
    for line in lines:
        if line.strip():
            filled += 1
            dup_lines += line in earlier
            earlier.add(line)
    word_chars = n_chars - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    repeats = repeated_words(ids)
    n, chars = max(len(words), 1), max(word_chars, 1)
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(raw) - len(raw.translate(None, b"0123456789"))
    marks = len(raw) - len(raw.translate(None, b"!?=_~^+@\\/{}[]"))
    bare = sum(1 for w in seen if not w.strip(SYMBOLS)) and sum(1 for w in words if not w.strip(SYMBOLS))
    top = int(np.bincount(ids).max()) if len(ids) else 0
    features = [
        float(np.log1p(len(words))), word_chars / n, symbols / n, dup_lines / max(filled, 1), repeats / n,
        len(seen) / n, upper / chars, digits / chars, bare / n, top / n, len(words) / max(filled, 1), marks / n,
    ]
    return [len(words), word_chars, symbols, dup_lines, repeats], features


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit the trees to at most ``sample_rows`` documents with a quality label, picked by a hash
    of their id. Only their features reach the driver, not their texts."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: measure(text)[1])

    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("good", features("text").alias("features")).toPandas())
    rows = np.array(found["features"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    monotonic = {k: sign for k, sign in enumerate(FEATURES.values()) if sign}
    return fit(rows, (found["good"] > 0).to_numpy(), monotonic)


def quality_verdict(model: Forest, threshold: float = 0.5) -> Callable[[Column], Column]:
    """A column function from a text to its counts, base rule, verdict and score."""

    @pandas_udf(VERDICT_TYPE)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        measured = [measure(text) for text in texts]
        out = pd.DataFrame([m[0] for m in measured], columns=COUNTS, dtype="int64")
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
        rows = np.array([m[1] for m in measured], dtype=np.float64).reshape(-1, len(FEATURES))
        out["score"] = model.probability(rows)
        out["kept"] = ~out["base_failed"] & (out["score"] >= threshold)
        return out[[*COUNTS, "base_failed", "kept", "score"]]

    return verdict


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts and verdict: doc_id, the counts, base_failed, kept, score.

    A null or blank text has no words and fails the base rules. Repeated rows get the same
    verdict each. With no labels, texts that pass the base rules are kept.
    """
    verdict = quality_verdict(fit_quality(documents, labels))
    return documents.select("doc_id", verdict("text").alias("verdict")).select("doc_id", "verdict.*")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the verdict keeps, with all their columns as they are."""
    verdict = quality_verdict(fit_quality(documents, labels))
    return documents.where(verdict("text").getField("kept"))
