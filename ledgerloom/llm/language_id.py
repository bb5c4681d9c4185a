"""Language identification by known words first, then ever shorter character n-grams.

Counts of words per language come from all training texts. A text's score for a language is the sum
of its words' log frequencies there. A word that isn't known is scored by its runs of four
characters, each of which falls back to three, two and one character until it is known.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.llm.tables import held_out
from ledgerloom.session import materialize, run_folder

LETTERS = r"\p{L}+"
UNKNOWN = "und"
LONGEST_GRAM = 4

#: The model holds the most frequent words and n-grams only; its size doesn't follow the corpus.
MODEL_WORDS = 100_000
MODEL_GRAMS = 100_000
SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Per known word or n-gram (with ``^`` and ``$`` at a word's ends), a row of log frequencies."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def grams_of(self, word: str) -> list[int]:
        """Rows of the longest known n-gram that starts at each of the word's positions."""
        marked, rows, known = f"^{word}$", [], self.grams.get
        for at in range(len(marked)):
            for end in range(at + LONGEST_GRAM, at, -1):
                row = known(marked[at:end])
                if row is not None:
                    rows.append(row)
                    break
        return rows

    def score(self, words: Counter) -> np.ndarray:
        """Sum of the words' log frequencies by language; an unknown word counts as the mean of its n-grams."""
        rows, times, unknown, grams, starts = [], [], [], [], []
        for (word, n), row in zip(words.items(), map(self.words.get, words)):
            if row is not None:
                rows.append(row)
                times.append(n)
            elif found := self.grams_of(word):
                unknown.append(n)
                starts.append(len(grams))
                grams += found
        total = np.array(times, dtype=float) @ self.word_scores[rows] if rows else np.zeros(len(self.languages))
        if unknown:
            means = np.add.reduceat(self.gram_scores[grams], starts, axis=0) / np.diff([*starts, len(grams)])[:, None]
            total = np.concatenate([total[None], np.array(unknown)[:, None] * means]).sum(axis=0)
        return total


def learn(documents: DataFrame) -> LanguageModel:
    """Count words and n-grams by language in all documents with a text and lang that aren't held out."""
    folder = run_folder(documents.sparkSession, "language-id")
    training = documents.where(~held_out()).where("lang is not null and text is not null")
    words = materialize(
        training.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("unit"))
        .groupBy("lang", "unit").agg(F.count("*").alias("n")), folder, "words")
    # by position first, then by size: plain expressions, which Spark compiles
    marked = words.select("lang", "n", F.concat(F.lit("^"), "unit", F.lit("$")).alias("marked"))
    starts = marked.select("*", F.explode(F.sequence(F.lit(1), F.char_length("marked"))).alias("at"))
    sizes = [F.when(F.col("at") <= F.greatest(F.char_length("marked") - size + 1, F.lit(1)), F.substring("marked", F.col("at"), F.lit(size)))
             for size in range(1, LONGEST_GRAM + 1)]
    grams = materialize(starts.select("lang", "n", F.explode(F.array(*sizes)).alias("unit")).where("unit is not null")
                        .groupBy("lang", "unit").agg(F.sum("n").alias("n")), folder, "grams")
    languages = [r["lang"] for r in words.select("lang").distinct().orderBy("lang").collect()]

    def table(counts: DataFrame, most: int) -> tuple[dict[str, int], np.ndarray]:
        top = counts.groupBy("unit").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "unit").limit(most).select("unit")
        rows = counts.join(top, "unit").toPandas()
        totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        units = {unit: k for k, unit in enumerate(rows["unit"].unique())}
        seen = np.zeros((len(units), len(languages)))
        seen[rows["unit"].map(units).to_numpy(dtype=int), rows["lang"].map(languages.index).to_numpy(dtype=int)] = rows["n"]
        whole = np.array([totals[lang] for lang in languages], dtype=float)
        return units, np.log((seen + SMOOTHING) / (whole + SMOOTHING * max(len(units), 1)))

    return LanguageModel(languages, *table(words, MODEL_WORDS), *table(grams, MODEL_GRAMS))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1, the language's share of the likelihood).

    Only the text is read. A null text or one without a letter is ``und`` with score 0, and so
    is every text if nothing could be learned. Ties go to the first language by name.
    """
    find = regex.compile(LETTERS).findall

    def one(text: str | None) -> tuple[str, float]:
        words = Counter(find((text or "").lower()))
        if not words or not model.languages:
            return UNKNOWN, 0.0
        total = model.score(words)
        best = int(total.argmax())
        return model.languages[best], float(1 / np.exp(total - total[best]).sum())

    @pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(text) for text in texts], columns=["lang_pred", "score"])

    return documents.select("doc_id", held_out().alias("held_out"), guess("text").alias("guess")).select("doc_id", "held_out", "guess.*")
