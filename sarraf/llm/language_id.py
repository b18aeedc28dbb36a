"""Language identification by word frequencies, backing off to character n-grams for unseen words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
#: Longest character n-grams; a word's edges count as spaces.
LONGEST = 4


#: Unseen words whose frequencies a task remembers.
MEMORY = 200_000


@dataclass
class Frequencies:
    """Log frequency of each term (a row) in each language (a column)."""

    rows: dict[str, int]
    logs: np.ndarray

    @classmethod
    def of_counts(cls, counted: Iterable, languages: list[str]) -> Frequencies:
        """From rows (term, lang, n); half an occurrence is added everywhere."""
        column = {lang: i for i, lang in enumerate(languages)}
        rows: dict[str, int] = {}
        cells = [(rows.setdefault(term, len(rows)), column[lang], n) for term, lang, n in counted]
        counts = np.full((len(rows), len(languages)), 0.5)
        if cells:
            place, lang, n = np.array(cells).T
            counts[place, lang] += n
        return cls(rows, np.log(counts / counts.sum(axis=0)))


@dataclass
class Model:
    languages: list[str]
    words: Frequencies
    ngrams: Frequencies


class Scorer(dict):
    """Word -> its row in ``logs``; unseen words get a row from their longest known n-grams."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update(self.model.words.rows)
        self.logs = self.model.words.logs

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.logs):
            self.logs = np.concatenate([self.logs, np.zeros_like(self.logs)])
        self[word] = row = len(self)
        padded, known = f" {word} ", self.model.ngrams.rows
        for n in range(min(LONGEST, len(padded)), 0, -1):
            found = [known[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in known]
            if found:
                self.logs[row] = self.model.ngrams.logs[found].mean(axis=0)
                break
        return row

    def judge(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall(text.lower()) if text and self.model.languages else []
        if not words:
            return UNDETERMINED, 0.0
        if len(self) > len(self.model.words.rows) + MEMORY:
            self.forget()
        rows = [self[w] for w in words]
        total = self.logs[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _ngrams(text: F.Column, n: int) -> F.Column:
    """All n-grams of a text of 3 characters or more."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))


def fit(labelled: DataFrame, docs_per_language: int = 500) -> Model:
    """Learn a model from ``text`` and ``lang``; rows where either is null are left out.

    Reads about ``docs_per_language`` whole documents of each language (all,
    if there are fewer), chosen by a hash of the text, which bounds the model:
    it holds every word and n-gram of theirs.  Copies of a text are read
    together or not at all.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], *[Frequencies({}, np.zeros((0, 0)))] * 2)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    counts = (labelled.filter(drawn)
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("term"))
              .groupBy("lang", "term").agg(F.count("*").alias("n"))).persist()
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    pieces = F.flatten(F.array(*[_ngrams(padded, n) for n in range(1, LONGEST + 1)]))
    ngrams = counts.select("lang", "n", F.explode(pieces).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    learned = [Frequencies.of_counts(terms.select("term", "lang", "n").toLocalIterator(), languages) for terms in (counts, ngrams)]
    counts.unpersist()
    return Model(languages, *learned)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability from 0 to 1, judged on the whole text.

    A null text, a text without letters, and any text under a model without
    languages give ``und`` and 0.  Ties go to the first language by name.
    """

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.DataFrame([scorer.judge(t) for t in texts], columns=["lang", "score"])

    judged = docs.withColumn("_judged", judge.asNondeterministic()("text"))
    return judged.withColumns({"lang_pred": F.col("_judged.lang"), "score": F.col("_judged.score")}).drop("_judged")


def keep_identified(docs: DataFrame, least_score: float = 0.5, **limits: int) -> DataFrame:
    """Drop documents without letters or without a clear language; fill in ``lang`` where it is null.

    The model learns from the documents with a ``lang``; texts of which none
    has one are an error, as all of them would be dropped.
    """
    model = fit(docs, **limits)
    if not model.languages and not docs.filter("text is not null").isEmpty():
        raise ValueError("no document with a text has a lang to learn from")
    judged = predict(docs.select(F.struct("*").alias("row"), "text"), model)
    kept = judged.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns])
