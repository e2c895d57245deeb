"""The language of whole texts: first the family, then the language within it.

A text is described by how often its letter sequences of one to three letters
occur, hashed into a fixed number of columns.  A logistic regression tells
language families apart.  Within a family, one linear support vector machine
for each pair of its languages decides between the two, and the language that
wins most pairs is the answer.  So the closest languages are told apart by
machines that have seen nothing but those two.

The models are trained by Spark on a bounded sample of each language's
documents, about ``per_language``, chosen by a hash of the id.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import crc_remainder, found_in_texts, written

#: Closely related languages by ISO 639-1 code.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fo fy lb af yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be bg mk sr hr bs sl sk cs pl",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "iranian": "fa ps ku tg",
    "semitic": "ar he mt am",
    "dravidian": "ta te kn ml",
    "malayo-polynesian": "id ms tl jv su mg",
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

#: The answer for texts without letters.
UNDETERMINED = "und"

_COLUMN_BITS = 12
_SPACE = 32
_PIECE = 1 << 20


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, language)


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point; a space for those that are no letter."""
    def letter(c: str) -> int:
        return ord(c.lower()[0]) if c.isalpha() else _SPACE
    return np.fromiter(map(letter, map(chr, range(0x110000))), np.uint32, 0x110000)


def letter_profile(text: bytes) -> np.ndarray | None:
    """Square roots of the frequencies of hashed letter sequences; None for a text without letters.

    Sequences lie within a word and its borders, whatever stands between words.
    """
    counts = np.zeros(1 << _COLUMN_BITS)
    points = np.frombuffer(f" {text.decode()} ".encode("utf-32-le"), np.uint32)
    for start in range(0, len(points), _PIECE):
        # Neighbouring pieces overlap, and each sequence is counted where it starts.
        letters = _letters()[points[start:start + _PIECE + 2]]
        solid = letters != _SPACE
        pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:]
        threes = pairs[:-1] * np.uint32(0x9E3779B1) + letters[2:]
        for code, whole in ((letters, solid), (pairs, solid[:-1] | solid[1:]), (threes, solid[1:-1])):
            column = (code[:_PIECE][whole[:_PIECE]] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _COLUMN_BITS)
            counts += np.bincount(column, minlength=len(counts))
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


class LanguageModel:
    """Trained families and pairs; ``predict`` gives a language and how sure it is."""

    def __init__(self, languages: list[str]) -> None:
        self.members = {}
        for language in sorted(languages):
            self.members.setdefault(family_of(language), []).append(language)
        self.families = sorted(self.members)
        self.family_weights = np.zeros((len(self.families), 1 << _COLUMN_BITS)), np.zeros(len(self.families))
        #: Weights and offset of each pair within a family, positive for the second language.
        self.pairs = {pair: None for own in self.members.values() for pair in combinations(own, 2)}

    def predict(self, text: bytes) -> tuple[str, float]:
        profile = letter_profile(text)
        if profile is None or not self.families:
            return UNDETERMINED, 0.0
        reach = self.family_weights[0] @ profile + self.family_weights[1]
        chance = np.exp(reach - reach.max())
        chance /= chance.sum()
        family = int(np.argmax(chance))
        own = self.members[self.families[family]]
        if len(own) == 1:
            return own[0], float(chance[family])
        wins, sure = dict.fromkeys(own, 0), dict.fromkeys(own, 0.0)
        for first, second in combinations(own, 2):
            weights, offset = self.pairs[first, second]
            share = 1 / (1 + np.exp(-2 * np.clip(weights @ profile + offset, -50, 50)))
            wins[second if share > 0.5 else first] += 1
            sure[first] += 1 - share
            sure[second] += share
        best = max(own, key=lambda language: (wins[language], sure[language]))
        return best, float(chance[family] * sure[best] / (len(own) - 1))


def held_out():
    """Whether a document is kept back from training to measure accuracy."""
    return crc_remainder("doc_id", 3) == 1


def fit(documents: DataFrame, per_language: int = 1000, iterations: int = 15) -> LanguageModel:
    """A model of the languages that ``lang`` names, outside the held-out rows."""
    labelled = documents.where("text is not null and lang is not null").where(~held_out())
    totals = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([])
    # A hash below this share of its range takes about per_language rows of each language.
    shares = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(place < shares[F.col("lang")])
    numbers = {lang: i for i, lang in enumerate(sorted(totals))}

    def profiles():
        def describe(texts):
            return [pa.array([None if found is None else found.tolist() for found in map(letter_profile, texts)],
                             pa.list_(pa.float64()))]
        return describe

    number = F.create_map(*(F.lit(x) for item in numbers.items() for x in item))[F.col("lang")]
    # The number stands in for the id, which training does not use.
    rows = written(found_in_texts(sample.select(number.alias("doc_id"), "text"), "profile array<double>", profiles)
                   .where("profile is not null"), "language-profiles")
    sizes = {row["doc_id"]: row["count"] for row in rows.groupBy("doc_id").count().collect()}
    model = LanguageModel([lang for lang, i in numbers.items() if i in sizes])

    def training(labels: dict[int, int]) -> DataFrame:
        """Rows of the given languages with a class label; every language weighs the same."""
        pick = F.create_map(*(F.lit(float(x)) for i, label in labels.items() for x in (i, label)))
        weight = F.create_map(*(F.lit(float(x)) for i in labels for x in (i, 1 / sizes[i])))
        own = F.col("doc_id").cast("double")
        return rows.where(F.col("doc_id").isin(list(labels))).select(
            array_to_vector("profile").alias("features"), pick[own].alias("label"),
            (weight[own] * (sum(sizes[i] for i in labels) / len(labels))).alias("weight"))

    options = {"weightCol": "weight", "maxIter": iterations, "standardization": False}
    if len(model.families) > 1:
        groups = {numbers[lang]: i for i, family in enumerate(model.families) for lang in model.members[family]}
        found = LogisticRegression(family="multinomial", regParam=1e-5, **options).fit(training(groups))
        model.family_weights = found.coefficientMatrix.toArray(), found.interceptVector.toArray()
    for first, second in model.pairs:
        found = LinearSVC(regParam=1e-4, **options).fit(training({numbers[first]: 0, numbers[second]: 1}))
        model.pairs[first, second] = found.coefficients.toArray(), found.intercept
    return model


def identify_languages(documents: DataFrame, **options) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) of every document.

    ``documents`` has doc_id, text and lang; lang serves for training alone.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text where no training row has letters.  Rows that repeat an id, or
    have none, are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents, **options))

    def task():
        model = shared.value

        def predict(texts):
            found = [model.predict(text) for text in texts]
            return [pa.array([language for language, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64())]
        return predict

    return found_in_texts(documents, "lang_pred string, score double", task).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
