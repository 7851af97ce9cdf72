"""Language identification in two steps: the family first, then the language within it.

Closely related languages share most letter sequences, so one classifier for
all languages spends its weights on telling families apart. Here one set of
linear support vector machines chooses the family, and another set, trained on
pairs within each family, chooses among its languages. All of them read the
same counts of letters, letter pairs and letter triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import training_sample, training_texts

UNKNOWN = "und"
# Documents used for training at most, and the characters read at once.
TRAINING_ROWS = 2_000
CHARS_AT_ONCE = 1 << 20
DIMENSIONS = 4096
# ISO 639-1 codes of widespread languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl af da no nb nn sv is fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk",
    "indic": "hi ur bn mr gu pa ne",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family_of(lang: str) -> str:
    return _FAMILY.get(lang, lang)


def letter_counts(text: str) -> np.ndarray:
    """Hashed counts of letter sequences of length 1 to 3, scaled to length 1; all other characters count as gaps."""
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(text), CHARS_AT_ONCE):
        chars = np.frombuffer(text[start : start + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        chars = np.where(chars < 65, np.uint32(32), chars)
        pairs = chars[:-1] * np.uint32(2654435761) ^ chars[1:]
        triples = pairs[:-1] * np.uint32(2246822519) ^ chars[2:]
        for grams in (chars, pairs, triples):
            mixed = (grams * np.uint32(3266489917)) >> np.uint32(20)
            counts += np.bincount(mixed, minlength=DIMENSIONS)
    counts = np.sqrt(counts)
    size = np.linalg.norm(counts)
    return counts / size if size else counts


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, rounds: int = 60) -> np.ndarray:
    """Weights (and a bias) of a linear machine with squared hinge loss for labels -1 and 1, by Newton steps on its dual size."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), len(y) / max(1, 2 * (y < 0).sum()))
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(rounds):
        a, c = x[active], penalty * share[active]
        # With the active rows fixed the loss is quadratic; its solution follows from their Gram matrix.
        dual = np.linalg.solve(a @ a.T + np.diag(1 / c), y[active])
        w = a.T @ dual
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


@dataclass
class Vote:
    """One-versus-one machines over some classes."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, DIMENSIONS + 1)))

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        vote = cls(sorted(set(labels.tolist())))
        weights = []
        for i, j in combinations(range(len(vote.classes)), 2):
            rows = np.isin(labels, [vote.classes[i], vote.classes[j]])
            weights.append(support_vector_machine(x[rows], np.where(labels[rows] == vote.classes[i], 1.0, -1.0)))
            vote.pairs.append((i, j))
        if weights:
            vote.weights = np.array(weights)
        return vote

    def chances(self, x: np.ndarray) -> np.ndarray:
        """For each class the mean chance of winning against another; they add up to 1."""
        if not self.pairs:
            return np.ones((len(x), 1))
        margin = x @ self.weights[:, :-1].T + self.weights[:, -1]
        wins = np.zeros((len(x), len(self.classes)))
        for k, (i, j) in enumerate(self.pairs):
            chance = 1 / (1 + np.exp(-4 * np.clip(margin[:, k], -8, 8)))
            wins[:, i] += chance
            wins[:, j] += 1 - chance
        return wins / len(self.pairs)


@dataclass
class LanguageModel:
    families: Vote
    languages: dict[str, Vote]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row of letter counts."""
        lang, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if self.families.classes and len(x):
            chances = self.families.chances(x)
            chosen = chances.argmax(axis=1)
            for k in np.unique(chosen):
                rows = np.flatnonzero(chosen == k)
                vote = self.languages[self.families.classes[k]]
                within = vote.chances(x[rows])
                best = within.argmax(axis=1)
                lang[rows] = np.array(vote.classes, object)[best]
                score[rows] = chances[rows, k] * within[np.arange(len(rows)), best]
        return lang, score

    def identify(self, text: Column) -> Column:
        """A column with lang and score; texts that are missing or have no letter are `und` with score 0."""

        @F.arrow_udf("struct<lang: string, score: double>")
        def language(texts: pa.Array) -> pa.Array:
            langs, scores = [], []
            for start in range(0, len(texts), 512):
                part = [t.as_py() or "" for t in texts[start : start + 512]]
                lettered = np.array([any(map(str.isalpha, t)) for t in part], bool)
                lang, score = self.predict(np.array([letter_counts(t) for t in part]))
                langs += np.where(lettered, lang, UNKNOWN).tolist()
                scores += np.where(lettered, score, 0.0).tolist()
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return language(text)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [letter_counts(t.as_py() or "").astype(np.float32).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.binary()), "label": batch["label"]})


def train_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from at most `rows` documents with a language (`lang`) that are not held out, each counted once."""
    sample = training_sample(docs.select("doc_id", F.col("lang").alias("label")), rows)
    texts = training_texts(docs, sample).repartition(8)
    counted = texts.mapInArrow(_counted, "x binary, label string").toArrow()
    x = np.array([np.frombuffer(v.as_py(), np.float32) for v in counted["x"]], np.float64).reshape(-1, DIMENSIONS)
    labels = np.array(counted["label"].to_pylist(), object)
    families = np.array([family_of(v) for v in labels], object)
    languages = {f: Vote.train(x[families == f], labels[families == f]) for f in set(families.tolist())}
    return LanguageModel(Vote.train(x, families), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document.

    Texts that are missing or have no letter are `und` with score 0, and
    repeated rows get the same language.
    """
    found = docs.select("doc_id", model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
