"""Toxicity scoring with a weighted finite-state grammar over clauses.

Words are mapped to a few symbols (insult, threat, target, negation, reported
speech). Small transducers each track one piece of context within a clause,
and their composition is one table that labels every hostile word with the
context in which it was matched: aimed at somebody, plain, reported or
negated. A second reading from the end of the clause finds targets that follow
the hostile word. A document's score is a logistic function of the weights
collected per kind of hostile word and context, so a hostile word inside a
denial or a report counts less than an insult thrown at the reader, and a word
such as "burn" counts only as a threat to somebody.

The word lists below are a starting point. Hostile words that they lack, in
any language, are learned from labelled documents, together with the weight
of each context.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import training_sample, training_texts

# Documents used for training at most.
TRAINING_ROWS = 4_000
THRESHOLD = 0.3

INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, END = "insult", "threat", "target", "negation", "report", "word", "end"

# Seed vocabulary in English, German, French and Spanish.
SEEDS = {
    INSULT: "idiot moron loser scum trash stupid pathetic worthless disgusting clown dumb fool vermin "
    "dummkopf abschaum trottel crétin ordure imbécile basura escoria imbécil",
    THREAT: "kill hurt destroy stab shoot beat burn töten umbringen tuer frapper matar golpear",
    TARGET: "you your yourself u they them he she him her du dich dir ihr euch tu toi vous te tú usted ustedes",
    NEGATION: "not no never nobody isn aren don nicht kein keine nie pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote called reported quoted allegedly sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

HOSTILE = (INSULT, THREAT)
CONTEXTS = ("plain", "aimed", "negated", "reported")
PLAIN, AIMED, NEGATED, REPORTED = range(len(CONTEXTS))
FEATURES = len(HOSTILE) * len(CONTEXTS) + 2
# Weights before any label is seen: bias, insults and threats in each context, and all hostile words together.
PRIOR = np.array([-3.0, 2.5, 3.0, 0.8, 0.8, 0.8, 3.0, 0.4, 0.4, 0.0])
NEGATION_REACH = 3

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")


def _aim(state: int, symbol: str) -> int:
    """1 once somebody has been addressed in the clause."""
    return 0 if symbol == END else 1 if symbol == TARGET else state


def _negation(state: int, symbol: str) -> int:
    """Words left under a negation."""
    return 0 if symbol == END else NEGATION_REACH if symbol == NEGATION else max(0, state - 1)


def _report(state: int, symbol: str) -> int:
    """1 after a verb of reported speech, to the end of the clause."""
    return 0 if symbol == END else 1 if symbol == REPORT else state


def compose() -> dict[tuple[tuple[int, int, int], str], tuple[tuple[int, int, int], int | None]]:
    """The three context transducers as one: (state, symbol) to (state, matched context)."""
    table = {}
    for state in product(range(2), range(NEGATION_REACH + 1), range(2)):
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, END):
            aimed, negated, reported = state
            context = None
            if symbol in HOSTILE:
                context = REPORTED if reported else NEGATED if negated else AIMED if aimed else PLAIN
            table[state, symbol] = ((_aim(aimed, symbol), _negation(negated, symbol), _report(reported, symbol)), context)
    return table


GRAMMAR = compose()


def terms_of(word: str) -> tuple[str, str, str]:
    """The terms under which a word can be known: itself, marked by a space, and two stems for its inflections."""
    return word + " ", word[:6], word[:4]


@dataclass
class ToxicityModel:
    """Symbol and weight of each known term, and the weight of each context."""

    lexicon: dict[str, tuple[str, float]] = field(
        default_factory=lambda: {w + " ": (symbol, 1.0) for symbol, words in SEEDS.items() for w in words.split()}
    )
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())

    def _symbol(self, token: str) -> tuple[str, float]:
        entry = next((self.lexicon[t] for t in terms_of(token) if t in self.lexicon), None)
        return entry or (WORD if token.isalpha() else END, 0.0)

    def clause_matches(self, symbols: list[tuple[str, float]]) -> Iterator[tuple[int, float]]:
        """Feature and weight of each hostile word of a clause, given as symbols with weights."""
        aimed_from_behind, aim = [], 0
        for symbol, _ in reversed(symbols):
            aimed_from_behind.append(aim)
            aim = _aim(aim, symbol)
        state = (0, 0, 0)
        for (symbol, weight), behind in zip(symbols, reversed(aimed_from_behind)):
            state, context = GRAMMAR[state, symbol]
            if context is not None:
                context = AIMED if context == PLAIN and behind else context
                yield 1 + HOSTILE.index(symbol) * len(CONTEXTS) + context, weight

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: 1, and the logarithm of one plus the weights matched, for each kind of hostile word and context and for all."""
        hostile = {term for term, (symbol, _) in self.lexicon.items() if symbol in HOSTILE}

        def is_hostile(word: str) -> bool:
            return word + " " in hostile or word[:6] in hostile or word[:4] in hostile

        out = []
        for text in texts:
            found = [0.0] * (FEATURES - 1)
            tokens = _TOKEN.findall((text or "").lower())
            # Most documents, and most clauses of the others, have no hostile word and need no grammar.
            if suspects := {w for w in set(tokens) if is_hostile(w)}:
                clause: list[str] = []
                for token in [*tokens, "."]:
                    if token.isalpha():
                        clause.append(token)
                        continue
                    if not suspects.isdisjoint(clause):
                        for feature, weight in self.clause_matches([self._symbol(t) for t in clause]):
                            found[feature] += weight
                    clause = []
            out.append([1.0, *map(math.log1p, found[1:]), math.log1p(sum(found))])
        return np.array(out, dtype=np.float64).reshape(-1, FEATURES)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))

    def score(self, text: Column) -> Column:
        """A column with the score of `text`, between 0 and 1; missing text counts as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(x.as_py() for x in texts))

        return toxicity(text)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents hold each term.

    A word counts once for each pair of neighbouring words, so that copies and
    shared passages do not make all of their words look typical.
    """
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    seen: set[int] = set()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = [t for t in _TOKEN.findall((text.as_py() or "").lower()) if len(t) > 2]
            places = {hash(place): place[1] for place in zip(["", *words], words, [*words[1:], ""])}
            new = places.keys() - seen
            counts[label].update({t for w in {places[p] for p in new} for t in terms_of(w)})
            seen |= new
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict(
        {"term": pa.array(terms, pa.string()), "toxic": pa.array([counts[1][t] for t in terms], pa.int64()), "clean": pa.array([counts[0][t] for t in terms], pa.int64())}
    )


def _fit(x: np.ndarray, y: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards the prior weights."""
    w = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + strength * (w - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    w[1:] = np.maximum(w[1:], 0)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn hostile terms and context weights from labelled documents.

    `labels` has doc_id and toxic (0 or 1). Held-out documents are never used,
    and `rows` bounds the training sample, of which each document counts once.
    Without labels the seed vocabulary and the prior weights stand.
    """
    sample = training_sample(labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("label")), rows)
    texts = training_texts(docs, sample)
    # The sample is bounded, and one task sees all of it.
    hostile = (
        texts.repartition(1)
        .mapInArrow(_terms, "term string, toxic long, clean long")
        .where((F.col("toxic") >= 3) & (F.col("toxic") >= 20 * F.col("clean")))
        .orderBy(F.desc("toxic"), "term")
        .collect()
    )
    model = ToxicityModel()
    for r in hostile:
        model.lexicon.setdefault(r.term, (INSULT, min(1.0, r.toxic / 10)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(t.as_py() for t in batch["text"])
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(x), pa.list_(pa.float64())), "label": batch["label"]})

    fitted = texts.mapInArrow(features, "x array<double>, label int").collect()
    if fitted:
        model.weights = _fit(np.array([r.x for r in fitted]), np.array([r.label for r in fitted], dtype=float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.3) for every document.

    Missing text scores like an empty one, and repeated rows score alike.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
