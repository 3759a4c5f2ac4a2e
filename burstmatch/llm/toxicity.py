"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters, digits that stand for letters,
accents and case. An Aho-Corasick automaton then finds the lexicon's entries at
the starts of words, and the phrases in which an entry is harmless. The weights
of what is found, and their share of the text, give the score. The lexicon, its
weights and the scale are learned from labelled documents.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux"))
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases with words that are insults elsewhere.
HARMLESS = ("clown fish", "trash can", "trash bin", "stupid simple", "class clown")
_SHORTEST, _LONGEST = 4, 12


class _Folding(dict):
    """Folds a character: letters to plain lower case, all else to a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        char = SUBSTITUTES.get(char, char).lower()
        plain = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        plain = "".join(LOOK_ALIKES.get(c, c) for c in plain)
        kind = unicodedata.category(char[0])
        folded = self[code] = "" if kind in ("Cf", "Mn") else plain if plain.isalpha() else " "
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The folded text, one space before each word and at the end. Numbers and
    prices fold to letters too, which does no harm to the search."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """``entries``: weights by word start; ``scale``: intercept and slopes of
    the total weight and of the weight per 100 words, both as log(1 + x)."""

    entries: tuple[tuple[str, float], ...]
    scale: tuple[float, float, float]
    harmless: tuple[str, ...] = HARMLESS


@functools.lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...], harmless: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, weight in entries:
        automaton.add_word(" " + word, (len(word) + 1, weight))
    for phrase in harmless:
        automaton.add_word(fold(phrase), (len(fold(phrase)), 0.0))
    automaton.make_automaton()
    return automaton


def weigh(text: str | None, entries: tuple[tuple[str, float], ...],
          harmless: tuple[str, ...] = HARMLESS) -> tuple[float, float]:
    """The total weight of the entries in ``text`` outside harmless phrases, and
    that weight per 100 words. Each word counts once, by its heaviest entry."""
    if not entries:
        return 0.0, 0.0
    folded = fold(text)
    found: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in _automaton(entries, harmless).iter(folded):
        start = end - length + 1
        if weight:
            found[start] = max(found.get(start, 0.0), weight)
        else:
            excepted.append((start, end))
    starts = sorted(found) if excepted else []
    for start, end in excepted:
        for at in starts[bisect_left(starts, start):bisect_left(starts, end)]:
            found.pop(at, None)
    total = sum(found.values())
    return total, 100 * total / max(1, folded.count(" ") - 1)


def _probability(scale: Sequence[float], total: np.ndarray, density: np.ndarray) -> np.ndarray:
    z = scale[0] + scale[1] * np.log1p(total) + scale[2] * np.log1p(density)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _word_starts(words: str) -> set[str]:
    return {w[:n] for w in words.split() for n in range(_SHORTEST, min(_LONGEST, len(w)) + 1)} \
        | {w for w in words.split() if len(w) == _SHORTEST - 1}


def choose_entries(toxic: Sequence[str], clean: Sequence[str], covers: int = 6) -> tuple[tuple[str, float], ...]:
    """Picks word starts that tell toxic texts from clean ones.

    Greedily, the start found in most toxic texts that aren't yet covered
    ``covers`` times; copies of one text therefore add little. Of equal starts
    the longest is taken, and none that begins with another.
    """
    in_toxic, in_clean = Counter(), Counter()
    starts = [_word_starts(t) for t in toxic]
    for s in starts:
        in_toxic.update(s)
    least = max(4, len(toxic) // 200)  # fewer could be chance
    in_toxic = Counter({s: n for s, n in in_toxic.items() if n >= least})
    for t in clean:
        in_clean.update(_word_starts(t) & in_toxic.keys())

    def weight(s: str) -> float:
        return math.log((in_toxic[s] + 0.5) / (len(toxic) + 1)) - math.log((in_clean[s] + 0.5) / (len(clean) + 1))

    weights = {s: w for s in in_toxic if (w := weight(s)) >= 3}
    holders: dict[str, list[int]] = {s: [] for s in weights}
    for i, own in enumerate(starts):
        for s in own & weights.keys():
            holders[s].append(i)
    lacking = [covers] * len(toxic)
    chosen: dict[str, float] = {}
    while holders:
        gains = {s: sum(lacking[i] > 0 for i in texts) for s, texts in holders.items()}
        holders = {s: t for s, t in holders.items() if gains[s] >= least}
        if not holders:
            break
        best = max(holders, key=lambda s: (gains[s], len(s), s))
        for i in holders[best]:
            lacking[i] -= 1
        chosen[best] = weights[best]
        holders = {s: t for s, t in holders.items() if not (s.startswith(best) or best.startswith(s))}
    return tuple(sorted(chosen.items()))


def fit_scale(total: np.ndarray, density: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of ``toxic`` by Newton's method, slightly damped and
    with both classes weighing the same."""
    x = np.column_stack([np.ones_like(total), np.log1p(total), np.log1p(density)])
    share = max(toxic.mean(), 1e-9), max(1 - toxic.mean(), 1e-9)
    weights = np.where(toxic > 0, 0.5 / share[0], 0.5 / share[1])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + 0.1 * np.eye(3),
                               x.T @ (weights * (toxic - p)) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, beta))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 4000, text: str = "text",
                   key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Learns a model from the documents that ``labels`` marks 0 or 1.

    At most ``max_per_class`` documents of each class are used, chosen by a hash
    of their key; only their distinct words reach the driver. A key with several
    labels counts as toxic if one says so.
    """
    marked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("of")).agg((F.max(label) > 0).cast("int").alias("toxic")))
    order = F.xxhash64(F.col("of").cast("string"), F.lit("toxicity"))
    sample = marked.where("toxic = 1").orderBy(order, "of").limit(max_per_class).union(
        marked.where("toxic = 0").orderBy(order, "of").limit(max_per_class))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [" ".join(sorted(set(fold(t).split()))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.string()), batch.column(1)], ["toxic", "words", "text"])

    rows = (docs.select(F.col(key).alias("of"), F.col(text).alias("text")).join(sample, "of")
            .select("toxic", "text").where(F.col("text").isNotNull()))
    found = rows.mapInArrow(words, "toxic int, words string, text string").select("toxic", "words").collect()
    toxic = [r.words for r in found if r.toxic]
    entries = choose_entries(toxic, [r.words for r in found if not r.toxic])
    if not entries:
        return ToxicityModel((), (-5.0, 0.0, 0.0))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [weigh(t, entries) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b[0] for b in both], pa.float64()),
                 pa.array([b[1] for b in both], pa.float64())], ["toxic", "total", "density"])

    measured = np.array(rows.mapInArrow(weights, "toxic int, total double, density double").collect(), float)
    return ToxicityModel(entries, fit_scale(measured[:, 1], measured[:, 2], measured[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a ``toxicity`` between 0 and 1; a null or empty text gets
    the score of a text without any entry. Other columns are returned as they
    are; a former column ``toxicity`` is replaced."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        both = np.array([weigh(t, model.entries, model.harmless) for t in texts], float).reshape(-1, 2)
        return pd.Series(_probability(model.scale, both[:, 0], both[:, 1]))

    return docs.withColumn("toxicity", score(F.col(text)))
