"""Identifies the language of texts: the family first, then the language within it.

Texts are described by their share of hashed letter n-grams.  One linear
support vector machine per family, against the rest, picks the family.  Within
a family, one machine for each pair of languages votes, as close relatives
differ in other n-grams than distant ones.
"""

from __future__ import annotations

import functools
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.batches import per_text
from ledgermatch.session import materialize

UNKNOWN = "und"

#: Families of widely used languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "semitic": "am ar he mt",
}

BIN_BITS = 12
ORDERS = (1, 2, 3)
#: Labelled documents per language that a model is fitted on, and over all languages together.
SAMPLE_PER_LANGUAGE, SAMPLE_ROWS = 1000, 8000
EPOCHS = 20


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(text: str) -> np.ndarray | None:
    """The square roots of the shares of hashed letter n-grams, word ends included; None without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    # One blank stands for everything between two words.
    codes = np.append(np.uint64(32), codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))])
    codes = np.append(codes, np.uint64(32))
    counts = np.zeros(1 << BIN_BITS)
    key = np.zeros(len(codes), np.uint64)
    for order in ORDERS:
        key = key[:len(codes) - order + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[order - 1:] + np.uint64(order)
        bins = (key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BIN_BITS)
        counts += np.bincount(bins.astype(np.int64), minlength=len(counts))
    return np.sqrt(counts / counts.sum()).astype("f4")


def fit_machine(rows: np.ndarray, positive: np.ndarray, epochs: int = EPOCHS, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine, by averaged subgradient steps."""
    x = np.hstack([rows, np.ones((len(rows), 1), "f4")])
    y = np.where(positive, 1.0, -1.0).astype("f4")
    # Classes weigh the same whatever their size.
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype("f4") * len(y)
    w, total = np.zeros((2, x.shape[1]), "f4")
    order = np.random.default_rng(0)
    step = kept = 0
    for epoch in range(epochs):
        for part in np.array_split(order.permutation(len(y)), max(1, len(y) // 64)):
            step += 1
            hinge = y[part] * (x[part] @ w) < 1
            slope = penalty * w - (weight[part] * y[part] * hinge) @ x[part] / len(part)
            w = w - slope * 2 / (1 + 0.01 * step)
            if epoch >= epochs // 2:
                total, kept = total + w, kept + 1
    return total / max(kept, 1)


class LanguageModel(NamedTuple):
    """Weights by family, and by pair of languages within a family."""

    families: dict[str, list[str]]
    against_rest: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """The language of ``text`` and a score from 0 to 1: how clear the closest decision was."""
        row = features(text) if text else None
        if row is None or not self.families:
            return UNKNOWN, 0.0
        margin = {family: row @ w[:-1] + w[-1] for family, w in self.against_rest.items()}
        family = max(margin, key=margin.get) if margin else next(iter(self.families))
        clear = [margin[family]] if margin else []
        wins = dict.fromkeys(self.families[family], 0)
        sides = {}
        for a, b in combinations(self.families[family], 2):
            w = self.pairs[a, b]
            sides[a, b] = row @ w[:-1] + w[-1]
            wins[a if sides[a, b] >= 0 else b] += 1
        best = max(wins, key=wins.get)
        clear += [m if a == best else -m for (a, b), m in sides.items() if best in (a, b)]
        return best, float(1 / (1 + np.exp(-2 * min(clear)))) if clear else 1.0


def family_of(language: str) -> str:
    """The family of a language code such as ``de`` or ``pt-BR``."""
    code = language.lower().split("-")[0].split("_")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), language)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, most: int = SAMPLE_ROWS) -> LanguageModel:
    """A model learned from ``labelled`` (doc_id, text, lang).

    About ``per_language`` documents of each language are used, and fewer of each
    if that would make more than ``most`` in all, chosen by a hash of their id.  So
    the driver holds a bounded sample, however many languages there are; each
    document is sent to it as the few bins that its text fills.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = materialize(labelled.groupBy("lang").count(), "language-counts")
    wanted = min(per_language, most / max(counts.count(), 1))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    chosen = labelled.join(counts, "lang").filter(share < wanted / F.col("count"))

    def start():
        def filled(text: str) -> tuple[list[int] | None, list[float] | None]:
            row = features(text)
            if row is None:
                return None, None
            bins = np.flatnonzero(row)
            return bins, row[bins]
        return filled

    sample = (per_text(chosen, start, "bins array<short>, shares array<float>", keep=("doc_id", "lang"))
              .filter("bins is not null").orderBy("doc_id").toPandas())
    rows = np.zeros((len(sample), 1 << BIN_BITS), "f4")
    for row, bins, shares in zip(rows, sample["bins"], sample["shares"]):
        row[bins] = shares
    language = sample["lang"].to_numpy()
    families: dict[str, list[str]] = {}
    for code in sorted(set(language)):
        families.setdefault(family_of(code), []).append(code)
    group = np.array([family_of(code) for code in language])
    against_rest = {f: fit_machine(rows, group == f) for f in families} if len(families) > 1 else {}
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            both = (language == a) | (language == b)
            pairs[a, b] = fit_machine(rows[both], language[both] == a)
    return LanguageModel(families, against_rest, pairs)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``documents`` (doc_id, text).

    Null and empty texts, and texts without letters, are ``und`` with score 0.
    Repeated rows each get a row; other columns, ``lang`` included, are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return per_text(documents, lambda: shared.value.predict, "lang_pred string, score double")
