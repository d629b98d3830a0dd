"""Spelling variants against a comparison of every pair of words."""

import random

import pytest

from ledgermatch.llm import spellings


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _found(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    found = spellings.group_spellings(spark.createDataFrame(rows, "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("leaf", [1, 20, 256])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(spellings, "LEAF_WORDS", leaf)
    monkeypatch.setattr(spellings, "PART_WORDS", 10 * leaf)
    draw = random.Random(leaf)
    # Few letters and lengths, so that many words are near or have the same letters.
    counts = {"".join(draw.choices("abcé", k=draw.randint(4, 8))): draw.choice([1, 3, 4, 8, 20, 50]) for _ in range(700)}
    counts |= {"x" * 3000: 3, "x" * 2999: 9, "x" * 2998 + "y": 3}
    found = _found(spark, counts)
    assert found == _expected(counts)
    assert sum(n_near for *_, n_near, _ in found.values()) > 100


def test_ties_and_chains(spark):
    found = _found(spark, {"monday": 40, "mondaz": 20, "mondzz": 10, "monzzz": 5, "sundax": 3, "sunday": 8, "sundaz": 8, "four": 9})
    assert found["monzzz"][:2] == ("mondzz", "monday")
    assert found["sundax"][:2] == ("sunday", "sunday")
    assert found["sunday"] == (None, "sunday", 8, 2, None)
    assert "four" not in found


def test_words_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, "Straße—ÀB straße3x", "a"), (2, None, "b"), (3, "", "c"), (None, "End", "d")],
                                 "doc_id long, text string, word string")
    assert sorted((r["doc_id"] or 0, r["word"]) for r in spellings.words_in(docs).collect()) == [
        (0, "end"), (1, "straße"), (1, "straße"), (1, "x"), (1, "Àb")]
    assert spellings.group_spellings(spellings.words_in(docs)).collect() == []
