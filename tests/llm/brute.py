"""Plain-Python statements of what the corpus jobs return, for whole small tables."""

from __future__ import annotations

import collections
import hashlib
import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text, pattern=WORD):
    return pattern.findall((text or "").translate(LOWER))


def contamination(documents, items):
    """{doc_id: (n_words, n_hit, n_items, items_sha256, contaminated)}."""
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in documents:
        w, hit, held = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    held |= owners
        out[doc] = (len(w), len(hit), len(held), sha(",".join(sorted(held))), bool(hit))
    return out


def base_secrets(text):
    """Labels of the secrets found by pattern alone."""
    text = text or ""
    found = []
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                        r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""")
    for order, (kind, pattern, least, group) in enumerate((
            ("assign", assign, 6, 1), ("access", re.compile("AKIA[A-Z0-9]+"), 20, 0),
            ("hex", re.compile("[0-9a-f]+"), 24, 0))):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                  for m in pattern.finditer(text) if len(m[group]) >= least]
    return [label for *_, label in sorted(found)]


def near_groups(documents, percent=85):
    """{doc_id: (n_shingles, component_id, kept)} from all pairs."""
    sets = {}
    for doc, text in documents:
        w = words(text, TOKEN)
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    holders = collections.defaultdict(list)
    for doc, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(doc)
    shared = collections.Counter((a, b) for held in holders.values() for a in held for b in held if a < b)
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {doc: (len(s), find(doc), find(doc) == doc) for doc, s in sets.items()}


def license_places(text):
    """(n_words, n_base, first_word, last_word, base_labels) of the short phrases."""
    w = words(text)
    places = [(i, label) for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"),
                                               ("all rights reserved", "reserved"))
              for p in [phrase.split()] for i in range(len(w) - len(p) + 1) if w[i:i + len(p)] == p]
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def deduplicated(documents):
    """{doc_id: (n_lines, n_dropped, kept text)}."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in documents:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or doc == min(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def archived(pages):
    """{page_id: (payload_bytes, payload_digest, record_type, refers_to)}."""
    largest = {}
    for page, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", page))
    out = {}
    for page, html in pages:
        data = (html or "").encode()
        keeper = largest[html or ""]
        revisit = len(data) >= 1000 and keeper != page
        out[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                     keeper if revisit else None)
    return out


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    w = TOKEN.findall(text)
    runs = collections.defaultdict(list)
    for i in range(len(w) - 4):
        runs[tuple(w[i:i + 5])].append(i)
    repeated = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(5)}
    lines = [line for line in text.split("\n") if TOKEN.search(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w))
