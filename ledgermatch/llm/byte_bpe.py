"""Byte-level BPE over a table of merge ranks, with a hierarchical-bitmap rank queue.

Merging always takes the pair of lowest rank, leftmost first.  The queue keeps
one bucket of linked-list positions per rank.  A two-level bitmap marks the
buckets in use, so the next rank is two find-first-set steps away however long
the text is.  Entries whose pair has changed since are skipped when they come up.

A long split is merged on its own, one entry at a time.  Short splits are merged
thousands at once: a whole bucket comes up together and, as splits are
independent, the leftmost entry of every split is merged in one array operation.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: How texts are split before merging; no token crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between two other characters starts a new split, so texts may be cut before it.
#: This finds the spaces that touch more white space, where that does not hold.
TOUCHING_SPACE = re.compile(r"^ |\s | \s| $")

#: Splits, and runs between spaces, whose ids one task remembers.
REMEMBERED = 250_000
#: Splits up to this many characters are merged together and remembered.
SHORT_CHARS = 64
#: Characters of text encoded together.
CHUNK_CHARS = 2_000_000

_LEAF = 256


class RankQueue:
    """A priority queue of (rank, position) for ranks below ``n_ranks``; equal ranks come leftmost first."""

    def __init__(self, n_ranks: int) -> None:
        self.top = 0
        self.leaves = [0] * (n_ranks // _LEAF + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        leaf, bit = divmod(rank, _LEAF)
        self.leaves[leaf] |= 1 << bit
        self.top |= 1 << leaf

    def first_rank(self) -> int:
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        return leaf * _LEAF + (bits & -bits).bit_length() - 1

    def pop(self) -> tuple[int, int]:
        """The leftmost position of the lowest rank."""
        rank = self.first_rank()
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.pop_bucket(rank)
        return rank, position

    def pop_bucket(self, rank: int) -> list:
        """Everything filed under ``rank``, in no order."""
        leaf, bit = divmod(rank, _LEAF)
        self.leaves[leaf] &= ~(1 << bit)
        if not self.leaves[leaf]:
            self.top &= ~(1 << leaf)
        return self.buckets.pop(rank)

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Like ``push`` for many entries; buckets then hold arrays, for ``pop_bucket`` only."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()] if len(ranks) else []
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.push(rank, positions[a:b])


class ByteBPE:
    """Encodes and decodes texts by the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.splits = regex.compile(pattern).findall
        self.n_ranks = max(ranks.values()) + 1
        self.queue = RankQueue(self.n_ranks)
        self.remembered: dict[str, bytes] = {}  # ids of a split
        self.runs: dict[str, bytes] = {}  # ids of a space and the run of other characters behind it
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted(
            (ranks[token[:cut]] * self.n_ranks + ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks)
        self.pair_keys, self.pair_ranks = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the tokens ``left`` and ``right`` joined; -1 where that is no token."""
        if not len(self.pair_keys):
            return np.full(len(left), -1)
        keys = left * self.n_ranks + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of many short splits."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n, queue = len(data), self.queue
        ids = self.of_byte[data]
        owner = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        alive = np.ones(n, bool)
        pair = np.full(n + 1, -1)  # rank of this part joined with the next; -1: none
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        pair[inner] = self.joined(ids[inner], ids[inner + 1])
        start = np.flatnonzero(pair >= 0)
        queue.push_all(pair[start], start)
        while queue.top:
            rank = queue.first_rank()
            at = np.concatenate(queue.pop_bucket(rank))
            at = np.sort(at[pair[at] == rank])
            if not len(at):
                continue
            at = at[np.append(True, at[1:] != at[:-1])]
            later = np.append(False, owner[at[1:]] == owner[at[:-1]])
            if later.any():
                # A merge may open a lower rank in its split, so the split's other entries wait.
                queue.push_all(np.full(later.sum(), rank), at[later])
                at = at[~later]
            gone = after[at]
            end = after[gone]
            ids[at], after[at], before[end] = rank, end, at
            alive[gone], pair[gone], pair[at] = False, -1, -1
            own = owner[at]
            has = owner[end] == own
            right = at[has]
            pair[right] = self.joined(ids[right], ids[end[has]])
            left = before[at]
            has = (left >= 0) & (owner[left] == own)
            left = left[has]
            pair[left] = self.joined(ids[left], ids[at[has]])
            changed = np.concatenate([right, left])
            changed = changed[pair[changed] >= 0]
            queue.push_all(pair[changed], changed)
        packed = ids[alive].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner[:-1][alive], minlength=len(pieces)))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one split."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        rank_of, queue = ranks.get, self.queue
        push, pop = queue.push, queue.pop
        after = list(range(1, n + 2))  # where the part that starts here ends
        before = list(range(-1, n))  # where the part before this one starts
        pair = [-1] * (n + 1)  # rank of this part joined with the next; -1: none
        for at in range(n - 1):
            rank = rank_of(piece[at:at + 2])
            if rank is not None:
                pair[at] = rank
                push(rank, at)
        while queue.top:
            rank, at = pop()
            if pair[at] != rank:
                continue
            gone = after[at]
            end = after[at] = after[gone]
            before[end] = at
            pair[gone] = -1
            joined = rank_of(piece[at:after[end]]) if end < n else None
            pair[at] = -1 if joined is None else joined
            if joined is not None:
                push(joined, at)
            if at:
                left = before[at]
                joined = rank_of(piece[left:end])
                if joined is None:
                    pair[left] = -1
                elif joined != pair[left]:
                    pair[left] = joined
                    push(joined, left)
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode_many(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        remembered, runs = self.remembered, self.runs
        for known in (remembered, runs):
            if len(known) > REMEMBERED:
                known.clear()
        parts = [[text] if TOUCHING_SPACE.search(text) else text.split(" ") for text in texts]
        new_runs = {run: self.splits(" " + run) for run in {r for of_text in parts for r in of_text[1:]} - runs.keys()}
        heads = [self.splits(of_text[0]) for of_text in parts]
        new = {s for group in (new_runs.values(), heads) for splits in group for s in splits} - remembered.keys()
        if short := [s for s in new if len(s) <= SHORT_CHARS]:
            remembered.update(zip(short, self.merge_many([s.encode() for s in short])))
        long = [s for s in new if len(s) > SHORT_CHARS]
        remembered.update((s, np.array(self.merge(s.encode()), "<u4").tobytes()) for s in long)
        runs.update((run, b"".join(map(remembered.__getitem__, splits))) for run, splits in new_runs.items())
        for head, of_text in zip(heads, parts):
            yield b"".join([*map(remembered.__getitem__, head), *map(runs.__getitem__, of_text[1:])])
        for known, names in ((remembered, long), (runs, [run for run in new_runs if len(run) > SHORT_CHARS])):
            for name in names:
                del known[name]

    def encode(self, text: str) -> list[int]:
        """The ids of one text."""
        return np.frombuffer(b"".join(self.encode_many([text])), "<u4").tolist()

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The encoder for the rank file at ``path``: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    chunk: list[str] = []
    held = 0
    for text in texts:
        chunk.append(text)
        held += len(text)
        if held >= CHUNK_CHARS:
            yield chunk
            chunk, held = [], 0
    yield chunk


def _encoded(documents: DataFrame, path: str, made, returns: str) -> DataFrame:
    """doc_id and the columns ``returns`` that ``made(encoder, text, packed ids)`` gives for each text."""
    added = _parse_datatype_string(returns)
    schema = StructType([documents.schema["doc_id"], *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            at = 0
            for chunk in _chunks(value.as_py() or "" for value in batch.column(1)):
                rows = [made(bpe, text, packed) for text, packed in zip(chunk, bpe.encode_many(chunk))]
                columns = zip(*rows) if rows else [[]] * len(arrow)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(chunk)),
                     *(pa.array(values, field.type) for values, field in zip(columns, arrow))], names=schema.names)
                at += len(chunk)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, ``ids`` (the text's tokens) and ``exact`` for every row of ``documents`` (doc_id, text).

    ``exact`` tells whether the ids decode to the text's own bytes.  ``path``
    names a rank file that every executor can read.  Null and empty texts have
    no ids; repeated rows each get a row; other columns are ignored.
    """
    def ids_of(bpe: ByteBPE, text: str, packed: bytes) -> tuple[np.ndarray, bool]:
        ids = np.frombuffer(packed, "<i4")
        return ids, bpe.decode(ids.tolist()) == text.encode()

    return _encoded(documents, path, ids_of, "ids array<int>, exact boolean")


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """Digests of every text's ids and of the bytes they decode to, for checking a tokenized corpus.

    Returns doc_id, n_tokens, ids_sha256 (of little-endian unsigned 32-bit
    ids) and decoded_sha256, with one row per row of ``documents``.
    """
    def digests(bpe: ByteBPE, text: str, packed: bytes) -> tuple[int, str, str]:
        decoded = bpe.decode(np.frombuffer(packed, "<u4").tolist())
        return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _encoded(documents, path, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
