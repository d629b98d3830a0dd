"""Counts the tokens of whole texts with a public tokenizer.

Only lengths leave the Arrow function.  Texts are encoded in batches of about
equal bytes, so one batch never holds many long texts.  A long text is cut
where no token can reach across, and its parts may go into several batches.
A text without spaces between letters stays whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

#: Bytes encoded in one call.
BATCH_BYTES = 1 << 20
#: Texts past this many characters are cut at the next safe boundary.
PIECE_CHARS = 20_000

#: A single space between letters of any script.  The checks in ``_sentencepiece`` ensure that no token spans it.
SAFE_SPACE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def _split(text: str) -> list[str]:
    """``text`` in parts of about PIECE_CHARS, cut at safe spaces; the space at a cut is left out."""
    parts, start = [], 0
    while len(text) - start > PIECE_CHARS and (cut := SAFE_SPACE.search(text, start + PIECE_CHARS)):
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


@functools.lru_cache(maxsize=2)
def _sentencepiece(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether texts may be cut at safe spaces.

    The tokenizer puts a word mark before the text and in place of each space.
    A part after a cut gets back, as that leading mark, the space left out
    there; this is exact if no token has a mark behind another character.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    marked = model.encode("a", out_type=str)[0].startswith("▁")
    cuttable = marked and not any("▁" in p.lstrip("▁") for p in pieces)
    return lambda texts: list(map(len, model.encode(texts, num_threads=1))), cuttable


@functools.lru_cache(maxsize=2)
def _tokenizer_json(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e) for e in model.encode_batch(texts, add_special_tokens=False)], False


def text_lengths(texts: Iterator[str], path: str) -> Iterator[int]:
    """The token count of each text, in order."""
    count, cuttable = (_sentencepiece if path.endswith(".model") else _tokenizer_json)(path)
    # The parts waiting to be encoded, with the place of their text in ``totals``.
    parts: list[str] = []
    owners: list[int] = []
    totals: list[int] = []
    held = 0

    def encode() -> None:
        for owner, length in zip(owners, count(parts)):
            totals[owner] += length

    for text in texts:
        totals.append(0)
        for part in _split(text) if cuttable else [text]:
            parts.append(part)
            owners.append(len(totals) - 1)
            held += len(part.encode())
            if held >= BATCH_BYTES:
                encode()
                parts, owners, held = [], [], 0
        if not parts:
            yield from totals
            totals = []
    encode()
    yield from totals


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for every row of ``documents`` (doc_id, text).

    ``path`` names a sentencepiece ``.model`` or a tokenizers ``.json`` file
    that every executor can read.  No begin, end or other special tokens are
    added.  Null and empty texts have 0 tokens; repeated rows each get a row;
    other columns are ignored.
    """
    schema = StructType([documents.schema["doc_id"], StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            sizes = [len(v.as_buffer()) if v.is_valid else 0 for v in texts]
            lengths = list(text_lengths((v.as_py() or "" for v in texts), path))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(lengths, pa.int64())], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
