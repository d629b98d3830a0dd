"""Key layouts, licence notices, long texts, shared reading of archives and bounded language samples.

All keys, pages and texts are made up for the tests.
"""

import base64
import os
import random
import textwrap

import numpy as np
import sentencepiece

from ledgermatch.llm import languages, licenses, secrets, token_counts, warc
from ledgermatch.session import materialize
from test_operators import _der

VERSION, NUMBER, ALGORITHM = _der(2, b"\0"), _der(2, bytes(range(1, 200))), _der(0x30, _der(6, b"*\x86H"))


def _lines(key: bytes) -> list[str]:
    return textwrap.wrap(base64.b64encode(key).decode(), 64)


def test_keys_are_found_in_strings_and_indented_blocks():
    key = _lines(_der(0x30, VERSION + NUMBER + _der(2, b"\1\0\1")))
    for before, line_end, after in (('{"key": "-----BEGIN RSA PRIVATE KEY-----\\n', "\\n", '\\n-----END RSA PRIVATE KEY-----\\n"}'),
                                    ("x\\\\r\\\\n", "\\\\r\\\\n", "\\\\r\\\\n"), ("key: |\n    ", "\n    ", "\n    next: 1"),
                                    ("\t", "\r\n\t", "\r\n"), ("é ", "\n", "\n")):
        text = before + line_end.join(key) + after
        end = len(text) - len(after)
        assert [s.label for s in secrets.find_spans(text)] == [f"private_key:{len(before)}:{end}"], text[:60]


def test_only_secret_keys_are_reported():
    found = lambda key: [s.label.split(":")[0] for s in secrets.find_spans("\n".join(_lines(key)))]
    public = _der(0x30, ALGORITHM + _der(3, b"\0" + NUMBER))
    certificate = _der(0x30, _der(0x30, VERSION + NUMBER) + ALGORITHM + _der(3, b"\0" + NUMBER))
    assert found(public) == found(certificate) == []
    assert found(_der(0x30, ALGORITHM + _der(4, NUMBER))) == ["encoded_key"]


def test_archives_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 2_000)
    draw = np.random.default_rng(1)
    pages = [(i, f"http://a/{i}", draw.bytes(400).hex()) for i in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    index = materialize(warc.write_archives(table, str(tmp_path)), "test-index")
    records = warc.read_records(index, str(tmp_path))
    assert index.select("archive").distinct().count() == 1
    read_by = [len(rows) for rows in records.rdd.glom().collect()]
    assert len(read_by) > 10 and max(read_by) < 30
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in records.collect()} == {i: html for i, _, html in pages}


def test_many_languages_share_one_bounded_sample(spark, monkeypatch):
    letters = [chr(0x4E00 + 40 * i) * 3 for i in range(200)]
    rows = [(i, f"{letters[i % 200]} {letters[i % 200]} word{i}", f"x{i % 200}") for i in range(2_000)]
    fitted = []
    fit = languages.fit_machine
    monkeypatch.setattr(languages, "fit_machine", lambda x, y, **more: fitted.append(x.shape) or fit(x, y, epochs=2))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(table, most=600)
    assert len(fitted) > 150 and 400 < max(n for n, _ in fitted) < 800
    assert len(model.families) == len(fitted)


def test_every_notice_has_its_own_label(spark):
    texts = {label: f"Some text before. {text}, and more after it." for label, text in licenses.NOTICES.items()}
    texts["lgpl"] = texts["lgpl"].replace("Lesser", "Library")
    table = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r["doc_id"]: {p["label"] for p in r["places"] if not p["exact"]} for r in licenses.find_licenses(table).collect()}
    assert found == {i: {label} for i, label in enumerate(texts)}


def test_long_texts_of_any_script_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 40)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    draw = random.Random(4)
    scripts = ["abcdeé ", "абвгдежё ", "ابتثجح ", "的一是不了 ", "한국어ﬁﷺ  ", "a1.-\n\t　 "]
    texts = ["".join(draw.choices(letters, k=draw.choice([0, 5, 50, 3_000]))) for letters in scripts for _ in range(60)]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    calls, (count, cuttable) = [], token_counts._sentencepiece(path)
    monkeypatch.setattr(token_counts, "_sentencepiece", lambda _: (lambda parts: calls.append(parts) or count(parts), cuttable))
    assert list(token_counts.text_lengths(iter(texts), path)) == [len(model.encode(t)) for t in texts]
    assert cuttable and any("ж" in "".join(parts) and len(parts) < 20 for parts in calls) and len(calls) > 300
