"""What the corpus operators do beyond their jobs: structure checks, removal, ranges and repeated rows.

All texts, keys and tokens are made up for the tests.
"""

import base64
import json
import random
import textwrap

import numpy as np

from ledgermatch.llm import decontamination, licenses, line_dedup, near_dedup, quality, secrets, warc

DOCS = "doc_id long, text string"


def _der(tag, content):
    n = len(content)
    size = bytes([n]) if n < 128 else bytes([0x82, n >> 8, n & 255])
    return bytes([tag]) + size + content


def test_keys_are_reported_by_their_structure():
    key = _der(0x30, _der(2, b"\0") + _der(2, bytes(range(1, 200))) + _der(2, b"\1\0\1"))
    text = base64.b64encode(key).decode()
    wrapped = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
    found = lambda t: {s.label.split(":")[0] for s in secrets.find_spans(t)}
    assert "private_key" in found(f"key:\n{wrapped}\n")
    assert "private_key" in found(key.hex().upper())
    assert not found(base64.b64encode(key[:-1]).decode())  # lengths no longer add up
    assert not found(base64.b64encode(bytes(range(1, 200))).decode())


def test_unpadded_keys_end_where_their_lengths_say():
    wrap = lambda data: "\n".join(textwrap.wrap(base64.b64encode(data).decode(), 64))
    key = wrap(_der(0x30, _der(2, b"\0") + _der(2, bytes(range(1, 200))) + _der(2, b"\1\0\1") + _der(4, b"xy")))
    field = lambda data: len(data).to_bytes(4, "big") + data
    openssh = wrap(secrets.OPENSSH_MAGIC + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1"
                   + field(b"p" * 51) + field(b"s" * 139))
    assert not key.endswith("=") and not openssh.endswith("=")
    for parts in ([key, "word and more"], [key, key, "word"], [openssh, key], [openssh, openssh, "word"],
                  ["z" * 50, key, "y" * 70], [key, "short", key]):
        text, spans, at = "\n".join(parts), [], 0
        for part in parts:
            if part in (key, openssh):
                spans.append(f"private_key:{at}:{at + len(part)}")
            at += len(part) + 1
        assert [s.label for s in secrets.find_spans(text)] == spans


def test_signed_tokens_need_a_json_header():
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    assert [s.label for s in secrets.find_spans(f"x {part({'alg': 'HS256'})}.{part({'sub': 1})}.c2ln")][0].startswith("signed")
    assert not secrets.find_spans(f"{part({'sub': 1})}.{part({'sub': 1})}.c2ln")


def test_notices_survive_changed_words(spark):
    notice = licenses.NOTICES["bsd"].split()
    changed = " ".join(["intro"] * 7 + notice[:8] + ["or", "otherwise"] + notice[8:])
    rows = licenses.find_licenses(spark.createDataFrame([(1, changed), (2, "with or without fee")], DOCS)).collect()
    places = {r["doc_id"]: r["places"] for r in rows}
    (place,) = places[1]
    assert (place["label"], place["start"], place["exact"]) == ("bsd", 7, False) and 0.6 <= place["score"] < 1
    assert places[2] == []


def test_creative_commons_notices_are_told_apart(spark):
    names = {"Attribution 4.0 International": "cc-by", "Attribution-ShareAlike 4.0 International": "cc-by-sa",
             "Attribution-NonCommercial 4.0 International": "cc-by-nc", "Attribution-NoDerivs 3.0 Unported": "cc-by-nd",
             "Attribution-Non-Commercial-Share Alike 3.0": "cc-by-nc-sa", "BY-NC-ND 4.0": "cc-by-nc-nd",
             "Attribution-Noncommercial-No Derivative Works 3.0 United States": "cc-by-nc-nd", "": "cc"}
    rows = [(i, f"Some text. This work is licensed under a Creative Commons {name} License. Share it.")
            for i, name in enumerate(names)]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: [p["label"] for p in r["places"]] for r in found} == {
        i: [label] for i, label in enumerate(names.values())}


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 3000)
    table = line_dedup.CuckooFilter.sized(len(keys))
    assert not len(table.add(keys)) and table.contains(keys).all()
    assert all(table.remove(keys[i:i + 1]) for i in range(2000))
    assert table.contains(keys[2000:]).all() and table.contains(keys[:2000]).mean() < 0.01


def test_removing_documents_brings_lines_back(spark):
    docs = spark.createDataFrame([(1, "a shared line\nfirst of its kind"), (2, "A shared line \nsecond"),
                                  (3, "third\na shared line")], DOCS)
    more = spark.createDataFrame([(4, "first of its kind")], DOCS)
    index = line_dedup.add_documents(line_dedup.build_index(docs), more)
    texts = lambda index, docs: {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs, index).collect()}
    assert texts(index, docs.unionByName(more)) == {
        1: "a shared line\nfirst of its kind", 2: "second", 3: "third", 4: ""}
    index = line_dedup.remove_documents(index, spark.createDataFrame([(1,)], "doc_id long"))
    left = docs.unionByName(more).filter("doc_id > 1")
    assert texts(index, left) == {2: "A shared line \nsecond", 3: "third", 4: "first of its kind"}
    assert line_dedup.probable_repeats(index).count() == 2


def test_shards_grow_with_the_index(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 50)
    lines = lambda ids: spark.createDataFrame(
        [(i, "\n".join(f"line number {(i * 7 + n) % 300}" for n in range(20))) for i in ids], DOCS)
    index = line_dedup.build_index(lines(range(2)))
    grown = line_dedup.add_documents(index, lines(range(2, 40)))
    assert index.n_shards == 1 and grown.n_shards == 16
    assert grown.filters.count() == grown.filters.select("shard").distinct().count() > 8
    dropped = lambda index: {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(lines(range(40)), index).collect()}
    assert dropped(grown) == dropped(line_dedup.build_index(lines(range(40))))


def test_removal_spares_other_lines_of_a_grown_shard(spark):
    # Made-up keys with one fingerprint that share their buckets in the small table, but not in the large one.
    stays, goes = 1 << 50, (1 << 50) + 64
    small, large = line_dedup.CuckooFilter.sized(4), line_dedup.CuckooFilter.sized(1000)
    small.add(np.array([stays]))
    large.add(np.array([goes]))
    rows = [(d, 0, 0, key, key) for key, docs in ((stays, (1, 2)), (goes, (3, 4))) for d in docs]
    references = spark.createDataFrame(rows, "doc_id long, text_hash long, at int, key long, check long")
    repeated = spark.createDataFrame([(stays, stays, 2, 1), (goes, goes, 2, 3)],
                                     "key long, check long, n_lines long, first_doc long")
    filters = spark.createDataFrame([(0, [bytearray(t.table.tobytes()) for t in (small, large)])], line_dedup.FILTERS)
    index = line_dedup.LineIndex(references, repeated, filters, 1, 4)
    left = line_dedup.remove_documents(index, spark.createDataFrame([(4,)], "doc_id long"))
    assert stays in {r["key"] for r in line_dedup.probable_repeats(left).collect()}
    assert [r["key"] for r in left.repeated.collect()] == [stays]


def test_a_changed_index_equals_a_new_one(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 100)
    draw = random.Random(5)
    texts = {i: "\n".join(f"line number {draw.randint(1, 200)}" for _ in range(draw.randint(0, 12))) for i in range(90)}
    frame = lambda ids: spark.createDataFrame([(i, texts[i]) for i in ids], DOCS)
    index, held = line_dedup.build_index(frame(range(30, 60))), set(range(30, 60))
    for added, removed in ((range(0, 10), (31, 35, 58)), (range(60, 90), (0, 1, 2, 77)), ((31, 77), (40,))):
        files = set(index.references.inputFiles())
        index = line_dedup.add_documents(index, frame(added))
        assert files < set(index.references.inputFiles())
        index = line_dedup.remove_documents(index, spark.createDataFrame([(i,) for i in removed], "doc_id long"))
        held = (held | set(added)) - set(removed)
        fresh = line_dedup.build_index(frame(sorted(held)))
        assert sorted(index.repeated.collect()) == sorted(fresh.repeated.collect())
        assert index.n_references == index.references.count() == fresh.n_references
    rows = lambda found: sorted(tuple(r) for r in found.collect())
    whole = rows(line_dedup.drop_repeated_lines(frame(sorted(held)), fresh))
    assert rows(line_dedup.drop_repeated_lines(frame(sorted(held)), line_dedup.compact_index(index))) == whole
    few = frame([31, 60, 77])
    assert rows(line_dedup.drop_repeated_lines(few, index, line_dedup.line_references(few))) == [
        r for r in whole if r[0] in (31, 60, 77)]


def test_selected_records_are_read_by_range(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"page {i} " * (i + 1)) for i in range(50)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives").write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index").filter("page_id % 7 = 0")
    got = {r["page_id"]: bytes(r["payload"]).decode() for r in warc.read_records(index, f"{tmp_path}/archives").collect()}
    assert got == {i: f"page {i} " * (i + 1) for i in range(0, 50, 7)}


def test_ranges_are_read_together_when_close():
    far = warc.GAP_BYTES + 1
    assert list(warc.coalesced([(0, 10), (10, 5), (15 + far, 5)])) == [[(0, 10), (10, 5)], [(15 + far, 5)]]
    assert list(warc.coalesced([])) == []


def test_bad_hosts_drop_only_doubtful_documents(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    noisy = clean + " #" * 9
    rows = ([(i, "bad", "too short") for i in range(90)] + [(90, "bad", clean), (91, "bad", noisy)]
            + [(100 + i, "good", f"{clean} {i}") for i in range(90)] + [(200, "good", noisy), (201, "tiny", "short")])
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[90] and not got[91] and got[200] and got[100]


def test_repeated_rows_keep_their_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (2, None)], DOCS)
    items = spark.createDataFrame([("i", text)], "item_id string, text string")
    assert sorted(r["n_hit"] for r in decontamination.find_contamination(docs, items).collect()) == [0, 0, 30, 30, 30]
    assert licenses.find_licenses(docs).count() == 5
    groups = near_dedup.group_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in groups) == [(0, 0), (1, 1), (1, 1), (2, 2), (2, 2)]
    lines = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    assert lines.count() == 5 and lines.agg({"n_dropped": "sum"}).first()[0] == 0
