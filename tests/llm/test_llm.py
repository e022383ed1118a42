"""The training-data operations against brute force, exact round trips and the public tokenizer libraries.

All texts are made up for the tests.
"""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import (byte_bpe, decontamination, fingerprints, languages, licences, prefix_codes, revisits,
                           similar_texts, text_quality, token_counts, token_store)

WORDS = ["the", "of", "sail", "harbor", "window", "Paper", "river", "stone,", "letter.", "maple", "copper", "signal"]
ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two", "Ünïcödé ßtraße 123", "日本語 テスト", "x" * 3000, "it's don't we'll",
             "<|endoftext|> inside", "same words here again and again", "same words here again and again", "tab\tand\r\nreturn",
             "\u0130. \u0958. \u00c9. \u03a3. A.B, c!?"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row and extra columns named like the operators' own."""
    rows = [(i, t, "en", "made", 7, "kept") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_tokens int, score string")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_token_counts_equal_the_library(odd, none):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 3)
                for i, t in [*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5])]]
    assert rows_of(token_counts.token_counts(odd, path, limit=3, slice_bytes=64)) == sorted(expected, key=repr)
    assert token_counts.token_counts(none, path).count() == 0


def test_token_store_gives_back_every_id(spark, odd, none, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    documents = odd.dropDuplicates(["doc_id"])
    token_store.write_tokens(documents, path, str(tmp_path / "a"), block_tokens=20)
    stored = token_store.read_tokens(spark, str(tmp_path / "a")).orderBy("start").collect()
    start = 0
    for row, text in zip(stored, ODD_TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_tokens(none, path, str(tmp_path / "b"))
    assert token_store.read_tokens(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("counts", [[5], [0, 3, 0], [1] * 300, [2 ** i for i in range(30)]])
def test_prefix_codes_round_trip_within_the_limit(counts):
    lengths = prefix_codes.code_lengths(np.array(counts), max_bits=12)
    assert lengths.max() <= 12 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    code, drawn = prefix_codes.PrefixCode(lengths), random.Random(1)
    blocks = [np.array(drawn.choices(np.flatnonzero(counts).tolist(), k=n)) for n in (1, 255, 256, 1000)]
    coded = [(*code.encode(b), len(b)) for b in blocks]
    assert code.decode(coded).tolist() == np.concatenate(blocks).tolist()


def test_byte_bpe_equals_the_library_and_decodes(odd, none):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in open(path, "rb"))}
    library = tiktoken.Encoding("made", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, path), path).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode() and row["score"] == "kept"
    assert byte_bpe.encode_texts(none, path).count() == 0


def test_fingerprints_add_and_subtract(spark):
    made = spark.createDataFrame([("one\ntwo\nthree", "three\none\ntwo", "one\nthree", "two")], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.fingerprint_vector(F.col(x)) for x in "abcd")
    row = made.select((a == b).alias("any_order"), (a == fingerprints.add_vectors(c, d)).alias("added"),
                      (c == fingerprints.subtract_vectors(a, d)).alias("taken"), (a == c).alias("same"),
                      fingerprints.likeness(a, b).alias("near")).first()
    assert tuple(row) == (True, True, True, False, 1.0)


def test_edit_takes_the_next_documents_start(odd, none):
    found = fingerprints.edit_fingerprints(odd.dropDuplicates(["doc_id"])).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        text, following = ODD_TEXTS[row["doc_id"]] or "", ODD_TEXTS[row["doc_id"] - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    assert fingerprints.edit_fingerprints(none).count() == 0


def test_edited_long_lines_stay_near(spark):
    drawn = random.Random(5)
    made = [(i, " ".join(f"w{drawn.randrange(3000)}" for _ in range(300))) for i in range(40)]
    made += [(i, "".join(chr(drawn.randrange(0x4E00, 0x9000)) for _ in range(600))) for i in range(40, 80)]
    found = fingerprints.edit_fingerprints(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert all(r["near_edited"] > r["near_next"] for r in found)
    assert 0.4 < sum(r["near_edited"] for r in found) / len(found) < 0.6


def test_bits_of_many_word_runs_are_counted(spark):
    vector = spark.range(1).select(fingerprints.fingerprint_vector(F.repeat(F.lit("made\n"), 70000)).alias("v")).first()["v"]
    assert vector[0] == 70001 and vector[fingerprints.HEAD - 1] == 70000 and set(vector[fingerprints.HEAD:]) == {0, 70000}


def test_next_document_over_many_blocks(spark):
    frame = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = fingerprints.with_next(frame, ["text"], rows_per_block=20).collect()
    assert all(int(r["next_text"]) == (r["doc_id"] - 3) % 3000 for r in found) and len(found) == 1000


def test_benchmark_passages_with_replaced_words(spark, odd, none):
    drawn = random.Random(3)
    passage = [f"w{drawn.randrange(500)}" for _ in range(30)]
    changed = [w if i not in (5, 14, 23) else "other" for i, w in enumerate(passage)]
    filler = [f"f{drawn.randrange(500)}" for _ in range(200)]
    documents = spark.createDataFrame([(1, " ".join(filler[:50] + passage + filler[50:])), (2, " ".join(filler[:7] + changed)),
                                       (3, " ".join(filler)), (4, " ".join(passage[:6] + filler)), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(passage).upper()), (11, None), (12, "never there")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start_word"]) for r in decontamination.benchmark_overlaps(documents, items).collect()}
    assert found == {(1, 10, 50), (2, 10, 7)}
    assert rows_of(decontamination.benchmark_overlaps(documents, items, max_broadcast=0)) == rows_of(
        decontamination.benchmark_overlaps(documents, items))
    assert decontamination.benchmark_overlaps(odd, items).count() == decontamination.benchmark_overlaps(none, items).count() == 0


@pytest.mark.parametrize("item", ["who wrote this letter", "seven words stand in this short item", "哪一条河流经过这座城市的中心并且在东边流入大海",
                                  "この町の中心を流れて東の海に注ぐ川はどれですか", "แม่น้ำสายใดไหลผ่านใจกลางเมืองนี้"])
def test_exact_copies_of_short_and_unspaced_items(spark, item):
    documents = spark.createDataFrame([(1, f"Before it. {item}? After it"), (2, item.upper()), (3, item[: len(item) // 3]), (4, f"x{item[1:]}" if item.isascii() else "")],
                                      "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7)}


@pytest.mark.parametrize("length, replaced", [(9, 1), (12, 2), (15, 3)])
def test_short_benchmark_items_with_any_fifth_replaced(spark, length, replaced):
    item = [f"w{i}" for i in range(length)]
    made = [(n, " ".join(["before", *("other" if i in gone else w for i, w in enumerate(item)), "after"]))
            for n, gone in enumerate(itertools.combinations(range(length), replaced))]
    documents = spark.createDataFrame(made, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents, items).collect()
    assert len(found) == len(made) and {r["start_word"] for r in found} == {1}


def linked_by_hand(texts, width, percent):
    """Components by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i: i + width]) for i in range(len(words) - width + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((component[i], component[j]))
                component = [a if c == b else c for c in component]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_texts_equal_all_pairs(spark, monkeypatch, width, percent):
    monkeypatch.setattr(similar_texts, "BLOCK_MEMBERS", 40)
    drawn = random.Random(width)
    base = [f"w{drawn.randrange(2000)}" for _ in range(150)]
    texts = list(ODD_TEXTS)
    for edits in [0] * 5 + [drawn.randrange(7) for _ in range(170)]:
        copy = list(base)
        for _ in range(edits):
            copy[drawn.randrange(len(copy))] = f"e{drawn.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, similar_texts.similar_texts(frame, width, percent).collect())) == linked_by_hand(texts, width, percent)


def test_similar_texts_of_an_empty_table(none):
    assert similar_texts.similar_texts(none).count() == 0


def test_rare_languages_are_learned_from_a_large_table(spark):
    made = [(f"sail harbor {i}", "common") for i in range(3000)] + [(f"äöü ßäö {i}", "rare") for i in range(3)]
    frame = spark.createDataFrame(made, "text string, lang string")
    assert languages.learn_filters(frame, max_documents=60).languages == ["common", "rare"]
    assert languages.learning_shares({"a": 1000, "b": 10, "c": 200}, 110) == {"b": 1.0, "c": 0.25, "a": 0.05}


def test_languages_from_other_texts(spark, odd, none):
    drawn = random.Random(5)
    letters = {"aa": "abcdefg", "bb": "fghijklm", "cc": "äöüßmnop"}
    made = [(i, " ".join("".join(drawn.choices(letters[lang], k=5)) for _ in range(60)), lang)
            for i, lang in enumerate(sorted(letters) * 40)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    filters = languages.learn_filters(frame.where("doc_id < 90"))
    found = languages.with_language(frame.where("doc_id >= 90"), filters).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    named = {r["doc_id"]: r["lang_pred"] for r in languages.with_language(odd, filters).collect()}
    assert {i for i, name in named.items() if name == "und"} == {0, 1, 2, 3}
    assert languages.with_language(odd, languages.learn_filters(none)).where("lang_pred <> 'und'").count() == 0


def test_quality_on_held_out_documents(spark, none):
    drawn = random.Random(7)
    made = []
    for i in range(400):
        words = drawn.choices(WORDS, k=40)
        bad = i % 4 == 0
        made.append((i, " ".join(w.upper() + "!!" if bad and i % 8 == 0 else w for w in words + ["awful"] * bad), "en", "web"))
    frame = spark.createDataFrame([*made, (1000, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 8 != 0), int(i % 8 == 4)) for i in range(300)], "doc_id long, quality int, toxic int")
    judged = {r["doc_id"]: r["clean"] for r in text_quality.document_quality(frame, labels).collect()}
    assert len(judged) == 401 and sum(judged[i] == (i % 4 != 0) for i in range(300, 400)) >= 95
    assert text_quality.document_quality(frame, labels.limit(0)).where("not clean").count() == 0


@pytest.mark.parametrize("of_each", [1, 3, 20])
def test_quality_from_few_labels(spark, of_each):
    drawn = random.Random(of_each)
    texts = [" ".join(drawn.choices(WORDS, k=60) + ["awful", "trashy"] * 3 * (i % 2)) for i in range(200)]
    rows = [(i, t, "en", "web", 1.0, b"x") for i, t in enumerate([*texts, "sail " * 40_000, None])]
    frame = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, clean_score double, words binary")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(2 * of_each)], "doc_id long, quality int, toxic int")
    judged = text_quality.document_quality(frame, labels).collect()
    assert len(judged) == 203 and all(0 <= r["clean_score"] <= 1 and r["words"] == b"x" for r in judged)
    known = [r["clean"] == (r["doc_id"] % 2 == 0) for r in judged if r["doc_id"] < 200]
    assert sum(known) >= {1: 150, 3: 180, 20: 199}[of_each]
    assert text_quality.document_quality(frame.limit(0), labels).count() == 0


def test_revisits_take_the_latest_agreeing_response(spark):
    at = lambda day, hour=0: datetime(2024, 1, day, hour)
    made = [(1, "http://www.Made.example/a/?utm_source=x#top", at(1), 200, {"ETag": '"1"', "Content-Length": "9", "Age": "1"}),
            (2, "https://made.example/a", at(2), 200, {"ETag": 'W/"2"'}),
            (3, "https://made.example/a", at(1, 5), 304, {"ETag": '"1"', "Content-Length": "0", "Age": "2"}),
            (4, "https://made.example/a/", at(3), 304, {"ETag": '"2"'}), (5, "https://made.example/a", at(4), 304, {"ETag": '"1"'}),
            (6, "https://made.example/a", at(1), 304, None), (7, None, at(4), 304, None), (8, "https://made.example/a", at(5), 304, None)]
    frame = spark.createDataFrame(made, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(frame).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("resolved", 2), 5: ("changed", None), 6: ("no response", None), 7: ("no response", None),
        8: ("resolved", 2)}
    assert [tuple(h) for h in found[3]["headers"]] == [("age", "2"), ("content-length", "9"), ("etag", '"1"')]
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_licences_come_from_notices_and_directories(spark):
    made = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "sail harbor window"), ("a/b/LICENSE.md", "x\nLicensed under CC BY-NC 4.0.\ny"),
            ("a/y.txt", None), ("z.txt", ""), ("a/own.txt", "code\nLicensed under the Apache License, Version 2.0.\nmore code"), (None, "text")]
    frame = spark.createDataFrame([(*m, 1.5) for m in made], "path string, text string, cosine double")
    found = {r["path"]: (r["licence"], r["basis"], r["licence_directory"]) for r in licences.file_licences(frame).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice", None), "a/b/c/x.txt": ("CC-BY-NC-4.0", "inherited", "a/b"),
                     "a/b/LICENSE.md": ("CC-BY-NC-4.0", "notice", None), "a/y.txt": ("MIT", "inherited", "a"),
                     "z.txt": (None, "none", None), "a/own.txt": ("Apache-2.0", "notice", None), None: (None, "none", None)}
    assert licences.file_licences(frame.limit(0)).count() == 0


def test_neighbouring_licences_are_told_apart(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {2} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n")
    made = {"GPL-2.0": gnu.format("program", "", "2"), "GPL-3.0": gnu.format("program", "", "3"),
            "LGPL-2.1": gnu.format("library", "Lesser ", "2.1"), "AGPL-3.0": gnu.format("program", "Affero ", "3"), "BSD-2-Clause": bsd,
            "BSD-3-Clause": bsd + "3. Neither the name of the holder may be used to endorse or promote products.",
            "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
            "MIT": "sail harbor window paper river stone letter maple copper signal Released under the MIT License. " + "sail harbor " * 20}
    frame = spark.createDataFrame([*made.items(), ("none", "This work is licensed under the Harbor License.")], "path string, text string")
    assert {r["path"]: r["licence"] for r in licences.file_notices(frame).collect()} == {name: name for name in made}


def test_pipeline_keeps_columns_and_decodes(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, root).columns == documents.columns, name
    result = corpus_pipeline.run(spark, root)
    kept = result.count()
    assert 0 < kept < documents.count() and result.where("intact").count() == kept


def test_urls_keep_parameters_that_name_another_page(spark):
    urls = ["http://www.a.org/file?ref=v1&utm_source=x", "https://a.org/file?ref=v1#top", "https://a.org/file?ref=v2", "https://a.org/file?sessionid=3"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select(revisits.canonical_url(F.col("url")))
    assert [r[0] for r in frame.collect()] == ["a.org/file?ref=v1"] * 2 + ["a.org/file?ref=v2", "a.org/file?sessionid=3"]


def test_long_texts_reach_python_in_small_batches(spark):
    from orderlake.llm.text_quality import small_batches

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    texts = spark.range(0, 100, 1, 1).selectExpr("repeat('made up ', 1000) AS text")

    def count(batches):
        for batch in batches:
            yield batch.slice(0, 1)

    with small_batches(spark, 100_000):
        assert texts.mapInArrow(count, "text string").count() >= 8
    assert spark.conf.get(name, None) == before


def test_no_task_encodes_and_decodes_at_once(spark):
    documents = spark.createDataFrame([(1, "Grüße an alle"), (2, None), (3, "")], "doc_id long, text string")
    result = corpus_pipeline.token_ids(spark, documents, "")
    assert result._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [(r.doc_id, r.intact, bool(r.token_ids)) for r in result.orderBy("doc_id").collect()] == [
        (1, True, True), (2, True, False), (3, True, False)]


def test_texts_stay_behind_when_their_ids_are_decoded(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "Grüße an alle"), (2, None)], "doc_id long, text string")
    result = corpus_pipeline.token_ids(spark, documents, "")
    assert "text" not in spark.read.parquet(*result.inputFiles()).columns
    # Made-up bytes in place of the decoded ones: only the document without text has none.
    monkeypatch.setattr(corpus_pipeline, "decode_ids", lambda frame, path, decoded: frame.withColumn(
        decoded, F.when(F.size("token_ids") > 0, F.lit("Gruss an alle")).otherwise("").cast("binary")))
    changed = corpus_pipeline.token_ids(spark, documents, "")
    assert [r.intact for r in changed.orderBy("doc_id").collect()] == [False, True]


def test_a_frame_keeps_small_batches_until_it_is_run(spark):
    from orderlake.llm.text_quality import small_batch_session

    names = ("spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.shuffle.partitions")
    before = [spark.conf.get(n, None) for n in names]
    own = small_batch_session(spark, 100_000)
    texts = own.range(0, 100, 1, 1).selectExpr("repeat('made up ', 1000) AS text")

    def count(batches):
        for batch in batches:
            yield batch.slice(0, 1)

    assert texts.mapInArrow(count, "text string").count() >= 8
    assert [spark.conf.get(n, None) for n in names] == before
    assert own.conf.get(names[1]) == before[1]
    documents = spark.createDataFrame([(1, "made up")], "doc_id long, text string")
    assert corpus_pipeline.token_ids(spark, documents, "").sparkSession.conf.get(names[0]) == str(4 << 20)
