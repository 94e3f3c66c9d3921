"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tidyload.llm import decontamination, language, licences, passages, sentencepiece, sharding, shingle_join, toxicity, vector_join, warc
from tidyload.session import work_dir

# Invented words; no text here is real.
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "ra", "to", "l", "mi")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


ODD = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, "one"), (None, "one two three"), (7, "long " * 30_000), (8, "\x00 ▁ 漢字 é")]


def test_shards_are_even_and_contiguous(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 1, 5, 900]) if i else None, "x") for i in range(3_000)]
    got = sharding.balanced_shards(frame(spark, rows, "id long, size long, slot string"), ["id"], "size", 7).orderBy("id").collect()
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sizes = [sum(r["size"] or 0 for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1_800
    for s in range(7):
        slots = [r.slot for r in got if r.shard == s]
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(frame(spark, [], "id long, size long"), ["id"], "size").count() == 0


def test_encoding_equals_the_library(spark):
    model = sentencepiece.read_model()
    sp = sentencepiece._load(model)
    texts = ["", " ", "a  b ", " a", "▁▁a ▁b", "\n x  \n", "<s> a</s>", "\x00", "ééé", None, "a" * 5_000, "漢字 かな"]
    docs = frame(spark, [(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in sentencepiece.decode(sentencepiece.encode(docs, model), model).collect()}
    for i, text in enumerate(texts):
        ids = sp.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == sp.decode(ids)


def test_archives_round_trip(spark):
    html = ["<p>same</p>", "<p>same</p>", None, "", "<i>ü</i>", "x" * 200_000]
    pages = frame(spark, [(i, None if i == 4 else f"http://example.com/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    files = warc.write_archives(pages, work_dir(spark, "warc-test"))
    for row in files.collect():
        with open(row.archive.removeprefix("file:"), "rb") as file:
            assert file.read(4) in (b"\x28\xb5\x2f\xfd", warc.struct.pack("<I", warc.DICTIONARY_MAGIC))
            file.seek(0)
            assert next(iter(warc.frames(file, "own"))).startswith(b"WARC/1.1")  # compressed once
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        0: ("revisit", 1), 1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].payload == (None if got[i].record_type == "revisit" else data)


def test_damaged_records_are_refused():
    good = warc.record(1, "http://example.com", b"abc", 3, hashlib.sha1(b"abc").hexdigest(), None)
    assert warc.parse(good, "x")["payload"] == b"abc"
    for bad in (good.replace(b"abc", b"abd"), good[:-1], good.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError, match="x"):
            warc.parse(bad, "x")


def test_dictionary_frame_is_read(tmp_path):
    samples = [f"record {i} of many with shared words {i % 7}".encode() * 3 for i in range(2_000)]
    dictionary = zstandard.train_dictionary(2_000, samples)
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    head = warc.struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    path = tmp_path / "a.zst"
    path.write_bytes(head + b"".join(packer.compress(s) for s in samples))
    with open(path, "rb") as file:
        assert list(warc.frames(file, "a")) == samples
    path.write_bytes(path.read_bytes()[:-5])
    with open(path, "rb") as file, pytest.raises(ValueError, match="ends early"):
        list(warc.frames(file, "a"))


def test_languages_held_out(spark):
    rng = random.Random(2)
    endings = {"aa": "ung", "bb": "ción", "cc": "ly"}
    rows = [(i, " ".join(w + endings[lang] for w in prose(rng, rng.randint(3, 60)).split()), lang) for i in range(600) for lang in [rng.choice(list(endings))]]
    docs = frame(spark, [*rows, (None, "12 !", "aa"), (9_000, None, None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_languages(docs, language.fit_languages(docs)).collect()}
    assert len(got) == 602 and got[None].lang_pred == got[9_000].lang_pred == "und"
    assert np.mean([got[i].lang_pred == lang and got[i].accepted for i, _, lang in rows]) > 0.98
    assert language.fit_languages(docs.limit(0)).languages == []


def test_unlearned_languages_are_rejected(spark):
    rng = random.Random(12)
    endings = {"aa": "ung", "bb": "ción", "cc": "ly"}
    rows = [(i, " ".join(w + endings[lang] for w in prose(rng, rng.randint(3, 60)).split()), lang) for i in range(900) for lang in [rng.choice(list(endings))]]
    model = language.fit_languages(frame(spark, rows, "doc_id long, text string, lang string"))
    # Made-up words of another language, and random letters.
    foreign = [" ".join("".join(rng.choice("hjqwxyz") + rng.choice("äöyå") for _ in range(3)) + "kkä" for _ in range(40)) for _ in range(50)]
    noise = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(300)) for _ in range(50)]
    short = [f"{rng.choice(WORDS)}{e} {rng.choice(WORDS)}{e}" for e in endings.values() for _ in range(30)]
    texts = foreign + noise + short
    got = {r.doc_id: r.accepted for r in language.predict_languages(frame(spark, list(enumerate(texts))), model).collect()}
    kept = [got[i] for i in range(len(texts))]
    assert np.mean(kept[:50]) < 0.1 and np.mean(kept[50:100]) < 0.1 and np.mean(kept[100:]) > 0.9


def test_keeping_known_languages_keeps_every_column(spark):
    rows = [(i % 50, f"{word} number {i % 50}", word[:2], i) for i in range(100) for word in ("north", "süden")]
    docs = frame(spark, [*rows, (None, None, None, None), (7, "", "no", 7), (8, "12 !", "no", 8)], "doc_id long, text string, lang string, score long")
    docs = docs.withColumn("accepted", F.lit("own"))
    model = language.fit_languages(docs)
    model.accept = 0.0
    kept = language.keep_known_languages(docs, model)
    assert kept.dtypes == docs.dtypes
    assert sorted(map(tuple, kept.collect())) == sorted((*r, "own") for r in rows)
    # Without any labelled row no language can be rejected.
    assert sorted(map(tuple, language.keep_known_languages(docs, language.fit_languages(docs.limit(0))).collect())) == sorted((*r, "own") for r in rows)


def test_rare_languages_are_learned(spark):
    rows = [(i, f"{word} {i % 7} {word}", word) for i in range(40) for word in ("north", "süden")] + [(1_001, "öster västra öster", "rare")]
    model = language.fit_languages(frame(spark, rows, "doc_id long, text string, lang string"))
    assert model.languages == ["north", "rare", "süden"]


def letter_ratios(words: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Kneser-Ney log-likelihood ratios of all letter groups, by plain recursion."""
    counts = {}
    for word, (toxic, ordinary) in words.items():
        padded = "^^^^" + word + "$"
        for i in range(len(word) + 1):
            t, o = counts.get(padded[i : i + 5], (0, 0))
            counts[padded[i : i + 5]] = (t + toxic, o + ordinary)
    levels = {5: {g: (t, o, t + o) for g, (t, o) in counts.items()}}
    for size in (4, 3, 2, 1):
        longer = levels[size + 1]
        levels[size] = {g[1:]: tuple(sum(h[1:] == g[1:] and n[kind] > 0 for h, n in longer.items()) for kind in range(3)) for g in longer}

    def share(gram, kind):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        after = {g: n[kind if len(gram) > 2 else 2] for g, n in levels[len(gram)].items() if g[:-1] == gram[:-1]}
        taken = {g: {0: 0, 1: 1, 2: 1.5}.get(n, 2) for g, n in after.items()}
        if not any(after.values()):
            return share(gram[1:], kind)
        return (after[gram] - taken[gram] + sum(taken.values()) * share(gram[1:], kind)) / sum(after.values())

    return {g: float(np.log(share(g, 0) / share(g, 1))) for g in counts}


def test_letter_models_equal_plain_recursion(spark):
    words = {"ab": (3, 0), "abba": (1, 4), "baé": (0, 2), "aabab": (2, 1), "b": (0, 7), "𝒳b": (1, 0)}
    words |= {"unseen": (0, 0), "abbb": (0, 0)}
    rows = frame(spark, [(w, *n) for w, n in words.items()], "word string, toxic long, ordinary long")
    got = {r.gram: r.ratio for r in toxicity.group_evidence(rows).collect()}
    assert got == pytest.approx(letter_ratios(words))


def test_toxicity_learns_words(spark):
    rng = random.Random(3)
    bad = ["zoxub", "zoxuv", "quvix"]  # made-up insults
    rows, labels = [], []
    for i in range(1_500):
        toxic = int(i % 4 == 0)
        words = prose(rng, rng.randint(20, 120)).split()
        for _ in range(len(words) // 12 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words)))
        labels.append((i, toxic if i % 50 else None))
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, rows + [(5_000, None)]), frame(spark, labels, "doc_id long, toxic int")).collect()}
    right = [got[i].predicted == t for i, t in labels if t is not None]
    assert np.mean(right) > 0.95 and 0 <= got[5_000].score < 0.5
    both_ways = [(i, t) for i in range(3) for t in (0, 1)]
    for nothing in ([], both_ways):
        none = toxicity.score_toxicity(frame(spark, rows[:3]), frame(spark, nothing, "doc_id long, toxic int")).collect()
        assert [r.predicted for r in none] == [0, 0, 0] and len({r.score for r in none}) == 1


def _groups(sets: dict, percent: int) -> dict:
    root = {a: a for a in sets}

    def find(a):
        return a if root[a] == a else find(root[a])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {a: find(a) for a in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_shingle_links_match_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(shingle_join, "RARE", 3)  # makes most shingles of a group frequent
    rng = random.Random(words)
    bases = [prose(rng, n).split() for n in (4, 12, 40, 90, 300)]
    rows = []
    for i in range(150):
        copy = list(bases[i % 5])
        for _ in range(rng.choice([0, 1, 1, 2, 5]) * len(copy) // 90):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        rows.append((i + 10, " ".join(copy)))
    rows += [r for r in ODD if r[0] is not None] + [(500, "one"), (501, "One TWO"), (502, "one two")]
    got = {r.doc_id: r for r in shingle_join.link_near_duplicates(frame(spark, rows), words, percent).collect()}
    sets = {i: set(shingle_join.shingles(t, words).tolist()) for i, t in rows}
    assert {i: r.component_id for i, r in got.items()} == _groups(sets, percent)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_a_large_group_just_below_the_threshold(spark, monkeypatch):
    """Copies about as far from their common origin as links reach; few of them link with each other."""
    monkeypatch.setattr(shingle_join, "RARE", 10)
    rng = random.Random(8)
    origin, rows = prose(rng, 320).split(), []
    for i in range(260):
        copy = list(origin if i % 4 else rows[rng.randrange(len(rows))][1].split() if rows else origin)
        for _ in range(rng.randrange(5, 11) if i % 4 else 4):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], [rng.choice(WORDS)], [rng.choice(WORDS), copy[at]]])
        rows.append((i, " ".join(copy)))
    got = {r.doc_id: r.component_id for r in shingle_join.link_near_duplicates(frame(spark, rows)).collect()}
    want = _groups({i: set(shingle_join.shingles(t, 5).tolist()) for i, t in rows}, 80)
    assert got == want and len(set(want.values())) > 60


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)
    monkeypatch.setattr(vector_join, "CELL", 60)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.normal(size=8) * (i % 3) * 0.15], i % 40 % 2) for i in range(500)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, rows[0][1], None)]
    got = {r.vec_id: r for r in vector_join.link_vectors(frame(spark, rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([y for *_, y in rows])
    close = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    root = np.arange(500)
    for _ in range(500):
        root = np.minimum(root, np.where(close, root, 500).min(axis=1))
    assert [got[i].n_links for i in range(500)] == close.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(500)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_phrases_of_many_documents_are_no_passage(spark):
    rng = random.Random(12)
    phrases = [prose(rng, 5).capitalize() + "." for _ in range(10)]
    passage = " ".join(prose(rng, 12).capitalize() + "." for _ in range(4))
    docs = [(i, f"{prose(rng, 20)}. {p}") for i, p in enumerate(phrases)] + [(20, f"{prose(rng, 9)}. {passage}")]
    docs += [(30, " ".join(phrases)), (31, f"{' '.join(phrases[:3])} {passage}"), (32, f"{' '.join(phrases)} {passage} {phrases[4]}")]
    got = {r.doc_id: r.text for r in passages.remove_repeated_passages(frame(spark, docs)).collect()}
    assert got[30] == " ".join(phrases) and passage not in got[31] and passage not in got[32]
    assert phrases[0] in got[32] and got[20] == docs[10][1]
    assert {r.doc_id: r.text for r in passages.remove_repeated_passages(frame(spark, docs), min_words=100).collect()} == dict(docs)


def test_only_matches_that_line_up_are_a_leak(spark):
    rng = random.Random(13)
    item = prose(rng, 40).split()
    apart = f"{' '.join(item[:12])} {prose(rng, 60)} {' '.join(item[28:])}"
    shifted = f"{prose(rng, 33)} {' '.join(item[:12])} one more {' '.join(item[12:30])} {prose(rng, 60)}"
    docs = frame(spark, [(1, apart), (2, shifted), (3, " ".join(item[:10]))])
    got = {r.doc_id: r.words_found for r in decontamination.leaked_passages(docs, frame(spark, [(1, " ".join(item))], "item_id long, text string")).collect()}
    assert set(got) == {2} and got[2] >= 28


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 40, 7, 2, 25])] + [(9, None)]
    replaced = items[0][1].split()
    replaced[7], replaced[19] = "other", "words"
    docs = [(1, f"{prose(rng, 50)} {' '.join(replaced)} {prose(rng, 9)}"), (2, prose(rng, 400)), (3, f"a {items[2][1].upper()}, b"), (4, items[3][1])]
    got = decontamination.leaked_passages(frame(spark, docs + [(5, None)]), frame(spark, items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 0), (3, 2), (4, 3)}
    assert decontamination.leaked_passages(frame(spark, docs), frame(spark, [], "item_id long, text string")).count() == 0


@pytest.mark.parametrize(("words", "replaced"), [(12, 1), (14, 2), (16, 3), (20, 4)])
def test_leaks_are_compared_around_matches(spark, words, replaced):
    rng = random.Random(words)
    items = [(i, prose(rng, words)) for i in range(60)]
    docs = []
    for i, text in items:
        copy = text.split()
        for at in rng.sample(range(words), replaced):
            copy[at] = "other"
        docs.append((i, f"{prose(rng, 30)} {' '.join(copy)} {prose(rng, 30)}"))
    got = decontamination.leaked_passages(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(60)}
    assert all(r.words_found == words - replaced for r in got)


def test_short_and_unspaced_items_are_found(spark):
    rng = random.Random(8)
    items = [(n, prose(rng, n)) for n in range(1, 12)]
    items += [(20, "水在标准大气压下的沸点是多少度"), (21, "東京の人口は何人ですか")]
    docs = []
    for n, text in items[4:11]:
        for at in range(n):
            copy = text.split()
            copy[at] = "other"
            docs.append((100 * n + at, f"{prose(rng, 30)} {' '.join(copy)} {prose(rng, 30)}"))
    docs += [(2_000, "我们想知道水在标准气压下的沸点是多少度以及为什么"), (2_100, "質問：東京の人口は何名ですか。")]
    docs += [(100 * n, f"Some words. {text.upper()}?\nAnd more") for n, text in items[:4]]
    docs += [(9_000 + n, f"Some words {text} and more") for n, text in items[:4]]
    got = decontamination.leaked_passages(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i // 100) for i, _ in docs if i < 9_000}


def test_repeated_passages_keep_the_first(spark):
    rng = random.Random(6)
    sentence = lambda n: prose(rng, n).capitalize() + "."
    passage = " ".join(sentence(12) for _ in range(5))
    common = sentence(8)
    texts = {1: f"{sentence(20)}\n{passage}", 2: f"{prose(rng, 15)} {passage} {prose(rng, 10)}", 3: f"{sentence(30)} {common}", 4: f"{common}\n{sentence(25)}"}
    docs = frame(spark, [(i, t, "kept") for i, t in texts.items()] + [(6, None, None), (None, passage, "x")], "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert [got[i].text for i in (1, 3, 4, 6, None)] == [texts[1], texts[3], texts[4], None, passage]
    (span,) = got[2].removed
    assert texts[2][span.start : span.end].strip() == passage
    assert got[2].text == texts[2][: span.start] + texts[2][span.end :]


def test_repeated_passages_without_spaces(spark):
    rng = random.Random(9)
    # Random characters, not real text.
    sentence = lambda: "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(20)) + "。"
    passage, common = "".join(sentence() for _ in range(5)), sentence()
    texts = {1: sentence() + passage + sentence(), 2: sentence() + sentence() + passage + sentence(), 3: sentence() + common, 4: common + sentence()}
    got = {r.doc_id: r for r in passages.remove_repeated_passages(frame(spark, list(texts.items()))).collect()}
    assert [got[i].text for i in (1, 3, 4)] == [texts[1], texts[3], texts[4]]
    assert got[2].text == texts[2].replace(passage, "")


def test_licences_and_inheritance(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x = 1"), (3, "a/b/d.py", "# Licensed under the Apache License, Version 2.0.\ny = 2"),
             (4, "e/f.py", "copyright law is a long subject of many books"), (5, None, "All rights reserved."), (6, "a/b/k/LICENSE", None), (7, "a/b/k/z", "")]
    got = {r.doc_id: (r.licence, r.origin) for r in licences.scan_licences(frame(spark, files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "notice"), 2: ("MIT", "inherited"), 3: ("Apache-2.0", "notice"), 4: (None, None), 5: (None, None),
                   6: ("MIT", "inherited"), 7: ("MIT", "inherited")}


def test_notices_are_found_among_other_words(spark):
    other = "several quite ordinary words about gardens rivers and mountains stand here on purpose today"
    gpl = ("This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.")
    texts = {"MIT": f"{other} Released under the MIT License. {other}", "Apache-2.0": f"/* {other} SPDX-License-Identifier: Apache-2.0 */ {other}",
             "GPL-2.0": f"# {gpl}\nx = 1", "LGPL-2.1": "// SPDX-License-Identifier: LGPL-2.1-or-later", "Proprietary": f"{other}. All rights\nreserved. {other}"}
    files = [(i, f"{i}/a.py", text) for i, text in enumerate(texts.values())]
    files += [(10, "g/COPYING", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n"), (11, "g/a.c", "int x;"), (12, "h/a.c", f"{other} a license to {other}")]
    got = {r.doc_id: r.licence for r in licences.scan_licences(frame(spark, files, "doc_id long, path string, text string")).collect()}
    assert got == dict(enumerate(texts)) | {10: "GPL-2.0", 11: "GPL-2.0", 12: None}


def test_close_relatives_are_told_apart(spark):
    use = ("Copyright (c) 2020, A. Nobody\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n")
    name = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
            "   this software without specific prior written permission.\n")
    affero = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as\n"
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
           "copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"")
    texts = {"BSD-2-Clause": use, "BSD-3-Clause": use + name, "AGPL-3.0": affero, "GPL-3.0": affero.replace("Affero ", ""), "ISC": isc}
    files = [(i, f"{i}/LICENSE", text) for i, text in enumerate(texts.values())] + [(9, "9/a.c", "// SPDX-License-Identifier: BSD-2-Clause")]
    got = {r.doc_id: r.licence for r in licences.scan_licences(frame(spark, files, "doc_id long, path string, text string")).collect()}
    assert got == dict(enumerate(texts)) | {9: "BSD-2-Clause"}


def test_odd_rows_do_not_crash(spark):
    docs = frame(spark, ODD)
    model = sentencepiece.read_model()
    assert sentencepiece.encode(docs, model).count() == len(ODD)
    assert passages.remove_repeated_passages(docs).count() == len(ODD)
    assert shingle_join.link_near_duplicates(docs).count() == len(ODD)
    assert toxicity.score_toxicity(docs, frame(spark, [(4, 1)], "doc_id long, toxic int")).count() == len(ODD)
    assert shingle_join.link_near_duplicates(docs.limit(0)).count() == 0
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
    assert vector_join.link_vectors(frame(spark, [], "vec_id long, embedding array<float>, label int")).count() == 0
