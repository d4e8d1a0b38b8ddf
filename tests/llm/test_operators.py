"""The corpus operators on small tables made up for these tests, against plain Python versions."""

import collections
import gzip
import itertools
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData, functions as F

from courtside.llm import (
    decontamination, language_id, language_model, license_scan, ngram_join, packing, quality_rules, sharding,
    suffix_dedup, warc)
from courtside.llm.storage import shared_folder

SCHEMA = "doc_id bigint, text string, source string, row string, kept string"
SYLLABLES = "an ber co du el fa go hi is jo ka lu".split()


def made_up_texts():
    """Odd rows, exact copies, near copies and texts that share a passage."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))
    base = [word() for _ in range(60)]
    passage = " ".join(word() for _ in range(14))
    texts = [None, "", " \n\t", "One", "Ünï çödé    x", "a " * 300, " ".join(base), " ".join(base)]
    for i in range(12):
        edited = list(base)
        for _ in range(i % 4 + 1):
            edited[draw.randrange(60)] = word()
        texts.append(" ".join(edited))
    texts += [f"{word()} {word()}. {passage} {word()}\nSee <|endoftext|> {word()}!" for _ in range(6)]
    texts += [" ".join(word() for _ in range(40)) for _ in range(10)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "hot" if i % 3 else None, "own", "own") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def split(text):
    return (text or "").encode().split()


def test_packing_holds_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rows = packing.pack_documents(docs, path, tiers=(16, 32, 64)).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.window))
    for key, text in texts.items():
        ids = b"".join(t for _, t in sorted(pieces[key]))
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == expected
    padding = 0
    for held in sequences.values():
        held.sort()
        assert [o for o, _, _ in held] == [sum(n for _, n, _ in held[:i]) for i in range(len(held))]
        padding += held[0][2] - sum(n for _, n, _ in held)
    assert 0 <= padding < 3 * 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packing_uses_every_tier_and_balances_steps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sizes = [6, 12, 14, 25, 30, 50, 60]
    rows = [(i, " ".join("a" * (sizes[i % 7] - 1))) for i in range(700)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id int, text string").repartition(4), path,
                                   tiers=(16, 32, 64), step_tokens=640).collect()
    windows, steps = collections.Counter(), collections.defaultdict(set)
    for r in found:
        assert r.offset + r.length <= r.window
        if r.offset == 0 and r.length == r.doc_tokens:  # it opens a window of the smallest size that holds it
            assert r.window == next(t for t in (16, 32, 64) if t >= r.length)
        steps[r.window, r.step_id].add(r.sequence_id)
    for (window, _), held in steps.items():
        windows[window] += len(held)
    assert len({step for _, step in steps}) == len(steps)
    for size in (16, 32, 64):
        held = [len(s) for (window, _), s in steps.items() if window == size]
        assert windows[size] > 20 and max(held) * size <= 640 and max(held) - min(held) <= 1
        assert len(held) == -(-windows[size] * size // 640)


@pytest.mark.parametrize("frequent, members", [(16, 512), (2, 5)])  # the second compares almost all in small slices
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, frequent, members):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "SLICE", members)
    sets = {}
    for key, text in texts.items():
        w = split((text or "").lower() if (text or "").isascii() else text)
        sets[key] = {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = ngram_join.near_duplicates(docs, shingle=3, percent=75).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(sets[k]), group[k]) for k in sets}
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_many_near_copies_connect_as_all_pairs_do(spark):
    """Made-up copies of one text, each with some words replaced: some are similar, some just not."""
    random.seed(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for key in range(300):
        copy = list(base)
        for at in random.sample(range(60), random.choice([1, 2, 3, 4])):
            copy[at] = random.choice("xyz")
        rows.append((key, " ".join(copy)))
    sets = {k: {tuple(t.split()[i:i + 4]) for i in range(57)} for k, t in rows}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == group
    assert 20 < len(set(group.values())) < 280


def test_near_duplicates_with_repeated_and_missing_keys(spark):
    """Made-up near copies of two texts, some under one key and some under none."""
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(None, first, "x"), (7, f"{first} end", "x"), (7, second, "y"), (9, f"start {second}", "y"), (None, f"{second} end", "y"),
            (None, "quite alone", None), (4, None, None)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, node string").repartition(3))
    assert sorted((r.n_shingles, r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [
        (0, 4, 4), (1, 0, 0), (56, 0, 7), (56, 7, 7), (57, 0, 7), (57, 7, 7), (57, 9, 7)]


def test_longest_repeats_match_plain_search(docs, texts):
    rated = {r.doc_id: r.repetition for r in quality_rules.rate_repetition(docs).collect()}
    for key, text in texts.items():
        w = split(text)
        longest = max((n for i, j in itertools.combinations(range(min(len(w), 80)), 2)
                       for n in [next((k for k in range(len(w) - j) if w[i + k] != w[j + k]), len(w) - j)]), default=0)
        assert rated[key].n_words == len(w) and rated[key].longest_repeat == longest
        windows = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        assert rated[key].n_repeat_words == len(repeated)
    assert not rated[0].kept and not rated[5].kept and rated[6].kept


def test_cut_repeats_matches_plain_search(docs, texts):
    first, expected = {}, {}
    for key in sorted(texts):
        raw = (texts[key] or "").encode()
        gone = set()
        for i in range(len(raw) - 29):
            if first.setdefault(raw[i:i + 30], key) < key:
                gone.update(range(i, i + 30))
        expected[key] = bytes(b for i, b in enumerate(raw) if i not in gone)
    found = suffix_dedup.cut_repeats(docs, length=30)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected
    assert found.columns == ["doc_id", "source", "row", "kept", "spans"]
    assert suffix_dedup.cut_repeats(docs.limit(0)).count() == 0


def test_a_common_line_does_not_fill_one_bucket(spark, monkeypatch):
    """Made-up documents that share a line, each with text of its own around it."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 100_000)
    draw, line, texts = random.Random(4), "the same line stands in every document of this small table", {}
    for key in range(2500):
        own = ["".join(draw.choices("abcdefgh", k=70)) for _ in range(2)]
        texts[key] = f"{own[0]}{line}{own[1]}"
    largest = []
    apply = GroupedData.applyInArrow

    def measured(self, func, schema):
        if "fragment" in self._df.columns:
            size = F.sum(F.octet_length("fragment"))
            largest.append(self._df.groupBy("bucket").agg(size.alias("size")).agg(F.max("size")).first()[0])
        return apply(self, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", measured)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.cut_repeats(docs).collect()}
    first, expected = {}, {}
    for key, text in texts.items():
        gone = set()
        for i in range(len(text) - 49):
            if first.setdefault(text[i:i + 50], key) < key:
                gone.update(range(i, i + 50))
        expected[key] = "".join(c for i, c in enumerate(text) if i not in gone)
    assert found == expected
    assert 0 < max(largest) < 3 * 20_000


def test_leaks_are_exact_phrases(spark, docs, texts):
    passage = texts[20].split(". ")[1].split("\n")[0].split()
    items = spark.createDataFrame([(1, " ".join(passage[:12])), (2, "One"), (3, None), (4, "nowhere to find")],
                                  "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, items).select(
        "doc_id", "matches", decontamination.covered_words("matches").alias("n")).collect()}
    assert {k for k, r in found.items() if r.matches} == {3, *range(20, 26)}
    assert found[3].n == 1 and all(found[k].n == 12 for k in range(20, 26))


def test_shards_hold_the_mixture(docs):
    rows = sharding.interleave(docs, 4).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [len(s) for s in shards.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r.source is None for r in held) - len(held) / 3) <= 1.5
    assert sharding.interleave(docs.limit(0), 4).count() == 0


def test_languages_of_unseen_texts(spark):
    draw, rows = random.Random(1), []
    sounds = {"aa": "ka lo mi tu".split(), "bb": "ster wick dorf ung".split()}
    for i in range(80):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join("".join(draw.choices(sounds[lang], k=2)) for _ in range(20)), lang))
    table = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 60"))
    found = {r.doc_id: r.language for r in language_id.identify_languages(table, model).collect()}
    assert all(found[i].lang == lang for i, _, lang in rows)
    assert found[90].lang == found[91].lang == "und"
    nothing = language_id.fit_languages(table.limit(0))
    assert {r.language.lang for r in language_id.identify_languages(table, nothing).collect()} == {"und"}


def test_many_languages_are_told_apart(spark):
    """150 made-up languages, each with some words of its own."""
    draw, rows = random.Random(2), []
    for lang in range(150):
        own = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)]
        rows += [(4 * lang + i, " ".join(draw.choices(own, k=30)), f"l{lang:03}") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id % 4 > 0"))
    found = language_id.identify_languages(table.where("doc_id % 4 = 0"), model).collect()
    assert len(found) == 150 and all(r.language.lang == r.lang for r in found)


def test_byte_model_prefers_texts_like_its_training(docs):
    scored = language_model.score_texts(docs.withColumn("training", F.col("doc_id") != 7), "training")
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == docs.count() and not found[7].training
    assert found[7].bits_per_byte < found[4].bits_per_byte and found[0].n_tokens == 1
    assert language_model.score_texts(docs.limit(0).withColumn("training", F.lit(True)), "training").count() == 0


def test_archives_give_back_their_pages(spark):
    warc.register(spark)
    page = "<p>" + "x" * 1200
    pages = spark.createDataFrame([(1, "http://a/ b\n", page), (2, None, page), (3, "http://c", None), (4, "http://d", "é")],
                                  "page_id int, url string, html string").repartition(2)
    folder = f"{shared_folder(spark)}/archives-{random.random()}"
    warc.archive_records(pages).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    found = {r.record_id: r for r in records.collect()}
    assert bytes(found["urn:page:2"].payload).decode() == page and bytes(found["urn:page:4"].payload).decode() == "é"
    assert found["urn:page:1"].record_type == "revisit" and found["urn:page:1"].refers_to == "urn:page:2"
    assert [r.record_id for r in records.where("record_type = 'revisit'").collect()] == ["urn:page:1"]


def test_archives_are_filtered_for_one_table_alone(spark, tmp_path):
    warc.register(spark)
    page = "x" * 1200
    pages = spark.createDataFrame([(1, "http://a", page), (2, "http://b", page), (3, "http://c", "y")], "page_id int, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(str(tmp_path))
    records = spark.read.format("warc").load(str(tmp_path))
    both = records.where("record_type = 'revisit'").union(records.where("record_type = 'response'"))
    assert sorted(r.record_type for r in both.collect()) == ["response", "response", "revisit"]
    assert records.count() == 3
    chosen = spark.read.format("warc").option("record_type", "revisit").load(str(tmp_path))
    assert [r.record_id[-1] for r in chosen.collect()] == ["1"]


def test_small_sets_with_skewed_hashes_are_linked(spark):
    """Words are picked so that the six common ones of each pair lie in a sixteenth of the hash range."""
    draw = random.Random(9)
    names = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(9000)]
    hashes = [int(s[0]) for s in ngram_join.shingle_sets(pa.array(names, pa.large_string()), 1)]
    low = [w for w, h in zip(names, hashes) if h < 1 << 60]
    rows = []
    for pair in range(60):
        common = low[6 * pair:6 * pair + 6]
        rows += [(2 * pair, " ".join(common)), (2 * pair + 1, " ".join([*common, names[-1 - pair]]))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), shingle=1, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(120)}


def test_archives_of_other_programs_are_read(spark, tmp_path):
    """Records made up for this test, laid out as crawlers write them: one gzip member each, one in all, or plain."""
    warc.register(spark)

    def record(name, kind, block, content="application/http; msgtype=response"):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\nwarc-target-uri: http://{name}\r\n"
                f"Content-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    def several(name):
        return [record(f"{name}1", "warcinfo", b"software: x\r\n", "application/warc-fields"),
                record(f"{name}2", "response", b"HTTP/1.1 200 OK\r\ncontent-length: 7\r\n\r\n\r\n\r\nabc"),
                record(f"{name}3", "conversion", b"plain text", "text/plain")]

    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in several("a")))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(several("b"))))
    (tmp_path / "c.warc").write_bytes(b"".join(several("c")))
    records = spark.read.format("warc").load(str(tmp_path))
    found = {r.record_id: (r.target_uri, r.payload_bytes, bytes(r.payload)) for r in records.collect()}
    assert found == {f"urn:x:{f}{n}": (f"http://{f}{n}", len(body), body) for f in "abc"
                     for n, body in ((1, b"software: x\r\n"), (2, b"\r\n\r\nabc"), (3, b"plain text"))}
    responses = spark.read.format("warc").load(str(tmp_path)).where("record_type = 'response'")
    assert responses.count() == 3
    assert spark.read.format("warc").load(str(tmp_path / "c.warc")).count() == 3
    copy = str(tmp_path / "copy")
    records.write.format("warc").mode("append").save(copy)
    again = spark.read.format("warc").load(copy).collect()
    assert {r.record_id: (r.target_uri, r.payload_bytes, bytes(r.payload)) for r in again} == found


def test_archives_without_records_give_no_rows(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(str(tmp_path))
    assert spark.read.format("warc").load(str(tmp_path)).count() == 0


def test_licenses_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x", "no words on it"), ("a/b/LICENSE", "All rights reserved."),
        ("a/y", None), ("z", "")], "path string, text string")
    found = license_scan.scan_licenses(files, "path", "path", "text", F.col("path").endswith("LICENSE")).collect()
    assert {r.path: r.license for r in found} == {
        "a/LICENSE": "MIT", "a/b/c/x": "proprietary", "a/b/LICENSE": "proprietary", "a/y": "MIT", "z": None}


def test_real_licence_texts_are_recognised_among_many_files(spark):
    """Shortened licence files and headers as projects have them; the names in them are made up."""
    grant = license_scan.TEMPLATES["MIT"][1].replace("copy of", "copy\nof").replace("without limitation", "without\nlimitation")
    bsd = "Copyright (c) 2001, Ann Example\nAll rights reserved.\n\n" + license_scan.TEMPLATES["BSD-2-Clause"][1]
    third = "\n\n3. Neither the name of Example Inc nor the names of its\n contributors may be used to endorse or promote" \
        " products derived from\n this software without specific prior written permission."
    expected = {
        "MIT": f"MIT License\n\nCopyright (c) 2001 Ann Example\n\n{grant}\n\nThe above copyright notice", "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + third,
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the"
                   " MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n\nx()",
        "LGPL-3.0": "# This library is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Lesser"
                    " General Public License as published\n# by the Free Software Foundation, either version 3 of the License, or"
                    "\n# (at your option) any later version.\n#\nimport x", "ISC": license_scan.TEMPLATES["ISC"][1]}
    rows = [(name, text) for name, text in expected.items()] + [("and", "Released under the MIT License and")]
    rows += [(f"prose {i}", f"This one and that one and the word{i}.") for i in range(2000)]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: r.license for r in license_scan.scan_licenses(files, "path", "path", "text", F.lit(False)).collect()}
    assert {k: v for k, v in found.items() if v} == {**{name: name for name in expected}, "and": "MIT"}
