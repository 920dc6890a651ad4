"""Corpus operators against brute force, round trips and held-out accuracy on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldrx.llm import (
    exact_dedup,
    language_id,
    license_scan,
    mixing,
    ngram_jaccard,
    packing,
    quality_rules,
    token_counts,
    toxicity,
    url_filter,
)
from fieldrx.llm.tables import sample_by_hash

# Made-up texts for the tests: nulls, blanks, copies, near copies, one very long text.
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abdeiklmnorstu", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


LONG = prose(30_000)
NEAR = prose(120)
TEXTS = [
    None, "", "  \n", "one", "one", "One.", NEAR, NEAR, NEAR + " end", "start " + NEAR, NEAR.upper(), LONG, LONG + " x",
    "é ünï 日本 \U0001f600", *[prose(n) for n in range(1, 60, 3)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["b", None, "a"][i % 3], i % 2, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_exact_copies_keep_the_largest_id(spark, docs, empty):
    index = exact_dedup.new_index(spark, docs)
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs, index).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert bytes(got[i]["digest"]) == hashlib.sha256((text or "").encode()).digest()
    later = spark.createDataFrame([(100, "one"), (101, "new")], "doc_id long, text string")
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.mark_copies(later, index).collect()}
    assert again == {100: (4, False), 101: (101, True)}
    assert exact_dedup.mark_copies(empty, exact_dedup.new_index(spark, docs)).count() == 0


def test_a_reopened_index_finds_every_copy(spark, tmp_path):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    path = str(tmp_path / "index")
    exact_dedup.mark_copies(texts, exact_dedup.DigestIndex(spark, path, buckets=7)).count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        reopened = exact_dedup.DigestIndex(spark, path)
        again = exact_dedup.mark_copies(texts.withColumn("doc_id", F.col("doc_id") + 100), reopened)
        assert {(r["doc_id"] - 100, r["kept"]) for r in again.select("doc_id", "kept").collect()} == {(i, False) for i in range(40)}
        assert {r["doc_id"] - r["keep_id"] for r in again.collect()} == {100}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_letter_has_a_language_and_its_score_is_a_cosine(spark):
    labelled = spark.createDataFrame([(1, "a ab abba a", "x"), (2, "c cd dcdc c", "y")], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(labelled)
    texts = spark.createDataFrame([(0, "a"), (1, "5 c 5"), (2, "é"), (3, "日"), (4, "5 5"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["p"] for r in texts.select("doc_id", language_id.predict_language(F.col("text"), profiles, spark).alias("p")).collect()}
    assert [got[i]["lang"] for i in range(2)] == ["x", "y"]
    assert {got[2]["lang"], got[3]["lang"]} <= {"x", "y"}
    assert [got[i]["lang"] for i in (4, 5)] == ["und", "und"]

    # The same score from explicitly built vectors.
    letters, table = language_id.letter_vectors().astype(float), language_id._symbol_table()

    def vector(text: str) -> np.ndarray:
        words = [table[[ord(c) for c in word]] for word in text.split()]
        symbols = [0] + [s for word in words for s in [*word, 0]]
        grams = zip(symbols, symbols[1:], symbols[2:])
        bound = [np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c] for a, b, c in grams]
        return np.mean(bound, axis=0)

    x, y = vector("a ab abba a"), vector("c cd dcdc c")
    profile = x - (x + y) / 2
    asked = vector("a")
    assert got[0]["score"] == pytest.approx(asked @ profile / np.linalg.norm(asked) / np.linalg.norm(profile), abs=1e-4)


def _water_level(sizes: dict, weights: dict, cap: float) -> dict:
    """Share by weight and reshare what is above the cap until nothing is."""
    total, full = sum(sizes.values()), {}
    while True:
        left = total - sum(full.values())
        open_weight = sum(w for s, w in weights.items() if s not in full)
        share = {s: left * w / open_weight for s, w in weights.items() if s not in full}
        over = {s: cap * sizes[s] for s, t in share.items() if t > cap * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mix_reaches_capped_targets(docs, empty):
    rows = mixing.mix_sources(docs, block_words=64).collect()
    sizes = {i: len(re.findall(mixing.WORD, text or "")) for i, text in enumerate(TEXTS)}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    by_source = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in ("a", "b", None)}
    want = _water_level(by_source, {"a": 5, "b": 2, None: 1}, 3)
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    for s, target in want.items():
        mine = [r for r in rows if source[r["doc_id"]] == s]
        assert mine[0]["target"] == pytest.approx(target) and mine[0]["source_size"] == by_source[s]
        assert abs(sum(r["taken"] for r in mine) - target) <= 1
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs, block_words=64).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_schedule_spreads_sources_evenly(spark):
    sources = spark.createDataFrame([("a", 0, 5000, 6000.0), ("b", 1, 4000, 3000.0)], "source_key string, source_no int, source_size long, target double")
    slots = [r["source_no"] for r in mixing.schedule(sources, 10).orderBy("position").collect()]
    assert len(slots) == 900
    for end in range(100, 901, 100):
        assert abs(slots[:end].count(0) / end - 2 / 3) < 0.03


def test_similar_documents_equal_brute_force(docs, empty):
    got = {r["doc_id"]: r for r in ngram_jaccard.join_similar(docs).collect()}
    sets = [frozenset(ngram_jaccard.shingles((text or "").encode()).tolist()) for text in TEXTS]
    assert len(got) == len(TEXTS)
    linked = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    for i, own in enumerate(sets):
        partners = [j for j, other in enumerate(sets) if j != i and linked(own, other)]
        assert got[i]["n_links"] == len(partners), i
        assert all(got[j]["class_id"] == got[i]["class_id"] for j in partners)
    assert len({got[i]["class_id"] for i in (6, 7, 8, 9, 10)}) == 1 and got[3]["class_id"] != got[6]["class_id"]
    assert ngram_jaccard.join_similar(empty).count() == 0


def test_large_groups_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "CHUNK_DOCS", 8)
    group = spark.createDataFrame([(i, f"{NEAR} {i}") for i in range(40)], "doc_id long, text string")
    rows = ngram_jaccard.join_similar(group).collect()
    assert {(r["class_id"], r["n_links"]) for r in rows} == {(0, 39)}


def test_pruning_bound_matches_posterior():
    need = ngram_jaccard.matches_needed(96, 0.8, 1e-4)
    draws = np.random.default_rng(1).beta(need, 96 - need + 2, 200_000)
    assert 0 < need < 77 and np.mean(draws >= 0.8) < 1e-3


def test_token_counts_equal_whole_text_segmentation(docs, empty, spark):
    pieces = {p: -float(i) - 1 for i, p in enumerate(["▁", "▁o", "on", "e", "▁one", "n", "a", "an", "▁a", "t", "▁▁"])}
    trie = token_counts.PrefixTrie(pieces, max_nodes=3)

    def whole(text: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            ways = [(best[s][0] + pieces[text[s:end]], -best[s][1] - 1) for s in range(end) if text[s:end] in pieces]
            size = len(text[end - 1].encode())
            score, tokens = max(ways) if ways else (best[-1][0] + size * trie.byte_score, -best[-1][1] - size)
            best.append((score, -tokens))
        return best[-1][1]

    for text in ["one", "a  one\nan t", " one ", "\n\n", "日本 one", "nan ate one ton", "onenatan" * 150]:
        assert sum(trie.counts[part] for part in token_counts.pre_tokens(text) if part) == whole("▁" + text.replace(" ", "▁"))
    counted = docs.select("doc_id", token_counts.count_tokens(F.col("text"), pieces, spark).alias("c")).select("doc_id", "c.*")
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()}[0] == 0
    assert empty.select(token_counts.count_tokens(F.col("text"), pieces, spark)).count() == 0


def test_packed_tokens_round_trip(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.token_pieces(docs, file, with_ids=True)
    ids: dict[int, bytes] = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(ids.get(r["doc_id"], b""))
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + bytes(r["ids"])
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    placed = packing.pack_documents(docs, file).collect()
    sequences: dict[int, list] = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert len(placed) == pieces.count() and len(sequences) <= sum(map(len, ids.values())) / 4 / packing.CAPACITY + 2
    assert packing.pack_documents(empty, file).count() == 0


def test_search_needs_fewer_sequences_than_best_fit():
    """Pieces of a quarter to half a sequence are hard to pack: best fit alone leaves much room."""
    rng = random.Random(5)
    lengths = sorted(rng.randint(512, 1024) for _ in range(1000))
    plain: list[list[int]] = []
    packing.best_fit(lengths, list(range(1000)), plain, 2048)
    found = packing.evolve(lengths, [], 2048, 1)
    filled = np.bincount(found, weights=lengths)
    assert len(found) == 1000 and filled.min() > 0 and filled.max() <= 2048
    assert len(filled) <= 0.98 * len(plain)


def test_quality_measures_equal_definition():
    for text in [text or "" for text in TEXTS if text is not LONG] + ["a b c a b c\nq\nq\n\n#$ <x>"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))
        assert quality_rules.measure(text.encode())[:5] == want


def test_binomial_bound_covers():
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), rel=1e-6)
    assert quality_rules.upper_bound(5, 5, 0.05) == 1.0


def test_languages_on_held_out_texts(spark, docs, empty):
    alphabets = {"xa": ["ka", "ro", "mi"], "xb": ["sch", "ung", "ei"], "xc": ["ción", "que", "os"]}
    rows = [(i, " ".join("".join(RNG.choices(parts, k=3)) for _ in range(25)), lang)
            for i, (lang, parts) in enumerate(list(alphabets.items()) * 30)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(labelled.where("doc_id % 5 > 0"))
    scored = labelled.where("doc_id % 5 = 0").select("lang", language_id.predict_language(F.col("text"), profiles, spark).alias("p"))
    assert scored.where("p.lang = lang").count() == scored.count()
    blank = {r["doc_id"]: r["p"]["lang"] for r in docs.select("doc_id", language_id.predict_language(F.col("text"), profiles, spark).alias("p")).collect()}
    assert blank[0] == blank[1] == blank[2] == "und" != blank[3]
    assert language_id.learn_profiles(empty.select("doc_id", "text", F.col("source").alias("lang")))[0] == []


def test_toxic_texts_are_found(spark, docs, empty):
    rows = [(i, prose(40) + (f" you zorb{RNG.choice(VOCABULARY)} idiot zorbel " + prose(10) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(labelled.where("doc_id < 300"), labelled.where("doc_id < 300"))
    held = model.score(labelled.where("doc_id >= 300")).select("row.toxic", (F.col("score") >= 0.7).cast("int").alias("p")).collect()
    assert sum(r["toxic"] == r["p"] for r in held) >= 98
    assert model.score(docs).count() == len(TEXTS)
    unlearned = toxicity.ToxicityModel(empty, labelled.where("doc_id < 0"))
    assert {r["score"] for r in unlearned.score(docs).collect()} == {0.0}


def test_distinct_toxic_words_are_counted_over_the_whole_text():
    # Made-up insults for the test.
    flags = toxicity.WordFlags(["zorba", "zorbe", "zorbi"])
    assert toxicity.describe("zorba " * 1500 + "zorbe zorbi", flags)[1:3] == [1502.0, 3.0]


def test_url_rules_and_templates(spark):
    # Made-up urls for the test.
    urls = ["https://EXAMPLE.com/en/1", "http://www.example.com/en/2?x", "http://a.net/es/3", "ftp://net/fr/", "http://x.com#y", None, "no scheme", "http://a.org/en/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.RULES).orderBy("page_id").collect()]
    assert got == [
        ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("a.net", "/es/3", "net/es/", "block"), ("net", "/fr/", "net/fr/", "block"), ("x.com", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/en/5", None, "allow"),
    ]
    known = spark.createDataFrame([("h", "h/bad", True)] * 30 + [("h", "h/good", False)] * 30 + [("h", "h/new", None)] * 9, "host string, template string, bad boolean")
    assert {r["template"] for r in url_filter.rejected_templates(known).where("rejected").collect()} == {"h/bad"}


def test_urls_without_a_rule_are_not_blocked_for_their_neighbours(spark):
    # Made-up urls for the test: nearly all that a rule fits are blocked, and two hosts mix them with others.
    blocked = [f"http://hot.net/es/{i}" for i in range(60)] + [f"http://{host}.net/{lang}/1" for host in "ab" for lang in ("es", "fr", "es", "fr")]
    clean = [None, "no scheme", "http://c.org/en/1", "http://a.net/en/1", "http://a.net/de/1", "http://b.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(blocked + clean)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(clean)


def test_sample_takes_the_smallest_hashes_of_each_group(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30, "rare").otherwise("hot").alias("kind"))
    hashes = {r["doc_id"]: (r["kind"], r["h"]) for r in rows.withColumn("h", F.xxhash64("doc_id")).collect()}
    got = {r["doc_id"] for r in sample_by_hash(rows, "kind", 50).collect()}
    hot = sorted((i for i, (kind, _) in hashes.items() if kind == "hot"), key=lambda i: hashes[i][1])
    assert got == {*range(30), *hot[:50]}
    assert sample_by_hash(rows.where("doc_id < 0"), "kind", 50).count() == 0


def test_license_words_may_fill_a_long_line(spark):
    rows = spark.createDataFrame([(1, "gpl " * 30_000), (2, "cc by-nc-sa, not cc by-nc")], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(rows).collect()}
    assert got == {1: ["gpl"], 2: ["cc-by", "cc-by-nc", "cc-by-nc-sa"]}


def test_license_statements(spark, empty):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Under the GNU Lesser General Public License v3": "gpl,lgpl",
        "Released under the MIT License.": "mit", "ALL RIGHTS -- reserved": "reserved", "the ccby general license": "", None: "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(rows).collect()}
    assert [",".join(got[i]["labels"]) for i in range(len(texts))] == list(texts.values())
    assert (got[3]["n_base"], got[3]["first_word"], got[0]["last_word"], got[5]["n_words"]) == (1, 0, 2, 0)
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_abbreviations_and_tags(spark):
    texts = {
        "SPDX-License-Identifier: AGPL-3.0": "agpl", "Licensed under the MPL 2.0": "mpl", "released under EPL-2.0": "epl",
        "Text under the EUPL": "eupl", "GFDL 1.3": "gfdl", "Data: ODbL": "odbl", "SPDX-License-Identifier: ISC": "isc",
        "// SPDX-License-Identifier: Zlib": "zlib", "SPDX-License-Identifier: (Apache-2.0 OR MIT) AND BSD-3-Clause": "apache,bsd,mit",
        "SPDX-License-Identifier: MIT\n// ISC": "mit", "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by,cc-by-nc-sa",
        "We watched the EPL, for example.": "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: ",".join(r["labels"]) for r in license_scan.scan_licenses(rows).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_license_names_may_be_wrapped(spark):
    texts = {
        "under the terms of the GNU Lesser General Public\nLicense as published by": "gpl,lgpl",
        " * the GNU Lesser General Public */\r\n/* License": "gpl,lgpl", "# the  Mozilla\n#\n#   Public License": "mpl",
        "dnl the Eclipse Public\ndnl License": "epl", "GNU Lesser General Public Licence": "lgpl",
        "GNU Lesser General Public Licence or GNU General Public Licence": "gpl,lgpl", "in the public\n-- domain": "public-domain",
    }
    # The same statement at every distance from the start, between other words.
    texts |= {"ab " * 70 + "c" * i + " licensed under CC BY-NC-SA 4.0 and the Artistic\nLicense" + " ab" * 90: "artistic,cc-by,cc-by-nc-sa" for i in range(125)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: ",".join(r["labels"]) for r in license_scan.scan_licenses(rows).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
