"""Corpus operators against brute force, on small texts made up for these tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.components import connected_components
from mercato.llm.language_id import fit_text_model, identify_languages, page_evidence, trigram_counts
from mercato.llm.license_scan import SuffixAutomaton, license_summary, scan_licenses
from mercato.llm.order_minhash import likeness, order_fingerprint
from mercato.llm.packing import best_cuts, pack_documents
from mercato.llm.quality_rules import quality_rules
from mercato.llm.repeated_passages import _compare, repeated_passages
from mercato.llm.secret_scan import redact_secrets, scan_secrets, secret_summary
from mercato.llm.simhash_dedup import fingerprint_links, remove_near_duplicates, simhash_groups
from mercato.llm.source_mixing import mix_sources, source_targets, take_copies
from mercato.llm.toxicity import fit_severity, grade_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row_id string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: NULLs in every column, empty, blank and long texts, repeated rows, clashing extra columns."""
    shared = words(1, 70)
    texts = [
        None, "", " \t\n", "one", words(2, 60), words(2, 60), f"{words(3, 40)} {shared}", f"{shared} {words(4, 40)}",
        "ab cd ef " * 40, words(5, 3000), "ünï cödé 😀 " + words(6, 55), "line a\nline a\n\nline b | # $\nline a",
    ]
    made = [(i, t, "en" if i % 3 else None, "s1" if i % 2 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return made + [made[4], (None, words(7, 80), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [
        quality_rules(spark, empty), scan_licenses(empty), scan_secrets(spark, empty), pack_documents(empty),
        mix_sources(spark, empty), repeated_passages(spark, empty), simhash_groups(spark, empty),
        grade_toxicity(empty, fit_severity(spark, empty, labels)), take_copies(spark, empty),
        remove_near_duplicates(spark, empty), redact_secrets(spark, empty, length_col="n_chars"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_counts(spark, docs, rows):
    found = quality_rules(spark, docs).collect()
    expected = []
    for row in rows:
        text = row[1] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        expected.append((
            row[0], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w),
        ))
    assert Counter(tuple(r)[:7] for r in found) == Counter(expected)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def js_distance(p, q):
    both = [(a, b) for a, b in zip(p, q)]
    part = [x * np.log2(2 * x / (a + b)) for a, b in both for x in (a, b) if x > 0]
    return max(0.0, sum(part) / 2) ** 0.5


def test_quality_distances_equal_a_direct_computation(spark):
    """Two made-up languages; the common words of each come from its own texts."""
    rng = np.random.default_rng(3)
    vocabulary = {lang: [f"{lang}{chr(97 + i)}{chr(97 + i % 7)}" for i in range(26)] for lang in ("xx", "yy")}
    rows = []
    for i in range(60):
        lang = ("xx", "yy", None)[i % 3]
        known = vocabulary[lang or "xx"]
        text = [known[min(int(rng.exponential(6)), 25)] for _ in range(int(rng.integers(90, 200)))] + [f"W{rng.integers(99)}!"]
        rows.append((i, " ".join(text), lang))
    rows += [(60, "# 12 | 34 | 56 " * 5 + words(9, 150), "xx"), (61, "xxaa", "xx")]
    found = {r["doc_id"]: r for r in quality_rules(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}

    def shares(text, common):
        w = text.lower().split()
        counts = [w.count(c) for c in common]
        kinds = Counter("upper" if c.isupper() else "digit" if c.isdigit() else "blank" if c == " " else "rest" if c.isalpha() else "mark" for c in text)
        return [kinds[k] / len(text) for k in ("upper", "digit", "mark", "blank", "rest")], [c / len(w) for c in [*counts, len(w) - sum(counts)]]

    for lang in ("xx", "yy", None):
        texts = {i: t for i, t, x in rows if x == lang}
        used = Counter(w for t in texts.values() for w in set(t.lower().split()) if w.isalpha())
        common = sorted(sorted(used, key=lambda w: (-used[w], w))[:12]) if lang else []
        each = {i: shares(t, common) for i, t in texts.items()}
        good = [each[i] for i in texts if not found[i]["base_failed"]]
        chars, common_shares = (np.mean([g[k] for g in good], axis=0) for k in (0, 1))
        for i, text in texts.items():
            expected = js_distance(each[i][0], chars) if len(text) >= 200 else None
            assert found[i]["char_distance"] == pytest.approx(expected, abs=1e-9)
            expected = js_distance(each[i][1], common_shares) if lang and len(text.split()) >= 100 else None
            assert found[i]["word_distance"] == pytest.approx(expected, abs=1e-9)
    assert not found[60]["kept"] and not found[61]["kept"]


def test_license_places_and_labels(spark):
    text = "Under the MIT license; under the mit-license. This work is licensed under the GNU General Public License, version 3."
    scanned = scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "the and of to use this software")], "doc_id bigint, text string"))
    assert [tuple(r) for r in license_summary(scanned).orderBy("doc_id").collect()] == [
        (1, 20, 2, 0, 4, "mit", "gpl-3,mit", 1.0), (2, 0, 0, None, None, "", "", 0.0), (3, 7, 0, None, None, "", "", 0.0),
    ]


def test_license_versions_are_told_apart(spark):
    grant = "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    texts = [
        text.format(version) for version in (2, 3) for text in (
            f"This program is free software; {grant} version {{}} as published by the Free Software Foundation.",
            f"This program is free software: {grant} as published by the Free Software Foundation, either version {{}} of the License, or later.",
            f"Foo is free software: {grant} as published by the Free Software Foundation; either version {{}} of the License.",
            "This work is licensed under the GNU General Public License, version {}.",
        )
    ]
    scanned = license_summary(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [r["labels"] for r in scanned.orderBy("doc_id").collect()] == ["gpl-2"] * 4 + ["gpl-3"] * 4


def test_related_licenses_are_told_apart(spark):
    grant = "you can redistribute it and/or modify it under the terms of the GNU"
    rest = "General Public License as published by the Free Software Foundation, either version"
    texts = {
        f"This library is free software; {grant} Lesser {rest} 2.1 of the License, or any later version.": "lgpl-2.1",
        f"This program is free software: {grant} Affero {rest} 3 of the License, or any later version.": "agpl-3",
        f"This program is free software: {grant} {rest} 4 of the License.": "",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    }
    scanned = license_summary(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [r["labels"] for r in scanned.orderBy("doc_id").collect()] == list(texts.values())


def test_matching_statistics_equal_direct_search():
    rng = np.random.default_rng(3)
    sequences = [rng.integers(0, 3, rng.integers(1, 12)).tolist() for _ in range(8)]
    automaton = SuffixAutomaton(sequences)
    for _ in range(50):
        text = rng.integers(0, 4, 25).tolist()
        for end, length, state in automaton.matches(text):
            runs = {
                number: max(n for n in range(end + 1) if any(s[i:i + n] == text[end - n:end] for i in range(len(s) + 1)))
                for number, s in enumerate(sequences)
            }
            assert length == max(runs.values())
            assert {k: n for k, (n, _) in automaton.runs(state, length, 1).items()} == {k: n for k, n in runs.items() if n}


def test_secret_places_owners_and_redaction(spark):
    # all credentials are made up for this test
    own, copied = "0123456789abcdef01234567", "password: hunter2hunter2"
    data = [(1, f"é😀 {own} x", "a", 0), (2, copied, "a", 0), (4, "secret=token:abcdefgh", "c", 0), (5, None, None, None)]
    data += [(10 + i, f"{copied} {i}", f"s{i}", 0) for i in range(4)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, source string, n_chars int")
    found = {r["doc_id"]: r for r in secret_summary(scan_secrets(spark, docs)).collect()}
    assert found[1]["spans"] == "hex:3:27" and found[1]["base_sha256"] == hashlib.sha256(b"hex:3:27").hexdigest()
    assert found[2]["spans"] == "assign:0:24" and (found[2]["n_live"], found[2]["n_copied"]) == (0, 1)
    # a match with a short value still takes its place, so none starts inside it
    assert found[4]["spans"] == "" and found[5]["n_assign"] == 0
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in redact_secrets(spark, docs, length_col="n_chars").collect()}
    assert texts[1] == ("é😀 [secret] x", 13) and texts[2] == (copied, 0) and texts[5] == (None, None)


def test_secrets_of_copied_documents_stay_live(spark):
    # all credentials are made up for this test
    copied, shared = "the token: abcabc123123 opens it", "password: qwertz987654"
    data = [(i, copied, f"s{i}") for i in range(8)] + [(8, f"{shared} at home", "s1"), (9, f"{shared} at work", "s2")]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, source string")
    assert {(r["n_live"], r["n_copied"]) for r in scan_secrets(spark, docs).collect()} == {(1, 0)}
    texts = {r["text"] for r in redact_secrets(spark, docs).collect()}
    assert texts == {"the token: [secret] opens it", "password: [secret] at home", "password: [secret] at work"}


def test_toxicity_finds_held_out_texts(spark):
    # "grubbel" and "snorkwit" stand for insults, made up for this test
    text = lambda i: words(i, 30) + (" grubbel snorkwit" if i % 4 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(None, None), (400, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    graded = grade_toxicity(docs, fit_severity(spark, docs, labels)).collect()
    assert all(r["toxic"] == (bool(r["doc_id"]) and r["doc_id"] % 4 == 0 and r["doc_id"] < 400 or r["doc_id"] == 0) for r in graded)


def test_languages_use_all_evidence(spark):
    samples = {"en": "the cat and the dog went to the house ", "de": "der hund und die katze gehen nach hause "}
    labelled = spark.createDataFrame([(i, t * 3, lang) for i in range(20) for lang, t in samples.items()], "id bigint, body string, lang string")
    known, model = fit_text_model(labelled)
    pages = spark.createDataFrame([
        (1, "http://a.example.org/x", f"<html lang='de'><script>the the</script><p>{samples['de']}</p>"),
        (2, "http://a.example.org/y", "<html lang='de'><p></p>"), (3, None, None), (4, "no address", samples["en"]),
    ], "page_id bigint, url string, html string")
    rows = page_evidence(pages).drop("url", "html")
    found = {r["page_id"]: r for r in identify_languages(spark, rows, known, model).collect()}
    assert [found[i]["language"] for i in (1, 2, 4)] == ["de", "de", "en"] and found[3]["text_language"] is None


def test_rare_languages_are_known(spark):
    rare = "kissa ja koira menivät kotiin "
    texts = [(i, f"the cat and the dog went to the house {i}", "en") for i in range(2000)] + [(5000, rare * 3, "fi")]
    known, model = fit_text_model(spark.createDataFrame(texts, "id bigint, body string, lang string"), sample_rows=20)
    assert known == ["en", "fi"]
    assert [known[(trigram_counts(t) @ model).argmax()] for t in (rare, texts[0][1])] == ["fi", "en"]


def test_packing_keeps_every_id_once(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), length=256).collect()
    for row in rows[:12]:
        own = sorted((p for p in pieces if p["doc_id"] == row[0]), key=lambda p: p["start"])
        assert sum((p["ids"] for p in own), []) == tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert sum(p["length"] for p in own) <= 256


def test_best_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(50):
        points = np.cumsum(rng.integers(1, 6, 12)).tolist()
        penalties = rng.integers(0, 5, 12).tolist()
        costs = {0: 0}
        for p, penalty in zip(points, penalties):
            costs[p] = min(c + 10 + penalty for q, c in costs.items() if p - q <= 10)
        cuts = best_cuts(points, penalties, 10)
        assert sum(10 + penalties[points.index(c)] for c in cuts) == costs[points[-1]]


def test_targets_share_the_budget(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 10), (None, 500), ("é", 0)]
    found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(sizes, "source string, source_size bigint")).collect()}
    weights, targets, capped = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2])), {}, set()
    while True:
        left = 1.5 * 1610 - sum(2 * dict(sizes)[s] for s in capped)
        share = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and share * w > 2 * dict(sizes)[s]}
        if not over:
            break
        capped |= over
    targets = {s: 2 * dict(sizes)[s] if s in capped else share * w for s, w in weights.items()}
    assert found == pytest.approx(targets)


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, words(i, 1 + i % 37), "ab"[i % 5 > 0]) for i in range(900)], "doc_id bigint, text string, source string")
    first, second = (mix_sources(spark, docs, group_size=16).select("doc_id", "size", "target", "taken").collect() for _ in range(2))
    assert sorted(first) == sorted(second) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in first)
    for target in {r["target"] for r in first}:
        assert abs(sum(r["taken"] for r in first if r["target"] == target) - target) <= 37


def test_passages_equal_a_search_of_all_windows(spark, docs, rows):
    found = {(r["doc_id"], tuple((p["start"], p["end"]) for p in r["passages"])) for r in repeated_passages(spark, docs).collect()}
    assert found == {(4, ((0, 60),)), (5, ((0, 60),)), (6, ((40, 110),)), (7, ((0, 70),))}


def test_order_fingerprint_follows_order(spark):
    a, b = words(1, 200), words(2, 200)
    texts = [(a + b, a + b), (a + b, b + a), (a, b), ("", None), ("kurz", "kurz")]
    frame = spark.createDataFrame(texts, "a string, b string").select(order_fingerprint(F.col("a")).alias("a"), order_fingerprint(F.col("b")).alias("b"))
    same, swapped, other, none, short = (r[0] for r in frame.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == none == short == 1 and other < 0.05 and 0.3 < swapped < 0.8


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(1 << 63), (1 << 63) - 1, 20)
    flips = [sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for k in rng.integers(0, 5, 300)]
    prints = sorted({int(centres[i % 20]) ^ f for i, f in enumerate(flips)} | {0, 1, 7, 15})
    for max_bits in (2, 3):
        links = fingerprint_links(spark, spark.createDataFrame([(p,) for p in prints], "print bigint"), max_bits)
        found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
        expected = {p: p for p in prints}
        for _ in prints:
            before = dict(expected)
            for p in prints:
                expected[p] = min(expected[q] for q in prints if ((p ^ q) & ((1 << 64) - 1)).bit_count() <= max_bits)
            if before == expected:
                break
        assert {p: found.get(p, p) for p in prints} == expected


def test_near_duplicates_keep_one_row_of_each_group(spark, docs, rows):
    found = simhash_groups(spark, docs).collect()
    assert {r["id"]: r["component_id"] for r in found}[5] == 4 and {r["component_id"] for r in found if r["print"] == 0} == {0}
    one = next(r for r in found if r["id"] == 3)
    assert one["print"] & ((1 << 64) - 1) == xxhash.xxh64_intdigest(b"one", 42)
    kept = remove_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 3, 4, 6, 7, 8, 9, 10, 11, None])


def test_piece_checksums(docs):
    with_ids = {(p["sequence_id"], p["offset"]): p["ids"] for p in pack_documents(docs).collect()}
    for p in pack_documents(docs, with_ids=False).collect():
        assert zlib.crc32(np.array(with_ids[p["sequence_id"], p["offset"]], "<u4").tobytes()) == p["ids_crc32"]


def test_secrets_are_masked_where_they_stand(spark):
    # credentials made up for this test; the hash is also the value of an assignment
    text = "the function 😀 secret = function () {} calls function; token: " + "a1" * 14 + " and password=hunter22.\n"
    many = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000))
    docs = spark.createDataFrame([(1, text, "s", len(text)), (2, many, "s", 0), (3, None, "s", None)], "doc_id long, text string, source string, n_chars long")
    found = {r.doc_id: r for r in redact_secrets(spark, docs, length_col="n_chars").collect()}
    masked = "the function 😀 secret = [secret] () {} calls function; token: [secret] and password=[secret]\n"
    assert (found[1].text, found[1].n_chars) == (masked, len(masked))
    assert found[2].text == " ".join(["[secret]"] * 20_000) and found[3].text is None


def test_unusual_texts_have_the_ids_of_the_full_tokenizer(spark):
    texts = [" " * 2_000_000, "a <|endoftext|>b", "x" + "\n" * 5000 + " y", "plain text."]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        ids = [x for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start) for x in p.ids]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_one_text_in_a_new_language_changes_no_other(spark):
    texts = {
        "en": "the weather was fine and we walked along the river until the evening came ",
        "de": "das wetter war schön und wir gingen am fluss entlang bis der abend kam ",
        "pt": "o tempo estava bom e nós andamos ao longo do rio até que a noite chegou ",
    }
    labelled = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), lang) for i in range(60) for lang, t in texts.items()]
    finnish = (999, "sää oli kaunis ja kävelimme joen rantaa pitkin iltaan asti", "fi")
    asked = [*[(b,) for _, b, _ in labelled], ("SELECT a, b FROM t WHERE x = 1;",), ("2020-01-01 10:00:00 INFO 127.0.0.1 GET /index",), ("на улице хорошая погода",), ("we came along",)]
    schema = "id long, body string, lang string"
    rows = spark.createDataFrame([(i, a[0], "x") for i, a in enumerate(asked)], "id long, body string, scores string").selectExpr(
        "*", "false AS markup", *[f"CAST(NULL AS string) AS {c}" for c in ("declared", "suffix", "domain", "host")])

    def languages(known):
        found = identify_languages(spark, rows, *fit_text_model(spark.createDataFrame(known, schema))).collect()
        return {r["id"]: r["language"] for r in found if r["scores"] == "x"}

    before = languages(labelled)
    assert [before[i] for i in range(len(labelled))] == [lang for _, _, lang in labelled]
    assert languages([*labelled, finnish]) == before


def test_clean_text_does_not_change_severity(spark):
    # stand-ins for toxic words, made up for this test
    bad, clean = ["blargh", "snarfy", "grumbo", "zonkit", "vexxle"], [words(i, 40) for i in range(400)]
    rng = np.random.default_rng(4)
    texts = [(i, t if i % 2 else f"{t} {' '.join(rng.choice(bad, 1 + i % 4))}", i % 2 == 0) for i, t in enumerate(clean)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic boolean")
    model = fit_severity(spark, docs, docs.selectExpr("doc_id", "CAST(toxic AS int) AS toxic"))
    asked = ["blargh", f"blargh {clean[1]} {clean[3]}", "blargh snarfy grumbo zonkit", f"{clean[5]} blargh snarfy grumbo zonkit {clean[7]}", clean[9]]
    found = grade_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    severity = [r["severity"] for r in found]
    assert severity[0] == severity[1] < severity[2] == severity[3] and found[0]["toxic"] and not found[4]["toxic"]


@pytest.mark.parametrize("group_size", [2, 4, 256])
def test_mixing_documents_of_very_different_sizes(spark, group_size):
    rows = [(f"d{i}", "w " * (3 ** min(i, 9)), "a") for i in range(12)] + [(f"e{i}", "w " * (i + 1), "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    found = mix_sources(spark, docs, group_size=group_size).collect()
    for source in "ab":
        part = [r for r in found if r["doc_id"][0] == ("d" if source == "a" else "e")]
        assert all(r["taken"] <= 2 * r["size"] for r in part)
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 0.05 * part[0]["target"]


@pytest.fixture()
def many_partitions(spark):
    """Small tables stay spread over all partitions, so that neighbours lie on both sides of borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_passages_of_many_texts_equal_a_search_of_all_windows(spark, many_partitions):
    rng = np.random.default_rng(11)
    passages = [words(100 + i, int(rng.integers(45, 90))).split() for i in range(8)]
    texts = []
    for i in range(150):
        text = words(1000 + i, int(rng.integers(0, 60))).split()
        for _ in range(int(rng.integers(0, 4))):
            passage = passages[0 if rng.random() < 0.5 else int(rng.integers(8))]
            begin, end = sorted(rng.integers(0, len(passage) + 1, 2)) if rng.random() < 0.3 else (0, len(passage))
            text += passage[begin:end] + words(int(rng.integers(1 << 30)), int(rng.integers(0, 5))).split()
        texts.append(" ".join(text))
    texts += texts[:20]
    owners = {}
    for text in set(texts):
        w = text.split()
        for k in range(len(w) - 49):
            owners.setdefault(tuple(w[k:k + 50]), set()).add(text)
    expected = {}
    for i, text in enumerate(texts):
        w = text.split()
        starts = range(len(w) - 49) if texts.count(text) > 1 else [
            k for k in range(len(w) - 49) if len(owners[tuple(w[k:k + 50])]) > 1]
        if starts:
            expected[i] = {k + j for k in starts for j in range(50)}
    found = repeated_passages(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: {k for p in r["passages"] for k in range(p["start"], p["end"])} for r in found} == expected


@pytest.mark.parametrize("size", [1, 3, 50])
def test_neighbours_are_compared_over_batches_and_partitions(size):
    """Rows are cut into partitions and batches at every place; only runs with several texts match."""
    rng = np.random.default_rng(size)
    rows = sorted({(int(r), int(t), int(p)) for r, t, p in zip(rng.integers(0, 12, 60), rng.integers(0, 3, 60), rng.integers(0, 9, 60))})
    texts = {run: {t for r, t, _ in rows if r == run} for run, _, _ in rows}
    for cut in range(len(rows)):
        given = []
        for part in (rows[:cut], rows[cut:]):
            batches = [part[k:k + size] for k in range(0, len(part), size)]
            arrow = (pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*b)], ["run", "text", "place"]) for b in batches)
            given += [r for b in _compare(arrow) for r in b.to_pylist()]
        ends = {}
        for r in given:
            if r["place"] is None:
                ends.setdefault(r["run"], set()).add(r["text"])
        found = [(r["run"], r["text"], r["place"]) for r in given
                 if r["place"] is not None and (r["sure"] or len(ends[r["run"]]) > 1)]
        assert sorted(found) == [r for r in rows if len(texts[r[0]]) > 1]
