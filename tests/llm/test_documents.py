"""Operations on texts, against plain versions of the same rules.

All texts, credentials and personal data here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from civitas.llm import language_models, licenses, mixing, near_duplicates, personal_data, secrets, tokens, toxicity
from civitas.llm.components import connected_components

ODD = [None, "", " ", "\n\n", "x", "😀 é ü", "a" * 100_000, "9" * 100_000, " " * 50_000, "word " * 30_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def pieces(parts, count, seed):
    chance = random.Random(seed)
    return ["".join(chance.choice(parts) for _ in range(chance.randint(0, 14))) for _ in range(count)]


def test_token_ids_decode_to_the_text(spark):
    coder = tokens.BytePairCoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ODD + pieces(["it's", " ", "  ", "\n", "é", "12", "...", "word", "😀"], 200, 1)
    docs = frame(spark, texts).select("doc_id", "text", coder.encode(F.col("text")).alias("ids"))
    for row in docs.withColumn("back", coder.decode(F.col("ids"))).collect():
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_cutting_long_texts_changes_no_token():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        coder = tokens._encoding(lines.read(), tokens.SPLIT_PATTERN)
    for text in pieces(["it's", " ", "  ", "\n", "é", "12", " ...", "word", "\t", " "], 2000, 2):
        assert tokens.encode_text(coder, text, part_chars=3).tolist() == coder.encode_ordinary(text)


def test_secrets_match_the_rules_one_by_one():
    scanner = secrets.SecretScanner(secrets.BASE_RULES)
    rules = [(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
             ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    parts = ["token", "secret", "pass", "word", "api", "_", "key", "=", ":", " ", '"', "abc", "AKIA", "0123456789abcdef", "Z9" * 8, "é", "TOKEN", "\n"]
    for text in pieces(parts, 4000, 3):
        want = sorted((m.start(), m.end(), k) for k, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m))
        data = text.encode()
        assert sorted(secrets.code_points(data, scanner.spans(data))) == want, text


def test_redaction_keeps_other_text(spark):
    texts = ODD + ['see token = "abcdef0123456789abcdef" there', "ghp_" + "a1" * 20]
    found = frame(spark, texts).select(secrets.redact_secrets(F.col("text")).alias("t")).collect()
    assert [r["t"] for r in found[:7]] == ODD[:7 - 1] + ["[secret]"]  # a long run of hexadecimal letters counts as one
    assert [r["t"] for r in found[-2:]] == ['see [secret]" there', "[secret]"]


def test_private_keys_are_hidden_with_their_body():
    # Made up for the test: random letters, no real key.
    chance = random.Random(8)
    lines = ["".join(chance.choice("ABCxyz0189+/") for _ in range(n)) for n in (64, 64, 64, 22)]
    lines[-1] += "=="
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"
    scanner = secrets.SecretScanner()
    for kind in ("", "RSA ", "OPENSSH "):
        begin, end = f"-----BEGIN {kind}PRIVATE KEY-----", f"-----END {kind}PRIVATE KEY-----"
        for part in ("\n", "\r\n", "\\n", '",\n  "', " "):
            for inner in ([*lines, end], lines, [fields + lines[0], *lines[1:], end], [fields + lines[0], *lines[1:]], ["short", end]):
                key = part.join([begin, *inner])
                text = f"é before {key}. After it (all this) stays. {key}\n\n(end)"
                assert secrets._masked(text.encode(), scanner, b"*").decode() == "é before *. After it (all this) stays. *\n\n(end)", text
    text = "A file that starts with -----BEGIN PRIVATE KEY----- holds a key. Keep it safe."
    assert secrets._masked(text.encode(), scanner, b"*").decode() == "A file that starts with * holds a key. Keep it safe."


def test_personal_data_matches_the_formats(spark):
    parts = ["a@b.c", "x", "@", "a.b", "-", "_", "23", "255", "256", "001.2", ".", "4111111111111111", "+", "(", "+1 (234) 567-8901", " ", "é", "\n"]
    texts = pieces(parts, 1500, 4)

    def plain(text):
        digits = lambda m: re.sub("[^0-9]", "", m)
        luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
        kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                 ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
                 ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
                 ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
        return [(kind, m.start(), m.end()) for kind, rule, holds in kinds for m in re.finditer(rule, text) if holds(m[0])]

    found = {r["id"]: r for r in personal_data.find_personal_data(frame(spark, texts + ODD)).collect()}
    assert len(found) == len(texts) + len(ODD)
    for number, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in found[number]["known"]] == plain(text), text


def test_candidates_are_found_once_and_hold_all_emails(spark):
    texts = pieces(["a@b.c", "@", "x", "12", "10.0.0.1", " ", "  ", "\t", "\n", "é", "\u00a0", "😀", "word", "٣"], 1500, 9) + ODD
    rows = frame(spark, texts).select("doc_id", "text", personal_data.candidate_spans(F.col("text")).alias("c"))
    for row in rows.collect():
        want = [(m.start(), m.end(), m[0]) for m in re.finditer(r"\S+", row["text"] or "", re.ASCII) if re.search("[0-9@]", m[0])]
        assert [(s["start"], s["end"], s["match"]) for s in row["c"] or []] == want, row["text"]
    plan = rows.select(personal_data.known_spans(F.col("text"), F.col("c")), "c")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[^0123456789@]*") == 2  # one search for each group, shared by all that reads the candidates


def test_rows_without_text_or_id_and_repeated_rows_keep_their_spans(spark):
    """Made-up addresses."""
    rows = [(1, None), (1, ""), (2, "mail me@here.org"), (2, "mail me@here.org"), (2, "or you@there.org"), (None, "at 10.0.0.1"), (None, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["id"]), [s["match"] for s in r["known"]], r["found"]) for r in found) == [
        ("1", [], []), ("1", [], []), ("2", ["me@here.org"], []), ("2", ["me@here.org"], []), ("2", ["you@there.org"], []),
        ("None", [], []), ("None", ["10.0.0.1"], [])]


def test_context_finds_identifiers_of_unknown_format(spark):
    known = [f"please call me: 4111111111111111 or 10.0.0.{i} now" for i in range(3)]
    texts = [f"my server is 10.1.0.{i} today" for i in range(9)] + ["my server is 10.1.0.999 today"] + known
    found = personal_data.find_personal_data(frame(spark, texts)).where("size(found) > 0").collect()
    assert [(r["id"], [tuple(s) for s in r["found"]]) for r in found] == [(9, [(13, 23)])]


def test_what_context_finds_leads_to_new_patterns(spark):
    """Made-up numbers: those after "me on" are known by their format, then 555-12xx is found there, and leads to "our desk"."""
    texts = [f"please call me on +49 30 12345{i}0" for i in range(40)] + [f"please call me on 555-12{i}" for i in range(8)]
    texts += [f"or ring our desk 555-12{i}" for i in range(8)] + ["or ring our desk ext.77", "see page 12", "see page 13", "on page 14"]
    found = {r["id"]: [texts[r["id"]][s["start"]:s["end"]] for s in r["found"]]
             for r in personal_data.find_personal_data(frame(spark, texts)).where("size(found) > 0").collect()}
    assert found == {40 + i: [f"555-12{i % 8}"] for i in range(16)} | {56: ["ext.77"]}


def test_simhash_follows_its_definition():
    for text in ["", "One", "one TWO", "a b c", "a b c d a b c", "é\tÜ\x0bx  y"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        assert near_duplicates.simhash(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_of_long_texts_and_other_run_lengths():
    chance = random.Random(10)
    words = ["".join(chance.choice("abcxyz") for _ in range(chance.randint(1, 9))) for _ in range(70_000)]
    for some, width in ((words, 3), (words[:50], 1), (words[:50], 5), (words[:4], 5)):
        runs = [" ".join(some[i:i + width]) for i in range(max(1, len(some) - width + 1))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash("  ".join(some).encode(), width) == want


def test_small_parts_are_joined_to_blocks_in_order():
    size, rows = 500, np.arange(near_duplicates._CHUNK + 1200)
    blocks = [*near_duplicates._blocks((rows[at:at + size], -rows[at:at + size]) for at in range(0, len(rows), size))]
    assert len(blocks) == 2 and [*near_duplicates._blocks([])] == []
    assert all(np.array_equal(np.concatenate(column), want) for column, want in zip(zip(*blocks), (rows, -rows)))


def test_similar_fingerprints_connect_like_all_pairs(spark):
    chance = np.random.default_rng(5)
    centres = chance.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << chance.integers(0, 64, (6000, 3)).astype(np.uint64), axis=1)
    values = np.unique(np.concatenate([centres, chance.choice(centres, 6000) ^ flips]))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 3) for v in values]
    label = np.arange(len(values))
    while (lower := np.array([label[n].min() for n in near]))[label].tolist() != label.tolist():
        label = lower[lower]
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = connected_components(near_duplicates.similar_fingerprints(rows)).collect()
    groups = {int(np.int64(r["node"]).view(np.uint64)): r["component"] for r in found}
    pairs = {(label[i], groups.get(int(v), int(v))) for i, v in enumerate(values)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_one_row_of_each_near_duplicate_group_stays(spark):
    docs = frame(spark, ["some words that are here", "Some words that are here", None, "", "another text of words"])
    docs = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 4").selectExpr("NULL", "text", "score"))
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "2", "4", "None"]


def test_toxic_stems_are_learned_and_odd_texts_are_clean(spark):
    chance = random.Random(6)
    plain = lambda: " ".join("".join(chance.choice("abcdefgh") for _ in range(6)) for _ in range(60))
    texts = [plain() + (f" Grumx{chance.choice('abc')}!! " * 2 if i % 5 == 0 else "") for i in range(500)]
    model = toxicity.train(texts[:400], [i % 5 == 0 for i in range(400)])
    assert [model.score(t)[0] >= 0.3 for t in texts[400:]] == [i % 5 == 0 for i in range(400, 500)]
    score, spans = model.score("é oh grumxb, " + plain())
    assert spans == [(5, 11)]
    found = frame(spark, ODD).select(toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all(r["s"]["score"] < 0.3 and r["s"]["spans"] == [] for r in found)
    assert toxicity.train([], []).score("anything")[0] < 0.3


def test_marginals_equal_the_sum_over_all_paths():
    model = toxicity.ChainModel({"bad": 1.5}, -0.5, ((0.0, -1.0), (0.3, 0.8)), -0.2)
    words = ["a", "badly", "b", "bad"]
    total, toxic = 0.0, np.zeros(4)
    for path in range(16):
        states = [path >> i & 1 for i in range(4)]
        weight = sum(s * (1.5 if w.startswith("bad") else -0.5) for s, w in zip(states, words)) + states[0] * -0.2
        weight = np.exp(weight + sum(model.moves[a][b] for a, b in zip(states, states[1:])))
        total, toxic = total + weight, toxic + weight * np.array(states)
    assert np.allclose(model.marginals(words), toxic / total)


def test_rates_meet_the_weights_without_dropping(spark):
    rows = [("fine words all along", 1), ("junk!! more!! junk!!", 0)] * 30
    model = mixing.fit_domains(spark.createDataFrame(rows, "text string, label int"), [1, 0])
    docs = frame(spark, [rows[i % 4 == 0][0] for i in range(400)] + ODD[:-1])
    measured = docs.select(model.measure(F.col("text")).alias("m")).select("m.*")
    steps = mixing.fit_rates(measured, [0.5, 0.5])
    used = measured.select("words", "chances", mixing.rate(F.col("chances"), steps).alias("rate"))
    good, every, least = used.agg(F.sum(F.expr("words * rate * chances[0]")), F.sum(F.expr("words * rate")), F.min("rate")).first()
    assert good / every == pytest.approx(0.5, abs=0.01) and least >= 1
    repeated = mixing.repeat_rows(docs, F.lit(1.5))
    assert repeated.columns == docs.columns and docs.count() < repeated.count() < 2 * docs.count()


@pytest.mark.parametrize("chances, weights, least, want", [
    ([[0.95, 0.05], [0.05, 0.95]], [0.9, 0.1], 1, [0.9, 0.1]),
    ([[0.95, 0.05], [0.05, 0.95]], [0.9, 0.1], 0, [0.9, 0.1]),
    ([[0.8, 0.1, 0.1], [0.1, 0.8, 0.1], [0.0, 0.1, 0.9], [0.3, 0.3, 0.4]], [5, 3, 2], 1, [0.5, 0.3, 0.2]),
    ([[0.85, 0.15], [0.05, 0.95]], [0.9, 0.1], 1, None),  # out of reach
])
def test_rates_meet_the_weights_of_unsure_documents(spark, chances, weights, least, want):
    measured = spark.createDataFrame([(10 + i % 7, chances[i % len(chances)]) for i in range(420)], "words int, chances array<double>")
    rates = mixing.fit_rates(measured, weights, least)
    used = measured.withColumn("rate", mixing.rate(F.col("chances"), rates, least))
    sums = used.agg(F.min("rate"), F.sum(F.expr("words * rate")), F.sum("words"), *(F.sum(F.expr(f"words * rate * chances[{k}]")) for k in range(len(weights)))).first()
    assert sums[0] >= least and (least or sums[1] == pytest.approx(sums[2]))
    shares = [s / sums[1] for s in sums[3:]]
    assert shares == pytest.approx(want, abs=0.002) if want else 0.75 < shares[0] < 0.85


def test_target_like_texts_have_lower_scores(spark):
    chance = random.Random(7)
    texts = [" ".join(chance.choice(w) for _ in range(80)) for w in ("abcdef", "uvwxyz") for _ in range(40)]
    docs = frame(spark, texts + ODD)
    target, all_docs = language_models.fit(docs.select("text", (F.col("doc_id") < 20).alias("target")))
    assert target.size == 20 * 80 and all_docs.size > target.size
    found = docs.select("doc_id", language_models.score(F.col("text"), target, all_docs).alias("s")).collect()
    scores = {r["doc_id"]: r["s"]["as_member" if r["doc_id"] < 20 else "as_outsider"] - r["s"]["background_loss"] for r in found}
    assert max(scores[i] for i in range(20, 40)) < min(scores[i] for i in range(40, 80))
    assert found[80]["s"]["words"] == 0 and scores[80] == 0.0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code\nLicensed under the Apache License, Version 2.0."),
             ("a/b/y.py", "code"), ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 2."),
             ("a/b/c/z", None), ("q", ""), (None, "text")]
    found = licenses.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["stated_in"]) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("Apache-2.0", "a/b/x.py"), "a/b/y.py": ("MIT", "a/LICENSE"),
        "a/b/c/COPYING": ("GPL", "a/b/c/COPYING"), "a/b/c/z": ("GPL", "a/b/c/COPYING"), "q": (None, None)}


# Usual notices, as they stand in files.
NOTICES = {
    "MIT License": "MIT",
    "Licensed under the MIT License.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "/*\n * Tool\n *\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public"
    " License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n */": "GPL",
    "                                 Apache License\n                           Version 2.0, January 2004\n"
    "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": "Apache-2.0",
    "# Copyright 2021 The Authors\n#\n# Licensed under the BSD License\n": "BSD",
    "Released under a license of our own.": None,
    "SPDX-License-Identifier: Zlib": None,
    "He lost his driving license in Rome.": None,
    "Wir kommen mit der Bahn.": None,
}


def test_usual_notices_are_found(spark):
    prose = [(f"p/{i}", "The work of the public library is free for any person.\n" * 3) for i in range(60)]
    files = [(f"f/{i}.c", f"int x;\n\n{text}\nint main;") for i, text in enumerate(NOTICES)]
    found = {r["path"]: r["licence"] for r in licenses.notices(spark.createDataFrame(prose + files, "path string, text string")).collect()}
    assert found == {f"f/{i}.c": licence for i, licence in enumerate(NOTICES.values()) if licence}


def test_licence_cosines_equal_a_plain_version(spark):
    import math

    chance = random.Random(5)
    phrases = [text for _, _, text in licenses.TEMPLATES] + ["the work", "free of charge", "a café in Rome", "public", "2.0"]
    texts = ["\n".join(" ".join(chance.sample(chance.choice(phrases).split(), 1) * chance.randint(1, 2) + chance.choice(phrases).split()[:chance.randint(1, 30)])
                       for _ in range(chance.randint(1, 4))) for _ in range(150)] + ODD
    files = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "path string, text string")
    words = lambda text: set(re.findall(r"[^\W_]+", text.lower()))
    known = [(licence, needed, words(text)) for licence, needed, text in licenses.TEMPLATES]
    vocabulary = set().union(*(k[2] for k in known))
    spread = {w: sum(w in words(t or "") for t in texts) for w in vocabulary}
    weight = lambda w: 1 + math.log((1 + len(texts)) / (1 + spread[w])) if w in spread else 1 + math.log(1 + len(texts)) / 2
    size = lambda some: math.sqrt(sum(weight(w) ** 2 for w in some))
    want = {}
    for i, text in enumerate(texts):
        for passage in (text or "").split("\n") + [text or ""] * ("\n" in (text or "").strip("\n")):
            own = words(passage)
            for licence, needed, template in known:
                if own and (needed is None or needed in own):
                    cosine = size(own & template) ** 2 / (size(own) * size(template))
                    if cosine >= licenses.LEAST_COSINE:
                        want[f"f{i}"] = max(want.get(f"f{i}", 0), cosine)
    got = {r["path"]: r["cosine"] for r in licenses.notices(files).collect()}
    assert got.keys() == want.keys() and len(got) > 20 and all(abs(got[p] - want[p]) < 1e-9 for p in got)
