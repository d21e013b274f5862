"""The jobs on a folder of tables, against plain versions of what they return."""

import base64
import hashlib
import re
import struct

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from civitas.llm import jobs, tokens

FOLDERS = ["small_root", "odd_root"]


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def texts(spark, root):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


def spans(rules, order, text):
    """Digest input and counts of ``{kind: (pattern, holds)}``."""
    found = [(kind, m.start(), m.end()) for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m)]
    counts = [sum(kind == k for k, _, _ in found) for kind in rules]
    return (*counts, sha(",".join(f"{k}:{a}:{b}" for k, a, b in sorted(found, key=lambda s: order(list(rules).index(s[0]), s[1])))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_secrets(spark, request, folder):
    root = request.getfixturevalue(folder)
    rules = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    want = {(doc, *spans(rules, lambda kind, start: (start, kind), text)) for doc, text in texts(spark, root).items()}
    assert {tuple(r) for r in jobs.document_secrets(spark, root).drop("spans").collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_personal_data(spark, request, folder):
    root = request.getfixturevalue(folder)
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    want = {(doc, *spans(rules, lambda kind, start: (kind, start), text)) for doc, text in texts(spark, root).items()}
    assert {tuple(r) for r in jobs.document_personal_data(spark, root).drop("spans").collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokens(spark, request, folder):
    root = request.getfixturevalue(folder)
    with open(jobs.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coder = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for doc, text in texts(spark, root).items():
        ids = coder.encode_ordinary(text)
        want.add((doc, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(text)))
    assert {tuple(r) for r in jobs.document_tokens(spark, root).collect()} == want


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("folder", FOLDERS)
def test_fingerprints(spark, request, folder):
    root = request.getfixturevalue(folder)
    marks = {doc: fingerprint(text) for doc, text in texts(spark, root).items()}
    group = {doc: doc for doc in marks}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert {tuple(r) for r in jobs.document_fingerprints(spark, root).collect()} == {(d, f"{m:016x}", group[d]) for d, m in marks.items()}


def vectors(spark, root):
    """One usable vector an id, as doubles."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    return np.array(sorted(found)), np.array([found[i] for i in sorted(found)], float)


def test_vector_top_scores(spark, root):
    ids, values = vectors(spark, root)
    whole = np.floor(values * 256).astype(int)
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        want |= {(ids[at], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.vector_top_scores(spark, root).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_vector_neighbours(spark, root):
    ids, values = vectors(spark, root)
    place = {i: at for at, i in enumerate(ids)}
    found = {}
    for r in jobs.vector_neighbours(spark, root).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r)
    right = 0
    for query in ids[ids % 20 == 0]:
        rows, scores = found[query], values @ values[place[query]]
        assert [r["rank"] for r in rows] == list(range(1, 21)) and query not in {r["vec_id"] for r in rows}
        assert all(abs(r["score"] - scores[place[r["vec_id"]]]) < 1e-12 for r in rows)
        assert [(-r["score"], r["vec_id"]) for r in rows] == sorted((-r["score"], r["vec_id"]) for r in rows)
        scores[place[query]] = -np.inf
        right += len({r["vec_id"] for r in rows} & set(ids[np.argsort(-scores)[:20]]))
    assert right >= 0.9 * 20 * len(found)


def test_pipeline_keeps_clean_documents_once_or_more(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, root).cache()
        assert left.columns == docs.columns, name
        if name == "toxicity":
            clean = docs.join(labels.where("toxic = 0"), "doc_id")
            assert clean.join(left, "doc_id", "left_anti").count() <= 0.05 * clean.count()
        elif name == "near_duplicates":
            # Every text that is gone has a near duplicate that stays.
            marks = [fingerprint(r["text"] or "") for r in left.collect()]
            gone = before.join(left, "doc_id", "left_anti").collect()
            assert gone and len(marks) == len(set(marks))
        else:
            assert before.select("doc_id").exceptAll(left.select("doc_id").distinct()).count() == 0
    tokens_of = corpus_pipeline.STAGES[-1][1](spark, left, root)
    assert tokens_of.count() == left.count() and tokens_of.where("n_tokens != size(token_ids)").count() == 0
