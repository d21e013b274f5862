"""Lines that many documents repeat, against a plain version."""

import hashlib

from pyspark.sql import functions as F

from civitas.llm import jobs, repeated_lines

FOOTER = "Read our terms of use before you post anything here"
BLANK = " \t\x0b\f\r"


def plain(rows, min_chars=40, min_documents=5):
    """(lines, lines dropped, text left) of every (id, text)."""
    def key(line):
        return line.strip(BLANK).translate({c: c + 32 for c in range(65, 91)})

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        left = [l for l in all_lines if doc is None or len(holders.get(key(l), ())) < min_documents or doc == max(holders[key(l)])]
        out.append((doc, len(all_lines), len(all_lines) - len(left), "\n".join(left)))
    return out


def rows_of_many_kinds():
    rows = [(i, f"Post {i}\n{FOOTER}\nbye") for i in range(40)]
    rows += [(100 + i, f"\t {FOOTER.upper()}\r\n\n{FOOTER}") for i in range(3)]           # other case and blanks, twice in a text
    rows += [(200 + i, f"{'é' * 40}\n{'x' * 39}\nend {i}") for i in range(5)]
    rows += [(300 + i, "four documents are one too few to drop this line") for i in range(4)]
    rows += [(400, None), (401, ""), (402, "\n\n"), (None, FOOTER), (403, FOOTER + "\n" + "word " * 200_000)]
    return rows + [(500, FOOTER), (500, FOOTER), (500, f"another text\n{FOOTER}")]       # repeated rows and a repeated id


def test_only_the_last_document_keeps_a_common_line(spark):
    rows = rows_of_many_kinds()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("clash"), "lines": F.lit(1)})
    found = [tuple(r) for r in repeated_lines.drop_repeated_lines(docs.repartition(5)).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(found, key=order) == sorted(plain(rows), key=order)


def test_bitmaps_hold_runs_of_kept_lines(spark):
    rows = [(i, f"a\nb\n{FOOTER}\n{FOOTER}\nc") for i in range(6)]
    bitmaps = repeated_lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], r["n_dropped"], [tuple(run) for run in r["kept"]]) for r in bitmaps) == [
        (i, 2, [(1, 2), (5, 1)]) for i in range(5)]


def test_no_documents(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_equals_the_plain_version(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = {(doc, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for doc, n, dropped, text in plain([tuple(r) for r in docs])}
    assert {tuple(r) for r in jobs.document_lines(spark, root).collect()} == want
