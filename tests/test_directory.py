import datetime as dt

import pytest

from civitas.plans import directory
from civitas.tables import read_table
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_handles_match_duckdb_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(directory.extract_handles_to_track(spark, root), duck(root),
                     directory.DIRECTORY_SQL["extract_handles_to_track"])


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_sync_is_idempotent_and_keeps_documents(spark, request, scale):
    root = request.getfixturevalue(scale)
    before = read_table(spark, root, "directory_entries")
    out = directory.sync_directory(spark, root)
    assert out.columns == before.columns
    # Every landed document survives, under its own id.
    assert before.select("object_id").subtract(out.select("object_id")).count() == 0
    cands = directory.candidate_documents(read_table(spark, root, "space_profiles"),
                                          read_table(spark, root, "space_stats"))
    assert cands.count() == cands.select("slug").distinct().count()
    # Every candidate slug is present afterwards.
    assert cands.select("slug").subtract(out.select("slug")).count() == 0
    again = directory.merge_documents(out, cands)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_merge_rules_on_made_up_documents(spark):
    schema = ("object_id string, slug string, ensDomain string, name string, about string, symbol string, "
              "twitterProfileUrl string, websiteUrl string, avatarUrl string, githubProfileUrl string, "
              "snapshotProfileUrl string, createdAt timestamp, updatedAt timestamp, verified boolean, source string")
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([
        ("a" * 24, "alpha", "alpha.eth", "Alpha", "old about", "ALP", None, None, None, None, None, t0, t0, True, "manual"),
        ("b" * 24, "alpha", None, "Alpha dup", None, None, None, None, None, None, None, t0, t0, False, "manual"),
    ], schema)
    cand = spark.createDataFrame([
        ("alpha", "alpha.eth", "Alpha", None, "ALP2", "https://social.example/al", None, None, None, "https://vote.example/#/alpha.eth"),
        ("beta", "beta.eth", "Beta", "b", "BET", None, "beta.example", None, None, "https://vote.example/#/beta.eth"),
    ], "slug string, ensDomain string, name string, about string, symbol string, twitterProfileUrl string, "
       "websiteUrl string, avatarUrl string, githubProfileUrl string, snapshotProfileUrl string")
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    out = {r["object_id"]: r for r in directory.merge_documents(target, cand, as_of).collect()}
    assert len(out) == 3
    a = out["a" * 24]
    assert a["about"] == "old about" and a["symbol"] == "ALP2" and a["verified"] is True
    assert a["createdAt"] == t0 and a["updatedAt"] == dt.datetime(2025, 1, 1)
    assert out["b" * 24]["name"] == "Alpha" and out["b" * 24]["ensDomain"] == "alpha.eth"
    new = [r for k, r in out.items() if k not in ("a" * 24, "b" * 24)][0]
    assert new["slug"] == "beta" and new["source"] == "snapshot" and new["verified"] is False
    assert new["createdAt"] == new["updatedAt"] == dt.datetime(2025, 1, 1) and len(new["object_id"]) == 24


def test_upsert_folds_ordered_updates(spark):
    from civitas.operators.merge import upsert_by_key

    target = spark.createDataFrame([("k1", "a", "x"), ("k2", "b", "y")], "k string, f string, g string")
    updates = spark.createDataFrame([("k1", None, "new-g", 1), ("k1", "new-f", None, 2), ("k1", None, None, 3),
                                     ("k3", "c", None, 1)], "k string, f string, g string, seq int")
    out = {r["k"]: (r["f"], r["g"]) for r in upsert_by_key(target, updates, "k", ["f", "g"], order="seq").collect()}
    assert out == {"k1": ("new-f", "new-g"), "k2": ("b", "y"), "k3": ("c", None)}


def test_versioned_syncs_read_the_current_version(spark, odd_root, tmp_path):
    from civitas.sources.versioned import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "directory"))
    profiles, stats = read_table(spark, odd_root, "space_profiles"), read_table(spark, odd_root, "space_stats")
    first = directory.sync_versions(table, profiles, stats, seed=read_table(spark, odd_root, "directory_entries"))
    second = directory.sync_versions(table, profiles, stats)
    assert first != second and table.current_path() == second
    a, b = spark.read.parquet(first), spark.read.parquet(second)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    with pytest.raises(ValueError):
        directory.sync_versions(VersionedTable(spark, str(tmp_path / "empty")), profiles, stats)


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_sync_matches_duckdb_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(directory.sync_directory(spark, root), duck(root), directory.SYNC_DIRECTORY_SQL)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_history_of_syncs_by_hand(spark, small_root, tmp_path):
    """Made up: alpha is known already and changes its name's case; beta has enough followers only by the second sync."""
    from civitas.sources.versioned import VersionedTable
    from civitas.tables import SPACE_PROFILE_SCHEMA, SPACE_STATS_SCHEMA

    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    entries = _table(spark, read_table(spark, small_root, "directory_entries").schema, [
        dict(object_id="1", slug="alpha", name="Alpha", about="kept", source="manual"), dict(object_id="2", slug="alpha", name="ALPHA", source="manual")])
    profiles = _table(spark, SPACE_PROFILE_SCHEMA, [
        dict(id="a.eth", name="Alpha", scraped_at=at(2)), dict(id="b.eth", name="Beta", about="new", scraped_at=at(2)),
        dict(id="a.eth", name="ALPHA", scraped_at=at(4)), dict(id="b.eth", name="Beta", about="new", scraped_at=at(4))])
    stats = _table(spark, SPACE_STATS_SCHEMA, [dict(id=i, followers=n, scraped_at=f"2024-01-0{day}T00:00:00Z", private=False) for i, n, day in
                                               (("a.eth", 500, 1), ("b.eth", 5, 2), ("b.eth", 100, 3), ("b.eth", 1, 5))])
    history = directory.replay_syncs(VersionedTable(spark, str(tmp_path / "directory")), str(tmp_path), entries, profiles, stats)
    found = {(r["version"], r["synced_at"].day, r["slug"], r["object_id"] if r["slug"] == "alpha" else None, r["change"], r["field"], r["old_value"], r["new_value"])
             for r in history.collect()}
    vote = "https://vote.example/#/"
    assert found == {
        *((1, 2, "alpha", i, "update", f, None, v) for i in "12" for f, v in (("ensDomain", "a.eth"), ("snapshotProfileUrl", vote + "a.eth"))),
        (1, 2, "alpha", "2", "update", "name", "ALPHA", "Alpha"),
        *((2, 4, "alpha", i, "update", "name", "Alpha", "ALPHA") for i in "12"),
        *((2, 4, "beta", None, "insert", f, None, v) for f, v in
          (("ensDomain", "b.eth"), ("name", "Beta"), ("about", "new"), ("snapshotProfileUrl", vote + "b.eth")))}


def test_changes_lead_from_the_first_version_to_the_last(spark, odd_root, tmp_path):
    from civitas.sources.versioned import VersionedTable

    history = directory.directory_sync_history(spark, odd_root, out=str(tmp_path)).orderBy("version").collect()
    fields = lambda df: {r["object_id"]: {f: r[f] for f in directory.DOCUMENT_FIELDS} for r in df.collect()}
    documents = fields(read_table(spark, odd_root, "directory_entries"))
    for change in history:
        document = documents.setdefault(change["object_id"], dict.fromkeys(directory.DOCUMENT_FIELDS))
        assert document[change["field"]] == change["old_value"] != change["new_value"]
        document[change["field"]] = change["new_value"]
    assert history and documents == fields(VersionedTable(spark, f"{tmp_path}/directory").read())
