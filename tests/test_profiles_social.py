import pytest

from civitas.plans import profiles, social, unions
from tests.oracle import assert_same_rows, duck

CASES = [(getattr(profiles, n), sql) for n, sql in profiles.PROFILE_SQL.items()]
CASES += [(getattr(social, n), sql) for n, sql in social.SOCIAL_SQL.items()]
CASES += [(getattr(unions, n), sql) for n, sql in unions.UNION_SQL.items()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), duck(root), sql, ordered=job is profiles.top_categories)


def test_slugs_hold_only_safe_characters_or_ids(spark, odd_root):
    from pyspark.sql import functions as F

    out = profiles.space_name_slugs(spark, odd_root)
    bad = out.where(~F.col("slug").rlike("^[a-z0-9-]+$") & (F.col("slug") != F.col("id")))
    assert bad.count() == 0
    assert out.count() == out.select("id").distinct().count()


def test_slug_rules_on_made_up_names(spark):
    from civitas.functions.text import slugify_names

    names = ["Café Ñandú", "  Smørrebrød DAO!! ", "🚀🚀", None, "ÅRHUS-über"]
    df = spark.createDataFrame([(n, f"id{i}") for i, n in enumerate(names)], "name string, id string")
    got = [r[0] for r in df.select(slugify_names("name", fallback="id")).collect()]
    assert got == ["cafe-nandu", "sm-rrebr-d-dao", "id2", "id3", "arhus-uber"]


def test_merge_profile_updates_is_order_independent(spark, odd_root):
    from civitas.tables import read_table

    readings = read_table(spark, odd_root, "space_profiles")
    once = profiles.merged_profiles(readings)
    shuffled = profiles.merged_profiles(readings.orderBy("name").repartition(3))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    again = profiles.merged_profiles(once.unionByName(readings, allowMissingColumns=True))
    assert again.exceptAll(once).count() == 0
    stored = profiles.merge_profile_updates(spark, odd_root)
    assert stored.count() == readings.select("id").distinct().count()


def test_union_space_tables_by_prefix_types(spark, root):
    out = unions.union_space_tables_by_prefix(spark, root)
    types = dict(out.dtypes)
    assert out.columns[0] == "source_relation"
    assert types["network"] == "string" and types["scraped_at"] == "timestamp"
    con = duck(root)
    n = sum(con.sql(f"select count(*) from {t}").fetchall()[0][0]
            for t in ("space_handles", "space_profiles", "space_stats"))
    assert out.count() == n
    assert out.where("source_relation = 'space_stats' and scraped_at is null").count() == 0


def test_versions_by_hand(spark):
    """Made up: a name changes and changes back; '' is not NULL."""
    rows = [("a", 1, "A", None), ("a", 2, "A", None), ("a", 3, "B", None), ("a", 4, "A", None), ("a", 5, "A", ""), ("b", 2, None, None)]
    readings = spark.createDataFrame(rows, "id string, scraped_at int, name string, place string")
    found = profiles.version_history(readings.orderBy("name"), ["name", "place"]).orderBy("id", "version").collect()
    assert [tuple(r) for r in found] == [("a", 1, "A", None, 1, 3, 2), ("a", 2, "B", None, 3, 4, 1), ("a", 3, "A", None, 4, 5, 1), ("a", 4, "A", "", 5, None, 1),
                                         ("b", 1, None, None, 2, None, 1)]
