import pytest

from civitas.plans import metrics
from tests.oracle import assert_same_rows, duck

CASES = [(getattr(metrics, n), sql) for n, sql in metrics.METRIC_SQL.items()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_drill_down_size_equals_its_cell(spark, root):
    from pyspark.sql import functions as F

    rows = metrics.metric_drill_down(spark, root).count()
    cells = metrics.metric_entity_count(spark, root).where((F.col("network") == "1") & F.col("created_month").isNotNull())
    top = cells.orderBy(F.col("entity_count").desc(), "created_month").first()
    assert rows == (top["entity_count"] if top else 0)
