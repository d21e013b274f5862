"""Marts checked before they are published.

Dashboards use ``dao_id`` as the key of a community.  Rows that can't be assigned
to exactly one community are held back with the reason and reported; readers only
ever see the published tables, which get a new version once all checks are done.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans import marts
from civitas.plans.common import start
from civitas.session import new_run_dir
from civitas.sources.versioned import VersionedTable

REASONS = ["no_key", "repeated_key", "unknown_community"]
# Whether a community has one row in the mart; a mart that isn't named here has no key.
KEYED_MARTS = {"dim_community": True, "fact_governance": True, "fact_governance_history": False, "fact_social": True}


def with_reasons(rows: DataFrame, one_per_key: bool, known: DataFrame | None = None) -> DataFrame:
    """``rows`` with the first ``reason`` to hold each back, NULL if there is none.

    Of rows that share a key none is chosen; all are held back.  ``known`` has the
    ``dao_id`` of the published communities.
    """
    reason = F.when(F.col("dao_id").isNull(), "no_key")
    checked = rows
    if one_per_key:
        repeated = rows.where("dao_id IS NOT NULL").groupBy("dao_id").count().where("count > 1").select("dao_id", F.lit(True).alias("__repeated"))
        checked = checked.join(repeated, "dao_id", "left")
        reason = reason.when(F.col("__repeated"), "repeated_key")
    if known is not None:
        checked = checked.join(known.select("dao_id", F.lit(True).alias("__known")), "dao_id", "left")
        reason = reason.when(F.col("__known").isNull(), "unknown_community")
    return checked.select(*rows.columns, reason.alias("reason"))


def publish(built: dict[str, DataFrame], location: str) -> DataFrame:
    """Check and publish marts below ``location`` and report each; the dimension comes first."""
    spark = built["dim_community"].sparkSession
    checked, known = {}, None
    for name, rows in built.items():
        if name in KEYED_MARTS:
            rows = with_reasons(rows, KEYED_MARTS[name], known)
        else:
            rows = rows.withColumn("reason", F.lit(None).cast("string"))
        # Stored with its reasons, so that what is published, held back and reported agree.
        checked[name] = VersionedTable(spark, f"{location}/checked/{name}").replace(rows)
        if name == "dim_community":
            known = checked[name].where("reason IS NULL")
    for name, rows in checked.items():
        VersionedTable(spark, f"{location}/held_back/{name}").write(rows.where("reason IS NOT NULL").select(F.lit(name).alias("mart"), *rows.columns))
    for name, rows in checked.items():
        VersionedTable(spark, f"{location}/published/{name}").write(rows.where("reason IS NULL").drop("reason"))
    counts = [F.count(F.lit(1)).alias("rows_built"), *(F.count_if(F.coalesce(F.col("reason") == r, F.lit(False))).alias(r) for r in REASONS),
              F.count_if(F.col("reason").isNull()).alias("rows_published")]
    return reduce(DataFrame.union, [rows.agg(*counts).select(F.lit(name).alias("mart"), "*") for name, rows in checked.items()])


def publish_checked_marts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Build all marts, hold back rows that belong to no single community, publish the rest, and report each mart."""
    start(spark)
    location = location or new_run_dir(spark, "publishing")
    versions = marts.refresh_all_marts(spark, root, location=f"{location}/built").collect()
    return publish({r["mart"]: spark.read.parquet(r["version_path"]) for r in versions}, location)


# ------------------------------------------------- the same rules in DuckDB SQL

PUBLISH_SQL = marts.DIM_COMMUNITY_SQL + """,
known as (select dao_id from dim where dao_id is not null group by dao_id having count(*) = 1),
keys as (
  select 'dim_community' as mart, dao_id from dim
  union all select 'fact_governance', d.dao_id from dim d left join e on e.space_key = d.dao_id
  union all select 'fact_governance_history', d.dao_id from dim d left join stats s on s.space_key = d.dao_id
  union all select 'fact_social', d.dao_id from dim d join u on u.screen_name = d.twitter where u.created_at is not null),
marked as (select mart, case when dao_id is null then 'no_key'
    when mart <> 'fact_governance_history' and count(*) over (partition by mart, dao_id) > 1 then 'repeated_key'
    when mart <> 'dim_community' and dao_id not in (select dao_id from known) then 'unknown_community' end as reason from keys)
select mart, count(*) as rows_built, count(*) filter (reason = 'no_key') as no_key, count(*) filter (reason = 'repeated_key') as repeated_key,
  count(*) filter (reason = 'unknown_community') as unknown_community, count(*) filter (reason is null) as rows_published from marked group by mart
union all select 'fact_social_history', count(*), 0, 0, 0, count(*) from (""" + marts.FACT_SOCIAL_HISTORY_SQL + ")"
