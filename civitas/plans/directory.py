"""The public directory: documents built from current profiles, merged by slug.

The directory is a keyed table stored in versions; a sync reads one version
and writes the merged result as the next, so readers of the old version are
never disturbed and a rerun with the same inputs yields the same documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import slugify_names
from civitas.functions.urls import allowlist_avatar, prefixed_url
from civitas.operators.latest import best_row_per_key
from civitas.operators.merge import upsert_by_key
from civitas.plans.common import latest_profiles, latest_stats, start, stats_with_key, tables
from civitas.session import new_run_dir, shared_dir
from civitas.sources.versioned import VersionedTable

# Bases of the profile links a document carries.
SOCIAL_BASE = "https://social.example/"
CODE_BASE = "https://code.example/"
VOTE_BASE = "https://vote.example/#/"
IPFS_GATEWAY = "https://ipfs.example/ipfs/"
# Image hosts whose http(s) avatars are kept as they are.
AVATAR_HOSTS = ("pbs.twimg.example",)
MIN_FOLLOWERS = 100
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

DOCUMENT_FIELDS = ["ensDomain", "name", "about", "symbol", "twitterProfileUrl", "websiteUrl", "avatarUrl",
                   "githubProfileUrl", "snapshotProfileUrl"]


def candidate_documents(profiles: DataFrame, stats: DataFrame, min_followers: int = MIN_FOLLOWERS,
                        avatar_hosts=AVATAR_HOSTS) -> DataFrame:
    """One document per slug from current profiles of spaces whose latest
    reading has at least ``min_followers``; the most-followed space wins a
    shared slug, ties by the smallest id."""
    return documents_of(profiles, latest_stats(stats, ["followers"], ties=["followers"]), min_followers, avatar_hosts)


def documents_of(profiles: DataFrame, followed: DataFrame, min_followers: int = MIN_FOLLOWERS, avatar_hosts=AVATAR_HOSTS) -> DataFrame:
    """``candidate_documents`` where the current ``(space_key, followers)`` are known."""
    followed = followed.where(F.col("followers") >= min_followers).select("space_key", "followers")
    p = latest_profiles(profiles, ["name", "about", "symbol", "twitter", "website", "avatar", "github"]).join(
        followed, F.col("id") == F.col("space_key"), "inner")
    docs = p.select(
        F.col("id").alias("ensDomain"), "name", "about", "symbol",
        prefixed_url(SOCIAL_BASE, "twitter").alias("twitterProfileUrl"),
        F.col("website").alias("websiteUrl"),
        allowlist_avatar("avatar", IPFS_GATEWAY, avatar_hosts).alias("avatarUrl"),
        prefixed_url(CODE_BASE, "github").alias("githubProfileUrl"),
        prefixed_url(VOTE_BASE, "id").alias("snapshotProfileUrl"),
        slugify_names("name", fallback="id").alias("slug"),
        "followers")
    return best_row_per_key(docs, "slug", "followers", "ensDomain").drop("followers")


def merge_documents(directory: DataFrame, candidates: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Documents with a candidate's slug get its non-NULL fields and a new
    ``updatedAt``; new slugs become documents created at ``as_of``."""
    now = F.lit(as_of).cast("timestamp")
    new_id = F.substring(F.md5(F.concat(F.lit("directory:"), F.col("u.slug"))), 1, 24)
    return upsert_by_key(
        directory, candidates, "slug", DOCUMENT_FIELDS,
        insert_values={"object_id": new_id, "createdAt": now, "updatedAt": now, "verified": F.lit(False),
                       "source": F.lit("snapshot")},
        update_values={"updatedAt": now})


def handles_to_track(directory: DataFrame, base: str = SOCIAL_BASE) -> DataFrame:
    """Distinct handles from the directory's social profile URLs: the text
    after the last ``base`` (the whole value when absent); NULL and the bare
    base are dropped."""
    url = F.col("twitterProfileUrl")
    kept = directory.where(url.isNotNull() & (url != F.lit(base)))
    return kept.select(F.substring_index(url, base, -1).alias("screen_name")).distinct()


def sync_versions(table: VersionedTable, profiles: DataFrame, stats: DataFrame, as_of: dt.datetime = AS_OF,
                  avatar_hosts=AVATAR_HOSTS, seed: DataFrame | None = None) -> str:
    """One sync of a directory kept as versions: read the current version
    (or ``seed`` for the first sync), merge the fresh documents and write
    the result as the next version, whose path is returned.  The version
    being read is never written to."""
    current = table.read()
    if current is None:
        if seed is None:
            raise ValueError(f"{table.path} has no version yet; pass the landed directory as seed")
        current = seed
    merged = merge_documents(current, candidate_documents(profiles, stats, avatar_hosts=avatar_hosts), as_of)
    return table.write(merged)


CHANGE_SCHEMA = ("version int, synced_at timestamp, object_id string, slug string, change string, field string, "
                 "old_value string, new_value string")


def field_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(object_id, slug, change, field, old_value, new_value)``: the fields in which two
    versions differ; of a document that is new, those that aren't NULL."""
    old = before.select(F.col("object_id").alias("old_id"), *(F.col(f).alias(f"old_{f}") for f in DOCUMENT_FIELDS))
    both = after.join(old, F.col("object_id") == F.col("old_id"), "left")
    fields = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"), F.col(f).alias("new_value")) for f in DOCUMENT_FIELDS))
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    change = F.when(F.col("old_id").isNull(), "insert").otherwise("update")
    return both.select("object_id", "slug", change.alias("change"), F.explode(changed).alias("f")).select("object_id", "slug", "change", "f.*")


def followers_by_sync(stats: DataFrame, syncs: list[dt.datetime]) -> DataFrame:
    """``(space_key, sync, reading_at, followers)``: the latest reading of every space in
    the time before each sync, so that later syncs need not read all statistics again."""
    keyed = stats_with_key(stats).select("space_key", "reading_at", "followers")
    sync = F.size(F.filter(F.array(*(F.lit(t) for t in syncs)), lambda t: t < F.col("reading_at")))
    latest = keyed.groupBy("space_key", sync.alias("sync")).agg(F.max(F.struct("reading_at", "followers")).alias("latest"))
    return latest.select("space_key", "sync", "latest.*")


def replay_syncs(table: VersionedTable, changes_path: str, directory: DataFrame, profiles: DataFrame, stats: DataFrame,
                 avatar_hosts=AVATAR_HOSTS) -> DataFrame:
    """Sync the directory once for every profile collection, as it was known then, and
    return what each sync changed.

    Each merge reads the version before it and is written as the next; its changes
    are kept below ``changes_path`` beside the versions.
    """
    spark = profiles.sparkSession
    # One row a collection run, so the calendar bounds this list.
    syncs = [_EPOCH + dt.timedelta(microseconds=us) for (us,) in
             profiles.select(F.unix_micros("scraped_at").alias("us")).where("us IS NOT NULL").distinct().orderBy("us").collect()]
    if not syncs:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    readings = VersionedTable(spark, f"{changes_path}/followers").replace(followers_by_sync(stats, syncs))
    current = table.replace(directory)
    for number, at in enumerate(syncs):
        followed = readings.where(F.col("sync") <= number).groupBy("space_key").agg(F.max(F.struct("reading_at", "followers")).alias("latest"))
        known = profiles.where(F.col("scraped_at") <= F.lit(at))
        documents = documents_of(known, followed.select("space_key", "latest.followers"), avatar_hosts=avatar_hosts)
        merged = table.replace(merge_documents(current, documents, at))
        field_changes(current, merged).write.parquet(f"{changes_path}/changes/version={number + 1}")
        current = merged
    # The time of each sync belongs to its version.
    made = spark.createDataFrame(list(enumerate(syncs, 1)), "version int, synced_at timestamp")
    stored = spark.read.schema(CHANGE_SCHEMA.replace("synced_at timestamp, ", "")).parquet(f"{changes_path}/changes")
    return stored.join(made, "version").select(*(part.split()[0] for part in CHANGE_SCHEMA.split(", ")))


# ---------------------------------------------------------------- jobs

def sync_directory(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, avatar_hosts=AVATAR_HOSTS,
                   location: str | None = None) -> DataFrame:
    """Merge fresh documents into the landed directory and store the result
    as a new directory version."""
    start(spark)
    profiles, stats, directory = tables(spark, root, "space_profiles", "space_stats", "directory_entries")
    merged = merge_documents(directory, candidate_documents(profiles, stats, avatar_hosts=avatar_hosts), as_of)
    base = (location or f"{shared_dir(spark)}/civitas/warehouse").rstrip("/")
    return VersionedTable(spark, f"{base}/directory").replace(merged)


def directory_sync_history(spark: SparkSession, root: str, avatar_hosts=AVATAR_HOSTS, out: str | None = None) -> DataFrame:
    """The fields that each successive sync of the directory inserted or changed."""
    start(spark)
    base = out or new_run_dir(spark, "directory-history")
    directory, profiles, stats = tables(spark, root, "directory_entries", "space_profiles", "space_stats")
    return replay_syncs(VersionedTable(spark, f"{base}/directory"), base, directory, profiles, stats, avatar_hosts)


def extract_handles_to_track(spark: SparkSession, root: str, base: str = SOCIAL_BASE) -> DataFrame:
    """Distinct social handles to fetch next, from the directory's profile URLs."""
    start(spark)
    return handles_to_track(tables(spark, root, "directory_entries")[0], base)


_HOST = """split_part(split_part(replace(replace(replace(p.avatar, 'android-app://', ''), 'http://', ''),
  'https://', ''), '/', 1), '?', 1)"""

SYNC_DIRECTORY_SQL = """
with s as (select *, coalesce(id, "index") as space_key,
    case when regexp_matches(scraped_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') then scraped_at::timestamptz
         else (scraped_at || 'Z')::timestamptz end as reading_at from space_stats),
e as (select * from s qualify row_number() over (partition by space_key order by reading_at desc) = 1),
p as (select * from space_profiles qualify row_number() over (partition by id order by scraped_at desc) = 1),
c as (select p.id as ensDomain, p.name, p.about, p.symbol,
    'https://social.example/' || p.twitter as twitterProfileUrl, p.website as websiteUrl,
    case when p.avatar like 'ipfs://%' then 'https://ipfs.example/ipfs/' || substr(p.avatar, 8)
         when (p.avatar like 'http://%' or p.avatar like 'https://%') and """ + _HOST + """ in ('pbs.twimg.example')
         then p.avatar end as avatarUrl,
    'https://code.example/' || p.github as githubProfileUrl, 'https://vote.example/#/' || p.id as snapshotProfileUrl,
    coalesce(nullif(regexp_replace(regexp_replace(strip_accents(lower(p.name)), '[^a-z0-9]+', '-', 'g'),
      '^-+|-+$', '', 'g'), ''), p.id) as slug, e.followers
  from p join e on e.space_key = p.id where e.followers >= 100),
b as (select * from c qualify row_number() over (partition by slug order by followers desc, ensDomain) = 1)
select coalesce(d.object_id, substr(md5('directory:' || b.slug), 1, 24)) as object_id, coalesce(d.slug, b.slug) as slug,
  coalesce(b.ensDomain, d.ensDomain) as ensDomain, coalesce(b.name, d.name) as name, coalesce(b.about, d.about) as about,
  coalesce(b.symbol, d.symbol) as symbol, coalesce(b.twitterProfileUrl, d.twitterProfileUrl) as twitterProfileUrl,
  coalesce(b.websiteUrl, d.websiteUrl) as websiteUrl, coalesce(b.avatarUrl, d.avatarUrl) as avatarUrl,
  coalesce(b.githubProfileUrl, d.githubProfileUrl) as githubProfileUrl,
  coalesce(b.snapshotProfileUrl, d.snapshotProfileUrl) as snapshotProfileUrl,
  coalesce(d.createdAt, timestamptz '2025-01-01 00:00:00+00') as createdAt,
  case when b.slug is not null then timestamptz '2025-01-01 00:00:00+00' else d.updatedAt end as updatedAt,
  coalesce(d.verified, false) as verified, coalesce(d.source, 'snapshot') as source
from directory_entries d full outer join b on b.slug = d.slug
"""

DIRECTORY_SQL = {
    "sync_directory": SYNC_DIRECTORY_SQL,
    "extract_handles_to_track": """select distinct
          case when strpos(twitterProfileUrl, 'https://social.example/') > 0
               then regexp_extract(twitterProfileUrl, '.*https://social\\.example/(.*)$', 1)
               else twitterProfileUrl end as screen_name
        from directory_entries where twitterProfileUrl is not null and twitterProfileUrl <> 'https://social.example/'""",
}
