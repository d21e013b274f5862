"""Access to the landed tables and their declared schemas.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  The declared
schemas are what the landing jobs write; readers that must fail loudly on
drift read with them instead of trusting the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROJECT_TABLES = (
    "api_payloads", "space_stats", "space_profiles", "space_handles", "social_readings",
    "directory_entries", "chat_guilds", "chat_channels", "chat_messages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the files must carry those columns and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema, failing on any declared column
    that is missing from the files or stored with another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = [f"{f.name}: missing" if f.name not in found else f"{f.name}: {found[f.name].simpleString()}"
                for f in schema.fields if found.get(f.name) != f.dataType]
    if problems:
        raise ValueError(f"{path} does not fit its declared schema: {', '.join(problems)}")
    return spark.read.schema(schema).parquet(path)


def register_tables(spark: SparkSession, root: str, names=PROJECT_TABLES) -> list[str]:
    """Expose tables as temporary views under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)


_S, _L, _B, _I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()
_TS = T.TimestampType()
_ARR = T.ArrayType(T.StringType())


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Statistics readings as landed: old files keep the key in ``index``.
SPACE_STATS_SCHEMA = _struct([
    ("id", _S), ("index", _S), ("name", _S), ("avatar", _S), ("terms", _S), ("item", _S),
    ("private", _B), ("categories", _ARR), ("network", _L), ("networks", _L),
    ("strategies", _L), ("skins", _L), ("plugins", _L), ("validations", _L),
    ("proposals", _L), ("followers", _L), ("activeProposals", _L), ("followers_1d", _L),
    ("voters_1d", _L), ("proposals_1d", _L), ("scraped_at", _S), ("source_file", _S),
])

SPACE_PROFILE_SCHEMA = _struct([
    ("id", _S), ("name", _S), ("symbol", _S), ("about", _S), ("location", _S), ("avatar", _S),
    ("network", _S), ("email", _S), ("domain", _S), ("github", _S), ("twitter", _S),
    ("website", _S), ("skin", _S), ("terms", _S), ("categories", _ARR), ("admins", _ARR),
    ("members", _ARR), ("followersCount", _L), ("proposalsCount", _L), ("private", _B),
    ("scraped_at", _TS),
])

SOCIAL_READING_SCHEMA = _struct([
    ("screen_name", _S), ("user_id", _L), ("index", _L), ("name", _S), ("location", _S),
    ("description", _S), ("url", _S), ("profile_image_url", _S), ("created_at", _S),
    ("followers_count", _L), ("friends_count", _L), ("listed_count", _L),
    ("favourites_count", _L), ("statuses_count", _L), ("verified", _B), ("protected", _B),
    ("status_created_at", _S), ("status_text", _S), ("scraped_at", _TS), ("source_file", _S),
])

CHAT_AUTHOR = _struct([("id", _L), ("username", _S), ("global_name", _S), ("bot", _B)])

CHAT_MESSAGE_SCHEMA = _struct([
    ("message_id", _L), ("channel_id", _L), ("author", CHAT_AUTHOR), ("content", _S),
    ("timestamp", _S), ("edited_timestamp", _S), ("type", _I), ("pinned", _B),
    ("mention_everyone", _B), ("mention_ids", T.ArrayType(_L)), ("attachment_count", _I),
    ("referenced_message_id", _L), ("fetched_at", _TS),
])

API_PAYLOAD_SCHEMA = _struct([
    ("payload_id", _L), ("endpoint", _S), ("request", _S), ("page", _L),
    ("fetched_at", _TS), ("status_code", _I), ("body", _S),
])
