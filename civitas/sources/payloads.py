"""Landed API responses to typed rows.

Each response body is parsed once into a Variant, which keeps JSON's own
types (number, text, boolean, null) so the rules about counters written as
text can be checked exactly.  Records are then read field by field under a
declared schema: nested objects become ``parent_child`` columns, arrays stay
whole, absent fields are NULL.  All of it is JVM-side; a body is parsed in
the task that holds its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.dates import parse_full_instant, utc_date

_S, _L, _B, _I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()
_ARR = T.ArrayType(T.StringType())


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Counters of an explore record: JSON numbers, integer text, null or absent.
EXPLORE_COUNTERS = ["network", "networks", "strategies", "skins", "plugins", "validations", "proposals",
                    "followers", "activeProposals", "followers_1d", "voters_1d", "proposals_1d"]

SPACE_RECORD_SCHEMA = _struct([
    ("id", _S), ("name", _S), ("symbol", _S), ("about", _S), ("location", _S), ("avatar", _S),
    ("network", _S), ("categories", _ARR), ("email", _S), ("domain", _S), ("github", _S), ("twitter", _S),
    ("website", _S), ("admins", _ARR), ("members", _ARR), ("followersCount", _L), ("proposalsCount", _L),
    ("private", _B), ("skin", _S), ("terms", _S),
])

SOCIAL_PROFILE_SCHEMA = _struct([
    ("id", _L), ("screen_name", _S), ("name", _S), ("location", _S), ("description", _S),
    ("created_at", _S), ("profile_image_url", _S), ("followers_count", _L), ("friends_count", _L),
    ("listed_count", _L), ("favourites_count", _L), ("statuses_count", _L),
    ("status", _struct([("created_at", _S), ("text", _S)])),
])

CHAT_MESSAGE_RECORD_SCHEMA = _struct([
    ("id", _L), ("channel_id", _L),
    ("author", _struct([("id", _L), ("username", _S), ("bot", _B)])),
    ("content", _S), ("timestamp", _S), ("edited_timestamp", _S), ("type", _I),
])

GUILD_RECORD_SCHEMA = _struct([
    ("id", _L), ("name", _S), ("description", _S), ("owner_id", _L), ("approximate_member_count", _L),
    ("approximate_presence_count", _L), ("premium_tier", _I), ("features", _ARR), ("preferred_locale", _S),
])

CHANNEL_RECORD_SCHEMA = _struct([
    ("id", _L), ("guild_id", _L), ("name", _S), ("type", _I), ("topic", _S), ("position", _I),
    ("parent_id", _L), ("nsfw", _B), ("rate_limit_per_user", _I),
])

_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_INTEGER_TEXT = r"^-?[0-9]+$"


def _path(parts) -> str:
    return "$" + "".join(f"['{p}']" for p in parts)


# A Variant holds at most 128 MiB, which no JSON text of this many bytes needs.
LONG_BODY = 24 << 20
# Where the records of the endpoints that return many are found.
_RECORDS = {"explore": ("struct<spaces: map<string, variant>>", "spaces"),
            "spaces": ("struct<data: struct<spaces: array<variant>>>", "data.spaces"),
            "users": ("array<variant>", None), "messages": ("array<variant>", None)}


def _end_mark(body) -> Column:
    """What follows a body when it is parsed; no text can hold its own hash by chance."""
    return F.hex(F.xxhash64(body))


def strict_json(body) -> Column:
    """A text as a Variant, NULL when it is not JSON as a whole.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements: anything after it would leave other elements behind."""
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(', "'), _end_mark(body), F.lit('"]')))
    whole = F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _end_mark(body), F.try_variant_get(v, "$[0]", "variant")))
    return whole[0]


def parsed(payloads: DataFrame) -> DataFrame:
    """Payloads with ``doc``: the body as a Variant, NULL when it is not JSON.
    Payloads that already carry ``doc`` (a staged parse) are kept as they are.

    A body longer than ``LONG_BODY`` is read record by record instead, each a
    Variant of its own: ``keyed`` or ``listed`` holds them, and ``doc`` is empty.
    Where the records lie depends on the endpoint; without that column every body
    is parsed whole."""
    if "doc" in payloads.columns:
        return payloads
    if "endpoint" not in payloads.columns:
        return payloads.withColumn("doc", strict_json("body"))
    long = (F.octet_length("body") > LONG_BODY) & F.col("endpoint").isin(list(_RECORDS))
    # As a member of an object that another member follows, a body that is not JSON as a whole hides that other one.
    text = F.concat(F.lit('{"body":'), "body", F.lit(', "end": "'), _end_mark("body"), F.lit('"}'))
    reads = {f"__{name}": F.when(long & (F.col("endpoint") == name), F.from_json(text, f"body {schema}, end string"))
             for name, (schema, _) in _RECORDS.items()}
    records = {name: F.col(f"__{name}.body" + (f".{path}" if path else "")) for name, (_, path) in _RECORDS.items()}
    ended = F.coalesce(*(F.col(f"{read}.end") for read in reads)) == _end_mark("body")
    doc = F.when(long, F.when(ended, F.parse_json(F.lit("{}")))).otherwise(strict_json("body"))
    return payloads.withColumns(reads).withColumns({
        "doc": doc, "keyed": records.pop("explore"), "listed": F.coalesce(*records.values())}).drop(*reads)


def extract_fields(record: Column, schema: T.StructType, prefix: tuple = ()) -> list[Column]:
    """Columns for every leaf of ``schema`` read from a Variant record;
    nested structs are flattened to ``parent_child`` names."""
    cols = []
    for f in schema.fields:
        parts = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            cols.extend(extract_fields(record, f.dataType, parts))
        else:
            cols.append(F.try_variant_get(record, _path(parts), f.dataType.simpleString()).alias("_".join(parts)))
    return cols


def counter_is_valid(record: Column, field: str) -> Column:
    """A counter is valid when absent, null, a JSON number or integer text."""
    value = F.try_variant_get(record, _path([field]), "variant")
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(record, _path([field]), "string")
    return (value.isNull() | (kind == "VOID") | kind.rlike(_NUMBER_KIND)
            | ((kind == "STRING") & text.rlike(_INTEGER_TEXT)))


def _explore_map(doc: Column) -> Column:
    return F.coalesce("keyed", F.try_variant_get(doc, "$.spaces", "map<string,variant>"))


def _items(doc: Column) -> Column:
    """The elements of a body that is an array, else NULL."""
    items = F.when(F.schema_of_variant(doc).startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>"))
    return F.coalesce("listed", items)


def explore_has_bad_counter(doc: Column) -> Column:
    """True when some record of an explore body holds an invalid counter.
    Checked inside the payload row with a higher-order function, so no
    shuffle is needed to decide a payload's fate."""
    def record_bad(rec):
        ok = None
        for f in EXPLORE_COUNTERS:
            ok = counter_is_valid(rec, f) if ok is None else ok & counter_is_valid(rec, f)
        return ~ok

    return F.coalesce(F.exists(F.map_values(_explore_map(doc)), record_bad), F.lit(False))


# A body is parsed once.  Conditions on the parsed body are evaluated inside
# the generator that emits the rows: a filter placed after the parse would be
# pushed below it and would parse the body again for each condition.

def quarantine_reasons(payloads: DataFrame) -> DataFrame:
    """Every payload the landing jobs must not load, with the first reason:
    'status', 'invalid_json' or 'bad_counter' (explore only)."""
    p = parsed(payloads)
    reason = (F.when(F.col("status_code") != 200, F.lit("status"))
              .when(F.col("doc").isNull(), F.lit("invalid_json"))
              .when((F.col("endpoint") == "explore") & explore_has_bad_counter(F.col("doc")), F.lit("bad_counter")))
    failing = F.when(reason.isNotNull(), F.array(reason)).otherwise(F.array().cast("array<string>"))
    return p.select("payload_id", "endpoint", "fetched_at", F.explode(failing).alias("reason"))


def _ok(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Payloads of one endpoint with status 200, their body parsed (NULL
    ``doc`` when it is not JSON; callers skip those inside their generator)."""
    return parsed(payloads.where((F.col("endpoint") == endpoint) & (F.col("status_code") == 200)))


def _when_usable(doc: Column, cond: Column, value: Column, empty: str) -> Column:
    return F.when(doc.isNotNull() & F.coalesce(cond, F.lit(False)), value).otherwise(F.lit(None).cast(empty))


def explore_rows(payloads: DataFrame) -> DataFrame:
    """One typed row per space entry of every usable explore payload."""
    p = _ok(payloads, "explore")
    doc = F.col("doc")
    spaces = _when_usable(doc, ~explore_has_bad_counter(doc), _explore_map(doc), "map<string,variant>")
    entries = p.select("fetched_at", F.explode(spaces).alias("id", "rec"))
    rec = F.col("rec")
    private = F.coalesce(F.try_variant_get(rec, "$.private", "string") == F.lit("true"), F.lit(False))
    return entries.select(
        "id", F.try_variant_get(rec, "$.name", "string").alias("name"),
        F.try_variant_get(rec, "$.avatar", "string").alias("avatar"), private.alias("private"),
        F.try_variant_get(rec, "$.categories", "array<string>").alias("categories"),
        *[F.try_variant_get(rec, _path([c]), "bigint").alias(c) for c in EXPLORE_COUNTERS],
        F.col("fetched_at").alias("scraped_at"), utc_date("fetched_at").alias("scraped_date"))


def space_page_rows(payloads: DataFrame) -> DataFrame:
    """Records of the paged profile responses, each with its page, position
    and payload (the order in which it was seen)."""
    p = _ok(payloads, "spaces")
    pages = F.coalesce("listed", F.try_variant_get("doc", "$.data.spaces", "array<variant>"))
    recs = p.select("payload_id", "page", "fetched_at", F.posexplode(pages).alias("pos", "rec"))
    return recs.select("payload_id", "page", "pos", *extract_fields(F.col("rec"), SPACE_RECORD_SCHEMA),
                       utc_date("fetched_at").alias("scraped_date"))


def social_profile_rows(payloads: DataFrame) -> DataFrame:
    """One flat row per profile of every usable users payload, no dedupe."""
    recs = _ok(payloads, "users").select("payload_id", "fetched_at", F.explode(_items(F.col("doc"))).alias("rec"))
    return recs.select("payload_id", *extract_fields(F.col("rec"), SOCIAL_PROFILE_SCHEMA),
                       F.col("fetched_at").alias("scraped_at"), utc_date("fetched_at").alias("scraped_date"))


def chat_message_rows(payloads: DataFrame) -> DataFrame:
    """One flat row per message of every usable message page."""
    recs = _ok(payloads, "messages").select("payload_id", "fetched_at", F.explode(_items(F.col("doc"))).alias("rec"))
    flat = recs.select("payload_id", "fetched_at", *extract_fields(F.col("rec"), CHAT_MESSAGE_RECORD_SCHEMA))
    return flat.select(
        "payload_id", F.col("id").alias("message_id"), "channel_id", "author_id", "author_username",
        F.coalesce(F.col("author_bot"), F.lit(False)).alias("author_bot"), "content", "type",
        parse_full_instant("timestamp").alias("sent_at"), parse_full_instant("edited_timestamp").alias("edited_at"),
        "fetched_at")


def object_rows(payloads: DataFrame, endpoint: str, schema: T.StructType) -> DataFrame:
    """One flat row per single-object response (a server or a channel)."""
    p = _ok(payloads, endpoint)
    doc = F.col("doc")
    one = _when_usable(doc, F.schema_of_variant(doc).startswith("OBJECT"), F.array(doc), "array<variant>")
    objs = p.select("payload_id", "fetched_at", F.explode(one).alias("obj"))
    return objs.select("payload_id", *extract_fields(F.col("obj"), schema), "fetched_at")


def ingest_keyed_json(payloads: DataFrame, path: str, schema: T.StructType, key_name: str = "id",
                      body: str = "body") -> DataFrame:
    """An object of key to record at ``path`` (a JSON path such as
    '$.spaces') becomes one row per key: the key, then the record's fields
    under ``schema`` (absent fields NULL).  Other payload columns are kept."""
    keep = [c for c in payloads.columns if c != body]
    entries = payloads.select(*keep, F.explode(F.try_variant_get(strict_json(body), path, "map<string,variant>")).alias(key_name, "__rec"))
    return entries.select(*keep, key_name, *extract_fields(F.col("__rec"), schema))


def ingest_json_array(payloads: DataFrame, path: str, schema: T.StructType, body: str = "body",
                      position: str = "pos") -> DataFrame:
    """An array at ``path`` ('$' for a top-level array) becomes one row per
    element with its position; nested objects are flattened."""
    keep = [c for c in payloads.columns if c != body]
    recs = payloads.select(*keep, F.posexplode(F.try_variant_get(strict_json(body), path, "array<variant>")).alias(position, "__rec"))
    return recs.select(*keep, position, *extract_fields(F.col("__rec"), schema))


# ------------------------------------------------- the same rule in DuckDB SQL

_CHECKED_PAYLOADS = """
with p as (select *, json_valid(body) as ok from api_payloads),
r as (select payload_id, fetched_at, body, unnest(json_keys(body, '$.spaces')) as k from p
      where endpoint = 'explore' and status_code = 200 and ok),
v as (select payload_id, json_type(body, '$.spaces."' || k || '".' || f) as t,
        json_extract_string(body, '$.spaces."' || k || '".' || f) as txt
      from r, (values ('network'), ('networks'), ('strategies'), ('skins'), ('plugins'), ('validations'),
        ('proposals'), ('followers'), ('activeProposals'), ('followers_1d'), ('voters_1d'), ('proposals_1d')) c(f)),
bad as (select distinct payload_id from v
        where t is not null and t not in ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
          and not (t = 'VARCHAR' and regexp_full_match(txt, '-?[0-9]+')))
"""

QUARANTINE_SQL = _CHECKED_PAYLOADS + """
select payload_id, endpoint, fetched_at, reason from (
  select payload_id, endpoint, fetched_at,
    case when status_code <> 200 then 'status' when not ok then 'invalid_json'
         when payload_id in (select payload_id from bad) then 'bad_counter' end as reason from p)
where reason is not null
"""

EXPLORE_ROWS_SQL = _CHECKED_PAYLOADS + """, e as (select *, '$.spaces."' || k || '"' as rec from r
  where payload_id not in (select payload_id from bad))
select k as id, json_extract_string(body, rec || '.name') as name, json_extract_string(body, rec || '.avatar') as avatar,
  coalesce(json_extract_string(body, rec || '.private') = 'true', false) as private,
  json_extract(body, rec || '.categories')::varchar[] as categories,
""" + ",\n".join(f"  try_cast(json_extract_string(body, rec || '.{c}') as bigint) as \"{c}\"" for c in EXPLORE_COUNTERS) + """,
  fetched_at as scraped_at, cast(timezone('UTC', fetched_at) as date) as scraped_date
from e
"""

_TEXT_FIELDS = ["screen_name", "name", "location", "description", "created_at", "profile_image_url"]
_COUNT_FIELDS = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count"]

SOCIAL_PROFILE_ROWS_SQL = """
with p as (select payload_id, fetched_at, body from api_payloads
           where endpoint = 'users' and status_code = 200 and json_valid(body) and json_type(body) = 'ARRAY'),
e as (select payload_id, fetched_at, unnest(json_extract(body, '$[*]')) as u from p)
select payload_id, try_cast(json_extract_string(u, '$.id') as bigint) as id,
""" + ",\n".join(f"  json_extract_string(u, '$.{c}') as {c}" for c in _TEXT_FIELDS) + ",\n" + ",\n".join(
    f"  try_cast(json_extract_string(u, '$.{c}') as bigint) as {c}" for c in _COUNT_FIELDS) + """,
  json_extract_string(u, '$.status.created_at') as status_created_at,
  json_extract_string(u, '$.status.text') as status_text,
  fetched_at as scraped_at, cast(timezone('UTC', fetched_at) as date) as scraped_date
from e
"""
