"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant computes one job's result from the landed tables registered as views under
their own names (``topic_records``, ``search_results``).  Timestamps come out as UTC wall-clock
values without a zone, the form Spark returns them in with a UTC session.  The tests run them with DuckDB and
compare with the Spark jobs; they are written from the job definitions independently of the
Spark code, so a shared mistake in an encoder and its decoder cannot cancel out.
"""

# --- shared pieces ------------------------------------------------------------------------------

def _topic_text(source: str = "topic_records") -> str:
    """Topic payloads as text: null for null or invalid UTF-8 values."""
    return f"""
    SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType",
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
    FROM {source}
"""


_TOPIC_TEXT = _topic_text()


def _json_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE json_type(json_extract(obj, {path})) WHEN 'VARCHAR' THEN json_extract_string(obj, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(obj, {path})::VARCHAR END"
    )


def _valid_json(source: str = "topic_records") -> str:
    """Payload text when it is valid JSON (JSON functions are only applied to such text)."""
    return f"""
    SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS jtxt FROM ({_topic_text(source)})
"""


_VALID_JSON = _valid_json()


def _decoded_json_posts(source: str = "topic_records") -> str:
    """Every record of ``source`` decoded as a flat JSON post (fields null and corrupt true otherwise)."""
    return f"""
    SELECT topic, "partition", "offset", "timestamp" AS record_time, value, txt,
           {_json_field('Created_date')} AS created_date,
           {_json_field('Username')} AS username,
           {_json_field('User_location')} AS location,
           {_json_field('Hashtags')} AS hashtags,
           {_json_field('Text')} AS text,
           obj IS NULL AS corrupt
    FROM (SELECT *, CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS obj FROM ({_valid_json(source)}))
"""


DECODED_JSON_POSTS = _decoded_json_posts()


def _located_omicron(source: str = "topic_records") -> str:
    """Decoded JSON posts that carry a tag list containing 'Omicron' and a non-missing location."""
    return f"""
    SELECT * FROM ({_decoded_json_posts(source)})
    WHERE NOT corrupt AND hashtags IS NOT NULL AND hashtags <> '[]' AND contains(hashtags, 'Omicron')
      AND location IS NOT NULL AND location <> ''
"""


_LOCATED_OMICRON = _located_omicron()


def _run_tokens(source: str, keep: str = "") -> str:
    extra = f"{keep}, " if keep else ""
    return f"""
    SELECT {extra}lower(unnest(regexp_extract_all(hashtags, '[a-zA-Z0-9]+'))) AS tag FROM ({source})
    WHERE hashtags IS NOT NULL
"""


def _top(tokens: str, k: int = 5) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, tag DESC) AS INTEGER) AS rank, tag, n
    FROM (SELECT tag, CAST(count(*) AS BIGINT) AS n FROM ({tokens}) GROUP BY tag)
    ORDER BY n DESC, tag DESC LIMIT {k}
"""


def _top_per(tokens: str, group: str, k: int = 5) -> str:
    return f"""
    SELECT {group}, rank, tag, n FROM (
        SELECT {group}, tag, n,
               CAST(row_number() OVER (PARTITION BY {group} ORDER BY n DESC, tag DESC) AS INTEGER) AS rank
        FROM (SELECT {group}, tag, CAST(count(*) AS BIGINT) AS n FROM ({tokens}) GROUP BY {group}, tag)
    ) WHERE rank <= {k}
"""


_UTC_MINUTE = "strftime(timezone('UTC', {ts}), '%Y-%m-%d %H:%M')"

# key:value payloads decoded the way the running consumer does (segment mode).
_KV_PAIRS = f"""
    SELECT topic, "partition", "offset",
           list_transform(
               list_filter(list_transform(string_split(txt, chr(10)), lambda l: string_split(l, ':')), lambda p: len(p) >= 2),
               lambda p: {{'k': p[1], 'v': p[2]}}) AS pairs
    FROM ({_TOPIC_TEXT})
"""


def _kv_field(key: str) -> str:
    return f"list_filter(pairs, lambda p: p.k = '{key}')[-1].v"


DECODED_KV_POSTS = f"""
    SELECT topic, "partition", "offset",
           {_kv_field('Created_date')} AS created_date, {_kv_field('Username')} AS username,
           {_kv_field('User_location')} AS location, {_kv_field('Hashtags')} AS hashtags,
           {_kv_field('Text')} AS text
    FROM ({_KV_PAIRS})
"""


def _full_line(key: str) -> str:
    n = len(key) + 2
    return f"substring(list_filter(string_split(txt, chr(10)), lambda l: starts_with(l, '{key}:'))[1], {n})"


DECODED_KV_FULL = f"""
    SELECT topic, "partition", "offset",
           {_full_line('Created_date')} AS created_date, {_full_line('Username')} AS username,
           {_full_line('User_location')} AS location, {_full_line('Hashtags')} AS hashtags,
           CASE WHEN regexp_matches(txt, '(?s)(?:^|\\n)Text:')
                THEN regexp_replace(regexp_extract(txt, '(?s)(?:^|\\n)Text:(.*)', 1), '\\n\\n$', '') END AS text
    FROM ({_TOPIC_TEXT})
"""


def _squash_tokens(source: str, keep: str = "") -> str:
    extra = f"{keep}, " if keep else ""
    return f"""
    SELECT {extra}regexp_replace(lower(unnest(list_filter(string_split(hashtags, ','), lambda p: p <> ''))), '[^a-z0-9]', '', 'g') AS tag
    FROM ({source}) WHERE hashtags IS NOT NULL
"""


_RUNNING_POSTS = f"""
    SELECT * FROM ({DECODED_KV_POSTS})
    WHERE length(hashtags) > 2 AND (contains(hashtags, 'Omicron') OR contains(hashtags, 'omicron'))
"""

_FILLED_KV_POSTS = f"""
    SELECT topic, "partition", "offset",
           {', '.join(
               f"last_value({c} IGNORE NULLS) OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\" "
               f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
               for c in ('created_date', 'username', 'location', 'hashtags', 'text'))}
    FROM ({DECODED_KV_POSTS})
"""

# Search results reduced to the five flat strings.
_FLAT_SEARCH = f"""
    SELECT fetch_id, id, text AS full_text, entities, "user",
           {_UTC_MINUTE.format(ts='created_at')} AS created_date,
           coalesce("user".screen_name, 'None') AS username,
           coalesce("user"."location", 'None') AS location,
           '[' || coalesce(array_to_string(list_transform(entities.hashtags, lambda h: '''' || h."text" || ''''), ', '), '') || ']' AS hashtags,
           substring(text, 1, 100) AS text
    FROM search_results
"""

_WHOLE_WORD_OMICRON = "regexp_matches(full_text, '(?i)(^|[^\\p{L}\\p{N}_])omicron([^\\p{L}\\p{N}_]|$)')"
_TAGGED_OMICRON = "len(list_filter(entities.hashtags, lambda h: lower(h.\"text\") = 'omicron')) > 0"

# --- one constant per job -----------------------------------------------------------------------

DECODE_JSON = f"""
    SELECT topic, "partition", "offset", timezone('UTC', record_time) AS record_time, created_date, username, location, hashtags, text, corrupt
    FROM ({DECODED_JSON_POSTS})
"""

PROJECT_TAG_LOCATION = f"""
    SELECT topic, "partition", "offset", location, hashtags, {_UTC_MINUTE.format(ts='record_time')} AS minute
    FROM ({DECODED_JSON_POSTS}) WHERE NOT corrupt
"""

FILTER_HAS_TAGS = f"""
    SELECT topic, "partition", "offset", hashtags FROM ({DECODED_JSON_POSTS})
    WHERE NOT corrupt AND hashtags IS NOT NULL AND hashtags <> '[]'
"""

FILTER_TAG_CONTAINS = f"""
    SELECT topic, "partition", "offset", hashtags FROM ({DECODED_JSON_POSTS})
    WHERE NOT corrupt AND contains(hashtags, 'Omicron')
"""

FILTER_HAS_LOCATION = f"""
    SELECT topic, "partition", "offset", location FROM ({DECODED_JSON_POSTS})
    WHERE NOT corrupt AND location IS NOT NULL AND location <> ''
"""

TOKENIZE_TAG_RUNS = _run_tokens(f"SELECT * FROM ({DECODED_JSON_POSTS}) WHERE NOT corrupt", 'topic, "partition", "offset"')

TAG_COUNTS = f"""
    SELECT tag, CAST(count(*) AS BIGINT) AS n FROM ({_run_tokens(DECODED_JSON_POSTS)}) GROUP BY tag
"""

RANK_TAGS = f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, tag DESC) AS INTEGER) AS rank, tag, n FROM ({TAG_COUNTS})
"""

TOP_TAGS = _top(_run_tokens(DECODED_JSON_POSTS))

TRENDING_TAGS = _top(_run_tokens(_LOCATED_OMICRON))

TRENDING_TAGS_ANY_CASE = _top(
    _run_tokens(
        f"""SELECT * FROM ({DECODED_JSON_POSTS})
        WHERE NOT corrupt AND hashtags IS NOT NULL AND hashtags <> '[]' AND contains(lower(hashtags), 'omicron')
          AND location IS NOT NULL AND location <> ''"""
    )
)

TOP_TAGS_PER_LOCATION = _top_per(_run_tokens(_LOCATED_OMICRON, "location"), "location")

TOP_TAGS_PER_MINUTE = _top_per(
    _run_tokens(f"SELECT *, {_UTC_MINUTE.format(ts='record_time')} AS minute FROM ({_LOCATED_OMICRON})", "minute"),
    "minute",
)

STAGED_LOCATED_TAGS = f"""
    SELECT location, hashtags, {_UTC_MINUTE.format(ts='record_time')} AS minute FROM ({_LOCATED_OMICRON})
"""

WINDOWED_TRENDING_TAGS = _top_per(
    _run_tokens(
        f"""SELECT *, CAST(created_ts AS DATE) AS day FROM (
            SELECT *, CASE WHEN regexp_matches(created_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}$')
                           THEN try_strptime(created_date, '%Y-%m-%d %H:%M') END AS created_ts
            FROM ({_LOCATED_OMICRON}))
        WHERE created_ts IS NOT NULL AND timezone('UTC', record_time) < created_ts + INTERVAL 24 HOUR""",
        "day",
    ),
    "day",
)

DECODED_POSTS_FEED = f"""
    SELECT topic, "partition", "offset", created_date,
           try_strptime(substring(created_date, 1, 10), '%Y-%m-%d')::DATE AS created_day,
           username, location, hashtags, text, timezone('UTC', record_time) AS record_time
    FROM ({DECODED_JSON_POSTS})
"""

INGEST_TOPIC_RECORDS = f"""
    SELECT "partition", "offset", timezone('UTC', record_time) AS record_time, NOT corrupt AS decoded,
           created_date, username, location, hashtags, text,
           CASE WHEN corrupt THEN value END AS raw
    FROM ({DECODED_JSON_POSTS})
    WHERE topic = 'posts'
"""

SOURCE_TOPIC = """
    SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
    FROM topic_records WHERE topic = 'posts'
"""

SPLIT_WIRE_FORMATS = f"""
    SELECT topic, "partition", "offset",
           CASE WHEN value IS NULL THEN 'tombstone'
                WHEN txt IS NULL THEN 'corrupt'
                WHEN coalesce(json_type(jtxt) = 'OBJECT', false) THEN 'json'
                WHEN regexp_matches(txt, '(?m)^(Created_date|Username|User_location|Hashtags|Text):') THEN 'kv'
                ELSE 'corrupt' END AS format
    FROM ({_VALID_JSON})
"""

STREAM_DEDUPE_POSTS = """
    SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType" FROM (
        SELECT *, lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", topic, "partition", "offset") AS prev
        FROM topic_records)
    WHERE value IS NULL OR prev IS NULL OR "timestamp" - prev > INTERVAL 24 HOUR
"""

TRENDING_TAGS_DEDUPED = _top(_run_tokens(_located_omicron(f"({STREAM_DEDUPE_POSTS})")))

DECODE_KV = DECODED_KV_POSTS

DECODE_KV_FULL = DECODED_KV_FULL

FILTER_TAG_CONTAINS_ANY = f"""
    SELECT topic, "partition", "offset", hashtags FROM ({DECODED_KV_POSTS})
    WHERE contains(hashtags, 'Omicron') OR contains(hashtags, 'omicron')
"""

TOKENIZE_TAG_SQUASH = _squash_tokens(DECODED_KV_POSTS, 'topic, "partition", "offset"')

RUNNING_TAG_COUNTS = f"""
    SELECT tag, CAST(count(*) AS BIGINT) AS n FROM ({_squash_tokens(DECODED_KV_POSTS)}) GROUP BY tag
"""

RUNNING_TRENDING_TAGS = _top(_squash_tokens(_RUNNING_POSTS))

CARRY_FORWARD_FIELDS = _FILLED_KV_POSTS

RUNNING_TRENDING_TAGS_FILLED = _top(
    _squash_tokens(
        f"""SELECT * FROM ({_FILLED_KV_POSTS})
        WHERE length(hashtags) > 2 AND (contains(hashtags, 'Omicron') OR contains(hashtags, 'omicron'))"""
    )
)

FLATTEN_POSTS = f"SELECT fetch_id, created_date, username, location, hashtags, text FROM ({_FLAT_SEARCH})"

EXTRACT_HASHTAGS = """
    SELECT fetch_id, coalesce(list_transform(entities.hashtags, lambda h: h."text"), []::VARCHAR[]) AS tags FROM search_results
"""

RENDER_TAG_LIST = f"SELECT fetch_id, hashtags FROM ({_FLAT_SEARCH})"

MINUTE_LABEL = f"SELECT fetch_id, {_UTC_MINUTE.format(ts='created_at')} AS minute FROM search_results"

TRUNCATE_TEXT = "SELECT fetch_id, substring(text, 1, 100) AS text FROM search_results"

STRINGIFY_FIELD = f"SELECT fetch_id, username, location FROM ({_FLAT_SEARCH})"

SEARCH_KEYWORD = f"SELECT fetch_id, id FROM ({_FLAT_SEARCH}) WHERE {_WHOLE_WORD_OMICRON}"

SEARCH_HASHTAG = f"SELECT fetch_id, id FROM ({_FLAT_SEARCH}) WHERE {_TAGGED_OMICRON}"

PUBLISH_POSTS_JSON = (
    f"SELECT fetch_id, created_date, username, location, hashtags, text FROM ({_FLAT_SEARCH}) WHERE {_TAGGED_OMICRON}"
)

PUBLISH_POSTS_KV = (
    f"SELECT fetch_id, created_date, username, location, hashtags, text FROM ({_FLAT_SEARCH}) WHERE {_WHOLE_WORD_OMICRON}"
)

JSON_ROUND_TRIP = FLATTEN_POSTS

KV_ROUND_TRIP = f"""
    SELECT fetch_id, created_date, username, string_split(location, chr(10))[1] AS location,
           string_split(hashtags, chr(10))[1] AS hashtags, text
    FROM ({_FLAT_SEARCH})
"""

DEDUPE_REFETCHED_POSTS = """
    SELECT id, first.fetch_id AS fetch_id, timezone('UTC', first.fetched_at) AS fetched_at, first.query AS query,
           first."location" AS "location", n_fetches
    FROM (
        SELECT id,
               arg_min({'fetch_id': fetch_id, 'fetched_at': fetched_at, 'query': query, 'location': "user"."location"},
                       {'t': fetched_at, 'f': fetch_id}) AS first,
               CAST(count(*) AS BIGINT) AS n_fetches
        FROM search_results GROUP BY id)
"""

def _is_string(name: str) -> str:
    return f"coalesce(json_type(json_extract(obj, '$.{name}')) = 'VARCHAR', false)"


VALIDATE_FLAT_POSTS = f"""
    SELECT topic, "partition", "offset", reason IS NULL AS valid, reason FROM (
        SELECT topic, "partition", "offset",
               CASE WHEN NOT ({' AND '.join(_is_string(n) for n in ('Created_date', 'Username', 'User_location', 'Hashtags', 'Text'))})
                        THEN 'missing_field'
                    WHEN NOT (regexp_matches(json_extract_string(obj, '$.Created_date'), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}$')
                              AND try_strptime(json_extract_string(obj, '$.Created_date'), '%Y-%m-%d %H:%M') IS NOT NULL)
                        THEN 'bad_created_date'
                    WHEN NOT regexp_matches(json_extract_string(obj, '$.Hashtags'), '^\\[\\]$|^\\[''[^'']*''(, ''[^'']*'')*\\]$')
                        THEN 'bad_hashtags'
                    WHEN length(json_extract_string(obj, '$.Text')) > 100 THEN 'long_text'
                    WHEN len(list_filter(json_keys(obj), lambda k: k NOT IN ('Created_date', 'Username', 'User_location', 'Hashtags', 'Text'))) > 0
                        THEN 'extra_field'
               END AS reason
        FROM (SELECT *, CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS obj FROM ({_VALID_JSON}))
        WHERE obj IS NOT NULL)
"""

HOURLY_TAG_VELOCITY = f"""
    SELECT tag, strftime(make_timestamp(h * 3600000000), '%Y-%m-%d %H:00') AS hour, n,
           CAST(CASE WHEN lag(h) OVER w = h - 1 THEN lag(n) OVER w ELSE 0 END AS BIGINT) AS previous_n,
           CAST(n - CASE WHEN lag(h) OVER w = h - 1 THEN lag(n) OVER w ELSE 0 END AS BIGINT) AS change
    FROM (
        SELECT tag, CAST(floor(epoch_us(record_time) / 3600000000) AS BIGINT) AS h, CAST(count(*) AS BIGINT) AS n
        FROM ({_run_tokens(DECODED_JSON_POSTS, "record_time")}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY tag ORDER BY h)
"""

REFETCH_LOCATION_CHANGES = """
    SELECT id, n_fetches, n_locations, first_location, last_location FROM (
        SELECT id, CAST(count(*) AS BIGINT) AS n_fetches,
               CAST(count(DISTINCT coalesce("user"."location", chr(0))) AS BIGINT) AS n_locations,
               arg_min({'v': "user"."location"}, {'t': fetched_at, 'f': fetch_id}).v AS first_location,
               arg_max({'v': "user"."location"}, {'t': fetched_at, 'f': fetch_id}).v AS last_location
        FROM search_results GROUP BY id)
    WHERE n_locations > 1
"""

# Job name -> reference SQL.
TOPIC_LOSS_AUDIT = """
    WITH present AS (
        SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap
        FROM (SELECT topic, "partition", "offset", count(*) AS n_rows FROM topic_records GROUP BY ALL)
    )
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_records,
        CAST(coalesce(sum(gap), 0) AS BIGINT) AS n_missing, count(*) FILTER (gap > 0) AS n_gaps,
        CAST(sum(n_rows - 1) AS BIGINT) AS n_copies
    FROM present GROUP BY ALL
"""

RELATED_TAGS = """
    WITH single AS (
        SELECT DISTINCT id, tag
        FROM (SELECT id, lower(unnest(entities.hashtags).text) AS tag FROM search_results) WHERE tag <> ''
    ), posts AS (SELECT tag, count(*) AS n FROM single GROUP BY tag)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, any_value(pa.n) AS n_a, any_value(pb.n) AS n_b,
        count(*) / (any_value(pa.n) + any_value(pb.n) - count(*)) AS overlap
    FROM single a JOIN single b ON a.id = b.id AND a.tag < b.tag
    JOIN posts pa ON pa.tag = a.tag JOIN posts pb ON pb.tag = b.tag
    GROUP BY a.tag, b.tag
"""

BY_JOB = {
    "decode_json": DECODE_JSON,
    "project_tag_location": PROJECT_TAG_LOCATION,
    "filter_has_tags": FILTER_HAS_TAGS,
    "filter_tag_contains": FILTER_TAG_CONTAINS,
    "filter_has_location": FILTER_HAS_LOCATION,
    "tokenize_tag_runs": TOKENIZE_TAG_RUNS,
    "tag_counts": TAG_COUNTS,
    "rank_tags": RANK_TAGS,
    "top_tags": TOP_TAGS,
    "trending_tags": TRENDING_TAGS,
    "trending_tags_any_case": TRENDING_TAGS_ANY_CASE,
    "top_tags_per_location": TOP_TAGS_PER_LOCATION,
    "top_tags_per_minute": TOP_TAGS_PER_MINUTE,
    "stage_located_tags": STAGED_LOCATED_TAGS,
    "source_csv_dir": STAGED_LOCATED_TAGS,
    "sink_csv": STAGED_LOCATED_TAGS,
    "rank_staged_tags": TRENDING_TAGS,
    "windowed_trending_tags": WINDOWED_TRENDING_TAGS,
    "decoded_posts_feed": DECODED_POSTS_FEED,
    "ingest_topic_records": INGEST_TOPIC_RECORDS,
    "source_topic": SOURCE_TOPIC,
    "split_wire_formats": SPLIT_WIRE_FORMATS,
    "validate_flat_posts": VALIDATE_FLAT_POSTS,
    "stream_dedupe_posts": STREAM_DEDUPE_POSTS,
    "trending_tags_deduped": TRENDING_TAGS_DEDUPED,
    "decode_kv": DECODE_KV,
    "decode_kv_full": DECODE_KV_FULL,
    "filter_tag_contains_any": FILTER_TAG_CONTAINS_ANY,
    "tokenize_tag_squash": TOKENIZE_TAG_SQUASH,
    "running_tag_counts": RUNNING_TAG_COUNTS,
    "running_trending_tags": RUNNING_TRENDING_TAGS,
    "carry_forward_fields": CARRY_FORWARD_FIELDS,
    "running_trending_tags_filled": RUNNING_TRENDING_TAGS_FILLED,
    "flatten_posts": FLATTEN_POSTS,
    "extract_hashtags": EXTRACT_HASHTAGS,
    "render_tag_list": RENDER_TAG_LIST,
    "minute_label": MINUTE_LABEL,
    "truncate_text": TRUNCATE_TEXT,
    "stringify_field": STRINGIFY_FIELD,
    "search_keyword": SEARCH_KEYWORD,
    "search_hashtag": SEARCH_HASHTAG,
    "publish_posts_json": PUBLISH_POSTS_JSON,
    "publish_posts_kv": PUBLISH_POSTS_KV,
    "json_round_trip": JSON_ROUND_TRIP,
    "kv_round_trip": KV_ROUND_TRIP,
    "dedupe_refetched_posts": DEDUPE_REFETCHED_POSTS,
    "hourly_tag_velocity": HOURLY_TAG_VELOCITY,
    "refetch_location_changes": REFETCH_LOCATION_CHANGES,
    "topic_loss_audit": TOPIC_LOSS_AUDIT,
    "related_tags": RELATED_TAGS,
}
