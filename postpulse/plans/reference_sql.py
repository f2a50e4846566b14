"""Reference SQL (DuckDB) stating what the batch jobs return.

Each query reads the tables as views named after them (``feed_messages``,
``subject_rules``, ``lexicon_terms``, ``tracked_terms``, ``rated_posts``,
``export_lines``). The SQL is written independently of the Spark plans,
with DuckDB's own JSON functions and RE2 regular expressions, so agreement
between the two is a real check. RE2 has no look-behind, so sentence breaks
are first marked with the control character U+001F and then split on it.

The shared steps are common table expressions composed per query.
"""

from __future__ import annotations

# Records: one per topic position, payload decoded as UTF-8 text.
RECORDS = r"""
records AS (
  SELECT DISTINCT ON (topic, part_no, msg_offset)
         topic, part_no, msg_offset, log_ts, value, decode(value) AS v
  FROM feed_messages
),
objects AS (
  SELECT *, CASE WHEN is_json THEN json_type(v) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, coalesce(json_valid(v), false) AS is_json FROM records)
)"""

# Core posts: JSON integer id, string-or-number text, string created_at.
CORE = r"""
core_fields AS (
  SELECT part_no, msg_offset, log_ts, v, is_json, is_object,
    CASE WHEN is_object AND json_type(v, '$.created_at') = 'VARCHAR'
         THEN json_extract_string(v, '$.created_at') END AS created_at,
    CASE WHEN is_object AND json_type(v, '$.id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
    CASE WHEN is_object AND json_type(v, '$.text') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(v, '$.text') END AS text,
    CASE WHEN is_object THEN json_exists(v, '$.delete') OR json_exists(v, '$.limit') ELSE false END AS is_notice
  FROM objects
),
core AS (
  SELECT part_no, msg_offset, created_at, id, text FROM core_fields
  WHERE id IS NOT NULL AND text IS NOT NULL
)"""

# Engagement posts: string-or-number id_str and text, 32-bit counters.
ENGAGEMENT = r"""
engagement AS (
  SELECT part_no, msg_offset, log_ts, value, id_str, text,
    CASE WHEN json_type(v, '$.favorite_count') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(v, '$.favorite_count') AS INTEGER)
         WHEN json_type(v, '$.favorite_count') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(v, '$.favorite_count'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.favorite_count') AS INTEGER) END AS favorite_count,
    CASE WHEN json_type(v, '$.retweet_count') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(v, '$.retweet_count') AS INTEGER)
         WHEN json_type(v, '$.retweet_count') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(v, '$.retweet_count'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.retweet_count') AS INTEGER) END AS retweet_count
  FROM (
    SELECT *,
      CASE WHEN json_type(v, '$.id_str') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
           THEN json_extract_string(v, '$.id_str') END AS id_str,
      CASE WHEN json_type(v, '$.text') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
           THEN json_extract_string(v, '$.text') END AS text
    FROM objects WHERE is_object
  )
  WHERE id_str IS NOT NULL AND text IS NOT NULL
)"""

# Link-like runs, with Java's '.' (no LF, CR, U+0085, U+2028, U+2029) and '\S' spelled out.
_LINK = r"http[^\n\r\x{85}\x{2028}\x{2029}]*?[^ \t\n\x{0B}\f\r]+"

STREAM_POSTS = r"""
stream_posts AS (
  SELECT part_no, msg_offset, id, regexp_replace(text, '""" + _LINK + r"""', ' ', 'g') AS text FROM core
)"""

CSV_POSTS = r"""
first_posts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY log_ts, part_no, msg_offset) AS rn FROM engagement
  ) WHERE rn = 1
),
csv_posts AS (
  SELECT id_str, favorite_count, retweet_count,
    regexp_replace(
      regexp_replace(
        replace(regexp_replace(text, '""" + _LINK + r"""', '', 'g'), '#', ''),
        '[ \t\n\x{0B}\f\r]+', ' ', 'g'),
      '[,"\n]', ' ', 'g') AS text
  FROM first_posts
)"""

RULES = r"""
rules AS (
  SELECT DISTINCT ON (ruleset, priority) ruleset, priority, lower(trim(term)) AS term, label FROM subject_rules
),
fallbacks AS (SELECT ruleset, any_value(label) AS label FROM rules WHERE term IS NULL GROUP BY ruleset)"""


def tagged(source: str, key: str, name: str = "tagged", ruleset: str = "default") -> str:
    """CTE ``name``: rows of ``source`` with ``key_word`` under one ruleset."""
    return f"""
{name}_hits AS (
  SELECT s.{key} AS k, arg_min(r.label, r.priority) AS label
  FROM {source} s JOIN rules r
    ON r.ruleset = '{ruleset}' AND r.term IS NOT NULL AND contains(lower(s.text), r.term)
  GROUP BY ALL
),
{name} AS (
  SELECT s.*, coalesce(h.label, (SELECT label FROM fallbacks WHERE ruleset = '{ruleset}')) AS key_word
  FROM {source} s LEFT JOIN {name}_hits h ON h.k = s.{key}
)"""


LEXICON = r"""
lexicon AS (
  SELECT term, kind, first(weight ORDER BY added_at DESC, weight DESC) AS weight
  FROM (SELECT lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term, kind, weight, added_at
        FROM lexicon_terms WHERE weight IS NOT NULL)
  GROUP BY term, kind
)"""


def sentences(source: str, key: list[str], name: str = "sentences") -> str:
    """CTE ``name``: ``key..., pos, sentence`` for each non-empty sentence of ``source.text``."""
    k = ", ".join(key)
    return f"""
{name}_marked AS (
  SELECT {k}, string_split(
    regexp_replace(
      regexp_replace(text, '^[ \\t\\n\\x{{0B}}\\f\\r]+|[ \\t\\n\\x{{0B}}\\f\\r]+$', '', 'g'),
      '([.!?])[ \\t\\n\\x{{0B}}\\f\\r]+', '\\1' || chr(31), 'g'),
    chr(31)) AS pieces
  FROM {source}
),
{name} AS (
  SELECT {k}, CAST(pos - 1 AS INTEGER) AS pos, sentence FROM (
    SELECT {k}, unnest(pieces) AS sentence, generate_subscripts(pieces, 1) AS pos FROM {name}_marked
  ) WHERE sentence <> ''
)"""


def sentence_classes(source: str, key: list[str], name: str = "sentence_classes") -> str:
    """CTE ``name``: ``key..., class`` for each row of ``source.sentence`` (lexicon scorer)."""
    k = ", ".join(key)
    on = " AND ".join(f"t.{c} = s.{c}" for c in key)
    return f"""
{name}_tokens AS (
  SELECT {k}, unnest(toks) AS tok, generate_subscripts(toks, 1) AS ti
  FROM (SELECT {k}, regexp_extract_all(lower(sentence), '[\\p{{L}}'']+') AS toks FROM {source})
),
{name}_signed AS (
  SELECT t.{k.replace(', ', ', t.')},
    CASE WHEN n.term IS NOT NULL THEN -coalesce(w.weight, 0) ELSE coalesce(w.weight, 0) END AS signed
  FROM (SELECT *, lag(tok) OVER (PARTITION BY {k} ORDER BY ti) AS prev FROM {name}_tokens) t
  LEFT JOIN (SELECT term, weight FROM lexicon WHERE kind = 'word') w ON w.term = t.tok
  LEFT JOIN (SELECT term FROM lexicon WHERE kind = 'negator') n ON n.term = t.prev
),
{name}_sums AS (SELECT {k}, sum(signed) AS total FROM {name}_signed GROUP BY ALL),
{name} AS (
  SELECT s.*, CAST(2 + greatest(-2, least(2, coalesce(t.total, 0))) AS INTEGER) AS class
  FROM {source} s LEFT JOIN {name}_sums t ON {on}
)"""


def longest(source_sentences: str, key: list[str], name: str = "longest") -> str:
    """CTE ``name``: per key the longest sentence (UTF-16 units), earliest on a tie."""
    k = ", ".join(key)
    return f"""
{name} AS (
  SELECT {k}, sentence, length FROM (
    SELECT {k}, sentence,
      CAST(length(sentence) + length(regexp_replace(sentence, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)
        AS length,
      row_number() OVER (PARTITION BY {k} ORDER BY
        length(sentence) + length(regexp_replace(sentence, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) DESC, pos)
        AS rn
    FROM {source_sentences}
  ) WHERE rn = 1
)"""


def message_classes(posts: str, key: list[str], prefix: str = "m") -> list[str]:
    """CTEs ending in ``{prefix}_scored``: ``posts`` rows plus ``sentiment``."""
    on = " AND ".join(f"p.{c} = c.{c}" for c in key)
    return [
        sentences(posts, key, f"{prefix}_sentences"),
        longest(f"{prefix}_sentences", key, f"{prefix}_longest"),
        sentence_classes(f"{prefix}_longest", key, f"{prefix}_classes"),
        f"""
{prefix}_scored AS (
  SELECT p.*, coalesce(c.class, 0) AS sentiment FROM {posts} p LEFT JOIN {prefix}_classes c ON {on}
)""",
    ]


def _with(*ctes: str) -> str:
    parts = []
    for c in ctes:
        parts.extend(c if isinstance(c, list) else [c])
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


POST = ["part_no", "msg_offset"]
def _scored_posts_ctes() -> list[str]:
    return [RECORDS, CORE, STREAM_POSTS, RULES, LEXICON,
            _tag_by_position("stream_posts", "tagged"), *message_classes("tagged", POST)]


def _tag_by_position(source: str, name: str, ruleset: str = "default") -> str:
    return f"""
{name}_hits AS (
  SELECT s.part_no, s.msg_offset, arg_min(r.label, r.priority) AS label
  FROM {source} s JOIN rules r
    ON r.ruleset = '{ruleset}' AND r.term IS NOT NULL AND contains(lower(s.text), r.term)
  GROUP BY ALL
),
{name} AS (
  SELECT s.*, coalesce(h.label, (SELECT label FROM fallbacks WHERE ruleset = '{ruleset}')) AS key_word
  FROM {source} s LEFT JOIN {name}_hits h ON h.part_no = s.part_no AND h.msg_offset = s.msg_offset
)"""


def _csv_scored_ctes() -> list[str]:
    return [RECORDS, ENGAGEMENT, CSV_POSTS, RULES, LEXICON, tagged("csv_posts", "id_str", "csv_tagged"),
            *message_classes("csv_tagged", ["id_str"], "e")]


PARSE_CORE_TWEETS = _with(RECORDS, CORE) + "SELECT part_no, msg_offset, created_at, id, text FROM core"

PARSE_ENGAGEMENT_TWEETS = _with(RECORDS, ENGAGEMENT) + (
    "SELECT part_no, msg_offset, id_str, text, favorite_count, retweet_count FROM engagement")

MESSAGE_KIND_CENSUS = _with(RECORDS) + r"""
SELECT kind, count(*) AS records FROM (
  SELECT CASE
    WHEN value IS NULL THEN 'null'
    WHEN NOT coalesce(json_valid(v), false) THEN 'invalid'
    WHEN is_object AND json_exists(v, '$.delete') THEN 'delete'
    WHEN is_object AND json_exists(v, '$.limit') THEN 'limit'
    WHEN is_object AND (json_exists(v, '$.id') OR json_exists(v, '$.id_str')) THEN 'post'
    ELSE 'other' END AS kind
  FROM objects
) GROUP BY kind"""

QUARANTINE_BAD_MESSAGES = _with(RECORDS, CORE) + r"""
SELECT part_no, msg_offset, CAST(log_ts AS TIMESTAMP) AS log_ts, v AS value, CASE
    WHEN v IS NULL THEN 'null_value'
    WHEN NOT is_json THEN 'invalid_json'
    WHEN NOT is_object THEN 'not_object'
    WHEN is_notice THEN 'notice'
    WHEN id IS NULL THEN 'no_id'
    WHEN text IS NULL THEN 'no_text' END AS reason
FROM core_fields WHERE id IS NULL OR text IS NULL"""

DEDUP_BY_ID = _with(RECORDS, ENGAGEMENT, CSV_POSTS) + (
    "SELECT id_str, text, favorite_count, retweet_count, part_no, msg_offset FROM first_posts")

REDELIVERED_IDS = _with(RECORDS, ENGAGEMENT) + r"""
SELECT id_str, count(*) AS records, count(DISTINCT value) AS variants,
       CAST(min(log_ts) AS TIMESTAMP) AS first_ts, CAST(max(log_ts) AS TIMESTAMP) AS last_ts
FROM engagement GROUP BY id_str HAVING count(*) >= 2"""

TRACKED_TERM_FILTER = _with(RECORDS, CORE) + r"""
SELECT part_no, msg_offset, id FROM core
WHERE len(list_intersect(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'),
                         (SELECT list(DISTINCT lower(trim(term))) FROM tracked_terms))) > 0"""

CLEAN_STREAM_PROFILE = _with(RECORDS, CORE, STREAM_POSTS) + "SELECT part_no, msg_offset, id, text FROM stream_posts"

CLEAN_CSV_PROFILE = _with(RECORDS, ENGAGEMENT) + r"""
SELECT part_no, msg_offset, id_str,
  regexp_replace(
    regexp_replace(
      replace(regexp_replace(text, '""" + _LINK + r"""', '', 'g'), '#', ''),
      '[ \t\n\x{0B}\f\r]+', ' ', 'g'),
    '[,"\n]', ' ', 'g') AS text
FROM engagement"""

TAG_SUBJECT = _with(RECORDS, CORE, STREAM_POSTS, RULES, _tag_by_position("stream_posts", "tagged")) + (
    "SELECT part_no, msg_offset, id, key_word FROM tagged")

EFFECTIVE_LEXICON = _with(LEXICON) + "SELECT term, kind, CAST(weight AS INTEGER) AS weight FROM lexicon"

SENTENCE_SPLIT = _with(RECORDS, CORE, STREAM_POSTS, sentences("stream_posts", ["part_no", "msg_offset", "id"])) + (
    "SELECT part_no, msg_offset, id, pos, sentence FROM sentences")

SENTENCE_SCORES = _with(RECORDS, CORE, STREAM_POSTS, LEXICON,
                        sentences("stream_posts", ["part_no", "msg_offset", "id"]),
                        sentence_classes("sentences", ["part_no", "msg_offset", "pos"])) + (
    "SELECT part_no, msg_offset, id, pos, sentence, class AS sentiment FROM sentence_classes")

LONGEST_SENTENCE = _with(RECORDS, CORE, STREAM_POSTS, sentences("stream_posts", POST), longest("sentences", POST)) + r"""
SELECT p.part_no, p.msg_offset, p.id, l.sentence, coalesce(l.length, 0) AS length
FROM stream_posts p LEFT JOIN longest l ON l.part_no = p.part_no AND l.msg_offset = p.msg_offset"""

MESSAGE_SENTIMENT = _with(RECORDS, CORE, STREAM_POSTS, LEXICON, *message_classes("stream_posts", POST)) + (
    "SELECT part_no, msg_offset, id, sentiment FROM m_scored")

SCORED_RECORDS = _with(*_scored_posts_ctes()) + "SELECT part_no, msg_offset, id, key_word, sentiment FROM m_scored"

SENTIMENT_COUNTS = _with(*_scored_posts_ctes()) + r"""
SELECT key_word, sentiment, count(*) AS count FROM m_scored GROUP BY ALL"""

COUNT_UPDATE_ENCODING = _with(*_scored_posts_ctes()) + r"""
SELECT key_word, sentiment, key_word || ',' || sentiment || ',' || n AS value
FROM (SELECT key_word, sentiment, count(*) AS n FROM m_scored GROUP BY ALL)"""

_LABELS = r"""
labels AS (
  SELECT label AS key_word, min(CASE WHEN term IS NULL THEN 1000000000 ELSE priority END) AS o
  FROM rules WHERE ruleset = 'default' GROUP BY label
)"""

POLARITY_FROM_COUNTS = _with(*_scored_posts_ctes(), _LABELS) + r"""
SELECT l.key_word, count(s.key_word) AS total,
  count(*) FILTER (WHERE s.sentiment IN (0, 1)) AS negative,
  count(*) FILTER (WHERE s.sentiment IN (3, 4)) AS positive,
  format('There are {} tweets about {}, {} are negative, {} are positive',
         count(s.key_word), l.key_word, count(*) FILTER (WHERE s.sentiment IN (0, 1)),
         count(*) FILTER (WHERE s.sentiment IN (3, 4))) AS line
FROM labels l LEFT JOIN m_scored s ON s.key_word = l.key_word GROUP BY l.key_word"""

EMPTY_AFTER_CLEANING = _with(RECORDS, CORE, STREAM_POSTS, RULES, _tag_by_position("stream_posts", "tagged"),
                             sentences("tagged", POST)) + r"""
SELECT key_word, count(*) AS posts,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM sentences s WHERE s.part_no = t.part_no AND s.msg_offset = t.msg_offset)) AS empty_posts
FROM tagged t GROUP BY key_word"""

_EXPORT_ROWS = r"""
export_rows AS (
  SELECT key_word, text AS tweet, favorite_count AS likes, retweet_count AS RTs, sentiment FROM e_scored
)"""

SCORED_EXPORT_BACKFILL = _with(*_csv_scored_ctes(), _EXPORT_ROWS) + "SELECT * FROM export_rows"

ENGAGEMENT_BY_SENTIMENT = _with(*_csv_scored_ctes(), _EXPORT_ROWS) + r"""
SELECT key_word, sentiment, count(*) AS posts,
  CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(RTs), 0) AS BIGINT) AS rts,
  count(*) FILTER (WHERE likes IS NULL OR RTs IS NULL) AS without_counts
FROM export_rows GROUP BY ALL"""

FEED_POLARITY_REPORT = _with(*_csv_scored_ctes(), _EXPORT_ROWS, _LABELS) + r"""
SELECT l.key_word, count(s.key_word) AS total,
  count(*) FILTER (WHERE s.sentiment IN (0, 1)) AS negative,
  count(*) FILTER (WHERE s.sentiment IN (3, 4)) AS positive,
  format('There are {} tweets about {}, {} are negative, {} are positive',
         count(s.key_word), l.key_word, count(*) FILTER (WHERE s.sentiment IN (0, 1)),
         count(*) FILTER (WHERE s.sentiment IN (3, 4))) AS line
FROM labels l LEFT JOIN export_rows s ON s.key_word = l.key_word GROUP BY l.key_word"""

_EXPORT_DATA = r"""
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM export_lines),
data AS (
  SELECT file_name, line_no, string_split(line, ',')[1] AS raw_key,
         TRY_CAST(string_split(line, ',')[5] AS INTEGER) AS sentiment
  FROM lines WHERE line_no > 1
)"""

SCORED_CSV_SCAN = _with(_EXPORT_DATA) + r"""
SELECT file_name, line_no, raw_key,
  CASE WHEN lower(raw_key) = 'quorvel' THEN 'Quorvel' ELSE 'Tessaly' END AS key_word, sentiment
FROM data"""

SENTIMENT_HISTOGRAM = _with(_EXPORT_DATA) + r"""
SELECT k.key_word, count(d.line_no) AS total,
  count(*) FILTER (WHERE d.sentiment = 0) AS s0, count(*) FILTER (WHERE d.sentiment = 1) AS s1,
  count(*) FILTER (WHERE d.sentiment = 2) AS s2, count(*) FILTER (WHERE d.sentiment = 3) AS s3,
  count(*) FILTER (WHERE d.sentiment = 4) AS s4
FROM (VALUES ('Quorvel'), ('Tessaly')) k(key_word)
LEFT JOIN data d ON (CASE WHEN lower(d.raw_key) = 'quorvel' THEN 'Quorvel' ELSE 'Tessaly' END) = k.key_word
GROUP BY k.key_word"""

POLARITY_REPORT = _with(_EXPORT_DATA) + r"""
SELECT k.key_word, count(d.line_no) AS total,
  count(*) FILTER (WHERE d.sentiment IN (0, 1)) AS negative,
  count(*) FILTER (WHERE d.sentiment IN (3, 4)) AS positive,
  format('There are {} tweets about {}, {} are negative, {} are positive', count(d.line_no), k.key_word,
         count(*) FILTER (WHERE d.sentiment IN (0, 1)), count(*) FILTER (WHERE d.sentiment IN (3, 4))) AS line
FROM (VALUES ('Quorvel'), ('Tessaly')) k(key_word)
LEFT JOIN data d ON (CASE WHEN lower(d.raw_key) = 'quorvel' THEN 'Quorvel' ELSE 'Tessaly' END) = k.key_word
GROUP BY k.key_word"""

LEXICON_CONFUSION = _with(LEXICON, r"""
rated AS (
  SELECT rating_id AS part_no, 0 AS msg_offset, rating,
         regexp_replace(post_text, '""" + _LINK + r"""', ' ', 'g') AS text
  FROM (SELECT DISTINCT ON (rating_id) * FROM rated_posts) WHERE rating BETWEEN 0 AND 4
)""", *message_classes("rated", POST)) + r"""
SELECT rating, sentiment AS predicted, count(*) AS ratings FROM m_scored GROUP BY ALL"""


PAYLOAD_DECODE = "SELECT topic, part_no, msg_offset, decode(value) AS value FROM feed_messages"

DEDUP_BY_POSITION = r"""
SELECT DISTINCT ON (topic, part_no, msg_offset) topic, part_no, msg_offset, CAST(log_ts AS TIMESTAMP) AS log_ts, value
FROM feed_messages"""

_ALL_RULESETS = r"""
ruleset_hits AS (
  SELECT s.part_no, s.msg_offset, r.ruleset, arg_min(r.label, r.priority) AS label
  FROM stream_posts s JOIN rules r ON r.term IS NOT NULL AND contains(lower(s.text), r.term)
  GROUP BY ALL
),
ruleset_tags AS (
  SELECT s.part_no, s.msg_offset, f.ruleset, coalesce(h.label, f.label) AS key_word
  FROM stream_posts s CROSS JOIN (SELECT DISTINCT ruleset FROM rules) rs
  LEFT JOIN fallbacks f ON f.ruleset = rs.ruleset
  LEFT JOIN ruleset_hits h ON h.part_no = s.part_no AND h.msg_offset = s.msg_offset AND h.ruleset = rs.ruleset
)"""

RULESET_SUBJECT_TAGGING = _with(RECORDS, CORE, STREAM_POSTS, RULES, _ALL_RULESETS) + (
    "SELECT part_no, msg_offset, ruleset, key_word FROM ruleset_tags")

RULESET_SENTIMENT_COUNTS = _with(RECORDS, CORE, STREAM_POSTS, RULES, LEXICON, _ALL_RULESETS,
                                 *message_classes("stream_posts", POST)) + r"""
SELECT t.ruleset, t.key_word, m.sentiment, count(*) AS count
FROM ruleset_tags t JOIN m_scored m ON m.part_no = t.part_no AND m.msg_offset = t.msg_offset
GROUP BY ALL"""

SENTENCE_CLASS_COUNTS = _with(RECORDS, CORE, STREAM_POSTS, RULES, LEXICON, _tag_by_position("stream_posts", "tagged"),
                              sentences("tagged", ["part_no", "msg_offset", "key_word"]),
                              sentence_classes("sentences", ["part_no", "msg_offset", "pos"])) + r"""
SELECT key_word, class AS sentiment, count(*) AS sentences FROM sentence_classes GROUP BY ALL"""

_BOTH_PROFILES = r"""
both_posts AS (
  SELECT c.part_no, c.msg_offset, e.id_str, c.text FROM core c
  JOIN engagement e ON e.part_no = c.part_no AND e.msg_offset = c.msg_offset
),
stream_side AS (
  SELECT part_no, msg_offset, id_str, regexp_replace(text, '""" + _LINK + r"""', ' ', 'g') AS text FROM both_posts
),
csv_side AS (
  SELECT part_no, msg_offset, id_str,
    regexp_replace(
      regexp_replace(
        replace(regexp_replace(text, '""" + _LINK + r"""', '', 'g'), '#', ''),
        '[ \t\n\x{0B}\f\r]+', ' ', 'g'),
      '[,"\n]', ' ', 'g') AS text
  FROM both_posts
)"""

PROFILE_DISAGREEMENTS = _with(RECORDS, CORE, ENGAGEMENT, RULES, LEXICON, _BOTH_PROFILES,
                              _tag_by_position("stream_side", "s_tagged"), _tag_by_position("csv_side", "c_tagged"),
                              *message_classes("s_tagged", POST, "s"), *message_classes("c_tagged", POST, "c")) + r"""
SELECT s.part_no, s.msg_offset, s.id_str, s.key_word AS stream_key_word, c.key_word AS csv_key_word,
       s.sentiment AS stream_sentiment, c.sentiment AS csv_sentiment
FROM s_scored s JOIN c_scored c ON c.part_no = s.part_no AND c.msg_offset = s.msg_offset
WHERE s.key_word <> c.key_word OR s.sentiment <> c.sentiment"""

_FIRST_CORE = r"""
first_core AS (
  SELECT part_no, msg_offset, id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_ts, part_no, msg_offset) AS rn
    FROM core_fields WHERE id IS NOT NULL AND text IS NOT NULL
  ) WHERE rn = 1
),
first_stream_posts AS (
  SELECT part_no, msg_offset, id, regexp_replace(text, '""" + _LINK + r"""', ' ', 'g') AS text FROM first_core
)"""

STREAM_COUNTS_WITH_DEDUP = _with(RECORDS, CORE, _FIRST_CORE, RULES, LEXICON,
                                 _tag_by_position("first_stream_posts", "tagged"),
                                 *message_classes("tagged", POST)) + r"""
SELECT key_word, sentiment, count(*) AS count FROM m_scored GROUP BY ALL"""

LIVE_COUNTS_TO_TOPIC = _with(*_scored_posts_ctes()) + r"""
SELECT key_word, sentiment, n AS count, key_word || ',' || sentiment || ',' || n AS value
FROM (SELECT key_word, sentiment, count(*) AS n FROM m_scored GROUP BY ALL)"""

FILTERED_INGEST = _with(RECORDS) + r"""
SELECT part_no, msg_offset, value FROM (
  SELECT part_no, msg_offset, value,
    CASE WHEN coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT'
              AND json_type(v, '$.text') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(v, '$.text') END AS text
  FROM records
) WHERE text IS NOT NULL
  AND len(list_intersect(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'),
                         (SELECT list(DISTINCT lower(trim(term))) FROM tracked_terms))) > 0"""

TOPIC_REPLAY = _with(RECORDS) + "SELECT part_no, msg_offset, value FROM records"

EXPORT_VALIDATION = r"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM export_lines),
checked AS (
  SELECT *, CASE
      WHEN line_no = 1 THEN CASE WHEN line <> 'key_word,tweet,likes,RTs,sentiment' THEN 'bad_header' END
      WHEN len(string_split(rtrim(line, ','), ',')) < 5 THEN 'short_line'
      WHEN NOT coalesce(regexp_full_match(string_split(line, ',')[5], '[0-9]+')
                        AND TRY_CAST(string_split(line, ',')[5] AS BIGINT) BETWEEN 0 AND 4, false)
        THEN 'bad_class' END AS problem
  FROM lines
)
SELECT file_name, line_no, line, problem FROM checked WHERE problem IS NOT NULL"""


HOURLY_SENTIMENT_COUNTS = _with(RECORDS, CORE, r"""
stream_posts AS (
  SELECT part_no, msg_offset, id, regexp_replace(text, '""" + _LINK + r"""', ' ', 'g') AS text,
    date_trunc('hour', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS hour
  FROM core
)""", RULES, LEXICON, _tag_by_position("stream_posts", "tagged"), *message_classes("tagged", POST)) + r"""
SELECT CAST(hour AS TIMESTAMP) AS hour, key_word, sentiment, count(*) AS count FROM m_scored GROUP BY ALL"""


TOP_SENDERS_BY_SUBJECT = _with(RECORDS, CORE, r"""
senders AS (
  SELECT c.part_no, c.msg_offset, regexp_replace(c.text, '""" + _LINK + r"""', ' ', 'g') AS text,
    CASE WHEN json_type(r.v, '$.user.id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(r.v, '$.user.id') AS BIGINT) END AS user_id
  FROM core c JOIN records r ON r.part_no = c.part_no AND r.msg_offset = c.msg_offset
)""", RULES, _tag_by_position("senders", "tagged")) + r"""
, counts AS (SELECT key_word, user_id, count(*) AS posts FROM tagged GROUP BY ALL),
totals AS (SELECT key_word, sum(posts) AS total FROM counts GROUP BY key_word),
ranked AS (
  SELECT key_word, user_id, posts,
         row_number() OVER (PARTITION BY key_word ORDER BY posts DESC, user_id) AS rank
  FROM counts WHERE user_id IS NOT NULL
)
SELECT r.key_word, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.posts, r.posts / t.total AS share
FROM ranked r JOIN totals t ON t.key_word = r.key_word WHERE r.rank <= 10"""


# The first record of each post id with its account and day of writing.
_OPINIONS = [RECORDS, CORE, r"""
opinions AS (
  SELECT part_no, msg_offset, account, regexp_replace(text, '""" + _LINK + r"""', ' ', 'g') AS text,
    CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) AS day
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_ts, part_no, msg_offset) AS rn,
      CASE WHEN json_type(v, '$.user.id') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(v, '$.user.id') AS BIGINT) END AS account
    FROM core_fields WHERE id IS NOT NULL AND text IS NOT NULL
  ) WHERE rn = 1
)""", RULES, LEXICON, _tag_by_position("opinions", "tagged"), *message_classes("tagged", POST), r"""
subjects AS (SELECT DISTINCT label AS key_word FROM rules WHERE ruleset = 'default')"""]

NEGATIVE_SURGE_WATCH = _with(*_OPINIONS, r"""
calendar AS (
  SELECT key_word, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT CAST(min(day) AS TIMESTAMP) AS first, CAST(max(day) AS TIMESTAMP) AS last FROM m_scored), subjects
  WHERE first IS NOT NULL
),
daily AS (
  SELECT c.key_word, c.day, count(m.part_no) AS negative
  FROM calendar c LEFT JOIN m_scored m ON m.key_word = c.key_word AND m.day = c.day AND m.sentiment < 2 GROUP BY ALL
),
means AS (
  SELECT d.key_word, d.day, d.negative, CASE WHEN count(b.day) = 7 THEN sum(b.negative) / 7 END AS baseline
  FROM daily d LEFT JOIN daily b ON b.key_word = d.key_word AND b.day < d.day AND b.day >= d.day - 7 GROUP BY ALL
)""") + "SELECT *, coalesce(negative > 2 * baseline, false) AS surge FROM means"

ACCOUNT_POLARITY_REPORT = _with(*_OPINIONS, r"""
votes AS (
  SELECT key_word, account, sign(count(*) FILTER (sentiment > 2) - count(*) FILTER (sentiment < 2)) AS side
  FROM m_scored WHERE account IS NOT NULL GROUP BY ALL
)""") + r"""
SELECT s.key_word, count(account) AS accounts, count(*) FILTER (side < 0) AS negative, count(*) FILTER (side > 0) AS positive
FROM subjects s LEFT JOIN votes v ON v.key_word = s.key_word GROUP BY ALL"""

SUBJECT_ISSUE_WORDS = _with(*_OPINIONS, r"""
words AS (
  SELECT DISTINCT key_word, account, sentiment < 2 AS is_negative,
         unnest(regexp_extract_all(lower(text), '[\p{L}\']+')) AS word
  FROM m_scored WHERE account IS NOT NULL AND sentiment <> 2
),
sides AS (
  SELECT key_word, count(DISTINCT account) FILTER (sentiment < 2) AS n, count(DISTINCT account) FILTER (sentiment > 2) AS p
  FROM m_scored WHERE account IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT key_word, word, count(*) FILTER (is_negative) AS negative, count(*) FILTER (NOT is_negative) AS positive
  FROM words WHERE word NOT IN (SELECT term FROM lexicon) GROUP BY ALL
),
leads AS (SELECT *, negative * greatest(p, 1) - positive * greatest(n, 1) AS lead FROM counts JOIN sides USING (key_word)),
ranked AS (
  SELECT *, CASE WHEN lead > 0 THEN 'negative' ELSE 'positive' END AS side,
    row_number() OVER (PARTITION BY key_word, lead > 0 ORDER BY abs(lead) DESC, word) AS rank
  FROM leads WHERE lead <> 0
)""".replace(r"\'", "''")) + "SELECT key_word, side, CAST(rank AS INTEGER) AS rank, word, negative, positive FROM ranked WHERE rank <= 20"

ACCOUNT_OPINION_SHIFTS = _with(*_OPINIONS, r"""
monthly AS (
  SELECT key_word, account, CAST(date_trunc('month', day) AS DATE) AS month,
    CASE sign(count(*) FILTER (sentiment > 2) - count(*) FILTER (sentiment < 2)) WHEN -1 THEN 'negative' WHEN 1 THEN 'positive' ELSE 'even' END AS leaning
  FROM m_scored WHERE account IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT CAST(unnest(generate_series(first + INTERVAL 1 MONTH, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT CAST(min(month) AS TIMESTAMP) AS first, CAST(max(month) AS TIMESTAMP) AS last FROM monthly)
),
people AS (SELECT DISTINCT key_word, account FROM monthly),
shifts AS (
  SELECT p.key_word, m.month, coalesce(b.leaning, 'silent') AS before, coalesce(a.leaning, 'silent') AS after
  FROM people p CROSS JOIN months m
  LEFT JOIN monthly a ON a.key_word = p.key_word AND a.account = p.account AND a.month = m.month
  LEFT JOIN monthly b ON b.key_word = p.key_word AND b.account = p.account AND b.month = m.month - INTERVAL 1 MONTH
)""") + "SELECT key_word, month, before, after, count(*) AS accounts FROM shifts WHERE before <> 'silent' OR after <> 'silent' GROUP BY ALL"

NAMED_SUBJECT_SENTIMENT = _with(RECORDS, CORE, STREAM_POSTS, LEXICON, RULES, sentences("stream_posts", POST),
                                sentence_classes("sentences", [*POST, "pos"])) + r"""
SELECT key_word, sentiment, count(*) AS sentences, count(DISTINCT (part_no, msg_offset)) AS posts
FROM (
  SELECT DISTINCT s.part_no, s.msg_offset, s.pos, s.class AS sentiment, r.label AS key_word
  FROM sentence_classes s JOIN rules r ON r.ruleset = 'regional' AND r.term IS NOT NULL AND contains(lower(s.sentence), r.term)
) GROUP BY ALL"""

_RATED = r"""
rated AS (
  SELECT rating_id AS part_no, 0 AS msg_offset, rating, post_text,
         regexp_replace(post_text, '""" + _LINK + r"""', ' ', 'g') AS text
  FROM (SELECT DISTINCT ON (rating_id) * FROM rated_posts) WHERE rating BETWEEN 0 AND 4
)"""

LEXICON_GAPS = _with(LEXICON, _RATED, *message_classes("rated", POST), r"""
words AS (
  SELECT DISTINCT m.part_no, m.post_text, m.rating - m.sentiment AS gap, unnest(regexp_extract_all(lower(l.sentence), '[\p{L}'']+')) AS word
  FROM m_scored m JOIN m_longest l ON l.part_no = m.part_no
)""") + r"""
SELECT word, CAST(any_value(x.weight) AS INTEGER) AS weight, count(DISTINCT post_text) AS texts, count(*) AS ratings, avg(gap) AS mean_gap
FROM words LEFT JOIN lexicon x ON x.term = word AND x.kind = 'word' GROUP BY word"""

HUMAN_CORRECTED_COUNTS = _with(RECORDS, CORE, _FIRST_CORE, RULES, LEXICON, _RATED,
                               _tag_by_position("first_stream_posts", "tagged"), *message_classes("tagged", POST),
                               _tag_by_position("rated", "rated_tagged"), *message_classes("rated_tagged", POST, "r"), r"""
counts AS (SELECT key_word, sentiment AS predicted, count(*) AS posts FROM m_scored GROUP BY ALL),
classes AS (
  SELECT label AS key_word, c.sentiment FROM (SELECT DISTINCT label FROM rules WHERE ruleset = 'default')
  CROSS JOIN (SELECT CAST(unnest(range(5)) AS INTEGER) AS sentiment) c
)""") + r"""
SELECT k.key_word, k.sentiment, coalesce(sum(posts) FILTER (c.predicted = k.sentiment), 0)::BIGINT AS counted,
  coalesce(sum(posts * CASE
    WHEN EXISTS (SELECT 1 FROM r_scored r WHERE r.key_word = c.key_word AND r.sentiment = c.predicted)
    THEN (SELECT avg(CAST(r.rating = k.sentiment AS INTEGER)) FROM r_scored r WHERE r.key_word = c.key_word AND r.sentiment = c.predicted)
    ELSE CAST(c.predicted = k.sentiment AS INTEGER) END), 0)::DOUBLE AS corrected
FROM classes k LEFT JOIN counts c ON c.key_word = k.key_word GROUP BY ALL"""

_PREPARED_TEXTS = r"""
prepared AS (
  SELECT lower(regexp_replace(c.text, '^[ \t\n\x{0B}\f\r]+|[ \t\n\x{0B}\f\r]+$', '', 'g')) AS text, f.log_ts,
    CASE WHEN json_type(decode(f.value), '$.user.id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(decode(f.value), '$.user.id') AS BIGINT) END AS account
  FROM csv_posts c JOIN first_posts f ON f.id_str = c.id_str
)"""

REPEATED_TEXTS = _with(RECORDS, ENGAGEMENT, CSV_POSTS, _PREPARED_TEXTS) + r"""
SELECT text, count(*) AS posts, count(DISTINCT account) AS accounts, min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM prepared WHERE text <> '' GROUP BY text HAVING count(*) > 1"""

COORDINATED_ACCOUNTS = _with(RECORDS, ENGAGEMENT, CSV_POSTS, _PREPARED_TEXTS, r"""
posted AS (SELECT DISTINCT account, text FROM prepared WHERE account IS NOT NULL AND text <> '' AND NOT starts_with(text, 'rt @')),
links AS MATERIALIZED (
  SELECT x.account AS a, y.account AS b FROM posted x JOIN posted y ON y.text = x.text AND y.account <> x.account
  GROUP BY ALL HAVING count(*) >= 2
)""").replace("WITH ", "WITH RECURSIVE ", 1).rstrip() + r""",
reached AS (
  SELECT DISTINCT a AS account, a AS other FROM links
  UNION
  SELECT r.account, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT account, min(other) AS group_id, count(*) AS accounts FROM reached GROUP BY account"""


# The newest record of each post that no notice deletes.
_NEWEST_POSTS = CSV_POSTS.replace("ORDER BY log_ts, part_no, msg_offset", "ORDER BY log_ts DESC, part_no DESC, msg_offset DESC")

CURRENT_SCORED_POSTS = _with(RECORDS, ENGAGEMENT, _NEWEST_POSTS, RULES, LEXICON, tagged("csv_posts", "id_str", "csv_tagged"),
                             *message_classes("csv_tagged", ["id_str"], "e"), r"""
deleted AS (
  SELECT json_extract_string(v, '$.delete.status.id_str') AS id_str FROM objects
  WHERE is_object AND json_type(v, '$.delete.status.id_str') = 'VARCHAR'
)""") + r"""
SELECT e.id_str, key_word, e.text AS tweet, e.favorite_count AS likes, e.retweet_count AS RTs, sentiment, f.log_ts AS updated_at
FROM e_scored e JOIN first_posts f ON f.id_str = e.id_str WHERE e.id_str NOT IN (SELECT id_str FROM deleted)"""


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for the batch jobs whose result is fixed."""
    return {
        "parse_core_tweets": PARSE_CORE_TWEETS,
        "parse_engagement_tweets": PARSE_ENGAGEMENT_TWEETS,
        "message_kind_census": MESSAGE_KIND_CENSUS,
        "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
        "dedup_by_id": DEDUP_BY_ID,
        "redelivered_ids": REDELIVERED_IDS,
        "tracked_term_filter": TRACKED_TERM_FILTER,
        "clean_stream_profile": CLEAN_STREAM_PROFILE,
        "clean_csv_profile": CLEAN_CSV_PROFILE,
        "tag_subject": TAG_SUBJECT,
        "effective_lexicon": EFFECTIVE_LEXICON,
        "sentence_split": SENTENCE_SPLIT,
        "sentence_scores": SENTENCE_SCORES,
        "longest_sentence": LONGEST_SENTENCE,
        "message_sentiment": MESSAGE_SENTIMENT,
        "scored_records": SCORED_RECORDS,
        "sentiment_counts": SENTIMENT_COUNTS,
        "count_update_encoding": COUNT_UPDATE_ENCODING,
        "polarity_from_counts": POLARITY_FROM_COUNTS,
        "empty_after_cleaning": EMPTY_AFTER_CLEANING,
        "scored_export_backfill": SCORED_EXPORT_BACKFILL,
        "engagement_by_sentiment": ENGAGEMENT_BY_SENTIMENT,
        "feed_polarity_report": FEED_POLARITY_REPORT,
        "scored_csv_scan": SCORED_CSV_SCAN,
        "sentiment_histogram": SENTIMENT_HISTOGRAM,
        "polarity_report": POLARITY_REPORT,
        "lexicon_confusion": LEXICON_CONFUSION,
        "payload_decode": PAYLOAD_DECODE,
        "dedup_by_position": DEDUP_BY_POSITION,
        "ruleset_subject_tagging": RULESET_SUBJECT_TAGGING,
        "ruleset_sentiment_counts": RULESET_SENTIMENT_COUNTS,
        "sentence_class_counts": SENTENCE_CLASS_COUNTS,
        "profile_disagreements": PROFILE_DISAGREEMENTS,
        "export_validation": EXPORT_VALIDATION,
        "hourly_sentiment_counts": HOURLY_SENTIMENT_COUNTS,
        "top_senders_by_subject": TOP_SENDERS_BY_SUBJECT,
        "negative_surge_watch": NEGATIVE_SURGE_WATCH,
        "account_polarity_report": ACCOUNT_POLARITY_REPORT,
        "account_opinion_shifts": ACCOUNT_OPINION_SHIFTS,
        "subject_issue_words": SUBJECT_ISSUE_WORDS,
        "named_subject_sentiment": NAMED_SUBJECT_SENTIMENT,
        "repeated_texts": REPEATED_TEXTS,
        "coordinated_accounts": COORDINATED_ACCOUNTS,
        "lexicon_gaps": LEXICON_GAPS,
        "human_corrected_counts": HUMAN_CORRECTED_COUNTS,
        # Streaming jobs whose final result equals a batch job's.
        "live_sentiment_counts": SENTIMENT_COUNTS,
        "stream_parse_core": PARSE_CORE_TWEETS,
        "stream_scored_records": SCORED_RECORDS,
        "stream_dedup_by_id": DEDUP_BY_ID,
        "deduplicated_scored_export": SCORED_EXPORT_BACKFILL,
        "stream_polarity_report": FEED_POLARITY_REPORT,
        "latest_counts_from_updates": SENTIMENT_COUNTS,
        "stream_counts_with_dedup": STREAM_COUNTS_WITH_DEDUP,
        "live_counts_to_topic": LIVE_COUNTS_TO_TOPIC,
        "filtered_ingest": FILTERED_INGEST,
        "topic_replay": TOPIC_REPLAY,
        "current_scored_posts": CURRENT_SCORED_POSTS,
    }
