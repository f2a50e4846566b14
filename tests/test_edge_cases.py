"""Edge cases of parsing, cleaning, tagging, scoring and the export report."""

import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import clean_csv, clean_stream
from postpulse.operators import exports as E
from postpulse.operators import messages as M
from postpulse.operators import reports as R
from postpulse.operators.lexicon import LexiconScorer
from postpulse.operators.scoring import with_longest_sentence, with_message_sentiment
from postpulse.operators.subjects import load_rulesets
from postpulse.plans.trends import landed_offset_ranges, subject_sentiment_trend
from postpulse.sources.tables import read_feed, read_feed_stream
from tests.helpers import T0, feed_rows, post, write_feed

# A small lexicon made up for the tests.
TEST_WORDS = [("excellent", 2), ("wonderful", 2), ("good", 1), ("great", 1),
              ("bad", -1), ("poor", -1), ("terrible", -2), ("awful", -2)]
TEST_NEGATORS = ["not", "no", "never"]


def lexicon_df(spark):
    rows = [(w, wt, "word", "en", T0) for w, wt in TEST_WORDS] + [(n, 0, "negator", "en", T0) for n in TEST_NEGATORS]
    return spark.createDataFrame(rows, "term string, weight int, kind string, lang string, added_at timestamp")


def rules_df(spark):
    rows = [("default", 1, "quorvel", "Quorvel"), ("default", 2, None, "Tessaly"),
            ("regional", 1, "Quorvel", "Quorvel"), ("regional", 2, "tessaly", "Tessaly"),
            ("regional", 3, "marenko", "Marenko"), ("regional", 4, None, "Other")]
    return spark.createDataFrame(rows, "ruleset string, priority int, term string, label string")


CLEANING = [
    # input, stream profile, csv profile, tag (stream), tag (csv)
    ("see https://t.co/a1 now", "see   now", "see now", "Tessaly", "Tessaly"),
    ("http is fun", "  fun", " fun", "Tessaly", "Tessaly"),
    ("ends with http", "ends with http", "ends with http", "Tessaly", "Tessaly"),
    ("http\nnext", "http\nnext", "http next", "Tessaly", "Tessaly"),
    ("the httpd log", "the   log", "the log", "Tessaly", "Tessaly"),
    ("HTTP://X.CO ok", "HTTP://X.CO ok", "HTTP://X.CO ok", "Tessaly", "Tessaly"),
    ('#Tessaly, "wins"\n\nbig', '#Tessaly, "wins"\n\nbig', "Tessaly   wins  big", "Tessaly", "Tessaly"),
    ("go http://x.co/quorvel", "go  ", "go ", "Tessaly", "Tessaly"),
    ("quor#vel", "quor#vel", "quorvel", "Tessaly", "Quorvel"),
    ("Quorvel and Tessaly", "Quorvel and Tessaly", "Quorvel and Tessaly", "Quorvel", "Quorvel"),
    ("Quorvelville", "Quorvelville", "Quorvelville", "Quorvel", "Quorvel"),
    ("Ｑｕｏｒｖｅｌ téssaly", "Ｑｕｏｒｖｅｌ téssaly",
     "Ｑｕｏｒｖｅｌ téssaly", "Tessaly", "Tessaly"),
    ("a\r\nb\tc", "a\r\nb\tc", "a b c", "Tessaly", "Tessaly"),
]


def test_cleaning_profiles_and_tags(spark):
    rules = load_rulesets(rules_df(spark))["default"]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANING)], "i int, text string")
    out = df.select("i", clean_stream(F.col("text")).alias("s"), clean_csv(F.col("text")).alias("c"))
    out = out.select("*", rules.label(F.col("s")).alias("ts"), rules.label(F.col("c")).alias("tc"))
    got = {r["i"]: (r["s"], r["c"], r["ts"], r["tc"]) for r in out.collect()}
    for i, (_, s, c, ts, tc) in enumerate(CLEANING):
        assert got[i] == (s, c, ts, tc), CLEANING[i][0]


def test_regional_ruleset_order(spark):
    sets = load_rulesets(rules_df(spark))
    df = spark.createDataFrame([("tessaly and QUORVEL",), ("marenko",), ("nobody",)], "text string")
    got = [r[0] for r in df.select(sets["regional"].label(F.col("text"))).collect()]
    assert got == ["Quorvel", "Marenko", "Other"]


PAYLOADS = [
    ('{"id":1,"text":"a","created_at":"x","u":{"k":1}}', (1, "a"), None),
    ('{"id":6,"text":7}', (6, "7"), None),
    ('{"limit":{"track":5}}', None, "notice"),
    ('{"delete":{"status":{"id":9}}}', None, "notice"),
    ('{"id":"2","text":"b"}', None, "no_id"),
    ('{"id":3}', None, "no_text"),
    ('{"id":8,"text":{"nested":true}}', None, "no_text"),
    ("not json", None, "invalid_json"),
    ('{"id":4,"text":"cut', None, "invalid_json"),
    ('{"id":10,"text":"x"} trailing', None, "invalid_json"),
    ('[{"id":5,"text":"e"}]', None, "not_object"),
    ("null", None, "not_object"),
    ("", None, "invalid_json"),
    ("  ", None, "invalid_json"),
    (None, None, "null_value"),
    (' {"id":1700000000000000288,"text":"big"} ', (1700000000000000288, "big"), None),
]


def test_core_parse_and_quarantine_cover_every_record(spark):
    feed = spark.createDataFrame(feed_rows([p for p, _, _ in PAYLOADS]), "topic string, part_no int, "
                                 "msg_offset bigint, log_ts timestamp, value binary")
    kept = {r["msg_offset"]: (r["id"], r["text"]) for r in M.parse_core(feed).collect()}
    bad = {r["msg_offset"]: r["reason"] for r in M.quarantine(feed).collect()}
    for i, (_, want, reason) in enumerate(PAYLOADS):
        assert kept.get(i) == want
        assert bad.get(i) == reason
    assert len(kept) + len(bad) == len(PAYLOADS)


def test_engagement_counters(spark):
    payloads = ['{"id_str":"1","text":"a","favorite_count":"35","retweet_count":3000000000}',
                '{"id_str":"2","text":"b","favorite_count":"-3","retweet_count":-4}',
                '{"id_str":"3","text":"c"}',
                '{"id":4,"text":"d"}',
                '{"id_str":5,"text":"e","favorite_count":7.5}']
    feed = spark.createDataFrame(feed_rows(payloads), "topic string, part_no int, msg_offset bigint, "
                                 "log_ts timestamp, value binary")
    got = {r["id_str"]: (r["favorite_count"], r["retweet_count"]) for r in M.parse_engagement(feed).collect()}
    assert got == {"1": (35, None), "2": (None, -4), "3": (None, None), "5": (None, None)}


SENTIMENT = [
    ("", 0), ("   ", 0),
    ("Good. This one is terrible.", 0),
    ("So good. Too bad.", 3),
    ("Too bad. So good.", 1),
    ("Good \U0001F600. Too bad.", 3),
    ("not good", 1),
    ("not very good", 3),
    ("excellent wonderful", 4),
    ("...", 2),
    ("GOOD!  Great?\n", 3),
    ("never terrible", 4),
]


def test_message_sentiment(spark):
    scorer = LexiconScorer.from_raw(lexicon_df(spark))
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SENTIMENT)], "i int, text string")
    got = {r["i"]: r["sentiment"] for r in with_message_sentiment(df, "text", scorer, ["i"]).collect()}
    assert got == {i: c for i, (_, c) in enumerate(SENTIMENT)}


def test_longest_sentence_counts_utf16_units(spark):
    df = spark.createDataFrame([("Good \U0001F600. Too bad.",), ("",)], "text string")
    rows = with_longest_sentence(df, "text").collect()
    assert (rows[0]["sentence"], rows[0]["length"]) == ("Good \U0001F600.", 8)
    assert (rows[1]["sentence"], rows[1]["length"]) == (None, 0)


def test_effective_lexicon_resolution(spark):
    from postpulse.operators.lexicon import effective_lexicon
    rows = [(" Good ", 1, "word", "en", T0), ("good", 2, "word", "en", T0), ("GOOD", -1, "word", "es", T0.replace(year=2025)),
            ("meh", None, "word", "en", T0), ("not", 0, "negator", "en", T0)]
    raw = spark.createDataFrame(rows, "term string, weight int, kind string, lang string, added_at timestamp")
    got = {(r["term"], r["kind"]): r["weight"] for r in effective_lexicon(raw).collect()}
    assert got == {("good", "word"): 2, ("not", "negator"): 0}


EXPORT = ["key_word,tweet,likes,RTs,sentiment", "Quorvel,a,0,0,0", "QUORVEL,b,0,0,2", "quorvel,,x,0,4",
          "Tessaly,c,1,1,1", "Quorvelville,d,1,1,3", " Quorvel,e,1,1,3"]


def lines_df(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_report_folds_subjects_and_counts(spark):
    subjects = E.ReportSubjects()
    report = R.polarity_summary(E.scan_scored_lines(lines_df(spark, EXPORT), subjects), subjects.labels)
    got = {r["key_word"]: (r["total"], r["negative"], r["positive"]) for r in report.collect()}
    assert got == {"Quorvel": (3, 1, 1), "Tessaly": (3, 1, 2)}


def test_header_only_export_reports_zeros(spark):
    subjects = E.ReportSubjects()
    report = R.polarity_summary(E.scan_scored_lines(lines_df(spark, EXPORT[:1]), subjects), subjects.labels)
    assert sorted(tuple(r) for r in report.select("key_word", "total", "negative", "positive").collect()) == [
        ("Quorvel", 0, 0, 0), ("Tessaly", 0, 0, 0)]


@pytest.mark.parametrize("bad_line", ["Quorvel,a,0,0,5", "Quorvel,a,0,0,x", "Quorvel,a,0,0", "Quorvel,a,0,0,"])
def test_report_fails_on_bad_lines(spark, bad_line):
    subjects = E.ReportSubjects()
    rows = E.scan_scored_lines(lines_df(spark, EXPORT[:2] + [bad_line]), subjects)
    with pytest.raises(Exception):
        rows.collect()


def test_export_validation_problems(spark):
    lines = ["key_word,tweet,likes,RTs", "Quorvel,a,0,0,0", "Quorvel,a,0,0", "Quorvel,a,0,0,7", "Quorvel,a,0,0,03"]
    got = {r["line_no"]: r["problem"] for r in E.validate_lines(lines_df(spark, lines)).collect()}
    assert got == {1: "bad_header", 3: "short_line", 4: "bad_class"}


def test_tracked_terms_match_whole_tokens(spark):
    terms = spark.createDataFrame([(" Quorvel ", T0), ("TESSALY", T0)], "term string, added_at timestamp")
    texts = ["#QUORVEL wins", "Quorvel's plan", "see http://x.co/tessaly", "a Quorvelville", "Quor#vel",
             "Téssaly", "nobody"]
    posts = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "part_no int, msg_offset bigint, text string")
    # Thousands of further terms (made up for the test) change nothing.
    many = terms.unionByName(spark.range(20_000).select(F.concat(F.lit("zz"), "id").alias("term"), F.lit(T0).alias("added_at")))
    for listed in (terms, many):
        kept = M.mentions_tracked_term(posts, "text", listed)
        assert sorted(r["part_no"] for r in kept.collect()) == [0, 1, 2]


def test_count_update_encoding(spark):
    df = spark.createDataFrame([("Quorvel", 1, 5)], "key_word string, sentiment int, count bigint")
    enc = df.select(R.encode_count_update(F.col("key_word"), F.col("sentiment"), F.col("count")))
    assert enc.first()[0] == "Quorvel,1,5"


def test_many_rules(spark):
    # Many rules, a term that is a prefix of another, a repeated term and a blank term (made up for the test).
    many = [("big", i + 1, f"zz{i:05d}", f"L{i}") for i in range(500)] + [
        ("big", 600, "quor", "Prefix"), ("big", 601, "quorvel", "Full"), ("big", 602, "quor", "Later"),
        ("big", 700, None, "None")]
    rules = load_rulesets(spark.createDataFrame(many, "ruleset string, priority int, term string, label string"))["big"]
    texts = spark.createDataFrame([("QUORVEL wins",), ("zz00042 and zz00007",), ("nothing",), (None,)], "text string")
    got = [r[0] for r in texts.select(rules.label(F.col("text"))).collect()]
    assert got == ["Prefix", "L7", "None", "None"]


def test_broken_documents_and_kept_notices(spark, scratch):
    # Payloads made up for the test.
    payloads = ['{"id":2,"text":"a"}] junk', '{"id":1,"text":"a","limit":5}', '{"id":3,"text":"b"} x', "null", '{"id":4,"text":"c"}']
    write_feed(scratch, feed_rows(payloads))
    landed = read_feed(spark, scratch)
    assert sorted(r["id"] for r in M.parse_core(landed).collect()) == [1, 4]
    bad = {r["msg_offset"]: r["reason"] for r in M.quarantine(landed).collect()}
    assert bad == {0: "invalid_json", 2: "invalid_json", 3: "not_object"}


def test_stream_reads_folders_files_and_uris_alike(spark, scratch):
    rows = feed_rows([post(i, "Quorvel") for i in range(6)])
    write_feed(scratch, rows[:3])
    write_feed(scratch + "/feed_messages_2.parquet", rows[3:], "part-0.parquet")
    for folder in (scratch, "file://" + scratch):
        stream = read_feed_stream(spark, folder)
        name = "landed_" + str(len(folder))
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == read_feed(spark, folder).count() == 6


def test_stream_starts_before_anything_has_landed(spark, scratch):
    read_feed_stream(spark, scratch).writeStream.format("memory").queryName("nothing_yet").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("nothing_yet").count() == 0


def test_offset_ranges_and_trend(spark, scratch, data_dir):
    rows = feed_rows([post(i, "x") for i in range(5)]) + feed_rows([None, post(9, "y")], start_offset=8)
    write_feed(scratch, rows + rows[:1])
    got = [tuple(r)[2:6] for r in landed_offset_ranges(spark, scratch).orderBy("first_offset").collect()]
    assert got == [(0, 4, 5, None), (8, 9, 2, 3)]
    trend = subject_sentiment_trend(spark, data_dir + "/sf0.001").collect()
    ids = M.parse_core(read_feed(spark, data_dir + "/sf0.001")).select("id").distinct().count()
    assert sum(r["posts"] for r in trend) == ids
    assert all(0 <= r["negative_share"] + r["positive_share"] <= 1 for r in trend)


def test_numbers_keep_their_characters_and_keys_may_repeat(spark, scratch):
    # Payloads made up for the test.
    payloads = ['{"id":1,"id_str":7.50,"text":1e2}', '{"id":2,"id_str":"2","text" : -0,"entities":{"text":1}}', '{"id":3,"id_str":"3","text":"a","text":"b"}',
                '{"id":4,"id_str":"4","text":"c","entities":{"x":1,"x":2}}', '{"delete":{"a":1},"delete":null}', '[{"a":1,"a":2}]', "{'id':5,'text':'d'}",
                '{"id":6,"text":"e","id":7} x', '{"id":8,"id":8,"text":"f"}] x', '{"text":"g","text":"g"}', '{"id":1.0,"text":12345678901234567890123}']
    write_feed(scratch, feed_rows(payloads))
    landed = read_feed(spark, scratch)
    assert {r["id"]: r["text"] for r in M.parse_core(landed).collect()} == {1: "1e2", 2: "-0", 3: "b", 4: "c"}
    assert {r["id_str"]: r["text"] for r in M.parse_engagement(landed).collect()} == {"7.50": "1e2", "2": "-0", "3": "b", "4": "c"}
    bad = {r["msg_offset"]: r["reason"] for r in M.quarantine(landed).collect()}
    assert bad == {4: "notice", 5: "not_object", 6: "invalid_json", 7: "invalid_json", 8: "invalid_json", 9: "no_id", 10: "no_id"}
    kinds = {r["kind"]: r["records"] for r in M.message_kind_census(landed).collect()}
    assert kinds == {"post": 5, "delete": 1, "other": 2, "invalid": 3}
