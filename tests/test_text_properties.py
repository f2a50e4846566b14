"""Generated texts: Spark expressions agree with a plain-Python rendering of the same rules."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import clean_csv, clean_stream
from postpulse.operators.lexicon import LexiconScorer
from postpulse.operators.scoring import with_longest_sentence, with_message_sentiment
from tests.test_edge_cases import TEST_NEGATORS, TEST_WORDS, lexicon_df

# Java's '.' (no LF, CR, U+0085, U+2028, U+2029) and '\s' (space, tab, LF, VT, FF, CR), spelled out.
LINK = regex.compile(r"http[^\n\r\x85\u2028\u2029]*?[^ \t\n\x0b\f\r]+")
WS = "[ \t\n\x0b\f\r]"


def py_clean_stream(t):
    return LINK.sub(" ", t)


def py_clean_csv(t):
    t = LINK.sub("", t).replace("#", "")
    t = regex.sub(WS + "+", " ", t)
    return regex.sub('[,"\n]', " ", t)


def py_sentences(t):
    t = regex.sub(f"^{WS}+|{WS}+$", "", t)
    return [p for p in regex.split(r"(?<=[.!?])" + WS + "+", t) if p != ""]


def utf16(s):
    return len(s.encode("utf-16-be")) // 2


def py_longest(t):
    best, n = None, 0
    for s in py_sentences(t):
        if utf16(s) > n:
            best, n = s, utf16(s)
    return best, n


WEIGHTS = dict(TEST_WORDS)


def py_class(sentence):
    tokens = regex.findall(r"[\p{L}']+", sentence.lower())
    total = 0
    for i, tok in enumerate(tokens):
        w = WEIGHTS.get(tok, 0)
        total += -w if i > 0 and tokens[i - 1] in TEST_NEGATORS else w
    return 2 + max(-2, min(2, total))


def py_message_class(t):
    best, _ = py_longest(t)
    return 0 if best is None else py_class(best)


PIECES = ["http", "https://x.co/a", "httpd-1", "HTTP://Y", "#", ",", '"', "\n", "\r\n", "\t", "\x0b", "\f",
          " ", "  ", " ", " ", "\x85", ".", "!", "?", "...", "Quorvel", "quorvel's", "Téssaly",
          "\U0001F600", "good", "not", "never", "terrible", "excellent", "bad", "GOOD", "no", "wonderful",
          "it's", "x", "123", "_"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
                 | st.text(max_size=30), min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts)
def test_cleaning_profiles_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    rows = df.select("i", clean_stream(F.col("text")).alias("s"), clean_csv(F.col("text")).alias("c")).collect()
    for r in rows:
        assert r["s"] == py_clean_stream(batch[r["i"]])
        assert r["c"] == py_clean_csv(batch[r["i"]])
        assert not regex.search('[#,"\n\r]', r["c"])


@SETTINGS
@given(texts)
def test_longest_sentence_and_class_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    longest = {r["i"]: (r["sentence"], r["length"]) for r in with_longest_sentence(df, "text").collect()}
    scorer = LexiconScorer.from_raw(lexicon_df(spark))
    classes = {r["i"]: r["sentiment"] for r in with_message_sentiment(df, "text", scorer, ["i"]).collect()}
    for i, t in enumerate(batch):
        assert longest[i] == py_longest(t)
        assert classes[i] == py_message_class(t)
