"""Counted tokens equal the number of ids that the tokenizers library gives."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import token_counts, tokens

ODD = ["", None, "  two  spaces ", "a<|endoftext|>b <|endoftext|>", "don't we'll\n\n \tstop", "　wide blank", "\U0001f600" * 9, "x" * 50_000, " ".join(["word"] * 2000), "é" * 5000 + " \r\n"]


@pytest.fixture(scope="module")
def model():
    return tokens.read_model(tokens.default_tokenizer())


def library_count(model: str, text: str | None) -> int:
    return len(tokens.load_tokenizer(model).encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, model):
    rows = [(k, text, "x") for k, text in enumerate(ODD + ODD[2:5])] + [(None, "no id", "x"), (0, "id again", "x")]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")).collect()
    want = [(k, len((text or "").encode()), n := library_count(model, text), n > 1024) for k, text, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t'sabcdetréß中1_.,<|>  \U0001f600"), max_size=40), min_size=1, max_size=5))
def test_any_words_count_as_in_the_library(model, texts):
    import numpy as np
    import pyarrow as pa

    words, per_text = tokens.cut_words(pa.array(texts))
    counts = token_counts.token_counter(model).count(words)
    ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(per_text)])]
    assert np.diff(ends).tolist() == [library_count(model, text) for text in texts]


def test_lowest_rank_merges_first():
    letters = {x: k for k, x in enumerate(["a", "b", "c", "ab", "bc", "abc"])}
    merges = token_counts.PairMerges(json.loads(json.dumps({"vocab": letters, "merges": ["b c", "a b", "a bc"]})))
    assert [merges.length(x) for x in ("abc", "ab", "aab", "cab", "abcabc")] == [1, 1, 2, 2, 2]
