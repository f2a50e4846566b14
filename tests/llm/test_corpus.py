"""Corpus operators against brute-force versions, on small rows that the tests make up."""

import datetime
import hashlib
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postpulse.llm import exact_dedup, mixing, near_vectors, passages, quality, set_join, token_files, tokens, toxicity, warc
from postpulse.llm.links import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, odd characters, empty and null texts, and columns whose names operators also use."""
    draw = random.Random(3)
    base = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(n)] for n in (5, 9, 40, 90, 160)]
    rows = []
    for i in range(240):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 1 + len(words) // 30)):
            words[draw.randrange(len(words))] = draw.choice(["X1", "É", "new", "zz y"])
        rows.append((i, " ".join(words), f"s{i % 4}" if i % 9 else None))
    odd = [None, "", " \n ", "a", "A", "a  b <|endoftext|> c", "x" * 5000, " word" * 3000, "日本 語　 x's\r\n"]
    rows += [(300 + i, text, "s1") for i, text in enumerate(odd)]
    return spark.createDataFrame([(*r, i, "x", 1) for i, r in enumerate(rows)], "doc_id long, text string, source string, size int, digest string, copies int").repartition(3).cache()


def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def smallest(items, linked):
    """The smallest member of each item's group."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_mix_reaches_targets(spark, docs):
    rows = mixing.mix_documents(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_documents(docs).collect()))
    want = {i: len(WORD.findall(t)) for i, t in texts(docs).items()}
    assert {r["doc_id"]: r["size"] for r in rows} == want
    taken, largest, target, size = defaultdict(int), defaultdict(int), {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(want.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= largest[s] / 2 for s in target)
    repeated = mixing.repeat_documents(docs, mixing.mix_documents(docs))
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r["copies"] for r in rows)


def test_mix_repeats_a_single_document(spark):
    docs = spark.createDataFrame([(0, "long", 100)] + [(i, "short", 100) for i in range(1, 10)], "doc_id long, source string, size long")
    plan = mixing.plan_mix(docs, spark.createDataFrame([("long", 19), ("short", 81)], "source string, weight int")).collect()
    assert next((r["target"], r["copies"]) for r in plan if r["source"] == "long") == (pytest.approx(190), 2)
    assert sum(r["copies"] for r in plan if r["source"] == "short") == 8


def test_token_ids_equal_the_library(spark, docs):
    library = Tokenizer.from_file(tokens.default_tokenizer())
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts(docs).items()}
    rows = tokens.decode(tokens.encode(docs)).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == ids
    assert all(r["decoded"] == library.decode(r["ids"], skip_special_tokens=False) for r in rows)
    start, want = 0, []
    for i in sorted(ids):
        with_end = [*ids[i], 0]
        want.append((i, start, len(with_end), zlib.crc32(np.array(with_end, "<u4").tobytes())))
        start += len(with_end)
    assert [tuple(r) for r in token_files.token_file_report(docs).orderBy("start").collect()] == want


@pytest.mark.parametrize("count", [1, 1025, 600_000])
def test_coder_round_trip(count):
    ids = (np.random.default_rng(count).pareto(0.5, count) * 3).clip(0, 50_000).astype(np.int64)
    present, times = np.unique(ids, return_counts=True)
    coder = token_files.Coder(present, token_files.scale_counts(times)[0])
    assert (coder.decode(*coder.encode(ids), count) == ids).all()


@pytest.mark.parametrize("group", [1024, 20])
def test_similar_sets(spark, docs, group, monkeypatch):
    monkeypatch.setattr(set_join, "GROUP_SETS", group)
    sets = {}
    for i, t in texts(docs).items():
        words = WORD.findall(t.translate(LOWER))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = smallest(sets, linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.link_similar(docs, 4, 85).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_copies_without_ids(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(10**6)}" for _ in range(200)] for _ in range(3)]
    near = [" ".join([*words[:-1], "end"]) for words in base]
    base = [" ".join(words) for words in base]
    rows = [(None, base[0]), (4, near[0]), (3, base[0] + " more"), (None, base[1]), (None, near[1]), (7, base[2]), (7, "other text"), (8, near[2]), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 5
    left = {tuple(r) for r in kept}
    assert {(3, base[0] + " more"), (7, base[2]), (7, "other text"), (None, None)} < left
    assert len(left & {(None, base[1]), (None, near[1])}) == 1


def test_near_vectors(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + draw.normal(size=8) * 0.08).tolist(), i % 2) for i in range(200)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 8, 0), (303, [float("nan")] * 8, 0), (304, rows[0][1], None), (305, [None] * 8, 1)]
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 30)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 301}
    label = {i: x for i, _, x in rows}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = smallest(label, linked)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (sum(i in pair for pair in linked), root[i], root[i] == i) for i in label}


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(600) if i % 100]
    random.Random(1).shuffle(links)
    rows = components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r["id"]: r["component_id"] for r in rows} == {i: (i - 1) // 100 * 100 + 1 for i in range(1, 601)}


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: exact_dedup.text_digest(text).substr(1, 1)])
def test_exact_copies_even_when_digests_clash(spark, docs, digest):
    groups = defaultdict(list)
    for i, t in texts(docs).items():
        groups[t.translate(LOWER)].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.find_copies(docs, digest).collect()}
    assert got == want
    assert exact_dedup.drop_copies(docs.unionByName(docs)).count() == len(groups)


def test_repeated_passages(spark, docs):
    words = {i: WORD.findall(t) for i, t in texts(docs).items()}
    first = {}
    for i in sorted(words, reverse=True):
        first.update({tuple(words[i][k : k + 13]): i for k in range(len(words[i]) - 12)})
    for r in passages.remove_passages(docs).collect():
        own = words[r["doc_id"]]
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < r["doc_id"] for j in range(13)}
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone))
        assert r["kept_text"] == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_proposed_matches_are_decided_by_their_words():
    # Every match proposed here has a wrong word somewhere; only runs of 13 equal words may go.
    later = passages.Words(pa.array(["a b c d e f g h i j k l m n", "n m l k j i h g f e d c b a"]))
    kind = pa.struct([(name, pa.int64()) for name in ("shift", "source", "version", "number")] + [("words", pa.binary())])

    def removed(*earlier):
        rows = [[{"shift": shift, "source": 1, "version": 5, "number": 0, "words": words}] for shift, words in earlier]
        return passages.repeated_words(later, pa.array(rows, pa.list_(kind))).tolist()

    assert removed((0, b"a b c d e f X h i j k l m n"), (0, b"n m l k j i h g f e d c b X")) == [False] * 14 + [True] * 13 + [False]
    assert removed((1, b"b c d e f g h i j k l m n o p"), (-9, b"n m l k j i h g f e d c b a")) == [False] + [True] * 13 + [False] * 14


def test_held_out_accuracy(spark, data_dir):
    def read(name):
        return spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")

    labels = read("labels")
    for rate, column, least in ((quality.rate_quality, "quality", 0.98), (toxicity.rate_toxicity, "toxic", 0.96)):
        rows = rate(read("documents"), labels).join(labels, "doc_id").where("held_out").collect()
        assert np.mean([r["predicted"] == r[column] for r in rows]) >= least


def test_toxic_only_by_pairs_of_neutral_words():
    draw = random.Random(4)
    rows = []
    for i in range(3000):
        # Made up for the test: each of the four words is as frequent in toxic as in clean texts.
        who, what = i % 2, i // 2 % 2
        words = [f"w{draw.randrange(300)}" for _ in range(12)] + [("north", "south")[who], ("rain", "snow")[what]]
        draw.shuffle(words)
        rows.append((" ".join(words).encode(), float(who == what)))
    texts, labels = pa.array([r[0] for r in rows], pa.large_binary()), np.array([r[1] for r in rows])
    model = toxicity.fit_machine(texts[:2400], labels[:2400])
    assert model is not None
    assert np.mean((model.score(texts[2400:]) >= 0.5) == labels[2400:]) >= 0.98


def test_derived_records():
    fields, text = warc.read_page("http://a.example/b/", '<html lang="en"><title>T &amp; t</title><script>x<y</script><p class="a>b">One<br>two <a href="c?d=1">three</a> 1 < 2<!-- no')
    assert fields == "title: T & t\r\nlanguage: en\r\noutlink: http://a.example/b/c?d=1\r\n"
    assert text == "One\ntwo three 1 < 2"


def test_stray_quotes_and_custom_elements():
    # Markup made up for the test, malformed on purpose.
    assert warc.read_page("", '<a href="x"">one</a> 5" <b>two</b>')[1] == 'one 5" two'
    assert warc.read_page("", "<i title='a>b' c=d'>it</i> isn't <i>lost</i>")[1] == "it isn't lost"
    assert warc.read_page("", "<template-card>one</template-card> <style-guide>two</style-guide><style>no</style > three")[1] == "one two three"
    assert warc.read_page("", "<title-bar>bar</title-bar> <title>T</title>text") == ("title: T\r\n", "bar text")


@pytest.mark.parametrize("unit", ["<a ", "<html ", '<a x="', "<title", "<!-", "<script ", "<a ='y>'", '<i ="y>"', "</style", "&lt", "<b> \n"])
def test_broken_markup_is_read_in_one_pass(unit):
    # A megabyte of markup made up for the test, malformed on purpose.
    page, start = unit * (1_000_000 // len(unit)), time.perf_counter()
    warc.read_page("http://a.example", page)
    warc.read_page("http://a.example", page + ">")
    assert time.perf_counter() - start < 5


def test_hidden_parts_and_what_is_no_tag():
    assert warc.read_page("", "a<!-- <p>b --> c <SCRIPT>d</script >e<!doctype html>f <3 g <") == ("", "a c ef <3 g <")
    assert warc.read_page("", "<title>one</title>two<title>three</title><p>four<title>five") == ("title: one\r\n", "two\nfour")
    assert warc.read_page("", "a <!-- never closed") == ("", "a")


def test_headers_are_valid_and_reruns_agree(spark):
    # URLs with control characters made up for the test.
    rows = [(1, "http://a\nWARC-Type: x", "<a href='b\r\nc'>", datetime.datetime(2026, 7, 1, 12, 0, 5, tzinfo=datetime.timezone.utc)), (2, "http://b", "", None)]
    pages, zone = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp"), spark.conf.get("spark.sql.session.timeZone")
    found = []
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        found.append(sorted(map(tuple, warc.derive_records(pages).collect())))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    for page, *_, header, _ in found[0]:
        lines = header.split("\r\n")
        assert sum(line.startswith("WARC-Type:") for line in lines) == 1 and all(": " in line for line in lines[1:-2])
        assert ("WARC-Date: 2026-07-01T12:00:05Z" in lines) == (page == 1)


def test_records_refer_to_their_response(spark):
    pages = spark.createDataFrame([(1, "http://a.example", "<p>x", "HTTP/1.1 200 OK\r\nServer: s"), (2, None, None, None)], "page_id long, url string, html string, http_headers string")
    rows = warc.derive_records(pages).collect()
    assert sorted((r["page_id"], r["warc_type"]) for r in rows) == [(1, "conversion"), (1, "metadata"), (2, "conversion"), (2, "metadata")]
    for r in rows:
        assert f"WARC-Refers-To: {r['refers_to']}\r\n" in r["header"]
        assert r["block_digest"] == "sha256:" + hashlib.sha256(r["block"].encode()).hexdigest()
    assert next(r["block"] for r in rows if r["page_id"] == 1 and r["warc_type"] == "metadata") == "http-header: HTTP/1.1 200 OK\r\nhttp-header: Server: s\r\n"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    jobs = [mixing.mix_documents, tokens.token_digests, token_files.token_file_report, set_join.link_similar, exact_dedup.copy_report, passages.passage_report]
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
    assert quality.rate_quality(none, labels).count() == toxicity.rate_toxicity(none, labels).count() == 0
    assert {r["score"] for r in quality.rate_quality(docs, labels).collect()} == {0.5}
