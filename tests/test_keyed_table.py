"""The live table of posts: newest record wins, deletions last, arrival order does not matter."""

import os

import pytest

from postpulse.streaming import keyed, runs
from tests.helpers import T0, copy_table, feed_rows, post, write_feed

# Posts and delete notices made up for the tests.
GONE = '{"delete":{"status":{"id":2,"id_str":"2"}}}'
UNKNOWN = '{"delete":{"status":{"id":99,"id_str":"99"}}}'
NOT_A_NOTICE = '{"delete":{"status":{"id":1,"id_str":1}}}'
RECORDS = feed_rows([
    post(1, "quorvel is good.", favorite_count=5), post(2, "tessaly is bad."), post(3, "tessaly is good, very."),
    post(1, "quorvel is good.", favorite_count=9, retweet_count=None), GONE, UNKNOWN, NOT_A_NOTICE, post(2, "tessaly again."),
])
WANT = {
    ("1", "Quorvel", "quorvel is good.", 9, None, 3, 3),
    ("3", "Tessaly", "tessaly is good  very.", 1, 0, 3, 2),
}


@pytest.mark.parametrize("batches,want", [
    (0, []), (1, [(0, 0)]), (8, [(0, 7)]), (10, [(0, 7), (8, 8), (9, 9)]), (64, [(0, 63)]), (73, [(0, 63), (64, 71), (72, 72)]),
])
def test_few_segments_hold_all_batches(batches, want):
    assert keyed.segments(batches) == want


def rows(df):
    return {(r.id_str, r.key_word, r.tweet, r.likes, r.RTs, r.sentiment, (r.updated_at - T0).seconds) for r in df.collect()}


def rules_folder(data_dir, folder):
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), folder, name)
    return folder


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_any_arrival_order_and_a_restart_give_the_same_table(spark, data_dir, scratch, order):
    landing = rules_folder(data_dir, os.path.join(scratch, "landing"))
    parts, root = [RECORDS[:3], RECORDS[3:6], RECORDS[6:]], os.path.join(scratch, "run")
    for number, part in enumerate(order):
        write_feed(landing, parts[part], f"feed_messages_{number}.parquet")
        found = runs.current_scored_posts(spark, landing, root=root)
    assert rows(found) == WANT
    assert rows(runs.current_scored_posts(spark, landing, root=root)) == WANT


def test_merged_segments_keep_rows_and_deletions(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "FAN", 2)
    monkeypatch.setattr(keyed.segments, "__defaults__", (2,))
    landing = rules_folder(data_dir, os.path.join(scratch, "landing"))
    for number, record in enumerate(RECORDS[4:] + RECORDS[:3] + RECORDS[3:4]):
        write_feed(landing, [record], f"feed_messages_{number}.parquet")
    root = os.path.join(scratch, "run")
    assert rows(runs.current_scored_posts(spark, landing, root=root, files_per_batch=1)) == WANT
    assert any(name.endswith("-000000000007") and name.startswith("000000000000-") for name in os.listdir(os.path.join(root, "posts", "segments")))


def test_keys_are_found_in_merged_segments_of_earlier_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "FAN", 2)
    monkeypatch.setattr(keyed.segments, "__defaults__", (2,))
    table = keyed.KeyedTable(spark, scratch, "k", "at", buckets=4)
    schema = "k string, at int, row struct<v:int>, deleted boolean"
    for batch_id, keys in enumerate(["", "", "abc", "a", "bd", "a"]):
        table.append(spark.createDataFrame([(k, batch_id, (batch_id,), False) for k in keys], schema), batch_id)
    asked = spark.createDataFrame([("a",), ("b",), ("z",)], "k string")
    assert [{(r.k, r.row.v) for r in table.rows_before(n, asked).collect()} for n in (0, 2, 3, 5, 6)] == [
        set(), set(), {("a", 2), ("b", 2)}, {("a", 3), ("b", 4)}, {("a", 5), ("b", 4)}]


def test_repeated_batch_changes_nothing(spark, scratch):
    table = keyed.KeyedTable(spark, scratch, "k", "at")
    schema = "k string, at int, row struct<v:int>, deleted boolean"
    first, second = [("a", 1, (1,), False), ("b", 1, (1,), False)], [("a", 2, (2,), False), ("b", 0, None, True)]
    for batch_id, changes in ((0, first), (1, second), (1, second)):
        table.append(spark.createDataFrame(changes, schema), batch_id)
    assert [tuple(r) for r in table.current().collect()] == [("a", 2, 2)]


def test_top_posts_leave_out_deleted_ones_and_break_ties_by_id(spark, data_dir, scratch):
    posts = [post(k, "quorvel is good.", favorite_count=None if k == 13 else 7, retweet_count=k // 20) for k in range(10, 22)]
    landing = rules_folder(data_dir, scratch)
    write_feed(scratch, feed_rows([*posts, post(9, "..."), post(30, "tessaly is terrible."), '{"delete":{"status":{"id_str":"21"}}}']))
    found = runs.top_posts_by_subject(spark, landing).collect()
    assert [(r.rank, r.id_str, r.engagement) for r in found if r.key_word == "Quorvel"] == [
        (1, "20", 8), *[(n, i, 7) for n, i in zip(range(2, 11), ["10", "11", "12", "14", "15", "16", "17", "18", "19"])]]
    assert [(r.side, r.id_str) for r in found if r.key_word == "Tessaly"] == [("negative", "30")]
