"""Replies, related posts, the user table and experiment planning on small made-up logs."""

import datetime as dt
from itertools import combinations

import pytest

from compare import assert_same, duck
from pulseboard.operators import planning, related, replies
from pulseboard.plans import experiments, usage
from pulseboard.sources import sinks

NOON = dt.datetime(2025, 6, 1, 12)


def after(hours=0.0, seconds=0.0):
    return NOON + dt.timedelta(hours=hours, seconds=seconds)


def messages(spark, rows):
    return spark.createDataFrame(rows, "user_id long, receiver_id long, time timestamp")


def test_one_answer_serves_several_messages(spark):
    sent = messages(spark, [(1, 2, after()), (1, 2, after(seconds=300)), (2, 1, after(seconds=600))])
    day, = replies.reply_report(replies.reply_times(sent)).collect()
    assert (day.messages, day.answered, day.median_reply_seconds) == (3, 2, 300)


@pytest.mark.parametrize("answer, seconds", [
    (after(24), 86400), (after(24, 0.001), None), (after(13), 46800), (after(), None)])
def test_answers_are_later_and_within_a_day(spark, answer, seconds):
    """The answer may lie on the next day; one at the same moment is none."""
    sent = messages(spark, [(5, 3, after()), (3, 5, answer), (5, 5, after(1)), (5, None, after(1))])
    found = [r.seconds for r in replies.reply_times(sent).collect()]
    assert len(found) == 2 and [s for s in found if s is not None] == ([seconds] if seconds else [])


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_pairs_of_posts_equal_brute_force(spark, min_shared):
    """User 0 likes every post, so that all pairs share one user."""
    liked = {post: {0} | {u for u in range(1, 12) if (post * 7 + u * u) % 4 == 0}
             for post in range(25)}
    rows = [(post, user) for post, users in liked.items() for user in users]
    found = related.shared_likers(spark.createDataFrame(rows, "post_id long, user_id long"), min_shared)
    expected = {(a, b, len(liked[a]), len(liked[b]), len(liked[a] & liked[b]))
                for a, b in combinations(liked, 2) if len(liked[a] & liked[b]) >= min_shared}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_a_user_whom_all_like_lists_share_forms_no_pairs(spark):
    rows = [(post, user) for post in range(50) for user in (0, 100 + post)]
    likers = spark.createDataFrame(rows, "post_id long, user_id long")
    assert related.shared_likers(likers).count() == 0


def test_similarity_of_two_posts(spark):
    rows = [(1, u) for u in (1, 2, 3)] + [(2, u) for u in (2, 3, 4)]
    pairs = related.shared_likers(spark.createDataFrame(rows, "post_id long, user_id long"))
    assert sorted(map(tuple, related.related_posts(pairs).collect())) == [
        (1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5)]


def test_a_second_run_replaces_the_user_table(spark, root, tmp_path):
    store = str(tmp_path / "users")
    assert sinks.read_published(spark, store) is None
    usage.user_profile_job(spark, root, store=store)
    again = usage.user_profile_job(spark, root, store=store)
    assert_same(sinks.read_published(spark, store), duck(root), usage.USER_PROFILE_JOB_SQL)
    sinks.publish(again.limit(0), store)
    assert sinks.read_published(spark, store).count() == 0


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_segments_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(experiments.experiment_segments_job(spark, folder).drop("p_value", "adjusted_p"),
                duck(folder), experiments.EXPERIMENT_SEGMENTS_SQL)


def test_adjusted_p_values_equal_their_definition(spark, root):
    rows = experiments.experiment_segments_job(spark, root).collect()
    for experiment in {r.experiment_id for r in rows}:
        tested = sorted((r.p_value, r.adjusted_p) for r in rows
                        if r.experiment_id == experiment and r.p_value is not None)
        m = len(tested)
        assert m > 1
        for i, (_, adjusted) in enumerate(tested):
            least = min(m * p / (j + 1) for j, (p, _) in enumerate(tested) if j >= i)
            assert adjusted == pytest.approx(least)
    assert all(r.adjusted_p is None for r in rows if r.p_value is None)


def test_a_single_user_has_no_detectable_effect(spark):
    rows = [(1, "view", after(), 0), (1, "like", after(), 0), (2, "like", after(), 0)]
    feed = spark.createDataFrame(rows, "user_id long, action string, time timestamp, exp_group int")
    plan = planning.experiment_plan(feed, NOON.date(), max_days=2).collect()
    assert {(r.days, r.users, r.mean_ctr, r.sd_ctr, r.min_effect) for r in plan} == {
        (1, 1, 1.0, None, None), (2, 1, 1.0, None, None)}
