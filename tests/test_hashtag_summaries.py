"""Weekly reach from daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from murmur.operators.hashtag_summaries import daily_summaries, reach
from murmur.plans import trend_jobs

DAY = dt.date(2026, 3, 2)


def check(uses, listed, days=7, k=20):
    """Counts within 1 % of the week's posts, authors within 5 % more, no common hashtag missing."""
    posts, authors, whole = defaultdict(int), defaultdict(set), defaultdict(int)
    ends = {day for day, _, tags in uses if tags}
    for day, user, tags in uses:
        for end in ends & {day + dt.timedelta(days=d) for d in range(days)}:
            whole[end] += bool(tags)
            for tag in tags:
                posts[end, tag] += 1
                authors[end, tag] |= {user} - {None}
    assert {r.day for r in listed} == ends
    for end in ends:
        rows = sorted((r for r in listed if r.day == end), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
        exact = sorted((n for (day, _), n in posts.items() if day == end), reverse=True)
        least = exact[k - 1] if len(exact) >= k else 0
        found = {r.hashtag for r in rows}
        assert all(tag in found for (day, tag), n in posts.items() if day == end and n > least + 0.02 * whole[end])
        for r in rows:
            n, a = posts[end, r.hashtag], len(authors[end, r.hashtag])
            assert abs(r.posts_est - n) <= 0.01 * whole[end] and n >= least - 0.02 * whole[end]
            assert abs(r.authors_est - a) <= 0.05 * a + 0.01 * whole[end]


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables"])
def test_weeks_of_collected_posts(spark, request, which):
    folder = request.getfixturevalue(which)
    uses = [tuple(r) for r in trend_jobs._day_hashtags(spark, folder).collect()]
    check(uses, trend_jobs.weekly_hashtag_reach(spark, folder).collect())


def test_summaries_stay_small_and_keep_what_is_common(spark):
    uses = [(DAY + dt.timedelta(days=d), k % 700, ["often", f"once{d}x{k}"]) for d in (0, 3, 8) for k in range(3000)]
    uses += [(DAY, None, ["nobody"])] * 300 + [(DAY, 1, [])]
    summaries = daily_summaries(spark.createDataFrame(uses, "day date, user_id long, tags array<string>"))
    assert summaries.count() == 4
    check(uses, reach(summaries).collect())
    assert reach(summaries.limit(0)).count() == 0
