"""Test that recommendations are the exact top-k unseen items and user history is not broadcast."""

import random
from collections import Counter

import pytest

from tablewright.operators.recommend import recommend, recommend_popular
from tablewright.sources.scratch import materialize
from tests.support import to_multiset, make_df

HISTORY_SIZES = [1, 5, 100, 255, 256, 257, 600, 695, 700]
SEEN_BY_USER = {
    user: random.Random(user).sample(range(700), size)
    for user, size in enumerate(HISTORY_SIZES)
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [(user, item, 1) for user, items in SEEN_BY_USER.items() for item in items]
    return materialize(make_df(spark, "user long, item long, uses long", rows))


def iter_broadcast_nodes(plan, is_broadcast=False):
    if is_broadcast:
        yield plan.nodeName()
    for index in range(plan.children().size()):
        child_is_broadcast = is_broadcast or plan.nodeName() == "BroadcastExchange"
        yield from iter_broadcast_nodes(
            plan.children().apply(index), child_is_broadcast
        )


def test_recommend_popular_returns_top_unseen_items_for_any_history_size(history):
    popularity = Counter(item for items in SEEN_BY_USER.values() for item in items)
    ranking = sorted(popularity, key=lambda item: (-popularity[item], item))
    expected = [
        (user, rank, item, popularity[item])
        for user, items in SEEN_BY_USER.items()
        for rank, item in enumerate(
            [item for item in ranking if item not in items][:10], start=1
        )
    ]
    assert to_multiset(recommend_popular(history, 10)) == to_multiset(expected)


def test_no_exploded_rows_are_broadcast(history):
    plan = (
        recommend(history, 10, passes=1)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert "Generate" not in set(iter_broadcast_nodes(plan))
