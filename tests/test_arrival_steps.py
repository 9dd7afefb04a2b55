"""Test that an update from one origin does not reprocess arrivals from other origins."""

from tests.networks import make_change
from tests.support import assert_rows_equal, create_df, task_totals
from valence.algorithms.arrivals import earliest_arrivals
from valence.sources.tables import CHANGE_SCHEMA


def test_late_origin_does_not_reshuffle_earlier_arrivals(spark):
    early_ids = range(100, 130)
    late_ids = range(200, 206)
    target_ids = range(1_000, 1_100)
    contacts = [(origin, 0, 1) for origin in early_ids] + [
        (0, target, 50) for target in target_ids
    ]
    contacts += [(v, v + 1 if v + 1 in late_ids else 0, v - 190) for v in late_ids]
    changes = [
        make_change(n, a, b, "friend", time) for n, (a, b, time) in enumerate(contacts)
    ]
    origins_df = create_df(
        spark, [(origin,) for origin in (*early_ids, *late_ids)], "id long"
    )
    with task_totals(spark) as metrics:
        result_df = earliest_arrivals(
            origins_df, create_df(spark, changes, CHANGE_SCHEMA)
        )
    expected = [
        (origin, target) for origin in (*early_ids, *late_ids) for target in target_ids
    ]
    assert_rows_equal(result_df.filter("id >= 1000").select("origin", "id"), expected)
    assert metrics["shuffled_rows"] < 10 * len(expected)
