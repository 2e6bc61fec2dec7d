"""As-of lookups against a plain loop, with one key that holds most events."""

import datetime as dt
import random

from agora.functions.asof import greatest_until


def test_matches_a_plain_loop(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)
    time = lambda: start + dt.timedelta(minutes=rng.randrange(20 * 24 * 60))
    marks = [(rng.choice([1, 1, 2, 3]), time(), k) for k in range(60)]
    events = [(k, 1 if k % 3 else rng.randrange(5), time()) for k in range(3000)]
    events += [(9000 + k, key, at) for k, (key, at, _) in enumerate(marks)] + [(9999, 1, None)]
    got = greatest_until(
        spark.createDataFrame(events, "id long, key long, at timestamp"),
        spark.createDataFrame(marks, "key long, at timestamp, version long"),
        "key",
        "at",
        "version",
    )
    want = [
        (i, key, at, max((v for k, since, v in marks if k == key and at and since <= at), default=None)) for i, key, at in events
    ]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
