"""Property checks of the core operators against plain Python, on small random
tables that include NULL keys, ties, repeated rows and one hot key."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statusflow.operators.changes import value_changes
from statusflow.operators.latest import latest_per_key
from statusflow.operators.upsert import fold_change_batches

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None, ""])
rows = st.lists(
    st.tuples(keys, st.integers(0, 5), st.integers(0, 3), st.sampled_from(["x", "y", None])),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows)
def test_latest_per_key_matches_python(spark, data):
    # unique tie-break: the row position
    numbered = [(k, t, s, v, i) for i, (k, t, s, v) in enumerate(data)]
    df = spark.createDataFrame(numbered, "k STRING, t INT, s INT, v STRING, i INT").repartition(3)
    got = {tuple(r) for r in latest_per_key(df, ["k"], ["t", "s", "i"], ["v"]).collect()}
    best = {}
    for k, t, s, v, i in numbered:
        if k not in best or (t, s, i) > best[k][0]:
            best[k] = ((t, s, i), v)
    assert got == {(k, v) for k, (_, v) in best.items()}


@SETTINGS
@given(rows)
def test_value_changes_matches_python(spark, data):
    # one observation per key and time: keep the last written one
    obs = {}
    for k, t, _, v in data:
        obs[(k, t)] = v
    flat = [(k, t, v) for (k, t), v in obs.items()]
    df = spark.createDataFrame(flat, "k STRING, t INT, v STRING")
    got = sorted(((r["k"], r["t"]) for r in value_changes(df, "k", "t", "v").collect()), key=str)
    expected = []
    for key in {k for k, _, _ in flat}:
        series = sorted((t, v) for k, t, v in flat if k == key)
        for (_, before), (t, now) in zip(series, series[1:]):
            if before != now:
                expected.append((key, t))
    assert got == sorted(expected, key=str)


batch_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([1, 2, None]), st.sampled_from(["g1", "g2"]),
              st.sampled_from([10, 11])),
    min_size=1, max_size=30,
)


@SETTINGS
@given(batch_rows)
def test_fold_matches_python_or_fails_on_conflict(spark, data):
    df = spark.createDataFrame(data, "batch_id INT, p INT, g STRING, pts INT").repartition(2)
    newest = {}
    for b, p, g, pts in data:
        newest.setdefault((p, g), set())
    for key in newest:
        top = max(b for b, p, g, _ in data if (p, g) == key)
        newest[key] = (top, {pts for b, p, g, pts in data if (p, g) == key and b == top})
    conflict = any(len(values) > 1 for _, values in newest.values())
    folded = fold_change_batches(df, ["p", "g"])
    if conflict:
        try:
            folded.collect()
        except Exception as exc:
            assert "two different rows" in str(exc)
            return
        raise AssertionError("a conflicting newest batch must fail")
    got = {tuple(r) for r in folded.collect()}
    assert got == {(b, p, g, next(iter(v))) for (p, g), (b, v) in newest.items()}


@SETTINGS
@given(rows)
def test_counts_sum_to_players(spark, data):
    from statusflow.operators.summaries import count_by

    df = spark.createDataFrame(
        [(k, t, s, v, i) for i, (k, t, s, v) in enumerate(data)],
        "k STRING, t INT, s INT, v STRING, i INT",
    )
    per_key = latest_per_key(df, ["k"], ["t", "i"], ["v"])
    total = count_by(per_key, "v").agg(F.sum("Count")).first()[0]
    assert total == len({k for k, *_ in data})
