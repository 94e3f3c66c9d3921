"""Random keyed batches through the merge operators, compared with brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidyload.operators.merging import RANK, classify_changes, insert_new_keys, merge_into, upsert_latest

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),          # key
        st.one_of(st.none(), st.integers(0, 3)),          # ordering column
        st.one_of(st.none(), st.sampled_from(["a", "b", "é", ""])),  # other column
        st.integers(0, 3),                                  # rank / batch
    ),
    min_size=1, max_size=40,
)

SCHEMA = f"k bigint, o int, v string, {RANK} int"


def _low(x):
    """Sort key with NULL lowest."""
    return (0, 0) if x is None else (1, x)


def brute_upsert(data):
    best = {}
    for k, o, v, r in data:
        if k is None:
            continue
        cand = (r, _low(o), _low(v))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, o, v))
    return sorted((row for _, row in best.values()), key=str)


@SETTINGS
@given(data=rows)
def test_upsert_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in upsert_latest(df, "k", ["o"]).collect()), key=str)
    assert got == brute_upsert(data)


@SETTINGS
@given(stored=rows, incoming=rows)
def test_merge_into_matches_full_upsert(spark, stored, incoming):
    s = upsert_latest(spark.createDataFrame(stored, SCHEMA), "k", ["o"], keep_rank=True)
    merged = merge_into(s, spark.createDataFrame(incoming, SCHEMA), "k", ["o"]).drop(RANK)
    got = sorted((tuple(r) for r in merged.collect()), key=str)
    # Stored winners compete with the incoming rows exactly as a full upsert of both.
    assert got == brute_upsert(brute_keep_rank(stored) + incoming)


def brute_keep_rank(data):
    best = {}
    for k, o, v, r in data:
        if k is None:
            continue
        cand = (r, _low(o), _low(v))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, o, v, r))
    return [row for _, row in best.values()]


@SETTINGS
@given(stored=rows, incoming=rows)
def test_insert_new_keys_matches_brute_force(spark, stored, incoming):
    s = spark.createDataFrame([(k, o, v) for k, o, v, _ in stored], "k bigint, o int, v string")
    i = spark.createDataFrame(incoming, "k bigint, o int, v string, batch int")
    got = sorted((tuple(r) for r in insert_new_keys(s, i, "k", "batch").collect()), key=str)
    stored_keys = {k for k, _, _, _ in stored if k is not None}
    first = {}
    for k, _, _, b in incoming:
        if k is not None:
            first[k] = min(b, first.get(k, b))
    new = {(k, o, v) for k, o, v, b in incoming if k is not None and k not in stored_keys and b == first[k]}
    want = sorted([(k, o, v) for k, o, v, _ in stored] + list(new), key=str)
    assert got == want


def brute_changes(base, deltas):
    """Replay batches in order: classify each delta row against the upsert of everything below it."""
    counts = {}
    for b in sorted({r[3] for r in deltas}):
        below = [(k, o, v, 0) for k, o, v, _ in base] + [r for r in deltas if r[3] < b]
        state = {row[0]: row for row in brute_upsert(below)}
        for k, o, v, bb in deltas:
            if bb != b:
                continue
            if k is None:
                kind = "no_key"
            elif k not in state:
                kind = "new"
            elif state[k] == (k, o, v):
                kind = "unchanged"
            else:
                kind = "changed"
            counts[(b, kind)] = counts.get((b, kind), 0) + 1
    return counts


batches = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.one_of(st.none(), st.sampled_from(["a", "b"])),
        st.integers(1, 3),
    ),
    min_size=1, max_size=30,
)


@SETTINGS
@given(base=rows, deltas=batches)
def test_classify_changes_matches_replay(spark, base, deltas):
    b = spark.createDataFrame([(k, o, v) for k, o, v, _ in base], "k bigint, o int, v string")
    d = spark.createDataFrame(deltas, "k bigint, o int, v string, batch int")
    got = {(r.batch, r.change): r.rows for r in classify_changes(b, d, "k", "batch", ["o"]).collect()}
    assert got == brute_changes(base, deltas)
