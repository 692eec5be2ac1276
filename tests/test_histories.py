"""Past states, trusted orders and proper category names, checked against plain Python. Input rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comparing import normalise, rows_of, tables_root
from edge_rows import edge_orders
from orderflow.operators.changes import merge_changes
from orderflow.operators.history import STATE_COLUMNS, carry_forward, change_history, state_at
from orderflow.operators.spelling import standard_names, with_standard_names
from orderflow.operators.trusted import judged_rows, kept_rows, lower_categories, one_row_per_order
from orderflow.plans import history_jobs
from orderflow.schema import CHANGE_SCHEMA, EVENT_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from orderflow.sources.feed import parse_feed, quarantine_feed
from orderflow.sources.tables import read_table
from orderflow.sources.writers import latest_run


def _change(cid, key, op, day, hour=0, **values):
    row = dict.fromkeys(CHANGE_SCHEMA.names) | {"change_id": cid, "order_id": key, "op": op,
                                                "changed_at": dt.datetime(2025, 2, day, hour)} | values
    return tuple(row[c] for c in CHANGE_SCHEMA.names)


def test_history_restarts_after_deletes(spark):
    changes = spark.createDataFrame([
        _change(1, "A", "I", 1, status="Open", region="West"), _change(2, "A", "U", 1, 5, status="Shipped"),
        _change(3, "A", "D", 3), _change(4, "A", "U", 4, quantity=7), _change(4, "A", "U", 4, quantity=7),
        _change(5, "B", "U", 2, status="Open"), _change(6, "B", "D", 2),  # deleted at the same moment
        _change(7, "B", "D", 5), _change(8, "B", "I", 5, region="East"),  # restored at the same moment
    ], CHANGE_SCHEMA)
    got = {(r.order_id, r.valid_from.day, r.valid_from.hour): r for r in change_history(changes).collect()}
    assert set(got) == {("A", 1, 0), ("A", 1, 5), ("A", 4, 0), ("B", 5, 0)}
    assert (got["A", 1, 5].status, got["A", 1, 5].region, got["A", 1, 5].valid_to.day) == ("Shipped", "West", 3)
    assert (got["A", 4, 0].status, got["A", 4, 0].quantity, got["A", 4, 0].valid_to) == (None, 7, None)
    assert got["B", 5, 0].region == "East"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_states_agree_with_the_merge(spark, scale):
    tables_dir = os.path.join(tables_root(), scale)
    changes, orders = (read_table(spark, tables_dir, t) for t in ("order_changes", "erp_orders"))
    unknown = changes.join(orders.select("order_id"), "order_id", "left_anti")
    merged = merge_changes(orders.limit(0), unknown).select("order_id", *STATE_COLUMNS)
    latest = change_history(unknown).where("valid_to is null").select("order_id", *STATE_COLUMNS)
    assert rows_of(latest) == rows_of(merged) and not merged.isEmpty()


def test_states_at_events_of_a_hot_order_match_a_nested_loop(spark):
    rng = random.Random(3)
    changes = [_change(i, "hot" if i % 3 else f"o{i % 7}", rng.choice("IUUUD"), rng.randrange(1, 20), rng.randrange(24))
               for i in range(300)]
    at = CHANGE_SCHEMA.names.index("status")
    changes = [c if c[2] == "D" else c[:at] + (rng.choice(["Open", "Shipped", None]),) + c[at + 1:] for c in changes]
    events = [(i, rng.choice(["hot", "o1", "none"]), "created", rng.choice([None, dt.datetime(2025, 2, rng.randrange(1, 25), 3)]),
               dt.datetime(2025, 3, 1), "x") for i in range(200)]
    state, since = {}, {}
    for event in events:
        past = sorted((c[3], c[0], c) for c in set(changes) if c[1] == event[1] and event[3] and c[3] <= event[3])
        alive = [c for *_, c in past]
        alive = alive[max((i + 1 for i, c in enumerate(alive) if c[2] == "D"), default=0):]
        state[event[0]] = next((c[at] for c in reversed(alive) if c[at] is not None), None)
        since[event[0]] = alive[-1][3] if alive else None
    both = [spark.createDataFrame(rng.sample(rows * 2, 2 * len(rows)), schema)
            for rows, schema in ((events, EVENT_SCHEMA), (changes, CHANGE_SCHEMA))]
    got = state_at(*both).collect()
    assert len(got) == len(events)
    assert {r.event_id: r.status for r in got} == state
    assert {r.event_id: r.known_since for r in got} == since


def test_carrying_forward_spreads_a_key_over_days(spark):
    rows = spark.range(4000).select(F.lit("hot").alias("k"), F.col("id").cast("timestamp").cast("timestamp_ntz").alias("t0"), "id") \
        .select("k", (F.col("t0") + F.make_dt_interval("id")).alias("t"), F.when(F.col("id") % 900 == 0, F.col("id")).alias("v"), "id")
    got = carry_forward(rows, "k", "t", ["id"], ["v"], following="next")
    assert got.where("v != id - id % 900 or v is null").isEmpty()
    assert got.where("next is null").count() == 1
    assert "_day" in got._jdf.queryExecution().optimizedPlan().toString()


def _trusted(sources, changes) -> dict:
    """The trusted rows, one order at a time."""
    best = {}
    for row in judged_rows(sources, changes).where(F.size("reasons") == 0).select(*ORDER_COLUMNS).collect():
        row = row.asDict() | {"category": row.category and row.category.lower()}
        rank = [(v is not None, v) if v is not None else (False,) for v in (row["invoice_date"], *row.values())]
        if row["order_id"] not in best or rank > best[row["order_id"]][0]:
            best[row["order_id"]] = (rank, tuple(row.values()))
    return Counter(tuple(normalise(v) for v in row) for _, row in best.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trusted_orders(spark, tmp_path, scale):
    tables_dir = os.path.join(tables_root(), scale)
    orders, lines, changes = (read_table(spark, tables_dir, t) for t in ("erp_orders", "order_feed", "order_changes"))
    built = history_jobs.trusted_orders_build(spark, tables_dir, str(tmp_path))
    want = _trusted([orders, parse_feed(lines)], changes)
    assert rows_of(built) == want
    run = latest_run(spark, f"{tmp_path}/trusted_orders_build")
    held, rejected = (spark.read.parquet(f"{run}/{t}") for t in ("quarantine", "rejected_lines"))
    assert held.where("size(reasons) = 0").isEmpty() and not held.isEmpty()
    assert rows_of(rejected) == rows_of(quarantine_feed(lines))
    # Copies, other cases and another order of the rows change nothing.
    other = orders.unionByName(orders.withColumn("category", F.upper("category"))).orderBy(F.rand(1))
    again = one_row_per_order(judged_rows([other, parse_feed(lines)], changes.unionByName(changes)).where(F.size("reasons") == 0))
    if scale == "sf0.001":  # elsewhere, some letters have no way back from upper case
        assert rows_of(again) == want


def test_trusted_rows_are_never_mixed(spark):
    edge = edge_orders(spark)
    judged = judged_rows([edge], spark.createDataFrame([], CHANGE_SCHEMA))
    assert {tuple(r.reasons) for r in judged.where("order_id is null").collect()} == {
        ("missing_order_id",), ("missing_order_id", "bad_dates")}
    rows = one_row_per_order(judged.where(F.size("reasons") == 0))
    assert sorted(r.order_id for r in rows.collect()) == ["A", "B", "G", "H"]
    assert one_row_per_order(edge.limit(0)).isEmpty()


def test_trusted_rows_are_chosen_where_the_changes_were_applied(spark):
    tables_dir = os.path.join(tables_root(), "odd")
    orders, changes = (read_table(spark, tables_dir, t) for t in ("erp_orders", "order_changes"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send whole
    try:
        judged = judged_rows([orders.unionByName(orders)], changes)
        kept = kept_rows(judged)
        exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (judged, kept)]
        assert exchanges[0] == exchanges[1] > 0
        clean = F.size("reasons") == 0
        assert rows_of(lower_categories(kept.where(clean))) == rows_of(one_row_per_order(judged.where(clean)))
        assert rows_of(kept.where(~clean)) == rows_of(judged.where(~clean))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _close(a: str, b: str) -> bool:
    """One letter added, left out or replaced, or two neighbours swapped."""
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    wrong = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in edits or wrong or a in {b[:i] + b[i + 1:] for i in range(len(b))})


def _names(counts: Counter) -> dict:
    forms, spelling = Counter(), defaultdict(list)
    for raw, n in counts.items():
        forms[raw.strip().lower()] += n
        spelling[raw.strip().lower()].append((-n, raw))
    target = {}
    for form, weight in forms.items():
        near = [(-w, other) for other, w in forms.items() if w >= 10 * weight and _close(form, other)]
        if near:
            target[form] = min(near)[1]
    out = {}
    for raw, n in counts.items():
        form = own = raw.strip().lower()
        while form in target:
            form = target[form]
        out[raw] = (n, min(spelling[form])[1], own in target)
    return out


def test_typing_errors_find_their_name(spark, tmp_path):
    counts = Counter({"Dairy": 1000, "dairy ": 30, "Diary": 50, "DIARY": 2, "Diarry": 3, "Dary": 9, "Fairy": 400, "Fary": 1,
                      "Café": 100, "Cafe": 5, "Cefa": 1, "": 20, "x": 2, "é": 1, "Bakery": 9, "Bakeyr": 1, "aab": 100, "aba": 4,
                      "x" * 300: 40, "x" * 299 + "y": 2})
    df = spark.createDataFrame([(k, 1) for k, n in counts.items() for _ in range(n)] + [(None, 1)], "category string, raw int")
    names = standard_names(df, f"{tmp_path}/work")
    assert {r[0]: tuple(r)[1:] for r in names.collect()} == _names(counts)
    fixed = with_standard_names(df, names)
    assert fixed.columns == df.columns and fixed.count() == df.count()
    assert fixed.where("category = 'Dairy'").count() == 1000 + 30 + 50 + 2 + 3 + 9
    assert standard_names(df.limit(0), f"{tmp_path}/none").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_categories_of_the_order_table(spark, scale):
    tables_dir = os.path.join(tables_root(), scale)
    orders = read_table(spark, tables_dir, "erp_orders").where("category is not null")
    counts = Counter({r.category: r["count"] for r in orders.groupBy("category").count().collect()})
    got = history_jobs.category_standardisation(spark, tables_dir)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _names(counts)
