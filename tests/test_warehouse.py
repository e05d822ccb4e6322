"""The star of retail tables over several loads, and stock levels against every window."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from bizlens.plans import warehouse
from bizlens.plans.retail import prepare_order_lines
from bizlens.sources.tables import read_table


def test_star_gives_every_line_back_and_keeps_its_keys(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "order_lines")
    root = str(tmp_path / "star")

    def tables() -> dict[str, set]:
        return {t: {tuple(r) for r in spark.read.parquet(f"{root}/{t}").collect()} for t in (*warehouse.DIMENSIONS, "lines")}

    warehouse.load_star(lines.filter("row_id % 3 = 0"), root)
    first = tables()
    counts = {r.table_name: r.rows for r in warehouse.load_star(lines, root).collect()}
    second = tables()
    assert all(first[t] < second[t] or (t == "places" and first[t] <= second[t]) for t in first)
    warehouse.load_star(lines, root)
    assert tables() == second and counts == {t: len(rows) for t, rows in second.items()}
    for table, (_, cols) in warehouse.DIMENSIONS.items():
        assert len({r[0] for r in second[table]}) == len({r[1:] for r in second[table]}) == len(second[table])

    joined = spark.read.parquet(f"{root}/lines")
    for table, (key, _) in warehouse.DIMENSIONS.items():
        joined = joined.join(spark.read.parquet(f"{root}/{table}"), key)
    whole = prepare_order_lines(lines).dropDuplicates(["row_id"])
    back = joined.select(*whole.columns)
    assert back.count() == whole.count() and back.exceptAll(whole).isEmpty()


@pytest.mark.parametrize("span", [90, 14, 9])
def test_stock_levels_equal_a_look_at_every_window(spark, span):
    rng = random.Random(span)
    start = dt.date(2024, 2, 1)
    orders = [(i, rng.choice("pqr"), rng.choice(["East", "West"]), rng.randrange(span), rng.randint(0, 9)) for i in range(40)]
    orders += [(100, "s", "East", 0, 5), (101, "s", "East", span - 1, 7), (102, None, "East", 3, 1)]
    rows = [(i, p, r, (start + dt.timedelta(d)).strftime("%d/%m/%Y"), q) for i, p, r, d, q in orders] + [(103, "t", "East", "31/02/2024", 4)]
    lines = spark.createDataFrame(rows + rows[:9], "row_id long, product_id string, region string, order_date string, quantity int")
    others = {c: F.lit(None).cast("string") for c in (
        "order_id", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "state", "category", "sub_category", "product_name", "loaded_at")}
    lines = lines.withColumns(others | {c: F.lit(None).cast("double") for c in ("sales", "discount", "profit")})
    want = {}
    for pair in {o[1:3] for o in orders if o[1]}:
        demand = sorted(sum(q for _, p, r, d, q in orders if (p, r) == pair and s <= d < s + 14) for s in range(max(span - 13, 1)))
        stock = demand[math.ceil(0.95 * len(demand) - 1e-9) - 1]
        want[pair] = (stock, sum(x > stock for x in demand))
    assert {(r.product_id, r.region): (r.stock, r.short_windows) for r in warehouse.stock_levels(lines).collect()} == want
