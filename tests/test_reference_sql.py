"""Every query that SQL can state is compared with its DuckDB reference SQL.

The reference SQL lives beside each operator as a ``<QUERY>_SQL`` constant;
the Spark query of the same name is in ``vitrine.queries``. Results are
compared as multisets of rows after normalising numbers, and, where the
query defines an order, row by row.
"""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import inspect
import math
import os
import pkgutil
from collections import Counter

import pytest

import vitrine
from vitrine import queries
from conftest import data_root, duck_for

ORDERED = {
    "orders_by_month",
    "revenue_by_payment",
    "orders_by_status",
    "raw_orders_by_year_month",
    "raw_revenue_by_payment",
    "raw_orders_by_status",
    "rpt_monthly_orders",
    "rpt_payment_revenue",
    "rpt_shipping_status",
    "best_selling_product",
    "avg_ticket_by_customer",
    "top_users_by_orders",
    "units_by_product",
    "sales_by_calendar",
    "fact_orders_by_status",
    "fact_revenue_by_payment",
}


def reference_sql() -> dict[str, str]:
    found = {}
    for mod in pkgutil.walk_packages(vitrine.__path__, "vitrine."):
        module = importlib.import_module(mod.name)
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                query = name[: -len("_SQL")].lower()
                if inspect.isfunction(getattr(queries, query, None)):
                    found[query] = value
    return found


CASES = sorted(reference_sql())


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def test_most_queries_have_reference_sql():
    assert len(CASES) >= 55


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, data_set):
    folder = os.path.join(data_root(), data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {data_set} tables")
    df = getattr(queries, name)(spark, folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    rel = duck_for(folder).sql(reference_sql()[name])
    want = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == list(rel.columns)
    assert Counter(got) == Counter(want)
    if name in ORDERED:
        assert got == want
