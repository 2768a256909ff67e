"""Check that every query with a reference SQL statement returns exactly the same result."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.background import submit_checks
from tests.comparing import assert_matches_reference_sql
from tests.conftest import LARGE_DATA_SETTINGS
from tillhouse import plans
from tillhouse.session import default_settings


def _get_queries_with_reference_sql() -> dict[str, Callable]:
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for sql_path in Path(module.__file__).parent.glob("*.sql"):
            query = getattr(module, sql_path.stem, None)
            if callable(query) and query.__code__.co_varnames[:2] == (
                "spark",
                "data_dir",
            ):
                queries[sql_path.stem] = query
    return queries


QUERIES = _get_queries_with_reference_sql()

# Queries whose plan changes when a key is skewed or a lookup table is large.
SIZE_SENSITIVE_QUERIES = [
    "cart_to_order_conversion",
    "change_chain_audit",
    "comment_moderation",
    "comment_order_wide",
    "display_click_through",
    "fact_routing",
    "keyword_window",
    "late_record_audit",
    "new_visitor_repair_expiring",
    "order_line_price_as_of",
    "order_status_trail",
    "page_transitions",
    "page_view_window",
    "payment_type_as_of",
    "province_order_window",
    "refund_paid_fact",
    "unpaid_order_alerts",
    "user_dimension_history",
    "visit_sessions",
]


def _compare_all(request, spark, data_dir):
    return submit_checks(
        request,
        lambda name: assert_matches_reference_sql(
            QUERIES[name](spark, data_dir), name, data_dir
        ),
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return _compare_all(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    return _compare_all(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def with_large_data_plans(request, spark, awkward_dir):
    with default_settings(spark, LARGE_DATA_SETTINGS):
        return _compare_all(request, spark, awkward_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_sample_data(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_edge_case_data(on_awkward_data, name):
    on_awkward_data[name].result()


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_matches_reference_sql_with_large_data_plans(with_large_data_plans, name):
    with_large_data_plans[name].result()
