"""Tests that every plan with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import build_edge_case_tables
from tests.building import write_tables
from tests.comparing import STATEMENTS, assert_plan_matches_sql
from tests.sessions import LARGE_SCALE_CONF, configured

pytestmark = pytest.mark.parametrize("name", STATEMENTS)


def compare_selected(request, spark, data_dir):
    """Run the class's selected comparisons concurrently, as a single one leaves most cores idle."""
    tests = [test for test in request.session.items if test.cls is request.cls]
    plan_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_plan_matches_sql, spark, data_dir, name)
            for name in plan_names
        }


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def row_counts(cls, request, spark, data_dir):
        return compare_selected(request, spark, data_dir)

    def test_plan_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestOnAwkwardTablesAsAtScale:
    @pytest.fixture(scope="class")
    @classmethod
    def row_counts(cls, request, spark, tmp_path_factory):
        folder = write_tables(
            tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
        )
        with configured(
            spark, LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"}
        ):
            return compare_selected(request, spark, folder)

    def test_plan_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def row_counts(cls, request, spark, tmp_path_factory):
        return compare_selected(
            request, spark, write_tables(tmp_path_factory.mktemp("empty"))
        )

    def test_plan_matches_sql(self, row_counts, name):
        assert row_counts[name].result() == (1 if name == "default_window" else 0)
