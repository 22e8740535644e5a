"""Tests that each exact job matches its SQL definition or brute-force reference implementation."""

import re

import pytest

from clickledger.definitions import has_definition
from clickledger.jobs import discover_jobs
from tests.brute_force import BRUTE_FORCE
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    get_physical_plan,
)

JOBS = discover_jobs()
EXACT_JOBS = sorted(
    name for name in JOBS if has_definition(name) or name in BRUTE_FORCE
)


def check(spark, job_name, input_dir):
    result = JOBS[job_name](spark, str(input_dir))
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython|InPandas", get_physical_plan(result)
    )
    if job_name in BRUTE_FORCE:
        assert_same_rows(result.collect(), BRUTE_FORCE[job_name](input_dir))
    else:
        assert_matches_definition(result, job_name, input_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_sample_tables(spark, sample_data, name):
    check(spark, name, sample_data / "sf0.01")


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_messy_tables_with_hot_keys(splitting_spark, messy, name):
    check(splitting_spark, name, messy)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_empty_tables(spark, empty, name):
    check(spark, name, empty)


@pytest.mark.parametrize(
    "other",
    [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (2, 0.5)], [(1, 0.5), (1, None)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
