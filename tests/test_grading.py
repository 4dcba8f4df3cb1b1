"""Account tree and grading-standard jobs against SQL, plus hand-built trees."""

import pytest
from pyspark.sql import Row

from campuslens.operators.accounts import account_closure
from campuslens.plans import grading, traffic
from tests.oracle import assert_same

CASES = [
    (grading.account_lookup, grading.ACCOUNT_LOOKUP_SQL),
    (grading.child_accounts_job, grading.CHILD_ACCOUNTS_SQL),
    (grading.account_courses, grading.ACCOUNT_COURSES_SQL),
    (grading.term_courses, grading.TERM_COURSES_SQL),
    (grading.attach_grading_standards, grading.ATTACH_GRADING_STANDARDS_SQL),
    (grading.grading_audit, grading.GRADING_AUDIT_SQL),
    (grading.courses_without_standard, grading.COURSES_WITHOUT_STANDARD_SQL),
    (grading.grading_scheme_entries, grading.GRADING_SCHEME_ENTRIES_SQL),
    (grading.account_subtree, grading.ACCOUNT_SUBTREE_SQL),
    (grading.inherited_grading_standards, grading.INHERITED_GRADING_STANDARDS_SQL),
    (grading.catalog_listing, grading.CATALOG_LISTING_SQL),
    (traffic.account_weekly_requests, traffic.ACCOUNT_WEEKLY_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _accounts(spark, links):
    return spark.createDataFrame([Row(id=i, parent_account_id=p) for i, p in links],
                                 "id bigint, parent_account_id bigint")


def test_closure_of_chain_with_dangling_link(spark):
    # 1 <- 2 <- 3, and 4 points at an account that does not exist
    got = {tuple(r) for r in account_closure(_accounts(
        spark, [(1, None), (2, 1), (3, 2), (4, 99)])).collect()}
    assert got == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (2, 1, 1), (3, 2, 1), (3, 1, 2)}


def test_closure_of_cycle_keeps_shortest(spark):
    # 1 -> 2 -> 3 -> 1 form a cycle
    got = {(r[0], r[1]): r[2] for r in account_closure(_accounts(
        spark, [(1, 2), (2, 3), (3, 1)])).collect()}
    assert len(got) == 9
    assert got[(1, 2)] == 1 and got[(1, 3)] == 2 and got[(1, 1)] == 0
