"""Physical plans have the shape the jobs promise."""

import re
from weft.plans import iplocation, visits, words

from .conftest import plan_text


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_a_broadcast_hash_join(spark, sf):
    plan = _final_plan(iplocation.locate_access_ips(spark, sf))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_top_n_limits_before_the_shuffle(spark, sf):
    plan = plan_text(visits.subject_top_teachers_flat(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_never_shuffle_a_hot_key_alone(spark, sf):
    # de-duplication shuffles on keys that include visit_id, so one teacher
    # holding a large share of visits is spread over many tasks
    plan = plan_text(visits.subject_teacher_counts(spark, sf))
    assert "hashpartitioning(visit_id" in plan
    # distinct addresses are counted per (province, address) first
    distinct_plan = plan_text(iplocation.province_distinct_ips(spark, sf))
    assert "count(distinct" not in distinct_plan.lower()
    assert re.search(r"hashpartitioning\(province#\d+, ip_num#\d+L?", distinct_plan)


def test_the_sql_function_joins_by_bucket(spark, sf):
    plan = _final_plan(iplocation.province_hits_sql_function_job(spark, sf))
    assert "NestedLoop" not in plan and "Python" not in plan
