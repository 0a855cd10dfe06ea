"""Plan shape: one shuffle for a document fold, no Python evaluation, no cartesian product."""

from docfold.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fold_by_key_is_one_shuffle(spark, sf0001):
    plan = _plan(jobs.nest_tables_by_key(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ObjectHashAggregate" in plan


def test_fold_by_value_is_one_shuffle(spark, sf0001):
    assert _plan(jobs.nest_tables_by_value(spark, sf0001)).count("Exchange hashpartitioning") == 1


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(jobs.nest_tables_by_key(spark, sf0001))
    assert "updated_at" not in plan
    assert "PushedFilters: [IsNotNull(policy_no), IsNotNull(owning_location)" in plan


def test_no_python_or_cartesian_nodes(spark, sf0001):
    for name in ["nest_tables_by_key", "nest_tables_by_value", "left_join_five_tables", "left_join_six_tables",
                 "upsert_merge", "nest_by_key", "nest_by_value", "source_key_profile", "orphan_children",
                 "key_hygiene_report", "by_value_by_key_diff", "daily_load_totals", "load_runs_from_log",
                 "child_fanout_top_policies", "reconcile_source_target", "incremental_refresh_since"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)
