"""Plan checks: built-in expressions only, pushed filters, limits before shuffles."""

from nextproduct.plans import extract_jobs, history_jobs, serving_jobs, training_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_use_no_python_udf(spark, small_dir):
    for job in (extract_jobs.clean_subscriptions, history_jobs.build_histories, training_jobs.transition_counts):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_pushes_the_spare_field_filter_and_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(extract_jobs.clean_subscriptions(spark, small_dir))
    assert "PushedFilters: [IsNull(spare_field)" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_histories_cut_each_customer_before_the_shuffle(spark, small_dir):
    plan = _plan(history_jobs.build_histories(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 4


def test_row_level_jobs_read_only_needed_columns(spark, small_dir):
    plan = _plan(extract_jobs.normalize_status(spark, small_dir))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "monthly_price" not in read and "status" in read


def test_training_broadcasts_the_level_totals(spark, small_dir):
    ranked = training_jobs.ranked(spark, small_dir)
    assert "BroadcastHashJoin" in _plan(ranked) or "BroadcastExchange" in _plan(ranked)


def test_serving_plan_has_no_cartesian_product(spark, small_dir):
    for df in (serving_jobs.recommend_wide(spark, small_dir), training_jobs.ranked(spark, small_dir)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_window_runs_in_a_single_partition(spark, small_dir):
    for job in (extract_jobs.clean_subscriptions, history_jobs.build_histories, training_jobs.transition_shares,
                serving_jobs.recommend_wide, history_jobs.prefix_key_collisions):
        assert "SinglePartition" not in _plan(job(spark, small_dir))


def _jobs_run(spark, action) -> int:
    sc = spark.sparkContext
    group = f"count-{id(action)}"
    sc.setJobGroup(group, "count jobs")
    try:
        action()
        return len(sc.statusTracker().getJobIdsForGroup(group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_training_job_count_does_not_grow_with_keys(spark, small_dir):
    import os

    bigger = os.path.join(os.path.dirname(small_dir), "sf0.01")
    counts = []
    for tables in (small_dir, bigger):
        keys = training_jobs.ranked(spark, tables).count()
        counts.append((keys, _jobs_run(spark, lambda t=tables: training_jobs.ranked(spark, t).write.format("noop").mode("overwrite").save())))
    (small_keys, small_jobs), (big_keys, big_jobs) = counts
    assert big_keys > 2 * small_keys
    # A handful of jobs whatever the number of keys, never one per key;
    # adaptive execution may add a stage job or two.
    assert big_jobs <= small_jobs + 5 and big_jobs < 40
