from relform.session import LEAN_CONF, SMALL_GROUPS, bounded_tasks, lean_steps


def test_lean_steps_restore_the_settings(spark):
    before = {name: spark.conf.get(name, None) for name in LEAN_CONF}
    with lean_steps(spark):
        assert {name: spark.conf.get(name) for name in LEAN_CONF} == LEAN_CONF
    assert {name: spark.conf.get(name, None) for name in LEAN_CONF} == before


def test_bounded_tasks_keep_smaller_sizes_and_restore_the_settings(spark):
    reads, groups = SMALL_GROUPS
    before = {name: spark.conf.get(name, None) for name in SMALL_GROUPS}
    try:
        spark.conf.set(reads, "1m")
        with bounded_tasks(spark, SMALL_GROUPS):
            assert (spark.conf.get(reads), spark.conf.get(groups)) == ("1m", SMALL_GROUPS[groups])
        assert (spark.conf.get(reads), spark.conf.get(groups, None)) == ("1m", before[groups])
    finally:
        spark.conf.unset(reads)
