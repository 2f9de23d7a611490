from snaplake.session import cluster_conf, run_together


def test_cluster_conf_scales_partitions_with_cores():
    small, large = cluster_conf(8), cluster_conf(8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 24000
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_together_keeps_order_and_raises_failures():
    assert run_together(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]

    def fail():
        raise ValueError("boom")

    try:
        run_together(lambda: 1, fail)
    except ValueError as error:
        assert str(error) == "boom"
    else:
        raise AssertionError("the failure was swallowed")
