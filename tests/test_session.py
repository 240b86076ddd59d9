"""Session sizing and workspace folders."""

from __future__ import annotations

from qualitas.session import sized_conf, workspace


def test_shuffle_width_follows_input_size():
    small = sized_conf(46 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sized_conf(10 * 10**12, cores=4000)
    assert big["spark.sql.shuffle.partitions"] == str(-(-10 * 10**12 // (256 * 2**20)))
    huge = sized_conf(10**16, cores=4000)
    assert huge["spark.sql.shuffle.partitions"] == "37252903"


def test_workspace_is_per_input_folder(spark):
    a = workspace(spark, "/data/a", "job")
    assert a == workspace(spark, "/data/a/", "job")
    assert a != workspace(spark, "/data/b", "job")
    assert a.endswith("/job")
