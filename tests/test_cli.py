"""The command-line entry point lists the jobs and runs one."""

from __future__ import annotations

from marquee.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    for name in ("clean_catalog", "etl_load_catalog", "incremental_catalog_load", "kpi_summary"):
        assert name in listed


def test_runs_a_job_into_a_folder(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/ratings"
    assert main(["summary_by_rating", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cluster_sizing():
    from marquee.session import cluster_conf

    conf = cluster_conf(100 * 1024 ** 4, cores=8000)
    assert conf["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert cluster_conf(10 * 1024 ** 2, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_every_job_is_documented_and_takes_a_source_folder():
    import inspect

    from marquee.plans import jobs

    for name in job_names():
        fn = getattr(jobs, name)
        assert inspect.getdoc(fn), name
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "source_dir"], name
