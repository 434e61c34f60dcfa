"""The command-line runner."""

import os

from weft.__main__ import available_jobs, main


def test_lists_and_runs_a_job(spark, data_root, tmp_dir, capsys):
    jobs = available_jobs()
    assert {"teacher_ranking_report", "province_hits_job", "word_count_job",
            "stream_teacher_counts", "kafka_late_messages"} <= set(jobs)
    assert main(["list"]) == 0
    assert "teacher_ranking_report" in capsys.readouterr().out
    out = os.path.join(tmp_dir, "report")
    assert main(["teacher_ranking_report", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["subject", "teacher", "counts", "sub_rk", "g_rk"]
