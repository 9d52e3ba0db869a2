import os

from eventide import cli
from eventide.sources.files import read_lines


def test_run_writes_a_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert cli.main(["run", "top_pages", os.path.join(data_dir, "sf0.001"), "--out", out], spark=spark) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_kmeans_command_over_text_lines(spark, scratch):
    folder = os.path.join(scratch, "points")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.txt"), "w") as fh:
        fh.write("0 0 0\n0.5 0.5 0.5\n1 1 1\n7 7 7\n8 8 8\n9 9 9\n# comment\n")
    out = os.path.join(scratch, "assigned")
    assert cli.main(["kmeans", "--lines", folder, "--out", out, "--seed", "3"], spark=spark) == 0
    lines = sorted(r.value for r in read_lines(spark, out).collect())
    assert lines == ["0 0 0 0", "0.5 0.5 0.5 0", "1 1 1 0", "7 7 7 1", "8 8 8 1", "9 9 9 1"]
