"""The command line lists every report runnable over a data folder and runs one."""

from stridekit import cli
from stridekit.session import DEFAULT_CONF


def test_report_over_a_folder(spark, sf0001, tmp_path):
    saved = {k: spark.conf.get(k, None) for k in DEFAULT_CONF}
    out = str(tmp_path / "trend")
    try:
        assert cli.main(["report", "weekly_distance_trend", sf0001, "--out", out]) == 0
    finally:  # the command line applies its settings to the running session; undo them
        for k, v in saved.items():
            if k.startswith("spark.ui"):
                continue
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spark.read.parquet(out).count() > 0
