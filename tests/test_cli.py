"""The command line lists every job and runs one to Parquet."""

from __future__ import annotations

import os
import tempfile

from tiffin import jobs
from tiffin.__main__ import available_jobs, main
from tiffin.streaming import jobs as streams


def test_every_job_is_listed():
    defined = {name.removesuffix("_job") for module in (jobs, streams) for name in vars(module) if name.endswith("_job")}
    assert set(available_jobs()) == defined
    assert {"top_restaurant_per_city", "report_suite", "stream_order_feed_restart", "dish_pair_affinity"} <= defined


def test_run_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="tiffin-cli-"), "slots")
    assert main(["run", "time_slots_labelled", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 13
