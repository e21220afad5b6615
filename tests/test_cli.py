"""The command line lists every library job and runs one."""

from __future__ import annotations

import contextlib
import io

from tablewright.__main__ import jobs, main
from tablewright.plans import catalog


def test_list_and_run(spark, sf001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    assert len(out.getvalue().splitlines()) == len(jobs())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["five_star_share", sf001, "--show", "1"]) == 0
    assert "share" in out.getvalue()
