"""The command-line runner finds every job that takes a data folder."""

from __future__ import annotations

from ledgerlight.__main__ import jobs, main


def test_list_prints_every_job(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs())
