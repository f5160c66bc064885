"""Tests that task output files are written atomically when attempts fail or are retried."""

import pytest

from afterbell.llm import task_files


def test_failed_attempt_publishes_nothing_and_retry_overwrites_file(tmp_path):
    with pytest.raises(KeyboardInterrupt), task_files.published(
        tmp_path.as_uri(), "part"
    ) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert list(tmp_path.glob("[!.]*")) == []

    for _ in range(2):
        with task_files.published(tmp_path.as_uri(), "part") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
