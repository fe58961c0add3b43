"""Tests for manifest-based commits: atomicity, conflicts, long histories and compaction."""

import pytest

from ledgerloom.runtime import run_concurrently
from ledgerloom.sinks.folders import Folder


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for file_name in map(str, range(5)):
        claim_results = run_concurrently(
            spark, lambda content: folder.claim_note(file_name, content), "abcdefgh"
        )
        assert (
            claim_results.count(True) == 1
            and folder.read_note(file_name) == "abcdefgh"[claim_results.index(True)]
        )
    assert sorted(folder.names()) == list("01234")
