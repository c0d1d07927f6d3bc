"""Tests for releasing memory between jobs."""

import re
from pathlib import Path

from ghg_ledger.llm.batches import clean_up_finished_jobs


def get_resident_bytes(spark):
    status = Path(
        f"/proc/{spark._jvm.ProcessHandle.current().pid()}/status"
    ).read_text()
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) << 10


def test_cleanup_releases_freed_off_heap_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    clean_up_finished_jobs()
    blocks = [platform.allocateMemory(block_size) for _ in range(3000)]
    for block in blocks:
        platform.setMemory(block, 1, block_size)
    # Keep every 50th block allocated so the allocator cannot trim its heap automatically.
    for block in {*blocks} - {*blocks[::50]}:
        platform.freeMemory(block)
    rss_before = get_resident_bytes(spark)
    clean_up_finished_jobs()
    released_bytes = rss_before - get_resident_bytes(spark)
    for block in blocks[::50]:
        platform.freeMemory(block)
    assert released_bytes > len(blocks) * block_size / 2
