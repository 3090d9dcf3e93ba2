import mmap
import platform
from pathlib import Path

import pytest

from logvigil.llm.memory import releasing


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can trim its heap"
)
def test_completed_task_returns_freed_memory_to_os():
    retained_blocks = []

    @releasing
    def task(batches):
        blocks = [b"x" * 2**15 + bytes(n % 2) for n in range(4_096)]
        # Retain every 64th block to fragment the heap so it cannot shrink automatically.
        retained_blocks.extend(blocks[63::64])
        del blocks
        yield resident_bytes()

    (rss_during_task,) = task(iter([]))
    assert rss_during_task - resident_bytes() > 64 * 2**20
