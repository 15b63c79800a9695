"""Tests that Python workers release memory after a kernel finishes."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from chartlake.operators.kernels import with_memory_release


def get_resident_memory_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_kernel_releases_working_memory():
    def kernel(batches):
        temp_arrays = [pa.repeat(value, 500_000) for value in range(50)]
        yield from batches
        temp_arrays.clear()

    baseline_mb = get_resident_memory_mb()
    batch = pa.record_batch({"id": [1]})
    output_batches = with_memory_release(kernel)(iter([batch]))
    assert next(output_batches) == batch
    assert list(output_batches) == []
    assert get_resident_memory_mb() < baseline_mb + 40
