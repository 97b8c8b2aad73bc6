"""Limit the memory footprint of long-lived Python workers."""

import ctypes
import gc
import sys

import pyarrow as pa

from cohortmill.runtime import freeze_worker_imports


def release_memory() -> None:
    """Release memory left by earlier tasks in this worker. Arrow and libc each retain their peak allocation."""
    gc.collect()
    freeze_worker_imports()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
