"""Arrow batching by byte size instead of row count, so that task memory usage is independent of text length."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.llm.arrays import lengths_to_offsets, run_start_mask, slice_by_size

BATCH_BYTES = 1 << 20
# Fixed per-row overhead, so that batches of empty values are also bounded.
_ROW_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    Each task holds several off-heap copies of a batch, which is 64 MB by default. The setting is read at execution
    time, so it must remain set after the call that builds the plan returns.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if not pa.types.is_list(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    lengths = values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(values.type.value_type):
        return lengths * values.type.value_type.byte_width
    return np.diff(
        lengths_to_offsets(_byte_sizes(values.flatten()))[lengths_to_offsets(lengths)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_size(
            _byte_sizes(batch[column]) + _ROW_BYTES, max_bytes
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``, for work that benefits from large batches."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    group_key: str,
    column: str,
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but keep adjacent rows with the same ``group_key`` in one batch.

    The caller is responsible for bounding the group size.
    """
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = np.append(
            np.flatnonzero(run_start_mask(batch[group_key].to_numpy())), len(batch)
        )
        group_sizes = np.add.reduceat(
            _byte_sizes(batch[column]) + _ROW_BYTES, offsets[:-1]
        )
        chunks = [
            batch[offsets[span.start] : offsets[span.stop]]
            for span in slice_by_size(group_sizes, max_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def apply_batched(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to a text or list column in batches of at most ``max_bytes``, or of one oversized value."""

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Arrow's default allocator retains freed memory, which accumulates in a worker reused across many stages.
        pa.set_memory_pool(pa.system_memory_pool())
        for values in arrays:
            for row_slice in slice_by_size(_byte_sizes(values) + _ROW_BYTES, max_bytes):
                yield kernel(values[row_slice])
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_kernel, result_type)(column)


def _trim_native_heap(spark: SparkSession) -> None:
    """Release free pages in the JVM's native heap to the OS. No-op if the JVM does not support the command."""
    java = spark._jvm.java
    mbean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    ).toArray()
    # The platform MBean server's implementation class is not exported, so the call must go through its interface.
    methods = java.lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )


def clean_up_finished_jobs() -> None:
    """Trigger a driver JVM garbage collection to clean up finished jobs, which Spark only does every 30 minutes.

    This frees their shuffle files and broadcasts, and returns the heap used for query planning to the OS. Native
    memory used for compilation and compression is also trimmed, since garbage collection does not release it.
    """
    if spark := SparkSession.getActiveSession():
        spark._jvm.System.gc()
        _trim_native_heap(spark)


@contextmanager
def returning_memory() -> Iterator[None]:
    """On exit, release to the OS any Arrow or NumPy memory freed in the block, e.g. while building a model.

    JVM memory is cleaned up on entry, since the JVM runs on the same machine.
    """
    clean_up_finished_jobs()
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        # Only the default pool can be released. While that is the system pool, this also trims NumPy's heap.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(previous_pool)


class _PickleByValue:
    """Serializes a value along with its class definitions using cloudpickle, and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size without requiring this package to be installed on the executors.

    Workers reuse the model across tasks, including any state it has cached.
    """
    # Arrow retains memory freed while building the model. Release it, since it is no longer needed.
    pa.default_memory_pool().release_unused()
    return spark.sparkContext.broadcast(_PickleByValue(model))
