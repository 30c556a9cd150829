"""Collective communication for teams of barrier tasks that hold a fit's data for a block of rounds.

A Spark job takes about half a second and a barrier call about a second, far longer than computing
one tree level. Team members therefore exchange partial sums through files in the shared directory.
Across machines, each step needs a new file. On a single machine, each member reuses one file.
"""

import logging
import math
import os
import time
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate, chain, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

from wakeline.storage import Location, delete_owned_folders, resolve_in_task
from wakeline.workspace import get_shared_dir

# Fixed and per-member communication overhead, as fractions of a fit's single-task runtime.
_TEAM_COST, _MEMBER_COST = 0.02, 0.015

# Overhead of launching another barrier stage, as a fraction of the same runtime.
_STAGE_COST = 0.03

# Minimum and maximum file polling intervals, and the timeout for a sender, all in seconds.
_SHORTEST_PAUSE = 2e-5
_LONGEST_PAUSE = 0.05
_PATIENCE = 600

# Members on the same machine spin-wait this long, since waking from sleep takes longer than a step.
_SPIN_WAIT_SECONDS = 0.05

# Identifies the machine. Hostnames are unreliable, as containers may share one or have their own.
_BOOT_ID = Path("/proc/sys/kernel/random/boot_id")

# Layout of a reused file: header offsets for even and odd steps, and the minimum payload offset.
_NOTICES, _FIRST_START = (256, 512), 4_096

Message = Sequence[np.ndarray]

# Reads from the payload that a member published in a step, given a byte count and an offset.
_Reader = Callable[[int, int], bytes]


class Team:
    """Communicator for one of ``size`` members. All must make the same calls in the same order."""

    def __init__(self, address: str, member: int, size: int) -> None:
        self.member = member
        self.size = size
        self._step = 0
        fs, folder = resolve_in_task(address)
        self._post = _PerStepFileTransport(fs, folder, member)
        machine_ids = self.gather(_get_machine_id(fs, folder))
        if (machine_ids == machine_ids[0]).all():
            self._post = _LocalFileTransport(
                [self._post.path(n, 0) for n in range(size)], member
            )

    def exchange(self, common: Message, messages: Sequence[Message]) -> list[Message]:
        """Send each member ``common`` plus its own message, and return the messages received.

        All messages must contain the same number of arrays. Messages to the same member may differ
        in array length, but not in dtype or other dimensions.
        """
        arrays = list(chain(common, *messages))
        local_message = messages[self.member]
        start = len(common) + self.member * len(local_message)
        arrays[start : start + len(local_message)] = (
            array[:0] for array in local_message
        )
        indices = [*range(len(common)), *range(start, start + len(local_message))]
        return self._swap(arrays, indices, [*common, *local_message])

    def gather(self, array: np.ndarray) -> np.ndarray:
        """Stack the arrays of all members (all-gather). They must have the same shape."""
        return np.array([received for [received] in self._swap([array], [0], [array])])

    def total(self, array: np.ndarray) -> np.ndarray:
        """Sum the arrays of all members (all-reduce)."""
        return self.gather(array).sum(axis=0)

    def _swap(
        self, arrays: Message, indices: list[int], local_message: Message
    ) -> list[Message]:
        """Publish ``arrays`` and read each peer's at ``indices``, typed like ``local_message``."""
        header_size = 8 * (len(arrays) + 1)
        offsets = np.array(
            [*accumulate((a.nbytes for a in arrays), initial=header_size)], np.int64
        )
        buffers = (
            np.ascontiguousarray(array).data
            for array in (offsets, *arrays)
            if array.size
        )
        self._post.publish(self._step, list(buffers))

        def receive(sender: int) -> Iterator[np.ndarray]:
            read = self._post.wait_for(sender, self._step)
            sender_offsets = memoryview(read(header_size, 0)).cast("q")
            for index, template in zip(indices, local_message):
                n_bytes = sender_offsets[index + 1] - sender_offsets[index]
                payload = read(n_bytes, sender_offsets[index]) if n_bytes else b""
                yield np.frombuffer(payload, template.dtype).reshape(
                    -1, *template.shape[1:]
                )

        received = [
            local_message if n == self.member else list(receive(n))
            for n in range(self.size)
        ]
        self._step += 1
        return received


class _PerStepFileTransport:
    """Transport with one file per member and step, visible on any filesystem only once complete."""

    def __init__(self, fs: FileSystem, folder: str, member: int) -> None:
        self._files = fs
        self._folder = folder
        self._member = member
        fs.create_dir(f"{folder}/{member}")

    def path(self, sender: int, step: int) -> str:
        return f"{self._folder}/{sender}/{step}"

    def publish(self, step: int, buffers: list[memoryview]) -> None:
        path = self.path(self._member, step)
        with self._files.open_output_stream(f"{path}.open", compression=None) as sink:
            for buffer in buffers:
                sink.write(buffer)
        self._files.move(f"{path}.open", path)
        # Every member has published step - 1, so all of them have finished reading step - 2.
        if step > 1:
            self._files.delete_file(self.path(self._member, step - 2))

    def wait_for(self, sender: int, step: int) -> _Reader:
        path = self.path(sender, step)
        _wait_until(
            lambda: self._files.get_file_info(path).type != FileType.NotFound, path
        )
        return self._files.open_input_file(path).read_at


class _LocalFileTransport:
    """Single-machine transport that reuses one file per member, as writes are visible at once."""

    def __init__(self, paths: list[str], member: int) -> None:
        self._paths, self._member = paths, member
        self._sources = [os.open(path, os.O_RDONLY) for path in paths]
        for fd in self._sources:
            weakref.finalize(self, os.close, fd)
        self._last = range(_FIRST_START, _FIRST_START)

    def publish(self, step: int, buffers: list[memoryview]) -> None:
        # Peers may still be reading the previous step's payload, but older ones can be overwritten.
        n_bytes = sum(buffer.nbytes for buffer in buffers)
        start = (
            _FIRST_START
            if _FIRST_START + n_bytes <= self._last.start
            else self._last.stop
        )
        self._last = range(start, start + n_bytes)
        with open(self._paths[self._member], "r+b") as sink:
            sink.seek(start)
            sink.writelines(buffers)
            sink.seek(_NOTICES[step % 2])
            sink.write(start.to_bytes(8))
            sink.flush()
            sink.write(_commit_marker(step))

    def wait_for(self, sender: int, step: int) -> _Reader:
        fd = self._sources[sender]
        header_offset = _NOTICES[step % 2]
        marker = _commit_marker(step)
        _wait_until(
            lambda: os.pread(fd, 1, header_offset + 8) == marker,
            self._paths[sender],
            _SPIN_WAIT_SECONDS,
        )
        start = int.from_bytes(os.pread(fd, 8, header_offset))
        return lambda n_bytes, offset: os.pread(fd, n_bytes, start + offset)


def _commit_marker(step: int) -> bytes:
    """Return the marker written last in a step. It is a single byte to rule out partial reads."""
    return (step % 255 + 1).to_bytes()


def _get_machine_id(fs: FileSystem, folder: str) -> np.ndarray:
    """Return an ID shared only by members that access ``folder`` through the same page cache."""
    machine_id = uuid.uuid4()
    if isinstance(fs, LocalFileSystem) and os.access(_BOOT_ID, os.R_OK):
        machine_id = uuid.uuid5(
            uuid.NAMESPACE_OID, f"{_BOOT_ID.read_text()} {os.stat(folder).st_dev}"
        )
    return np.frombuffer(machine_id.bytes, np.uint8)


def _wait_until(
    is_written: Callable[[], bool], path: str, spin_seconds: float = 0.0
) -> None:
    start = time.monotonic()
    while not is_written():
        elapsed = time.monotonic() - start
        if elapsed > _PATIENCE:
            raise TimeoutError(f"no task has written {path}")
        if elapsed < spin_seconds:
            os.sched_yield()
        else:
            time.sleep(min(_SHORTEST_PAUSE + elapsed / 20, _LONGEST_PAUSE))


def best_team_size(sizes: range, n_fits: int, n_slots: int) -> int:
    """Return the team size in ``sizes`` with the lowest estimated runtime on ``n_slots`` cores."""
    feasible_sizes = (size for size in sizes if size <= n_slots)
    return min(
        feasible_sizes,
        key=lambda size: _estimate_duration(size, n_fits, n_slots),
        default=1,
    )


def plan_teams(sizes: range, n_fits: int, n_slots: int) -> dict[int, int]:
    """Return the number of fits per team size. Fits in a partial last wave may get larger teams."""
    plans = [{best_team_size(sizes, n_fits, n_slots): n_fits}]
    for size, larger_size in combinations(
        (size for size in sizes if 1 < size <= n_slots), 2
    ):
        if 0 < (n_remaining := n_fits % (n_slots // size)) < n_fits:
            plans.append({size: n_fits - n_remaining, larger_size: n_remaining})

    def estimate_plan_duration(plan: dict[int, int]) -> float:
        return sum(
            _estimate_duration(*stage, max(n_slots, 1)) + _STAGE_COST
            for stage in plan.items()
        )

    return min(plans, key=estimate_plan_duration)


def _estimate_duration(size: int, n_fits: int, n_slots: int) -> float:
    communication_cost = (_TEAM_COST + size * _MEMBER_COST) * (size > 1)
    return math.ceil(n_fits / (n_slots // size)) * (1 / size + communication_cost)


def count_slots(spark: SparkSession) -> int:
    """Return the current task limit for a barrier stage.

    Returns 0 under dynamic allocation, where Spark does not support barrier execution.
    """
    sc = spark.sparkContext
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    # Default parallelism is only a setting, and a stage with more tasks than slots never starts.
    jvm_context = sc._jsc.sc()
    profile = jvm_context.resourceProfileManager().defaultResourceProfile()
    return min(sc.defaultParallelism, jvm_context.maxNumConcurrentTasks(profile))


@contextmanager
def meeting_place(spark: SparkSession) -> Iterator[str]:
    """Yield the address of a temporary directory for team communication, and delete it on exit."""
    folder = Location(spark, get_shared_dir(spark)).new_child(
        f"teams-{uuid.uuid4().hex}"
    )
    try:
        yield folder.make_folder()
    finally:
        delete_owned_folders([folder])


def tasks_can_access_shared_folder(spark: SparkSession) -> bool:
    """Check whether a task can write to the shared directory via Arrow, without Hadoop config."""

    def probe_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            fs, folder = resolve_in_task(address)
            fs.open_output_stream(f"{folder}/{uuid.uuid4().hex}").close()
        except (OSError, pa.ArrowException) as error:
            yield pa.record_batch({"problem": [str(error)]})

    with meeting_place(spark) as address:
        errors = (
            spark.range(1, numPartitions=1)
            .mapInArrow(probe_access, "problem STRING")
            .collect()
        )
    for [message] in errors:
        logging.getLogger("wakeline").warning(
            "boosted fits cannot use teams: %s", message
        )
    return not errors
