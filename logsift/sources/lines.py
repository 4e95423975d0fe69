"""A Spark source of lines in plain text files, also of files that are still being written.

Files are read in byte ranges, so a large one is shared out over many tasks. A line belongs to
the range that holds the first byte of its line end; a range that starts within a line looks
back for the line's beginning. Where a file is cut therefore changes nothing, be it for tasks
or because a stream reads it while it grows.

``register`` makes the format ``log_lines`` known to a session::

    lines.register(spark)
    spark.read.format("log_lines").options(**lines.options(files, folder)).load()
    spark.readStream.format("log_lines").options(**lines.options(files, folder)).load()
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "log_lines"
RANGE_BYTES = 64 << 20
LOOK_BACK_BYTES = 1 << 16
OPEN_BYTES = 1 << 16  # opening a file takes about as long as reading so much
ROWS_PER_BATCH = 10_000
LINE_END = re.compile(rb"\r\n|\r|\n")
# range_start and line_in_range (from 1) number a file's lines without reading it from the beginning.
SCHEMA = "source string, range_start long, line_in_range long, timestamp timestamp, line string"
ARROW_SCHEMA = pa.schema([("source", pa.string()), ("range_start", pa.int64()), ("line_in_range", pa.int64()),
                          ("timestamp", pa.timestamp("us", "UTC")), ("line", pa.string())])


def options(files: Sequence[str], folder: str = "", range_bytes: int = RANGE_BYTES) -> dict[str, str]:
    """Options of the source: files below ``folder`` (a path or the address of a store), each named as in ``source``."""
    return {"files": json.dumps(list(files)), "folder": folder, "range_bytes": str(range_bytes)}


def register(spark: SparkSession) -> None:
    spark.dataSource.register(LogLines)


@dataclass
class ByteRange:
    """Bytes ``start`` to ``end`` of a file; ``last`` if a line without an end is to be read there as well."""

    source: str
    start: int
    end: int
    last: bool = False


def line_start(file, start: int) -> int:
    """Where the line that holds byte ``start`` begins."""
    at = start
    while at > 0:
        before = max(0, at - LOOK_BACK_BYTES)
        file.seek(before)
        block = file.read(at - before)
        end = max(block.rfind(b"\n"), block.rfind(b"\r"))
        if end >= 0:
            return before + end + 1
        at = before
    return 0


def lines_in_range(file, part: ByteRange) -> list[str]:
    """Lines whose end begins in the range. Bytes that are no UTF-8 are replaced."""
    first = line_start(file, part.start)
    file.seek(max(0, first - 1))
    data = file.read(part.end - max(0, first - 1))
    before, data = (data[:1], data[1:]) if first else (b"", data)
    if before == b"\r" and data[:1] == b"\n":  # the second half of a line end that the range before has counted
        data = data[1:]
    found = LINE_END.split(data)
    rest = found.pop()
    if part.last and rest:
        found.append(rest)
    return [line.decode("utf-8", "replace") for line in found]


@dataclass
class SharedTask(InputPartition):
    """Ranges that one task reads, one after another."""

    ranges: list[ByteRange]


def share_out(ranges: Iterable[ByteRange], most_bytes: int) -> list[SharedTask]:
    """Give each task ranges of ``most_bytes`` in all, so that many small files don't need a task each."""
    tasks, room = [], 0
    for part in ranges:
        cost = part.end - part.start + OPEN_BYTES
        if not tasks or cost > room:
            tasks.append(SharedTask([]))
            room = most_bytes
        tasks[-1].ranges.append(part)
        room -= cost
    return tasks


class FileRanges:
    """What reading at once and reading as a stream have in common."""

    def __init__(self, options: dict[str, str]) -> None:
        self.files, self.folder, self.range_bytes = json.loads(options["files"]), options["folder"], int(options["range_bytes"])

    def _open(self, sources: Sequence[str]) -> Iterator[tuple[fs.FileSystem, str]]:
        """The store and the path there of each file."""
        if self.folder:
            system, folder = fs.FileSystem.from_uri(self.folder)
            return ((system, f"{folder.rstrip('/')}/{source.lstrip('/')}") for source in sources)
        return (fs.FileSystem.from_uri(source) for source in sources)

    def sizes(self) -> dict[str, int]:
        """Present size of every listed file that exists."""
        infos = {source: system.get_file_info(path) for source, (system, path) in zip(self.files, self._open(self.files))}
        return {source: info.size for source, info in infos.items() if info.type == fs.FileType.File}

    def ranges(self, start: dict[str, int], end: dict[str, int], whole: bool) -> list[SharedTask]:
        shrunk = [source for source, size in end.items() if size < start.get(source, 0)]
        if shrunk:
            raise ValueError(f"files became shorter while they were followed: {shrunk[:5]}")
        return share_out((ByteRange(source, at, min(at + self.range_bytes, size), whole and at + self.range_bytes >= size)
                          for source, size in end.items() for at in range(start.get(source, 0), size, self.range_bytes)), self.range_bytes)

    def read(self, partition: SharedTask) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in ARROW_SCHEMA]
        for part, (system, path) in zip(partition.ranges, self._open([part.source for part in partition.ranges])):
            with system.open_input_file(path) as file:
                found = lines_in_range(file, part)
            now = time.time_ns() // 1_000
            for first in range(0, len(found), ROWS_PER_BATCH):
                lines = found[first:first + ROWS_PER_BATCH]
                n = len(lines)
                for column, values in zip(columns, ([part.source] * n, [part.start] * n, range(first + 1, first + n + 1), [now] * n, lines)):
                    column.extend(values)
                if len(columns[0]) >= ROWS_PER_BATCH:
                    yield _batch(columns)
                    columns = [[] for _ in ARROW_SCHEMA]
        if columns[0]:
            yield _batch(columns)


def _batch(columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ARROW_SCHEMA.types)], schema=ARROW_SCHEMA)


class LinesAtOnce(FileRanges, DataSourceReader):
    """All lines that the files hold now; a last line needs no line end."""

    def partitions(self) -> list[SharedTask]:
        return self.ranges({}, self.sizes(), whole=True) or [SharedTask([])]


class GrowingLines(FileRanges, DataSourceStreamReader):
    """Lines as they are finished. The offset is the size of each file; files may appear later."""

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        return self.sizes()

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[SharedTask]:
        return self.ranges(start, end, whole=False)


class LogLines(DataSource):
    """The format ``log_lines``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LinesAtOnce:
        return LinesAtOnce(self.options)

    def streamReader(self, schema) -> GrowingLines:
        return GrowingLines(self.options)
