"""Text logs followed while they grow, stack traces put together, and silent hosts. All log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from logsift.operators.containers import assemble_records, state_at
from logsift.sources import lines

ENDS = ["\n", "\r", "\r\n", "\n\n", "\r\r\n"]


def content(seed: int, n: int = 60) -> bytes:
    rng = random.Random(seed)
    words = ["2026-03-01T10:00:00Z start", "2026-03-01T10:00:00.123+02:00 é𝄞", "\tat frame", " padded\u3000", "", "2026-03-01 10:00:00 no record", "x" * 90, "2026-03-01T10:00:00Z "]
    return "".join(rng.choice(words) + rng.choice(ENDS) for _ in range(n)).encode() + b"end\n"


def split(data: bytes) -> list[str]:
    return [part.decode() for part in re.split(rb"\r\n|\r|\n", data)[:-1]]


def plain_records(data: bytes) -> list[tuple]:
    out: list[list] = []
    for number, line in enumerate(split(data), 1):
        time = re.match(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)) ", line)
        if line and (time or not out):
            out.append([number, 1, time and time[1], line[time.end():] if time else line])
        elif line:
            out[-1] = [out[-1][0], out[-1][1] + 1, out[-1][2], f"{out[-1][3]}\n{line}"]
    return sorted(map(tuple, out))


@pytest.mark.parametrize("range_bytes", [11, 150, 1 << 20])
def test_stack_traces_are_joined_across_tasks(spark, scratch, range_bytes):
    lines.register(spark)
    data = {"a": content(8), "b": b"\n\nno time\n" + content(9), "c": b"\n", "d": b"unfinished"}
    for name, text in data.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(text)
    read = spark.read.format(lines.FORMAT).options(**lines.options([*data, "none"], scratch, range_bytes)).load()
    found = sorted(tuple(r) for r in assemble_records(read).collect())
    data["d"] += b"\n"
    assert found == sorted((name, *record) for name, text in data.items() for record in plain_records(text))


def test_no_files(spark, scratch):
    lines.register(spark)
    assert spark.read.format(lines.FORMAT).options(**lines.options(["none"], scratch)).load().count() == 0


def test_state_is_that_of_the_time(spark):
    time = dt.datetime(2026, 3, 1, 10, 30, tzinfo=dt.timezone.utc)
    inventory = [(1, time, "web\timg:1\tUp"), (2, time, "web\timg:2"), (3, time + dt.timedelta(hours=30), "web\timg:3\tExited (1)"), (4, time, " ")]
    events = [(i, name, time + dt.timedelta(minutes=m)) for i, (name, m) in enumerate([("web", -1), ("web", 0), ("web", 29 * 60), ("web", 31 * 60), ("db", 0)])]
    found = state_at(spark.createDataFrame(events, "line_id long, container string, at timestamp"),
                     spark.createDataFrame(inventory, "entry_id long, observed_at timestamp, entry string"), "at")
    assert [tuple(r) for r in found.orderBy("line_id").select("image", "status").collect()] == [
        ("unknown", "unknown"), ("img:2", "unknown"), ("img:2", "unknown"), ("img:3", "Exited (1)"), ("unknown", "unknown")]


def test_small_files_share_tasks():
    small = [lines.ByteRange(f"host-{i}.log", 0, 500) for i in range(10_000)]
    large = [lines.ByteRange("large.log", at, at + lines.RANGE_BYTES) for at in range(0, 3 * lines.RANGE_BYTES, lines.RANGE_BYTES)]
    tasks = lines.share_out([*small, *large], lines.RANGE_BYTES)
    assert [part for task in tasks for part in task.ranges] == small + large
    assert len(tasks) < 20 and all(len(task.ranges) == 1 for task in tasks[-3:])
