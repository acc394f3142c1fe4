"""Log files that grow between and during lines, followed across restarts."""

import os
import tempfile

from logmeter.sources.logs import scan_logs
from logmeter.streaming import tail


def append(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as file:
        file.write(data)


def test_lines_are_taken_up_once_complete(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs, store = f"{root}/logs", f"{root}/store"

    def follow():
        tail.follow_files(spark, logs, store)
        return sorted(tuple(r) for r in tail.followed_lines(spark, store).collect())

    text = "first\n\nthé third\r\n".encode()
    append(f"{logs}/a.log", text[:10])
    append(f"{logs}/b.log", b"")
    first = [("a.log", 1, 0, "first"), ("a.log", 2, 6, "")]
    assert follow() == first
    assert follow() == first
    append(f"{logs}/a.log", text[10:] + b"held")
    append(f"{logs}/c.log", b"new\n")
    second = first + [("a.log", 3, 7, "thé third\r"), ("c.log", 1, 0, "new")]
    assert follow() == second
    append(f"{logs}/a.log", b" back\n")
    append(f"{logs}/b.log", b"x" * 200_000 + b"\ny")
    assert follow() == sorted(second + [("a.log", 4, 19, "held back"), ("b.log", 1, 0, "x" * 200_000)])


def test_splits_share_no_line():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [b"l" * (n % 7) for n in range(60)]
    append(f"{root}/a.log", b"\n".join(lines) + b"\nrest")
    for size in (1, 3, 10, 1000):
        reader = tail.GrowingFilesReader({"path": f"file:{root}", "splitBytes": str(size)})
        rows = [row for part in reader.partitions({}, reader.latestOffset()) for row in reader.read(part)]
        assert [row[4].encode() for row in rows] == lines
        assert [row[3] for row in rows] == [sum(len(x) + 1 for x in lines[:i]) for i in range(60)]


def test_lines_reach_spark_in_batches():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append(f"{root}/a.log", b"line\n" * 5000)
    reader = tail.GrowingFiles({"path": f"file:{root}"}).streamReader(None)
    batches = [batch for part in reader.partitions({}, reader.latestOffset()) for batch in reader.read(part)]
    assert [batch.num_rows for batch in batches] == [5000]
    assert batches[0].column("nth").to_pylist() == list(range(1, 5001))


def test_equal_names_in_two_folders_are_two_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append(f"{root}/x/access.log", b"one\ntwo\n")
    append(f"{root}/y/access.log", b"uno\ndos\ntres\n")
    found = sorted((r.line_number, r.line) for r in scan_logs(spark, [f"{root}/x", f"{root}/y"]).collect())
    assert found == [(1, "one"), (1, "uno"), (2, "dos"), (2, "two"), (3, "tres")]
