"""The streaming jobs equal their batch counterparts for any split of the input
into micro-batches, also when the stream is stopped and restarted between
batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import compare as C
from teamscore.plans import audits, ledger, rescore, standings
from teamscore.sources import publish as P
from teamscore.sources.schemas import PLAYER_SCHEMAS, SCHEMAS
from teamscore.streaming import ledger_stream, live_rescore, live_standings, progress_stream


def split_archive(src: Path, streamed: str, parts: int, scratch: Path) -> tuple[Path, list[Path]]:
    """Copy an archive, with table ``streamed`` cut in file order into ``parts``
    files. Returns the new archive and the cut files, not yet in place."""
    dst = Path(tempfile.mkdtemp(prefix="archive-", dir=str(scratch)))
    for name in SCHEMAS | PLAYER_SCHEMAS:
        if name != streamed:
            shutil.copy(src / f"{name}.parquet", dst / f"{name}.parquet")
    return dst, cut_table(src, dst, streamed, parts, scratch)


def cut_table(src: Path, dst: Path, streamed: str, parts: int, scratch: Path) -> list[Path]:
    """Cut a table in file order into ``parts`` files, and make an empty folder for them."""
    table = pq.read_table(src / f"{streamed}.parquet")
    staged = Path(tempfile.mkdtemp(prefix="staged-", dir=str(scratch)))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = staged / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    (dst / f"{streamed}.parquet").mkdir()
    return files


def deliver(files: list[Path], archive: Path, streamed: str, first: int) -> None:
    """Move cut files into the streamed table folder, in order, with increasing
    modification times so the stream reads them in that order."""
    for k, f in enumerate(files):
        target = archive / f"{streamed}.parquet" / f.name
        shutil.copy(f, target)
        os.utime(target, (1_000_000 + first + k, 1_000_000 + first + k))


# Each stream with the batch job that computes the same rows at once.
CASES = [
    ("changes", ledger_stream.ledger_stream, ledger.ledger_update),
    ("scores", live_rescore.live_rescore_stream, rescore.rescore_archive),
    ("scores", progress_stream.round_progress_stream, audits.round_progress),
]


@pytest.mark.parametrize("streamed,fn,batch", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch_across_restart(spark, data_dir, scratch, out_dir, streamed, fn, batch):
    archive, files = split_archive(data_dir / "sf0.001", streamed, 4, scratch)
    want = C.spark_rows(batch(spark, str(data_dir / "sf0.001")))
    deliver(files[:2], archive, streamed, 0)
    fn(spark, str(archive), files_per_batch=1).count()
    deliver(files[2:], archive, streamed, 2)
    got = C.spark_rows(fn(spark, str(archive), files_per_batch=1))
    assert got == want, C.diff(got, want)
    again = C.spark_rows(fn(spark, str(archive), files_per_batch=1))
    assert again == want


def test_replays_are_counted_once(spark, data_dir, scratch, out_dir):
    archive, files = split_archive(data_dir / "sf0.001", "changes", 3, scratch)
    deliver(files, archive, "changes", 0)
    # a replay of the first file arriving last, made up for the test
    replay = archive / "changes.parquet" / "part-900.parquet"
    shutil.copy(files[0], replay)
    os.utime(replay, (2_000_000, 2_000_000))
    got = C.spark_rows(ledger_stream.ledger_stream(spark, str(archive), files_per_batch=1))
    want = C.spark_rows(ledger.ledger_update(spark, str(data_dir / "sf0.001")))
    assert got == want, C.diff(got, want)


def test_watermarked_ledger_runs(spark, data_dir, scratch, out_dir):
    archive, files = split_archive(data_dir / "sf0.001", "changes", 2, scratch)
    deliver(files, archive, "changes", 0)
    rows = ledger_stream.ledger_stream_watermark(spark, str(archive)).collect()
    keys = [(r["tourn"], r["rnd"], r["tabl"]) for r in rows]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("order", ["scores first", "edits first", "in turn"])
def test_standings_follow_both_feeds_across_restarts(spark, data_dir, scratch, out_dir, order):
    src = data_dir / "sf0.001"
    archive, scores = split_archive(src, "scores", 2, scratch)
    (archive / "changes.parquet").unlink()
    feeds = {"scores": scores, "changes": cut_table(src, archive, "changes", 2, scratch)}
    replay = feeds["changes"][0].with_name("part-900.parquet")  # made up for the test
    shutil.copy(feeds["changes"][0], replay)
    feeds["changes"].append(replay)
    steps = [("scores", i) for i in range(2)] + [("changes", i) for i in range(3)]
    if order == "edits first":
        steps = steps[2:] + steps[:2]
    elif order == "in turn":
        steps.sort(key=lambda x: (x[1], x[0]))

    live_standings.live_standings(spark, str(archive))  # before any row has come
    for at, (name, i) in enumerate(steps):
        deliver([feeds[name][i]], archive, name, at)
        got = live_standings.live_standings(spark, str(archive), files_per_batch=1)
        if at in (2, len(steps) - 1):
            want = C.spark_rows(standings.standings(spark, str(archive)))
            assert C.spark_rows(got) == want, C.diff(C.spark_rows(got), want)


def test_many_small_batches_leave_few_runs(spark, data_dir, scratch, out_dir, monkeypatch):
    monkeypatch.setattr(P, "MERGE", 3)
    archive, files = split_archive(data_dir / "sf0.001", "changes", 11, scratch)
    deliver(files[:7], archive, "changes", 0)
    sink = str(scratch / f"sink-{out_dir.name}")
    ledger_stream.ledger_stream(spark, str(archive), sink=sink, files_per_batch=1)
    deliver(files[7:], archive, "changes", 7)
    got = C.spark_rows(ledger_stream.ledger_stream(spark, str(archive), sink=sink, files_per_batch=1))
    assert got == C.spark_rows(ledger.ledger_update(spark, str(data_dir / "sf0.001")))
    assert len(P._records(spark, sink)["totals"]) <= 5
    assert len(list(Path(sink, "totals").glob("run=*"))) < 11


def test_a_repeated_batch_counts_once(spark, out_dir):
    root = str(out_dir / "stream")
    rows = lambda *found: spark.createDataFrame(list(found), "tourn long, n int")
    P.publish(spark, root, {"x": rows((1, 1), (2, 1))}, rows((1, 1), (2, 1)).select("tourn"), batch=0)
    for _ in range(2):  # the second time as if the first had failed after publishing
        before = P.read_published(spark, root, "x", before=1, tourns=[1])
        assert [tuple(r) for r in before.collect()] == [(1, 1)]
        P.publish(spark, root, {"x": before.selectExpr("tourn", "n + 1 as n")}, rows((1, 1)).select("tourn"), batch=1)
    assert sorted(tuple(r) for r in P.read_published(spark, root, "x").collect()) == [(1, 2), (2, 1)]


def test_a_backlog_of_small_files_is_one_batch(spark, data_dir, scratch, out_dir):
    archive, files = split_archive(data_dir / "sf0.001", "scores", 70, scratch)
    deliver(files, archive, "scores", 0)
    sink = str(scratch / f"sink-{out_dir.name}")
    got = C.spark_rows(live_rescore.live_rescore_stream(spark, str(archive), sink=sink))
    assert got == C.spark_rows(rescore.rescore_archive(spark, str(data_dir / "sf0.001")))
    assert [p.name for p in Path(sink, "_checkpoint", "commits").glob("[0-9]*")] == ["0"]
