"""Resumable fixed-round iteration with durable per-round state.

Iterative jobs (Markov chains, PageRank) write their state table after each
saved round to ``<state_dir>/round=NNNNNN`` as Parquet. Writing cuts the lineage
(the next round reads a plain file scan), survives lost executors, and lets a
restarted job continue from the last round whose write committed. The state
directory must be on storage every executor and the driver share; by default it
is a folder under the session's checkpoint directory.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_ROUND_PREFIX = "round="
_FINISHED = "finished-"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for the session."""
    # The setting itself: Spark adds a new folder to it in every session.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster."
        )
    return root


def state_dir_for(spark: SparkSession, job: str, *parts: object) -> str:
    """A stable state folder for ``job`` under the checkpoint directory.

    ``parts`` (input paths, parameters) are hashed into the folder name, so a
    rerun with the same inputs resumes and other inputs start afresh.
    """
    digest = hashlib.sha256("\x1f".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path`` whose Spark write committed, in the order of their commits."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and fs.exists(marker):
            found.append((fs.getFileStatus(marker).getModificationTime(), status.getPath().toString()))
    return [folder for _, folder in sorted(found)]


def delete_path(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def completed_rounds(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Round number to the path of a committed state write for that round, of unfinished runs."""
    fs, hpath = _fs(spark, state_dir)
    if not fs.exists(hpath):
        return {}
    rounds: dict[int, str] = {}
    found = list(fs.listStatus(hpath))
    finished = {s.getPath().getName()[len(_FINISHED):] for s in found if s.getPath().getName().startswith(_FINISHED)}
    for status in found:
        name = status.getPath().getName()
        if name.rpartition("-")[2] in finished:
            continue
        if name.startswith(_ROUND_PREFIX) and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            try:
                k = int(name[len(_ROUND_PREFIX):].split("-", 1)[0])
            except ValueError:
                continue
            rounds.setdefault(k, status.getPath().toString())
    return rounds


def round_path(state_dir: str, k: int, run_id: str) -> str:
    """Folder for round ``k`` written by run ``run_id``; runs never share a folder."""
    return f"{state_dir.rstrip('/')}/{_ROUND_PREFIX}{k:06d}-{run_id}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _finish(spark: SparkSession, state_dir: str, run_ids: set[str]) -> None:
    """Mark runs as finished, so that a later call starts afresh instead of returning their state."""
    for run_id in run_ids:
        fs, hpath = _fs(spark, f"{state_dir.rstrip('/')}/{_FINISHED}{run_id}")
        fs.create(hpath, True).close()


def iterate(
    spark: SparkSession,
    state_dir: str,
    initial: Callable[[], DataFrame],
    step: Callable[[DataFrame, int], DataFrame],
    rounds: int,
    save_every: int = 1,
    stop: Callable[[DataFrame, int], bool] | None = None,
    keep: int = 2,
    hold: bool = False,
) -> tuple[DataFrame, int]:
    """Run ``step`` until round ``rounds`` (or until ``stop`` says so), resuming if possible.

    ``step(state, k)`` maps the state after round ``k - 1`` to the state after
    round ``k``. The state is written every ``save_every`` rounds and after the
    last one; ``stop(state, k)`` is checked on each written state. With ``hold`` the
    executors keep the states in between until the next write, for a ``step`` that
    first looks at the whole state, such as its total. Only round
    folders written by this call are removed, keeping the newest ``keep``.
    Returns the final state (read back from storage) and its round number.
    """
    run_id = new_run_id()
    found = completed_rounds(spark, state_dir)
    done = sorted(k for k in found if k <= rounds)
    written: list[str] = []
    held: list[DataFrame] = []
    runs = {run_id} | {path.rpartition("-")[2] for path in found.values()}
    if done:
        k = done[-1]
        state = spark.read.parquet(found[k])
    else:
        k = 0
        path = round_path(state_dir, 0, run_id)
        initial().write.parquet(path)
        written.append(path)
        state = spark.read.parquet(path)
    if stop is not None and k > 0 and stop(state, k):
        _finish(spark, state_dir, runs)
        return state, k
    while k < rounds:
        k += 1
        state = step(state, k)
        if k % save_every == 0 or k == rounds:
            path = round_path(state_dir, k, run_id)
            state.write.parquet(path)
            state = spark.read.parquet(path)
            written.append(path)
            while held:
                held.pop().unpersist()
            while len(written) > keep:
                delete_path(spark, written.pop(0))
            if stop is not None and stop(state, k):
                break
        elif hold:
            state = state.persist()
            held.append(state)
    _finish(spark, state_dir, runs)
    return state, k


def bucketed_table(spark: SparkSession, df: DataFrame, key: str | list[str], path: str) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``key`` at ``path`` and read it back as a table.

    Joins on ``key`` against the returned table shuffle only the other side,
    so a loop that joins a changing rank table to a fixed edge table every
    round never moves the edges again. The bucket count is the session's
    shuffle partition count, so a rank table aggregated by the same key in
    the previous round is already laid out to match.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "emberline_" + hashlib.sha256(path.encode("utf-8")).hexdigest()[:20]
    keys = [key] if isinstance(key, str) else list(key)
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return spark.table(name)


def drop_bucketed_table(spark: SparkSession, table: DataFrame, path: str) -> None:
    """Forget a table made by :func:`bucketed_table` in this run and remove its files."""
    name = "emberline_" + hashlib.sha256(path.encode("utf-8")).hexdigest()[:20]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    delete_path(spark, path)
