"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor never causes the
    steps before to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_held: dict[tuple, Any] = {}


def held_by_worker(make: Callable, *args) -> Any:
    """The object that ``make`` returns, made once per Python worker.

    Later tasks find it again, with all it has learned, until another
    operator runs in the worker: only one such object is held at a time.
    """
    if (make, *args) not in _held:
        _held.clear()
        _held[(make, *args)] = make(*args)
    return _held[(make, *args)]


def free_worker() -> None:
    """Drop what an operator before has left in this Python worker, and return free Arrow memory."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not use yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
