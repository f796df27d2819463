"""Enrichment through an external lookup with bounded concurrency per task.

``lookup`` is a plain Python callable (a client call, typically I/O bound).
Each task runs it on a thread pool of ``max_in_flight`` threads over Arrow
batches of its partition, so at most that many calls are outstanding per
task.  A call that raises, or does not finish within ``timeout_s``, fails the
task and with it the job: rows are never silently lost.  ``ordered=True``
emits results in input order; otherwise in completion order.  The pool lives
for one partition and is shut down when the partition ends, whatever
happens.
"""

from __future__ import annotations

import concurrent.futures as cf
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def _ship_by_value(*objs) -> None:
    """Send this module and the lookup's module to Python workers by value.

    Workers then need only PySpark and pandas installed, not this package.
    """
    for obj in objs:
        module = sys.modules.get(getattr(obj, "__module__", "") or "")
        if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
            cloudpickle.register_pickle_by_value(module)


def _results(values: list, lookup: Callable, pool: cf.ThreadPoolExecutor, in_flight: int,
             timeout_s: float) -> list:
    """(position, answer) of every value in the order the calls end, each timed from its own start.

    Each thread takes one position after another, so a call costs no hand-over between threads.
    """
    began, ended, answers, positions = {}, [], [None] * len(values), iter(range(len(values)))

    def calls(thread):
        clock, end = time.monotonic, ended.append
        start = clock()
        for i in positions:
            began[thread] = start
            answers[i] = lookup(values[i])
            now = clock()
            if now - start > timeout_s:
                raise TimeoutError(f"a lookup took {now - start:.1f} s; {timeout_s} s are allowed")
            end(i)
            start = now
        began[thread] = None

    running = [pool.submit(calls, thread) for thread in range(min(in_flight, len(values)))]
    try:
        while running:
            done, running = cf.wait(running, timeout=timeout_s / 4, return_when=cf.FIRST_EXCEPTION)
            for future in done:
                future.result()
            now = time.monotonic()
            if any(start is not None and now - start > timeout_s for start in list(began.values())):
                raise TimeoutError(f"a lookup took more than {timeout_s} s")
        return [(i, answers[i]) for i in ended]
    finally:
        # After a failure, no thread finds another position to take.
        for _ in positions:
            pass


def enrich(df: DataFrame, value_col: str, lookup: Callable, out_col: str, out_type: str, *,
           max_in_flight: int = 20, timeout_s: float = 10.0, ordered: bool = True) -> DataFrame:
    """Add ``out_col`` = ``lookup(value_col)`` to every row, calls bounded per task."""
    _ship_by_value(_results, lookup)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, " \
             f"`{out_col}` {out_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = cf.ThreadPoolExecutor(max_workers=max_in_flight)
        try:
            for batch in batches:
                values = batch[value_col].tolist()
                for i in batch[value_col].isna().to_numpy().nonzero()[0].tolist():
                    values[i] = None
                got = _results(values, lookup, pool, max_in_flight, timeout_s)
                if ordered:
                    yield batch.assign(**{out_col: [r for _, r in sorted(got, key=lambda x: x[0])]})
                else:
                    yield batch.iloc[[i for i, _ in got]].assign(**{out_col: [r for _, r in got]})
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return df.mapInPandas(run, schema)
