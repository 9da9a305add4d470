"""Extension points for a caller's own Python logic.

Every hook moves data to Python in Arrow batches (pandas UDFs, Arrow UDTFs, ``mapInPandas``,
``applyInPandasWithState``), never one row at a time. Prefer built-in expressions where they can
say the same thing; these hooks are for logic they cannot express.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def map_column(df: DataFrame, fn: Callable[..., pd.Series], inputs: list[str], output: str,
               return_type: str) -> DataFrame:
    """Add ``output = fn(*input_series)``, a vectorised function of whole column batches.

    ``fn`` may capture values from the caller; they are shipped with it to the executors.
    """
    udf = pandas_udf(fn, return_type)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], inputs: list[str]) -> DataFrame:
    """Keep rows where the vectorised ``predicate`` returns True (null counts as False)."""
    udf = pandas_udf(predicate, "boolean")
    return df.where(F.coalesce(udf(*[F.col(c) for c in inputs]), F.lit(False)))


def generate_rows(df: DataFrame, fn: Callable[..., list], args: list[str], keep: list[str],
                  schema: str) -> DataFrame:
    """Turn each row into any number of rows with the caller's per-row function.

    ``fn(*values)`` returns a list of tuples matching ``schema`` (a struct DDL such as
    ``"i int, token string"``). Rows reach Python in Arrow batches, and the returned lists are
    exploded by Spark, so only the caller's function itself runs per row.
    """
    element = ArrayType(StructType.fromDDL(schema))

    def apply(*columns: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) or [] for vals in zip(*columns)])

    udf = pandas_udf(apply, element)
    return df.select(*keep, F.inline(udf(*[F.col(c) for c in args])))


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Transform whole partitions: ``setup()`` runs once per partition, then ``fn(resource, batch)``
    runs for every Arrow batch of it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for batch in batches:
            yield fn(resource, batch)
    return df.mapInPandas(run, schema)


def reduce_batches(df: DataFrame, key: str, value: str, partial: Callable, result_type: str = "bigint",
                   output: str = "part", grouped: bool = False) -> DataFrame:
    """``key, output``: one row per key of each Arrow batch, made by the caller's ``partial``.

    Before a shuffle this turns a hot key's many rows into one small row per batch, in streams too.
    For ``grouped`` see ``aggregate_with``.
    """
    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _reduce_by_key(batch, key, value, partial, output, grouped)

    key_type = df.schema[key].dataType.simpleString()
    return df.select(key, value).mapInPandas(partials, f"`{key}` {key_type}, `{output}` {result_type}")


def aggregate_with(df: DataFrame, key: str, value: str, partial: Callable, merge: Callable,
                   result_type: str = "bigint", output: str = "result", grouped: bool = False) -> DataFrame:
    """Aggregate ``value`` per ``key`` with the caller's partial and merge functions.

    Like Spark's own partial aggregation: every Arrow batch is reduced to one partial per key
    (``partial``, in a pandas ``groupby``) before anything is shuffled, so a hot key contributes
    one small row per batch instead of all its rows. Partials are then hash-shuffled, sorted by key and
    combined with ``merge`` batch by batch, so a task never holds more than one batch and the partial of
    the key that it ends in. ``merge`` of partials, merged ones among them, must equal ``partial`` of all values.

    By default the functions take one key's values (``pd.Series -> scalar``). With
    ``grouped=True`` they take a pandas ``SeriesGroupBy`` and return one value per key (for
    example ``lambda g: g.sum()``), which runs vectorised over all keys of a batch at once.
    """
    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            done = _reduce_by_key(rows, key, output, merge, output, grouped)
            last = batch[key].iloc[-1]      # the next batch may go on with this key
            open_key = done[key].isna() if pd.isna(last) else done[key] == last
            held = done[open_key]
            yield done[~open_key]
        if held is not None:
            yield held

    parts = reduce_batches(df, key, value, partial, result_type, output, grouped)
    return parts.repartition(key).sortWithinPartitions(key).mapInPandas(merged, parts.schema)


def _reduce_by_key(batch: pd.DataFrame, key: str, value: str, fn, output: str, grouped: bool) -> pd.DataFrame:
    """``fn`` over ``value`` per distinct ``key`` of a pandas frame; null keys form one group."""
    if batch.empty:
        return pd.DataFrame({key: [], output: []})
    nulls = batch[key].isna()
    groups = batch[~nulls].groupby(key, sort=False)[value]
    out = (fn(groups) if grouped else groups.agg(fn)).reset_index()
    out.columns = [key, output]
    if nulls.any():
        rest = batch.loc[nulls, value]
        value_of_nulls = fn(rest.groupby(pd.Series(0, index=rest.index))).iloc[0] if grouped else fn(rest)
        out = pd.concat([out, pd.DataFrame({key: [None], output: [value_of_nulls]})], ignore_index=True)
    return out


def with_state(stream: DataFrame, key: str, update: Callable, output_schema: str, state_schema: str,
               mode: str = "update") -> DataFrame:
    """Per-key streaming state updated by the caller's function.

    ``update(key_tuple, batches, state)`` receives the key, an iterator of pandas frames of the
    key's new rows and a ``GroupState``; it yields output frames. State lives in the checkpoint.
    """
    return stream.groupBy(key).applyInPandasWithState(update, output_schema, state_schema, mode,
                                                      GroupStateTimeout.NoTimeout)


def running_total_update(count_col: str = "n"):
    """An ``update`` function for ``with_state`` that keeps a running total of ``count_col`` per key."""
    def update(key, batches, state: GroupState):
        total = state.get[0] if state.exists else 0
        for batch in batches:
            total += int(batch[count_col].sum())
        state.update((total,))
        yield pd.DataFrame({"key": [key[0]], "total": [total]})
    return update
