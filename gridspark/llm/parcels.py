"""Shuffle large numbers of small records between shards by batching them into packed payloads.

A shard is an integer key. A DataFrame can hold any number of rows per shard, with packed records in some columns.
With one payload per sender and receiver, payloads would shrink to single records as the shard count grows. So when
shards outnumber the fixed number of *routes* (shuffle buckets), each sender packs one payload per route. The receiving
task splits these by shard and sorts them on its local disk, so each record still crosses the network only once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridspark.llm.batches import releasing, run_start_mask
from gridspark.llm.packing import packed_column_count, pack, unpack

# Number of values to buffer before packing them.
MAX_BUFFERED_VALUES = 1 << 21


@dataclass(frozen=True)
class Shard:
    """All rows for one shard, across the input DataFrames."""

    number: int
    rows: pa.Table

    def read(self, column_name: str, num_columns: int) -> np.ndarray:
        return unpack(self.rows[column_name].drop_null().to_pylist(), num_columns)

    def received(self, column_name: str, num_columns: int) -> np.ndarray:
        """Return the sender ids and the record columns sent in ``column_name``, ordered by sender, then send order."""
        records = unpack(
            self.rows[column_name].drop_null().to_pylist(),
            1 + num_columns,
            by_first_number=True,
        )
        is_sorted = (records[0, 1:] >= records[0, :-1]).all()
        return (
            records if is_sorted else records.take(stable_argsort(records[0]), axis=1)
        )

    def answers(
        self, column_name: str, num_columns: int, queried_shards: np.ndarray
    ) -> np.ndarray:
        """Return the response values in request order, with one response per entry in ``queried_shards``."""
        values = self.received(column_name, 1 + num_columns)[2:]
        order = stable_argsort(queried_shards)
        for column in values:
            column[order] = column.copy()
        return values


@dataclass(frozen=True)
class ShardRouter:
    """Applies functions to each ``Shard`` and routes records between shards.

    A single input DataFrame must have one row per shard; multiple inputs are unioned and grouped by shard.
    ``owners`` maps a payload column name to a partitioner that computes the destination shard from the
    record columns. Records without a partitioner use their first column as the destination.
    """

    shards: int
    routes: int
    owners: dict[str, Callable[..., np.ndarray]]

    def apply(
        self, func: Callable[[Shard], dict], schema: str, *dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each shard and build a DataFrame from the dicts of columns it returns."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from (pa.record_batch(func(shard)) for shard in _iter_shards(batches))

        return self._gathered(dfs).mapInArrow(releasing(process_partition), schema)

    def send(
        self,
        column_name: str,
        func: Callable[[Shard], Sequence[np.ndarray]],
        *dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each shard and pack the record columns it returns into payloads keyed by destination."""

        def apply_with_sender_id(shard: Shard) -> list[np.ndarray]:
            columns = func(shard)
            return [np.broadcast_to(shard.number, len(columns[0])), *columns]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from (
                self.parcels(column_name, records)
                for records in _coalesce_chunks(
                    map(apply_with_sender_id, _iter_shards(batches))
                )
            )

        payloads_df = self._gathered(dfs).mapInArrow(
            releasing(process_partition), f"shard long, {column_name} binary"
        )
        return payloads_df.withColumn("sent", lit(column_name))

    def parcels(
        self, column_name: str, records: Sequence[np.ndarray], by_route: bool = True
    ) -> pa.RecordBatch:
        """Pack one payload per destination shard, or per route if shards outnumber routes, preserving record order."""
        destinations = (
            self.owners[column_name](*records[1:])
            if column_name in self.owners
            else records[1]
        )
        if by_route and self.shards > self.routes:
            destinations = destinations % self.routes
        order = stable_argsort(destinations)
        starts = np.flatnonzero(run_start_mask(destinations[order]))
        payloads = (
            pack(*(column[indices] for column in records))
            for indices in np.split(order, starts)[1:]
        )
        return pa.record_batch(
            {
                "shard": destinations[order[starts]],
                column_name: pa.array(payloads, pa.binary()),
            }
        )

    def _gathered(self, dfs: Sequence[DataFrame]) -> DataFrame:
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        if "sent" not in union_df.columns and len(dfs) == 1:
            return union_df
        if "sent" not in union_df.columns or self.shards <= self.routes:
            return union_df.repartition("shard").sortWithinPartitions("shard")
        routed_df = union_df.repartition(
            col("shard") % self.routes
        ).sortWithinPartitions("sent", "shard")
        return routed_df.mapInArrow(
            releasing(self._by_shard), union_df.schema
        ).sortWithinPartitions("shard")

    def _by_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split per-route payloads into per-shard payloads. Stored rows are already keyed by shard and pass through."""
        single_rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for (column_name, _), rows in groupby(
            single_rows, lambda row: (row["sent"][0].as_py(), row["shard"][0])
        ):
            if column_name is None:
                yield from rows
                continue
            first_row = next(rows)
            payloads = (row[column_name][0].as_py() for row in chain([first_row], rows))
            for records in _coalesce_chunks(
                unpack([payload], packed_column_count(payload)) for payload in payloads
            ):
                repacked = self.parcels(column_name, records, by_route=False)
                null_columns = {
                    field.name: pa.nulls(len(repacked), field.type)
                    for field in first_row.schema
                }
                yield pa.record_batch(
                    null_columns
                    | {
                        "shard": repacked["shard"],
                        column_name: repacked[column_name],
                        "sent": [column_name] * len(repacked),
                    }
                )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), stable=True
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist()
        return (
            batch[start:end]
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=False)
        )

    for shard_id, chunks in groupby(
        (chunk for batch in batches for chunk in split_by_shard(batch)),
        lambda chunk: chunk["shard"][0],
    ):
        yield Shard(shard_id.as_py(), pa.Table.from_batches(chunks))


def _coalesce_chunks(
    chunks: Iterable[Sequence[np.ndarray]],
) -> Iterator[Sequence[np.ndarray]]:
    def concat_buffer() -> Sequence[np.ndarray]:
        return (
            buffer[0]
            if len(buffer) == 1
            else list(map(np.concatenate, zip(*buffer, strict=True)))
        )

    buffer, num_values = [], 0
    for columns in chunks:
        buffer.append(columns)
        if (
            num_values := num_values + len(columns) * len(columns[0])
        ) >= MAX_BUFFERED_VALUES:
            yield concat_buffer()
            buffer, num_values = [], 0
    if buffer:
        yield concat_buffer()
