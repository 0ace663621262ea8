"""Build a sparse document-term matrix from a corpus, sharded in compressed sparse row (CSR) format.

Each shard first dictionary-encodes its own words. Only these small vocabularies are shuffled to build the
global dictionary, so even the most frequent word costs one row per shard, and the dictionary is neither
collected nor broadcast. The shards then remap their local term IDs to global ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gridspark.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    sanitize_text,
    rebatch_by_size,
    releasing,
    split_on_whitespace,
    unique_with_counts,
)
from gridspark.llm.frames import materialize_parquet, total
from gridspark.llm.packing import pack, unpack

SHARD_BYTES = 12 << 20
# Term IDs are assigned per hash partition ("section"), each with about this many shard vocabulary entries.
SECTION_WORDS = 256


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` is the slice ``pointers[i]:pointers[i + 1]`` of ``terms`` and ``counts``."""

    pointers: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, pointers: pa.Scalar, cells: pa.Scalar) -> "Csr":
        return cls(*unpack([pointers.as_py()], 1), *unpack([cells.as_py()], 2))

    def packed(self) -> dict[str, list[bytes]]:
        return {
            "pointers": [pack(self.pointers)],
            "cells": [pack(self.terms, self.counts)],
        }

    def row_sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.counts)[self.pointers])

    def row_nonzeros(self) -> np.ndarray:
        return np.diff(self.pointers)


@dataclass(frozen=True)
class TermMatrix:
    """``dictionary`` maps each ``word`` to a ``term`` ID; ``shards`` holds each shard's ``rows`` and packed CSR.

    Term IDs increase within each dictionary section and are interleaved across sections, so a few are unused.
    """

    dictionary: DataFrame
    shards: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES
    ) -> "TermMatrix":
        """Build one matrix row per row of ``docs``, keeping every column except the text.

        Words are split on ASCII whitespace and compared byte for byte. A null or wordless text gives a row
        of zeros, a text longer than ``shard_bytes`` is not split, and an empty table has no shards.
        """
        texts = docs.select(
            struct(*docs.drop(text).columns).alias("row"),
            sanitize_text(text).alias("text"),
        )
        shard_schema = StructType(
            [StructField("rows", ArrayType(texts.schema["row"].dataType.toNullable()))]
        )
        shard_schema = shard_schema.add("pointers", "binary").add("cells", "binary")
        local_schema = StructType(
            [*shard_schema, *StructType.fromDDL("words array<string>, n_words long")]
        )
        local_shards = texts.mapInArrow(
            releasing(partial(_build_local_shards, shard_bytes)), local_schema
        )
        # Shard IDs are only read from the materialised table, so a task retry cannot change them.
        local_shards = materialize_parquet(
            local_shards.withColumn("shard", monotonically_increasing_id())
        )

        num_sections = 1 + total(local_shards, "n_words") // SECTION_WORDS
        entries = local_shards.select(
            "shard", posexplode("words").alias("place", "word")
        )
        entries = entries.withColumn("section", pmod(xxhash64("word"), num_sections))
        rank = (
            dense_rank()
            .over(Window.partitionBy("section").orderBy("word"))
            .cast("long")
            - 1
        )
        entries = entries.withColumn("term", rank * num_sections + col("section"))

        # Materialising the term IDs releases the word shuffle before the cogroup starts the next one.
        term_ids = materialize_parquet(entries.select("shard", "place", "term"))
        cogrouped = (
            local_shards.drop("words")
            .groupBy("shard")
            .cogroup(term_ids.groupBy("shard"))
        )
        return cls(
            entries.select("word", "term").distinct(),
            materialize_parquet(
                cogrouped.applyInArrow(_remap_to_global_terms, shard_schema)
            ),
        )

    def row_totals(self) -> DataFrame:
        """Return each document's ``row`` with its counts of ``words`` and ``distinct_words``."""
        fields = [
            StructField("words", LongType()),
            StructField("distinct_words", LongType()),
        ]
        return self._per_row(lambda csr: [csr.row_sums(), csr.row_nonzeros()], fields)

    def vectors(self) -> DataFrame:
        """Return each document's ``row`` with its ``terms`` and their ``counts``."""
        fields = [
            StructField(name, ArrayType(LongType())) for name in ("terms", "counts")
        ]
        return self._per_row(
            lambda csr: [
                make_list_array(v, csr.row_nonzeros()) for v in (csr.terms, csr.counts)
            ],
            fields,
        )

    def _per_row(self, compute_columns, fields: list[StructField]) -> DataFrame:
        schema = StructType(
            [
                StructField("row", self.shards.schema["rows"].dataType.elementType),
                *fields,
            ]
        )
        names = schema.names

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, *packed in zip(*batch.columns, strict=True):
                    yield pa.record_batch(
                        [rows.values, *compute_columns(Csr.unpacked(*packed))],
                        names=names,
                    )

        return self.shards.mapInArrow(releasing(process_batches), schema)


def _build_local_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_size(batches, "text", shard_bytes):
        words, word_counts = split_on_whitespace(docs["text"])
        doc_term_keys, counts = unique_with_counts(
            np.repeat(np.arange(len(docs)) << 32, word_counts)
            | words.indices.to_numpy()
        )
        csr = Csr(
            np.searchsorted(doc_term_keys, np.arange(len(docs) + 1) << 32),
            doc_term_keys & 0xFFFFFFFF,
            counts,
        )
        vocab_size = len(words.dictionary)
        vocabulary = {
            "words": make_list_array(words.dictionary, [vocab_size]),
            "n_words": [vocab_size],
        }
        yield pa.record_batch(
            {
                "rows": make_list_array(docs["row"], [len(docs)]),
                **csr.packed(),
                **vocabulary,
            }
        )


def _remap_to_global_terms(shard: pa.Table, entries: pa.Table) -> pa.Table:
    local_csr = Csr.unpacked(shard["pointers"][0], shard["cells"][0])
    global_ids = np.empty(len(entries), np.int64)
    global_ids[entries["place"].to_numpy()] = entries["term"].to_numpy()
    return pa.table(
        {
            "rows": shard["rows"],
            **Csr(
                local_csr.pointers, global_ids[local_csr.terms], local_csr.counts
            ).packed(),
        }
    )
