"""Run the Gibbs sweeps from ``seating`` over the word and pair shards from ``word_pairs``.

Each pair shard samples table counts for its repeated pairs. Each word shard stores its words' context
restaurants and root table counts. Only words that occur in repeated pairs are shuffled between the two,
and only three sums are collected to the driver per sweep.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gridspark.llm.frames import WorkTables, total
from gridspark.llm.packing import pack
from gridspark.llm.parcels import ShardRouter, Shard
from gridspark.llm.seating import EMPTY_CONTEXT, GibbsSweep
from gridspark.llm.word_pairs import sums

# trained: (hash, distinct pairs starting with the word, distinct pairs ending with it). subscribers: (pair shard, word).
# seats: (table count in the word's context restaurant, root customer count, root table count).
RESTAURANTS_SCHEMA = (
    "shard long, trained binary, subscribers binary, seats binary, root_tables long"
)
# tables: table count per repeated pair. further: (word id, tables beyond the first in pairs it starts, same for pairs it ends).
SEATED_PAIRS_SCHEMA = "shard long, tables binary, further binary, further_tables long"


@dataclass(frozen=True)
class SeatingState:
    """Sampler state after a sweep: ``RESTAURANTS_SCHEMA`` and ``SEATED_PAIRS_SCHEMA`` DataFrames, plus root totals."""

    restaurants: DataFrame
    pairs: DataFrame | None
    root_customers: int
    root_tables: int


@dataclass(frozen=True)
class GibbsChain:
    """A Gibbs chain over ``pairs``, a materialized ``PAIR_SHARD_SCHEMA`` DataFrame with ``distinct_pairs`` training pairs."""

    router: ShardRouter
    work: WorkTables
    shards: int
    pairs: DataFrame
    distinct_pairs: int

    def start(self, words: DataFrame) -> SeatingState:
        """Return the initial state, with one table per dish."""
        totals = self.router.send(
            "totals", _initial_table_counts, self._pairs("members", "repeaters")
        )
        initial_df = self.router.apply(
            partial(_init_restaurants, self.shards),
            RESTAURANTS_SCHEMA,
            words.drop("word_askers"),
            totals,
        )
        restaurants = self.work.add(initial_df)
        return SeatingState(
            restaurants, None, self.distinct_pairs, total(restaurants, "root_tables")
        )

    def after(self, state: SeatingState, sweep: GibbsSweep) -> SeatingState:
        router = self.router
        restaurants = state.restaurants
        root_openness = sweep.root_openness(state.root_tables)
        shard_masses = router.apply(
            partial(_compute_shard_mass, sweep, root_openness),
            "mass double",
            restaurants,
        )
        mass = (
            total(shard_masses, "mass")
            + sweep.unoccupied_masses(EMPTY_CONTEXT, root_openness).item()
        )

        word_stats = router.send(
            "offers",
            partial(_publish_word_stats, sweep, root_openness, mass),
            restaurants,
        )
        sample_pairs = partial(_sample_pair_tables, sweep, self.shards)
        seated_pairs = self.work.add(
            router.apply(
                sample_pairs,
                SEATED_PAIRS_SCHEMA,
                self._pairs("repeaters", "repeats"),
                word_stats,
            )
        )
        root_customers = self.distinct_pairs + total(seated_pairs, "further_tables")

        totals = router.send(
            "totals", _read_extra_tables, seated_pairs.select("shard", "further")
        )
        sample_root = partial(
            _sample_root_tables,
            sweep,
            self.shards,
            sweep.rescaled_openness(root_openness, mass, root_customers),
        )
        restaurants = self.work.add(
            router.apply(
                sample_root, RESTAURANTS_SCHEMA, restaurants.drop("seats"), totals
            )
        )
        return SeatingState(
            restaurants, seated_pairs, root_customers, total(restaurants, "root_tables")
        )

    def _pairs(self, *columns: str) -> DataFrame:
        return self.pairs.select("shard", *columns)


def _initial_table_counts(shard: Shard) -> list[np.ndarray]:
    ids, start_counts, end_counts = shard.read("members", 3)
    return [ids, start_counts, end_counts, np.isin(ids, shard.read("repeaters", 1))]


def _init_restaurants(shards: int, shard: Shard) -> dict:
    source_shards, ids, start_counts, end_counts, in_repeated_pair = shard.received(
        "totals", 4
    )
    word_idx = ids // shards
    vocab_size = np.count_nonzero(shard.read("counts", 1))
    start_counts = sums(word_idx, start_counts, vocab_size)
    end_counts = sums(word_idx, end_counts, vocab_size)
    return {
        "shard": [shard.number],
        "trained": [
            pack(shard.read("hashes", 1)[0, :vocab_size], start_counts, end_counts)
        ],
        "subscribers": [
            pack(source_shards[in_repeated_pair > 0], word_idx[in_repeated_pair > 0])
        ],
        "seats": [pack(start_counts, end_counts, np.ones(vocab_size))],
        "root_tables": [vocab_size],
    }


def _compute_shard_mass(sweep: GibbsSweep, root_openness: float, shard: Shard) -> dict:
    hashes, (_, customers, tables) = shard.read("trained", 3)[0], shard.read("seats", 3)
    return {"mass": [sweep.masses(hashes, customers, tables, root_openness).sum()]}


def _publish_word_stats(
    sweep: GibbsSweep, root_openness: float, mass: float, shard: Shard
) -> list[np.ndarray]:
    subscribers, word_idx = shard.read("subscribers", 2)
    requested, word_idx = np.unique(word_idx, return_inverse=True)
    hashes, (context_tables, customers, tables) = (
        shard.read("trained", 3)[0, requested],
        shard.read("seats", 3)[:, requested],
    )
    openness = sweep.context_openness(hashes, context_tables)
    probability = sweep.masses(hashes, customers, tables, root_openness) / mass
    return [
        subscribers,
        *(
            values.view(np.int64)[word_idx]
            for values in (hashes, openness, probability)
        ),
    ]


def _sample_pair_tables(sweep: GibbsSweep, shards: int, shard: Shard) -> dict:
    (ids,), (context_idx, word_idx, customers) = shard.read("repeaters", 1), shard.read(
        "repeats", 3
    )
    hashes, openness, probability = shard.answers("offers", 3, ids % shards)
    weights = (
        openness.view(np.float64)[context_idx] * probability.view(np.float64)[word_idx]
    )
    tables = sweep.pair_tables(
        hashes[context_idx], hashes[word_idx], customers, weights
    )
    start_counts, end_counts = (
        sums(indices, tables - 1, len(ids)) for indices in (context_idx, word_idx)
    )
    has_extra_tables = start_counts + end_counts > 0
    return {
        "shard": [shard.number],
        "tables": [pack(tables)],
        "further": [
            pack(
                ids[has_extra_tables],
                start_counts[has_extra_tables],
                end_counts[has_extra_tables],
            )
        ],
        "further_tables": [start_counts.sum()],
    }


def _read_extra_tables(shard: Shard) -> np.ndarray:
    return shard.read("further", 3)


def _sample_root_tables(
    sweep: GibbsSweep, shards: int, root_openness: float, shard: Shard
) -> dict:
    (hashes, context_tables, customers), (_, ids, start_counts, end_counts) = (
        shard.read("trained", 3),
        shard.received("totals", 3),
    )
    context_tables += sums(ids // shards, start_counts, len(hashes))
    customers += sums(ids // shards, end_counts, len(hashes))
    tables = sweep.root_tables(hashes, customers, root_openness)
    return {
        "shard": [shard.number],
        **{
            name: shard.rows[name].drop_null().combine_chunks()
            for name in ("trained", "subscribers")
        },
        "seats": [pack(context_tables, customers, tables)],
        "root_tables": [tables.sum()],
    }
