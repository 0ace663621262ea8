"""Per-document perplexity under a hierarchical Pitman-Yor language model of the whole corpus.

The model covers every bigram in the training data and is never collected to the driver:

1. The texts are read once and tokenized into blocks.
2. Each block's distinct words and bigrams are counted by the shards that own them (``word_pairs``).
3. Those shards Gibbs-sample the seating arrangement of every repeated bigram and every word (``restaurants``).
4. They send each block the counts from the sweeps after burn-in. The block averages the predictive
   probabilities and scores its own rows, so no group-by on document is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from gridspark.llm import word_pairs
from gridspark.llm.batches import lengths_to_offsets, sanitize_text, releasing
from gridspark.llm.frames import WorkTables, materialize_parquet, total
from gridspark.llm.parcels import ShardRouter, Shard
from gridspark.llm.restaurants import GibbsChain
from gridspark.llm.seating import PitmanYorProcess, GibbsSweep

CONTEXTS = PitmanYorProcess(discount=0.8, strength=5.0)
ROOT = PitmanYorProcess(discount=0.7, strength=10.0)
SCORES_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"
MIN_ROUTES = 1024


def score_documents(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    trains: Column | None = None,
    *,
    contexts: PitmanYorProcess = CONTEXTS,
    root: PitmanYorProcess = ROOT,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 42,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 1 << 20,
    min_shards: int = 32,
    routes: int | None = None,
) -> DataFrame:
    """Train on the rows matching ``trains`` (all by default) and return the integer id and scores of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended; a null or
    empty text has only that token. The result contains ``n_tokens``, ``n_known`` (how many of them were seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model),
    ``score`` (log10 probability under the full model) and ``perplexity``. With no training data, both scores
    are 0. Duplicate rows and rows with a null id are each used in training and each produce an output row.
    Other columns are ignored, and an empty input returns no rows. Words are identified by a 64-bit hash.

    The last four parameters only affect performance. A shuffle has at most ``routes`` reduce tasks, by
    default 1024 or one per core, whichever is greater.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("Average at least one sweep, after a burn-in of none or more.")
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        (lit(True) if trains is None else coalesce(trains, lit(False))).alias("trains"),
    )
    blocks_df = _assign_block_ids(
        texts_df.mapInArrow(
            releasing(partial(word_pairs.cut_blocks, block_bytes)),
            word_pairs.BLOCK_SCHEMA,
        )
    )
    train_tokens = total(blocks_df, "train_tokens")
    shards = max(min_shards, total(blocks_df, "n_tokens") // shard_tokens)
    routes = routes or max(MIN_ROUTES, spark.sparkContext.defaultParallelism)
    router = ShardRouter(
        max(shards, blocks_df.count()), routes, word_pairs.owners(shards)
    )

    with WorkTables(spark) as work_tables:
        payloads_df = router.send(
            "words", word_pairs.list_words, blocks_df.select("shard", "vocabulary")
        )
        words_df = work_tables.add(
            router.apply(
                word_pairs.count_words, word_pairs.WORD_SHARD_SCHEMA, payloads_df
            )
        )
        word_ids_df = router.send(
            "ids_of_words",
            partial(word_pairs.name_words, shards),
            words_df.select("shard", "word_askers"),
        )
        payloads_df = router.send(
            "pairs",
            word_pairs.list_pairs,
            blocks_df.select("shard", "rows", "tokens"),
            word_ids_df,
        )
        pairs_df = work_tables.add(
            router.apply(
                word_pairs.count_pairs, word_pairs.PAIR_SHARD_SCHEMA, payloads_df
            )
        )

        vocab_size = total(words_df, "n_distinct")
        chain = GibbsChain(
            router, work_tables, shards, pairs_df, total(pairs_df, "n_distinct")
        )
        states = [chain.start(words_df)]
        for sweep_idx in range(burn_in + samples):
            states.append(
                chain.after(
                    states[-1], GibbsSweep(contexts, root, vocab_size, seed, sweep_idx)
                )
            )
            if len(states) > samples:
                oldest_state = states.pop(0)
                work_tables.remove(oldest_state.restaurants, oldest_state.pairs)

        table_count_dfs = (
            state.pairs.selectExpr("shard", f"tables AS tables_{i}")
            for i, state in enumerate(states)
        )
        requests_df = pairs_df.select("shard", "pair_askers", "repeats")
        pair_counts_df = materialize_parquet(
            router.send(
                "pair_counts",
                partial(_lookup_pair_counts, samples),
                requests_df,
                *table_count_dfs,
            )
        )
        work_tables.remove(pairs_df)
        seating_dfs = (
            state.restaurants.selectExpr("shard", f"seats AS seats_{i}")
            for i, state in enumerate(states)
        )
        requests_df = words_df.select("shard", "word_askers", "counts")
        word_counts_df = materialize_parquet(
            router.send(
                "word_counts",
                partial(_lookup_word_counts, samples, shards),
                requests_df,
                *seating_dfs,
            )
        )

    root_totals = [(state.root_customers, state.root_tables) for state in states]
    predictor = Predictor(contexts, root, vocab_size, train_tokens, root_totals, shards)
    tokens_df = blocks_df.select("shard", "ids", "rows", "tokens")
    return router.apply(
        predictor.score_block, SCORES_SCHEMA, tokens_df, word_counts_df, pair_counts_df
    ).select(
        col("id").alias(id_column),
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class Predictor:
    """Global model state needed to score a block, in addition to the block's word and bigram counts.

    ``root_totals`` holds the root restaurant's customer and table counts for each sample.
    """

    contexts: PitmanYorProcess
    root: PitmanYorProcess
    distinct: int
    train_tokens: int
    root_totals: list[tuple[int, int]]
    shards: int

    def score_block(self, block: Shard) -> dict:
        contexts = self.contexts
        root = self.root
        samples = len(self.root_totals)
        word_ids, word_counts, *seating_counts = block.received(
            "word_counts", 3 + 3 * samples
        )[2:]
        context_idx, word_idx, pair_idx = word_pairs.extract_pairs(block)
        owner_shards = word_pairs.owners(self.shards)["pairs"](
            word_ids[context_idx], word_ids[word_idx]
        )
        customers, summed_tables = block.answers("pair_counts", 2, owner_shards)

        context_tables, root_customers, root_tables = (
            np.column_stack(seating_counts[offset::3]) for offset in range(3)
        )
        total_customers, total_tables = np.array(self.root_totals).T
        base_mass = (root.strength + root.discount * total_tables) / (self.distinct + 1)
        root_probs = (root_customers - root.discount * root_tables + base_mass) / (
            root.strength + total_customers
        )
        backoff_weights = contexts.strength + contexts.discount * context_tables
        mass = np.einsum(
            "ij,ij->i",
            backoff_weights.take(context_idx, axis=0),
            root_probs.take(word_idx, axis=0),
        )
        mass += samples * customers - contexts.discount * summed_tables
        # A word's restaurant has one customer per occurrence of that word in the training data.
        bigram_log_probs = np.log10(
            mass / (samples * (contexts.strength + word_counts))[context_idx]
        )
        unigram_log_probs = np.log10(
            (word_counts + 1) / (self.train_tokens + self.distinct + 1)
        )

        lengths = block.read("rows", 2)[0]
        tokens = word_idx[pair_idx]
        sum_per_row = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
        return {
            "id": block.rows["ids"].drop_null()[0].values,
            "n_tokens": lengths,
            "n_known": sum_per_row((word_counts > 0)[tokens], dtype=np.int64),
            "base_score": sum_per_row(unigram_log_probs[tokens]),
            "score": sum_per_row(bigram_log_probs[pair_idx]),
        }


def _assign_block_ids(blocks_df: DataFrame) -> DataFrame:
    """Materialize the blocks and assign them small shard ids, round-robin across partitions."""
    blocks_df = materialize_parquet(
        blocks_df.withColumns(
            {"task": spark_partition_id(), "turn": monotonically_increasing_id()}
        )
    )
    num_partitions = 1 + blocks_df.select(zeroifnull(F.max("task"))).first()[0]
    return blocks_df.withColumn(
        "shard", col("turn") % 2**32 * num_partitions + col("task")
    )


def _lookup_pair_counts(samples: int, shard: Shard) -> list[np.ndarray]:
    block_ids, pair_idx = shard.read("pair_askers", 2)
    customers = np.append([0, 1], shard.read("repeats", 3)[2])
    summed_tables = np.append(
        [0, samples], sum(shard.read(f"tables_{i}", 1) for i in range(samples))
    )
    return [block_ids, customers[pair_idx], summed_tables[pair_idx]]


def _lookup_word_counts(samples: int, shards: int, shard: Shard) -> list[np.ndarray]:
    (block_ids, word_ids), (counts,) = word_pairs.name_words(shards, shard), shard.read(
        "counts", 1
    )
    seating_counts = np.concatenate(
        [shard.read(f"seats_{i}", 3) for i in range(samples)]
    )
    # Out-of-vocabulary words come last and have no seating counts, so pad with zeros.
    seating_counts = np.pad(
        seating_counts, [(0, 0), (0, len(counts) - seating_counts.shape[1])]
    )
    return [
        block_ids,
        word_ids,
        counts[word_ids // shards],
        *seating_counts.take(word_ids // shards, axis=1),
    ]
