"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the whole corpus.

In Chinese restaurant process (CRP) terms, each context word has a restaurant whose customers are the tokens that follow
it. Each table contributes one customer to a shared parent (unigram) restaurant, whose base distribution is uniform over
the vocabulary plus one unknown word. The end-of-sequence (EOS) token also serves as the context of a text's first word.

The model is never collected or broadcast. It is stored in two sharded DataFrames:

* bigram shards hold (context, target) pairs. Only bigrams seen at least twice have more than one possible seating;
* word shards hold each word's state, both as a context and as a target in the parent restaurant.

A Gibbs sweep alternates between them. Bigram shards resample their table counts and report how many customers joined an
existing table. Word shards resample the parent and respond with new draws of the variables that weight a new table.
Finally, both send each document block the statistics for its words and bigrams, and the blocks average the predictive
probabilities over the post-burn-in sweeps. Words and bigrams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit
from pyspark.sql.types import StructType

from scoremill.errors import InputError
from scoremill.llm import cells
from scoremill.llm.cells import (
    ROUTING_SCHEMA,
    WordBlock,
    pack_cells,
    decode_messages,
    assign_shards,
    unpack_cells,
)
from scoremill.llm.scratch import Scratch, materialize
from scoremill.llm.seating import sample_new_table_rates, sample_table_counts
from scoremill.llm.words import BLOCK_BYTES, combine_hashes, offsets

_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
_REQUESTERS_SCHEMA = "askers binary, sizes binary, positions binary"
_SEATING_SCHEMA = "context_tables binary, parent_customers binary, parent_tables binary"
_UNSEEN, _SEEN_ONCE, _FIRST_REPEATED = range(3)
# Sum masses as fixed-point integers so the total does not depend on shard order.
_MASS_UNIT = 2.0**-10


@dataclass(frozen=True)
class PitmanYorConfig:
    """Priors for the bigram and parent levels, Gibbs sampler settings, and block and shard sizes."""

    discount: float = 0.8
    concentration: float = 30.0
    parent_discount: float = 0.7
    parent_concentration: float = 30.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    block_bytes: int = BLOCK_BYTES
    shard_tokens: int = cells.SHARD_TOKENS

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise InputError("discounts must lie strictly between 0 and 1")
        if (
            min(
                self.concentration,
                self.parent_concentration,
                self.burn_in,
                self.samples,
            )
            <= 0
        ):
            raise InputError("concentrations, burn_in and samples must be positive")

    def random(self, sweep: int, step: int, shard_id: int = 0) -> np.random.Generator:
        """Return an RNG determined only by the seed, sweep, step and shard, so task retries are deterministic."""
        return np.random.default_rng([self.seed, sweep, step, shard_id])


class _SweepState(NamedTuple):
    """Word shard state and parent restaurant totals after one Gibbs sweep."""

    number: int
    shards: DataFrame
    parent_customers: int
    parent_tables: int
    parent_mass: float

    @property
    def replies(self) -> DataFrame:
        """Messages that the bigram shards consume in the next sweep."""
        next_sweep = lit(self.number + 1).alias("sweep")
        mass = lit(self.parent_mass).alias("parent_mass")
        return self.shards.select(inline("replies"), next_sweep, mass)

    @property
    def seating(self) -> DataFrame:
        """Per-word CRP counts: tables in its context restaurant, and customers and tables in the parent."""
        sweep = lit(self.number).alias("sweep")
        return self.shards.select(
            "shard", sweep, "context_tables", "parent_customers", "parent_tables"
        )


def score_texts(
    documents: DataFrame, config: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the ``documents`` (doc_id, text, held_out) that are not held out, then score every document.

    Returns one row per input row: doc_id, held_out, n_tokens (words plus EOS), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under an add-0.5 smoothed unigram model), score (log10 probability under
    the Pitman-Yor model) and perplexity. Text is split on ASCII whitespace, and only A to Z are lowercased.

    Null or empty text is scored as a single EOS token, and long text is never truncated. A null held_out is treated as
    false. doc_id is passed through and may be null or duplicated; rows are not deduplicated. With no training rows,
    every token has probability 1. Other columns are ignored. The result does not depend on partitioning or row order.
    """
    spark = documents.sparkSession
    documents = documents.select(
        "doc_id", "text", coalesce("held_out", lit(False)).alias("held_out")
    )
    with Scratch(spark) as scratch:
        blocks = scratch.table(cells.build_word_blocks(documents, config.block_bytes))
        n_shards = cells.shard_count(blocks, config.shard_tokens)
        with Scratch(spark) as state:
            bigrams = state.table(_build_bigram_shards(blocks, n_shards))
            words = state.table(_build_word_shards(blocks, n_shards))
            train_tokens, vocab_size = _sum_columns(words, "n_tokens", "n_words")
            sweeps = []
            for _ in range(config.burn_in + config.samples):
                sweeps.append(
                    _run_gibbs_sweep(
                        bigrams,
                        words,
                        sweeps[-1] if sweeps else None,
                        config,
                        n_shards,
                        vocab_size,
                        state,
                    )
                )
            bigram_responses = scratch.table(
                _bigram_responses(bigrams, sweeps[config.burn_in - 1 : -1], config)
            )
            word_responses = scratch.table(
                _word_responses(words, sweeps[config.burn_in :], config, vocab_size)
            )
        responses = word_responses.unionByName(
            bigram_responses, allowMissingColumns=True
        )
        scores = (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("address"))
            .applyInArrow(
                lambda row, stats: _score_block(
                    WordBlock(row), stats, config, n_shards, train_tokens, vocab_size
                ),
                StructType(
                    [
                        *documents.drop("text").schema.toNullable(),
                        *StructType.fromDDL(_SCORE_SCHEMA),
                    ]
                ),
            )
        )
        scores = materialize(scores, "text-scores")
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _sum_columns(shards: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in shards.agg(*map(F.sum, columns)).first()]


class _Tokens:
    """A block's tokens, including EOS, encoded as indices into its sorted word hashes. EOS has hash 0."""

    def __init__(self, block: WordBlock):
        self.hashes, positions = np.unique(
            np.append(block.hashes, np.uint64(0)), return_inverse=True
        )
        self.dishes = np.insert(
            positions.astype(np.int32)[block.tokens], np.cumsum(block.lengths), 0
        )
        self.contexts = np.roll(self.dishes, 1)
        self.training = np.repeat(
            ~block.documents["held_out"].to_numpy(zero_copy_only=False),
            block.lengths + 1,
        )

    def pairs(
        self, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard ID, context and target of each distinct bigram, and the bigram index of each token.

        Within a shard, bigrams with the same context are adjacent, so the repeated context hashes compress well.
        """
        keys, bigram_idx = np.unique(
            self.contexts.astype(np.int64) << 32 | self.dishes, return_inverse=True
        )
        contexts = (keys >> 32).astype(np.int32)
        targets = keys.astype(np.int32)
        shard_ids = assign_shards(
            combine_hashes(self.hashes[contexts], self.hashes[targets]), n_shards
        )
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        return (
            shard_ids[order],
            contexts[order],
            targets[order],
            inverse_order[bigram_idx],
        )


def _sum_by_group(groups: np.ndarray, counts: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, counts, n_groups).astype(np.int64)


def _requester_columns(
    requests: pa.Table, positions: np.ndarray
) -> dict[str, pa.Array]:
    """Pack the metadata a shard needs to respond later: requesting block IDs, request sizes and entry positions."""
    return {
        "askers": pack_cells(requests["sender"].to_numpy()),
        "sizes": pack_cells(requests["size"].to_numpy()),
        "positions": pack_cells(positions.astype(np.int32)),
    }


def _build_responses(shard: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build a response for each block with the entries of ``columns`` that it requested."""
    positions = unpack_cells(shard["positions"], np.int32)
    requested = {name: values[positions] for name, values in columns.items()}
    requesters = unpack_cells(shard["askers"], np.int64)
    sizes = unpack_cells(shard["sizes"], np.int64)
    return pa.table(
        cells.encode_messages(shard["shard"][0].as_py(), requesters, sizes, **requested)
    )


def _build_word_shards(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Count the words in the training texts. Words found only in held-out texts are included with a count of 0."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(WordBlock, cells.iter_row_tables(batches)):
            tokens = _Tokens(block)
            counts = np.bincount(
                tokens.dishes[tokens.training], minlength=len(tokens.hashes)
            ).astype(np.int32)
            yield cells.route_to_shards(
                block.number,
                assign_shards(tokens.hashes, n_shards),
                words=tokens.hashes,
                counts=counts,
            )

    def merge_counts(requests: pa.Table) -> pa.Table:
        words, positions = np.unique(
            decode_messages(requests["words"], np.uint64), return_inverse=True
        )
        counts = _sum_by_group(
            positions, decode_messages(requests["counts"], np.int32), len(words)
        )
        totals = {
            "shard": requests["address"][:1],
            "n_tokens": [counts.sum()],
            "n_words": [np.count_nonzero(counts)],
        }
        return pa.table(
            {
                **totals,
                "words": pack_cells(words),
                "counts": pack_cells(counts),
                **_requester_columns(requests, positions),
            }
        )

    return (
        blocks.mapInArrow(
            build_requests, f"{ROUTING_SCHEMA}, words binary, counts binary"
        )
        .groupBy("address")
        .applyInArrow(
            merge_counts,
            f"shard long, n_tokens long, n_words long, words binary, counts binary, {_REQUESTERS_SCHEMA}",
        )
    )


def _build_bigram_shards(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Count the bigrams in the training texts, storing word hashes only for bigrams that occur more than once."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(WordBlock, cells.iter_row_tables(batches)):
            tokens = _Tokens(block)
            shard_ids, contexts, targets, bigram_idx = tokens.pairs(n_shards)
            counts = np.bincount(
                bigram_idx[tokens.training], minlength=len(shard_ids)
            ).astype(np.int32)
            words = {
                "contexts": tokens.hashes[contexts],
                "dishes": tokens.hashes[targets],
            }
            yield cells.route_to_shards(block.number, shard_ids, **words, counts=counts)

    def merge_counts(requests: pa.Table) -> pa.Table:
        contexts = decode_messages(requests["contexts"], np.uint64)
        targets = decode_messages(requests["dishes"], np.uint64)
        # The partitioning hash has reduced entropy within a shard, so deduplicate bigrams on a different hash.
        keys, bigram_idx = np.unique(
            combine_hashes(targets, contexts), return_inverse=True
        )
        counts = _sum_by_group(
            bigram_idx, decode_messages(requests["counts"], np.int32), len(keys)
        )
        source_idx = np.empty(len(keys), np.int32)
        source_idx[bigram_idx] = np.arange(len(bigram_idx))
        repeated = counts > 1
        source_idx = source_idx[repeated]
        words, positions = np.unique(
            np.append(contexts[source_idx], targets[source_idx]), return_inverse=True
        )
        entry_idx = np.where(
            repeated,
            _FIRST_REPEATED - 1 + np.cumsum(repeated),
            np.where(counts, _SEEN_ONCE, _UNSEEN),
        )
        state = {
            "words": words,
            "pairs": positions.astype(np.int32),
            "counts": counts[repeated],
        }
        state = {name: pack_cells(values) for name, values in state.items()}
        return pa.table(
            {
                "shard": requests["address"][:1],
                **state,
                **_requester_columns(requests, entry_idx[bigram_idx]),
            }
        )

    return (
        blocks.mapInArrow(
            build_requests,
            f"{ROUTING_SCHEMA}, contexts binary, dishes binary, counts binary",
        )
        .groupBy("address")
        .applyInArrow(
            merge_counts,
            f"shard long, words binary, pairs binary, counts binary, {_REQUESTERS_SCHEMA}",
        )
    )


def _sample_bigram_tables(
    shard: pa.Table, responses: pa.Table | None, config: PitmanYorConfig, sweep: int
) -> np.ndarray:
    """Sample a shard's bigram table counts for one sweep. The chain is initialized from the prior's power law."""
    customers = unpack_cells(shard["counts"], np.int64)
    if not responses:
        return np.round(customers**config.discount).astype(np.int64)
    responses = responses.sort_by("sender")
    contexts, targets = unpack_cells(shard["pairs"], np.int32).reshape(2, -1)
    parent_probs = (
        decode_messages(responses["masses"], np.float32).astype(np.float64)
        / responses["parent_mass"][0].as_py()
    )
    new_table_weights = (
        decode_messages(responses["rates"], np.float32)[contexts]
        * parent_probs[targets]
    )
    return sample_table_counts(
        customers,
        new_table_weights,
        config.discount,
        config.random(sweep, 0, shard["shard"][0].as_py()),
    )


def _run_gibbs_sweep(
    bigrams: DataFrame,
    words: DataFrame,
    previous: _SweepState | None,
    config: PitmanYorConfig,
    n_shards: int,
    vocab_size: int,
    scratch: Scratch,
) -> _SweepState:
    """Resample the context restaurants conditioned on the parent, then the parent conditioned on them."""
    sweep = previous.number + 1 if previous else 0
    discount = config.parent_discount
    concentration = config.parent_concentration
    parent_rate = sample_new_table_rates(
        previous.parent_tables if previous else vocab_size,
        discount,
        concentration,
        config.random(sweep, 1),
    )
    new_table_weight = parent_rate / (vocab_size + 1)

    def resample_bigrams(shard: pa.Table, responses: pa.Table | None) -> pa.Table:
        hashes = unpack_cells(shard["words"], np.uint64)
        table_reuses = unpack_cells(shard["counts"], np.int64) - _sample_bigram_tables(
            shard, responses, config, sweep
        )
        contexts, targets = unpack_cells(shard["pairs"], np.int32).reshape(2, -1)
        by_word = {
            "as_context": _sum_by_group(contexts, table_reuses, len(hashes)),
            "as_dish": _sum_by_group(targets, table_reuses, len(hashes)),
        }
        return pa.table(
            cells.route_to_shards(
                shard["shard"][0].as_py(),
                assign_shards(hashes, n_shards),
                words=hashes,
                **by_word,
            )
        )

    def resample_parent(shard: pa.Table, updates: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        counts = unpack_cells(shard["counts"], np.int64)
        rng = config.random(sweep, 2, shard_id)
        positions = np.searchsorted(
            unpack_cells(shard["words"], np.uint64),
            decode_messages(updates["words"], np.uint64),
        )
        context_tables = counts - _sum_by_group(
            positions, decode_messages(updates["as_context"], np.int64), len(counts)
        )
        customers = counts - _sum_by_group(
            positions, decode_messages(updates["as_dish"], np.int64), len(counts)
        )
        tables = sample_table_counts(customers, new_table_weight, discount, rng)
        rates = sample_new_table_rates(
            context_tables, config.discount, config.concentration, rng
        )
        # Sample the unnormalized parent distribution, spreading the mass of unoccupied tables uniformly.
        masses = rng.standard_gamma(customers - discount * tables) + new_table_weight
        responses = cells.encode_messages(
            shard_id,
            updates["sender"].to_numpy(),
            updates["size"].to_numpy(),
            rates=rates.astype(np.float32)[positions],
            masses=masses.astype(np.float32)[positions],
        )
        mass = int(masses.sum() / _MASS_UNIT)
        totals = {
            "n_customers": [customers.sum()],
            "n_tables": [tables.sum()],
            "mass": [mass],
        }
        seating = {
            "context_tables": context_tables,
            "parent_customers": customers,
            "parent_tables": tables,
        }
        seating = {name: pack_cells(values) for name, values in seating.items()}
        return pa.table(
            {
                "shard": [shard_id],
                **totals,
                **seating,
                "replies": cells.to_struct_array(responses),
            }
        )

    by_shard = bigrams.select("shard", "words", "pairs", "counts").groupBy("shard")
    update_schema = f"{ROUTING_SCHEMA}, words binary, as_context binary, as_dish binary"
    if previous:
        updates = by_shard.cogroup(previous.replies.groupBy("address")).applyInArrow(
            resample_bigrams, update_schema
        )
    else:
        updates = by_shard.applyInArrow(
            lambda shard: resample_bigrams(shard, None), update_schema
        )
    responses_type = f"array<struct<{ROUTING_SCHEMA}, rates binary, masses binary>>"
    resampled = scratch.table(
        words.select("shard", "words", "counts")
        .groupBy("shard")
        .cogroup(updates.groupBy("address"))
        .applyInArrow(
            resample_parent,
            f"shard long, n_customers long, n_tables long, mass long, {_SEATING_SCHEMA}, replies {responses_type}",
        )
    )
    customers, tables, mass = _sum_columns(resampled, "n_customers", "n_tables", "mass")
    return _SweepState(sweep, resampled, customers, tables, mass * _MASS_UNIT)


def _bigram_responses(
    bigrams: DataFrame, previous_states: list[_SweepState], config: PitmanYorConfig
) -> DataFrame:
    """Return each block's discounted bigram counts (customers - discount * tables), averaged over the samples.

    Bigram table counts are not stored. They are recomputed deterministically from the replies in ``previous_states``.
    """
    sweeps = [state.number + 1 for state in previous_states]

    def respond(shard: pa.Table, responses: pa.Table) -> pa.Table:
        tables = [
            _sample_bigram_tables(
                shard, responses.filter(pc.equal(responses["sweep"], n)), config, n
            )
            for n in sweeps
        ]
        discounted = unpack_cells(
            shard["counts"], np.int64
        ) - config.discount * np.mean(tables, axis=0)
        return _build_responses(
            shard,
            seated=np.append([0, 1 - config.discount], discounted).astype(np.float32),
        )

    responses = reduce(
        DataFrame.union, [state.replies for state in previous_states]
    ).groupBy("address")
    return (
        bigrams.drop("words")
        .groupBy("shard")
        .cogroup(responses)
        .applyInArrow(respond, f"{ROUTING_SCHEMA}, seated binary")
    )


def _word_responses(
    words: DataFrame,
    samples: list[_SweepState],
    config: PitmanYorConfig,
    vocab_size: int,
) -> DataFrame:
    """Return the count of each word in each block, with its context table count and parent probability per sample."""
    total_customers = np.array([sample.parent_customers for sample in samples])
    total_tables = np.array([sample.parent_tables for sample in samples])
    discount = config.parent_discount
    concentration = config.parent_concentration

    def respond(shard: pa.Table, seatings: pa.Table) -> pa.Table:
        seatings = seatings.sort_by("sweep")
        context_tables, customers, tables = (
            unpack_cells(seatings[name], np.int64).reshape(config.samples, -1).T
            for name in ("context_tables", "parent_customers", "parent_tables")
        )
        uniform_mass = (concentration + discount * total_tables) / (vocab_size + 1)
        parent_probs = (customers - discount * tables + uniform_mass) / (
            concentration + total_customers
        )
        by_sample = np.stack([context_tables, parent_probs], axis=2).astype(np.float32)
        return _build_responses(
            shard, counts=unpack_cells(shard["counts"], np.int64), by_sample=by_sample
        )

    seatings = reduce(DataFrame.union, [sample.seating for sample in samples]).groupBy(
        "shard"
    )
    schema = f"{ROUTING_SCHEMA}, counts binary, by_sample binary"
    return (
        words.drop("words")
        .groupBy("shard")
        .cogroup(seatings)
        .applyInArrow(respond, schema)
    )


def _score_block(
    block: WordBlock,
    responses: pa.Table,
    config: PitmanYorConfig,
    n_shards: int,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    responses = responses.sort_by("sender")
    counts = decode_messages(responses["counts"], np.int64)
    by_sample = decode_messages(responses["by_sample"], np.float32).reshape(
        len(counts), config.samples, 2
    )
    tokens = _Tokens(block)
    _, contexts, targets, bigram_idx = tokens.pairs(n_shards)
    weights = decode_messages(responses["seated"], np.float32).astype(np.float64)
    for tables, parent_probs in by_sample.transpose(1, 2, 0).astype(
        np.float64, order="C"
    ):
        weights += (config.concentration + config.discount * tables)[contexts] * (
            parent_probs / config.samples
        )[targets]
    log_probability = np.log10(weights / (config.concentration + counts)[contexts])
    log_unigram = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1)))
    sum_by_document = partial(np.add.reduceat, indices=offsets(block.lengths + 1)[:-1])
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "held_out": block.documents["held_out"],
            "n_tokens": block.lengths + 1,
            "n_known": sum_by_document((counts > 0)[tokens.dishes], dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), train_tokens, np.int64),
            "base_score": sum_by_document(log_unigram[tokens.dishes]),
            "score": sum_by_document(log_probability[bigram_idx]),
        }
    )
