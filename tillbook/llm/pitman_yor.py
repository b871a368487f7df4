"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006), trained by blocked Gibbs sampling.

Each context (the previous word) is modelled as a Chinese restaurant process. Each of its tables is a customer in a
parent restaurant shared by all contexts, whose base distribution is uniform over the vocabulary plus one unknown word.

A sweep has two phases. First, the bigram shards resample their table counts. Then the vocabulary shards aggregate those
counts, resample the parent, and draw the auxiliary weights that make the shards independent in the next sweep. Counts
are never broadcast or collected: the driver keeps only a few totals per sweep.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    size,
    spark_partition_id,
    try_element_at,
)

from tillbook.llm import bigram_blocks as blocks
from tillbook.llm import seating, words
from tillbook.llm.bigram_blocks import (
    ShardBlocks,
    block,
    map_blocks,
    map_shards,
    route_to_shards,
)
from tillbook.llm.frames import wrap_rows, document_key, unwrap_rows, store
from tillbook.llm.packing import deserialize_arrays
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder

# Block kinds, in the order a shard consumes them.
(
    _BIGRAMS,
    _REPEATED,
    _VOCABULARY,
    _SEATING,
    _WORD_STATE,
    _ABOUT_WORDS,
    _ANSWER,
    _TOKENS,
    _TOTALS,
) = range(9)
_MIN_SHARDS = 16
_SCORE_SUMS_SCHEMA = "doc_key long, ends long, n_tokens long, n_unknown long, base_score double, score double"

Blocks = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. Predictions are averaged over `samples` sweeps, after discarding `burn_in` sweeps.

    The context-level strength is also sampled, with `strength` as its initial value. Each shard covers about
    `shard_bytes` of text, and its task needs roughly four times that in memory; larger shards produce larger blocks.
    """

    burn_in: int = 3
    samples: int = 3
    discount: float = 0.9
    strength: float = 100.0
    parent_discount: float = 0.8
    parent_strength: float = 100.0
    seed: int = 0
    shard_bytes: int = 64 << 20


class _SweepStats(NamedTuple):
    """Global statistics of a completed sweep, passed to every shard."""

    number: int
    strength: float
    tokens: int = 0
    types: int = 0
    parent_customers: int = 0
    parent_tables: int = 0


def score_texts(
    documents: DataFrame, learn_from: Column, config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the rows where `learn_from` is true, then score every row, adding or replacing these columns:

    - `n_tokens`: the number of words (A-Z lower-cased) plus one end token. Null or empty text has only the end token.
    - `n_known`: the number of those tokens that occur in the training data.
    - `train_tokens`: the total number of tokens in the training data.
    - `score`: the log10 probability of the text, with each token's probability averaged over the samples.
    - `perplexity`: the corresponding per-token perplexity.
    - `base_score`: the log10 probability under a baseline unigram model with add-one smoothing.

    Duplicate rows each count in training and get the same score. With no training text, every word is unknown and all
    scores are 0. Scores are deterministic and independent of the input partitioning.
    """
    texts = documents.select(
        document_key().alias("doc_key"),
        learn_from.eqNullSafe(True).alias("learn"),
        "text",
    )
    num_shards = max(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // config.shard_bytes,
        _MIN_SHARDS,
    )
    model = _Model(config, num_shards)
    with scratch_folder(documents.sparkSession) as folder:
        counts_df = store(
            map_shards(
                texts.mapInArrow(model.count, blocks.BLOCK_SCHEMA),
                num_shards,
                model.merge,
            ),
            folder,
        )
        sweeps, model_df = _train(model, counts_df, folder)
        tokens_df = texts.mapInArrow(model.list_tokens, blocks.BLOCK_SCHEMA)
        shard_loads = {
            int(totals.sender): int(totals.load)
            for totals in _collect_shard_totals(counts_df)
        }
        partial_sums = map_shards(
            *_split_skewed_shards(model_df, tokens_df, shard_loads, num_shards),
            partial(model.score, sweeps),
            _SCORE_SUMS_SCHEMA,
        )
        # Duplicate rows share a key. Each text has one end token, so the sum of `ends` is the row count for that key.
        mean_exprs = [
            (F.sum(name) / F.sum("ends")).alias(name)
            for name in partial_sums.columns[2:]
        ]
        scores = store(partial_sums.groupBy("doc_key").agg(*mean_exprs))
    return unwrap_rows(
        join_lookup(
            wrap_rows(documents, doc_key=document_key()), scores, ["doc_key"], "left"
        ),
        n_tokens=col("n_tokens").cast("long"),
        n_known=(col("n_tokens") - col("n_unknown")).cast("long"),
        train_tokens=lit(sweeps[0].tokens).cast("long"),
        base_score=col("base_score"),
        score=col("score"),
        perplexity=F.pow(lit(10.0), -col("score") / col("n_tokens")),
    )


def _train(
    model: "_Model", counts_df: DataFrame, folder: str
) -> tuple[list[_SweepStats], DataFrame]:
    """Return per-sample statistics and the blocks each shard needs for scoring. Other chain state is discarded."""
    bigrams = _filter_by_kind(counts_df, _BIGRAMS)
    num_shards = model.shards
    with scratch_folder(counts_df.sparkSession) as chain_folder:
        word_stats = map_blocks(bigrams, model.describe_words)
        vocabulary = store(
            map_shards(word_stats, num_shards, model.list_words), chain_folder
        )
        sweeps, retained_df = _run_sampler(
            model, _filter_by_kind(counts_df, _REPEATED), vocabulary, chain_folder
        )
        lookup_inputs = (
            map_blocks(bigrams, model.ask)
            .union(vocabulary)
            .union(_filter_by_kind(retained_df, _WORD_STATE))
        )
        samples = store(
            map_shards(lookup_inputs, num_shards, model.answer).union(
                _filter_by_kind(retained_df, _SEATING)
            ),
            folder,
        )
    return sweeps, bigrams.union(samples)


def _run_sampler(
    model: "_Model", repeated_bigrams: DataFrame, vocabulary: DataFrame, folder: str
) -> tuple[list[_SweepStats], DataFrame]:
    """Run the Gibbs sampler and return the statistics and blocks of the sweeps after burn-in.

    A bigram that occurs once always has exactly one table, so only `repeated_bigrams` are resampled.
    """
    config, num_shards = model.sampler, model.shards
    rng = np.random.default_rng(config.seed)
    sweeps = [_SweepStats(0, config.strength)]
    results = [repeated_bigrams.limit(0)]
    for sweep_number in range(1, config.burn_in + config.samples + 1):
        context_inputs = repeated_bigrams.union(_filter_by_kind(results[-1], _ANSWER))
        parent_inputs = map_shards(
            context_inputs, num_shards, partial(model.reseat_contexts, sweeps[-1])
        ).union(vocabulary)
        results.append(
            store(
                map_shards(
                    parent_inputs, num_shards, partial(model.reseat_parent, sweeps[-1])
                ),
                folder,
            )
        )
        log_likelihood = np.zeros(len(seating.STRENGTH_GRID))
        sums = np.zeros(4, np.int64)
        for totals in _collect_shard_totals(results[-1]):
            log_likelihood = log_likelihood + totals.evidence
            sums = sums + totals.sums
        strength = (
            seating.sample_strength(log_likelihood, rng)
            if sweep_number > 1
            else config.strength
        )
        sweeps.append(_SweepStats(sweep_number, strength, *sums.tolist()))
    return sweeps[-config.samples :], reduce(
        DataFrame.union, results[-config.samples :]
    )


def _split_skewed_shards(
    model_df: DataFrame,
    tokens_df: DataFrame,
    shard_loads: dict[int, int],
    num_shards: int,
) -> tuple[DataFrame, int]:
    """Salt shards skewed by a hot bigram: replicate their model blocks and spread their tokens over extra tasks."""
    salted_shards = {}
    num_tasks = num_shards
    total_load = sum(shard_loads.values())
    for shard, load in sorted(shard_loads.items()):
        if (extra_tasks := load * num_shards // total_load - 1) > 0:
            salted_shards[shard], num_tasks = [
                shard,
                *range(num_tasks, num_tasks + extra_tasks),
            ], num_tasks + extra_tasks
    if salted_shards:
        shard_map = create_map(*map(lit, chain.from_iterable(salted_shards.items())))
        target_shards = coalesce(
            try_element_at(shard_map, col("shard")), array("shard")
        )
        model_df = model_df.withColumn("shard", explode(target_shards))
        tokens_df = tokens_df.withColumn(
            "shard", target_shards[spark_partition_id() % size(target_shards)]
        )
    return model_df.union(tokens_df), num_tasks


def _filter_by_kind(df: DataFrame, kind: int) -> DataFrame:
    return df.where(col("kind") == kind)


def _collect_shard_totals(df: DataFrame) -> list[SimpleNamespace]:
    """Collect the totals to the driver, one small block per shard."""
    return [
        deserialize_arrays(row.body)
        for row in sorted(_filter_by_kind(df, _TOTALS).collect())
    ]


def _by_word(
    word_indices: np.ndarray, values: np.ndarray, vocab_size: int
) -> np.ndarray:
    return np.bincount(word_indices, values, vocab_size).astype(np.int64)


def _concat_responses(responses: Sequence[SimpleNamespace], field: str) -> np.ndarray:
    """Concatenate one field of the vocabulary shards' responses, in the requesting shard's dictionary order."""
    return np.concatenate(
        [
            getattr(response, field)
            for response in sorted(responses, key=lambda r: r.sender)
        ],
        axis=-1,
    )


def _read_samples(shard_blocks: ShardBlocks, num_samples: int) -> list[SimpleNamespace]:
    return sorted(islice(shard_blocks, num_samples), key=lambda sample: sample.sweep)


@dataclass(frozen=True)
class _Model:
    """Executor-side training and scoring steps. RNGs are seeded per sweep and shard, so retries are deterministic."""

    sampler: SamplerConfig
    shards: int

    def count(self, batches: Blocks) -> Blocks:
        """Count each bigram's occurrences in the training data. Bigrams found only in other texts get a count of 0."""
        for batch, shard, tokens in self._cut(batches):
            starts = blocks.find_run_starts(tokens.context, tokens.dish)
            count = np.add.reduceat(
                batch["learn"].cast(pa.int64()).to_numpy()[tokens.text], starts
            )
            load = len(blocks.find_run_starts(tokens.context, tokens.dish, tokens.text))
            context = tokens.context[starts]
            dish = tokens.dish[starts]
            yield block(
                shard,
                _BIGRAMS,
                words=tokens.words,
                context=context,
                dish=dish,
                count=count,
                load=load,
            )

    def merge(self, shard: int, shard_blocks: ShardBlocks) -> Blocks:
        load = 0

        def track_load() -> ShardBlocks:
            nonlocal load
            for partial_counts in shard_blocks:
                load += partial_counts.load
                yield partial_counts

        bigrams = blocks.sum_bigram_counts(track_load())
        is_repeated = bigrams.count > 1
        repeated_bigrams = blocks.compact_dictionary(
            bigrams.words, bigrams.context[is_repeated], bigrams.dish[is_repeated]
        )
        yield block(shard, _BIGRAMS, **vars(bigrams))
        yield block(
            shard, _REPEATED, count=bigrams.count[is_repeated], **repeated_bigrams
        )
        yield block(shard, _TOTALS, sender=shard, load=load)

    def describe_words(self, shard: int, bigrams: SimpleNamespace) -> Blocks:
        """Emit each word's frequency and its fixed table counts from singleton bigrams, as a context and as a dish."""
        vocab_size = len(bigrams.words)
        is_singleton = bigrams.count == 1
        count = _by_word(bigrams.dish, bigrams.count, vocab_size)
        context_tables = _by_word(bigrams.context, is_singleton, vocab_size)
        dish_tables = _by_word(bigrams.dish, is_singleton, vocab_size)
        return route_to_shards(
            shard,
            self.shards,
            _ABOUT_WORDS,
            bigrams.words,
            count=count,
            tables=context_tables,
            served=dish_tables,
        )

    def list_words(self, shard: int, shard_blocks: ShardBlocks) -> Blocks:
        payloads = [vars(payload) for payload in shard_blocks]
        unique_words, indices = np.unique(
            np.concatenate([payload["words"] for payload in payloads]),
            return_inverse=True,
        )
        fields = ("count", "tables", "served")
        sums = {
            field: _by_word(
                indices,
                np.concatenate([payload[field] for payload in payloads]),
                len(unique_words),
            )
            for field in fields
        }
        yield block(shard, _VOCABULARY, words=unique_words, **sums)

    def reseat_contexts(
        self, prev_sweep: _SweepStats, shard: int, shard_blocks: ShardBlocks
    ) -> Blocks:
        """Resample bigram table counts. The first sweep has no weights, so use the power law `count ** discount`."""
        bigrams, *responses = shard_blocks
        if responses:
            parent_probs = _concat_responses(responses, "weight") / np.float64(
                self.sampler.parent_strength + prev_sweep.parent_customers
            )
            table_weights = (
                _concat_responses(responses, "pull")[bigrams.context]
                * parent_probs[bigrams.dish]
            )
            tables = seating.sample_table_counts(
                bigrams.count,
                table_weights,
                self.sampler.discount,
                self._random(prev_sweep, shard, 0),
            )
        else:
            tables = np.ceil(bigrams.count**self.sampler.discount).astype(np.int64)
        yield block(shard, _SEATING, sweep=prev_sweep.number, tables=tables)
        context_tables, dish_tables = (
            _by_word(indices, tables, len(bigrams.words))
            for indices in (bigrams.context, bigrams.dish)
        )
        yield from route_to_shards(
            shard,
            self.shards,
            _ABOUT_WORDS,
            bigrams.words,
            tables=context_tables,
            served=dish_tables,
        )

    def reseat_parent(
        self, prev_sweep: _SweepStats, shard: int, shard_blocks: ShardBlocks
    ) -> Blocks:
        """Resample the parent restaurant, where a word has one customer per context-level table that serves it."""
        vocabulary, requests = None, []
        for payload in shard_blocks:
            if payload.kind == _VOCABULARY:
                vocabulary = payload
            elif payload.kind == _SEATING:
                yield block(shard, _SEATING, sweep=payload.sweep, tables=payload.tables)
            else:
                indices = vocabulary.words.searchsorted(payload.words)
                vocabulary.tables[indices] += payload.tables
                vocabulary.served[indices] += payload.served
                requests.append((payload.sender, indices))
        if vocabulary is None:
            return
        rng = self._random(prev_sweep, shard, 1)
        strength = self.sampler.parent_strength
        discount = self.sampler.parent_discount
        shared_weight = seating.sample_new_table_weight(
            prev_sweep.parent_tables, strength, discount, self._random(prev_sweep, 0, 2)
        )
        table_weights = np.full(
            len(vocabulary.words),
            shared_weight / (prev_sweep.types + 1) if prev_sweep.number else discount,
        )
        parent_tables = seating.sample_table_counts(
            vocabulary.served, table_weights, discount, rng
        )
        word_weights = (
            rng.gamma(vocabulary.served - discount * parent_tables) + table_weights
        )
        table_weights = seating.sample_new_table_weight(
            vocabulary.tables, prev_sweep.strength, self.sampler.discount, rng
        )
        word_weights = word_weights.astype(np.float32)
        table_weights = table_weights.astype(np.float32)
        for sender, indices in requests:
            yield block(
                sender,
                _ANSWER,
                sender=shard,
                weight=word_weights[indices],
                pull=table_weights[indices],
            )
        yield block(
            shard,
            _WORD_STATE,
            sweep=prev_sweep.number,
            state=np.stack([vocabulary.tables, vocabulary.served, parent_tables]),
        )
        sums = [
            vocabulary.count.sum(),
            np.count_nonzero(vocabulary.count),
            vocabulary.served.sum(),
            parent_tables.sum(),
        ]
        log_likelihood = seating.strength_log_likelihood(
            vocabulary.count, vocabulary.tables, self.sampler.discount
        )
        yield block(shard, _TOTALS, sums=sums, evidence=log_likelihood)

    def ask(self, shard: int, bigrams: SimpleNamespace) -> Blocks:
        return route_to_shards(shard, self.shards, _ABOUT_WORDS, bigrams.words)

    def answer(self, shard: int, shard_blocks: ShardBlocks) -> Blocks:
        vocabulary = next(shard_blocks)
        states = np.stack(
            [
                sample.state
                for sample in _read_samples(shard_blocks, self.sampler.samples)
            ]
        )
        states = states.astype(np.min_scalar_type(states.max()))
        for request in shard_blocks:
            indices = vocabulary.words.searchsorted(request.words)
            yield block(
                request.sender,
                _ANSWER,
                sender=shard,
                count=vocabulary.count[indices],
                states=states[..., indices],
            )

    def list_tokens(self, batches: Blocks) -> Blocks:
        """Count the occurrences of each bigram per text."""
        for batch, shard, tokens in self._cut(batches):
            starts = blocks.find_run_starts(tokens.context, tokens.dish, tokens.text)
            row_indices, text_codes = blocks.factorize(
                tokens.text[starts].astype(np.int32)
            )
            bigrams = {
                "words": tokens.words,
                "context": tokens.context[starts],
                "dish": tokens.dish[starts],
            }
            count = np.diff(starts, append=len(tokens.text))
            doc_keys = batch["doc_key"].to_numpy()[row_indices]
            yield block(
                shard,
                _TOKENS,
                **bigrams,
                count=count,
                text=text_codes,
                doc_keys=doc_keys,
            )

    def score(
        self, sweeps: Sequence[_SweepStats], shard: int, shard_blocks: ShardBlocks
    ) -> Blocks:
        """Compute each text's partial scores and token counts over this shard's bigrams."""
        bigrams = next(shard_blocks)
        seating_samples = _read_samples(shard_blocks, len(sweeps))
        responses = []
        bigram_keys = None
        for payload in shard_blocks:
            if payload.kind == _ANSWER:
                responses.append(payload)
                continue
            if bigram_keys is None:
                word_counts = _concat_responses(responses, "count")
                bigram_keys = blocks.encode_bigram_keys(bigrams.context, bigrams.dish)
                scores = np.log10(
                    self._mean_predictive(
                        bigrams,
                        word_counts,
                        sweeps,
                        seating_samples,
                        _concat_responses(responses, "states"),
                    )
                )
            indices = bigram_keys.searchsorted(
                blocks.remap_keys(bigrams.words, payload)
            )
            train_counts = word_counts[bigrams.dish[indices]]
            per_token = {
                "ends": payload.words[payload.dish] == blocks.BOUNDARY_TOKEN,
                "n_tokens": True,
                "n_unknown": train_counts == 0,
                "base_score": np.log10(
                    (train_counts + 1) / (sweeps[0].tokens + sweeps[0].types + 1)
                ),
                "score": scores[indices],
            }
            weighted = {
                name: payload.count * value for name, value in per_token.items()
            }
            sums = {
                name: np.bincount(payload.text, values).astype(values.dtype)
                for name, values in weighted.items()
            }
            yield pa.record_batch({"doc_key": payload.doc_keys, **sums})

    def _mean_predictive(
        self,
        bigrams: SimpleNamespace,
        word_counts: np.ndarray,
        sweeps: Sequence[_SweepStats],
        seating_samples: Sequence[SimpleNamespace],
        states: np.ndarray,
    ) -> np.ndarray:
        """Average each bigram's predictive probability over the samples.

        Every occurrence of a word is also a context, so its count equals the number of customers in its restaurant.
        """
        config = self.sampler
        prob_sums = np.zeros(len(bigrams.count))
        for sweep, sample, (context_tables, dish_tables, parent_tables) in zip(
            sweeps, seating_samples, states
        ):
            totals = (sweep.parent_customers, sweep.parent_tables)
            uniform_prob = 1 / (sweep.types + 1)
            parent_probs = seating.predictive_probability(
                (dish_tables, parent_tables),
                totals,
                uniform_prob,
                config.parent_strength,
                config.parent_discount,
            )
            tables = np.minimum(bigrams.count, 1)
            tables[bigrams.count > 1] = sample.tables
            for chunk in (
                slice(start, start + (1 << 18))
                for start in range(0, len(prob_sums), 1 << 18)
            ):
                context = bigrams.context[chunk]
                dish_counts = (bigrams.count[chunk], tables[chunk])
                totals = (word_counts[context], context_tables[context])
                base_probs = parent_probs[bigrams.dish[chunk]]
                prob_sums[chunk] += seating.predictive_probability(
                    dish_counts, totals, base_probs, sweep.strength, config.discount
                )
        return prob_sums / len(sweeps)

    def _cut(
        self, batches: Blocks
    ) -> Iterator[tuple[pa.RecordBatch, int, SimpleNamespace]]:
        for batch in batches:
            for batch_slice in words.iter_batch_slices(
                batch["text"], self.sampler.shard_bytes // 8
            ):
                for shard, tokens in blocks.partition_bigrams(
                    batch["text"][batch_slice], self.shards
                ):
                    yield batch[batch_slice], shard, tokens

    def _random(
        self, prev_sweep: _SweepStats, shard: int, step: int
    ) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampler.seed, prev_sweep.number, shard, step]
        )
