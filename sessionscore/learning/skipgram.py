"""Skip-gram training with negative sampling that scales to any vocabulary size.

The model uses ``sigmoid(u . v)`` to distinguish a product's observed neighbours from random ones,
with word and context embeddings tied. Embeddings stay in a DataFrame throughout. Each epoch is one
full-batch gradient step over all links, so the result does not depend on the partitioning.

Products are indexed and hash-partitioned into as few blocks as task memory allows. The links
between two blocks are packed once into a *tile*, which covers both directions. Each epoch sends an
embedding only to the tiles that reference it, and the links of a hot product are spread over all
tiles of its block. For negative sampling, each epoch reshuffles the vocabulary into random groups
and uses the other products in a group as negatives.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sessionscore.learning import kernels
from sessionscore.operators.sequences import indexed_links, index_vocabulary
from sessionscore.settings import TILE_LINKS, TILE_VECTORS
from sessionscore.sources.scratch import materialize

# Mean size of the groups that negative samples are drawn from.
NOISE_GROUP_SIZE = 256

# The learning rate decays linearly from FIRST_RATE to LAST_RATE.
FIRST_RATE, LAST_RATE = 12.0, 3.0

# With this many blocks, a tile receives at most half of the embeddings.
_MIN_BLOCKS = 4

# Epochs between checkpoints, which bounds recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 4

_HASH_RANGE = 2**40

_PAGE_SCHEMA = "tile int, sources array<int>, targets array<int>, weights array<long>"
_STATE_SCHEMA = (
    "number int, vector array<double>, word string, traffic double, inertia double, "
    "max_step double, tiles array<int>"
)


def random_vector(dim: int, seed: int) -> Column:
    """Return a small-magnitude initial embedding determined only by ``word`` and the seed."""

    def random_component(axis: Column) -> Column:
        sample = F.pmod(F.xxhash64("word", axis, F.lit(seed)), F.lit(_HASH_RANGE))
        return ((sample + 0.5) / _HASH_RANGE - 0.5) / dim**0.5

    return F.transform(F.sequence(F.lit(1), F.lit(dim)), random_component)


def _hash_partition_id(key_col: str, n_partitions: int, *salt: int) -> Column:
    return F.pmod(F.xxhash64(key_col, *map(F.lit, salt)), F.lit(n_partitions)).cast(
        "int"
    )


def _tile_id(source_col: str, target_col: str, n_blocks: int) -> Column:
    """Return a link's 0-based tile id. Intra-block links use the tile shared with the next block."""
    source_block = _hash_partition_id(source_col, n_blocks)
    target_block = _hash_partition_id(target_col, n_blocks)
    target_block = F.when(
        source_block == target_block, (source_block + 1) % n_blocks
    ).otherwise(target_block)
    max_block = F.greatest(source_block, target_block)
    return F.shiftright(max_block * (max_block - 1), 1) + F.least(
        source_block, target_block
    )


def _group_by_tile(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group with one partition per tile. Hash partitioning would make tiles share task memory."""
    return df.repartitionById(math.comb(n_blocks, 2), "tile").groupBy("tile")


def _pack_tiles(links: DataFrame, n_blocks: int) -> DataFrame:
    """Materialize links in the tasks that count them, as one bounded page of a ``tile`` per row."""
    pack = partial(kernels.pack_pages, limit=TILE_LINKS.get(links.sparkSession))
    tiled_links = links.withColumn("tile", _tile_id("source", "target", n_blocks))
    return materialize(tiled_links.mapInArrow(pack, _PAGE_SCHEMA), "tiles")


def _init_state(
    initial_df: DataFrame, vocab_index: DataFrame, pages: DataFrame, n_blocks: int
) -> DataFrame:
    """Add each word's ``traffic`` and the ``tiles`` of its links, or a default tile if unlinked."""
    link_stats = (
        _group_by_tile(pages, n_blocks)
        .applyInArrow(kernels.tile_traffic, "tile int, number int, traffic double")
        .groupBy("number")
        .agg(F.sum("traffic").alias("traffic"), F.collect_list("tile").alias("tiles"))
    )
    default_tiles = F.array(_tile_id("number", "number", n_blocks))
    return initial_df.join(
        vocab_index.join(link_stats, "number", "left"), "word"
    ).select(
        "number",
        "vector",
        "word",
        F.coalesce("traffic", F.lit(0.0)).alias("traffic"),
        "inertia",
        "max_step",
        F.coalesce(F.sort_array("tiles"), default_tiles).alias("tiles"),
    )


def _run_pass(
    state: DataFrame,
    pages: DataFrame,
    n_blocks: int,
    noise_group: Column,
    learning_rate: float,
) -> DataFrame:
    """Run one epoch: compute positive gradients per tile, then update per noise group."""
    replicas = state.withColumn("tile", F.explode("tiles"))
    # Only the replica in a word's first tile holds and forwards the remaining state columns.
    is_first_tile = F.col("tile") == F.col("tiles")[0]
    passthrough_cols = state.drop("number", "vector", "word").columns
    replicas = replicas.withColumns(
        {name: F.when(is_first_tile, F.col(name)) for name in passthrough_cols}
    )
    cogrouped = _group_by_tile(pages, n_blocks).cogroup(
        _group_by_tile(replicas, n_blocks)
    )
    with_gradients = cogrouped.applyInArrow(
        kernels.attract, f"{_STATE_SCHEMA}, pull array<double>"
    )
    by_group = with_gradients.withColumn("group", noise_group).groupBy("group")
    return by_group.applyInArrow(
        kernels.make_contrastive_step(learning_rate), _STATE_SCHEMA
    )


def run_gradient_descent(
    events: DataFrame,
    initial_df: DataFrame,
    context_size: int,
    n_epochs: int,
    seed: int,
) -> DataFrame:
    """Train embeddings with one gradient step per epoch over all their links in the events.

    ``initial_df`` is a materialized table with ``word``, ``vector``, ``inertia`` and ``max_step``;
    other columns are passed through. A word's gradient is divided by its total link weight plus its
    inertia, which damps the movement and growth of rarely observed embeddings. Each step is clipped
    to ``max_step``.

    The final epochs are recomputed on every action, so callers should materialize what they need.
    """
    n_words = initial_df.count()
    vocab_index = index_vocabulary(initial_df)
    n_blocks = max(
        math.ceil(2 * n_words / TILE_VECTORS.get(initial_df.sparkSession)), _MIN_BLOCKS
    )
    pages = _pack_tiles(indexed_links(events, vocab_index, context_size), n_blocks)
    state = _init_state(initial_df, vocab_index, pages, n_blocks)
    n_groups = n_words // NOISE_GROUP_SIZE + 1
    for epoch in range(n_epochs):
        if epoch and epoch % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state, "vectors")
        learning_rate = FIRST_RATE + (LAST_RATE - FIRST_RATE) * epoch / max(
            n_epochs - 1, 1
        )
        state = _run_pass(
            state,
            pages,
            n_blocks,
            _hash_partition_id("word", n_groups, seed, epoch),
            learning_rate,
        )
    return initial_df.drop("vector", "inertia", "max_step").join(
        state.select("word", "vector"), "word"
    )
