"""Detect benchmark contamination in documents using only DataFrame operations.

1. Compute a SimHash for each sliding window of a document's words, with window sizes derived from
   the benchmark items (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
2. Look up each fingerprint by its four blocks. A fingerprint within ``radius`` bits of an item's
   differs in some block by at most ``radius // 4`` bits. The index contains all those variants, so
   none is missed (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
3. Verify each candidate passage by its weighted containment of the item's shingles.

Windows use a stride of a few words and rounded sizes. To compensate, an item is indexed by all its
windows of the largest size that fits at any alignment, so a verbatim copy always has a window at
distance 0. The halves of an item of 22 words or more are also indexed, so a copy with one half
intact is always a candidate. An item longer than ``MAX_WINDOW`` is matched by any of its windows
and verified in full. Case, punctuation and spacing are ignored.

A candidate must still reach the threshold. With the defaults and distinct, equally weighted
shingles, a copy of an n-word item may lose a fifth of its n - 4 shingles. Changing one word affects
up to five shingles, so an edit at any position is tolerated only for items of 29 words or more.
Truncation loses one shingle per word. Below 22 words, only verbatim copies are guaranteed to match.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import shingle_hashes, range_array, word_hashes
from holdfast.llm.corpus import deduplicate_by_id
from holdfast.settings import broadcast_limit
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_local_table

MAX_STRIDE = 4
MIN_HALF_WINDOW = 8
INDEX_BLOCKS = 4

# SimHash votes use 6-bit counters packed ten to a long, so one addition updates ten counters.
# This gives 60-bit fingerprints and limits windows to 63 words.
_FIELD_BITS = 6
FINGERPRINT_BITS = 10 * _FIELD_BITS
MAX_WINDOW = (1 << _FIELD_BITS) - 1
_FIELD_ONES = sum(1 << shift for shift in range(0, FINGERPRINT_BITS, _FIELD_BITS))
_LANES = [f"lane_{shift}" for shift in range(_FIELD_BITS)]
_BLOCK_BITS = FINGERPRINT_BITS // INDEX_BLOCKS

_WORDS_PER_STEP = 8
_INDEX_ROW_BYTES = 64
_MIN_INDEX_CHUNK_BYTES = 1 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = 7,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the best ``similarity`` of each item found in a document.

    Items without words match nothing. Items with identical words are deduplicated to the smallest
    id. An item shorter than a shingle is treated as one shingle. The index is broadcast in as many
    chunks as its measured size requires, and document text is never shuffled.

    Args:
        docs: The documents to search.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        threshold: Minimum fraction of an item's shingle weight that a passage must contain.
            Shingles are IDF-weighted across items, so common wording contributes little.
        radius: Maximum Hamming distance for a window to be a candidate.
        shingle_words: Number of words per shingle.
    """
    spark = docs.sparkSession
    items = _prepare_benchmark_items(benchmark, shingle_words)
    [(min_length,)] = items.agg(F.min(F.size("words"))).collect()
    if min_length is None:
        id_type = items.schema["item_id"].dataType.simpleString()
        return create_local_table(
            spark, f"doc_id long, item_id {id_type}, similarity double"
        )

    stride = max(1, min(MAX_STRIDE, (min_length + 1) // 3))
    windows = materialize(_fingerprint_item_windows(items, stride))
    weights = _compute_shingle_weights(items)
    flip_masks = _bit_flip_masks(radius // INDEX_BLOCKS)
    index_rows = windows.count() * INDEX_BLOCKS * len(flip_masks) + weights.count()
    max_chunk_bytes = max(broadcast_limit(spark), _MIN_INDEX_CHUNK_BYTES)
    n_chunks = math.ceil(index_rows * _INDEX_ROW_BYTES / max_chunk_bytes)

    docs, matches = deduplicate_by_id(docs), []
    for chunk_id in range(n_chunks):
        in_chunk = F.pmod("item", F.lit(n_chunks)) == chunk_id
        passages = _find_candidate_passages(
            docs, windows.where(in_chunk), stride, flip_masks, radius
        )
        scored = _score_passages(passages, weights.where(in_chunk), shingle_words)
        matches.append(materialize(scored.where(F.col("similarity") >= threshold)))
    return reduce(DataFrame.union, matches)


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``item_ids`` and maximum ``similarity``."""
    summary = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    joined = docs.select("doc_id").dropna().distinct().join(summary, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    deduplicated = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    keyed = deduplicated.withColumns(
        {
            "item": F.xxhash64("words"),
            "shingles": shingle_hashes(F.col("words"), shingle_words),
        }
    )
    return materialize(keyed).where(F.size("words") > 0)


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's shingles with IDF weights normalized to sum to 1."""
    shingles = items.select("item", "item_id", F.explode("shingles").alias("shingle"))
    shingle_counts = materialize(shingles.groupBy("shingle").count())
    idf = F.log1p(items.count() / F.col("count"))
    weighted = shingles.join(shingle_counts, "shingle").withColumn("idf", idf)
    weight = F.expr("idf / sum(idf) OVER (PARTITION BY item)")
    return materialize(
        weighted.select("item", "item_id", "shingle", weight.alias("weight"))
    )


def _fingerprint_windows(df: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Return one row per window of ``words``, adding ``position``, ``size`` and ``fingerprint``.

    ``strides`` maps each window size to its stride, which must be a multiple of the strides of
    smaller sizes. Windows are extended incrementally through all sizes, so no vote is counted
    twice. Each step is a single-row generator, which Spark compiles into a separate method. This
    keeps the generated code small enough for the JVM to optimize.
    """
    keep_cols = [*df.columns, "position"]
    sizes = sorted(strides)
    state = df.withColumn(
        "position", F.explode(range_array(F.size("words"), strides[sizes[0]]))
    )
    state = state.withColumns({lane: F.lit(0).cast("long") for lane in _LANES})
    lengths = sorted({*sizes, *range(0, max(sizes), _WORDS_PER_STEP)})
    for prev_length, length in pairwise(lengths):
        word_cols = [f"word_{offset}" for offset in range(prev_length, length)]
        stride = strides[min(size for size in sizes if size >= length)]
        state = state.selectExpr(
            "*", f"if(position % {stride} = 0, position, NULL) AS at"
        )
        word_exprs = [
            F.get("words", F.col("at") + offset)
            for offset in range(prev_length, length)
        ]
        state = state.select(
            "*", F.inline(F.array(F.struct(*word_exprs))).alias(*word_cols)
        )
        lane_exprs = [
            lane
            + "".join(
                f" + (shiftright({word}, {shift}) & {_FIELD_ONES})"
                for word in word_cols
            )
            for shift, lane in enumerate(_LANES)
        ]
        state = state.selectExpr(*keep_cols, *lane_exprs).toDF(*keep_cols, *_LANES)
        if length in sizes:
            keep_cols.append(f"fingerprint_{length}")
            state = state.withColumn(keep_cols[-1], _majority_bits(length))
    structs = [
        F.expr(f"struct({size} AS size, fingerprint_{size} AS fingerprint)")
        for size in sizes
    ]
    windows = state.select(*df.columns, "position", F.inline(F.array(*structs)))
    return windows.where("fingerprint IS NOT NULL")


def _majority_bits(size: int) -> Column:
    """Return the bits set in over half of ``size`` hashes, read from biased counters' high bits."""
    high_bit = _FIELD_BITS - 1
    bias = ((1 << high_bit) - 1 - size // 2) * _FIELD_ONES
    bits = [
        f"shiftright(({lane} + {bias}) & {_FIELD_ONES << high_bit}, {high_bit - shift})"
        for shift, lane in enumerate(_LANES)
    ]
    return F.expr(" | ".join(bits))


def _block_keys(fingerprint: Column, size: Column) -> Column:
    """Build one join key per block from the window size, block index and block bits."""
    keys = []
    for block in range(INDEX_BLOCKS):
        bits = F.shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        keys.append(
            bits.bitwiseOR(F.shiftleft(size * INDEX_BLOCKS + block, _BLOCK_BITS))
        )
    return F.array(*keys)


def _bit_flip_masks(max_flips: int) -> list[int]:
    """Return all masks that flip at most ``max_flips`` bits of a block."""
    choices = (
        combinations(range(_BLOCK_BITS), count) for count in range(max_flips + 1)
    )
    return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def _build_window_strides(stride: int) -> dict[int, int]:
    """Map window sizes, four per doubling, to strides equal to the gaps between the sizes."""
    multipliers = {
        n: 1 << max(n.bit_length() - 3, 0) for n in range(1, MAX_WINDOW // stride + 1)
    }
    return {
        n * stride: multiplier * stride
        for n, multiplier in multipliers.items()
        if n % multiplier == 0
    }


def _window_size(length: Column, stride: int) -> Column:
    """Return the largest window size that fits within ``length`` words at any alignment."""
    valid_sizes = [
        F.when(length >= size + step - 1, size)
        for size, step in _build_window_strides(stride).items()
    ]
    return F.greatest(*valid_sizes)


def _fingerprint_item_windows(items: DataFrame, stride: int) -> DataFrame:
    """Return each item's window fingerprints, with the window offset and item length."""
    length = F.size("words")
    half = F.shiftright(length, 1)

    def build_span(start: Column, count: Column) -> Column:
        return F.struct(start.alias("first"), count.alias("count"))

    full_span = build_span(F.lit(0), length)
    half_spans = (build_span(F.lit(0), half), build_span(half, length - half))
    can_split = half >= MIN_HALF_WINDOW + stride - 1
    spans = F.when(can_split, F.array(full_span, *half_spans)).otherwise(
        F.array(full_span)
    )

    item_spans = items.select("item", "words", F.inline(spans))
    item_spans = item_spans.withColumn("wanted", _window_size(F.col("count"), stride))
    [(sizes,)] = item_spans.agg(F.sort_array(F.collect_set("wanted"))).collect()
    fits_span = "size = wanted AND position BETWEEN first AND first + count - size"
    windows = _fingerprint_windows(item_spans, dict.fromkeys(sizes, 1)).where(fits_span)
    return windows.selectExpr(
        "item",
        "size(words) AS length",
        "size",
        "position AS offset",
        "fingerprint AS target",
    )


def _find_candidate_passages(
    docs: DataFrame,
    windows: DataFrame,
    stride: int,
    flip_masks: Sequence[int],
    radius: int,
) -> DataFrame:
    """Return document ``words`` and the item's ``start`` for each window match within ``radius``.

    The index is probed for every block, so it is sorted and contains only keys and fingerprints.
    """
    [(sizes,)] = windows.agg(F.sort_array(F.collect_set("size"))).collect()
    keys = _block_keys(F.col("target"), F.col("size"))
    index = (
        windows.select("target", F.explode(keys).alias("key"))
        .distinct()
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .selectExpr("key ^ flip AS key", "target")
        .sortWithinPartitions("key")
    )
    tokenized = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    probes = _fingerprint_windows(
        tokenized,
        {size: _build_window_strides(stride)[size] for size in sizes or [stride]},
    )
    probes = probes.withColumn(
        "key", F.explode(_block_keys(F.col("fingerprint"), F.col("size")))
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("target")))
    matches = probes.join(F.broadcast(index), "key").where(distance <= radius)
    candidates = matches.join(F.broadcast(windows), ["target", "size"])
    return candidates.selectExpr(
        "doc_id", "words", "item", "length", "position - offset AS start"
    )


def _score_passages(
    passages: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the best score per document and item, padding passages by 25% on each side.

    Only matching shingles are shuffled.
    """
    width = F.least("length", F.lit(shingle_words))
    padding = F.shiftright("length", 2)
    start = F.greatest(F.col("start") - padding, F.lit(0))
    end = F.least(F.col("start") + F.col("length") + padding, F.size("words"))
    positions = passages.withColumn(
        "skip", F.explode(range_array(end - start - width + 1))
    )
    shingle = F.xxhash64(F.slice("words", start + F.col("skip") + 1, width))
    passage_shingles = positions.select(
        "doc_id", "item", "start", shingle.alias("shingle")
    )
    matched = passage_shingles.join(
        F.broadcast(weights), ["item", "shingle"]
    ).distinct()
    scores = matched.groupBy("doc_id", "item", "item_id", "start").agg(
        F.sum("weight").alias("sum")
    )
    return scores.groupBy("doc_id", "item_id").agg(
        F.round(F.max("sum"), 9).alias("similarity")
    )
