"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at the positions selected by its mask and ignores the rest (Ma, Tromp
and Li). Document seeds are joined to benchmark item seeds, and each hit is verified by comparing
the surrounding words. The masks are lossless: every overlap within the substitution limit contains
at least one exactly matching seed.

Before the join, a size-bounded bitmap filters out document seeds that cannot match any item, so
only a small fraction is shuffled. There is no limit on the size of the benchmark.

A phrase shared by many items and documents creates hot join keys that would pair them all. These
hot seeds are expanded into all possible extensions long enough to make every hit a true overlap.

An item shorter than the window is treated as a single window. Each of its masks ignores one word,
so the masks are lossless for one substitution and every hit is also a true overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tamis.functions.columns import constant_array
from tamis.llm.corpus import (
    chunks,
    select_id_and_text,
    map_chunks,
    row_key,
    sanitize_text,
)
from tamis.llm.ragged import to_list_array
from tamis.llm.words import split_words, window_hashes
from tamis.operators.lookup import (
    join_lookup,
    with_membership_flag,
    broadcast_if_small,
    summarise,
)
from tamis.sources.checkpoints import materialise, measure

# Bitmap filter sizing: bits per benchmark seed, and the cap on total bits.
_BITS_PER_SEED, _MAX_BITS = 2048, 2**28

_SEEDS_PER_BATCH = 20_000

# A seed with more distinct benchmark contexts than this is a hot key. Does not affect results.
CROWDED_ABOVE = 128

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeedDesign:
    """Overlap criteria: ``window`` consecutive words with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed word and 0 an ignored word. An item shorter than the window must
    appear in full, with at most one substitution and at least ``min_shared`` matching words.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")
    min_shared: int = 4

    def __post_init__(self) -> None:
        if self.min_shared < 1:
            raise ValueError("an overlap must share at least one word")
        if not all(
            m[:1] == m[-1:] == "1" and len(m) <= self.window for m in self.masks
        ):
            raise ValueError(
                "a mask must begin and end with 1, and fit into the window"
            )
        placements = [
            {start + position for position in positions}
            for positions in self.positions
            for start in range(self.window - positions[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {replaced}"
                )

    def ignored_places(self, length: int) -> list[list[int]]:
        """Return the positions each mask ignores for an item shorter than the window."""
        n_ignored = min(1, self.substitutions, length - self.min_shared)
        return list(map(list, combinations(range(length), n_ignored)))

    @property
    def positions(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def extensions(self) -> list[list[dict[str, object]]]:
        """For each mask, every enclosing window paired with each minimal set of matching positions.

        The window ``start`` and the positions in ``places`` are offsets from ``lead`` words before
        the seed.
        """
        n_shared = self.window - self.substitutions
        return [
            [
                {"start": start, "places": match_positions}
                for start in range(self.lead + 1)
                for match_positions in combinations(
                    range(start, start + self.window), n_shared
                )
                if all(
                    self.lead + position in match_positions for position in positions
                )
            ]
            for positions in self.positions
        ]


def _normalise_words(words: pa.StringArray) -> pa.StringArray:
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pM\pN]+", ""))


def _get_short_item_lengths(items: DataFrame, design: SeedDesign) -> list[int]:
    """Return the searchable item lengths below the window size. Warn if items are too short."""

    def count_words(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        lengths = np.diff(split_words(chunk["text"], _normalise_words).offsets)
        return {"n_words": np.minimum(lengths, design.window)}

    lengths = map_chunks(items, count_words, "n_words bigint")
    counts = dict(lengths.groupBy("n_words").count().collect())
    min_length = min(design.min_shared, design.window)
    if n_too_short := sum(
        count for length, count in counts.items() if length < min_length
    ):
        message = (
            "%d of %d benchmark items have fewer than %d words and are not searched for"
        )
        _log.warning(message, n_too_short, sum(counts.values()), min_length)
    return sorted(length for length in counts if min_length <= length < design.window)


def _masked_hashes(
    hashes: np.ndarray, design: SeedDesign, short_lengths: Sequence[int]
) -> Iterator[tuple[int, int, int, list[int], np.ndarray]]:
    """Yield (mask id, window length, span, ignored positions, seed at each word) for each mask.

    Masks for short items have id -1. Their seeds XOR one position-dependent hash per word, so a
    word can be excluded with a single XOR.
    """
    for mask_id, positions in enumerate(design.positions):
        yield mask_id, design.window, positions[-1] + 1, [], window_hashes(
            hashes, positions, mask_id
        )
    position_hashes = [
        window_hashes(hashes, [i], i) for i in range(max(short_lengths, default=0))
    ]
    for length in short_lengths:
        terms = [
            term[: len(position_hashes[length - 1])]
            for term in position_hashes[:length]
        ]
        full_hashes = reduce(np.bitwise_xor, terms, np.uint64(length))
        for ignored in design.ignored_places(length):
            seeds = reduce(np.bitwise_xor, (terms[i] for i in ignored), full_hashes)
            yield -1, length, length, ignored, seeds


def _extract_seeds(
    texts: DataFrame,
    design: SeedDesign,
    short_lengths: Sequence[int],
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return one row per seed with its ``owner``, hash, mask, position and context.

    The context column, ``around``, holds word hashes starting ``design.lead`` words before the
    seed, with nulls outside the text. The word ignored by a short item's mask is zeroed so that it
    always matches. ``n_words`` is the mask's window length.

    Documents emit the seeds that pass ``seed_filter``. Benchmark items are passed without a filter
    and emit all seeds of the masks for their own length.
    """
    context_offsets = np.arange(-design.lead, design.window)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = split_words(chunk["text"], _normalise_words)
            hashes = words.hashes()
            lengths = np.diff(words.offsets)
            window_sizes = (
                None
                if seed_filter
                else np.repeat(np.minimum(lengths, design.window), lengths)
            )
            masked = _masked_hashes(hashes, design, short_lengths)
            for mask_id, n_words, span, ignored, seeds in masked:
                is_selected = (
                    seed_filter(seeds)
                    if seed_filter
                    else window_sizes[: len(seeds)] == n_words
                )
                selected_idx = np.flatnonzero(is_selected)
                for seed_idx in np.array_split(
                    selected_idx, len(selected_idx) // _SEEDS_PER_BATCH + 1
                ):
                    row_idx = np.searchsorted(words.offsets, seed_idx, "right") - 1
                    start = words.offsets[row_idx]
                    end = words.offsets[row_idx + 1]
                    context_idx = seed_idx[:, None] + context_offsets
                    out_of_bounds = (context_idx < start[:, None]) | (
                        context_idx >= end[:, None]
                    )
                    context = hashes.view(np.int64).take(context_idx, mode="clip")
                    context[:, [design.lead + position for position in ignored]] = 0
                    columns = {
                        "owner": chunk["owner"].take(row_idx),
                        "seed": seeds[seed_idx].view(np.int64),
                        "mask": np.full(len(seed_idx), mask_id, np.int32),
                        "position": seed_idx - start,
                        "n_words": np.full(len(seed_idx), n_words, np.int32),
                        "around": to_list_array(
                            pa.array(context.ravel(), mask=out_of_bounds.ravel()),
                            np.arange(len(seed_idx) + 1) * len(context_offsets),
                        ),
                    }
                    yield pa.record_batch(columns).filter(
                        pa.array(seed_idx + span <= end)
                    )

    owner_type = texts.schema["owner"].dataType.simpleString()
    columns = (
        "seed bigint, mask int, position bigint, n_words int, around array<bigint>"
    )
    return texts.mapInArrow(extract, f"owner {owner_type}, {columns}")


def _build_bitmap_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership filter that accepts every benchmark seed, with few false positives."""
    n_bits = min(
        _MAX_BITS, 1 << (_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length()
    )
    slot = shiftright(col("seed").bitwiseAND(n_bits - 1), 6).alias("slot")
    bit = expr("shiftleft(1L, int(seed & 63))")
    occupied_slots = item_seeds.groupBy(slot).agg(bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
    bitmap_broadcast = item_seeds.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint8)
    )

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        bit_idx = seeds.view(np.int64) & (n_bits - 1)
        return (
            bitmap_broadcast.value[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
        )

    return might_contain


def _verified(hits: DataFrame, design: SeedDesign) -> DataFrame:
    """Verify the windows around each hit and return the word range [start, end) of each overlap."""
    length = col("item_words")
    # Short items must match exactly: the one word allowed to differ is zeroed on both sides.
    max_mismatches = when(length == design.window, design.substitutions).otherwise(0)
    # A position outside either text gets a cost high enough to reject the window.
    costs = zip_with(
        "around",
        "theirs",
        lambda a, b: coalesce((a != b).cast("int"), lit(design.window)),
    )

    def is_overlap(shift: Column) -> Column:
        window_costs = F.slice("costs", shift + 1, length)
        return aggregate(window_costs, lit(0), lambda acc, x: acc + x) <= max_mismatches

    shifts = F.filter(sequence(lit(0), lit(design.lead)), is_overlap)
    windows = hits.withColumn("costs", costs).withColumn("shift", explode(shifts))
    start = col("position") - design.lead + col("shift")
    return windows.select(
        "key", "item_id", start.alias("start"), (start + length).alias("end")
    )


def _extended_seeds(design: SeedDesign) -> Column:
    """Hash each extension of a row's seed whose window lies within the text."""

    def is_in_bounds(extension: Column) -> Column:
        return forall(
            F.slice("around", extension["start"] + 1, design.window), isnotnull
        )

    def hash_extension(extension: Column) -> Column:
        words = transform(extension["places"], lambda position: get("around", position))
        return xxhash64("seed", extension, words)

    by_mask = constant_array(
        design.extensions, "array<struct<start: int, places: array<int>>>"
    )
    return transform(F.filter(get(by_mask, col("mask")), is_in_bounds), hash_extension)


def _hits(doc_seeds: DataFrame, item_seeds: DataFrame, design: SeedDesign) -> DataFrame:
    """Join document seeds to item seeds, using extensions as the join key for hot seeds."""
    counts = summarise(item_seeds, ["seed"], n=count_distinct(xxhash64("around")))
    hot_seeds, n_hot = measure(
        counts.filter(col("n") > CROWDED_ABOVE).drop("n"), F.count("*")
    )
    key_cols = ["owner", "seed", "n_words"]
    if n_hot:
        docs, items = (
            with_membership_flag(df, "seed", hot_seeds, "crowded")
            for df in (doc_seeds, item_seeds)
        )
        join_keys = when(col("crowded"), _extended_seeds(design)).otherwise(
            array("seed")
        )
        doc_seeds = docs.withColumn("seed", explode(join_keys))
        # A short item's seed has only one context, so it is never hot.
        extended_items = items.filter("crowded").withColumn("seed", explode(join_keys))
        deduplicated = summarise(extended_items, key_cols, around=F.min("around"))
        item_seeds = deduplicated.union(
            items.filter(~col("crowded")).select(*key_cols, "around")
        )
    lookup = item_seeds.select(*key_cols, "around").toDF(
        "item_id", "seed", "item_words", "theirs"
    )
    return join_lookup(doc_seeds, lookup, ["seed"], "inner")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign
) -> DataFrame:
    """Return the document ``key``, item and window of each overlap. May contain duplicates."""
    items = select_id_and_text(benchmark, "item_id").toDF("owner", "text")
    short_lengths = _get_short_item_lengths(items, design)
    item_seeds = materialise(
        _extract_seeds(items, design, short_lengths).drop("position").distinct()
    )
    texts = docs.select(row_key().alias("owner"), sanitize_text().alias("text"))
    seed_filter = _build_bitmap_filter(item_seeds)
    doc_seeds = _extract_seeds(
        texts, design, short_lengths, seed_filter
    ).withColumnRenamed("owner", "key")
    return _verified(_hits(doc_seeds, item_seeds, design), design)


def _find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign
) -> DataFrame:
    """Merge each item's matching windows into ``passages``, with one row per contaminated ``key``."""
    windows = _find_overlaps(docs, benchmark, design).distinct()
    window_spec = Window.partitionBy("key", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = windows.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("passage", count_if("opens").over(window_spec))
    passages = numbered.groupBy("key", "item_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_passages = sort_array(collect_list(struct("start", "end", "item_id")))
    return passages.groupBy("key").agg(sorted_passages.alias("passages"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = SeedDesign()
) -> DataFrame:
    """Return doc_id, a ``contaminated`` flag and the matching ``passages`` for each input row.

    ``benchmark`` has the columns item_id and text. Words are split on whitespace, lowercased and
    compared by their letters and digits. A passage (start, end, item_id) uses zero-based word
    offsets with an exclusive end. An item shorter than the window must appear in full, with at most
    one substitution and at least ``design.min_shared`` matching words. Items with fewer words are
    too short to indicate contamination; they are skipped, and a warning logs their row count.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate items
    count once. Duplicate rows and rows with null ids are checked like any other.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("key"))
    joined = keyed_docs.join(
        _find_contaminated_passages(docs, benchmark, design), "key", "left"
    )
    passages = coalesce("passages", array().cast(joined.schema["passages"].dataType))
    return joined.select(
        "doc_id",
        isnotnull("passages").alias("contaminated"),
        passages.alias("passages"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = SeedDesign()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns.

    Item ids are irrelevant here, so text shared by many items is compared only once.
    """
    pooled_items = benchmark.select(lit(0).alias("item_id"), "text")
    contaminated, _ = broadcast_if_small(
        _find_overlaps(docs, pooled_items, design).select("key").distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    return keyed_docs.join(contaminated, "key", "anti").select("row.*")
