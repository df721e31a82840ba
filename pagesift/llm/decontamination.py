"""Detect benchmark items in training documents using greedy string tiling, which also matches reordered passages.

Documents and items are joined on *seeds*: hashes of `min_match` consecutive tokens. Coverage by shared seeds is an
upper bound on tile coverage, so texts are fetched and tiled only for candidate pairs that could reach the threshold.
A bitmap filter of at most 16 MB discards almost all corpus seeds before they are exploded into rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from pagesift.llm.frames import PassthroughFrame, apply_chunked_udf
from pagesift.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    from_list_array,
)
from pagesift.llm.kernels.tiling import TokenSequence, greedy_string_tiling
from pagesift.llm.kernels.words import NO_PUNCTUATION, RollingHash, split_words
from pagesift.operators.skew import lookup
from pagesift.settings import InvalidSetting
from pagesift.storage.scratch import MaterializedFrame, store

_TILES_TYPE = "array<struct<item_start long, doc_start long, length long>>"
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 27
_ITEMS_PER_ROW = 1000


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    min_coverage: minimum fraction of the item's tokens that tiles must cover.
    min_match: minimum tile length in tokens. Text is split on ASCII whitespace and punctuation, and A-Z is
        lowercased.
    common_seed_items: a seed shared by more items than this, such as a boilerplate question, is left out of the join
        and assumed to occur in every document, unless such seeds alone would put an item at the threshold. This
        reduces join skew without losing matches.
    """

    min_coverage: float = 0.5
    min_match: int = 5
    common_seed_items: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.min_coverage <= 1 or self.min_match < 1:
            raise InvalidSetting(
                "min_coverage must lie between 0 and 1, and min_match must be at least 1"
            )


def find_benchmark_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: TilingConfig = TilingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per match between a row of `docs_df` and an item of `benchmark_df` (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, `item_tokens`, `covered_tokens`, `coverage` and `tiles` (in token
    positions). Null texts and items shorter than `min_match` never match. Items are deduplicated by text, keeping
    the smallest id.
    """
    return _compute_overlaps(
        _with_row_key(docs_df, id_column, text_column).frame, benchmark_df, config
    ).drop("row", "item")


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: TilingConfig = TilingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag, the match count `n_items`, and the best match's `item_id` and `coverage`.

    Matching follows `find_benchmark_overlaps`, with ties broken by the smaller item id. Clean documents get a null
    item id and a coverage of 0. Each input row produces one output row and is evaluated on its own text, even if its
    id is null or duplicated. If the benchmark is empty, all rows are clean. Other columns pass through unless an
    output column has the same name.
    """
    passthrough = _with_row_key(docs_df, id_column, text_column)
    best_item_id = F.min(struct(-col("coverage"), "item_id")).getField("item_id")
    flagged = store(
        _compute_overlaps(passthrough.frame, benchmark_df, config)
        .groupBy("row")
        .agg(
            count_distinct("item").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    return passthrough.restore(
        passthrough.frame.join(flagged.for_join(), "row", "left"),
        {
            "contaminated": isnotnull("n_items"),
            "n_items": coalesce("n_items", lit(0)),
            "item_id": "item_id",
            "coverage": coalesce("coverage", lit(0.0)),
        },
    )


def _with_row_key(
    docs_df: DataFrame, id_column: str, text_column: str
) -> PassthroughFrame:
    return PassthroughFrame(
        docs_df,
        doc_id=id_column,
        text=text_column,
        row=xxhash64(id_column, text_column),
    )


def _compute_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, config: TilingConfig
) -> DataFrame:
    threshold = Fraction(config.min_coverage).limit_denominator(1_000_000)
    items = store(
        benchmark_df.groupBy(col("text").alias("item_text"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "seeds",
            apply_chunked_udf(
                partial(_extract_seeds, config.min_match, None),
                "array<long>",
                "item_text",
            ),
        )
        .where(size("seeds") > 0)
        .withColumns(
            {
                "item": xxhash64("item_text"),
                "item_tokens": size("seeds") + lit(config.min_match - 1),
            }
        )
        .withColumn(
            "needed",
            ceil(
                col("item_tokens").cast("long")
                * threshold.numerator
                / threshold.denominator
            ),
        )
    )
    item_columns = ["item", "item_id", "item_text", "item_tokens", "needed"]
    candidates = store(
        lookup(
            _candidates(docs_df, _build_seed_index(items, config), config),
            items.select(*item_columns),
            ["item"],
            "row",
        )
        .groupBy("row", pmod("item", lit(items.rows // _ITEMS_PER_ROW + 1)))
        .agg(collect_list(struct(*item_columns)).alias("items"))
        .select("row", "items")
    )
    tiles = apply_chunked_udf(
        partial(_compute_tilings, config.min_match),
        f"array<{_TILES_TYPE}>",
        "text",
        "items.item_text",
    )
    return (
        docs_df.join(candidates.for_join(), "row")
        .select("row", "doc_id", "items", tiles.alias("tiles"))
        .select("row", "doc_id", inline(arrays_zip("items", "tiles")))
        .select("row", "doc_id", "items.*", "tiles")
        .withColumn(
            "covered_tokens",
            expr("aggregate(tiles.length, 0L, (total, length) -> total + length)"),
        )
        .where("covered_tokens >= needed")
        .withColumn("coverage", col("covered_tokens") / col("item_tokens"))
        .select(
            "row",
            "item",
            "doc_id",
            "item_id",
            "item_tokens",
            "covered_tokens",
            "coverage",
            "tiles",
        )
    )


def _build_seed_index(
    items: MaterializedFrame, config: TilingConfig
) -> MaterializedFrame:
    """Index each `seed` and `item` with the token positions covered (`covers`) and the number required (`needed`)."""
    seeds_df = (
        items.frame.select("item", "needed", posexplode("seeds").alias("start", "seed"))
        .withColumn("covers", sequence("start", col("start") + (config.min_match - 1)))
        .groupBy("seed", "item", "needed")
        .agg(_covered_positions().alias("covers"))
    )
    common_seeds = store(
        seeds_df.groupBy("seed").count().where(col("count") > config.common_seed_items)
    )
    if not common_seeds.rows:
        return store(seeds_df)
    seeds_df = lookup(
        seeds_df, common_seeds, ["seed"], "item", "left", common_seeds.frame
    ).withColumn("common", isnotnull("count"))
    assumed_coverage_df = (
        seeds_df.where("common")
        .groupBy("item", "needed")
        .agg(size(_covered_positions()).alias("assumed"))
    )
    return store(
        seeds_df.join(
            store(
                assumed_coverage_df.where("assumed < needed").drop("needed")
            ).for_join(),
            "item",
            "left",
        )
        .where("assumed is null or not common")
        .selectExpr("seed", "item", "covers", "needed - coalesce(assumed, 0) as needed")
    )


def _candidates(
    docs_df: DataFrame, seed_index: MaterializedFrame, config: TilingConfig
) -> DataFrame:
    """Return the (`row`, `item`) pairs whose shared seeds meet the item's coverage threshold."""
    filtered_seeds = apply_chunked_udf(
        partial(_extract_seeds, config.min_match, _build_seed_filter(seed_index)),
        "array<long>",
        "text",
    )
    seed_arrays_df = docs_df.select("row", filtered_seeds.alias("seeds"))
    seeds_df = store(
        seed_arrays_df.select("row", explode(array_distinct("seeds")).alias("seed"))
    ).frame
    coverage_df = (
        lookup(seeds_df, seed_index, ["seed"], "row")
        .groupBy("row", "item", "needed")
        .agg(_covered_positions().alias("covers"))
    )
    return store(
        coverage_df.where("size(covers) >= needed").select("row", "item")
    ).frame


def _covered_positions() -> Column:
    """Aggregate the distinct token positions covered by a group of seeds. Group size is bounded by the item length."""
    return array_distinct(flatten(collect_list("covers")))


def _build_seed_filter(seed_index: MaterializedFrame) -> Broadcast:
    """Broadcast a bitmap of the indexed seeds modulo the bitmap size, aggregated in Spark as 64-bit words."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seed_index.rows + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    words = (
        seed_index.frame.select(pmod("seed", lit(num_bits)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return seed_index.frame.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_seeds(
    min_match: int, seed_filter: Broadcast | None, texts: pa.Array
) -> pa.Array:
    words = split_words(texts, NO_PUNCTUATION)
    starts, counts = words.gram_starts(min_match)
    seeds = RollingHash(words.hashes()).of(starts, min_match).view(np.int64)
    offsets = sizes_to_offsets(counts)
    if seed_filter is None:
        return to_list_array(seeds, offsets)
    bitmap = seed_filter.value
    hit_indices = np.flatnonzero(
        bitmap[(seeds >> 3) & (len(bitmap) - 1)] >> (seeds.astype(np.uint8) & 7) & 1
    )
    return to_list_array(seeds[hit_indices], np.searchsorted(hit_indices, offsets))


def _compute_tilings(min_match: int, texts: pa.Array, item_lists: pa.Array) -> pa.Array:
    def tokenize(values: pa.Array) -> list[TokenSequence]:
        words = split_words(values, NO_PUNCTUATION)
        return [
            TokenSequence(tokens, min_match)
            for tokens in np.split(words.hashes(), words.bounds[1:-1])
        ]

    pairs = (
        (item, text)
        for text, items in zip(tokenize(texts), item_lists)
        for item in tokenize(items.values)
    )
    tilings = [greedy_string_tiling(item, text) for item, text in pairs]
    tiles = np.array([tile for tiling in tilings for tile in tiling], np.int64).reshape(
        -1, 3
    )
    tile_structs = to_struct_array(
        item_start=tiles[:, 0], doc_start=tiles[:, 1], length=tiles[:, 2]
    )
    return to_list_array(
        to_list_array(
            tile_structs, sizes_to_offsets([len(tiling) for tiling in tilings])
        ),
        from_list_array(item_lists)[1],
    )
