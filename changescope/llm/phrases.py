"""Collocation mining: find phrases that occur far more often than the frequencies of their parts would suggest.

Texts are tokenized once and stored as dictionary-encoded blocks. Frequent words are ranked, and every word is replaced
by its rank. Adjacent rank pairs are counted in tiles (see :mod:`pair_tiles`), and the frequent pairs are then ranked.
Two adjacent bigrams overlap to form a trigram, so repeating this step finds each longer n-gram. An n-gram can be
frequent only if both of its (n-1)-grams are (the Apriori property), so every pass prunes the blocks losslessly.

Only the most frequent entries of a ranking are broadcast. Each block looks up its remaining keys with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.llm import pair_tiles
from changescope.llm.arrays import (
    to_binary_array,
    flatten_strings,
    list_array,
    lengths_to_offsets,
    iter_batch_slices,
)
from changescope.llm.frames import SLICE_BYTES, map_batches, sanitize_utf8
from changescope.operators.keyed import union_all
from changescope.operators.ranking import number_rows
from changescope.operators.skew import salted_join
from changescope.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

# These two limits cap a broadcast ranking at 40 MiB. They affect the query plan, never the result.
BROADCAST_RANKS = 1 << 19
_BROADCAST_KEY_BYTES = 64
# Above this many tasks, merge partial counts in two stages to limit skew, because every task emits the first strips.
TASKS_PER_MERGE = 512

# Sentinel that separates non-adjacent codes.
_BREAK = -1
# Lower-cases A-Z, and maps phrase delimiters to line feeds and tabs to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(b".,;:!?\x0b\f\r\t", b"\n" * 9 + b" ").lower()
# Each block is one large value, so keep row groups small enough that readers load only a few at a time.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterator[pa.RecordBatch]
KeyExtractor = Callable[[pa.StructScalar], tuple[pa.Array, np.ndarray]]


def _as_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return list_array(np.array([0, len(values)]), values)


def _encode_word_block(texts: pa.Array, langs: pa.Array) -> pa.RecordBatch:
    """Dictionary-encode texts as one block of distinct ``words`` (``"<word> <lang>"``), ``counts`` and ``codes``."""
    content, offsets = flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    chars = np.frombuffer(content.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = (chars != ord(" ")) & (chars != ord("\n"))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = to_binary_array(
        chars[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    langs = langs.dictionary_encode()
    lang_codes = np.repeat(
        langs.indices.to_numpy().astype(np.int64),
        np.diff(np.searchsorted(starts, offsets)),
    )
    lang_word_keys = pa.array(
        lang_codes << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    distinct_keys = lang_word_keys.dictionary.to_numpy()
    codes = lang_word_keys.indices.to_numpy()
    key_parts = words.dictionary.take(
        distinct_keys & 0xFFFFFFFF
    ), langs.dictionary.take(distinct_keys >> 32)
    segment_ends = np.searchsorted(starts, np.flatnonzero(chars == ord("\n")))
    return pa.record_batch(
        {
            "words": _as_single_list(
                pc.binary_join_element_wise(
                    *(part.cast(pa.string()) for part in key_parts), " "
                )
            ),
            "counts": _as_single_list(np.bincount(codes)),
            "codes": [np.insert(codes, segment_ends, _BREAK).tobytes()],
        }
    )


def _encode_word_blocks(batches: Batches) -> Batches:
    for rows in (
        rows
        for batch in batches
        for rows in iter_batch_slices(batch, "text", SLICE_BYTES)
    ):
        yield _encode_word_block(rows["text"], rows["lang"])


def _iter_blocks(batches: Batches) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _get_codes(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["codes"].as_buffer(), np.int32)


def _get_adjacent_pairs(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every adjacent rank pair in a block, and a mask of the positions where a pair starts."""
    ranks = _get_codes(block)
    is_pair = (ranks[:-1] != _BREAK) & (ranks[1:] != _BREAK)
    return pair_tiles.encode_pair_keys(ranks[:-1][is_pair], ranks[1:][is_pair]), is_pair


def _get_word_keys(block: pa.StructScalar) -> tuple[pa.Array, np.ndarray]:
    return block["words"].values, _get_codes(block)


def _get_pair_keys(block: pa.StructScalar) -> tuple[pa.Array, np.ndarray]:
    keys, is_pair = _get_adjacent_pairs(block)
    encoded = pa.array(keys).dictionary_encode()
    codes = np.full(len(is_pair), _BREAK, np.int32)
    codes[is_pair] = encoded.indices.to_numpy()
    return encoded.dictionary, codes


def _drop_isolated_ranks(ranks: np.ndarray) -> np.ndarray:
    """Drop ranks with no adjacent rank, and keep only one break sentinel after each run."""
    is_rank = np.pad(ranks != _BREAK, 1)
    in_run = is_rank[1:-1] & (is_rank[:-2] | is_rank[2:])
    return ranks[in_run | np.pad(in_run, (1, 0))[:-1]]


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "blocks",
        **_BLOCK_WRITE_OPTIONS,
    )


def _encode_as_ranks(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    ranking: DataFrame,
    broadcast_ranks: int,
) -> DataFrame:
    """Materialize the blocks with each key replaced by its ``id`` in ``ranking``, or by ``_BREAK`` if unranked."""
    is_common = F.expr(
        f"id < {broadcast_ranks} AND octet_length(string(key)) <= {_BROADCAST_KEY_BYTES}"
    )
    lookup = ranking.select("key", "id")
    broadcast_lookup = blocks.sparkSession.sparkContext.broadcast(
        lookup.filter(is_common).toArrow().combine_chunks()
    )

    def emit_block_keys(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            yield pa.record_batch(
                {
                    "block": [block["block"].as_py()],
                    "keys": _as_single_list(extract_keys(block)[0]),
                }
            )

    def map_keys_to_ranks(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            keys, codes = extract_keys(block)
            rare_lookups = (
                [block["rare"].values.flatten()] if block["rare"].is_valid else []
            )
            ids = np.full(len(keys) + 1, _BREAK, np.int32)
            for lookup_keys, lookup_ids in (
                broadcast_lookup.value.columns,
                *rare_lookups,
            ):
                indices = pc.index_in(lookup_keys, keys)
                ids[indices.drop_null().to_numpy()] = lookup_ids.filter(
                    indices.is_valid()
                ).to_numpy()
            if len(ranks := _drop_isolated_ranks(ids[codes])):
                yield pa.record_batch({"codes": [ranks.tobytes()]})

    if lookup.filter(~is_common).isEmpty():
        blocks = blocks.withColumn("rare", F.lit(None).cast("array<int>"))
    else:
        block_keys = map_batches(
            blocks,
            emit_block_keys,
            f"block long, keys array<{dict(lookup.dtypes)['key']}>",
        )
        matches = block_keys.selectExpr("block", "explode(keys) AS key").join(
            lookup.filter(~is_common), "key"
        )
        rare_by_block = (
            matches.repartition("block")
            .groupBy("block")
            .agg(F.expr("collect_list(struct(key, id)) AS rare"))
        )
        blocks = blocks.join(rare_by_block.hint("merge"), "block", "left")
    return _materialize_blocks(map_batches(blocks, map_keys_to_ranks, "codes binary"))


def _count_tiles(batches: Batches) -> Batches:
    for pair_counts in pair_tiles.count_occurrences(
        _get_adjacent_pairs(block)[0] for block in _iter_blocks(batches)
    ):
        yield pair_tiles.to_strip_batch(*pair_counts)


def _merge_strips(batches: Batches) -> Batches:
    for pair_counts in pair_tiles.merge_strips(batches):
        yield pair_tiles.to_strip_batch(*pair_counts)


def _filter_frequent(batches: Batches, min_count: int) -> Batches:
    for keys, counts in pair_tiles.merge_strips(batches):
        keys = keys[counts >= min_count]
        counts = counts[counts >= min_count]
        yield pa.record_batch(
            [keys, counts, *pair_tiles.decode_pair_keys(keys)],
            ["key", "count", "head", "tail"],
        )


def _find_frequent_pairs(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return the adjacent rank pairs (``head``, ``tail``) that occur at least ``min_count`` times."""
    strips = map_batches(blocks.select("codes"), _count_tiles, pair_tiles.STRIP_SCHEMA)
    if len(blocks.inputFiles()) > TASKS_PER_MERGE:
        salted_strips = strips.withColumn(
            "lane", F.expr(f"spark_partition_id() div {TASKS_PER_MERGE}")
        )
        salted_strips = salted_strips.repartition("strip", "lane").sortWithinPartitions(
            "strip"
        )
        strips = map_batches(salted_strips, _merge_strips, pair_tiles.STRIP_SCHEMA)
    by_strip = strips.repartition("strip").sortWithinPartitions("strip")
    filter_pairs = partial(_filter_frequent, min_count=min_count)
    return materialize(
        map_batches(
            by_strip, filter_pairs, "key long, count long, head long, tail long"
        ),
        "frequent-pairs",
    )


def _ranked(phrases: DataFrame) -> DataFrame:
    """Materialize phrases of a single length with a zero-based ``id``, assigned by descending count."""
    overflow_error = (
        "raise_error('too many frequent phrases of one length; raise min_count')"
    )
    zero_based_id = F.expr(
        f"if(id <= {1 << pair_tiles.ID_BITS}, id - 1, {overflow_error})"
    )
    return materialize(
        number_rows(phrases, [F.desc("count"), "key"], "id").withColumn(
            "id", zero_based_id
        ),
        "ranks",
    )


def _find_frequent_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return frequent words as one-word phrases. ``prefixes`` and ``suffixes`` hold prefix and suffix counts."""
    counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (key, count)"
    ).groupBy("key")
    counts = materialize(counts.agg(F.sum("count").alias("count")), "word-counts")
    counts = counts.selectExpr("*", "substr(key, instr(key, ' ') + 1) AS lang")
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("count").alias("n")), "word-totals"
    )
    return salted_join(
        counts.filter(F.col("count") >= min_count), totals, ["lang"], "key"
    ).selectExpr(
        "*",
        "array(substring_index(key, ' ', 1)) AS words",
        "array(count) AS prefixes",
        "array(count) AS suffixes",
    )


def _pairs_to_phrases(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Combine each pair of overlapping ``subphrases`` into a phrase one word longer."""
    return (
        pairs.join(
            subphrases.selectExpr("id AS head", "lang", "n", "words", "prefixes"),
            "head",
        )
        .join(
            subphrases.selectExpr(
                "id AS tail", "element_at(words, -1) AS last", "suffixes"
            ),
            "tail",
        )
        .selectExpr(
            *pairs.columns,
            "lang",
            "n",
            "array_append(words, last) AS words",
            "array_append(prefixes, count) AS prefixes",
            "array_prepend(suffixes, count) AS suffixes",
        )
    )


def _find_frequent_phrases(
    texts: DataFrame, min_count: int, max_words: int, broadcast_ranks: int
) -> list[DataFrame]:
    """Return one DataFrame of frequent phrases per length from 2 to ``max_words``, stopping at the first empty one."""
    blocks = _materialize_blocks(
        map_batches(
            texts,
            _encode_word_blocks,
            "words array<string>, counts array<long>, codes binary",
        )
    )
    levels = [_ranked(_find_frequent_words(blocks, min_count))]
    extract_keys = _get_word_keys
    while len(levels) == 1 or len(levels) < max_words and not levels[-1].isEmpty():
        blocks = _encode_as_ranks(
            blocks.drop("counts"), extract_keys, levels[-1], broadcast_ranks
        )
        extract_keys = _get_pair_keys
        levels.append(
            _ranked(
                _pairs_to_phrases(_find_frequent_pairs(blocks, min_count), levels[-1])
            )
        )
    return levels[1:]


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop a phrase if a longer one accounts for at least ``percent`` percent of its occurrences.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    extensions = (
        phrases.selectExpr(
            "size(words) - 1 AS length", "explode(array(head, tail)) AS id", "count"
        )
        .groupBy("length", "id")
        .agg(F.max("count").alias("extended"))
    )
    joined = phrases.withColumn("length", F.size("words")).join(
        extensions, ["length", "id"], "left"
    )
    return joined.filter(f"extended IS NULL OR 100 * extended < {percent} * count")


def with_scores(phrases: DataFrame) -> DataFrame:
    """Add each phrase's minimum ``score`` over its splits, and that split's left and right counts, ``l`` and ``r``."""
    score_expr = "(CAST(count AS DECIMAL(38)) * n * 1000) div (CAST(prefixes[k - 1] AS DECIMAL(38)) * suffixes[k])"
    split_expr = (
        f"struct({score_expr} AS score, k, prefixes[k - 1] AS l, suffixes[k] AS r)"
    )
    scored = phrases.withColumn(
        "cut",
        F.expr(
            f"array_min(transform(sequence(1, size(words) - 1), k -> {split_expr}))"
        ),
    )
    return scored.selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "count a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    broadcast_ranks: int = BROADCAST_RANKS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Rank each language's phrases of 2 to ``max_words`` words occurring at least ``min_count`` times, best first.

    A-Z is lower-cased, words are split on spaces and tabs, and no phrase crosses a line break or any of ``.,;:!?``.
    Returns ``lang``, a one-based ``rank``, ``phrase``, its count ``a``, the language's total word count ``n``, and
    ``score``: the minimum of ``floor(1000 * a * n / (l * r))`` over all splits into two parts with counts ``l`` and
    ``r``. All counts are exact and include overlaps. A phrase is dropped if a longer one accounts for at least
    ``absorbed_percent`` percent of its occurrences.

    Ties between splits go to the first. Score ties are broken by descending count, then ascending phrase. A null
    language becomes ``und``, and a null or empty text has no words. Texts are never truncated, and duplicate rows are
    each counted. Empty input produces empty output. Other columns are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be positive and max_words at least 2")
    texts = docs.select(
        F.coalesce(sanitize_utf8(text_col), F.lit("")).alias("text"),
        F.coalesce(sanitize_utf8(lang_col), F.lit("und")).alias("lang"),
    )
    output_dir = create_scratch_folder(docs.sparkSession, "collocations")
    with scratch_scope():
        phrases = union_all(
            _find_frequent_phrases(texts, min_count, max_words, broadcast_ranks)
        )
        scored = with_scores(_drop_subsumed_phrases(phrases, absorbed_percent))
        ranked = number_rows(
            scored, [F.desc("score"), F.desc("a"), "phrase"], "rank", within=["lang"]
        )
        return store(
            ranked.select("lang", "rank", *scored.columns[1:]), f"{output_dir}/rows"
        )
