"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with a fixed word count. Blocks are allocated to sources by highest quotient, then to each
source's shards in the same way, so every shard has an integer quota and can sample independently. A shard treats its
documents, in seeded order, as a circular sequence and takes consecutive blocks from a seeded offset, wrapping around
again if its source is upsampled. The result is a uniform sample that splits at most two documents per shard.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hirelake.llm.corpus import (
    WORD_PATTERN,
    total_span_length,
    repartition_if_small,
    read_corpus,
    replace_text,
    split_on_whitespace,
)
from hirelake.llm.identity import row_key
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import with_row_number, with_running_total
from hirelake.sources.scratch import materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "number"
    )
    return sources.select(
        "source", lit(list(cycle))[(col("number") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    shard_documents: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Plan which words to sample from each row of ``docs`` for a mix of ``share`` times the corpus word count.

    The mix is split across sources in proportion to ``weights``. Each ``target`` is capped at ``max_repeats`` times
    ``source_size``, and the excess is redistributed to the other sources. Returns ``doc_id, size, source_size,
    target, taken, source, row_key, pieces``. ``pieces`` holds one word range per use of the document, and ``taken`` is
    their total length. The plan is deterministic for given rows and seed, regardless of row order or partitioning.

    Null is treated as a source of its own, and sources without a weight are not sampled. Null or empty text has size 0
    and is not sampled. Long texts span multiple blocks. Duplicate rows and null ids need no special handling. Quotient
    ties are broken by source name. Empty input produces an empty plan, and other columns are ignored.
    """
    n_words = size(split_on_whitespace(col("text"))).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id", "source", n_words.alias("size"), row_key("source", "text")
        ),
        "sizes",
    )
    n_shards = ceil(F.count("*") / shard_documents).alias("n_shards")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), n_shards)
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(sources, weights, ["source"]).fillna({"weight": 0}), "sources"
    )
    sources = _with_source_quotas(
        _with_targets(sources, share, max_repeats), block_words
    )

    sharded = lookup_join(sizes, sources, ["source"], "inner").withColumn(
        "draw", xxhash64(lit(seed), "row_key")
    )
    sharded = sharded.withColumn("shard", pmod("draw", col("n_shards")))
    shard_stats = sharded.groupBy("source", "shard").agg(
        F.sum("size").alias("votes"),
        F.max("source_size").alias("all_votes"),
        F.max("n_shards").alias("parties"),
        F.max("source_quota").alias("seats"),
    )
    quotas = materialize(
        allocate_sainte_lague(shard_stats, ["source"], "shard"), "quotas"
    )
    selected = _with_word_ranges(
        lookup_join(sharded, quotas, ["source", "shard"]),
        block_words,
        max_repeats,
        seed,
    )
    sampled_words = total_span_length(col("pieces")).alias("taken")
    return selected.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "row_key",
        "pieces",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per word range in ``plan``, slicing the text if the range covers only part of it.

    The plan is joined on ``row_key``, so null and duplicate ids are supported. If rows have the same id, source and
    text, the remaining columns are all taken from one of them.
    """
    unique_docs = docs.select(
        row_key("source", "text"), struct("*").alias("doc")
    ).dropDuplicates(["row_key"])
    spans = unique_docs.join(
        plan.select("row_key", "size", inline("pieces")), "row_key"
    )
    start = col("start")
    length = col("end") - col("start")
    text = col("doc.text")
    spaced_words = regexp_extract_all(text, lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0)
    sliced = when(length == col("size"), text).otherwise(
        concat_ws("", F.slice(spaced_words, start + 1, length))
    )
    spans = spans.select("doc", sliced.alias("cut"))
    return spans.select(
        replace_text(col("doc"), col("cut"), docs.columns).alias("doc")
    ).select("doc.*")


def allocate_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Compute each party's ``quota`` of its group's ``seats`` by highest quotient ``votes / (2 * held + 1)``.

    Rows must also include their group's ``all_votes`` and number of ``parties``. A quota is the party's rounded share
    of an adjusted seat total, which differs from ``seats`` by at most half a seat per party. All but a few seats per
    party are therefore guaranteed, and only the remaining quotients are ranked. Parties with no votes are dropped.
    """
    vote_share = col("votes") / col("all_votes")
    margin = col("parties") / 2
    min_seats = greatest(lit(0), floor(vote_share * (col("seats") - margin)))
    seat_range = sequence(min_seats, ceil(vote_share * (col("seats") + margin)))
    contested = transform(
        seat_range, lambda held: struct(col("votes") / (2 * held + 1), lit(1))
    )
    schema = "array<struct<quotient: double, claim: long>>"
    quotients = concat(
        array(struct(lit(float("inf")), min_seats)).cast(schema), contested.cast(schema)
    )
    candidates = parties.filter("votes > 0").select(
        *group_cols, party_col, "seats", inline(quotients)
    )
    ranked = with_running_total(
        candidates,
        group_cols,
        [desc("quotient"), asc_nulls_last(party_col)],
        col("claim"),
    )
    allocated_seats = when(
        col("running_total") <= col("seats"), col("claim")
    ).otherwise(0)
    return ranked.groupBy(*group_cols, party_col).agg(
        F.sum(allocated_seats).alias("quota")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * max_repeats
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _with_source_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    total, count = sources.agg(
        coalesce(F.sum("target"), lit(0.0)), F.count("*")
    ).first()
    total_cols = {
        "all_votes": lit(total),
        "parties": lit(count),
        "seats": lit(round(total / block_words)),
    }
    quotas = allocate_sainte_lague(
        sources.withColumns({"votes": col("target"), **total_cols}), [], "source"
    )
    return materialize(
        lookup_join(
            sources, quotas.withColumnRenamed("quota", "source_quota"), ["source"]
        ),
        "sources",
    )


def _with_word_ranges(
    sharded: DataFrame, block_words: int, max_repeats: int, seed: int
) -> DataFrame:
    """Add ``pieces``, the word ranges sampled from each document on each pass over its shard."""
    shard = Window.partitionBy("source", "shard")
    cumulative = shard.orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    df = sharded.withColumns(
        {
            "ring": F.sum("size").over(shard),
            "offset": F.sum("size").over(cumulative) - col("size"),
        }
    )
    shard_size = col("ring")
    n_blocks = greatest(lit(1), ceil(col("ring") / block_words))
    start = pmod(xxhash64(lit(seed), "source", "shard"), n_blocks) * block_words - col(
        "offset"
    )
    end = start + least(
        coalesce("quota", lit(0)) * block_words, shard_size * max_repeats
    )
    spans = transform(
        sequence(lit(0), lit(max_repeats)),
        lambda i: struct(
            greatest(start - i * shard_size, lit(0)).alias("start"),
            least(end - i * shard_size, "size").alias("end"),
        ),
    )
    return df.withColumn(
        "pieces", F.filter(spans, lambda span: span["start"] < span["end"])
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(repartition_if_small(docs), assign_cyclic_weights(docs)).drop(
        "row_key", "pieces"
    )
