"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), with built-in functions only.

A source that must give 2.4 times its words gives two certain copies of every document. The remaining 0.4 is a sample
of fixed size: each document has an inclusion probability, its rank is its random odds divided by its inclusion odds,
and the lowest ranks are taken. The size is fixed in words, since a count of documents would miss the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trackwatch.llm.corpus import WHITESPACE_CHARS, text_or_empty, unique_column_name
from trackwatch.operators.keys import salted_join, with_rank
from trackwatch.session import checkpoint

MAX_COPIES = 3


def cycled_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """A ``weight`` for each ``source``: the values of ``cycle`` in turn, by code point and with null last."""
    sources = checkpoint(docs.select("source").distinct()).withColumn(
        "unnamed", isnull("source")
    )
    turn = ((col("rank") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(value) for value in cycle]), turn)
    return with_rank(sources, ["unnamed", "source"], "rank").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    The sources share ``total_share`` of all words by their ``weight``. No target exceeds ``max_copies`` times its
    source, and the others share the excess. The words taken miss a target by at most half a document. Full
    documents are somewhat likelier to be sampled than fragments. Only ``seed``, ids and texts decide the draw.

    Null is a source like any other. A source without weight or without words gets no copies. Rows of equal id and
    text have the same rank, so they are taken or left together.
    """
    origin = struct(docs["source"])
    size = regexp_count(text_or_empty(docs), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), docs["doc_id"], text_or_empty(docs)), 12)
        + 0.5
    ) / 2.0**52
    measured = checkpoint(
        docs.select(origin.alias("origin"), size.alias("size"), draw.alias("draw"))
    )
    sources = _compute_targets(measured, weights, total_share, max_copies)
    plans = sources.join(_compute_rank_cutoffs(measured, sources), "origin", "left")

    key, own, plan = (
        unique_column_name(docs, stem) for stem in ("origin", "own", "plan")
    )
    rows = docs.withColumns(
        {key: origin, own: struct(size.alias("size"), draw.alias("draw"))}
    )
    plans = plans.select(col("origin").alias(key), struct("*").alias(plan))
    rows = salted_join(
        rows,
        plans,
        [key],
        col(own)["draw"],
        loads=sources.select("origin", "source_size"),
    )
    rank = _pareto_rank(col(own), col(plan))
    cutoff = col(plan)["cutoff"]
    sampled = (rank < cutoff) | ((rank == cutoff) & col(plan)["cutoff_taken"])
    columns = {
        "size": col(own)["size"],
        "source_size": col(plan)["source_size"],
        "target": col(plan)["target"],
        "copies": (col(plan)["certain"] + when(sampled, 1).otherwise(0)).cast("int"),
    }
    return rows.withColumns(columns).drop(key, own, plan)


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as ``plan_mix`` takes it."""
    planned = plan_mix(
        docs.select("doc_id", "text", "source", struct("*").alias("row")),
        weights,
        **options,
    )
    return planned.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _compute_targets(
    measured: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """For each source: its target, the ``certain`` copies, and the ``fraction`` of its words to sample."""
    sizes = measured.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    given = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = checkpoint(
        sizes.join(given, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    weight = col("weight")
    limit = col("source_size") * float(max_copies)

    # Each pass shares out what the sources at their limit cannot give, which may bring more of them to theirs.
    words_per_weight, was_full = 0.0, None
    while True:
        is_full = (weight > 0) & (limit <= words_per_weight * weight)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_full, limit)),
            F.sum(when(~is_full, weight)),
        )
        full, words, given_words, open_weight = sources.agg(
            count_if(is_full), *sums
        ).first()
        if full == was_full or not open_weight:
            break
        words_per_weight = max(
            words_per_weight, (total_share * words - (given_words or 0)) / open_weight
        )
        was_full = full

    target = least(limit, words_per_weight * weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns(
        {"target": target, "certain": floor(rate), "fraction": rate - floor(rate)}
    )


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _pareto_rank(document: Column, source: Column) -> Column:
    """Random odds divided by inclusion odds; null where the source needs no sample.

    A document of its source's mean size is included with the source's fraction as its probability. The odds of
    the shortest documents are half as high, and those of the longest half again.
    """
    fullness = try_divide(
        document["size"], document["size"] + source["source_size"] / source["documents"]
    )
    return try_divide(
        _odds(document["draw"]), _odds(source["fraction"]) * (0.5 + fullness)
    )


def _compute_rank_cutoffs(measured: DataFrame, sources: DataFrame) -> DataFrame:
    """The rank at which each source's sample is full, and whether taking that rank comes nearer than leaving it.

    The n ranks of a source are first summed in about sqrt(n) bands of equal size, and then only the band in which
    the sample fills is sorted. So no task sorts a whole source.
    """
    sampled = sources.filter("fraction > 0").select(
        "origin", struct("*").alias("source")
    )
    rows = salted_join(
        measured,
        sampled,
        ["origin"],
        "draw",
        "inner",
        sources.select("origin", "documents"),
    )
    source = col("source")
    rank = _pareto_rank(struct("size", "draw"), source)
    band = floor(
        sqrt(source["documents"]) / (1 + 1 / (rank * _odds(source["fraction"])))
    )
    wanted = source["target"] - source["certain"] * source["source_size"]
    ranked = rows.select(
        "origin", "size", rank.alias("rank"), band.alias("band"), wanted.alias("wanted")
    )
    last_band = ranked.drop("wanted").join(
        checkpoint(_find_cutoff_step(ranked, "band")), ["origin", "band"]
    )
    last_rank = _find_cutoff_step(last_band, "rank")
    return last_rank.selectExpr(
        "origin", "rank AS cutoff", "2 * wanted >= words AS cutoff_taken"
    )


def _find_cutoff_step(ranked: DataFrame, step: str) -> DataFrame:
    """For each source, the first ``step`` whose ``words`` are more than are still ``wanted`` on reaching it."""
    steps = ranked.groupBy("origin", step).agg(
        F.sum("size").alias("words"), F.max("wanted").alias("wanted")
    )
    before = F.sum("words").over(Window.partitionBy("origin").orderBy(step)) - col(
        "words"
    )
    return steps.withColumn("wanted", col("wanted") - before).filter(
        "0 <= wanted AND wanted < words"
    )
