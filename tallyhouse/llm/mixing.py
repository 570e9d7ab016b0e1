"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions.

A source that must supply 2.3 times its words gives two certain copies of every document. The other
0.3 is a sample: each document has an inclusion probability, is ranked by the odds of a uniform draw
divided by its inclusion odds, and the sample is the start of that ranking. The sample's size is
fixed beforehand, in words, so a source misses its target by at most half a document.

Draws are hashes of id and text, so reruns agree and rows that repeat both are sampled together.
A null source is a source of its own, and a null id is like any other. Null and empty texts have no
words and are never taken. An empty table gives an empty mix.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import running_totals
from tallyhouse.operators.staging import stage, stage_with_metrics, temporary_stages

#: Adds a ``weight`` to a DataFrame with one row per ``source``. Only positive weights get a share.
SourceWeighter = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> SourceWeighter:
    """Weigh the sources in code point order, null last, by ``weights`` over and over."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = running_totals(
            sources, [F.asc_nulls_last("source")], sources=F.lit(1)
        )
        turn = (F.col("running_sources") - 1) % len(weights)
        return numbered.select(
            *sources.columns, F.lit(list(weights))[turn].alias("weight")
        )

    return weigh


def allocate_copies(
    docs: DataFrame,
    weigh: SourceWeighter,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Each row's part in a mix that has as many words as ``docs``.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken``, and the number of ``copies``. No target exceeds ``max_copies`` times its
    source's size; the excess is shared among the others by weight. Inclusion probabilities are
    proportional to ``size ** length_bias``, so 0 makes them equal.
    """
    measured = stage(docs.select("doc_id", *_sampling_columns(length_bias, seed)))
    return _with_copies(
        measured, _build_sampling_plan(measured, weigh, max_copies)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix(
    docs: DataFrame,
    weigh: SourceWeighter,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as :func:`allocate` says.

    A row's fate follows from its own draw and its source's plan, so texts are not shuffled
    unless there are too many sources to broadcast.
    """
    measured = docs.select(
        F.struct("*").alias("row"), *_sampling_columns(length_bias, seed)
    )
    with temporary_stages() as keep:
        plan = keep(
            _build_sampling_plan(stage(measured.drop("row")), weigh, max_copies)
        )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return _with_copies(measured, plan).select("row", copies).select("row.*")


def _sampling_columns(length_bias: float, seed: int) -> list[Column]:
    size = r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+'))"
    sized = f"n -> struct(n AS size, ceil(pow(n, {length_bias!r})) AS measure)"
    return [
        F.col("source"),
        F.expr("coalesce('+' || source, '') AS source_key"),
        F.expr(f"inline(transform(array({size}), {sized}))"),
        F.expr(
            f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52} AS draw"
        ),
    ]


def _build_sampling_plan(
    measured: DataFrame, weigh: SourceWeighter, max_copies: int
) -> DataFrame:
    """Per source, staged: its target, certain copies, and the rank at which its sample ends."""
    with temporary_stages() as keep:
        sources = measured.groupBy("source", "source_key").agg(
            F.expr("sum(size) AS source_size"),
            F.expr("sum(size * measure) AS measured_size"),
        )
        quotas = stage(
            _with_targets(weigh(stage(sources)), max_copies).selectExpr(
                "source_key",
                "source_size",
                "target",
                "coalesce(int(try_divide(target, source_size)), 0) AS certain_copies",
                "target - certain_copies * source_size AS sample_size",
                "try_divide(sample_size, measured_size) AS chance_per_measure",
            )
        )
        units = (
            lookup(measured.filter("size > 0"), quotas, "source_key")
            .filter("sample_size > 0")
            .groupBy("source_key", "sample_size", _pareto_rank().alias("rank"))
            .agg(F.sum("size").alias("words"))
        )
        cuts = (
            running_totals(stage(units), ["rank"], ["source_key"], words=F.col("words"))
            .filter("running_words - words / 2 <= sample_size")
            .groupBy("source_key")
            .agg(F.max("rank").alias("last_rank"))
        )
        return keep(stage(quotas.join(cuts, "source_key", "left")))


def _with_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``target``: its weight times one common level, or its limit if lower.

    Sources fill up in the order of limit over weight. Supposing that all before a given one are
    full and no others yields a level that is never too high, and for one of them it is right.
    """
    limited = sources.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    limited = limited.withColumn(
        "limit", F.expr(f"if(weight > 0, {max_copies} * source_size, 0)")
    )
    filling = running_totals(
        stage(limited),
        [F.try_divide("limit", "weight"), "source_key"],
        limit=F.col("limit"),
        weight=F.col("weight"),
        words=F.col("source_size"),
    )
    words_left = "total_words - running_limit + limit"
    weight_left = "total_weight - running_weight + weight"
    filling, found = stage_with_metrics(
        filling,
        level=F.expr(f"coalesce(max(try_divide({words_left}, {weight_left})), 0)"),
    )
    return filling.withColumn(
        "target", F.least("limit", F.col("weight") * found["level"])
    )


def _pareto_rank() -> Column:
    """Random odds over inclusion odds, or null for a document that has no chance."""
    chance = F.least(
        F.expr("coalesce(measure * chance_per_measure, 0)"), F.lit(1 - 1e-9)
    )
    return F.try_divide(F.expr("draw / (1 - draw)"), chance / (1 - chance))


def _with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    sampled = F.when(_pareto_rank() <= F.col("last_rank"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("certain_copies") + sampled).otherwise(0)
    return lookup(measured, plan, "source_key", wide_rows=True).withColumn(
        "copies", copies
    )
