"""Mix corpus sources according to target weights, with exact word budgets.

Each source gets a word budget. Its documents are ordered by a seeded hash and sampled over successive epochs
until the budget is reached. Only ids and sizes are sorted, bucketed by hash range, so a large source spans many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.frames import WORD_PATTERN, stored, sanitize_text, with_prefix_sums
from meteolake.operators.joins import lookup
from meteolake.operators.ranking import rank_overall
from meteolake.session import shuffle_partitions

# Either a mapping from source to weight (unlisted sources get 0), or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_ROWS_PER_RANGE = 500_000


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of words to sample from each row of ``documents``, including repeats.

    The total budget is ``share`` times the corpus word count, split across sources by weight. Each ``target``
    is capped at ``max_epochs`` times ``source_size``, and the excess is redistributed by weight to any sources
    below their cap. A source's ``taken`` values sum to its rounded target: every document is sampled for as
    many full ``epochs`` as fit, then the remaining ``rest`` words are sampled in ``key`` order, truncating
    the last document. ``before`` and ``tied`` are the source's word counts at smaller and equal keys.
    ``seed`` controls the sampling order.

    Null and empty texts have ``size`` 0, and a null source is treated as its own source. Rows with a null id
    are keyed by their text. Rows with the same id tie; at the cutoff they split the remaining budget
    proportionally, each rounding down. Other columns are ignored, and empty input returns no rows.
    """
    if (
        min(
            [
                share,
                max_epochs,
                *(weights.values() if isinstance(weights, Mapping) else weights),
            ]
        )
        < 0
        or not weights
    ):
        raise ValueError(
            "There must be weights, and no weight, share or number of epochs may be negative."
        )
    doc_sizes = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        _size(sanitize_text(text_column)).alias("size"),
        _sampling_key(id_column, text_column, seed).alias("key"),
    )
    doc_sizes = stored(doc_sizes, "sizes")
    sources = stored(
        _with_source_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        ),
        "sources",
    )
    cap = max_epochs * F.col("source_size")
    target = F.least(
        cap.cast("double"),
        F.col("weight") * _solve_words_per_weight(sources, cap, share),
    )
    budget = F.round(target).cast("long")
    budgets = sources.select(
        "source",
        "source_size",
        target.alias("target"),
        _safe_int_divide(budget, F.col("source_size")).alias("epochs"),
        F.coalesce(F.try_mod(budget, "source_size"), F.lit(0)).alias("rest"),
    )

    num_ranges = max(
        4 * shuffle_partitions(documents.sparkSession),
        doc_sizes.count() // _ROWS_PER_RANGE,
    )
    prefix_sums = with_prefix_sums(
        doc_sizes,
        ["source"],
        F.shiftright("key", 64 - num_ranges.bit_length()),
        ["key"],
        "size",
    )
    sampled_words = F.col("epochs") * F.col("size") + _partial_epoch_words(
        F.col("size"), F.col("rest") - F.col("before"), F.col("tied")
    )
    return lookup(prefix_sums, budgets, ["source"]).withColumn("taken", sampled_words)


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mix defined by ``plan_mix``, with one row per sampled document and zero-based ``epoch``.

    The document that exhausts a source's budget is truncated after its last sampled word. Documents without
    words are dropped. The plan reduces to one cutoff per source, so texts are not shuffled as long as the
    cutoffs are small enough to broadcast.
    """
    plan = plan_mix(
        documents,
        weights,
        share,
        max_epochs,
        seed,
        id_column,
        text_column,
        source_column,
    )
    remaining_words = F.col("rest") - F.col("before")
    cutoffs = plan.groupBy("source", "epochs").agg(
        F.max(
            F.when(
                remaining_words > 0,
                F.struct("key", remaining_words.alias("left"), "tied"),
            )
        ).alias("cut")
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.col(source_column).cast("string").alias("source"),
        _sampling_key(id_column, text_column, seed).alias("key"),
    )
    text = F.col("row")[text_column]
    cutoff = F.col("cut")
    cutoff_words = F.when(
        F.col("key") == cutoff["key"],
        _partial_epoch_words(_size(text), cutoff["left"], cutoff["tied"]),
    )
    in_partial_epoch = F.coalesce(
        (F.col("key") < cutoff["key"]) | (cutoff_words > 0), F.lit(False)
    )
    num_repeats = (F.col("epochs") + in_partial_epoch.cast("int")).cast("int")
    docs_with_cutoffs = lookup(
        keyed_docs.filter(text.rlike(WORD_PATTERN)), cutoffs, ["source"]
    )
    repeated_docs = docs_with_cutoffs.select(
        "*",
        F.posexplode(F.array_repeat(cutoff_words, num_repeats)).alias(
            "epoch", "last_words"
        ),
    )
    should_truncate = (F.col("epoch") == F.col("epochs")) & F.col(
        "last_words"
    ).isNotNull()
    truncated_text = F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s+\S)"), 1, F.col("last_words").cast("int")),
        "",
    )
    row = F.col("row").withField(
        text_column, F.when(should_truncate, truncated_text).otherwise(text)
    )
    return repeated_docs.select(
        row.withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")


def _size(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def _sampling_key(id_column: str, text_column: str, seed: int) -> Column:
    # For a fixed seed, hashing a bigint is a permutation, so distinct ids never collide.
    return F.xxhash64(
        F.lit(seed), id_column, F.when(F.isnull(id_column), F.col(text_column))
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        ).cast("map<string, double>")
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_sources = rank_overall(sources, "number", [F.asc_nulls_last("source")])
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return ranked_sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve by water-filling for the words per unit of weight that exhaust the budget, subject to per-source caps."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _partial_epoch_words(
    size: Column, remaining_words: Column, tied_words: Column
) -> Column:
    """Return a document's word count in the partial epoch, prorating ``remaining_words`` across rows with its key."""
    return (
        F.when(remaining_words >= tied_words, size)
        .when(remaining_words > 0, _safe_int_divide(size * remaining_words, tied_words))
        .otherwise(0)
    )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.when(divisor > 0, F.call_function("div", dividend, divisor)).otherwise(0)
