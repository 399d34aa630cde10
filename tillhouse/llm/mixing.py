"""Interleave sources so that every window of the output matches their target proportions.

Sources are split into blocks, which are ordered by the proportionate-fair schedule in ``pfair``.
No source is ever a full block ahead of or behind its target share.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, least, lit, struct, xxhash64

from tillhouse.llm.frames import row_key, materialize
from tillhouse.llm.pfair import build_fair_schedule
from tillhouse.operators.joins import broadcast_if_small, join_dimension, lookup
from tillhouse.operators.ordering import add_running_totals

# A mapping, or a DataFrame with one ``weight`` row per ``source``. The source None is a catch-all
# that groups every source without an explicit weight, including the null source.
Weights = Mapping[str | None, float] | DataFrame

DOCUMENTS_PER_BLOCK = 8


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_documents: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downsamples large sources and uses the rest in full.

    A source r times the average size, r > 1, is weighted as ``r ** exponent`` times the average.
    Rows with a null source count as one source.
    """
    counts = materialize(docs.groupBy(col("source").cast("string")).count())
    num_sources, num_docs = (
        x or 1 for x in counts.agg(count("*"), F.sum("count")).first()
    )
    size = col("count").cast("double")
    quota = least(
        size, num_docs / num_sources * (size * num_sources / num_docs) ** exponent
    )
    return counts.select("source", ceil(quota / block_documents).alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and position in the mixture.

    Each source is shuffled by ``seed`` and split into blocks of ``block_documents``; the last may
    be partial. Each row gets its source's normalized ``weight``, its ``block``, that block's
    ``release``, ``deadline`` and ``slot``, and its own output ``position``. The mixture ends at the
    first slot whose source is exhausted; later rows are still returned, but are not ``selected``.

    Weights are never rounded. If the schedule's period is longer than the corpus, it is computed
    only that far, and unselected rows beyond that point have null positions.

    Deadline ties go to the source that sorts first. Sources with no weight get null positions, and
    the weight of an empty source is redistributed among the rest. Duplicate rows and null ids get
    their own positions, empty input gives empty output, and text and other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", "source", col("doc_id").alias("key"))
    return _schedule(keyed_docs, weights, block_documents, seed).drop("key")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, with all their columns, in mixture order.

    Rows with the same id, source and text are kept or dropped together, at their earliest position.
    """
    key = row_key("text", "source").alias("key")
    schedule = _schedule(
        docs.select("doc_id", "source", key), weights, block_documents, seed
    )
    first_position = F.min("position").alias("position")
    selected = materialize(
        schedule.filter("selected").groupBy("key").agg(first_position)
    )
    return (
        docs.select(key, struct("*").alias("row"))
        .join(broadcast_if_small(selected, selected.count()), "key")
        .orderBy("position")
        .select("row.*")
    )


def to_integer_shares(weights: Sequence[float | Fraction]) -> list[int]:
    """Return the smallest integers proportional to ``weights``, read as exact decimals."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def _schedule(
    docs: DataFrame, weights: Weights, block_documents: int, seed: int
) -> DataFrame:
    spark = docs.sparkSession
    weights_df = materialize(_with_stream_index(_build_weights_df(spark, weights)))
    docs = docs.withColumn("name", col("source").cast("string"))
    docs = join_dimension(docs, weights_df.select("name", "stream"), "name")
    docs = materialize(docs.fillna(0, "stream").drop("name"))
    sizes = (
        docs.groupBy("stream").count().join(weights_df.drop("name"), "stream", "left")
    )
    num_blocks = expr(f"(count + {block_documents - 1}) DIV {block_documents}")
    sizes = materialize(sizes.fillna("0", "amount").withColumn("blocks", num_blocks))
    share_by_weight, shares = _compute_shares(sizes)
    period = sum(shares)

    # Schedule one cycle and repeat it. The cycle length is the period, capped at enough slots
    # to guarantee that some source is exhausted.
    cycle_len = min(period, (sizes.agg(F.sum("blocks")).first()[0] or 0) + len(shares))
    rates = {
        "amount": pa.array(list(share_by_weight), pa.string()),
        "weight": pa.array(
            [x / max(period, 1) for x in share_by_weight.values()], pa.float64()
        ),
        "share": pa.array(
            [min(x, cycle_len) for x in share_by_weight.values()], pa.int64()
        ),
    }
    blocks_per_cycle = "greatest(share, 1)" if cycle_len == period else "blocks + 1"
    streams = add_running_totals(sizes, ["stream"], through=col("count"))
    streams = lookup(
        streams, spark.createDataFrame(pa.table(rates)), ["amount"]
    ).selectExpr(
        "stream",
        "weight",
        "blocks",
        "through - count AS earlier",
        f"{blocks_per_cycle} AS per_lap",
    )
    streams = broadcast_if_small(materialize(streams), len(shares))

    cycle = materialize(
        build_fair_schedule(spark, shares, cycle_len)
    ).withColumnRenamed("block", "turn")
    block_in_cycle = expr("block % per_lap")
    slot_offset = expr("block DIV per_lap") * cycle_len
    missing_blocks = lookup(cycle, streams, ["stream"]).withColumnRenamed(
        "blocks", "block"
    )
    end_slot = (
        missing_blocks.filter(col("turn") == block_in_cycle)
        .agg(F.min(col("slot") + slot_offset))
        .first()[0]
        or 0
    )

    sort_keys = ["stream", xxhash64("doc_id", lit(seed)), "key"]
    ranked = (
        lookup(add_running_totals(docs, sort_keys, rank=lit(1)), streams, ["stream"])
        .withColumn("index", expr("rank - 1 - earlier"))
        .withColumn("block", expr(f"IF(weight > 0, index DIV {block_documents}, NULL)"))
        .withColumn("turn", block_in_cycle)
    )
    scheduled = lookup(
        ranked, broadcast_if_small(cycle, cycle_len), ["stream", "turn"], "left"
    ).withColumns(
        {name: col(name) + slot_offset for name in ("release", "deadline", "slot")}
    )
    return scheduled.selectExpr(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        f"slot * {block_documents} + index % {block_documents} AS position",
        f"(slot < {end_slot}) IS TRUE AS selected",
        "key",
    )


def _build_weights_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate weights and return each ``name`` and ``amount``, as strings to keep precision."""
    if isinstance(weights, DataFrame):
        weights_df = weights.select(
            col("source").cast("string").alias("name"), "weight"
        )
        is_valid = expr(
            "count(*) = 1 AND every(weight >= 0 AND weight < double('inf')) AS sound"
        )
        if (
            not weights_df.groupBy("name")
            .agg(is_valid)
            .filter("sound IS NOT TRUE")
            .isEmpty()
        ):
            raise ValueError(
                "Weights must be finite, not negative, and one to a source."
            )
        return weights_df.select("name", col("weight").cast("string").alias("amount"))
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    columns = [list(weights), [str(weight) for weight in weights.values()]]
    schema = pa.schema({"name": "string", "amount": "string"})
    return spark.createDataFrame(pa.table(columns, schema=schema))


def _with_stream_index(weights_df: DataFrame) -> DataFrame:
    """Add a ``stream`` index: 0 for the null name, and from 1 in name order for the rest."""
    named = add_running_totals(
        weights_df.filter("name IS NOT NULL"), ["name"], stream=lit(1)
    )
    catch_all = weights_df.filter("name IS NULL").withColumn("stream", lit(0))
    return named.select(*catch_all.columns).union(catch_all)


def _compute_shares(streams: DataFrame) -> tuple[dict[str, int], list[int]]:
    """Return integer shares as a dict keyed by ``amount`` and a list indexed by ``stream``."""
    table = streams.select("stream", "amount").toArrow()
    stream_ids = table["stream"].to_numpy()
    weights = table["amount"].combine_chunks()
    encoded = weights.dictionary_encode()
    distinct_weights = encoded.dictionary.to_pylist()
    integer_shares = to_integer_shares(
        [Fraction(weight) for weight in distinct_weights]
    )
    shares = [0] * (int(stream_ids.max(initial=0)) + 1)
    for stream_id, code in zip(stream_ids, encoded.indices.to_numpy()):
        shares[stream_id] = integer_shares[code]
    return dict(zip(distinct_weights, integer_shares)), shares
