"""Mix the sources of a corpus to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the text over its present
share. Every document draws its number of copies from a Poisson distribution with that
mean, by inverting the distribution at a hash of its id and a seed. Copies are then
shuffled over the whole output. No document needs to know of any other, so the draw is the
same however the input is split, and a source of any size is handled row by row.

Texts are read twice: once for the sizes of the sources, which are stored, and once to be copied.

Rows without a source form a source of their own. Null and empty texts count as one
character. Repeated rows draw the same number of copies; rows without an id are told
apart by their text. All columns are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import stored

SEED = 17
TEMPERATURE = 0.7
SOURCES_AT_ONCE = 50_000
_SALTS = 256
_RATE, _SOURCE, _COPY, _PLACE, _SALT = (f"__mix_{x}" for x in ("rate", "source", "copy", "place", "salt"))


def source_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, epochs: float, source_column: str, text_column: str) -> DataFrame:
    """Mean copies per document for each source.

    Target shares are in proportion to ``weights``, where given (sources without a weight
    are left out), else to the present sizes to the power ``temperature``, which lifts small
    sources. ``epochs`` is the size of the output over that of the input.
    """
    length = F.greatest(F.coalesce(F.length(F.col(text_column).cast("string")), F.lit(1)), F.lit(1))
    sizes = docs.groupBy(F.col(source_column).cast("string").alias(_SOURCE)).agg(F.sum(length).cast("double").alias("size"))
    sizes = stored(sizes, "source-sizes")
    if weights is None:
        target = F.pow("size", F.lit(temperature))
    else:
        if any(w < 0 or not math.isfinite(w) for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        named = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "name string, weight double")
        sizes = sizes.join(named, F.col(_SOURCE).eqNullSafe(F.col("name")), "left")
        target = F.coalesce("weight", F.lit(0.0))
    sizes = sizes.withColumn("target", target)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("target").alias("target")).first()
    share = F.col("target") / F.lit(total.target or 1.0)
    return sizes.select(_SOURCE, (share * F.lit(epochs * (total.size or 0.0)) / F.col("size")).alias(_RATE))


def poisson_copies(rate, uniform):
    """The Poisson quantile of ``uniform``: how many values the distribution function leaves below it.

    Terms are taken from logarithms, so large rates don't underflow. The sum runs ten
    standard deviations and 40 terms beyond the mean, further than a 53-bit number reaches.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("copies"))

    def step(a, k):
        log_p = a["log_p"] + F.ln(rate) - F.ln(k)
        passed = uniform >= a["below"]
        return F.struct(log_p.alias("log_p"), (a["below"] + F.exp(log_p)).alias("below"), (a["copies"] + passed.cast("int")).alias("copies"))

    drawn = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda a: a["copies"])
    return F.when(rate > 0, drawn).otherwise(0)


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE, epochs: float = 1.0, seed: int = SEED,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """The documents, each as often as drawn, in an order shuffled over all of them."""
    rates = source_rates(docs, weights, temperature, epochs, source_column, text_column)
    own = docs.withColumn(_SOURCE, F.col(source_column).cast("string"))
    # A null adds nothing to a hash, so the text only counts where there is no id.
    key = (F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column).cast("string")))
    if rates.count() <= SOURCES_AT_ONCE:
        rated = own.join(F.broadcast(rates.withColumnRenamed(_SOURCE, "__name")), F.col(_SOURCE).eqNullSafe(F.col("__name"))).drop("__name")
    else:  # too many sources to send to every task: spread each over many join keys
        spread = rates.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))).withColumnRenamed(_SOURCE, "__name").withColumnRenamed(_SALT, "__n")
        own = own.withColumn(_SALT, F.pmod(F.xxhash64(*key), F.lit(_SALTS)).cast("int"))
        rated = own.join(spread, F.col(_SOURCE).eqNullSafe(F.col("__name")) & (F.col(_SALT) == F.col("__n"))).drop("__name", "__n", _SALT)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(2**53))
    copies = poisson_copies(F.col(_RATE), uniform)
    drawn = rated.withColumn(_COPY, copies).filter(F.col(_COPY) > 0).withColumn(_COPY, F.explode(F.sequence(F.lit(1), F.col(_COPY))))
    placed = drawn.withColumn(_PLACE, F.xxhash64(F.lit(seed + 1), *key, F.col(_COPY)))
    return placed.repartition(_PLACE).sortWithinPartitions(_PLACE).select(*docs.columns, F.col(_COPY).alias("copy"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, with each source's share of the text flattened by the temperature."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
