"""Compound embeddings, where compounds used in similar contexts have similar vectors.

Uses iterated random projection (FastRP; Chen et al., 2019). Each compound's vector is randomly
initialised and repeatedly updated to the mean direction of co-occurring compounds. The vectors stay
in a DataFrame throughout, whereas MLlib's Word2Vec holds the whole vocabulary in every process.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.vectors import dot
from labtally.operators.itemsets import item_supports
from labtally.operators.matrix import BLOCK_ENTRIES, SparseMatrix
from labtally.operators.usage import deduplicate_baskets, explode_baskets
from labtally.scratch import materialize, release
from labtally.session import setting
from labtally.sources.tables import read_experiments

# Keep the block count low, since vectors are replicated to every matrix block that needs them.
MIN_BLOCKS = 4
# Each pass processes dimensions in batches of at most roughly this many values per task.
STEP_VALUES = 16_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def learn_embeddings(
    experiments: DataFrame, dimensions: int = 64, passes: int = 5, seed: int = 0
) -> DataFrame:
    """Return the `experiment_count` and a unit-length `vector` for each used compound.

    Baskets are deduplicated so that a frequently repeated mixture does not dominate a compound's
    context. A compound that never co-occurs with another keeps its random initial vector.
    """
    baskets = deduplicate_baskets(experiments)
    weight = (1 / F.col("size")).alias("weight")
    mixtures = baskets.filter(F.col("size") > 1).select("items", weight)
    axes = [f"axis_{index}" for index in range(dimensions)]

    def normalise(df: DataFrame) -> DataFrame:
        squared_norm = F.expr(" + ".join(f"{axis} * {axis}" for axis in axes))
        with_norm = df.withColumn(
            "length", F.greatest(F.sqrt(squared_norm), F.lit(1e-300))
        )
        scaled = [f"{axis} / length AS {axis}" for axis in axes]
        return materialize(with_norm.selectExpr("item", "support", *scaled))

    random_init = {
        axis: F.xxhash64("item", F.lit(axis), F.lit(seed)) / 2.0**63 for axis in axes
    }
    vectors = normalise(
        item_supports(explode_baskets(baskets)).withColumns(random_init)
    )
    batch_size = max(1, STEP_VALUES // min(vectors.count() or 1, BLOCK_ENTRIES))
    batches = [
        axes[start : start + batch_size] for start in range(0, dimensions, batch_size)
    ]
    with (
        setting(experiments.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"),
        SparseMatrix(mixtures, MIN_BLOCKS) as matrix,
    ):
        for _ in range(passes):
            sums = [
                materialize(_sum_context_vectors(matrix, vectors, batch))
                for batch in batches
            ]
            joined = reduce(lambda acc, df: acc.join(df, "item", "left"), sums, vectors)
            # Add a tiny fraction of the previous vector so isolated compounds keep their direction.
            updated = [
                f"zeroifnull(company_{axis}) + {axis} * 1e-9 AS {axis}" for axis in axes
            ]
            previous, vectors = vectors, normalise(
                joined.selectExpr("item", "support", *updated)
            )
            release(previous, *sums)

    return vectors.select(
        F.col("item").alias("compound_id"),
        F.col("support").alias("experiment_count"),
        F.array(*axes).cast("array<float>").alias("vector"),
    )


def _sum_context_vectors(
    lists: SparseMatrix, vectors: DataFrame, axes: list[str]
) -> DataFrame:
    """Sum the mean vectors of the baskets containing each compound, for the given `axes`."""
    # Down-weight frequent reagents, which carry little information about co-occurring compounds.
    weighted = [f"{axis} / sqrt(support) AS company_{axis}" for axis in axes]
    return lists.gram_product(vectors.selectExpr("item", *weighted))


def find_related_compounds(
    embeddings: DataFrame, compound_id: str, count: int = 10
) -> DataFrame:
    """Return a compound's `count` nearest neighbours (likely substitutes) by cosine similarity."""
    is_query = F.col("compound_id") == compound_id
    query_row = embeddings.filter(is_query).first()
    if query_row is None:
        raise LookupError(f"Compound {compound_id!r} has no vector")
    similarity = dot(F.col("vector"), F.lit(query_row.vector)).alias("similarity")
    candidates = embeddings.filter(~is_query).select("compound_id", similarity)
    return candidates.orderBy(F.desc("similarity"), "compound_id").limit(count)


def compound_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn compound embeddings from co-occurrence to find substitutes and related compounds."""
    return learn_embeddings(read_experiments(spark, data_dir))
