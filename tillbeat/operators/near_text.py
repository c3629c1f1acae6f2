"""Find all pairs of strings at edit distance 1: a single insertion, deletion or substitution.

Each string is split into blocks, and each block's context (its prefix and suffix) is hashed. Strings one
edit apart have the same context around the edited block, so only blocks with a shared context are
considered. Each of those is hashed once per character, with that character deleted. Two strings then
join only if they are equal apart from the deleted position, so the cost scales with the number of
characters and true matches rather than quadratically with the number of strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from tillbeat.operators.skew import skew_join
from tillbeat.sources.scratch import materialize

MIN_BLOCK_LENGTH = 8


def find_one_edit_pairs(df: DataFrame, key: str, scope: str, text: str) -> DataFrame:
    """Return the distinct pairs of rows with the same ``scope`` whose ``text`` is exactly one edit apart.

    Rows must be unique by ``key`` and by (``scope``, ``text``). The result contains the
    columns of ``df`` twice, with the second set prefixed by ``other_``.
    """
    blocks = materialize(_split_into_blocks(df, key, scope, text))
    shared_contexts = materialize(
        blocks.groupBy("surroundings").count().filter("count > 1").drop("count")
    )
    blocks = materialize(
        skew_join(blocks, shared_contexts, ["surroundings"], "left_semi")
    )

    short_blocks = blocks.filter("missing = 1").select(
        key, xxhash64("surroundings", "block").alias("rest")
    )
    # Size estimates ignore rows added by explode, so without the hint the deletion variants could be broadcast.
    variants = (
        blocks.filter("missing = 0")
        .withColumn("gap", explode(sequence(lit(1), length("block"))))
        .select(
            key,
            "gap",
            xxhash64("surroundings", overlay("block", lit(""), "gap", 1)).alias("rest"),
        )
        .hint("merge")
    )
    other_key = f"other_{key}"
    substitutions = variants.join(
        variants.withColumnRenamed(key, other_key), ["rest", "gap"]
    ).filter(col(key) < col(other_key))
    deletions = variants.join(short_blocks.withColumnRenamed(key, other_key), "rest")
    candidates = (
        substitutions.select(key, other_key)
        .union(deletions.select(key, other_key))
        .distinct()
    )

    other_df = df.toDF(*[f"other_{column}" for column in df.columns])
    # Hashes can collide, so verify every candidate pair against the original strings.
    is_match = (col(scope) == col(f"other_{scope}")) & (
        levenshtein(text, f"other_{text}", 1) == 1
    )
    return candidates.join(df, key).join(other_df, other_key).filter(is_match)


def _split_into_blocks(df: DataFrame, key: str, scope: str, text: str) -> DataFrame:
    """Split each string into blocks twice: as is, and as if one character were ``missing`` from the block.

    A block size of sqrt(length) keeps the cost of hashing a very long string well below quadratic.
    """
    full_length = length(text) + col("missing")
    start = col("start")
    step = greatest(sqrt(full_length).cast("int"), lit(MIN_BLOCK_LENGTH))
    block_length = least(full_length - start, step) - col("missing")
    prefix = left(text, start)
    suffix = substr(text, start + block_length + 1)
    return (
        df.withColumn("missing", explode(lit([0, 1])))
        .filter(full_length > 0)
        .withColumn("start", explode(sequence(lit(0), full_length - 1, step)))
        .select(
            key,
            "missing",
            xxhash64(scope, full_length, start, prefix, suffix).alias("surroundings"),
            substr(text, start + 1, block_length).alias("block"),
        )
    )
