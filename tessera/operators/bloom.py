"""Bloom filters built, stored and applied as Spark plans.

Sizing follows the classic formulas for ``n`` distinct members and false-positive rate ``p``:
``m = max(1, trunc(-n ln p / (ln 2)^2))`` bits and ``k = max(1, round(m / n * ln 2))`` hashes.
All ``k`` bits of a member lie in one block of the filter: hash ``k`` picks the block and hashes ``0..k-1``
the bits in it. Blocks have 4,096 bits or more, so that false positives stay close to ``p``, and a filter
of less than two blocks is one block of ``m`` bits.

Building is distributed: every member explodes into its ``k`` positions, and positions are
OR-ed into 64-bit words with a ``groupBy`` on the word index, so no task sees all members.
The stored filter is a folder with a one-row ``params`` table and a ``words`` table.

Probing ships the filter to the tasks in the plan, as Spark's own runtime filters do. Its size
is known from ``m`` before it is built, which decides how: up to ``max_literal_words`` 64-bit
words the dense array is folded into the filter expression as one constant (no extra jobs);
up to ``max_words`` it is a single scalar subquery bound as a column and tested with ``forall``;
beyond that each distinct value looks up its one block by a join. The rows kept are the same.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import fs

HASH_NAME = "pmod(xxhash64(int k, string member), blocks) * width + pmod(xxhash64(int i, string member), width)"
BLOCK_BITS = 4096
LN2 = math.log(2.0)
DEFAULT_FPP = 0.01
MAX_WORDS = 1 << 22
MAX_LITERAL_WORDS = 1 << 12


@dataclass(frozen=True)
class BloomParams:
    n_members: int
    m: int
    k: int
    hash_name: str = HASH_NAME

    @property
    def n_blocks(self) -> int:
        return max(1, self.m // BLOCK_BITS)

    @property
    def width(self) -> int:
        """Bits of a block; whole words when there are several blocks."""
        return self.m if self.n_blocks == 1 else 64 * -(-self.m // (64 * self.n_blocks))

    @property
    def n_words(self) -> int:
        return -(-self.n_blocks * self.width // 64)


def size_columns(n: Column, fpp: float = DEFAULT_FPP) -> tuple[Column, Column]:
    """``m`` and ``k`` as Column expressions of the member count ``n``."""
    m = F.greatest(F.lit(1), F.floor(-n.cast("double") * F.lit(math.log(fpp)) / F.lit(LN2 * LN2)).cast("bigint"))
    k = F.when(n > 0, F.greatest(F.lit(1), F.floor(m / n * F.lit(LN2) + F.lit(0.5)).cast("int"))).otherwise(F.lit(1))
    return m, k


def bloom_size(members: DataFrame, col: str = "member", fpp: float = DEFAULT_FPP) -> DataFrame:
    """One row ``(n_members, m, k)`` for the distinct non-null values of ``col``."""
    counted = members.agg(F.count_distinct(F.col(col)).alias("n_members"))
    m, k = size_columns(F.col("n_members"), fpp)
    return counted.select("n_members", m.alias("m"), k.alias("k"))


def _block(value: Column, params: BloomParams) -> Column:
    return F.pmod(F.xxhash64(F.lit(params.k).cast("int"), value), F.lit(params.n_blocks).cast("bigint"))


def _offsets(value: Column, params: BloomParams) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(i).cast("int"), value), F.lit(params.width).cast("bigint")) for i in range(params.k)]


def _positions(value: Column, params: BloomParams) -> list[Column]:
    start = _block(value, params) * params.width if params.n_blocks > 1 else F.lit(0)
    return [start + offset for offset in _offsets(value, params)]


def build_bloom(
    members: DataFrame, col: str = "member", fpp: float = DEFAULT_FPP, capacity: int | None = None
) -> tuple[BloomParams, DataFrame]:
    """Parameters and bit words ``(word_idx, bits)`` of a filter over the distinct values of ``col``.

    The filter is sized for the number of distinct members, or for ``capacity`` when given.
    """
    if capacity is None:
        row = bloom_size(members, col, fpp).first()
    else:
        m, k = size_columns(F.lit(capacity).cast("bigint"), fpp)
        row = members.sparkSession.range(1).select(F.lit(capacity).alias("n_members"), m.alias("m"), k.alias("k")).first()
    params = BloomParams(int(row["n_members"]), int(row["m"]), int(row["k"]))
    distinct = members.where(F.col(col).isNotNull()).select(F.col(col).alias("v")).distinct()
    pos = distinct.select(F.explode(F.array(*_positions(F.col("v"), params))).alias("pos"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("pos") % 64).cast("int"))
    words = pos.groupBy((F.col("pos") / 64).cast("bigint").alias("word_idx")).agg(F.bit_or(bit).alias("bits"))
    return params, words


def persist_bloom(spark: SparkSession, params: BloomParams, words: DataFrame, path: str) -> None:
    """Store a filter at ``path``: ``params`` (one row) and ``words``.

    Both are written into a temporary folder that is renamed to ``path`` at the end, so a stored
    filter is either complete or absent.
    """
    def write(tmp: str) -> None:
        words.write.parquet(f"{tmp}/words")
        spark.createDataFrame(
            [(params.n_members, params.m, params.k, params.hash_name)],
            "n_members bigint, m bigint, k int, hash string",
        ).coalesce(1).write.parquet(f"{tmp}/params")

    fs.publish(spark, write, path, marker="params/_SUCCESS")


def load_bloom(spark: SparkSession, path: str) -> tuple[BloomParams, DataFrame]:
    """A stored filter's parameters and words; refuses a filter stored with another hash."""
    row = spark.read.parquet(f"{path}/params").first()
    if row["hash"] != HASH_NAME:
        raise ValueError(f"filter at {path} uses hash {row['hash']!r}, not {HASH_NAME!r}")
    return BloomParams(int(row["n_members"]), int(row["m"]), int(row["k"]), row["hash"]), spark.read.parquet(f"{path}/words")


def dense_bits(spark: SparkSession, params: BloomParams, words: DataFrame) -> DataFrame:
    """One row holding the filter as a dense ``array<bigint>`` (absent words are 0)."""
    idx = spark.range(params.n_words).withColumnRenamed("id", "word_idx")
    filled = idx.join(words, "word_idx", "left").select("word_idx", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word_idx", "bits")))
    return filled.agg(F.transform(ordered, lambda w: w["bits"]).alias("bits"))


def bit_test(bits: Column, pos: Column) -> Column:
    """True when bit ``pos`` of the dense word array ``bits`` is set."""
    word = F.element_at(bits, (pos / 64).cast("int") + 1)
    return F.bit_get(word, (pos % 64).cast("int")) == 1


def might_contain(value: Column, params: BloomParams, bits: Column) -> Column:
    """True when every one of the ``k`` bits of ``value`` is set in the dense array ``bits``."""
    test = F.lit(True)
    for p in _positions(value, params):
        test = test & bit_test(bits, p)
    return F.coalesce(test, F.lit(False))


def bits_constant(spark: SparkSession, params: BloomParams, words: DataFrame) -> Column:
    """The dense filter as one constant ``array<bigint>`` expression (size-checked by the caller)."""
    dense = dense_bits(spark, params, words).first()["bits"]
    return F.split(F.lit(",".join(str(w) for w in dense)), ",").cast("array<bigint>")


def bloom_filter_rows(
    df: DataFrame,
    col: str,
    params: BloomParams,
    words: DataFrame,
    max_words: int = MAX_WORDS,
    max_literal_words: int = MAX_LITERAL_WORDS,
    bits: Column | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``col`` may be a member; members are never dropped, repeats stay.

    ``bits`` may pass an already loaded constant from :func:`bits_constant`. Filters above
    ``max_words`` words are not shipped to tasks: each distinct value is then joined with its block of
    ``words``, one row for one value. The rows returned are the same at every size.
    """
    spark = df.sparkSession
    if bits is not None or params.n_words <= min(max_literal_words, max_words):
        shipped = bits if bits is not None else bits_constant(spark, params, words)
        return df.where(might_contain(F.col(col), params, shipped))
    if params.n_words <= max_words:
        sub = dense_bits(spark, params, words).select("bits").scalar()
        positions = F.array(*_positions(F.col(col), params))
        bound = df.select("*", sub.alias("_bloom_bits"))
        test = F.forall(positions, lambda p: bit_test(F.col("_bloom_bits"), p))
        return bound.where(F.coalesce(test, F.lit(False))).drop("_bloom_bits")
    values = df.select(F.col(col).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    per_block = -(-params.width // 64)
    word = F.struct((F.col("word_idx") % per_block).alias("at"), "bits")
    blocks = words.groupBy((F.col("word_idx") / per_block).cast("bigint").alias("_block")).agg(F.map_from_entries(F.collect_list(word)).alias("_words"))
    set_in = lambda offset: F.coalesce(F.bit_get(F.try_element_at("_words", (offset / 64).cast("bigint")), (offset % 64).cast("int")) == 1, F.lit(False))
    asked = values.withColumns({"_block": _block(F.col("_value"), params), "_offsets": F.array(*_offsets(F.col("_value"), params))})
    kept = asked.join(blocks, "_block").where(F.forall("_offsets", set_in)).select("_value")
    return df.join(kept, F.col(col) == F.col("_value"), "left_semi")


def bloom_join(
    large: DataFrame,
    small: DataFrame,
    on: str,
    params: BloomParams,
    words: DataFrame,
    how: str = "left_semi",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """An exact join whose large side is first cut down by the filter built on ``small``'s keys.

    The filter removes most non-matching rows before the shuffle; the exact join then removes
    its false positives. ``how`` is ``left_semi`` or ``inner``.
    """
    keys = small.select(on).distinct()
    pre = bloom_filter_rows(large, on, params, words, max_words=max_words)
    if how == "left_semi":
        return pre.join(keys, on, "left_semi")
    if how == "inner":
        return pre.join(small, on, "inner")
    raise ValueError("how must be 'left_semi' or 'inner'")
