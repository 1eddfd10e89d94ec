"""Attribute coinbase transactions to mining pools by their content rather than their payout address.

A naive Bayes classifier is trained on the coinbases that pay a known pool address. Its tokens are
the four-byte n-grams of the coinbase field, where pools embed their tags, and the structure of the
outputs. The model is a table of token weights, so both training and prediction are joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
)

from ledgerloom.functions.arithmetic import sum_amounts, share
from ledgerloom.functions.documents import is_coinbase, miner
from ledgerloom.operators.keyed import skew_join
from ledgerloom.operators.owners import get_miner_pools
from ledgerloom.scratch import stage

# A labelled coinbase is held out for testing if its txid ends in one of these.
TEST_DIGITS = ("0", "1", "2")

_NGRAM_BYTES = 4
# Every coinbase has this token, so its weight is the pool's log prior.
_BIAS_TOKEN = "*"
# Tokens below either per-pool threshold are dropped as nonces. The minimum share bounds model size as the chain grows.
_MIN_TOKEN_COUNT = 2
_MIN_SHARE = 0.001
# Additive smoothing: the pseudocount for each token, distributed across pools in proportion to their priors.
_SMOOTHING = 10.0


def attribute_pools(
    raw_transactions: DataFrame, known_addresses: DataFrame
) -> DataFrame:
    """Return each distinct coinbase with its `known_pool`, `split` and `predicted_pool`."""
    coinbases = (
        raw_transactions.filter(is_coinbase())
        .select("txid", miner(), *_build_feature_columns())
        .dropDuplicates(["txid"])
    )
    split = (
        when(col("pool").isNull(), "unlabelled")
        .when(substring("txid", -1, 1).isin(*TEST_DIGITS), "test")
        .otherwise("train")
    )
    coinbases = stage(
        coinbases.join(get_miner_pools(known_addresses), "miner", "left").withColumn(
            "split", split
        )
    )

    token_weights = coinbases.select("txid", _explode_tokens()).join(
        _train(coinbases.filter("split = 'train'")), "token"
    )
    scores = token_weights.groupBy("txid", "pool").agg(F.sum("weight").alias("score"))
    predictions = scores.groupBy("txid").agg(
        F.min(struct(-col("score"), "pool"))["pool"].alias("predicted_pool")
    )
    return coinbases.selectExpr("txid", "pool as known_pool", "split").join(
        predictions, "txid", "left"
    )


def _train(examples: DataFrame) -> DataFrame:
    """Compute the `weight` per `token` and `pool`, as a decimal so that sums are deterministic."""
    class_counts = examples.groupBy("pool").agg(F.count("*").alias("examples"))
    counts = skew_join(
        examples.select("pool", _explode_tokens()).groupBy("token", "pool").count(),
        class_counts,
        ["pool"],
    )
    is_prior = col("token") == _BIAS_TOKEN
    count = col("count")
    is_frequent = (count >= _MIN_TOKEN_COUNT) & (count >= col("examples") * _MIN_SHARE)
    prior = share("examples", lit(examples.count()))
    weight = when(is_prior, log(prior)).otherwise(log1p(count / (prior * _SMOOTHING)))
    return stage(
        counts.filter(is_prior | is_frequent).select(
            "token", "pool", weight.cast("decimal(8,5)").alias("weight")
        )
    )


def _build_feature_columns() -> list[Column]:
    """Build the `script` (coinbase field) and `shape` (bias, output structure and size tokens) columns."""
    values = col("vout.value")
    shape_features = {
        "outputs": size("vout"),
        "empty outputs": size(F.filter(values, lambda value: value == 0)),
        "first output's tenths": floor(share(get(values, 0), sum_amounts(values)) * 10),
        "size class": floor(log2("vsize") * 2),
    }
    tokens = [
        concat_ws(": ", lit(name), value.cast("string"))
        for name, value in shape_features.items()
    ]
    return [
        lower(get("vin", 0)["coinbase"]).alias("script"),
        array(lit(_BIAS_TOKEN), *tokens).alias("shape"),
    ]


def _explode_tokens() -> Column:
    # The lookahead captures overlapping n-grams, as each match advances by only one byte (two hex digits).
    ngrams = regexp_extract_all("script", lit(f"(?=(.{{{2 * _NGRAM_BYTES}}})).."), 1)
    return explode(array_union(ngrams, "shape")).alias("token")
