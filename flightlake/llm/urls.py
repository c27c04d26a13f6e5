"""Allow or block URLs by rule, falling back to a classifier trained on the rule matches."""

from __future__ import annotations

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    flatten,
    length,
    lit,
    log,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from flightlake.llm.frames import (
    checkpoint_frame,
    unique_column_name,
    with_struct_fields,
)
from flightlake.llm.segmentation import extract_names, segment_names
from flightlake.sources.literals import create_literal_df

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def address(url: Column | str) -> Column:
    """Parse a URL into its ASCII-lowercased ``host`` and its ``path`` without query or fragment.

    The host follows the first ``://``. If the URL is null or has no ``://``, both are empty.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return struct(lowercase_host.alias("host"), path.alias("path"))


def parse_url_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """``(verdict, host, path)`` from lines such as ``block example.com/en/``."""
    rules = []
    for line in lines:
        verdict, _, target = line.partition(" ")
        host, slash, path = target.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"not a rule: {line!r}")
        rules.append((verdict, host.lower(), slash + path))
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    *,
    block_above: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_score``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    match wins; ties go to the longer host, then to ``block``. An unmatched URL is blocked if its
    score exceeds ``block_above``. The score comes from multinomial naive Bayes over the host words
    (segmented using ``word_counts``) and the path words. The model is trained on every distinct
    address that matches a rule; if there are none, the score is 0.5.

    A null or malformed URL has an empty host and path and gets the prior. Each distinct address is
    classified once, so duplicates get the same result. Existing columns with these six names are
    overwritten and all others are preserved. Empty input returns no rows.
    """
    addresses = (
        pages.select(address(url).alias("address")).select("address.*").distinct()
    )
    # Use fixed-size digests as join keys, since a long address explodes into many word rows.
    keys = {"host_key": col("host"), "key": concat("host", "path")}
    digests = {name: unhex(sha2(text, 256)) for name, text in keys.items()}
    with_rules = checkpoint_frame(
        _apply_rules(addresses, checkpoint_frame(rules)).withColumns(digests)
    )
    segmented = with_rules.join(
        checkpoint_frame(_host_words(with_rules, word_counts)), "host_key", "left"
    )
    segmented = checkpoint_frame(
        segmented.withColumn("host_words", coalesce("host_words", array()))
    )

    prediction = when(col("block_score") > block_above, BLOCK).otherwise(ALLOW)
    classified = _with_block_score(segmented).withColumn(
        "verdict", coalesce("verdict", prediction)
    )
    join_key = unique_column_name(pages, "address")
    result_col = unique_column_name(pages, "judgement")
    classified = classified.select(
        struct("host", "path").alias(join_key),
        struct("host", "path", "rule", "verdict", "host_words", "block_score").alias(
            result_col
        ),
    )
    joined = pages.withColumn(join_key, address(url)).join(
        checkpoint_frame(classified), join_key, "left"
    )
    return with_struct_fields(joined, col(result_col)).drop(join_key, result_col)


def _apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by joining on domain suffixes, so per-URL cost is independent of rule count."""
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = transform(
        sequence(lit(-1), lit(-max_depth)),
        lambda depth: call_function("substring_index", col("host"), lit("."), depth),
    )
    domain_rules = rules.select("host", "path", "verdict").toDF(
        "domain", "prefix", "verdict"
    )
    candidates = addresses.withColumn("domain", explode(array_distinct(domains)))
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    best_match = F.max(when(startswith("path", "prefix"), precedence))
    by_address = candidates.join(domain_rules, "domain", "left").groupBy("host", "path")
    return by_address.agg(best_match.alias("best")).select(
        "host", "path", "best.rule", "best.verdict"
    )


def _host_words(addresses: DataFrame, word_counts: DataFrame) -> DataFrame:
    hosts = addresses.select("host_key", "host").distinct()
    names = hosts.select(
        "host_key", posexplode(extract_names("host")).alias("place", "name")
    )
    segmented = checkpoint_frame(
        segment_names(names.select("name").distinct(), word_counts)
    )
    ordered_words = sort_array(collect_list(struct("place", "words")))["words"]
    by_host = names.join(segmented, "name").groupBy("host_key")
    return by_host.agg(flatten(ordered_words).alias("host_words"))


def _with_block_score(addresses: DataFrame) -> DataFrame:
    """Add ``block_score`` using naive Bayes with Laplace smoothing.

    Tokens that occur in no rule-matched address are ignored.
    """
    path_words = transform(extract_names("path"), lambda word: concat(lit("/"), word))
    token = explode(concat("host_words", path_words))
    tokens = addresses.select("key", "verdict", token.alias("token"))
    verdict_counts = [
        count_if(col("verdict") == name).alias(name) for name in (BLOCK, ALLOW)
    ]
    counts = checkpoint_frame(
        tokens.dropna(subset="verdict").groupBy("token").agg(*verdict_counts)
    )

    vocab_size, *totals = (
        counts.agg(count("*"), F.sum(BLOCK), F.sum(ALLOW)).fillna(1).first()
    )
    block_likelihood, allow_likelihood = (
        (col(name) + 1) / (total + vocab_size)
        for name, total in zip((BLOCK, ALLOW), totals, strict=True)
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    weight = log(block_likelihood / allow_likelihood).cast("decimal(18, 12)")
    weighted = tokens.join(counts.select("token", weight.alias("weight")), "token")
    log_ratios = weighted.groupBy("key").agg(
        F.sum("weight").cast("double").alias("evidence")
    )

    num_blocked, num_allowed = addresses.agg(*verdict_counts).first()
    log_odds = coalesce("evidence", lit(0.0)) + math.log(
        (num_blocked + 1) / (num_allowed + 1)
    )
    score = 1 / (1 + exp(-log_odds))
    return addresses.join(log_ratios, "key", "left").withColumn("block_score", score)
