"""Character-level Markov models that distinguish random strings from words and identifiers.

Transitions are counted and tokens scored with built-in Spark functions. A model is a single table
of log-likelihood ratios, with one row and one column per character of the token alphabet.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    zeroifnull,
)

from carryrisk.functions.literals import typed_literal
from carryrisk.llm.columns import bind
from carryrisk.llm.sampling import sample_by_hash
from carryrisk.workspace import materialize

# The characters of hexadecimal, base32 and both base64 encodings, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# Words that are common in variable names, config keys, file names and URL paths.
IDENTIFIER_WORDS = """
    abstract access account action adapter address application array async authentication
    background balance block buffer builder cache callback channel check client column config
    connection container context controller count create customer database default delete document
    download element error event exception execute export factory field file filter format function
    get global group handler header image index initialize input interface item job json key layout
    length library list local manager mapping max message method model module name network number
    object offset option output package parameter payment policy pool process project property
    provider public query queue range read register report request resource response result retry
    schema search security server service session set size source start status storage stream
    string system table target test thread timeout transaction type update user utility validate
    value version view window worker write zone
""".split()

_CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in CHARACTER_CLASSES
    for character in char_class
}
# Pseudo-count: the transitions from a character needed to outweigh its class-level estimate.
_BACKOFF_WEIGHT = 200
# Split very long tokens into chunks that overlap by one character.
_CHUNK_PATTERN = "(?=(.{2,1025})).{1,1024}"


def _log_probabilities(bigram_counts: Mapping[str, int]) -> list[float]:
    """Compute transition log probabilities from bigram counts, with character-class backoff."""
    class_bigram_counts = Counter()
    for bigram, count in bigram_counts.items():
        class_bigram_counts[
            _CLASS_BY_CHARACTER[bigram[0]], _CLASS_BY_CHARACTER[bigram[1]]
        ] += count
    log_probs = []
    for first in ALPHABET:
        next_class_counts = {
            char_class: class_bigram_counts[_CLASS_BY_CHARACTER[first], char_class] + 1
            for char_class in CHARACTER_CLASSES
        }
        total = sum(bigram_counts.get(first + second, 0) for second in ALPHABET)
        for second in ALPHABET:
            char_class = _CLASS_BY_CHARACTER[second]
            backoff_prob = (
                next_class_counts[char_class]
                / sum(next_class_counts.values())
                / len(char_class)
            )
            count = (
                bigram_counts.get(first + second, 0) + _BACKOFF_WEIGHT * backoff_prob
            )
            log_probs.append(math.log(count / (total + _BACKOFF_WEIGHT)))
    return log_probs


def _sum_transition_scores(token: Column, score_table: Column) -> Column:
    """Sum the ``score_table`` entries for all character bigrams in ``token``."""

    def sum_scores(scores: Column) -> Column:
        return aggregate(scores, lit(0.0), lambda acc, score: acc + zeroifnull(score))

    def score_transitions(codes: Column) -> Column:
        return transform(
            codes, lambda code, i: score_table[get(codes, i - 1) * len(ALPHABET) + code]
        )

    def score_chunk(chunk: Column) -> Column:
        codes = transform(
            split(chunk, ""), lambda char: F.position(char, lit(ALPHABET)) - 1
        )
        return sum_scores(bind(codes, score_transitions))

    return sum_scores(
        transform(regexp_extract_all(token, lit(_CHUNK_PATTERN), 1), score_chunk)
    )


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio of each character bigram in random versus non-random strings."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the random versus non-random log ratio, in nats, for a token over ``ALPHABET``."""
        # Spark skips constant folding for in-memory rows and would parse the table on every lookup.
        table = typed_literal(self.log_ratios, "array<double>")
        return bind(table, lambda ratios: _sum_transition_scores(token, ratios))


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the random and non-random Markov chains on all ``(token, is_random)`` samples.

    Null tokens, null labels and bigrams outside the alphabet are ignored; duplicate rows are all
    counted. With no samples the two chains are identical, so no token is classified as random.
    """
    token_bigrams = regexp_extract_all(
        "token", lit(f"(?=([{TOKEN_CHARACTERS}]{{2}}))"), 1
    )
    bigrams = samples.select("is_random", explode(token_bigrams).alias("pair")).dropna()
    counts = {True: {}, False: {}}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    log_probs = zip(_log_probabilities(counts[True]), _log_probabilities(counts[False]))
    return SecretModel(
        tuple(round(random - non_random, 3) for random, non_random in log_probs)
    )


def generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``token`` rows from digests of ``range(count)``, in common key encodings."""
    hex_digest = sha2(col("id").cast("string"), 256)
    base64 = left(F.base64(unhex(hex_digest)), lit(40))
    url_safe = translate(base64, "+/", "-_")
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        left(hex_digest, lit(20)),
        base64,
        url_safe,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    return spark.range(count).select(explode(array(*encodings)).alias("token"))


def generate_identifiers(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` three-word identifiers per common naming style, as ``token`` rows."""
    vocabulary = typed_literal(IDENTIFIER_WORDS, "array<string>")
    word_indices = [
        pmod(F.hash("id", lit(position)), size(vocabulary)) for position in range(3)
    ]
    parts = [vocabulary[index] for index in word_indices]
    number = (col("id") % F.pow(lit(10), col("id") % 4 + 1)).cast("int").cast("string")
    styles = [
        concat_ws("_", *parts),
        upper(concat_ws("_", *parts)),
        concat(parts[0], *map(initcap, parts[1:])),
        concat(*map(initcap, parts), number),
        concat_ws("-", parts[0], number, *parts[1:]),
        concat_ws("/", parts[0], concat(*parts[1:]), number),
    ]
    return spark.range(count).select(explode(array(*styles)).alias("token"))


def build_training_samples(docs: DataFrame, samples_per_style: int = 5000) -> DataFrame:
    """Build training samples for an unlabelled corpus, with ``samples_per_style`` in each style.

    Encoded digests are labelled random. Generated identifiers are labelled non-random, as is a
    seeded sample of the corpus's distinct long words, so the model learns its languages' spelling.
    """
    long_words = regexp_extract_all(
        "text", lit(r"(?<!\w)[A-Za-z][a-z]{11,40}+(?!\w)"), 0
    )
    vocabulary = materialize(docs.select(explode(long_words).alias("token")).distinct())
    spark = docs.sparkSession
    negative_samples = sample_by_hash(vocabulary, "token", 4 * samples_per_style).union(
        generate_identifiers(spark, samples_per_style)
    )
    return negative_samples.withColumn("is_random", lit(False)).union(
        generate_random_strings(spark, samples_per_style).withColumn(
            "is_random", lit(True)
        )
    )
