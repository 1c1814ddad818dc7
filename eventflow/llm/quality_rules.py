"""Quality rules for documents and for the hosts they come from.

A document fails the rules when it has few words or repeats itself. A host's failure rate from
a few documents says little, so it is shrunk towards the rates of all hosts: these are taken as
draws from a beta distribution, fitted to their mean and spread, which then serves as the prior
for each host. A host whose shrunk rate is too high loses all its documents.

Everything is built-in Spark SQL; texts are read once and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import free_name, saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8
WINDOW_WORDS = 3
_SPACE = "[\\x20\\x09-\\x0D]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in ``words``.

    Windows are compared by a 64-bit hash whose lower bits give way to the window's position,
    so that one sort of plain numbers brings equal windows together. Different windows may
    share a hash, so those next to each other are then compared word by word."""

    def starts(mask: Column) -> Column:
        """First words of the repeated windows; the bits of ``mask`` hold the hash."""
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(mask) == 0, F.lit(False))
        word = lambda x, k: F.get(words, x.bitwiseAND(F.bitwise_not(mask)).cast("int") + k)
        equal = lambda a, b: reduce(Column.__and__, (word(a, k) == word(b, k) for k in range(WINDOW_WORDS)), same(a, b))

        def repeated(order: Column, x: Column, i: Column) -> Column:
            near = lambda test, k: test(x, F.get(order, i - k)) | test(x, F.get(order, i + k))
            # An equal window is further off only if others with the same hash lie between.
            further = near(same, 2) & F.exists(order, lambda y: (x != y) & equal(x, y))
            return near(same, 1) & (near(equal, 1) | further)

        hashed = F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))).bitwiseAND(mask).bitwiseOR(i.cast("long")),
        )
        found = _let(
            F.sort_array(hashed),
            lambda order: F.filter(order, lambda x, i: repeated(order, x, i)),
        )
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.bitwise_not(mask))))

    slots = F.pow(F.lit(2), F.ceil(F.log2(F.size(words)))).cast("long")
    covered = F.aggregate(
        _let(-slots, starts),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW_WORDS).cast("long").alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(F.lit(WINDOW_WORDS), at - done["last"])).alias("n"), at.alias("last")),
        lambda done: done["n"],
    )
    return F.when(F.size(words) > WINDOW_WORDS, covered).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct ``name`` of what the rules count in ``text``: words and their
    characters, symbols, repeated lines, words in repeated windows, and whether the document
    fails. A null text has no words, and so fails."""
    text, words = F.coalesce("text", F.lit("")), free_name(docs, "words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.withColumn(words, F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
        "n_repeat_words": repeated_words(F.col(words)),
    }
    measured = split.withColumn(name, F.struct(*(c.cast("long").alias(n) for n, c in counts.items()))).drop(words)
    n_words, repeated = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return measured.withColumn(name, F.col(name).withField("base_failed", failed))


def failing_hosts(measured: DataFrame, name: str, host: str = "source") -> DataFrame:
    """Hosts whose shrunk failure rate is above ``MAX_HOST_FAILURE_RATE``, in column ``host``,
    with their documents, failures and that rate. Documents without a host form none."""
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
    hosts = saved(hosts.agg(F.count("*").alias("n"), F.count_if(F.col(f"{name}.base_failed")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if mean is None or not 0 < mean < 1:
        a, b = (mean or 0.0), 1 - (mean or 0.0)
    else:
        # Rates also spread by chance, more so for small hosts; the prior states the rest.
        between = max(spread - mean * (1 - mean) * chance, 1e-6)
        weight = max(mean * (1 - mean) / between - 1, 1.0)
        a, b = mean * weight, (1 - mean) * weight
    shrunk = (F.col("failures") + a) / (F.col("n") + a + b)
    return hosts.withColumn("rate", shrunk).where(F.col("rate") > MAX_HOST_FAILURE_RATE)


def judge(measured: DataFrame, name: str, host: str = "source") -> DataFrame:
    """Measured documents with the field ``kept``: false if the document fails by itself or
    its host does."""
    failing = saved(failing_hosts(measured, name, host).select(F.col("host").alias(free_name(measured, "host"))), "failing-hosts")
    (key,) = failing.columns
    joined = measured.join(failing, measured[host] == failing[key], "left")
    return joined.withColumn(name, F.col(name).withField("kept", ~F.col(f"{name}.base_failed") & F.col(key).isNull())).drop(key)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without those that fail the rules or come from a failing host."""
    name = free_name(docs, "quality")
    measured = saved(measure(docs, name), "quality")
    return judge(measured, name).where(F.col(f"{name}.kept")).select(*docs.columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules count in each document, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    measured = saved(measure(docs, "quality").drop("text"), "quality")
    return judge(measured, "quality").select("doc_id", "quality.*")
