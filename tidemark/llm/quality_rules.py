"""Quality rules on texts, kept as a ledger of measurements and failure bits.

Every rule is evaluated once. A row of the ledger holds what was measured on a text and
one number whose bits say which rules it fails. A policy is a set of rules, again as
bits: whether it keeps a text, and what would change without one of its rules, follows
from the ledger alone, without reading any text again. All of it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules by name, each true for texts that fail it. A rule's bit is its place in this list,
# so new rules go to the end and ledgers written before stay readable.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 1 AND 10 * n_dup_lines > 3 * n_lines",
}

# Policies by version: the rules whose failure drops a text.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "odd_word_length", "many_symbols", "repeated_lines"),
}

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5


def policy_bits(policy: tuple[str, ...], rules: dict[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(rules).index(name) for name in policy)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(words: str) -> Column:
    """The hash of every run of five words, from an array of word hashes."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    run = lambda all_words: F.transform(starts, lambda at: F.xxhash64(*(F.get(all_words, at + n) for n in range(_WINDOW))))
    return F.when(F.size(words) >= _WINDOW, _once(F.col(words), run))


def _repeated(runs: str) -> Column:
    """Where the runs that occur twice or more begin, in rising order; null if there are none.

    Equal runs lie side by side once they are sorted. Most texts have none and need no sorting.
    """
    placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    same = lambda one, other: F.coalesce(one["run"] == other["run"], F.lit(False))
    beside = lambda every: F.filter(
        every, lambda one, at: same(one, F.get(every, at - 1)) | same(one, F.get(every, at + 1))
    )
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.array_sort(_once(placed, beside)["at"]))


def _covered(places: str) -> Column:
    """How many words lie in runs that begin at the given places, in rising order."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-_WINDOW).alias("last"))
    add = lambda seen, at: F.struct(
        (seen["words"] + F.least(F.lit(_WINDOW), at - seen["last"])).alias("words"), at.alias("last")
    )
    return F.coalesce(F.aggregate(places, start, add, lambda seen: seen["words"]), F.lit(0).cast("long"))


def rule_ledger(
    documents: DataFrame, key: str = "doc_id", text: str = "text", rules: dict[str, str] = RULES
) -> DataFrame:
    """What every whole text measures and which rules it fails.

    Returns one row per input row: the key under its own name, ``n_words`` (words between
    ASCII white space), ``word_chars`` (their characters), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines that hold a word), ``n_dup_lines`` (those equal to an
    earlier one), ``n_repeat_words`` (words in runs of five that occur twice or more in the
    text, compared by 64-bit hashes) and ``failures``, a bit for each rule in order.

    Null and empty texts measure 0 everywhere. Keys may be null or repeated. An empty
    table gives an empty result, and other columns are ignored.
    """
    whole = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # Each step's arrays are columns of their own, so that no expression computes them again per word.
    split = whole.select(
        "key",
        F.array_remove(F.split("text", _SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    placed = hashed.withColumn("runs", _runs("hashes")).withColumn("places", _repeated("runs"))
    plain = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # A generated row, since a filter on plain columns would be pushed down and measure the text again.
    row = F.struct(*plain, _covered("places").alias("n_repeat_words"))
    measured = placed.select("key", F.inline(F.array(row)))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(rules.values())]
    failures = F.lit(0).cast("long")
    for bit in bits:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures).withColumnRenamed("key", key)


def passes(policy: tuple[str, ...], rules: dict[str, str] = RULES, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_bits(policy, rules))) == 0


def ablations(
    ledger: DataFrame, policies: dict[str, tuple[str, ...]] = POLICIES, rules: dict[str, str] = RULES
) -> DataFrame:
    """What each rule does within each policy, counted from the ledger's failure bits.

    Returns ``policy``, ``rule``, ``dropped`` (texts that the policy drops), ``failed``
    (texts that fail the rule) and ``only`` (texts that the policy would keep without
    the rule). An empty ledger gives zeros.
    """
    counts = []
    for bits in {policy_bits(policy, rules) for policy in policies.values()}:
        within = F.col("failures").bitwiseAND(F.lit(bits))
        counts.append(F.count_if(within != 0).alias(f"dropped_{bits}"))
        counts += [F.count_if(within == 1 << bit).alias(f"only_{bits}_{bit}") for bit in range(len(rules))]
    counts += [F.count_if(F.getbit("failures", F.lit(bit)) == 1).alias(f"failed_{bit}") for bit in range(len(rules))]
    rows = []
    for version, policy in policies.items():
        bits = policy_bits(policy, rules)
        for name in policy:
            bit = list(rules).index(name)
            rows.append(
                F.struct(
                    F.lit(version).alias("policy"),
                    F.lit(name).alias("rule"),
                    F.col(f"dropped_{bits}").alias("dropped"),
                    F.col(f"failed_{bit}").alias("failed"),
                    F.col(f"only_{bits}_{bit}").alias("only"),
                )
            )
    return ledger.agg(*counts).select(F.inline(F.array(*rows)))
