"""Quality rules with risk-controlled thresholds.

Texts are measured by built-in functions only. Fixed rules reject the plainly unusable ones.
For the other measures, the cutoffs come from labelled documents, within each stratum of text
length. An exact binomial bound says how many of a stratum's good documents may reach the
rejected values while all its rules together stay within the allowed false-rejection rate; each
rule takes its share of them from the top of its measure. Such cuts are distribution-free
tolerance limits, so rules need no bound of their own. Strata with too few good documents for
every rule to have a cutoff are joined with their neighbour.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Word counts at which a new stratum begins.
STRATA = (0, 200, 1000)
#: Measures between 0 and 1 of which a high value speaks against a text.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
STEPS = 200


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Windows are sorted by hash with their position in the low bits, so equal ones become
    neighbours; neighbours with equal hashes are confirmed on the words themselves.
    """
    def count(ws: Column, mask: Column) -> Column:
        def window(i: Column) -> Column:
            return F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))

        coded = F.transform(
            F.sequence(F.lit(0), F.size(ws) - 3), lambda i: window(i).bitwiseOR(mask).bitwiseXOR(mask).bitwiseOR(i.cast("long"))
        )

        def same(a: Column, b: Column) -> Column:
            x, y = a.bitwiseAND(mask).cast("int"), b.bitwiseAND(mask).cast("int")
            near = a.bitwiseOR(mask) == b.bitwiseOR(mask)
            return F.coalesce(near & (F.slice(ws, x + 1, 3) == F.slice(ws, y + 1, 3)), F.lit(False))

        def covered(order: Column) -> Column:
            repeated = F.filter(order, lambda v, k: same(v, F.get(order, k + 1)) | same(v, F.get(order, k - 1)))
            starts = F.sort_array(F.transform(repeated, lambda v: v.bitwiseAND(mask)))
            three = F.lit(3).cast("long")
            return _let(starts, lambda s: F.aggregate(
                F.transform(s, lambda v, k: F.least(three, F.coalesce(F.get(s, k + 1) - v, three))),
                F.lit(0).cast("long"), lambda total, v: total + v,
            ))

        return _let(F.sort_array(coded), covered)

    def with_mask(ws: Column) -> Column:
        positions = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(ws).cast("double") + 1))).cast("long") - 1
        return F.when(F.size(ws) < 4, F.lit(0).cast("long")).otherwise(_let(positions, lambda mask: count(ws, mask)))

    return _let(words, with_mask)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over every whole text: ``(id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)``.

    Words are runs of characters other than ASCII white space; a null text has none. Lines end
    at line feeds and count if they have a word; a duplicate equals an earlier line.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = _let(words, lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), _repeated_window_words(ws).alias("n_repeat_words")))
    of_lines = _let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    measured = docs.select(
        F.col(id_column), counts.alias("words_"), of_lines.alias("lines_"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    return measured.select(id_column, "words_.n_words", "word_chars", "n_symbols", "lines_.n_lines", "lines_.n_dup_lines", "words_.n_repeat_words")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    return sum(((F.col("n_words") >= start).cast("int") for start in STRATA[1:]), F.lit(0))


def binomial_tail(n: int, k: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), through the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_part(b, a, 1 - x)
    return _beta_part(a, b, x)


def _beta_part(a: float, b: float, x: float) -> float:
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or 1e-300)
    value = d
    for m in range(1, 10_000):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + step * d or 1e-300)
            c = 1 + step / c or 1e-300
            value *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return front * value


def provable(n: int, risk: float, doubt: float) -> int:
    """How many of ``n`` good texts may lie at or beyond the cutoffs while the rate beyond them is proved to be within ``risk``."""
    low, high = 0, n
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if binomial_tail(n, middle - 1, risk) <= doubt else (low, middle - 1)
    return low


def joined_strata(sizes: list[int], risk: float, doubt: float) -> list[list[int]]:
    """Neighbouring strata joined until each group can prove a cutoff for every rule, or one group is left.

    ``sizes`` are the numbers of good texts. The doubt is divided among the groups.
    """
    groups = [[level] for level in range(len(sizes))]

    def size(group: list[int]) -> int:
        return sum(sizes[level] for level in group)

    while len(groups) > 1:
        smallest = min(range(len(groups)), key=lambda i: size(groups[i]))
        if provable(size(groups[smallest]), risk, doubt / len(groups)) >= len(RULES):
            break
        near = min((i for i in (smallest - 1, smallest + 1) if 0 <= i < len(groups)), key=lambda i: size(groups[i]))
        first = min(smallest, near)
        groups[first : first + 2] = [groups[first] + groups[first + 1]]
    return groups


def cutoffs(good: DataFrame, max_false_rejection: float, confidence: float) -> dict[tuple[int, str], float]:
    """The highest accepted value per ``(stratum, rule)``, from measures of documents known to be good.

    The allowed rate holds for all rules together. If all documents together are too few to prove
    it, there are no cutoffs. Only a histogram of fixed size leaves the cluster.
    """
    steps = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.least(F.lit(STEPS), F.ceil(F.expr(value) * STEPS)).cast("int").alias("step"))
        for name, value in RULES.items()
    ]))
    counted = good.select(stratum().alias("stratum"), steps.alias("at")).groupBy("stratum", "at.rule", "at.step").count().collect()
    histogram = {(row["stratum"], row["rule"], row["step"]): row["count"] for row in counted}
    sizes = [sum(n for (level, rule, _), n in histogram.items() if level == at and rule == next(iter(RULES))) for at in range(len(STRATA))]
    groups = joined_strata(sizes, max_false_rejection, 1 - confidence)
    found = {}
    for group in groups:
        allowed = provable(sum(sizes[level] for level in group), max_false_rejection, (1 - confidence) / len(groups))
        for place, rule in enumerate(RULES):
            share = (allowed + len(RULES) - 1 - place) // len(RULES)
            step, reached = STEPS + 1, 0
            while share and reached < share:
                step -= 1
                reached += sum(histogram.get((level, rule, step), 0) for level in group)
            if share:
                found.update({(level, rule): step / STEPS for level in group})
    return found


def judge(
    docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, confidence: float = 0.95, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``measure`` for every document, with ``base_failed``, ``kept`` and the ``reasons`` against it.

    ``labels(id, good)`` marks holdout documents as good or not; null marks are ignored. Of good
    documents, at most ``max_false_rejection`` are lost to the learned cutoffs in each stratum
    (joined ones count as one), with the given confidence. Rows with null or repeated ids are judged like any others.
    """
    shared_dir(docs.sparkSession)
    measured = measure(docs, id_column, text_column).checkpoint()
    good = labels.where("good").select(id_column).distinct()
    learned = cutoffs(measured.where(~base_failed()).join(good, id_column, "left_semi"), max_false_rejection, confidence)
    reasons = [
        F.when((stratum() == level) & (F.expr(RULES[rule]) > limit), F.lit(rule)) for (level, rule), limit in sorted(learned.items())
    ]
    judged = measured.withColumns({"base_failed": base_failed(), "reasons": F.array_compact(F.array(F.lit(None).cast("string"), *reasons))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
