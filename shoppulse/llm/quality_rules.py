"""Text quality rules whose cutoffs are chosen under a guarantee.

Each rule compares one share of a text, such as symbols per character, with a
cutoff.  Cutoffs are picked on labelled texts, separately for each length band.
Those of a band are allowed only if an exact binomial bound shows that together
they reject at most a set share of its good texts.  The error level is divided by
the number of combinations that could have been picked, so the guarantee holds
for whichever was.  A band with too few
good texts to prove a cutoff has none, and the rules reject nothing there.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoppulse import session
from shoppulse.llm.common import WHITE, WORD

#: Share that each rule measures, from the columns of ``text_counts``.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
#: Cutoffs tried for every rule: a text fails if its share is larger.
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8)
#: Length bands by number of words: the smallest of each.
BANDS = (0, 50, 200, 1000)
#: Largest share of good texts of a band that all rules together may reject, and the chance that any band breaks this.
MAX_FALSE_REJECTION = 0.01
ERROR = 0.05
#: Words in a window that is looked up again in the same text.
WINDOW = 5


def _repeated_words() -> str:
    """Words covered by windows that occur twice or more, as SQL over the array ``words``.

    Sorting the window hashes with their positions puts equal windows side by
    side.  Texts without a repeated window skip that.
    """
    window = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    sorted_keys = "sort_array(transform(windows, (k, i) -> struct(k, i)))"
    repeats = ("transform(filter(s, (x, j) -> (j > 0 and s[greatest(j - 1, 0)].k = x.k)"
               " or (j < size(s) - 1 and s[least(j + 1, size(s) - 1)].k = x.k)), x -> x.i)")
    covered = (f"aggregate(sort_array({repeats}), struct(0 as upto, 0 as n), (a, i) -> "
               f"struct(i + {WINDOW} as upto, a.n + i + {WINDOW} - greatest(a.upto, i) as n), a -> a.n)")
    return (f"transform(array(if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), "
            f"i -> xxhash64({window})))), windows -> if(size(array_distinct(windows)) = size(windows), 0, "
            f"transform(array({sorted_keys}), s -> {covered})[0]))[0]")


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts of every whole text: one row per row of ``documents``.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` (A-Z), ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words``
    (in five-word windows that occur twice or more, the first included).  A null
    text has none of them.
    """
    def without(pattern: str) -> Column:
        return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))

    white = "".join(f"\\u{ord(c):04X}" for c in WHITE)
    lines = F.expr(f"filter(split(text, '\\n', -1), x -> length(trim(BOTH '{white}' FROM x)) > 0)")
    return (documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .select("doc_id", without("[#*$%&|<>]+").alias("n_symbols"), without("[A-Z]+").alias("n_capitals"),
                    lines.alias("lines"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
            .select("doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                    "n_symbols", "n_capitals", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                    F.expr(_repeated_words()).alias("n_repeat_words"))
            .select("doc_id", *[F.col(c).cast("long") for c in (
                "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")]))


def _band() -> Column:
    return F.expr(f"size(filter(array({', '.join(map(str, BANDS))}), b -> n_words >= b))")


def _share(rule: str) -> Column:
    top, bottom = RULES[rule].split(" / ")
    return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))


def within_risk(rejected: str, tried: str, risk: float, error: str) -> Column:
    """True if ``rejected`` of ``tried`` shows that the true share is at most ``risk``.

    The chance of so few or fewer rejections at a share of ``risk`` is summed
    exactly, term by term from its logarithm, and must not exceed ``error``.
    """
    term = f"a.term + ln(({tried} - i) / (i + 1D)) + ln({risk}D / {1 - risk}D)"
    chance = (f"aggregate(sequence(0L, {rejected}), struct({tried} * ln({1 - risk}D) as term, 0D as total), "
              f"(a, i) -> struct(if(i < {tried}, {term}, a.term) as term, a.total + exp(a.term) as total), a -> a.total)")
    return F.expr(f"if({tried} = 0 or {rejected} >= {tried} * {risk}D, false, {chance} <= {error})")


def choose_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = MAX_FALSE_REJECTION,
                   error: float = ERROR) -> DataFrame:
    """``band, rule, cutoff``: at most one cutoff per length band and rule.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad).  Among the cutoffs of a
    rule that the bound allows by themselves, the one that separates bad from good
    texts best is taken, the larger one on ties, and none if it rejects no bad
    text.  Of a band's rules, the best ones stay as far as their joint rejections
    keep to ``risk``.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where(
        "quality in (0, 1)").dropDuplicates(["doc_id"])
    passed = f"size(filter(array({', '.join(f'{c}D' for c in CUTOFFS)}), c -> share > c))"
    labelled = counts.join(known, "doc_id")
    rows = (labelled.select(
        _band().alias("band"), "quality",
        F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), _share(r))])).alias("rule", "share"))
        .groupBy("band", "rule", F.expr(passed).alias("passed"))
        .agg(F.count(F.when(F.col("quality") == 1, 1)).alias("good"), F.count(F.when(F.col("quality") == 0, 1)).alias("bad")))
    # From here on there are at most bands x rules x cutoffs rows, however many texts were counted.
    tried = (rows.select("*", F.explode(F.expr(f"sequence(1, {len(CUTOFFS)})")).alias("place"))
             .groupBy("band", "rule", "place").agg(
                 F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"),
                 F.sum(F.expr("if(passed >= place, good, 0)")).alias("lost"),
                 F.sum(F.expr("if(passed >= place, bad, 0)")).alias("caught")))
    level = error / (len(BANDS) * len(RULES) * len(CUTOFFS))
    gain = F.col("caught") / F.col("n_bad") - F.col("lost") / F.col("n_good")
    best = (tried.where("caught > 0").where(within_risk("lost", "n_good", risk, f"{level}D"))
            .groupBy("band", "rule").agg(F.max(F.struct(gain.alias("gain"), "place", "n_good")).alias("b"))
            .select("band", "rule", "b.n_good", F.element_at(F.array(*[F.lit(c) for c in CUTOFFS]), F.col("b.place")).alias("cutoff"),
                    F.row_number().over(Window.partitionBy("band").orderBy(F.desc("b.gain"), "rule")).alias("rank")))
    best = session.cut_lineage(best, "best-cutoffs")
    picked = best.groupBy("band").agg(F.map_from_entries(F.collect_list(F.struct("rule", F.struct("cutoff", "rank")))).alias("picked"))
    first_failed = F.array_min(F.array_compact(F.array(*[
        F.when(_share(r) > F.col("picked")[r]["cutoff"], F.col("picked")[r]["rank"]) for r in RULES])))
    lost = (labelled.where("quality = 1").withColumn("band", _band()).join(F.broadcast(picked), "band")  # a row per band
            .groupBy("band", first_failed.alias("first_failed")).count())
    joint = (best.select("band", "rank", "n_good").join(lost, "band", "left")
             .groupBy("band", "rank", "n_good").agg(F.sum(F.expr("if(first_failed <= rank, count, 0)")).alias("lost")))
    combinations = len(BANDS) * (len(CUTOFFS) + 1) ** len(RULES)
    allowed = (joint.where(within_risk("lost", "n_good", risk, f"{error / combinations}D"))
               .groupBy("band").agg(F.max("rank").alias("last")))
    return best.join(allowed, "band").where("rank <= last").select("band", "rule", "cutoff")


def apply_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of ``text_counts`` with ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated windows.  ``failed_rules`` names the rules whose cutoff
    the text exceeds, and ``kept`` holds if nothing failed.  Labels without
    text, and texts without label, are allowed; without labels only the base
    check rejects.
    """
    counts = session.cut_lineage(text_counts(documents), "text-counts")
    cutoffs = (choose_cutoffs(counts, labels).groupBy("band")
               .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    failed = F.array_compact(F.array(*[
        F.when(_share(r) > F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    return (counts.withColumn("band", _band()).join(F.broadcast(cutoffs), "band", "left")  # a row per band
            .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
            .withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("band", "cutoffs"))
