"""Quality rules: an ordered list of readable threshold rules learned from labelled documents.

Every document gets a few surface statistics (``with_statistics``).  Over
the labelled documents, ``learn_rules`` bins each statistic at quantiles and
counts good and bad documents per combination of bins.  Sequential covering
then grows one conjunction of thresholds at a time on two thirds of the
labelled documents, prunes it on the other third, and removes what it
covers.  The rules become one ordered Spark conditional expression
(``verdict``), so applying them is a plain projection.

Only counts per bin combination reach the driver: at most
``len(STATISTICS)``-dimensional cells of ``len(QUANTILES) + 1`` bins each,
and never more than there are labelled documents in the fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm._text import as_documents, let, text_or_empty, words

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
MIN_WORDS = 50

# Statistics the rules may test, each independent of the document's length.
STATISTICS = ("symbol_share", "capital_share", "repeat_share", "dup_line_share", "mean_word_chars")
QUANTILES = (0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.8, 0.85, 0.9, 0.95, 0.98)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = statistics.getField(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _count(text: Column, characters: str) -> Column:
    """How many characters of the given regex class the text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))).cast("long")


def _repeat_words(tokens: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice in the text."""
    hashed = F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    windows = F.slice(hashed, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = lambda rows, x, i: F.coalesce(x["h"] == F.get(rows, i)["h"], F.lit(False))
        repeated = let(ordered, lambda rows: F.filter(rows, lambda x, i: same(rows, x, i - 1) | same(rows, x, i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    # Most texts repeat no window, which a hash set tells faster than a sort.
    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def statistics(text: Column) -> Column:
    """Struct of counts and length-free shares for one text; all zero for an empty or null text."""

    def measured(bound: Column) -> Column:
        body, tokens = bound["text"], bound["words"]
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        counts = F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            _count(body, SYMBOLS).alias("n_symbols"),
            _count(body, CAPITALS).alias("n_capitals"),
            let(lines, lambda kept: F.struct((F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("dup"), F.size(kept).cast("long").alias("all"))).alias("lines"),
            _repeat_words(tokens).cast("long").alias("n_repeat_words"),
        )
        share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
        return let(
            counts,
            lambda c: F.struct(
                c["n_words"].alias("n_words"),
                c["word_chars"].alias("word_chars"),
                c["n_symbols"].alias("n_symbols"),
                c["lines"]["dup"].alias("n_dup_lines"),
                c["n_repeat_words"].alias("n_repeat_words"),
                share(c["n_symbols"], c["word_chars"]).alias("symbol_share"),
                share(c["n_capitals"], c["word_chars"]).alias("capital_share"),
                share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
                share(c["lines"]["dup"], c["lines"]["all"]).alias("dup_line_share"),
                share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            ),
        )

    body = text_or_empty(text)
    return let(F.struct(body.alias("text"), words(body).alias("words")), measured)


def base_failed(stats: Column) -> Column:
    """Fixed rules: fewer than 50 words, or over half of the words inside repeated 3-word windows."""
    return (stats["n_words"] < MIN_WORDS) | (stats["n_repeat_words"] * 100 > stats["n_words"] * 50)


def _covers(rule: Rule, bins: tuple[int, ...], cuts: dict[str, list[float]]) -> bool:
    """Whether a cell of bins lies wholly on the rule's side; bin b holds values above b of the cut points."""
    for c in rule:
        b, at = bins[STATISTICS.index(c.statistic)], cuts[c.statistic].index(c.threshold)
        if (b <= at) if c.above else (b > at):
            return False
    return True


def _counts(cells: list, rule: Rule, cuts: dict[str, list[float]]) -> tuple[int, int]:
    hit = [(bad, good) for bins, bad, good in cells if _covers(rule, bins, cuts)]
    return sum(b for b, _ in hit), sum(g for _, g in hit)


def cover(grow: list, prune: list, cuts: dict[str, list[float]], min_precision: float, min_covered: int) -> list[Rule]:
    """Sequential covering over cells (bins, bad count, good count): rules that single out bad documents, in order."""
    rules: list[Rule] = []
    candidates = [Condition(s, above, t) for s in STATISTICS for t in cuts[s] for above in (True, False)]
    precision = lambda bad, good: (bad + 1) / (bad + good + 2)
    while True:
        rule: Rule = ()
        left = grow
        while any(good for _, _, good in left):
            now = precision(*_counts(left, (), cuts))
            scored = [(c, *_counts(left, (c,), cuts)) for c in candidates if c not in rule]
            gains = [((precision(bad, good) - now) * bad, bad, c) for c, bad, good in scored if bad >= min_covered]
            gain, _, best = max(gains, key=lambda g: g[:2], default=(0, 0, None))
            if best is None or gain <= 0:
                break
            rule += (best,)
            left = [cell for cell in left if _covers((best,), cell[0], cuts)]
        # Pruning: drop last conditions for as long as the held-back documents don't get worse.
        while len(rule) > 1 and precision(*_counts(prune, rule[:-1], cuts)) >= precision(*_counts(prune, rule, cuts)):
            rule = rule[:-1]
        bad, good = map(sum, zip(_counts(grow, rule, cuts), _counts(prune, rule, cuts)))
        if not rule or bad < min_covered or bad < min_precision * (bad + good):
            return rules
        rules.append(rule)
        grow = [cell for cell in grow if not _covers(rule, cell[0], cuts)]
        prune = [cell for cell in prune if not _covers(rule, cell[0], cuts)]


def learn_rules(
    docs: DataFrame, labels: DataFrame, min_precision: float = 0.97, min_covered: int = 5, max_labelled: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (doc_id, quality: 1 good, 0 bad).

    About ``max_labelled`` labelled documents, drawn by a hash of their id, are
    enough to learn from; the rules then apply to every document.  Documents that
    the base rules reject teach nothing and are left out.  A rule is kept only when
    at least ``min_precision`` of the labelled documents it covers are bad, so clean
    documents stay.  Returns no rules when there are no labelled documents.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = max_labelled / max(1, marked.count())
    marked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)
    # The drawn texts are written first; else Spark would work out the statistics of every document before the join.
    drawn = docs.select("doc_id", "text").join(marked, "doc_id").select("quality", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"), "text").checkpoint()
    stats = (
        drawn.select("quality", "held_back", statistics(F.col("text")).alias("s"))
        .where(~base_failed(F.col("s")))
        .select("quality", "held_back", *[F.col("s").getField(s).alias(s) for s in STATISTICS])
        .checkpoint()
    )
    found = stats.agg(*[F.percentile_approx(s, list(QUANTILES), 1000).alias(s) for s in STATISTICS]).first()
    if found[0] is None:
        return []
    # Thresholds lie midway between neighbouring quantiles, not on values that documents have.
    levels = {s: sorted(set(found[s])) for s in STATISTICS}
    cuts = {s: sorted({(a + b) / 2 for a, b in zip(v, v[1:])}) for s, v in levels.items()}
    binned = [reduce(lambda a, t, s=s: a + (F.col(s) > t).cast("int"), cuts[s], F.lit(0)).alias(s) for s in STATISTICS]
    cells = (
        stats.select("quality", "held_back", *binned)
        .groupBy("held_back", *STATISTICS)
        .agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good"))
        .collect()
    )
    sides = {held: [(tuple(r[s] for s in STATISTICS), r["bad"], r["good"]) for r in sorted(cells) if r["held_back"] == held] for held in (False, True)}
    return cover(sides[False], sides[True], cuts, min_precision, min_covered)


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The rules as one ordered conditional: the number of the first rule that rejects the document, else null."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(reduce(Column.__and__, [c.column(stats) for c in rule]), F.lit(number)).otherwise(chosen)
    return chosen


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, the rejecting rule's number (null: none) and kept.

    Null and empty texts have no words and fail the base rules.  Repeated rows each get their own row.
    """
    s = F.col("s")
    return (
        docs.select("doc_id", statistics(F.col("text")).alias("s"))
        .select("doc_id", "s", base_failed(s).alias("base_failed"), verdict(rules, s).alias("rule"))
        .select(
            "doc_id",
            *[s.getField(c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            "base_failed",
            "rule",
            (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        )
    )


def keep_good_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base rules and every learned rule, with all their columns."""
    judged = docs.select(F.struct("*").alias("row"), statistics(F.col("text")).alias("s"))
    s = F.col("s")
    return as_documents(judged.where(~base_failed(s) & verdict(rules, s).isNull()), docs.columns)
