"""Secret scans: known secret formats plus strings that pass a battery of randomness tests.

Known formats are credential assignments, access-key ids and long hex strings.
Other candidates are long strings of letters, digits and the signs of base64.  Each gets an
inferred encoding (decimal, hex, base32 or base64), and three tests ask
whether its characters look drawn at random from that encoding's alphabet:

* chi-squared: are all characters of the alphabet about equally frequent?
* runs: does the string switch between the alphabet's halves as often as chance has it?
* serial correlation: are neighbouring characters unrelated?

Fisher's method joins the three p-values.  Short strings carry little
evidence, so reporting is decided per encoding and length class: p-values of
truly random strings are spread evenly, which tells how many of the class are
random, and the cut-off is the lowest at which the estimated share of ordinary
strings among the reported ones stays under ``max_false_share``.  A class with too
few candidates for that estimate has a fixed cut-off.

All of it is column expressions; only one histogram of p-values per class
(a fixed number of rows) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm._text import let, text_or_empty

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_MIN = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# At least 20 characters with the padding.  "=" only ends a candidate, so that in NAME=value the value is tested alone.
PADDING = r"={1,6}(?![A-Za-z0-9+/_=-])"
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{{20,}}+|(?=[A-Za-z0-9+/_=-]{{20}})[A-Za-z0-9+/_-]{{14,19}}(?={PADDING}))(?:{PADDING})?"

KINDS = ("assign", "access", "hex", "random")
# Alphabets in code order, by inferred encoding; base64 covers its URL-safe form too.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
P_BINS = 20
LENGTH_CLASSES = (20, 28, 40, 64, 128)
PLACEHOLDER = "<secret>"


def _spans(text: Column, pattern: str, kind: str, value_min: int = 0) -> Column:
    """Spans (start, end, kind number, matched text) of a pattern, in code points.

    The text between matches comes from splitting at the same pattern, so adding up
    lengths gives each match's place.
    """
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")

    def placed(hits: Column, pieces: Column, values: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(acc: Column, x: Column) -> Column:
            begin = acc["at"] + F.length(x["piece"])
            end = begin + F.length(x["hit"])
            span = F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), x["hit"].alias("value"))
            return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= value_min, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

        rows = F.transform(hits, lambda hit, i: F.struct(hit.alias("hit"), F.get(pieces, i).alias("piece"), F.get(values, i).alias("value")))
        return F.aggregate(rows, start, step, lambda acc: acc["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(hits: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if value_min else hits
        parts = F.struct(hits.alias("hits"), F.split(text, pattern, -1).alias("pieces"), values.alias("values"))
        return F.when(F.size(hits) == 0, empty).otherwise(let(parts, lambda p: placed(p["hits"], p["pieces"], p["values"])))

    return let(found, located)


def known_spans(text: Column) -> Column:
    """Spans of the known formats by start, then kind."""
    found = F.concat(_spans(text, ASSIGN, "assign", ASSIGN_VALUE_MIN), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    return F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))


def _upper_tail(z: Column) -> Column:
    """Normal upper-tail probability (logistic approximation, error under 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.07056 * z * z * z, F.lit(-700.0)), F.lit(700.0))))


def randomness(value: Column) -> Column:
    """Struct of encoding, length class and the battery's joint p-value for one candidate string."""
    encoding = F.when(value.rlike("^[0-9]+$"), "decimal").when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(value.rlike("^[A-Z2-7]+=*$"), "base32").otherwise("base64")
    alphabet = lambda change: F.element_at(F.create_map(*[F.lit(x) for k, v in ALPHABETS.items() for x in (k, change(v))]), encoding)
    # Random strings that happen to have no digit are spread evenly over the rest of the alphabet.
    letters = F.when(value.rlike("[0-9]"), alphabet(str)).otherwise(alphabet(lambda v: "".join(c for c in v if not c.isdigit()) or v))
    plain = F.when(encoding == "hex", F.lower(value)).otherwise(F.translate(F.rtrim(value, F.lit("=")), "-_", "+/"))

    def battery(x: Column) -> Column:
        chars, m = F.split(x["plain"], ""), F.length(x["letters"]).cast("double")
        codes = F.transform(chars, lambda c: F.instr(x["letters"], c).cast("double") - 1)
        n = F.greatest(F.size(chars).cast("double"), F.lit(2.0))
        squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(F.length(x["plain"]) - F.length(F.replace(x["plain"], c, F.lit(""))), F.lit(2.0)))
        chi = (m / n * squares - n - (m - 1)) / F.sqrt(2 * (m - 1) * (1 - 1 / n))
        switches = F.aggregate(
            F.transform(codes, lambda c, i: ((c >= m / 2) != (F.get(codes, i - 1) >= m / 2)).cast("double")), F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0))
        )
        runs = F.abs(switches - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (m - 1) / 2, (m * m - 1) / 12
        product = F.aggregate(
            F.transform(codes, lambda c, i: (c - middle) * (F.get(codes, i - 1) - middle)), F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0))
        )
        serial = F.abs(product) / (spread * F.sqrt(n - 1))
        ps = [_upper_tail(chi), F.least(2 * _upper_tail(runs), F.lit(1.0)), F.least(2 * _upper_tail(serial), F.lit(1.0))]
        half = -sum(F.log(F.greatest(p, F.lit(1e-300))) for p in ps)  # half of Fisher's statistic, six degrees of freedom
        return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))

    length_class = F.lit(0)
    for c in LENGTH_CLASSES:
        length_class = length_class + (F.length(value) >= c).cast("int")
    return F.struct(
        # Most strings without a digit are ordinary names; apart, they do not raise the cut-off of the others.
        F.concat_ws(":", encoding, length_class, F.when(~value.rlike("[0-9]"), "letters")).alias("group"),
        let(F.struct(letters.alias("letters"), plain.alias("plain")), battery).alias("p"),
    )


def _candidates(text: Column) -> Column:
    """Candidate strings with their span and test results."""
    found = F.filter(_spans(text, CANDIDATE, "random"), lambda s: s["value"].rlike("[0-9A-Za-z]"))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), randomness(s["value"]).alias("test")))


def random_cutoffs(docs: DataFrame, max_false_share: float = 0.1) -> dict[str, float]:
    """Lowest joint p-value to report, per encoding and length class, from every candidate of all documents.

    Classes in which no cut-off keeps the estimated share of ordinary strings under
    ``max_false_share`` are left out: nothing of theirs is reported.  Random strings have
    evenly spread p-values, so those above a half tell how many there are.  One more than
    seen is assumed, so that the only secret of its kind is reported wherever its p-value lies.
    """
    tests = docs.select(F.explode(F.transform(_candidates(text_or_empty("text")), lambda c: c["test"])).alias("t"))
    counted = (
        tests.select(F.col("t.group").alias("group"), F.least(F.floor(F.col("t.p") * P_BINS), F.lit(P_BINS - 1)).alias("bin"))
        .groupBy("group", "bin")
        .count()
        .collect()
    )
    cutoffs = {}
    for group in sorted({r["group"] for r in counted}):
        bins = [0] * P_BINS
        for r in counted:
            if r["group"] == group:
                bins[r["bin"]] += r["count"]
        evenly = (sum(bins[P_BINS // 2 :]) + 1) / (P_BINS - P_BINS // 2)  # random strings per bin
        for first in range(1, P_BINS):
            reported = sum(bins[first:])
            if reported and (reported - evenly * (P_BINS - first)) / reported <= max_false_share:
                cutoffs[group] = first / P_BINS
                break
    return cutoffs


def secret_spans(text: Column, cutoffs: dict[str, float]) -> Column:
    """All spans (start, kind, end) by start, then kind: known formats, and random strings apart from those."""
    known = known_spans(text)
    if not cutoffs:
        return known
    limit = F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair])

    def joined(base: Column) -> Column:
        passed = F.filter(
            _candidates(text),
            lambda c: F.coalesce(c["test"]["p"] >= F.element_at(limit, c["test"]["group"]), F.lit(False))
            & ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])),
        )
        random = F.transform(passed, lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["end"].alias("end")))
        return F.array_sort(F.concat(base, random))

    return let(known, joined)


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_documents(docs: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, counts per known format, the digest of the known spans, and all spans.

    A null or empty text has no spans; its digest is that of the empty string.
    """
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return docs.select("doc_id", secret_spans(text_or_empty("text"), cutoffs).alias("found")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(F.filter("found", lambda s: s["kind"] != KINDS.index("random"))), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span (overlapping ones together) replaced by a placeholder."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], between, F.lit(PLACEHOLDER))).otherwise(acc["out"]).alias("out"),
        )

    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def redact_documents(docs: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
    """The documents with secrets replaced in ``text`` and ``n_chars`` (where present) brought up to date."""
    row = F.struct("*").alias("row")
    found = docs.select(row, secret_spans(text_or_empty("text"), cutoffs).alias("found"))
    cleaned = found.select("row", redact(F.col("row.text"), F.col("found")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return cleaned.select(*[(changed[c] if changed.get(c) is not None else F.col("row").getField(c)).alias(c) for c in docs.columns])
