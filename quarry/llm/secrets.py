"""Find and mask secrets in whole documents with SQL functions only.

Three patterns find assignments, access keys and long hex strings. Beyond them, long
runs of key characters are candidates: a window slides over each, the counts of its
characters follow every step by one entering and one leaving character, and a run whose
window reaches the Shannon entropy set for its alphabet is a secret. Allow-list patterns
(placeholders, alphabets, rulers, paths) take out only what they match: a part beside it
that is long enough for a candidate is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, number of the group that holds the secret itself, its least length.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# The same strings where only long ones matter, for a quick look at the text.
QUICK = {"hex": r"[0-9a-f]{24}", "access": "AKIA[A-Z0-9]{16}"}
LEAST = 24
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{LEAST},}}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# Placeholders and alphabets, the sample key of a cloud provider's manual, lists of words, rulers, paths.
ALLOWED = (r"(?i:example|sample|dummy|placeholder|changeme|your[_-]|abcdefgh|01234567|12345678|xxxx|0000000)|"
           r"wJalrXUtnFEMI/K7MDENG/bPxRfiCY|^[a-z]+(?:[/_-][a-z]+)+$|([+/_-])\1{3,}|"
           r"(?:[A-Z]?[a-z]{2,}[/_-]+){2,}[A-Z]?[a-z]{2,}")
# Runs that the patterns above report by themselves.
REPORTED = r"^[0-9a-f]+$|^AKIA[A-Z0-9]+$"
WINDOW = 20
# Bits per character that the fullest window must reach, by alphabet; the first that fits counts.
# Of random runs of LEAST characters, 1 in 200 stays below.
LIMITS = ((r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.98), (r"^[0-9a-fA-F]+$", 3.22), (r"^(?:[a-z]+|[A-Z]+)$", 3.28),
          (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 3.48), (r"^[A-Za-z]+$", 3.62), ("", 3.68))


def _bits(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)).cast("double"))


def peak_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters of ``run``; 0 if it is shorter."""
    chars = F.transform(F.split(run, "", -1), lambda c: F.instr(F.lit(ALPHABET), c))
    codes = F.filter(chars, lambda c: c > 0)
    # Each step is a character's number: negative when it leaves the window, positive when it enters.
    leaving = F.concat(F.array_repeat(F.lit(0), window), codes)
    steps = F.filter(F.flatten(F.zip_with(leaving, codes, lambda old, new: F.array(-old, new))),
                     lambda c: c.isNotNull() & (c != 0))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0).alias("size"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))

    def follow(state: Column, step: Column) -> Column:
        change = F.signum(step).cast("int")
        old = F.get(state.counts, F.abs(step) - 1)
        size = state["size"] + change
        total = state.total + _bits(old + change) - _bits(old)
        counts = F.transform(state.counts, lambda c, i: F.when(i == F.abs(step) - 1, c + change).otherwise(c))
        entropy = F.log2(F.lit(float(window))) - total / window
        return F.struct(counts.alias("counts"), size.alias("size"), total.alias("total"),
                        F.when(size == window, F.greatest(state.best, entropy)).otherwise(state.best).alias("best"))

    return F.aggregate(steps, start, follow, lambda s: s.best)


def is_random(run: Column) -> Column:
    """True for candidate runs with a part off the allow-list that is random enough for its alphabet."""
    def reaches(part: Column) -> Column:
        limit = F.coalesce(*[F.when(part.rlike(alphabet), bits) for alphabet, bits in LIMITS])
        return (F.char_length(part) >= LEAST) & (peak_entropy(part) >= limit)

    return ~run.rlike(REPORTED) & F.exists(F.split(run, ALLOWED, -1), reaches)


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of a pattern: each whole match, its secret part and if it counts."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind == "entropy":
        return F.transform(whole, lambda m: F.struct(m.alias("match"), m.alias("value"), is_random(m).alias("counts")))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.zip_with(whole, value, lambda m, v: F.struct(
        m.alias("match"), v.alias("value"), (F.char_length(v if group else m) >= least).alias("counts")))


def _all_patterns() -> list[tuple[str, str, int, int]]:
    return [*PATTERNS, ("entropy", CANDIDATE, 0, 0)]


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind, as code points from 0, end exclusive.

    The text between matches and the matches themselves add up to the positions.
    """
    gaps, found = F.split(text, pattern, -1), _matches(text, kind, pattern, group, least)
    shape = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("out"))

    def follow(state: Column, part: Column) -> Column:
        begin = state.at + F.char_length(part.gap)
        end = begin + F.char_length(part.found.match)
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
                        F.lit(kind).alias("kind"), part.found.value.alias("value"))
        return F.struct(end.alias("at"), F.when(part.found.counts, F.concat(state.out, F.array(span)))
                        .otherwise(state.out).alias("out"))

    parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
    spans = F.aggregate(parts, start, follow, lambda s: s.out)
    return F.when(text.rlike(QUICK.get(kind, pattern)), spans).otherwise(F.array().cast(shape))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets`` of every row: spans (start, end, kind, value) in text order.

    Kinds are those of PATTERNS and ``entropy``. One row per input row; NULL and empty texts have none.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = source.select("id", *[_spans(F.col("text"), i, *p).alias(p[0]) for i, p in enumerate(_all_patterns())])
    return found.select(F.col("id").alias(id_col),
                        F.array_sort(F.concat(*[F.col(p[0]) for p in _all_patterns()])).alias("secrets"))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with the secret part of every finding replaced by ``mask``.

    NULL texts stay NULL; a text without secrets is unchanged.
    """
    text = F.col(text_col)
    for kind, pattern, group, least in _all_patterns():
        def hide(gap: Column, m: Column) -> Column:
            prefix = F.expr("''") if not group else F.substring(m.match, F.lit(1), F.char_length(m.match) - F.char_length(m.value))
            return F.concat(gap, F.when(m.counts, F.concat(prefix, F.lit(mask))).otherwise(F.coalesce(m.match, F.lit(""))))

        pieces = F.zip_with(F.split(text, pattern, -1), _matches(text, kind, pattern, group, least), hide)
        docs = docs.withColumn(text_col, F.when(text.rlike(QUICK.get(kind, pattern)), F.array_join(pieces, ""))
                               .otherwise(text))
    return docs
