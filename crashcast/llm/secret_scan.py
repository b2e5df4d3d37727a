"""Find secrets in documents by known forms and by how random a token looks.

Known forms are matched by pattern.  Any other long token is tested for what keys
and hashes have in common: symbols of its encoding that are evenly used, in no
order.  Three tests of that hypothesis give one p-value, and tokens are ruled out
as not random under a false-discovery rate per encoding and length class, so that
at most that share of the ruled-out tokens of any length should be real secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import let, match_spans

ASSIGNMENT = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED_VALUE = (r"""(?s)^(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?(.*)$""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY = r"[0-9a-f]{24,}+"
TOKEN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"

#: Symbols of each encoding in value order, most specific first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "lower_letters": "abcdefghijklmnopqrstuvwxyz",
    "upper_letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Letters of a single case are tested from this length on.
ONE_CASE_FROM = 32
P_BINS = 400
BINS_PER_DECADE = 20
KINDS = ["assign", "access", "hex", "random"]


def known_spans(text: Column) -> dict[str, Column]:
    """Spans of the known forms: assigned values of 6 or more characters, access keys, hex keys."""
    value = lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED_VALUE, 1)) >= 6
    return {"assign": F.filter(match_spans(text, ASSIGNMENT), value),
            "access": match_spans(text, ACCESS_KEY), "hex": match_spans(text, HEX_KEY)}


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by the logistic approximation."""
    return F.lit(1.0) / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _two_sided(z: Column) -> Column:
    return F.least(F.lit(1.0), 2 * _upper_tail(F.abs(z)))


def randomness(values: Column, symbols: Column) -> Column:
    """Combined p-value that a token's symbol values, from 0 to ``symbols - 1``, are uniform and independent."""
    n = F.size(values).cast("double")
    squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda total, v: total
                          + F.pow(F.size(F.filter(values, lambda w: w == v)), F.lit(2)))
    even = (squares * symbols / n - n - (symbols - 1)) / F.sqrt(2 * (symbols - 1) * (1 - 1 / n))

    mean, variance = (symbols - 1) / 2, (symbols * symbols - 1) / 12
    pairs = F.arrays_zip(F.slice(values, F.lit(1), F.size(values) - 1).alias("a"),
                         F.slice(values, F.lit(2), F.size(values) - 1).alias("b"))
    start = F.struct(F.lit(0.0).alias("changes"), F.lit(0.0).alias("product"))
    walked = F.aggregate(pairs, start, lambda s, p: F.struct(
        (s["changes"] + F.when((p["a"] > mean) != (p["b"] > mean), 1.0).otherwise(0.0)).alias("changes"),
        (s["product"] + (p["a"] - mean) * (p["b"] - mean)).alias("product")))

    def combine(walk: Column) -> Column:
        runs = (walk["changes"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = walk["product"] / variance / F.sqrt(n - 1)
        # Fisher's combination of three p-values: half the chi-squared statistic has this tail.
        tests = F.array(_upper_tail(even), _two_sided(runs), _two_sided(serial))
        return let(F.aggregate(tests, F.lit(0.0), lambda x, p: x - F.log(F.greatest(p, F.lit(1e-300)))),
                   lambda x: F.exp(-x) * (1 + x + x * x / 2))

    return let(walked, combine)


def candidate_tokens(text: Column) -> Column:
    """Long tokens with encoding, length class and binned p-value.

    Numbers are left out, and so are letters of one case below ``ONE_CASE_FROM``: so few
    letters cannot tell a key from a long word.  Gives ``array<struct<start, end, encoding, size, bin>>``; bin 0 holds p-values near 1.
    """
    testable = f"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z].*[A-Z]|[A-Z].*[a-z]|[A-Za-z]{{{ONE_CASE_FROM}}}"

    def score(span: Column) -> Column:
        return let(F.translate(F.rtrim(span["match"], F.lit("=")), "-_", "+/"), lambda plain: let(
            F.coalesce(*(F.when(F.translate(plain, symbols, "") == "", F.struct(
                F.lit(name).alias("name"), F.lit(symbols).alias("symbols"))) for name, symbols in ENCODINGS.items())),
            lambda encoding: tested(span, plain, encoding)))

    def tested(span: Column, plain: Column, encoding: Column) -> Column:
        p = let(F.transform(F.split(plain, ""), lambda c: F.instr(encoding["symbols"], c) - 1),
                lambda values: randomness(values, F.length(encoding["symbols"])))
        binned = F.floor(-F.log10(F.greatest(p, F.lit(1e-20))) * BINS_PER_DECADE)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), encoding["name"].alias("encoding"),
                        F.floor(F.log2(F.length(plain))).cast("int").alias("size"),
                        F.least(F.greatest(binned, F.lit(0)), F.lit(P_BINS)).cast("int").alias("bin"))

    return F.transform(F.filter(match_spans(text, TOKEN), lambda s: s["match"].rlike(testable)), score)


def ruled_out_from(docs: DataFrame, text: str = "text", rate: float = 0.01) -> dict[tuple[str, int], int]:
    """Per encoding and length class, the bin from which tokens are ruled out as not random.

    Benjamini-Hochberg over the binned p-values of all documents' tokens.  The
    driver gets at most one row per class and bin, however large the corpus.
    """
    counts = (docs.select(F.explode(candidate_tokens(F.col(f"`{text}`"))).alias("t"))
              .groupBy("t.encoding", "t.size", "t.bin").count().collect())
    classes: dict[tuple[str, int], dict[int, int]] = {}
    for encoding, size, p_bin, n in counts:
        classes.setdefault((encoding, size), {})[p_bin] = n
    limits = {}
    for key, bins in classes.items():
        total, seen = sum(bins.values()), 0
        for p_bin in sorted(bins, reverse=True):
            seen += bins[p_bin]
            if 10 ** (-p_bin / BINS_PER_DECADE) <= rate * seen / total:
                limits[key] = p_bin
    return limits


def secret_spans(text: Column, limits: dict[tuple[str, int], int]) -> Column:
    """All spans of secrets, ``array<struct<start, order, kind, end>>`` by start, then kind.

    Random tokens that a known form overlaps are left to it.
    """
    def of_kind(kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                                  F.lit(kind).alias("kind"), s["end"].alias("end"))

    known = F.concat(*(F.transform(spans, of_kind(kind)) for kind, spans in known_spans(text).items()))
    limit = lambda t: F.coalesce(*(F.when((t["encoding"] == e) & (t["size"] == s), F.lit(b))
                                   for (e, s), b in sorted(limits.items())), F.lit(P_BINS + 1))

    def add_random(found: Column) -> Column:
        free = lambda t: ~F.exists(found, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
        kept = F.filter(candidate_tokens(text), lambda t: (t["bin"] < limit(t)) & free(t))
        return F.array_sort(F.concat(found, F.transform(kept, of_kind("random"))))

    return let(known, add_random)


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.01) -> DataFrame:
    """Add ``secrets``, the spans of all secrets in each text (code points, end exclusive).

    Null and empty texts have none.  Every row stays, in its own right.
    """
    limits = ruled_out_from(docs, text, rate)
    return docs.withColumn("secrets", secret_spans(F.coalesce(F.col(f"`{text}`"), F.lit("")), limits))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rate: float = 0.01) -> DataFrame:
    """Replace every secret by a mask and leave all other text and columns as they are.

    Null text stays null.
    """
    body = F.col(f"`{text}`")

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substr(body, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = lambda spans: F.aggregate(spans, start, cut, lambda state: F.concat(
        state["out"], F.substr(body, (state["at"] + 1).cast("int"))))
    spans = secret_spans(body, ruled_out_from(docs, text, rate))
    return docs.withColumn(text, let(spans, lambda found: F.when(F.size(found) > 0, masked(found)).otherwise(body)))
