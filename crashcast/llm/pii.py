"""Find personal data by known forms and by the contexts that those forms appear in.

E-mail addresses, IP addresses, card and phone numbers are matched by pattern.
They are seeds: the words before them, whole spans apart, are scored as patterns by how
often known entities follow them, the tokens behind good patterns gain score in turn, and
so on for a few rounds over the graph of patterns and instances.  Tokens that look
like identifiers and follow a high-scoring pattern are then found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import match_spans, saved

# "(?:(?<!x)|\G)" starts only where a run begins or the last match ended: a start
# inside a run cannot match first, and trying it would be slow on long runs.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = r"(?<!\S)(?=\S*[0-9@])\S{6,}+"
KINDS = ["email", "ip", "card", "phone", "context"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def known_spans(text: Column) -> dict[str, Column]:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers."""
    ip = lambda s: F.forall(F.split(s["match"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    card = lambda s: F.length(_digits(s["match"])).between(13, 19) & _luhn(_digits(s["match"]))
    phone = lambda s: F.length(_digits(s["match"])).between(9, 15)
    return {"email": match_spans(text, EMAIL), "ip": F.filter(match_spans(text, IP), ip),
            "card": F.filter(match_spans(text, CARD), card), "phone": F.filter(match_spans(text, PHONE), phone)}


def _context(span: Column) -> Column:
    """The word before a span, without case; null if there is none."""
    word = F.regexp_extract(span["before"], r"(?<!\S)(\S++)\s++$", 1)
    return F.nullif(F.lower(word), F.lit(""))


def score_patterns(edges: DataFrame, rounds: int = 3, weight: float = 2.0) -> DataFrame:
    """Score patterns over edges ``(pattern, instance, n, seed)`` in repeated rounds.

    A pattern's score is the share of its occurrences that known or well-scored
    instances hold, shrunk by ``weight`` unseen misses; an instance that is no
    seed takes the score of its best pattern.  Returns ``(pattern, score, seeds, n)``.
    """
    scored = edges.withColumn("belief", F.col("seed").cast("double"))
    for step in range(rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("belief")) / (F.sum("n") + weight)).alias("score"),
            F.sum(F.col("seed").cast("long")).alias("seeds"), F.sum("n").alias("n"))
        if step < rounds - 1:
            instances = (edges.join(patterns.drop("n"), "pattern").groupBy("instance")
                         .agg(F.greatest(F.max(F.col("seed").cast("double")), F.max("score")).alias("belief")))
            scored = edges.join(instances, "instance")
    return patterns


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                       least_score: float = 0.8, least_seeds: int = 3, least_share: float = 0.1) -> DataFrame:
    """Spans of personal data in every document.

    Returns one row per input row: the id and ``spans``, an
    ``array<struct<order, start, end, kind>>`` by kind, then start (code points,
    end exclusive).  Null and empty texts have none; repeated rows stay.  A context
    counts if it scores ``least_score``, precedes ``least_seeds`` known entities, and
    at least ``least_share`` of its occurrences precede an identifier at all, which
    rules out common words like "the".
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def of_kind(kind: str):
        return lambda s: F.struct(F.lit(KINDS.index(kind)).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
                                  F.lit(kind).alias("kind"), F.xxhash64(s["match"]).alias("instance"), _context(s).alias("pattern"))

    known = F.concat(*(F.transform(spans, of_kind(kind)) for kind, spans in known_spans(body).items()))
    tokens = F.transform(match_spans(body, IDENTIFIER), of_kind("context"))
    scanned = docs.select(F.col(f"`{id_column}`").alias(id_column), known.alias("known"), tokens.alias("tokens"))
    free = lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    entities = F.concat(F.transform("known", lambda k: k.withField("seed", F.lit(True))),
                        F.transform(F.filter("tokens", free), lambda t: t.withField("seed", F.lit(False))))
    scanned = saved(scanned.select(id_column, F.transform("known", lambda k: k.dropFields("instance", "pattern")).alias("known"),
                                   F.filter(entities, lambda e: e["pattern"].isNotNull()).alias("entities"),
                                   F.monotonically_increasing_id().alias("_row")), "personal-data")

    found = scanned.select("_row", F.explode("entities").alias("e")).select("_row", "e.*")
    edges = found.groupBy("pattern", "instance").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    good = saved(score_patterns(saved(edges, "patterns"))
                 .where((F.col("score") >= least_score) & (F.col("seeds") >= least_seeds)).select("pattern", "n"), "patterns")
    words = docs.select(F.explode(F.split(F.lower(body), r"\s+")).alias("pattern")).join(good.select("pattern"), "pattern", "left_semi")
    good = (words.groupBy("pattern").agg(F.count("*").alias("all")).join(good, "pattern")
            .where(F.col("n") >= least_share * F.col("all")).select("pattern"))
    new = (found.where("not seed").join(good, "pattern").groupBy("_row")
           .agg(F.collect_list(F.struct("order", "start", "end", "kind")).alias("new")))
    spans = F.array_sort(F.concat("known", F.coalesce("new", F.slice("known", 1, 0))))
    return scanned.join(new, "_row", "left").select(id_column, spans.alias("spans"))
