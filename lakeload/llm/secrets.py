"""Find secrets in texts: by their usual forms, and by whether a token looks random.

Known forms are assignments such as ``password=...``, access key ids and long
hexadecimal numbers.  Any other long token of letters and digits goes through a
battery of tests against the hypothesis that it was drawn at random from the
alphabet of its encoding: whether its characters are evenly used (chi-squared),
whether the upper and the lower half of the alphabet alternate as they should
(runs), and whether neighbours are unrelated (serial correlation).  Tokens for
which this is refuted are ordinary names and numbers; the rest are reported.

Short tokens can hardly be refuted and long ones easily, so the rate of false
refutations (Benjamini and Hochberg) is controlled for each band of lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: False refutations among all refuted tokens of a length band, at most.
FALSE_RATE = 0.05
#: Bands of token lengths begin here.
BANDS = (20, 32, 64)
#: Encodings by their alphabet, smallest first.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)


def _tail(z: Column) -> Column:
    """About the chance that a standard normal number exceeds ``z``."""
    return 1 / (1 + F.exp(z * 1.5976 + F.pow(z, F.lit(3)) * 0.070566))


def randomness(token: Column) -> Column:
    """The p-value of a token under the hypothesis that it is random: three tests, corrected for their number.

    To two decimals of its logarithm, so that equal results can be counted.
    """
    translate = lambda *parts: F.call_function("translate", *parts)
    alphabet = F.lit(ALPHABETS[-1])
    for smaller in reversed(ALPHABETS[:-1]):
        alphabet = F.when(translate(token, F.lit(smaller), F.lit("")) == "", F.lit(smaller)).otherwise(alphabet)
    # The inputs of the tests are named once: a lambda over an array of one.
    inputs = F.array(F.struct(alphabet.alias("alphabet"), F.split(token, "(?!^)").alias("letters")))
    found = F.element_at(F.transform(inputs, lambda x: _battery(token, x["letters"], x["alphabet"], translate)), 1)
    return F.pow(F.lit(10.0), F.round(F.log10(F.greatest(found, F.lit(1e-30))), 2))


def _battery(token: Column, letters: Column, alphabet: Column, translate) -> Column:
    n, k = F.length(token), F.length(alphabet)
    used = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)),
    )
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    spread = 2 / (9 * (k - 1))
    uneven = _tail((F.pow((used * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
    half = F.floor(k / 2).cast("int")
    sides = translate(token, alphabet, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), k - half)))
    changes, expected = F.length(F.regexp_replace(sides, "0+|1+", "x")) - 1, (n - 1) / 2
    runs = 2 * _tail(F.abs(changes - expected) / F.sqrt(expected / 2))
    places = F.transform(letters, lambda c: F.position(c, alphabet) - (k + 1) / 2)
    pairs = F.zip_with(places, F.slice(places, 2, n), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    total = F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b)
    serial = 2 * _tail(F.abs(total) / ((k * k - 1) / 12) / F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(uneven, runs, serial))


def _is_mixed(token: Column) -> Column:
    """Words are no candidates: a token has digits and letters."""
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def _band(token: Column) -> Column:
    n = F.length(token)
    return sum((n >= least).cast("int") for least in BANDS) - 1


def randomness_limits(documents: DataFrame, text_col: str = "text") -> list[float]:
    """For each length band the p-value below which a token counts as not random.

    The tokens of all documents are counted by p-value; of those up to a limit,
    at most ``FALSE_RATE`` would be as unlikely if every token were random.
    """
    tokens = documents.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), F.lit(0))).alias("token"))
    tokens = tokens.where(_is_mixed(F.col("token"))).select(_band(F.col("token")).alias("band"), randomness(F.col("token")).alias("p"))
    counts = tokens.groupBy("band", "p").agg(F.count("*").alias("n"))  # at most 3001 p-values in a band
    whole = Window.partitionBy("band")
    refuted = F.sum("n").over(whole.orderBy("p").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("band", "p", refuted.alias("refuted"), F.sum("n").over(whole).alias("all"))
    limits = ranked.where(F.col("p") * F.col("all") <= FALSE_RATE * F.col("refuted")).groupBy("band").agg(F.max("p"))
    found = dict(map(tuple, limits.collect()))
    return [found.get(band, 0.0) for band in range(len(BANDS))]


def _is_secret(kind: str, match: Column, limits: list[float]) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGN, 2)) >= 12
    if kind == "random":
        limit = F.element_at(F.array(*map(F.lit, limits)), _band(match) + 1)
        return F.when(_is_mixed(match), randomness(match) > limit).otherwise(False)
    return F.length(match) >= {"access": 18, "hex": 16}[kind]


_PATTERNS = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, TOKEN)))


def find_secrets(documents: DataFrame, limits: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, found)`` for each row: its secrets as an array of ``start, order, kind, end``, by start and kind.

    Places count characters from 0; the end is exclusive.  Matches of one kind
    never overlap, but those of different kinds can.  A null or empty text has
    none.  Repeated rows, and those without an id, are reported each.
    """
    # Between the matches of a kind stand the pieces that splitting there gives.
    # The lengths of both, summed up along the text, are the places.
    def matches(order: int, kind: str) -> Column:
        pattern, text = _PATTERNS[kind], F.col("text")
        return F.zip_with(
            F.transform(F.split(text, pattern, -1), F.length),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda before, match: F.struct(
                F.lit(order).alias("order"),
                (before + F.coalesce(F.length(match), F.lit(0))).alias("step"),
                F.length(match).alias("size"),
                _is_secret(kind, match, limits).alias("secret"),
            ),
        )

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    # Hexadecimal runs are everywhere, as short parts of words; only texts with a long one are cut there.
    cut = [F.when(F.col("text").rlike(_LONG[kind]), matches(order, kind)).otherwise(F.array()) for order, kind in enumerate(KINDS)]
    found = rows.select("row", "id", F.posexplode_outer(F.concat(*cut)).alias("place", "match")).select("row", "id", "place", "match.*")
    along = Window.partitionBy("row", "order").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("step").over(along)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("order") + 1)
    secret = F.when(F.col("secret"), F.struct((F.col("end") - F.col("size")).alias("start"), "order", kind.alias("kind"), "end"))
    placed = found.repartition("row").withColumn("end", end)
    return placed.groupBy("row").agg(F.first("id").alias(id_col), F.array_sort(F.collect_list(secret)).alias("found")).drop("row")


#: Texts without a match of these have no secret of the kind.
_LONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}", "random": TOKEN}


def _hidden_spans(line: Column, kind: str, limits: list[float]) -> Column:
    """Start and end of what must not be read of each secret of a kind: of an assignment its value."""
    pattern = _PATTERNS[kind]
    matches = F.zip_with(
        F.transform(F.split(line, pattern, -1), F.length),
        F.regexp_extract_all(line, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(
            (before + F.coalesce(F.length(match), F.lit(0))).alias("step"),
            F.length(F.regexp_extract(match, ASSIGN, 2) if kind == "assign" else match).alias("size"),
            _is_secret(kind, match, limits).alias("secret"),
        ),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, match: Column) -> Column:
        end = done["at"] + match["step"]
        span = F.array(F.struct((end - match["size"]).alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["secret"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(line.rlike(_LONG[kind]), spans).otherwise(none)


def redact_secrets(text: Column, limits: list[float], mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of every secret; of an assignment the name stays.

    All kinds are looked for in the original text; secrets that overlap or touch get one mark.
    """

    def redact(line: Column) -> Column:
        def cover(done: Column, span: Column) -> Column:
            seen = F.greatest(done["end"], F.lit(0))
            longer = F.concat(done["text"], line.substr(seen + 1, span["start"] - seen), F.lit(mark))
            apart = span["start"] > done["end"]
            return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.when(apart, longer).otherwise(done["text"]).alias("text"))

        spans = F.array_sort(F.concat(*(_hidden_spans(line, kind, limits) for kind in KINDS)))
        rest = lambda done: F.concat(done["text"], line.substr(F.greatest(done["end"], F.lit(0)) + 1, F.length(line)))
        return F.when(line.rlike(suspect), F.aggregate(spans, F.struct(F.lit(-1).alias("end"), F.lit("").alias("text")), cover, rest)).otherwise(line)

    # No secret goes beyond its line.
    suspect = "|".join(_LONG.values())
    return F.when(text.rlike(suspect), F.array_join(F.transform(F.split(text, "\n", -1), redact), "\n")).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, and all places."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, randomness_limits(documents))
    known = F.filter("found", lambda x: x["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
