"""Personal data in texts: exact formats, and look-alikes that boosted trees accept or reject.

Four strict formats are found by pattern. Broader patterns then propose further spans (long keys, digit groups,
account codes); gradient-boosted trees score each by its format and the characters before it, and those over a
threshold calibrated on held-out examples are added. Everything is column expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed. Runs are matched possessively and from their
# first character, which finds the same spans as plain greedy patterns without rescanning long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Generous patterns for what else may identify a person or open an account.
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+",
    # Not the decimals of a number, nor its groups of thousands; but a field after a comma.
    "number": r"(?<![0-9A-Za-z])(?<![0-9]\.)(?!(?<=[0-9],)[0-9]{3}(?:\.[0-9]{1,3})?(?![0-9]|[ ()/.-]{1,2}[0-9]))\(?[0-9](?:[ ()/.-]{0,2}+[0-9])++",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+",
}
KINDS = (*PATTERNS, *PROPOSALS)
OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
CONTEXT = 16  # characters before a proposal
BLOCKS, PIECE = (2048, 32), 512
CUES = r"(?i)(token|key|secret|passw|pwd|auth|tel|phone|call|fax|mobile|card|visa|iban|account|ssn|passport|\bpin\b|\bcv[cv]\b|\botp\b)"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"

EXAMPLES = 9000
TREES, DEPTH = 16, 3
MIN_PRECISION = 0.99


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, start: Column, step: Callable[[Column, Column], Column], out_type: str) -> Column:
    """Walk ``items`` in order; ``step(state, item)`` gives a struct of the next state and an array to append."""
    return _walk(items, start, step, out_type, BLOCKS)["out"]


def _walk(items: Column, start: Column, step: Callable[[Column, Column], Column], out_type: str, blocks: tuple[int, ...]) -> Column:
    """The last state and all results. Each append copies what its array holds, so results gather in blocks within blocks."""
    def append(done: Column, moved: Column) -> Column:
        return F.struct(moved["state"].alias("state"), F.concat(done["out"], moved["out"]).alias("out"))

    def block(state: Column, part: Column) -> Column:
        return _bound(_walk(part, state, step, out_type, blocks[1:]), lambda done: F.struct(done["state"].alias("state"), F.array(done["out"]).alias("out")))

    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(blocks[0]))
        return F.transform(starts, lambda at: F.slice(items, at, blocks[0]))

    kind, move = (f"array<{out_type}>", block) if blocks else (out_type, step)
    first = F.struct(start.alias("state"), F.array().cast(kind).alias("out"))
    done = F.aggregate(_bound(items, cut) if blocks else items, first, lambda done, part: _bound(move(done["state"], part), lambda moved: append(done, moved)))
    return _bound(done, lambda done: F.struct(done["state"].alias("state"), F.flatten(done["out"]).alias("out"))) if blocks else done


def _located(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """Spans of the matches ``found``, placed by the lengths of the text between them."""
    def place(at: Column, step: Column) -> Column:
        begin = at + F.char_length(step["gap"])
        end = begin + F.char_length(step["value"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("state"), F.array(span).alias("out"))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    steps = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(_scan(steps, F.lit(0), place, SPAN))


def _pieces(text: Column) -> Column:
    """The text as an array of pieces of one length, in which a place is found without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of the text behind ``pieces``."""
    first, last = (F.floor(at / PIECE).cast("int") for at in (start, F.greatest(end - 1, start)))
    # A slice visits all pieces, so it is kept for what spans more than two.
    there = F.when(last - first < 2, F.concat_ws("", F.get(pieces, first), F.get(pieces, first + 1))).otherwise(
        F.array_join(F.slice(pieces, first + 1, last - first + 1), ""))
    return F.substring(there, start - first * PIECE + 1, end - start)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check of payment card numbers: every second digit from the right counts double, digit by digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(OCTETS),
    "card": lambda v: F.when(F.char_length(_digits(v)).between(14, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.char_length(_digits(v)).between(10, 15),
}


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: VALID[kind](span["value"]))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _features(value: Column, before: Column) -> Column:
    """Format and context of a proposal as numbers."""
    length, digits = F.char_length(value), F.char_length(_digits(value))
    letters = F.char_length(F.regexp_replace(value, "[^A-Za-z]", ""))
    changes = F.size(F.regexp_extract_all(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"), F.lit(0)))
    return F.array(*[c.cast("double") for c in (
        length, digits, letters, length - digits - letters, changes,
        F.size(F.split(value, "[^0-9A-Za-z]+")), value.rlike("^[0-9a-fA-F]+$"), value.rlike("^(19|20)[0-9]{2}[^0-9A-Za-z]"),
        before.rlike(CUES), before.rlike("[=:\"']\\s*$"),
        F.char_length(F.regexp_replace(value, "[^A-Z]", "")), F.size(F.regexp_extract_all(value, F.lit("[a-z][A-Z]|[A-Z][a-z]"), F.lit(0))))])


def labelled_examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Made-up proposals with the text before them, labelled 1 where the value is personal or secret."""
    def digits(n: int, salt: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** n)).cast("string"), n, "0")

    def key(n: int, salt: int) -> Column:
        return F.substring(F.sha2(F.concat_ws("-", "id", F.lit(salt)), 256), 1, n)

    def letters(n: int, salt: int) -> Column:
        return F.translate(key(n, salt), "0123456789abcdef", "ghijklmnoprstuey")

    def join(*parts: Column | str) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    shapes = [  # (text before, value, label)
        ('token = "', key(40, 1), 1), ("api key: ", key(32, 2), 1), ("of the and ", key(40, 3), 1),
        ("secret=", F.regexp_replace(F.base64(F.unhex(key(48, 4))), "=", ""), 1), ("for the ", digits(16, 5), 1),
        ("card ", join(digits(4, 6), " ", digits(4, 7), " ", digits(4, 8), " ", digits(4, 9)), 1),
        ("with ", join(digits(4, 6), "-", digits(4, 7), "-", digits(4, 8), "-", digits(4, 9)), 1),
        ("call ", join("(", digits(3, 10), ") ", digits(3, 11), "-", digits(4, 12)), 1),
        ("and the ", join(digits(3, 10), "-", digits(3, 11), "-", digits(4, 12)), 1), ("tel. ", join("0", digits(10, 13)), 1),
        ("ssn ", join(digits(3, 14), "-", digits(2, 15), "-", digits(4, 16)), 1),
        ("iban ", join("DE", digits(2, 17), " ", digits(4, 18), " ", digits(4, 19), " ", digits(4, 20), " ", digits(4, 21), " ", digits(2, 22)), 1),
        ("since ", join("20", digits(2, 23), "-", "20", digits(2, 24)), 0), ("on ", join("20", digits(2, 25), "-0", digits(1, 26), "-1", digits(1, 27)), 0),
        ("on ", join("1", digits(1, 28), ".0", digits(1, 29), ".20", digits(2, 30)), 0), ("version ", join(digits(1, 31), ".", digits(1, 32), ".", digits(2, 33)), 0),
        ("about ", join(digits(2, 34), " ", digits(3, 35), " ", digits(3, 36)), 0), ("pages ", join(digits(3, 37), "-", digits(3, 38)), 0),
        ("cost ", join(digits(4, 39), ".", digits(2, 40)), 0), ("in ", join("20", digits(2, 41)), 0), ("equals 3.", join(digits(6, 42)), 0),
        ("the ", F.translate(key(24, 43), "0123456789", "ghijklmnop"), 0), ("the ", F.translate(key(36, 44), "0123456789", "rstuvwxyz-"), 0),
        ("see ", join("chapter-", digits(1, 45), "-of-the-long-report"), 0), ("of ", join("well-known-since-", "19", digits(2, 46)), 0),
        ("Smith,", digits(9, 72), 1), ("Smith,", join(digits(3, 73), "-", digits(2, 74), "-", digits(4, 75)), 1),
        ("Smith,42,", join(digits(3, 76), "-", digits(3, 77), "-", digits(4, 78)), 1), ("from 10,", join(digits(3, 79), "-", digits(2, 80)), 0),
        ("about ", join(digits(1, 81), ".", digits(8, 82)), 0),
        # Short codes that open something, and the many short numbers that do not.
        ("PIN: ", digits(4, 84), 1), ("pin ", digits(4, 85), 1), ("the PIN is ", digits(6, 86), 1), ("cvc ", digits(3, 87), 1), ("password: ", digits(4, 88), 1),
        ("room ", digits(3, 89), 0), ("the ", digits(2, 90), 0), ("about ", digits(4, 91), 0), ("spin ", digits(4, 92), 0), ("year ", join("19", digits(2, 93)), 0),
        ("at ", join("1", digits(1, 94), ".", digits(2, 95)), 0), ("key ", digits(2, 96), 0), ("call in ", join("20", digits(2, 97)), 0),
        # Keys of few digits, and the names, headings and paths that look like them.
        ("key ", join("AKIA", F.upper(letters(8, 52)), digits(1, 53), F.upper(letters(7, 54))), 1),
        ("with ", join("AKIA", F.upper(letters(9, 98)), digits(1, 99), F.upper(letters(6, 100))), 1),
        ("of ", join(letters(3, 101), F.initcap(letters(7, 102)), F.initcap(letters(2, 103)), F.initcap(letters(2, 104)), F.initcap(letters(3, 105)),
                     F.initcap(letters(5, 106)), digits(1, 107)), 0),
        ("and ", F.translate(F.base64(F.unhex(key(48, 55))), "01234567", "QzKvXwJp"), 1),
        ("secret=", F.translate(F.base64(F.unhex(key(60, 56))), "0123456789", "QzKvXwJpRb"), 1),
        ("the ", join(letters(4, 57), F.initcap(letters(7, 58)), F.initcap(letters(6, 59)), F.initcap(letters(5, 60))), 0),
        ("key: ", join(F.initcap(letters(8, 61)), F.initcap(letters(9, 62)), digits(1, 63)), 0), ("THE ", F.upper(letters(18, 64)), 0),
        ("at ", join(letters(6, 65), "/20", digits(2, 66), "/", digits(2, 67), "/", F.initcap(letters(7, 68)), "-", F.initcap(letters(5, 69))), 0),
        ("token: ", join(letters(6, 70), "_", letters(5, 71), "-", letters(8, 83)), 0),
        ("| ", join(digits(1, 47), " ", digits(1, 48), " ", digits(1, 49), " ", digits(1, 50), " ", digits(1, 51)), 0),
    ]
    rows_of = F.array(*[F.struct(F.lit(b).alias("before"), v.alias("value"), F.lit(float(y)).alias("label")) for b, v, y in shapes])
    made = spark.range(-(-rows // len(shapes))).select("id", F.explode(rows_of).alias("x")).select("id", "x.*")
    return made.select("id", "label", _features(F.col("value"), F.col("before")).alias("features"))


def _tree(node, features: Column) -> Column:
    """One fitted regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)).otherwise(
        _tree(node.rightChild(), features))


class SpanScorer:
    """Boosted trees over proposals, with the lowest threshold that kept the wanted precision on held-out examples."""

    def __init__(self, spark: SparkSession, trees: int = TREES, min_precision: float = MIN_PRECISION):
        examples = labelled_examples(spark).select("id", "label", array_to_vector("features").alias("features")).cache()
        model = GBTClassifier(maxIter=trees, maxDepth=DEPTH, stepSize=0.3, seed=11).fit(examples.where("id % 4 <> 0"))
        self.trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
        held = examples.where("id % 4 = 0").select("label", self.score(vector_to_array("features")).alias("score"))
        self.threshold = self._calibrated(held.groupBy("score").agg(F.sum("label"), F.count("*")).collect(), min_precision)
        examples.unpersist()

    def score(self, features: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(float(w)) * _tree(root, features) for w, root in self.trees])

    @staticmethod
    def _calibrated(counts: list, min_precision: float) -> float:
        """``counts``: (score, positives, rows). The trees have few leaves, hence few scores."""
        right = total = 0.0
        best = float("inf")
        for score, positives, rows in sorted(counts, reverse=True):
            right, total = right + positives, total + rows
            if right / total >= min_precision:
                best = score
        return best


def with_spans(docs: DataFrame, scorer: SpanScorer, name: str = "spans") -> DataFrame:
    """``docs`` with an array column ``name`` of all spans: start, kind (index in KINDS), end and value.

    The strict formats always stay; an accepted proposal is left out only if a span found before covers it.
    Starts and ends count code points; a null text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in (PATTERNS | PROPOSALS).items()}
    work = docs.withColumn(name, F.struct(*[values.alias(kind) for kind, values in found.items()]))
    strict = F.concat(*[_valid(_located(text, F.col(name)[kind], pattern, kind), kind) for kind, pattern in PATTERNS.items()])
    proposed = F.concat(*[_located(text, F.col(name)[kind], pattern, kind) for kind, pattern in PROPOSALS.items()])
    work = work.withColumn(name, F.struct(strict.alias("strict"), proposed.alias("proposed"), _pieces(text).alias("pieces")))

    def accepted(span: Column) -> Column:
        before = _cut(F.col(name)["pieces"], F.greatest(span["start"] - CONTEXT, F.lit(0)), span["start"])
        return _bound(_features(span["value"], before), scorer.score) >= scorer.threshold

    added = F.filter(F.col(name)["proposed"], accepted)
    work = work.withColumn(name, F.sort_array(F.concat(F.col(name)["strict"], added)))

    def fresh(ends: Column, span: Column) -> Column:
        """``ends`` has the furthest end so far of each kind; spans before this one start no later than it."""
        covered = (span["kind"] >= len(PATTERNS)) & F.exists(F.slice(ends, 1, span["kind"]), lambda end: end >= span["end"])
        moved = F.transform(ends, lambda end, kind: F.when(kind == span["kind"], F.greatest(end, span["end"])).otherwise(end))
        return F.struct(moved.alias("state"), F.when(covered, F.array().cast(SPAN)).otherwise(F.array(span)).alias("out"))

    return work.withColumn(name, F.when(F.size(name) < 2, F.col(name)).otherwise(
        _scan(F.col(name), F.array_repeat(F.lit(0), len(KINDS)), fresh, SPAN)))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, scorer: SpanScorer) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, the number of spans of each strict format, a SHA-256 of their list, and the list of all spans.
    Null and empty texts have none; repeated rows each get their result; other columns are not read.
    """
    spans = with_spans(docs.select("doc_id", "text"), scorer)
    strict = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return spans.select(
        "doc_id", *[F.size(_of_kind(F.col("spans"), i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(spans_text(strict), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def redact_personal_data(docs: DataFrame, scorer: SpanScorer) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; overlapping spans share one mark.

    Columns stay as they are, but ``n_chars``, where present, is the new length. Null texts stay null.
    """
    spans = "spans"
    while spans in docs.columns:
        spans += "_"
    text, names = F.col("text"), F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    marked = with_spans(docs, scorer, spans)
    marked = marked.withColumn(spans, F.struct(F.col(spans).alias("found"), F.when(F.size(spans) > 0, _pieces(text)).alias("pieces")))
    found, pieces = F.col(spans)["found"], F.col(spans)["pieces"]

    def replace(at: Column, span: Column) -> Column:
        shown = F.when(span["start"] >= at, F.array(_cut(pieces, at, span["start"]), names[span["kind"]])).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(at, span["end"]).alias("state"), shown.alias("out"))

    rest = _cut(pieces, F.array_max(F.transform(found, lambda s: s["end"])), F.char_length(text))
    shown = F.concat(F.array_join(_scan(found, F.lit(0), replace, "array<string>"), ""), rest)
    clean = marked.withColumn("text", F.when(F.size(found) == 0, text).otherwise(shown))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(found) == 0, F.col("n_chars")).otherwise(F.char_length("text"))
                                 .cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
