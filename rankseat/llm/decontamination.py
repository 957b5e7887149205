"""Find benchmark items in documents, even with other numbers, names or units filled in.

Texts become templates: lower-case words, with a typed placeholder for each number, name and unit.
Every window of a document's template is hash-joined to the windows of the items. Windows that match
at the same offset form an alignment, which counts only if it fills the slots consistently: where
the item says "Ann" twice and "Bob" once, the document must repeat and vary its names likewise.

Everything here is built-in expressions. Only matching windows are ever shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.llm.corpus import document_key, unique_column_name, text_or_empty
from rankseat.plans.scratch import materialize

# Numbers with their separators, words, and the signs that stand for a unit.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[%$€£¥°]"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, speed, money, share and temperature.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ dollar dollars cent cents euro euros % percent ° degree degrees
""".split()
# English words that often open a sentence and are no names.
SENTENCE_OPENERS = """
    The An This That These Those Each Every All Some It He She We You They There His Her Their
    What Which Who When Where Why How If Then And But So After Before In On At For Of To With By
    Is Are Was Were Do Does Did Can Find Solve Compute Calculate Suppose Given Let Write
""".split() + [word.title() for word in NUMBER_WORDS]

_NUMBER, _NAME, _UNIT = 1, 2, 3

# A span is a window as one number: its position, and this much for each token of its width.
_SPAN_WIDTH_STEP = 2**32

# The most window hashes that are broadcast, at eight bytes each. More are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 5_000_000


@dataclass(frozen=True)
class MatchCriteria:
    """When a document counts as holding an item.

    Consistent alignments must cover ``min_tokens`` of the item's tokens, or ``min_share`` of them.
    An item shorter than ``window`` is a single window. A window with fewer than ``min_literals``
    ordinary words matches with its own values, or as part of a window widened until it has that
    many. An item of fewer tokens matches nothing.
    An alignment's consistency is 1 if item values and document values pair off one to one, and
    falls with every value that has a second partner.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.5
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """One row per ``document``, as its ``document_key``, and ``item_id`` that it holds.

    ``coverage`` is the share of the item's tokens that were found, and ``changed_slots`` the number
    of its values that the document replaces. ``benchmark`` has ``item_id`` and ``text``.
    """
    items = materialize(_build_benchmark_windows(benchmark, criteria))
    windows, widths = items.agg(F.count("*"), F.collect_set("width")).first()
    known = items.select("window").distinct()
    known = F.broadcast(known) if windows <= MAX_BROADCAST_WINDOWS else known
    corpus = docs.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    plain = sorted(width for width in widths if width <= criteria.window) or [
        criteria.window
    ]
    widest = max(widths, default=0)
    hits = (
        _explode_windows(
            corpus, plain, criteria, F.lit(widest) if widest > criteria.window else None
        )
        .withColumn("window", _window_key(criteria))
        .select(
            "document", "window", "position", _slice_window("tokens").alias("found")
        )
        .join(known, "window", "left_semi")
    )

    def filled(slot: Column) -> Column:
        return F.struct(
            slot["value"], F.lower(F.col("found")[slot["offset"]]).alias("filler")
        )

    def distinct_count(values: str) -> Column:
        return F.size(F.array_distinct(values))

    at = F.col("item_position")
    item = ["document", "item_id", "wording", "item_tokens"]
    alignments = (
        hits.join(items, "window")
        .groupBy(*item, (F.col("position") - at).alias("shift"))
        .agg(
            _collect_union(F.sequence(at, at + F.col("width") - 1)).alias("covered"),
            _collect_union(F.transform("slots", filled)).alias("fillings"),
        )
    )
    paired_off = F.least(
        distinct_count("fillings.value"), distinct_count("fillings.filler")
    )
    changed = F.size(F.filter("fillings", lambda slot: slot["value"] != slot["filler"]))
    coverage = F.col("tokens") / F.col("item_tokens")
    return (
        alignments.filter(paired_off >= criteria.min_consistency * F.size("fillings"))
        .select(*item, changed.alias("changed"), F.explode("covered").alias("token"))
        .groupBy(*item)
        .agg(
            F.size(F.collect_set("token")).alias("tokens"),
            F.min("changed").alias("changed"),
        )
        .filter(
            (F.col("tokens") >= criteria.min_tokens) | (coverage >= criteria.min_share)
        )
        .groupBy("document", "item_id")
        .agg(F.max(coverage).alias("coverage"), F.max("changed").alias("changed_slots"))
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """``doc_id``, ``contaminated``, ``n_items``, and the best-covered item as in ``find_leaks``.

    Every input row gives one row, repeated rows and null ids too. Null and empty texts are clean,
    and long ones are searched whole. Null and empty items match nothing, repeated items count
    once, and among equally covered items the lowest id is named.
    """
    best = F.struct("item_id", "coverage", "changed_slots")
    leaks = (
        find_contamination(docs, benchmark, criteria)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(best, F.struct(-F.col("coverage"), "item_id")).alias("best"),
        )
    )
    return (
        docs.select(document_key().alias("document"))
        .join(materialize(leaks), "document", "left")
        .select(
            "document.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked = unique_column_name(docs, "leaked")
    keys = find_contamination(docs, benchmark, criteria).select(
        F.col("document").alias(leaked)
    )
    return docs.join(materialize(keys), document_key() == F.col(leaked), "left_anti")


def _build_benchmark_windows(
    benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Every key under which a window of an item can be found, as written or in lower case."""
    forms = benchmark.select(
        "item_id",
        F.xxhash64("text").alias("wording"),
        F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias("text"),
    )

    def slot(symbol: Column, offset: Column) -> Column:
        value = F.lower(F.col("tokens")[F.col("position") + offset])
        return F.when(
            _is_placeholder(symbol),
            F.struct(offset.alias("offset"), value.alias("value")),
        )

    width = F.least(F.size("tokens"), F.lit(criteria.window))
    windows = _explode_windows(forms, [width], criteria, F.size("tokens"))
    windows = windows.filter(F.col("width") >= criteria.min_literals)
    return windows.select(
        "item_id",
        "wording",
        "width",
        F.explode(F.array(_window_key(criteria), _literal_key())).alias("window"),
        F.col("position").alias("item_position"),
        F.size("tokens").alias("item_tokens"),
        F.array_compact(F.transform(_slice_window("template"), slot)).alias("slots"),
    ).distinct()


def _explode_windows(
    rows: DataFrame,
    widths: list[int | Column],
    criteria: MatchCriteria,
    widest: Column | None,
) -> DataFrame:
    """A row for each ``position`` and ``width`` in the ``template`` of ``text``.

    Given ``widest``, the widened windows of up to that many tokens are among them.
    """
    rows = rows.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    )
    rows = rows.withColumn("template", F.transform("tokens", _template_symbol))
    size, span = F.size("template"), F.col("span")
    spans = [
        _span_sequence(F.lit(0), width, size - width + 1, 1)
        for width in map(F.lit, widths)
    ]
    if widest is not None:
        rows = _with_widened_windows(rows, criteria, widest)
        spans = [*spans, F.col("widened")]
    return (
        rows.withColumn("span", F.explode(F.concat(*spans)))
        .withColumn("width", F.shiftright(span, 32).cast("int"))
        .withColumn("position", (span % _SPAN_WIDTH_STEP).cast("int"))
    )


def _with_widened_windows(
    rows: DataFrame, criteria: MatchCriteria, widest: Column
) -> DataFrame:
    """Add ``widened``: windows of too few ordinary words, grown either way until they have enough.

    Each holds a run of ``min_literals`` such words and the slots just before or just after it.
    """
    literals = F.col("literals")
    run = criteria.min_literals

    def is_sparse(n: Column) -> Column:
        return literals[n + run] - literals[n - 1] - 1 > criteria.window

    def around(n: Column) -> Column:
        first, last = literals[n], literals[n + run - 1]
        least = F.greatest(last - first + 1, F.lit(criteria.window + 1))
        before = F.least(last - literals[n - 1], widest) - least + 1
        after = F.least(literals[n + run] - first, widest) - least + 1
        ending = _span_sequence(last - least + 1, least, before, _SPAN_WIDTH_STEP - 1)
        return F.array_union(
            ending, _span_sequence(first, least, after, _SPAN_WIDTH_STEP)
        )

    places = F.transform(
        "template", lambda symbol, at: F.when(~_is_placeholder(symbol), at)
    )
    fenced = F.concat(
        F.array(F.lit(-1)), F.array_compact(places), F.array(F.size("template"))
    )
    runs = _span_sequence(F.lit(1), F.lit(0), F.size(literals) - run - 1, 1)
    widened = F.flatten(F.transform(F.filter(runs, is_sparse), around))
    return rows.withColumn("literals", fenced).withColumn("widened", widened)


def _span_sequence(position: Column, width: Column, count: Column, step: int) -> Column:
    """``count`` spans from this one on, or none if ``count`` is not positive."""
    first = width.cast("bigint") * _SPAN_WIDTH_STEP + position
    spans = F.sequence(first, first + (count - 1) * step, F.lit(step))
    return F.when(count > 0, spans).otherwise(F.array())


def _window_key(criteria: MatchCriteria) -> Column:
    """The hash of a window's template, or of its very words if the template says too little."""
    width = F.col("width")
    template = F.col("template")
    position = F.col("position")
    symbols = [
        F.when(width > n, template[position + n]) for n in range(criteria.window)
    ]
    slots = sum(F.when(_is_placeholder(symbol), 1).otherwise(0) for symbol in symbols)
    is_telling = width - slots >= criteria.min_literals
    return (
        F.when(width > criteria.window, F.xxhash64(_slice_window("template")))
        .when(is_telling, F.xxhash64(*symbols))
        .otherwise(_literal_key())
    )


def _literal_key() -> Column:
    return F.xxhash64(F.lower(F.concat_ws(" ", _slice_window("tokens"))))


def _is_placeholder(symbol: Column) -> Column:
    return symbol.isin(_NUMBER, _NAME, _UNIT)


def _template_symbol(token: Column) -> Column:
    """The placeholder that stands for a token, or else the hash of the word."""

    def of_word(word: Column) -> Column:
        placeholder = F.when(word.isin(UNITS), _UNIT).otherwise(_NUMBER)
        return F.when(word.isin(UNITS + NUMBER_WORDS), placeholder).otherwise(
            F.xxhash64(word)
        )

    # Patterns and case folding are slow, and the first test spares most tokens both.
    return (
        F.when(
            token.between("a", "{") | ~token.rlike(r"^[\p{N}\p{Lu}]"), of_word(token)
        )
        .when(token.rlike(r"^\p{N}"), _NUMBER)
        .when(token.rlike(r"^.\p{Ll}") & ~token.isin(SENTENCE_OPENERS), _NAME)
        .otherwise(of_word(F.lower(token)))
    )


def _slice_window(array: str) -> Column:
    return F.slice(array, F.col("position") + 1, F.col("width"))


def _collect_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
