"""Personal data in whole texts: exact formats, and further spans chosen by boosted trees.

Two kinds of span are found.  Base spans follow a fixed format: e-mail and IP
addresses, payment cards that pass the Luhn test, and phone numbers with a
country code.  Looser patterns then propose candidates, such as numbers
without a country code or addresses written "name at site dot com"; trees
fitted on base spans rewritten in such forms, and on candidates whose form or
context speaks against them, score each, and those above a calibrated threshold
are added.

Every text is handled within its own row by DataFrame expressions; nothing is
shuffled.  Positions count code points from 0, the end excluded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import boosting
from logweave.llm.boosting import BoostedTrees
from logweave.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where its first run of characters does, or where the last match ended;
# saying so, and never giving characters back, keeps long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

# Looser forms, with the kind they would be.
PROPOSALS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )[a-z0-9-]++(?:(?: ?\. ?| ?[\[(]dot[\])] ?| dot )[a-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])",
}
CONTEXT_CHARS = 24
CUES = r"(?i)(?:phone|call|tel|fax|mobile|mail|contact|reach|card|number)[^a-z]*$"
FEATURES = ["length", "digits", "groups", "letters", "brackets", "plus", "cue", "luhn", "spelled", "dated", "other"]

# How base spans are written loosely: what to replace, in order, for each form.
LOOSE = {
    "email": ((("@", " at "), (r"\.", " dot ")), (("@", " (at) "), (r"\.", " (dot) ")), (("@", "[at]"), (r"\.", "[dot]")), (("@", " @ "), (r"\.", " . "))),
    "phone": (((r"^\+(?:[0-9]{1,3}(?=[ (.-])|[17]|[0-9]{2})[ .-]*", ""),),),
}
# Signs that a candidate is something else: a date, time, address or plain number, or a word before it that names another use.
DATED = r"^\(?(?:(?:19|20)[0-9]{2}[-/. ]?[01][0-9][-/. ]?[0-3][0-9](?:[^0-9].*|[0-9]{6})?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2}.*|[0-9]+(?:\.[0-9]+){3,}|[0-9]+\.[0-9]+)$"
OTHER = r"(?i)(?:\b(?:order|invoice|id|isbn|issn|version|page|year|sku|ticket|date|total|amount|serial|code|part|item)\b[^a-z0-9]*(?:no|number)?[^a-z0-9]*|[$€£#=_])$"
SPELLED = r"(?i)@|[\[(]at[\])]| dot |[\[(]dot[\])]"

SPAN = "struct<start:int,kind:int,end:int,value:string>"
FIT_ROWS = 20_000
# Spans folded at a time.
BLOCK = 256


def find_spans(docs: DataFrame, model: BoostedTrees | None, text: str = "text") -> DataFrame:
    """docs with two more columns, base_spans and spans.

    Both are arrays of (start, kind, end, value) in order, kind being a
    position in KINDS.  spans holds the base spans and those the model adds;
    without a model both are equal.  A null text counts as empty and gives
    empty arrays.  Columns of docs with these two names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    with_base = docs.withColumn("base_spans", _base_spans(body))
    if model is None:
        return with_base.withColumn("spans", F.col("base_spans"))
    extra = F.filter(_candidates(body), lambda c: ~_overlaps(c, F.col("base_spans")) & (
        model.score(lambda name: _feature(name, c)) >= model.threshold))
    plain = F.transform(extra, lambda c: F.struct(c.start.alias("start"), c.kind.alias("kind"), c.end.alias("end"), c.value.alias("value")))
    return with_base.withColumn("spans", F.array_sort(F.concat("base_spans", plain)))


def fit_on(docs: DataFrame, text: str = "text", rows: int = FIT_ROWS, precision: float = 0.95) -> BoostedTrees:
    """Fit the trees on about `rows` documents, chosen by a hash of the text.

    Base spans written loosely count as personal data, and candidates that fail
    a test of form or context do not.  Candidates that pass are not learnt from:
    nothing tells what they are.
    """
    some = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    some = some.filter(boosting.chosen("text", rows / max(some.count(), 1)))
    body = F.col("text")
    found = stored(some.select(
        F.transform(_base_spans(body), lambda s: F.struct(
            s.kind.alias("kind"), s.value.alias("value"), _before(body, s).alias("before"))).alias("base"),
        F.filter(_candidates(body), lambda c: _fails(c) & ~_overlaps(c, _base_spans(body))).alias("failed")), "training-spans")
    base = found.select(F.explode("base").alias("s")).select("s.*")
    c = F.col("c")
    each = found.select(F.lit(False).alias("label"), F.explode("failed").alias("c"))
    for kind, forms in LOOSE.items():
        for form in forms:
            loose = F.col("value")
            for old, new in form:
                loose = F.regexp_replace(loose, old, new)
            written = base.filter(F.col("kind") == KINDS.index(kind)).select(F.length("before").alias("at"), F.concat("before", loose).alias("text"))
            each = each.union(written.select("at", F.explode(_candidates(F.col("text"))).alias("c")).filter(
                (c.end > F.col("at")) & ~_fails(c)).select(F.lit(True), "c"))
    return boosting.fit(each.select("label", "c.value", *[_feature(f, c).alias(f) for f in FEATURES]), "label", FEATURES, precision, "value")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of find_spans by its kind in angle brackets and drop the two span columns; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def join(done: Column, spans: Column) -> Column:
        """Cut the block's stretch out of the text once, and find the spans in it."""
        end = F.greatest(done.at, F.array_max(F.transform(spans, lambda s: s.end)))

        def add(own: Column, s: Column, piece: Column) -> Column:
            apart = s.start >= own.at
            before = F.substring(piece, own.at - done.at + 1, s.start - own.at)
            return F.struct(F.greatest(own.at, s.end).alias("at"),
                            F.when(apart, F.concat(own.parts, F.array(before, F.get(names, s.kind)))).otherwise(own.parts).alias("parts"))

        begin = F.struct(done.at.alias("at"), F.array().cast("array<string>").alias("parts"))
        clean = _let(F.substring(F.col(text), done.at + 1, end - done.at), lambda piece: F.aggregate(
            spans, begin, lambda own, s: add(own, s, piece), lambda own: F.array_join(own.parts, "")))
        return F.struct(end.alias("at"), F.array_append(done.parts, clean).alias("parts"))

    whole = _in_blocks(F.col("spans"), lambda some: some, start, join,
                       lambda done: F.concat(F.array_join(done.parts, ""), F.substring(F.col(text), done.at + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("spans") > 0, whole).otherwise(F.col(text))).drop("base_spans", "spans")


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == KINDS.index(kind))).cast("long")


def _base_spans(text: Column) -> Column:
    email = _matches(text, EMAIL, "email", text.contains("@"))
    ip = F.filter(_matches(text, IP, "ip", text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")), lambda s: s.value.rlike(IP_PARTS))
    card = F.filter(_matches(text, CARD, "card", text.rlike("[0-9](?:[ -]?[0-9]){11}")), lambda s: _is_card(_digits(s.value)))
    phone = F.filter(_matches(text, PHONE, "phone", text.contains("+")), lambda s: F.length(_digits(s.value)).between(9, 15))
    return F.array_sort(F.concat(email, ip, card, phone))


def _candidates(text: Column) -> Column:
    """Spans of the looser patterns, with the text before each as `before`."""
    cued = {"email": text.rlike(r"(?i)@|[\[(]at[\])]| at [a-z0-9-]++(?: ?\. ?| ?[\[(]dot[\])] ?| dot )"), "phone": text.rlike("[0-9](?:[ ()./-]{0,2}[0-9]){6}")}
    spans = F.concat(*[_matches(text, p, kind, cued[kind]) for kind, p in PROPOSALS.items()])
    return F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), s.value.alias("value"),
        _before(text, s).alias("before")))


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span.start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span.start, F.lit(CONTEXT_CHARS)))


def _fails(c: Column) -> Column:
    """Whether form or context speak against a candidate: an address must have its @ or dots spelled out and end in letters."""
    email = ~c.value.rlike(SPELLED) | ~c.value.rlike("[A-Za-z]{2,}$")
    phone = c.value.rlike(DATED) | c.before.rlike(OTHER) | ~F.length(_digits(c.value)).between(7, 15)
    return F.when(c.kind == KINDS.index("email"), email).otherwise(phone)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body over a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _in_blocks(items: Column, block: Callable[[Column], Column], start: Column, join: Callable[[Column, Column], Column], finish: Callable[[Column], Column]) -> Column:
    """Fold items block by block.  An array that grows is copied at each step, so a long list is folded in short blocks first."""
    numbers = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(F.transform(numbers, lambda b: block(F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))), start, join, finish)


def _matches(text: Column, pattern: str, kind: str, possible: Column) -> Column:
    """All matches of a pattern with their positions: the text between them is as long as their distance."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done.at + F.length(pair.gap)
        end = begin + F.length(pair.value)
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(pair.value.isNull(), done.spans).otherwise(F.array_append(done.spans, F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair.value.alias("value")))).alias("spans"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block.spans, lambda s: F.struct(
            (done.at + s.start).alias("start"), s.kind.alias("kind"), (done.at + s.end).alias("end"), s.value.alias("value")))
        return F.struct((done.at + block.at).alias("at"), F.array_append(done.blocks, moved).alias("blocks"))

    blocks = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    found = _let(pairs, lambda ps: _in_blocks(ps, lambda some: F.aggregate(some, start, add), blocks, join, lambda done: F.flatten(done.blocks)))
    return F.when(possible, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn checksum of a run of digits holds."""
    def add(total: Column, k: Column) -> Column:
        d = F.ascii(F.substring(digits, -k, F.lit(1))) - 48
        return total + F.when(k % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_card(digits: Column) -> Column:
    return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o.start < span.end) & (span.start < o.end))


def _feature(name: str, c: Column) -> Column:
    value = c.value
    return {
        "length": lambda: F.length(value),
        "digits": lambda: F.length(_digits(value)),
        "groups": lambda: F.size(F.split(value, "[^0-9A-Za-z]+")),
        "letters": lambda: F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "brackets": lambda: value.rlike(r"[()\[\]]").cast("int"),
        "plus": lambda: c.before.rlike(r"\+$").cast("int"),
        "cue": lambda: c.before.rlike(CUES).cast("int"),
        "luhn": lambda: _is_card(_digits(value)).cast("int"),
        "spelled": lambda: value.rlike(SPELLED).cast("int"),
        "dated": lambda: value.rlike(DATED).cast("int"),
        "other": lambda: c.before.rlike(OTHER).cast("int"),
    }[name]()
