"""Personal data in texts: spans proposed by patterns, selected by boosted trees.

Wide patterns propose spans, which may overlap: e-mail and IP addresses,
card and phone numbers, and looser forms of each.  Spans that pass their kind's
own check (address parts up to 255, the Luhn sum, the number of digits) are
always selected.  The others go to gradient-boosted trees, which have learned
from format and context what spans that pass look like.  They are selected
above a threshold per kind, the lowest at which at least ``MIN_PRECISION`` of
the held-back examples passed.  Looser forms have no check that could label them, so
they are no examples; those that overlap a selected span are not proposed.

Everything is built from Spark SQL functions and Spark's own boosted trees.
The trees and thresholds learn from every span that has a check.

Defined cases: a null text is empty; texts without spans have empty lists;
repeated rows get equal results; without examples of both outcomes only spans
that pass their check are selected.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.row_keys import row_key
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MIN_PRECISION = 0.95
#: Held-back examples of a kind from which a threshold can be told.
MIN_EXAMPLES = 40
#: Probabilities are told apart in so many steps.
STEPS = 10_000
CONTEXT_CHARS = 24

LOCAL = "A-Za-z0-9._%+-"
#: Patterns whose matches can pass their kind's check.  A match starts where the run of its first characters does.
CHECKED = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser forms, for the trees alone.
LOOSE = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]{{1,64}}+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{{1,63}}(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{{1,63}}){{1,6}}",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
#: What a text must contain for a pattern to match at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"[(\[]at[)\]]", "phone": r"[0-9]{3}[ .-][0-9]{4}"}
#: Words before personal data in English, German, French and Spanish.
CUES = r"(?i)\b(?:e-?mail|mail|tel|phone|call|fax|mobile|card|visa|ip|address|contact|telefon|karte|adresse|appel\w*|carte|llam\w*|tarjeta|correo)\b"
SPAN = "struct<kind:int,start:int,end:int,value:string,before:string,after:string,checked:boolean>"
FEATURES = ("kind", "digits", "letters", "signs", "groups", "longest", "brackets", "cue", "letter_before", "letter_after", "space_before", "space_after")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    size = F.length(digits)

    def weighted(i: Column) -> Column:
        d = F.substring(digits, size - i, F.lit(1)).cast("int")
        doubled = d * 2
        return F.when(i % 2 == 0, d).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + weighted(i)) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = _digits(value)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)


def occurrences(text: Column, pattern: str, hint: str, kind: str, loose: bool) -> Column:
    """All matches of a pattern, with their place in code points and what stands around them."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(between.alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,value:string>>)").alias("out"))

    def step(state: Column, part: Column) -> Column:
        at = state["at"] + F.length(part["gap"])
        span = F.struct(at.alias("start"), part["value"].alias("value"))
        return F.struct((at + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
                        F.when(part["value"].isNotNull(), F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    spans = F.aggregate(parts, start, step, lambda state: state["out"])
    if kind == "card":
        spans = F.filter(spans, lambda s: F.length(_digits(s["value"])).between(12, 19))
    described = F.transform(spans, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"),
        s["value"].alias("value"),
        F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
        F.substring(text, s["start"] + F.length(s["value"]) + 1, F.lit(1)).alias("after"),
        (F.lit(None) if loose else _passes(kind, s["value"])).alias("checked")))
    return F.when(text.rlike(hint), described.cast(f"array<{SPAN}>")).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, spans``: every proposed span of each text; ``checked`` is null for looser forms."""
    text = F.col("text")
    known = F.concat(*[occurrences(text, p, HINTS[k], k, False) for k, p in CHECKED.items()])
    loose = F.concat(*[occurrences(text, p, LOOSE_HINTS[k], k, True) for k, p in LOOSE.items()])
    overlap = lambda s: F.exists("passed", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", row_key("doc_id", "text").alias("row_key"), known.alias("known"), loose.alias("loose"))
            .withColumn("passed", F.filter("known", lambda s: s["checked"]))
            .select("doc_id", "row_key", F.concat("known", F.filter("loose", lambda s: ~overlap(s))).alias("spans")))


def _described(spans: DataFrame) -> DataFrame:
    value, before, after = F.col("value"), F.substring("before", -1, 1), F.col("after")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    groups = F.split(value, "[^0-9A-Za-z]+")
    return spans.withColumns({
        "digits": F.length(_digits(value)), "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "signs": F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")), "groups": F.size(groups),
        "longest": F.array_max(F.transform(groups, lambda g: F.length(g))), "brackets": flag(value.contains("(")),
        "cue": flag(F.col("before").rlike(CUES)), "letter_before": flag(before.rlike(r"\p{L}")), "letter_after": flag(after.rlike(r"\p{L}")),
        "space_before": flag(before.rlike(r"^\s?$")), "space_after": flag(after.rlike(r"^\s?$"))})


def _with_vector(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def _probability() -> Column:
    """The trees' probability that a span passes, rounded down to a step."""
    return F.floor(vector_to_array("probability")[1] * STEPS) / STEPS


def lowest_threshold(pairs: list[tuple]) -> float | None:
    """Lowest of the probabilities in ``pairs`` from which on enough examples have label 1.

    A pair is (probability, label), with the number of such examples after it where that isn't 1.
    """
    ordered, n, passed, lowest = sorted(pairs, reverse=True), 0, 0.0, None
    for place, (p, label, *times) in enumerate(ordered, 1):
        examples = times[0] if times else 1
        n, passed = n + examples, passed + label * examples
        # Equal probabilities are selected together, so only the last of them can tell.
        if n >= MIN_EXAMPLES and passed / n >= MIN_PRECISION and (place == len(ordered) or ordered[place][0] < p):
            lowest = p
    return lowest


def fit_trees(spans: DataFrame):
    """The fitted trees and the threshold of each kind that has one; (None, {}) without examples of both outcomes.

    Examples with the same features and label are one row, weighted by their number.
    """
    held_back = F.pmod(F.xxhash64("value"), F.lit(3)) == 0
    alike = [*FEATURES, "label", "held_back"]
    examples = _with_vector(save_table(
        _described(spans.where("checked is not null")).withColumns({"label": F.col("checked").cast("double"), "held_back": held_back})
        .groupBy(*alike).agg(F.count(F.lit(1)).alias("examples")).orderBy(*alike), "span_examples"))
    training = examples.where("not held_back")
    if training.select("label").distinct().count() < 2:
        return None, {}
    # With fewer bins than this, Spark would look for places to split in a part of the rows only.
    bins = max(32, math.isqrt(training.count()) + 1)
    model = GBTClassifier(maxIter=8, maxDepth=4, maxBins=bins, seed=5, weightCol="examples").fit(training)
    scored = model.transform(examples.where("held_back")).groupBy("kind", "label", _probability().alias("p")).agg(F.sum("examples").alias("n"))
    by_kind: dict[int, list[tuple[float, float, int]]] = {}
    for r in scored.collect():
        by_kind.setdefault(r.kind, []).append((r.p, r.label, r.n))
    thresholds = {kind: p for kind, pairs in by_kind.items() if (p := lowest_threshold(pairs)) is not None}
    return model, thresholds


def _as_text(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Selected spans of each row of ``docs`` (``doc_id, text``).

    ``doc_id, checked, added``: lists of ``(kind, start, end)``; ``kind`` counts
    through ``KINDS``, places are in code points, ends exclusive.
    """
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    proposed = save_table(proposed_spans(docs), "proposed_spans")
    each = proposed.where(F.size("spans") > 0).select("row_key", F.explode("spans").alias("s")).select("row_key", "s.*")
    model, thresholds = fit_trees(each)
    result = proposed.withColumn("checked", F.transform(F.filter("spans", lambda s: s["checked"]), plain))
    nothing = F.expr("cast(array() as array<struct<kind:int,start:int,end:int>>)")
    if not thresholds:
        return result.select("doc_id", "checked", nothing.alias("added"))
    least = F.element_at(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]), F.col("kind"))
    added = (model.transform(_with_vector(_described(each.where("checked is null or not checked")))).where(_probability() >= least)
             .groupBy("row_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))
    return (result.join(added, "row_key", "left")
            .select("doc_id", "checked", F.coalesce("added", nothing).alias("added")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the spans that pass their check, their digest, and all selected spans of each document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_as_text(F.col("checked")), 256).alias("base_sha256"),
                        _as_text(F.array_union("checked", "added")).alias("spans"))
