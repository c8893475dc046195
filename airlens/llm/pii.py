"""Personal data in documents, found by weak supervision with built-in functions only.

Patterns propose spans. Three labelers vote on each: its shape, a gazetteer of
words that announce or rule out personal data, and its immediate context.
Expectation-maximisation over the counts of vote patterns estimates how far
each labeler can be trusted, and its posteriors train a naive Bayes classifier
on votes, kind and length. Spans that pass the strict rules always count; the
classifier adds those of the others that it is sure of.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import stored

#: Leftmost matches of each kind. Possessive runs that start where a run starts keep long texts linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{24,}+",
}
KINDS = list(PATTERNS)
#: Words that announce personal data or credentials in English, German, French and Spanish.
ANNOUNCING = "account|api|auth|card|carte|compte|contact|credential|cuenta|email|karte|key|konto|mail|passwor[dt]|phone|secret|tarjeta|tel|telefon|teléfono|téléphone|token"
#: Words before numbers that say nothing about a person.
HARMLESS = "chapter|figure|isbn|issn|kapitel|licensed|page|pages|section|seite|table|version"
CERTAIN = 0.95
_ROUNDS = 50
_SUMMED_AT_ONCE = 256
_VOTES = ("shape", "gazetteer", "context")
_SPAN = "array<struct<start:int,kind:int,end:int,strict:boolean,shape:int,gazetteer:int,context:int,size:int>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _strict(kind: str, hit: Column) -> Column:
    """The rule that a match must pass to count without further evidence."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(kind == "email")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, not again for every element of an array that needs it."""
    return F.get(F.transform(F.array(value), use), 0)


def _running_sums(values: Column) -> Column:
    """The sum of an array up to each of its elements.

    An array grows by copying it, so sums are taken in blocks, and each block
    starts from the sum of those before it.
    """

    def summed(block: Column) -> Column:
        zero = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(block, zero, lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x).cast("array<int>"))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUMMED_AT_ONCE))
    blocks = F.transform(starts, lambda at: summed(F.slice(values, at, F.lit(_SUMMED_AT_ONCE))))
    return _once(blocks, lambda found: _once(
        summed(F.transform(found, lambda block: F.element_at(block, -1))),
        lambda before: F.flatten(F.transform(
            found, lambda block, i: F.transform(F.slice(block, 2, _SUMMED_AT_ONCE), lambda x: x + F.get(before, i))
        )),
    ))


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind in code points, with the labelers' votes."""

    def described(found: Column) -> Column:
        def one(hit: Column, i: Column) -> Column:
            gap = F.get(found["gaps"], i)
            before, after = F.right(gap, F.lit(40)), F.left(F.get(found["gaps"], i + 1), F.lit(1))
            strict = _strict(kind, hit)
            shape = F.length(hit) >= 32 if kind == "secret" else strict
            return F.struct(
                F.length(gap).alias("gap"),
                F.length(hit).alias("length"),
                strict.alias("strict"),
                F.when(shape, 1).otherwise(-1).alias("shape"),
                F.when(before.rlike(rf"(?i)\b(?:{ANNOUNCING})\b"), 1)
                .when(before.rlike(rf"(?i)\b(?:{HARMLESS})\b"), -1).otherwise(0).alias("gazetteer"),
                F.when(before.rlike(r"[\p{L}\p{N}]$") | after.rlike(r"^[\p{L}\p{N}]"), -1)
                .when(before.rlike(r"[:=#][ \"']*$"), 1).otherwise(0).alias("context"),
            )

        return F.transform(found["hits"], one)

    def placed(hits: Column) -> Column:
        def one(ends: Column) -> Column:
            return F.transform(hits, lambda hit, i: F.struct(
                (F.get(ends, i) - hit["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), F.get(ends, i).alias("end"),
                hit["strict"].alias("strict"), *[hit[v].alias(v) for v in _VOTES],
                F.ceil(F.log2(hit["length"])).cast("int").alias("size"),
            ))

        return _once(_once(F.transform(hits, lambda hit: hit["gap"] + hit["length"]), _running_sums), one)

    parts = F.struct(
        F.split(text, PATTERNS[kind], -1).alias("gaps"), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("hits")
    )
    found = _once(_once(parts, described), placed).cast(_SPAN)
    return F.when(text.rlike(PATTERNS[kind]), found).otherwise(F.array().cast(_SPAN))


def candidates(text: Column) -> Column:
    """All proposed spans of a text, by start and kind."""
    every = F.array_sort(F.concat(*[_matches(text, kind) for kind in KINDS]))
    return F.when(text.rlike("[0-9@]"), every).otherwise(F.array().cast(_SPAN))


def certain_patterns(counts: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, ...]]:
    """Feature patterns (kind, size, shape, gazetteer, context) that the trained classifier calls personal data.

    ``counts`` has the number of spans with each pattern. Estimation starts
    from labelers that are right four times of five when they vote.
    """
    belief = {f: 1 / (1 + 4.0 ** -sum(f[2:])) for f, _ in counts}

    def odds(features: range) -> dict[tuple[int, ...], float]:
        """Posterior of each pattern under naive Bayes on some of its features, trained on the current beliefs."""
        seen = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
        size = [2.0, 2.0]
        for f, n in counts:
            for label, weight in enumerate((n * (1 - belief[f]), n * belief[f])):
                size[label] += weight
                for i in features:
                    seen[label][i, f[i]] += weight
        found = {}
        for f, _ in counts:
            score = math.log(size[1] / size[0])
            score += sum(math.log(seen[1][i, f[i]] / size[1]) - math.log(seen[0][i, f[i]] / size[0]) for i in features)
            found[f] = 1 / (1 + math.exp(-max(-500.0, min(500.0, score))))
        return found

    for _ in range(_ROUNDS):
        belief = odds(range(2, 5))
    final = odds(range(5))
    # More votes against than for are never overruled by kind and length.
    return [f for f, p in final.items() if p >= CERTAIN and sum(f[2:]) > 0]


def personal_data(docs: DataFrame) -> DataFrame:
    """Columns (doc_id, base, spans), a row for each row of ``docs(doc_id, text)``.

    Both are arrays of (start, kind, end), ordered by start and kind; kind is a
    place in KINDS, positions are code points and end is exclusive. ``base``
    passed the strict rules, ``spans`` adds what the classifier is sure of. A
    NULL text counts as empty and has none; repeated rows give repeated rows.
    """
    found = stored(
        docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .select("doc_id", candidates(F.col("text")).alias("found")),
        "personal_data",
    )
    return found.select("doc_id", *_decided(F.col("found"), _train(found)))


def _train(found: DataFrame) -> list[tuple[int, ...]]:
    # A few values for each feature: the table of patterns stays small whatever the corpus.
    features = ["kind", "size", *_VOTES]
    counts = found.select(F.explode("found").alias("s")).groupBy(*[F.col(f"s.{f}") for f in features]).count()
    return certain_patterns([(tuple(r[:-1]), r[-1]) for r in sorted(counts.collect())])


def _decided(found: Column, certain: list[tuple[int, ...]]) -> list[Column]:
    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))

    keys = [",".join(map(str, f)) for f in certain]

    def accepted(s: Column) -> Column:
        return s["strict"] | F.concat_ws(",", s["kind"], s["size"], *[s[v] for v in _VOTES]).isin(keys)

    return [plain(F.filter(found, lambda s: s["strict"])).alias("base"), plain(F.filter(found, accepted)).alias("spans")]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in square brackets.

    ``n_chars``, where there is one, is the new length. Overlapping spans make
    one replacement, named for the first. All other columns and rows stay.
    """
    # Proposing spans again is cheaper than storing every text beside them.
    work = docs.select(F.struct("*").alias("doc"), candidates(F.coalesce(F.col("text"), F.lit(""))).alias("found"))
    spans = _decided(F.col("found"), _train(work))[1]
    whole = F.col("doc.text")

    def replaced(done: Column, s: Column) -> Column:
        label = F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit("]"))
        more = F.concat(done["text"], F.substring(whole, done["at"] + 1, s["start"] - done["at"]), label)
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["text"]).otherwise(more).alias("text")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("spans", start, replaced, lambda d: F.concat(d["text"], F.substring(whole, d["at"] + 1, F.length(whole))))
    result = work.select("doc", spans.alias("spans")).select(
        F.col("doc"), F.when(F.size("spans") > 0, clean).otherwise(whole).alias("clean")
    )
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast(dict(docs.dtypes).get("n_chars", "bigint"))}
    return result.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
