"""Language identification by cross-parsing entropy.

A bounded sample of labelled text per language is indexed by a suffix
automaton. A text is then parsed against each language into the longest
phrases that occur in its sample; the language that needs the fewest phrases,
normalised by the information of a pointer into its sample, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.bpe import Known

UNKNOWN = "und"
#: Characters of labelled text that each language is learned from, at most.
SAMPLE_CHARS = 30_000
#: A word is a run of letters and the marks that belong to them, such as vowel signs.
_WORD = regex.compile(r"[\p{L}\p{M}]+")
#: Longer words, as in scripts without spaces, hardly occur twice and aren't remembered.
_REMEMBERED_CHARS = 40
_BITS = 48


class SuffixAutomaton:
    """All substrings of a text."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        links, lengths = [-1], [0]
        last = 0
        for char in text:
            state = len(self.next)
            self.next.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            at = last
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = state
                at = links[at]
            if at >= 0:
                target = self.next[at][char]
                if lengths[target] > lengths[at] + 1:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    links.append(links[target])
                    lengths.append(lengths[at] + 1)
                    while at >= 0 and self.next[at].get(char) == target:
                        self.next[at][char] = copy
                        at = links[at]
                    links[target] = copy
                    target = copy
                links[state] = target
            last = state

    def phrases(self, text: str) -> int:
        """Phrases of a greedy parse: each the longest match, or one character that never occurs."""
        moves, start = self.next, self.next[0]
        here, count = start, 0
        for char in text:
            state = here.get(char)
            if state is None:
                if here is not start:
                    count += 1
                state = start.get(char)
                if state is None:
                    count += 1
                    here = start
                    continue
            here = moves[state]
        return count + (here is not start)


def _letters(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Identifier:
    """Tells the language of texts, from sample text by language.

    Words are parsed one by one with the space before them, so a word's phrases
    are worked out once and remembered.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        texts = [" ".join(_letters(text)) for _, text in samples]
        self._automata = [SuffixAutomaton(" " + text) for text in texts]
        self._bits = [math.log2(len(text) + 2) for text in texts]
        self._known = Known(self._counts)

    def _counts(self, word: str) -> int:
        return sum(a.phrases(" " + word) << _BITS * i for i, a in enumerate(self._automata))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        words = _letters(text or "")
        if not self.languages or not any(map(str.isalpha, words)) and not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        total = sum(self._known[word] if len(word) <= _REMEMBERED_CHARS else self._counts(word) for word in words)
        bits = [((total >> _BITS * i) & ((1 << _BITS) - 1)) * b for i, b in enumerate(self._bits)]
        best = min(range(len(bits)), key=bits.__getitem__)
        others = [b for i, b in enumerate(bits) if i != best]
        return self.languages[best], 1 - 0.5 * bits[best] / max(min(others), 1e-9) if others else 1.0


def held_out() -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """Sample text by language from ``docs(doc_id, text, lang)``, without the held-out documents.

    Distinct texts are taken whole in the order of their hash until a language
    has ``sample_chars`` characters, so every language with a labelled text gets
    a sample, however long or often repeated its texts are. Rows whose lang is
    NULL, or whose text is NULL or begins with ``sample_chars`` characters
    without a letter, teach nothing; no labelled text gives no language.
    """
    start = F.left("text", F.lit(sample_chars))
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & start.rlike(r"\p{L}"))
    # Each level holds about as many hashes as all below it, so the lowest ones that suffice hold little more than needed.
    level = F.length(F.bin(F.col("hash").bitwiseXOR(F.lit(-(1 << 63))))).alias("level")
    hashed = labelled.select("lang", F.xxhash64("text").alias("hash"), start.alias("text"))
    sizes = hashed.groupBy("lang", "hash").agg(F.max(F.length("text")).alias("chars"))
    levels = sizes.groupBy("lang", level).agg(F.sum("chars").alias("chars"))
    below = F.sum("chars").over(Window.partitionBy("lang").orderBy("level")) - F.col("chars")
    needed = levels.withColumn("below", below).where(F.col("below") < sample_chars).select("lang", "level")
    chosen = hashed.select("*", level).join(F.broadcast(needed), ["lang", "level"]).dropDuplicates(["lang", "hash"])
    samples: dict[str, str] = {}
    for row in chosen.select("lang", "text").sort("lang", "hash").toLocalIterator():
        have = samples.get(row.lang, "")
        if len(have) < sample_chars:
            samples[row.lang] = f"{have} {row.text}"[: sample_chars + 1]
    return tuple(sorted(samples.items()))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``docs`` with two more columns: lang_pred and score (0 to 1), from the whole ``text`` alone.

    lang_pred is ``und`` with score 0 if the text is NULL or has no letter, or
    if nothing was learned. Of languages that fit equally well the first by
    name wins. Columns of ``docs`` with these two names are replaced.
    """
    texts = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(texts.value)
        for batch in batches:
            found = [identifier.identify(t.as_py()) for t in batch["text"]]
            more = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")
