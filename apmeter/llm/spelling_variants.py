"""Groups spelling variants: words one edit apart, led by the commonest spelling.

The words are held as a minimised acceptor, an automaton without equal states.
Composed with a transducer that makes one edit, and with the acceptor again, it
accepts the pairs of words one edit apart, so that no word is compared with all
others.

Words are dealt out by what both words of a pair have before the edit: the
state that this beginning leads to is the initial state of one part, and each
part is searched by itself.  An edit near a word's beginning leaves too little
before it, so the same is done with all words read backwards.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmeter.llm.words import slices
from apmeter.plans.storage import written

LETTERS = "a-zÀ-ÿ"


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word, n`` for every word of ``docs(text)`` with ``min_length`` code points or more.

    Words are runs of Latin letters, A to Z in lower case.  Null texts have none.
    """
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                n.update(word.findall((text or "").encode().lower().decode()))
            if len(n) > 300_000:
                yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], ["word", "n"])
                n.clear()
        yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts the given words, which must be distinct and sorted.

    State ``q`` has the arcs ``arcs[q]`` by letter, is final if ``final[q]``, and
    accepts ``sizes[q]`` endings.  The last state is the initial one.
    """

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [])]
        before = ""
        for word in words:
            same = len(os.path.commonprefix((before, word)))
            self._close(path, before, same)
            path.extend(({}, []) for _ in range(len(word) - same))
            path[-1][1].append(True)
            before = word
        self._close(path, before, 0)
        self.initial = self._state(*path[0])

    def _close(self, path: list, word: str, keep: int) -> None:
        """Ends all states on the way to ``word`` beyond its first ``keep`` letters."""
        while len(path) > keep + 1:
            arcs, final = path.pop()
            path[-1][0][word[len(path) - 1]] = self._state(arcs, final)

    def _state(self, arcs: dict[str, int], final: list[bool]) -> int:
        key = (bool(final), *arcs.items())
        q = self._known.get(key)
        if q is None:
            q = self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(bool(final))
            self.sizes.append(bool(final) + sum(map(self.sizes.__getitem__, arcs.values())))
        return q

    def both(self, p: int, r: int) -> list[str]:
        """The endings that states ``p`` and ``r`` both accept."""
        found, todo = [], [(p, r, "")]
        while todo:
            p, r, ending = todo.pop()
            if self.final[p] and self.final[r]:
                found.append(ending)
            left, right = self.arcs[p], self.arcs[r]
            todo.extend((left[c], right[c], ending + c) for c in left.keys() & right.keys())
        return found

    def edits(self, q: int) -> list[tuple[str, str]]:
        """Pairs of endings accepted from ``q`` of which one edit, made at once, turns one into the other.

        In a run of one letter, the last place counts as the one where a letter is put in.
        """
        arcs = list(self.arcs[q].items())
        found = [(a + s, b + s) for i, (b, r) in enumerate(arcs) for a, p in arcs[:i] for s in self.both(p, r)]
        return found + [(s, b + s) for b, r in arcs for s in self.both(q, r) if s[:1] != b]

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words one edit apart, each once, the shorter word first."""
        known: dict[int, list[tuple[str, str]]] = {}
        todo = [(self.initial, "")]
        while todo:
            q, beginning = todo.pop()
            if self.sizes[q] < 2:
                continue
            if q not in known:
                known[q] = self.edits(q)
            for a, b in known[q]:
                yield beginning + a, beginning + b
            todo.extend((r, beginning + c) for c, r in self.arcs[q].items())


def _parts(min_length: int) -> list[tuple[int, int]]:
    """Least word lengths, and how many letters before an edit the words of a part share there."""
    lows = [min_length]
    while lows[-1] < 60:
        lows.append(lows[-1] * 7 // 5 + 1)
    return [(low, (low - 1) // 2) for low in lows]


def near_words(words: DataFrame, min_length: int = 7) -> DataFrame:
    """``word, n_near, form, form_n`` for the words of ``words(word, n)`` with another one edit away.

    An edit inserts, deletes or replaces one code point.  ``form`` is the
    commonest of a word's ``n_near`` near words, ``form_n`` how often it occurs;
    ties go to the smallest by code point.  ``word`` must be unique and have at
    least ``min_length`` code points, ``min_length`` at least 3.

    A pair belongs to the part of its shorter word's length.  If the words differ
    first after ``shared`` letters or later, they meet by these letters; if sooner,
    by as many as are then equal at their ends.
    """
    parts = _parts(min_length)
    lows = [low for low, _ in parts] + [1 << 31]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("low", "backward", "start", "rest", "n")
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
        found: dict[str, tuple[int, int, str]] = {}

        def full() -> pa.RecordBatch:
            near = list(zip(*((w, k, form, -n) for w, (k, n, form) in found.items()))) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(near, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "form", "form_n"])

        for (low, backward, start), group in groupby(rows, itemgetter(0, 1, 2)):
            counts = {row[3]: row[4] for row in group}
            if len(counts) < 2:
                continue
            shared, above = dict(parts)[low], lows[lows.index(low) + 1]
            for pair in Acceptor(counts).near_pairs():
                a, b = (start + rest for rest in pair)
                if len(a) >= above:
                    continue
                if backward:
                    a, b = a[::-1], b[::-1]
                    if a[:shared] == b[:shared]:
                        continue
                n = [-counts[rest] for rest in pair]
                for word, other in ((a, (n[1], b)), (b, (n[0], a))):
                    k, *best = found.get(word, (0, 0, ""))
                    found[word] = (k + 1, *(min(tuple(best), other) if k else other))
            if len(found) > 100_000:
                yield full()
                found.clear()
        yield full()

    length = F.length("word")
    own = [(F.lit(low), F.lit(shared), length.between(low, above)) for (low, shared), above in zip(parts, lows[1:])]
    either = F.array(*(F.when(fits, F.struct(low.alias("low"), shared.alias("shared"))) for low, shared, fits in own))
    dealt = words.select("word", "n", F.explode(F.filter(either, lambda p: p.isNotNull())).alias("part"), F.lit(False).alias("backward"))
    dealt = dealt.select("n", "part.*", F.explode(F.array(F.struct("word", "backward"), F.struct(F.reverse("word").alias("word"), F.lit(True).alias("backward")))).alias("way"))
    cut = F.when(F.col("way.backward"), F.col("low") - F.col("shared")).otherwise(F.col("shared"))
    dealt = dealt.select("low", "way.backward", F.substring(F.col("way.word"), F.lit(1), cut).alias("start"), F.substring(F.col("way.word"), cut + 1, F.length("way.word")).alias("rest"), "n")
    keys = ("low", "backward", "start")
    found = dealt.repartition(*keys).sortWithinPartitions(*keys, "rest").mapInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def spelling_variants(words: DataFrame, min_length: int = 7, times: int = 10) -> DataFrame:
    """``word, n, form, root, n_near, form_n`` for every row of ``words(word, n)``.

    ``form`` is the near word that a spelling is a variant of: its commonest one,
    if that occurs at least ``times`` as often.  ``root`` is where the forms of forms
    end, the word itself if it has none.  An empty table gives no rows.
    """
    words = written(words.select("word", "n"), "words")
    near = words.join(near_words(words, min_length), "word", "left")
    led = F.col("form_n") >= times * F.col("n")
    named = written(near.select("word", "n", F.when(led, F.col("form")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n")), "near-words")
    # Each form occurs `times` as often, so the longest way to a root is short; every pass doubles what is known of it.
    most, steps = named.agg(F.max("n")).first()[0] or 0, 0
    while times**steps <= most:
        steps += 1
    ways = named.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        ways = written(ways, "ways")
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    roots = named.join(ways, "word", "left")
    return roots.select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def document_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The spelling variants among all words of ``docs(text)`` that occur ``min_count`` times or more."""
    return spelling_variants(count_words(docs, min_length).where(F.col("n") >= min_count), min_length)
