"""Benchmark items inside documents, found with a bounded number of edits.

An item that occurs with at most k edits has, of k + 1 pieces, one that occurs
unchanged.  One automaton finds the pieces of all items; around each hit the
edit distance is computed bit-parallel (Myers), a whole item per machine step.
Items go to the tasks a slice at a time, so a benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import held_by_worker, read_table, whole_texts
from ratecraft.session import written

MATCHES = "array<struct<item_id: long, edits: int, position: int>>"
CHARS_AT_ONCE = 4_000_000
EXACT_BELOW = 16  # characters; shorter items occur unchanged and as whole words, or not at all


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


class Item(NamedTuple):
    item_id: int | None
    text: str
    cuts: tuple[int, ...]  # piece i reaches from cuts[i] to cuts[i + 1]
    masks: dict[str, int]  # bit i: the character stands at i

    @property
    def budget(self) -> int:
        return len(self.cuts) - 2


def least_edits(item: Item, start: int, stop: int, window: str) -> tuple[int, int]:
    """Fewest edits that turn item[start:stop] into some part of ``window``, and where that part ends."""
    size = stop - start
    full, top = (1 << size) - 1, size - 1
    plus, minus, score = full, 0, size
    best, end = score, 0
    masks = item.masks
    for position, char in enumerate(window):
        equal = masks.get(char, 0) >> start & full
        across = (((equal & plus) + plus) ^ plus) | equal
        down = equal | minus
        up_plus = minus | (full & ~(across | plus))
        up_minus = plus & across
        score += (up_plus >> top & 1) - (up_minus >> top & 1)
        if score < best:
            best, end = score, position + 1
        up_plus = up_plus << 1 & full
        up_minus = up_minus << 1 & full
        plus = up_minus | (full & ~(down | up_plus))
        minus = up_plus & down
    return best, end


@cache
def _wider_parts(pieces: int, piece: int) -> tuple[tuple[int, int], ...]:
    """Runs of pieces around ``piece``, each about twice the one before, without the whole item."""
    low, high, runs = 0, pieces, []
    while high - low > 1:
        runs.append((low, high))
        middle = (low + high) // 2
        low, high = (low, middle) if piece < middle else (middle, high)
    return tuple(runs[:0:-1])


def _whole_words(text: str, start: int, stop: int) -> bool:
    """Whether text[start:stop] neither begins nor ends inside a word."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(stop)


class ItemFinder:
    """Finds items in texts; an item of n characters may have ``int(n * error_rate)`` edits, a short one none."""

    def __init__(self, items: tuple[tuple[int | None, str], ...], error_rate: float):
        self.items: list[Item] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            count = int(len(text) * error_rate) + 1 if len(text) >= EXACT_BELOW else 1
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = tuple(len(text) * i // count for i in range(count + 1))
            for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                pieces.setdefault(text[start:stop], []).append((len(self.items), i))
            self.items.append(Item(item_id, text, cuts, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def _goes_on(self, text: str, item: Item, piece: int, at: int) -> bool:
        """Whether the text around a piece hit still fits the item, in ever wider runs of pieces.

        With at most k edits in k + 1 pieces, one half of the pieces has fewer
        edits than pieces again, and so on down to an unchanged piece.  So a
        true match has a hit that passes every run, and most others end early.
        """
        for low, high in _wider_parts(len(item.cuts) - 1, piece):
            start, stop, budget = item.cuts[low], item.cuts[high], high - low - 1
            begin = at - item.cuts[piece] + start
            window = text[max(begin - budget, 0) : begin + stop - start + budget]
            if least_edits(item, start, stop, window)[0] > budget:
                return False
        return True

    def find(self, text: str) -> list[tuple[int | None, int, int]]:
        """(item_id, edits, end in ``text``) of each item that occurs, at its best place."""
        if not self.items or not text:
            return []
        begins: dict[int, set[int]] = {}
        for last, (size, places) in self.automaton.iter(text):
            for number, piece in places:
                item, at = self.items[number], last + 1 - size
                begin = at - item.cuts[piece]
                if len(item.text) < EXACT_BELOW and not _whole_words(text, at, last + 1):
                    continue
                if begin not in begins.get(number, ()) and self._goes_on(text, item, piece, at):
                    begins.setdefault(number, set()).add(begin)
        found = []
        for number, starts in begins.items():
            item = self.items[number]
            best, end = item.budget + 1, 0
            for start in sorted(starts):
                low = max(start - item.budget, 0)
                edits, at = least_edits(item, 0, len(item.text), text[low : start + len(item.text) + item.budget])
                if edits < best:
                    best, end = edits, low + at
                if not best:
                    break
            if best <= item.budget:
                found.append((item.item_id, best, end))
        return sorted(found, key=lambda match: (match[0] is None, match[0] or 0, match[1], match[2]))


def _matches_column(items: tuple[tuple[int | None, str], ...], error_rate: float):
    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        finder = held_by_worker(ItemFinder, items, error_rate)
        rows = [
            [dict(zip(("item_id", "edits", "position"), match)) for match in finder.find(plain(text))]
            for text in whole_texts(texts)
        ]
        fields = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("position", pa.int32())])
        return pa.array(rows, pa.list_(fields))

    return matches


def item_slices(benchmark: DataFrame) -> Iterator[tuple[tuple[tuple[int | None, str], ...], bool]]:
    """Distinct items (item_id, plain text) of ``benchmark``, about CHARS_AT_ONCE characters at a time.

    With each slice comes whether it is the only one.  Null and empty items
    are left out.
    """
    usable = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    slices = (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_AT_ONCE + 1
    for number in range(slices):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).distinct().collect()
        items = {(row.item_id, text) for row in rows if (text := plain(row.text))}
        yield tuple(sorted(items, key=lambda item: (item[0] is None, item[0] or 0, item[1]))), slices == 1


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """(doc_id, item_id, edits, position) of every benchmark item (item_id, text) in every document.

    Case and the width of white space don't count.  Items of fewer than
    ``EXACT_BELOW`` characters must occur unchanged, as whole words; null or
    empty ones match nothing, and a null text holds nothing.  ``position`` is
    where the match ends in the text after white space has been narrowed.  An
    item that occurs often in one text is listed once, at its best place.
    Repeated documents each give their matches.  The documents are read once
    per slice of the benchmark, whose matches are written before the next.
    """
    found = []
    for items, alone in item_slices(benchmark):
        matches = documents.select("doc_id", F.explode(_matches_column(items, error_rate)("text")).alias("match"))
        matches = matches.select("doc_id", "match.*")
        found.append(matches if alone else written(matches, "benchmark-matches"))
    return reduce(DataFrame.union, found)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """Rows of ``documents`` whose text holds no benchmark item, by the rules of ``benchmark_matches``.

    All columns are kept.  Each slice of the benchmark reads what the ones before it left.
    """
    for items, alone in item_slices(benchmark):
        documents = documents.filter(F.size(_matches_column(items, error_rate)("text")) == 0)
        documents = documents if alone else written(documents, "uncontaminated")
    return documents


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with up to one edit per ten characters."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
